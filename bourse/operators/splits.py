"""Stock-split events and split-adjusted bars.

Both steps are as-of joins expressed as one time-ordered pass per symbol:
split rows and bar rows are unioned and a running window carries the
nearest bar (or the running product of later ratios) to each row.  Daily
bars hold one row per symbol and day, so a symbol's partition is bounded by
its number of sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Share classes of one issuer: a split filed under one applies to all.
DEFAULT_ALIASES = [("QXA", "QXB")]
# A split snaps to the next session when the close-to-close jump matches the
# ratio within this relative tolerance.
SNAP_TOLERANCE = 0.08
_BAR_AT = "struct<date:date,close:double,next_date:date,next_close:double>"


def alias_table(spark: SparkSession, aliases=None) -> DataFrame:
    """(symbol, filed_under) pairs from the alias sets, identity excluded.

    Its size is fixed by the parameter, not by the data."""
    pairs = []
    for group in (DEFAULT_ALIASES if aliases is None else aliases):
        members = [s.strip().upper() for s in group]
        pairs += [(a, b) for a in members for b in members if a != b]
    return spark.createDataFrame(pairs, "symbol string, filed_under string")


def clean_splits(splits: DataFrame) -> DataFrame:
    """Parsable splits with their ratio to/for (1 when for is 0); ratio 1 and
    non-positive ratios are dropped."""
    ratio = F.when(F.col("for_factor") == 0, F.lit(1.0)).otherwise(
        F.col("to_factor") / F.col("for_factor"))
    return (splits
            .select(F.upper(F.trim("act_symbol")).alias("filed_under"),
                    F.try_to_date(F.trim(F.col("ex_date")), "yyyy-MM-dd").alias("ex_date"),
                    "to_factor", "for_factor")
            .where(F.col("ex_date").isNotNull() & F.col("to_factor").isNotNull()
                   & F.col("for_factor").isNotNull())
            .withColumn("ratio", ratio)
            .where((F.col("ratio") != 1.0) & (F.col("ratio") > 0)))


def symbol_splits(splits: DataFrame, aliases=None, within_days: int | None = None) -> DataFrame:
    """Splits of every symbol, including those filed under an alias; repeats
    of one ratio collapse to the latest ex-date.

    With ``within_days`` only filings that follow the one before within so many days
    are repeats, so that two equal splits years apart both count."""
    clean = clean_splits(splits)
    links = alias_table(splits.sparkSession, aliases)
    own = clean.withColumn("symbol", F.col("filed_under"))
    filed = own.unionByName(clean.join(F.broadcast(links), "filed_under"))
    keys = ["symbol", "ratio"]
    if within_days is not None:
        # Filings of one symbol and ratio are few; each gap that is too long starts a new split.
        w = Window.partitionBy(*keys).orderBy("ex_date")
        apart = F.coalesce(F.datediff("ex_date", F.lag("ex_date").over(w)) > within_days, F.lit(False)).cast("int")
        filed = filed.withColumn("_apart", apart).withColumn("_split", F.sum("_apart").over(w))
        keys.append("_split")
    return filed.groupBy(*keys).agg(F.max("ex_date").alias("ex_date")).select("symbol", "ratio", "ex_date")


def split_events(bars: DataFrame, splits: DataFrame, aliases=None, within_days: int | None = None) -> DataFrame:
    """Each split of a symbol with bars, snapped to the session where prices
    actually change.

    effective_date is the first bar on or after ex_date with a close (ex_date
    itself when there is none); when that close and the next session's close
    are positive and their ratio matches the split within 8%, the next
    session is used instead.  ``within_days``: see :func:`symbol_splits`."""
    events = symbol_splits(splits, aliases, within_days)
    # Bars without a date or close only tell that the symbol has bars: they
    # come last and carry nothing.
    usable = F.col("date").isNotNull() & F.col("close").isNotNull()
    wc = Window.partitionBy("symbol").orderBy(F.col("date").asc_nulls_last())
    # Only symbols with a split need their sessions scanned.
    closes = (bars.join(events.select("symbol").distinct(), "symbol", "left_semi")
              .select("symbol", F.when(usable, F.col("date")).alias("date"),
                      F.when(usable, F.col("close")).alias("close"))
              .withColumn("next_date", F.lead("date").over(wc))
              .withColumn("next_close", F.lead("close").over(wc)))
    bar = F.struct("date", "close", "next_date", "next_close")
    rows = (closes.select("symbol", "date", F.lit(0).alias("_kind"),
                          F.when(F.col("date").isNotNull(), bar).alias("_bar"),
                          F.lit(None).cast("double").alias("ratio"),
                          F.lit(None).cast("date").alias("ex_date"))
            .unionByName(events.select("symbol", F.col("ex_date").alias("date"),
                                       F.lit(1).alias("_kind"),
                                       F.lit(None).cast(_BAR_AT).alias("_bar"),
                                       "ratio", "ex_date")))
    # Descending time: the bars already seen are those on or after the row's
    # date; at equal dates the bar comes first so that it counts.
    w = (Window.partitionBy("symbol").orderBy(F.col("date").desc(), F.col("_kind"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    nearest = (rows.withColumn("_at", F.last("_bar", ignorenulls=True).over(w))
               .withColumn("_first_kind", F.min("_kind").over(Window.partitionBy("symbol"))))
    ev = nearest.where((F.col("_kind") == 1) & (F.col("_first_kind") == 0))
    c, n = F.col("_at.close"), F.col("_at.next_close")
    jump_matches = ((c > 0) & (n > 0)
                    & (F.abs(c / n - F.col("ratio")) / F.col("ratio") < SNAP_TOLERANCE))
    effective = (F.when(F.col("_at").isNull(), F.col("ex_date"))
                 .when(F.coalesce(jump_matches, F.lit(False)), F.col("_at.next_date"))
                 .otherwise(F.col("_at.date")))
    return ev.select("symbol", "ex_date", "ratio", effective.alias("effective_date"))


def adjust_for_splits(bars: DataFrame, events: DataFrame) -> DataFrame:
    """Divide prices and multiply volume by the product of the ratios of the
    symbol's splits effective after each bar's date (1 when none or when the
    date is null).  close * volume is unchanged."""
    value_cols = [c for c in bars.columns if c not in ("symbol", "date")]
    bar_rows = bars.select("symbol", "date", *value_cols, F.lit(0).alias("_kind"),
                           F.lit(None).cast("double").alias("_ratio"))
    ev_rows = events.select("symbol", F.col("effective_date").alias("date"),
                            *[F.lit(None).cast(bars.schema[c].dataType).alias(c) for c in value_cols],
                            F.lit(1).alias("_kind"), F.col("ratio").alias("_ratio"))
    # Descending time, bars before splits of the same date: the running
    # product covers exactly the splits effective strictly after the bar.
    # Undated bars come before every split.
    w = (Window.partitionBy("symbol").orderBy(F.col("date").desc_nulls_first(), F.col("_kind"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    factored = (bar_rows.unionByName(ev_rows)
                .withColumn("split_factor", F.product(F.coalesce("_ratio", F.lit(1.0))).over(w))
                .where(F.col("_kind") == 0))
    f = F.col("split_factor")
    return factored.select(
        "symbol", "date",
        (F.col("open") / f).alias("open"), (F.col("high") / f).alias("high"),
        (F.col("low") / f).alias("low"), (F.col("close") / f).alias("close"),
        (F.col("volume").cast("double") * f).alias("volume"),
        (F.col("close") / f).alias("adj_close"),
        "split_factor")
