"""Symbol groups, the market carpet (one tile per member) and sector views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bourse.operators.indicators import technical_indicators

SYMBOL_PATTERN = r"^[A-Z0-9.\-]{1,10}$"
DEFAULT_SECTOR = "Other"
MEASURES = ("performance", "rsi", "up_down_days")
SIZE_MODES = ("equal", "price", "cap")
NO_VALUE_LABEL = "—"


def _blank(col):
    return col.isNull() | (F.trim(col) == "")


def group_entries(universe_groups: DataFrame) -> DataFrame:
    """One row per listed entry: group_key, label, raw position and fields."""
    return universe_groups.select(
        "group_key", "label", F.posexplode_outer("symbols").alias("_pos", "_m"))


def clean_members(entries: DataFrame) -> DataFrame:
    """Valid, de-duplicated members with defaults, in listed order.

    Symbols are upper-cased and trimmed; invalid codes are dropped; the first
    listing of a repeated symbol wins."""
    sym = F.upper(F.trim(F.col("_m.symbol")))
    valid = (entries.where(F.col("_m").isNotNull())
             .select("group_key", "_pos", sym.alias("symbol"),
                     F.col("_m.name").alias("_name"), F.col("_m.sector").alias("_sector"),
                     F.col("_m.market_cap_b").alias("_cap"))
             .where(F.col("symbol").rlike(SYMBOL_PATTERN)))
    first = (valid.groupBy("group_key", "symbol")
             .agg(F.min_by(F.struct("_pos", "_name", "_sector", "_cap"), F.col("_pos")).alias("_f"))
             .select("group_key", "symbol", "_f.*"))
    w = Window.partitionBy("group_key").orderBy("_pos")
    return first.select(
        "group_key", "symbol",
        F.when(_blank(F.col("_name")), F.col("symbol")).otherwise(F.col("_name")).alias("name"),
        F.when(_blank(F.col("_sector")), F.lit(DEFAULT_SECTOR)).otherwise(F.col("_sector")).alias("sector"),
        F.when(F.col("_cap").isNull() | (F.col("_cap") == 0), F.lit(1.0))
        .otherwise(F.col("_cap")).alias("market_cap_b"),
        (F.row_number().over(w) - 1).cast("int").alias("position"))


def universe_members(universe_groups: DataFrame, group_key: str = "core") -> DataFrame:
    """Clean members of one group; an unknown or empty group gives no rows."""
    one = universe_groups.where(F.col("group_key") == group_key)
    return (clean_members(group_entries(one))
            .select("symbol", "name", "sector", "market_cap_b", "position"))


def universe_groups_list(universe_groups: DataFrame) -> DataFrame:
    """Every group with its label (the key when null), clean and raw sizes."""
    clean = clean_members(group_entries(universe_groups)).groupBy("group_key").agg(
        F.count(F.lit(1)).alias("members"))
    return (universe_groups
            .select("group_key", F.coalesce("label", "group_key").alias("label"),
                    F.coalesce(F.size("symbols"), F.lit(0)).cast("bigint").alias("raw_members"))
            .join(clean, "group_key", "left")
            .select("group_key", "label",
                    F.coalesce("members", F.lit(0)).cast("bigint").alias("members"),
                    "raw_members"))


def symbol_snapshot(panel: DataFrame, measure: str = "performance",
                    period: str = "5D") -> DataFrame:
    """Per symbol, at its last date: the chosen metric, last and previous
    close and the one-session change (performance only)."""
    if measure not in MEASURES:
        measure = "performance"
    ind = technical_indicators(panel, period)
    if measure == "performance":
        metric = F.col("performance_pct")
    elif measure == "rsi":
        metric = F.col("rsi") if period == "1D" else F.col("rsi_change")
    else:
        metric = F.col("up_minus_down").cast("double")
    w = Window.partitionBy("symbol").orderBy("date")
    rows = (ind.withColumn("metric", metric)
            .withColumn("prev_close", F.lag("close").over(w)))
    last = (rows.groupBy("symbol")
            .agg(F.max_by(F.struct("metric", "close", "date", "prev_close"), F.col("date")).alias("_l"))
            .select("symbol", F.col("_l.metric").alias("metric"),
                    F.col("_l.close").alias("last_close"), F.col("_l.date").alias("last_date"),
                    F.col("_l.prev_close").alias("prev_close")))
    change = (F.col("last_close") - F.col("prev_close")) if measure == "performance" \
        else F.lit(None).cast("double")
    return last.withColumn("change_abs", change)


def market_carpet(members: DataFrame, panel: DataFrame, measure: str = "performance",
                  period: str = "5D", size_mode: str = "equal") -> DataFrame:
    """One tile per member with a metric: size, signed label and band.

    When the panel has no rows at all every member is returned with a null
    metric, its cap as size and a dash as label."""
    if measure not in MEASURES:
        measure = "performance"
    member_panel = panel.join(members.select("symbol"), "symbol", "left_semi")
    snap = symbol_snapshot(member_panel, measure, period)
    # One row for each member of the group goes through this window.
    joined = (members.join(snap, "symbol", "left")
              .withColumn("_with_bars", F.count("last_date").over(Window.partitionBy())))
    empty = F.col("_with_bars") == 0
    if size_mode == "price":
        size = F.greatest(F.coalesce(F.col("last_close"), F.lit(1.0)), F.lit(1.0))
    elif size_mode == "cap":
        size = F.greatest(F.coalesce(F.col("market_cap_b"), F.lit(1.0)), F.lit(0.1))
    else:
        size = F.lit(1.0)
    fmt = "%+.2f%%" if measure == "performance" else "%+.2f"
    if measure == "rsi":
        band = (F.when(F.col("metric") >= 70, "overbought")
                .when(F.col("metric") <= 30, "oversold").otherwise("neutral"))
    else:
        band = (F.when(F.col("metric") > 0, "up").when(F.col("metric") < 0, "down")
                .otherwise("flat"))
    out = (joined
           .where(empty | F.col("metric").isNotNull())
           .withColumn("size", F.when(empty, F.col("market_cap_b")).otherwise(size))
           .withColumn("label", F.when(empty, F.lit(NO_VALUE_LABEL))
                       .otherwise(F.format_string(fmt, F.col("metric"))))
           .withColumn("band", F.when(F.col("metric").isNotNull(), band)))
    return out.select("symbol", "name", "sector", "metric", "last_close", "last_date",
                      "prev_close", "change_abs", "size", "label", "band")


def sector_summary(carpet: DataFrame) -> DataFrame:
    """Per sector: members, total size, plain and size-weighted mean metric;
    rank 1 is the highest mean (ties by sector name).  The ranking window
    runs over one row per sector."""
    agg = (carpet.groupBy("sector")
           .agg(F.count(F.lit(1)).alias("members"),
                F.sum("size").alias("total_size"),
                F.avg("metric").alias("mean_metric"),
                F.sum(F.col("metric") * F.col("size")).alias("_ws")))
    w = Window.orderBy(F.col("mean_metric").desc_nulls_last(), F.col("sector"))
    return (agg.withColumn("weighted_metric",
                           F.when(F.col("total_size") != 0, F.col("_ws") / F.col("total_size")))
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .select("sector", "members", "total_size", "mean_metric", "weighted_metric", "rank"))


def carpet_coverage(members: DataFrame, panel: DataFrame, group_key: str) -> DataFrame:
    """Members, members with panel rows and the panel's date range (one row)."""
    spans = panel.groupBy("symbol").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    return members.join(spans, "symbol", "left").agg(
        F.count(F.lit(1)).alias("members"), F.count("_first").alias("with_bars"),
        F.min("_first").alias("first_date"), F.max("_last").alias("last_date")
    ).select(F.lit(group_key).alias("group_key"), "members", "with_bars", "first_date", "last_date")
