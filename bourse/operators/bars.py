"""Silver bars, bar upserts and gaps in landed days."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse import schemas
from bourse.sources.flat_files import latest_per_key


def silver_bars(bronze: DataFrame) -> DataFrame:
    """Flag null closes and inconsistent OHLC; bad rows are kept.

    A comparison with null counts as false, and open is not checked.
    """
    invalid = (F.coalesce(F.col("high") < F.col("low"), F.lit(False))
               | F.coalesce(F.col("close") > F.col("high"), F.lit(False))
               | F.coalesce(F.col("close") < F.col("low"), F.lit(False)))
    return (bronze
            .withColumn("is_null_price", F.col("close").isNull())
            .withColumn("is_invalid_ohlc", invalid)
            .withColumn("quality_score",
                        F.when(~F.col("is_null_price") & ~F.col("is_invalid_ohlc"), 1.0)
                        .otherwise(0.0))
            .select(*schemas.BAR_COLUMNS, "is_null_price", "is_invalid_ohlc", "quality_score"))


def upsert_bars(existing: DataFrame, incoming: DataFrame,
                keys: tuple[str, ...] = ("symbol", "date")) -> DataFrame:
    """Existing rows plus incoming rows, the incoming version winning per key.

    Both sides must already hold one row per key.  Extra columns (such as
    lineage stamps) travel with their row.  The result does not depend on
    partitioning, and replaying the same incoming rows gives the same table.
    """
    cols = list(dict.fromkeys(existing.columns + incoming.columns))
    tagged = (existing.withColumn("_rank", F.lit(0))
              .unionByName(incoming.withColumn("_rank", F.lit(1)), allowMissingColumns=True))
    values = [c for c in cols if c not in keys]
    return latest_per_key(tagged, list(keys), ["_rank"], values).select(*cols)


def source_differences(flat: DataFrame, rest: DataFrame) -> DataFrame:
    """Days on which two sources of bars disagree or one of them has none, for symbols
    that both have.  Neither counts as the right one.

    Prices have four decimals, so those closer than half the last one are equal; a
    null equals only another null."""
    prices = ("open", "high", "low", "close")
    sides = {"flat": (flat, rest), "rest": (rest, flat)}
    kept = [bars.where(F.col("date").isNotNull()).join(other.select("symbol").distinct(), "symbol", "left_semi")
            .select("symbol", "date", F.struct(*prices, "volume").alias(f"_{name}")) for name, (bars, other) in sides.items()]

    def differs(field: str):
        ours, theirs = F.col(f"_flat.{field}"), F.col(f"_rest.{field}")
        apart = F.abs(ours - theirs) > 0.00005 if field in prices else ours != theirs
        return F.when(F.coalesce(apart, ours.isNull() != theirs.isNull()), F.lit(field))

    missing = F.when(F.col("_rest").isNull(), "missing_in_rest").when(F.col("_flat").isNull(), "missing_in_flat_files")
    fields = F.when(missing.isNull(), F.array_compact(F.array(*map(differs, (*prices, "volume"))))).otherwise(F.array().cast("array<string>"))
    return (kept[0].join(kept[1], ["symbol", "date"], "full")
            .select("symbol", "date", F.coalesce(missing, F.lit("differs")).alias("finding"), fields.alias("fields"),
                    F.col("_flat.close").alias("flat_close"), F.col("_rest.close").alias("rest_close"))
            .where((F.col("finding") != "differs") | (F.size("fields") > 0)))


def missing_bar_days(bars: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Weekdays in [start, end] for which a symbol has no bar; holidays count
    as missing and a bar with a null close still counts as landed.

    Each symbol expands its own weekday sequence (no cross join), and the
    anti join is an equi join on (symbol, date)."""
    grid = (bars.select("symbol").distinct()
            .select("symbol", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"))
            .where(F.weekday("date") < 5))
    have = (bars.where(F.col("date").between(F.lit(start), F.lit(end)))
            .select("symbol", "date").distinct())
    return grid.join(have, ["symbol", "date"], "left_anti")
