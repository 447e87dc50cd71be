"""Per-symbol summaries over bars and reference data."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bourse.functions.numeric import ratio_change_pct


def yearly_summary(panel: DataFrame) -> DataFrame:
    """Per symbol and calendar year: first-to-last close change, extremes,
    mean volume and sessions."""
    return (panel.groupBy("symbol", F.year("date").alias("year"))
            .agg(F.min_by("close", "date").alias("_first"), F.max_by("close", "date").alias("_last"),
                 F.max("high").alias("high_max"), F.min("low").alias("low_min"),
                 F.avg("volume").alias("avg_volume"), F.count(F.lit(1)).alias("sessions"))
            .select("symbol", F.col("year").cast("int").alias("year"),
                    ratio_change_pct(F.col("_last"), F.col("_first")).alias("change_pct"),
                    "high_max", "low_min", "avg_volume", "sessions"))


def monthly_bars(bars: DataFrame) -> DataFrame:
    """One row per symbol and calendar month from its first to its last bar
    month: month-end date, last non-null close and total volume (0 and a null
    close for months without bars)."""
    dated = bars.where(F.col("date").isNotNull()).withColumn("month_end", F.last_day("date"))
    months = (dated.groupBy("symbol", "month_end")
              .agg(F.max_by("close", F.when(F.col("close").isNotNull(), F.col("date"))).alias("close"),
                   F.sum("volume").alias("volume")))
    span = dated.groupBy("symbol").agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    calendar = span.select(
        "symbol",
        F.explode(F.sequence(F.trunc("_lo", "month"), F.trunc("_hi", "month"),
                             F.expr("interval 1 month"))).alias("_m")
    ).select("symbol", F.last_day("_m").alias("month_end"))
    return (calendar.join(months, ["symbol", "month_end"], "left")
            .select("symbol", "month_end", F.col("close").cast("double").alias("close"),
                    F.coalesce(F.col("volume").cast("double"), F.lit(0.0)).alias("volume")))


def period_summary(panel: DataFrame, start: _dt.date | None = None,
                   end: _dt.date | None = None) -> DataFrame:
    """Per symbol over [start, end]: dates, last close, change and sessions."""
    df = panel
    if start is not None:
        df = df.where(F.col("date") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("date") <= F.lit(end))
    return (df.groupBy("symbol")
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 F.max_by("close", "date").alias("last_close"),
                 F.min_by("close", "date").alias("_first"),
                 F.count(F.lit(1)).alias("sessions"))
            .select("symbol", "first_date", "last_date", "last_close",
                    ratio_change_pct(F.col("last_close"), F.col("_first")).alias("change_pct"),
                    "sessions"))


def trailing_year_trend(panel: DataFrame, months: int = 12) -> DataFrame:
    """Per symbol: bars within ``months`` calendar months of its own last date
    and whether the last close is at or above the first."""
    w = Window.partitionBy("symbol")
    windowed = (panel.withColumn("_last", F.max("date").over(w))
                .withColumn("window_start", F.add_months("_last", -months))
                .where(F.col("date") >= F.col("window_start")))
    return (windowed.groupBy("symbol", "window_start")
            .agg(F.max("date").alias("last_date"),
                 F.min_by("close", "date").alias("first_close"),
                 F.max_by("close", "date").alias("last_close"),
                 F.count(F.lit(1)).alias("sessions"))
            .withColumn("rising", F.col("last_close") >= F.col("first_close"))
            .select("symbol", "window_start", "last_date", "first_close", "last_close",
                    "sessions", "rising"))


def latest_rows(df: DataFrame, key: str, order_col: str, limit: int) -> DataFrame:
    """Per key, the ``limit`` rows with the latest ``order_col`` (descending),
    numbered 1..limit; repeated rows take separate places.  The rank filter is
    planned as a partial top-k ahead of the shuffle."""
    w = Window.partitionBy(key).orderBy(F.col(order_col).desc_nulls_last(), *[
        F.col(c) for c in df.columns if c not in (key, order_col)])
    return (df.withColumn("position", F.row_number().over(w).cast("int"))
            .where(F.col("position") <= limit))


def recent_dividends(dividends: DataFrame, limit: int = 6) -> DataFrame:
    ranked = latest_rows(dividends.select(F.col("act_symbol").alias("symbol"), "ex_date", "amount"),
                         "symbol", "ex_date", limit)
    return ranked.select("symbol", "position", "ex_date", "amount")


def recent_earnings(earnings: DataFrame, limit: int = 8) -> DataFrame:
    ranked = latest_rows(earnings.select(F.col("act_symbol").alias("symbol"), "date",
                                         F.col("when").alias("moment")),
                         "symbol", "date", limit)
    return ranked.select("symbol", "position", "date", "moment")


def latest_chain_count(option_chain: DataFrame, securities: DataFrame) -> DataFrame:
    """Per security: its latest option snapshot date and the contracts on it
    (0 when none).  Counting per (symbol, date) first keeps the shuffle to one
    row per snapshot."""
    per_day = option_chain.groupBy("act_symbol", "date").agg(F.count(F.lit(1)).alias("_n"))
    latest = (per_day.groupBy("act_symbol")
              .agg(F.max("date").alias("latest_date"), F.max_by("_n", "date").alias("contracts")))
    return (securities.select("act_symbol").distinct()
            .join(latest, "act_symbol", "left")
            .select(F.col("act_symbol").alias("symbol"), "latest_date",
                    F.coalesce("contracts", F.lit(0)).cast("bigint").alias("contracts")))


def symbol_names(bars: DataFrame, securities: DataFrame) -> DataFrame:
    """Display name per symbol with bars: security name, else the symbol."""
    names = securities.select(F.col("act_symbol").alias("symbol"), "security_name")
    return (bars.select("symbol").distinct().join(names, "symbol", "left")
            .select("symbol", F.coalesce("security_name", "symbol").alias("name")))
