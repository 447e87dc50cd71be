"""Price panels and technical indicators counted in sessions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Period keys in sessions; an unknown key means one session.
PERIOD_SESSIONS = {"1D": 1, "5D": 5, "1M": 21, "3M": 63, "6M": 126, "1Y": 252}
RSI_SESSIONS = 14


def period_sessions(period: str) -> int:
    return PERIOD_SESSIONS.get(period, 1)


def price_panel(adjusted: DataFrame, symbols: list[str] | None = None,
                as_of: _dt.date | None = None, lookback_days: int = 400,
                start: _dt.date | None = None, end: _dt.date | None = None) -> DataFrame:
    """Split-adjusted bars with a close, for the listed symbols (all when
    None) over [start, end] or [as_of - lookback_days, as_of]."""
    df = adjusted.where(F.col("date").isNotNull() & F.col("close").isNotNull())
    if symbols is not None:
        wanted = sorted({s.strip().upper() for s in symbols})
        df = df.where(F.col("symbol").isin(wanted))
    if start is not None or end is not None:
        if start is not None:
            df = df.where(F.col("date") >= F.lit(start))
        if end is not None:
            df = df.where(F.col("date") <= F.lit(end))
    elif as_of is not None:
        df = df.where(F.col("date").between(F.date_sub(F.lit(as_of), lookback_days), F.lit(as_of)))
    return df.select("symbol", "date", "open", "high", "low", "close", "volume")


def _rsi(change: Column, w: Window, n_rows: Column) -> Column:
    frame = w.rowsBetween(-(RSI_SESSIONS - 1), 0)
    gain = F.avg(F.greatest(change, F.lit(0.0))).over(frame)
    loss = F.avg(F.greatest(-change, F.lit(0.0))).over(frame)
    value = F.when(loss == 0, F.lit(100.0)).otherwise(100.0 - 100.0 / (1.0 + gain / loss))
    return F.when(n_rows >= RSI_SESSIONS + 1, value)


def technical_indicators(panel: DataFrame, period: str = "5D") -> DataFrame:
    """Per symbol and session: period performance, 14-session simple RSI,
    RSI change over the period and rises minus falls over the period."""
    n = period_sessions(period)
    w = Window.partitionBy("symbol").orderBy("date")
    base = F.lag("close", n).over(w)
    change = F.col("close") - F.lag("close").over(w)
    out = (panel.select("symbol", "date", "close")
           .withColumn("_rn", F.row_number().over(w))
           .withColumn("_chg", change)
           .withColumn("performance_pct", F.when(base != 0, (F.col("close") / base - 1.0) * 100.0))
           .withColumn("rsi", _rsi(F.col("_chg"), w, F.col("_rn"))))
    rsi_change = (F.lit(None).cast("double") if n == 1
                  else F.col("rsi") - F.lag("rsi", n).over(w))
    updown = F.sum(F.signum("_chg")).over(w.rowsBetween(1 - n, 0))
    return (out.withColumn("rsi_change", rsi_change)
            .withColumn("up_minus_down", F.when(F.col("_rn") > 1, updown).cast("int"))
            .select("symbol", "date", "close", "performance_pct", "rsi", "rsi_change",
                    "up_minus_down"))
