"""Gold daily market KPIs per symbol."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bourse import schemas
from bourse.functions.numeric import pct_change
from bourse.operators.news import daily_news_kpis

# A day's move is UP or DOWN beyond this many percent, else FLAT.
DIRECTION_THRESHOLD_PCT = 0.1
# Sessions that volatility_5d looks at, the own one included.
VOLATILITY_SESSIONS = 5


def by_symbol(order: str = "date") -> Window:
    """Per-symbol time order.  Daily bars hold one row per symbol and day, so a
    symbol's partition is bounded by the number of sessions, however many
    symbols there are."""
    return Window.partitionBy("symbol").orderBy(order)


def market_direction(ret: Column, threshold: float = DIRECTION_THRESHOLD_PCT) -> Column:
    return (F.when(ret > threshold, F.lit("UP"))
            .when(ret < -threshold, F.lit("DOWN"))
            .otherwise(F.lit("FLAT")))


def with_returns(bars: DataFrame) -> DataFrame:
    """daily_return_pct and 5-session close volatility over the given rows."""
    w = by_symbol()
    return (bars
            .withColumn("daily_return_pct", pct_change(F.col("close"), F.lag("close").over(w)))
            .withColumn("volatility_5d", F.stddev_samp("close").over(w.rowsBetween(1 - VOLATILITY_SESSIONS, 0))))


def valid_bar() -> Column:
    return (F.col("quality_score") == 1.0) & F.col("date").isNotNull()


def with_news(rows: DataFrame, silver_news: DataFrame) -> DataFrame:
    """Rows with the news figures of their date, zeros where it has no news.

    News is aggregated first, to one row per calendar day."""
    news = daily_news_kpis(silver_news)
    return rows.drop(*news.columns[1:]).join(news, "date", "left").withColumns({
        "news_count": F.coalesce("news_count", F.lit(0)).cast("int"),
        "avg_headline_length": F.round(F.coalesce("avg_headline_length", F.lit(0.0)), 2),
        "finance_news_ratio": F.round(F.coalesce("finance_news_ratio", F.lit(0.0)), 4)})


def gold_daily_kpis(silver_bars: DataFrame, silver_news: DataFrame) -> DataFrame:
    """Valid bars with return, volatility, news features and direction.

    Only score-1 bars with a date enter the windows.  News on dates without a
    bar is dropped.
    """
    bars = silver_bars.where(valid_bar())
    kpi = with_returns(bars.select("symbol", "date", "open", "high", "low", "close", "volume"))
    return with_news(kpi, silver_news).withColumns({
        "volume": F.col("volume").cast("bigint"),
        "market_direction": market_direction(F.col("daily_return_pct")),
        "daily_return_pct": F.round("daily_return_pct", 4),
        "volatility_5d": F.round("volatility_5d", 4),
        "computed_at": F.current_timestamp(),
    }).select(*schemas.GOLD_COLUMNS)
