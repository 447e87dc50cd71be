"""Every table job on the folder of odd rows (nulls, repeated rows and
repeated keys): it runs, and its result holds one row per key."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from bourse.plans import coverage, layers, market, news
from bourse.streaming import jobs as stream_jobs

# job -> the columns that identify one result row
KEYED = {
    "bronze_bars": (layers.bronze_bars, ["symbol", "date"]),
    "bronze_bars_rest": (layers.bronze_bars_rest, ["symbol", "date"]),
    "bronze_news": (layers.bronze_news, ["date", "headline"]),
    "silver_bars": (layers.silver_bars, ["symbol", "date"]),
    "silver_news": (layers.silver_news, ["date", "headline"]),
    "daily_news_kpis": (layers.daily_news_kpis, ["date"]),
    "gold_daily_kpis": (layers.gold_daily_kpis, ["symbol", "date"]),
    "split_events": (market.split_events, ["symbol", "ratio"]),
    "split_adjusted_bars": (market.split_adjusted_bars, ["symbol", "date"]),
    "technical_indicators": (market.technical_indicators, ["symbol", "date"]),
    "universe_groups_list": (market.universe_groups_list, ["group_key"]),
    "yearly_summary": (market.yearly_summary, ["symbol", "year"]),
    "monthly_bars": (market.monthly_bars, ["symbol", "month_end"]),
    "period_summary": (market.period_summary, ["symbol"]),
    "trailing_year_trend": (market.trailing_year_trend, ["symbol"]),
    "recent_dividends": (market.recent_dividends, ["symbol", "position"]),
    "recent_earnings": (market.recent_earnings, ["symbol", "position"]),
    "latest_chain_count": (market.latest_chain_count, ["symbol"]),
    "symbol_name": (market.symbol_name, ["symbol"]),
    "symbol_mentions": (news.symbol_mentions, ["symbol", "date", "headline"]),
    "sentiment_distribution": (news.sentiment_distribution, ["symbol", "sentiment"]),
    "mention_intensity": (news.mention_intensity, ["symbol", "date"]),
    "date_bounds": (news.date_bounds, ["dataset"]),
    "data_coverage": (coverage.data_coverage, ["symbol", "dataset"]),
    "table_counts": (coverage.table_counts, ["table_name", "symbol"]),
    "trades_flatten": (stream_jobs.trades_flatten, ["msg_offset", "pos"]),
}


@pytest.mark.parametrize("name", sorted(KEYED))
def test_job_gives_one_row_per_key_on_odd_rows(spark, data_dir, name):
    job, key = KEYED[name]
    df = job(spark, os.path.join(data_dir, "odd"))
    total = df.count()
    distinct = df.select(*key).distinct().count()
    assert total == distinct
    nulls = df.where(F.greatest(*[F.col(k).isNull() for k in key]) if len(key) > 1
                     else F.col(key[0]).isNull()).count()
    if name != "table_counts":
        assert nulls == 0
