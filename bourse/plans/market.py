"""Split adjustment, panels, indicators, the carpet and per-symbol reports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.operators import carpet, indicators, reports, returns, splits
from bourse.plans.layers import bronze_bars
from bourse.plans.updates import stored_bars
from bourse.sources.tables import read_landed

AS_OF = _dt.date(2025, 12, 31)
LOOKBACK_DAYS = 400
DEFAULT_GROUP = "core"


def split_events(spark: SparkSession, root: str, aliases=None, within_days: int | None = None) -> DataFrame:
    """Clean split filings, snapped to the session where prices change."""
    return splits.split_events(bronze_bars(spark, root), read_landed(spark, root, "splits"), aliases, within_days)


def split_adjusted_bars(spark: SparkSession, root: str, aliases=None, within_days: int | None = None) -> DataFrame:
    bars = bronze_bars(spark, root)
    events = splits.split_events(bars, read_landed(spark, root, "splits"), aliases, within_days)
    return splits.adjust_for_splits(bars, events)


def total_return_bars(spark: SparkSession, root: str) -> DataFrame:
    """Daily closes adjusted for splits and dividends."""
    return returns.total_return_bars(split_adjusted_bars(spark, root), read_landed(spark, root, "dividends"))


def earnings_reaction(spark: SparkSession, root: str) -> DataFrame:
    """How far each earnings report moved the price."""
    return returns.earnings_reaction(split_adjusted_bars(spark, root), read_landed(spark, root, "earnings_calendar"))


def return_correlations(spark: SparkSession, root: str, group_key: str = DEFAULT_GROUP,
                        start: _dt.date | None = None, end: _dt.date | None = None) -> DataFrame:
    """How closely the members of a symbol group move together."""
    return returns.return_correlations(split_adjusted_bars(spark, root), universe_members(spark, root, group_key), start, end)


def price_panel(spark: SparkSession, root: str, symbols: list[str] | None = None,
                as_of: _dt.date = AS_OF, lookback_days: int = LOOKBACK_DAYS,
                start: _dt.date | None = None, end: _dt.date | None = None,
                members: DataFrame | None = None) -> DataFrame:
    """Adjusted bars with a close, of the listed symbols or of a group's members."""
    bars = bronze_bars(spark, root)
    if members is not None:
        bars = bars.join(members.select("symbol"), "symbol", "left_semi")
    events = splits.split_events(bars, read_landed(spark, root, "splits"))
    # A bar's factor depends only on the splits after it, so the panel's
    # symbol and date filters apply to the bars before the adjustment.
    wanted = indicators.price_panel(bars, symbols, as_of, lookback_days, start, end)
    return indicators.price_panel(splits.adjust_for_splits(wanted, events), symbols, as_of,
                                  lookback_days, start, end)


def stored_price_panel(spark: SparkSession, lake: str, filings: DataFrame, symbols: list[str] | None = None,
                       as_of: _dt.date = AS_OF, lookback_days: int = LOOKBACK_DAYS,
                       start: _dt.date | None = None, end: _dt.date | None = None) -> DataFrame:
    """:func:`price_panel` from the stored bars of a lake, of which only the panel's years
    are read, and all years of the symbols that have split ``filings``."""
    since = start or (None if end else as_of - _dt.timedelta(days=lookback_days))
    until = end or (None if start else as_of)
    events = splits.split_events(stored_bars(spark, lake), filings)
    wanted = indicators.price_panel(stored_bars(spark, lake, since, until), symbols, start=since, end=until)
    adjusted = splits.adjust_for_splits(wanted.withColumn("adj_close", F.col("close")), events)
    return indicators.price_panel(adjusted, start=since, end=until)


def full_panel(spark: SparkSession, root: str) -> DataFrame:
    """Adjusted bars with a close for all symbols over the whole span."""
    return indicators.price_panel(split_adjusted_bars(spark, root))


def technical_indicators(spark: SparkSession, root: str, period: str = "5D") -> DataFrame:
    return indicators.technical_indicators(full_panel(spark, root), period)


def universe_members(spark: SparkSession, root: str, group_key: str = DEFAULT_GROUP) -> DataFrame:
    return carpet.universe_members(read_landed(spark, root, "universe_groups"), group_key)


def universe_groups_list(spark: SparkSession, root: str) -> DataFrame:
    return carpet.universe_groups_list(read_landed(spark, root, "universe_groups"))


def market_carpet(spark: SparkSession, root: str, group_key: str = DEFAULT_GROUP,
                  measure: str = "performance", period: str = "5D", size_mode: str = "equal",
                  as_of: _dt.date = AS_OF, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    members = universe_members(spark, root, group_key)
    panel = price_panel(spark, root, None, as_of, lookback_days, members=members)
    return carpet.market_carpet(members, panel, measure, period, size_mode)


def sector_summary(spark: SparkSession, root: str) -> DataFrame:
    return carpet.sector_summary(market_carpet(spark, root))


def carpet_coverage(spark: SparkSession, root: str, group_key: str = DEFAULT_GROUP,
                    as_of: _dt.date = AS_OF, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    members = universe_members(spark, root, group_key)
    panel = price_panel(spark, root, None, as_of, lookback_days, members=members)
    return carpet.carpet_coverage(members, panel, group_key)


def yearly_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.yearly_summary(full_panel(spark, root))


def monthly_bars(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_bars(split_adjusted_bars(spark, root))


def period_summary(spark: SparkSession, root: str, start: _dt.date | None = None,
                   end: _dt.date | None = None) -> DataFrame:
    return reports.period_summary(full_panel(spark, root), start, end)


def trailing_year_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.trailing_year_trend(full_panel(spark, root))


def recent_dividends(spark: SparkSession, root: str, limit: int = 6) -> DataFrame:
    return reports.recent_dividends(read_landed(spark, root, "dividends"), limit)


def recent_earnings(spark: SparkSession, root: str, limit: int = 8) -> DataFrame:
    return reports.recent_earnings(read_landed(spark, root, "earnings_calendar"), limit)


def latest_chain_count(spark: SparkSession, root: str) -> DataFrame:
    return reports.latest_chain_count(read_landed(spark, root, "option_chain"),
                                      read_landed(spark, root, "securities"))


def symbol_name(spark: SparkSession, root: str) -> DataFrame:
    return reports.symbol_names(bronze_bars(spark, root), read_landed(spark, root, "securities"))


# The same reports in plain SQL over views of the landed tables, as an
# independent statement of what they return.
RECENT_DIVIDENDS_SQL = """
SELECT symbol, CAST(position AS INTEGER) AS position, ex_date, amount FROM (
  SELECT act_symbol AS symbol, ex_date, amount,
         row_number() OVER (PARTITION BY act_symbol ORDER BY ex_date DESC) AS position
  FROM dividends
) WHERE position <= 6
"""

RECENT_EARNINGS_SQL = """
SELECT symbol, CAST(position AS INTEGER) AS position, date, moment FROM (
  SELECT act_symbol AS symbol, date, "when" AS moment,
         row_number() OVER (PARTITION BY act_symbol ORDER BY date DESC) AS position
  FROM earnings_calendar
) WHERE position <= 8
"""

LATEST_CHAIN_COUNT_SQL = """
WITH latest AS (
  SELECT act_symbol, max(date) AS latest_date FROM option_chain GROUP BY act_symbol
), counted AS (
  SELECT l.act_symbol, l.latest_date, count(*) AS contracts
  FROM latest l JOIN option_chain o ON o.act_symbol = l.act_symbol AND o.date = l.latest_date
  GROUP BY l.act_symbol, l.latest_date
)
SELECT s.act_symbol AS symbol, c.latest_date, CAST(coalesce(c.contracts, 0) AS BIGINT) AS contracts
FROM (SELECT DISTINCT act_symbol FROM securities) s LEFT JOIN counted c ON c.act_symbol = s.act_symbol
"""

SYMBOL_NAME_SQL = """
SELECT b.symbol, coalesce(s.security_name, b.symbol) AS name
FROM (SELECT DISTINCT upper(trim(ticker)) AS symbol FROM day_aggs WHERE window_start IS NOT NULL) b
LEFT JOIN securities s ON s.act_symbol = b.symbol
"""

# Weekdays of 2023-01-02 .. 2025-12-31 without a bar, per symbol with bars.
MISSING_BAR_DAYS_SQL = """
WITH bars AS (
  SELECT DISTINCT upper(trim(ticker)) AS symbol,
         DATE '1970-01-01' + CAST(floor(window_start / 86400000000000) AS INTEGER) AS date
  FROM day_aggs WHERE window_start IS NOT NULL
), grid AS (
  SELECT symbol, CAST(unnest(generate_series(DATE '2023-01-02', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS date
  FROM (SELECT DISTINCT symbol FROM bars)
)
SELECT g.symbol, g.date FROM grid g
WHERE isodow(g.date) <= 5
  AND NOT EXISTS (SELECT 1 FROM bars b WHERE b.symbol = g.symbol AND b.date = g.date)
"""


MISSING_DAYS_RANGE = (_dt.date(2023, 1, 2), _dt.date(2025, 12, 31))


def missing_bar_days(spark: SparkSession, root: str, start: _dt.date = MISSING_DAYS_RANGE[0],
                     end: _dt.date = MISSING_DAYS_RANGE[1]) -> DataFrame:
    """Weekdays in [start, end] without a landed bar, per symbol."""
    from bourse.operators.bars import missing_bar_days as _missing
    return _missing(bronze_bars(spark, root), start, end)
