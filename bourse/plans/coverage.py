"""Coverage of each dataset per symbol and exact table counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.operators import reports
from bourse.plans import layers, news
from bourse.plans.market import latest_chain_count
from bourse.sources.tables import read_landed

DAYS_PER_YEAR = 365.25


def _span(df: DataFrame, dataset: str) -> DataFrame:
    return (df.groupBy("symbol")
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 F.count(F.lit(1)).alias("rows"))
            .withColumn("dataset", F.lit(dataset)))


def data_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per security and dataset with rows: first and last day, rows and span
    in years.  Options report the size of the latest snapshot as rows."""
    securities = read_landed(spark, root, "securities")
    symbols = securities.select(F.col("act_symbol").alias("symbol")).distinct()
    bars = _span(layers.bronze_bars(spark, root).where(F.col("date").isNotNull()), "bars")
    mentions = _span(news.symbol_mentions(spark, root), "news")
    gold = _span(layers.gold_daily_kpis(spark, root), "gold")
    earn = _span(read_landed(spark, root, "earnings_calendar")
                 .select(F.col("act_symbol").alias("symbol"), "date"), "earnings")
    chain = read_landed(spark, root, "option_chain")
    opt_span = _span(chain.select(F.col("act_symbol").alias("symbol"), "date"), "options").drop("rows")
    latest = reports.latest_chain_count(chain, securities).select("symbol", F.col("contracts").alias("rows"))
    options = opt_span.join(latest, "symbol", "inner")
    parts = [bars, mentions, gold, earn, options]
    allrows = reduce(lambda a, b: a.unionByName(b), [p.select("symbol", "dataset", "first_date",
                                                               "last_date", "rows") for p in parts])
    return (allrows.join(symbols, "symbol", "left_semi")
            .select("symbol", "dataset", "first_date", "last_date",
                    F.col("rows").cast("bigint").alias("rows"),
                    (F.datediff("last_date", "first_date") / DAYS_PER_YEAR).alias("span_years")))


# Landed tables and the column that scopes each by symbol (None: unscoped).
COUNTED_TABLES = {
    "day_aggs": "ticker", "splits": "act_symbol", "dividends": "act_symbol",
    "earnings_calendar": "act_symbol", "option_chain": "act_symbol",
    "securities": "act_symbol", "posts": None, "trade_messages": "subscription",
}

# The same counts in plain SQL over views of the landed tables.
TABLE_COUNTS_SQL = """
WITH per_symbol AS (
  SELECT 'day_aggs' AS table_name, upper(ticker) AS symbol, count(*) AS row_count FROM day_aggs GROUP BY 2
  UNION ALL SELECT 'splits', act_symbol, count(*) FROM splits GROUP BY 2
  UNION ALL SELECT 'dividends', act_symbol, count(*) FROM dividends GROUP BY 2
  UNION ALL SELECT 'earnings_calendar', act_symbol, count(*) FROM earnings_calendar GROUP BY 2
  UNION ALL SELECT 'securities', act_symbol, count(*) FROM securities GROUP BY 2
  UNION ALL SELECT 'trade_messages', subscription, count(*) FROM trade_messages GROUP BY 2
  UNION ALL SELECT 'option_chain', s.act_symbol, count(o.act_symbol)
    FROM (SELECT DISTINCT act_symbol FROM securities) s
    LEFT JOIN (SELECT *, max(date) OVER (PARTITION BY act_symbol) AS latest FROM option_chain) o
      ON o.act_symbol = s.act_symbol AND o.date = o.latest
    GROUP BY 2
), totals AS (
  SELECT 'day_aggs' AS table_name, count(*) AS row_count FROM day_aggs
  UNION ALL SELECT 'splits', count(*) FROM splits
  UNION ALL SELECT 'dividends', count(*) FROM dividends
  UNION ALL SELECT 'earnings_calendar', count(*) FROM earnings_calendar
  UNION ALL SELECT 'option_chain', count(*) FROM option_chain
  UNION ALL SELECT 'securities', count(*) FROM securities
  UNION ALL SELECT 'posts', count(*) FROM posts
  UNION ALL SELECT 'trade_messages', count(*) FROM trade_messages
)
SELECT table_name, symbol, CAST(row_count AS BIGINT) AS row_count FROM per_symbol
UNION ALL SELECT table_name, CAST(NULL AS VARCHAR), CAST(row_count AS BIGINT) FROM totals
UNION ALL SELECT CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(sum(row_count) AS BIGINT) FROM totals
"""


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact row counts per table and symbol, table totals (symbol null) and
    a grand total (both null).  Options count each security's latest
    snapshot, 0 without any."""
    per_symbol, totals = [], []
    for table, col in COUNTED_TABLES.items():
        df = read_landed(spark, root, table)
        totals.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(table).alias("table_name"), F.lit(None).cast("string").alias("symbol"),
                              "row_count"))
        if col is None:
            continue
        if table == "option_chain":
            per = latest_chain_count(spark, root).select("symbol", F.col("contracts").alias("row_count"))
        else:
            sym = F.upper(F.col(col)) if table == "day_aggs" else F.col(col)
            per = df.groupBy(sym.alias("symbol")).agg(F.count(F.lit(1)).alias("row_count"))
        per_symbol.append(per.select(F.lit(table).alias("table_name"), "symbol", "row_count"))
    table_total = reduce(lambda a, b: a.unionByName(b), totals)
    grand = table_total.agg(F.sum("row_count").alias("row_count")).select(
        F.lit(None).cast("string").alias("table_name"), F.lit(None).cast("string").alias("symbol"),
        "row_count")
    out = reduce(lambda a, b: a.unionByName(b), per_symbol + [table_total, grand])
    return out.select("table_name", "symbol", F.col("row_count").cast("bigint"))
