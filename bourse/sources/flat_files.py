"""Vendor daily flat files and paged REST responses landed as bronze bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse import schemas
from bourse.functions.numeric import epoch_ms_to_date, epoch_ns_to_date, nan_to_null, truncate_to_long

ACCEPTED_PAGE_STATUS = ["OK", "DELAYED"]


def normalise_symbol(col) -> "F.Column":
    return F.upper(F.trim(col))


def day_agg_rows(day_aggs: DataFrame) -> DataFrame:
    """Flat-file rows keyed by (symbol, date), values cleaned, not deduplicated.

    Keeps ``landed_at`` and ``source_file`` so that callers can pick a winner.
    """
    return (
        day_aggs
        .where(F.col("window_start").isNotNull())
        .select(
            normalise_symbol(F.col("ticker")).alias("symbol"),
            epoch_ns_to_date(F.col("window_start")).alias("date"),
            nan_to_null(F.col("open")).alias("open"),
            nan_to_null(F.col("high")).alias("high"),
            nan_to_null(F.col("low")).alias("low"),
            nan_to_null(F.col("close")).alias("close"),
            truncate_to_long(F.col("volume")).alias("volume"),
            F.col("landed_at"), F.col("source_file"), F.col("ticker"),
        )
    )


def latest_per_key(rows: DataFrame, keys: list[str], order: list[str],
                   values: list[str]) -> DataFrame:
    """One row per key: the one with the greatest ``order`` tuple.

    ``max_by`` is an ordinary aggregate, so Spark combines map-side before the
    shuffle; a hot key does not pile its raw rows onto one task.
    """
    winner = F.max_by(F.struct(*values), F.struct(*order))
    return rows.groupBy(*keys).agg(winner.alias("_w")).select(*keys, *[F.col(f"_w.{v}").alias(v) for v in values])


# What orders the versions of a bar.  Values themselves close the ordering so
# that the winner is deterministic even if two raw tickers normalise to one
# symbol inside a file.
BAR_VERSION = ["landed_at", "source_file", "ticker", "open", "high", "low", "close", "volume"]


def versioned_bars(day_aggs: DataFrame) -> DataFrame:
    """One bronze bar per (symbol, date) with the columns that say how recent it
    is; the latest landed file wins, then the greater file name.  Prices stay
    unadjusted; adj_close = close."""
    best = latest_per_key(day_agg_rows(day_aggs), ["symbol", "date"], BAR_VERSION, BAR_VERSION)
    return (best.withColumn("adj_close", F.col("close"))
            .select(*schemas.BAR_COLUMNS, "landed_at", "source_file", "ticker"))


def bronze_bars_from_day_aggs(day_aggs: DataFrame) -> DataFrame:
    """The bronze bars alone."""
    return versioned_bars(day_aggs).select(*schemas.BAR_COLUMNS)


def parse_bar_pages(bar_pages: DataFrame) -> DataFrame:
    """Parse page bodies against the declared JSON schema."""
    return bar_pages.withColumn("_body", F.from_json("body", schemas.REST_PAGE_BODY))


def page_accepted(status) -> "F.Column":
    return status.isNull() | status.isin(*ACCEPTED_PAGE_STATUS)


def readable_page() -> "F.Column":
    """Whether a body is one whole JSON object."""
    return F.coalesce(F.try_variant_get(F.try_parse_json("body"), "$", "map<string, variant>").isNotNull(), F.lit(False))


def rejected_pages(bar_pages: DataFrame) -> DataFrame:
    """Pages that can't be read as a JSON object, or whose status is neither
    absent, OK nor DELAYED, with the days that each leaves without a bar."""
    keys = ["request_id", "page_no"]
    parsed = parse_bar_pages(bar_pages).withColumn("_readable", readable_page())
    rejected = (parsed.where(~F.col("_readable") | ~page_accepted(F.col("_body.status")))
                .select(*keys, normalise_symbol(F.col("ticker")).alias("symbol"),
                        F.when(F.col("_readable"), F.col("_body.status")).alias("status"),
                        F.when(F.col("_readable"), F.col("_body.results")).alias("_results"))
                .dropDuplicates(keys))
    days = rejected.select(*keys, "symbol", "status", F.coalesce(F.size("_results"), F.lit(0)).alias("_bars"),
                           F.explode_outer(F.array_distinct(F.transform(
                               "_results", lambda r: epoch_ms_to_date(r["t"])))).alias("date"))
    landed = bronze_bars_from_pages(bar_pages).select("symbol", "date", F.lit(True).alias("_landed"))
    return (days.join(landed, ["symbol", "date"], "left").groupBy(*keys, "symbol", "status")
            .agg(F.greatest(F.max("_bars"), F.lit(0)).cast("bigint").alias("bars"),
                 F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 F.count_if(F.col("date").isNotNull() & F.col("_landed").isNull()).alias("missing_days")))


def bronze_bars_from_pages(bar_pages: DataFrame) -> DataFrame:
    """Flatten accepted pages to daily bars; the highest page_no wins a date."""
    parsed = parse_bar_pages(bar_pages).where(readable_page() & page_accepted(F.col("_body.status")))
    flat = parsed.select(
        normalise_symbol(F.col("ticker")).alias("symbol"),
        F.col("page_no"), F.col("request_id"),
        F.posexplode(F.col("_body.results")).alias("pos", "r"),
    )
    rows = flat.select(
        "symbol", "page_no", "request_id", "pos",
        epoch_ms_to_date(F.col("r.t")).alias("date"),
        F.col("r.o").alias("open"), F.col("r.h").alias("high"),
        F.col("r.l").alias("low"), F.col("r.c").alias("close"),
        truncate_to_long(F.col("r.v")).alias("volume"),
    ).where(F.col("date").isNotNull())
    best = latest_per_key(rows, ["symbol", "date"], ["page_no", "request_id", "pos"],
                          ["open", "high", "low", "close", "volume"])
    return (best.withColumn("adj_close", F.col("close"))
            .select(*schemas.BAR_COLUMNS).orderBy("symbol", "date"))


# One bronze bar per (symbol, UTC day of window_start) from the flat-file
# rows, latest landing winning, in plain SQL over a ``day_aggs`` view; used
# as an independent statement of the rule above.
BRONZE_BARS_SQL = """
WITH rows AS (
  SELECT upper(trim(ticker)) AS symbol,
         DATE '1970-01-01' + CAST(floor(window_start / 86400000000000) AS INTEGER) AS date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(volume) THEN NULL ELSE CAST(trunc(volume) AS BIGINT) END AS volume,
         landed_at, source_file, ticker
  FROM day_aggs
  WHERE window_start IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY symbol, date
           ORDER BY landed_at DESC NULLS LAST, source_file DESC NULLS LAST, ticker DESC NULLS LAST,
                    open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
                    close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
  FROM rows
)
SELECT symbol, date, open, high, low, close, volume, close AS adj_close
FROM ranked WHERE rn = 1
"""
