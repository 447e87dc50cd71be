"""Declared schemas of the landed tables and of the layer tables."""

from pyspark.sql import types as T

S, D, L, I, B = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType()
DT, TS = T.DateType(), T.TimestampType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Landed inputs, as they arrive from the vendors and fetchers.
DAY_AGGS = _struct(("source_file", S), ("ticker", S), ("volume", D), ("open", D),
                   ("close", D), ("high", D), ("low", D), ("window_start", L),
                   ("transactions", L), ("landed_at", TS))
BAR_PAGES = _struct(("request_id", S), ("ticker", S), ("page_no", I), ("body", S))
SPLITS = _struct(("act_symbol", S), ("ex_date", S), ("to_factor", D), ("for_factor", D))
SECURITIES = _struct(("act_symbol", S), ("security_name", S), ("listing_exchange", S),
                     ("is_etf", B), ("last_seen", DT))
UNIVERSE_MEMBER = _struct(("symbol", S), ("name", S), ("sector", S), ("market_cap_b", D))
UNIVERSE_GROUPS = T.StructType([
    T.StructField("group_key", S), T.StructField("label", S),
    T.StructField("symbols", T.ArrayType(UNIVERSE_MEMBER)),
])
DIVIDENDS = _struct(("act_symbol", S), ("ex_date", DT), ("amount", D))
EARNINGS_CALENDAR = _struct(("act_symbol", S), ("date", DT), ("when", S))
OPTION_CHAIN = _struct(("date", DT), ("act_symbol", S), ("expiration", DT), ("strike", D),
                       ("call_put", S), ("bid", D), ("ask", D), ("vol", D), ("delta", D),
                       ("gamma", D), ("theta", D), ("vega", D), ("rho", D))
POSTS = _struct(("post_id", S), ("subreddit", S), ("created_utc", L), ("title", S),
                ("fetched_day", DT), ("fetch_seq", L))
TOP_COLUMNS = [f"top{i}" for i in range(1, 26)]
NEWS_DIGESTS = _struct(("digest_date", S), ("label", L), *[(c, S) for c in TOP_COLUMNS])
TRADE_MESSAGES = _struct(("msg_offset", L), ("subscription", S), ("received_at", TS),
                         ("message", S))

LANDED = {
    "day_aggs": DAY_AGGS, "bar_pages": BAR_PAGES, "splits": SPLITS,
    "securities": SECURITIES, "universe_groups": UNIVERSE_GROUPS,
    "dividends": DIVIDENDS, "earnings_calendar": EARNINGS_CALENDAR,
    "option_chain": OPTION_CHAIN, "posts": POSTS, "news_digests": NEWS_DIGESTS,
    "trade_messages": TRADE_MESSAGES,
}

# JSON payloads.
REST_PAGE_BODY = T.StructType([
    T.StructField("status", S),
    T.StructField("ticker", S),
    T.StructField("results", T.ArrayType(_struct(
        ("t", L), ("o", D), ("h", D), ("l", D), ("c", D), ("v", D), ("vw", D), ("n", L)))),
    T.StructField("next_url", S),
])
TRADE_MESSAGE_BODY = T.StructType([
    T.StructField("type", S),
    T.StructField("data", T.ArrayType(_struct(("p", D), ("v", D), ("t", L), ("s", S)))),
])

# Layer tables (business columns; lineage columns are added on write).
BARS = _struct(("symbol", S), ("date", DT), ("open", D), ("high", D), ("low", D),
               ("close", D), ("volume", L), ("adj_close", D))
BAR_COLUMNS = [f.name for f in BARS.fields]
# Which row of which vendor file a stored bar comes from.
VENDOR_VERSION = _struct(("landed_at", TS), ("source_file", S), ("ticker", S), ("open", D), ("high", D),
                         ("low", D), ("close", D), ("volume", L))
GOLD_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "volume",
                "daily_return_pct", "volatility_5d", "news_count", "avg_headline_length",
                "finance_news_ratio", "market_direction", "computed_at"]
