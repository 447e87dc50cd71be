"""Text expressions: white space, wrappers, keyword lexicons, sentiment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.isspace sees it: \s in Unicode mode
# (tab, non-breaking and other spaces) plus the separators U+001C..U+001F.
WHITE_SPACE = r"[\s\x{1c}-\x{1f}]"
_WS_RUN = rf"(?U){WHITE_SPACE}+"
_WS_EDGES = rf"(?U)^{WHITE_SPACE}+|{WHITE_SPACE}+$"

# Finance terms; a headline is finance news when its lower-cased text
# contains any of them as a substring.
FINANCE_KEYWORDS = [
    "stock", "market", "dow", "djia", "nasdaq", "s&p", "trading", "investor",
    "economy", "fed", "inflation", "gdp", "earnings", "wall street", "shares",
    "bond", "interest rate", "recession", "bull", "bear", "ipo", "merger",
]

# Headline sentiment lexicons (substring match on lower-cased text);
# positive is checked first.
POSITIVE_TERMS = [
    "bull", "rally", "surge", "gain", "rise", "soar", "record", "growth",
    "jump", "climb", "boost", "high", "profit", "beat",
]
NEGATIVE_TERMS = [
    "crash", "fall", "drop", "bear", "decline", "loss", "plunge", "recession",
    "down", "slump", "tumble", "fear", "sell-off", "selloff", "warning",
]
SENTIMENT_RANK = {"positive": 1, "neutral": 2, "negative": 3}


def strip_ws(col: Column) -> Column:
    """Trim any Unicode white space at both ends; inner spacing is kept."""
    return F.regexp_replace(col, _WS_EDGES, "")


def collapse_ws(col: Column) -> Column:
    """Replace each run of Unicode white space with one space (no trim)."""
    return F.regexp_replace(col, _WS_RUN, " ")


def clean_ws(col: Column) -> Column:
    """Collapse white-space runs to one space, then trim."""
    return F.trim(collapse_ws(col))


def contains_any(col: Column, terms: list[str]) -> Column:
    """True when ``col`` contains any term as a substring (null stays null)."""
    cond = None
    for term in terms:
        c = col.contains(F.lit(term))
        cond = c if cond is None else (cond | c)
    return cond if cond is not None else F.lit(False)


def finance_keyword(col: Column, terms: list[str] | None = None) -> Column:
    return F.coalesce(contains_any(F.lower(col), terms or FINANCE_KEYWORDS), F.lit(False))


def sentiment(col: Column, positive: list[str] | None = None,
              negative: list[str] | None = None) -> Column:
    low = F.lower(col)
    return (F.when(contains_any(low, positive or POSITIVE_TERMS), F.lit("positive"))
            .when(contains_any(low, negative or NEGATIVE_TERMS), F.lit("negative"))
            .otherwise(F.lit("neutral")))


def sentiment_rank(sent: Column) -> Column:
    expr = F.lit(None).cast("int")
    for name, rank in SENTIMENT_RANK.items():
        expr = F.when(sent == name, F.lit(rank)).otherwise(expr)
    return expr


def unwrap_headline(col: Column) -> Column:
    """Digest headline cleaning: null to empty, trim, strip one wrapper
    ``b'..'``, ``b".."`` or ``".."`` (both ends must match), then collapse
    white-space runs with no second trim."""
    t = strip_ws(F.coalesce(col, F.lit("")))
    n = F.length(t)
    unwrapped = (
        F.when(t.startswith("b'") & t.endswith("'"), F.substring(t, F.lit(3), n - 3))
        .when(t.startswith('b"') & t.endswith('"'), F.substring(t, F.lit(3), n - 3))
        .when(t.startswith('"') & t.endswith('"'), F.substring(t, F.lit(2), n - 2))
        .otherwise(t)
    )
    return collapse_ws(unwrapped)
