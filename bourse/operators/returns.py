"""Closes that include dividends, price reactions to reports and held positions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bourse.functions.numeric import safe_div

AFTER_CLOSE, BEFORE_OPEN = "After market close", "Before market open"


def with_sessions(events: DataFrame, bars: DataFrame) -> DataFrame:
    """Events that have both a session before ``_from`` and one on or after
    ``_until``, as structs ``_last`` and ``_next`` of the nearest ones.

    A session is a bar with a positive close.  A symbol's events and sessions are
    merged in time order, so no event is paired with every session."""
    names = [c for c in events.columns if c not in ("_from", "_until")]
    event = F.struct(*names).alias("_event")
    marks = (events.select("symbol", F.col("_from").alias("_at"), event, F.lit(True).alias("_before"))
             .unionByName(events.select("symbol", F.col("_until").alias("_at"), event, F.lit(False).alias("_before"))))
    sessions = (bars.where(F.col("close") > 0)
                .select("symbol", F.col("date").alias("_at"), F.struct("date", "close", "split_factor").alias("_session")))
    # Marks stand before the session of their own date, in both directions of reading.
    merged = marks.unionByName(sessions, allowMissingColumns=True).withColumn("_rank", F.col("_session").isNotNull())
    so_far = (Window.unboundedPreceding, Window.currentRow)
    forward = Window.partitionBy("symbol").orderBy("_at", "_rank").rowsBetween(*so_far)
    backward = Window.partitionBy("symbol").orderBy(F.desc("_at"), F.desc("_rank")).rowsBetween(*so_far)
    near = (merged.withColumn("_last", F.last("_session", ignorenulls=True).over(forward))
            .withColumn("_next", F.last("_session", ignorenulls=True).over(backward))
            .where(F.col("_event").isNotNull()))
    return (near.groupBy("_event").agg(F.max(F.when(F.col("_before"), F.col("_last"))).alias("_last"),
                                       F.max(F.when(~F.col("_before"), F.col("_next"))).alias("_next"))
            .where(F.col("_last").isNotNull() & F.col("_next").isNotNull())
            .select("_event.*", "_last", "_next"))


def total_return_bars(bars: DataFrame, dividends: DataFrame) -> DataFrame:
    """Split-adjusted bars whose ``adj_close`` counts dividends as returns too.

    Each payout scales all earlier closes by 1 - amount / close of the session
    before it.  Payouts that aren't positive, that no sessions surround or that
    reach the whole price are left out."""
    paid = (dividends.where((F.col("amount") > 0) & ~F.isnan("amount") & F.col("ex_date").isNotNull())
            .groupBy(F.col("act_symbol").alias("symbol"), F.col("ex_date").alias("date"))
            .agg(F.max("amount").alias("amount"))
            .select("*", F.col("date").alias("_from"), F.col("date").alias("_until")))
    factor = 1 - F.col("amount") / F.col("_next.split_factor") / F.col("_last.close")
    factors = with_sessions(paid, bars).select("symbol", "date", factor.alias("_factor")).where(F.col("_factor") > 0)
    # Descending time, bars before payouts of the same date: the running
    # product covers the payouts after each bar's date.
    later = (Window.partitionBy("symbol").orderBy(F.desc_nulls_first("date"), F.asc_nulls_first("_factor"))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (bars.select("symbol", "date", "close", F.lit(True).alias("_bar"))
            .unionByName(factors, allowMissingColumns=True)
            .withColumn("_product", F.product(F.coalesce("_factor", F.lit(1.0))).over(later))
            .where("_bar").select("symbol", "date", "close", (F.col("close") * F.col("_product")).alias("adj_close")))


def earnings_reaction(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Price move from the last session before each report to the first after it.

    After a report at the close, that day's own close is the base; one before the
    open shows in its own day's close; otherwise the move spans the whole day."""
    next_day = F.date_add("date", 1)
    reports = (calendar.where(F.col("date").isNotNull()).dropDuplicates(["act_symbol", "date"])
               .select(F.col("act_symbol").alias("symbol"), "date", F.col("when").alias("moment"),
                       F.when(F.col("when") == AFTER_CLOSE, next_day).otherwise(F.col("date")).alias("_from"),
                       F.when(F.col("when") == BEFORE_OPEN, F.col("date")).otherwise(next_day).alias("_until")))
    return with_sessions(reports, bars).select(
        "symbol", "date", "moment", F.col("_last.date").alias("base_date"), F.col("_next.date").alias("reaction_date"),
        ((F.col("_next.close") / F.col("_last.close") - 1) * 100).alias("reaction_pct"))


def signal_backtest(predictions: DataFrame, bars: DataFrame) -> DataFrame:
    """Return per symbol and scored year of holding from the close to the next
    open on days predicted up, beside that of holding on every predicted day.

    A day without a next bar, or with a price that isn't positive, returns nothing."""
    following = F.lead("open").over(Window.partitionBy("symbol").orderBy("date"))
    moves = (bars.where(F.col("date").isNotNull()).withColumn("_next_open", following)
             .select("symbol", "date", F.when((F.col("close") > 0) & (F.col("_next_open") > 0),
                                              F.col("_next_open") / F.col("close")).otherwise(1.0).alias("_factor")))
    held = F.col("predicted_label") == 1
    return (predictions.join(moves, ["symbol", "date"]).groupBy("symbol", "holdout_year")
            .agg(F.count(F.lit(1)).alias("days"), F.count_if(held).alias("days_held"),
                 ((F.product(F.when(held, F.col("_factor")).otherwise(1.0)) - 1) * 100).alias("strategy_return_pct"),
                 ((F.product("_factor") - 1) * 100).alias("always_return_pct")))


def return_correlations(bars: DataFrame, members: DataFrame, start: _dt.date | None = None,
                        end: _dt.date | None = None) -> DataFrame:
    """How closely the daily returns of each two members move together over the days in
    [start, end] on which both have one.

    A group's members are few, so its pairs of a day are too; they are summed up
    before they are shuffled."""
    w = Window.partitionBy("symbol").orderBy("date")
    sessions = (bars.where((F.col("close") > 0) & F.col("date").isNotNull())
                .join(F.broadcast(members.select("symbol").distinct()), "symbol", "left_semi"))
    found = sessions.select("symbol", "date", (F.col("close") / F.lag("close").over(w) - 1).alias("change")).where(
        F.col("change").isNotNull())
    if start is not None:
        found = found.where(F.col("date") >= F.lit(start))
    if end is not None:
        found = found.where(F.col("date") <= F.lit(end))
    one, other = (found.select("date", F.col("symbol").alias(f"symbol_{x}"), F.col("change").alias(f"_{x}")) for x in "ab")
    closeness = safe_div(F.covar_pop("_a", "_b"), F.stddev_pop("_a") * F.stddev_pop("_b"))
    moves = [F.min(f"_{x}") != F.max(f"_{x}") for x in "ab"]
    return (one.join(other, "date").where(F.col("symbol_a") < F.col("symbol_b")).groupBy("symbol_a", "symbol_b")
            .agg(F.count("*").alias("days"), F.when((F.count("*") >= 3) & moves[0] & moves[1], closeness).alias("correlation")))
