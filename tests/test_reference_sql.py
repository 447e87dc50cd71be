"""Queries compared with their plain-SQL statements run by DuckDB, on the
smallest folder and on the folder of odd rows (nulls, repeats, repeated
keys)."""

from __future__ import annotations

import os

import pytest
from conftest import duck_views
from helpers import first_difference, same_rows

from bourse.plans import coverage, layers, market
from bourse.sources.flat_files import BRONZE_BARS_SQL

CASES = {
    "bronze_bars": (layers.bronze_bars, BRONZE_BARS_SQL),
    "recent_dividends": (market.recent_dividends, market.RECENT_DIVIDENDS_SQL),
    "recent_earnings": (market.recent_earnings, market.RECENT_EARNINGS_SQL),
    "latest_chain_count": (market.latest_chain_count, market.LATEST_CHAIN_COUNT_SQL),
    "symbol_name": (market.symbol_name, market.SYMBOL_NAME_SQL),
    "missing_bar_days": (market.missing_bar_days, market.MISSING_BAR_DAYS_SQL),
    "table_counts": (coverage.table_counts, coverage.TABLE_COUNTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    job, sql = CASES[name]
    got = job(spark, root)
    con = duck_views(root)
    try:
        want = con.execute(sql).fetchall()
        cols = [d[0] for d in con.description]
    finally:
        con.close()
    assert got.columns == cols
    got_rows = [tuple(r) for r in got.collect()]
    assert len(got_rows) > 0
    assert same_rows(got_rows, want), first_difference(got_rows, want)
