"""Reports, digests, groups and features on small built rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from bourse import schemas
from bourse.ml import datasets as ds
from bourse.ml import features as fx
from bourse.ml import jobs
from bourse.operators import bars as bar_ops
from bourse.operators import carpet, reports, returns
from bourse.operators import news as news_ops
from bourse.operators import sentiment as sent
from bourse.plans import market, updates
from bourse.sources import posts

D = dt.date


def rows(df, *columns):
    return [tuple(r) for r in df.select(*columns).collect()]


def digest(spark, *entries):
    """Digests of a day, a label and their first headlines."""
    return spark.createDataFrame([(day, label, *tops, *[None] * (25 - len(tops))) for day, label, *tops in entries],
                                 schemas.NEWS_DIGESTS)


def test_digests_are_unwrapped_and_measured(spark):
    table = digest(spark, ("2024-01-02", 1, "b'Stocks  up'", '"Rain"', "", None), ("bad", 0, "x"), ("2024-01-03", 2, "y"),
                   ("2024-01-04", 0))
    got = rows(news_ops.silver_digests(table), "date", "headline_count", "finance_ratio", "avg_length", "quality_score", "top1", "top2")
    assert got == [(D(2024, 1, 2), 2, 0.5, 6.5, 1.0, "Stocks up", "Rain"), (None, 1, 0.0, 1.0, 0.0, "x", ""),
                   (D(2024, 1, 3), 1, 0.0, 1.0, 0.0, "y", ""), (D(2024, 1, 4), 0, 0.0, 0.0, 0.0, "", "")]


def test_index_rows_join_gold_with_usable_digests(spark):
    digests = news_ops.silver_digests(digest(spark, ("2024-01-02", 1, "a", " nan", "b"), ("2024-01-02", 0, "c"),
                                             ("2024-01-03", 1, "NaN"), ("2024-01-05", 1, "late")))
    gold = spark.createDataFrame([(s, D(2024, 1, d), 1.5, 0.5, 3, 0.25) for s in ("QIX", "A") for d in (2, 3, 4)],
                                 "symbol string, date date, daily_return_pct double, volatility_5d double, news_count int, finance_news_ratio double")
    tables = ds.TrainingTables(None, None, None, None, digests, gold)
    got = sorted(rows(ds.training_set_gold(tables), "date", "label", "text", "news_count"))
    assert got == [(D(2024, 1, 2), 0, "c", 3), (D(2024, 1, 2), 1, "a b", 3)]


def test_group_members_get_defaults_and_keep_their_order(spark):
    listed = [(" ab ", "Ab", "Tech", 2.0), ("bad code!", "x", "y", 1.0), ("AB", "again", "z", 3.0), ("cd", None, None, 0.0), (None,) * 4]
    groups = spark.createDataFrame([("core", None, listed), ("empty", "Empty", [])], schemas.UNIVERSE_GROUPS)
    got = sorted(carpet.universe_members(groups, "core").collect(), key=lambda r: r.position)
    assert [tuple(r) for r in got] == [("AB", "Ab", "Tech", 2.0, 0), ("CD", "CD", "Other", 1.0, 1)]
    assert sorted(rows(carpet.universe_groups_list(groups), "*")) == [("core", "core", 2, 5), ("empty", "Empty", 0, 0)]


def test_capped_posts_are_the_earliest_of_each_forum_and_day(spark):
    noon = int(dt.datetime(2024, 1, 2, 12, tzinfo=dt.timezone.utc).timestamp())
    found = [("a", "valuepit", noon + 2, "t"), ("b", "valuepit", noon, "t"), ("b", "valuepit", noon, "t"), (None, "valuepit", noon + 1, "t"),
             ("", "tickertalk", noon + 9, "t"), ("c", "valuepit", noon + 86_400, "t"), ("d", "tickertalk", noon, " ")]
    table = spark.createDataFrame([(*post, D(2024, 1, 2), seq) for seq, post in enumerate(found)], schemas.POSTS)
    assert sorted(rows(posts.capped_posts(table, 2), "fetch_seq")) == [(1,), (3,), (4,)]
    assert rows(posts.capped_posts(table, 2, 2), "fetch_seq") == [(4,), (1,)]  # tickertalk ranks first


def test_mentions_are_shares_of_the_busiest_day(spark):
    mentions = spark.createDataFrame([("A", D(2024, 1, 1), "x"), ("A", D(2024, 1, 1), "gain"), ("A", D(2024, 1, 2), "y"),
                                      ("QIX", D(2024, 1, 2), "y")], "symbol string, date date, headline string")
    kpis = spark.createDataFrame([(D(2024, 1, 2), 0.75)], "date date, finance_news_ratio double")
    got = sent.mention_intensity(mentions, kpis, start=D(2024, 1, 2))
    assert sorted(rows(got, "*")) == [("A", D(2024, 1, 2), 1, 0.5), ("QIX", D(2024, 1, 2), 1, 0.75)]
    closes = spark.createDataFrame([("A", D(2024, 1, d), c) for d, c in ((1, 10.0), (2, 11.0), (3, 11.0))], "symbol string, date date, close double")
    lines = {(r.date.day, r.series): r.value for r in sent.sentiment_vs_return(closes, got, "A").collect()}
    assert lines[1, "return_pct"] is None and lines[2, "return_pct"] == pytest.approx(10)
    assert (lines[2, "intensity"], lines[3, "intensity"], lines[3, "intensity_ma5"]) == (0.5, 0.0, pytest.approx(1 / 6))


@pytest.fixture(scope="module")
def panel(spark):
    days = [(D(2022, 12, 30), 5.0), (D(2023, 1, 2), 8.0), (D(2023, 6, 1), 12.0), (D(2024, 1, 2), 6.0)]
    return spark.createDataFrame([("A", day, close) for day, close in days] + [("B", D(2020, 1, 1), 0.0)],
                                 "symbol string, date date, close double")


def test_periods_and_trailing_years(panel):
    assert sorted(rows(reports.period_summary(panel, start=D(2020, 1, 1), end=D(2023, 12, 31)), "*")) == [
        ("A", D(2022, 12, 30), D(2023, 6, 1), 12.0, pytest.approx(140), 3), ("B", D(2020, 1, 1), D(2020, 1, 1), 0.0, 0.0, 1)]
    assert sorted(rows(reports.trailing_year_trend(panel), "*")) == [
        ("A", D(2023, 1, 2), D(2024, 1, 2), 8.0, 6.0, 3, False), ("B", D(2019, 1, 1), D(2020, 1, 1), 0.0, 0.0, 1, True)]


def test_recent_events_options_and_names(spark):
    paid = spark.createDataFrame([("A", D(2024, m, 1), float(m)) for m in (1, 3, 2, 3)], schemas.DIVIDENDS)
    assert sorted(rows(reports.recent_dividends(paid, 3), "position", "ex_date")) == [(1, D(2024, 3, 1)), (2, D(2024, 3, 1)), (3, D(2024, 2, 1))]
    chain = spark.createDataFrame([("A", D(2024, 1, d)) for d in (1, 1, 1, 8, 8)], "act_symbol string, date date")
    known = spark.createDataFrame([("A", "Ay"), ("B", None)], "act_symbol string, security_name string")
    assert sorted(rows(reports.latest_chain_count(chain, known), "*")) == [("A", D(2024, 1, 8), 2), ("B", None, 0)]
    assert sorted(rows(reports.symbol_names(spark.createDataFrame([("A",), ("B",), ("C",)], "symbol string"), known), "*")) == [
        ("A", "Ay"), ("B", "B"), ("C", "C")]


def test_sectors_rank_by_mean(spark):
    tiles = spark.createDataFrame([("T", 1.0, 1.0), ("T", 4.0, 3.0), ("U", 2.0, None)], "sector string, size double, metric double")
    assert sorted(rows(carpet.sector_summary(tiles), "*")) == [("T", 2, 5.0, 2.0, 2.6, 1), ("U", 1, 2.0, None, None, 2)]


def test_features_are_scaled_by_train_rows(spark):
    table = spark.createDataFrame([("A", "train", 1.0), ("A", "train", None), ("A", "test", 2.0)], "symbol string, role string, daily_return_pct double")
    table = table.selectExpr("*", "1.0D volatility_5d", "3L news_count", "0.5D finance_news_ratio")
    assert sorted(rows(fx.scale(table, ["symbol"]), "z_return", "z_volatility")) == [(-1.0, 0.0), (1.0, 0.0), (3.0, 0.0)]


def test_best_settings_take_the_first_of_the_grid_on_ties(spark):
    scores = spark.createDataFrame([("A", 300, 3, 0.1, 0.5), ("A", 200, 5, 0.5, 0.7), ("A", 200, 5, 0.1, 0.7), ("A", 300, 2, 0.1, 0.7)],
                                   "symbol string, max_features int, min_df int, c double, mean_f1 double")
    assert rows(jobs.best_settings(scores), "*") == [("A", 200, 5, 0.1, 0.7)]


def test_sources_of_bars_are_compared_field_by_field(spark):
    def bars(*found):
        return spark.createDataFrame([(s, D(2024, 1, d), 1.0, 2.0, 0.5, close, volume, close) for s, d, close, volume in found], schemas.BARS)

    flat = bars(("A", 1, 1.0, 5), ("A", 2, 1.0, 5), ("A", 3, 1.0, 5), ("A", 5, None, None), ("A", 6, None, 5), ("only flat", 1, 1.0, 5))
    rest = bars(("A", 1, 1.00004, 5), ("A", 2, 1.0001, 6), ("A", 4, 1.5, 5), ("A", 5, None, None), ("A", 6, 1.0, 5))
    got = {r.date.day: (r.finding, r.fields, r.flat_close, r.rest_close) for r in bar_ops.source_differences(flat, rest).collect()}
    assert got == {2: ("differs", ["close", "volume"], 1.0, 1.0001), 3: ("missing_in_rest", [], 1.0, None),
                   4: ("missing_in_flat_files", [], None, 1.5), 6: ("differs", ["close"], None, 1.0)}


def test_returns_of_members_are_correlated_in_pairs(spark):
    closes = {"A": [1, 2, 3, 6, 9], "B": [2, 4, 6, 12, 18], "C": [1, 1, 1, 1, 1], "D": [None, None, 5, 6, 7], "E": [1, 2, 3, 6, 9]}
    bars = spark.createDataFrame([(s, D(2024, 1, i + 1), c and float(c)) for s, cs in closes.items() for i, c in enumerate(cs)],
                                 "symbol string, date date, close double")
    members = spark.createDataFrame([(s,) for s in "DBCA"], "symbol string")
    got = {r.symbol_a + r.symbol_b: (r.days, r.correlation) for r in returns.return_correlations(bars, members).collect()}
    assert got == {"AB": (4, pytest.approx(1)), "AC": (4, None), "BC": (4, None), "AD": (2, None), "BD": (2, None), "CD": (2, None)}
    late = returns.return_correlations(bars, members, start=D(2024, 1, 3), end=D(2024, 1, 5)).where("symbol_b = 'B'").collect()
    assert [(r.days, r.correlation) for r in late] == [(3, pytest.approx(1))]


def test_stored_panel_reads_its_years_and_adjusts_for_splits(spark, tmp_path, capsys):
    bars = [("A", day, c, c, c, c, 10, c) for day, c in ((D(2022, 6, 1), 8.0), (D(2024, 6, 3), 8.0), (D(2024, 6, 4), 4.0), (D(2024, 6, 5), 4.0))]
    updates.upsert_bars(spark.createDataFrame(bars, schemas.BARS), str(tmp_path), "b", "files")
    filings = spark.createDataFrame([("A", "2024-06-04", 2.0, 1.0)], schemas.SPLITS)
    got = market.stored_price_panel(spark, str(tmp_path), filings, as_of=D(2024, 6, 4))
    assert sorted(rows(got, "date", "close", "volume")) == [(D(2024, 6, 3), 4.0, 20.0), (D(2024, 6, 4), 4.0, 10.0)]
    got.explain("formatted")
    assert "(_span#" in capsys.readouterr().out.split("PartitionFilters: [isnotnull(")[1][:60]
