"""Model pieces: the logistic fit reaches the optimum of its objective,
TF-IDF weights equal a direct computation, folds expand in time."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import numpy as np
import pyarrow as pa

from bourse.ml import datasets as ds
from bourse.ml import features as fx
from bourse.ml import matrix, model
from bourse.ml.logistic import balanced_weights, fit_dual, fit_logistic
from bourse.ml.matrix import GroupTexts, Tasks, standardised, validated


def test_logistic_fit_is_the_regularised_weighted_optimum():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 6))
    y = (x[:, 0] - 0.5 * x[:, 1] + rng.normal(scale=0.8, size=200) > 0.3).astype(float)
    w = balanced_weights(y)
    assert math.isclose(float(np.sum(w[y == 1])), float(np.sum(w[y == 0])))
    c = 0.1
    beta, b0 = fit_logistic(x, y, w, c)
    # Independent check: the gradient of the objective vanishes at the result.
    p = 1.0 / (1.0 + np.exp(-(x @ beta + b0)))
    grad_beta = x.T @ (w * (p - y)) + beta / c
    grad_b0 = float(np.sum(w * (p - y)))
    assert np.max(np.abs(grad_beta)) < 1e-6 and abs(grad_b0) < 1e-6
    # A warm start does not change the optimum.
    beta2, b02 = fit_logistic(x, y, w, c, start=np.ones(7))
    assert np.allclose(beta, beta2, atol=1e-8) and math.isclose(b0, b02, abs_tol=1e-8)


def direct_terms(text: str, stops: set[str]) -> Counter:
    import re
    toks = [t for t in re.findall(r"\w{2,}", text.lower()) if t not in stops]
    return Counter(toks + [f"{a} {b}" for a, b in zip(toks, toks[1:])])


def test_tfidf_weights_match_direct_computation(spark):
    texts = ["Stocks rally on earnings", "Stocks fall on rate fears", "Earnings lift stocks again",
             "Quiet day for stocks", "Rate fears return", "Stocks stocks stocks"]
    roles = ["train"] * 5 + ["test"]
    rows = spark.createDataFrame(
        [("A", i + 1, roles[i], t) for i, t in enumerate(texts)],
        "symbol string, row_key int, role string, text string").withColumn("text_key", ds.text_key("text"))
    stops = ["on", "for"]
    counts = fx.term_counts(rows, ["symbol"], fx.text_terms(rows, stops))
    vocab = fx.vocabulary(counts, rows, ["symbol"], min_df=2, max_features=3)
    got = {(r["row_key"], r["term"]): r["weight"]
           for r in fx.tfidf_weights(counts, vocab, ["symbol"]).collect()}
    # Direct: vocabulary from train rows (df >= 2, top 3 by total count, ties by term).
    tfs = [direct_terms(t, set(stops)) for t in texts]
    train = [tf for tf, role in zip(tfs, roles) if role == "train"]
    df = Counter(term for tf in train for term in tf)
    total = Counter()
    for tf in train:
        total.update(tf)
    kept = sorted((t for t in df if df[t] >= 2), key=lambda t: (-total[t], t))[:3]
    n = len(train)
    idf = {t: math.log((1 + n) / (1 + df[t])) + 1 for t in kept}
    want = {}
    for key, tf in enumerate(tfs, start=1):
        raw = {t: (1 + math.log(tf[t])) * idf[t] for t in kept if tf[t] > 0}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        for t, v in raw.items():
            want[(key, t)] = v / norm
    assert set(got) == set(want)
    for k, v in want.items():
        assert math.isclose(got[k], v, rel_tol=1e-12)


def test_terms_of_a_group_match_direct_computation():
    texts = ["stocks rally stocks rally", "zürich stocks", "rally", "stock s1 stocks_ rally2 stocks rally"]
    group = GroupTexts(pa.table({"text_key": ["a", "b", "c", "d"], "words": texts}))
    names = group.names(np.arange(len(group.codes))).to_pylist()
    want = [direct_terms(text, set()) for text in texts]
    assert names == sorted({term for tf in want for term in tf}, key=str.encode)
    got = [Counter() for _ in texts]
    for text, term, tf in zip(group.text, group.term, group.tf):
        got[text][names[term]] = tf
    assert got == want


def test_constant_features_are_scaled_to_zero():
    values, train = np.array([[0.1, 1.0]] * 99 + [[0.3, 3.0]]), np.arange(100) < 99
    scaled = standardised(values, train)
    assert not scaled[:99].any() and np.allclose(scaled[99], [0.2, 2.0])


def test_time_series_folds_expand_and_validate_on_the_next_block(spark):
    start = dt.date(2020, 1, 1)
    rows = spark.createDataFrame([("A", start + dt.timedelta(days=i), i + 1) for i in range(23)],
                                 "symbol string, date date, row_key int")
    folds = ds.time_series_folds(rows, 5).collect()
    t = 23 // 6
    for k in range(5):
        train = sorted(r["row_key"] for r in folds if r["fold"] == k and r["role"] == "train")
        valid = sorted(r["row_key"] for r in folds if r["fold"] == k and r["role"] == "validate")
        first = 23 - (5 - k) * t
        assert train == list(range(1, first + 1))
        assert valid == list(range(first + 1, first + t + 1))


def test_logistic_fit_with_more_features_than_rows_is_the_optimum():
    rng = np.random.default_rng(5)
    n, d = 60, 150
    x = np.zeros((n, d))
    x[:, :4] = rng.normal(size=(n, 4))
    x[:, 4:] = (rng.random((n, d - 4)) < 0.1) * rng.random((n, d - 4))
    y = (x[:, 0] + rng.normal(scale=1.0, size=n) > 0).astype(float)
    w = balanced_weights(y)
    for c in (0.01, 0.5):
        beta, b0 = fit_logistic(x, y, w, c)
        p = 1.0 / (1.0 + np.exp(-(x @ beta + b0)))
        assert np.max(np.abs(x.T @ (w * (p - y)) + beta / c)) < 1e-6
        assert abs(float(np.sum(w * (p - y)))) < 1e-6


def test_walk_forward_scores_each_qualifying_year_once(spark, small):
    from collections import Counter as _Counter

    from bourse.ml import jobs
    rows = jobs.training_set_symbol(spark, small).select("symbol", "date").collect()
    per_year = _Counter((r["symbol"], r["date"].year) for r in rows)
    pred = jobs.walk_forward(spark, small).collect()
    keys = [(r["symbol"], r["date"]) for r in pred]
    assert len(keys) == len(set(keys))
    for r in pred:
        assert r["holdout_year"] == r["date"].year
        earlier = sum(n for (s, y), n in per_year.items() if s == r["symbol"] and y < r["holdout_year"])
        assert earlier >= jobs.WALK_FORWARD_MIN_ROWS
        assert 0.0 <= r["probability_up"] <= 1.0
        assert r["predicted_label"] == int(r["probability_up"] >= 0.5)
        assert r["correct"] == (r["predicted_label"] == r["label"])


def test_holdout_scores_equal_the_fitted_model_applied_by_hand(spark, small):
    from bourse.ml import jobs
    coefs = {}
    for r in jobs.direction_fit(spark, small).collect():
        coefs.setdefault(r["symbol"], {})[r["feature"]] = r["coefficient"]
    z = {(r["symbol"], r["date"]): r for r in jobs.scale_features(spark, small).collect()}
    text = {}
    for r in jobs.tfidf_features(spark, small).collect():
        text.setdefault((r["symbol"], r["date"]), {})[r["term"]] = r["weight"]
    scored = jobs.direction_score(spark, small).collect()
    assert scored
    for r in scored:
        beta = coefs[r["symbol"]]
        row = z[(r["symbol"], r["date"])]
        s = beta["intercept"] + sum(beta[c] * row[c] for c in
                                    ("z_return", "z_volatility", "z_news_count", "z_finance_ratio"))
        s += sum(beta.get(t, 0.0) * w for t, w in text.get((r["symbol"], r["date"]), {}).items())
        assert math.isclose(r["probability_up"], 1.0 / (1.0 + math.exp(-s)), rel_tol=1e-9, abs_tol=1e-12)


def test_idf_counts_train_rows_without_terms(spark):
    rows = spark.createDataFrame([("A", 1, "train", "rally"), ("A", 2, "train", "rally"), ("A", 3, "train", "rally"),
                                  ("A", 4, "train", "the on")], "symbol string, row_key int, role string, text string")
    rows = rows.withColumn("text_key", ds.text_key("text"))
    counts = fx.term_counts(rows, ["symbol"], fx.text_terms(rows, ["the", "on"]))
    assert math.isclose(fx.vocabulary(counts, rows, ["symbol"]).first()["idf"], math.log(5 / 4) + 1)


def test_classification_metrics_match_counts_by_hand(spark):
    pairs = [(1, 1), (1, 0), (0, 1), (0, 0), (1, 1)]
    pred = spark.createDataFrame([("A", y, p, y == p) for y, p in pairs] + [("B", 0, 0, True)],
                                 "symbol string, label int, predicted_label int, correct boolean")
    got = {tuple(r) for r in model.classification_metrics(pred, ["symbol"]).collect()}
    assert got == {("A", 5, 0.6, 0.6667, 0.6667, 0.6667), ("B", 1, 1.0, 0.0, 0.0, 0.0)}


def test_fit_from_row_products_is_the_same_optimum():
    rng = np.random.default_rng(8)
    x = rng.normal(size=(70, 200)) / 5
    y = (x[:, 0] + rng.normal(scale=0.3, size=70) > 0).astype(float)
    w = balanced_weights(y)
    for c in (0.01, 0.5, 20.0):
        beta, b0 = fit_logistic(x, y, w, c)
        a, b1 = fit_dual(x @ x.T, y, w, c)
        assert np.allclose(x.T @ a, beta, atol=1e-6) and math.isclose(b0, b1, abs_tol=1e-6)


def test_fits_beside_each_other_equal_single_fits():
    rng = np.random.default_rng(9)
    x = np.hstack([rng.normal(size=(90, 1)) * 6, rng.normal(size=(90, 200)) / 9])
    y = (x[:, 0] > 0).astype(float)  # told apart by one column, so that the loss has little curvature
    w, cs = balanced_weights(y), [0.01, 0.1, 0.5]
    a, b = fit_dual(x @ x.T, y, w, cs)
    for i, c in enumerate(cs):
        beta, b0 = fit_logistic(x, y, w, c)
        assert np.allclose(x.T @ a[:, i], beta, atol=1e-6) and math.isclose(b[i], b0, abs_tol=1e-6)


def test_a_fit_of_nan_features_ends_without_a_score():
    y = np.arange(40) % 2.0
    assert np.isnan(fit_dual(np.full((40, 40), np.nan), y, balanced_weights(y), [0.1, 0.5])[0]).all()


def test_settings_with_the_same_vocabulary_share_their_fits(monkeypatch):
    texts = pa.table({"text_key": [f"t{i}" for i in range(60)], "words": [f"rally slump word{i % 3}" for i in range(60)]})
    rows = pa.table({"symbol": ["A"] * 60, "row_key": range(60), "role": ["train"] * 50 + ["validate"] * 10,
                     "label": [i % 2 for i in range(60)], "text_key": texts["text_key"], "news_count": [i % 2 for i in range(60)]})
    fits = []
    monkeypatch.setattr(matrix, "fit_logistic", lambda *a, f=matrix.fit_logistic, **k: fits.append(a[3]) or f(*a, **k))
    found = validated(Tasks(rows, texts, ["symbol"], ["news_count"]), ["symbol"], [2, 3], [100, 200], [0.1, 0.5], 0.5).to_pylist()
    assert fits == [0.1, 0.5]
    assert len(found) == 8 and {r["f1"] for r in found} == {1.0}
