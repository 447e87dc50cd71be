"""Layer gate, history appends and the latest-report lookup."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from bourse.plans import monitoring as mon


def metrics(spark, rows):
    full = [{"layer": layer, "table_name": t, "data_type": "structured", "row_count": n,
             "quality_score": q, "storage_mb": 1.0, "latency_ms": 2.0, "cost_usd": 0.0}
            for layer, t, n, q in rows]
    return mon.metrics_frame(spark, full)


def test_layer_gate_needs_every_table_at_or_above_threshold(spark):
    m = metrics(spark, [("bronze", "a", 5, 1.0), ("bronze", "b", 5, 0.8),
                        ("silver", "a", 5, 0.9), ("silver", "b", 5, 0.79)])
    got = {r["layer"]: r["passed"] for r in mon.layer_gate(m, gold_exists=True).collect()}
    assert got == {"bronze": True, "silver": False, "gold": True}
    got = {r["layer"]: r["passed"] for r in mon.layer_gate(m, gold_exists=False).collect()}
    assert got["gold"] is False


def test_layer_summary_sums_and_prices_storage(spark):
    m = metrics(spark, [("silver", "a", 5, 1.0), ("silver", "b", 7, 0.5)])
    row = mon.layer_summary(m).collect()[0]
    assert (row["tables"], row["total_rows"], row["mean_quality"]) == (2, 12, 0.75)
    assert row["storage_mb"] == 2.0 and row["latency_ms"] == 4.0
    assert row["cost_usd"] == round(2.0 / 1024 * mon.COST_USD_PER_GIB, 6)


def test_history_appends_batches_and_replaces_only_a_rerun_batch(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="history-"), "history")
    t1, t2, t3 = (dt.datetime(2024, 1, 1, h) for h in (1, 2, 3))
    mon.append_history(spark, metrics(spark, [("silver", "stock_prices", 10, 1.0)]), path, "run-1", t1)
    mon.append_history(spark, metrics(spark, [("silver", "stock_prices", 20, 1.0)]), path, "run-2", t2)
    mon.append_history(spark, metrics(spark, [("silver", "stock_prices", 30, 1.0)]), path, "run-1", t3)
    mon.append_history(spark, metrics(spark, [("silver", "stock_prices", 99, 1.0)]), path, "", t1)
    hist = {(r["batch_id"], r["row_count"]) for r in mon.read_history(spark, path).collect()}
    assert hist == {("run-1", 30), ("run-2", 20), ("", 99)}
    latest = [(r["batch_id"], r["silver_bar_rows"], r["position"])
              for r in mon.latest_reports(mon.read_history(spark, path)).orderBy("position").collect()]
    assert latest == [("run-1", 30, 1), ("run-2", 20, 2)]


def test_a_report_without_a_batch_id_leaves_the_others(spark, tmp_path):
    metrics = spark.createDataFrame([("silver", "stock_prices", 3)], "layer string, table_name string, row_count long")
    for batch_id in ("run-1", "", "run-2"):
        mon.write_report(spark, metrics, mon.report_path(str(tmp_path), batch_id), batch_id)
    assert {r.batch_id for r in mon.read_reports(spark, str(tmp_path)).collect()} == {"run-1", "", "run-2"}
