"""Hand-computed cases for the usage join, waste and the hour split."""

import pytest
from pyspark.sql import functions as F

from fleetcost.operators import hourly as H
from fleetcost.operators import usage as U
from tests.rows import frame, usage_tables


def test_documented_example_split(spark):
    s, i, t = usage_tables(spark, [("j", "worker", "w", 1800.0, 9000.0, 50.0, 25.0, 2.0, "T4")])
    rows = {r["hour"]: r for r in H.hourly_usage(U.usage_base(s, i, t)).collect()}
    assert sorted(rows) == [0, 1, 2]
    assert rows[0]["allocated_gpu_hours"] == pytest.approx(0.25)
    assert rows[1]["allocated_gpu_hours"] == pytest.approx(0.5)
    assert rows[2]["allocated_gpu_hours"] == pytest.approx(0.25)
    assert rows[1]["used_gpu_hours"] == pytest.approx(0.25)


def test_null_reading_counts_as_waste_and_negative_waste_kept(spark):
    s, i, t = usage_tables(spark, [
        ("a", "worker", "w1", 0.0, 3600.0, 100.0, None, 2.0, "V100"),
        ("b", "worker", "w2", 0.0, 3600.0, 50.0, 200.0, 2.0, "V100"),
    ])
    r = U.gpu_waste_summary(U.usage_base(s, i, t)).collect()[0]
    assert r["n"] == 2
    assert r["allocated_gpu_hours"] == pytest.approx(1.5)
    assert r["used_gpu_hours"] == pytest.approx(2.0)
    assert r["waste_ratio"] == pytest.approx(1 - 2.0 / 1.5)


def test_censored_zero_and_negative_lengths_excluded(spark):
    s, i, t = usage_tables(spark, [
        ("a", "worker", "w1", 0.0, None, 100.0, 10.0, 2.0, "T4"),
        ("b", "worker", "w2", 100.0, 100.0, 100.0, 10.0, 2.0, "T4"),
        ("c", "worker", "w3", 100.0, 50.0, 100.0, 10.0, 2.0, "T4"),
        ("d", "worker", "w4", 0.0, 7200.0, 100.0, 10.0, 2.0, "T4"),
    ])
    base = U.usage_base(s, i, t)
    assert base.count() == 4
    r = U.gpu_waste_summary(base).collect()[0]
    assert r["n"] == 1 and r["allocated_gpu_hours"] == pytest.approx(2.0)
    # The rejected policy keeps the zero-length row and extends the open one.
    inst_all = i.unionByName(frame(spark, "gpu_instances", [("z", "z", "z", "z", "z", "x", 0.0, 36000.0, "m")]))
    e = U.waste_extend_censored(base, inst_all).collect()[0]
    assert e["n"] == 3
    assert e["allocated_gpu_hours"] == pytest.approx(10.0 + 0.0 + 2.0)
    assert e["censored_pct"] == pytest.approx(100 / 3)


def test_repeated_rows_and_task_keys_multiply(spark):
    # Made-up rows: one sensor row landed twice and a task key listed twice.
    s, i, t = usage_tables(spark, [("a", "worker", "w", 0.0, 3600.0, 100.0, 50.0, 2.0, "T4")])
    base = U.usage_base(s.unionByName(s), i, t.unionByName(t))
    assert base.count() == 4
    assert U.gpu_waste_summary(base).collect()[0]["allocated_gpu_hours"] == pytest.approx(4.0)


def test_null_keys_never_match(spark):
    s, i, t = usage_tables(spark, [(None, "worker", "w", 0.0, 3600.0, 100.0, 50.0, 2.0, "T4")])
    assert U.usage_base(s, i, t).count() == 0


def test_hourly_totals_equal_summary(spark, sf001):
    from fleetcost.sources.tables import Tables
    t = Tables(spark, sf001)
    base = U.usage_base(t.gpu_sensors, t.gpu_instances, t.gpu_tasks)
    h = H.hourly_usage(base).agg(F.sum("allocated_gpu_hours").alias("a"), F.sum("used_gpu_hours").alias("u")).collect()[0]
    s = U.gpu_waste_summary(base).collect()[0]
    assert h["a"] == pytest.approx(s["allocated_gpu_hours"], rel=1e-9)
    assert h["u"] == pytest.approx(s["used_gpu_hours"], rel=1e-9)


@pytest.mark.parametrize("task,inst,expected", [
    ("worker", 2.0, "distributed_training"), ("ps", 3.0, "distributed_training"),
    ("PyTorchWorker", 8.0, "distributed_training"), ("worker", 1.0, "other"), ("ps", None, "other"),
    ("tensorflow", 1.0, "single_training"), ("tensorflow", 2.0, "other"), ("JupyterTask", 1.0, "interactive"),
    ("TensorboardTask", 1.0, "auxiliary"), ("evaluator", 4.0, "auxiliary"), ("xComputeWorker", 9.0, "other"),
    ("Worker", 2.0, "other"), (" worker", 2.0, "other"), (None, 2.0, "other"),
])
def test_workload_classes(spark, task, inst, expected):
    t = frame(spark, "gpu_tasks", [("j", task, inst, "Running", 0.0, None, 1.0, 1.0, 100.0, "T4")])
    assert U.classify_workload(t).collect()[0]["workload_class"] == expected


def test_salted_hot_keys_give_the_same_rows(spark, sf001):
    from fleetcost.sources.tables import Tables
    t = Tables(spark, sf001)
    plain = U.usage_base(t.gpu_sensors, t.gpu_instances, t.gpu_tasks, salt=False)
    # Thresholds low enough that the busiest task keys are salted.
    salted = U.usage_base(t.gpu_sensors, t.gpu_instances, t.gpu_tasks, hot_rows=20, rows_per_salt=7, salt=True)
    assert U.hot_task_keys(t.gpu_instances, 20, 7).count() > 0
    assert plain.exceptAll(salted).count() == 0 and salted.exceptAll(plain).count() == 0


def test_empty_inputs(spark):
    from fleetcost.operators import profile as P
    empty_tasks = frame(spark, "gpu_tasks", [])
    r = P.gpu_request_range(empty_tasks).collect()[0]
    assert (r["n_null"], r["n_multi_gpu"], r["n_total"]) == (0, 0, 0)
    d = P.duration_anomalies(frame(spark, "gpu_instances", [])).collect()[0]
    assert (d["n_complete"], d["n_negative"], d["n_zero_length"]) == (0, None, None)
    s, i, t = usage_tables(spark, [])
    base = U.usage_base(s, i, t)
    w = U.gpu_waste_summary(base).collect()[0]
    assert w["n"] == 0 and w["allocated_gpu_hours"] is None and w["waste_ratio"] is None
    o = U.overuse_rate(base).collect()[0]
    assert (o["n"], o["n_exceed"], o["exceed_pct"]) == (0, 0, None)


def test_salted_exclusion_report_is_unchanged(spark, sf001):
    from fleetcost.operators import model as MD
    from fleetcost.operators import usage as UU
    from fleetcost.sources.tables import Tables
    t = Tables(spark, sf001)
    base = UU.usage_base(t.gpu_sensors, t.gpu_instances, t.gpu_tasks, salt=False)
    plain = MD.exclusion_report(base, t.gpu_instances, t.gpu_tasks, t.gpu_sensors, salt=False)
    # Thresholds low enough that the busiest task keys are salted.
    assert UU.hot_task_keys(t.gpu_instances, 20, 7).count() > 0
    salted = MD.exclusion_report(base, t.gpu_instances, t.gpu_tasks, t.gpu_sensors, salt=True,
                                 hot_rows=20, rows_per_salt=7)
    assert sorted(plain.collect()) == sorted(salted.collect())
