"""Rightsizing, spot break-even, usage patterns and grouped quantiles on values worked out by hand."""

import datetime as dt

import numpy as np
import pytest

from fleetcost.operators import patterns, savings
from fleetcost.operators.quantiles import group_quantile
from fleetcost.sources.schemas import SERVING_REQUEST_SCHEMA
from tests.rows import frame

HOUR = 3600.0
POINTS = "gpu_type string, region string, plan string, valid_from timestamp, valid_to timestamp, usd_per_gpu_hour double, krw_per_gpu_hour double"


def points(spark, *prices):
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(g, "kr-1", plan, start, None, usd, usd * 1000) for g, plan, usd in prices], POINTS)


def runs_and_tasks(spark, runs):
    """Instances and tasks for runs of (job, role, planned instances, start hour, end hour)."""
    instances = [(j, r, f"i{k}", f"w{k}", "i", "Terminated", a * HOUR, b * HOUR, "m") for k, (j, r, _, a, b) in enumerate(runs)]
    tasks = {(j, r): (j, r, n, "Terminated", 0.0, 0.0, 1.0, 1.0, 100.0, "T4") for j, r, n, _, _ in runs}
    return frame(spark, "gpu_instances", instances), frame(spark, "gpu_tasks", list(tasks.values()))


def test_workers_of_one_job_lose_their_work_together(spark):
    runs = [("a", "worker", 2.0, 0, 2), ("a", "worker", 2.0, 0, 2), ("b", "worker", 2.0, 1, 3), ("c", "tensorflow", 1.0, 5, 7)]
    prices = points(spark, ("T4", "on_demand", 3.0), ("T4", "spot", 1.0))
    rows = savings.spot_interruption_breakeven(*runs_and_tasks(spark, runs), prices).collect()
    # Alone, two hours lose two. Two workers together lose four times that.
    assert {r.workload_class: (r.gpu_hours, r.lost_gpu_hours, r.min_hours_between) for r in rows} == {
        "distributed_training": (6.0, pytest.approx(10.0), pytest.approx(10 / 12)), "single_training": (2.0, 2.0, 0.5)}


def test_spot_without_an_advantage_has_no_break_even(spark):
    trace = runs_and_tasks(spark, [("c", "tensorflow", 1.0, 5, 7)])
    for prices in (points(spark, ("T4", "on_demand", 1.0), ("T4", "spot", 1.0)), points(spark, ("T4", "spot", 1.0)), points(spark)):
        assert [r.min_hours_between for r in savings.spot_interruption_breakeven(*trace, prices).collect()] == [None]


def test_requests_are_only_lowered(spark):
    schema = "group string, task_name string, job_name string, worker_name string, start_time double, end_time double, plan_gpu double, gpu_wrk_util double, gpu_type string"
    run = lambda group, plan, util, gpu_type: (group, "worker", "j", "w", 0.5 * HOUR, 2.5 * HOUR, plan, util, gpu_type)
    rows = [run("a", 100.0, 40.0, "T4"), run("a", 25.0, 40.0, "T4"), run("b", 50.0, 80.0, "T4"), run("c", 50.0, 0.0, None)]
    result = savings.request_rightsizing(spark.createDataFrame(rows, schema), points(spark, ("T4", "on_demand", 3.0))).collect()
    assert {r.group: (r.runs, r.recommended_gpu, r.allocated_gpu_hours, r.freed_gpu_hours, r.freed_usd) for r in result} == {
        "a": (2, 40.0, 2.5, pytest.approx(1.2), pytest.approx(3.6)), "b": (1, 80.0, 1.0, 0.0, 0.0), "c": (1, 0.0, 1.0, 1.0, None)}


def test_hours_in_a_row(spark):
    at = lambda hour, minute=0: dt.datetime(2026, 3, 2, hour, minute, tzinfo=dt.timezone.utc)
    requests = [(1, at(1), "a", 10, 5), (1, at(1), "a", 10, 5), (2, at(2, 59), "a", None, None), (3, at(4), "a", 5, 0), (4, at(8), None, None, None)]
    load = patterns.serving_load(spark.createDataFrame(requests, SERVING_REQUEST_SCHEMA))
    rows = {r.name: tuple(r)[1:] for r in patterns.activity(load).collect()}
    assert rows == {"a": (8, 3, 3 / 8, 2, 6.0), None: (8, 1, 1 / 8, 1, None)}


def test_nothing_to_report(spark):
    instances, tasks, jobs = (frame(spark, t, []) for t in ("gpu_instances", "gpu_tasks", "gpu_jobs"))
    serving = patterns.serving_load(spark.createDataFrame([], SERVING_REQUEST_SCHEMA))
    users = patterns.cluster_load(instances, tasks, jobs), patterns.unfinished_runs(instances, tasks, jobs)
    assert patterns.usage_patterns(*users, serving).count() == 0
    recurring = savings.recurring_runs(frame(spark, "gpu_sensors", []), instances, tasks, frame(spark, "group_tags", []))
    assert savings.request_rightsizing(recurring, points(spark)).count() == 0


@pytest.mark.parametrize("quantile", [0.0, 0.5, 0.95, 1.0])
def test_quantiles_of_groups(spark, quantile):
    rng = np.random.default_rng(5)
    groups = {"one": [7.25], "ties": [3.0] * 40 + [9.0] * 2, "wide": rng.normal(0, 50, 999).tolist(), "gap": [0.1, 0.2, 900.5, 901.0]}
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "k string, v double")
    result = {r.k: r["quantile"] for r in group_quantile(rows, ["k"], "v", quantile).collect()}
    assert result == {k: pytest.approx(np.quantile(v, quantile)) for k, v in groups.items()}
