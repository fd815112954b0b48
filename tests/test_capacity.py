"""Peaks and idle hours on small runs with values worked out by hand."""

import datetime as dt

from fleetcost.operators import capacity
from tests.rows import frame

DAY, HOUR = 86_400.0, 3600.0


def trace(spark, runs, specs=()):
    """Instances, tasks and machines for ``runs`` of (start, end, plan_gpu, gpu_type, machine)."""
    instances = [(f"j{k}", "worker", f"i{k}", f"w{k}", "i", "Terminated", a, b, m) for k, (a, b, _, _, m) in enumerate(runs)]
    tasks = [(f"j{k}", "worker", 1.0, "Terminated", a, b, 1.0, 1.0, p, g) for k, (a, b, p, g, _) in enumerate(runs)]
    machines = [(m, g, 1.0, 1.0, gpus) for m, g, gpus in specs]
    return frame(spark, "gpu_instances", instances), frame(spark, "gpu_tasks", tasks), frame(spark, "machine_specs", machines)


def peaks(spark, runs, specs=()):
    rows = capacity.peak_gpu_allocation(*trace(spark, runs, specs)).collect()
    return {(r.gpu_type, (r.day - dt.date(2026, 3, 2)).days): (r.peak_gpus, r.gpus, r.peak_share) for r in rows}


def test_a_run_that_starts_as_another_ends_adds_nothing(spark):
    runs = [(0.0, 10.0, 100.0, "T4", "a"), (10.0, 20.0, 100.0, "T4", "a"), (19.5, 30.0, 50.0, "T4", "b"), (5.0, 5.0, 800.0, "T4", "a")]
    assert peaks(spark, runs, [("a", "T4", 2.0), ("a", "T4", 2.0), ("b", "T4", None)]) == {("T4", 0): (1.5, 2.0, 0.75)}


def test_runs_are_carried_over_days_without_a_start_or_end(spark):
    runs = [(100.0, 3 * DAY, 200.0, None, "a"), (3 * DAY - 1, 3 * DAY + 1, 100.0, None, "a"), (0.0, None, 100.0, None, "a")]
    assert peaks(spark, runs) == {(None, 0): (2.0, None, None), (None, 1): (2.0, None, None), (None, 2): (3.0, None, None), (None, 3): (1.0, None, None)}


def test_no_finished_run_has_no_peak(spark):
    assert peaks(spark, [(0.0, None, 100.0, "T4", "a"), (0.0, 9.0, 0.0, "T4", "a")]) == {}


def idle(spark, runs, specs):
    instances, _, machines = trace(spark, [(a, b, 100.0, "T4", m) for a, b, m in runs], specs)
    return {r.gpu_type: tuple(r)[1:] for r in capacity.idle_machine_hours(instances, machines).collect()}


def test_hours_are_busy_open_or_idle(spark):
    runs = [
        (0.0, 10 * HOUR, "elsewhere"),  # ten hours are observed
        (0.5 * HOUR, 3 * HOUR, "a"), (1.0 * HOUR, 2 * HOUR, "a"), (2.9 * HOUR, 3.1 * HOUR, "a"), (2.9 * HOUR, 3.1 * HOUR, "a"),
        (5.5 * HOUR, None, "a"), (7 * HOUR, 8 * HOUR, "a"), (9 * HOUR, 9 * HOUR, "a"), (None, 9 * HOUR, "a"), (4 * HOUR, 3 * HOUR, "b"),
    ]
    # a: busy in hours 0 to 3 and 7, open in 5, 6, 8 and 9, idle in 4. b never runs.
    assert idle(spark, runs, [("a", "T4", 8.0), ("a", "T4", 8.0), ("b", "T4", None), (None, "T4", 8.0)]) == {"T4": (2, 20, 5, 4, 11, 8.0)}


def test_machines_without_any_run_observed(spark):
    assert idle(spark, [], [("a", None, 8.0)]) == {None: (1, 0, 0, 0, 0, 0.0)}


def test_shared_gpus_are_rounded_up_once(spark):
    runs = [
        (0.0, HOUR, 50.0, "T4", "a"), (0.0, 2 * HOUR, 50.0, "T4", "a"),  # one GPU for an hour, then half of one
        (0.0, HOUR, 50.0, "T4", "b"), (0.0, HOUR, 25.0, "T4", None), (0.0, HOUR, 25.0, "T4", None),
    ]
    instances, tasks, _ = trace(spark, runs)
    assert [tuple(r) for r in capacity.gpu_sharing_savings(instances, tasks).collect()] == [("T4", 5, 2.5, 6.0, 5.0, 1 - 5 / 6)]
