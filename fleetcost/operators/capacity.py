"""Capacity of the fleet against its load: moments of peak allocation, idle hours.

Load is taken from all runs, with or without sensor readings. Nothing here makes a row
for every hour of a run: a run is one step up and one step down, or one stretch of hours,
and steps and stretches are summed before anything is put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcost.functions import measures as M
from fleetcost.functions import timeaxis as TA
from fleetcost.operators.model import fleet_gpus
from fleetcost.operators.usage import TASK_KEY

_EARLIER = (Window.unboundedPreceding, -1)


def finished_runs(instances: DataFrame, tasks: DataFrame) -> DataFrame:
    """Each run that ended after it started, paired with its task's rows that request a GPU.

    ``status`` is the run's own. NULL keys never match, and repeated rows count each
    time. A sweep job's many runs meet few task rows, so adaptive execution can split
    their partition.
    """
    i = instances.where("end_time > start_time").select(*TASK_KEY, "machine", "status", "start_time", "end_time")
    t = tasks.where("plan_gpu > 0").select(*TASK_KEY, "inst_num", "plan_gpu", "gpu_type")
    return i.join(t, TASK_KEY)


def _steps(runs: DataFrame, keys: list[str], held: list[str]) -> DataFrame:
    """Change in what runs hold, and in their number, at each moment of each group.

    A run is up at its start and down at its end. What starts and ends at the same
    moment is one step, so a run never overlaps the one that follows it.
    """
    up = F.struct(F.col("start_time").alias("at"), *held, F.lit(1).alias("running"))
    down = F.struct(F.col("end_time").alias("at"), *((-F.col(c)).alias(c) for c in held), F.lit(-1).alias("running"))
    steps = runs.select(*keys, F.inline(F.array(up, down)))
    return steps.groupBy(*keys, "at").agg(*(F.sum(c).alias(c) for c in [*held, "running"]))


def running_totals(runs: DataFrame, keys: list[str], held: list[str]) -> DataFrame:
    """What a group's runs hold together from each moment ``at`` to the ``next``, while any is ``running``.

    ``held`` names number columns of ``runs``, each replaced by its total. Steps are summed
    per hour first. A group has few hours, so running totals over them
    give the level at which each one starts, and the moments inside an hour are put in
    order hour by hour: no task sweeps all of a group.
    """
    sums = [*held, "running"]
    steps = _steps(runs, keys, held).withColumn("hour", F.floor(F.col("at") / TA.SECONDS_PER_HOUR))
    hours = steps.groupBy(*keys, "hour").agg(*(F.sum(c).alias(c) for c in sums), F.min("at").alias("first"))
    over = Window.partitionBy(*keys).orderBy("hour")
    before = lambda c: F.coalesce(F.sum(c).over(over.rowsBetween(*_EARLIER)), F.lit(0))
    hours = hours.select(
        *(F.col(k).alias(f"of_{k}") for k in [*keys, "hour"]), *(before(c).alias(f"{c}_before") for c in sums),
        F.lead("first").over(over).alias("later"),
    )
    same = [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in keys]
    inside = steps.join(hours, [*same, F.col("hour") == F.col("of_hour")])
    order = Window.partitionBy(*keys, "hour").orderBy("at")
    return inside.select(
        *keys, "at", F.coalesce(F.lead("at").over(order), "later").alias("next"),
        *((F.col(f"{c}_before") + F.sum(c).over(order)).alias(c) for c in sums),
    ).where("running > 0")


def _levels(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Percent of GPUs held by a group, as ``level``, between the moments at which that changes."""
    return running_totals(runs, keys, ["plan_gpu"]).withColumnRenamed("plan_gpu", "level").drop("running")


def peak_gpu_allocation(instances: DataFrame, tasks: DataFrame, machines: DataFrame) -> DataFrame:
    """The most GPUs held at one moment, per GPU type and UTC day, against those owned.

    A level that lasts over midnight counts for each day it reaches.
    """
    first, last = F.floor(F.col("at") / TA.SECONDS_PER_DAY), F.ceil(F.col("next") / TA.SECONDS_PER_DAY) - 1
    days = _levels(finished_runs(instances, tasks), ["gpu_type"]).select("gpu_type", "level", F.explode(F.sequence(first, last)).alias("day"))
    peaks = days.groupBy("gpu_type", "day").agg((F.max("level") / 100).alias("peak_gpus"))
    fleet = fleet_gpus(machines).where("gpus > 0").select("gpu_type", "gpus")
    return peaks.join(fleet, "gpu_type", "left").select(
        "gpu_type", _date("day").alias("day"), "peak_gpus", "gpus", (F.col("peak_gpus") / F.col("gpus")).alias("peak_share")
    )


def gpu_sharing_savings(instances: DataFrame, tasks: DataFrame) -> DataFrame:
    """GPU-hours that runs occupy per GPU type in whole GPUs, each run for itself and sharing with others.

    Runs of a type share on their machine; one without a machine shares with none. An
    excess of less than a millionth over a whole number of GPUs is not rounded up.
    """
    whole = lambda percent: F.ceil(percent / 100 - F.lit(1e-6))
    hours = (F.col("end_time") - F.col("start_time")) / TA.SECONDS_PER_HOUR
    runs = finished_runs(instances, tasks)
    alone = hours * whole(F.col("plan_gpu"))
    each = runs.groupBy("gpu_type").agg(
        F.count("*").alias("runs"), (F.sum(hours * F.col("plan_gpu")) / 100).alias("requested_gpu_hours"),
        F.sum(alone).alias("unshared_gpu_hours"), F.sum(F.when(F.col("machine").isNull(), alone).otherwise(0.0)).alias("elsewhere"),
    )
    levels = _levels(runs.where("machine is not null"), ["gpu_type", "machine"])
    together = levels.groupBy(F.col("gpu_type").alias("type")).agg(
        F.sum((F.col("next") - F.col("at")) / TA.SECONDS_PER_HOUR * whole(F.col("level"))).alias("shared")
    )
    shared = F.coalesce("shared", F.lit(0.0)) + F.col("elsewhere")
    return each.join(together, F.col("gpu_type").eqNullSafe(F.col("type")), "left").select(
        "gpu_type", "runs", "requested_gpu_hours", "unshared_gpu_hours", shared.alias("shared_gpu_hours"),
        (1 - M.safe_div(shared, F.col("unshared_gpu_hours"))).alias("saved_share"),
    )


def queue_delay(jobs: DataFrame, tasks: DataFrame, instances: DataFrame) -> DataFrame:
    """Seconds from a job's submission to its first worker start, per user and requested GPU type.

    Runs are reduced to the first start of their task before they meet it, so a sweep
    job is one row. Repeated rows change nothing, and negative delays are kept.
    """
    submitted = jobs.where("job_name is not null").groupBy("job_name").agg(F.min("start_time").alias("submitted"), F.min("user").alias("user"))
    submitted = submitted.where("submitted is not null")
    started = instances.groupBy(*TASK_KEY).agg(F.min("start_time").alias("started"))
    typed = tasks.select(*TASK_KEY, "gpu_type").distinct().join(started, TASK_KEY, "left")
    pairs = typed.groupBy("job_name", "gpu_type").agg(F.min("started").alias("started")).join(submitted, "job_name")
    delay = F.col("started") - F.col("submitted")
    return pairs.groupBy("user", "gpu_type").agg(
        F.count("*").alias("jobs"), F.count_if(F.col("started").isNull()).alias("never_started"),
        F.percentile(delay, 0.5).alias("median_delay_s"), F.percentile(delay, 0.9).alias("p90_delay_s"),
    )


def gpu_memory_headroom(sensors: DataFrame, tasks: DataFrame, memory: DataFrame) -> DataFrame:
    """Share of the requested GPU memory left unused per GPU type and role, on average and at peak.

    A request for part of a GPU asks for that part of its memory. Shares are ratios of
    sums and can be negative, as use above the request is not clipped.
    """
    s = sensors.where("avg_gpu_wrk_mem is not null and max_gpu_wrk_mem is not null").select(*TASK_KEY, "avg_gpu_wrk_mem", "max_gpu_wrk_mem")
    t = tasks.where("plan_gpu > 0").select(*TASK_KEY, "plan_gpu", "gpu_type").join(memory.select("gpu_type", "memory_gb"), "gpu_type")
    sums = s.join(t, TASK_KEY).groupBy("gpu_type", "task_name").agg(
        F.count("*").alias("readings"), F.sum(F.col("plan_gpu") / 100 * F.col("memory_gb")).alias("requested_gb"),
        F.sum("avg_gpu_wrk_mem").alias("used"), F.sum("max_gpu_wrk_mem").alias("peak"),
    )
    unused = lambda used: 1 - M.safe_div(F.col(used), F.col("requested_gb"))
    return sums.select("gpu_type", "task_name", "readings", "requested_gb", unused("used").alias("unused_share"), unused("peak").alias("unused_at_peak_share"))


def _date(day: str) -> Column:
    return F.date_add(F.lit(TA.TRACE_ORIGIN_DATE), F.col(day).cast("int"))


def idle_machine_hours(instances: DataFrame, machines: DataFrame) -> DataFrame:
    """Hours in which machines of the inventory ran something, may have, or were idle, per GPU type.

    An hour is busy if a finished run overlaps it, else open if an unfinished run had
    started, else idle. Of the runs that start in the same hour on a machine the
    latest end is enough, so a machine has at most one row for each hour of the trace
    when its stretches are merged.
    """
    hour = lambda c: F.floor(F.col(c) / TA.SECONDS_PER_HOUR)
    last_hour = lambda c: F.ceil(F.col(c) / TA.SECONDS_PER_HOUR) - 1
    window = instances.select(F.min("start_time").alias("start"), F.max("end_time").alias("end")).select(
        hour("start").alias("window_first"), last_hour("end").alias("window_last")
    )
    starts = instances.where("machine is not null and start_time is not null").groupBy("machine", hour("start_time").alias("first")).agg(
        F.max(F.when(F.col("end_time") > F.col("start_time"), last_hour("end_time"))).alias("last"),
        F.count_if(F.col("end_time").isNull()).alias("unfinished"),
    )
    order = Window.partitionBy("machine").orderBy("first")
    covered = F.max("last").over(order.rowsBetween(*_EARLIER))
    open_from = F.min(F.when(F.col("unfinished") > 0, F.col("first"))).over(Window.partitionBy("machine"))
    fresh = starts.select("machine", "last", F.greatest("first", covered + 1).alias("first"), open_from.alias("open_from"))
    length = lambda a, b: F.greatest(F.coalesce(b - a + 1, F.lit(0)), F.lit(0))
    load = fresh.groupBy("machine").agg(
        F.sum(length(F.col("first"), F.col("last"))).alias("busy"),
        # greatest() passes over NULL, so a machine without an unfinished run needs a test.
        F.sum(F.when(F.col("open_from").isNull(), 0).otherwise(length(F.greatest("first", "open_from"), F.col("last")))).alias("busy_late"),
        F.min("open_from").alias("open_from"),
    )
    specs = machines.where("machine is not null").groupBy("machine").agg(F.min("gpu_type").alias("gpu_type"), F.max("cap_gpu").alias("cap_gpu"))
    m = specs.join(load, "machine", "left").crossJoin(F.broadcast(window))
    m = m.select(
        "gpu_type", "cap_gpu", length(F.col("window_first"), F.col("window_last")).alias("hours"), F.coalesce("busy", F.lit(0)).alias("busy"),
        (length(F.col("open_from"), F.col("window_last")) - F.coalesce("busy_late", F.lit(0))).alias("open"),
    ).withColumn("open", F.greatest("open", F.lit(0)))
    m = m.withColumn("idle", F.col("hours") - F.col("busy") - F.col("open"))
    total = lambda c: F.sum(c).cast("bigint").alias(f"{c}_hours" if c != "hours" else "machine_hours")
    return m.groupBy("gpu_type").agg(
        F.count("*").alias("machines"), total("hours"), total("busy"), total("open"), total("idle"),
        F.sum(F.coalesce("cap_gpu", F.lit(0.0)) * F.col("idle")).alias("idle_gpu_hours"),
    )


# -- Expected results in DuckDB SQL over the tables, for tests ---------------

# Finished runs with their tasks' requests, as the relation ``runs``.
FINISHED_RUNS_BODY = """
runs AS (SELECT i.job_name, i.task_name, i.machine, i.status, i.start_time, i.end_time, t.inst_num, t.plan_gpu, t.gpu_type
         FROM gpu_instances i JOIN gpu_tasks t ON i.job_name = t.job_name AND i.task_name = t.task_name
         WHERE i.end_time > i.start_time AND t.plan_gpu > 0)
"""

# The load at every moment at which it can be highest: starts of runs and of days.
PEAK_GPU_ALLOCATION_SQL = "WITH " + FINISHED_RUNS_BODY + """,
moments AS (SELECT gpu_type, start_time AS moment FROM runs
            UNION SELECT gpu_type, unnest(range(CAST(floor(start_time / 86400) AS BIGINT) + 1, CAST(ceil(end_time / 86400) AS BIGINT))) * 86400.0
            FROM runs),
levels AS (SELECT m.gpu_type, m.moment, sum(r.plan_gpu) / 100 AS level
           FROM moments m JOIN runs r ON r.gpu_type IS NOT DISTINCT FROM m.gpu_type AND r.start_time <= m.moment AND m.moment < r.end_time
           GROUP BY m.gpu_type, m.moment),
peaks AS (SELECT gpu_type, CAST(floor(moment / 86400) AS INTEGER) AS d, max(level) AS peak_gpus FROM levels GROUP BY 1, 2),
owned AS (SELECT gpu_type, sum(cap) AS gpus
          FROM (SELECT gpu_type, machine, max(cap_gpu) AS cap FROM machine_specs WHERE machine IS NOT NULL GROUP BY 1, 2)
          GROUP BY gpu_type HAVING sum(cap) > 0)
SELECT p.gpu_type, CAST(DATE '2026-03-02' + p.d AS DATE) AS day, p.peak_gpus, o.gpus, p.peak_gpus / o.gpus AS peak_share
FROM peaks p LEFT JOIN owned o ON o.gpu_type = p.gpu_type
"""

# GPUs held per type and machine between all moments at which that changes.
GPU_SHARING_SAVINGS_SQL = "WITH " + FINISHED_RUNS_BODY + """,
each AS (SELECT gpu_type, count(*) AS runs, sum((end_time - start_time) / 3600 * plan_gpu / 100) AS requested,
                sum((end_time - start_time) / 3600 * ceil(plan_gpu / 100 - 1e-6)) AS unshared,
                coalesce(sum((end_time - start_time) / 3600 * ceil(plan_gpu / 100 - 1e-6)) FILTER (WHERE machine IS NULL), 0) AS elsewhere
         FROM runs GROUP BY gpu_type),
moments AS (SELECT gpu_type, machine, start_time AS moment FROM runs WHERE machine IS NOT NULL
            UNION SELECT gpu_type, machine, end_time FROM runs WHERE machine IS NOT NULL),
spans AS (SELECT *, lead(moment) OVER (PARTITION BY gpu_type, machine ORDER BY moment) AS until FROM moments),
held AS (SELECT s.gpu_type, s.until - s.moment AS seconds, sum(r.plan_gpu) / 100 AS level
         FROM spans s JOIN runs r ON r.gpu_type IS NOT DISTINCT FROM s.gpu_type AND r.machine = s.machine
                                 AND r.start_time <= s.moment AND s.moment < r.end_time
         GROUP BY s.gpu_type, s.machine, s.moment, s.until),
shared AS (SELECT gpu_type, sum(seconds / 3600 * ceil(level - 1e-6)) AS hours FROM held GROUP BY gpu_type)
SELECT e.gpu_type, e.runs, e.requested AS requested_gpu_hours, e.unshared AS unshared_gpu_hours,
       coalesce(s.hours, 0) + e.elsewhere AS shared_gpu_hours, 1 - (coalesce(s.hours, 0) + e.elsewhere) / e.unshared AS saved_share
FROM each e LEFT JOIN shared s ON s.gpu_type IS NOT DISTINCT FROM e.gpu_type
"""

QUEUE_DELAY_SQL = """
WITH sub AS (SELECT job_name, min(start_time) AS submitted, min("user") AS "user" FROM gpu_jobs
             GROUP BY job_name HAVING min(start_time) IS NOT NULL AND job_name IS NOT NULL),
pairs AS (SELECT DISTINCT t.job_name, t.gpu_type FROM gpu_tasks t JOIN sub ON sub.job_name = t.job_name),
first AS (SELECT t.job_name, t.gpu_type, min(i.start_time) AS started
          FROM gpu_tasks t JOIN gpu_instances i ON i.job_name = t.job_name AND i.task_name = t.task_name GROUP BY 1, 2),
d AS (SELECT sub."user", p.gpu_type, f.started - sub.submitted AS delay
      FROM pairs p JOIN sub ON sub.job_name = p.job_name
      LEFT JOIN first f ON f.job_name = p.job_name AND f.gpu_type IS NOT DISTINCT FROM p.gpu_type)
SELECT "user", gpu_type, count(*) AS jobs, count(*) FILTER (WHERE delay IS NULL) AS never_started,
       quantile_cont(delay, 0.5) AS median_delay_s, quantile_cont(delay, 0.9) AS p90_delay_s
FROM d GROUP BY "user", gpu_type
"""

GPU_MEMORY_HEADROOM_SQL = """
SELECT t.gpu_type, t.task_name, count(*) AS readings, sum(t.plan_gpu / 100 * m.memory_gb) AS requested_gb,
       1 - sum(s.avg_gpu_wrk_mem) / nullif(sum(t.plan_gpu / 100 * m.memory_gb), 0) AS unused_share,
       1 - sum(s.max_gpu_wrk_mem) / nullif(sum(t.plan_gpu / 100 * m.memory_gb), 0) AS unused_at_peak_share
FROM gpu_sensors s JOIN gpu_tasks t ON s.job_name = t.job_name AND s.task_name = t.task_name
JOIN gpu_memory m ON m.gpu_type = t.gpu_type
WHERE t.plan_gpu > 0 AND s.avg_gpu_wrk_mem IS NOT NULL AND s.max_gpu_wrk_mem IS NOT NULL
GROUP BY t.gpu_type, t.task_name
"""

# Every machine and hour looked up in the runs.
IDLE_MACHINE_HOURS_SQL = """
WITH span AS (SELECT CAST(floor(min(start_time) / 3600) AS BIGINT) AS a, CAST(ceil(max(end_time) / 3600) AS BIGINT) AS b FROM gpu_instances),
m AS (SELECT machine, min(gpu_type) AS gpu_type, max(cap_gpu) AS cap_gpu FROM machine_specs WHERE machine IS NOT NULL GROUP BY machine),
grid AS (SELECT m.*, unnest(range(span.a, span.b)) AS h FROM m, span),
busy AS (SELECT DISTINCT machine, unnest(range(CAST(floor(start_time / 3600) AS BIGINT), CAST(ceil(end_time / 3600) AS BIGINT))) AS h
         FROM gpu_instances WHERE end_time > start_time),
unfinished AS (SELECT machine, min(start_time) AS since FROM gpu_instances WHERE end_time IS NULL GROUP BY machine),
state AS (SELECT g.*, b.h IS NOT NULL AS busy, b.h IS NULL AND coalesce(u.since < (g.h + 1) * 3600, false) AS open
          FROM grid g LEFT JOIN busy b ON b.machine = g.machine AND b.h = g.h LEFT JOIN unfinished u ON u.machine = g.machine)
SELECT gpu_type, count(DISTINCT machine) AS machines, count(*) AS machine_hours, count(*) FILTER (WHERE busy) AS busy_hours,
       count(*) FILTER (WHERE open) AS open_hours, count(*) FILTER (WHERE NOT busy AND NOT open) AS idle_hours,
       coalesce(sum(cap_gpu) FILTER (WHERE NOT busy AND NOT open), 0) AS idle_gpu_hours
FROM state GROUP BY gpu_type
"""
