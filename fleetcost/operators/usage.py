"""The joined usage rows and the waste measures built on them.

``usage_base`` joins every sensor reading to its worker's runs and its task.
All waste figures are ratios of sums over those rows, never means of ratios:
``waste = 1 - sum(used) / sum(allocated)``.

Scale notes: the sensor-to-instance join is on (job, task, worker), which is
spread evenly; the task join is on (job, task), where one long sweep job can
hold a large share of the rows. Waste figures sum the runs of a task before
that join (:func:`task_usage`). Only what returns a row per run joins the runs
themselves; hot task keys are then salted (see :func:`usage_base`). Operators
take either kind of frame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcost.functions import measures as M

WORKER_KEY = ["job_name", "task_name", "worker_name"]
TASK_KEY = ["job_name", "task_name"]


# A (job, task) key with more instance rows than this is spread over salts.
HOT_KEY_ROWS = 2_000_000
# Rows per salt of a hot key.
ROWS_PER_SALT = 500_000


def hot_task_keys(instances: DataFrame, hot_rows: int = HOT_KEY_ROWS, rows_per_salt: int = ROWS_PER_SALT) -> DataFrame:
    """(job_name, task_name, salts) for task keys holding more than ``hot_rows`` runs.

    A partial aggregate over two key columns of the instance scan. At most
    rows / hot_rows keys can qualify, so the result is bounded and safe to
    broadcast.
    """
    counts = instances.where(F.col("job_name").isNotNull() & F.col("task_name").isNotNull()).groupBy(*TASK_KEY).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    return counts.where(F.col("_rows") > hot_rows).select(
        *TASK_KEY, F.ceil(F.col("_rows") / rows_per_salt).cast("int").alias("_salts")
    )


def usage_base(sensors: DataFrame, instances: DataFrame, tasks: DataFrame, hot_rows: int = HOT_KEY_ROWS,
               rows_per_salt: int = ROWS_PER_SALT, salt: bool = True) -> DataFrame:
    """Sensor x instance x task rows with a positive request and a known start.

    No deduplication: repeated rows, retries and repeated task keys each give
    their own rows. NULL keys never match. Times are the instance's; status,
    gpu_type and the request are the task's.

    The task join is on (job, task), where one long sweep job can hold a
    large share of all runs. Keys with more than ``hot_rows`` runs are
    spread over salts: each of their runs gets a salt from a hash of its
    worker name (deterministic, so a recomputed task lands its rows in the
    same place), and their task rows are repeated once per salt. Other keys
    get salt 0, so the join is unchanged for them. ``salt=False`` joins
    without looking for hot keys.
    """
    s = sensors.select(*WORKER_KEY, "gpu_wrk_util", "cpu_usage")
    i = instances.where(F.col("start_time").isNotNull()).select(
        *WORKER_KEY, "machine", "start_time", "end_time"
    )
    t = tasks.where(F.col("plan_gpu") > 0).select(
        *TASK_KEY, "plan_gpu", "plan_cpu", "gpu_type", "status", "inst_num"
    )
    runs = s.join(i, WORKER_KEY, "inner")
    return _usage_columns(task_join(runs, t, instances, salt, hot_rows, rows_per_salt))


def task_join(runs: DataFrame, task_side: DataFrame, instances: DataFrame, salt: bool = True,
              hot_rows: int = HOT_KEY_ROWS, rows_per_salt: int = ROWS_PER_SALT) -> DataFrame:
    """Inner join of worker-keyed rows to task-keyed rows on (job, task).

    With ``salt`` task keys holding more than ``hot_rows`` runs are spread
    over salts: each worker row takes a salt from a hash of
    its worker name, and the task rows of a hot key are repeated once per
    salt. Other keys keep salt 0 and join as usual.
    """
    if not salt:
        return runs.join(task_side, TASK_KEY, "inner")
    hot = F.broadcast(hot_task_keys(instances, hot_rows, rows_per_salt))
    left = runs.join(hot, TASK_KEY, "left").withColumn(
        "_salt", F.coalesce(F.pmod(F.xxhash64("worker_name"), F.col("_salts")).cast("int"), F.lit(0))
    ).drop("_salts")
    right = task_side.join(hot, TASK_KEY, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1))
    ).drop("_salts")
    return left.join(right, [*TASK_KEY, "_salt"], "inner").drop("_salt")


def _usage_columns(joined: DataFrame) -> DataFrame:
    return joined.select(
        "job_name", "task_name", "worker_name", "machine",
        "gpu_wrk_util", "cpu_usage", "plan_gpu", "plan_cpu", "gpu_type", "status",
        "inst_num", "start_time", "end_time",
        F.col("end_time").isNull().alias("censored"),
    )


def closed_usage(base: DataFrame) -> DataFrame:
    """Rows the adopted policy keeps: an end time and a strictly positive length.

    Adds ``seconds`` (run length) for the GPU-hour sums.
    """
    seconds = F.col("end_time") - F.col("start_time")
    return base.where(F.col("end_time").isNotNull() & (seconds > 0)).withColumn("seconds", seconds)


def task_usage(sensors: DataFrame, instances: DataFrame, tasks: DataFrame) -> DataFrame:
    """What :func:`closed_usage` rows add up to per task: ``runs``, ``seconds`` and ``used_seconds``.

    Runs are summed before they meet their task, so a sweep job of millions of runs is
    one row in that join. Waste figures need no more than these sums.
    """
    seconds = F.col("end_time") - F.col("start_time")
    i = instances.select(*WORKER_KEY, seconds.alias("seconds")).where("seconds > 0")
    sums = sensors.select(*WORKER_KEY, "gpu_wrk_util").join(i, WORKER_KEY).groupBy(*TASK_KEY).agg(
        F.count("*").alias("runs"), F.sum("seconds").alias("seconds"), F.sum(F.col("seconds") * F.col("gpu_wrk_util")).alias("used_seconds")
    )
    return sums.join(tasks.where("plan_gpu > 0").select(*TASK_KEY, "plan_gpu", "gpu_type", "status", "inst_num"), TASK_KEY)


def _summed(usage: DataFrame) -> DataFrame:
    """Usage rows, or the sums of :func:`task_usage`, as sums."""
    if "runs" in usage.columns:
        return usage
    return closed_usage(usage).withColumns({"runs": F.lit(1), "used_seconds": F.col("seconds") * F.col("gpu_wrk_util")})


def _sum_aggs() -> list[Column]:
    return [
        F.coalesce(F.sum("runs"), F.lit(0)).alias("n"),
        M.allocated_gpu_hours(F.col("seconds"), F.col("plan_gpu")).alias("allocated_gpu_hours"),
        (F.sum("used_seconds") / M.PERCENT_SECONDS_PER_GPU_HOUR).alias("used_gpu_hours"),
    ]


def _waste_aggs(seconds: Column | None = None) -> list[Column]:
    seconds = F.col("seconds") if seconds is None else seconds
    alloc = M.allocated_gpu_hours(seconds, F.col("plan_gpu"))
    used = M.used_gpu_hours(seconds, F.col("gpu_wrk_util"))
    return [
        F.count(F.lit(1)).alias("n"),
        alloc.alias("allocated_gpu_hours"),
        used.alias("used_gpu_hours"),
    ]


def gpu_waste_summary(base: DataFrame) -> DataFrame:
    """Headline waste over closed, sensor-covered runs (censored excluded)."""
    return (
        _summed(base)
        .agg(*_sum_aggs())
        .withColumn("waste_ratio", M.waste_ratio(F.col("used_gpu_hours"), F.col("allocated_gpu_hours")))
    )


def waste_extend_censored(base: DataFrame, instances: DataFrame) -> DataFrame:
    """Rejected comparison policy: censored runs extended to the trace horizon.

    The horizon is the latest end time of the whole instance table; it is a
    one-row aggregate, so joining it is a broadcast of one row.
    """
    horizon = instances.agg(F.max("end_time").alias("_horizon"))
    seconds = F.coalesce(F.col("end_time"), F.col("_horizon")) - F.col("start_time")
    kept = base.crossJoin(F.broadcast(horizon)).withColumn("seconds", seconds).where(F.col("seconds") >= 0)
    return (
        kept.agg(*_waste_aggs(), M.count_where(F.col("censored")).alias("_n_censored"))
        .select(
            "n", "allocated_gpu_hours", "used_gpu_hours",
            M.waste_ratio(F.col("used_gpu_hours"), F.col("allocated_gpu_hours")).alias("waste_ratio"),
            M.pct(F.col("_n_censored"), F.col("n")).alias("censored_pct"),
        )
    )


def _grouped_waste(base: DataFrame, key: Column, name: str) -> DataFrame:
    return (
        _summed(base)
        .groupBy(key.alias(name))
        .agg(*_sum_aggs())
        .withColumn("waste_ratio", M.waste_ratio(F.col("used_gpu_hours"), F.col("allocated_gpu_hours")))
    )


def waste_by_role(base: DataFrame, min_hours: float = 100.0) -> DataFrame:
    """Waste per task role holding strictly more than ``min_hours`` GPU-hours."""
    g = _grouped_waste(base, F.col("task_name"), "task_name")
    return g.where(F.col("allocated_gpu_hours") > min_hours).select(
        "task_name", "n", "allocated_gpu_hours", "waste_ratio"
    )


def waste_by_gpu_type(base: DataFrame) -> DataFrame:
    """Waste per requested GPU type; an untyped task is the group '<NULL>'."""
    g = _grouped_waste(base, M.label_null(F.col("gpu_type")), "gpu_type")
    return g.select("gpu_type", "n", "allocated_gpu_hours", "waste_ratio")


def waste_by_status(base: DataFrame) -> DataFrame:
    """Allocation, its share of the total and waste per task status.

    The share's grand total is a one-row aggregate of the grouped rows,
    broadcast back to them.
    """
    g = M.with_total(_grouped_waste(base, F.col("status"), "status"), "allocated_gpu_hours", "_total")
    return g.select(
        "status", "n", "allocated_gpu_hours",
        M.safe_div(F.lit(100.0) * F.col("allocated_gpu_hours"), F.col("_total")).alias("pct_of_allocated"),
        "waste_ratio",
    )


def waste_by_workload_class(base: DataFrame) -> DataFrame:
    """Waste per workload class of each row's task."""
    g = _grouped_waste(base, M.workload_class(F.col("task_name"), F.col("inst_num")), "workload_class")
    used = F.coalesce(F.col("used_gpu_hours"), F.lit(0.0))
    return g.select(
        "workload_class", "n", "allocated_gpu_hours", used.alias("used_gpu_hours"),
        M.waste_ratio(used, F.col("allocated_gpu_hours")).alias("waste_ratio"),
    )


def overuse_rate(base: DataFrame) -> DataFrame:
    """Share of all joined rows whose reading exceeds the task's request."""
    return base.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("gpu_wrk_util") > F.col("plan_gpu")).cast("long").alias("n_exceed"),
    ).withColumn("exceed_pct", M.pct(F.col("n_exceed"), F.col("n")))


def overuse_flags(base: DataFrame) -> DataFrame:
    """Every joined row, flagged if its reading exceeds the task's request. Nothing is
    dropped or clipped; a missing reading exceeds nothing."""
    exceeds = F.coalesce(F.col("gpu_wrk_util") > F.col("plan_gpu"), F.lit(False))
    return base.select(
        "job_name", "task_name", "worker_name", "machine", "gpu_type", "plan_gpu", "gpu_wrk_util", exceeds.alias("exceeds_request")
    )


def job_users(jobs: DataFrame) -> DataFrame:
    """One user per job name: the smallest non-NULL user among its rows."""
    return jobs.where(F.col("job_name").isNotNull()).groupBy("job_name").agg(F.min("user").alias("user"))


def waste_by_user_top(base: DataFrame, jobs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` users who left the most allocated GPU-hours unused.

    Hours are summed per job before users are joined, so a job with many runs
    meets its user as one row.
    """
    per_job = _summed(base).groupBy("job_name").agg(*_sum_aggs())
    g = per_job.join(job_users(jobs), "job_name", "left").groupBy("user").agg(
        F.sum("allocated_gpu_hours").alias("allocated_gpu_hours"), F.sum("used_gpu_hours").alias("used_gpu_hours")
    )
    g = g.select(
        "user", "allocated_gpu_hours",
        F.coalesce(F.col("used_gpu_hours"), F.lit(0.0)).alias("used_gpu_hours"),
    ).withColumn("wasted_gpu_hours", F.col("allocated_gpu_hours") - F.col("used_gpu_hours"))
    top = g.orderBy(F.col("wasted_gpu_hours").desc(), F.col("user").asc_nulls_last()).limit(k)
    # The top-k has at most k rows, so ranking it in one partition is bounded.
    rank = F.row_number().over(
        Window.partitionBy().orderBy(F.col("wasted_gpu_hours").desc(), F.col("user").asc_nulls_last())
    )
    return top.select(
        rank.cast("int").alias("rank"), "user", "allocated_gpu_hours", "used_gpu_hours", "wasted_gpu_hours",
        M.waste_ratio(F.col("used_gpu_hours"), F.col("allocated_gpu_hours")).alias("waste_ratio"),
    )


def task_requested_gpus(tasks: DataFrame) -> DataFrame:
    """Task-grain GPU request: per-instance request times planned instances."""
    return tasks.select(
        "job_name", "task_name", "inst_num", "plan_gpu",
        (F.col("plan_gpu") / F.lit(100.0) * F.col("inst_num")).alias("requested_gpus"),
    )


def classify_workload(tasks: DataFrame) -> DataFrame:
    """Workload class per task row, from role and planned instance count."""
    return tasks.select(
        "job_name", "task_name", "inst_num",
        M.workload_class(F.col("task_name"), F.col("inst_num")).alias("workload_class"),
    )


# -- Expected results in DuckDB SQL over the tables, for tests ---------------

USAGE_BASE_SQL = """
SELECT i.job_name, i.task_name, i.worker_name, i.machine, s.gpu_wrk_util, s.cpu_usage,
       t.plan_gpu, t.plan_cpu, t.gpu_type, t.status, t.inst_num, i.start_time, i.end_time,
       i.end_time IS NULL AS censored
FROM gpu_sensors s
JOIN gpu_instances i ON s.job_name = i.job_name AND s.task_name = i.task_name AND s.worker_name = i.worker_name
JOIN gpu_tasks t ON t.job_name = i.job_name AND t.task_name = i.task_name
WHERE t.plan_gpu > 0 AND i.start_time IS NOT NULL
"""

# Closed rows (end known, positive length) with their length in seconds.
CLOSED_CTE = f"""
WITH base AS ({USAGE_BASE_SQL}),
closed AS (SELECT *, end_time - start_time AS sec FROM base
           WHERE end_time IS NOT NULL AND end_time - start_time > 0)
"""

GPU_WASTE_SUMMARY_SQL = CLOSED_CTE + """
SELECT count(*)::BIGINT AS n,
       sum(sec * plan_gpu) / 360000.0 AS allocated_gpu_hours,
       sum(sec * gpu_wrk_util) / 360000.0 AS used_gpu_hours,
       1 - sum(sec * gpu_wrk_util) / nullif(sum(sec * plan_gpu), 0) AS waste_ratio
FROM closed
"""

WASTE_EXTEND_CENSORED_SQL = f"""
WITH base AS ({USAGE_BASE_SQL}),
horizon AS (SELECT max(end_time) AS h FROM gpu_instances),
ext AS (SELECT b.*, coalesce(b.end_time, horizon.h) - b.start_time AS sec FROM base b, horizon
        WHERE coalesce(b.end_time, horizon.h) - b.start_time >= 0)
SELECT count(*)::BIGINT AS n,
       sum(sec * plan_gpu) / 360000.0 AS allocated_gpu_hours,
       sum(sec * gpu_wrk_util) / 360000.0 AS used_gpu_hours,
       1 - sum(sec * gpu_wrk_util) / nullif(sum(sec * plan_gpu), 0) AS waste_ratio,
       100.0::DOUBLE * count(*) FILTER (WHERE censored) / count(*) AS censored_pct
FROM ext
"""

WASTE_BY_ROLE_SQL = CLOSED_CTE + """
SELECT task_name, count(*)::BIGINT AS n, sum(sec * plan_gpu) / 360000.0 AS allocated_gpu_hours,
       1 - sum(sec * gpu_wrk_util) / nullif(sum(sec * plan_gpu), 0) AS waste_ratio
FROM closed GROUP BY task_name HAVING sum(sec * plan_gpu) / 360000.0 > 100
"""

WASTE_BY_GPU_TYPE_SQL = CLOSED_CTE + """
SELECT coalesce(gpu_type, '<NULL>') AS gpu_type, count(*)::BIGINT AS n,
       sum(sec * plan_gpu) / 360000.0 AS allocated_gpu_hours,
       1 - sum(sec * gpu_wrk_util) / nullif(sum(sec * plan_gpu), 0) AS waste_ratio
FROM closed GROUP BY coalesce(gpu_type, '<NULL>')
"""

WASTE_BY_STATUS_SQL = CLOSED_CTE + """
SELECT status, count(*)::BIGINT AS n, sum(sec * plan_gpu) / 360000.0 AS allocated_gpu_hours,
       100.0::DOUBLE * sum(sec * plan_gpu) / sum(sum(sec * plan_gpu)) OVER () AS pct_of_allocated,
       1 - sum(sec * gpu_wrk_util) / nullif(sum(sec * plan_gpu), 0) AS waste_ratio
FROM closed GROUP BY status
"""

# Workload class of a task row, by role and planned instance count.
WORKLOAD_CLASS_SQL_EXPR = """
CASE WHEN task_name IN ('ps', 'worker', 'PyTorchWorker') AND inst_num > 1 THEN 'distributed_training'
     WHEN task_name = 'tensorflow' AND inst_num = 1 THEN 'single_training'
     WHEN task_name = 'JupyterTask' THEN 'interactive'
     WHEN task_name IN ('TensorboardTask', 'evaluator') THEN 'auxiliary'
     ELSE 'other' END
"""

WASTE_BY_WORKLOAD_CLASS_SQL = CLOSED_CTE + f"""
SELECT {WORKLOAD_CLASS_SQL_EXPR} AS workload_class, count(*)::BIGINT AS n,
       sum(sec * plan_gpu) / 360000.0 AS allocated_gpu_hours,
       coalesce(sum(sec * gpu_wrk_util), 0) / 360000.0 AS used_gpu_hours,
       1 - coalesce(sum(sec * gpu_wrk_util), 0) / nullif(sum(sec * plan_gpu), 0) AS waste_ratio
FROM closed GROUP BY 1
"""

OVERUSE_RATE_SQL = f"""
WITH base AS ({USAGE_BASE_SQL})
SELECT count(*)::BIGINT AS n, count(*) FILTER (WHERE gpu_wrk_util > plan_gpu)::BIGINT AS n_exceed,
       100.0::DOUBLE * count(*) FILTER (WHERE gpu_wrk_util > plan_gpu) / count(*) AS exceed_pct
FROM base
"""

OVERUSE_FLAGS_SQL = f"""
SELECT job_name, task_name, worker_name, machine, gpu_type, plan_gpu, gpu_wrk_util, coalesce(gpu_wrk_util > plan_gpu, false) AS exceeds_request
FROM ({USAGE_BASE_SQL})
"""

WASTE_BY_USER_TOP_SQL = CLOSED_CTE + """,
users AS (SELECT job_name, min("user") AS "user" FROM gpu_jobs WHERE job_name IS NOT NULL GROUP BY job_name),
g AS (SELECT u."user", sum(c.sec * c.plan_gpu) / 360000.0 AS allocated_gpu_hours,
             coalesce(sum(c.sec * c.gpu_wrk_util), 0) / 360000.0 AS used_gpu_hours
      FROM closed c LEFT JOIN users u ON c.job_name = u.job_name GROUP BY u."user"),
r AS (SELECT CAST(row_number() OVER (ORDER BY allocated_gpu_hours - used_gpu_hours DESC, "user" ASC NULLS LAST)
                  AS INTEGER) AS "rank", * FROM g)
SELECT "rank", "user", allocated_gpu_hours, used_gpu_hours, allocated_gpu_hours - used_gpu_hours AS wasted_gpu_hours,
       1 - used_gpu_hours / nullif(allocated_gpu_hours, 0) AS waste_ratio
FROM r WHERE "rank" <= 20
"""

TASK_REQUESTED_GPUS_SQL = """
SELECT job_name, task_name, inst_num, plan_gpu, plan_gpu / 100.0 * inst_num AS requested_gpus FROM gpu_tasks
"""

CLASSIFY_WORKLOAD_SQL = f"""
SELECT job_name, task_name, inst_num, {WORKLOAD_CLASS_SQL_EXPR} AS workload_class FROM gpu_tasks
"""
