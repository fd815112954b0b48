"""Hourly split of closed runs.

Hour ``h`` covers trace seconds ``[3600h, 3600(h+1))``. Each closed run is
exploded into the hours it overlaps and prorated by overlap, assuming flat
usage over the run (a sensor value is a lifetime average). Only the columns
the split needs are carried into the explode, and pieces are aggregated right
after it, so the row growth stays inside one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcost.functions import measures as M
from fleetcost.functions import timeaxis as TA
from fleetcost.operators.usage import CLOSED_CTE, TASK_KEY, WORKER_KEY, WORKLOAD_CLASS_SQL_EXPR, closed_usage

PIECE_KEY = ["hour", "job_name", "task_name", "worker_name"]


def hourly_pieces(base: DataFrame, extra_cols: list[str] | None = None) -> DataFrame:
    """One row per (closed usage row, overlapped hour) with its GPU-hours.

    ``extra_cols`` are carried along from the usage rows (for example the
    task's gpu_type or the instance's machine).
    """
    extra = list(extra_cols or [])
    rows = closed_usage(base).select(
        "job_name", "task_name", "worker_name", "start_time", "end_time",
        "plan_gpu", "gpu_wrk_util", "inst_num", *[c for c in extra if c != "inst_num"],
    )
    first = F.floor(F.col("start_time") / TA.SECONDS_PER_HOUR)
    last = F.ceil(F.col("end_time") / TA.SECONDS_PER_HOUR) - 1
    h = F.col("hour")
    overlap = F.least(F.col("end_time"), (h + 1) * TA.SECONDS_PER_HOUR) - F.greatest(
        F.col("start_time"), h * TA.SECONDS_PER_HOUR
    )
    pieces = (
        rows.withColumn("hour", F.explode(F.sequence(first, last)))
        .withColumn("overlap_seconds", overlap)
        .where(F.col("overlap_seconds") > 0)
    )
    return pieces.select(
        "hour", "job_name", "task_name", "worker_name", *extra,
        (F.col("overlap_seconds") * F.col("plan_gpu") / M.PERCENT_SECONDS_PER_GPU_HOUR).alias("allocated_gpu_hours"),
        (F.col("overlap_seconds") * F.coalesce(F.col("gpu_wrk_util"), F.lit(0.0)) / M.PERCENT_SECONDS_PER_GPU_HOUR).alias("used_gpu_hours"),
        "overlap_seconds",
    )


def hourly_usage(base: DataFrame) -> DataFrame:
    """Allocated and used GPU-hours per (hour, job, task, worker)."""
    return (
        hourly_pieces(base)
        .groupBy(*PIECE_KEY)
        .agg(F.sum("allocated_gpu_hours").alias("allocated_gpu_hours"),
             F.sum("used_gpu_hours").alias("used_gpu_hours"))
    )


def usage_by(base: DataFrame, keys: list[str]) -> DataFrame:
    """Hourly GPU-hours summed per (hour, *keys).

    ``keys`` may name the worker key columns, the task's ``gpu_type`` and
    its ``workload_class``. Jobs that need only a coarse grain (a type and
    an hour) aggregate straight from the pieces, so the partial aggregate
    shrinks the rows before the shuffle to one per grain value per task.
    """
    pieces = hourly_pieces(base, ["gpu_type", "inst_num"]).withColumn(
        "workload_class", M.workload_class(F.col("task_name"), F.col("inst_num"))
    )
    return pieces.groupBy("hour", *keys).agg(
        F.sum("allocated_gpu_hours").alias("allocated_gpu_hours"),
        F.sum("used_gpu_hours").alias("used_gpu_hours"),
    )


def task_usage_by(sensors: DataFrame, instances: DataFrame, tasks: DataFrame, keys: list[str]) -> DataFrame:
    """Like :func:`usage_by`, for keys other than the worker.

    Runs are split and summed per (job, task, hour) before they meet their task, so a
    sweep job brings no more rows to that join than the trace has hours.
    """
    runs = sensors.select(*WORKER_KEY, "gpu_wrk_util").join(instances.select(*WORKER_KEY, "start_time", "end_time"), WORKER_KEY)
    # Hours of one percent of a GPU; the task says how many percent were allocated.
    runs = runs.withColumns({"plan_gpu": F.lit(1.0), "inst_num": F.lit(None).cast("double")})
    sums = hourly_pieces(runs).groupBy("hour", *TASK_KEY).agg(
        F.sum("allocated_gpu_hours").alias("hours"), F.sum("used_gpu_hours").alias("used_gpu_hours")
    )
    t = tasks.where("plan_gpu > 0").select(
        *TASK_KEY, "plan_gpu", "gpu_type", M.workload_class(F.col("task_name"), F.col("inst_num")).alias("workload_class")
    )
    return sums.join(t, TASK_KEY).groupBy("hour", *keys).agg(
        F.sum(F.col("hours") * F.col("plan_gpu")).alias("allocated_gpu_hours"), F.sum("used_gpu_hours").alias("used_gpu_hours")
    )


def typed_hourly_usage(base: DataFrame) -> DataFrame:
    """Hourly pieces summed per (hour, worker key, gpu_type, workload_class)."""
    return usage_by(base, ["job_name", "task_name", "worker_name", "gpu_type", "workload_class"])


# -- Expected results in DuckDB SQL over the tables, for tests ---------------

# Closed rows split into the clock hours they overlap (ov = overlap seconds).
PIECES_CTE = CLOSED_CTE + """,
hrs AS (SELECT *, unnest(range(CAST(floor(start_time / 3600) AS BIGINT), CAST(ceil(end_time / 3600) AS BIGINT))) AS hour
        FROM closed),
pieces AS (SELECT *, least(end_time, (hour + 1) * 3600.0) - greatest(start_time, hour * 3600.0) AS ov
           FROM hrs)
"""

HOURLY_USAGE_SQL = PIECES_CTE + """
SELECT hour, job_name, task_name, worker_name,
       sum(ov * plan_gpu) / 360000.0 AS allocated_gpu_hours,
       sum(ov * coalesce(gpu_wrk_util, 0)) / 360000.0 AS used_gpu_hours
FROM pieces WHERE ov > 0 GROUP BY hour, job_name, task_name, worker_name
"""

TYPED_PIECES_CTE = PIECES_CTE + f""",
typed AS (SELECT hour, job_name, task_name, worker_name, gpu_type, {WORKLOAD_CLASS_SQL_EXPR} AS workload_class,
                 sum(ov * plan_gpu) / 360000.0 AS allocated_gpu_hours,
                 sum(ov * coalesce(gpu_wrk_util, 0)) / 360000.0 AS used_gpu_hours
          FROM pieces WHERE ov > 0 GROUP BY ALL)
"""
