"""Money lost to failed runs and to two habits that can be stopped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcost.functions import measures as M
from fleetcost.operators import hourly as H
from fleetcost.operators.capacity import FINISHED_RUNS_BODY, finished_runs
from fleetcost.operators.cost import PRICE_POINTS_BODY, price_usage
from fleetcost.operators.usage import CLOSED_CTE, WORKLOAD_CLASS_SQL_EXPR, closed_usage, job_users


def failed_run_cost(instances: DataFrame, tasks: DataFrame, points: DataFrame) -> DataFrame:
    """GPU-hours and money spent on runs that failed, per GPU type and workload class.

    All finished runs count, with or without sensors. A run failed if its own status,
    not its task's, is 'Failed'.
    """
    runs = finished_runs(instances, tasks).withColumn("workload_class", M.workload_class(F.col("task_name"), F.col("inst_num")))
    hours = (F.col("end_time") - F.col("start_time")) * F.col("plan_gpu")
    failed = F.coalesce(F.col("status") == "Failed", F.lit(False))
    total = lambda c: F.sum(c) / M.PERCENT_SECONDS_PER_GPU_HOUR
    keys = ["gpu_type", "workload_class"]
    sums = runs.groupBy(*keys).agg(
        F.count("*").alias("runs"), F.count_if(failed).alias("failed_runs"),
        total(hours).alias("gpu_hours"), total(F.when(failed, hours).otherwise(0.0)).alias("failed_gpu_hours"),
    )
    # The hour split asks for a worker and a reading, which play no part here.
    lost = runs.where(failed).withColumns({"worker_name": F.lit(None).cast("string"), "gpu_wrk_util": F.lit(None).cast("double")})
    priced = price_usage(H.usage_by(lost, keys), points).groupBy(*(F.col(k).alias(f"of_{k}") for k in keys)).agg(
        F.sum(F.col("allocated_gpu_hours") * F.col("price_per_gpu_hour")).alias("failed_usd")
    )
    same = F.col("gpu_type").eqNullSafe(F.col("of_gpu_type")) & (F.col("workload_class") == F.col("of_workload_class"))
    return sums.join(priced, same, "left").select(
        *keys, "runs", "failed_runs", "gpu_hours", "failed_gpu_hours",
        M.safe_div(F.col("failed_gpu_hours"), F.col("gpu_hours")).alias("failed_share"), "failed_usd",
    )


def avoidable_usage(base: DataFrame) -> DataFrame:
    """Closed usage rows that an action would free, with the ``action``: parameter
    servers need no GPU, and a notebook whose GPU is idle can be stopped."""
    action = F.when(F.col("task_name") == "ps", F.lit("no_gpu_for_ps")).when(
        (F.col("task_name") == "JupyterTask") & (F.col("gpu_wrk_util") == 0), F.lit("stop_idle_notebook")
    )
    return closed_usage(base).withColumn("action", action).where("action is not null")


def waste_actions(avoidable: DataFrame, jobs: DataFrame, points: DataFrame) -> DataFrame:
    """GPU-hours and money that each action frees per user.

    ``avoidable`` is read twice, so pass a stored frame. Users are joined to one row per
    job and action.
    """
    keys = ["action", "job_name"]
    hours = avoidable.groupBy(*keys).agg(
        F.count("*").alias("runs"), M.allocated_gpu_hours(F.col("seconds"), F.col("plan_gpu")).alias("freed_gpu_hours")
    )
    pieces = H.hourly_pieces(avoidable, ["gpu_type", "action"]).groupBy("hour", "gpu_type", *keys).agg(F.sum("allocated_gpu_hours").alias("hours"))
    money = price_usage(pieces, points).groupBy(*keys).agg(F.sum(F.col("hours") * F.col("price_per_gpu_hour")).alias("freed_usd"))
    per_job = hours.join(money, keys).join(job_users(jobs), "job_name", "left")
    return per_job.groupBy("action", "user").agg(*(F.sum(c).alias(c) for c in ("runs", "freed_gpu_hours", "freed_usd")))


# -- Expected results in DuckDB SQL over the tables, for tests ---------------

# On-demand prices in the home region, and the hours that the rows of ``x`` overlap, priced, as ``money``.
_MONEY_SQL = """
od AS (SELECT gpu_type, valid_from, usd_per_gpu_hour FROM points WHERE plan = 'on_demand' AND region = 'kr-1'),
h AS (SELECT *, unnest(range(CAST(floor(start_time / 3600) AS BIGINT), CAST(ceil(end_time / 3600) AS BIGINT))) AS hour FROM x),
p AS (SELECT *, (least(end_time, (hour + 1) * 3600.0) - greatest(start_time, hour * 3600.0)) * plan_gpu / 360000 AS gpu_hours,
             upper(trim(gpu_type)) AS clean, TIMESTAMPTZ '2026-03-02 00:00:00+00' + to_hours(hour) AS at_hour FROM h),
money AS (SELECT p.*, p.gpu_hours * od.usd_per_gpu_hour AS usd
          FROM p ASOF LEFT JOIN od ON od.gpu_type = p.clean AND p.at_hour >= od.valid_from)
"""

FAILED_RUN_COST_SQL = "WITH " + FINISHED_RUNS_BODY + "," + PRICE_POINTS_BODY + f""",
classed AS (SELECT *, {WORKLOAD_CLASS_SQL_EXPR} AS workload_class FROM runs),
x AS (SELECT * FROM classed WHERE status = 'Failed'),
""" + _MONEY_SQL + """,
lost AS (SELECT gpu_type, workload_class, sum(usd) AS failed_usd FROM money GROUP BY 1, 2),
g AS (SELECT gpu_type, workload_class, count(*) AS runs, count(*) FILTER (WHERE status = 'Failed') AS failed_runs,
             sum((end_time - start_time) * plan_gpu) / 360000 AS gpu_hours,
             coalesce(sum((end_time - start_time) * plan_gpu) FILTER (WHERE status = 'Failed'), 0) / 360000 AS failed_gpu_hours
      FROM classed GROUP BY 1, 2)
SELECT g.*, g.failed_gpu_hours / g.gpu_hours AS failed_share, lost.failed_usd
FROM g LEFT JOIN lost ON lost.gpu_type IS NOT DISTINCT FROM g.gpu_type AND lost.workload_class = g.workload_class
"""

WASTE_ACTIONS_SQL = CLOSED_CTE + "," + PRICE_POINTS_BODY + """,
x AS (SELECT *, row_number() OVER () AS id, CASE WHEN task_name = 'ps' THEN 'no_gpu_for_ps' ELSE 'stop_idle_notebook' END AS action
      FROM closed WHERE task_name = 'ps' OR (task_name = 'JupyterTask' AND gpu_wrk_util = 0)),
""" + _MONEY_SQL + """,
users AS (SELECT job_name, min("user") AS "user" FROM gpu_jobs WHERE job_name IS NOT NULL GROUP BY job_name)
SELECT m.action, u."user", count(DISTINCT m.id) AS runs, sum(m.gpu_hours) AS freed_gpu_hours, sum(m.usd) AS freed_usd
FROM money m LEFT JOIN users u ON u.job_name = m.job_name GROUP BY 1, 2
"""
