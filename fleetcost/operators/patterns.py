"""When cluster users and inference services are active: around the clock or now and then."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcost.functions import measures as M
from fleetcost.functions import timeaxis as TA
from fleetcost.operators import hourly as H
from fleetcost.operators.capacity import FINISHED_RUNS_BODY, finished_runs
from fleetcost.operators.usage import TASK_KEY, job_users


def cluster_load(instances: DataFrame, tasks: DataFrame, jobs: DataFrame) -> DataFrame:
    """GPU-hours per user (``name``) and ``hour`` of the trace, from all finished runs.

    Runs are summed per job and hour before users are joined. NULL is a user of its own.
    """
    # The hour split asks for a worker and a reading, which play no part here.
    runs = finished_runs(instances, tasks).withColumns({"worker_name": F.lit(None).cast("string"), "gpu_wrk_util": F.lit(None).cast("double")})
    per_job = H.usage_by(runs, ["job_name"]).join(job_users(jobs), "job_name", "left")
    return per_job.groupBy(F.col("user").alias("name"), "hour").agg(F.sum("allocated_gpu_hours").alias("load"))


def unfinished_runs(instances: DataFrame, tasks: DataFrame, jobs: DataFrame) -> DataFrame:
    """Runs per user (``name``) that started but have no end, paired with task rows that request a GPU."""
    open_runs = instances.where("start_time is not null and end_time is null").groupBy(*TASK_KEY).agg(F.count("*").alias("open"))
    per_job = open_runs.join(tasks.where("plan_gpu > 0").select(*TASK_KEY), TASK_KEY).groupBy("job_name").agg(F.sum("open").alias("open"))
    return per_job.join(job_users(jobs), "job_name", "left").groupBy(F.col("user").alias("name")).agg(F.sum("open").alias("unfinished_runs"))


def serving_load(requests: DataFrame) -> DataFrame:
    """Input plus output tokens per service (``name``) and UTC ``hour`` since 1970.

    A request delivered twice counts once. Missing token counts add nothing, but the
    request still makes its hour an active one.
    """
    known = lambda c: F.coalesce(F.col(c), F.lit(0))
    hour = F.floor(F.unix_seconds("ts") / TA.SECONDS_PER_HOUR)
    return requests.dropDuplicates(["request_id"]).groupBy(F.col("service").alias("name"), hour.alias("hour")).agg(
        F.sum(known("input_tokens") + known("output_tokens")).cast("double").alias("load")
    )


def activity(load: DataFrame) -> DataFrame:
    """Active hours, longest unbroken stretch and peak of each name in one row per ``name`` and active ``hour``.

    The window runs from the first to the last active hour of any name. Hours in a row
    differ from their place in the name's order by the same number, which makes a
    stretch a group. A name has at most one row for each hour of the window.
    """
    window = load.agg((F.max("hour") - F.min("hour") + 1).alias("window_hours"))
    place: Column = F.row_number().over(Window.partitionBy("name").orderBy("hour"))
    stretches = load.withColumn("stretch", F.col("hour") - place).groupBy("name", "stretch").agg(
        F.count("*").alias("hours"), F.max("load").alias("peak"), F.sum("load").alias("load")
    )
    names = stretches.groupBy("name").agg(
        F.sum("hours").alias("active_hours"), F.max("hours").alias("longest_stretch_hours"), F.max("peak").alias("peak"), F.sum("load").alias("load")
    )
    return names.crossJoin(F.broadcast(window)).select(
        "name", "window_hours", "active_hours", (F.col("active_hours") / F.col("window_hours")).alias("active_share"),
        "longest_stretch_hours", M.safe_div(F.col("peak") * F.col("window_hours"), F.col("load")).alias("peak_to_mean"),
    )


def usage_patterns(cluster: DataFrame, unfinished: DataFrame, serving: DataFrame) -> DataFrame:
    """Activity of cluster users, with their runs that never ended, and of inference services."""
    never_ended = unfinished.withColumnRenamed("name", "of_name")
    users = activity(cluster).join(never_ended, F.col("name").eqNullSafe(F.col("of_name")), "left").drop("of_name")
    users = users.withColumn("unfinished_runs", F.coalesce("unfinished_runs", F.lit(0)))
    services = activity(serving).withColumn("unfinished_runs", F.lit(None).cast("bigint"))
    named = lambda rows, source: rows.select(F.lit(source).alias("source"), *rows.columns)
    return named(users, "cluster").unionByName(named(services, "serving"))


# -- Expected results in DuckDB SQL over the tables, for tests ---------------

USAGE_PATTERNS_SQL = "WITH " + FINISHED_RUNS_BODY + """,
users AS (SELECT job_name, min("user") AS name FROM gpu_jobs WHERE job_name IS NOT NULL GROUP BY job_name),
split AS (SELECT *, unnest(range(CAST(floor(start_time / 3600) AS BIGINT), CAST(ceil(end_time / 3600) AS BIGINT))) AS hour FROM runs),
requests AS (SELECT DISTINCT ON (request_id) * FROM serving_requests),
load AS (SELECT 'cluster' AS source, u.name, s.hour,
                sum((least(end_time, (hour + 1) * 3600.0) - greatest(start_time, hour * 3600.0)) * plan_gpu) / 360000 AS load
         FROM split s LEFT JOIN users u ON u.job_name = s.job_name GROUP BY u.name, s.hour
         UNION ALL
         SELECT 'serving', service, CAST(floor(epoch(ts) / 3600) AS BIGINT) AS hour, sum(coalesce(input_tokens, 0) + coalesce(output_tokens, 0))
         FROM requests GROUP BY service, hour),
span AS (SELECT source, max(hour) - min(hour) + 1 AS window_hours FROM load GROUP BY source),
-- An hour starts a stretch if the name was not active in the one before.
marked AS (SELECT *, coalesce(hour - lag(hour) OVER (PARTITION BY source, name ORDER BY hour) > 1, true) AS starts FROM load),
numbered AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY source, name ORDER BY hour) AS stretch FROM marked),
longest AS (SELECT source, name, max(n) AS hours FROM (SELECT source, name, stretch, count(*) AS n FROM numbered GROUP BY ALL) GROUP BY ALL),
never AS (SELECT u.name, count(*) AS n
          FROM gpu_instances i JOIN gpu_tasks t ON i.job_name = t.job_name AND i.task_name = t.task_name LEFT JOIN users u ON u.job_name = i.job_name
          WHERE t.plan_gpu > 0 AND i.start_time IS NOT NULL AND i.end_time IS NULL GROUP BY u.name)
SELECT l.source, l.name, any_value(w.window_hours) AS window_hours, count(*) AS active_hours, count(*) / any_value(w.window_hours) AS active_share,
       any_value(g.hours) AS longest_stretch_hours, max(l.load) * any_value(w.window_hours) / nullif(sum(l.load), 0) AS peak_to_mean,
       CASE WHEN l.source = 'cluster' THEN coalesce(any_value(n.n), 0) END AS unfinished_runs
FROM load l JOIN span w ON w.source = l.source JOIN longest g ON g.source = l.source AND g.name IS NOT DISTINCT FROM l.name
LEFT JOIN never n ON n.name IS NOT DISTINCT FROM l.name GROUP BY l.source, l.name
"""
