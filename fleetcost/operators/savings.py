"""What smaller requests and spot capacity would save."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcost.functions import measures as M
from fleetcost.functions import timeaxis as TA
from fleetcost.operators import hourly as H
from fleetcost.operators.capacity import FINISHED_RUNS_BODY, finished_runs, running_totals
from fleetcost.operators.cost import PRICE_POINTS_BODY, TRACE_ORIGIN_SQL, price_usage
from fleetcost.operators.procurement import on_demand_price
from fleetcost.operators.quantiles import group_quantile
from fleetcost.operators.usage import TASK_KEY, WORKER_KEY, WORKLOAD_CLASS_SQL_EXPR, task_join

_RECURRING = ["group", "task_name"]


def recurring_runs(sensors: DataFrame, instances: DataFrame, tasks: DataFrame, tags: DataFrame) -> DataFrame:
    """Closed runs with a known reading and the ``group`` of jobs they belong to.

    The group is the smallest that the run's ``inst_id`` is tagged with, so repeated tags
    do not multiply runs. Runs without one are left out.
    """
    groups = tags.where("inst_id is not null and group is not null").groupBy("inst_id").agg(F.min("group").alias("group"))
    i = instances.where("end_time > start_time").select(*WORKER_KEY, "inst_id", "start_time", "end_time").join(groups, "inst_id")
    runs = sensors.where("gpu_wrk_util is not null").select(*WORKER_KEY, "gpu_wrk_util").join(i.drop("inst_id"), WORKER_KEY)
    return task_join(runs, tasks.where("plan_gpu > 0").select(*TASK_KEY, "plan_gpu", "gpu_type"), instances)


def request_rightsizing(recurring: DataFrame, points: DataFrame, quantile: float = 0.95) -> DataFrame:
    """The GPU request that measured use justifies, per group and role, and what it frees.

    The recommendation is the exact ``quantile`` of the runs' readings. Requests are only
    ever lowered. ``recurring`` (from :func:`recurring_runs`) is read three times, so pass a
    stored frame. Time and money are summed per size of request before the
    recommendation is known, in units of one percent of a GPU.
    """
    keys = [*_RECURRING, "plan_gpu"]
    sizes = recurring.groupBy(*keys).agg(F.count("*").alias("runs"), F.sum(F.col("end_time") - F.col("start_time")).alias("seconds"))
    unit = recurring.withColumns({"request": F.col("plan_gpu"), "plan_gpu": F.lit(1.0), "inst_num": F.lit(None).cast("double")})
    pieces = H.hourly_pieces(unit, ["gpu_type", "group", "request"])
    pieces = pieces.groupBy("hour", "gpu_type", *_RECURRING, F.col("request").alias("plan_gpu")).agg(F.sum("allocated_gpu_hours").alias("hours"))
    money = price_usage(pieces, points).groupBy(*keys).agg(F.sum(F.col("hours") * F.col("price_per_gpu_hour")).alias("usd"))
    wanted = group_quantile(recurring, _RECURRING, "gpu_wrk_util", quantile).withColumnRenamed("quantile", "recommended_gpu")
    excess = F.greatest(F.col("plan_gpu") - F.col("recommended_gpu"), F.lit(0.0))
    return sizes.join(money, keys).join(wanted, _RECURRING).groupBy(*_RECURRING).agg(
        F.sum("runs").alias("runs"), F.max("recommended_gpu").alias("recommended_gpu"),
        M.allocated_gpu_hours(F.col("seconds"), F.col("plan_gpu")).alias("allocated_gpu_hours"),
        M.allocated_gpu_hours(F.col("seconds"), excess).alias("freed_gpu_hours"), F.sum(F.col("usd") * excess).alias("freed_usd"),
    )


def spot_interruption_breakeven(instances: DataFrame, tasks: DataFrame, points: DataFrame) -> DataFrame:
    """Hours that must lie between spot interruptions for spot to cost less than on-demand.

    ``lost_gpu_hours`` is the work to expect repeated if each run is interrupted once per
    hour of running, on average, and starts again. The runs of a distributed job live
    together: an interruption of any makes all of its runs on that GPU type, as far as
    they are running, start again. Between two moments at which such runs start or end,
    their number stays the same and the work at stake grows evenly.
    """
    keys = ["gpu_type", "workload_class"]
    runs = finished_runs(instances, tasks).withColumn("workload_class", M.workload_class(F.col("task_name"), F.col("inst_num")))
    hours = (F.col("end_time") - F.col("start_time")) / TA.SECONDS_PER_HOUR
    gpus = F.col("plan_gpu") / 100
    together = F.col("workload_class") == "distributed_training"
    sums = runs.groupBy(*keys).agg(F.sum(gpus * hours).alias("gpu_hours"), F.sum(F.when(~together, gpus * hours * hours / 2)).alias("alone"))

    # Work at stake at time x is the sum of gpus * (x - start), so gpus and gpus * start are totalled.
    held = runs.where(together).withColumns({"gpus": gpus, "begun": gpus * F.col("start_time") / TA.SECONDS_PER_HOUR})
    spans = running_totals(held, ["job_name", "gpu_type"], ["gpus", "begun"])
    length, middle = (F.col("next") - F.col("at")) / TA.SECONDS_PER_HOUR, (F.col("next") + F.col("at")) / 2 / TA.SECONDS_PER_HOUR
    shared = spans.groupBy(F.col("gpu_type").alias("type")).agg(
        F.sum(F.col("running") * length * (F.col("gpus") * middle - F.col("begun"))).alias("shared")
    )
    lost = sums.join(shared, F.col("gpu_type").eqNullSafe(F.col("type")) & together, "left").withColumn("lost_gpu_hours", F.coalesce("shared", "alone"))
    for plan in ("on_demand", "spot"):
        price = on_demand_price(points, plan=plan).select("gpu_type", F.col("on_demand_krw_per_gpu_hour").alias(f"{plan}_krw"))
        lost = lost.join(price, "gpu_type", "left")
    cheaper = F.col("on_demand_krw") - F.col("spot_krw")
    rare = F.col("spot_krw") * F.col("lost_gpu_hours") / (cheaper * F.col("gpu_hours"))
    return lost.select(*keys, "gpu_hours", "lost_gpu_hours", "on_demand_krw", "spot_krw", F.when(cheaper > 0, rare).alias("min_hours_between"))


# -- Expected results in DuckDB SQL over the tables, for tests ---------------

REQUEST_RIGHTSIZING_SQL = "WITH " + PRICE_POINTS_BODY + f""",
od AS (SELECT gpu_type, valid_from, usd_per_gpu_hour FROM points WHERE plan = 'on_demand' AND region = 'kr-1'),
tagged AS (SELECT inst_id, min("group") AS "group" FROM group_tags WHERE "group" IS NOT NULL GROUP BY inst_id),
runs AS (SELECT g."group", i.task_name, i.start_time, i.end_time, s.gpu_wrk_util, t.plan_gpu, t.gpu_type
         FROM gpu_sensors s
         JOIN gpu_instances i ON s.job_name = i.job_name AND s.task_name = i.task_name AND s.worker_name = i.worker_name
         JOIN gpu_tasks t ON t.job_name = i.job_name AND t.task_name = i.task_name
         JOIN tagged g ON g.inst_id = i.inst_id
         WHERE t.plan_gpu > 0 AND i.end_time > i.start_time AND s.gpu_wrk_util IS NOT NULL),
wanted AS (SELECT "group", task_name, quantile_cont(gpu_wrk_util, 0.95) AS recommended_gpu FROM runs GROUP BY ALL),
x AS (SELECT r.*, w.recommended_gpu, greatest(plan_gpu - recommended_gpu, 0) AS excess, row_number() OVER () AS id
      FROM runs r JOIN wanted w ON w."group" = r."group" AND w.task_name = r.task_name),
h AS (SELECT *, unnest(range(CAST(floor(start_time / 3600) AS BIGINT), CAST(ceil(end_time / 3600) AS BIGINT))) AS hour FROM x),
p AS (SELECT *, (least(end_time, (hour + 1) * 3600.0) - greatest(start_time, hour * 3600.0)) / 360000 AS hours,
             upper(trim(gpu_type)) AS clean, {TRACE_ORIGIN_SQL} + to_hours(hour) AS at_hour FROM h),
money AS (SELECT p."group", p.task_name, count(DISTINCT id) AS runs, any_value(recommended_gpu) AS recommended_gpu,
                 sum(hours * plan_gpu) AS allocated_gpu_hours, sum(hours * excess) AS freed_gpu_hours, sum(hours * excess * od.usd_per_gpu_hour) AS freed_usd
          FROM p ASOF LEFT JOIN od ON od.gpu_type = p.clean AND p.at_hour >= od.valid_from GROUP BY 1, 2)
SELECT * FROM money
"""

# Every pair of runs that an interruption of the first would set back together.
SPOT_INTERRUPTION_BREAKEVEN_SQL = "WITH " + FINISHED_RUNS_BODY + "," + PRICE_POINTS_BODY + f""",
x AS (SELECT *, {WORKLOAD_CLASS_SQL_EXPR} AS workload_class, row_number() OVER () AS id, start_time / 3600 AS s, end_time / 3600 AS e FROM runs),
lost AS (SELECT b.gpu_type, b.workload_class,
                sum(b.plan_gpu / 100 * ((least(a.e, b.e) - b.s) ** 2 - (greatest(a.s, b.s) - b.s) ** 2) / 2) AS lost_gpu_hours
         FROM x a JOIN x b ON a.job_name = b.job_name AND a.gpu_type IS NOT DISTINCT FROM b.gpu_type AND a.workload_class = b.workload_class
                          AND a.s < b.e AND b.s < a.e AND (a.id = b.id OR a.workload_class = 'distributed_training')
         GROUP BY 1, 2),
g AS (SELECT gpu_type, workload_class, sum((e - s) * plan_gpu / 100) AS gpu_hours FROM x GROUP BY 1, 2),
price AS (SELECT gpu_type, arg_max(krw_per_gpu_hour, valid_from) FILTER (WHERE plan = 'on_demand') AS on_demand_krw,
                 arg_max(krw_per_gpu_hour, valid_from) FILTER (WHERE plan = 'spot') AS spot_krw
          FROM points WHERE region = 'kr-1' AND valid_from <= TIMESTAMPTZ '2026-05-10 00:00:00+00' GROUP BY gpu_type)
SELECT g.gpu_type, g.workload_class, g.gpu_hours, l.lost_gpu_hours, p.on_demand_krw, p.spot_krw,
       CASE WHEN p.spot_krw < p.on_demand_krw THEN p.spot_krw * l.lost_gpu_hours / ((p.on_demand_krw - p.spot_krw) * g.gpu_hours) END AS min_hours_between
FROM g JOIN lost l ON l.gpu_type IS NOT DISTINCT FROM g.gpu_type AND l.workload_class = g.workload_class LEFT JOIN price p ON p.gpu_type = g.gpu_type
"""
