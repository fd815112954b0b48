"""Modelled facts and dimensions: Silver rows, dimensions, rollups, fleet use.

Dimensions are keyed by natural keys (machine name, GPU type). Fleet-size
figures count a machine once even when the inventory lists it twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcost.functions import measures as M
from fleetcost.functions import timeaxis as TA
from fleetcost.operators import hourly as H
from fleetcost.operators.hourly import PIECES_CTE, TYPED_PIECES_CTE
from fleetcost.operators.usage import (
    CLOSED_CTE, HOT_KEY_ROWS, ROWS_PER_SALT, TASK_KEY, USAGE_BASE_SQL, WORKER_KEY, WORKLOAD_CLASS_SQL_EXPR,
    closed_usage, job_users, task_join,
)
from fleetcost.sources.schemas import PERCENT_COLUMNS


# -- Silver ------------------------------------------------------------------

def stamp_lineage(df: DataFrame, source: str, ingested_at: Column, with_file: bool = False) -> DataFrame:
    """Add the source table name and the run's ingestion time to every row.

    With ``with_file`` the path of the file each row was read from is added
    too (``df`` must then be a file scan, whose hidden ``_metadata`` column
    carries the path).
    """
    cols = {"source_table": F.lit(source), "ingested_at": ingested_at}
    if with_file:
        cols["source_file"] = F.col("_metadata.file_path")
    return df.withColumns(cols)


def normalize_trace(df: DataFrame) -> DataFrame:
    """Percent-of-device columns become device fractions (50 -> 0.5)."""
    cols = {c: F.col(c) / F.lit(100.0) for c in PERCENT_COLUMNS if c in df.columns}
    return df.withColumns(cols) if cols else df


def silver_instances(instances: DataFrame, ingested_at: Column) -> DataFrame:
    """Instance rows with timestamps, duration and the censored flag."""
    out = instances.select(
        *instances.columns,
        TA.trace_ts(F.col("start_time")).alias("start_ts"),
        TA.trace_ts(F.col("end_time")).alias("end_ts"),
        ((F.col("end_time") - F.col("start_time")) / 3600.0).alias("duration_hours"),
        F.col("end_time").isNull().alias("censored"),
    )
    return stamp_lineage(out, "gpu_instances", ingested_at)


# -- Fleet -------------------------------------------------------------------

def fleet_machines(machines: DataFrame) -> DataFrame:
    """Each named machine once per type, with its largest GPU count."""
    return machines.where(F.col("machine").isNotNull()).groupBy("gpu_type", "machine").agg(
        F.max("cap_gpu").alias("cap_gpu")
    )


def fleet_gpus(machines: DataFrame) -> DataFrame:
    """(gpu_type, nodes, gpus) over distinct machines."""
    return fleet_machines(machines).groupBy("gpu_type").agg(
        F.count(F.lit(1)).alias("nodes"), F.sum("cap_gpu").alias("gpus")
    )


def dim_gpu_type(machines: DataFrame, tasks: DataFrame, mapping: DataFrame, quotes: DataFrame) -> DataFrame:
    """Every non-NULL GPU type in the inventory or the tasks, with its fleet,
    mapping and whether any landed quote prices it."""
    fleet = fleet_gpus(machines).where(F.col("gpu_type").isNotNull()).select(
        "gpu_type", F.col("nodes").alias("machines"), "gpus"
    )
    in_tasks = tasks.where(F.col("gpu_type").isNotNull()).select("gpu_type").distinct().withColumn("in_tasks", F.lit(True))
    priced = (
        quotes.where(F.col("price").isNotNull())
        .select(M.clean_gpu_type(F.col("gpu_type")).alias("_pt")).distinct().withColumn("priced", F.lit(True))
    )
    types = fleet.join(in_tasks, "gpu_type", "full")
    types = types.join(F.broadcast(mapping.select("gpu_type", "modern_equivalent", "perf_scaling_factor")), "gpu_type", "left")
    types = types.join(priced, F.upper(F.col("gpu_type")) == F.col("_pt"), "left")
    return types.select(
        "gpu_type",
        F.coalesce(F.col("machines"), F.lit(0)).cast("long").alias("machines"),
        F.coalesce(F.col("gpus"), F.lit(0.0)).alias("gpus"),
        F.coalesce(F.col("in_tasks"), F.lit(False)).alias("in_tasks"),
        "modern_equivalent", "perf_scaling_factor",
        F.coalesce(F.col("priced"), F.lit(False)).alias("priced"),
    )


def dim_workload(tasks: DataFrame) -> DataFrame:
    """Workload-class dimension: each class with the roles that fall in it.

    One row per class seen in the tasks: the sorted distinct roles (NULL
    roles left out), the task rows and planned instances it holds, and
    whether it must avoid interruptible capacity (gang-scheduled distributed
    training loses every worker on one interruption; interactive work cannot
    be retried).
    """
    c = tasks.select(
        M.workload_class(F.col("task_name"), F.col("inst_num")).alias("workload_class"), "task_name", "inst_num"
    )
    g = c.groupBy("workload_class").agg(
        F.array_sort(F.collect_set("task_name")).alias("roles"),
        F.count(F.lit(1)).alias("tasks"),
        F.sum("inst_num").alias("planned_instances"),
    )
    return g.withColumn(
        "interruption_sensitive", F.col("workload_class").isin("distributed_training", "interactive")
    )


def dim_machine(machines: DataFrame, instances: DataFrame) -> DataFrame:
    """Each machine named in the inventory or the runs, once."""
    spec = machines.where(F.col("machine").isNotNull()).groupBy("machine").agg(
        F.min("gpu_type").alias("gpu_type"), F.max("cap_cpu").alias("cap_cpu"),
        F.max("cap_mem").alias("cap_mem"), F.max("cap_gpu").alias("cap_gpu"),
        F.count(F.lit(1)).alias("spec_rows"),
    )
    runs = instances.where(F.col("machine").isNotNull()).groupBy("machine").agg(F.count(F.lit(1)).alias("runs"))
    j = spec.join(runs, "machine", "full")
    return j.select(
        "machine", "gpu_type", "cap_cpu", "cap_mem", "cap_gpu",
        F.coalesce(F.col("spec_rows"), F.lit(0)).cast("long").alias("spec_rows"),
        (F.coalesce(F.col("spec_rows"), F.lit(0)) > 0).alias("in_spec"),
        F.coalesce(F.col("runs"), F.lit(0)).cast("long").alias("runs"),
    )


def map_gpu_generation(base: DataFrame, mapping: DataFrame, misc: str = "separate_bucket") -> DataFrame:
    """Closed GPU-hours per trace type restated in a current part.

    ``misc`` is 'separate_bucket' (MISC kept as itself, factor 1) or
    'exclude' (MISC dropped). Unmapped types keep NULL modern columns.
    """
    if misc not in ("separate_bucket", "exclude"):
        raise ValueError(f"unknown misc policy {misc!r}")
    g = closed_usage(base).groupBy(M.label_null(F.col("gpu_type")).alias("gpu_type")).agg(
        M.allocated_gpu_hours(F.col("seconds"), F.col("plan_gpu")).alias("allocated_gpu_hours"),
        M.used_gpu_hours(F.col("seconds"), F.col("gpu_wrk_util")).alias("used_gpu_hours"),
    )
    m = mapping.select("gpu_type", "modern_equivalent", "perf_scaling_factor")
    j = g.join(F.broadcast(m), "gpu_type", "left")
    is_misc = F.col("gpu_type") == "MISC"
    if misc == "exclude":
        j = j.where(~is_misc)
        eq, fac = F.col("modern_equivalent"), F.col("perf_scaling_factor")
    else:
        eq = F.when(is_misc, F.lit("MISC")).otherwise(F.col("modern_equivalent"))
        fac = F.when(is_misc, F.lit(1.0)).otherwise(F.col("perf_scaling_factor"))
    j = j.withColumns({"modern_equivalent": eq, "perf_scaling_factor": fac})
    return j.select(
        "gpu_type", "allocated_gpu_hours", "used_gpu_hours", "modern_equivalent", "perf_scaling_factor",
        (F.col("allocated_gpu_hours") / F.col("perf_scaling_factor")).alias("modern_allocated_gpu_hours"),
        (F.col("used_gpu_hours") / F.col("perf_scaling_factor")).alias("modern_used_gpu_hours"),
    )


def hour_range(hourly: DataFrame) -> DataFrame:
    """One row (first_hour, last_hour) of an hourly frame."""
    return hourly.agg(F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"))


def fleet_utilization(typed_usage: DataFrame, machines: DataFrame) -> DataFrame:
    """Used GPU-hours over owned GPU capacity per hour and GPU type.

    The grid is every hour between the first and last hour of use, times
    every type that owns GPUs; idle hours stay in the denominator. Grid and
    fleet are bounded by types x hours, independent of row counts.
    ``typed_usage`` has one row per (hour, gpu_type); it is read twice, so pass
    a stored frame.
    """
    used = typed_usage.select("hour", "gpu_type", "used_gpu_hours")
    fleet = fleet_gpus(machines).where(F.col("gpus") > 0).select("gpu_type", "gpus")
    bounds = hour_range(used).select(F.col("first_hour").alias("_first"), F.col("last_hour").alias("_last"))
    grid = TA.hour_grid(fleet, bounds)
    j = grid.join(used, ["hour", "gpu_type"], "left")
    u = F.coalesce(F.col("used_gpu_hours"), F.lit(0.0))
    return j.select(
        F.col("hour").cast("long").alias("hour"), "gpu_type", "gpus", u.alias("used_gpu_hours"),
        (u / F.col("gpus")).alias("fleet_utilization"),
    )


def waste_rollup(typed_usage: DataFrame, jobs: DataFrame) -> DataFrame:
    """Waste per user, workload class, GPU type, day and in total, at once.

    One grouping-sets aggregate (a single shuffle) over the hourly pieces;
    ``grouping_id`` tells a rolled-up NULL from a NULL value.
    """
    rows = typed_usage.join(job_users(jobs), "job_name", "left").withColumn("day", TA.hour_day(F.col("hour")))
    dims = ["user", "workload_class", "gpu_type", "day"]
    g = rows.groupingSets([[d] for d in dims] + [[]], *dims).agg(
        F.sum("allocated_gpu_hours").alias("allocated_gpu_hours"),
        F.sum("used_gpu_hours").alias("used_gpu_hours"),
        F.grouping_id(*dims).alias("_gid"),
    )
    # grouping_id sets a bit for each rolled-up column (first column = high bit).
    grain = (
        F.when(F.col("_gid") == 0b0111, F.lit("user"))
        .when(F.col("_gid") == 0b1011, F.lit("workload_class"))
        .when(F.col("_gid") == 0b1101, F.lit("gpu_type"))
        .when(F.col("_gid") == 0b1110, F.lit("day"))
        .otherwise(F.lit("total"))
    )
    return g.where(F.col("allocated_gpu_hours") != 0).select(
        grain.alias("grain"), *dims, "allocated_gpu_hours", "used_gpu_hours",
        M.waste_ratio(F.col("used_gpu_hours"), F.col("allocated_gpu_hours")).alias("waste_ratio"),
    )


def exclusion_report(base: DataFrame, instances: DataFrame, tasks: DataFrame, sensors: DataFrame,
                     salt: bool = True, hot_rows: int = HOT_KEY_ROWS,
                     rows_per_salt: int = ROWS_PER_SALT) -> DataFrame:
    """Per GPU type: allocation removed by the censored exclusion, and sensor
    coverage of the workers, flagging types that lose over half.

    Worker keys meet their task's type on (job, task), where a sweep job is a
    hot key; that join is salted like the usage join (see ``task_join``).
    """
    horizon = instances.agg(F.max("end_time").alias("_horizon"))
    seconds = F.coalesce(F.col("end_time"), F.col("_horizon")) - F.col("start_time")
    ext = base.crossJoin(F.broadcast(horizon)).withColumn("seconds", seconds).where(F.col("seconds") >= 0)
    hours = F.col("seconds") * F.col("plan_gpu")
    alloc = ext.groupBy(M.label_null(F.col("gpu_type")).alias("gpu_type")).agg(
        F.count(F.lit(1)).alias("joined_rows"),
        F.count_if(F.col("censored")).cast("long").alias("censored_rows"),
        (F.sum(hours) / M.PERCENT_SECONDS_PER_GPU_HOUR).alias("total_gpu_hours"),
        (F.sum(F.when(F.col("censored"), hours).otherwise(F.lit(0.0))) / M.PERCENT_SECONDS_PER_GPU_HOUR).alias("excluded_gpu_hours"),
    )
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in WORKER_KEY])
    ikeys = instances.where(complete).select(*WORKER_KEY).distinct()
    task_types = tasks.select(*TASK_KEY, M.label_null(F.col("gpu_type")).alias("gpu_type")).distinct()
    typed_keys = task_join(ikeys, task_types, instances, salt, hot_rows, rows_per_salt).select(
        *WORKER_KEY, "gpu_type"
    )
    skeys = sensors.where(complete).select(*WORKER_KEY).distinct().withColumn("_s", F.lit(1))
    cov = typed_keys.join(skeys, WORKER_KEY, "left").groupBy("gpu_type").agg(
        F.count(F.lit(1)).alias("instance_keys"), F.count("_s").alias("covered_keys")
    )
    j = alloc.join(cov, "gpu_type", "full")
    share = M.safe_div(F.col("excluded_gpu_hours"), F.col("total_gpu_hours"))
    return j.select(
        "gpu_type",
        F.coalesce(F.col("joined_rows"), F.lit(0)).cast("long").alias("joined_rows"),
        F.coalesce(F.col("censored_rows"), F.lit(0)).cast("long").alias("censored_rows"),
        "total_gpu_hours", "excluded_gpu_hours", share.alias("excluded_share"),
        F.coalesce(F.col("instance_keys"), F.lit(0)).cast("long").alias("instance_keys"),
        F.coalesce(F.col("covered_keys"), F.lit(0)).cast("long").alias("covered_keys"),
        M.pct(F.col("covered_keys"), F.col("instance_keys")).alias("coverage_pct"),
        (share > 0.5).alias("over_half"),
    )


def _interval_union_seconds(df: DataFrame, keys: list[str], a: str, b: str) -> Column:
    """Per-row contribution to the union length of [a, b) intervals per key."""
    w = Window.partitionBy(*keys).orderBy(F.col(a), F.col(b)).rowsBetween(Window.unboundedPreceding, -1)
    prev_end = F.max(F.col(b)).over(w)
    start = F.greatest(F.col(a), F.coalesce(prev_end, F.col(a)))
    return F.greatest(F.col(b) - start, F.lit(0.0))


def sensor_crosscheck(base: DataFrame, metrics: DataFrame) -> DataFrame:
    """Sensor-derived hourly GPU use per machine against machine readings.

    Machine readings are split over hours like usage; their covered time is
    the union of overlaps, found with a running max per (machine, hour).
    """
    sensor = (
        H.hourly_pieces(base, ["machine"]).where(F.col("machine").isNotNull())
        .groupBy("machine", "hour").agg(F.sum("used_gpu_hours").alias("sensor_used_gpu_hours"))
    )
    m = metrics.where(
        F.col("machine").isNotNull() & F.col("machine_gpu").isNotNull() & (F.col("end_time") > F.col("start_time"))
    ).select("machine", "start_time", "end_time", "machine_gpu")
    h = F.col("hour")
    lo = F.greatest(F.col("start_time"), h * 3600.0)
    hi = F.least(F.col("end_time"), (h + 1) * 3600.0)
    pieces = (
        m.withColumn("hour", F.explode(F.sequence(F.floor(F.col("start_time") / 3600), F.ceil(F.col("end_time") / 3600) - 1)))
        .select("machine", "hour", "machine_gpu", lo.alias("a"), hi.alias("b"))
        .where(F.col("b") > F.col("a"))
    )
    pieces = pieces.withColumn("_cover", _interval_union_seconds(pieces, ["machine", "hour"], "a", "b"))
    mach = pieces.groupBy("machine", "hour").agg(
        (F.sum(F.col("machine_gpu") * (F.col("b") - F.col("a"))) / F.sum(F.col("b") - F.col("a"))).alias("machine_gpu_pct"),
        F.sum("_cover").alias("_covered"),
    ).select("machine", "hour", "machine_gpu_pct",
             (F.col("machine_gpu_pct") / 100.0 * F.col("_covered") / 3600.0).alias("machine_used_gpu_hours"))
    j = sensor.join(mach, ["machine", "hour"], "full")
    return j.select(
        "machine", F.col("hour").cast("long").alias("hour"), "sensor_used_gpu_hours", "machine_gpu_pct",
        "machine_used_gpu_hours",
        (F.col("sensor_used_gpu_hours") - F.col("machine_used_gpu_hours")).alias("diff"),
    )


# -- Expected results in DuckDB SQL over the tables, for tests ---------------

# GPUs per type over distinct machine names, each with its largest count.
FLEET_SQL = """
fleet_m AS (SELECT gpu_type, machine, max(cap_gpu) AS cap_gpu FROM machine_specs
            WHERE machine IS NOT NULL GROUP BY gpu_type, machine),
fleet AS (SELECT gpu_type, count(*) AS nodes, sum(cap_gpu) AS gpus FROM fleet_m GROUP BY gpu_type)
"""

DIM_MACHINE_SQL = """
WITH spec AS (SELECT machine, min(gpu_type) AS gpu_type, max(cap_cpu) AS cap_cpu, max(cap_mem) AS cap_mem,
                     max(cap_gpu) AS cap_gpu, count(*) AS spec_rows
              FROM machine_specs WHERE machine IS NOT NULL GROUP BY machine),
runs AS (SELECT machine, count(*) AS runs FROM gpu_instances WHERE machine IS NOT NULL GROUP BY machine)
SELECT coalesce(spec.machine, runs.machine) AS machine, spec.gpu_type, spec.cap_cpu, spec.cap_mem, spec.cap_gpu,
       coalesce(spec.spec_rows, 0)::BIGINT AS spec_rows, coalesce(spec.spec_rows, 0) > 0 AS in_spec,
       coalesce(runs.runs, 0)::BIGINT AS runs
FROM spec FULL OUTER JOIN runs ON spec.machine = runs.machine
"""

DIM_GPU_TYPE_SQL = "WITH " + FLEET_SQL + """,
types AS (SELECT gpu_type FROM machine_specs WHERE gpu_type IS NOT NULL
          UNION SELECT gpu_type FROM gpu_tasks WHERE gpu_type IS NOT NULL)
SELECT t.gpu_type, coalesce(f.nodes, 0)::BIGINT AS machines, coalesce(f.gpus, 0.0) AS gpus,
       EXISTS (SELECT 1 FROM gpu_tasks k WHERE k.gpu_type = t.gpu_type) AS in_tasks,
       m.modern_equivalent, m.perf_scaling_factor,
       EXISTS (SELECT 1 FROM price_quotes q WHERE q.price IS NOT NULL
               AND upper(trim(q.gpu_type)) = upper(t.gpu_type)) AS priced
FROM types t LEFT JOIN fleet f ON f.gpu_type = t.gpu_type LEFT JOIN gpu_mapping m ON m.gpu_type = t.gpu_type
"""

MAP_GPU_GENERATION_SQL = CLOSED_CTE + """,
g AS (SELECT coalesce(gpu_type, '<NULL>') AS gpu_type, sum(sec * plan_gpu) / 360000.0 AS allocated_gpu_hours,
             sum(sec * gpu_wrk_util) / 360000.0 AS used_gpu_hours
      FROM closed GROUP BY 1),
j AS (SELECT g.*, CASE WHEN g.gpu_type = 'MISC' THEN 'MISC' ELSE m.modern_equivalent END AS modern_equivalent,
             CASE WHEN g.gpu_type = 'MISC' THEN 1.0 ELSE m.perf_scaling_factor END AS perf_scaling_factor
      FROM g LEFT JOIN gpu_mapping m ON m.gpu_type = g.gpu_type)
SELECT gpu_type, allocated_gpu_hours, used_gpu_hours, modern_equivalent, perf_scaling_factor,
       allocated_gpu_hours / perf_scaling_factor AS modern_allocated_gpu_hours,
       used_gpu_hours / perf_scaling_factor AS modern_used_gpu_hours
FROM j
"""

FLEET_UTILIZATION_SQL = PIECES_CTE + "," + FLEET_SQL + """,
used AS (SELECT hour, gpu_type, sum(ov * coalesce(gpu_wrk_util, 0)) / 360000.0 AS u FROM pieces
         WHERE ov > 0 GROUP BY hour, gpu_type),
hours AS (SELECT unnest(range((SELECT min(hour) FROM pieces WHERE ov > 0),
                              (SELECT max(hour) FROM pieces WHERE ov > 0) + 1)) AS hour)
SELECT h.hour, f.gpu_type, f.gpus, coalesce(u.u, 0.0) AS used_gpu_hours, coalesce(u.u, 0.0) / f.gpus AS fleet_utilization
FROM fleet f CROSS JOIN hours h LEFT JOIN used u ON u.hour = h.hour AND u.gpu_type = f.gpu_type
WHERE f.gpus > 0
"""

WASTE_ROLLUP_SQL = TYPED_PIECES_CTE + """,
users AS (SELECT job_name, min("user") AS "user" FROM gpu_jobs WHERE job_name IS NOT NULL GROUP BY job_name),
r AS (SELECT u."user", t.workload_class, t.gpu_type,
             CAST(DATE '2026-03-02' + CAST(floor(t.hour / 24) AS INTEGER) AS DATE) AS day,
             t.allocated_gpu_hours, t.used_gpu_hours
      FROM typed t LEFT JOIN users u ON t.job_name = u.job_name),
g AS (SELECT CASE grouping("user", workload_class, gpu_type, day)
                  WHEN 7 THEN 'user' WHEN 11 THEN 'workload_class' WHEN 13 THEN 'gpu_type'
                  WHEN 14 THEN 'day' ELSE 'total' END AS grain,
             "user", workload_class, gpu_type, day,
             sum(allocated_gpu_hours) AS allocated_gpu_hours, sum(used_gpu_hours) AS used_gpu_hours
      FROM r GROUP BY GROUPING SETS (("user"), (workload_class), (gpu_type), (day), ()))
SELECT *, 1 - used_gpu_hours / nullif(allocated_gpu_hours, 0) AS waste_ratio FROM g WHERE allocated_gpu_hours <> 0
"""

EXCLUSION_REPORT_SQL = f"""
WITH base AS ({USAGE_BASE_SQL}),
horizon AS (SELECT max(end_time) AS h FROM gpu_instances),
ext AS (SELECT b.*, coalesce(b.end_time, horizon.h) - b.start_time AS sec FROM base b, horizon
        WHERE coalesce(b.end_time, horizon.h) - b.start_time >= 0),
a AS (SELECT coalesce(gpu_type, '<NULL>') AS gpu_type, count(*) AS joined_rows,
             count(*) FILTER (WHERE censored) AS censored_rows,
             sum(sec * plan_gpu) / 360000.0 AS total_gpu_hours,
             coalesce(sum(sec * plan_gpu) FILTER (WHERE censored), 0) / 360000.0 AS excluded_gpu_hours
      FROM ext GROUP BY 1),
ik AS (SELECT DISTINCT job_name, task_name, worker_name FROM gpu_instances
       WHERE job_name IS NOT NULL AND task_name IS NOT NULL AND worker_name IS NOT NULL),
sk AS (SELECT DISTINCT job_name, task_name, worker_name FROM gpu_sensors
       WHERE job_name IS NOT NULL AND task_name IS NOT NULL AND worker_name IS NOT NULL),
tt AS (SELECT DISTINCT job_name, task_name, coalesce(gpu_type, '<NULL>') AS gpu_type FROM gpu_tasks),
c AS (SELECT tt.gpu_type, count(*) AS instance_keys, count(sk.worker_name) AS covered_keys
      FROM ik JOIN tt ON ik.job_name = tt.job_name AND ik.task_name = tt.task_name
      LEFT JOIN sk ON sk.job_name = ik.job_name AND sk.task_name = ik.task_name AND sk.worker_name = ik.worker_name
      GROUP BY tt.gpu_type)
SELECT coalesce(a.gpu_type, c.gpu_type) AS gpu_type, coalesce(a.joined_rows, 0)::BIGINT AS joined_rows,
       coalesce(a.censored_rows, 0)::BIGINT AS censored_rows, a.total_gpu_hours, a.excluded_gpu_hours,
       a.excluded_gpu_hours / nullif(a.total_gpu_hours, 0) AS excluded_share,
       coalesce(c.instance_keys, 0)::BIGINT AS instance_keys, coalesce(c.covered_keys, 0)::BIGINT AS covered_keys,
       100.0::DOUBLE * c.covered_keys / nullif(c.instance_keys, 0) AS coverage_pct,
       a.excluded_gpu_hours / nullif(a.total_gpu_hours, 0) > 0.5 AS over_half
FROM a FULL OUTER JOIN c ON a.gpu_type = c.gpu_type
"""

SENSOR_CROSSCHECK_SQL = PIECES_CTE + """,
sensor AS (SELECT machine, hour, sum(ov * coalesce(gpu_wrk_util, 0)) / 360000.0 AS sensor_used_gpu_hours
           FROM pieces WHERE ov > 0 AND machine IS NOT NULL GROUP BY machine, hour),
mm AS (SELECT machine, start_time, end_time, machine_gpu FROM machine_metrics
       WHERE machine IS NOT NULL AND machine_gpu IS NOT NULL AND end_time > start_time),
mh AS (SELECT *, unnest(range(CAST(floor(start_time / 3600) AS BIGINT), CAST(ceil(end_time / 3600) AS BIGINT))) AS hour
       FROM mm),
mo AS (SELECT machine, hour, machine_gpu, greatest(start_time, hour * 3600.0) AS a,
              least(end_time, (hour + 1) * 3600.0) AS b FROM mh),
cov AS (SELECT *, max(b) OVER (PARTITION BY machine, hour ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  AS pe FROM mo WHERE b > a),
mach AS (SELECT machine, hour, sum(machine_gpu * (b - a)) / sum(b - a) AS machine_gpu_pct,
                sum(greatest(b - greatest(a, coalesce(pe, a)), 0)) AS covered FROM cov GROUP BY machine, hour)
SELECT coalesce(s.machine, m.machine) AS machine, coalesce(s.hour, m.hour) AS hour, s.sensor_used_gpu_hours,
       m.machine_gpu_pct, m.machine_gpu_pct / 100 * m.covered / 3600 AS machine_used_gpu_hours,
       s.sensor_used_gpu_hours - m.machine_gpu_pct / 100 * m.covered / 3600 AS diff
FROM sensor s FULL OUTER JOIN mach m ON s.machine = m.machine AND s.hour = m.hour
"""

DIM_WORKLOAD_SQL = f"""
SELECT workload_class, list_sort(list_distinct(list(task_name) FILTER (WHERE task_name IS NOT NULL))) AS roles,
       count(*)::BIGINT AS tasks, sum(inst_num) AS planned_instances,
       workload_class IN ('distributed_training', 'interactive') AS interruption_sensitive
FROM (SELECT {WORKLOAD_CLASS_SQL_EXPR} AS workload_class, task_name, inst_num FROM gpu_tasks)
GROUP BY workload_class
"""
