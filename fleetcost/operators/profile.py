"""Profile of the raw trace: sizes, windows, null rates, distributions.

Every operator here is a global or grouped aggregate with a partial
(map-side) phase, so the shuffle carries one row per group per task. Grand
totals for shares are one-row aggregates broadcast back to the grouped rows. Top-k cuts use a sort
with a limit, which Spark plans as a per-partition top-k and a final merge.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcost.functions import measures as M
from fleetcost.operators.quantiles import exact_quantiles
from fleetcost.operators.usage import WORKER_KEY
from fleetcost.sources.schemas import SERVING_REQUEST_SCHEMA, TRACE_SCHEMAS


def table_sizes(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table, repeats and NULL rows included."""
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("tbl"), "n") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def observation_window(instances: DataFrame) -> DataFrame:
    """Earliest start, latest end and the span in days."""
    return instances.agg(F.min("start_time").alias("min_start"), F.max("end_time").alias("max_end")).withColumn(
        "span_days", (F.col("max_end") - F.col("min_start")) / 86400.0
    )


def end_time_null_rates(tasks: DataFrame, instances: DataFrame, jobs: DataFrame) -> DataFrame:
    """Share of rows with no end time, per table."""
    def one(label: str, df: DataFrame) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("end_time").isNull()).cast("long").alias("n_null")
        ).select(F.lit(label).alias("tbl"), "n", "n_null", M.pct(F.col("n_null"), F.col("n")).alias("pct"))

    return one("task", tasks).unionByName(one("instance", instances)).unionByName(one("job", jobs))


def duration_anomalies(instances: DataFrame) -> DataFrame:
    """Among rows with both times: negative and zero lengths."""
    both = instances.where(F.col("start_time").isNotNull() & F.col("end_time").isNotNull())
    return both.agg(
        F.count(F.lit(1)).alias("n_complete"),
        M.count_where(F.col("end_time") < F.col("start_time")).alias("n_negative"),
        M.count_where(F.col("end_time") == F.col("start_time")).alias("n_zero_length"),
    )


def _top_groups(df: DataFrame, key: str, k: int) -> DataFrame:
    """The k largest groups of ``key`` with their share of all rows."""
    g = M.with_total(df.groupBy(key).agg(F.count(F.lit(1)).alias("n")), "n", "_total")
    ranked = g.withColumn("pct", F.lit(100.0) * F.col("n") / F.col("_total"))
    return ranked.orderBy(F.col("n").desc(), F.col(key).asc_nulls_last()).limit(k).select(key, "n", "pct")


def gpu_request_distribution(tasks: DataFrame, k: int = 12) -> DataFrame:
    return _top_groups(tasks, "plan_gpu", k)


def role_distribution(tasks: DataFrame, k: int = 12) -> DataFrame:
    return _top_groups(tasks, "task_name", k)


def gpu_request_range(tasks: DataFrame) -> DataFrame:
    return tasks.agg(
        F.count_if(F.col("plan_gpu").isNull()).cast("long").alias("n_null"),
        F.count_if(F.col("plan_gpu") > 100).cast("long").alias("n_multi_gpu"),
        F.count(F.lit(1)).alias("n_total"),
    )


def tag_fill_rates(group_tags: DataFrame) -> DataFrame:
    return group_tags.agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count("workload").alias("_w"),
        F.count("gpu_type_spec").alias("_g"),
    ).select(
        "n_total",
        M.pct(F.col("_w"), F.col("n_total")).alias("workload_filled_pct"),
        M.pct(F.col("_g"), F.col("n_total")).alias("gpu_spec_filled_pct"),
    )


def workload_tag_distribution(group_tags: DataFrame) -> DataFrame:
    g = group_tags.where(F.col("workload").isNotNull()).groupBy("workload").agg(F.count(F.lit(1)).alias("n"))
    g = M.with_total(g, "n", "_total")
    return g.select("workload", "n", (F.lit(100.0) * F.col("n") / F.col("_total")).alias("pct_of_filled"))


def round_half_away(x: Column) -> Column:
    """Round to a whole number, halves away from zero."""
    return F.signum(x) * F.floor(F.abs(x) + F.lit(0.5))


def cluster_composition(machines: DataFrame) -> DataFrame:
    """Machines and GPUs per GPU type; a repeated inventory row counts again."""
    return machines.groupBy("gpu_type").agg(
        F.count(F.lit(1)).alias("machines"),
        round_half_away(F.sum("cap_gpu")).cast("long").alias("total_gpus"),
        F.max("cap_gpu").alias("gpus_per_machine"),
    )


def utilization_distribution(sensors: DataFrame) -> DataFrame:
    """Count, zero share, mean, exact median and P90, and max of readings."""
    stats = sensors.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("gpu_wrk_util") == 0).cast("long").alias("_zero"),
        F.avg("gpu_wrk_util").alias("mean"),
        F.max("gpu_wrk_util").alias("max"),
    )
    q = exact_quantiles(sensors, "gpu_wrk_util", {"p50": 0.5, "p90": 0.9})
    return stats.crossJoin(F.broadcast(q)).select("n", M.pct(F.col("_zero"), F.col("n")).alias("zero_pct"), "mean", "p50", "p90", "max")


def _complete_keys(df: DataFrame) -> DataFrame:
    return df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in WORKER_KEY])).select(*WORKER_KEY)


def sensor_coverage(instances: DataFrame, sensors: DataFrame) -> DataFrame:
    """Distinct complete worker keys in sensors over those in instances."""
    i = _complete_keys(instances).distinct().agg(F.count(F.lit(1)).alias("instance_keys"))
    s = _complete_keys(sensors).distinct().agg(F.count(F.lit(1)).alias("sensor_keys"))
    return i.crossJoin(F.broadcast(s)).withColumn("coverage_pct", M.pct(F.col("sensor_keys"), F.col("instance_keys")))


def join_fanout_check(sensors: DataFrame, instances: DataFrame) -> DataFrame:
    """Pairs of the sensor-to-instance join on three and on five keys.

    Each side is first reduced to a row count per key, and the pair count
    is the sum of products of matching counts, so a key repeated on both
    sides never materialises its cross product.
    """
    five = WORKER_KEY + ["inst_id", "machine"]
    s3 = sensors.groupBy(*WORKER_KEY).agg(F.count(F.lit(1)).alias("s"))
    i3 = instances.groupBy(*WORKER_KEY).agg(F.count(F.lit(1)).alias("i"))
    j3 = s3.join(i3, WORKER_KEY).agg(F.sum(F.col("s") * F.col("i")).alias("joined_3key"))
    s5 = sensors.groupBy(*five).agg(F.count(F.lit(1)).alias("s"))
    i5 = instances.groupBy(*five).agg(F.count(F.lit(1)).alias("i"))
    j5 = s5.join(i5, five).agg(F.sum(F.col("s") * F.col("i")).alias("joined_5key"))
    n = sensors.agg(F.count(F.lit(1)).alias("sensor_rows"))
    return n.crossJoin(F.broadcast(j3)).crossJoin(F.broadcast(j5)).select(
        "sensor_rows",
        F.coalesce(F.col("joined_3key"), F.lit(0)).cast("long").alias("joined_3key"),
        F.coalesce(F.col("joined_5key"), F.lit(0)).cast("long").alias("joined_5key"),
    )


def instance_key_quality(instances: DataFrame) -> DataFrame:
    """NULL key parts, keys repeated by retries, and exact repeated rows."""
    null_key = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in WORKER_KEY])
    base = instances.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(null_key).cast("long").alias("n_null_key"),
        F.count_distinct("inst_name").alias("n_distinct_inst_name"),
    )
    keys = _complete_keys(instances).groupBy(*WORKER_KEY).agg(F.count(F.lit(1)).alias("c")).agg(
        F.count(F.lit(1)).alias("n_distinct_keys"), F.count_if(F.col("c") > 1).cast("long").alias("n_repeated_keys")
    )
    distinct_rows = instances.distinct().agg(F.count(F.lit(1)).alias("_d"))
    return base.crossJoin(F.broadcast(keys)).crossJoin(F.broadcast(distinct_rows)).select(
        "n_rows", "n_null_key", "n_distinct_keys", "n_repeated_keys",
        (F.col("n_rows") - F.col("_d")).alias("n_exact_duplicates"), "n_distinct_inst_name",
    )


def utilization_quantiles_approx(sensors: DataFrame, accuracy: int = 10000) -> DataFrame:
    """P50, P90 and P99 of readings within 1/accuracy of the rank (GK sketch).

    With the default accuracy the rank error is at most 0.01% of the values,
    well inside a 1% bound; the sketch is mergeable, so it is partial per task.
    """
    v = sensors.where(F.col("gpu_wrk_util").isNotNull())
    return v.agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("gpu_wrk_util", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    ).select("n_values", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def distinct_workers_approx(instances: DataFrame, sensors: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Sensor coverage from HyperLogLog++ estimates of distinct worker keys.

    ``rsd`` is the relative standard deviation of each estimate; 0.01 keeps
    a 5% bound at about five standard deviations. Repeated rows hash alike.
    """
    key = F.xxhash64(*[F.col(c) for c in WORKER_KEY])
    i = _complete_keys(instances).agg(F.approx_count_distinct(key, rsd).alias("instance_keys_approx"))
    s = _complete_keys(sensors).agg(F.approx_count_distinct(key, rsd).alias("sensor_keys_approx"))
    return i.crossJoin(F.broadcast(s)).withColumn(
        "coverage_pct_approx", M.pct(F.col("sensor_keys_approx"), F.col("instance_keys_approx"))
    )


#: Tables whose columns are documented.
PROFILED = {**TRACE_SCHEMAS, "serving_requests": SERVING_REQUEST_SCHEMA}


def column_profile(tables, schemas: dict[str, T.StructType] = PROFILED) -> DataFrame:
    """Rows, missing values, distinct values and range of every column of every table.

    A column's values are counted once per distinct value, so a value that fills half a
    column is one row after the first step. Times count as seconds since 1970.
    """
    parts, columns = [], []
    for name, schema in schemas.items():
        values = []
        for order, field in enumerate(schema):
            c, kind = F.col(f"`{field.name}`"), field.dataType
            if isinstance(kind, T.TimestampType):
                key, number = F.unix_micros(c).cast("string"), F.unix_micros(c) / 1_000_000
            elif isinstance(kind, T.StringType):
                key, number = c, F.lit(None).cast("double")
            else:
                # Whole numbers are told apart as text, as a double would round them.
                key, number = (F.lit(None).cast("string") if isinstance(kind, T.DoubleType) else c.cast("string")), c.cast("double")
            values.append(F.struct(F.lit(order).alias("order"), key.alias("key"), number.alias("number")))
            columns.append((name, field.name, order, isinstance(kind, T.StringType)))
        rows = tables[name].select(F.lit(name).alias("table"), F.inline(F.array(*values)))
        parts.append(rows.groupBy("table", "order", "key", "number").agg(F.count("*").alias("n")))
    known = F.col("key").isNotNull() | F.col("number").isNotNull()
    found = reduce(DataFrame.unionByName, parts).groupBy("table", "order").agg(
        F.sum("n").alias("rows"), F.sum(F.when(known, 0).otherwise(F.col("n"))).alias("nulls"), F.count_if(known).alias("distinct_values"),
        *(f(c).alias(f"{f.__name__}_{name}") for c, name in (("key", "text"), ("number", "number")) for f in (F.min, F.max)),
    )
    listed = found.sparkSession.createDataFrame(columns, "table string, column string, order int, is_text boolean")
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return listed.join(found, ["table", "order"], "left").select(
        "table", "column", count("rows"), count("nulls"), M.pct(F.col("nulls"), F.col("rows")).alias("null_pct"), count("distinct_values"),
        *(F.when(F.col("is_text"), F.col(c)).alias(c) for c in ("min_text", "max_text")), "min_number", "max_number",
    )


# -- Expected results in DuckDB SQL over the tables, for tests ---------------

TABLE_SIZES_SQL = """
SELECT 'gpu_jobs' AS tbl, count(*)::BIGINT AS n FROM gpu_jobs
UNION ALL SELECT 'gpu_tasks', count(*) FROM gpu_tasks
UNION ALL SELECT 'gpu_instances', count(*) FROM gpu_instances
UNION ALL SELECT 'gpu_sensors', count(*) FROM gpu_sensors
UNION ALL SELECT 'group_tags', count(*) FROM group_tags
UNION ALL SELECT 'machine_specs', count(*) FROM machine_specs
UNION ALL SELECT 'machine_metrics', count(*) FROM machine_metrics
"""

OBSERVATION_WINDOW_SQL = """
SELECT min(start_time) AS min_start, max(end_time) AS max_end,
       (max(end_time) - min(start_time)) / 86400.0 AS span_days
FROM gpu_instances
"""

END_TIME_NULL_RATES_SQL = """
SELECT 'task' AS tbl, count(*)::BIGINT AS n, count(*) FILTER (WHERE end_time IS NULL)::BIGINT AS n_null,
       100.0::DOUBLE * count(*) FILTER (WHERE end_time IS NULL) / count(*) AS pct FROM gpu_tasks
UNION ALL
SELECT 'instance', count(*), count(*) FILTER (WHERE end_time IS NULL),
       100.0::DOUBLE * count(*) FILTER (WHERE end_time IS NULL) / count(*) FROM gpu_instances
UNION ALL
SELECT 'job', count(*), count(*) FILTER (WHERE end_time IS NULL),
       100.0::DOUBLE * count(*) FILTER (WHERE end_time IS NULL) / count(*) FROM gpu_jobs
"""

DURATION_ANOMALIES_SQL = """
SELECT count(*)::BIGINT AS n_complete,
       sum(CASE WHEN end_time < start_time THEN 1 ELSE 0 END)::BIGINT AS n_negative,
       sum(CASE WHEN end_time = start_time THEN 1 ELSE 0 END)::BIGINT AS n_zero_length
FROM gpu_instances WHERE start_time IS NOT NULL AND end_time IS NOT NULL
"""

GPU_REQUEST_DISTRIBUTION_SQL = """
SELECT plan_gpu, count(*)::BIGINT AS n, 100.0::DOUBLE * count(*) / sum(count(*)) OVER () AS pct
FROM gpu_tasks GROUP BY plan_gpu ORDER BY n DESC, plan_gpu ASC NULLS LAST LIMIT 12
"""

GPU_REQUEST_RANGE_SQL = """
SELECT count(*) FILTER (WHERE plan_gpu IS NULL)::BIGINT AS n_null,
       count(*) FILTER (WHERE plan_gpu > 100)::BIGINT AS n_multi_gpu,
       count(*)::BIGINT AS n_total
FROM gpu_tasks
"""

ROLE_DISTRIBUTION_SQL = """
SELECT task_name, count(*)::BIGINT AS n, 100.0::DOUBLE * count(*) / sum(count(*)) OVER () AS pct
FROM gpu_tasks GROUP BY task_name ORDER BY n DESC, task_name ASC NULLS LAST LIMIT 12
"""

TAG_FILL_RATES_SQL = """
SELECT count(*)::BIGINT AS n_total,
       100.0::DOUBLE * count(workload) / count(*) AS workload_filled_pct,
       100.0::DOUBLE * count(gpu_type_spec) / count(*) AS gpu_spec_filled_pct
FROM group_tags
"""

WORKLOAD_TAG_DISTRIBUTION_SQL = """
SELECT workload, count(*)::BIGINT AS n, 100.0::DOUBLE * count(*) / sum(count(*)) OVER () AS pct_of_filled
FROM group_tags WHERE workload IS NOT NULL GROUP BY workload
"""

CLUSTER_COMPOSITION_SQL = """
SELECT gpu_type, count(*)::BIGINT AS machines,
       CAST(sign(sum(cap_gpu)) * floor(abs(sum(cap_gpu)) + 0.5) AS BIGINT) AS total_gpus,
       max(cap_gpu) AS gpus_per_machine
FROM machine_specs GROUP BY gpu_type
"""

UTILIZATION_DISTRIBUTION_SQL = """
SELECT count(*)::BIGINT AS n,
       100.0::DOUBLE * count(*) FILTER (WHERE gpu_wrk_util = 0) / count(*) AS zero_pct,
       avg(gpu_wrk_util) AS mean,
       quantile_cont(gpu_wrk_util, 0.5) AS p50,
       quantile_cont(gpu_wrk_util, 0.9) AS p90,
       max(gpu_wrk_util) AS max
FROM gpu_sensors
"""

SENSOR_COVERAGE_SQL = """
WITH i AS (SELECT count(*)::BIGINT AS instance_keys FROM (
             SELECT DISTINCT job_name, task_name, worker_name FROM gpu_instances
             WHERE job_name IS NOT NULL AND task_name IS NOT NULL AND worker_name IS NOT NULL)),
     s AS (SELECT count(*)::BIGINT AS sensor_keys FROM (
             SELECT DISTINCT job_name, task_name, worker_name FROM gpu_sensors
             WHERE job_name IS NOT NULL AND task_name IS NOT NULL AND worker_name IS NOT NULL))
SELECT instance_keys, sensor_keys,
       CASE WHEN instance_keys = 0 THEN NULL ELSE 100.0::DOUBLE * sensor_keys / instance_keys END AS coverage_pct
FROM i, s
"""

JOIN_FANOUT_CHECK_SQL = """
SELECT (SELECT count(*) FROM gpu_sensors)::BIGINT AS sensor_rows,
       count(*)::BIGINT AS joined_3key,
       count(*) FILTER (WHERE s.inst_id = i.inst_id AND s.machine = i.machine)::BIGINT AS joined_5key
FROM gpu_sensors s JOIN gpu_instances i
  ON s.job_name = i.job_name AND s.task_name = i.task_name AND s.worker_name = i.worker_name
"""

INSTANCE_KEY_QUALITY_SQL = """
WITH k AS (SELECT job_name, task_name, worker_name, count(*) AS c FROM gpu_instances
           WHERE job_name IS NOT NULL AND task_name IS NOT NULL AND worker_name IS NOT NULL
           GROUP BY job_name, task_name, worker_name)
SELECT (SELECT count(*) FROM gpu_instances)::BIGINT AS n_rows,
       (SELECT count(*) FROM gpu_instances
        WHERE job_name IS NULL OR task_name IS NULL OR worker_name IS NULL)::BIGINT AS n_null_key,
       (SELECT count(*) FROM k)::BIGINT AS n_distinct_keys,
       (SELECT count(*) FROM k WHERE c > 1)::BIGINT AS n_repeated_keys,
       ((SELECT count(*) FROM gpu_instances)
        - (SELECT count(*) FROM (SELECT DISTINCT * FROM gpu_instances)))::BIGINT AS n_exact_duplicates,
       (SELECT count(DISTINCT inst_name) FROM gpu_instances)::BIGINT AS n_distinct_inst_name
"""


def _column_sql(table: str, field: T.StructField) -> str:
    c, text = f'"{field.name}"', isinstance(field.dataType, T.StringType)
    number = f"epoch({{}}({c}))" if isinstance(field.dataType, T.TimestampType) else f"CAST({{}}({c}) AS DOUBLE)"
    ends = [f"{f}({c})" if text else "NULL" for f in ("min", "max")] + ["NULL" if text else number.format(f) for f in ("min", "max")]
    return (f"SELECT '{table}' AS \"table\", '{field.name}' AS \"column\", count(*) AS rows, count(*) - count({c}) AS nulls, "
            f"100.0::DOUBLE * (count(*) - count({c})) / nullif(count(*), 0) AS null_pct, count(DISTINCT {c}) AS distinct_values, "
            f"{ends[0]} AS min_text, {ends[1]} AS max_text, {ends[2]} AS min_number, {ends[3]} AS max_number FROM {table}")


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(_column_sql(t, f) for t, schema in PROFILED.items() for f in schema)
