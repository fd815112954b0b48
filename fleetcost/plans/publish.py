"""Jobs that publish tables: profile, Silver, backfill, gates, showback, backtest.

Each job writes under a folder: either one the caller names or, by default,
a new folder for the run under the session's shared checkpoint folder (see
``sources.workspace``). Jobs return the published table read back, so the
caller sees exactly what was stored. Shared intermediate results are written
once and read back, which cuts lineage: a lost executor recomputes from the
stored table, not from the raw joins.
"""

from __future__ import annotations

import datetime as _dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcost.functions import timeaxis as TA
from fleetcost.operators import contract as CT
from fleetcost.operators import cost as C
from fleetcost.operators.hourly import HOURLY_USAGE_SQL
from fleetcost.operators import forecast as FC
from fleetcost.operators import hourly as H
from fleetcost.operators import model as MD
from fleetcost.operators import profile as P
from fleetcost.operators import quality as Q
from fleetcost.operators import usage as U
from fleetcost.operators.patterns import serving_load
from fleetcost.plans import quality as PQ
from fleetcost.plans.cost import TraceContext
from fleetcost.sources import landing as L
from fleetcost.sources import releases as R
from fleetcost.sources.bronze import ingest_tables, write_parquet
from fleetcost.sources.schemas import TRACE_TABLES
from fleetcost.sources.tables import Tables, table_path
from fleetcost.sources.workspace import job_dir


def _out(spark: SparkSession, job: str, out: str | None) -> str:
    return out or job_dir(spark, job, fresh=True)


def _stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and read it back, cutting its lineage."""
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


# -- profile -------------------------------------------------------------------

def _key_text(df: DataFrame, key: str | None) -> DataFrame:
    if key is None:
        return df.withColumn("row_key", F.lit(""))
    c = F.col(key)
    # format_string renders a NULL argument as text, so NULL is tested first.
    text = F.format_string("%.1f", c) if dict(df.dtypes)[key] == "double" else c.cast("string")
    return df.withColumn("row_key", F.when(c.isNull(), F.lit("<NULL>")).otherwise(text))


def _long(section: str, df: DataFrame, key: str | None) -> DataFrame:
    metrics = [c for c in df.columns if c != key]
    k = _key_text(df, key)
    return k.select(
        F.lit(section).alias("section"), "row_key",
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])).alias("_m"),
    ).select("section", "row_key", "_m.metric", "_m.value")


def profile_sections(tables: dict[str, DataFrame], base: DataFrame) -> list[tuple[str, DataFrame, str | None]]:
    """The nineteen profile outputs with their key column (None for one row)."""
    t = tables
    return [
        ("table_sizes", P.table_sizes({n: t[n] for n in TRACE_TABLES}), "tbl"),
        ("observation_window", P.observation_window(t["gpu_instances"]), None),
        ("end_time_null_rates", P.end_time_null_rates(t["gpu_tasks"], t["gpu_instances"], t["gpu_jobs"]), "tbl"),
        ("duration_anomalies", P.duration_anomalies(t["gpu_instances"]), None),
        ("gpu_request_distribution", P.gpu_request_distribution(t["gpu_tasks"]), "plan_gpu"),
        ("gpu_request_range", P.gpu_request_range(t["gpu_tasks"]), None),
        ("role_distribution", P.role_distribution(t["gpu_tasks"]), "task_name"),
        ("tag_fill_rates", P.tag_fill_rates(t["group_tags"]), None),
        ("workload_tag_distribution", P.workload_tag_distribution(t["group_tags"]), "workload"),
        ("cluster_composition", P.cluster_composition(t["machine_specs"]), "gpu_type"),
        ("utilization_distribution", P.utilization_distribution(t["gpu_sensors"]), None),
        ("sensor_coverage", P.sensor_coverage(t["gpu_instances"], t["gpu_sensors"]), None),
        ("join_fanout_check", P.join_fanout_check(t["gpu_sensors"], t["gpu_instances"]), None),
        ("waste_extend_censored", U.waste_extend_censored(base, t["gpu_instances"]), None),
        ("gpu_waste_summary", U.gpu_waste_summary(base), None),
        ("waste_by_role", U.waste_by_role(base), "task_name"),
        ("waste_by_gpu_type", U.waste_by_gpu_type(base), "gpu_type"),
        ("waste_by_status", U.waste_by_status(base), "status"),
        ("overuse_rate", U.overuse_rate(base), None),
    ]


def profile_raw_trace(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the nineteen profile queries and store them as one long table.

    The joined usage rows feed six sections, so they are staged once.
    """
    out = _out(spark, "profile_raw_trace", out)
    t = Tables(spark, folder)
    tables = {n: t[n] for n in TRACE_TABLES}
    base = _stage(U.usage_base(t.gpu_sensors, t.gpu_instances, t.gpu_tasks), os.path.join(out, "_usage_base"))
    parts = [_long(s, df, k) for s, df, k in profile_sections(tables, base)]
    return _stage(reduce(DataFrame.unionByName, parts), os.path.join(out, "profile"))


def landed_trace_report(spark: SparkSession, landing: str, manifest: DataFrame, out: str | None = None) -> DataFrame:
    """From landed CSV files to answers: check them, convert them, profile what was written.

    ``manifest`` has each file's name and SHA-256. Unless all files match it, the run
    ends in :class:`LandingError` before any table is written. The profile is computed
    from the converted tables and stored beside them.
    """
    out = _out(spark, "landed_trace_report", out)
    L.require_sound(L.verify_checksums(spark, landing, manifest))
    bronze = os.path.join(out, "bronze")
    ingest_tables(spark, landing, bronze, multi_line=None)
    return profile_raw_trace(spark, bronze, os.path.join(out, "report"))


# -- Silver --------------------------------------------------------------------

def silver_trace_refresh(spark: SparkSession, folder: str, out: str | None = None,
                         ingested_at: _dt.datetime | None = None) -> DataFrame:
    """Write the Silver trace and return its instance table.

    Every table gets the lineage columns; the four percent columns become
    device fractions; instances gain timestamps, duration and the censored
    flag. No row is dropped or deduplicated.
    """
    out = _out(spark, "silver_trace_refresh", out)
    ts = ingested_at or _dt.datetime.now(_dt.timezone.utc)
    at = F.lit(ts).cast("timestamp")
    t = Tables(spark, folder)
    for name in TRACE_TABLES:
        if name == "gpu_instances":
            df = MD.silver_instances(t[name], at)
        else:
            df = MD.stamp_lineage(MD.normalize_trace(t[name]), name, at)
        write_parquet(df, table_path(out, name))
    return spark.read.parquet(table_path(out, "gpu_instances"))


# -- backfill ------------------------------------------------------------------

def hourly_fact(base: DataFrame, first_day: _dt.date, last_day: _dt.date) -> DataFrame:
    """Hourly usage rows whose hour starts on a day in [first_day, last_day].

    Runs are selected by overlap with the range (not by their start), before
    the hour split, so runs outside the range are never exploded and the
    time filter reaches the instance scan.
    """
    lo = ((first_day - TA.TRACE_ORIGIN_DATE).days) * TA.SECONDS_PER_DAY
    hi = ((last_day - TA.TRACE_ORIGIN_DATE).days + 1) * TA.SECONDS_PER_DAY
    base = base.where((F.col("end_time") > F.lit(float(lo))) & (F.col("start_time") < F.lit(float(hi))))
    h = H.hourly_usage(base)
    day = TA.hour_day(F.col("hour"))
    return h.where((day >= F.lit(first_day)) & (day <= F.lit(last_day))).select(
        TA.hour_start_ts(F.col("hour")).alias("hour"), day.alias("day"),
        "job_name", "task_name", "worker_name", "allocated_gpu_hours", "used_gpu_hours",
    )


def backfill_hourly_usage(spark: SparkSession, folder: str, fact_path: str, first_day: _dt.date,
                          last_day: _dt.date) -> DataFrame:
    """Rebuild the day-partitioned hourly usage fact for a range of days.

    Days with rows are replaced by dynamic partition overwrite (other days
    are untouched); days of the range that end up with no rows are
    overwritten with an empty partition, so no stale rows survive. A rerun
    with the same range writes the same rows.
    """
    t = Tables(spark, folder)
    fact = hourly_fact(U.usage_base(t.gpu_sensors, t.gpu_instances, t.gpu_tasks), first_day, last_day)
    staged = _stage(fact, job_dir(spark, "hourly_usage_backfill_stage", fresh=True))
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", "zstd").partitionBy("day").parquet(fact_path))
    days_with_rows = {r["day"] for r in staged.select("day").distinct().collect()}
    empty = staged.limit(0).drop("day")
    d = first_day
    while d <= last_day:
        part = os.path.join(fact_path, f"day={d.isoformat()}")
        if d not in days_with_rows and _exists(spark, part):
            empty.write.mode("overwrite").option("compression", "zstd").parquet(part)
        d += _dt.timedelta(days=1)
    return spark.read.parquet(fact_path).where(F.col("day").between(F.lit(first_day), F.lit(last_day))).select(
        "hour", "day", "job_name", "task_name", "worker_name", "allocated_gpu_hours", "used_gpu_hours"
    )


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def hourly_usage_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill every day on which a run was active into a new fact folder."""
    span = Tables(spark, folder).gpu_instances.where("end_time > start_time").agg(
        F.floor(F.min("start_time") / TA.SECONDS_PER_DAY).alias("first"), F.floor(F.max("end_time") / TA.SECONDS_PER_DAY).alias("last")
    ).first()
    first, last = (TA.TRACE_ORIGIN_DATE + _dt.timedelta(days=d or 0) for d in span)
    return backfill_hourly_usage(spark, folder, job_dir(spark, "hourly_usage_fact", fresh=True), first, last)


# -- gates ---------------------------------------------------------------------

def quality_gate_run(spark: SparkSession, folder: str, out: str | None = None,
                     as_of: _dt.datetime = PQ.DEFAULT_AS_OF, raise_on_failure: bool = True,
                     rules: dict | None = None) -> DataFrame:
    """Evaluate every gate, record the results, and publish only if clean.

    The gate rows are always written first. When a fail-severity gate
    trips, no trace table is published and the run ends in
    :class:`GateFailure`, or returns the gate rows without
    ``raise_on_failure``. Otherwise the checked trace tables are
    published under ``out/published``. Optional data ``rules`` add not-null
    and unique-key gates (see ``quality.rule_gates``).
    """
    out = _out(spark, "quality_gate_run", out)
    checks = PQ.all_gates(spark, folder, as_of)
    if rules:
        t = Tables(spark, folder)
        checks = Q.union_gates([checks, *Q.rule_gates({n: t[n] for n in rules}, rules)])
    gates = _stage(checks, os.path.join(out, "gates"))
    tripped = gates.where((F.col("severity") == "fail") & ~F.col("passed")).select("check").collect()
    if tripped:
        if raise_on_failure:
            names = ", ".join(sorted(r["check"] for r in tripped))
            raise Q.GateFailure(f"fail gates tripped: {names}; nothing published")
        return gates
    t = Tables(spark, folder)
    for name in TRACE_TABLES:
        write_parquet(t[name], table_path(os.path.join(out, "published"), name))
    return gates


# -- data contract -------------------------------------------------------------

def data_contract_check(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Check the trace against its data contract and set violating rows aside.

    They go to the table ``quarantine``, stored by table and rule, each as JSON that the
    table's schema restores. The source tables stay as they are. Returns one row per
    table and rule.
    """
    path = os.path.join(_out(spark, "data_contract_check", out), "quarantine")
    t = Tables(spark, folder)
    found = reduce(DataFrame.unionByName, [CT.violating_rows(t, name) for name in CT.KEYS])
    found.write.partitionBy("table", "rule").option("compression", "zstd").parquet(path)
    return CT.contract_report(t, spark.read.schema("row string, table string, rule string").parquet(path))


# -- Gold ----------------------------------------------------------------------

#: Key of each Gold table.
GOLD_KEYS = {
    "fct_gpu_usage_hourly": ["hour", "job_name", "task_name", "worker_name", "gpu_type", "workload_class"],
    "fct_job_cost": ["job_name"],
    "dim_machine": ["machine"],
    "dim_gpu_type": ["gpu_type"],
    "dim_price_point": ["gpu_type", "region", "plan", "valid_from"],
    "dim_workload": ["workload_class"],
}


def gold_model_refresh(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Build the Gold model, test it, and publish all six tables at once if every test passes.

    Returns one row per table with its size and whether it is sound, from the table
    ``results`` of the new release, where it is recorded either way. If a test fails, the
    run ends in :class:`GateFailure`, and readers (``releases.published``) keep the tables
    published before. The facts come from one pass over the usage rows: job costs are
    summed from the stored hourly fact.
    """
    out = _out(spark, "gold_model_refresh", out)
    release = R.new_release(out)
    ctx, t = TraceContext(spark, folder), Tables(spark, folder)
    gold = Tables(spark, release)
    write = lambda name, df: write_parquet(df, table_path(release, name))
    write("fct_gpu_usage_hourly", ctx.priced())
    write("fct_job_cost", C.job_cost(gold.fct_gpu_usage_hourly))
    write("dim_machine", MD.dim_machine(t.machine_specs, t.gpu_instances))
    write("dim_gpu_type", MD.dim_gpu_type(t.machine_specs, t.gpu_tasks, t.gpu_mapping, t.price_quotes))
    write("dim_price_point", ctx.points())
    write("dim_workload", MD.dim_workload(t.gpu_tasks))

    write("results", Q.model_tests(gold, GOLD_KEYS, Q.physical_gpu_hours(t.gpu_instances, t.machine_specs)))
    failed = [r["table"] for r in gold.results.where("not passed").select("table").collect()]
    if failed:
        raise Q.GateFailure(f"unsound tables: {', '.join(sorted(failed))}; nothing published")
    R.publish(spark, out, release)
    return gold.results


# -- showback and backtest -----------------------------------------------------

def cost_showback_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the showback table (cost per user and workload class)."""
    out = _out(spark, "cost_showback_report", out)
    ctx = TraceContext(spark, folder)
    priced = ctx.priced_by("job_name", "workload_class", "gpu_type")
    per_job = _stage(C.job_class_costs(priced), os.path.join(out, "_job_costs"))
    return _stage(C.cost_showback(per_job, ctx.t.gpu_jobs), os.path.join(out, "showback"))


def demand_forecast_backtest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Backtest the baselines per GPU type and write the scores table."""
    out = _out(spark, "demand_forecast_backtest", out)
    usage = TraceContext(spark, folder).stored_usage("gpu_type")
    series = _stage(FC.hourly_demand_series(usage), os.path.join(out, "_series"))
    return _stage(FC.backtest_summary(FC.rolling_backtest(series)), os.path.join(out, "scores"))


def demand_outlook(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The coming week's hourly GPU-hours per GPU type and tokens per service, at P50 and P90.

    The scores of all models over past weeks are written beside the outlook.
    """
    out = _out(spark, "demand_outlook", out)
    ctx = TraceContext(spark, folder)
    demand = FC.hourly_demand_series(ctx.stored_usage("gpu_type"))
    series = _stage(FC.outlook_series(demand, serving_load(ctx.t.serving_requests)), os.path.join(out, "_series"))
    backtest = _stage(FC.rolling_backtest(series, horizon=TA.HOURS_PER_WEEK), os.path.join(out, "_backtest"))
    summary = FC.backtest_summary(backtest, decimals=9)
    scores = _stage(summary, os.path.join(out, "scores"))
    return _stage(FC.demand_outlook(series, backtest, scores), os.path.join(out, "outlook"))


# -- Expected results in DuckDB SQL over the tables, for tests ---------------

# Every day backfilled.
HOURLY_USAGE_BACKFILL_SQL = "WITH h AS (" + HOURLY_USAGE_SQL + """)
SELECT TIMESTAMP '2026-03-02 00:00:00' + to_hours(hour) AS hour,
       CAST(DATE '2026-03-02' + CAST(floor(hour / 24) AS INTEGER) AS DATE) AS day,
       job_name, task_name, worker_name, allocated_gpu_hours, used_gpu_hours
FROM h
"""

# (section, its SQL, key column or None, whether the key is DOUBLE, metric columns)
_PROFILE_SECTIONS = [
    ("table_sizes", P.TABLE_SIZES_SQL, "tbl", False, ["n"]),
    ("observation_window", P.OBSERVATION_WINDOW_SQL, None, False, ["min_start", "max_end", "span_days"]),
    ("end_time_null_rates", P.END_TIME_NULL_RATES_SQL, "tbl", False, ["n", "n_null", "pct"]),
    ("duration_anomalies", P.DURATION_ANOMALIES_SQL, None, False, ["n_complete", "n_negative", "n_zero_length"]),
    ("gpu_request_distribution", P.GPU_REQUEST_DISTRIBUTION_SQL, "plan_gpu", True, ["n", "pct"]),
    ("gpu_request_range", P.GPU_REQUEST_RANGE_SQL, None, False, ["n_null", "n_multi_gpu", "n_total"]),
    ("role_distribution", P.ROLE_DISTRIBUTION_SQL, "task_name", False, ["n", "pct"]),
    ("tag_fill_rates", P.TAG_FILL_RATES_SQL, None, False, ["n_total", "workload_filled_pct", "gpu_spec_filled_pct"]),
    ("workload_tag_distribution", P.WORKLOAD_TAG_DISTRIBUTION_SQL, "workload", False, ["n", "pct_of_filled"]),
    ("cluster_composition", P.CLUSTER_COMPOSITION_SQL, "gpu_type", False, ["machines", "total_gpus", "gpus_per_machine"]),
    ("utilization_distribution", P.UTILIZATION_DISTRIBUTION_SQL, None, False, ["n", "zero_pct", "mean", "p50", "p90", "max"]),
    ("sensor_coverage", P.SENSOR_COVERAGE_SQL, None, False, ["instance_keys", "sensor_keys", "coverage_pct"]),
    ("join_fanout_check", P.JOIN_FANOUT_CHECK_SQL, None, False, ["sensor_rows", "joined_3key", "joined_5key"]),
    ("waste_extend_censored", U.WASTE_EXTEND_CENSORED_SQL, None, False,
     ["n", "allocated_gpu_hours", "used_gpu_hours", "waste_ratio", "censored_pct"]),
    ("gpu_waste_summary", U.GPU_WASTE_SUMMARY_SQL, None, False, ["n", "allocated_gpu_hours", "used_gpu_hours", "waste_ratio"]),
    ("waste_by_role", U.WASTE_BY_ROLE_SQL, "task_name", False, ["n", "allocated_gpu_hours", "waste_ratio"]),
    ("waste_by_gpu_type", U.WASTE_BY_GPU_TYPE_SQL, "gpu_type", False, ["n", "allocated_gpu_hours", "waste_ratio"]),
    ("waste_by_status", U.WASTE_BY_STATUS_SQL, "status", False, ["n", "allocated_gpu_hours", "pct_of_allocated", "waste_ratio"]),
    ("overuse_rate", U.OVERUSE_RATE_SQL, None, False, ["n", "n_exceed", "exceed_pct"]),
]


def _profile_section_sql(section, sql, key, key_is_double, metrics) -> str:
    if key is None:
        key_sql = "''"
    elif key_is_double:
        key_sql = f"coalesce(printf('%.1f', {key}), '<NULL>')"
    else:
        key_sql = f"coalesce(CAST({key} AS VARCHAR), '<NULL>')"
    cols = ", ".join(f"CAST({m} AS DOUBLE) AS {m}" for m in metrics)
    return (f"SELECT '{section}' AS section, row_key, metric, value FROM "
            f"(SELECT {key_sql} AS row_key, {cols} FROM ({sql})) "
            f"UNPIVOT INCLUDE NULLS (value FOR metric IN ({', '.join(metrics)}))")


PROFILE_RAW_TRACE_SQL = "\nUNION ALL\n".join(_profile_section_sql(*sec) for sec in _PROFILE_SECTIONS)
