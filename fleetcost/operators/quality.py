"""Data-quality gates.

Every gate returns one row (check, observed, threshold, severity, passed),
built from a one-row aggregate, so gates union cheaply. A gate passes when
its observation is not strictly above its threshold; 'info' gates always
pass. A NULL observation fails a thresholded gate.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcost.functions import timeaxis as TA
from fleetcost.operators import profile as P
from fleetcost.operators import usage as U
from fleetcost.operators.usage import GPU_WASTE_SUMMARY_SQL, OVERUSE_RATE_SQL
from fleetcost.operators.profile import SENSOR_COVERAGE_SQL

def gate_row(one_row: DataFrame, check: str, observed: Column, threshold: float | None, severity: str) -> DataFrame:
    obs = observed.cast("double")
    if threshold is None:
        passed = F.lit(True)
        thr = F.lit(None).cast("double")
    else:
        passed = F.coalesce(obs <= F.lit(float(threshold)), F.lit(False))
        thr = F.lit(float(threshold))
    return one_row.select(
        F.lit(check).alias("check"), obs.alias("observed"), thr.alias("threshold"),
        F.lit(severity).alias("severity"), passed.alias("passed"),
    )


def gate_missing_end_time(instances: DataFrame, threshold: float = 35.0) -> DataFrame:
    r = instances.agg(
        F.try_divide(F.lit(100.0) * F.count_if(F.col("end_time").isNull()), F.count(F.lit(1))).alias("pct")
    )
    return gate_row(r, "gate_missing_end_time", F.col("pct"), threshold, "warn")


def gate_overuse(base: DataFrame, threshold: float = 5.0) -> DataFrame:
    return gate_row(U.overuse_rate(base), "gate_overuse", F.col("exceed_pct"), threshold, "warn")


def gate_missing_sensors(instances: DataFrame, sensors: DataFrame, threshold: float = 65.0) -> DataFrame:
    cov = P.sensor_coverage(instances, sensors)
    return gate_row(cov, "gate_missing_sensors", F.lit(100.0) - F.col("coverage_pct"), threshold, "warn")


def gate_physical_cap(base: DataFrame, instances: DataFrame, machines: DataFrame, policy: str = "exclude",
                      threshold: float = 1.05) -> DataFrame:
    """Fail when allocation exceeds what the fleet could provide in the window."""
    if policy == "exclude":
        alloc = U.gpu_waste_summary(base)
    elif policy == "extend":
        alloc = U.waste_extend_censored(base, instances)
    else:
        raise ValueError(f"unknown policy {policy!r}")
    r = alloc.crossJoin(F.broadcast(physical_gpu_hours(instances, machines)))
    return gate_row(r, "gate_physical_cap", F.try_divide("allocated_gpu_hours", "physical_gpu_hours"), threshold, "fail")


def physical_gpu_hours(instances: DataFrame, machines: DataFrame) -> DataFrame:
    """One row: the GPU-hours that the fleet could provide from the first start to the last end."""
    # A machine counts once, also when it is listed under two GPU types.
    per_machine = machines.where(F.col("machine").isNotNull()).groupBy("machine").agg(F.max("cap_gpu").alias("cap_gpu"))
    gpus = per_machine.agg(F.sum("cap_gpu").alias("_gpus"))
    window = P.observation_window(instances)
    return gpus.crossJoin(F.broadcast(window)).select((F.col("_gpus") * F.col("span_days") * 24.0).alias("physical_gpu_hours"))


def model_tests(tables, keys: dict[str, list[str]], physical: DataFrame, threshold: float = 1.05) -> DataFrame:
    """One row per model table: its rows, a fact's allocated GPU-hours, and whether it passed.

    Every key has to occur once. The usage fact's GPU types and workload classes also have
    to be in their dimensions (a NULL type is none), and its hours within ``threshold``
    times the ``physical`` GPU-hours of the fleet, which have to be known.
    """
    rows = []
    for name, key in keys.items():
        fact = name.startswith("fct_")
        hours = F.sum("allocated_gpu_hours") if fact else F.lit(None).cast("double")
        per_key = tables[name].groupBy(*key).agg(F.count("*").alias("n"), hours.alias("hours"))
        total = F.sum("hours") if fact else F.lit(None).cast("double")
        rows.append(per_key.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), total.alias("allocated_gpu_hours"), F.coalesce(F.max("n") <= 1, F.lit(True)).alias("passed"))
                    .select(F.lit(name).alias("table"), "*"))
    usage = tables["fct_gpu_usage_hourly"].groupBy("gpu_type", "workload_class").agg(F.sum("allocated_gpu_hours").alias("hours"))
    for dimension, column in (("dim_gpu_type", "gpu_type"), ("dim_workload", "workload_class")):
        known = tables[dimension].select(column).distinct().withColumn(f"known_{column}", F.lit(True))
        usage = usage.join(known, column, "left")
    # Both are aggregates of one row.
    fits = usage.agg(
        F.coalesce(F.sum("hours"), F.lit(0.0)).alias("hours"),
        F.count_if(F.col("gpu_type").isNotNull() & F.col("known_gpu_type").isNull() | F.col("known_workload_class").isNull()).alias("strangers"),
    ).crossJoin(F.broadcast(physical)).select(
        F.lit("fct_gpu_usage_hourly").alias("table"),
        F.coalesce((F.col("strangers") == 0) & (F.col("hours") <= threshold * F.col("physical_gpu_hours")), F.lit(False)).alias("fits"),
    )
    result = reduce(DataFrame.unionByName, rows).join(F.broadcast(fits), "table", "left")
    return result.select("table", "rows", "allocated_gpu_hours", (F.col("passed") & F.coalesce("fits", F.lit(True))).alias("passed"))


def gate_tag_fill(group_tags: DataFrame) -> DataFrame:
    return gate_row(P.tag_fill_rates(group_tags), "gate_tag_fill", F.col("workload_filled_pct"), None, "info")


def gate_price_freshness(quotes: DataFrame, as_of: _dt.datetime, threshold: float = 48.0) -> DataFrame:
    """Fail when the newest priced quote is older than ``threshold`` hours."""
    newest = quotes.where(F.col("price").isNotNull()).agg(F.max("collected_at").alias("_newest"))
    as_of_s = as_of.timestamp() if as_of.tzinfo else as_of.replace(tzinfo=_dt.timezone.utc).timestamp()
    observed = (F.lit(as_of_s) - TA.epoch_seconds(F.col("_newest"))) / 3600.0
    return gate_row(newest, "gate_price_freshness", observed, threshold, "fail")


def gate_orphan_tasks(tasks: DataFrame, jobs: DataFrame) -> DataFrame:
    """Fail on any task whose job_name matches no job (NULL names are orphans)."""
    names = jobs.where(F.col("job_name").isNotNull()).select("job_name").distinct()
    orphans = tasks.select("job_name").join(names, "job_name", "left_anti")
    return gate_row(orphans.agg(F.count(F.lit(1)).alias("_n")), "gate_orphan_tasks", F.col("_n"), 0.0, "fail")


def gate_not_null(df: DataFrame, table: str, column: str, threshold: float = 0.0) -> DataFrame:
    """Data rule: percent of rows where ``column`` is NULL (fails above threshold)."""
    r = df.agg(F.try_divide(F.lit(100.0) * F.count_if(F.col(column).isNull()), F.count(F.lit(1))).alias("_pct"))
    return gate_row(r, f"not_null:{table}.{column}", F.coalesce(F.col("_pct"), F.lit(0.0)), threshold, "fail")


def gate_unique_key(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Data rule: rows beyond the first per key (fails on any).

    Counted as rows minus distinct keys: a partial aggregate per key, so a
    repeated key never gathers its rows in one place.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c"))
    r = per_key.agg(F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).alias("_extra"))
    return gate_row(r, f"unique:{table}({','.join(keys)})", F.col("_extra"), 0.0, "fail")


def rule_gates(tables: dict[str, DataFrame], rules: dict[str, dict]) -> list[DataFrame]:
    """Gates for data rules ``{table: {"not_null": [...], "unique": [[...], ...]}}``."""
    gates = []
    for table, rule in rules.items():
        for col in rule.get("not_null", []):
            gates.append(gate_not_null(tables[table], table, col))
        for keys in rule.get("unique", []):
            gates.append(gate_unique_key(tables[table], table, list(keys)))
    return gates


def union_gates(gates: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, gates)


class GateFailure(RuntimeError):
    """Raised when a fail-severity gate trips; downstream writes are blocked."""


# -- Expected results in DuckDB SQL over the tables, for tests ---------------

def _gate_sql(check: str, observed_sql: str, threshold: str, severity: str, source: str) -> str:
    passed = "true" if threshold == "NULL" else f"coalesce(observed <= {threshold}, false)"
    return f"""
WITH src AS ({source})
SELECT '{check}' AS "check", CAST(observed AS DOUBLE) AS observed, CAST({threshold} AS DOUBLE) AS threshold,
       '{severity}' AS severity, {passed} AS passed
FROM (SELECT CAST({observed_sql} AS DOUBLE) AS observed FROM src)
"""


GATE_MISSING_END_TIME_SQL = _gate_sql(
    "gate_missing_end_time", "pct", "35", "warn",
    "SELECT 100.0::DOUBLE * count(*) FILTER (WHERE end_time IS NULL) / count(*) AS pct FROM gpu_instances")

GATE_OVERUSE_SQL = _gate_sql("gate_overuse", "exceed_pct", "5", "warn", OVERUSE_RATE_SQL)

GATE_MISSING_SENSORS_SQL = _gate_sql("gate_missing_sensors", "100 - coverage_pct", "65", "warn", SENSOR_COVERAGE_SQL)

GATE_PHYSICAL_CAP_SQL = _gate_sql(
    "gate_physical_cap", "allocated / (gpus * span_days * 24)", "1.05", "fail",
    f"""SELECT (SELECT allocated_gpu_hours FROM ({GPU_WASTE_SUMMARY_SQL})) AS allocated,
               (SELECT sum(cap_gpu) FROM (SELECT max(cap_gpu) AS cap_gpu FROM machine_specs
                                          WHERE machine IS NOT NULL GROUP BY machine)) AS gpus,
               (SELECT (max(end_time) - min(start_time)) / 86400.0 FROM gpu_instances) AS span_days""")

GATE_TAG_FILL_SQL = _gate_sql(
    "gate_tag_fill", "pct", "NULL", "info",
    "SELECT 100.0::DOUBLE * count(workload) / count(*) AS pct FROM group_tags")

# Freshness at the end of the trace (2026-05-10 00:00:00 UTC).
GATE_PRICE_FRESHNESS_SQL = _gate_sql(
    "gate_price_freshness", "(epoch(TIMESTAMPTZ '2026-05-10 00:00:00+00') - epoch(newest)) / 3600.0", "48", "fail",
    "SELECT max(collected_at) AS newest FROM price_quotes WHERE price IS NOT NULL")

GATE_ORPHAN_TASKS_SQL = _gate_sql(
    "gate_orphan_tasks", "n", "0", "fail",
    """SELECT count(*) AS n FROM gpu_tasks t
       WHERE t.job_name IS NULL OR NOT EXISTS (SELECT 1 FROM gpu_jobs j WHERE j.job_name = t.job_name)""")

QUALITY_GATE_RUN_SQL = " UNION ALL ".join(
    f"SELECT * FROM ({q})" for q in [
        GATE_MISSING_END_TIME_SQL, GATE_OVERUSE_SQL, GATE_MISSING_SENSORS_SQL, GATE_PHYSICAL_CAP_SQL,
        GATE_TAG_FILL_SQL, GATE_PRICE_FRESHNESS_SQL, GATE_ORPHAN_TASKS_SQL,
    ]
)
