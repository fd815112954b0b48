"""Data contract of the trace: filled keys, unique keys, existing parents.

Rules are checked on the columns they name only. What they find are places (a file and a
row in it), so rows that are equal in every column stay apart, and whole rows are fetched
for violations alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Key of each trace table.
KEYS = {
    "gpu_jobs": ["job_name"],
    "gpu_tasks": ["job_name", "task_name"],
    "gpu_instances": ["inst_name"],
    "gpu_sensors": ["job_name", "task_name", "worker_name"],
    "group_tags": ["inst_id"],
    "machine_specs": ["machine"],
    "machine_metrics": ["worker_name", "machine", "start_time"],
}
#: Where the parent of a table's rows is found, and the columns that have to match.
PARENTS = {
    "gpu_tasks": ("gpu_jobs", ["job_name"]),
    "gpu_instances": ("gpu_tasks", ["job_name", "task_name"]),
    "gpu_sensors": ("gpu_instances", ["job_name", "task_name", "worker_name"]),
    "group_tags": ("gpu_jobs", ["inst_id"]),
    "machine_metrics": ("machine_specs", ["machine"]),
}
RULES = [(t, r) for t in KEYS for r in ("key_filled", "key_unique", "parent_exists") if r != "parent_exists" or t in PARENTS]

_PLACE = ["_file", "_row"]


def _filled(columns: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def violating_rows(tables, table: str, keys: dict = KEYS, parents: dict = PARENTS) -> DataFrame:
    """Rows of a table read from Parquet that break a rule: ``table``, ``rule``, ``row`` (as JSON).

    A row is listed once for each rule it breaks. Of the rows of a repeated key the first
    one stays out. A NULL in the columns that name a parent finds none.
    """
    key = keys[table]
    rows = tables[table].select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    place = F.struct(*_PLACE)
    found = [rows.where(~_filled(key)).select(*_PLACE, F.lit("key_filled").alias("rule"))]

    repeated = rows.where(_filled(key)).groupBy(*key).agg(F.count("*").alias("_n"), F.min(place).alias("_first")).where("_n > 1")
    found.append(rows.join(repeated, key).where(place != F.col("_first")).select(*_PLACE, F.lit("key_unique").alias("rule")))

    if table in parents:
        parent, match = parents[table]
        known = tables[parent].select(*match).distinct()
        found.append(rows.join(known, match, "left_anti").select(*_PLACE, F.lit("parent_exists").alias("rule")))

    flagged = reduce(DataFrame.unionByName, found)
    whole = F.to_json(F.struct(*(F.col(f"`{c}`") for c in tables[table].columns)), {"ignoreNullFields": "false"})
    return rows.join(flagged, _PLACE).select(F.lit(table).alias("table"), "rule", whole.alias("row"))


def contract_report(tables, quarantine: DataFrame) -> DataFrame:
    """Rows and violations of every table and rule, also where nothing is violated."""
    spark = quarantine.sparkSession
    sizes = [tables[t].agg(F.count("*").alias("rows")).select(F.lit(t).alias("table"), "rows") for t in KEYS]
    broken = quarantine.groupBy("table", "rule").agg(F.count("*").alias("violations"))
    rules = spark.createDataFrame(RULES, "table string, rule string")
    report = rules.join(reduce(DataFrame.unionByName, sizes), "table").join(broken, ["table", "rule"], "left")
    return report.select("table", "rule", "rows", F.coalesce("violations", F.lit(0)).alias("violations"))


# -- Expected results in DuckDB SQL over the tables, for tests ---------------

def _rule_sql(table: str, rule: str) -> str:
    key = KEYS[table]
    filled = " AND ".join(f"{c} IS NOT NULL" for c in key)
    if rule == "key_filled":
        count = f"count(*) FILTER (WHERE NOT ({filled}))"
    elif rule == "key_unique":
        count = f"count(*) FILTER (WHERE {filled}) - count(DISTINCT ({', '.join(key)})) FILTER (WHERE {filled})"
    else:
        parent, match = PARENTS[table]
        same = " AND ".join(f"p.{c} = c.{c}" for c in match)
        count = f"count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE {same}))"
    return f"SELECT '{table}' AS \"table\", '{rule}' AS rule, count(*) AS rows, {count} AS violations FROM {table} c"


DATA_CONTRACT_SQL = "\nUNION ALL\n".join(_rule_sql(t, r) for t, r in RULES)
