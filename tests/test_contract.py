"""The data contract: what is set aside, and why."""

import json
import os

from pyspark.sql import functions as F

from fleetcost.operators import contract
from fleetcost.plans import publish
from fleetcost.sources.schemas import TRACE_SCHEMAS
from fleetcost.sources.tables import Tables, table_path
from tests.rows import frame


def write_trace(spark, folder, **rows):
    for table in TRACE_SCHEMAS:
        width = len(TRACE_SCHEMAS[table])
        frame(spark, table, [r + (None,) * (width - len(r)) for r in rows.get(table, [])]).coalesce(1).write.parquet(table_path(folder, table))


def test_each_violation_is_set_aside_with_its_reason(spark, tmp_path):
    folder, out = str(tmp_path / "trace"), str(tmp_path / "out")
    write_trace(
        spark, folder,
        gpu_jobs=[("a", "1"), ("a", "1"), ("a", "1"), ("b", None), (None, "3")],
        gpu_tasks=[("a", "t"), ("A", "t"), ("b", None), (None, "t")],
    )
    report = {(r.table, r.rule): (r.rows, r.violations) for r in publish.data_contract_check(spark, folder, out).collect()}
    assert len(report) == len(contract.RULES) == 19
    broken = {k: v for k, v in report.items() if v[1]}
    assert broken == {
        ("gpu_jobs", "key_filled"): (5, 1), ("gpu_jobs", "key_unique"): (5, 2),
        ("gpu_tasks", "key_filled"): (4, 2), ("gpu_tasks", "parent_exists"): (4, 2),
    }
    rows = spark.read.parquet(os.path.join(out, "quarantine")).collect()
    kept = [json.loads(r.row) for r in rows if r.rule == "key_unique"]
    assert [(r["job_name"], r["inst_id"], r["user"]) for r in kept] == [("a", "1", None)] * 2
    assert sorted(str(json.loads(r.row)["job_name"]) for r in rows if r.rule == "parent_exists") == ["A", "None"]


def test_nothing_violated_still_has_every_rule(spark, tmp_path):
    write_trace(spark, str(tmp_path / "trace"))
    report = publish.data_contract_check(spark, str(tmp_path / "trace"), str(tmp_path / "out")).collect()
    assert len(report) == 19 and not any(r.rows or r.violations for r in report)


def test_quarantined_rows_can_be_restored(spark, odd, tmp_path):
    report = publish.data_contract_check(spark, odd, str(tmp_path / "out"))
    aside = spark.read.parquet(str(tmp_path / "out" / "quarantine")).where("table = 'gpu_sensors' and rule = 'parent_exists'")
    schema = TRACE_SCHEMAS["gpu_sensors"]
    restored = aside.select(F.from_json("row", schema).alias("r")).select("r.*")
    source = Tables(spark, odd).gpu_sensors.select(*schema.names)
    expected = report.where("table = 'gpu_sensors' and rule = 'parent_exists'").first().violations
    assert restored.count() == expected > 0 and restored.exceptAll(source).isEmpty()
