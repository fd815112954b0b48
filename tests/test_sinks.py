"""Ingest, landing checks, backfill and gate runs: the jobs that write."""

import datetime as dt
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from fleetcost.operators.quality import GateFailure
from fleetcost.plans import publish, waste
from fleetcost.sources import bronze as B
from fleetcost.sources import landing as L
from fleetcost.sources.schemas import TRACE_SCHEMAS, TRACE_TABLES
from fleetcost.sources.tables import read_bronze, table_path


def write_csvs(spark, folder, src, tables=TRACE_TABLES):
    os.makedirs(folder, exist_ok=True)
    for t in tables:
        pdf = spark.read.parquet(os.path.join(src, f"{t}.parquet")).select(*TRACE_SCHEMAS[t].fieldNames()).toPandas()
        pdf.to_csv(os.path.join(folder, B.csv_name(t)), header=False, index=False, na_rep="")


def test_ingest_round_trip_skip_and_force(spark, odd, scratch):
    raw, bronze = os.path.join(scratch, "raw"), os.path.join(scratch, "bronze")
    write_csvs(spark, raw, odd)
    written = B.ingest_tables(spark, raw, bronze)
    assert written == list(TRACE_TABLES)
    for t in TRACE_TABLES:
        got = spark.read.parquet(table_path(bronze, t))
        src = spark.read.parquet(os.path.join(odd, f"{t}.parquet")).select(*TRACE_SCHEMAS[t].fieldNames())
        assert got.schema == TRACE_SCHEMAS[t]
        assert got.exceptAll(src).count() == 0 and src.exceptAll(got).count() == 0
    assert B.ingest_tables(spark, raw, bronze) == []
    assert B.ingest_tables(spark, raw, bronze, force=True) == list(TRACE_TABLES)
    stats = {r["table"]: r for r in B.bronze_stats(spark, raw, bronze).collect()}
    assert stats["gpu_jobs"]["rows"] == spark.read.parquet(os.path.join(odd, "gpu_jobs.parquet")).count()
    assert 0 < stats["gpu_jobs"]["ratio"] < 1.5


def test_quoted_fields_and_empty_values(spark, scratch):
    raw = os.path.join(scratch, "raw")
    os.makedirs(raw)
    with open(os.path.join(raw, "machine_specs.csv"), "w") as f:
        f.write('m1,"V100, ""big""",96,512,8\nm2,,64,,\n')
    B.ingest_tables(spark, raw, os.path.join(scratch, "b"), tables=["machine_specs"])
    rows = {r["machine"]: r for r in spark.read.parquet(table_path(os.path.join(scratch, "b"), "machine_specs")).collect()}
    assert rows["m1"]["gpu_type"] == 'V100, "big"' and rows["m1"]["cap_gpu"] == 8.0
    assert rows["m2"]["gpu_type"] is None and rows["m2"]["cap_mem"] is None


def test_jobs_run_on_ingested_tables(spark, odd, scratch):
    raw, bronze = os.path.join(scratch, "raw"), os.path.join(scratch, "bronze")
    write_csvs(spark, raw, odd)
    B.ingest_tables(spark, raw, bronze)
    tables = read_bronze(spark, bronze)
    assert {t: df.schema for t, df in tables.items()} == TRACE_SCHEMAS
    got = waste.gpu_waste_summary(spark, bronze).collect()[0].asDict()
    assert got == pytest.approx(waste.gpu_waste_summary(spark, odd).collect()[0].asDict())
    profile, source = (
        {(r["section"], r["row_key"], r["metric"]): r["value"] for r in publish.profile_raw_trace(spark, d).collect()}
        for d in (bronze, odd)
    )
    assert profile == pytest.approx(source)


def test_quoted_line_break(spark, scratch):
    raw, bronze = os.path.join(scratch, "raw"), os.path.join(scratch, "b")
    os.makedirs(raw)
    with open(os.path.join(raw, "machine_specs.csv"), "w") as f:
        f.write('m1,"V100\nbig",96,512,8\nm2,T4,64,512,2\n')
    B.ingest_tables(spark, raw, bronze, tables=["machine_specs"], multi_line=True)
    rows = read_bronze(spark, bronze, ["machine_specs"])["machine_specs"].collect()
    assert {r["gpu_type"] for r in rows} == {"V100\nbig", "T4"}


@pytest.mark.parametrize("line", [
    "m1,V100,96,512,8,extra\n",      # too many fields
    "m1,V100,96\n",                  # too few fields
    "m1,V100,ninety-six,512,8\n",    # text in a DOUBLE column
])
def test_malformed_row_fails(spark, scratch, line):
    raw = os.path.join(scratch, "raw")
    os.makedirs(raw)
    with open(os.path.join(raw, "machine_specs.csv"), "w") as f:
        f.write("m0,T4,64,512,2\n" + line)
    with pytest.raises(B.MalformedRowError):
        B.ingest_tables(spark, raw, os.path.join(scratch, "b"), tables=["machine_specs"])
    assert not os.path.exists(os.path.join(table_path(os.path.join(scratch, "b"), "machine_specs"), "_SUCCESS"))


def test_missing_source_fails_even_with_output(spark, odd, scratch):
    raw, bronze = os.path.join(scratch, "raw"), os.path.join(scratch, "bronze")
    write_csvs(spark, raw, odd, ["machine_specs"])
    B.ingest_tables(spark, raw, bronze, tables=["machine_specs"])
    with pytest.raises(FileNotFoundError):
        B.ingest_tables(spark, os.path.join(scratch, "elsewhere"), bronze, tables=["machine_specs"])


def test_checksum_statuses(spark, scratch):
    land = os.path.join(scratch, "land")
    os.makedirs(os.path.join(land, "sub"))
    files = {"a.csv": b"1,2\n", "b.csv": b"3,4\n", "c.csv": b"5,6\n", "d.csv": b"7,8\n", "sub/e.csv": b"9\n",
             "_f.csv": b"10\n", ".g.csv": b"11\n", "h i%20.csv": b"12\n"}
    for name, data in files.items():
        with open(os.path.join(land, name), "wb") as f:
            f.write(data)
    manifest = [(n, hashlib.sha256(d).hexdigest()) for n, d in files.items()]
    manifest[4] = (manifest[4][0], "  " + manifest[4][1].upper() + "\t\n")
    with open(os.path.join(land, "a.csv"), "ab") as f:
        f.write(b"x")
    open(os.path.join(land, "b.csv"), "wb").close()
    os.remove(os.path.join(land, "c.csv"))
    with open(os.path.join(land, "z.csv"), "wb") as f:
        f.write(b"new")
    m = spark.createDataFrame(manifest, "file string, sha256 string")
    got = {r["file"]: r["status"] for r in L.verify_checksums(spark, land, m).collect()}
    assert got == {"a.csv": "mismatch", "b.csv": "empty", "c.csv": "missing", "d.csv": "ok",
                   "sub/e.csv": "ok", "_f.csv": "ok", ".g.csv": "ok", "h i%20.csv": "ok", "z.csv": "unlisted"}


def test_backfill_replaces_only_its_days_and_is_repeatable(spark, sf001, scratch):
    fact = os.path.join(scratch, "fact")
    d0 = dt.date(2026, 3, 2)
    first = publish.backfill_hourly_usage(spark, sf001, fact, d0, d0 + dt.timedelta(days=68))
    total = first.agg(F.sum("allocated_gpu_hours")).collect()[0][0]
    summary = publish.U.gpu_waste_summary(publish.U.usage_base(
        *[spark.read.parquet(os.path.join(sf001, f"{t}.parquet")) for t in ("gpu_sensors", "gpu_instances", "gpu_tasks")]
    )).collect()[0]
    assert total == pytest.approx(summary["allocated_gpu_hours"], rel=1e-9)
    before = sorted(spark.read.parquet(fact).collect())
    # A stale partition inside the range (made up for the test) must be cleared.
    stale_day = d0 + dt.timedelta(days=80)
    stale = spark.createDataFrame([(dt.datetime(2026, 5, 21, 1), "j", "t", "w", 1.0, 1.0)],
                                  "hour timestamp, job_name string, task_name string, worker_name string, "
                                  "allocated_gpu_hours double, used_gpu_hours double")
    stale.write.mode("overwrite").parquet(os.path.join(fact, f"day={stale_day.isoformat()}"))
    publish.backfill_hourly_usage(spark, sf001, fact, d0 + dt.timedelta(days=10), d0 + dt.timedelta(days=12))
    publish.backfill_hourly_usage(spark, sf001, fact, stale_day, stale_day)
    after = spark.read.parquet(fact)
    assert after.where(F.col("day") == F.lit(stale_day)).count() == 0
    assert sorted(after.collect()) == before


def test_gate_run_blocks_publication(spark, sf001, scratch):
    out = os.path.join(scratch, "gates")
    with pytest.raises(GateFailure):
        publish.quality_gate_run(spark, sf001, out=out)
    gates = spark.read.parquet(os.path.join(out, "gates"))
    assert gates.count() == 7
    assert not os.path.exists(os.path.join(out, "published"))


def test_gate_run_publishes_when_clean(spark, sf001, scratch):
    # Drop the tasks that name no job so every fail gate passes.
    clean = os.path.join(scratch, "clean")
    os.makedirs(clean)
    for t in os.listdir(sf001):
        if t.endswith(".parquet") and t != "gpu_tasks.parquet":
            os.symlink(os.path.join(sf001, t), os.path.join(clean, t))
    jobs = spark.read.parquet(os.path.join(sf001, "gpu_jobs.parquet")).select("job_name")
    tasks = spark.read.parquet(os.path.join(sf001, "gpu_tasks.parquet")).join(jobs.distinct(), "job_name", "left_semi")
    tasks.write.parquet(os.path.join(clean, "gpu_tasks.parquet"))
    out = os.path.join(scratch, "gates")
    g = publish.quality_gate_run(spark, clean, out=out)
    assert g.where((F.col("severity") == "fail") & ~F.col("passed")).count() == 0
    assert spark.read.parquet(table_path(os.path.join(out, "published"), "gpu_tasks")).count() == tasks.count()


def test_gate_boundary_passes(spark):
    from fleetcost.operators.quality import gate_row
    one = spark.range(1).select(F.lit(35.0).alias("x"))
    assert gate_row(one, "g", F.col("x"), 35.0, "warn").collect()[0]["passed"] is True
    none = spark.range(1).select(F.lit(None).cast("double").alias("x"))
    assert gate_row(none, "g", F.col("x"), 35.0, "warn").collect()[0]["passed"] is False


def test_rule_gates(spark, sf001, scratch):
    # Promised: price quotes always carry these columns; the mapping's first column is unique.
    rules = {
        "price_quotes": {"not_null": ["gpu_type", "collected_at"]},
        "gpu_mapping": {"unique": [["gpu_type"]]},
        "gpu_instances": {"not_null": ["end_time"], "unique": [["inst_name"]]},
    }
    g = {r["check"]: r for r in publish.quality_gate_run(spark, sf001, out=scratch, rules=rules, raise_on_failure=False).collect()}
    assert g["not_null:price_quotes.gpu_type"]["passed"] and g["unique:gpu_mapping(gpu_type)"]["passed"]
    assert not g["not_null:gpu_instances.end_time"]["passed"]
    inst = spark.read.parquet(os.path.join(sf001, "gpu_instances.parquet"))
    extra = inst.count() - inst.select("inst_name").distinct().count()
    assert g["unique:gpu_instances(inst_name)"]["observed"] == extra
    assert len(g) == 7 + 5
