"""Silver refresh and the learned challengers' acceptance rules."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetcost.operators import learn as L
from fleetcost.plans import forecast as forecast_jobs
from fleetcost.plans import publish
from fleetcost.sources.schemas import TRACE_TABLES
from fleetcost.sources.tables import Tables


def test_silver_refresh(spark, odd, scratch):
    at = dt.datetime(2026, 6, 1, 12, 0, tzinfo=dt.timezone.utc)
    inst = publish.silver_trace_refresh(spark, odd, out=scratch, ingested_at=at)
    raw = Tables(spark, odd)
    assert inst.count() == raw.gpu_instances.count()
    assert inst.select("ingested_at").distinct().count() == 1
    r = inst.where(F.col("end_time").isNotNull() & F.col("start_time").isNotNull()).first()
    assert r["duration_hours"] == pytest.approx((r["end_time"] - r["start_time"]) / 3600)
    assert r["start_ts"] == dt.datetime(2026, 3, 2) + dt.timedelta(seconds=r["start_time"])
    assert inst.where(F.col("end_time").isNull() != F.col("censored")).count() == 0
    for t in TRACE_TABLES:
        silver = Tables(spark, scratch)[t]
        assert silver.count() == raw[t].count()
        assert silver.where(F.col("source_table") != t).count() == 0
    sensors = Tables(spark, scratch).gpu_sensors
    assert sensors.agg(F.sum("gpu_wrk_util")).collect()[0][0] == pytest.approx(
        raw.gpu_sensors.agg(F.sum("gpu_wrk_util")).collect()[0][0] / 100)


def test_runtime_prediction_no_worse_than_baseline(spark, sf001):
    t = Tables(spark, sf001)
    pred = forecast_jobs.predict_runtime(spark, sf001)
    ex = L.runtime_examples(t.gpu_instances, t.gpu_tasks, t.gpu_jobs)
    train = ex.where(F.col("start_time") < L.TRAIN_CUTOFF_SECONDS)
    base = train.groupBy("task_name", "gpu_type").agg(F.median("actual_hours").alias("b"))
    overall = train.agg(F.median("actual_hours").alias("o"))
    test = ex.where(F.col("start_time") >= L.TRAIN_CUTOFF_SECONDS)
    assert pred.count() == test.count() == pred.select("inst_name").distinct().count()
    assert pred.where(F.col("predicted_hours") <= 0).count() == 0
    b = test.join(base, ["task_name", "gpu_type"], "left").crossJoin(overall).select(
        "inst_name", F.coalesce("b", "o").alias("bp"))
    j = pred.join(b, "inst_name")
    err = j.agg(F.median(F.abs(F.log(F.col("predicted_hours") / F.col("actual_hours")))).alias("m"),
                F.median(F.abs(F.log(F.col("bp") / F.col("actual_hours")))).alias("b")).collect()[0]
    assert err["m"] <= err["b"] + 1e-12


def test_gbt_beats_seasonal_naive(spark, sf001):
    g = forecast_jobs.demand_forecast_gbt(spark, sf001)
    series = forecast_jobs.hourly_demand_series(spark, sf001)
    last = series.agg(F.max("hour")).collect()[0][0]
    assert g.agg(F.min("hour"), F.max("hour")).collect()[0][:] == (last - 335, last)
    assert g.where(F.col("f") < 0).count() == 0
    r = g.agg((F.sum(F.abs(F.col("y") - F.col("f"))) / F.sum(F.abs("y"))).alias("m"),
              (F.sum(F.abs(F.col("y") - F.col("f_seasonal"))) / F.sum(F.abs("y"))).alias("s")).collect()[0]
    assert r["m"] <= 0.95 * r["s"]


def test_lineage_with_source_file(spark, sf001):
    from fleetcost.operators.model import stamp_lineage
    df = spark.read.parquet(os.path.join(sf001, "machine_specs.parquet"))
    out = stamp_lineage(df, "machine_specs", F.current_timestamp(), with_file=True)
    files = {r["source_file"] for r in out.select("source_file").distinct().collect()}
    assert len(files) == 1 and next(iter(files)).endswith("machine_specs.parquet")
