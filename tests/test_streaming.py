"""Streams equal their batch twins and survive a stop and restart."""

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from fleetcost.operators import cost as C
from fleetcost.sources.tables import Tables
from fleetcost.streaming import ticks as S
from tests.compare import _key, _norm


def split_feed(src: str, folder: str, parts: int) -> list[str]:
    """Write the tick table as ``parts`` files in delivery order, oldest first."""
    table = pq.read_table(src)
    n = table.num_rows
    paths = []
    for k in range(parts):
        chunk = table.slice(k * n // parts, (k + 1) * n // parts - k * n // parts)
        p = os.path.join(folder, f"part-{k:05d}.parquet")
        pq.write_table(chunk, p)
        t = time.time() - 1000 + k
        os.utime(p, (t, t))
        paths.append(p)
    return paths


def rows(df):
    out = [tuple(_norm(v) for v in r) for r in df.collect()]
    return sorted(out, key=_key)


def close_rows(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert u == pytest.approx(v, rel=1e-9, abs=1e-12)
            else:
                assert u == v


@pytest.fixture()
def feed(sf001, scratch):
    staging = os.path.join(scratch, "staging")
    os.makedirs(staging)
    paths = split_feed(os.path.join(sf001, "usage_ticks.parquet"), staging, 5)
    live = os.path.join(scratch, "feed")
    os.makedirs(live)
    return staging, live, paths


def deliver(paths, live, names):
    for p in paths:
        if os.path.basename(p) in names:
            os.link(p, os.path.join(live, os.path.basename(p)))


def test_landing_resumes_without_loss_or_repeats(spark, sf001, scratch, feed):
    staging, live, paths = feed
    out, ckpt = os.path.join(scratch, "bronze"), os.path.join(scratch, "ckpt")
    names = [os.path.basename(p) for p in paths]
    deliver(paths, live, names[:2])
    S.land_ticks(spark, live, out, ckpt, max_files_per_trigger=1)
    deliver(paths, live, names[2:])
    S.land_ticks(spark, live, out, ckpt, max_files_per_trigger=1)
    S.land_ticks(spark, live, out, ckpt, max_files_per_trigger=1)
    got = spark.read.parquet(out)
    ticks = spark.read.parquet(os.path.join(sf001, "usage_ticks.parquet"))
    assert got.count() == ticks.select("tick_id").distinct().count()
    assert got.select("tick_id").distinct().count() == got.count()
    want = S.dedup_ticks(ticks).withColumn("day", S.TA.utc_date(ticks["ts"]))
    close_rows(rows(got.select(*want.columns)), rows(want))


def test_burn_rate_stream_equals_batch(spark, sf001, scratch, feed):
    staging, live, paths = feed
    names = [os.path.basename(p) for p in paths]
    t = Tables(spark, sf001)
    points = C.price_points(t.price_quotes, t.tco_assumptions)
    out, ckpt = os.path.join(scratch, "burn"), os.path.join(scratch, "ckpt")
    deliver(paths, live, names[:3])
    S.run_burn_rate(spark, live, points, out, ckpt, max_files_per_trigger=1)
    deliver(paths, live, names[3:])
    S.run_burn_rate(spark, live, points, out, ckpt, max_files_per_trigger=1)
    want = S.burn_rate_batch(t.usage_ticks, points)
    stored = S.read_burn_rate(spark, out)
    # The last hours are still open, and all that is stored is final.
    assert 0 < stored.count() < want.count()
    assert len(set(rows(stored.select("team", "window_start"))) - set(rows(want.select("team", "window_start")))) == 0
    for _ in range(2):
        S.run_burn_rate(spark, live, points, out, ckpt, ended=True)
        close_rows(rows(S.read_burn_rate(spark, out)), rows(want.select(*stored.columns)))


def test_a_feed_without_ticks(spark, sf001, scratch):
    t = Tables(spark, sf001)
    points = C.price_points(t.price_quotes, t.tco_assumptions)
    empty = os.path.join(scratch, "empty")
    t.usage_ticks.limit(0).write.parquet(empty)
    for source in (empty, scratch + "/nothing"):
        os.makedirs(source, exist_ok=True)
        out = source + "-out"
        S.land_ticks(spark, source, out + "/bronze", out + "/c1")
        assert S.read_landed(spark, out + "/bronze").collect() == []
        S.run_burn_rate(spark, source, points, out + "/burn", out + "/c2", ended=True)
        assert S.read_burn_rate(spark, out + "/burn").collect() == []
        S.run_budget_alerts(spark, source, points, t.team_budgets, out + "/alerts", out + "/c3")
        assert S.read_alerts(spark, out + "/alerts", points, t.team_budgets).collect() == []


def test_budget_alerts_once_per_team_day(spark, sf001, scratch, feed):
    staging, live, paths = feed
    names = [os.path.basename(p) for p in paths]
    t = Tables(spark, sf001)
    points = C.price_points(t.price_quotes, t.tco_assumptions)
    out, ckpt = os.path.join(scratch, "alerts"), os.path.join(scratch, "ckpt")
    deliver(paths, live, names[:2])
    S.run_budget_alerts(spark, live, points, t.team_budgets, out, ckpt, max_files_per_trigger=1)
    deliver(paths, live, names[2:])
    S.run_budget_alerts(spark, live, points, t.team_budgets, out, ckpt, max_files_per_trigger=2)
    log = spark.read.parquet(os.path.join(out, "alerts"))
    assert log.count() == log.select("team", "day").distinct().count()
    got = S.read_alerts(spark, out, points, t.team_budgets)
    want = S.budget_alerts_batch(t.usage_ticks, points, t.team_budgets)
    close_rows(rows(got), rows(want.select(*got.columns)))


def test_one_file_does_not_put_its_query_into_one_task(spark, scratch):
    task = F.udf(lambda _: TaskContext.get().taskAttemptId(), "bigint")
    out = os.path.join(scratch, "rows")
    S.append_as_one_file(spark.range(0, 8, numPartitions=4).select(task("id").alias("task")), out)
    assert len([name for name in os.listdir(out) if name.startswith("part-")]) == 1
    assert spark.read.parquet(out).distinct().count() == 4
