"""Structured Streaming over the per-minute usage-tick feed.

Ticks arrive in delivery order: some twice (same tick_id, identical row) and
some late (event time behind their neighbours). Every job here:

* reads the feed with ``readStream`` from a folder of Parquet files;
* keeps a 6-hour event-time watermark, long enough that no late tick of the
  feed is dropped, and deduplicates by tick_id within it (the dedup state
  lives in the checkpoint, so a restart never counts a tick twice);
* prices a tick at the on-demand point of its GPU type and region in force
  at its event time, through an equi-join on (type, region, hour) to price
  points expanded to the hours they touch, then a range filter;
* keeps running sums in the stream's state, so each batch is computed once and
  nothing that was stored is read again to add to it.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcost.functions import measures as M
from fleetcost.functions import timeaxis as TA
from fleetcost.operators.cost import PRICE_POINTS_BODY
from fleetcost.sources.bronze import path_exists
from fleetcost.sources.schemas import USAGE_TICK_SCHEMA

LATENESS = "6 hours"
LANDED_SCHEMA = T.StructType([*USAGE_TICK_SCHEMA, T.StructField("day", T.DateType())])
ALERT_SCHEMA = "team string, day date, daily_budget double, spend_usd double"


def read_ticks(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The tick feed as a stream (files are taken in name order).

    ``path`` is a folder of Parquet files, or a single Parquet file (then
    its folder is watched for that one name).
    """
    r = spark.readStream.schema(USAGE_TICK_SCHEMA).format("parquet")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return r.option("pathGlobFilter", p.getName()).load(p.getParent().toString())
    return r.load(path)


def dedup_ticks(ticks: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Each tick_id once; works on a stream (stateful) or a batch frame."""
    if ticks.isStreaming:
        return ticks.withWatermark("ts", lateness).dropDuplicatesWithinWatermark(["tick_id"])
    return ticks.dropDuplicates(["tick_id"])


def tick_price_lookup(points: DataFrame, plan: str = "on_demand") -> tuple[DataFrame, DataFrame]:
    """Price points prepared for pricing ticks at their event time.

    Closed points (with a valid_to) are expanded to every clock hour they
    touch: joining a tick on (gpu_type, region, its hour) finds the few
    points that can be in force, and a range filter keeps the one whose
    [valid_from, valid_to) holds the tick. Their expanded size is about
    points + series x hours, independent of tick volume. Open points (the
    latest of each series) number one per (type, region), so they are a
    broadcast side of a proven size.
    """
    p = points.where(F.col("plan") == plan)
    closed = p.where(F.col("valid_to").isNotNull())
    vf = F.floor(F.unix_seconds(F.col("valid_from")) / 3600)
    vt_last = F.ceil(F.unix_seconds(F.col("valid_to")) / 3600) - 1
    closed = closed.select(
        F.col("gpu_type").alias("_pt"), F.col("region").alias("_pr"),
        F.col("valid_from").alias("_vf"), F.col("valid_to").alias("_vt"),
        F.col("usd_per_gpu_hour").alias("_cp"),
        F.explode(F.sequence(vf, F.greatest(vt_last, vf))).alias("_ph"),
    )
    open_ = p.where(F.col("valid_to").isNull()).select(
        F.col("gpu_type").alias("_ot"), F.col("region").alias("_or"),
        F.col("valid_from").alias("_ovf"), F.col("usd_per_gpu_hour").alias("_op"),
    )
    return closed, open_


def price_ticks(ticks: DataFrame, lookup: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Add usd_per_gpu_hour (NULL when no point applies or type is NULL)."""
    closed, open_ = lookup
    t = ticks.withColumns({
        "_tt": M.clean_gpu_type(F.col("gpu_type")),
        "_th": F.floor(F.unix_seconds(F.col("ts")) / 3600),
    })
    cond = (
        (t["_tt"] == closed["_pt"]) & (t["region"] == closed["_pr"]) & (t["_th"] == closed["_ph"])
        & (closed["_vf"] <= t["ts"]) & (t["ts"] < closed["_vt"])
    )
    j = t.join(closed, cond, "left")
    ocond = (j["_tt"] == open_["_ot"]) & (j["region"] == open_["_or"]) & (open_["_ovf"] <= j["ts"])
    j = j.join(F.broadcast(open_), ocond, "left")
    out_cols = [c for c in ticks.columns]
    return j.select(*out_cols, F.coalesce(F.col("_cp"), F.col("_op")).alias("usd_per_gpu_hour"))


def spend(gpu_seconds: Column, price: Column) -> Column:
    return gpu_seconds / F.lit(3600.0) * price


# -- Bronze landing ------------------------------------------------------------

def land_ticks(spark: SparkSession, source: str, out: str, checkpoint: str,
               max_files_per_trigger: int | None = None) -> None:
    """Append each distinct tick once to a day-partitioned Parquet table.

    Runs until the source has no more data (``availableNow``); rerunning
    with the same checkpoint picks up only new files.
    """
    t = dedup_ticks(read_ticks(spark, source, max_files_per_trigger))
    _append(t.withColumn("day", TA.utc_date(F.col("ts"))), out, checkpoint, "day")


def read_landed(spark: SparkSession, out: str) -> DataFrame:
    """The landed ticks; no rows if the feed had none."""
    return _read(spark, out, LANDED_SCHEMA)


def _append(rows: DataFrame, out: str, checkpoint: str, *partitions: str) -> None:
    """Append what the source has to a table, each row exactly once."""
    q = (
        rows.writeStream.format("parquet").outputMode("append")
        .option("path", out).option("checkpointLocation", checkpoint).option("compression", "zstd")
        .partitionBy(*partitions).trigger(availableNow=True).start()
    )
    q.awaitTermination()


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


# -- burn rate -----------------------------------------------------------------

def _sums() -> list[Column]:
    cost = spend(F.col("gpu_seconds"), F.col("usd_per_gpu_hour"))
    return [F.sum("gpu_seconds").alias("gpu_seconds"), F.sum(cost).alias("spend_usd")]


def minute_spend(priced: DataFrame) -> DataFrame:
    """gpu_seconds and spend per (team, minute) of a priced tick frame."""
    return priced.groupBy("team", TA.utc_minute(F.col("ts")).alias("window_start")).agg(*_sums())


def run_burn_rate(spark: SparkSession, source: str, points: DataFrame, out: str, checkpoint: str,
                  max_files_per_trigger: int | None = None, ended: bool = False) -> None:
    """Append one row per team and minute to the table ``out/minutes``, when the minute is final.

    Sums of open minutes are kept in the stream's state, across batches and restarts. A
    minute is final once the feed is more than the allowed lateness past it. ``ended``
    says that no more ticks will come: then all minutes are final, and ticks that come
    later all the same are dropped as too late.
    """
    closing = os.path.join(out, "closing")
    if not path_exists(spark, closing):
        spark.createDataFrame([], USAGE_TICK_SCHEMA).write.parquet(closing)
    lookup = tick_price_lookup(points)

    def run() -> None:
        t = read_ticks(spark, source, max_files_per_trigger).unionByName(read_ticks(spark, closing))
        minute = F.window("ts", "1 minute")
        sums = price_ticks(dedup_ticks(t), lookup).groupBy("team", minute).agg(*_sums())
        _append(sums.select("team", F.col("window.start").alias("window_start"), "gpu_seconds", "spend_usd"),
                os.path.join(out, "minutes"), checkpoint)

    run()
    if ended and spark.read.schema(USAGE_TICK_SCHEMA).parquet(closing).isEmpty():
        # A tick from the end of time moves the watermark past every minute but its own,
        # which stays open. It may only come after all others have been read.
        end = spark.createDataFrame([(dt.datetime(9999, 12, 31, 12),)], "ts timestamp")
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in USAGE_TICK_SCHEMA if f.name != "ts"]
        end.select("ts", *missing).coalesce(1).write.mode("append").parquet(closing)
        run()


def read_burn_rate(spark: SparkSession, out: str) -> DataFrame:
    """Spend per team and final minute."""
    return _read(spark, os.path.join(out, "minutes"), "team string, window_start timestamp, gpu_seconds double, spend_usd double")


def burn_rate_batch(ticks: DataFrame, points: DataFrame) -> DataFrame:
    """The same result computed over a static tick table."""
    return minute_spend(price_ticks(dedup_ticks(ticks), tick_price_lookup(points)))


# -- budget alerts ---------------------------------------------------------------

def first_crossings(priced: DataFrame, budgets: DataFrame) -> DataFrame:
    """(team, day, daily_budget, spend_usd, first_exceeded_at) over budget.

    The crossing is located in two steps so no team-day is sorted whole:
    minute totals (a partial aggregate) give the running total per minute
    (at most 1,440 rows per team-day), which names the minute where the
    budget is first passed; only that minute's ticks are then ordered by
    (ts, tick_id) to find the exact tick.
    """
    b = budgets.select("team", "daily_budget")
    t = priced.join(F.broadcast(b), "team").select(
        "team", "tick_id", "ts", TA.utc_date(F.col("ts")).alias("day"), TA.utc_minute(F.col("ts")).alias("minute"),
        F.coalesce(spend(F.col("gpu_seconds"), F.col("usd_per_gpu_hour")), F.lit(0.0)).alias("s"), "daily_budget",
    )
    m = t.groupBy("team", "day", "minute", "daily_budget").agg(F.sum("s").alias("ms"))
    wm = Window.partitionBy("team", "day").orderBy("minute")
    m = m.withColumns({
        "cum": F.sum("ms").over(wm.rowsBetween(Window.unboundedPreceding, 0)),
        "day_total": F.sum("ms").over(Window.partitionBy("team", "day")),
    })
    cross = m.where(F.col("cum") > F.col("daily_budget")).groupBy("team", "day", "daily_budget", "day_total").agg(
        F.min("minute").alias("minute")
    )
    prior = m.select("team", "day", "minute", (F.col("cum") - F.col("ms")).alias("prior"))
    cross = cross.join(prior, ["team", "day", "minute"])
    ticks = t.join(cross.select("team", "day", "minute", "prior"), ["team", "day", "minute"])
    wt = Window.partitionBy("team", "day").orderBy("ts", "tick_id").rowsBetween(Window.unboundedPreceding, 0)
    ticks = ticks.withColumn("run", F.col("prior") + F.sum("s").over(wt))
    first = ticks.where(F.col("run") > F.col("daily_budget")).groupBy("team", "day").agg(
        F.min(F.struct("ts", "tick_id")).alias("_f")
    )
    return cross.join(first, ["team", "day"]).select(
        "team", "day", "daily_budget", F.col("day_total").alias("spend_usd"),
        F.col("_f.ts").alias("first_exceeded_at"),
    )


def append_as_one_file(rows: DataFrame, path: str) -> None:
    """Add a few rows to a table in one file, which appears as a whole or not at all.

    They are shuffled into it, so what computes them keeps its own tasks and their memory.
    """
    rows.repartition(1).write.mode("append").parquet(path)


def run_budget_alerts(spark: SparkSession, source: str, points: DataFrame, budgets: DataFrame, out: str,
                      checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Land the ticks and append one alert per (team, day) to the table ``out/alerts``.

    A first stream lands each tick once in ``out/ticks``; a second one reads that table
    and keeps each team's and day's spend as a running sum, a handful of numbers. As soon
    as a sum is above the team's budget, the pair is sent, unless it was before.
    An alert says what was known when it was sent and is never changed.
    """
    ticks, alerts = os.path.join(out, "ticks"), os.path.join(out, "alerts")
    if not path_exists(spark, alerts):
        spark.createDataFrame([], ALERT_SCHEMA).write.parquet(alerts)
    land_ticks(spark, source, ticks, os.path.join(checkpoint, "ticks"), max_files_per_trigger)
    if not path_exists(spark, ticks):
        return
    landed = spark.readStream.schema(LANDED_SCHEMA).parquet(ticks)
    priced = price_ticks(landed, tick_price_lookup(points))
    totals = priced.groupBy("team", "day").agg(F.sum(spend(F.col("gpu_seconds"), F.col("usd_per_gpu_hour"))).alias("spend_usd"))
    limits = F.broadcast(budgets.select("team", "daily_budget"))

    def send(changed: DataFrame, batch_id: int) -> None:
        sent = spark.read.schema(ALERT_SCHEMA).parquet(alerts).select("team", "day")
        fresh = changed.join(limits, "team").where("spend_usd > daily_budget").join(sent, ["team", "day"], "left_anti")
        # A repeated batch finds all its alerts sent or none.
        append_as_one_file(fresh.select("team", "day", "daily_budget", "spend_usd"), alerts)

    q = (totals.writeStream.outputMode("update").foreachBatch(send).option("checkpointLocation", os.path.join(checkpoint, "alerts"))
         .trigger(availableNow=True).start())
    q.awaitTermination()


def read_alerts(spark: SparkSession, out: str, points: DataFrame, budgets: DataFrame) -> DataFrame:
    """Alerted (team, day) pairs with their day's final spend and crossing.

    Spend only grows, so a pair over budget stays over budget. Each alerted pair is
    restated from all its landed ticks, late ones included.
    """
    sent = spark.read.schema(ALERT_SCHEMA).parquet(os.path.join(out, "alerts")).select("team", "day")
    ticks = read_landed(spark, os.path.join(out, "ticks")).join(sent, ["team", "day"], "left_semi").drop("day")
    return first_crossings(price_ticks(ticks, tick_price_lookup(points)), budgets)


def budget_alerts_batch(ticks: DataFrame, points: DataFrame, budgets: DataFrame) -> DataFrame:
    """The same alerts computed over a static tick table."""
    return first_crossings(price_ticks(dedup_ticks(ticks), tick_price_lookup(points)), budgets)


# -- Expected results in DuckDB SQL over the tables, for tests ---------------
# Each stream's final result equals a batch query over the whole tick table.

# Each tick once, priced at the on-demand point in force at its time, as ``pt``.
PRICED_TICKS_BODY = "WITH " + PRICE_POINTS_BODY + """,
t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tick_id ORDER BY ts) AS rn FROM usage_ticks) WHERE rn = 1),
od AS (SELECT * FROM points WHERE plan = 'on_demand'),
pt AS (SELECT t.tick_id, t.ts, t.team, t."user", t.job_name, t.gpu_type, t.region, t.gpu_seconds,
              od.usd_per_gpu_hour
       FROM t ASOF LEFT JOIN od ON upper(trim(t.gpu_type)) = od.gpu_type AND t.region = od.region
                               AND t.ts >= od.valid_from)
"""

STREAM_TICKS_TO_BRONZE_SQL = """
SELECT tick_id, ts AT TIME ZONE 'UTC' AS ts, team, "user", job_name, gpu_type, region, gpu_seconds,
       CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day
FROM (SELECT *, row_number() OVER (PARTITION BY tick_id ORDER BY ts) AS rn FROM usage_ticks) WHERE rn = 1
"""

STREAM_BURN_RATE_SQL = PRICED_TICKS_BODY + """
SELECT team, to_timestamp(floor(epoch(ts) / 60) * 60) AT TIME ZONE 'UTC' AS window_start, sum(gpu_seconds) AS gpu_seconds,
       sum(gpu_seconds / 3600.0 * usd_per_gpu_hour) AS spend_usd
FROM pt GROUP BY 1, 2
"""

STREAM_BUDGET_ALERTS_SQL = PRICED_TICKS_BODY + """,
x AS (SELECT pt.team, pt.tick_id, pt.ts, CAST(pt.ts AT TIME ZONE 'UTC' AS DATE) AS day,
             coalesce(pt.gpu_seconds / 3600.0 * pt.usd_per_gpu_hour, 0.0) AS s, b.daily_budget
      FROM pt JOIN team_budgets b ON b.team = pt.team),
r AS (SELECT *, sum(s) OVER (PARTITION BY team, day ORDER BY ts, tick_id ROWS UNBOUNDED PRECEDING) AS run,
             sum(s) OVER (PARTITION BY team, day) AS total FROM x)
SELECT team, day, daily_budget, max(total) AS spend_usd,
       min(ts) FILTER (WHERE run > daily_budget) AT TIME ZONE 'UTC' AS first_exceeded_at
FROM r GROUP BY team, day, daily_budget HAVING max(total) > daily_budget
"""
