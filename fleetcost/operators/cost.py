"""Prices and money: price points, as-of pricing of usage, cost facts.

Prices are always inputs (landed quotes and an assumptions table), never
literals. Usage is priced per GPU type at the price in force at each hour,
never by an average.

As-of pricing is done on a price grid of (gpu_type, hour): each price point
that a later one ends is expanded to the hours whose start falls inside its
validity interval. The latest point of a type has no end and is joined on the
type alone, so usage of any hour finds its price. Both sides grow with the
quotes, not with the usage data; adaptive execution broadcasts them when their
measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcost.functions import measures as M
from fleetcost.functions import timeaxis as TA
from fleetcost.operators.hourly import TYPED_PIECES_CTE
from fleetcost.operators.usage import job_users

SPOT_SERIES_HOURS = 1656  # the spot price series covers 69 days


def assumption_value(assumptions: DataFrame, parameter: str, alias: str) -> DataFrame:
    """One-row frame holding a fleet-wide (NULL gpu_type) assumption value."""
    return assumptions.where(
        (F.col("parameter") == parameter) & F.col("gpu_type").isNull()
    ).agg(F.max("value").alias(alias))


def price_points(quotes: DataFrame, assumptions: DataFrame) -> DataFrame:
    """Price-point dimension; see :func:`price_points_detail`."""
    return price_points_detail(quotes, assumptions).drop("currency")


def price_points_detail(quotes: DataFrame, assumptions: DataFrame) -> DataFrame:
    """One cleaned price per (gpu_type, region, plan, valid_from), per GPU-hour.

    The latest collected quote wins (a correction replaces the earlier
    quote); at equal collection time the lower price wins, so repeated rows
    count once. ``valid_to`` is the next valid_from of the same series.
    """
    fx = assumption_value(assumptions, "usd_krw", "usd_krw")
    q = quotes.where(F.col("price").isNotNull()).crossJoin(F.broadcast(fx))
    usd = F.col("price") / F.col("gpus_per_instance")
    usd = F.when(F.col("currency") == "KRW", usd / F.col("usd_krw")).otherwise(usd)
    q = q.select(
        M.clean_gpu_type(F.col("gpu_type")).alias("gpu_type"), "region", "plan", "valid_from",
        "collected_at", "source", "price", "currency",
        usd.alias("usd_per_gpu_hour"), (usd * F.col("usd_krw")).alias("krw_per_gpu_hour"),
    )
    # Winner per point: latest collected_at, then lowest price; a min over a
    # struct keeps this a partial (map-side) aggregate.
    order_key = F.struct(
        (-F.unix_micros(F.col("collected_at"))).alias("k1"), F.col("price").alias("k2"),
        "usd_per_gpu_hour", "krw_per_gpu_hour", "collected_at", "source", "currency",
    )
    key = ["gpu_type", "region", "plan", "valid_from"]
    best = q.groupBy(*key).agg(F.min(order_key).alias("w"))
    series = Window.partitionBy("gpu_type", "region", "plan").orderBy("valid_from")
    return best.select(
        *key,
        F.lead("valid_from").over(series).alias("valid_to"),
        F.col("w.usd_per_gpu_hour").alias("usd_per_gpu_hour"),
        F.col("w.krw_per_gpu_hour").alias("krw_per_gpu_hour"),
        F.col("w.collected_at").alias("collected_at"),
        F.col("w.source").alias("source"),
        F.col("w.currency").alias("currency"),
    )


def price_grid(points: DataFrame, region: str | None, plan: str, last_hour: int | None = None) -> DataFrame:
    """Price in force at the start of each trace hour from 0 on.

    Returns (gpu_type, region, hour, usd_per_gpu_hour, krw_per_gpu_hour).
    A point applies to the hours whose start lies in [valid_from, valid_to).
    Hours before a series' first point have no row. With ``last_hour`` the grid
    ends there; without it, the points that no later one ends are left out.
    """
    p = points.where(F.col("plan") == plan)
    if region is not None:
        p = p.where(F.col("region") == region)
    vf = TA.epoch_seconds(F.col("valid_from")) - F.lit(TA.TRACE_ORIGIN_EPOCH)
    vt = TA.epoch_seconds(F.col("valid_to")) - F.lit(TA.TRACE_ORIGIN_EPOCH)
    lo = F.greatest(F.ceil(vf / TA.SECONDS_PER_HOUR), F.lit(0))
    hi = F.ceil(vt / TA.SECONDS_PER_HOUR) - 1
    if last_hour is not None:
        hi = F.least(F.coalesce(hi, F.lit(last_hour)), F.lit(last_hour))
    return (
        p.where(lo <= hi)
        .select("gpu_type", "region", "usd_per_gpu_hour", "krw_per_gpu_hour",
                F.explode(F.sequence(lo, hi)).alias("hour"))
        .select("gpu_type", "region", F.col("hour").cast("long").alias("hour"),
                "usd_per_gpu_hour", "krw_per_gpu_hour")
    )


def price_usage(usage: DataFrame, points: DataFrame, region: str = "kr-1", plan: str = "on_demand") -> DataFrame:
    """Add ``price_per_gpu_hour`` to hourly usage rows of any grain.

    ``usage`` needs ``gpu_type`` and ``hour``; the price is the point of that
    region and plan for the trimmed, upper-cased type in force at the hour's
    start, NULL when none applies. The price depends on (type, hour) only,
    so callers aggregate usage to their own grain before pricing it.
    """
    grid = price_grid(points, region, plan).select(
        F.col("gpu_type").alias("_price_type"), F.col("hour").alias("_price_hour"), "usd_per_gpu_hour"
    )
    latest = points.where((F.col("region") == region) & (F.col("plan") == plan) & F.col("valid_to").isNull()).select(
        F.col("gpu_type").alias("_latest_type"), F.col("usd_per_gpu_hour").alias("_latest_price"),
        (TA.epoch_seconds(F.col("valid_from")) - F.lit(TA.TRACE_ORIGIN_EPOCH)).alias("_latest_from"),
    )
    u = usage.withColumn("_clean_type", M.clean_gpu_type(F.col("gpu_type")))
    joined = u.join(
        grid,
        (u["_clean_type"] == grid["_price_type"]) & (u["hour"] == grid["_price_hour"]),
        "left",
    ).join(
        latest,
        (F.col("_clean_type") == F.col("_latest_type"))
        & (F.col("hour") * TA.SECONDS_PER_HOUR >= F.col("_latest_from")),
        "left",
    )
    return joined.select(
        *usage.columns, F.coalesce("_latest_price", "usd_per_gpu_hour").alias("price_per_gpu_hour")
    )


def attach_price(typed_usage: DataFrame, points: DataFrame, region: str = "kr-1",
                 plan: str = "on_demand") -> DataFrame:
    """Price each hourly piece by its own GPU type at the price in force.

    ``typed_usage`` is the output of ``hourly.typed_hourly_usage``. Pieces
    with no applicable price are kept with a NULL price.
    """
    return price_usage(typed_usage, points, region, plan).select(
        F.col("hour").cast("long").alias("hour"), "job_name", "task_name", "worker_name", "gpu_type",
        "workload_class", "allocated_gpu_hours", "used_gpu_hours", "price_per_gpu_hour",
    )


def _priced(expr):
    return F.when(F.col("price_per_gpu_hour").isNotNull(), expr)


def waste_cost(priced: DataFrame) -> DataFrame:
    """Cost of allocated-but-unused GPU-hours per GPU type, with unpriced hours."""
    return priced.groupBy("gpu_type").agg(
        F.sum("allocated_gpu_hours").alias("allocated_gpu_hours"),
        F.sum("used_gpu_hours").alias("used_gpu_hours"),
        F.sum(_priced((F.col("allocated_gpu_hours") - F.col("used_gpu_hours")) * F.col("price_per_gpu_hour"))).alias("waste_cost_usd"),
        F.sum(F.when(F.col("price_per_gpu_hour").isNull(), F.col("allocated_gpu_hours")).otherwise(F.lit(0.0))).alias("unpriced_gpu_hours"),
    ).select(
        "gpu_type", "allocated_gpu_hours", "used_gpu_hours",
        (F.col("allocated_gpu_hours") - F.col("used_gpu_hours")).alias("wasted_gpu_hours"),
        "waste_cost_usd", "unpriced_gpu_hours",
    )


def effective_unit_cost(priced: DataFrame, min_used: float = 10.0) -> DataFrame:
    """Cost of allocation per used GPU-hour, for types above a floor of use."""
    g = priced.where(F.col("price_per_gpu_hour").isNotNull()).groupBy("gpu_type").agg(
        F.sum(F.col("allocated_gpu_hours") * F.col("price_per_gpu_hour")).alias("total_cost_usd"),
        F.sum("used_gpu_hours").alias("used_gpu_hours"),
    )
    return g.where(F.col("used_gpu_hours") >= min_used).select(
        "gpu_type", "total_cost_usd", "used_gpu_hours",
        M.safe_div(F.col("total_cost_usd"), F.col("used_gpu_hours")).alias("effective_usd_per_used_gpu_hour"),
    )


def job_cost(priced: DataFrame) -> DataFrame:
    """Hours, cost and waste cost per job."""
    g = priced.groupBy("job_name").agg(
        F.sum("allocated_gpu_hours").alias("allocated_gpu_hours"),
        F.sum("used_gpu_hours").alias("used_gpu_hours"),
        F.sum(_priced(F.col("allocated_gpu_hours") * F.col("price_per_gpu_hour"))).alias("cost_usd"),
        F.sum(_priced((F.col("allocated_gpu_hours") - F.col("used_gpu_hours")) * F.col("price_per_gpu_hour"))).alias("waste_cost_usd"),
        F.sum(_priced(F.col("allocated_gpu_hours"))).alias("_priced_alloc"),
    )
    return g.select(
        "job_name", "allocated_gpu_hours", "used_gpu_hours", "cost_usd", "waste_cost_usd",
        M.safe_div(F.coalesce(F.col("_priced_alloc"), F.lit(0.0)), F.col("allocated_gpu_hours")).alias("priced_share"),
    )


def job_class_costs(priced: DataFrame) -> DataFrame:
    """Hours, cost and waste cost per job and workload class."""
    return priced.groupBy("job_name", "workload_class").agg(
        F.sum("allocated_gpu_hours").alias("allocated_gpu_hours"),
        F.sum("used_gpu_hours").alias("used_gpu_hours"),
        F.sum(_priced(F.col("allocated_gpu_hours") * F.col("price_per_gpu_hour"))).alias("cost"),
        F.sum(_priced((F.col("allocated_gpu_hours") - F.col("used_gpu_hours")) * F.col("price_per_gpu_hour"))).alias("waste_cost"),
    )


def cost_showback(per_job: DataFrame, jobs: DataFrame) -> DataFrame:
    """Cost and waste cost per (user, workload class), with share and rank.

    ``per_job`` is :func:`job_class_costs`, read twice, so pass a stored frame. Users
    come from the job table (smallest non-NULL user per job). The grand total is
    a broadcast one-row aggregate; the dense rank runs over the grouped rows
    only.
    """
    g = per_job.join(job_users(jobs), "job_name", "left").groupBy("user", "workload_class").agg(
        *[F.sum(c).alias(c) for c in ("allocated_gpu_hours", "used_gpu_hours", "cost", "waste_cost")]
    )
    g = M.with_total(g, "cost", "_total")
    # Dense rank needs one global order; it runs over one row per
    # (user, workload class), never over usage rows.
    rank = F.dense_rank().over(Window.partitionBy().orderBy(F.col("cost").desc_nulls_last()))
    return g.select(
        "user", "workload_class", "allocated_gpu_hours", "used_gpu_hours", "cost", "waste_cost",
        M.safe_div(F.col("cost"), F.col("_total")).alias("share"), rank.cast("int").alias("cost_rank"),
    )


def spot_price_hourly(points: DataFrame, last_hour: int = SPOT_SERIES_HOURS - 1) -> DataFrame:
    """Hourly spot price per (gpu_type, region), carried forward between quotes."""
    g = price_grid(points, None, "spot", last_hour)
    return g.select(
        F.concat_ws("/", F.col("gpu_type"), F.col("region")).alias("series_id"),
        "hour", F.col("usd_per_gpu_hour").alias("y"),
    )


def token_cost(requests: DataFrame, costs: DataFrame) -> DataFrame:
    """Serving cost per 1,000 input plus output tokens, per UTC hour and service.

    A request delivered twice and a cost line landed twice count once. Missing token
    counts add nothing. An hour with a cost but no tokens has no unit cost, and an hour
    without a known cost has neither. Requests without a service are a group of their own.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / TA.SECONDS_PER_HOUR) * TA.SECONDS_PER_HOUR)
    known = lambda c: F.coalesce(F.col(c), F.lit(0))
    tokens = requests.dropDuplicates(["request_id"]).groupBy(F.col("service").alias("served"), hour.alias("in_hour")).agg(
        F.sum(known("input_tokens") + known("output_tokens")).alias("tokens")
    )
    lines = costs.dropDuplicates(["cost_id"]).groupBy("service", "hour").agg(F.sum("cost_krw").alias("cost_krw"))
    same = F.col("service").eqNullSafe(F.col("served")) & (F.col("hour") == F.col("in_hour"))
    return lines.join(tokens, same, "full").select(
        F.coalesce("hour", "in_hour").alias("hour"), F.coalesce("service", "served").alias("service"), "cost_krw",
        known("tokens").alias("tokens"), M.safe_div(F.col("cost_krw") * 1000, F.col("tokens")).alias("krw_per_1k_tokens"),
    )


# -- Expected results in DuckDB SQL over the tables, for tests ---------------

TRACE_ORIGIN_SQL = "TIMESTAMPTZ '2026-03-02 00:00:00+00'"

# Cleaned price points as the relation ``points``.
PRICE_POINTS_BODY = """
fx AS (SELECT max(value) AS usd_krw FROM tco_assumptions WHERE parameter = 'usd_krw' AND gpu_type IS NULL),
q AS (SELECT upper(trim(p.gpu_type)) AS gpu_type, p.region, p.plan, p.valid_from, p.collected_at, p.source, p.price,
             p.currency,
             CASE WHEN p.currency = 'KRW' THEN p.price / p.gpus_per_instance / fx.usd_krw
                  ELSE p.price / p.gpus_per_instance END AS usd,
             fx.usd_krw
      FROM price_quotes p, fx WHERE p.price IS NOT NULL),
w AS (SELECT *, row_number() OVER (PARTITION BY gpu_type, region, plan, valid_from
                                   ORDER BY collected_at DESC, price ASC) AS rn FROM q),
points AS (SELECT gpu_type, region, plan, valid_from,
                  lead(valid_from) OVER (PARTITION BY gpu_type, region, plan ORDER BY valid_from) AS valid_to,
                  usd AS usd_per_gpu_hour, usd * usd_krw AS krw_per_gpu_hour, collected_at, source, currency
           FROM w WHERE rn = 1)
"""

PRICE_POINTS_SQL = "WITH " + PRICE_POINTS_BODY + """
SELECT gpu_type, region, plan, valid_from AT TIME ZONE 'UTC' AS valid_from, valid_to AT TIME ZONE 'UTC' AS valid_to,
       usd_per_gpu_hour, krw_per_gpu_hour, collected_at AT TIME ZONE 'UTC' AS collected_at, source
FROM points
"""

PRICED_CTE = TYPED_PIECES_CTE + "," + PRICE_POINTS_BODY + f""",
od AS (SELECT * FROM points WHERE region = 'kr-1' AND plan = 'on_demand'),
tk AS (SELECT *, {TRACE_ORIGIN_SQL} + to_hours(hour) AS hs, upper(trim(gpu_type)) AS ct FROM typed),
priced AS (SELECT tk.hour, tk.job_name, tk.task_name, tk.worker_name, tk.gpu_type, tk.workload_class,
                  tk.allocated_gpu_hours, tk.used_gpu_hours, od.usd_per_gpu_hour AS price_per_gpu_hour
           FROM tk ASOF LEFT JOIN od ON tk.ct = od.gpu_type AND tk.hs >= od.valid_from)
"""

ATTACH_PRICE_SQL = PRICED_CTE + "SELECT * FROM priced"

WASTE_COST_SQL = PRICED_CTE + """
SELECT gpu_type, sum(allocated_gpu_hours) AS allocated_gpu_hours, sum(used_gpu_hours) AS used_gpu_hours,
       sum(allocated_gpu_hours) - sum(used_gpu_hours) AS wasted_gpu_hours,
       sum((allocated_gpu_hours - used_gpu_hours) * price_per_gpu_hour) AS waste_cost_usd,
       coalesce(sum(allocated_gpu_hours) FILTER (WHERE price_per_gpu_hour IS NULL), 0) AS unpriced_gpu_hours
FROM priced GROUP BY gpu_type
"""

EFFECTIVE_UNIT_COST_SQL = PRICED_CTE + """
SELECT gpu_type, sum(allocated_gpu_hours * price_per_gpu_hour) AS total_cost_usd,
       sum(used_gpu_hours) AS used_gpu_hours,
       sum(allocated_gpu_hours * price_per_gpu_hour) / nullif(sum(used_gpu_hours), 0) AS effective_usd_per_used_gpu_hour
FROM priced WHERE price_per_gpu_hour IS NOT NULL GROUP BY gpu_type HAVING sum(used_gpu_hours) >= 10
"""

JOB_COST_SQL = PRICED_CTE + """
SELECT job_name, sum(allocated_gpu_hours) AS allocated_gpu_hours, sum(used_gpu_hours) AS used_gpu_hours,
       sum(allocated_gpu_hours * price_per_gpu_hour) AS cost_usd,
       sum((allocated_gpu_hours - used_gpu_hours) * price_per_gpu_hour) AS waste_cost_usd,
       coalesce(sum(allocated_gpu_hours) FILTER (WHERE price_per_gpu_hour IS NOT NULL), 0)
         / nullif(sum(allocated_gpu_hours), 0) AS priced_share
FROM priced GROUP BY job_name
"""

SPOT_PRICE_HOURLY_SQL = "WITH " + PRICE_POINTS_BODY + f""",
sp AS (SELECT * FROM points WHERE plan = 'spot'),
series AS (SELECT DISTINCT gpu_type, region FROM sp),
grid AS (SELECT s.gpu_type, s.region, h.hour, {TRACE_ORIGIN_SQL} + to_hours(h.hour) AS hs
         FROM series s, (SELECT unnest(range(0, 1656)) AS hour) h)
SELECT g.gpu_type || '/' || g.region AS series_id, g.hour, sp.usd_per_gpu_hour AS y
FROM grid g ASOF JOIN sp ON g.gpu_type = sp.gpu_type AND g.region = sp.region AND g.hs >= sp.valid_from
"""

COST_SHOWBACK_SQL = PRICED_CTE + """,
users AS (SELECT job_name, min("user") AS "user" FROM gpu_jobs WHERE job_name IS NOT NULL GROUP BY job_name),
g AS (SELECT u."user", p.workload_class, sum(p.allocated_gpu_hours) AS allocated_gpu_hours,
             sum(p.used_gpu_hours) AS used_gpu_hours,
             sum(p.allocated_gpu_hours * p.price_per_gpu_hour) AS cost,
             sum((p.allocated_gpu_hours - p.used_gpu_hours) * p.price_per_gpu_hour) AS waste_cost
      FROM priced p LEFT JOIN users u ON p.job_name = u.job_name GROUP BY u."user", p.workload_class)
SELECT "user", workload_class, allocated_gpu_hours, used_gpu_hours, cost, waste_cost,
       cost / nullif(sum(cost) OVER (), 0) AS share,
       CAST(dense_rank() OVER (ORDER BY cost DESC NULLS LAST) AS INTEGER) AS cost_rank
FROM g
"""

TOKEN_COST_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM serving_requests),
t AS (SELECT service, date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour, sum(coalesce(input_tokens, 0) + coalesce(output_tokens, 0)) AS tokens
      FROM r GROUP BY 1, 2),
c AS (SELECT service, hour AT TIME ZONE 'UTC' AS hour, sum(cost_krw) AS cost_krw
      FROM (SELECT DISTINCT ON (cost_id) * FROM serving_costs) GROUP BY 1, 2)
SELECT coalesce(c.hour, t.hour) AS hour, coalesce(c.service, t.service) AS service, c.cost_krw, coalesce(t.tokens, 0) AS tokens,
       c.cost_krw * 1000 / nullif(t.tokens, 0) AS krw_per_1k_tokens
FROM c FULL OUTER JOIN t ON t.service IS NOT DISTINCT FROM c.service AND t.hour = c.hour
"""
