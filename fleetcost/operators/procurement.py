"""Rent or own: on-premises TCO, break-even utilization, sensitivity, mix.

Assumptions come from a long table (parameter, gpu_type, value, unit, ...);
a row for a type overrides the fleet-wide row (NULL gpu_type). The table is
pivoted once to one row per type, and every cost term is a column
expression, so scenarios (sensitivity factors) are just more rows.

All frames here are per GPU type (and scenario, or workload class); their
size is bounded by the number of types, never by the usage rows, which are
aggregated before they meet these frames.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcost.functions import measures as M
from fleetcost.functions import timeaxis as TA
from fleetcost.operators import forecast as FC
from fleetcost.operators.cost import PRICE_POINTS_BODY
from fleetcost.operators.hourly import TYPED_PIECES_CTE
from fleetcost.operators.model import EXCLUSION_REPORT_SQL, FLEET_SQL, FLEET_UTILIZATION_SQL

HOURS_PER_YEAR = 8760
HOURS_PER_MONTH = 730
TRACE_END = TA.TRACE_ORIGIN + _dt.timedelta(days=69)

PARAMETERS = [
    "usd_krw", "electricity_price_krw_per_kwh", "pue", "idle_power_ratio", "years", "residual_value_ratio",
    "maintenance_rate_annual", "gpus_per_engineer", "engineer_cost_annual_krw", "rack_space_krw_per_month",
    "network_capex_ratio", "nodes_per_rack", "gpus_per_node", "capex_krw", "gpu_tdp_kw", "node_overhead_kw",
]


def resolved_parameters(assumptions: DataFrame, types: DataFrame) -> DataFrame:
    """Long (gpu_type, parameter, value, unit, swept) with type rows winning.

    ``swept`` marks rows that are sensitive or of low confidence.
    """
    a = assumptions.select(
        "parameter", "gpu_type", "value", "unit",
        (F.col("sensitivity") | (F.col("confidence") == "low")).alias("swept"),
    ).dropDuplicates(["parameter", "gpu_type"])
    own = a.where(F.col("gpu_type").isNotNull())
    glob = a.where(F.col("gpu_type").isNull()).drop("gpu_type")
    t = types.select("gpu_type").distinct()
    cand = t.crossJoin(F.broadcast(glob.select("parameter"))).unionByName(
        own.join(t, "gpu_type").select("gpu_type", "parameter")
    ).distinct()
    o = own.select("gpu_type", "parameter", F.col("value").alias("_ov"), F.col("unit").alias("_ou"), F.col("swept").alias("_os"))
    g = glob.select("parameter", F.col("value").alias("_gv"), F.col("unit").alias("_gu"), F.col("swept").alias("_gs"))
    r = cand.join(o, ["gpu_type", "parameter"], "left").join(g, "parameter", "left")
    has_own = F.col("_ov").isNotNull() | F.col("_ou").isNotNull()
    return r.select(
        "gpu_type", "parameter",
        F.when(has_own, F.col("_ov")).otherwise(F.col("_gv")).alias("value"),
        F.when(has_own, F.col("_ou")).otherwise(F.col("_gu")).alias("unit"),
        F.when(has_own, F.col("_os")).otherwise(F.col("_gs")).alias("swept"),
    )


def wide_parameters(resolved: DataFrame, keys: list[str]) -> DataFrame:
    """Pivot resolved parameters to one column per parameter."""
    return resolved.groupBy(*keys).pivot("parameter", PARAMETERS).agg(F.first("value"))


def tco_terms(nodes: Column, n: Column, u: Column) -> dict[str, Column]:
    """Annual KRW cost terms from parameter columns of the same row."""
    p = F.col
    e = nodes * p("capex_krw")
    power = (
        (n * p("gpu_tdp_kw") * (p("idle_power_ratio") + (F.lit(1.0) - p("idle_power_ratio")) * u)
         + nodes * p("node_overhead_kw")) * F.lit(float(HOURS_PER_YEAR)) * p("electricity_price_krw_per_kwh")
    )
    terms = {
        "capex_krw": e * (F.lit(1.0) - p("residual_value_ratio")) / p("years"),
        "power_krw": power,
        "cooling_krw": power * (p("pue") - F.lit(1.0)),
        "maintenance_krw": e * p("maintenance_rate_annual"),
        "labor_krw": n / p("gpus_per_engineer") * p("engineer_cost_annual_krw"),
        "space_krw": F.lit(12.0) * p("rack_space_krw_per_month") * F.ceil(nodes / p("nodes_per_rack")),
        "network_krw": e * p("network_capex_ratio") / p("years"),
    }
    terms["annual_tco_krw"] = sum(terms.values(), F.lit(0.0))
    terms["_upfront"] = e
    # Variable (utilization-dependent) part of power and cooling, per unit u.
    terms["_variable"] = (
        n * p("gpu_tdp_kw") * (F.lit(1.0) - p("idle_power_ratio")) * F.lit(float(HOURS_PER_YEAR))
        * p("electricity_price_krw_per_kwh") * p("pue")
    )
    return terms


def fleet_usage(fleet_util: DataFrame) -> DataFrame:
    """Per type: GPUs and utilization over the fleet grid (from fleet_utilization)."""
    return fleet_util.groupBy("gpu_type").agg(
        F.first("gpus").alias("gpus"), F.count(F.lit(1)).alias("_hours"), F.sum("used_gpu_hours").alias("_used"),
    ).select("gpu_type", "gpus", M.safe_div(F.col("_used"), F.col("gpus") * F.col("_hours")).alias("utilization"))


def onprem_tco(fleet_util: DataFrame, fleet: DataFrame, assumptions: DataFrame, keep_internal: bool = False) -> DataFrame:
    """Annual cost of owning each type's fleet at its measured utilization.

    ``fleet`` is (gpu_type, nodes, gpus) over distinct machines and
    ``fleet_util`` the hourly fleet utilization grid. With ``keep_internal``
    the upfront equipment cost and the utilization-dependent cost rate are
    kept for the break-even operators.
    """
    fu = fleet_usage(fleet_util)
    f = fleet.where(F.col("gpus") > 0).select("gpu_type", "nodes").join(fu, "gpu_type")
    params = wide_parameters(resolved_parameters(assumptions, f), ["gpu_type"])
    j = f.join(params, "gpu_type", "left")
    terms = tco_terms(F.col("nodes").cast("double"), F.col("gpus"), F.col("utilization"))
    names = ["capex_krw", "power_krw", "cooling_krw", "maintenance_krw", "labor_krw", "space_krw",
             "network_krw", "annual_tco_krw"]
    if keep_internal:
        names += ["_upfront", "_variable"]
    # Term expressions read the per-node capex parameter of ``j``; the annual
    # capex term takes its name only in this projection.
    return j.select(
        "gpu_type", F.col("nodes").cast("long").alias("nodes"), "gpus", "utilization",
        *[terms[k].alias(k) for k in names],
    )


def on_demand_price(points: DataFrame, region: str = "kr-1", plan: str = "on_demand",
                    as_of: _dt.datetime = TRACE_END) -> DataFrame:
    """Per type, the point in force at ``as_of`` (latest valid_from at or before)."""
    cutoff = as_of.timestamp()
    p = points.where((F.col("region") == region) & (F.col("plan") == plan)
                     & (TA.epoch_seconds(F.col("valid_from")) <= F.lit(cutoff)))
    w = Window.partitionBy("gpu_type").orderBy(F.col("valid_from").desc())
    return p.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(
        "gpu_type", "usd_per_gpu_hour", F.col("krw_per_gpu_hour").alias("on_demand_krw_per_gpu_hour"),
    )


def breakeven_utilization(tco: DataFrame, od_price: DataFrame) -> DataFrame:
    """U* = TCO / (on-demand price x 8760 x GPUs) and the own-or-rent verdict.

    ``tco`` must carry the internal variable-cost column (keep_internal).
    The self-consistent root solves TCO(u) = cloud cost at u exactly.
    """
    j = tco.join(od_price, "gpu_type")
    c = F.col("on_demand_krw_per_gpu_hour") * F.lit(float(HOURS_PER_YEAR)) * F.col("gpus")
    be = M.safe_div(F.col("annual_tco_krw"), c)
    fixed = F.col("annual_tco_krw") - F.col("_variable") * F.col("utilization")
    selfc = F.when(c > F.col("_variable"), fixed / (c - F.col("_variable")))
    return j.select(
        "gpu_type", "gpus", F.col("utilization").alias("fleet_utilization"), "annual_tco_krw",
        "on_demand_krw_per_gpu_hour", be.alias("breakeven_utilization"), selfc.alias("breakeven_self_consistent"),
        F.when(F.col("utilization") > be, F.lit("own")).otherwise(F.lit("rent")).alias("verdict"),
        "_upfront", "capex_krw",
    )


def breakeven_months(be: DataFrame, horizon: int = 120) -> DataFrame:
    """First month when cumulative owning cost falls below renting the same use."""
    own = (F.col("annual_tco_krw") - F.col("capex_krw")) / 12.0
    cloud = F.col("on_demand_krw_per_gpu_hour") * F.lit(float(HOURS_PER_MONTH)) * F.col("gpus") * F.col("fleet_utilization")
    b = be.select("gpu_type", F.col("_upfront").alias("upfront_krw"), own.alias("monthly_own_krw"),
                  cloud.alias("monthly_cloud_krw"))
    months = b.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_m"))
    hit = F.col("upfront_krw") + F.col("_m") * F.col("monthly_own_krw") < F.col("_m") * F.col("monthly_cloud_krw")
    return months.groupBy("gpu_type", "upfront_krw", "monthly_own_krw", "monthly_cloud_krw").agg(
        F.min(F.when(hit, F.col("_m"))).cast("int").alias("breakeven_month")
    )


SWEEP_FACTORS = [0.7, 0.85, 1.0, 1.15, 1.3]


def sensitivity_sweep(fleet_util: DataFrame, fleet: DataFrame, assumptions: DataFrame, points_detail: DataFrame,
                      factors=tuple(SWEEP_FACTORS)) -> DataFrame:
    """Range of U* per type when each swept assumption is scaled alone.

    ``points_detail`` is price points with the winning quote's currency, so
    a scaled exchange rate rescales KRW prices derived from USD quotes.
    """
    fu = fleet_usage(fleet_util)
    f = fleet.where(F.col("gpus") > 0).select("gpu_type", "nodes").join(fu, "gpu_type")
    res = resolved_parameters(assumptions, f)
    base = wide_parameters(res, ["gpu_type"])
    swept = res.where(F.col("swept")).select("gpu_type", F.col("parameter").alias("_sp"), F.col("unit").alias("_su"))
    fac = swept.sparkSession.createDataFrame([(float(x),) for x in factors], "_factor double")
    scen = swept.crossJoin(F.broadcast(fac))
    j = f.join(base, "gpu_type").join(scen, "gpu_type")
    scaled = {}
    for p in PARAMETERS:
        v = F.col(p) * F.col("_factor")
        if p == "pue":
            v = F.greatest(v, F.lit(1.0))
        else:
            v = F.when(F.col("_su") == "ratio", F.least(v, F.lit(1.0))).otherwise(v)
        scaled[p] = F.when(F.col("_sp") == p, v).otherwise(F.col(p))
    j = j.withColumns(scaled)
    pd_ = _od_with_currency(points_detail)
    j = j.join(pd_, "gpu_type")
    krw = F.when(F.col("_currency") == "KRW", F.col("_krw")).otherwise(F.col("_usd") * F.col("usd_krw"))
    terms = tco_terms(F.col("nodes").cast("double"), F.col("gpus"), F.col("utilization"))
    be = M.safe_div(terms["annual_tco_krw"], krw * F.lit(float(HOURS_PER_YEAR)) * F.col("gpus"))
    s = j.select("gpu_type", F.col("_sp").alias("parameter"), "_factor", "utilization", be.alias("_be"))
    s = s.withColumn("_own", F.col("utilization") > F.col("_be"))
    agg = s.groupBy("gpu_type", "parameter").agg(
        F.max(F.when(F.col("_factor") == 1.0, F.col("_be"))).alias("base_breakeven"),
        F.min("_be").alias("min_breakeven"), F.max("_be").alias("max_breakeven"),
        F.max(F.when(F.col("_factor") == 1.0, F.col("_own"))).alias("_base_own"),
        F.max(F.col("_own").cast("int")).alias("_any_own"), F.min(F.col("_own").cast("int")).alias("_all_own"),
    )
    return agg.select(
        "gpu_type", "parameter", "base_breakeven", "min_breakeven", "max_breakeven",
        (F.col("_any_own") != F.col("_all_own")).alias("verdict_flips"),
    )


def _od_with_currency(points_detail: DataFrame, region: str = "kr-1", plan: str = "on_demand",
                      as_of: _dt.datetime = TRACE_END) -> DataFrame:
    cutoff = as_of.timestamp()
    p = points_detail.where((F.col("region") == region) & (F.col("plan") == plan)
                            & (TA.epoch_seconds(F.col("valid_from")) <= F.lit(cutoff)))
    w = Window.partitionBy("gpu_type").orderBy(F.col("valid_from").desc())
    return p.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(
        "gpu_type", F.col("currency").alias("_currency"), F.col("usd_per_gpu_hour").alias("_usd"),
        F.col("krw_per_gpu_hour").alias("_krw"),
    )


def _dense_group_hours(usage: DataFrame, keys: list[str]) -> DataFrame:
    """Hourly allocation and use per typed group over the common hour grid.

    The grid runs from hour 0 to the last hour of any piece, typed or not,
    and is 0-filled. Groups times hours is bounded by types x classes x
    trace hours.
    """
    bounds = usage.agg(F.lit(0).alias("_first"), F.max("hour").alias("_last"))
    typed = usage.where(F.col("gpu_type").isNotNull())
    sums = typed.groupBy(*keys, "hour").agg(
        F.sum("allocated_gpu_hours").alias("_a"), F.sum("used_gpu_hours").alias("_u")
    )
    groups = sums.select(*keys).distinct()
    grid = TA.hour_grid(groups, bounds)
    return grid.join(sums, [*keys, "hour"], "left").select(
        *keys, "hour", F.coalesce(F.col("_a"), F.lit(0.0)).alias("alloc"), F.coalesce(F.col("_u"), F.lit(0.0)).alias("used")
    )


def breakeven_by_workload(usage: DataFrame, assumptions: DataFrame, od_price: DataFrame) -> DataFrame:
    """Break-even utilization per (GPU type, workload class).

    ``usage`` is hourly usage with gpu_type and workload_class (any finer
    grain is summed).
    Each class gets its own fleet, sized by the ceiling of its P90 hourly
    allocation; TCO uses that fleet and the class's own utilization.
    """
    dense = _dense_group_hours(usage, ["gpu_type", "workload_class"])
    g = dense.groupBy("gpu_type", "workload_class").agg(
        F.ceil(F.percentile("alloc", 0.9)).cast("long").alias("n"),
        F.sum("used").alias("_used"), F.count(F.lit(1)).alias("_hours"),
    ).where(F.col("n") > 0)
    params = wide_parameters(resolved_parameters(assumptions, g), ["gpu_type"])
    j = g.join(params, "gpu_type").where(F.col("capex_krw").isNotNull()).join(od_price, "gpu_type")
    n = F.col("n").cast("double")
    nodes = F.ceil(n / F.col("gpus_per_node")).cast("double")
    u = F.col("_used") / (n * F.col("_hours"))
    j = j.withColumn("utilization", u)
    terms = tco_terms(nodes, n, F.col("utilization"))
    be = M.safe_div(terms["annual_tco_krw"], F.col("on_demand_krw_per_gpu_hour") * F.lit(float(HOURS_PER_YEAR)) * n)
    return j.select(
        "gpu_type", "workload_class", F.col("n").alias("gpus"), "utilization",
        terms["annual_tco_krw"].alias("annual_tco_krw"), be.alias("breakeven_utilization"),
        F.when(F.col("utilization") > be, F.lit("own")).otherwise(F.lit("rent")).alias("verdict"),
    )


PLANS = ["on_demand", "reserved_1y", "reserved_3y", "spot"]


def plan_prices(points: DataFrame, region: str = "kr-1", as_of: _dt.datetime = TRACE_END) -> DataFrame:
    """Per type, the KRW price per GPU-hour of each plan in force at ``as_of``; NULL where there is none."""
    p = points.where((F.col("region") == region) & (TA.epoch_seconds(F.col("valid_from")) <= F.lit(as_of.timestamp())))
    latest = p.groupBy("gpu_type", "plan").agg(F.max_by("krw_per_gpu_hour", "valid_from").alias("krw"))
    return latest.groupBy("gpu_type").pivot("plan", PLANS).agg(F.first("krw"))


def forecast_load(usage: DataFrame) -> DataFrame:
    """P90 forecast demand per type and hour: ``total``, and ``gang`` for distributed training.

    ``usage`` is hourly usage with gpu_type and workload_class. Distributed training is
    forecast by itself, as it may not use spot capacity: one interruption stops every
    worker. Neither figure is negative, and the part is at most the whole.
    """
    only = F.when(F.col("workload_class") == "distributed_training", F.col("allocated_gpu_hours")).otherwise(0.0)
    p90 = lambda u: FC.forecast_quantiles(FC.forecast_seasonal_naive(FC.hourly_demand_series(u))).select("series_id", "hour", "p90")
    total = p90(usage).where("p90 is not null").withColumn("total", F.greatest("p90", F.lit(0.0))).drop("p90")
    gang = p90(usage.withColumn("allocated_gpu_hours", only)).withColumnRenamed("p90", "gang")
    load = total.join(gang, ["series_id", "hour"])
    return load.select(F.col("series_id").alias("gpu_type"), "hour", "total", F.least(F.greatest("gang", F.lit(0.0)), "total").alias("gang"))


def procurement_mix(load: DataFrame, tco: DataFrame, prices: DataFrame) -> DataFrame:
    """The cheapest mix of owned, reserved, on-demand and spot GPUs per type for a forecast load.

    A base of whole GPUs, owned or reserved, is paid in every hour. Load above it is
    bought on spot, or on demand where spot is missing or dearer and for distributed
    training. The cost is convex in the base: one GPU more costs its price in every hour
    and saves the price of what it replaces in the hours whose load is that high. So the
    best base is where loads, sorted from the top and weighted by what they would cost,
    have come to the price of a GPU for all hours, rounded down or up. Only those two are
    priced. Equal costs take the smaller base, and owned before reserved GPUs.

    ``load`` is :func:`forecast_load`, ``prices`` :func:`plan_prices`; ``tco`` has
    annual_tco_krw and gpus. A type without an on-demand price or a load has no row.
    """
    owned = tco.select("gpu_type", M.safe_div(F.col("annual_tco_krw"), F.col("gpus") * F.lit(float(HOURS_PER_YEAR))).alias("owned"))
    rates = prices.where("on_demand is not null").join(owned, "gpu_type").select(
        "gpu_type", "on_demand", "owned", F.least("reserved_1y", "reserved_3y").alias("reserved"),
        F.coalesce(F.col("spot") <= F.col("on_demand"), F.lit(False)).alias("on_spot"), F.least("spot", "on_demand").alias("spot"),
    ).withColumn("base_price", F.least("owned", "reserved"))
    hours = load.join(rates, "gpu_type")

    steps = hours.select("gpu_type", "base_price", F.inline(F.array(
        F.struct(F.col("total").alias("level"), F.col("spot").alias("price")),
        F.struct(F.col("gang").alias("level"), (F.col("on_demand") - F.col("spot")).alias("price")),
    )))
    by_type = Window.partitionBy("gpu_type")
    saved = F.sum("price").over(by_type.orderBy(F.desc("level")).rangeBetween(Window.unboundedPreceding, Window.currentRow))
    steps = steps.withColumn("saved", saved).withColumn("paid", F.col("base_price") * F.count("*").over(by_type) / 2)
    best = steps.groupBy("gpu_type").agg(F.coalesce(F.max(F.when(F.col("saved") > F.col("paid"), F.col("level"))), F.lit(0.0)).alias("level"))
    bases = best.select("gpu_type", F.explode(F.array_distinct(F.array(F.floor("level"), F.ceil("level")))).alias("base"))

    above = lambda load: F.sum(F.greatest(F.col(load) - F.col("base"), F.lit(0.0)))
    on_demand = above("gang") + F.when(F.first("on_spot"), 0.0).otherwise(above("total") - above("gang"))
    mixes = hours.join(bases, "gpu_type").groupBy("gpu_type", "base").agg(
        F.count("*").alias("hours"), on_demand.alias("on_demand_gpu_hours"), above("total").alias("bought"),
        *(F.first(c).alias(c) for c in ("on_demand", "spot", "owned", "reserved", "base_price")),
    ).withColumn("spot_gpu_hours", F.col("bought") - F.col("on_demand_gpu_hours"))
    cost = (
        F.coalesce(F.col("base") * F.col("hours") * F.col("base_price"), F.lit(0.0))
        + F.col("on_demand_gpu_hours") * F.col("on_demand") + F.col("spot_gpu_hours") * F.col("spot")
    )
    own = F.coalesce(F.col("owned") <= F.col("reserved"), F.col("owned").isNotNull())
    mixes = mixes.select(
        "gpu_type", F.when(own, F.col("base")).otherwise(0).alias("owned_gpus"), F.when(own, 0).otherwise(F.col("base")).alias("reserved_gpus"),
        "on_demand_gpu_hours", "spot_gpu_hours", cost.alias("cost_krw"), "base",
    )
    chosen = mixes.groupBy("gpu_type").agg(F.min_by(F.struct(*mixes.columns[1:-1]), F.struct("cost_krw", "base")).alias("mix"))
    return chosen.select("gpu_type", "mix.*")


# -- Expected results in DuckDB SQL over the tables, for tests ---------------

def _param_sql(name: str, type_col: str) -> str:
    """A parameter's value for a type: its own row, else the fleet-wide row."""
    return (f"coalesce((SELECT max(value) FROM tco_assumptions a WHERE a.parameter = '{name}' "
            f"AND a.gpu_type = {type_col}), (SELECT max(value) FROM tco_assumptions a "
            f"WHERE a.parameter = '{name}' AND a.gpu_type IS NULL)) AS {name}")


_PARAMS_SQL = ", ".join(_param_sql(p, "u.gpu_type") for p in PARAMETERS)

# Per type with GPUs: fleet, utilization over the fleet grid, cost terms.
TCO_BODY = "WITH fu AS (" + FLEET_UTILIZATION_SQL + "), " + FLEET_SQL + f""",
u AS (SELECT gpu_type, max(gpus) AS gpus, sum(used_gpu_hours) / (max(gpus) * count(*)) AS utilization
      FROM fu GROUP BY gpu_type),
pr AS (SELECT u.gpu_type, f.nodes, u.gpus, u.utilization, {_PARAMS_SQL}
       FROM u JOIN fleet f ON f.gpu_type = u.gpu_type),
tm AS (SELECT *, nodes * capex_krw AS e,
              (gpus * gpu_tdp_kw * (idle_power_ratio + (1 - idle_power_ratio) * utilization)
               + nodes * node_overhead_kw) * 8760 * electricity_price_krw_per_kwh AS pw FROM pr),
tco AS (SELECT gpu_type, nodes::BIGINT AS nodes, gpus, utilization,
               e * (1 - residual_value_ratio) / years AS capex_krw, pw AS power_krw, pw * (pue - 1) AS cooling_krw,
               e * maintenance_rate_annual AS maintenance_krw, gpus / gpus_per_engineer * engineer_cost_annual_krw AS labor_krw,
               12 * rack_space_krw_per_month * ceil(nodes / nodes_per_rack) AS space_krw,
               e * network_capex_ratio / years AS network_krw, e AS upfront,
               gpus * gpu_tdp_kw * (1 - idle_power_ratio) * 8760 * electricity_price_krw_per_kwh * pue AS variable
        FROM tm),
tco2 AS (SELECT *, capex_krw + power_krw + cooling_krw + maintenance_krw + labor_krw + space_krw + network_krw
                   AS annual_tco_krw FROM tco),
""" + PRICE_POINTS_BODY + """,
od AS (SELECT gpu_type, arg_max(krw_per_gpu_hour, valid_from) AS p FROM points
       WHERE plan = 'on_demand' AND region = 'kr-1' AND valid_from <= TIMESTAMPTZ '2026-05-10 00:00:00+00'
       GROUP BY gpu_type),
be AS (SELECT t.*, od.p, t.annual_tco_krw / (od.p * 8760 * t.gpus) AS breakeven_utilization,
              od.p * 8760 * t.gpus AS c
       FROM tco2 t JOIN od ON od.gpu_type = t.gpu_type)
"""

ONPREM_TCO_SQL = TCO_BODY + """
SELECT gpu_type, nodes, gpus, utilization, capex_krw, power_krw, cooling_krw, maintenance_krw, labor_krw,
       space_krw, network_krw, annual_tco_krw FROM tco2
"""

BREAKEVEN_UTILIZATION_SQL = TCO_BODY + """
SELECT gpu_type, gpus, utilization AS fleet_utilization, annual_tco_krw, p AS on_demand_krw_per_gpu_hour,
       breakeven_utilization,
       CASE WHEN c > variable THEN (annual_tco_krw - variable * utilization) / (c - variable) END
         AS breakeven_self_consistent,
       CASE WHEN utilization > breakeven_utilization THEN 'own' ELSE 'rent' END AS verdict
FROM be
"""

BREAKEVEN_MONTHS_SQL = TCO_BODY + """,
m AS (SELECT gpu_type, upfront AS upfront_krw, (annual_tco_krw - capex_krw) / 12 AS monthly_own_krw,
             p * 730 * gpus * utilization AS monthly_cloud_krw FROM be)
SELECT gpu_type, upfront_krw, monthly_own_krw, monthly_cloud_krw,
       (SELECT CAST(min(k) AS INTEGER) FROM range(1, 121) r(k)
        WHERE upfront_krw + k * monthly_own_krw < k * monthly_cloud_krw) AS breakeven_month
FROM m
"""

RENT_OR_OWN_VERDICT_SQL = TCO_BODY + ", ex AS (" + EXCLUSION_REPORT_SQL + """)
SELECT be.gpu_type, CAST(be.gpus AS BIGINT) AS gpus, be.utilization AS fleet_utilization, be.annual_tco_krw,
       be.p AS on_demand_krw_per_gpu_hour, be.breakeven_utilization,
       CASE WHEN be.utilization > be.breakeven_utilization THEN 'own' ELSE 'rent' END AS verdict,
       ex.excluded_share
FROM be LEFT JOIN ex ON ex.gpu_type = be.gpu_type
"""

_GROUP_PARAMS_SQL = ", ".join(_param_sql(p, "s.gpu_type") for p in PARAMETERS)

BREAKEVEN_BY_WORKLOAD_SQL = TYPED_PIECES_CTE + """,
g0 AS (SELECT gpu_type, workload_class, hour, sum(allocated_gpu_hours) AS a, sum(used_gpu_hours) AS u
       FROM typed WHERE gpu_type IS NOT NULL GROUP BY 1, 2, 3),
grid_hours AS (SELECT unnest(range(0, (SELECT max(hour) FROM typed) + 1)) AS hour),
grp AS (SELECT DISTINCT gpu_type, workload_class FROM g0),
dense AS (SELECT g.gpu_type, g.workload_class, h.hour, coalesce(x.a, 0.0) AS a, coalesce(x.u, 0.0) AS u
          FROM grp g CROSS JOIN grid_hours h
          LEFT JOIN g0 x ON x.gpu_type = g.gpu_type AND x.workload_class = g.workload_class AND x.hour = h.hour),
sized AS (SELECT gpu_type, workload_class, CAST(ceil(quantile_cont(a, 0.9)) AS BIGINT) AS n,
                 sum(u) AS used, count(*) AS n_hours FROM dense GROUP BY 1, 2),
pp AS (SELECT s.*, """ + _GROUP_PARAMS_SQL + """ FROM sized s WHERE s.n > 0),
calc AS (SELECT *, ceil(n / gpus_per_node) AS nodes, used / (n * n_hours) AS util FROM pp WHERE capex_krw IS NOT NULL),
tm AS (SELECT *, nodes * capex_krw AS e,
              (n * gpu_tdp_kw * (idle_power_ratio + (1 - idle_power_ratio) * util) + nodes * node_overhead_kw)
                * 8760 * electricity_price_krw_per_kwh AS pw FROM calc),
tco AS (SELECT *, e * (1 - residual_value_ratio) / years + pw + pw * (pue - 1) + e * maintenance_rate_annual
                  + n / gpus_per_engineer * engineer_cost_annual_krw
                  + 12 * rack_space_krw_per_month * ceil(nodes / nodes_per_rack) + e * network_capex_ratio / years
                  AS annual_tco_krw FROM tm),
""" + PRICE_POINTS_BODY + """,
od AS (SELECT gpu_type, arg_max(krw_per_gpu_hour, valid_from) AS p FROM points
       WHERE plan = 'on_demand' AND region = 'kr-1' AND valid_from <= TIMESTAMPTZ '2026-05-10 00:00:00+00'
       GROUP BY gpu_type)
SELECT t.gpu_type, t.workload_class, t.n AS gpus, t.util AS utilization, t.annual_tco_krw,
       t.annual_tco_krw / (od.p * 8760 * t.n) AS breakeven_utilization,
       CASE WHEN t.util > t.annual_tco_krw / (od.p * 8760 * t.n) THEN 'own' ELSE 'rent' END AS verdict
FROM tco t JOIN od ON od.gpu_type = t.gpu_type
"""


def _scaled_sql(name: str) -> str:
    """A parameter's scenario value: scaled when it is the swept one, clamped."""
    v = f"({name} * f.factor)"
    if name == "pue":
        v = f"greatest({v}, 1.0)"
    else:
        v = f"CASE WHEN sw.unit = 'ratio' THEN least({v}, 1.0) ELSE {v} END"
    return f"CASE WHEN sw.parameter = '{name}' THEN {v} ELSE {name} END AS {name}"


SENSITIVITY_SWEEP_SQL = TCO_BODY + """,
resolved AS (SELECT t.gpu_type, a.parameter,
                    coalesce(ow.unit, gl.unit) AS unit,
                    coalesce(ow.sensitivity OR ow.confidence = 'low', gl.sensitivity OR gl.confidence = 'low') AS swept
             FROM be t CROSS JOIN (SELECT DISTINCT parameter FROM tco_assumptions) a
             LEFT JOIN (SELECT DISTINCT * FROM tco_assumptions) ow ON ow.parameter = a.parameter AND ow.gpu_type = t.gpu_type
             LEFT JOIN (SELECT DISTINCT * FROM tco_assumptions) gl ON gl.parameter = a.parameter AND gl.gpu_type IS NULL
             WHERE ow.parameter IS NOT NULL OR gl.parameter IS NOT NULL),
sw AS (SELECT gpu_type, parameter, unit FROM resolved WHERE swept),
f AS (SELECT unnest([0.7, 0.85, 1.0, 1.15, 1.3]) AS factor),
odc AS (SELECT gpu_type, arg_max(usd_per_gpu_hour, valid_from) AS usd, arg_max(krw_per_gpu_hour, valid_from) AS krw,
               arg_max(currency, valid_from) AS currency FROM points
        WHERE plan = 'on_demand' AND region = 'kr-1' AND valid_from <= TIMESTAMPTZ '2026-05-10 00:00:00+00'
        GROUP BY gpu_type),
sc AS (SELECT pr.gpu_type, pr.nodes, pr.gpus, pr.utilization, sw.parameter AS swept, f.factor, """ + ", ".join(
    _scaled_sql(p) for p in PARAMETERS) + """
       FROM pr JOIN sw ON sw.gpu_type = pr.gpu_type CROSS JOIN f),
sc2 AS (SELECT sc.*, nodes * capex_krw AS e,
               (gpus * gpu_tdp_kw * (idle_power_ratio + (1 - idle_power_ratio) * utilization) + nodes * node_overhead_kw)
                 * 8760 * electricity_price_krw_per_kwh AS pw,
               CASE WHEN odc.currency = 'KRW' THEN odc.krw ELSE odc.usd * sc.usd_krw END AS p
        FROM sc JOIN odc ON odc.gpu_type = sc.gpu_type),
sc3 AS (SELECT *, (e * (1 - residual_value_ratio) / years + pw + pw * (pue - 1) + e * maintenance_rate_annual
                   + gpus / gpus_per_engineer * engineer_cost_annual_krw
                   + 12 * rack_space_krw_per_month * ceil(nodes / nodes_per_rack) + e * network_capex_ratio / years)
                  / (p * 8760 * gpus) AS bev FROM sc2)
SELECT gpu_type, swept AS parameter, max(bev) FILTER (WHERE factor = 1.0) AS base_breakeven,
       min(bev) AS min_breakeven, max(bev) AS max_breakeven,
       count(DISTINCT utilization > bev) > 1 AS verdict_flips
FROM sc3 GROUP BY gpu_type, swept
"""
