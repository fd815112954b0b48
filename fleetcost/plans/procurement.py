"""Rent-or-own jobs: TCO, break-even, sensitivity and the verdict."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcost.operators import model as MD
from fleetcost.operators import model as MD
from fleetcost.operators import procurement as PR
from fleetcost.plans.cost import TraceContext


def _tco(ctx: TraceContext, keep_internal: bool = False) -> DataFrame:
    return PR.onprem_tco(ctx.fleet_util(), ctx.fleet(), ctx.t.tco_assumptions, keep_internal=keep_internal)


def _breakeven(ctx: TraceContext) -> DataFrame:
    return PR.breakeven_utilization(_tco(ctx, keep_internal=True), PR.on_demand_price(ctx.points()))


def onprem_tco(spark: SparkSession, folder: str) -> DataFrame:
    """Annual cost of owning each GPU type's fleet at its measured utilization, term by term."""
    return _tco(TraceContext(spark, folder))


def breakeven_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Utilization above which owning a GPU type beats renting it on demand, and the verdict."""
    return _breakeven(TraceContext(spark, folder)).drop("_upfront", "capex_krw")


def breakeven_months(spark: SparkSession, folder: str) -> DataFrame:
    """First month when owning a GPU type has cost less in total than renting the same use."""
    return PR.breakeven_months(_breakeven(TraceContext(spark, folder)))


def sensitivity_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Range of break-even utilization when each uncertain assumption is scaled, and whether the verdict flips."""
    ctx = TraceContext(spark, folder)
    return PR.sensitivity_sweep(ctx.fleet_util(), ctx.fleet(), ctx.t.tco_assumptions, ctx.points_detail())


def rent_or_own_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Per GPU type: break-even, measured utilization, verdict, and the excluded share behind it."""
    ctx = TraceContext(spark, folder)
    be = _breakeven(ctx)
    t = ctx.t
    excl = MD.exclusion_report(ctx.base(), t.gpu_instances, t.gpu_tasks, t.gpu_sensors).select(
        "gpu_type", "excluded_share"
    )
    return be.join(excl, "gpu_type", "left").select(
        "gpu_type", F.col("gpus").cast("long").alias("gpus"), "fleet_utilization", "annual_tco_krw",
        "on_demand_krw_per_gpu_hour", "breakeven_utilization", "verdict", "excluded_share",
    )


def breakeven_by_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Break-even per GPU type and workload class, each class sized by its P90 hourly allocation."""
    ctx = TraceContext(spark, folder)
    usage = ctx.stored_usage("gpu_type", "workload_class")
    return PR.breakeven_by_workload(usage, ctx.t.tco_assumptions, PR.on_demand_price(ctx.points()))


def procurement_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Cheapest mix of owned, reserved, on-demand and spot GPUs per type for P90 forecast demand."""
    ctx = TraceContext(spark, folder)
    usage = ctx.stored_usage("gpu_type", "workload_class")
    by_type = usage.groupBy("hour", "gpu_type").agg(F.sum("used_gpu_hours").alias("used_gpu_hours"))
    tco = PR.onprem_tco(MD.fleet_utilization(by_type, ctx.t.machine_specs), ctx.fleet(), ctx.t.tco_assumptions)
    return PR.procurement_mix(PR.forecast_load(usage), tco, PR.plan_prices(ctx.points()))
