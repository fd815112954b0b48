"""Plan checks: batch jobs stay in the JVM and never build an unbounded product."""

import pytest

from fleetcost.operators import hourly
from fleetcost.plans import cost, forecast, procurement, profile, quality, waste

JOBS = [
    profile.table_sizes, profile.utilization_distribution, profile.sensor_coverage, profile.join_fanout_check,
    profile.instance_key_quality, waste.gpu_waste_summary, waste.waste_extend_censored, waste.waste_by_status,
    waste.waste_by_user_top, waste.hourly_usage, cost.attach_price, cost.waste_cost, cost.spot_price_hourly,
    cost.fleet_utilization, cost.waste_rollup, cost.exclusion_report, cost.sensor_crosscheck, cost.dim_gpu_type,
    quality.gate_physical_cap, forecast.hourly_demand_series, forecast.rolling_backtest, forecast.forecast_quantiles,
    forecast.cost_anomalies, procurement.rent_or_own_verdict, procurement.sensitivity_sweep,
    procurement.breakeven_by_workload, procurement.procurement_mix,
]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_cartesian(spark, sf001, job):
    plan = physical_plan(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct"):
        assert bad not in plan, bad


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = physical_plan(waste.gpu_waste_summary(spark, sf001))
    assert "PushedFilters: [IsNotNull(plan_gpu), GreaterThan(plan_gpu,0.0)" in plan or "GreaterThan(plan_gpu,0.0)" in plan
    # The sensor scan reads only the key and the reading it needs.
    assert "ReadSchema: struct<job_name:string,task_name:string,worker_name:string,gpu_wrk_util:double>" in plan


@pytest.mark.parametrize("job", [
    forecast.hourly_demand_series, cost.fleet_utilization, forecast.cost_anomalies, procurement.sensitivity_sweep,
], ids=lambda j: j.__name__)
def test_usage_is_split_into_hours_once(spark, sf001, job, monkeypatch):
    splits = []
    split = hourly.hourly_pieces
    monkeypatch.setattr(hourly, "hourly_pieces", lambda *a, **k: splits.append(1) or split(*a, **k))
    plan = physical_plan(job(spark, sf001))
    # The one split was stored: what is left reads its sums, not the runs.
    assert len(splits) == 1 and "gpu_sensors" not in plan and "hourly_sums" in plan
