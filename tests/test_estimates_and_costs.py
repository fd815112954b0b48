"""Approximation bounds, TCO arithmetic, break-even months, token cost."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetcost.functions import timeaxis as TA
from fleetcost.operators import cost as C
from fleetcost.operators import procurement as PR
from fleetcost.operators import profile as P
from fleetcost.operators import quality as Q
from fleetcost.operators import usage as U
from fleetcost.sources.tables import Tables
from tests.rows import frame, usage_tables


def test_approx_quantiles_within_rank_bound(spark, sf001):
    s = Tables(spark, sf001).gpu_sensors
    vals = np.sort(np.array([r[0] for r in s.where(F.col("gpu_wrk_util").isNotNull()).select("gpu_wrk_util").collect()]))
    m = len(vals)
    r = P.utilization_quantiles_approx(s).collect()[0]
    assert r["n_values"] == m
    for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
        lo = max(1, math.floor((q - 0.01) * m))
        hi = min(m, math.ceil((q + 0.01) * m))
        assert vals[lo - 1] <= got <= vals[hi - 1]
        assert got in set(vals)


def test_approx_distinct_within_five_percent(spark, sf001):
    t = Tables(spark, sf001)
    exact = P.sensor_coverage(t.gpu_instances, t.gpu_sensors).collect()[0]
    dup = t.gpu_instances.unionByName(t.gpu_instances)
    approx = P.distinct_workers_approx(dup, t.gpu_sensors).collect()[0]
    assert abs(approx["instance_keys_approx"] / exact["instance_keys"] - 1) <= 0.05
    assert abs(approx["sensor_keys_approx"] / exact["sensor_keys"] - 1) <= 0.05


def assumptions(spark, rows):
    return spark.createDataFrame(rows, "parameter string, gpu_type string, value double, unit string, "
                                       "source string, confidence string, sensitivity boolean")


BASE_PARAMS = [
    ("usd_krw", None, 1000.0, "KRW/USD", "s", "high", True),
    ("electricity_price_krw_per_kwh", None, 100.0, "KRW/kWh", "s", "medium", True),
    ("pue", None, 1.5, "ratio", "s", "medium", True),
    ("idle_power_ratio", None, 0.3, "ratio", "s", "low", True),
    ("years", None, 4.0, "years", "s", "high", False),
    ("residual_value_ratio", None, 0.1, "ratio", "s", "low", True),
    ("maintenance_rate_annual", None, 0.08, "ratio", "s", "medium", True),
    ("gpus_per_engineer", None, 400.0, "gpus", "s", "low", True),
    ("engineer_cost_annual_krw", None, 100000000.0, "KRW", "s", "medium", False),
    ("rack_space_krw_per_month", None, 2000000.0, "KRW", "s", "medium", False),
    ("network_capex_ratio", None, 0.12, "ratio", "s", "low", True),
    ("nodes_per_rack", None, 4.0, "nodes", "s", "high", False),
    ("gpus_per_node", "T4", 2.0, "gpus", "s", "high", False),
    ("capex_krw", "T4", 10000000.0, "KRW/node", "s", "medium", True),
    ("gpu_tdp_kw", "T4", 0.07, "kW", "s", "high", False),
    ("node_overhead_kw", "T4", 0.25, "kW", "s", "low", True),
    ("pue", "T4", 1.2, "ratio", "s", "medium", True),
]


def test_tco_terms_by_hand(spark):
    fleet = spark.createDataFrame([("T4", 5, 10.0)], "gpu_type string, nodes long, gpus double")
    util = spark.createDataFrame([(h, "T4", 10.0, 2.5, 0.25) for h in range(4)],
                                 "hour long, gpu_type string, gpus double, used_gpu_hours double, fleet_utilization double")
    r = PR.onprem_tco(util, fleet, assumptions(spark, BASE_PARAMS)).collect()[0]
    n, nodes, u, e = 10.0, 5.0, 0.25, 5 * 10000000.0
    power = (n * 0.07 * (0.3 + 0.7 * u) + nodes * 0.25) * 8760 * 100.0
    want = {
        "capex_krw": e * 0.9 / 4, "power_krw": power, "cooling_krw": power * 0.2,
        "maintenance_krw": e * 0.08, "labor_krw": n / 400 * 1e8, "space_krw": 12 * 2e6 * math.ceil(5 / 4),
        "network_krw": e * 0.12 / 4,
    }
    assert r["utilization"] == pytest.approx(0.25)
    for k, v in want.items():
        assert r[k] == pytest.approx(v), k
    assert r["annual_tco_krw"] == pytest.approx(sum(want.values()))


def test_breakeven_months_brute_force(spark):
    be = spark.createDataFrame([("T4", 10.0, 0.5, 30000000.0, 1000.0, 12000000.0, 2000000.0)],
                               "gpu_type string, gpus double, fleet_utilization double, annual_tco_krw double, "
                               "on_demand_krw_per_gpu_hour double, _upfront double, capex_krw double")
    r = PR.breakeven_months(be).collect()[0]
    own, cloud = (30000000.0 - 2000000.0) / 12, 1000.0 * 730 * 10 * 0.5
    want = next((m for m in range(1, 121) if 12000000.0 + m * own < m * cloud), None)
    assert r["breakeven_month"] == want


def test_sweep_base_equals_breakeven_and_flags_flips(spark, sf001):
    from fleetcost.plans import procurement as jobs
    be = {r["gpu_type"]: r["breakeven_utilization"] for r in jobs.breakeven_utilization(spark, sf001).collect()}
    sw = jobs.sensitivity_sweep(spark, sf001).collect()
    assert sw
    for r in sw:
        assert r["base_breakeven"] == pytest.approx(be[r["gpu_type"]], rel=1e-9)
        assert r["min_breakeven"] <= r["base_breakeven"] <= r["max_breakeven"]


def test_token_cost(spark):
    at = lambda h, m=0: dt.datetime(2026, 3, 2, h, m)
    requests = spark.createDataFrame(
        [(1, at(1, 59), "chat", 300, 200), (1, at(1, 59), "chat", 300, 200), (2, at(1), "chat", None, 500), (3, at(2), "chat", 0, None),
         (4, at(3), None, 10, 10)],
        "request_id bigint, ts timestamp, service string, input_tokens bigint, output_tokens bigint",
    )
    costs = spark.createDataFrame(
        [(1, "chat", at(1), 30.0), (2, "chat", at(1), 20.0), (2, "chat", at(1), 20.0), (3, "chat", at(2), 5.0), (4, "idle", at(2), None)],
        "cost_id bigint, service string, hour timestamp, cost_krw double",
    )
    assert {tuple(r) for r in C.token_cost(requests, costs).collect()} == {
        (at(1), "chat", 50.0, 1000, 50.0), (at(2), "chat", 5.0, 0, None), (at(2), "idle", None, 0, None), (at(3), None, None, 20, None)
    }


def test_usage_is_priced_at_any_hour_and_whatever_space_surrounds_the_type(spark):
    at = lambda hour: TA.TRACE_ORIGIN_EPOCH + hour * 3600
    points = spark.createDataFrame(
        [("T4", "kr-1", "on_demand", at(2), at(5), 1.0), ("T4", "kr-1", "on_demand", at(5), None, 2.0)],
        "gpu_type string, region string, plan string, f long, t long, usd_per_gpu_hour double",
    ).select("*", F.timestamp_seconds("f").alias("valid_from"), F.timestamp_seconds("t").alias("valid_to"),
             F.lit(0.0).alias("krw_per_gpu_hour"))
    usage = spark.createDataFrame([("\tt4\n", h) for h in (1, 2, 4, 5, 1655, 1656, 90_000)], "gpu_type string, hour long")
    got = {r["hour"]: r["price_per_gpu_hour"] for r in C.price_usage(usage, points).collect()}
    assert got == {1: None, 2: 1.0, 4: 1.0, 5: 2.0, 1655: 2.0, 1656: 2.0, 90_000: 2.0}


def test_machine_under_two_types_counts_once(spark):
    sensors, instances, tasks = usage_tables(spark, [("j", "t", "w", 0.0, 86400.0, 800.0, 10.0, 1.0, "T4")])
    machines = frame(spark, "machine_specs", [("m", "T4", 1.0, 1.0, 2.0), ("m", "V100", 1.0, 1.0, 8.0)])
    gate = Q.gate_physical_cap(U.usage_base(sensors, instances, tasks), instances, machines).first()
    assert gate["observed"] == pytest.approx(1.0) and gate["passed"]
