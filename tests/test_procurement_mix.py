"""The procurement mix against a search through every base."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetcost.operators import procurement as PR
from fleetcost.plans import procurement as jobs
from fleetcost.plans.cost import TraceContext

PRICES = ["on_demand", "spot", "reserved_1y", "reserved_3y"]


def cheapest(total, gang, owned, on_demand, spot, reserved_1y, reserved_3y):
    """(owned, reserved, on-demand hours, spot hours, cost) of the best base, priced one by one."""
    reserved = min([p for p in (reserved_1y, reserved_3y) if p is not None], default=None)
    best = None
    for base in range(int(np.ceil(max(total, default=0))) + 2):
        above, must = np.maximum(total - base, 0).sum(), np.maximum(gang - base, 0).sum()
        if spot is None or spot > on_demand:
            must = above
        for kind, price in enumerate((owned, reserved)):
            if price is None and base:
                continue
            cost = base * len(total) * (price or 0) + must * on_demand + (above - must) * (spot or 0)
            mix = (cost, base, kind, must, above - must)
            best = min(best or mix, mix)
    cost, base, kind, must, rest = best
    return (0 if kind else base, base if kind else 0, must, rest, cost)


def assert_mixes(rows, expected):
    found = {r.gpu_type: tuple(r)[1:] for r in rows}
    assert found.keys() == expected.keys()
    for kind, mix in expected.items():
        assert found[kind] == pytest.approx(mix, rel=1e-9, abs=1e-9), kind


def test_every_base_on_made_up_loads_and_prices(spark):
    rng, load, rates, tco, expected = random.Random(5), [], [], [], {}
    for k in range(60):
        kind = f"type{k}"
        total = np.array([rng.choice([0.0, 3.0, rng.uniform(0, 9), rng.uniform(0, 40)]) for _ in range(rng.randint(1, 30))])
        gang = total * np.array([rng.choice([0, 0.3, 1]) for _ in total])
        on_demand = rng.uniform(1, 5)
        spot, one, three = (rng.choice([None, rng.uniform(0.2, 6)]) for _ in range(3))
        owned = rng.choice([None, one, rng.uniform(0.2, 6)])
        load += [(kind, h, float(t), float(g)) for h, (t, g) in enumerate(zip(total, gang))]
        rates.append((kind, on_demand, spot, one, three))
        tco.append((kind, None if owned is None else owned * 8760.0, 1.0))
        expected[kind] = cheapest(total, gang, owned, *rates[-1][1:])
    rates += [("no load", 1.0, 1.0, 1.0, 1.0), ("no price", None, 1.0, 1.0, 1.0)]
    load.append(("no price", 0, 5.0, 0.0))
    rows = PR.procurement_mix(
        spark.createDataFrame(load, "gpu_type string, hour bigint, total double, gang double"),
        spark.createDataFrame(tco + [("no price", 1.0, 1.0), ("no load", 1.0, 1.0)], "gpu_type string, annual_tco_krw double, gpus double"),
        spark.createDataFrame(rates, "gpu_type string, " + ", ".join(f"{p} double" for p in PRICES)),
    ).collect()
    assert_mixes(rows, expected)


def p90_forecasts(y):
    """P90 of each hour that has one: last week's value plus the 0.9 quantile of the week's residuals."""
    residual = y[168:] - y[:-168]
    return {h: y[h - 168] + np.quantile(residual[h - 336 : h - 168], 0.9) for h in range(336, len(y))}


def test_mix_of_the_trace(spark, sf001):
    ctx = TraceContext(spark, sf001)
    usage = ctx.usage("gpu_type", "workload_class").toPandas()
    points = ctx.points().where((F.col("region") == "kr-1") & (F.col("valid_from") <= PR.TRACE_END)).toPandas().sort_values("valid_from")
    prices = {(r.gpu_type, r.plan): r.krw_per_gpu_hour for r in points.itertuples()}
    expected = {}
    for row in jobs.onprem_tco(spark, sf001).collect():
        mine = usage[usage.gpu_type == row.gpu_type]
        if mine.empty or (row.gpu_type, "on_demand") not in prices:
            continue
        series = np.zeros((2, usage.hour.max() + 1))
        np.add.at(series[0], mine.hour, mine.allocated_gpu_hours)
        gang = mine[mine.workload_class == "distributed_training"]
        np.add.at(series[1], gang.hour, gang.allocated_gpu_hours)
        total, part = (np.maximum(list(p90_forecasts(y).values()), 0) for y in series)
        owned = row.annual_tco_krw / (row.gpus * 8760)
        expected[row.gpu_type] = cheapest(total, np.minimum(part, total), owned, *(prices.get((row.gpu_type, p)) for p in PRICES))
    assert expected
    assert_mixes(jobs.procurement_mix(spark, sf001).collect(), expected)
