"""Exact quantiles of a column against numpy."""

import random

import numpy as np
import pytest

from fleetcost.operators.quantiles import exact_quantiles

QUANTILES = {"least": 0.0, "p10": 0.1, "median": 0.5, "p90": 0.9, "p99": 0.99, "most": 1.0}


def quantiles(spark, values, accuracy):
    frame = spark.createDataFrame([(v,) for v in values], "reading double").repartition(7)
    rows = exact_quantiles(frame, "reading", QUANTILES, accuracy).collect()
    assert len(rows) == 1
    return rows[0].asDict()


@pytest.mark.parametrize("accuracy", [50, 100_000])
@pytest.mark.parametrize("kind", ["spread", "ties", "far apart", "few"])
def test_equals_numpy(spark, kind, accuracy):
    rng = random.Random(8)
    values = {
        "spread": lambda: [rng.gauss(0, 10) for _ in range(5000)],
        "ties": lambda: [rng.choice([0.0, 0.0, 0.0, 1.5, 3.0, rng.random()]) for _ in range(5001)],
        "far apart": lambda: [rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(3000)],
        "few": lambda: [4.0, 1.0],
    }[kind]()
    found = quantiles(spark, values + [None] * 9, accuracy)
    assert found == {name: pytest.approx(np.quantile(values, q), rel=1e-9) for name, q in QUANTILES.items()}


def test_no_values(spark):
    assert quantiles(spark, [None, None], 100) == dict.fromkeys(QUANTILES)
    assert quantiles(spark, [], 100) == dict.fromkeys(QUANTILES)
