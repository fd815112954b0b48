"""Publishing the Gold model: all tables or none."""

import os
import shutil

import pytest

from fleetcost.operators.quality import GateFailure
from fleetcost.plans import cost, publish, waste
from fleetcost.sources.releases import published


@pytest.fixture(scope="module")
def gold(spark, sf001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("gold"))
    assert published(spark, out) is None
    return out, publish.gold_model_refresh(spark, sf001, out).collect()


def rows(df):
    return sorted(map(str, df.collect()))


def test_results_describe_the_published_tables(spark, sf001, gold):
    out, results = gold
    assert {r.table for r in results} == set(publish.GOLD_KEYS) and all(r.passed for r in results)
    tables = published(spark, out)
    total = waste.gpu_waste_summary(spark, sf001).first().allocated_gpu_hours
    for r in results:
        assert r.rows == tables[r.table].count() > 0
        if r.table.startswith("fct_"):
            assert r.allocated_gpu_hours == pytest.approx(total)
        else:
            assert r.allocated_gpu_hours is None
    assert rows(tables.dim_machine) == rows(cost.dim_machine(spark, sf001))
    assert tables.fct_job_cost.count() == cost.job_cost(spark, sf001).count()


def test_a_rerun_publishes_the_same_tables(spark, sf001, gold):
    out, results = gold
    first = published(spark, out)
    again = publish.gold_model_refresh(spark, sf001, out).collect()
    assert published(spark, out).folder != first.folder
    assert [(r.table, r.rows, r.passed) for r in sorted(again)] == [(r.table, r.rows, r.passed) for r in sorted(results)]
    assert rows(first.dim_price_point) == rows(published(spark, out).dim_price_point)
