"""Each job against the SQL that states its result, on two table sets."""

import pytest

from tests.cases import CASES
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_sf001(spark, sf001, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_odd(spark, odd, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd), odd, sql)
