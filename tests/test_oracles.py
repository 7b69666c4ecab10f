"""Each query with reference SQL equals that SQL on the test tables."""

from __future__ import annotations

import pytest

from routemeter import jobs
from routemeter.oracles import ORACLE_SQL

from compare import assert_same_rows


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql(spark, sf001, name):
    assert_same_rows(getattr(jobs, name)(spark, sf001), sf001, ORACLE_SQL[name])


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql_on_odd_rows(spark, name):
    from conftest import data_dir

    odd = data_dir("odd")
    assert_same_rows(getattr(jobs, name)(spark, odd), odd, ORACLE_SQL[name])
