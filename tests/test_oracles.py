"""Every job that has a DuckDB statement returns the same rows as that statement."""

import pytest

from libvault import jobs, oracles
from tests.compare import diff
from tests.conftest import data_dir

SQL = oracles.all_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("sf", ["sf0.01"])
def test_matches_duckdb(spark, name, sf):
    job = getattr(jobs, name)
    result = job(spark, data_dir(sf))
    problem = diff(result, data_dir(sf), SQL[name])
    assert problem is None, problem


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_duckdb_on_odd_rows(spark, name):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    result = getattr(jobs, name)(spark, odd)
    problem = diff(result, odd, SQL[name])
    assert problem is None, problem
