"""Every query that has reference SQL equals DuckDB running it over the same tables."""

import pytest

import oracle
from clientela import runner

CASES = sorted(oracle.sql_files())


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_query_matches_sql(spark, data_root, data_set, name):
    data_dir = f"{data_root}/{data_set}"
    df = getattr(runner, name)(spark, data_dir)
    diff = oracle.compare(df, oracle.duck(data_dir), oracle.sql_files()[name])
    assert diff is None, diff


def test_uplift_compares_with_hundreds_of_buyers(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    df = runner.reactivation_uplift(spark, data_dir)
    assert df.count() > 0
    diff = oracle.compare(df, oracle.duck(data_dir), oracle.sql_files()["reactivation_uplift"])
    assert diff is None, diff
