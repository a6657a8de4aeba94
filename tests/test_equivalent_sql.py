"""Check every query that has an exact result against its reference SQL."""

import pytest

from jobmart import catalog
from tests.support import assert_same_rows, run_sql

QUERIES = catalog.get_named_queries()
SQL = catalog.get_equivalent_sql()
ORDERED_QUERIES = {
    "by_contract",
    "by_department",
    "by_education",
    "by_municipality",
    "by_municipality_folded",
    "by_salary",
    "by_sector",
    "daily_trend",
    "experience_by_education",
    "profile_categories",
    "profile_missing",
    "salary_by_department",
    "sector_coverage",
    "stream_top_providers",
    "top_providers",
}


def assert_matches_sql(spark, data_dir, name):
    assert_same_rows(
        QUERIES[name](spark, data_dir),
        run_sql(data_dir, SQL[name]),
        name in ORDERED_QUERIES,
    )


@pytest.mark.parametrize("name", SQL)
def test_query_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(spark, sample_dir, name)


@pytest.mark.parametrize("name", SQL)
def test_query_matches_sql_on_edge_case_data(spark, awkward_dir, as_if_large, name):
    assert_matches_sql(spark, awkward_dir, name)
