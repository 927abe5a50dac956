"""Tests that every query with an exact result returns the same rows as its reference SQL."""

import pytest

from tests.support import (
    assert_same_rows,
    run_sql,
    get_sample_data_dir,
    session_settings,
)
from weekahead.queries.catalog import QUERIES, get_reference_sql

EXACT_QUERIES = [name for name in QUERIES if get_reference_sql(name)]


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_sql_on_sample_data(spark, name):
    data_dir = get_sample_data_dir("sf0.01")
    assert_same_rows(
        QUERIES[name](spark, data_dir), run_sql(get_reference_sql(name), data_dir)
    )


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_sql_on_edge_case_data_with_large_input_settings(
    spark, awkward_data, as_if_large, name
):
    expected = run_sql(get_reference_sql(name), awkward_data)
    assert expected.num_rows > 0
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        assert_same_rows(QUERIES[name](spark, awkward_data), expected)
