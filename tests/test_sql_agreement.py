"""Compare each query that has reference SQL with the result of running that SQL in DuckDB."""

import re
from pathlib import Path

import pytest

import lauter
from lauter.catalog import discover_queries
from lauter.sql_checks import expected_sql
from tests.support import assert_matches_sql, get_physical_plan

QUERIES = {
    name: query for name, query in discover_queries().items() if expected_sql(query)
}


def test_every_sql_file_has_a_matching_query():
    assert {path.stem for path in Path(lauter.__file__).parent.glob("*/*.sql")} == set(
        QUERIES
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )
    assert_matches_sql(result_df, expected_sql(QUERIES[name]), data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "bronze_load",
        "city_centres",
        "consolidated_places",
        "duplicate_id_audit",
        "repair_rule_suggestions",
        "silver_changed_partitions",
        "spelling_lookup",
        "stream_run_completion",
    ],
)
def test_query_matches_reference_sql_without_broadcast_joins(
    spark, awkward_dir, large_lookups, name
):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), expected_sql(QUERIES[name]), awkward_dir
    )
