"""Tests that every query matches its SQL definition and handles empty tables."""

import re

import pytest

from quotelake.catalog import all_queries
from quotelake.definitions import list_sql_definitions, load_sql_definition
from quotelake.session import default_settings
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_table,
    computed_ahead,
    get_physical_plan,
    run_sql,
)

QUERIES = all_queries()
SQL_DEFINED_QUERIES = [name for name in QUERIES if name in list_sql_definitions()]


def parametrize_cases(archive_kinds, query_names):
    cases = [(kind, name) for kind in archive_kinds for name in query_names]
    return pytest.mark.parametrize("case", cases, ids="-".join)


@pytest.fixture(scope="module")
def archives(sample_archive, awkward_folder, empty_archive):
    return {"sample": sample_archive, "awkward": awkward_folder, "empty": empty_archive}


@pytest.fixture(scope="module")
def query_runs(request, spark, archives):
    def run_query(case):
        archive_kind, query_name = case
        session = spark.newSession()
        with default_settings(
            session, LARGE_DATA_CONF if archive_kind == "awkward" else {}
        ):
            result_df = QUERIES[query_name](session, archives[archive_kind])
            return result_df.toArrow(), get_physical_plan(result_df)

    with computed_ahead(request, run_query) as futures:
        yield futures


@parametrize_cases(["sample", "awkward"], SQL_DEFINED_QUERIES)
def test_query_matches_sql_definition(query_runs, archives, case):
    archive_kind, query_name = case
    expected = run_sql(archives[archive_kind], load_sql_definition(query_name))
    assert expected.num_rows > 0
    result, _ = query_runs[case].result()
    assert_same_table(result, expected)


@parametrize_cases(["awkward"], SQL_DEFINED_QUERIES)
def test_plan_has_no_cartesian_product_nested_loop_join_or_row_udf(query_runs, case):
    _, plan = query_runs[case].result()
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


@parametrize_cases(["empty"], [name for name in QUERIES if name != "layer_stats"])
def test_empty_input_returns_no_rows(query_runs, case):
    result, _ = query_runs[case].result()
    assert result.num_rows == 0
