"""Test that every named query with reference SQL returns the same columns, types and rows as DuckDB."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext
from importlib import import_module

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import as_if_large, assert_matches_sql, physical_plan, write_tables
from wardbook.queries import get_named_queries

QUERIES = get_named_queries()

# These queries use approximation, sampling or ML. Their own tests check error bounds or held-out accuracy.
QUERIES_WITHOUT_SQL = {
    "approx_distinct_patients",
    "approx_lab_turnaround",
    "approx_shared_patients",
    "discharge_audit_sample",
    "duplicate_patient_matching",
    "facility_flow_rank",
    "facility_peer_groups",
    "lab_delay_risk",
    "length_of_stay_prediction",
    "missing_summary_risk",
    "outpatient_volume_forecast",
}

SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def get_reference_sql(name: str) -> str | None:
    return getattr(import_module(f"{QUERIES[name].__module__}_sql"), name.upper(), None)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(
    request, spark, data_root, tmp_path_factory
) -> Iterator[dict[str, Future]]:
    """Check the selected queries concurrently on one dataset and yield their futures by query name."""
    if request.param == "sample":
        data_dir = str(data_root / "sf0.01")
    else:
        rows_by_table = (
            generate_edge_case_tables(seed=1) if request.param == "awkward" else {}
        )
        data_dir = write_tables(tmp_path_factory.mktemp(request.param), **rows_by_table)

    def check_query(name: str) -> None:
        result_df = QUERIES[name](spark, data_dir)
        plan = physical_plan(result_df)
        assert not [operator for operator in SLOW_OPERATORS if operator in plan]
        if name in QUERIES_WITHOUT_SQL:
            result_df.collect()
        else:
            assert_matches_sql(result_df, get_reference_sql(name), data_dir)

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    query_names = [
        params["name"]
        for params in selected_params
        if params["comparisons"] == request.param
    ]
    with as_if_large(spark) if request.param == "awkward" else nullcontext():
        pool = ThreadPoolExecutor(6)
        yield {name: pool.submit(check_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_only_inexact_queries_lack_reference_sql():
    assert {
        name for name in QUERIES if get_reference_sql(name) is None
    } == QUERIES_WITHOUT_SQL
