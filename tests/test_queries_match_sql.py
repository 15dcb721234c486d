"""Tests that every query with a reference SQL statement returns the same result as DuckDB."""

from __future__ import annotations

import inspect

import pytest

from gaugeline.plans.segments import MIN_HOT_ROWS_SETTING
from gaugeline.plans.sorted_list import MAX_EMBEDDED_SETTING
from gaugeline.queries.catalog import catalog
from gaugeline.session import temporary_settings
from tests.comparison import assert_matches_sql
from tests.side_by_side import started

QUERIES = catalog()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            inspect.getmodule(query), f"{name.upper().removesuffix('_SQL')}_SQL", None
        )
    )
}
# These queries embed a small list in the plan and fall back to a shuffle when it exceeds the size limit.
QUERIES_WITH_EMBEDDED_DATA = (
    "allowed_lateness_emissions",
    "event_window_max",
    "global_rule_monitor",
    "idle_close_window_sum",
    "tag_interval_join",
    "tag_window_join",
    "too_late_readings",
    "two_feed_late_rows",
)
CASES = [
    *(pytest.param(name, "sample", {}, id=f"{name}-sample") for name in STATEMENTS),
    *(
        pytest.param(name, "awkward", {MIN_HOT_ROWS_SETTING: "4"}, id=f"{name}-hot")
        for name in STATEMENTS
    ),
    *(
        pytest.param(
            name, "awkward", {MAX_EMBEDDED_SETTING: "0"}, id=f"{name}-shuffled"
        )
        for name in QUERIES_WITH_EMBEDDED_DATA
    ),
]


@pytest.fixture(scope="module")
def folders(data_root, made_up_dir):
    return {"sample": str(data_root / "sf0.01"), "awkward": made_up_dir}


@pytest.fixture(scope="module")
def results(request, folders):
    def run_query(spark, name, data, settings):
        with temporary_settings(spark, settings):
            return QUERIES[name](spark, folders[data]).toArrow()

    with started(request, run_query) as futures:
        yield futures


@pytest.mark.parametrize(("name", "data", "settings"), CASES)
def test_query_matches_sql(request, results, folders, name, data, settings):
    assert (
        assert_matches_sql(
            results[request.node.name].result(), STATEMENTS[name], folders[data]
        )
        > 0
    )
