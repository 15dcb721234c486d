"""Tests for user-defined SQL and aggregates on streaming feeds. All change events and lines are synthetic."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import AnalysisException

from gaugeline.functions.aggregates import Aggregate
from gaugeline.streaming.retraction import aggregate_rules
from gaugeline.streaming.sql import Declared, query_csv_feed, query_declared
from tests import made_up
from tests.comparison import assert_rows_equal
from tests.made_up import deliver
from tests.test_running_jobs import TRIGGER_INTERVAL, wait_for_rows

# Stores every value in its state and can only retract a value that the state contains.
MAX_AGGREGATE = Aggregate(
    name="highest_of",
    state_type="ARRAY<DOUBLE>",
    start="array()",
    add="array_append(state, value)",
    retract="filter(state, (own, place) -> place + 1 <> array_position(state, value))",
    merge="concat(state, other)",
    result="array_max(state)",
)


def test_rejects_aggregation_without_keys(new_job, tmp_path):
    feed = deliver(made_up.lines(["a,1,10"]), tmp_path / "feed")
    with pytest.raises(AnalysisException, match="(?i)append"):
        query_csv_feed(new_job(), feed, "SELECT id, avg(vc) FROM csv_feed GROUP BY id")


def test_query_chain_over_two_csv_feeds_runs_until_stopped(new_job, tmp_path):
    tables = {
        "levels": Declared(
            "csv",
            deliver(made_up.lines(["a,1", "a,2", "bad"]), tmp_path / "a"),
            "id string, vc int",
        ),
        "places": Declared(
            "csv",
            deliver(made_up.lines(["a,north"]), tmp_path / "b"),
            "id string, place string",
        ),
    }
    job = new_job(interval=TRIGGER_INTERVAL)
    views = {"placed": "SELECT place, vc FROM levels JOIN places USING (id)"}
    chain = query_declared(
        job,
        tables,
        "SELECT place, sum(vc) AS total FROM placed GROUP BY place",
        ["place"],
        views,
    )
    try:
        assert_rows_equal(wait_for_rows(job, "result"), [("north", 3)])
        assert [(row.feed, row.line) for row in wait_for_rows(job, "rejects")] == [
            ("levels", "bad")
        ]
    finally:
        chain.last.stop()
        chain.awaitTermination()
    assert not any(query.isActive for query in chain.queries)


def test_retracts_stored_values_and_drops_empty_groups(new_job, tmp_path):
    def make_event(op, sensor, level=None):
        return json.dumps(
            {
                "op": op,
                "before": {"id": sensor, "vc": -1},
                "after": {"id": sensor, "vc": level},
            }
        )

    batches = [
        [
            make_event("c", "n-1", 5),
            make_event("c", "n-2", 9),
            make_event("c", "s-1", 7),
            make_event("c", "w", 1),
        ],
        [
            make_event("u", "n-2", 3),
            make_event("d", "s-1"),
            make_event("d", "unknown"),
            make_event("u", "w", "high"),
        ],
    ]
    statement = "SELECT name, n, highest_of(thresholds) AS highest FROM rule_groups"
    for batch_index, changes in enumerate(batches):
        feed = deliver(made_up.lines(changes, 10 * batch_index), tmp_path / "feed")
        aggregate_rules(
            new_job(), feed, MAX_AGGREGATE, "substring_index(id, '-', 1)", statement
        )
    assert_rows_equal(new_job().read("result"), [("n", 2, 5.0), ("w", 0, None)])
