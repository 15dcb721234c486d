"""Tests for queries with no single exact result, validated by brute force, round trips or held-out rows."""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest

from gaugeline.queries import ingestion, sql_views, text
from gaugeline.queries import shared_sql as sql
from tests.comparison import assert_rows_equal, run_duckdb_query, collect_rows


@pytest.fixture(params=["made_up", "sf0.01"])
def data_dir(request):
    if request.param == "made_up":
        return request.getfixturevalue("made_up_dir")
    return str(request.getfixturevalue("data_root") / request.param)


def select(statement, data_dir):
    return collect_rows(
        run_duckdb_query(
            f"WITH {sql.USABLE_READINGS_CTE}, {sql.VALID_READINGS_CTE} {statement}",
            data_dir,
        )
    )


def levels_by_sensor(data_dir):
    return dict(
        select("SELECT id, list(vc ORDER BY seq) FROM usable GROUP BY id", data_dir)
    )


def level_band(level):
    return "low" if level < 10 else "raised" if level < 30 else "high"


def test_published_json_round_trips_valid_readings(spark, data_dir):
    published = collect_rows(ingestion.publish_readings_json(spark, data_dir))
    assert all(
        json.loads(payload) == {"id": sensor, "ts": ts, "vc": vc}
        for payload, sensor, ts, vc in published
    )
    assert_rows_equal(
        [row[1:] for row in published],
        select("SELECT id, ts, vc FROM reading", data_dir),
    )


def test_processing_time_is_between_run_start_and_end(spark, data_dir):
    start = datetime.now(UTC) - timedelta(milliseconds=1)
    result_df = sql_views.stream_view_projection(spark, data_dir)
    end = datetime.now(UTC)
    assert all(
        start <= pt.replace(tzinfo=UTC) <= end
        for (pt,) in collect_rows(result_df.select("pt").distinct())
    )
    assert_rows_equal(
        result_df.drop("pt"), select("SELECT id, vc FROM usable", data_dir)
    )


def test_partitioning_assigns_one_shard_per_sensor_and_preserves_rows(spark, data_dir):
    rows = collect_rows(ingestion.partition_by_sensor(spark, data_dir))
    assert_rows_equal(
        [row[:2] for row in rows], select("SELECT seq, id FROM readings", data_dir)
    )
    assert len({(sensor, shard) for _, sensor, shard in rows}) == len(
        {sensor for _, sensor, _ in rows}
    )
    assert {shard for _, _, shard in rows} == {0, 1, 2, 3}


def test_rebalancing_produces_even_shards_and_preserves_rows(spark, data_dir):
    rows = collect_rows(ingestion.rebalance_lines(spark, data_dir, shards=7))
    assert_rows_equal(
        [row[:2] for row in rows], select("SELECT seq, line FROM text_lines", data_dir)
    )
    shard_sizes = Counter(shard for _, _, shard in rows)
    assert all(abs(shard_sizes[shard] - len(rows) / 7) <= 2 for shard in range(7))


def test_finds_all_frequent_words_within_error_bounds(spark, data_dir):
    documents = select("SELECT text FROM documents WHERE text IS NOT NULL", data_dir)
    exact_counts = Counter(
        word for (document,) in documents for word in re.findall("[^ \r\n]+", document)
    )
    approx_counts = dict(collect_rows(text.approx_frequent_words(spark, data_dir)))
    total = exact_counts.total()
    assert {word for word, n in exact_counts.items() if n >= 0.005 * total} <= set(
        approx_counts
    )
    assert approx_counts and all(
        exact_counts[word] >= 0.004 * total for word in approx_counts
    )
    assert all(
        abs(n - exact_counts[word]) <= 0.001 * total
        for word, n in approx_counts.items()
    )
