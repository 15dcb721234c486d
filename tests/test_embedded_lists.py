"""Tests for lookups in lists embedded in a query plan."""

from __future__ import annotations

import random
from bisect import bisect_right

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gaugeline.plans.sorted_list import MAX_EMBEDDED_SETTING, with_rank
from gaugeline.plans.staircase import with_preceding_maxima
from gaugeline.session import temporary_settings
from tests.comparison import assert_rows_equal

LOWEST, HIGHEST = -(2**63), 2**63 - 1
LISTS = {
    "empty": [],
    "single": [5],
    "repeated": [3 * (index // 2) for index in range(1000)],
    "crowded": [-(10**15), *range(300), 10**15],
    "extreme": [LOWEST, HIGHEST],
}


@pytest.mark.parametrize("width", [1, 2])
@pytest.mark.parametrize("numbers", LISTS.values(), ids=LISTS)
def test_rank_counts_entries_at_or_below_probe(spark, numbers, width):
    boundary_values = {number + offset for number in numbers for offset in (-1, 0, 1)}
    probes = [
        probe
        for probe in boundary_values | {LOWEST, 0, HIGHEST}
        if LOWEST <= probe <= HIGHEST
    ]
    df = spark.createDataFrame(pa.table({"probe": [*probes, None]}))
    ranked_df = with_rank(
        df, "rank", [F.col("probe")] * width, [(number,) * width for number in numbers]
    )
    assert_rows_equal(
        ranked_df,
        [(None, 0), *((probe, bisect_right(numbers, probe)) for probe in probes)],
    )


@pytest.mark.parametrize("max_embedded", ["0", "10000"])
def test_preceding_maxima_match_brute_force(spark, max_embedded):
    rng = random.Random(1)
    positions = [LOWEST, *sorted(rng.sample(range(10**12), 1500)), HIGHEST]
    values = [
        rng.choice([None, index, index - 40]) if index else 0
        for index in range(len(positions))
    ]
    df = spark.createDataFrame(pa.table({"seq": positions, "value": values}))
    with temporary_settings(spark, {MAX_EMBEDDED_SETTING: max_embedded}):
        result_df = with_preceding_maxima(
            df, ["seq"], {"top": F.col("value"), "never": F.lit(None).cast("bigint")}
        )
    maxima = [
        max((value for value in values[:i] if value is not None), default=None)
        for i in range(len(values))
    ]
    assert_rows_equal(
        result_df, [(*row, None) for row in zip(positions, values, maxima, strict=True)]
    )
