"""Tests that SQL jobs can call user-defined functions registered with Spark."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from gaugeline.functions.sql import query_views
from gaugeline.streaming.sql import query_readings
from tests import made_up
from tests.comparison import assert_rows_equal

READINGS = made_up.make_readings(
    [("north-1", 1, 10.0), ("north-2", 2, 30.0), ("north-1", 3, 20.0)]
)


def test_scalar_udf_and_udtf_in_streaming_query(spark, new_job, tmp_path):
    @F.pandas_udf("double")
    def to_metres(levels: pd.Series) -> pd.Series:
        return levels / 100

    @F.udtf(returnType="part string")
    class SplitParts:
        def eval(self, text):
            yield from ((part,) for part in text.split("-"))

    spark.udf.register("in_metres", to_metres)
    spark.udtf.register("parts", SplitParts)
    statement = """
        SELECT upper_case(part) AS part, max(in_metres(vc)) AS peak FROM reading_feed, LATERAL parts(id) GROUP BY 1
    """
    query_readings(
        new_job(),
        made_up.deliver(READINGS, tmp_path / "feed"),
        statement,
        keys=["part"],
    )
    assert_rows_equal(
        new_job().read("result"), [("NORTH", 0.3), ("1", 0.2), ("2", 0.3)]
    )


def test_aggregate_udf_in_batch_query(spark):
    @F.pandas_udf("double")
    def compute_range(levels: pd.Series) -> float:
        return levels.max() - levels.min()

    spark.udf.register("swing", compute_range)
    ranges_df = query_views(
        {"levels": spark.createDataFrame(READINGS)},
        "SELECT id, swing(vc) FROM levels GROUP BY id",
    )
    assert_rows_equal(ranges_df, [("north-1", 10.0), ("north-2", 0.0)])
