"""Run a custom per-key Spark ``StatefulProcessor`` as a job with side outputs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from gaugeline.functions.times import HOUR, SECOND
from gaugeline.operators.routing import band_of
from gaugeline.sources.feeds import FeedSource
from gaugeline.streaming import digest
from gaugeline.streaming.batch import Batch
from gaugeline.streaming.ingest import open_readings_stream
from gaugeline.streaming.job import Job


def run_keyed_processor(
    job: Job,
    stream: DataFrame,
    processor: StatefulProcessor,
    output_schema: str,
    routes: Sequence[str],
    *,
    key: str = "id",
    condense: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
) -> StreamingQuery:
    """Apply ``processor`` to each key's rows, with state TTL and processing-time timers.

    Within a batch, all rows for a key go to a single task, in no guaranteed order. To bound the load on that task,
    either the feed must limit its batch size or ``condense`` must pre-aggregate the rows before the shuffle.

    Args:
        job: The job that opened ``stream``.
        stream: The input stream.
        processor: The stateful processor. It receives and yields pandas DataFrames. Its output must match
            ``output_schema``, with a ``route`` column naming each row's destination output.
        output_schema: Schema of the processor's output.
        routes: Names of all outputs.
        key: The grouping column. Each value has its own state.
        condense: Pre-aggregates a chunk into fewer rows with the same schema and the same effect on the processor.
    """
    if condense is not None:
        stream = stream.mapInPandas(lambda chunks: map(condense, chunks), stream.schema)
    elif not job.has_bounded_batches:
        raise ValueError(
            "Limit the batches' size or condense their rows, or a hot key would flood one task"
        )

    def process_batch(batch: Batch) -> None:
        invalid_row = batch.rows.where(
            ~F.col("route").isin(*routes).eqNullSafe(True)
        ).first()
        if invalid_row is not None:
            raise ValueError(
                f"The processor yielded the unknown route {invalid_row.route!r}"
            )
        for route in routes:
            batch.append(route, batch.rows.where(F.col("route") == route).drop("route"))

    result_df = stream.groupBy(key).transformWithStateInPandas(
        processor, output_schema, "Update", "ProcessingTime"
    )
    return job.run_stateful(result_df, process_batch)


def digest_sensors(
    job: Job,
    readings: FeedSource,
    patience: timedelta = 30 * SECOND,
    expiry: timedelta = 24 * HOUR,
) -> StreamingQuery:
    """Run the example processor, which maintains a summary per sensor. Outputs: ``digest``, ``quiet``."""
    cloudpickle.register_pickle_by_value(digest)
    derived_columns = {"band": band_of(F.col("vc")), "n": F.lit(1).cast("bigint")}
    stream = (
        open_readings_stream(job, readings)
        .withColumns(derived_columns)
        .drop("arrived_at", "ts")
    )
    processor = digest.SensorDigest(patience, expiry)
    return run_keyed_processor(
        job,
        stream,
        processor,
        processor.SCHEMA,
        processor.ROUTES,
        condense=digest.condense,
    )
