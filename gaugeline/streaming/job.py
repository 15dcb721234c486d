"""Output location, checkpoint state and trigger configuration for a streaming job."""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping
from datetime import UTC, datetime, timedelta
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeline.folders import AtomicDirectory
from gaugeline.functions.times import SECOND, format_interval, to_micros
from gaugeline.plans.frames import force_evaluation, union_all
from gaugeline.session import JSON_SETTINGS, temporary_settings, get_unset_defaults
from gaugeline.sinks.base import MergeSpec, Sink
from gaugeline.sinks.parquet import ParquetTable
from gaugeline.sources.feeds import FeedSource, as_feed
from gaugeline.streaming.batch import FEED, Batch
from gaugeline.streaming.clock import ClockLog
from gaugeline.streaming.outputs import Outputs

BatchHandler = Callable[[Batch], None]

# Defaults that apply only to the streaming query. Values set on the session take precedence.
_QUERY_SETTINGS = {
    # Cached data lives for one batch, so skip compression and let AQE size its partitions.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Most state never expires, so store it on disk in RocksDB and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Unlike Spark's default timestamp encoding, this supports pushing time range filters down to state scans.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    **JSON_SETTINGS,
}
_LIVE_CLOCK_SLACK = 5 * SECOND
_HEARTBEAT = "heartbeat"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_INPUT_BYTES_PER_PARTITION = 2**20

# A query copies the session config on startup, so jobs that share a session must start one at a time.
_QUERY_START_LOCK = threading.Lock()


class Job:
    """Storage locations and trigger for a streaming job. Reuse the same locations to resume it.

    Batch numbers start at 1; batch 0 is reserved for a table's seed data.

    Args:
        spark: The Spark session.
        output: Output directory, containing one table per named output.
        state: Checkpoint state directory. Like ``output``, it must be on shared storage.
        interval: Trigger interval for a long-running job. If omitted, the job processes the available data
            and stops, and the call that starts it blocks until then.
        input_ends: Treat the available data as the complete input, so open windows are flushed.
        max_delay: Maximum delay between a row arriving and becoming readable. If set, wall-clock time
            advances an idle feed's clock; otherwise results wait for the feed's next row.
        clock_slack: How far out of order arrival times may be across batches. Results that can be emitted only
            once are delayed by this long, and rows that exceed it go to the ``late`` output. Defaults to
            ``max_delay`` if set, or else to five seconds for a long-running job. Other jobs assume no bound
            and buffer such results until the input ends.
        fit_partitions: Use fewer state partitions than the session setting if the total input is small. The
            checkpoint fixes the partition count, so this requires ``input_ends``.
        sinks: Sink overrides, keyed by output name.
        retries: Maximum number of retries for a failed write before the job fails.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        state: str,
        *,
        interval: timedelta | None = None,
        input_ends: bool = False,
        max_delay: timedelta | None = None,
        clock_slack: timedelta | None = None,
        fit_partitions: bool = False,
        sinks: Mapping[str, Sink] | None = None,
        retries: int = 3,
    ) -> None:
        if input_ends and interval is not None:
            raise ValueError("A job that keeps running has no end of input")
        if fit_partitions and not input_ends:
            raise ValueError("Partitions can be fitted only to an input that ends")
        if clock_slack is None:
            clock_slack = (
                _LIVE_CLOCK_SLACK
                if max_delay is None and interval is not None
                else max_delay
            )
        self.spark = spark
        self._interval = interval
        self._input_ends = input_ends
        self._fit_partitions = fit_partitions
        self._max_delay = max_delay
        self._clock_slack = clock_slack
        self._is_throttled = False
        self.has_bounded_batches = True
        self._input_bytes: list[int | None] = []

        output_dir = AtomicDirectory(spark, output)
        self._state = AtomicDirectory(spark, state)
        if output_dir.names() and not self._state.names():
            raise ValueError(
                f"{output} holds results, but {state} has no restart state that belongs to them"
            )
        self._outputs = Outputs(spark, output_dir, self._state, sinks or {}, retries)
        self._clocks = ClockLog(AtomicDirectory(spark, self._state.path_of("clock")))

    def open(self, source: FeedSource, schema: str, name: str = "input") -> DataFrame:
        """Open a feed or a Parquet directory path as a stream with the given schema."""
        feed = as_feed(source)
        self._is_throttled |= feed.is_throttled
        self.has_bounded_batches &= feed.has_bounded_batches
        self._input_bytes.append(
            feed.size(self.spark) if self._fit_partitions else None
        )
        return feed.stream(
            self.spark,
            schema,
            AtomicDirectory(self.spark, self._state.path_of(f"feeds/{name}")),
        )

    def read(self, output: str) -> DataFrame:
        """Read the current contents of an output stored in the output directory."""
        return self._outputs.table(output).read()

    def state_table(self, name: str) -> ParquetTable:
        """Return a table stored with the job's checkpoint state."""
        return self._outputs.state_table(name)

    def settled(self, name: str, value_factory: Callable[[], Any]) -> Any:
        """Return a JSON value that is computed on the job's first run and persisted across restarts."""
        return self._state.settled(f"{name}.json", value_factory)

    def stage(self, name: str) -> tuple[Job, AtomicDirectory]:
        """Return an upstream staging job with the same trigger, and the directory of its ``name`` output."""
        stage_path = self._state.path_of(f"stages/{name}")
        trigger = {
            "interval": self._interval,
            "input_ends": self._input_ends,
            "fit_partitions": self._fit_partitions,
        }
        staging_job = Job(
            self.spark, f"{stage_path}/output", f"{stage_path}/state", **trigger
        )
        return staging_job, AtomicDirectory(self.spark, f"{stage_path}/output/{name}")

    def seed(self, output: str, df: DataFrame, merge_spec: MergeSpec) -> None:
        """Write the initial rows of a keyed output, unless it has already been written to."""
        self._outputs.write(output, df, 0, merge_spec)

    def deliver(
        self, stream: DataFrame, output: str, merge_spec: MergeSpec | None = None
    ) -> StreamingQuery:
        """Append a streaming query's new rows to an output, or upsert its updated rows if ``merge_spec`` is given."""
        return self._deliver(
            stream, output, merge_spec, "update" if merge_spec else "append"
        )

    def deliver_updates(self, stream: DataFrame, output: str) -> StreamingQuery:
        """Append every updated row of a streaming aggregation to an output."""
        return self._deliver(stream, output, None, "update")

    def run(self, stream: DataFrame, handler: BatchHandler) -> StreamingQuery:
        """Call ``handler`` on each micro-batch of a stream with no stateful operators."""

        def on_batch(df: DataFrame, batch_number: int) -> None:
            with Batch(df, batch_number, self._outputs) as batch:
                handler(batch)

        return self._start(stream, on_batch)

    def run_stateful(
        self, stream: DataFrame, handler: BatchHandler, output_mode: str = "update"
    ) -> StreamingQuery:
        """Call ``handler`` on each micro-batch of a stateful query, caching its rows so they are computed once."""

        def on_batch(df: DataFrame, batch_number: int) -> None:
            with Batch(df, batch_number, self._outputs) as batch:
                batch.reuse(df)
                handler(batch)

        return self._start(stream, on_batch, output_mode)

    def run_clocked(
        self,
        feeds: Mapping[str, DataFrame],
        handler: BatchHandler,
        preprocess: Callable[[DataFrame], DataFrame] | None = None,
    ) -> StreamingQuery:
        """Like :meth:`run`, but over the union of ``feeds``, with a feed name on each row and a clock on each batch.

        If ``preprocess`` is given, its cached result replaces the batch's rows, so the clock and ``handler`` share
        one scan of the feeds. It must preserve every row and the ``feed`` and ``arrived_at`` columns.
        """
        # Spark only triggers a batch when a source has new data, which this source always has. Its single row records
        # when the batch was planned, so a batch replayed after downtime does not count the time elapsed since.
        heartbeat_df = self.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )
        # An availableNow run polls for input only once, at startup.
        polled_at = F.least(
            F.current_timestamp(),
            F.lit(datetime.now(UTC) if self._interval is None else None),
        )
        inputs = {
            **feeds,
            _HEARTBEAT: heartbeat_df.select(polled_at.alias("arrived_at")),
        }
        stream = union_all(
            df.withColumn(FEED, F.lit(name)) for name, df in inputs.items()
        )

        def on_batch(df: DataFrame, batch_number: int, ended: bool) -> None:
            with Batch(df, batch_number, self._outputs) as batch:
                if preprocess:
                    # Skip preprocessing a batch with only the heartbeat partition, unless it advances the clock.
                    if df.rdd.getNumPartitions() == 1 and not self._set_clock(
                        batch, list(feeds), ended
                    ):
                        return
                    batch.rows = batch.reuse(preprocess(df))
                if self._set_clock(batch, list(feeds), ended):
                    handler(batch)

        # Only an unthrottled first run is guaranteed to read all input in one batch. Any other run
        # drains the input first and then runs one final batch.
        if not self._input_ends or self._is_throttled or self._state.exists("query"):
            query = self._start(stream, partial(on_batch, ended=False))
        if self._input_ends:
            query = self._start(stream, partial(on_batch, ended=True))
        return query

    def _deliver(
        self,
        stream: DataFrame,
        output: str,
        merge_spec: MergeSpec | None,
        output_mode: str,
    ) -> StreamingQuery:
        def on_batch(df: DataFrame, batch_number: int) -> None:
            if not self._outputs.write(output, df, batch_number, merge_spec):
                # Spark commits its state store as rows are consumed, so a replayed batch must still be evaluated.
                force_evaluation(df)

        return self._start(stream, on_batch, output_mode)

    def _start(
        self,
        stream: DataFrame,
        on_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        def process_batch(df: DataFrame, batch_id: int) -> None:
            on_batch(df, batch_id + 1)
            self._outputs.check_sink_names()

        checkpoint = self._state.path_of("query")
        writer = (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", checkpoint)
            .foreachBatch(process_batch)
        )
        settings = get_unset_defaults(self.spark, _QUERY_SETTINGS) | {
            _SHUFFLE_PARTITIONS_KEY: str(self._partitions())
        }
        if output_mode == "update" and self._interval is None:
            # No-data batches would only evict old state or, with timers, prevent the query from terminating.
            settings["spark.sql.streaming.noDataMicroBatches.enabled"] = "false"
        with _QUERY_START_LOCK, temporary_settings(self.spark, settings):
            if self._interval is not None:
                return writer.trigger(
                    processingTime=format_interval(self._interval)
                ).start()
            query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query

    def _partitions(self) -> int:
        """Return the session's shuffle partition count, reduced if the total input is known to be small.

        Each partition of a stateful query has its own state store, and AQE cannot coalesce them.
        """
        configured = int(self.spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
        if not self._input_bytes or None in self._input_bytes:
            return configured
        estimated = sum(self._input_bytes) // _INPUT_BYTES_PER_PARTITION
        return min(
            configured, max(estimated, self.spark.sparkContext.defaultParallelism)
        )

    def _set_clock(self, batch: Batch, feed_names: list[str], ended: bool) -> bool:
        """Set the batch's clock. Return False if the batch is empty and the clock has not advanced."""
        previous = self._clocks.before(batch.number)
        clock = self._clocks.at(batch.number)
        if clock is None:
            arrivals, earliest = _get_arrival_bounds(batch.rows, feed_names)
            polled_at = arrivals.pop(_HEARTBEAT)
            if previous.ended and earliest is not None:
                raise ValueError(
                    "More rows came after the input was declared to end; start a job with new locations"
                )
            idle_until = (
                None
                if self._max_delay is None or polled_at is None
                else polled_at - to_micros(self._max_delay)
            )
            slack = None if self._clock_slack is None else to_micros(self._clock_slack)
            clock = previous.advanced(
                arrivals,
                slack=slack,
                quiet_until=idle_until,
                ended=ended or previous.ended,
            )
            if earliest is None and (clock.now, clock.latest, clock.ended) == (
                previous.now,
                previous.latest,
                previous.ended,
            ):
                return False
            latest = max(
                (arrival for arrival in arrivals.values() if arrival is not None),
                default=None,
            )
            clock = clock.with_batch(previous, batch.number, earliest, latest)
            self._clocks.record(batch.number, clock)
        batch.previous_clock, batch.clock = previous, clock
        batch.rows = batch.rows.filter(F.col(FEED) != _HEARTBEAT)
        return True


def _get_arrival_bounds(
    df: DataFrame, feed_names: list[str]
) -> tuple[dict[str, int | None], int | None]:
    """Return the latest arrival time of each feed and the heartbeat, and the earliest across the feeds."""

    def arrival_micros(*names: str) -> Column:
        return F.when(F.col(FEED).isin(*names), F.unix_micros("arrived_at"))

    names = [*feed_names, _HEARTBEAT]
    *latest, earliest = df.agg(
        *(F.max(arrival_micros(name)) for name in names),
        F.min(arrival_micros(*feed_names)),
    ).first()
    return dict(zip(names, latest, strict=True)), earliest
