"""Streaming sources (feeds). Each provides a streaming DataFrame with the schema declared by the job."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeline.folders import AtomicDirectory

StartPosition = Literal["earliest", "latest"]

# By default Spark ignores files over a week older than the newest one, which could skip backfilled files.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "1000000d"}

_MAX_TOPIC_PARTITIONS = 2**16
_START_POSITION_FILE = "start.json"


class Feed(Protocol):
    @property
    def is_throttled(self) -> bool:
        """Whether the feed is rate limited, so a batch may not consume all available rows."""

    @property
    def has_bounded_batches(self) -> bool:
        """Whether batches are limited by bytes or records. A file count limit does not bound batch size."""

    def stream(
        self, spark: SparkSession, schema: str, state_dir: AtomicDirectory
    ) -> DataFrame:
        """Return the feed as a streaming DataFrame. ``state_dir`` stores state that must survive restarts."""

    def size(self, spark: SparkSession) -> int | None:
        """Return the feed's current size in bytes, or None if it cannot be determined without a scan."""


@dataclass(frozen=True)
class FolderFeed:
    """A directory of incoming Parquet files. Older rows must arrive first, but order within a batch is arbitrary.

    Attributes:
        path: Path to the directory or to a single file.
        start: Starting position for the first run: at the ``earliest`` row or after the ``latest`` existing row.
        max_files_per_batch: Maximum files per batch. With no limit set, the backlog is processed as one batch.
        max_bytes_per_batch: Maximum bytes per batch, as an alternative to the file limit.
    """

    path: str
    start: StartPosition = "earliest"
    max_files_per_batch: int | None = None
    max_bytes_per_batch: int | None = None

    @property
    def is_throttled(self) -> bool:
        return self.max_files_per_batch is not None or self.has_bounded_batches

    @property
    def has_bounded_batches(self) -> bool:
        return self.max_bytes_per_batch is not None

    def stream(
        self, spark: SparkSession, schema: str, state_dir: AtomicDirectory
    ) -> DataFrame:
        if self.start not in ("earliest", "latest"):
            raise ValueError(
                f"A feed starts at 'earliest' or 'latest', not at {self.start!r}"
            )
        limits = {
            "maxFilesPerTrigger": self.max_files_per_batch,
            "maxBytesPerTrigger": self.max_bytes_per_batch,
        }
        options = UNLIMITED_FILE_AGE_OPTIONS | {
            name: limit for name, limit in limits.items() if limit is not None
        }
        df = (
            spark.readStream.schema(schema)
            .options(**options)
            .parquet(self.path, recursiveFileLookup=True)
        )
        start_after_seq = self._start_position(spark, state_dir)
        return (
            df if start_after_seq is None else df.filter(F.col("seq") > start_after_seq)
        )

    def size(self, spark: SparkSession) -> int | None:
        directory = AtomicDirectory(spark, self.path)
        return directory.size() if directory.exists() else None

    def _start_position(
        self, spark: SparkSession, state_dir: AtomicDirectory
    ) -> int | None:
        """Return the last ``seq`` to skip, if any. It is persisted on the first run and reused on restarts."""
        if self.start == "latest" and not state_dir.exists():
            existing_df = spark.read.schema("seq bigint").parquet(
                self.path, recursiveFileLookup=True
            )
            state_dir.write_json(
                _START_POSITION_FILE, existing_df.agg(F.max("seq")).first()[0]
            )
        state_dir.create()
        return (
            state_dir.read_json(_START_POSITION_FILE)
            if state_dir.exists(_START_POSITION_FILE)
            else None
        )


@dataclass(frozen=True)
class KafkaFeed:
    """A Kafka topic. Requires Spark's Kafka connector on the cluster.

    ``start`` applies only to the first run; later runs resume from the job's checkpoint.
    Ordering is guaranteed only within a partition, so the topic should be partitioned by sensor. For jobs
    that depend on ordering across sensors, first pass the feed through
    :func:`~gaugeline.streaming.landing.land_in_arrival_order`.
    """

    servers: str
    topic: str
    start: StartPosition = "earliest"
    max_records_per_batch: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def is_throttled(self) -> bool:
        return self.has_bounded_batches

    @property
    def has_bounded_batches(self) -> bool:
        return "maxOffsetsPerTrigger" in self.reader_options()

    def reader_options(self) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": self.start,
        }
        if self.max_records_per_batch is not None:
            options["maxOffsetsPerTrigger"] = str(self.max_records_per_batch)
        return {**options, **self.options}

    def stream(
        self, spark: SparkSession, schema: str, state_dir: AtomicDirectory
    ) -> DataFrame:
        return decode_records(
            spark.readStream.format("kafka").options(**self.reader_options()).load(),
            schema,
        )

    def size(self, spark: SparkSession) -> None:
        return None


FeedSource = str | Feed


def as_feed(source: FeedSource) -> Feed:
    """Return ``source`` as a feed, treating a string as the path to a Parquet directory."""
    return FolderFeed(source) if isinstance(source, str) else source


def decode_records(records_df: DataFrame, schema: str) -> DataFrame:
    """Decode Kafka records into feed rows, ignoring record keys.

    ``seq`` follows the offset, the only ordering Kafka provides, and ``arrived_at`` is the
    record timestamp. The value is returned as ``line``, or parsed as CSV for a typed schema.
    """
    feed_schema = StructType.fromDDL(schema)
    payload_schema = StructType(
        [column for column in feed_schema if column.name not in ("seq", "arrived_at")]
    )
    text = F.col("value").cast("string")
    payload = (
        F.struct(text.alias("line"))
        if payload_schema.names == ["line"]
        else F.from_csv(text, payload_schema.toDDL())
    )
    seq = F.col("offset") * _MAX_TOPIC_PARTITIONS + F.col("partition")
    df = records_df.select(
        seq.alias("seq"),
        F.col("timestamp").alias("arrived_at"),
        F.inline(F.array(payload)),
    )
    return df.select(*feed_schema.names)
