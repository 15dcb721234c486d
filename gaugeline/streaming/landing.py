"""Land raw input as a feed of sequence-numbered lines that downstream jobs can read from a directory."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeline import schemas
from gaugeline.plans import folds
from gaugeline.plans.timeline import with_running_aggregates
from gaugeline.sources.feeds import UNLIMITED_FILE_AGE_OPTIONS, FeedSource
from gaugeline.streaming.batch import Batch
from gaugeline.streaming.job import Job

_FILE_BLOCK_COLUMNS = ["file_modification_time", "file_path", "file_block_start"]


def land_text_files(
    job: Job, files: str, max_files_per_batch: int | None = None
) -> StreamingQuery:
    """Ingest text files, adding ``seq`` and ``arrived_at`` to each line. Output: ``lines``.

    Lines are numbered from 1 by file modification time, path and position in the file. Only the per-block line
    counts are sorted; a line's ``seq`` is its block's offset plus its position within the block.
    """
    reader = job.spark.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS)
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    stream = reader.text(files, recursiveFileLookup=True).select(
        F.current_timestamp().alias("arrived_at"),
        "value",
        *(f"_metadata.{name}" for name in _FILE_BLOCK_COLUMNS),
    )

    def process_batch(batch: Batch) -> None:
        lines_df = batch.rows.withColumn("row_no", F.monotonically_increasing_id())
        blocks_df = lines_df.groupBy(*_FILE_BLOCK_COLUMNS).agg(
            F.count("*").alias("n"), F.min("row_no").alias("first_row_no")
        )
        block_rank = F.row_number().over(
            Window.partitionBy(_FILE_BLOCK_COLUMNS[0]).orderBy(*_FILE_BLOCK_COLUMNS[1:])
        )
        offset_aggs = {"earlier_lines": folds.total(F.col("n")).before()}
        ranked_df = batch.reuse(blocks_df.withColumn("turn", block_rank))
        offsets_df = with_running_aggregates(
            ranked_df,
            [],
            [_FILE_BLOCK_COLUMNS[0], "turn"],
            offset_aggs,
            memory=batch.memory("count"),
        )
        seq = (
            F.coalesce("earlier_lines", F.lit(0))
            + F.col("row_no")
            - F.col("first_row_no")
            + 1
        )
        numbered_df = lines_df.join(offsets_df, _FILE_BLOCK_COLUMNS).select(
            seq.alias("seq"), "arrived_at", F.col("value").alias("line")
        )
        batch.append("lines", numbered_df)

    return job.run(stream, process_batch)


def land_in_arrival_order(job: Job, lines: FeedSource) -> StreamingQuery:
    """Number a feed's lines from 1 by arrival time, merging a topic's partitions into one sequence. Output: ``lines``."""

    def process_batch(batch: Batch) -> None:
        numbered_df = with_running_aggregates(
            batch.rows,
            [],
            ["arrived_at", "seq"],
            {"n": folds.count()},
            memory=batch.memory("count"),
        )
        batch.append(
            "lines", numbered_df.select(F.col("n").alias("seq"), "arrived_at", "line")
        )

    return job.run(job.open(lines, schemas.LINES), process_batch)
