"""Stream-stream and stream-static join jobs.

When joining readings and tags, lines that arrive behind the job's clock are routed to the ``late`` output.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gaugeline import schemas
from gaugeline.functions.numbers import floor_to
from gaugeline.functions.sql import query_views
from gaugeline.functions.times import HOUR
from gaugeline.operators import parsing
from gaugeline.operators.joins import JoinSides, interval_join, lookup_join, window_join
from gaugeline.operators.lateness import with_joint_progress
from gaugeline.sources.feeds import FeedSource
from gaugeline.sources.tables import TableSource, read_source
from gaugeline.streaming.batch import Batch
from gaugeline.streaming.ingest import open_readings_stream
from gaugeline.streaming.job import Job
from gaugeline.streaming.two_feeds import filter_by_feed, run_aligned_feeds

JoinFunction = Callable[..., DataFrame]

ENRICHED_SCORES_SQL = """
SELECT id, name, age, cout, score, vc, people_feed.arrived_at AS pt
FROM people_feed JOIN stored_sensors USING (id) JOIN score_feed USING (id, part)
"""


def join_tags_by_window(
    job: Job, lines: FeedSource, tags: FeedSource, size_s: int = 10
) -> StreamingQuery:
    """Join readings and tags by sensor and tumbling event-time window. Outputs: ``pairs``, ``rejects``.

    A window closes once both feeds have reached its end. Later lines for that window are dropped.
    """
    last_second = floor_to(F.col("ts"), size_s) + (size_s - 1)
    return _join_tags(
        job, lines, tags, partial(window_join, size_s=size_s), last_second, last_second
    )


def join_tags_by_interval(
    job: Job, lines: FeedSource, tags: FeedSource, before_s: int = 5, after_s: int = 5
) -> StreamingQuery:
    """Join each reading to its sensor's tags within an event-time interval. Outputs: ``pairs``, ``rejects``.

    There is no allowed lateness: a line is dropped if both feeds are already past its event time.
    """
    join_fn = partial(interval_join, before_s=before_s, after_s=after_s)
    return _join_tags(
        job, lines, tags, join_fn, F.col("ts"), F.col("ts") + max(before_s, after_s)
    )


def enrich_scores(
    job: Job,
    people: FeedSource,
    scores: FeedSource,
    sensors: TableSource,
    parts: int = 16,
) -> StreamingQuery:
    """Join people and scores on id without a time bound, and add the sensor's stored level. Output: ``pairs``.

    Both feeds stay in Spark's join state indefinitely, and any id may become a hot key. Scores are therefore salted into
    ``parts`` buckets, and the smaller people feed is replicated to each. The bucket count is fixed on the first run.
    """
    parts = job.settled("parts", lambda: parts)
    # Salt randomly: scores have no unique column, and exact duplicates must spread too. The seed makes rescans repeatable.
    random_salt = (F.rand(seed=1) * parts).cast("int")
    all_salts = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    views = {
        "people_feed": job.open(people, schemas.PEOPLE, "people").withColumn(
            "part", all_salts
        ),
        "score_feed": job.open(scores, schemas.SCORES, "scores").withColumn(
            "part", random_salt
        ),
        "stored_sensors": read_source(job.spark, sensors).to(
            StructType.fromDDL(schemas.SENSORS)
        ),
    }
    return job.deliver(query_views(views, ENRICHED_SCORES_SQL), "pairs")


def enrich_readings(
    job: Job, readings: FeedSource, sensors: TableSource
) -> StreamingQuery:
    """Add each sensor's ``stored_vc`` from a static lookup table. Output: ``readings``."""
    return job.deliver(
        lookup_join(
            open_readings_stream(job, readings), _load_stored_levels(job, sensors)
        ),
        "readings",
    )


def enrich_readings_live(
    job: Job, readings: FeedSource, sensors: TableSource, max_age: timedelta = HOUR
) -> StreamingQuery:
    """Add each sensor's ``stored_vc`` from a lookup table that is updated externally. Output: ``readings``.

    A snapshot of the table is stored in the job's state and refreshed once it is ``max_age`` old. Updates take effect
    without a restart, a database is scanned only once per refresh, and source files can safely be rewritten.
    """
    snapshot = job.state_table("sensors")
    refreshed_at: float | None = None

    def process_batch(batch: Batch) -> None:
        nonlocal refreshed_at
        now = time.monotonic()
        is_stale = refreshed_at is None or now - refreshed_at >= max_age.total_seconds()
        if is_stale and snapshot.replace(
            _load_stored_levels(job, sensors), batch.number
        ):
            refreshed_at = now
        batch.append("readings", lookup_join(batch.rows, snapshot.read()))

    return job.run(open_readings_stream(job, readings), process_batch)


def _load_stored_levels(job: Job, sensors: TableSource) -> DataFrame:
    return read_source(job.spark, sensors).select("id", F.col("vc").alias("stored_vc"))


def _join_tags(
    job: Job,
    lines: FeedSource,
    tags: FeedSource,
    join_fn: JoinFunction,
    accept_until: Column,
    retain_until: Column,
) -> StreamingQuery:
    """Join readings and tags, accepting and retaining each line until the feeds' joint watermark passes the given bounds."""

    def process_batch(batch: Batch, df: DataFrame) -> None:
        on_time_df = batch.divert_late(df, F.col("arrived_at"))
        watermarked_df = with_joint_progress(
            on_time_df, ["reading", "tag"], memory=batch.memory("progress")
        )
        accepted_df = watermarked_df.filter(
            F.col("joint_ts").isNull() | (F.col("joint_ts") <= accept_until)
        ).drop("joint_ts")
        buffered_df = batch.with_held("partners", accepted_df)
        is_new = ~batch.had_passed(F.col("arrived_at"))
        # Skewed buckets are detectable before the watermark filter, so skew detection need not compute the watermark.
        candidates_df = batch.with_held("partners", on_time_df)
        batch.append(
            "pairs",
            join_fn(
                *_split_join_sides(buffered_df),
                is_new=is_new,
                like=_split_join_sides(candidates_df),
            ),
        )
        if not batch.clock.ended:
            watermark = watermarked_df.agg(F.max("joint_ts")).scalar()
            batch.hold(
                "partners",
                buffered_df.filter(retain_until >= F.coalesce(watermark, retain_until)),
            )

    feeds = {
        "reading": (lines, parsing.TIMED_READING.parse),
        "tag": (tags, parsing.TIMED_TAG.parse),
    }
    return run_aligned_feeds(job, feeds, process_batch)


def _split_join_sides(df: DataFrame) -> JoinSides:
    return filter_by_feed(df, "reading"), filter_by_feed(df, "tag")
