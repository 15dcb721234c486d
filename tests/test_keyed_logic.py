"""Tests for custom keyed stateful processing: state recovery, TTL, timers and side outputs."""

from __future__ import annotations

import time

import pandas as pd
import pytest
from pyspark.sql.streaming import StatefulProcessor

from gaugeline import schemas
from gaugeline.functions.times import HOUR, SECOND
from gaugeline.sources.feeds import FolderFeed
from gaugeline.streaming.keyed_logic import digest_sensors, run_keyed_processor
from tests import made_up
from tests.comparison import assert_rows_equal


@pytest.mark.parametrize(
    ("expiry", "second_digest"),
    [(HOUR, (3, 40.0, 7.0, "low")), (SECOND, (1, 7.0, None, "low"))],
)
def test_state_persists_across_restarts_until_expiry(
    new_job, tmp_path, expiry, second_digest
):
    for first_seq, rows in (
        (1, [("a", 0, 40.0), ("a", 0, 5.0)]),
        (3, [("a", 0, 7.0), ("from the backlog", 0, 1.0)]),
    ):
        feed = made_up.deliver(
            made_up.make_readings(rows, first_seq), tmp_path / "feed"
        )
        digest_sensors(new_job(), feed, patience=HOUR, expiry=expiry)
        time.sleep(1)
    digests_df = (
        new_job()
        .read("digest")
        .where("id = 'a'")
        .select("n", "top1", "top2", "usual_band")
    )
    assert_rows_equal(digests_df, [(2, 40.0, 5.0, "high"), second_digest])
    assert new_job().read("quiet").isEmpty()


def test_timeout_fires_once_and_only_for_inactive_sensor(new_job, tmp_path):
    for batch_index, sensors in enumerate(
        [["steady", "stops"], ["steady"], ["steady"]]
    ):
        readings = made_up.make_readings(
            [(sensor, batch_index, 1.0) for sensor in sensors], first=10 * batch_index
        )
        digest_sensors(
            new_job(), made_up.deliver(readings, tmp_path / "feed"), patience=SECOND / 2
        )
        time.sleep(0.5)
    assert_rows_equal(
        new_job().read("quiet").select("id", "last_vc", "n"), [("stops", 1.0, 1)]
    )


def test_custom_processor_requires_bounded_batches_and_writes_side_outputs(
    new_job, tmp_path
):
    class RunningMaxProcessor(StatefulProcessor):
        def init(self, handle):
            self.best = handle.getValueState("best", "vc double")

        def handleInputRows(self, key, rows, timerValues):
            sorted_pdf = pd.concat(rows).sort_values("seq")
            (prev_max,) = self.best.get() or (0.0,)
            is_new_max = sorted_pdf["vc"] > sorted_pdf["vc"].cummax().shift(
                fill_value=prev_max
            ).clip(lower=prev_max)
            self.best.update((max(prev_max, float(sorted_pdf["vc"].max())),))
            yield pd.DataFrame(
                {
                    "route": is_new_max.map({True: "record", False: "other"}),
                    "seq": sorted_pdf["seq"],
                }
            )

    def run_processor(feed):
        job = new_job()
        run_keyed_processor(
            job,
            job.open(feed, schemas.READINGS),
            RunningMaxProcessor(),
            "route string, seq long",
            ["record", "other"],
        )

    feed_dir = made_up.deliver(
        made_up.make_readings([("a", 1, 5.0), ("a", 2, 4.0), ("b", 3, 1.0)]),
        tmp_path / "feed",
    )
    for unbounded_feed in (feed_dir, FolderFeed(feed_dir, max_files_per_batch=1)):
        with pytest.raises(ValueError, match="flood one task"):
            run_processor(unbounded_feed)
    run_processor(FolderFeed(feed_dir, max_bytes_per_batch=2**20))
    assert_rows_equal(new_job().read("record"), [(1,), (3,)])
    assert_rows_equal(new_job().read("other"), [(2,)])
