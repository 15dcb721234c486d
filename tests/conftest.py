from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from gaugeline.plans.segments import MIN_HOT_ROWS_SETTING
from gaugeline.session import build_session, temporary_settings
from gaugeline.streaming.job import Job
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Daylight saving and a half-hour offset expose any result that depends on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Dderby.system.home={base_dir}",
        "spark.buffer.pageSize": "1m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("gaugeline-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the ``sf0.001``, ``sf0.01`` and ``sf0.1`` datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def made_up_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of synthetic tables, each shuffled across several files."""
    data_dir = tmp_path_factory.mktemp("made-up")
    made_up.write_shuffled(data_dir)
    return str(data_dir)


@pytest.fixture
def tiny_hot_keys(spark: SparkSession) -> Iterator[None]:
    """Lower the hot-key threshold so that small inputs exercise the query plans used for very large ones."""
    with temporary_settings(spark, {MIN_HOT_ROWS_SETTING: "4"}):
        yield


@pytest.fixture
def new_job(spark: SparkSession, tmp_path: Path) -> Callable[..., Job]:
    """Return a job factory. Jobs with the same name share output and state paths, which simulates a restart."""

    def make_job(name: str = "job", **options: object) -> Job:
        return Job(
            spark,
            str(tmp_path / name / "output"),
            str(tmp_path / name / "state"),
            **options,
        )

    return make_job
