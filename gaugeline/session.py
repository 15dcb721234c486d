"""SparkSession setup, temporary config overrides and scratch space on the cluster's shared storage."""

from __future__ import annotations

import io
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from gaugeline.folders import AtomicDirectory

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Keep the last value of a duplicate JSON key. By default, Spark rejects objects with duplicate keys.
JSON_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# These settings reduce micro-batch overhead without affecting results: a batch with several outputs generates
# more classes than the default codegen cache holds, isolated sessions do not share those classes, and
# capturing the Python call site of a column expression takes longer than building the expression.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Readings compress to a few bytes each, so the 1 MB default leaves cores idle on small batches.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Let Spark clean up unreferenced checkpoints in long-running jobs.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_CONTEXTS_WITH_LIBRARY: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def build_session(
    app_name: str = "gaugeline",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**JSON_SETTINGS, **SESSION_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` to the session and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``defaults`` that are not set in the session config."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="gaugeline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/gaugeline-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back. The files remain until the shared directory is cleared.

    Prefer this to :func:`materialize` in loops. A checkpoint inherits its plan's size estimate, which each
    subsequent join squares, whereas a Parquet scan uses the actual file size.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, whether or not it is installed there."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    # If the package is not a directory, it was loaded from an archive that spark-submit already distributed.
    if sc in _CONTEXTS_WITH_LIBRARY or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as zip_file:
        for module_path in sorted(package_dir.rglob("*.py")):
            zip_file.write(module_path, module_path.relative_to(package_dir.parent))
    scratch_dir = AtomicDirectory(spark, new_scratch_path(spark))
    zip_name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    scratch_dir.write_bytes(zip_name, buffer.getvalue())
    sc.addPyFile(scratch_dir.path_of(zip_name))
    _CONTEXTS_WITH_LIBRARY.add(sc)
