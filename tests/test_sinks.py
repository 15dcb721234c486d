"""Tests that Parquet and JDBC sinks provide the same write guarantees.

JDBC tests use Derby, embedded in Spark's JVM. All rows, malformed lines, failures and hosts are synthetic.
"""

from __future__ import annotations

import math
import random
import uuid

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from gaugeline import batch_jobs, schemas
from gaugeline.folders import AtomicDirectory
from gaugeline.sinks.base import MergeSpec, Rule, Sink
from gaugeline.sinks.connector import ConnectorSink, kafka_sink
from gaugeline.sinks.jdbc import JdbcSink, build_merge_statements
from gaugeline.sinks.parquet import ParquetTable, read_table, save_table
from gaugeline.sources.jdbc import JdbcTable
from gaugeline.sources.tables import ConnectorTable
from gaugeline.streaming import ingest, upserts
from tests import made_up
from tests.comparison import assert_rows_equal
from tests.crashes import delete_last_commit


def make_sensors_df(spark, *rows):
    return spark.createDataFrame(made_up.table(made_up.SENSORS_SCHEMA, rows)).coalesce(
        1
    )


def create_jdbc_table(spark, *rows, **options):
    table = JdbcTable(
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", "sensors", **options
    )
    make_sensors_df(spark, *rows).write.option(
        "createTableColumnTypes", "id VARCHAR(64)"
    ).jdbc(table.url, table.table)
    return table


@pytest.fixture(params=["folder", "database"])
def destination(request, spark, tmp_path):
    """Return an empty sink and a function that reads its contents."""
    if request.param == "folder":
        return ParquetTable(spark, str(tmp_path)), lambda: read_table(
            spark, str(tmp_path)
        )
    table = create_jdbc_table(spark)
    return JdbcSink(table, "test"), lambda: table.load(spark)


def test_append_skips_replayed_batch_but_keeps_duplicate_rows(spark, destination):
    sink, read = destination
    df = make_sensors_df(spark, ("a", 1, 1.0), ("a", 1, 1.0))
    assert [sink.append(df, batch_no) for batch_no in (1, 1, 3)] == [True, False, True]
    assert_rows_equal(read(), [("a", 1, 1.0)] * 4)


@pytest.mark.parametrize(
    ("rule", "levels"),
    [
        (Rule.KEEP, (5.0, 5.0, None)),
        (Rule.REPLACE, (2.0, 7.0, 3.0)),
        (Rule.ADD, (7.0, 12.0, None)),
        (Rule.HIGHER, (5.0, 7.0, 3.0)),
    ],
)
def test_upsert_applies_merge_rule_once_per_batch(spark, destination, rule, levels):
    sink, read = destination
    spec = MergeSpec(["id"], {"ts": Rule.KEEP, "vc": rule})
    sink.upsert(
        make_sensors_df(
            spark, ("a", 1, 5.0), ("b", None, 5.0), ("c", 1, None), ("idle", 1, 1.0)
        ),
        0,
        spec,
    )
    updates_df = make_sensors_df(
        spark, ("a", 2, 2.0), ("b", 2, 7.0), ("c", 2, 3.0), ("new", 2, 4.0)
    )
    assert [sink.upsert(updates_df, 1, spec), sink.upsert(updates_df, 1, spec)] == [
        True,
        False,
    ]
    assert_rows_equal(
        read(),
        [
            *zip("abc", (1, None, 1), levels, strict=True),
            ("idle", 1, 1.0),
            ("new", 2, 4.0),
        ],
    )


def test_deleted_key_can_be_reinserted(spark, destination):
    sink, read = destination
    deletes = [(key, None, None) for key in ("a", "b", "unknown")]
    batches = [[("a", 1, 1.0), ("b", 1, 1.0)], deletes, [("b", 3, 3.0)]]
    for batch_no, rows in enumerate(batches):
        sink.upsert(
            make_sensors_df(spark, *rows).withColumn("gone", F.isnull("ts")),
            batch_no,
            MergeSpec(["id"], deleted="gone"),
        )
    assert_rows_equal(read(), [("b", 3, 3.0)])


def test_failed_upsert_leaves_table_unchanged(spark, destination):
    sink, read = destination
    spec = MergeSpec(["id"], {"vc": Rule.ADD})
    sink.upsert(make_sensors_df(spark, ("0", 1, 1.0)), 0, spec)
    df = spark.range(0, 4, 1, 4).select(
        F.col("id").cast("string"), F.col("id").alias("ts"), F.lit(1.0).alias("vc")
    )
    with pytest.raises(PySparkException, match="lost"):
        sink.upsert(
            df.withColumn(
                "vc", F.when(F.col("ts") < 3, 1.0).otherwise(F.raise_error("lost"))
            ),
            1,
            spec,
        )
    assert_rows_equal(read(), [("0", 1, 1.0)])
    sink.upsert(df, 1, spec)
    assert_rows_equal(read().select("vc"), [(2.0,), (1.0,), (1.0,), (1.0,)])


def test_failed_jdbc_transaction_is_rolled_back(spark):
    table = JdbcTable(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", "sensors")
    initial_df = spark.sql("SELECT 1L AS id, 1.7e308D AS vc")
    initial_df.write.jdbc(table.url, table.table)
    sink = JdbcSink(table, "test")
    spec = MergeSpec(["id"], {"vc": Rule.ADD})
    with pytest.raises(Exception, match="outside the range"):
        sink.upsert(initial_df, 1, spec)
    assert sink.upsert(initial_df.withColumn("vc", -F.col("vc")), 1, spec)
    assert_rows_equal(table.load(spark), [(1, 0.0)])


def test_jdbc_sink_rejects_duplicates_staged_by_task_retry(spark, monkeypatch):
    table = create_jdbc_table(spark)
    write_jdbc = DataFrameWriter.jdbc
    monkeypatch.setattr(
        DataFrameWriter, "jdbc", lambda *args: (write_jdbc(*args), write_jdbc(*args))
    )
    with pytest.raises(OSError, match="extra rows"):
        JdbcSink(table, "test").append(make_sensors_df(spark, ("a", 1, 1.0)), 1)
    assert table.load(spark).isEmpty()


def test_job_upserts_into_jdbc_table_across_restarts(spark, new_job, tmp_path):
    table = create_jdbc_table(spark)
    for first_seq, lines in (
        (1, ["a,5,20", "a,4,40", "b,1,1"]),
        (4, ["a,9,30", "b,2,2"]),
    ):
        feed = made_up.deliver(made_up.lines(lines, first_seq), tmp_path / "feed")
        upserts.keep_peaks(new_job(sinks={"peaks": JdbcSink(table, "peaks")}), feed)
    assert_rows_equal(table.load(spark), [("a", 5, 40.0), ("b", 1, 2.0)])


@pytest.mark.parametrize("column", ['"ts"', '"vc"', '"id"', None])
def test_partitioned_jdbc_read_exports_each_row_once(spark, tmp_path, column):
    rows = [
        (
            "'\\" + "s" * n,
            None if n % 7 == 0 else n * n - 9,
            None if n % 5 == 0 else n / 4,
        )
        for n in range(60)
    ]
    table = create_jdbc_table(spark, *rows, split_by=column, connections=4)
    assert table.load(spark).select(F.spark_partition_id()).distinct().count() == 4
    for _ in range(2):
        assert_rows_equal(batch_jobs.export_table(spark, table, str(tmp_path)), rows)


def test_jdbc_read_is_partitioned_by_primary_key(spark):
    table = create_jdbc_table(spark, *((f"s{i}", 0, 1.0) for i in range(40)))
    with table.connect(spark) as connection:
        connection.execute("CREATE TABLE keyed (ts BIGINT, id VARCHAR(9) PRIMARY KEY)")
        connection.execute('INSERT INTO keyed SELECT "ts", "id" FROM sensors')
    partition_sizes = (
        JdbcTable(table.url, "keyed", connections=4)
        .load(spark)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert_rows_equal(partition_sizes.select("count"), zip([10, 11, 11, 8]))


def test_mysql_upsert_uses_on_duplicate_key_update():
    spec = MergeSpec(["id"], {"vc": Rule.ADD})
    assert build_merge_statements("t", "s", ["id", "vc"], spec, str, mysql=True) == [
        "INSERT INTO t (id, vc) SELECT s.id, s.vc FROM s ON DUPLICATE KEY UPDATE t.vc = t.vc + s.vc"
    ]


def test_compaction_bounds_file_count_and_preserves_sums(spark, tmp_path):
    table, rng, totals = ParquetTable(spark, str(tmp_path)), random.Random(1), {}
    for batch_no in range(1, 80, 2):
        rows = [(key, batch_no, 1.0) for key in rng.sample("abcdefgh", 3)]
        table.upsert(
            make_sensors_df(spark, *rows), batch_no, MergeSpec(["id"], {"vc": Rule.ADD})
        )
        totals |= {
            key: (batch_no, totals.get(key, (0, 0.0))[1] + 1) for key, _, _ in rows
        }
    assert_rows_equal(table.read(), [(key, *values) for key, values in totals.items()])
    assert len(table.read().inputFiles()) <= math.log2(40)
    assert len(list(tmp_path.glob("batches-*"))) < 25


def test_small_batches_do_not_rewrite_large_backfill(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path))
    spec = MergeSpec(["id"])
    for batch_no, row_count in enumerate([100_000, 1, 1, 1, 1, 1]):
        table.upsert(
            spark.range(row_count).withColumn("vc", F.lit(batch_no)), batch_no, spec
        )
    assert any("batches-0-0" in file for file in table.read().inputFiles())
    assert_rows_equal(table.read().groupBy("vc").count(), [(0, 99_999), (5, 1)])


def test_superseded_versions_from_earlier_runs_are_listed_but_not_deleted(
    spark, tmp_path
):
    for level in (1.0, 2.0, 3.0):
        assert_rows_equal(
            save_table(make_sensors_df(spark, ("a", 1, level)), str(tmp_path)),
            [("a", 1, level)],
        )
    assert ParquetTable(spark, str(tmp_path)).superseded() == [
        f"{tmp_path}/batches-0-0"
    ]


def test_table_rejects_schema_mismatch(spark, tmp_path):
    save_table(make_sensors_df(spark), str(tmp_path))
    with pytest.raises(ValueError, match="cannot take"):
        save_table(make_sensors_df(spark).drop("ts"), str(tmp_path))
    assert (
        read_table(spark, str(tmp_path)).schema.toDDL()
        == spark.createDataFrame([], schemas.SENSORS).schema.toDDL()
    )


def test_keyless_table_stays_empty_after_empty_batches(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path))
    for batch_no in range(3):
        table.upsert(make_sensors_df(spark), batch_no, MergeSpec([]))
        assert table.read().isEmpty()


def test_table_rejects_changed_merge_rule(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path))
    table.upsert(make_sensors_df(spark), 0, MergeSpec(("id",), {"vc": Rule.ADD}))
    table.upsert(make_sensors_df(spark), 1, MergeSpec(["id"], {"vc": Rule.ADD}))
    with pytest.raises(ValueError, match="cannot take"):
        table.upsert(make_sensors_df(spark), 2, MergeSpec(["id"], {"vc": Rule.HIGHER}))


def test_atomic_directory_deletes_only_entries_it_created(spark, tmp_path):
    AtomicDirectory(spark, str(tmp_path)).write_json("earlier", 1)
    directory = AtomicDirectory(spark, str(tmp_path))
    directory.write_json("own", 2)
    for name in ("earlier", "own", ""):
        directory.discard(name)
    assert directory.names() == ["earlier"]


class FlakySink(Sink):
    def __init__(self, failures):
        self.failures, self.loaded = failures, []

    def append(self, df, batch_no):
        if self.failures:
            self.failures -= 1
            raise OSError("the warehouse is away")
        self.loaded += df.collect()
        return True


def test_load_retries_three_times_then_resumes_on_restart(new_job, tmp_path):
    feed = made_up.deliver(made_up.lines(["1\t2\tkim\t3", "broken"]), tmp_path / "feed")
    warehouse = FlakySink(failures=7)
    with pytest.raises(PySparkException, match="the warehouse is away"):
        ingest.load_warehouse(new_job(sinks={"table": warehouse}), feed)
    assert warehouse.failures == 3
    ingest.load_warehouse(new_job(sinks={"table": warehouse}), feed)
    assert_rows_equal(warehouse.loaded, [(1, 2, "kim", 3)])
    assert_rows_equal(new_job().read("rejects").select("line"), [("broken",)])


def test_replayed_batch_is_not_resent_to_connector(spark, new_job, tmp_path):
    feed = made_up.deliver(made_up.lines(['é "x",1,2.5']), tmp_path / "feed")
    sinks = {
        "messages": ConnectorSink(
            "parquet", {"path": f"{tmp_path}/topic/load-{{batch_no}}"}
        )
    }
    ingest.publish_readings(new_job(sinks=sinks), feed)
    delete_last_commit(tmp_path / "job" / "state")
    ingest.publish_readings(new_job(sinks=sinks), feed)
    messages = spark.read.parquet(f"{tmp_path}/topic/load-1").toArrow()
    assert messages.schema.types == [pa.binary()]
    assert messages.to_pylist() == [
        {"value": '{"id":"é \\"x\\"","ts":1,"vc":2.5}'.encode()}
    ]


def test_kafka_sink_options():
    options = {"kafka.bootstrap.servers": "broker:9092", "topic": "low"}
    assert kafka_sink("broker:9092", "low") == ConnectorSink("kafka", options)


def test_generic_connector_round_trip(spark, tmp_path):
    rows = [("a", None, 1.0), ("", 2, None)]
    options = {"path": str(tmp_path / "warehouse")}
    ConnectorSink("orc", options).append(make_sensors_df(spark, *rows), 1)
    assert_rows_equal(
        batch_jobs.export_table(
            spark, ConnectorTable("orc", options), str(tmp_path / "export")
        ),
        rows,
    )
