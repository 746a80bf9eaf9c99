"""Test CSV, table, shared scratch directory and JDBC I/O. The malformed CSV lines are synthetic."""

import csv as python_csv
import gzip
import io
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from ordermart.session import run_concurrently
from ordermart.sources import files, jdbc, scratch
from ordermart.sources.partitioned import PartitionedTable
from ordermart.sources.store import TableStore
from tests.support import assert_same_rows, frame


class TestPartitionedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        table = PartitionedTable(
            TableStore(spark, tmp_path),
            "numbers",
            {"n": "int"},
            "tens",
            F.expr("n DIV 10"),
        )
        table.create(frame(spark, "n int", zip([1, 2, 11, 21])))
        return table

    def test_only_specified_partitions_are_replaced_or_emptied(
        self, spark, table, tmp_path
    ):
        untouched_files = sorted((tmp_path / "numbers" / "tens=2").iterdir())
        table.replace_partitions([0, 1, 3], frame(spark, "n int", zip([3, 31])))
        assert_same_rows(table.read(), [(3, 0), (21, 2), (31, 3)])
        assert sorted((tmp_path / "numbers" / "tens=2").iterdir()) == untouched_files

    def test_only_differing_partitions_are_replaced(self, spark, table):
        assert table.replace_differing(frame(spark, "n int", zip([2, 1, 21, 21]))) == [
            1,
            2,
        ]
        assert_same_rows(table.read().select("n"), zip([1, 2, 21, 21]))

    def test_interrupted_replacement_completes_on_next_access(
        self, spark, table, monkeypatch
    ):
        original_replace = TableStore.replace

        def interrupt_partition_replace(store, name, *args):
            if "tens=" in name:
                raise KeyboardInterrupt
            return original_replace(store, name, *args)

        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(TableStore, "replace", interrupt_partition_replace)
            table.replace_partitions([1, 3], frame(spark, "n int", [(31,)]))
        assert_same_rows(table.read().select("n"), zip([1, 2, 21, 31]))


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    [file_uri] = scratch.materialize(
        spark.range(3, numPartitions=1), "numbers"
    ).inputFiles()
    assert file_uri.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())


def test_temporary_tables_cleans_up_only_tables_created_in_context(spark):
    retained_df = scratch.materialize(spark.range(3), "numbers")
    with scratch.temporary_tables(spark):
        temp_files = run_concurrently(
            spark,
            lambda name: scratch.materialize(retained_df, name).inputFiles(),
            "ab",
        )
    assert not any(
        files.exists(spark, path) for paths in temp_files.values() for path in paths
    )
    assert retained_df.count() == 3


def test_atomic_value_keeps_last_value_after_interrupted_write(spark, tmp_path):
    atomic_value = files.AtomicValue(spark, str(tmp_path / "head"))
    assert atomic_value.read() is None
    for value in "abc":
        atomic_value.write(value)
    fs, next_path = files.get_filesystem_and_path(spark, str(tmp_path / "head.0.json"))
    fs.create(next_path, True).close()
    assert atomic_value.read() == "c"


def test_cluster_never_falls_back_to_local_dir_or_embedded_database(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.never.set")
    with pytest.raises(RuntimeError, match="spark.never.set"):
        scratch.get_shared_dir(spark)
    with pytest.raises(RuntimeError, match="spark.ordermart.jdbc.url"):
        jdbc.Database.embedded(spark)


def test_jdbc_replace_recovers_from_duplicates_written_by_task_retry(
    spark, monkeypatch
):
    database = jdbc.Database.embedded(spark)
    df = spark.range(10)
    original_save = DataFrameWriter.save

    def duplicate_first_save(writer):
        monkeypatch.undo()
        original_save(writer)
        original_save(writer.mode("append"))

    monkeypatch.setattr(DataFrameWriter, "save", duplicate_first_save)
    database.replace("numbers", df)
    assert_same_rows(database.read("numbers", split_by="id"), zip(range(10)))
