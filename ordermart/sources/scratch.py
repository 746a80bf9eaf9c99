"""Intermediate tables in the cluster's shared checkpoint directory."""

import contextlib
import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ordermart.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_TEMP_TABLE_PATHS: ContextVar[list[str]] = ContextVar("temporary_tables")


@functools.cache
def _local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="ordermart-")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a session on a single machine may do without one."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    return _local_temp_dir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/ordermart/{label}-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a directory that is deleted when the enclosing `temporary_tables` block or the application exits."""
    location = new_scratch_path(spark, label)
    fs, path = files.get_filesystem_and_path(spark, location)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    _TEMP_TABLE_PATHS.get([]).append(location)
    return location


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch directory (see `create_scratch_dir`) and read them back.

    This truncates the lineage in a way that survives executor loss. Downstream steps also get column
    pruning and accurate size statistics, which Spark uses to decide whether to broadcast the table.
    """
    spark = rows.sparkSession
    location = create_scratch_dir(spark, label)
    rows.write.mode("append").parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


@contextlib.contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that `materialize` created within the block."""
    temp_locations: list[str] = []
    token = _TEMP_TABLE_PATHS.set(temp_locations)
    try:
        yield
    finally:
        _TEMP_TABLE_PATHS.reset(token)
        for location in temp_locations:
            fs, path = files.get_filesystem_and_path(spark, location)
            fs.delete(path, True)
            fs.cancelDeleteOnExit(path)
