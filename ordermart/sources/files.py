"""File utilities for any file system Spark supports: local, HDFS or an object store."""

import json
from collections.abc import Iterable
from typing import Any

from pyspark.sql import SparkSession


def get_filesystem_and_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualified_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, path = get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toString()


def absolute_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path, without the scheme or authority."""
    fs, path = get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toUri().getPath()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = get_filesystem_and_path(spark, location)
    return fs.exists(path)


def list_subdirectories(spark: SparkSession, location: str) -> list[str]:
    """Return the sorted names of the immediate subdirectories."""
    fs, path = get_filesystem_and_path(spark, location)
    return sorted(
        status.getPath().getName()
        for status in fs.listStatus(path)
        if status.isDirectory()
    )


def fingerprint(spark: SparkSession, locations: Iterable[str]) -> int:
    """Recursively hash the paths, sizes and modification times of files at ``locations`` without opening them."""
    existing_locations = [location for location in locations if exists(spark, location)]
    if not existing_locations:
        return 0
    listing = spark.read.load(
        existing_locations, "binaryFile", recursiveFileLookup=True
    )
    return listing.selectExpr(
        "zeroifnull(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]


def make_directory(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they don't exist."""
    fs, path = get_filesystem_and_path(spark, location)
    fs.mkdirs(path)


def read_json(spark: SparkSession, location: str) -> Any:
    """Read a small JSON control file. Return None if it is missing or malformed, such as after a partial write."""
    fs, path = get_filesystem_and_path(spark, location)
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def write_json(spark: SparkSession, location: str, value: Any) -> None:
    """Write ``value`` to a small JSON control file, overwriting any existing content."""
    fs, path = get_filesystem_and_path(spark, location)
    stream = fs.create(path, True)
    try:
        stream.write(json.dumps(value).encode())
    finally:
        stream.close()


class AtomicValue:
    """A small persisted value that is updated atomically on any file system.

    Writes alternate between two files, so an interrupted write leaves the previous value intact.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._files = [f"{location}.{slot}.json" for slot in range(2)]

    def _latest(self) -> dict:
        entries = filter(None, (read_json(self._spark, file) for file in self._files))
        return max(
            entries,
            key=lambda entry: entry["generation"],
            default={"generation": 0, "value": None},
        )

    def read(self) -> Any:
        """Return the last committed value, or None if there is none."""
        return self._latest()["value"]

    def write(self, value: Any) -> None:
        generation = self._latest()["generation"] + 1
        write_json(
            self._spark,
            self._files[generation % 2],
            {"generation": generation, "value": value},
        )
