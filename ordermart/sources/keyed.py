"""Keyed tables whose lookup and update costs scale with the data for the affected keys, not with table size.

All are plain Parquet and support only one writer at a time. They rotate through a few directories, so storage
stays within a small multiple of the data size.
"""

import functools
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.frames import conform_to_schema, empty_dataframe, union_all
from ordermart.operators.joins import prefilter_by_batch_keys, null_safe_anti_join
from ordermart.schemas import to_ddl
from ordermart.sources import files
from ordermart.sources.store import TableStore

ROWS_PER_BUCKET = 1_000_000

_BUCKET_COLUMN = "key_bucket"


class BucketedTable:
    """A table written in a single pass and hash-partitioned on ``key`` into bucket directories."""

    def __init__(
        self, store: TableStore, name: str, columns: Mapping[str, str], key: str
    ):
        self.store = store
        self.name = name
        self.columns = columns
        self.key = key
        self._size_file = store.path(f"{name}/_size.json")

    def exists(self) -> bool:
        """Return whether the table has been fully written."""
        return files.read_json(self.store.spark, self._size_file) is not None

    def size(self) -> int:
        """Return the estimated row count used to choose the number of buckets."""
        return files.read_json(self.store.spark, self._size_file)["rows"]

    def replace(self, rows: DataFrame, size: int) -> None:
        """Overwrite the table, given an estimated row count ``size``. Skewed buckets are written by multiple tasks."""
        buckets = size // ROWS_PER_BUCKET + 1
        bucketed = conform_to_schema(rows, self.columns).withColumn(
            _BUCKET_COLUMN, self._bucket(buckets)
        )
        self.store.replace(self.name, bucketed, [_BUCKET_COLUMN], rebalance=buckets > 1)
        files.write_json(
            self.store.spark, self._size_file, {"rows": size, "buckets": buckets}
        )

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the table. If ``near`` is given, prune the scan to the buckets that its keys hash to."""
        spark = self.store.spark
        buckets = files.read_json(spark, self._size_file)["buckets"]
        if near is None or buckets == 1:
            return self.store.read(self.name, to_ddl(self.columns)).drop(_BUCKET_COLUMN)
        bucket_ids = near.select(self._bucket(buckets)).distinct().collect()
        bucket_paths = [
            self.store.path(f"{self.name}/{_BUCKET_COLUMN}={bucket}")
            for (bucket,) in bucket_ids
        ]
        existing = [path for path in bucket_paths if files.exists(spark, path)]
        return (
            spark.read.schema(to_ddl(self.columns)).parquet(*existing)
            if existing
            else empty_dataframe(spark, self.columns)
        )

    def matching(self, keys: DataFrame, store: bool = False) -> DataFrame:
        """Return a superset of rows matching ``keys`` (null-safe). ``store`` is passed to `prefilter_by_batch_keys`."""
        return prefilter_by_batch_keys(self.read(near=keys), keys, self.key, store)

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(buckets))


class SegmentedTable:
    """A log-structured table that stores ``n`` numbered batches in at most ``log2(n) + 1`` bucketed segments.

    Levels work like a binary counter, with one segment per set bit in the batch count. A new batch is compacted
    with the segments whose bits the carry clears and written to the newly set level. Readers of the earlier
    batches don't use that level, so an interrupted append is safe to retry.
    """

    def __init__(
        self, store: TableStore, name: str, columns: Mapping[str, str], key: str
    ):
        self.store = store
        self.name = name
        self.columns = columns
        self.key = key

    def _level(self, level: int) -> BucketedTable:
        return BucketedTable(
            self.store, f"{self.name}/level_{level}", self.columns, self.key
        )

    def segments(self, num_batches: int) -> list[BucketedTable]:
        """Return the segments holding the first ``num_batches`` batches, newest first."""
        return [
            self._level(level)
            for level in range(num_batches.bit_length())
            if num_batches >> level & 1
        ]

    def read(self, num_batches: int, near: DataFrame | None = None) -> DataFrame:
        """Read the first ``num_batches`` batches, with optional bucket pruning as in `BucketedTable.read`."""
        segment_dfs = [segment.read(near) for segment in self.segments(num_batches)]
        return (
            union_all(segment_dfs)
            if segment_dfs
            else empty_dataframe(self.store.spark, self.columns)
        )

    def matching(self, num_batches: int, keys: DataFrame) -> DataFrame:
        """Return a superset of rows matching ``keys`` in the first ``num_batches`` batches."""
        return (
            prefilter_by_batch_keys(self.read(num_batches, near=keys), keys, self.key)
            if num_batches
            else self.read(0)
        )

    def append(
        self,
        rows: DataFrame,
        batch_id: int,
        merge: Callable[[Sequence[DataFrame]], DataFrame] = union_all,
    ) -> None:
        """Append materialized ``rows`` as batch ``batch_id`` (zero-based). ``merge`` combines inputs, newest first."""
        level = (~batch_id & (batch_id + 1)).bit_length() - 1
        lower_segments = [self._level(lower) for lower in range(level)]
        merged = merge(
            [
                conform_to_schema(rows, self.columns),
                *(segment.read() for segment in lower_segments),
            ]
        )
        self._level(level).replace(
            merged, rows.count() + sum(segment.size() for segment in lower_segments)
        )


class MergedTable:
    """A merge-on-read table that supports upserts by key.

    An upsert writes only the new rows, which are merged with the base at read time. Once the changes reach half
    the size of the base, both are compacted into a new base. Upserts and compactions each commit atomically.
    """

    def __init__(
        self, store: TableStore, name: str, columns: Mapping[str, str], key: str
    ):
        self.store = store
        self.name = name
        self.columns = columns
        self.key = key
        self._changes = SegmentedTable(store, f"{name}/changes", columns, key)
        self._head = files.AtomicValue(store.spark, store.path(f"{name}/_head"))

    def _base(self, slot: int) -> BucketedTable:
        return BucketedTable(
            self.store, f"{self.name}/base_{slot}", self.columns, self.key
        )

    def _layers(self) -> list[BucketedTable]:
        head = self._head.read()
        return [*self._changes.segments(head["merges"]), self._base(head["base"])]

    def _overlay(self, newest_first: Sequence[DataFrame]) -> DataFrame:
        return functools.reduce(
            lambda acc, df: acc.unionByName(null_safe_anti_join(df, acc, [self.key])),
            newest_first,
        )

    def exists(self) -> bool:
        return self._head.read() is not None

    def create(self, rows: DataFrame, size: int) -> None:
        """Create or overwrite the table, given an estimated row count ``size``."""
        slot = 1 - self._head.read()["base"] if self.exists() else 0
        self._base(slot).replace(rows, size)
        self._head.write({"base": slot, "merges": 0})

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._overlay([layer.read() for layer in self._layers()])

    def versions(self, keys: DataFrame | None = None) -> DataFrame:
        """Return current rows and uncompacted superseded versions, for all keys or a superset of ``keys``."""
        versions_df = union_all(layer.read(near=keys) for layer in self._layers())
        return (
            versions_df
            if keys is None
            else prefilter_by_batch_keys(versions_df, keys, self.key)
        )

    def replace_keys(self, rows: DataFrame) -> None:
        """Upsert materialized ``rows``, replacing all existing rows with a matching key."""
        if rows.isEmpty():
            return
        head = self._head.read()
        self._changes.append(rows, head["merges"], self._overlay)
        self._head.write({**head, "merges": head["merges"] + 1})
        *change_sizes, base_size = [layer.size() for layer in self._layers()]
        if 0 < base_size <= 2 * sum(change_sizes):
            snapshot = self.read()
            self.create(snapshot, snapshot.count())
