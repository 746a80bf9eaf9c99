"""Idempotent Parquet sinks that give exactly-once results even when a micro-batch is replayed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from ordermart.operators.dedup import last_per_key
from ordermart.operators.frames import conform_to_schema, empty_dataframe
from ordermart.operators.joins import null_safe_anti_join
from ordermart.schemas import to_ddl
from ordermart.sources import files
from ordermart.sources.scratch import materialize
from ordermart.sources.store import TableStore

BATCH_COLUMN = "micro_batch"


def batch_partition_path(name: str, batch_id: int) -> str:
    """Return the relative path of the table partition for a micro-batch."""
    return f"{name}/{BATCH_COLUMN}={batch_id}"


class BatchTable:
    """A table partitioned by micro-batch. A replayed batch overwrites its partition, so no rows are duplicated."""

    def __init__(self, store: TableStore, name: str, columns: Mapping[str, str]):
        self.store = store
        self.name = name
        self.columns = columns
        files.make_directory(store.spark, store.path(name))

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Overwrite the batch's partition with ``rows``."""
        self.store.replace(
            batch_partition_path(self.name, batch_id),
            conform_to_schema(rows, self.columns),
        )

    def batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, with each row's batch ID in `BATCH_COLUMN`."""
        columns = {**self.columns, BATCH_COLUMN: "bigint"}
        if not batch_ids:
            return empty_dataframe(self.store.spark, columns)
        reader = self.store.spark.read.schema(to_ddl(columns)).option(
            "basePath", self.store.path(self.name)
        )
        return reader.parquet(
            *[
                self.store.path(batch_partition_path(self.name, batch_id))
                for batch_id in batch_ids
            ]
        )

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        return self.store.read(self.name, to_ddl(self.columns)).drop(BATCH_COLUMN)


class KeyedTable:
    """A merge-on-read table of the latest row per key, for streams that emit only changed keys.

    Each batch writes only its changes, which are merged into the latest snapshot at read time. A full snapshot
    is written every ``snapshot_every`` batches, so reads do not slow down as batches accumulate.
    Partitions are reused after two snapshot intervals, so at most two snapshots are retained.
    """

    def __init__(
        self,
        store: TableStore,
        name: str,
        columns: Mapping[str, str],
        keys: Sequence[str],
        snapshot_every: int = 100,
    ):
        self._spark = store.spark
        self._table = BatchTable(store, name, columns)
        self._keys = keys
        self._snapshot_every = snapshot_every
        self._head = files.AtomicValue(store.spark, store.path(f"{name}/_head"))

    def update(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert a batch of changes, which must have at most one row per key."""
        if batch_id > 0 and batch_id % self._snapshot_every == 0:
            changes = self._overlay(
                self.as_of(batch_id - 1), materialize(changes, "changes")
            )
        self._table.write(changes, self._folder(batch_id))
        self._head.write(batch_id)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        last_batch_id = self._head.read()
        return (
            empty_dataframe(self._spark, self._table.columns)
            if last_batch_id is None
            else self.as_of(last_batch_id)
        )

    def _folder(self, batch_id: int) -> int:
        return batch_id % (2 * self._snapshot_every)

    def as_of(self, batch_id: int) -> DataFrame:
        """Read the table as of ``batch_id``, which must be one of the last ``snapshot_every`` batches."""
        last_partition = self._folder(batch_id)
        snapshot_partition = last_partition - last_partition % self._snapshot_every
        snapshot = self._table.batches([snapshot_partition]).drop(BATCH_COLUMN)
        if last_partition == snapshot_partition:
            return snapshot
        changes = self._table.batches(range(snapshot_partition + 1, last_partition + 1))
        return self._overlay(
            snapshot,
            last_per_key(changes, self._keys, [BATCH_COLUMN]).drop(BATCH_COLUMN),
        )

    def _overlay(self, rows: DataFrame, changes: DataFrame) -> DataFrame:
        return null_safe_anti_join(rows, changes, self._keys).unionByName(changes)
