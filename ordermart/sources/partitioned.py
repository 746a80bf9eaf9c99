"""A Parquet table that supports overwriting individual partitions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.frames import conform_to_schema, empty_dataframe
from ordermart.schemas import to_ddl
from ordermart.sources import files
from ordermart.sources.scratch import materialize
from ordermart.sources.store import TableStore


class PartitionedTable:
    """A table partitioned by a derived, non-null integer column.

    Spark's multi-partition overwrite is not atomic, so new rows are first staged next to the table and the
    pending partitions are recorded in a marker file. An interrupted overwrite is completed on the next access.
    Only one writer at a time is supported.
    """

    def __init__(
        self,
        store: TableStore,
        name: str,
        columns: Mapping[str, str],
        partition_col: str,
        value: Column,
    ):
        self.store = store
        self.name = name
        self.columns = columns
        self.partition = partition_col
        self.partition_value = value.cast("int")
        self._schema = to_ddl({**columns, partition_col: "int"})
        self._pending_rows = f"{name}_pending/rows"
        self._pending_note = store.path(f"{name}_pending/partitions.json")

    def exists(self) -> bool:
        return self.store.exists(self.name)

    def create(self, df: DataFrame) -> None:
        """Create or overwrite the whole table."""
        self._note([])
        self.store.replace(self.name, self._laid_out(df), [self.partition])

    def read(self) -> DataFrame:
        """Read the table, including the partition column."""
        self._finish_pending()
        return self.store.read(self.name, self._schema)

    def read_partitions(self, partitions: list[int]) -> DataFrame:
        """Read only the given partitions, using partition pruning."""
        return self.read().filter(F.col(self.partition).isin(partitions))

    def replace_partitions(self, partitions: list[int], df: DataFrame) -> None:
        """Overwrite the given partitions with ``df``, truncating any that receive no rows."""
        if partitions:
            self._finish_pending()
            self.store.replace(
                self._pending_rows, self._laid_out(df).hint("rebalance", self.partition)
            )
            self._note(partitions)
            self._finish_pending()

    def replace_differing(self, df: DataFrame) -> list[int]:
        """Sync the table with ``df`` by overwriting only the changed partitions, and return their values."""
        source = materialize(self._laid_out(df), self.name)
        signed = source.withColumn("_sign", F.lit(1)).unionByName(
            self.read().withColumn("_sign", F.lit(-1))
        )
        differences = (
            signed.groupBy(*source.columns)
            .agg(F.sum("_sign").alias("_surplus"))
            .filter("_surplus <> 0")
        )
        partitions = self._partitions_in(differences)
        self.replace_partitions(
            partitions, source.filter(F.col(self.partition).isin(partitions))
        )
        return partitions

    def _partitions_in(self, df: DataFrame) -> list[int]:
        return sorted(
            value for (value,) in df.select(self.partition).distinct().collect()
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(df, self.columns).withColumn(
            self.partition, self.partition_value
        )

    def _note(self, partitions: list[int]) -> None:
        files.write_json(self.store.spark, self._pending_note, partitions)

    def _finish_pending(self) -> None:
        partitions = files.read_json(self.store.spark, self._pending_note)
        if not partitions:
            return
        pending_df = self.store.read(self._pending_rows, self._schema)
        writer = pending_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(self.partition).parquet(self.store.path(self.name))
        for empty_partition in set(partitions) - set(self._partitions_in(pending_df)):
            partition_dir = f"{self.name}/{self.partition}={int(empty_partition)}"
            self.store.replace(
                partition_dir, empty_dataframe(self.store.spark, self.columns)
            )
        self._note([])
