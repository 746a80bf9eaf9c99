"""Named Parquet tables under a common root directory."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermart.sources import files
from ordermart.sources.scratch import new_scratch_path
from ordermart.sources.shop import Layer

# Overwrite all existing partitions and write a _SUCCESS marker, regardless of the session defaults.
_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


class TableStore:
    """A directory with one subdirectory per table. Other contents of the directory are never modified."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def for_job(
        cls, spark: SparkSession, output_dir: str | None, job_name: str
    ) -> "TableStore":
        """Return the store at ``output_dir``, defaulting to a new store in the shared checkpoint directory."""
        return cls(spark, output_dir or new_scratch_path(spark, job_name))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def within(self, name: str) -> "TableStore":
        """Return a store rooted at the subdirectory ``name``."""
        return TableStore(self.spark, self.path(name))

    def exists(self, name: str) -> bool:
        """Return whether the table has a ``_SUCCESS`` marker; an interrupted write counts as missing."""
        return files.exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table. Passing ``schema`` skips schema inference and allows reading a table with no data files."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))

    def layer(self, prefix: str) -> Layer:
        """Return the layer of four order tables whose names start with ``prefix``."""
        return Layer(lambda name: self.read(prefix + name))

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        rebalance: bool = True,
    ) -> DataFrame:
        """Overwrite a table's data and schema, and return the table read back from storage.

        With ``rebalance``, each small partition is written as one file and large ones are split across tasks.
        """
        output_df = (
            df.hint("rebalance", *partition_by) if partition_by and rebalance else df
        )
        output_df.write.mode("overwrite").options(**_OVERWRITE_OPTIONS).partitionBy(
            *partition_by
        ).parquet(self.path(name))
        stored_df = self.read(name, df.schema)
        return stored_df.select(*df.columns) if partition_by else stored_df

    def ensure(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read a table, building and writing it first if it does not exist."""
        return self.read(name) if self.exists(name) else self.replace(name, build())

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, creating it if it does not exist."""
        df.write.mode("append").parquet(self.path(name))
