"""Parallel reads and writes of relational database tables over JDBC."""

import contextlib
import tempfile
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators.frames import nan_to_null

# Session settings with this prefix are passed to Spark's JDBC source as options: url, user, password and so on.
SETTING_PREFIX = "spark.ordermart.jdbc."

# ``numPartitions`` caps the number of concurrent connections per table.
_DEFAULT_OPTIONS = {
    "numPartitions": "8",
    "batchsize": "10000",
    "fetchsize": "10000",
    "preferTimestampNTZ": "true",
}

_WRITE_ATTEMPTS = 3


class ColumnConstraints(NamedTuple):
    """Constraints that the database enforces on a column."""

    is_primary_key: bool
    referenced_table: str | None
    max_length: int | None


def _fetch_rows(result_set: Any, *columns: str) -> list[tuple[str, ...]]:
    with contextlib.closing(result_set):
        return [
            tuple(map(result_set.getString, columns))
            for _ in iter(result_set.next, False)
        ]


@dataclass(frozen=True)
class Database:
    """A database connection defined by Spark JDBC options."""

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def configured(cls, spark: SparkSession) -> "Database | None":
        """Return the database configured in the session, or None if no JDBC URL is set."""
        options = {
            key.removeprefix(SETTING_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTING_PREFIX)
        }
        return cls(spark, options) if "url" in options else None

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create an embedded Derby database. It needs no server and is accessible only from this process."""
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SETTING_PREFIX}url to a database that every executor can reach."
            )
        derby_dir = tempfile.mkdtemp(prefix="ordermart-derby-")
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.file", f"{derby_dir}/derby.log"
        )
        return cls(spark, {"url": f"jdbc:derby:{derby_dir}/database;create=true"})

    def _options(self) -> dict[str, str]:
        return {**_DEFAULT_OPTIONS, **self.options}

    def _load(self, **options: object) -> DataFrame:
        return (
            self.spark.read.format("jdbc").options(**self._options(), **options).load()
        )

    def _dialect(self) -> Any:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.options["url"]
        )

    @contextlib.contextmanager
    def _transaction(self) -> Iterator[Any]:
        """Yield a transactional connection from Spark's connection factory, for SQL its JDBC source can't run."""
        jvm = self.spark._jvm
        scala_options = jvm.PythonUtils.toScalaMap(
            {**self.options, "dbtable": "unused"}
        )
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            scala_options
        )
        with contextlib.closing(
            self._dialect().createConnectionFactory(options).apply(-1)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
                connection.commit()
            finally:
                connection.rollback()

    def quoted(self, column: str) -> str:
        """Quote a column name using Spark's JDBC dialect for this database."""
        return self._dialect().quoteIdentifier(column)

    def type_name(self, spark_type: str) -> str:
        """Return the database type name for a Spark type."""
        sql = self.spark._jvm.org.apache.spark.sql
        dtype = sql.types.DataType.fromDDL(spark_type)
        return sql.execution.datasources.jdbc.JdbcUtils.getJdbcType(
            dtype, self._dialect()
        ).databaseTypeDefinition()

    def execute(self, statements: Sequence[str]) -> None:
        """Run statements in one transaction."""
        with self._transaction() as connection, contextlib.closing(
            connection.createStatement()
        ) as jdbc_statement:
            for sql in statements:
                jdbc_statement.executeUpdate(sql)

    def declarations(self, name: str) -> dict[str, ColumnConstraints]:
        """Return each column's constraints from the database metadata, or an empty dict if the table doesn't exist."""
        with self._transaction() as connection:
            metadata = connection.getMetaData()
            stored_name = (
                name.upper() if metadata.storesUpperCaseIdentifiers() else name
            )
            table = connection.getCatalog(), connection.getSchema(), stored_name
            primary_keys = _fetch_rows(metadata.getPrimaryKeys(*table), "COLUMN_NAME")
            foreign_keys = _fetch_rows(
                metadata.getImportedKeys(*table), "FKCOLUMN_NAME", "PKTABLE_NAME"
            )
            columns = _fetch_rows(
                metadata.getColumns(*table, "%"),
                "TABLE_NAME",
                "COLUMN_NAME",
                "TYPE_NAME",
                "COLUMN_SIZE",
            )
        parents = {column: parent.lower() for column, parent in foreign_keys}
        max_lengths = {
            column: int(size) if "VARCHAR" in dtype.upper() else None
            for table_name, column, dtype, size in columns
            if table_name == stored_name
        }
        return {
            col: ColumnConstraints((col,) in primary_keys, parents.get(col), length)
            for col, length in max_lengths.items()
        }

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite a table's rows and schema.

        Each task commits independently, so a task that fails just after committing is retried and writes
        duplicate rows. The row count is therefore validated, and the write is retried on a mismatch.
        """
        expected_count = df.count()
        for _ in range(_WRITE_ATTEMPTS):
            df.write.format("jdbc").options(**self._options(), dbtable=name).mode(
                "overwrite"
            ).save()
            (actual_count,) = self._load(
                query=f"SELECT COUNT(*) AS stored_rows FROM {name}"
            ).first()
            if actual_count == expected_count:
                return
        raise RuntimeError(
            f"Table {name} has {actual_count} rows instead of {expected_count}."
        )

    def read(self, name: str, split_by: str) -> DataFrame:
        """Read a full table, range-partitioned on the integer column ``split_by`` with one connection per partition."""
        column = self.quoted(split_by)
        low, high = self._load(
            query=f"SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {name}"
        ).first()
        partition_options = {
            "partitionColumn": split_by,
            "lowerBound": low or 0,
            "upperBound": high or 0,
        }
        return nan_to_null(self._load(dbtable=name, **partition_options))
