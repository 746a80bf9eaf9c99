"""Configuration and execution of streaming queries.

None of these jobs use a watermark. Rows arrive months late and some are dated decades in the future, so any watermark
would drop valid data. State therefore grows with the data, and is kept in RocksDB or in tables, not on the heap.
"""

import contextlib
import threading
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from ordermart.operators.frames import nan_to_null
from ordermart.schemas import SOURCE_COLUMNS, to_ddl
from ordermart.sources import files
from ordermart.sources.scratch import temporary_tables
from ordermart.sources.shop import source_path
from ordermart.sources.store import TableStore
from ordermart.streaming.tables import KeyedTable

BatchWriter = Callable[[DataFrame, int], object]

# Limit micro-batch input per core, so that progress through a large backlog is checkpointed incrementally.
_BATCH_BYTES_PER_CORE = 256 << 20

# Defaults, each applied only if the session does not already set it.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


class StreamRunner:
    """Runs streaming queries, keeping their tables and checkpoints in one store so they can resume on restart.

    Without an ``interval``, a query processes all available data and terminates, which suits scheduled jobs. With
    one, such as ``"1 minute"``, it keeps running and is listed in ``running``. ``rate_limits`` replaces the
    default batch size limit with other file source options, such as ``maxFilesPerTrigger``.
    """

    def __init__(
        self, store: TableStore, interval: str | None = None, **rate_limits: int
    ):
        self.spark = store.spark
        self.store = store
        self.running: list[StreamingQuery] = []
        self._interval = interval
        self._guards: list[Callable[[], None]] = []
        self._cores = self.spark.sparkContext.defaultParallelism
        self._limit = rate_limits or {
            "maxBytesPerTrigger": _BATCH_BYTES_PER_CORE * self._cores
        }

    def reader(self) -> DataStreamReader:
        """Return a rate-limited stream reader for file sources."""
        return self.spark.readStream.options(**self._limit)

    def source(self, data_dir: str, name: str, bounded: bool = True) -> DataFrame:
        """Read a source table as a file stream. If not ``bounded``, each batch includes all available files."""
        reader = self.reader() if bounded else self.spark.readStream
        # The file source treats a plain path as a directory; a glob pattern can also match a single file.
        parent_dir, _, basename = source_path(self.spark, data_dir, name).rpartition(
            "/"
        )
        pattern = f"{parent_dir}/{{{basename}}}"
        return nan_to_null(reader.schema(to_ddl(SOURCE_COLUMNS[name])).parquet(pattern))

    def guard(self, check: Callable[[], None]) -> None:
        """Run ``check`` now and before every batch of a long-running query. The check may raise."""
        check()
        if self._interval:
            self._guards.append(check)

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        write_batch: BatchWriter,
        mode: str = "append",
    ) -> None:
        """Call ``write_batch`` with each micro-batch and its ID. The last batch may be replayed after a restart.

        A batch's temporary tables are removed when it ends.
        """

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            for check in self._guards:
                check()
            with temporary_tables(self.spark):
                write_batch(batch_df, batch_id)

        checkpoint_path = self.store.path(f"checkpoints/{name}")
        writer = stream_df.writeStream.outputMode(mode).option(
            "checkpointLocation", checkpoint_path
        )
        writer = (
            writer.trigger(processingTime=self._interval)
            if self._interval
            else writer.trigger(availableNow=True)
        )
        with self._state_settings():
            query = writer.foreachBatch(run_batch).start()
        if self._interval:
            self.running.append(query)
        else:
            query.awaitTermination()

    def keep_current(
        self, name: str, aggregated_df: DataFrame
    ) -> Callable[[], DataFrame]:
        """Overwrite a table after each batch of a low-cardinality aggregation; return a function that reads it."""
        files.make_directory(self.spark, self.store.path(name))
        self.start(
            name,
            aggregated_df,
            lambda batch_df, _: self.store.replace(name, batch_df),
            mode="complete",
        )
        return lambda: self.store.read(name, aggregated_df.schema)

    def keep_latest(
        self, name: str, aggregated_df: DataFrame, keys: Sequence[str]
    ) -> Callable[[], DataFrame]:
        """Upsert each batch's updated aggregates into a table; return a function that reads it."""
        table = KeyedTable(self.store, name, dict(aggregated_df.dtypes), keys)
        self.start(name, aggregated_df, table.update, mode="update")
        return table.read

    @contextlib.contextmanager
    def _state_settings(self) -> Iterator[None]:
        """Apply the state store defaults only during query startup, when the query copies the session config."""
        settings = dict(_STATE_SETTINGS)
        if self.spark.sparkContext.master.startswith("local"):
            # Spark's default would open 200 state stores per operator on a single machine.
            settings["spark.sql.shuffle.partitions"] = str(self._cores)
        with _QUERY_START_LOCK:
            unset_keys = [
                key for key in settings if self.spark.conf.get(key, None) is None
            ]
            for key in unset_keys:
                self.spark.conf.set(key, settings[key])
            try:
                yield
            finally:
                for key in unset_keys:
                    self.spark.conf.unset(key)
