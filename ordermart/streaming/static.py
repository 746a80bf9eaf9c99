"""The static side of stream-static joins. Its tables are assumed to be complete."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ordermart.plans.cleaning import read_clean
from ordermart.sources import files
from ordermart.sources.keyed import BucketedTable
from ordermart.sources.shop import Layer, source_path
from ordermart.streaming.runner import StreamRunner


class StaticSideChanged(RuntimeError):
    """Raised when a static source table has changed since the stream's first run."""


class StaticSide:
    """A ``clean`` layer from which a stream builds and persists its lookup tables on the first run.

    Later source changes cannot be applied to rows already joined, so continuing would silently produce wrong totals.
    If the files at ``source_paths`` change, the stream therefore fails before processing any more rows.
    """

    def __init__(self, runner: StreamRunner, clean: Layer, source_paths: Sequence[str]):
        self.clean = clean
        self._store = runner.store
        self._sources = source_paths
        runner.guard(self._refuse_if_changed)

    @classmethod
    def of_folder(
        cls, runner: StreamRunner, data_dir: str, *table_names: str
    ) -> "StaticSide":
        """Create a static side from the named source tables in ``data_dir``."""
        source_paths = [
            source_path(runner.spark, data_dir, name) for name in table_names
        ]
        return cls(runner, read_clean(runner.spark, data_dir), source_paths)

    def lookup_table(
        self, name: str, df: DataFrame, key: str, source_table: str
    ) -> BucketedTable:
        """Return ``df``, derived from the clean ``source_table``, as persisted on the first run, bucketed by ``key``."""
        table = BucketedTable(self._store, name, dict(df.dtypes), key)
        if not table.exists():
            table.replace(df, self.clean[source_table].count())
        return table

    def _refuse_if_changed(self) -> None:
        spark = self._store.spark
        fingerprint_path = self._store.path("static_sources.json")
        recorded = files.read_json(spark, fingerprint_path)
        current = files.fingerprint(spark, self._sources)
        if recorded is None:
            files.write_json(spark, fingerprint_path, current)
        elif recorded != current:
            raise StaticSideChanged(
                f"One of {', '.join(self._sources)} has changed since the stream in {self._store.root} began. "
                "Start it in a new output folder, which takes in all rows again."
            )
