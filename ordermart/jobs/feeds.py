"""Helpers for merging a change feed into a stored table.

Each feed record is the full new row for its key. Stored rows keep the version of the update that produced them,
so stale or replayed updates have no effect. A merge writes only the changed rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.dedup import last_per_key
from ordermart.operators.frames import filter_not_null
from ordermart.operators.joins import lookup_join
from ordermart.schemas import VERSION
from ordermart.sources import files
from ordermart.sources.keyed import MergedTable
from ordermart.sources.scratch import materialize
from ordermart.sources.store import TableStore

VERSION_COLUMNS = {"updated_at": "timestamp_ntz", "update_id": "bigint"}


def get_latest_updates(updates: DataFrame, key: str) -> DataFrame:
    """Return the update with the highest version for each non-null key."""
    return last_per_key(filter_not_null(updates, key), [key], VERSION)


def filter_newer_updates(
    table: MergedTable, latest_updates: DataFrame, *lookup_columns: str
) -> DataFrame:
    """Return the ``latest_updates`` that have a new key or a higher version than the stored row.

    Each update gets the maximum stored value of each of the ``lookup_columns`` for its key, or null for a new key.
    The result is materialized because it reads from a table that is about to be modified.
    """
    keys = latest_updates.select(table.key)
    stored_by_key = lookup_join(
        table.versions(keys), keys, [table.key], "left_semi"
    ).groupBy(table.key)
    stored = stored_by_key.agg(
        F.max(F.struct(*VERSION)).alias("stored_version"),
        *[F.max(name).alias(name) for name in lookup_columns]
    )
    is_newer = F.isnull("stored_version") | (
        F.struct(*VERSION) > F.col("stored_version")
    )
    return materialize(
        latest_updates.join(stored, table.key, "left")
        .filter(is_newer)
        .drop("stored_version"),
        "changes",
    )


def change_type() -> Column:
    """Classify a changed row as updated or inserted relative to the initial load, using its stored ``change_type``."""
    return F.when(F.col("change_type").isin("kept", "updated"), "updated").otherwise(
        "inserted"
    )


def quarantine(store: TableStore, table_name: str, rejected_updates: DataFrame) -> None:
    """Append rejected updates to a quarantine table, skipping duplicates and updates already quarantined."""
    files.make_directory(store.spark, store.path(table_name))
    existing_ids = store.read(table_name, rejected_updates.schema).select("update_id")
    store.append(
        table_name,
        rejected_updates.distinct().join(existing_ids, "update_id", "left_anti"),
    )
