"""Equi-joins compatible with skew handling in adaptive query execution (AQE).

Spark splits a skewed join partition only if both inputs come directly from a shuffle. An input that was
just grouped by the join key needs no shuffle, which silently disables skew handling. Null-safe keys are
partitioned differently from any grouping, so these joins compare with ``<=>``.

Only tables of bounded size get a broadcast hint; Spark broadcasts others if their measured size is small enough.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.frames import union_all, filter_not_null
from ordermart.sources.scratch import materialize

# Maximum number of key hashes (8 bytes each) that `prefilter_by_batch_keys` broadcasts.
MAX_BROADCAST_KEYS = 2_000_000

# Maximum number of rows that `join_frequent_in_place` broadcasts.
MAX_FREQUENT_KEYS = 200_000


def join_matching_nulls(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. The key columns come from ``left``."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def lookup_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys``; null keys never match."""
    return join_matching_nulls(left, filter_not_null(right, *keys), keys, how)


def null_safe_key(string_key: str) -> Column:
    """Encode a string key so that null compares like a regular value.

    Intended for inputs already reduced to a few rows per key, which need no skew handling. A grouping and a
    join on this column share one shuffle.
    """
    return F.expr(f"nvl(concat('#', {string_key}), '')")


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` with no matching key in ``right``, using null-safe equality."""
    return join_matching_nulls(left, right.select(*keys).distinct(), keys, "left_anti")


def pad_missing_keys(
    right: DataFrame, left: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a null-filled row to ``right`` for each key found only in ``left``. Only distinct keys are shuffled."""
    # Nulls compare equal inside a struct, so the join can reuse the shuffles from distinct().
    left_keys, right_keys = (
        side.select(F.struct(*keys).alias("_key")).distinct() for side in (left, right)
    )
    return union_all(
        [right, left_keys.join(right_keys, "_key", "left_anti").select("_key.*")]
    )


def skew_safe_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a null-safe left join that handles skewed keys on either side.

    Spark can split only the left side of a left outer join but both sides of an inner join, so this is an
    inner join with the right side padded by `pad_missing_keys`.
    """
    return join_matching_nulls(left, pad_missing_keys(right, left, keys), keys, "inner")


def join_frequent_in_place(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a null-safe left join to a table with one row per key that is too large to broadcast.

    Matches for the most frequent keys in ``left`` are broadcast, so only its rows with rarer keys are shuffled.
    """
    hot_keys = (
        left.groupBy(*keys)
        .count()
        .filter("count > 1")
        .orderBy(F.desc("count"))
        .limit(MAX_FREQUENT_KEYS)
    )
    hot_lookup = F.broadcast(
        materialize(
            join_matching_nulls(hot_keys.drop("count"), right, keys), "frequent-keys"
        )
    )
    remaining = join_matching_nulls(left, hot_lookup, keys, "left_anti")
    return join_matching_nulls(left, hot_lookup, keys, "inner").unionByName(
        join_matching_nulls(remaining, right, keys)
    )


def prefilter_by_batch_keys(
    table: DataFrame, batch: DataFrame, key: str, store: bool = False
) -> DataFrame:
    """Prefilter a large table to approximately the rows that match ``batch`` on ``key``, including nulls.

    Spark can't broadcast the left side of a left outer join, so even a tiny batch would shuffle the whole
    table. If the batch has few keys, their hashes are broadcast to filter the table during the scan; otherwise
    the table is returned unfiltered. With ``store``, a filtered result is materialized for reuse.
    """
    key_hashes = materialize(
        batch.select(F.xxhash64(key).alias("_hash")).distinct(), "batch-keys"
    )
    if key_hashes.count() > MAX_BROADCAST_KEYS:
        return table
    filtered = table.join(
        F.broadcast(key_hashes), F.xxhash64(key) == F.col("_hash"), "left_semi"
    )
    return materialize(filtered, "batch-rows") if store else filtered
