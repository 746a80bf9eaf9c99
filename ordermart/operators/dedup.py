"""Deduplication by key.

Both operators use partial aggregation: each task reduces its rows to one per key before the
shuffle, so hot keys don't cause skew. Null is treated as a regular key value.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.values import named


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    # Aggregate each column separately so that Spark can prune unused columns.
    sort_key = F.struct(*order) if len(order) > 1 else F.col(order[0])
    agg_exprs = [
        agg_func(named(name), sort_key).alias(name)
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs).select(*map(named, df.columns))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order``. Rows that tie within a key must be exact duplicates."""
    return _deduplicate_by_key(df, keys, order, F.min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key by ``order``. Rows that tie within a key must be exact duplicates."""
    return _deduplicate_by_key(df, keys, order, F.max_by)
