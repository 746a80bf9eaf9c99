"""Exact percentiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from ordermart.operators.frames import filter_not_null
from ordermart.operators.ordered import (
    group_total,
    with_window_aggregates,
    sort_into_slices,
    preceding_sum,
)


def _rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> GroupedData:
    """Build per-group histograms with frequency ``_copies``, count of smaller values ``_below`` and group ``_size``."""
    histogram = (
        filter_not_null(df, value_col)
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_copies"))
    )
    sliced = sort_into_slices(histogram, [*keys, value_col])
    return with_window_aggregates(
        sliced, keys, _below=preceding_sum("_copies"), _size=group_total("_copies")
    ).groupBy(*keys)


def _percentile_position(quantile: float) -> Column:
    return (F.col("_size") - 1) * quantile


def _interpolation_bounds(value_col: str, quantile: float) -> list[Column]:
    return [
        F.max(
            F.when(
                F.col("_below") <= round_func(_percentile_position(quantile)),
                F.col(value_col),
            )
        )
        for round_func in (F.floor, F.ceil)
    ]


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``value_count``, ``value_mean`` and one column per named quantile for each group, ignoring nulls.

    Quantile p is linearly interpolated at position ``p * (value_count - 1)`` of the ascending values.
    Spark's ``percentile`` holds a group's values in one task's memory. This instead builds a histogram
    and uses a distributed running total to find the two values that enclose each position.
    """

    def interpolate_percentile(quantile: float) -> Column:
        lower, upper = _interpolation_bounds(value_col, quantile)
        fraction = F.max(
            _percentile_position(quantile) - F.floor(_percentile_position(quantile))
        )
        return F.when(lower == upper, lower).otherwise(
            lower * (1 - fraction) + upper * fraction
        )

    return _rank_distinct_values(df, keys, value_col).agg(
        F.sum("_copies").alias("value_count"),
        (
            F.sum(F.col(value_col).cast("double") * F.col("_copies")) / F.sum("_copies")
        ).alias("value_mean"),
        *[
            interpolate_percentile(quantile).alias(name)
            for name, quantile in quantiles.items()
        ],
    )


def median_bounds(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's ``value_count`` and its ``lower`` and ``upper`` middle values, whose mean is the median."""
    lower, upper = _interpolation_bounds(value_col, 0.5)
    value_count = F.sum("_copies").alias("value_count")
    return _rank_distinct_values(df, keys, value_col).agg(
        value_count, lower.alias("lower"), upper.alias("upper")
    )
