"""Distributed row numbers, running totals and lag/lead values for groups of any size.

A Spark window sends an entire group, or the entire table, to one task. These operators instead range-partition
the rows into sorted slices of similar size, so a large group spans many slices. Each slice is windowed
independently, then merged with one-row summaries of the group's other slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ordermart.functions.values import ColumnOrName, as_column
from ordermart.operators.joins import join_matching_nulls
from ordermart.sources.scratch import materialize

SLICE_COLUMN = "_slice"
POSITION_COLUMN = "_position"


def sort_into_slices(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Sort rows and add `SLICE_COLUMN` and `POSITION_COLUMN`, both increasing in sort order.

    Tied rows stay in one slice, so ``order`` should uniquely identify each row. Slice boundaries are
    sampled and vary between evaluations, so the result is materialized.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    sliced = sorted_df.withColumns(
        {
            SLICE_COLUMN: F.spark_partition_id(),
            POSITION_COLUMN: F.monotonically_increasing_id(),
        }
    )
    return materialize(sliced, "sorted")


def add_row_numbers(
    df: DataFrame, order: Sequence[ColumnOrName], output_col: str, start: int = 1
) -> DataFrame:
    """Prepend a column ``output_col`` of consecutive row numbers in the given order, beginning at ``start``."""
    sliced = sort_into_slices(df, order)
    slice_stats = (
        sliced.groupBy(SLICE_COLUMN).agg(F.min(POSITION_COLUMN), F.count("*")).collect()
    )
    extents = {
        slice_id: (first_position, row_count)
        for slice_id, first_position, row_count in slice_stats
    }
    offsets, next_number = [], start
    for slice_id in range(max(extents, default=0) + 1):
        first_position, row_count = extents.get(slice_id, (0, 0))
        offsets.append(f"{next_number - first_position}L")
        next_number += row_count
    row_number = F.expr(
        f"{POSITION_COLUMN} + array({', '.join(offsets)})[{SLICE_COLUMN}]"
    )
    return sliced.select(row_number.alias(output_col), "*").drop(
        SLICE_COLUMN, POSITION_COLUMN
    )


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate over a window frame, with a function to merge its within-slice and cross-slice results."""

    value: Column
    aggregate: Callable[[ColumnOrName], Column]
    frame: Callable[[WindowSpec, str], WindowSpec]
    merge: Callable[[Column, Column], Column]


def _preceding_window(group: WindowSpec, order: str) -> WindowSpec:
    return group.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)


def _following_window(group: WindowSpec, order: str) -> WindowSpec:
    # An unbounded following frame takes quadratic time; reversing the sort order makes it linear.
    return group.orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, -1)


def _value_with_position(value: ColumnOrName) -> Column:
    value = as_column(value)
    return F.when(value.isNotNull(), F.struct(POSITION_COLUMN, value.alias("value")))


def _merge_sums(inside: Column, outside: Column) -> Column:
    return F.zeroifnull(inside) + F.zeroifnull(outside)


def _merge_nearest_values(inside: Column, outside: Column) -> Column:
    return F.coalesce(inside, outside)["value"]


def preceding_sum(value: ColumnOrName) -> WindowAggregate:
    """Sum ``value`` over the group's preceding rows; the first row gets 0."""
    return WindowAggregate(as_column(value), F.sum, _preceding_window, _merge_sums)


def group_total(value: ColumnOrName) -> WindowAggregate:
    """Sum ``value`` over the entire group."""
    return WindowAggregate(
        as_column(value),
        F.sum,
        lambda group, _: group,
        lambda inside, total: F.coalesce(total, inside),
    )


def previous_value(value: ColumnOrName) -> WindowAggregate:
    """Find the last non-null ``value`` in the group's preceding rows."""
    return WindowAggregate(
        _value_with_position(value), F.max, _preceding_window, _merge_nearest_values
    )


def next_value(value: ColumnOrName) -> WindowAggregate:
    """Find the first non-null ``value`` in the group's following rows."""
    return WindowAggregate(
        _value_with_position(value), F.min, _following_window, _merge_nearest_values
    )


def _get_boundary_groups(sliced: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows in the first and last group of each slice."""
    if not keys:
        return sliced
    group_hash = F.xxhash64(*keys)
    boundaries = sliced.groupBy(SLICE_COLUMN).agg(
        F.array(
            F.min_by(group_hash, POSITION_COLUMN), F.max_by(group_hash, POSITION_COLUMN)
        ).alias("_edges")
    )
    return sliced.join(F.broadcast(boundaries), SLICE_COLUMN).filter(
        F.array_contains("_edges", group_hash)
    )


def with_window_aggregates(
    sliced: DataFrame, keys: Sequence[str], **aggregates: WindowAggregate
) -> DataFrame:
    """Add one column per aggregate to the output of `sort_into_slices`, which must be sorted by ``keys`` first.

    With no keys, the entire table is one group. Only a slice's first and last groups can extend into other
    slices, so only those are summarised, and at most two rows per slice are broadcast.
    """
    group_window = Window.partitionBy(*keys)
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN)
    summary_exprs = []
    cross_slice_exprs = []
    within_slice_exprs = []
    merged_exprs = []
    for name, spec in aggregates.items():
        summary_exprs.append(spec.aggregate(spec.value).alias(name))
        cross_slice_exprs.append(
            spec.aggregate(name)
            .over(spec.frame(group_window, SLICE_COLUMN))
            .alias(f"_outside_{name}")
        )
        within_slice_exprs.append(
            spec.aggregate(spec.value)
            .over(spec.frame(slice_window, POSITION_COLUMN))
            .alias(name)
        )
        merged_exprs.append(
            spec.merge(F.col(name), F.col(f"_outside_{name}")).alias(name)
        )

    summaries = (
        _get_boundary_groups(sliced, keys)
        .groupBy(*keys, SLICE_COLUMN)
        .agg(*summary_exprs)
    )
    cross_slice_df = summaries.select(
        *keys,
        SLICE_COLUMN,
        F.count("*").over(group_window).alias("_slices"),
        *cross_slice_exprs,
    ).filter("_slices > 1")
    joined = join_matching_nulls(
        sliced.select("*", *within_slice_exprs),
        F.broadcast(cross_slice_df),
        [*keys, SLICE_COLUMN],
    )
    return joined.select(*sliced.columns, *merged_exprs)
