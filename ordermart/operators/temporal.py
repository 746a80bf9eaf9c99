"""Temporal operators: validity periods, as-of joins and time series gap filling."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.operators.frames import union_all, filter_not_null
from ordermart.operators.ordered import (
    next_value,
    previous_value,
    with_window_aggregates,
    sort_into_slices,
    preceding_sum,
)
from ordermart.sources.scratch import materialize


def versions(
    df: DataFrame, keys: Sequence[str], time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history by collapsing each key's consecutive rows with unchanged ``tracked_cols``.

    Each key must have at most one row per timestamp; null timestamps sort first. Returns the keys,
    ``version_no``, the tracked columns, ``valid_from``, the exclusive ``valid_to`` and ``is_current``.
    """
    state = F.struct(*tracked_cols)
    with_previous = with_window_aggregates(
        sort_into_slices(df, [*keys, time_col]), keys, _previous=previous_value(state)
    )
    version_starts = materialize(
        with_previous.filter(~state.eqNullSafe(F.col("_previous"))).drop("_previous"),
        "version-starts",
    )
    return with_window_aggregates(
        version_starts,
        keys,
        _earlier=preceding_sum(F.lit(1)),
        valid_to=next_value(time_col),
    ).select(
        *keys,
        (F.col("_earlier") + 1).cast("int").alias("version_no"),
        *tracked_cols,
        F.col(time_col).alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def as_of_join(
    events: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_id_col: str,
    into: str,
) -> DataFrame:
    """Join each event to the latest change for its key at or before the event's ``time_col``.

    The change's remaining columns form the struct ``into``, which is null if there is no such change. Null keys
    never match, and each key must have at most one change per timestamp. Events and changes are unioned into one
    timeline to avoid a range join; ``event_id_col`` lets a key's simultaneous events spread across partitions.
    """
    payload = F.struct(
        *[name for name in changes.columns if name not in (*keys, time_col)]
    )
    timeline = union_all(
        [
            events.withColumn("_is_event", F.lit(True)),
            filter_not_null(changes, *keys, time_col).select(
                *keys,
                time_col,
                F.lit(False).alias("_is_event"),
                payload.alias("_change"),
            ),
        ]
    )
    sliced = sort_into_slices(timeline, [*keys, time_col, "_is_event", event_id_col])
    forward_filled = with_window_aggregates(
        sliced, keys, **{into: previous_value("_change")}
    )
    return forward_filled.filter("_is_event").select(*events.columns, into)


def fill_missing_days(
    daily: DataFrame,
    keys: Sequence[str],
    date_col: str,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return one row per key and day from ``start_date`` through ``end_date``, filling missing days with zeros.

    ``daily`` must have at most one row per key and day, so the date range bounds the group size. Each row is
    exploded to cover the missing days after it, and a key's first row also covers those before it.
    """
    date_window = Window.partitionBy(*keys).orderBy(date_col)
    span_start = F.when(
        F.lag(date_col).over(date_window).isNull(), F.lit(start_date)
    ).otherwise(F.col(date_col))
    span_end = F.coalesce(
        F.date_sub(F.lead(date_col).over(date_window), 1), F.lit(end_date)
    )
    spans = daily.filter(F.col(date_col).between(start_date, end_date)).select(
        "*", span_start.alias("_start"), span_end.alias("_end")
    )
    exploded = spans.select(
        "*",
        F.explode(F.sequence(F.lit(0), F.datediff("_end", "_start"))).alias("_offset"),
    )
    filled_date = F.date_add("_start", "_offset")
    measures = [name for name in daily.columns if name not in (*keys, date_col)]
    return exploded.select(
        *keys,
        filled_date.alias(date_col),
        *[
            F.when(filled_date == F.col(date_col), F.col(name)).otherwise(0).alias(name)
            for name in measures
        ],
    )
