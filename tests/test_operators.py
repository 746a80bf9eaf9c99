"""Test the generic operators against brute-force reference results on multi-partition data."""

import itertools
import random
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermart.operators import joins, ordered
from ordermart.operators.components import connected_components
from ordermart.operators.dedup import first_per_key, last_per_key
from ordermart.operators.quantiles import exact_percentiles
from ordermart.operators.temporal import as_of_join, fill_missing_days, versions
from tests.support import assert_same_rows, frame, collect_rows


@pytest.fixture
def draw():
    return random.Random(7)


def draw_skewed_key(rng):
    return rng.choice(["hot"] * 10 + [None] * 5 + ["a", "b", "c", "z"])


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def test_dedup_keeps_one_row_per_key_and_preserves_nulls(spread):
    rows = [("a", 2, "x"), ("a", 1, None), (None, 3, "y"), (None, 4, None)]
    df = frame(spread, "key string, seq int, value string", rows)
    assert_same_rows(
        first_per_key(df, ["key"], ["seq"]), [("a", 1, None), (None, 3, "y")]
    )
    assert_same_rows(
        last_per_key(df, ["key"], ["seq"]), [("a", 2, "x"), (None, 4, None)]
    )


def test_null_keys_match_in_skew_safe_join_but_not_in_lookup_join(spread):
    left_df = frame(spread, "key string, x int", [("a", 1), (None, 2), ("b", 3)])
    right_df = frame(
        spread, "key string, y int", [("a", 4), ("a", 5), (None, 6), ("", 7)]
    )
    common_rows = [("a", 1, 4), ("a", 1, 5), ("b", 3, None)]
    assert_same_rows(
        joins.skew_safe_left_join(left_df, right_df, ["key"]),
        [*common_rows, (None, 2, 6)],
    )
    assert_same_rows(
        joins.lookup_join(left_df, right_df, ["key"]), [*common_rows, (None, 2, None)]
    )


def test_prefilter_applies_only_within_broadcast_key_limit(spread, monkeypatch):
    table_df = frame(spread, "key string", zip(["a", "a", "b", None]))
    batch_df = frame(spread, "key string", zip(["a", "z", None, None]))
    assert_same_rows(
        joins.prefilter_by_batch_keys(table_df, batch_df, "key"), zip(["a", "a", None])
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 2)
    assert joins.prefilter_by_batch_keys(table_df, batch_df, "key") is table_df


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_consecutive_regardless_of_partitioning(
    spread, draw, partitions
):
    values = draw.sample(range(10**6), 500)
    df = frame(spread, "value int", zip(values)).repartition(partitions)
    numbered_df = ordered.add_row_numbers(df, [F.desc("value")], "n", start=2**40)
    assert_same_rows(numbered_df, enumerate(sorted(values, reverse=True), 2**40))


def test_window_aggregates_span_slices_of_hot_key(spread, draw):
    rows = [
        (draw_skewed_key(draw), position, draw.choice([None] * 60 + [1, 5]))
        for position in range(400)
    ]
    sliced_df = ordered.sort_into_slices(
        frame(spread, "key string, place int, value int", rows), ["key", "place"]
    )
    assert (
        sliced_df.filter("key = 'hot'").select(ordered.SLICE_COLUMN).distinct().count()
        >= 3
    )
    result_df = ordered.with_window_aggregates(
        sliced_df,
        ["key"],
        before=ordered.preceding_sum("value"),
        total=ordered.group_total("place"),
        previous=ordered.previous_value("value"),
        following=ordered.next_value("value"),
    )
    expected = []
    for key, position, value in rows:
        earlier = [v for k, p, v in rows if k == key and p < position and v is not None]
        later = [v for k, p, v in rows if k == key and p > position and v is not None]
        total = sum(p for k, p, _ in rows if k == key)
        expected.append(
            (
                key,
                position,
                value,
                sum(earlier),
                total,
                [None, *earlier][-1],
                [*later, None][0],
            )
        )
    assert_same_rows(
        result_df.drop(ordered.SLICE_COLUMN, ordered.POSITION_COLUMN), expected
    )


def test_percentiles_are_exact(spread, draw):
    rows = [
        (draw_skewed_key(draw), draw.choice([3, draw.randrange(1000)]))
        for _ in range(500)
    ] + [("alone", 4)]
    quantiles = {"lowest": 0.0, "median": 0.5, "tail": 0.95, "highest": 1.0}
    result_df = exact_percentiles(
        frame(spread, "key string, value int", [*rows, ("a", None)]),
        ["key"],
        "value",
        quantiles,
    )
    expected = [
        (
            key,
            len(values),
            np.mean(values),
            *np.quantile(values, list(quantiles.values())),
        )
        for key, values in group_by_key(rows).items()
    ]
    assert_same_rows(result_df, expected)


def test_as_of_join_matches_latest_change_at_or_before_event(spread, draw):
    events = [
        (draw_skewed_key(draw), draw.randrange(40), event_id) for event_id in range(300)
    ]
    changes = {
        (draw_skewed_key(draw), draw.randrange(40)): draw.choice(["x", "y", None])
        for _ in range(15)
    }
    joined_df = as_of_join(
        frame(spread, "key string, at int, id int", events),
        frame(
            spread,
            "key string, at int, state string",
            [(*key_ts, state) for key_ts, state in changes.items()],
        ),
        ["key"],
        "at",
        "id",
        into="change",
    )

    def get_latest_change(key, event_ts):
        timestamps = [
            ts
            for change_key, ts in changes
            if key is not None and change_key == key and ts <= event_ts
        ]
        return (changes[key, max(timestamps)],) if timestamps else None

    assert_same_rows(
        joined_df,
        [
            (key, ts, event_id, get_latest_change(key, ts))
            for key, ts, event_id in events
        ],
    )


def test_new_version_starts_when_tracked_value_changes(spread, draw):
    rows = [
        (draw_skewed_key(draw), ts, draw.choice(["x", "x", "x", "y", None]))
        for ts in range(300)
    ]
    expected = []
    for key, timeline in group_by_key(
        (key, (ts, state)) for key, ts, state in rows
    ).items():
        starts = [
            next(run) for _, run in itertools.groupby(timeline, lambda entry: entry[1])
        ]
        ends = [ts for ts, _ in starts[1:]] + [None]
        expected += [
            (key, i + 1, state, ts, ends[i], ends[i] is None)
            for i, (ts, state) in enumerate(starts)
        ]
    df = frame(spread, "key string, at int, state string", rows)
    assert_same_rows(versions(df, ["key"], "at", ["state"]), expected)


def test_missing_days_are_filled_with_zeros(spread):
    days = [date(2020, 1, day) for day in range(1, 8)]
    daily_df = frame(
        spread,
        "key string, day date, n int",
        [("a", days[1], 5), ("a", days[3], 6), ("b", days[6], 7)],
    )
    expected = [("a", day, n) for day, n in zip(days, [0, 5, 0, 6, 0], strict=False)]
    assert_same_rows(
        fill_missing_days(daily_df, ["key"], "day", days[0], days[4]), expected
    )


def within_one_edit(left, right):
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    return left[1:] in (right, right[1:]) or left == right[1:]


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = range(600)
    star = range(1000, 1400)
    ring = range(2000, 2005)
    edges = [
        *itertools.pairwise(chain),
        *((1000, leaf) for leaf in star),
        *itertools.pairwise([*ring, 2000]),
    ]
    node_labels = collect_rows(
        connected_components(
            frame(spark, "a int, b int", [*edges, *edges[:50], (9000, 9000)])
        )
    )
    components = group_by_key((component, node) for node, component in node_labels)
    assert sorted(map(sorted, components.values())) == [
        list(chain),
        list(star),
        list(ring),
    ]
    assert all(component in nodes for component, nodes in components.items())
