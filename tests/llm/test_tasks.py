"""Tests for converting Arrow batches to Python rows."""

import pyarrow as pa
import pytest

from ordermart.llm.tasks import _to_values


@pytest.mark.parametrize(
    "values",
    [
        [[1, 2], None, [], [-(1 << 63), (1 << 63) - 1], [3]],
        [[1, None], [(1 << 62) + 1], None],
        [
            [{"start": 0, "first": None}],
            None,
            [{"start": 1, "first": 7}, {"start": 2, "first": 8}],
        ],
        [{"words": ["a", None]}, None, {"words": None}, {"words": ["é"]}],
        [[[1], None], [[], [2, 3]], None],
    ],
)
def test_nested_columns_preserve_values_and_nulls_in_every_slice(values):
    column = pa.array(values)
    for start in range(len(values)):
        for end in range(start, len(values) + 1):
            assert _to_values(column[start:end]) == values[start:end]
