"""Pack document pieces into training sequences using exact complements and best-fit bin packing.

Pieces of equal length are interchangeable, so a global packing plan is computed from the length histogram,
which has at most one row per possible length. Spark then numbers the pieces in length order and maps each range
of row numbers to its slots in the plan. No task collects all pieces of one length, even if lengths are skewed.
"""

from collections.abc import Iterator, Mapping
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.complements import plan_patterns
from ordermart.operators.ordered import add_row_numbers
from ordermart.sources.scratch import materialize

_RUN_COLUMNS = ("length", "first", "stop", "first_sequence", "each", "first_offset")


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, filling each sequence contiguously from 0.

    Expects ``doc_id``, a ``piece`` index and a ``length`` from 1 to ``capacity``, as produced by
    `tokenize_into_pieces`; any other length raises ValueError. Length ties are broken by id and index for determinism.
    Null ids are allowed, and each duplicate row gets its own slot. Other columns pass through, but existing
    ``sequence_id`` and ``offset`` columns are overwritten. Empty input returns no rows.
    """
    materialized = materialize(
        pieces.drop("sequence_id", "offset").select(F.struct("*").alias("row")),
        "pieces",
    )
    keyed = materialized.select(
        "row",
        "row.doc_id",
        "row.piece",
        F.col("row.length").cast("long").alias("length"),
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(keyed.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )

    plan_rows = [
        dict(zip(_RUN_COLUMNS, run, strict=True))
        for run in _generate_placement_runs(histogram, capacity)
    ]
    plan_table = pa.Table.from_pylist(
        plan_rows, pa.schema(dict.fromkeys(_RUN_COLUMNS, pa.int64()))
    )
    numbered = add_row_numbers(keyed, ["length", "doc_id", "piece"], "number", start=0)
    joined = numbered.join(
        F.broadcast(pieces.sparkSession.createDataFrame(plan_table)), "length"
    )
    return joined.filter("number >= first AND number < stop").selectExpr(
        "row.*",
        "first_sequence + (number - first) div each AS sequence_id",
        "first_offset + (number - first) % each * length AS offset",
    )


def _generate_placement_runs(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield the row number range assigned to each (pattern, length) pair. There are only a few per possible length."""
    lengths = sorted(histogram)
    next_row = dict(
        zip(
            lengths,
            accumulate((histogram[length] for length in lengths), initial=0),
            strict=False,
        )
    )
    first_sequence = 0
    for pattern, num_sequences in plan_patterns(histogram, capacity):
        offset = 0
        for length, piece_count in sorted(pattern.items(), reverse=True):
            yield length, next_row[length], next_row[
                length
            ] + piece_count * num_sequences, first_sequence, piece_count, offset
            next_row[length] += piece_count * num_sequences
            offset += piece_count * length
        first_sequence += num_sequences


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence: ``sequence_id``, ``length``, concatenated ``ids`` and ``pieces``.

    ``pieces`` lists ``offset``, ``doc_id`` and ``piece`` in offset order and can be used to build attention masks.
    """
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "piece", "ids"))
    )
    sequences = placed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_parts.alias("parts")
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.aggregate(
            "parts", F.lit(b""), lambda acc, part: F.concat(acc, part["ids"])
        ).alias("ids"),
        F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )
