"""Tests for tokenization, packing plans and sequence packing, verified by unpacking the sequences."""

import os
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordermart.llm import complements, queries
from ordermart.llm.complements import plan_patterns
from ordermart.llm.packing import assemble_sequences, place_pieces
from ordermart.llm.tokens import tokenize_into_pieces
from tests.llm.corpora import (
    query_duckdb,
    make_documents,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

CHUNK_SCHEMA = "doc_id long, piece int, length long"


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


def reference_chunks(tokenizer_file, rows, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def sequence_lengths(placements):
    """Return the length of each sequence, asserting that its chunks are contiguous from offset 0."""
    lengths = defaultdict(int)
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    return list(lengths.values())


def test_query_packs_all_tokens_with_near_optimal_sequence_count(
    spark, sample_corpus, tokenizer_file
):
    placements = queries.packed_sequences(spark, sample_corpus).collect()
    expected = reference_chunks(
        tokenizer_file,
        query_duckdb(sample_corpus, "SELECT doc_id, text FROM documents"),
        4096,
    )
    assert_same_rows(
        [row[:5] for row in placements],
        [(*chunk, zlib.crc32(token_bytes)) for *chunk, token_bytes in expected],
    )
    lengths = sequence_lengths(placements)
    assert max(lengths) == 4096 and len(lengths) <= -(-sum(lengths) // 4096) + 1


@pytest.mark.parametrize("by_word", [False, True])
def test_edge_case_rows_round_trip_through_packing(spread, tokenizer_file, by_word):
    edge_case_text = (
        "It's\u00a0ΟΔΟΣ e\u0301 \u0301x\x1cy İ 12,5%\x85<|endoftext|>z 🙂\x0b'll "
        + "q" * 300
    )
    rows = [
        (1, None),
        (2, ""),
        (3, edge_case_text),
        (3, edge_case_text),
        (None, "a " * 63),
        (4, "a " * 64),
        (5, generate_prose(5, 20_000)),
    ]
    chunks_df = tokenize_into_pieces(
        with_conflicting_columns(make_documents(spread, rows)),
        tokenizer_file,
        1,
        64,
        by_word,
    )
    unpacked = []
    for _, length, token_bytes, chunks in assemble_sequences(
        place_pieces(chunks_df, 64)
    ).collect():
        assert len(token_bytes) == 4 * length <= 4 * 64
        ends = [*(chunk.offset for chunk in chunks[1:]), length]
        unpacked += [
            (*chunk[1:], bytes(token_bytes[4 * chunk.offset : 4 * end]))
            for chunk, end in zip(chunks, ends, strict=True)
        ]
    assert_same_rows(
        unpacked,
        [
            (*chunk[:2], chunk[4])
            for chunk in reference_chunks(tokenizer_file, rows, 64)
        ],
    )


def test_places_equal_lengths_deterministically_and_preserves_extra_columns(
    spark, spread
):
    rows = [(doc_id, 0, 3 if doc_id % 3 else 4) for doc_id in range(600)]
    chunks_df = with_conflicting_columns(
        table(spark, CHUNK_SCHEMA, rows, 1)
    ).withColumn("offset", F.lit("old"))
    placements = place_pieces(chunks_df, 10).collect()
    assert (
        sequence_lengths(placements) == [10] * 200 and placements[0].number == "extra"
    )
    assert_same_rows(
        place_pieces(table(spread, CHUNK_SCHEMA, rows[::-1], 4), 10),
        [(*row[:3], *row[-2:]) for row in placements],
    )


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert queries.build_sequence_layout(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        place_pieces(
            table(
                spark, CHUNK_SCHEMA, [(1, 0, 0), (2, 0, None), (3, 0, 11), (4, 0, 10)]
            ),
            10,
        )


def test_exact_complements_use_fewer_sequences_than_best_fit_decreasing():
    histogram = {5: 10**9, 4: 2 * 10**9, 3: 10**9, 2: 2 * 10**9}
    assert (
        sum(num_sequences for _, num_sequences in plan_patterns(histogram, 10))
        == 2 * 10**9
    )
    assert (
        sum(
            num_sequences
            for _, num_sequences in complements._best_fit_decreasing(
                {5: 1, 4: 2, 3: 1, 2: 2}, 10
            )
        )
        == 3
    )
    assert (
        sum(
            num_sequences
            for _, num_sequences in plan_patterns({5: 1, 4: 2, 3: 1, 2: 2}, 10)
        )
        == 2
    )


def test_pairs_short_chunks_with_long_chunks_before_packing_them_separately():
    assert (
        sum(num_sequences for _, num_sequences in plan_patterns({74: 4, 25: 4}, 100))
        == 4
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.dictionaries(st.integers(1, 50), st.integers(1, 4) | st.integers(1, 10**12)))
def test_plan_uses_each_chunk_once_with_at_most_one_half_empty_sequence(histogram):
    used_counts, num_half_empty = Counter(), 0
    for pattern, num_sequences in plan_patterns(histogram, 50):
        assert num_sequences > 0 and 0 < sum(pattern.elements()) <= 50
        num_half_empty += num_sequences * (sum(pattern.elements()) <= 25)
        used_counts.update(
            {length: count * num_sequences for length, count in pattern.items()}
        )
    assert used_counts == histogram and num_half_empty <= 1


def test_incremental_sum_tables_match_full_rebuild():
    unplaced = complements._UnplacedPieces(
        np.bincount([1, 3, 3, 7, 12, 20, 40], minlength=41)
    )
    for length, count in [(3, 1), (40, 1), (3, 1), (1, 1), (20, 1)]:
        unplaced.take(length, count)
        rebuilt = complements._UnplacedPieces(unplaced.counts.copy())
        assert np.array_equal(
            [unplaced.singles, unplaced.pairs, unplaced.triples],
            [rebuilt.singles, rebuilt.pairs, rebuilt.triples],
        )
