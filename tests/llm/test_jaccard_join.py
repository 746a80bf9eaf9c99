"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermart.llm import jaccard_join, queries
from ordermart.llm.jaccard_join import drop_near_duplicates, jaccard_components
from ordermart.llm.token_groups import TokenGroup
from ordermart.llm.words import split_into_chunks
from tests.llm.corpora import (
    query_duckdb,
    make_documents,
    generate_prose,
    reference_connected_components,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows


def meets_jaccard_threshold(left, right, threshold):
    return bool(left) and len(left & right) >= threshold * len(left | right)


def brute_force_clusters(texts, width, threshold):
    def build_shingles(words):
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }

    shingles = {
        doc_id: build_shingles(split_words(text)) for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if meets_jaccard_threshold(shingles[a], shingles[b], Fraction(str(threshold)))
    ]
    return [
        (doc_id, len(shingles[doc_id]), root_id)
        for doc_id, root_id in reference_connected_components(shingles, edges).items()
    ]


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(3)] = [
            f"w{rng.randrange(50)}"
        ] * rng.randrange(3)
    return words


def test_query_matches_reference_sql(spark, sample_corpus):
    expected = query_duckdb(sample_corpus, queries.statement("similar_documents"))
    assert_same_rows(queries.similar_documents(spark, sample_corpus), expected)


@pytest.mark.parametrize(
    ("width", "threshold", "group_sets"), [(4, 0.85, 3), (1, 0.8, 256)]
)
def test_matches_brute_force_for_edit_chains_near_threshold(
    spread, width, threshold, group_sets
):
    rng = random.Random(width)
    shared_words = generate_prose("shared", 60).split()
    versions = [
        generate_prose(seed, rng.choice([6, 30, 90])).split()
        + shared_words * (seed % 2)
        for seed in range(20)
    ]
    for _ in range(300):
        versions.append(apply_random_edits(rng, rng.choice(versions), rng.randrange(4)))
    texts = dict(
        zip(
            rng.sample(range(10_000), len(versions)),
            map(" ".join, versions),
            strict=True,
        )
    )
    result_df = jaccard_components(
        make_documents(spread, texts.items()), width, threshold, group_sets
    )
    assert_same_rows(result_df, brute_force_clusters(texts, width, threshold))


def test_large_near_duplicate_cluster_compares_few_group_pairs(spark, monkeypatch):
    call_stats, original_open = [], jaccard_join._open

    def open_spy(candidates, groups, threshold):
        call_stats.append(
            (candidates.select("group", "target").distinct().count(), groups.count())
        )
        return original_open(candidates, groups, threshold)

    monkeypatch.setattr(jaccard_join, "_open", open_spy)
    rows = [
        (doc_id, f"{generate_prose('family', 200)} copy{doc_id}")
        for doc_id in range(1, 2001)
    ]
    result_df = jaccard_components(make_documents(spark, rows), group_sets=10)
    assert_same_rows(result_df.groupBy("component_id").count(), [(1, 2000)])
    assert (
        call_stats[0][1] > 100
        and sum(num_pairs for num_pairs, _ in call_stats) < 3 * call_stats[0][1]
    )


LONG_TEXT = generate_prose("long", 200_000)
EDGE_CASE_ROWS = [
    *[
        (1, None),
        (2, ""),
        (3, " \t"),
        (4, "Two Words"),
        (5, "two\nwords"),
        (6, "Été x"),
        (7, "été x"),
    ],
    *[
        (8, "same row"),
        (8, "same row"),
        (None, "same ROW"),
        (None, "alone"),
        (9, LONG_TEXT),
        (10, LONG_TEXT + " end"),
    ],
]


def test_assigns_components_to_edge_case_rows(spread):
    actual = jaccard_components(
        with_conflicting_columns(make_documents(spread, EDGE_CASE_ROWS))
    ).collect()
    assert_same_rows(
        [(row.doc_id, min(row.n_shingles, 2), row.component_id) for row in actual],
        [
            *[
                (1, 0, 1),
                (2, 0, 2),
                (3, 0, 3),
                (4, 1, 4),
                (5, 1, 4),
                (6, 1, 6),
                (7, 1, 7),
            ],
            *[
                (8, 1, 8),
                (8, 1, 8),
                (None, 1, 8),
                (None, 1, None),
                (9, 2, 9),
                (10, 2, 9),
            ],
        ],
    )
    assert max(row.n_shingles for row in actual) == 200_001 - 4


def test_dedup_keeps_first_document_per_component_and_all_columns(spark):
    docs_df = with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
    duplicate_texts = ("two\nwords", "same ROW", LONG_TEXT + " end")
    assert_same_rows(
        drop_near_duplicates(docs_df),
        [row for row in docs_df.collect() if row.text not in duplicate_texts],
    )


def test_handles_empty_input_and_rejects_zero_threshold(spark):
    assert jaccard_components(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        jaccard_components(make_documents(spark, []), threshold=0)


token_sets = st.lists(st.sets(st.integers(-6, 6), min_size=1), min_size=1, max_size=12)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(token_sets, token_sets, st.fractions(Fraction(1, 10), 1, max_denominator=20))
def test_union_bound_has_no_false_negatives(query_sets, target_sets, threshold):
    def round_trip(sets):
        return TokenGroup.from_bytes(
            TokenGroup.of([np.array(sorted(tokens)) for tokens in sets]).to_bytes()
        )

    expected = any(
        meets_jaccard_threshold(query, target, threshold)
        for query in query_sets
        for target in target_sets
    )
    assert (
        round_trip(query_sets).links_into(round_trip(target_sets), threshold)
        == expected
    )


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(token_sets, token_sets, st.fractions(Fraction(1, 10), 1, max_denominator=20))
def test_matching_groups_share_prefix_token_with_compatible_size_bounds(
    query_sets, target_sets, threshold
):
    def get_size_bounds(sets):
        group = TokenGroup.of([np.array(sorted(tokens)) for tokens in sets])
        bounds = zip(*group.leading_tokens(group.tokens % 3, threshold), strict=True)
        return dict(zip(group.tokens, bounds, strict=True))

    left = get_size_bounds(query_sets)
    right = get_size_bounds(target_sets)
    if any(
        meets_jaccard_threshold(query, target, threshold)
        for query in query_sets
        for target in target_sets
    ):
        assert any(
            left[token][0] <= right[token][1] and right[token][0] <= left[token][1]
            for token in left.keys() & right.keys()
        )


@settings(deadline=None, derandomize=True, database=None)
@given(st.text("ab \n"), st.integers(1, 5))
def test_chunks_cover_text_without_splitting_words(text, chunk_size):
    chunks = list(split_into_chunks(text.encode(), chunk_size))
    assert b"".join(chunks) == text.encode()
    assert [word for chunk in chunks for word in chunk.split()] == text.encode().split()
