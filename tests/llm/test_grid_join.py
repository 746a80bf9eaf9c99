"""Tests for the epsilon grid order join against a brute-force all-pairs comparison."""

import numpy as np
import pytest

from ordermart.llm import grid_join, queries
from ordermart.llm.grid_join import find_near_duplicate_vectors
from tests.llm.corpora import (
    query_duckdb,
    reference_connected_components,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"
NAN, INFINITY = float("nan"), float("inf")


def brute_force_dedup(vectors, labels, min_cosine):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= min_cosine)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )
    components = reference_connected_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()), root_id, vec_id == root_id)
        for vec_id, root_id in components.items()
    ]


def make_embeddings(spark, vectors, labels):
    return table(
        spark,
        EMBEDDING_SCHEMA,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist(), strict=True),
    )


def test_query_matches_reference_sql(spark, sample_corpus):
    expected = query_duckdb(sample_corpus, queries.statement("similar_embeddings"))
    assert_same_rows(queries.similar_embeddings(spark, sample_corpus), expected)


@pytest.mark.parametrize("block_rows", [30, 4096])
def test_matches_brute_force_with_clusters_duplicates_and_label_skew(
    spread, block_rows
):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(60, 12))[rng.integers(60, size=1500)] + rng.normal(
        0, 0.35, (1500, 12)
    )
    vectors[::3] = vectors[0]
    labels = rng.choice(4, 1500, p=[0.7, 0.1, 0.1, 0.1])
    result_df = find_near_duplicate_vectors(
        make_embeddings(spread, vectors, labels), 0.93, block_rows=block_rows
    )
    assert_same_rows(result_df, brute_force_dedup(vectors, labels, 0.93))


def test_prunes_distant_block_pairs(spark, monkeypatch):
    pair_counts = []
    original_compare = grid_join._compare_blocks

    def compare_spy(sorted_df, pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_compare(sorted_df, pairs_df, *args)

    monkeypatch.setattr(grid_join, "_compare_blocks", compare_spy)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(2000, 3)) @ rng.normal(size=(3, 16))
    labels = np.zeros(2000, int)
    result_df = find_near_duplicate_vectors(
        make_embeddings(spark, vectors, labels), 0.9995, block_rows=20
    )
    assert_same_rows(result_df, brute_force_dedup(vectors, labels, 0.9995))
    assert pair_counts[0] < 0.2 * 100 * 101 / 2


def test_handles_edge_case_rows(spread):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, NAN], [INFINITY, 1.0]]
    singletons = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2, 100)
    ]
    singletons += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0], 2),
        (23, [1.0, 1.0, 0.0], 1),
    ]
    duplicates = [
        (1, [1e300, 1e300], 1),
        (2, [1e-300, 1e-300], 1),
        (3, [1.0, 1.0], 1),
        (3, [1.0, 1.0], 1),
    ]
    embeddings_df = with_conflicting_columns(
        table(
            spread, EMBEDDING_SCHEMA, [*singletons, *duplicates, (None, [1.0, 1.1], 1)]
        )
    )
    expected = [
        (1, 4, 1, True),
        (2, 4, 1, False),
        (3, 4, 1, False),
        (3, 4, 1, False),
        (None, 4, 1, False),
    ]
    assert_same_rows(
        find_near_duplicate_vectors(embeddings_df),
        [*expected, *((row[0], 0, row[0], True) for row in singletons)],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(table(spark, EMBEDDING_SCHEMA, [])).isEmpty()
