"""Tests for per-source target allocation and rounding by pivotal sampling."""

import random
from collections import Counter, defaultdict

import pytest

from ordermart.llm import mixing, queries
from ordermart.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.llm.corpora import (
    query_duckdb,
    make_documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows


def reference_budget_allocation(sizes, weights, budget, max_copies):
    """Allocate the budget by weight, redistributing any excess until no source exceeds its cap."""
    targets = {
        source: budget * weights[source] / sum(weights.values()) for source in weights
    }
    capped = {
        source: max_copies * sizes[source]
        for source in weights
        if targets[source] > max_copies * sizes[source]
    }
    uncapped_weights = {
        source: weight for source, weight in weights.items() if source not in capped
    }
    return (
        capped
        | reference_budget_allocation(
            sizes, uncapped_weights, budget - sum(capped.values()), max_copies
        )
        if capped
        else targets
    )


def assert_near_targets(plan):
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
        assert row.taken == row.size * row.copies
        assert (
            abs(row.copies - (row.target / row.source_size if row.source_size else 0))
            < 1
        )
    for rows in rows_by_source.values():
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2 + 1e-6
        )


def test_query_meets_redistributed_targets(spark, sample_corpus):
    docs = query_duckdb(sample_corpus, "SELECT doc_id, source, text FROM documents")
    sizes = Counter()
    for _, source, text in docs:
        sizes[source] += len(split_words(text))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}
    targets = reference_budget_allocation(sizes, weights, 1.5 * sizes.total(), 2)
    plan = queries.source_mix(spark, sample_corpus).collect()
    expected = [
        (doc_id, len(split_words(text)), sizes[source], float(targets[source]))
        for doc_id, source, text in docs
    ]
    assert_same_rows([row[:4] for row in plan], expected)
    assert_near_targets(plan)


def test_deep_sampling_tree_preserves_totals_regardless_of_partitioning(spark, spread):
    rng = random.Random(1)
    rows = [
        (doc_id, "w " * rng.randrange(40), rng.choice("aaaabc"))
        for doc_id in range(900)
    ]
    config = MixConfig({"a": 1, "b": 1, "c": 0.2}, volume=0.6)
    plan = plan_mix(make_documents(spark, rows, 1), config, fan_in=9).collect()
    assert_near_targets(plan)
    assert_same_rows(
        plan_mix(make_documents(spread, rows[::-1], 7), config, fan_in=9), plan
    )


def test_pivotal_sampling_preserves_inclusion_probabilities():
    sizes = [90, 40, 40, 7, 3, 1]
    rng = random.Random(3)
    inclusion_counts = Counter()
    for _ in range(20_000):
        candidates = [
            ("s", 0, doc_id, 0, size, 0, 0.3 * size, rng.random())
            for doc_id, size in enumerate(sizes)
        ]
        sampled = list(mixing._pivotal_sample(candidates))
        assert sum(mass > 0 for *_, mass in sampled) <= 1
        assert sum(
            size * copies + mass for *_, size, copies, mass in sampled
        ) == pytest.approx(0.3 * sum(sizes))
        inclusion_counts.update(
            {
                doc_id: copies + mass / size
                for _, _, doc_id, _, size, copies, mass in sampled
            }
        )
    assert all(
        abs(inclusion_counts[doc_id] / 20_000 - 0.3) < 0.015
        for doc_id in range(len(sizes))
    )


def test_handles_edge_case_rows_and_mix_matches_plan(spread):
    rows = [
        (1, None, "B"),
        (2, "", "a"),
        (3, "x y", "a"),
        (3, "x y", "a"),
        (None, "x\u00a0y z", "é"),
        (4, "x", None),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spread, [*rows, (5, "w " * 100_000, "")])
    )
    config = MixConfig((5, 2, 1), volume=1.5)
    plan = plan_mix(docs_df, config).collect()
    assert_same_rows(
        [row[:5] for row in plan],
        [
            *[
                (1, 0, 0, 0.0, 0),
                (2, 0, 4, 8.0, 0),
                (3, 2, 4, 8.0, 4),
                (3, 2, 4, 8.0, 4),
            ],
            *[
                (None, 2, 2, 4.0, 4),
                (4, 1, 1, 2.0, 2),
                (5, 100_000, 100_000, 1.5 * 100_007 - 14, 100_000),
            ],
        ],
    )
    copies = {row.doc_id: row.copies for row in plan}
    assert_same_rows(
        mix_sources(docs_df, config),
        [row for row in docs_df.collect() for _ in range(copies[row.doc_id])],
    )


def test_excludes_unlisted_sources_and_copy_cap_overrides_target_volume(spark):
    plan_df = plan_mix(
        make_documents(spark, [(1, "x", "a"), (2, "y", "b"), (3, "z", None)]),
        MixConfig({"a": 1, None: 3}, 9, 3),
    )
    assert_same_rows(plan_df.select("doc_id", "copies"), [(1, 3), (2, 0), (3, 3)])


def test_handles_empty_input_and_rejects_negative_weight(spark):
    assert plan_mix(make_documents(spark, []), MixConfig([1])).isEmpty()
    with pytest.raises(ValueError, match="weights"):
        MixConfig([1, -1])
