"""Tests for each corpus pipeline stage, using a synthetic corpus with injected low-quality rows and duplicates."""

from collections import Counter

import pytest

import corpus_pipeline
from ordermart.sources.scratch import materialize
from tests.llm.corpora import (
    make_documents,
    generate_prose,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows

CLEAN_ROWS = [
    (doc_id, generate_prose(doc_id, 150 + doc_id), "ab"[doc_id % 2])
    for doc_id in range(60)
]
LOW_QUALITY_ROWS = [
    (
        doc_id,
        " ".join(f"{word.upper()}!!" for word in generate_prose(doc_id, 90).split()),
        "a",
    )
    for doc_id in range(60, 90)
]
COPY = (90, CLEAN_ROWS[0][1] + "\n", "b")
NEAR_COPY = (91, CLEAN_ROWS[1][1] + " and so on", "a")
EDGE_CASE_ROWS = [
    (92, None, None),
    (93, "", "a"),
    (None, generate_prose("nameless", 99), None),
    CLEAN_ROWS[2],
    (94, generate_prose("long", 30_000), "b"),
]


def write_corpus(spark, corpus_dir, rows):
    with_conflicting_columns(make_documents(spark, rows)).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    labels = [(row[0], int(row not in LOW_QUALITY_ROWS)) for row in rows]
    table(spark, "doc_id long, quality int", labels).write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [*CLEAN_ROWS, *LOW_QUALITY_ROWS, COPY, NEAR_COPY, *EDGE_CASE_ROWS],
    )


@pytest.fixture(scope="module")
def results(spark, corpus):
    stage_dfs = [spark.read.parquet(f"{corpus}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus), name))
    return stage_dfs


def test_each_filter_removes_only_expected_rows(results):
    id_counts = [
        Counter(row.doc_id for row in stage_df.filter("text <> ''").collect())
        for stage_df in results[:4]
    ]
    assert id_counts[0] - id_counts[1] == Counter(row[0] for row in LOW_QUALITY_ROWS)
    assert id_counts[1] - id_counts[2] == Counter([0, 2])
    assert id_counts[2] - id_counts[3] == Counter([NEAR_COPY[0]])
    assert all(stage_df.dtypes == results[0].dtypes for stage_df in results[:-1])


def test_mixing_upsamples_rows_and_packing_includes_every_copy(results):
    deduplicated = results[3].collect()
    mixed = results[4].collect()
    assert set(mixed) <= set(deduplicated) and max(Counter(mixed).values()) == 2
    word_counts = [
        sum(len(split_words(row.text)) for row in rows)
        for rows in (deduplicated, mixed)
    ]
    assert abs(word_counts[1] - 1.5 * word_counts[0]) <= 30_000 / 2
    assert_same_rows(
        results[5].filter("piece = 0").select("doc_id"),
        [(row.doc_id,) for row in mixed],
    )


def test_end_to_end_run_matches_stage_by_stage_output(spark, corpus, results):
    assert_same_rows(corpus_pipeline.run(spark, corpus), results[-1].collect())


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()
