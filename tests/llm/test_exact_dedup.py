"""Tests for exact deduplication and the Bloom filter that keeps unique rows out of the shuffle."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from ordermart.llm import queries
from ordermart.llm.exact_dedup import (
    MAX_FILTER_WORDS,
    RepeatFilter,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpora import (
    query_duckdb,
    make_documents,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

LONG_TEXT = "word " * 400_000
EDGE_CASE_ROWS = [
    (1, "a b"),
    (2, "a\t\n\x0b\x0c\rb"),
    (3, "A b"),
    (4, "a\u00a0b"),
    (5, None),
    (6, ""),
    (7, " "),
    (9, "t ie"),
    (8, "ti e"),
    (None, "tie "),
    (10, "again"),
    (10, "again"),
    (11, LONG_TEXT + "x"),
    (12, LONG_TEXT + "y"),
]


def test_query_matches_reference_sql_without_python_udfs(spark, sample_corpus):
    result_df = queries.exact_duplicates(spark, sample_corpus)
    assert_same_rows(
        result_df, query_duckdb(sample_corpus, queries.statement("exact_duplicates"))
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))


@pytest.mark.parametrize("filter_words", [1, MAX_FILTER_WORDS])
def test_groups_edge_cases_regardless_of_bloom_filter_size(spread, filter_words):
    result_rows = find_exact_duplicates(
        with_conflicting_columns(make_documents(spread, EDGE_CASE_ROWS)), filter_words
    ).collect()
    assert_same_rows(
        [row[:4] for row in result_rows],
        [
            *[(1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True), (4, 4, 1, True)],
            *[(5, 7, 3, False), (6, 7, 3, False), (7, 7, 3, True)],
            *[(8, 8, 3, True), (9, 8, 3, False), (None, 8, 3, False)],
            *[
                (10, 10, 2, True),
                (10, 10, 2, True),
                (11, 11, 1, True),
                (12, 12, 1, True),
            ],
        ],
    )
    digests = {row.doc_id: row.text_sha256 for row in result_rows}
    assert (digests[2], digests[5]) == (
        hashlib.sha256(b"ab").hexdigest(),
        hashlib.sha256().hexdigest(),
    )


def test_drop_duplicates_keeps_one_complete_row_per_group(spread):
    docs = with_conflicting_columns(make_documents(spread, EDGE_CASE_ROWS))
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(
        deduplicated_df,
        {
            tuple(row)
            for row in docs.collect()
            if row.doc_id in (2, 3, 4, 7, 8, 10, 11, 12)
        },
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    duplicate_key = F.expr(
        "CASE WHEN id < 20000 THEN 0 WHEN id < 22000 THEN id DIV 2 WHEN id < 23002 THEN id % 334 + 1 END"
    )
    df = spark.range(60_000).withColumn("repeated", duplicate_key.isNotNull())
    hashed_df = df.withColumn(
        "text_sha256", F.sha2(F.coalesce(duplicate_key, "id").cast("string"), 256)
    )
    unique_df, candidates_df = RepeatFilter.build(hashed_df, MAX_FILTER_WORDS).split(
        hashed_df
    )
    assert unique_df.where("repeated").isEmpty()
    assert unique_df.count() + candidates_df.count() == 60_000
    assert candidates_df.where("NOT repeated").count() < 0.1 * (60_000 - 23_002)
    assert "Exchange hashpartitioning" not in get_physical_plan(unique_df)


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents(spark, [])).isEmpty()
    assert drop_exact_duplicates(make_documents(spark, [])).isEmpty()
