"""Tests for line, paragraph and passage deduplication."""

import random
import re
import sys

import pytest
from pyspark.sql import functions as F

from ordermart.llm.line_dedup import (
    UnitSplitter,
    _word_offsets,
    remove_repeated_passages,
)
from tests.llm.corpora import make_documents, generate_prose, with_conflicting_columns
from tests.support import assert_same_rows

WHOLE_LINES = UnitSplitter("line", split_sentences=False)


def test_line_dedup_matches_sequential_scan_and_spans_restore_text(spread):
    rng = random.Random(1)
    lines = [
        "Home | About",
        "HOME  |  about",
        "é🙂",
        *(generate_prose(seed, 5) for seed in range(60)),
    ]
    texts = {
        doc_id: "".join(f"{line}\n" for line in rng.choices(lines, k=6))
        for doc_id in range(40)
    }
    seen, expected = set(), dict.fromkeys(texts, "")
    for doc_id, text in texts.items():
        for line in text.splitlines(keepends=True):
            expected[doc_id] += line * (tuple(line.lower().split()) not in seen)
            seen.add(tuple(line.lower().split()))

    actual = remove_repeated_passages(
        make_documents(spread, texts.items()), 1, WHOLE_LINES
    ).collect()
    assert {row.doc_id: row.text for row in actual} == expected
    for doc_id, text, removed_chars, spans in actual:
        for start, end, first_doc_id, first_start in spans:
            text = text[:start] + texts[doc_id][start:end] + text[start:]
            first_line = texts[first_doc_id][first_start:].split("\n")[0]
            assert (
                first_line.lower().split()
                == text[start:].split("\n")[0].lower().split()
            )
        assert text == texts[doc_id] and removed_chars == len(text) - len(
            expected[doc_id]
        )


def test_fully_removes_duplicate_inline_passage_and_short_line(spark):
    passage = generate_prose("passage", 60)
    footer = "\nThanks for reading this page to its end."
    prefix = generate_prose("before", 25).rstrip(".") + " "
    suffix = generate_prose("after", 30)
    rows = [
        (1, f"{generate_prose(1, 30)} {passage}{footer}"),
        (2, f"{prefix}{passage} {suffix}"),
        (3, generate_prose(3, 80) + footer),
    ]
    result_df = remove_repeated_passages(make_documents(spark, rows)).select(
        "doc_id", "text"
    )
    assert_same_rows(
        result_df, [rows[0], (2, prefix + suffix), (3, generate_prose(3, 80) + "\n")]
    )


def test_removes_mid_sentence_duplicates_with_or_without_complete_sentence(spark):
    def generate_unpunctuated(seed, num_words):
        return generate_prose(seed, num_words).replace(".", "")

    passages = [
        f"{generate_unpunctuated('a', 23)}. This one is short. {generate_unpunctuated('b', 24)}",
        generate_unpunctuated("c", 51),
        generate_unpunctuated("d", 20),
    ]
    rows = [(n, f"own{n} {passages[n % 3]} end{n}.") for n in range(6)]
    actual = remove_repeated_passages(make_documents(spark, rows)).collect()
    assert {row.doc_id: row.text for row in actual} == dict(rows[:3]) | {
        n: f"own{n} end{n}." for n in range(3, 6)
    }
    spans = [(row.doc_id, *span) for row in actual for span in row.removed]
    assert_same_rows(
        spans,
        [(n + 3, 5, 6 + len(passage), n, 5) for n, passage in enumerate(passages)],
    )


@pytest.mark.parametrize("size", [None, 5, 20])
def test_anchors_find_same_duplicate_windows_as_sequential_scan(spread, size):
    rng = random.Random(3)
    word_pool = [
        *generate_prose("pool", 1500).split(),
        *["la"] * 60,
        *rng.choices(["é", "🙂"], k=200),
        *["to", "fro"] * 30,
    ]
    seen, rows, expected = set(), [], {}
    for doc_id in range(60):
        starts = rng.choices(range(len(word_pool)), k=3)
        words = [
            f"own{doc_id}",
            *(
                word
                for start in starts
                for word in word_pool[start : start + rng.randrange(60)]
            ),
        ]
        duplicate_indices = set()
        for start in range(len(words) - size + 1 if size else 0):
            window = tuple(words[start : start + size])
            duplicate_indices.update(
                range(start, start + size) if window in seen else ()
            )
            seen.add(window)
        formatted_words = [
            f"{word.upper()}\t " if doc_id % 2 else f"{word} " for word in words
        ]
        rows.append((doc_id, "".join(formatted_words)))
        expected[doc_id] = "".join(
            word for i, word in enumerate(formatted_words) if i not in duplicate_indices
        )
    actual = remove_repeated_passages(
        make_documents(spread, rows), passage_words=size
    ).collect()
    assert {row.doc_id: row.text for row in actual} == expected


def test_paragraph_dedup_ignores_line_breaks_and_prioritizes_by_rank(spark):
    rows = [
        (1, "one two\nthree\n\nown", "late"),
        (2, "One two three\n \nmore", "early"),
        (3, "more", None),
    ]
    rank = F.when(F.col("source") == "early", 1).when(F.col("source") == "late", 2)
    result_df = remove_repeated_passages(
        make_documents(spark, rows), 1, UnitSplitter("paragraph"), rank
    )
    assert_same_rows(
        result_df.select("doc_id", "text"), [(1, "own"), rows[1][:2], (3, "")]
    )


def test_word_offsets_match_unicode_whitespace_boundaries():
    all_chars = "x".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    for text in ("", " ", "a", " \t a  b\n", all_chars):
        assert _word_offsets(text) == [
            match.start() for match in re.finditer(r"\S+", text)
        ]


def test_handles_edge_case_rows(spread):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n\n"),
        (4, "a\nb\na"),
        (4, "a\nb\na"),
        (None, "b\nc"),
        (5, "x\n" * 50_000 + "y"),
    ]
    result_df = remove_repeated_passages(
        with_conflicting_columns(make_documents(spread, rows)), 1
    ).select("doc_id", "text")
    assert_same_rows(
        result_df,
        [
            (1, ""),
            (2, ""),
            (3, " \n\n"),
            (4, "a\nb\n"),
            (4, "a\nb\n"),
            (None, "c"),
            (5, "x\ny"),
        ],
    )


def test_handles_empty_input_and_rejects_unknown_unit(spark):
    assert remove_repeated_passages(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="chapter"):
        UnitSplitter("chapter")
