"""Deduplicate passages across a corpus by hashing lines or paragraphs.

Texts are split into units, which are normalised and hashed. Units are grouped by digest across the corpus;
the highest-priority occurrence is kept, and the duplicates are removed from their texts.

A passage may also start or end mid-line, so every sliding window of words is a unit too. Most windows don't need
their own row. Each has an anchor (its minimizer, the n-gram with the smallest hash), and consecutive windows that
share it form an anchor span. Equal windows have equal anchors, so prefiltering on anchors misses no duplicates:

- If an anchor occurs once, none of its windows is duplicated.
- A duplicate of an entire anchor span is removed as one unit.
- Windows are compared individually only for anchors with several distinct spans, using the first copy of each.
"""

import contextlib
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from ordermart.llm.columns import (
    DOCUMENT_KEY,
    document_key,
    doc_id_sort_fields,
    text_or_empty,
)
from ordermart.llm.tasks import map_rows
from ordermart.operators.joins import join_matching_nulls
from ordermart.sources.scratch import materialize, create_scratch_dir, temporary_tables

# A unit includes its delimiter and any trailing whitespace, so units cover a text without gaps.
_UNIT_DELIMITERS = {
    "line": re.compile(r"[\r\n]\s*"),
    "paragraph": re.compile(r"\n[^\S\n]*\n\s*"),
}
_SENTENCE_END = re.compile(r"[.!?]\s+")
_MIN_SENTENCE_WORDS = 4

# Lookup table ending one past the last whitespace code point (U+3000). Higher code points clip to the final entry.
_IS_SPACE = np.array([chr(code_point).isspace() for code_point in range(0x3002)])

PASSAGE_WORDS = 20

_HASH_BYTES = 8

# One odd hash multiplier per anchor word. Anchor length only affects performance: longer anchors match less often
# by chance, but produce more spans.
_ANCHOR_FACTORS = np.array(
    [xxh3_64_intdigest(bytes([position])) | 1 for position in range(7)], np.uint64
)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_UNIT_FIELDS = "start long, end long, digest binary"
_UNITS_SCHEMA = f"doc_id long, text_hash long, rank double, {_UNIT_FIELDS}, windows array<struct<{_UNIT_FIELDS}>>"
_REMOVED_SPANS_FIELD = (
    "removed array<struct<start long, end long, first_doc_id long, first_start long>>"
)


@dataclass(frozen=True)
class UnitSplitter:
    """Splits text into units, either by ``"line"`` or by ``"paragraph"`` (delimited by blank lines).

    With ``split_sentences``, units are also split after every sentence of four or more words, so individual
    sentences can be deduplicated. A duplicate line is still detected in full.
    """

    kind: str = "line"
    split_sentences: bool = False

    def __post_init__(self):
        if self.kind not in _UNIT_DELIMITERS:
            raise ValueError(
                f"A unit is one of {sorted(_UNIT_DELIMITERS)}, not {self.kind!r}."
            )

    def cut(self, text: str) -> Iterator[tuple[int, int, bytes]]:
        """Yield (start, end, digest) for each unit. Digests ignore case, spacing and Unicode normalisation form."""
        start = 0
        for stop in [
            *(match.end() for match in _UNIT_DELIMITERS[self.kind].finditer(text)),
            len(text),
        ]:
            sentence_ends = (
                _SENTENCE_END.finditer(text, start, stop)
                if self.split_sentences
                else ()
            )
            position, words = start, []
            for end in [
                *(match.end() for match in sentence_ends if match.end() < stop),
                stop,
            ]:
                sentence = (
                    unicodedata.normalize("NFKC", text[position:end]).casefold().split()
                )
                position = end
                words += sentence
                if len(sentence) >= _MIN_SENTENCE_WORDS or (end == stop and words):
                    yield start, end, xxh3_128_digest(" ".join(words).encode())
                    start, words = end, []
            start = stop


def _word_hashes(text: str) -> np.ndarray:
    """Return one hash per word of the original text, even if normalisation inserts a space into a word."""
    if unicodedata.is_normalized("NFKC", text):
        words = text.casefold().split()
    else:
        words = [
            unicodedata.normalize("NFKC", word).casefold() for word in text.split()
        ]
    return np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, words)), np.uint64, len(words)
    )


def _word_offsets(text: str) -> list[int]:
    """Return the start offset of each word, in code points."""
    is_space = _IS_SPACE.take(
        np.frombuffer(f" {text}".encode("utf-32-le"), "<u4"), mode="clip"
    )
    return np.flatnonzero(is_space[:-1] > is_space[1:]).tolist()


def _windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a sliding window view of ``size`` hashes. NumPy's helper has more overhead than scanning most texts."""
    return np.ndarray(
        (len(hashes) - size + 1, size),
        hashes.dtype,
        hashes,
        strides=(_HASH_BYTES, _HASH_BYTES),
    )


def _anchor_spans(
    word_hashes: np.ndarray, window_size: int
) -> list[tuple[int, int, int]]:
    """Return (anchor, start word, end word) for each run of consecutive windows with the same anchor position."""
    if len(word_hashes) < window_size:
        return []
    factors = _ANCHOR_FACTORS[:window_size]
    ngram_hashes = (_windows(word_hashes, len(factors)) @ factors).view(np.int64)
    num_windows = len(word_hashes) - window_size + 1
    anchor_positions = _windows(ngram_hashes, window_size - len(factors) + 1).argmin(
        axis=1
    ) + np.arange(num_windows)
    starts = [
        0,
        *(np.flatnonzero(anchor_positions[1:] != anchor_positions[:-1]) + 1).tolist(),
    ]
    ends = [next_start + window_size - 1 for next_start in (*starts[1:], num_windows)]
    return list(
        zip(ngram_hashes[anchor_positions[starts]].tolist(), starts, ends, strict=True)
    )


@contextlib.contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each write, unless the session already configures it."""
    with contextlib.ExitStack() as stack:
        if spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
            stack.callback(spark.conf.unset, _SHUFFLE_CLEANUP_CONF)
        yield


def _materialize_with_cleanup(df: DataFrame, label: str) -> DataFrame:
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df, label)


def _find_shared_anchors(texts: DataFrame, window_size: int) -> DataFrame:
    """Return each document's non-unique ``anchors``, and the ``varied`` subset that has several distinct spans."""

    def extract_anchors(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *key, text in rows:
            word_hashes = _word_hashes(text)
            spans, hash_view = _anchor_spans(word_hashes, window_size), memoryview(
                word_hashes
            )
            digests = [
                xxh3_64_intdigest(hash_view[start:end]) - (1 << 63)
                for _, start, end in spans
            ]
            yield *key, [anchor for anchor, _, _ in spans], digests

    schema = "doc_id long, text_hash long, anchor array<long>, digest array<long>"
    doc_anchors = map_rows(texts.select(*DOCUMENT_KEY, "text"), extract_anchors, schema)
    spark = texts.sparkSession
    location = create_scratch_dir(spark, "shared-anchors")
    with temporary_tables(spark), _shuffle_cleanup_enabled(spark):
        spans = materialize(
            doc_anchors.select(
                *DOCUMENT_KEY, F.inline(F.arrays_zip("anchor", "digest"))
            ),
            "anchors",
        )
        has_variants = (F.min("digest") != F.max("digest")).alias("varies")
        anchor_stats = spans.groupBy("anchor").agg(
            F.count("*").alias("occurrences"), has_variants
        )
        shared_anchors = join_matching_nulls(
            spans, anchor_stats.filter("occurrences > 1"), ["anchor"], "inner"
        )
        per_document = shared_anchors.groupBy(*DOCUMENT_KEY).agg(
            F.collect_set("anchor").alias("anchors"),
            F.collect_set(F.when(F.col("varies"), F.col("anchor"))).alias("varied"),
        )
        per_document.write.mode("append").parquet(location)
    return spark.read.schema(per_document.schema).parquet(location)


def _hash_anchor_spans(
    text: str, window_size: int, anchors: set[int], varied_anchors: set[int]
) -> Iterator[tuple]:
    """Yield (start, end, digest, windows) for each span of ``anchors``, hashing windows only for ``varied_anchors``."""
    word_hashes = _word_hashes(text)
    offsets = [*_word_offsets(text), len(text)]
    hash_view = memoryview(word_hashes)

    def hash_windows(start: int, end: int) -> list[tuple[int, int, bytes]]:
        starts = range(start, end - window_size + 1)
        return [
            (
                offsets[i],
                offsets[i + window_size],
                xxh3_128_digest(hash_view[i : i + window_size]),
            )
            for i in starts
        ]

    for anchor, start, end in _anchor_spans(word_hashes, window_size):
        if anchor in anchors:
            digest = xxh3_128_digest(hash_view[start:end])
            yield offsets[start], offsets[end], digest, (
                hash_windows(start, end) if anchor in varied_anchors else None
            )


def _occurrence_sort_key(*extra_columns: str) -> Column:
    return F.struct("rank", *doc_id_sort_fields(), "text_hash", "start", *extra_columns)


def _find_later_occurrences(units: DataFrame) -> DataFrame:
    digest_stats = units.groupBy("digest").agg(
        F.min(_occurrence_sort_key()).alias("first"), F.count("*").alias("occurrences")
    )
    non_unique = join_matching_nulls(
        units, digest_stats.filter("occurrences > 1"), ["digest"], "inner"
    )
    duplicates = non_unique.filter(_occurrence_sort_key() != F.col("first")).selectExpr(
        *DOCUMENT_KEY,
        "start",
        "end",
        "first.doc_id AS first_doc_id",
        "first.start AS first_start",
    )
    return _materialize_with_cleanup(duplicates, "repeated-units")


def find_repeated_units(
    docs: DataFrame,
    splitter: UnitSplitter = UnitSplitter(),
    rank: Column | None = None,
    passage_words: int | None = PASSAGE_WORDS,
) -> DataFrame:
    """Return every duplicate unit, with the ``first_doc_id`` and ``first_start`` of its first occurrence.

    Units come from ``splitter``, plus sliding windows of ``passage_words`` words unless it is None; they may overlap.
    Occurrences are ordered by ``rank`` (numeric, per document; ascending, nulls last), ``doc_id`` and offset.
    ``start`` and ``end`` are zero-based code point offsets into the original text.
    """
    if passage_words is not None and passage_words < 1:
        raise ValueError("A passage has at least one word.")

    def extract_units(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *key, text, anchors, varied in rows:
            yield from ((*key, *unit, None) for unit in splitter.cut(text))
            if anchors:
                yield from (
                    (*key, *unit)
                    for unit in _hash_anchor_spans(
                        text, passage_words, set(anchors), set(varied)
                    )
                )

    rank_col = (
        F.lit(0.0)
        if rank is None
        else F.coalesce(rank.cast("double"), F.lit(float("inf")))
    )
    texts = docs.select(
        *document_key(), rank_col.alias("rank"), text_or_empty().alias("text")
    )
    if passage_words is None:
        with_anchors = texts.withColumns(
            {"anchors": F.lit(None), "varied": F.lit(None)}
        )
    else:
        with_anchors = join_matching_nulls(
            texts, _find_shared_anchors(texts, passage_words), DOCUMENT_KEY
        )
    units = _materialize_with_cleanup(
        map_rows(with_anchors, extract_units, _UNITS_SCHEMA), "text-units"
    )

    variants = (
        units.filter("windows IS NOT NULL")
        .groupBy("digest")
        .agg(F.min(_occurrence_sort_key("windows")).alias("first"))
    )
    windows = _materialize_with_cleanup(
        variants.select("first.*").select(*DOCUMENT_KEY, "rank", F.inline("windows")),
        "text-windows",
    )
    return _find_later_occurrences(units).unionByName(_find_later_occurrences(windows))


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 1,
    splitter: UnitSplitter = UnitSplitter(),
    rank: Column | None = None,
    passage_words: int | None = PASSAGE_WORDS,
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``removed_chars`` and the ``removed`` spans for each input row.

    Removes duplicate units of any length, and duplicate passages of at least ``passage_words`` words regardless of
    unit boundaries; if that is None, only whole units are removed. Adjacent or overlapping matches from
    `find_repeated_units` are merged into spans, and spans shorter than ``min_words`` words stay in the text. Each
    span records its offsets in the original text and the first occurrence of its first unit.

    Null text is treated as empty, and texts are never truncated. Duplicates within a document are also removed.
    Rows with the same id and text count as one document and get the same result; null ids sort last.
    Other columns are ignored, and empty input returns no rows.
    """

    def remove_spans(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, duplicates in rows:
            spans = [
                span
                for span in _merge_repeated_spans(duplicates or [])
                if len(text[span["start"] : span["end"]].split()) >= min_words
            ]
            boundaries = [
                0,
                *(span[field] for span in spans for field in ("start", "end")),
                len(text),
            ]
            deduped_text = "".join(
                text[start:end]
                for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
            )
            yield doc_id, deduped_text, len(text) - len(deduped_text), spans

    unit = F.struct("start", "end", "first_doc_id", "first_start")
    per_document = find_repeated_units(docs, splitter, rank, passage_words).groupBy(
        *DOCUMENT_KEY
    )
    duplicates = per_document.agg(F.sort_array(F.collect_set(unit)).alias("repeats"))
    texts = join_matching_nulls(
        docs.select(*document_key(), text_or_empty().alias("text")),
        duplicates,
        DOCUMENT_KEY,
    )
    return map_rows(
        texts.drop("text_hash"),
        remove_spans,
        f"doc_id long, text string, removed_chars long, {_REMOVED_SPANS_FIELD}",
    )


def _merge_repeated_spans(duplicates: list[dict]) -> list[dict]:
    merged = []
    for unit in duplicates:
        if merged and merged[-1]["end"] >= unit["start"]:
            merged[-1]["end"] = max(merged[-1]["end"], unit["end"])
        else:
            merged.append(unit)
    return merged
