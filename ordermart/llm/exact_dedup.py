"""Exact deduplication with a two-pass Bloom filter, using only built-in Spark functions.

Texts are duplicates if they are identical after removing all ASCII whitespace. Each group keeps the longest
original text, with ties broken by the smallest ``doc_id``.

The first pass inserts each text hash into a blocked Bloom filter (four bits in one 64-bit word per hash) and
keeps only the bits that were set more than once. The second pass probes the filter with each row. A row with
any bit unset is guaranteed to be unique and skips the shuffle; only candidate duplicates are shuffled.
"""

import functools
import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.columns import document_id, doc_id_sort_fields, text_or_empty
from ordermart.operators.joins import join_matching_nulls
from ordermart.sources.scratch import materialize

# Maximum size of the broadcast filter, in 64-bit words.
MAX_FILTER_WORDS = 1 << 21

_WHITESPACE = " \t\n\x0b\x0c\r"
_BITS_PER_HASH = 4
_ROWS_PER_WORD = 2


def _text_digest() -> Column:
    normalized_text = functools.reduce(
        lambda text, char: F.replace(text, F.lit(char)), _WHITESPACE, text_or_empty()
    )
    return F.sha2(normalized_text, 256).alias("text_sha256")


def _digest_slice_to_long(start: int, num_digits: int) -> Column:
    return F.conv(F.substring("text_sha256", start + 1, num_digits), 16, 10).cast(
        "long"
    )


def _bloom_word_index(num_words: int) -> Column:
    return _digest_slice_to_long(_BITS_PER_HASH, 15) % num_words


def _bloom_bit_mask() -> Column:
    """Build a mask with one bit set per 16-bit quarter of a word, each selected by one hex digit of the digest."""
    positions = [
        (16 * quarter + _digest_slice_to_long(quarter, 1)).cast("int")
        for quarter in range(_BITS_PER_HASH)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    ]
    return functools.reduce(operator.add, bits)


@dataclass(frozen=True)
class RepeatFilter:
    """A Bloom filter that matches every duplicated ``text_sha256``, with few false positives."""

    bits: DataFrame
    words: int
    slots: int

    @classmethod
    def build(cls, digests: DataFrame, max_words: int) -> "RepeatFilter":
        """Build the filter (first pass). Each task emits one partial aggregate per filter word it touched.

        The filter is sized from the row count, then its repeated bits are folded into at most ``max_words``
        words. Folding can add false positives, which shuffle more unique rows, but never false negatives.
        """
        num_words = digests.count() // _ROWS_PER_WORD + 1
        probes = digests.select(
            _bloom_word_index(num_words).alias("word"), _bloom_bit_mask().alias("mask")
        )
        blocks = probes.groupBy("word").agg(
            F.bit_or("mask").alias("seen"),
            F.bit_xor("mask").alias("odd"),
            F.count("*").alias("rows"),
        )
        # Duplicates set no new bits. If even-count bits account for all excess hits, no other bit was set twice.
        excess_hits = _BITS_PER_HASH * F.col("rows") - F.bit_count("seen")
        even_bits = F.col("seen").bitwiseXOR(F.col("odd"))
        repeated_bits = F.when(
            F.bit_count(even_bits) == excess_hits, even_bits
        ).otherwise(F.col("seen"))
        by_slot = blocks.filter(excess_hits >= _BITS_PER_HASH).groupBy(
            (F.col("word") % max_words).alias("slot")
        )
        return cls(
            materialize(
                by_slot.agg(F.bit_or(repeated_bits).alias("bits")), "repeat-filter"
            ),
            num_words,
            max_words,
        )

    def split(self, digests: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the input into guaranteed unique rows and candidate duplicates without a shuffle (second pass)."""
        probed = digests.join(
            F.broadcast(self.bits),
            _bloom_word_index(self.words) % self.slots == F.col("slot"),
            "left",
        )
        is_candidate = (
            F.zeroifnull("bits")
            .bitwiseAND(_bloom_bit_mask())
            .eqNullSafe(_bloom_bit_mask())
        )
        return probed.filter(~is_candidate).drop("slot", "bits"), probed.filter(
            is_candidate
        ).drop("slot", "bits")


def _dedup_sort_key() -> Column:
    return F.struct((-F.col("length")).alias("shortness"), *doc_id_sort_fields())


def find_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row of ``docs``.

    Null, empty and blank texts are treated as equal, and texts are hashed in full. Null ids sort last in ties.
    Each duplicate row counts towards ``group_size`` and is marked ``kept`` if its id and length match the
    retained row. Other columns are ignored, and empty input returns no rows.
    """
    hashed = docs.select(
        document_id(), F.length(text_or_empty()).alias("length"), _text_digest()
    )
    digests = materialize(hashed, "text-digests")
    unique, candidates = RepeatFilter.build(digests, max_filter_words).split(digests)

    groups = candidates.groupBy("text_sha256").agg(
        F.min(_dedup_sort_key()).alias("best"), F.count("*").alias("group_size")
    )
    grouped = join_matching_nulls(candidates, groups, ["text_sha256"], "inner")
    singletons = unique.withColumns(
        {"best": _dedup_sort_key(), "group_size": F.lit(1).cast("long")}
    )
    return singletons.unionByName(grouped).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("best") == _dedup_sort_key()).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per group of equal texts, preserving all columns.

    Grouping matches `find_exact_duplicates`. Ties on length and id are broken by a hash of the row, and fully
    identical rows are kept once. Each task deduplicates its own partition before the shuffle.
    """
    hashed = docs.select(
        F.struct("*").alias("row"),
        document_id(),
        F.length(text_or_empty()).alias("length"),
        _text_digest(),
    )
    unique, candidates = RepeatFilter.build(hashed, max_filter_words).split(hashed)
    sort_key = F.struct(_dedup_sort_key(), F.xxhash64(F.to_json("row")))
    deduplicated = candidates.groupBy("text_sha256").agg(
        F.min_by("row", sort_key).alias("row")
    )
    return unique.select("row").union(deduplicated.select("row")).select("row.*")
