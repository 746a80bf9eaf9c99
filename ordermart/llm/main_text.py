"""Extract the main text of web pages with two-pass, rule-based boilerplate removal (after Pomikálek, 2011).

The first pass classifies each block independently as good, bad or undecided, using link density, length and
stop-word density. The second resolves undecided blocks from the nearest good or bad block on either side. Both
passes are column expressions over a page's array of blocks, so no shuffle is needed.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.columns import let, text_or_empty
from ordermart.llm.html_blocks import (
    ARTICLE,
    BLOCK_TYPE,
    HEADLINED,
    MAIN,
    UNMARKED,
    extract_blocks,
)
from ordermart.llm.tasks import map_rows
from ordermart.llm.words import STOP_WORDS

_GOOD = "good"
_BAD = "bad"
_FAIR = "fair"
_WEAK = "weak"

# Content markup is trusted only if the marked zone contains the headline or more than this fraction of the text.
_MIN_MARKED_CONTENT_SHARE = 0.25


@dataclass(frozen=True)
class BlockThresholds:
    """Thresholds for first-pass block classification.

    A block is bad if the fraction of its characters in links exceeds ``max_link_density``. It counts as prose if it
    has at least ``short_chars`` characters and at least ``min_stop_density`` of its words are ``stop_words``. Prose
    is good if it reaches ``long_chars`` or is inside a marked article. All other blocks go to the second pass.
    """

    max_link_density: float = 0.5
    min_stop_density: float = 0.12
    short_chars: int = 70
    long_chars: int = 200
    stop_words: Collection[str] = STOP_WORDS


def classify_blocks(
    pages: DataFrame, thresholds: BlockThresholds = BlockThresholds()
) -> DataFrame:
    """Return ``page_id``, ``url`` and ``blocks`` per page; each block has ``text``, ``first_pass`` and ``kept``.

    The first-pass label is good, bad, fair (prose too short to keep without context) or weak. Scripts, styles,
    hidden elements and anything marked up as boilerplate (menus, adverts, forms, comments, etc.) are omitted.
    """

    def parse_pages(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((page_id, url, extract_blocks(html)) for page_id, url, html in rows)

    raw_pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        text_or_empty("html"),
    )
    parsed_pages = map_rows(
        raw_pages, parse_pages, f"page_id long, url string, blocks array<{BLOCK_TYPE}>"
    )
    labelled_blocks = let(
        _first_pass(F.col("blocks"), thresholds), _apply_short_page_fallback
    )
    return parsed_pages.withColumn("blocks", let(labelled_blocks, _second_pass))


def extract_main_text(
    pages: DataFrame,
    thresholds: BlockThresholds = BlockThresholds(),
    separator: str = " ",
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from ``html`` for each row of ``pages``.

    Retained blocks are joined with ``separator`` in page order, with character references decoded and whitespace
    collapsed. Pages are never truncated, and malformed HTML is tolerated. A page that is null, empty or has no
    main content yields an empty string. Ids and URLs pass through, including nulls and duplicates.
    Other columns are ignored, and empty input returns no rows.
    """
    content_texts = F.transform(
        F.filter("blocks", lambda block: block["kept"]), lambda block: block["text"]
    )
    return classify_blocks(pages, thresholds).select(
        "page_id", "url", F.array_join(content_texts, separator).alias("text")
    )


def _content_zone(blocks: Column) -> Column:
    """Return the most specific zone that is likely to contain the page's main content."""

    def count_non_link_chars(zone: int) -> Column:
        zone_blocks = F.filter(blocks, lambda block: block["zone"] >= zone)
        return F.aggregate(
            zone_blocks,
            F.lit(0.0),
            lambda acc, block: acc + F.length(block["text"]) - block["link_chars"],
        )

    def is_content_zone(zone: int) -> Column:
        has_headline = F.exists(
            blocks, lambda block: (block["zone"] >= zone) & (block["heading"] == 1)
        )
        return has_headline | (
            count_non_link_chars(zone)
            > _MIN_MARKED_CONTENT_SHARE * count_non_link_chars(UNMARKED)
        )

    return F.coalesce(
        *[F.when(is_content_zone(zone), zone) for zone in (ARTICLE, HEADLINED, MAIN)],
        F.lit(UNMARKED),
    )


def _first_pass(blocks: Column, thresholds: BlockThresholds) -> Column:
    def stop_word_density(words: Column) -> Column:
        return F.size(
            F.filter(words, lambda word: word.isin(sorted(thresholds.stop_words)))
        ) / F.size(words)

    def classify_block(block: Column, content_zone: Column) -> Column:
        length = F.length(block["text"])
        is_headline = block["heading"] == 1
        is_link_heavy = (
            block["link_chars"] > thresholds.max_link_density * length
        ) & ~(is_headline & (block["zone"] == ARTICLE))
        meets_stop_density = (
            let(F.split(F.lower(block["text"]), r"[.,:;!?]? "), stop_word_density)
            >= thresholds.min_stop_density
        )
        return (
            F.when(
                is_link_heavy | ((block["zone"] < content_zone) & ~is_headline), _BAD
            )
            .when((length < thresholds.short_chars) | ~meets_stop_density, _WEAK)
            .when(
                (length >= thresholds.long_chars)
                | ((block["zone"] == ARTICLE) & (content_zone == ARTICLE)),
                _GOOD,
            )
            .otherwise(_FAIR)
        )

    def label_blocks(content_zone: Column) -> Column:
        def with_label(block: Column) -> Column:
            with_capped_zone = block.withField(
                "zone", F.least(block["zone"], content_zone)
            )
            return with_capped_zone.withField(
                "label", classify_block(block, content_zone)
            )

        return F.transform(blocks, with_label)

    return let(_content_zone(blocks), label_blocks)


def _apply_short_page_fallback(blocks: Column) -> Column:
    """Flag good blocks. If a short page has none, fall back to marked content, then the headline, then prose."""

    def get_priority(block: Column) -> Column:
        return (
            F.when(block["label"] == _BAD, 0)
            .when(block["label"] == _GOOD, 4)
            .when(block["zone"] > UNMARKED, 3)
            .when(block["heading"] == 1, 2)
            .otherwise((block["label"] == _FAIR).cast("int"))
        )

    def flag_good_blocks(max_priority: Column) -> Column:
        return F.transform(
            blocks,
            lambda block: block.withField(
                "good", get_priority(block) == F.greatest(max_priority, F.lit(1))
            ),
        )

    return let(F.array_max(F.transform(blocks, get_priority)), flag_good_blocks)


def _second_pass(blocks: Column) -> Column:
    """Resolve undecided blocks by segment. Each segment runs up to and includes the next good or bad block, if any."""

    def resolve_segment(start: Column, stop: Column) -> Column:
        def resolve_block(block: Column) -> Column:
            kept_by_context = _is_kept_by_context(
                block, F.get(blocks, start), F.get(blocks, stop)
            )
            is_kept = block["good"] | ((block["label"] != _BAD) & kept_by_context)
            return F.struct(
                block["text"].alias("text"),
                block["label"].alias("first_pass"),
                is_kept.alias("kept"),
            )

        indexes = F.filter(
            F.sequence(start + 1, stop), lambda index: index < F.size(blocks)
        )
        return F.transform(
            indexes, lambda index: let(F.get(blocks, index), resolve_block)
        )

    def resolve_segments(boundaries: Column) -> Column:
        starts = F.array_prepend(boundaries, -1)
        stops = F.array_append(boundaries, F.size(blocks))
        return F.flatten(F.zip_with(starts, stops, resolve_segment))

    boundary_indexes = F.transform(
        blocks,
        lambda block, index: F.when(block["good"] | (block["label"] == _BAD), index),
    )
    return let(F.array_compact(boundary_indexes), resolve_segments)


def _is_kept_by_context(block: Column, before: Column, after: Column) -> Column:
    """Return whether to keep an undecided block, given its nearest good or bad neighbours (null at page boundaries).

    The block is kept if both neighbours are good. One good neighbour is enough if the block is in its container, has
    the same DOM path, is a heading above it or, on a page without containers, is prose or follows a headline. In a
    marked article, it is dropped only between two bad article blocks. A bad block's heading is dropped with it.
    """

    def null_to_false(condition: Column) -> Column:
        return F.coalesce(condition, F.lit(False))

    def is_related_content(neighbour: Column) -> Column:
        in_container = (block["position"] >= neighbour["container_start"]) & (
            block["position"] < neighbour["container_stop"]
        )
        follows_headline = (neighbour["heading"] == 1) & (
            neighbour["position"] < block["position"]
        )
        is_flat_page_content = (neighbour["container_stop"] == 0) & (
            (block["label"] == _FAIR) | follows_headline
        )
        return null_to_false(
            neighbour["good"]
            & (
                in_container
                | is_flat_page_content
                | (block["path"] == neighbour["path"])
            )
        )

    def is_bad_article_block(neighbour: Column) -> Column:
        return null_to_false(~neighbour["good"] & (neighbour["zone"] == ARTICLE))

    is_heading = block["heading"] > 0
    is_bad_block_heading = null_to_false(
        (block["heading"] > 1)
        & ~after["good"]
        & (after["position"] == block["position"] + 1)
    )
    return ~(is_bad_block_heading & null_to_false(after["zone"] == block["zone"])) & (
        null_to_false(after["good"] & (is_heading | before["good"]))
        | is_related_content(before)
        | is_related_content(after)
        | (
            (block["zone"] == ARTICLE)
            & ~(is_bad_article_block(before) & is_bad_article_block(after))
        )
    )
