"""Exact Jaccard self-join on word shingles, using a token-group matrix (Li, Yu and Koudas, 2021).

1. Deduplicate the shingle sets, and prune those with too many unique shingles to reach the threshold.
2. Partition the rest into small groups of similar sets, and store each group's token union.
   Together the unions form the sparse token-group matrix.
3. Probe the matrix with each set's rarest tokens to find every group that could contain a match.
4. Use the set's overlap with a candidate group's union as an upper bound on its overlap with each member.
   Compare the members exactly only if that bound reaches the threshold.

Groups that are already connected aren't compared again, so a large cluster of near-duplicates costs about one
comparison per group. Shingles are compared by their 64-bit hashes; nothing else is approximate.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ordermart.llm.columns import (
    DOCUMENT_KEY,
    broadcast_if_small,
    document_key,
    doc_id_sort_fields,
    text_bytes,
    exclude_documents,
)
from ordermart.llm.tasks import map_rows
from ordermart.llm.token_groups import TokenGroup
from ordermart.llm.words import shingle_set
from ordermart.operators.components import connected_components
from ordermart.operators.joins import join_matching_nulls
from ordermart.sources.scratch import materialize

# Sets with the same anchor are bucketed into groups of about this many sets or tokens, whichever is reached first.
MAX_GROUP_SETS = 256
MAX_GROUP_TOKENS = 1_000_000

# A set's anchor is its lowest shingle hash (MinHash). Two sets share it with probability equal to their similarity.
_SET_KEY = ("set_id", "anchor")


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    group_sets: int = MAX_GROUP_SETS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    Two documents are linked if the Jaccard similarity of their shingle sets, after ASCII lowercasing, is at
    least ``threshold``. ``component_id`` is the smallest ``doc_id`` in the document's connected component.

    A text shorter than a shingle counts as one shingle. A null or blank text has no shingles and matches
    nothing. Texts are never truncated. Duplicate rows are linked like any other copies. Rows with a null id are
    linked too, but never supply a component's id. Other columns are ignored, and empty input returns no rows.
    """
    labelled = _with_component_representative(
        docs, shingle_words, threshold, group_sets
    )
    return labelled.select(
        "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    group_sets: int = MAX_GROUP_SETS,
) -> DataFrame:
    """Deduplicate ``docs``, keeping the document with the smallest id in each component of `jaccard_components`.

    All columns are preserved. Rows with the same id and text count as one document, and are kept or dropped
    together. Blank texts are always kept.
    """
    labelled = _with_component_representative(
        docs, shingle_words, threshold, group_sets
    )
    duplicates = labelled.filter(F.col("first") != F.col("document")).select(
        *DOCUMENT_KEY
    )
    return exclude_documents(docs, materialize(duplicates, "near-duplicates"))


def _with_component_representative(
    docs: DataFrame, width: int, min_similarity: float, group_sets: int
) -> DataFrame:
    if not 0 < min_similarity <= 1 or width < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle at least one word."
        )
    threshold = Fraction(min_similarity).limit_denominator(1_000_000)

    signatures = _compute_signatures(docs, width).withColumn(
        "document", F.struct(*doc_id_sort_fields(), "text_hash")
    )
    per_set = (
        signatures.filter("n_shingles > 0")
        .groupBy(*_SET_KEY, "n_shingles")
        .agg(F.min("document").alias("first"))
    )
    sets = materialize(per_set, "shingle-sets")
    groups = _partition_into_groups(
        docs,
        _filter_candidate_sets(docs, sets, width, threshold),
        width,
        threshold,
        group_sets,
    )
    components = _find_group_components(groups, threshold)

    members = _with_component(
        groups.select("group", "anchor", F.explode("set_ids").alias("set_id")),
        components,
    )
    labelled = materialize(
        join_matching_nulls(sets, members, _SET_KEY), "set-components"
    )
    representatives = (
        labelled.filter("component IS NOT NULL")
        .groupBy("component")
        .agg(F.min("first").alias("first"))
    )
    linked = join_matching_nulls(
        labelled.filter("component IS NOT NULL").drop("first"),
        representatives,
        ["component"],
    )
    lookup = (
        labelled.filter("component IS NULL")
        .unionByName(linked)
        .select(*_SET_KEY, "first")
    )
    return join_matching_nulls(signatures, lookup, _SET_KEY).withColumn(
        "first", F.coalesce("first", "document")
    )


def _set_id(tokens: np.ndarray) -> int:
    return xxh3_64_intdigest(tokens) - 2**63


def _compute_signatures(docs: DataFrame, width: int) -> DataFrame:
    def emit_signatures(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text_hash, text in rows:
            tokens = shingle_set(text, width)
            yield doc_id, text_hash, len(tokens), _set_id(tokens), (
                int(tokens[0]) if len(tokens) else None
            )

    schema = "doc_id long, text_hash long, n_shingles long, set_id long, anchor long"
    return materialize(
        map_rows(docs.select(*document_key(), text_bytes()), emit_signatures, schema),
        "shingle-signatures",
    )


def _filter_candidate_sets(
    docs: DataFrame, sets: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Prune sets in which more than ``1 - threshold`` of the tokens provably appear in no other set.

    Sampling a slice of the hash range 1.5 times that fraction is enough to prove this for most sets, and
    avoids shuffling the remaining tokens. Sets that aren't pruned enter the join with all their tokens.
    """
    max_hash = min(int((1 - threshold) * Fraction(3, 2) * 2**64), 2**64 - 1) - 2**63

    def sample_tokens(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (text,) in rows:
            tokens = shingle_set(text, width)
            yield _set_id(tokens), tokens[tokens <= max_hash]

    sampled = map_rows(
        docs.select(text_bytes()), sample_tokens, "set_id long, tokens array<long>"
    )
    per_token = sampled.select("set_id", F.explode("tokens").alias("token")).groupBy(
        "token"
    )
    set_id_ranges = per_token.agg(
        F.min("set_id").alias("set_id"), F.max("set_id").alias("last")
    )
    unique_counts = (
        set_id_ranges.filter("set_id = last")
        .groupBy("set_id")
        .agg(F.count("*").alias("own"))
    )
    max_overlap = F.col("n_shingles") - F.zeroifnull("own")
    can_match = (
        max_overlap * threshold.denominator >= F.col("n_shingles") * threshold.numerator
    )
    return materialize(
        sets.join(unique_counts, "set_id", "left").filter(can_match).drop("own"),
        "joinable-sets",
    )


def _partition_into_groups(
    docs: DataFrame, sets: DataFrame, width: int, threshold: Fraction, group_sets: int
) -> DataFrame:
    """Partition sets into groups of bounded size whose members share an anchor and are connected by links."""

    def build_groups(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (anchor, _), bucket_rows in groupby(rows, key=lambda row: row[:2]):
            members = [shingle_set(text, width) for *_, text in bucket_rows]
            for component in TokenGroup.of(members).connected_parts(threshold):
                component_sets = [members[index] for index in component]
                set_ids = [_set_id(tokens) for tokens in component_sets]
                yield min(set_ids), anchor, set_ids, TokenGroup.of(
                    component_sets
                ).to_bytes()

    load_factor = F.greatest(
        F.count("*") / group_sets, F.sum("n_shingles") / MAX_GROUP_TOKENS
    )
    with_bucket_counts = join_matching_nulls(
        sets, sets.groupBy("anchor").agg(F.ceil(load_factor).alias("lanes")), ["anchor"]
    )
    bucket = F.pmod("set_id", "lanes").alias("lane")
    assignments = materialize(
        with_bucket_counts.select("first.doc_id", "first.text_hash", "anchor", bucket),
        "dealt-sets",
    )

    texts = docs.select(*document_key(), text_bytes())
    assigned_texts = join_matching_nulls(
        texts, broadcast_if_small(assignments), DOCUMENT_KEY, "inner"
    )
    distinct_texts = assigned_texts.select("anchor", "lane", "text").distinct()
    partitioned = distinct_texts.repartition("anchor", "lane").sortWithinPartitions(
        "anchor", "lane"
    )
    schema = "group long, anchor long, set_ids array<long>, stored binary"
    return materialize(map_rows(partitioned, build_groups, schema), "token-groups")


def _build_probes(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the (``token``, ``group``) matrix entries used to generate candidate pairs of groups.

    This is a prefix filter: the rarest token shared by two linked sets is in the prefix of both. ``size`` is the
    size of the smallest set with the token in its prefix, and ``reach`` is the largest set size the entry can match.
    """

    def extract_unions(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (group_id, TokenGroup.from_bytes(serialized).tokens)
            for group_id, serialized in rows
        )

    def select_probes(rows: Iterator[tuple]) -> Iterator[tuple]:
        for group_id, serialized, tokens, counts in rows:
            group = TokenGroup.from_bytes(serialized)
            frequencies = np.ones(len(group.tokens), np.int64)
            frequencies[np.searchsorted(group.tokens, tokens)] = counts
            min_set_size, max_match_size = group.leading_tokens(frequencies, threshold)
            is_probe = (max_match_size > 0) & (frequencies > 1)
            yield group_id, len(group.sizes), group.tokens[is_probe], min_set_size[
                is_probe
            ], max_match_size[is_probe]

    token_unions = map_rows(
        groups.select("group", "stored"),
        extract_unions,
        "group long, tokens array<long>",
    )
    matrix = token_unions.select("group", F.explode("tokens").alias("token"))
    shared_tokens = materialize(
        matrix.groupBy("token").count().filter("count > 1"), "common-tokens"
    )
    entries = join_matching_nulls(matrix, shared_tokens, ["token"], "inner")
    per_group = entries.groupBy("group").agg(
        F.collect_list(F.struct("token", "count")).alias("common")
    )
    with_counts = groups.join(per_group, "group").select(
        "group", "stored", "common.token", "common.count"
    )
    schema = "group long, members int, token array<long>, size array<long>, reach array<long>"
    probe = F.inline(F.arrays_zip("token", "size", "reach"))
    return materialize(
        map_rows(with_counts, select_probes, schema).select("group", "members", probe),
        "token-probes",
    )


def _find_group_components(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the connected ``component`` of each ``group`` that is linked to another group."""
    probes = _build_probes(groups, threshold)

    # The smaller set of a matching pair always has size <= reach, so only those entries need to be indexed.
    is_indexable = F.col("size") <= F.col("reach")
    bounds = F.min("size").alias("target_size"), F.max("reach").alias("target_reach")

    def join_candidates(
        queries: DataFrame, targets: DataFrame, *join_keys: str
    ) -> DataFrame:
        joined = join_matching_nulls(queries, targets, join_keys, "inner")
        return joined.filter("size <= target_reach AND target_size <= reach").drop(
            "target_size", "target_reach"
        )

    # Pass 1: compare each group only with the largest group per token, which connects large clusters in linear work.
    largest_group = F.max(F.struct("members", "group"))["group"].alias("target")
    hubs = probes.filter(is_indexable).groupBy("token").agg(largest_group, *bounds)
    links = _open(join_candidates(probes, hubs, "token"), groups, threshold)
    components = _materialize_components(links)

    # Pass 2: compare it with all candidates in other components. A component is listed once per token, however large.
    labelled = materialize(_with_component(probes, components), "placed-probes")
    index = labelled.filter(is_indexable).selectExpr(
        "token", "component AS other", "`group` AS target", "size", "reach"
    )
    cross_component = join_candidates(
        labelled, index.groupBy("token", "other").agg(*bounds), "token"
    ).filter("component <> other")
    target_groups = index.withColumnsRenamed(
        {"size": "target_size", "reach": "target_reach"}
    )
    remaining_candidates = join_candidates(
        cross_component, target_groups, "token", "other"
    )
    new_links = _open(remaining_candidates, groups, threshold)
    return (
        components
        if new_links.isEmpty()
        else _materialize_components(links.union(new_links))
    )


def _open(candidates: DataFrame, groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Verify the candidate pairs (``group``, ``target``) exactly and return the matches as links (``a``, ``b``)."""

    def verify_pairs(rows: Iterator[tuple]) -> Iterator[tuple]:
        for a, b, serialized_a, serialized_b in rows:
            if TokenGroup.from_bytes(serialized_a).links_into(
                TokenGroup.from_bytes(serialized_b), threshold
            ):
                yield a, b

    ordered_pairs = candidates.select(
        F.least("group", "target").alias("a"), F.greatest("group", "target").alias("b")
    )
    pairs = ordered_pairs.filter("a < b").distinct()
    for side in "ab":
        serialized_groups = groups.select(
            F.col("group").alias(side), F.col("stored").alias(f"stored_{side}")
        )
        pairs = join_matching_nulls(pairs, serialized_groups, [side], "inner")
    return materialize(map_rows(pairs, verify_pairs, "a long, b long"), "group-links")


def _materialize_components(links: DataFrame) -> DataFrame:
    return materialize(
        connected_components(links).withColumnRenamed("node", "group"),
        "group-components",
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    return join_matching_nulls(rows, components, ["group"]).withColumn(
        "component", F.coalesce("component", "group")
    )
