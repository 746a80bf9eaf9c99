"""Exact market basket analysis that avoids enumerating the item pairs of large baskets."""

import itertools
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.codes import Codes
from ordermart.operators.frames import union_all, filter_not_null
from ordermart.operators.joins import join_matching_nulls, lookup_join
from ordermart.operators.ranking import top_n_per_group
from ordermart.sources.scratch import materialize, create_scratch_dir
from ordermart.sources.store import TableStore

# Items per side of a tile in the self-join. Baskets with more items than this are "wide".
TILE_SIZE = 256

# An item in more wide baskets than this gets its own equivalence class, which bounds the collected basket lists.
_MAX_TWIN_BASKETS = 64

# Baskets with up to this many rows are collected into one array; larger ones stay distributed.
_MAX_GATHERED_ROWS = 10_000


def distinct_basket_items(rows: DataFrame, basket: str, item: str) -> DataFrame:
    """Return the distinct non-null basket-item pairs as columns ``basket`` and ``item``."""
    return (
        filter_not_null(rows, basket, item)
        .selectExpr(f"{basket} AS basket", f"{item} AS item")
        .distinct()
    )


@dataclass(frozen=True)
class Baskets:
    """Materialized baskets with integer IDs to reduce shuffle cost.

    ``sizes`` has columns ``basket`` and ``size``; ``members`` also has ``item``.
    """

    sizes: DataFrame
    members: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, basket: str, item: str) -> "Baskets":
        basket_items = filter_not_null(rows, basket, item).selectExpr(
            f"{basket} AS basket", f"{item} AS item"
        )
        large_baskets = materialize(
            basket_items.groupBy("basket")
            .count()
            .filter(F.col("count") > _MAX_GATHERED_ROWS),
            "baskets",
        )
        if large_baskets.isEmpty():
            indexed = _index_small_baskets(basket_items)
        else:
            small_df, large_df = (
                lookup_join(basket_items, F.broadcast(large_baskets), ["basket"], how)
                for how in ("left_anti", "left_semi")
            )
            indexed = _index_small_baskets(small_df).unionByName(
                _index_large_baskets(distinct_basket_items(large_df, "basket", "item"))
            )
        members = materialize(indexed, "basket-members")
        return cls(
            members.filter("is_first").select("basket", "size"),
            members.drop("is_first"),
        )

    def encoded(self, codes: Codes) -> "Baskets":
        """Return the baskets with their items replaced by integer codes."""
        return Baskets(
            self.sizes, materialize(codes.encode(self.members), "basket-members")
        )


def _index_small_baskets(rows: DataFrame) -> DataFrame:
    """Deduplicate small baskets' items and add basket sizes and non-negative IDs in a single shuffle."""
    baskets = rows.groupBy("basket").agg(F.collect_set("item").alias("items"))
    indexed = baskets.select(
        F.monotonically_increasing_id().alias("basket"),
        F.size("items").alias("size"),
        "items",
    )
    members = indexed.select(
        "basket", "size", F.posexplode("items").alias("place", "item")
    )
    return members.selectExpr(
        "basket", "bigint(size) AS size", "item", "place = 0 AS is_first"
    )


def _index_large_baskets(members: DataFrame) -> DataFrame:
    """Add sizes and negative IDs to baskets of any size. ``members`` must already be deduplicated."""
    basket_stats = members.groupBy("basket").agg(
        F.count("*").alias("size"), F.min("item").alias("lowest")
    )
    sizes = materialize(
        basket_stats.withColumn("number", -1 - F.monotonically_increasing_id()),
        "baskets",
    )
    indexed = lookup_join(members, sizes, ["basket"], "inner")
    return indexed.selectExpr(
        "number AS basket", "size", "item", "item = lowest AS is_first"
    )


def _tiled_pairs(members: DataFrame) -> DataFrame:
    """Self-join each basket's members into pairs ``a < b``, using tiles to bound the work per join key."""
    num_tiles = F.ceil(F.col("size") / TILE_SIZE)
    item_tile = F.pmod(F.xxhash64("item"), num_tiles)
    all_tiles = F.explode(F.sequence(F.lit(0), num_tiles - 1))
    left = members.select(
        "basket",
        item_tile.alias("row"),
        all_tiles.alias("column"),
        F.col("item").alias("a"),
    )
    right = members.select(
        "basket",
        all_tiles.alias("row"),
        item_tile.alias("column"),
        F.col("item").alias("b"),
    )
    return (
        left.join(right, ["basket", "row", "column"]).filter("a < b").select("a", "b")
    )


def find_frequent_pairs(baskets: Baskets, min_shared: int) -> DataFrame:
    """Return pairs ``a < b`` sharing at least ``min_shared`` baskets, with ``shared``, ``baskets_a``, ``baskets_b``.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). The smallest basket shared by a frequent
    pair cannot be among either item's ``min_shared - 1`` largest. Those baskets therefore generate no
    candidates, regardless of size, and are only probed to complete each candidate's count.
    """
    if min_shared < 2:
        raise ValueError(
            "min_shared must be at least 2; with 1, the result is every pair of every basket."
        )
    members = baskets.members.filter("size > 1").withColumn(
        "rank", F.struct("size", "basket")
    )
    largest_baskets = (
        top_n_per_group(members, ["item"], [F.desc("rank")], min_shared - 1)
        .groupBy("item")
        .agg(F.min("rank").alias("cut"), F.collect_list("basket").alias("largest"))
    )
    basket_counts = baskets.members.groupBy("item").agg(F.count("*").alias("baskets"))
    items = materialize(
        basket_counts.filter(F.col("baskets") >= min_shared).join(
            largest_baskets, "item"
        ),
        "frequent-items",
    )

    # ``a`` is the item with the lower cutoff, so any shared basket not yet counted is among its largest.
    prefix = (
        lookup_join(members, items, ["item"], "inner")
        .filter("rank < cut")
        .withColumn("item", F.struct("cut", "item"))
    )
    candidates = (
        _tiled_pairs(prefix)
        .selectExpr("a.item AS a", "b.item AS b")
        .groupBy("a", "b")
        .count()
    )
    probes = lookup_join(
        candidates,
        items.selectExpr("item AS a", "explode(largest) AS basket"),
        ["a"],
        "inner",
    )
    pairs = (
        lookup_join(
            probes, members.selectExpr("basket", "item AS b", "size"), ["basket", "b"]
        )
        .groupBy("a", "b")
        .agg((F.max("count") + F.count("size")).alias("shared"))
        .filter(F.col("shared") >= min_shared)
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b", "shared")
    )
    for side in "ab":
        pairs = lookup_join(
            pairs,
            items.selectExpr(f"item AS {side}", f"baskets AS baskets_{side}"),
            [side],
            "inner",
        )
    return pairs


def count_neighbours(baskets: Baskets) -> DataFrame:
    """Return the exact number of distinct co-occurring items for each ``item`` that has any.

    Only items in narrow baskets are paired, which costs at most `TILE_SIZE` rows per membership. Items
    in the same set of wide baskets are counted as one equivalence class, so a single basket with a
    million items produces one class and no pairs.
    """
    narrow, wide = (
        baskets.members.filter(predicate)
        for predicate in (f"size BETWEEN 2 AND {TILE_SIZE}", f"size > {TILE_SIZE}")
    )
    if wide.isEmpty():
        return (
            _explode_pair_endpoints(_tiled_pairs(narrow))
            .groupBy("item")
            .agg(F.sum("found").alias("neighbours"))
        )

    item_classes = materialize(_find_equivalence_classes(wide), "twins")
    representatives = item_classes.filter("item = class")
    basket_classes = lookup_join(wide, representatives, ["item"], "inner").withColumn(
        "item", F.struct("class", "class_size")
    )
    overlaps = materialize(_tiled_pairs(basket_classes).distinct(), "class-overlaps")
    class_neighbour_counts = union_all(
        [
            representatives.selectExpr("class", "class_size - 1 AS found"),
            overlaps.selectExpr("a.class AS class", "b.class_size AS found"),
            overlaps.selectExpr("b.class AS class", "a.class_size AS found"),
        ]
    )
    wide_counts = lookup_join(
        item_classes,
        class_neighbour_counts.groupBy("class").agg(F.sum("found").alias("found")),
        ["class"],
        "inner",
    )

    # An item with no wide basket forms a singleton class that overlaps no other class.
    narrow_with_class = lookup_join(narrow, item_classes, ["item"]).withColumn(
        "item", F.expr("struct(nvl(class, item) AS class, item)")
    )
    class_pair = ("a.class AS class_a", "b.class AS class_b")
    pairs = (
        _tiled_pairs(narrow_with_class)
        .selectExpr("a.item AS a", "b.item AS b", *class_pair)
        .filter("class_a <> class_b")
    )
    narrow_only_pairs = lookup_join(
        pairs, overlaps.selectExpr(*class_pair), ["class_a", "class_b"], "left_anti"
    )
    partial_counts = _explode_pair_endpoints(narrow_only_pairs).unionByName(
        wide_counts.select("item", "found")
    )
    return partial_counts.groupBy("item").agg(F.sum("found").alias("neighbours"))


def _explode_pair_endpoints(pairs: DataFrame) -> DataFrame:
    return (
        pairs.select("a", "b")
        .distinct()
        .selectExpr("explode(array(a, b)) AS item", "1L AS found")
    )


def _find_equivalence_classes(members: DataFrame) -> DataFrame:
    """Return each ``item`` with its ``class`` (the lowest item in exactly the same baskets) and ``class_size``."""
    signatures = (
        top_n_per_group(members, ["item"], ["basket"], _MAX_TWIN_BASKETS + 1)
        .groupBy("item")
        .agg(F.sort_array(F.collect_list("basket")).alias("baskets"))
        .withColumn(
            "unlike_any", F.when(F.size("baskets") > _MAX_TWIN_BASKETS, F.col("item"))
        )
    )
    signature_cols = ["baskets", "unlike_any"]
    classes = signatures.groupBy(*signature_cols).agg(
        F.min("item").alias("class"), F.count("*").alias("class_size")
    )
    return join_matching_nulls(signatures, classes, signature_cols, "inner").drop(
        *signature_cols
    )


def pagerank(
    baskets: Baskets, iterations: int, damping: float = 0.85, store_every: int = 5
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``item`` that shares a basket, weighting edges by shared baskets.

    Item-item edges are never built. Contributions are summed per basket and propagated back to its items, in
    time linear in the memberships. A synthetic basket per item subtracts the item's contribution to itself.
    """
    members = baskets.members.filter("size > 1")
    degrees = members.groupBy("item").agg(
        F.count("*").alias("baskets"), F.expr("1 / sum(size - 1) AS pays")
    )
    items = materialize(
        degrees.withColumn("node", F.monotonically_increasing_id()), "ranked-items"
    )
    basket_links = lookup_join(members, items, ["item"], "inner").selectExpr(
        "basket", "node", "pays", "1L AS draws"
    )
    self_loop_corrections = items.selectExpr(
        "-1 - node AS basket", "node", "pays", "-baskets AS draws"
    )
    links = materialize(basket_links.unionByName(self_loop_corrections), "rank-links")

    uniform_score = 1 / max(items.count(), 1)
    scores = items.select("node", F.lit(uniform_score).alias("score"))
    next_score = (
        F.expr("sum(pool * draws)") * damping + (1 - damping) * uniform_score
    ).alias("score")
    for iteration in range(1, iterations + 1):
        basket_totals = (
            lookup_join(links, scores, ["node"], "inner")
            .groupBy("basket")
            .agg(F.expr("sum(score * pays) AS pool"))
        )
        scores = (
            lookup_join(links, basket_totals, ["basket"], "inner")
            .groupBy("node")
            .agg(next_score)
        )
        if iteration % store_every == 0:
            scores = materialize(scores, "scores")
    return items.join(scores, "node").select("item", "score")


def spread_labels(members: DataFrame, items: DataFrame) -> DataFrame:
    """Infer the null labels in ``items`` (``item``, ``label``) by label propagation over shared baskets.

    In each ``step``, an unlabelled item takes the label with the highest ``support``: the shared basket count
    summed over items that already have that label. Ties go to the lowest label, and unreachable items stay
    null. Labels are counted per basket, so no item pairs are generated. Only items labelled in the previous
    step vote, because earlier labels have already propagated to all their neighbours.
    """
    members_with_labels = materialize(
        lookup_join(members, items, ["item"], "inner"), "labelled-members"
    )
    unlabelled = members_with_labels.filter("label IS NULL").drop("label")
    frontier = filter_not_null(members_with_labels, "label")
    label_store = TableStore(
        members.sparkSession, create_scratch_dir(members.sparkSession, "spread-labels")
    )
    remaining = unlabelled
    for step in itertools.count(1):
        best_labels = (
            lookup_join(
                remaining,
                frontier.groupBy("basket", "label").count(),
                ["basket"],
                "inner",
            )
            .groupBy("item", "label")
            .agg(F.sum("count").alias("support"))
            .groupBy("item")
            .agg(
                F.expr("min_by(label, struct(-support, label)) AS label"),
                F.max("support").alias("support"),
            )
        )
        new_labels = label_store.replace(f"labels/step={step}", best_labels)
        assigned_labels = label_store.read(
            "labels", new_labels.withColumn("step", F.lit(step)).schema
        )
        if new_labels.isEmpty():
            final_labels = assigned_labels.select("item", "label", "step", "support")
            return (
                items.filter("label IS NULL")
                .select("item")
                .join(final_labels, "item", "left")
            )
        frontier = lookup_join(unlabelled, new_labels, ["item"], "inner")
        remaining = lookup_join(unlabelled, assigned_labels, ["item"], "left_anti")
