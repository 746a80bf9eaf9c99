"""Product recommendations for each customer.

Products ordered together are clustered into families. Each customer is recommended popular products from
the families they have bought from, blended with the shop's best sellers. There is no product-product or
customer-product cross join: the cost is linear in the number of purchases, and the top-N results are exact.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.times import timestamp_literal
from ordermart.operators.baskets import Baskets
from ordermart.operators.codes import Codes
from ordermart.operators.frames import union_all, filter_not_null
from ordermart.operators.joins import join_matching_nulls, lookup_join
from ordermart.operators.ordered import (
    group_total,
    with_window_aggregates,
    sort_into_slices,
    preceding_sum,
)
from ordermart.operators.ranking import top_n_per_group
from ordermart.plans.cleaning import read_clean
from ordermart.plans.entities import orders_with_known_buyer
from ordermart.schemas import PURCHASED_AT
from ordermart.sources.scratch import materialize
from ordermart.sources.shop import Layer

# Exclusive cutoff date for the training data.
TRAINING_END = date(2018, 7, 1)

# Slightly favour larger families, but penalise those broad enough to appear in almost any order.
_AFFINITY_EXPR = "count * pow(share, 0.1) * exp(-10 * share)"

# An order's vote weight is supporting items / (order size + this prior), so size has diminishing returns.
_ORDER_SIZE_PRIOR = 10

# Weight of shop-wide popularity, as an equivalent number of the customer's own purchases.
BEST_SELLER_WEIGHT = 3

# Added to each family's purchase count so that products in tiny families don't get inflated scores.
SMOOTHING = 50

# Number of products per page when joining against a popularity ranking.
_PAGE_SIZE = 16

# A page or person with more page lookups than this is salted into buckets of this size, spread across tasks.
_VISITS_PER_SALT_BUCKET = 2_000

# Spark would otherwise size tasks by the input page lookups rather than the much larger candidate output.
_CANDIDATES_PER_TASK = 500_000


def get_purchases_before(clean: Layer, end: date) -> DataFrame:
    """Return ``person``, ``order_id`` and ``item`` for purchases by known customers before ``end``."""
    orders = orders_with_known_buyer(clean).filter(
        F.col(PURCHASED_AT) < timestamp_literal(end)
    )
    items = filter_not_null(clean.order_items, "product_id").selectExpr(
        "order_id", "product_id AS item"
    )
    return lookup_join(
        items,
        orders.selectExpr("order_id", "customer_unique_id AS person"),
        ["order_id"],
        "inner",
    )


def cluster_product_families(purchases: DataFrame, iterations: int = 2) -> DataFrame:
    """Assign a ``family`` to each co-purchased ``item`` by label propagation between items and orders.

    Each item starts in its own family. In each iteration, an order votes for the most common family among
    its items, weighted by that family's share of all purchases. Each item then joins the family with the most
    support from its orders. A vote is weighted by the share of the order's other items in that family.
    """
    members = Baskets.of(purchases, "order_id", "item").members.filter("size > 1")
    volume_share = F.col("volume") / max(members.count(), 1)
    families = (
        members.groupBy("item")
        .agg(F.count("*").alias("orders"))
        .withColumn("family", F.col("item"))
    )
    # Use decimals, because summing doubles would make tie-breaking non-deterministic.
    support_expr = f"decimal(elected.count - int(elected.family = family)) / (size + {_ORDER_SIZE_PRIOR})"
    for _ in range(iterations):
        volumes = families.groupBy("family").agg(F.sum("orders").alias("volume"))
        families_with_volume = lookup_join(families, volumes, ["family"], "inner")
        labelled_members = materialize(
            lookup_join(members, families_with_volume, ["item"], "inner"), "voters"
        )
        basket_labels = (
            labelled_members.groupBy("basket", "family", "volume")
            .count()
            .withColumn("share", volume_share)
            .groupBy("basket")
            .agg(
                F.max(
                    F.struct(F.expr(_AFFINITY_EXPR), "count", "volume", "family")
                ).alias("elected")
            )
        )
        updated_families = (
            lookup_join(labelled_members, basket_labels, ["basket"], "inner")
            .selectExpr(
                "item",
                "orders",
                "elected.volume",
                "elected.family",
                f"{support_expr} AS support",
            )
            .groupBy("item", "orders", "volume", "family")
            .agg(F.sum("support").alias("support"))
            .groupBy("item", "orders")
            .agg(F.expr("max(struct(support, volume, family)).family AS family"))
        )
        families = materialize(updated_families, "families")
    return families.select("item", "family")


def _find_hot_keys(page_lookups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the few keys that need multiple salt buckets, with the bucket count in ``lanes``."""
    bucket_counts = page_lookups.groupBy(*keys).agg(
        F.ceil(F.count("*") / _VISITS_PER_SALT_BUCKET).alias("lanes")
    )
    return materialize(bucket_counts.filter("lanes > 1"), "crowded")


def _with_salt_bucket_counts(df: DataFrame, hot_keys: DataFrame) -> DataFrame:
    return join_matching_nulls(
        df, F.broadcast(hot_keys), hot_keys.drop("lanes").columns
    ).fillna({"lanes": 1})


def _join_page_candidates(
    page_lookups: DataFrame, rankings: DataFrame, num_partitions: int
) -> DataFrame:
    """Join each lookup to its page's products. Salted because every customer needs the first shop-wide page."""
    hot_keys = _find_hot_keys(page_lookups, ["shelf", "page"])
    salted_lookups = _with_salt_bucket_counts(page_lookups, hot_keys).withColumn(
        "lane", F.expr("pmod(xxhash64(person), lanes)")
    )
    salted_rankings = _with_salt_bucket_counts(rankings, hot_keys).withColumn(
        "lane", F.expr("explode(sequence(0, lanes - 1))")
    )
    join_key = F.struct("shelf", "page", "lane").alias("place")
    salted_lookups = salted_lookups.select(join_key, "person", "owns").repartition(
        num_partitions, "place"
    )
    salted_rankings = salted_rankings.select(
        join_key, "rank", "item", "buyers", "shelf_buyers"
    ).repartition(num_partitions, "place")
    return (
        salted_lookups.join(salted_rankings, "place")
        .withColumn("shelf", F.col("place.shelf"))
        .drop("place")
    )


def recommend(purchases: DataFrame, families: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` highest-scoring unpurchased products per ``person``, as ``position`` and ``item``.

    A product's score is its share of its family's buyers times the number of products the customer owns in
    that family, plus its weighted share of all buyers. Each product is ranked by buyer count both within its
    family and shop-wide. If a customer owns n products in a ranking, their best candidates are among its
    first ``n + top_n``, so only those are scored.
    """
    owned = lookup_join(
        purchases.select("person", "item").distinct(), families, ["item"]
    )
    owned = materialize(
        owned.withColumn("family", F.coalesce("family", "item")), "owned-products"
    )
    owned_by_ranking = owned.selectExpr(
        "person", "item", "explode(array(family, NULL)) AS shelf"
    )

    popularity = owned_by_ranking.groupBy("shelf", "item").agg(
        F.count("*").alias("buyers")
    )
    rankings = with_window_aggregates(
        sort_into_slices(popularity, ["shelf", F.desc("buyers"), "item"]),
        ["shelf"],
        rank=preceding_sum(F.lit(1)),
        shelf_buyers=group_total("buyers"),
    ).selectExpr(
        "shelf",
        f"rank DIV {_PAGE_SIZE} AS page",
        "rank",
        "item",
        "buyers",
        "shelf_buyers",
    )
    page_lookups = (
        owned_by_ranking.groupBy("person", "shelf")
        .agg(F.count("*").alias("owns"))
        .withColumn(
            "page",
            F.expr(f"explode(sequence(0, (owns + {top_n} - 1) DIV {_PAGE_SIZE}))"),
        )
    )
    page_lookups = materialize(page_lookups, "visits")
    shop_buyers = owned.count()
    candidate_count = shop_buyers + _PAGE_SIZE * page_lookups.count()
    num_partitions = max(
        owned.sparkSession.sparkContext.defaultParallelism,
        candidate_count // _CANDIDATES_PER_TASK + 1,
    )
    page_candidates = _join_page_candidates(
        page_lookups, rankings, num_partitions
    ).filter(f"rank < owns + {top_n}")

    family_share = F.when(
        F.isnotnull("shelf"), F.col("buyers") / (F.col("shelf_buyers") + SMOOTHING)
    ).otherwise(0)
    shop_share = F.col("buyers") / (shop_buyers + SMOOTHING)
    score = F.col("owns") * family_share + BEST_SELLER_WEIGHT * shop_share
    candidates = union_all(
        [
            page_candidates.select("person", "item", score.alias("score")),
            owned.drop("family"),
        ]
    )
    scores = (
        _with_salt_bucket_counts(candidates, _find_hot_keys(page_lookups, ["person"]))
        .selectExpr("person", "pmod(xxhash64(item), lanes) AS lane", "item", "score")
        .repartition(num_partitions, "person", "lane")
        .groupBy("person", "lane", "item")
        .agg(
            F.max("score").alias("score"),
            F.bool_or(F.isnull("score")).alias("is_owned"),
        )
        .filter("NOT is_owned")
    )
    score_order = [F.desc("score"), "item"]
    top_per_bucket = top_n_per_group(scores, ["person", "lane"], score_order, top_n)
    return top_n_per_group(top_per_bucket, ["person"], score_order, top_n).select(
        "person", "position", "item"
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Rank ten products for each customer who bought before ``training_end``, excluding those bought by then."""
    clean = read_clean(spark, data_dir)
    codes = Codes.of(clean.order_items.selectExpr("product_id AS item"), "item")
    purchases = materialize(
        codes.encode(get_purchases_before(clean, training_end)), "purchases"
    )
    recommendations = codes.decode(
        recommend(purchases, cluster_product_families(purchases))
    )
    return recommendations.withColumnsRenamed(
        {"person": "customer_unique_id", "item": "product_id"}
    )
