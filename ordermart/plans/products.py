"""Product analytics: revenue rankings and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.business import PRICE_BANDS
from ordermart.functions.money import round_to_decimal, round_money_or_zero
from ordermart.functions.values import count_if
from ordermart.operators.baskets import (
    Baskets,
    find_frequent_pairs,
    count_neighbours,
    pagerank,
)
from ordermart.operators.codes import Codes
from ordermart.operators.frames import filter_not_null
from ordermart.operators.ordered import (
    group_total,
    with_window_aggregates,
    sort_into_slices,
    preceding_sum,
)
from ordermart.operators.ranking import top_n_per_group
from ordermart.plans.cleaning import read_clean
from ordermart.plans.sales import (
    item_sales,
    product_sales,
    sum_measures_by,
    with_product,
)
from ordermart.sources.shop import Layer, read_source


def category_leaders(clean: Layer, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` catalogue products in each category by delivered revenue."""
    products = with_product(product_sales(clean), clean).withColumn(
        "revenue", round_money_or_zero("revenue")
    )
    sort_order = [F.desc("revenue"), F.asc_nulls_last("product_id")]
    return top_n_per_group(
        products, ["product_category_name"], sort_order, top_n
    ).selectExpr(
        "product_category_name",
        "position",
        "product_id",
        "revenue",
        "item_count AS times_sold",
    )


def classify_products_abc(
    clean: Layer, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and classify each by the revenue share of higher-ranked products.

    The class is ``A`` if that share is below ``a_percent``, ``B`` if below ``b_percent``, and ``C`` otherwise.
    """
    product_revenue = filter_not_null(product_sales(clean), "product_id").select(
        "product_id", round_to_decimal("revenue").alias("earned")
    )
    ranked = with_window_aggregates(
        sort_into_slices(
            product_revenue.filter("earned > 0"), [F.desc("earned"), "product_id"]
        ),
        keys=[],
        products_ahead=preceding_sum(F.lit(1)),
        ahead=preceding_sum("earned"),
        total=group_total("earned"),
    )
    below_a_cutoff, below_b_cutoff = (
        F.col("ahead") * 100 < F.col("total") * percent
        for percent in (a_percent, b_percent)
    )
    return ranked.select(
        "product_id",
        F.expr("double(earned) AS revenue"),
        F.expr("products_ahead + 1 AS position"),
        F.expr("double(ahead + earned) / double(total) AS cumulative_share"),
        F.when(below_a_cutoff, "A")
        .when(below_b_cutoff, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def items_per_price_band(clean: Layer) -> DataFrame:
    """Count each category's delivered items by price band and in total."""
    sales = with_product(
        sum_measures_by(item_sales(clean), "product_id", "price_category"), clean
    )
    band_counts = [
        count_if(F.col("price_category") == label, "item_count").alias(
            f"{label.lower().replace('-', '_')}_items"
        )
        for label in PRICE_BANDS.labels
    ]
    return sales.groupBy("product_category_name").agg(
        *band_counts, F.sum("item_count").alias("item_count")
    )


def product_association_rules(items: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with confidence and lift."""
    baskets = Baskets.of(items, "order_id", "product_id")
    pairs = find_frequent_pairs(baskets, min_orders).withColumn(
        "orders", baskets.sizes.agg(F.count("*")).scalar()
    )
    return pairs.selectExpr(
        "a AS product_a",
        "b AS product_b",
        "shared AS shared_orders",
        "baskets_a AS orders_a",
        "baskets_b AS orders_b",
        "shared / baskets_a AS confidence_a_to_b",
        "shared / baskets_b AS confidence_b_to_a",
        "double(shared) * orders / (double(baskets_a) * baskets_b) AS lift",
    )


def product_centrality(items: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute each product's degree in the co-purchase graph and its PageRank weighted by shared orders."""
    baskets = Baskets.of(items, "order_id", "product_id")
    codes = Codes.of(baskets.members, "item")
    encoded_baskets = baskets.encoded(codes)
    centrality = codes.decode(
        count_neighbours(encoded_baskets).join(
            pagerank(encoded_baskets, iterations), "item"
        )
    )
    return centrality.selectExpr(
        "item AS product_id", "neighbours AS neighbour_count", "score"
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each category."""
    return category_leaders(read_clean(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ABC (Pareto) classification of products by revenue contribution."""
    return classify_products_abc(read_clean(spark, data_dir))


def price_band_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered item counts by category and price band."""
    return items_per_price_band(read_clean(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequently co-purchased product pairs for bundling and cross-selling."""
    return product_association_rules(read_source(spark, data_dir, "raw_order_items"))


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's centrality in the co-purchase graph."""
    return product_centrality(read_source(spark, data_dir, "raw_order_items"))
