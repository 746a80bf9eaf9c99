"""Approximate aggregations that use bounded-size sketches to avoid shuffling every id."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.frames import union_labelled, filter_not_null
from ordermart.plans.cleaning import read_clean
from ordermart.plans.entities import with_category
from ordermart.plans.sales import item_sales
from ordermart.sources.scratch import materialize
from ordermart.sources.shop import Layer, read_source

# A HyperLogLog sketch with 2^14 registers takes at most 16 KB and has a standard error of 0.8%.
_REGISTER_BITS = 14

# A quantile's rank error is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# Tracking this many items bounds the frequent-items sketch's count error at 0.022% of all rows.
_TRACKED_ITEMS = 10000

# Partial sketches are first merged in this many groups so that no single task receives all of them.
_MERGE_GROUPS = 256


def distinct_sketch(column: str) -> Column:
    """Aggregate a column's distinct non-null values into a mergeable HyperLogLog sketch."""
    return F.hll_sketch_agg(column, _REGISTER_BITS)


def distinct_estimate(sketches: Column | str) -> Column:
    """Return an aggregate expression that merges HyperLogLog sketches and estimates the distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketches))


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "merge_group", F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS))
    )


def approx_distinct_counts_by_location(clean: Layer) -> DataFrame:
    """Count delivered items and estimate distinct orders, customers and products by state, by region and overall.

    Sales are scanned once. Regional and overall estimates are derived by merging the state-level sketches.
    """
    location_columns = ("customer_region", "customer_state")
    id_columns = {
        "approx_orders": "order_id",
        "approx_customers": "customer_id",
        "approx_products": "product_id",
    }
    item_count = F.coalesce(F.sum("item_count"), F.lit(0)).alias("item_count")
    sketches = (
        _with_merge_group(item_sales(clean, *location_columns, "customer_id"))
        .groupBy(*location_columns, "merge_group")
        .agg(
            item_count,
            *[
                distinct_sketch(column).alias(name)
                for name, column in id_columns.items()
            ],
        )
    )
    sketches = materialize(sketches, "state-sketches")
    estimates = [distinct_estimate(name).alias(name) for name in id_columns]
    grouping_sets = {
        "state": location_columns,
        "region": location_columns[:1],
        "all": (),
    }
    counts_by_scope = {
        scope: sketches.groupBy(*keys).agg(item_count, *estimates)
        for scope, keys in grouping_sets.items()
    }
    return union_labelled("scope", counts_by_scope)


def price_quantiles(clean: Layer) -> DataFrame:
    """Count positive item prices and estimate their quartiles and 95th percentile by category."""
    quantiles = F.percentile_approx(
        "price", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        with_category(clean.order_items.filter("price > 0"), clean)
        .groupBy("product_category_name")
        .agg(
            F.count("*").alias("item_count"),
            *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )


def frequent_products(items: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Estimate row counts for products with at least ``min_share`` of item rows. Requires ``min_share`` >= 0.001.

    The cutoff is 75% of ``min_share`` to allow for sketch error in both directions: every product at or above
    ``min_share`` is included, and every product below half of it is excluded.
    """
    if min_share < 0.001:
        raise ValueError("The sketch is too small to tell shares below 0.001 apart.")
    sketches = (
        _with_merge_group(filter_not_null(items, "product_id"))
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(product_id, {_TRACKED_ITEMS}) AS sketch"),
        )
    )
    # Spark can't combine an empty set of sketches. Grouping by a constant makes empty input return no rows instead.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.sum("rows").alias("total_rows"),
        F.expr(f"approx_top_k_combine(sketch, {_TRACKED_ITEMS}) AS sketch"),
    )
    top_products = merged.selectExpr(
        "total_rows", f"inline(approx_top_k_estimate(sketch, {int(2 / min_share)}))"
    )
    return top_products.filter(
        F.col("count") >= F.col("total_rows") * min_share * 0.75
    ).selectExpr("item AS product_id", "count AS approx_rows", "total_rows")


def approx_region_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct order, customer and product counts by state, by region and overall."""
    return approx_distinct_counts_by_location(read_clean(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate price quantiles by category, for assessing the fit of the fixed price bands."""
    return price_quantiles(read_clean(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-selling products by estimated share of units sold."""
    return frequent_products(read_source(spark, data_dir, "raw_order_items"))
