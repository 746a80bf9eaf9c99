"""Estimate freight tariffs from historical order items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.joins import lookup_join
from ordermart.plans.cleaning import clean
from ordermart.plans.entities import deduplicate_by_id
from ordermart.sources.shop import Layer, read_regions, read_staged


def fit_freight_tariffs(staged: Layer, regions_df: DataFrame) -> DataFrame:
    """Fit a least-squares regression of freight on weight (kg) for each region in a single aggregation.

    Only items with positive freight, a measured weight and a known customer are included. The fit requires at
    least two distinct weights, and ``r_squared`` also requires at least two distinct freight values.
    """
    weights_df = deduplicate_by_id(staged, "products").filter("product_weight_g > 0")
    customers_df = deduplicate_by_id(clean(staged, regions_df), "customers").select(
        "customer_id", "customer_region"
    )
    orders_df = lookup_join(
        deduplicate_by_id(staged, "orders"), customers_df, ["customer_id"], "inner"
    )
    items_df = staged.order_items.filter("freight_value > 0")
    items_df = lookup_join(
        items_df,
        weights_df.selectExpr("product_id", "product_weight_g / 1000 AS kg"),
        ["product_id"],
        "inner",
    )

    weight_varies = F.min("kg") < F.max("kg")
    freight_varies = F.min("freight_value") < F.max("freight_value")
    return (
        lookup_join(items_df, orders_df, ["order_id"], "inner")
        .groupBy("customer_region")
        .agg(
            F.count("*").alias("item_count"),
            F.when(weight_varies, F.regr_intercept("freight_value", "kg")).alias(
                "base_freight"
            ),
            F.when(weight_varies, F.regr_slope("freight_value", "kg")).alias(
                "freight_per_kg"
            ),
            F.when(
                weight_varies & freight_varies, F.regr_r2("freight_value", "kg")
            ).alias("r_squared"),
        )
    )


def freight_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's base freight charge and rate per kilogram."""
    return fit_freight_tariffs(
        read_staged(spark, data_dir), read_regions(spark, data_dir)
    )
