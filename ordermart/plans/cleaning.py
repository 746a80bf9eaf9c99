"""Cleaning transformations and derived columns. All rows are preserved, and other columns pass through unchanged."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.business import (
    ORDER_STATUSES,
    OTHER_REGION,
    PRICE_BANDS,
    UNKNOWN_CATEGORY,
    WEIGHT_BANDS,
)
from ordermart.functions.text import title_case
from ordermart.functions.times import elapsed_days, parse_time
from ordermart.functions.values import Bands
from ordermart.operators.frames import nan_to_null
from ordermart.schemas import DELIVERED_AT, ORDER_TIMESTAMP_COLUMNS, PURCHASED_AT
from ordermart.sources.shop import Layer, read_regions, read_source, read_staged


def region_or_other() -> Column:
    """Return ``customer_region``, replacing null with ``OTHER_REGION``."""
    return F.coalesce("customer_region", F.lit(OTHER_REGION))


def category_or_unknown() -> Column:
    """``product_category_name``, with the catch-all category for null."""
    return F.coalesce("product_category_name", F.lit(UNKNOWN_CATEGORY))


def standard_status() -> Column:
    """Return ``order_status`` in title case."""
    return title_case("order_status", usual=ORDER_STATUSES)


def mean_valid_weight() -> Column:
    """Return an aggregate expression for the mean of positive product weights."""
    return F.expr("avg(product_weight_g) FILTER (WHERE product_weight_g > 0)")


def standardise_address(df: DataFrame) -> DataFrame:
    """Convert the city to title case and the state to upper case, preserving whitespace and accents."""
    return df.withColumns(
        {
            "customer_city": title_case("customer_city"),
            "customer_state": F.upper("customer_state"),
        }
    )


def standardise_customers(customers: DataFrame, regions: DataFrame) -> DataFrame:
    """Standardise the address and look up ``customer_region`` by state.

    The small ``regions`` table is used as a map instead of joined, so queries that don't use the region skip the scan.
    """
    region_by_state = regions.selectExpr(
        "map_from_entries(collect_set(struct(state_code, region_name)))"
    ).scalar()
    enriched = standardise_address(customers).withColumn(
        "customer_region", F.try_element_at(region_by_state, "customer_state")
    )
    return enriched.withColumn("customer_region", region_or_other())


def repair_products(products: DataFrame, bands: Bands = WEIGHT_BANDS) -> DataFrame:
    """Fill missing categories, impute non-positive weights with the mean valid weight, and add ``weight_category``.

    Null weights are treated as unknown rather than invalid and are not imputed.
    """
    if "product_weight_g" not in products.columns:
        products = products.withColumn("product_weight_g", F.lit(None).cast("double"))
    products = nan_to_null(products)
    weight = F.col("product_weight_g")
    imputed_weight = F.when(
        weight <= 0, products.agg(mean_valid_weight()).scalar()
    ).otherwise(weight)
    products = products.withColumns(
        {
            "product_category_name": category_or_unknown(),
            "product_weight_g": imputed_weight,
        }
    )
    return products.withColumn("weight_category", bands.label(weight))


def parse_orders(orders: DataFrame) -> DataFrame:
    """Parse order timestamps, standardise the status, and add calendar fields and ``delivery_time_days``.

    The approval, carrier and estimated delivery timestamp columns are optional.
    """
    timestamps = {
        name: parse_time(name)
        for name in orders.columns
        if name in ORDER_TIMESTAMP_COLUMNS
    }
    return orders.withColumns(
        {**timestamps, "order_status": standard_status()}
    ).withColumns(
        {
            "order_year": F.year(PURCHASED_AT),
            "order_month": F.month(PURCHASED_AT),
            "order_day": F.dayofmonth(PURCHASED_AT),
            "order_hour": F.hour(PURCHASED_AT),
            "delivery_time_days": elapsed_days(PURCHASED_AT, DELIVERED_AT).cast(
                "double"
            ),
        }
    )


def price_items(items: DataFrame, bands: Bands = PRICE_BANDS) -> DataFrame:
    """Add ``total_amount`` (price plus freight) and ``price_category`` (based on price only)."""
    derived_columns = {
        "total_amount": F.col("price") + F.col("freight_value"),
        "price_category": bands.label("price"),
    }
    return nan_to_null(items).withColumns(derived_columns)


def clean(staged: Layer, regions: DataFrame) -> Layer:
    """Build the clean layer from the four staged tables."""
    transforms = {
        "customers": lambda customers: standardise_customers(customers, regions),
        "products": repair_products,
        "orders": parse_orders,
        "order_items": price_items,
    }
    return Layer(lambda name: transforms[name](staged[name]))


def read_clean(spark: SparkSession, data_dir: str) -> Layer:
    """Build the clean layer from the source tables in ``data_dir``."""
    return clean(read_staged(spark, data_dir), read_regions(spark, data_dir))


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customer rows with a standardised address and region."""
    return read_clean(spark, data_dir).customers


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all product rows with missing categories filled, invalid weights imputed and a weight band."""
    return repair_products(read_source(spark, data_dir, "raw_products"))


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order rows with parsed timestamps, calendar fields and delivery time in days."""
    return parse_orders(read_source(spark, data_dir, "raw_orders"))


def clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order items with their total amount and price band."""
    return price_items(read_source(spark, data_dir, "raw_order_items"))
