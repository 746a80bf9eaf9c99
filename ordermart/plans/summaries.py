"""Summary statistics showing how cleaning and loading affect the data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.money import exact_amount, rounded_mean, round_money_or_zero
from ordermart.operators.frames import union_labelled
from ordermart.operators.profiling import dedup_effect
from ordermart.plans.cleaning import category_or_unknown, mean_valid_weight, read_clean
from ordermart.plans.dimensions import locations, purchase_times
from ordermart.sources.shop import Layer, read_source


def product_imputation_summary(staged_products: DataFrame) -> DataFrame:
    """Return one row with category and weight imputation counts and the mean weight used as the replacement."""
    return staged_products.agg(
        F.count("*").alias("product_rows"),
        F.count_if(F.isnull("product_category_name")).alias("null_categories_before"),
        F.count_if(category_or_unknown().isNull()).alias("null_categories_after"),
        F.count_if(F.col("product_weight_g") <= 0).alias("weights_replaced"),
        F.count_if(F.isnull("product_weight_g")).alias("null_weights"),
        mean_valid_weight().alias("mean_valid_weight"),
    )


def overall_delivery(clean: Layer) -> DataFrame:
    """Return one row with order counts and mean delivery days, including all statuses and negative durations."""
    return clean.orders.agg(
        F.count("*").alias("order_rows"),
        F.count("delivery_time_days").alias("orders_with_delivery"),
        F.avg("delivery_time_days").alias("avg_delivery_days"),
    )


def overall_revenue(clean: Layer) -> DataFrame:
    """Return one row with the total and mean amount of all order items, regardless of order status."""
    total = F.sum(exact_amount())
    amount_count = F.count("total_amount")
    return clean.order_items.agg(
        F.count("*").alias("item_rows"),
        amount_count.alias("rows_with_amount"),
        round_money_or_zero(total).alias("total_revenue"),
        rounded_mean(total, amount_count).alias("avg_item_value"),
    )


def deduplication_summary(clean: Layer) -> DataFrame:
    """Return source, retained and removed row counts for the customer, product and location dimensions."""
    dedup_stats = {
        "dim_customer": dedup_effect(clean.customers, ["customer_id"]),
        "dim_product": dedup_effect(clean.products, ["product_id"]),
        "dim_location": dedup_effect(
            clean.customers, ["customer_state", "customer_city"]
        ),
    }
    return union_labelled("table_name", dedup_stats)


def purchase_time_summary(clean: Layer) -> DataFrame:
    """Return one row with the distinct count, minimum and maximum of purchase timestamps and the years covered."""
    years = F.sort_array(F.collect_set(F.year("full_date"))).cast("array<string>")
    return purchase_times(clean).agg(
        F.count("*").alias("distinct_times"),
        F.min("full_date").alias("first_time"),
        F.max("full_date").alias("last_time"),
        F.array_join(years, ",").alias("years"),
    )


def locations_per_region(clean: Layer) -> DataFrame:
    """Return location and state counts per region, along with the overall state count."""
    region_counts = (
        locations(clean)
        .groupBy("customer_region")
        .agg(
            F.count("*").alias("location_count"),
            F.count_distinct("customer_state").alias("state_count"),
        )
    )
    return region_counts.withColumn(
        "total_states", clean.customers.agg(F.count_distinct("customer_state")).scalar()
    )


def repair_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the product values imputed during cleaning."""
    return product_imputation_summary(read_source(spark, data_dir, "raw_products"))


def delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of orders with a delivery time and the average delivery time."""
    return overall_delivery(read_clean(spark, data_dir))


def revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total revenue and the mean item value before any join or filter."""
    return overall_revenue(read_clean(spark, data_dir))


def dedup_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of duplicate rows dropped from the dimensions."""
    return deduplication_summary(read_clean(spark, data_dir))


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time range covered by the date dimension."""
    return purchase_time_summary(read_clean(spark, data_dir))


def location_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the location dimension's coverage by region."""
    return locations_per_region(read_clean(spark, data_dir))
