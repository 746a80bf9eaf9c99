"""Delivery analytics: freight cost, fulfilment times, on-time performance and order backlog."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.business import UNFULFILLED_STATUSES, FIRST_ORDER_DATE, LAST_ORDER_DATE
from ordermart.functions.money import exact, multiply_exact
from ordermart.functions.times import (
    SECONDS_PER_HOUR,
    calendar_days_between,
    calendar_date,
    elapsed_seconds,
)
from ordermart.functions.values import count_if, explode_rows, is_null_or_not_in
from ordermart.operators.frames import filter_not_null
from ordermart.operators.quantiles import exact_percentiles
from ordermart.operators.temporal import fill_missing_days
from ordermart.plans.cleaning import read_clean
from ordermart.plans.entities import is_in_trading_period, orders_with_customer
from ordermart.plans.sales import is_delivered, item_sales, with_product
from ordermart.schemas import (
    APPROVED_AT,
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    SHIPPED_AT,
)
from ordermart.sources.shop import Layer

# Start and end timestamp columns for each fulfilment stage.
STAGES = {
    "approval": (PURCHASED_AT, APPROVED_AT),
    "handling": (APPROVED_AT, SHIPPED_AT),
    "transit": (SHIPPED_AT, DELIVERED_AT),
    "total": (PURCHASED_AT, DELIVERED_AT),
}


def shipping_by_weight(clean: Layer) -> DataFrame:
    """Compute mean freight and delivery days of delivered items by weight band and region.

    Negative freight and delivery times under one day are implausible and are excluded from their respective means.
    """
    sales = with_product(
        item_sales(clean, "customer_region", "delivery_time_days"), clean
    )
    mean_specs = {
        "avg_freight": (
            F.col("freight_value") >= 0,
            multiply_exact(exact("freight_value"), "copies"),
        ),
        "avg_delivery_days": (
            F.col("delivery_time_days") > 0,
            F.expr("delivery_time_days * copies"),
        ),
    }
    return sales.groupBy("weight_category", "customer_region").agg(
        F.sum("item_count").alias("item_count"),
        *[
            F.try_divide(
                count_if(is_valid, weighted_value).cast("double"),
                count_if(is_valid, "copies"),
            ).alias(name)
            for name, (is_valid, weighted_value) in mean_specs.items()
        ],
    )


def late_delivery_stats(clean: Layer) -> DataFrame:
    """Compute the count, share and mean delay of orders delivered after the estimated date, by state and purchase month."""
    orders = filter_not_null(
        orders_with_customer(clean).filter(is_delivered()),
        PURCHASED_AT,
        DELIVERED_AT,
        ESTIMATED_DELIVERY_AT,
    )
    delay_days = calendar_days_between(ESTIMATED_DELIVERY_AT, DELIVERED_AT)
    return (
        orders.withColumn("days_late", F.when(delay_days > 0, delay_days))
        .groupBy(
            "customer_state",
            F.year(PURCHASED_AT).alias("year"),
            F.month(PURCHASED_AT).alias("month"),
        )
        .agg(
            F.count("*").alias("order_count"),
            F.count("days_late").alias("late_orders"),
            (F.count("days_late") / F.count("*")).alias("late_share"),
            F.avg("days_late").alias("avg_days_late"),
        )
    )


def stage_durations(clean: Layer) -> DataFrame:
    """Compute the mean, exact median and exact 95th percentile duration in hours by region and fulfilment stage."""
    stage_rows = explode_rows(
        {"stage": stage, "seconds": elapsed_seconds(start, end)}
        for stage, (start, end) in STAGES.items()
    )
    durations = (
        orders_with_customer(clean)
        .select("customer_region", stage_rows)
        .filter("seconds >= 0")
    )
    return exact_percentiles(
        durations, ["customer_region", "stage"], "seconds", {"p50": 0.5, "p95": 0.95}
    ).selectExpr(
        "customer_region",
        "stage",
        "value_count AS order_count",
        f"value_mean / {SECONDS_PER_HOUR} AS avg_hours",
        f"p50 / {SECONDS_PER_HOUR} AS p50_hours",
        f"p95 / {SECONDS_PER_HOUR} AS p95_hours",
    )


def daily_backlog(clean: Layer) -> DataFrame:
    """Count purchased, delivered and end-of-day open orders by region and trading day.

    Each order contributes to at most two dates, and a running total covers the days in between.
    """
    delivered_before_purchase = F.coalesce(
        F.col(DELIVERED_AT) < F.col(PURCHASED_AT), F.lit(False)
    )
    orders = orders_with_customer(clean).filter(
        is_in_trading_period()
        & is_null_or_not_in("order_status", UNFULFILLED_STATUSES)
        & ~delivered_before_purchase
    )
    events = explode_rows(
        [
            {
                "calendar_date": calendar_date(PURCHASED_AT),
                "purchased": 1,
                "delivered": 0,
            },
            {
                "calendar_date": calendar_date(DELIVERED_AT),
                "purchased": 0,
                "delivered": 1,
            },
        ]
    )
    daily = (
        orders.select("customer_region", events)
        .groupBy("customer_region", "calendar_date")
        .agg(
            F.sum("purchased").alias("purchased"), F.sum("delivered").alias("delivered")
        )
    )
    cumulative_window = Window.partitionBy("customer_region").orderBy("calendar_date")
    series = fill_missing_days(
        daily, ["customer_region"], "calendar_date", FIRST_ORDER_DATE, LAST_ORDER_DATE
    )
    return series.withColumn(
        "open_orders", F.expr("sum(purchased - delivered)").over(cumulative_window)
    )


def freight_by_weight_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean freight and delivery time by weight band and region."""
    return shipping_by_weight(read_clean(spark, data_dir))


def on_time_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late delivery statistics by state and purchase month."""
    return late_delivery_stats(read_clean(spark, data_dir))


def fulfilment_stage_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duration statistics by region for each stage between purchase and delivery."""
    return stage_durations(read_clean(spark, data_dir))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily count of orders purchased but not yet delivered, by region."""
    return daily_backlog(read_clean(spark, data_dir))
