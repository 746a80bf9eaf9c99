"""Approximate active customer counts over any window, computed from small stored daily sketches."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.times import calendar_date
from ordermart.functions.values import count_if
from ordermart.operators.frames import filter_not_null
from ordermart.plans.cleaning import read_clean
from ordermart.plans.estimates import distinct_estimate, distinct_sketch
from ordermart.schemas import PURCHASED_AT
from ordermart.sources.store import TableStore

SKETCHES_TABLE = "daily_customer_sketches"
ROLLING_WINDOW_DAYS = {"approx_1_day": 1, "approx_7_days": 7, "approx_30_days": 30}


def build_daily_sketches(clean_orders: DataFrame) -> DataFrame:
    """Count order rows with a customer id and build a distinct-count sketch of ``customers`` per ``purchase_date``."""
    return (
        filter_not_null(clean_orders, "customer_id", PURCHASED_AT)
        .groupBy(calendar_date(PURCHASED_AT).alias("purchase_date"))
        .agg(
            F.count("*").alias("order_rows"),
            distinct_sketch("customer_id").alias("customers"),
        )
    )


def estimate_active_customers(
    sketches: DataFrame, window_days: Mapping[str, int]
) -> DataFrame:
    """For each date with a sketch, estimate the distinct customers in each rolling window ending on that date."""
    offsets = F.explode(F.sequence(F.lit(0), F.lit(max(window_days.values()) - 1)))
    age = F.col("age")
    return (
        sketches.withColumn("age", offsets)
        .groupBy(F.date_add("purchase_date", age).alias("purchase_date"))
        .agg(
            count_if(age == 0, "order_rows").alias("order_rows"),
            *[
                distinct_estimate(F.when(age < days, F.col("customers"))).alias(name)
                for name, days in window_days.items()
            ],
        )
        .filter("order_rows > 0")
    )


def approx_active_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the daily sketches and use them to estimate daily, weekly and monthly active customers."""
    store = TableStore.for_job(spark, output_dir, "activity")
    return estimate_active_customers(
        store.replace(
            SKETCHES_TABLE, build_daily_sketches(read_clean(spark, data_dir).orders)
        ),
        ROLLING_WINDOW_DAYS,
    )
