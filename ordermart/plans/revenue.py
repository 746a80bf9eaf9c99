"""Revenue analytics by period, location and order."""

import functools
import itertools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.business import FIRST_ORDER_DATE, LAST_ORDER_DATE
from ordermart.functions.money import (
    round_to_decimal,
    exact,
    exact_amount,
    round_money_or_zero,
)
from ordermart.functions.times import calendar_date
from ordermart.functions.values import explode_rows
from ordermart.operators.frames import union_all, filter_not_null
from ordermart.operators.temporal import as_of_join, fill_missing_days
from ordermart.plans.cleaning import read_clean
from ordermart.plans.customers import address_changes
from ordermart.plans.entities import (
    deduplicate_by_id,
    orders_with_customer,
    with_order_revenue,
)
from ordermart.plans.sales import (
    is_delivered,
    item_sales,
    order_sales,
    sum_measures_by,
    with_product,
)
from ordermart.schemas import PURCHASED_AT
from ordermart.sources.shop import Layer, read_source

_CUBE_AXES = ("year", "customer_region", "product_category_name")


def _is_first_order_cell(grouping_set: Sequence[str]) -> Column:
    """Flag exactly one row per non-null ``order_id`` and combination of ``grouping_set`` values.

    Every subset of the three dimensions is a prefix of one of their rotations, so three sorts cover all eight sets.
    """
    rotations = [
        _CUBE_AXES[offset:] + _CUBE_AXES[:offset] for offset in range(len(_CUBE_AXES))
    ]
    sort_columns = next(
        dims
        for dims in rotations
        if set(dims[: len(grouping_set)]) == set(grouping_set)
    )
    order_window = Window.partitionBy("order_id").orderBy(*sort_columns)
    matches_previous = [
        F.lag(name).over(order_window).eqNullSafe(F.col(name))
        for name in ("order_id", *grouping_set)
    ]
    return F.isnotnull("order_id") & ~functools.reduce(operator.and_, matches_previous)


def subtotals(clean: Layer) -> DataFrame:
    """Aggregate delivered revenue, items and distinct orders for every grouping set of year, region and category.

    ``grouping_level`` is a bitmask of the rolled-up dimensions: 4 for year, 2 for region, 1 for category.

    Spark's built-in cube would replicate each order eight times for the distinct count. Instead, each order's few
    rows are co-located once and only the first in each subtotal is counted. This makes order counts additive like
    revenue, so all subtotals can be rolled up from the finest grain.
    """
    sales = with_product(
        item_sales(clean, "order_year", "customer_region"), clean, "left"
    )
    order_cells = sum_measures_by(
        sales.withColumnRenamed("order_year", "year"), "order_id", *_CUBE_AXES
    )
    grouping_sets = [
        tuple(filter(None, dims))
        for dims in itertools.product(*[(dim, None) for dim in _CUBE_AXES])
    ]
    first_row_flags = {
        f"orders_{level}": _is_first_order_cell(grouping_set)
        for level, grouping_set in enumerate(grouping_sets)
    }
    measure_sums = [F.sum(name).alias(name) for name in ("revenue", "item_count")]
    order_counts = [F.count_if(name).alias(name) for name in first_row_flags]
    base_totals = (
        order_cells.withColumns(first_row_flags)
        .groupBy(*_CUBE_AXES)
        .agg(*measure_sums, *order_counts)
    )
    level_rows = explode_rows(
        {
            "grouping_level": level,
            **{dim: F.col(dim) if dim in grouping_set else None for dim in _CUBE_AXES},
            "order_count": F.col(f"orders_{level}"),
        }
        for level, grouping_set in enumerate(grouping_sets)
    )
    per_level = base_totals.select("revenue", "item_count", level_rows)
    return per_level.groupBy("grouping_level", *_CUBE_AXES).agg(
        round_money_or_zero(F.sum("revenue")).alias("revenue"),
        F.sum("item_count").alias("item_count"),
        F.sum("order_count").alias("order_count"),
    )


def growth_by_month(clean: Layer) -> DataFrame:
    """Compute monthly delivered revenue, month-over-month and year-over-year ratios, and the year-to-date total.

    A ratio is null if the comparison month has no revenue. The windows process only one row per calendar month.
    """
    sales = filter_not_null(
        order_sales(clean, "order_year", "order_month"), "order_year"
    )
    monthly = sales.groupBy(
        F.col("order_year").alias("year"), F.col("order_month").alias("month")
    ).agg(round_to_decimal(F.sum("revenue")).alias("earned"))
    revenue = F.col("earned").cast("double")

    def growth_ratio(lag_months: int) -> Column:
        lag_window = Window.orderBy(F.expr("year * 12 + month")).rangeBetween(
            -lag_months, -lag_months
        )
        return F.try_divide(revenue, F.max(revenue).over(lag_window))

    return monthly.select(
        "year",
        "month",
        revenue.alias("revenue"),
        growth_ratio(1).alias("ratio_to_previous_month"),
        growth_ratio(12).alias("ratio_to_previous_year"),
        F.sum("earned")
        .over(Window.partitionBy("year").orderBy("month"))
        .cast("double")
        .alias("year_to_date"),
    )


def trend_by_day(clean: Layer) -> DataFrame:
    """Aggregate delivered items and revenue by region for every trading day, with 7-day and 28-day trailing means."""
    with_purchase_date = clean.replacing(
        orders=clean.orders.withColumn("purchase_date", calendar_date(PURCHASED_AT))
    )
    grain = ("customer_region", "purchase_date")
    daily = sum_measures_by(order_sales(with_purchase_date, *grain), *grain).select(
        *grain, "item_count", round_to_decimal("revenue").alias("earned")
    )
    series = fill_missing_days(
        daily, ["customer_region"], "purchase_date", FIRST_ORDER_DATE, LAST_ORDER_DATE
    )

    def trailing_mean(days: int) -> Column:
        window = (
            Window.partitionBy("customer_region")
            .orderBy("purchase_date")
            .rowsBetween(1 - days, 0)
        )
        return (
            F.sum("earned").over(window).cast("double") / F.count("*").over(window)
        ).alias(f"avg_{days}_days")

    revenue = F.col("earned").cast("double").alias("revenue")
    return series.select(
        *grain, "item_count", revenue, trailing_mean(7), trailing_mean(28)
    )


def value_per_order(clean: Layer) -> DataFrame:
    """Return one row per order of any status with its item totals. Orders and items are deduplicated first."""
    amounts = {
        "price_total": exact("price"),
        "freight_total": exact("freight_value"),
        "total_amount": exact_amount(),
    }
    totals = (
        deduplicate_by_id(clean, "order_items")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("item_count"),
            F.count_distinct("product_id").alias("product_count"),
            *[F.sum(amount).alias(name) for name, amount in amounts.items()],
        )
    )
    return (
        deduplicate_by_id(clean, "orders")
        .join(totals, "order_id", "left")
        .select(
            "order_id",
            "customer_id",
            F.col(PURCHASED_AT).alias("purchase_time"),
            *[
                F.zeroifnull(name).alias(name)
                for name in ("item_count", "product_count")
            ],
            *[round_money_or_zero(name).alias(name) for name in amounts],
        )
    )


def orders_by_weekday_and_hour(clean: Layer) -> DataFrame:
    """Compute the count and share of orders for each of the week's 168 hours. Monday is weekday 1."""
    purchases = filter_not_null(
        deduplicate_by_id(clean, "orders"), PURCHASED_AT
    ).selectExpr(
        f"weekday({PURCHASED_AT}) + 1 AS weekday",
        f"hour({PURCHASED_AT}) AS hour",
        "1L AS orders",
    )
    hour_spine = purchases.sparkSession.range(7 * 24, numPartitions=1).selectExpr(
        "int(id DIV 24) + 1 AS weekday", "int(id % 24) AS hour", "0L AS orders"
    )
    hourly_counts = (
        union_all([purchases, hour_spine])
        .groupBy("weekday", "hour")
        .agg(F.sum("orders").alias("order_count"))
    )
    return hourly_counts.withColumn(
        "order_share", F.expr("try_divide(order_count, sum(order_count) OVER ())")
    )


def credit_state_at_purchase(clean: Layer, customer_updates: DataFrame) -> DataFrame:
    """Aggregate delivered orders and revenue by the customer's state at the time of purchase.

    The state comes from the latest address update as of the purchase, or the customer record if there is none.
    """
    delivered = filter_not_null(
        orders_with_customer(clean).filter(is_delivered()), PURCHASED_AT
    )
    orders = delivered.select(
        "order_id", "customer_id", "customer_state", F.col(PURCHASED_AT).alias("at")
    )
    address_updates = address_changes(customer_updates).selectExpr(
        "customer_id", "updated_at AS at", "customer_state"
    )
    joined = as_of_join(
        with_order_revenue(orders, clean),
        address_updates,
        ["customer_id"],
        "at",
        "order_id",
        into="move",
    )
    return joined.groupBy(
        F.expr(
            "if(move IS NULL, customer_state, move.customer_state) AS customer_state"
        )
    ).agg(
        F.count("*").alias("order_count"),
        F.count("move").alias("orders_from_updates"),
        round_money_or_zero(F.sum("revenue")).alias("revenue"),
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered revenue by year, region and category, with all subtotals."""
    return subtotals(read_clean(spark, data_dir))


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue with month-over-month and year-over-year ratios."""
    return growth_by_month(read_clean(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue by region, with 7-day and 28-day moving averages."""
    return trend_by_day(read_clean(spark, data_dir))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order-level totals to complement the item-level averages in the reports."""
    return value_per_order(read_clean(spark, data_dir))


def purchase_hour_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of orders by weekday and hour of purchase."""
    return orders_by_weekday_and_hour(read_clean(spark, data_dir))


def revenue_by_state_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by customer state at purchase time, unaffected by later address changes."""
    return credit_state_at_purchase(
        read_clean(spark, data_dir), read_source(spark, data_dir, "customer_updates")
    )
