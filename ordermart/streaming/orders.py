"""Streaming jobs for orders and order updates.

Each job takes a streaming DataFrame, starts its queries and returns a function that reads the stored
result. Results are independent of micro-batch boundaries and row arrival order.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.times import hour_start, month_start, parse_time
from ordermart.operators import rules
from ordermart.operators.frames import union_all, filter_not_null
from ordermart.operators.joins import join_matching_nulls, lookup_join
from ordermart.plans.cleaning import parse_orders, region_or_other, standard_status
from ordermart.plans.entities import deduplicate_by_id
from ordermart.plans.quality import PARSE_RULE, STATUS_RULE, period_rules
from ordermart.plans.sales import is_delivered
from ordermart.schemas import PURCHASED_AT, VERSION
from ordermart.sources.scratch import materialize
from ordermart.sources.store import TableStore
from ordermart.streaming.runner import StreamRunner
from ordermart.streaming.static import StaticSide
from ordermart.streaming.tables import KeyedTable

_HOURLY_COLUMNS = {
    "hour_start": "timestamp_ntz",
    "customer_region": "string",
    "order_count": "bigint",
}


def monitor_order_quality(
    runner: StreamRunner, orders: DataFrame
) -> Callable[[], DataFrame]:
    """Maintain order row counts and violation counts for each data quality check, by purchase month."""
    rules_by_metric = {
        "null_order_ids": rules.not_null("order_id"),
        "null_customer_ids": rules.not_null("customer_id"),
        "invalid_statuses": [STATUS_RULE],
        "out_of_range": period_rules(),
    }
    rules_by_metric["failed_rows"] = [
        PARSE_RULE,
        *(rule for checks in rules_by_metric.values() for rule in checks),
    ]
    counts = orders.groupBy(
        month_start(parse_time(PURCHASED_AT)).alias("purchase_month")
    ).agg(
        F.count("*").alias("order_rows"),
        *[
            F.count_if(rules.breaks_any(checks)).alias(name)
            for name, checks in rules_by_metric.items()
        ],
    )
    return runner.keep_current("order_quality", counts)


def count_hourly_orders(
    runner: StreamRunner, orders: DataFrame, static_side: StaticSide
) -> Callable[[], DataFrame]:
    """Maintain exact distinct order counts by purchase hour and region, using the static customers.

    Streaming state holds the customer IDs seen for each order and hour. An order is new to a region if and only if
    all its customers in that region first appear in this batch. Regions are looked up per batch, because a join
    inside a stateful query would scan all customers on every trigger and could not split skewed keys.
    """
    customers = deduplicate_by_id(static_side.clean, "customers").select(
        "customer_id", "customer_region"
    )
    region_lookup = static_side.lookup_table(
        "customer_regions", customers, "customer_id", "customers"
    )
    group_keys = ["hour_start", "customer_region"]
    count_table = KeyedTable(
        runner.store, "orders_per_hour", _HOURLY_COLUMNS, group_keys
    )

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        batch_customers = materialize(batch_df, "batch-buyers")
        enriched_df = lookup_join(
            batch_customers, region_lookup.matching(batch_customers), ["customer_id"]
        )
        per_order = enriched_df.withColumn(
            "customer_region", region_or_other()
        ).groupBy("order_id", *group_keys)
        new_orders = per_order.agg(
            F.expr("count(arrived) = count(so_far) AS is_new")
        ).filter("is_new")
        batch_counts = materialize(
            new_orders.groupBy(*group_keys).agg(F.count("*").alias("order_count")),
            "batch-counts",
        )
        previous_counts = (
            [
                join_matching_nulls(
                    count_table.as_of(batch_id - 1),
                    batch_counts,
                    group_keys,
                    "left_semi",
                )
            ]
            if batch_id
            else []
        )
        updated_counts = (
            union_all([batch_counts, *previous_counts])
            .groupBy(*group_keys)
            .agg(F.sum("order_count").alias("order_count"))
        )
        count_table.update(updated_counts, batch_id)

    valid_orders = filter_not_null(parse_orders(orders), "order_id", PURCHASED_AT)
    order_customers = valid_orders.select(
        "order_id", hour_start(PURCHASED_AT).alias("hour_start"), "customer_id"
    )
    new_order_customers = order_customers.dropDuplicates().withColumn(
        "arrived", F.lit(True)
    )
    # Wrap the ID in a struct because collect_set drops nulls.
    customer_sets = order_customers.groupBy("order_id", "hour_start").agg(
        F.collect_set(F.struct("customer_id")).alias("customers")
    )
    seen_order_customers = customer_sets.selectExpr(
        "order_id", "hour_start", "inline(customers)", "true AS so_far"
    )
    runner.start(
        "orders_per_hour",
        union_all([new_order_customers, seen_order_customers]),
        update_counts,
        mode="update",
    )
    return count_table.read


def track_order_status(
    runner: StreamRunner, updates: DataFrame
) -> Callable[[], DataFrame]:
    """Maintain each order's latest status, first and last update times, update count and first delivery time."""
    normalized_updates = filter_not_null(updates, "order_id").withColumn(
        "order_status", standard_status()
    )
    latest = F.max(F.struct(*VERSION, "order_status"))
    per_order = normalized_updates.dropDuplicates(["order_id", "update_id"]).groupBy(
        "order_id"
    )
    statuses = per_order.agg(
        latest["order_status"].alias("current_status"),
        latest["update_id"].alias("last_update_id"),
        F.min("updated_at").alias("first_updated_at"),
        latest["updated_at"].alias("last_updated_at"),
        F.count("*").alias("update_count"),
        F.min(F.when(is_delivered(), F.col("updated_at"))).alias("first_delivered_at"),
    )
    return runner.keep_latest("current_statuses", statuses, ["order_id"])


def stream_order_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the available orders, and return violation counts by purchase month."""
    runner = StreamRunner(TableStore.for_job(spark, output_dir, "order-quality"))
    return monitor_order_quality(runner, runner.source(data_dir, "raw_orders"))()


def stream_hourly_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process the available orders, and return distinct order counts by hour and region."""
    runner = StreamRunner(TableStore.for_job(spark, output_dir, "hourly-orders"))
    static_side = StaticSide.of_folder(
        runner, data_dir, "raw_customers", "state_regions"
    )
    return count_hourly_orders(
        runner, runner.source(data_dir, "raw_orders"), static_side
    )()


def stream_order_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the available order updates, handling late and duplicate events, and return each order's status."""
    runner = StreamRunner(TableStore.for_job(spark, output_dir, "order-status"))
    return track_order_status(runner, runner.source(data_dir, "order_updates"))()
