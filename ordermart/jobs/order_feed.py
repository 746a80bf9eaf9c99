"""Incrementally update orders, facts and the monthly report from the order change feed.

Each job tolerates arbitrary batching and out-of-order updates, and writes only data affected by the changed orders.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.money import TOTAL_TYPE, round_to_decimal
from ordermart.functions.times import year_month_key
from ordermart.jobs.feeds import (
    VERSION_COLUMNS,
    change_type,
    get_latest_updates,
    filter_newer_updates,
    quarantine,
)
from ordermart.operators.frames import (
    conform_to_schema,
    empty_dataframe,
    union_all,
    filter_not_null,
)
from ordermart.operators.joins import (
    skew_safe_left_join,
    lookup_join,
    prefilter_by_batch_keys,
)
from ordermart.plans.cleaning import parse_orders, read_clean
from ordermart.plans.entities import deduplicate_by_id
from ordermart.plans.facts import join_facts
from ordermart.plans.sales import order_sales
from ordermart.schemas import (
    INGEST_SEQ,
    DELIVERED_AT,
    ORDER_TIMESTAMP_COLUMNS,
    PURCHASED_AT,
    VERSION,
    to_ddl,
)
from ordermart.sources.keyed import MergedTable
from ordermart.sources.partitioned import PartitionedTable
from ordermart.sources.scratch import materialize
from ordermart.sources.shop import Layer, read_source
from ordermart.sources.store import TableStore

QUARANTINE_TABLE = "refused_order_updates"
ORIGINAL_MONTHLY_REPORT_TABLE = "monthly_report_original"

_ORDER_COLUMNS = {
    "order_id": "string",
    "customer_id": "string",
    "order_status": "string",
    **dict.fromkeys(ORDER_TIMESTAMP_COLUMNS, "timestamp_ntz"),
    "delivery_time_days": "double",
    **VERSION_COLUMNS,
    "change_type": "string",
}
_FACT_COLUMNS = {
    "item_seq": "bigint",
    "order_id": "string",
    "order_item_id": "int",
    "customer_id": "string",
    "product_id": "string",
    "order_status": "string",
    "full_date": "timestamp_ntz",
    "delivery_time_days": "double",
    "total_amount": "double",
}
_MONTHLY_REPORT_COLUMNS = {
    "year": "int",
    "month": "int",
    "revenue": TOTAL_TYPE,
    "orders": "bigint",
    "items": "bigint",
}


def current_orders(store: TableStore) -> MergedTable:
    """Return the orders table, which holds one row per order in its latest known state."""
    return MergedTable(store, "current_orders", _ORDER_COLUMNS, "order_id")


def current_facts(store: TableStore) -> MergedTable:
    """Return the fact table with natural keys. Each fact records the version of its source order row."""
    return MergedTable(
        store, "current_facts", {**_FACT_COLUMNS, **VERSION_COLUMNS}, "order_id"
    )


def get_monthly_corrections_table(store: TableStore) -> MergedTable:
    """Return the corrections table: per changed order, one row for the applied version plus monthly delta rows."""
    columns = {"order_id": "string", **_MONTHLY_REPORT_COLUMNS, **VERSION_COLUMNS}
    return MergedTable(store, "monthly_report_corrections", columns, "order_id")


def get_monthly_report_table(store: TableStore) -> PartitionedTable:
    """Return the restated monthly report table: exact revenue, order count and item count for delivered orders."""
    return PartitionedTable(
        store,
        "monthly_report",
        _MONTHLY_REPORT_COLUMNS,
        "purchase_month",
        year_month_key("year", "month"),
    )


def merge_orders(table: MergedTable, updates: DataFrame) -> None:
    """Upsert a change feed batch into the orders table and quarantine updates with a null ``order_id``."""
    quarantine(
        table.store,
        QUARANTINE_TABLE,
        updates.filter("order_id IS NULL").withColumn(
            "reason", F.lit("missing order_id")
        ),
    )
    changes = filter_newer_updates(
        table, parse_orders(get_latest_updates(updates, "order_id")), "change_type"
    )
    table.replace_keys(changes.withColumn("change_type", change_type()))


def _select_fact_items(clean_layer: Layer) -> DataFrame:
    columns = (
        f"{INGEST_SEQ} AS item_seq",
        "order_id",
        "order_item_id",
        "product_id",
        "total_amount",
    )
    return clean_layer.order_items.selectExpr(*columns)


def _select_fact_orders(orders: DataFrame, *extra_columns: str) -> DataFrame:
    columns = (
        "order_id",
        "customer_id",
        "order_status",
        f"{PURCHASED_AT} AS full_date",
        "delivery_time_days",
    )
    return orders.selectExpr(*columns, *extra_columns)


def build_natural_key_facts(clean_layer: Layer) -> DataFrame:
    """Build the rows for the initial load of the natural-key fact table."""
    return join_facts(
        _select_fact_items(clean_layer),
        _select_fact_orders(clean_layer.orders),
        clean_layer.customers.select("customer_id"),
    )


def refresh_facts(table: MergedTable, clean_layer: Layer, updates: DataFrame) -> None:
    """Rebuild the fact rows of only the orders changed by a change feed batch."""
    latest_updates = _select_fact_orders(
        parse_orders(get_latest_updates(updates, "order_id")), *VERSION
    )
    changes = filter_newer_updates(table, latest_updates)
    customers = prefilter_by_batch_keys(
        clean_layer.customers.select("customer_id"), changes, "customer_id"
    )
    orders = skew_safe_left_join(changes, customers, ["customer_id"])
    items = prefilter_by_batch_keys(
        _select_fact_items(clean_layer), changes, "order_id"
    )
    table.replace_keys(
        materialize(
            lookup_join(items, orders, ["order_id"], "inner"), "refreshed-facts"
        )
    )


def _signed_monthly_contributions(clean_layer: Layer) -> DataFrame:
    """Return each delivered order's contribution to its monthly totals, multiplied by its ``sign`` column."""
    return filter_not_null(
        order_sales(clean_layer, "order_year", "order_month", "sign"), "order_year"
    ).selectExpr(
        "order_id",
        "order_year AS year",
        "order_month AS month",
        "if(sign > 0, revenue, -revenue) AS revenue",
        "bigint(order_id IS NOT NULL) * sign AS orders",
        "item_count * sign AS items",
    )


def _aggregate_monthly_totals(contributions: DataFrame) -> DataFrame:
    sum_exprs = [
        F.zeroifnull(F.sum(name)).alias(name) for name in ("revenue", "orders", "items")
    ]
    return conform_to_schema(
        contributions.groupBy("year", "month").agg(*sum_exprs).filter("items > 0"),
        _MONTHLY_REPORT_COLUMNS,
    )


def initialize_monthly_report(table: PartitionedTable, clean_layer: Layer) -> None:
    """Create the monthly report from the clean orders and save a baseline copy that is never restated."""
    signed_layer = clean_layer.replacing(
        orders=clean_layer.orders.withColumn("sign", F.lit(1))
    )
    corrections = get_monthly_corrections_table(table.store)
    corrections.create(empty_dataframe(table.store.spark, corrections.columns), size=0)
    table.create(
        table.store.replace(
            ORIGINAL_MONTHLY_REPORT_TABLE,
            _aggregate_monthly_totals(_signed_monthly_contributions(signed_layer)),
        )
    )


def restate_months(
    table: PartitionedTable, clean_layer: Layer, updates: DataFrame
) -> list[int]:
    """Apply a change feed batch to the monthly report and return the month partitions that were replaced.

    Only orders changed by the batch are processed. Each order's correction subtracts the contribution of its
    originally loaded rows and adds that of its update. The report is the baseline plus all corrections to date.
    """
    corrections = get_monthly_corrections_table(table.store)
    changes = filter_newer_updates(
        corrections, parse_orders(get_latest_updates(updates, "order_id"))
    )

    def filter_to_changed_orders(df: DataFrame) -> DataFrame:
        return lookup_join(df, changes.select("order_id"), ["order_id"], "left_semi")

    reversals = filter_to_changed_orders(clean_layer.orders).withColumn(
        "sign", F.lit(-1)
    )
    signed_orders = union_all([reversals, changes.withColumn("sign", F.lit(1))])
    deltas = _signed_monthly_contributions(
        clean_layer.replacing(
            orders=signed_orders,
            order_items=filter_to_changed_orders(clean_layer.order_items),
        )
    )
    corrections.replace_keys(
        materialize(
            union_all([deltas, changes.select("order_id", *VERSION)]), "corrections"
        )
    )

    baseline = table.store.read(
        ORIGINAL_MONTHLY_REPORT_TABLE, to_ddl(_MONTHLY_REPORT_COLUMNS)
    )
    return table.replace_differing(
        _aggregate_monthly_totals(
            union_all([baseline, filter_not_null(corrections.read(), "year")])
        )
    )


def build_restatement_report(table: PartitionedTable) -> DataFrame:
    """Compare each month's revenue, order count and item count before and after restatement."""
    before = table.store.read(
        ORIGINAL_MONTHLY_REPORT_TABLE, to_ddl(_MONTHLY_REPORT_COLUMNS)
    ).alias("before")
    sides = ("before", "after")
    return before.join(table.read().alias("after"), ["year", "month"], "full").select(
        "year",
        "month",
        *[
            round_to_decimal(f"{side}.revenue").cast("double").alias(f"revenue_{side}")
            for side in sides
        ],
        (round_to_decimal("after.revenue") - round_to_decimal("before.revenue"))
        .cast("double")
        .alias("revenue_change"),
        *[
            F.zeroifnull(f"{side}.{name}").alias(f"{name}_{side}")
            for name in ("orders", "items")
            for side in sides
        ],
    )


def orders_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the change feed into the stored orders table, seeded from the clean layer, and return all orders."""
    table = current_orders(TableStore.for_job(spark, output_dir, "orders"))
    if not table.exists():
        clean_layer = read_clean(spark, data_dir)
        table.create(
            deduplicate_by_id(clean_layer, "orders").withColumn(
                "change_type", F.lit("kept")
            ),
            clean_layer.orders.count(),
        )
    merge_orders(table, read_source(spark, data_dir, "order_updates"))
    time_columns = (PURCHASED_AT, DELIVERED_AT, "delivery_time_days", "updated_at")
    return table.read().select(
        "order_id", "customer_id", "order_status", *time_columns, "change_type"
    )


def fact_incremental_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored facts for changed orders and return all facts. The result matches a full rebuild."""
    table = current_facts(TableStore.for_job(spark, output_dir, "facts"))
    clean_layer = read_clean(spark, data_dir)
    if not table.exists():
        table.create(
            build_natural_key_facts(clean_layer), clean_layer.order_items.count()
        )
    refresh_facts(table, clean_layer, read_source(spark, data_dir, "order_updates"))
    return table.read().selectExpr(*_FACT_COLUMNS, "update_id IS NOT NULL AS refreshed")


def monthly_revenue_restatement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restate the stored monthly report for late deliveries, cancellations and corrections, and report the changes."""
    table = get_monthly_report_table(TableStore.for_job(spark, output_dir, "months"))
    clean_layer = read_clean(spark, data_dir)
    if not table.exists():
        initialize_monthly_report(table, clean_layer)
    restate_months(table, clean_layer, read_source(spark, data_dir, "order_updates"))
    return build_restatement_report(table)
