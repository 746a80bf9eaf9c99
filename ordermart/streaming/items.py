"""Streaming jobs for order items.

Each job takes a streaming DataFrame, starts its query and returns a function that reads the stored
result. Results are independent of micro-batch boundaries and row arrival order.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.money import TOTAL_TYPE
from ordermart.operators.dedup import first_per_key
from ordermart.operators.frames import conform_to_schema, union_all, filter_not_null
from ordermart.operators.joins import (
    MAX_FREQUENT_KEYS,
    join_frequent_in_place,
    join_matching_nulls,
    lookup_join,
)
from ordermart.plans.cleaning import parse_orders, price_items
from ordermart.plans.dimensions import DIMENSION_BUILDERS
from ordermart.plans.facts import (
    customer_ids,
    keyed_customers,
    keyed_facts,
    keyed_orders,
)
from ordermart.plans.reports import month_report
from ordermart.plans.sales import (
    MEASURES,
    delivered_order_fanout,
    apply_order_fanout,
    with_measures,
)
from ordermart.schemas import (
    INGEST_SEQ,
    DIMENSIONS,
    FACT_TABLE,
    NATURAL_KEYS,
    PURCHASED_AT,
    STAR_SCHEMA,
)
from ordermart.session import run_concurrently
from ordermart.sources import files
from ordermart.sources.keyed import SegmentedTable
from ordermart.sources.scratch import materialize
from ordermart.sources.store import TableStore
from ordermart.streaming.runner import StreamRunner
from ordermart.streaming.static import StaticSide
from ordermart.streaming.tables import BatchTable

_MATCH_COLUMNS = {
    "item_seq": "bigint",
    "order_seq": "bigint",
    "order_id": "string",
    "order_item_id": "int",
    "product_id": "string",
    "customer_id": "string",
    "order_status": "string",
    "purchase_time": "timestamp_ntz",
    "total_amount": "double",
}
_MONTHLY_TOTAL_COLUMNS = {
    "year": "int",
    "month": "int",
    "item_count": "bigint",
    "amount_count": "bigint",
    "revenue": TOTAL_TYPE,
    "orders": "bigint",
}


def deduplicate_items(
    runner: StreamRunner, items: DataFrame
) -> Callable[[], DataFrame]:
    """Deduplicate by order and item number, keeping the lowest ingest sequence even if rows are read out of order."""
    keys = NATURAL_KEYS["order_items"]
    return runner.keep_latest(
        "distinct_items", first_per_key(items, keys, [INGEST_SEQ]), keys
    )


def append_facts(
    runner: StreamRunner, items: DataFrame, static_side: StaticSide
) -> Callable[[], DataFrame]:
    """Append each item's fact rows, with its ingest sequence as ``item_seq`` in place of a sales key.

    The dimensions and the order, customer and product lookup tables are persisted on the first run, so
    surrogate keys are stable across batches and restarts.
    """
    store, clean = runner.store, static_side.clean
    dimensions = run_concurrently(
        runner.spark,
        lambda name: store.ensure(name, lambda: DIMENSION_BUILDERS[name](clean)),
        DIMENSIONS,
    )
    lookup_specs = {
        "orders": (keyed_orders(clean.orders, dimensions), "order_id"),
        "customers": (keyed_customers(clean.customers, dimensions), "customer_id"),
        "products": (
            dimensions["dim_product"].select("product_id", "product_key"),
            "product_id",
        ),
    }
    lookups = run_concurrently(
        runner.spark,
        lambda name: static_side.lookup_table(
            f"keyed_{name}", *lookup_specs[name], name
        ),
        lookup_specs,
    )
    columns = {
        "item_seq" if name == STAR_SCHEMA[FACT_TABLE].key else name: dtype
        for name, dtype in STAR_SCHEMA[FACT_TABLE].columns.items()
    }
    fact_table = BatchTable(store, "arriving_facts", columns)
    join_products = (
        join_frequent_in_place
        if lookups["products"].size() > MAX_FREQUENT_KEYS
        else join_matching_nulls
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        orders = lookups["orders"].matching(batch_df, store=True)
        customers = lookups["customers"].matching(customer_ids(orders))
        batch_dimensions = {
            **dimensions,
            "dim_product": lookups["products"].matching(batch_df),
        }
        fact_table.write(
            keyed_facts(
                price_items(batch_df),
                orders,
                customers,
                batch_dimensions,
                join_products,
            ),
            batch_id,
        )

    runner.start(fact_table.name, items, append_batch)
    return fact_table.read


def _sum_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in rows.columns if name not in keys]
    )


def report_monthly_revenue(
    runner: StreamRunner, items: DataFrame, static_side: StaticSide
) -> Callable[[], DataFrame]:
    """Incrementally update the monthly revenue report, using the static orders and customers.

    Each batch's sums are added to the previous batch's stored totals. The only streaming state is a running
    item count per order: an order is counted as new if and only if that count equals its count in this batch.
    """
    store = runner.store
    table_name = "monthly_revenue"
    delivered_orders = delivered_order_fanout(
        static_side.clean, "order_year", "order_month"
    )
    order_lookup = static_side.lookup_table(
        "delivered_orders", delivered_orders, "order_id", "orders"
    )
    running_totals = BatchTable(store, "month_totals", _MONTHLY_TOTAL_COLUMNS)

    def build_report(totals: DataFrame) -> DataFrame:
        return month_report(totals, order_count=F.sum("orders"))

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        order_totals = _sum_by_keys(batch_df, "order_id").withColumn(
            "orders", F.expr("order_id IS NOT NULL AND arrived = so_far")
        )
        # Materializing gives Spark size statistics, so it can join a small batch without shuffling the orders.
        materialized_df = materialize(order_totals, "batch-orders")
        sales = apply_order_fanout(
            materialized_df, order_lookup.read(near=materialized_df)
        )
        sales = sales.withColumnsRenamed({"order_year": "year", "order_month": "month"})
        # Only the previous batch's totals are needed, so alternate between two partitions.
        partition_id = batch_id % 2
        previous_totals = running_totals.batches([1 - partition_id] if batch_id else [])
        combined_df = union_all(
            conform_to_schema(df, running_totals.columns)
            for df in (previous_totals, sales)
        )
        running_totals.write(_sum_by_keys(combined_df, "year", "month"), partition_id)
        store.replace(table_name, build_report(running_totals.batches([partition_id])))

    item_measures = with_measures(price_items(items)).selectExpr(
        "order_id", *MEASURES, "1L AS arrived"
    )
    running_counts = items.groupBy("order_id").agg(F.count("*").alias("so_far"))
    files.make_directory(runner.spark, store.path(table_name))
    runner.start(
        table_name,
        union_all([item_measures, running_counts]),
        update_totals,
        mode="update",
    )
    return lambda: store.read(
        table_name, build_report(running_totals.batches([])).schema
    )


def join_items_with_orders(
    runner: StreamRunner, items: DataFrame, orders: DataFrame
) -> Callable[[], DataFrame]:
    """Inner join the item and order streams, appending each match once regardless of which side arrives first.

    A matching row can arrive arbitrarily late, so all rows are retained. They are kept in tables rather than a
    state store, and each batch joins only the buckets containing its order IDs. Because these are batch joins,
    Spark can split whichever keys are skewed in that batch.
    """
    input_streams = {
        "item_seq": price_items(items).selectExpr(
            f"{INGEST_SEQ} AS item_seq",
            "order_id",
            "order_item_id",
            "product_id",
            "total_amount",
        ),
        "order_seq": parse_orders(orders).selectExpr(
            f"{INGEST_SEQ} AS order_seq",
            "order_id",
            "customer_id",
            "order_status",
            f"{PURCHASED_AT} AS purchase_time",
        ),
    }
    state_tables = {
        side: SegmentedTable(
            runner.store, f"seen_by_{side}", dict(df.dtypes), "order_id"
        )
        for side, df in input_streams.items()
    }
    match_table = BatchTable(runner.store, "item_matches", _MATCH_COLUMNS)

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        materialized_df = materialize(batch_df, "arrivals")
        new_rows = {
            side: filter_not_null(materialized_df, side).select(*table.columns)
            for side, table in state_tables.items()
        }
        new_items, new_orders = new_rows.values()
        all_orders = (
            state_tables["order_seq"]
            .matching(batch_id, new_items)
            .unionByName(new_orders)
        )
        buffered_items = state_tables["item_seq"].matching(batch_id, new_orders)
        join_inputs = [(new_items, all_orders), (buffered_items, new_orders)]
        match_table.write(
            union_all(
                lookup_join(left, right, ["order_id"], "inner")
                for left, right in join_inputs
            ),
            batch_id,
        )
        run_concurrently(
            runner.spark,
            lambda side: state_tables[side].append(new_rows[side], batch_id),
            state_tables,
        )

    runner.start(
        match_table.name,
        filter_not_null(union_all(input_streams.values()), "order_id"),
        join_batch,
    )
    return match_table.read


def stream_item_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the available items and return the deduplicated table."""
    runner = StreamRunner(TableStore.for_job(spark, output_dir, "distinct-items"))
    return deduplicate_items(runner, runner.source(data_dir, "raw_order_items"))()


def stream_fact_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append fact rows with dimension keys for the available items, and return the full fact table."""
    runner = StreamRunner(TableStore.for_job(spark, output_dir, "arriving-facts"))
    static_side = StaticSide.of_folder(
        runner, data_dir, "raw_orders", "raw_customers", "raw_products"
    )
    return append_facts(
        runner, runner.source(data_dir, "raw_order_items"), static_side
    )()


def stream_monthly_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the monthly revenue report with the available items, and return it."""
    runner = StreamRunner(TableStore.for_job(spark, output_dir, "monthly-revenue"))
    static_side = StaticSide.of_folder(runner, data_dir, "raw_orders", "raw_customers")
    return report_monthly_revenue(
        runner, runner.source(data_dir, "raw_order_items"), static_side
    )()


def stream_order_item_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the available orders and items, and return all stored matches."""
    runner = StreamRunner(TableStore.for_job(spark, output_dir, "item-matches"))
    items = runner.source(data_dir, "raw_order_items")
    orders = runner.source(data_dir, "raw_orders")
    return join_items_with_orders(runner, items, orders)()
