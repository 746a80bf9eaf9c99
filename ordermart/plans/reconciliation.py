"""Row count and revenue reconciliation between order items and reports.

Items and order rows are counted separately per order id, then multiplied. This reproduces the fact
table's totals without building it, regardless of duplicate join keys on either side.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.money import round_money_or_zero, multiply_exact
from ordermart.functions.values import count_if, explode_rows
from ordermart.operators.joins import join_matching_nulls
from ordermart.plans.cleaning import read_clean
from ordermart.plans.sales import (
    has_location,
    is_delivered,
    sum_measures_by,
    with_customer_fanout,
    with_measures,
)
from ordermart.schemas import PURCHASED_AT
from ordermart.sources.shop import Layer


def _build_order_totals(clean: Layer, **conditions: Column) -> DataFrame:
    """Aggregate items by order and ``has_product``, and add the join fan-out per item.

    ``order_rows`` and ``facts`` count the rows per item after the order and customer joins, respectively. Each
    order predicate in ``conditions`` adds a count of matching fact rows. All are null for an unmatched order.
    """
    catalogue = clean.products.select(
        "product_id", F.lit(True).alias("known")
    ).distinct()
    items = join_matching_nulls(
        with_measures(clean.order_items), catalogue, ["product_id"]
    )
    order_fanout = (
        with_customer_fanout(clean.orders, clean.customers, "has_customer")
        .withColumn("has_location", has_location(clean.customers))
        .groupBy("order_id")
        .agg(
            F.count("*").alias("order_rows"),
            F.sum("copies").alias("facts"),
            *[
                count_if(condition, "copies").alias(name)
                for name, condition in conditions.items()
            ],
        )
    )
    item_totals = sum_measures_by(
        items, "order_id", F.isnotnull("known").alias("has_product")
    )
    return join_matching_nulls(item_totals, order_fanout, ["order_id"])


def _with_orphan_item_counts(order_totals: DataFrame, clean: Layer) -> DataFrame:
    """Fill in ``facts`` and ``has_customer`` for items with no matching order, which join to customers with a null id."""
    null_id_count = clean.customers.agg(F.count_if(F.isnull("customer_id"))).scalar()
    fact_count = F.coalesce("facts", F.greatest(null_id_count, F.lit(1)))
    return order_totals.withColumns(
        {"has_customer": null_id_count > 0, "facts": fact_count}
    )


def reconcile_revenue(clean: Layer) -> DataFrame:
    """Compute the row count, null amount count and revenue after each join and filter upstream of the reports."""
    order_totals = _build_order_totals(
        clean,
        delivered=is_delivered(),
        dated=is_delivered() & F.isnotnull(PURCHASED_AT),
        located=is_delivered() & F.col("has_location"),
    )
    rows_per_item = {
        "items": "1",
        "with_orders": "coalesce(order_rows, 1)",
        "facts": "facts",
        "delivered": "delivered",
        "delivered_with_date": "dated",
        "delivered_with_product": "if(has_product, delivered, 0)",
        "delivered_with_location": "located",
    }
    stage_metrics = explode_rows(
        {
            "stage": stage,
            "row_count": F.expr(f"coalesce(sum(item_count * {fanout}), 0)"),
            "null_amounts": F.expr(
                f"coalesce(sum((item_count - amount_count) * {fanout}), 0)"
            ),
            "revenue": round_money_or_zero(
                F.sum(multiply_exact("revenue", F.expr(fanout)))
            ),
        }
        for stage, fanout in rows_per_item.items()
    )
    return _with_orphan_item_counts(order_totals, clean).select(stage_metrics)


def count_missing_dimension_keys(clean: Layer) -> DataFrame:
    """Count unmatched fact rows for each dimension key."""
    order_totals = _build_order_totals(
        clean,
        claimed=F.col("has_customer"),
        dated=F.isnotnull(PURCHASED_AT),
        located=F.col("has_location"),
    )
    order_totals = _with_orphan_item_counts(order_totals, clean).withColumn(
        "has_location", has_location(clean.customers)
    )
    matched_per_item = {
        "customer_key": "coalesce(claimed, if(has_customer, facts, 0))",
        "product_key": "if(has_product, facts, 0)",
        "date_key": "coalesce(dated, 0)",
        "location_key": "coalesce(located, if(has_location, facts, 0))",
    }
    key_counts = explode_rows(
        {
            "key_column": key,
            "fact_rows": F.expr("coalesce(sum(item_count * facts), 0)"),
            "unmatched": F.expr(f"coalesce(sum(item_count * (facts - {matched})), 0)"),
        }
        for key, matched in matched_per_item.items()
    )
    return order_totals.select(key_counts).withColumn("passed", F.col("unmatched") == 0)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile report totals with each other and with the total of all order items."""
    return reconcile_revenue(read_clean(spark, data_dir))


def unmatched_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of fact rows with no matching customer, product, date or location."""
    return count_missing_dimension_keys(read_clean(spark, data_dir))
