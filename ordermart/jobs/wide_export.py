"""Export sales as a single denormalized table for dashboards."""

from pyspark.sql import DataFrame, SparkSession

from ordermart.plans.cleaning import read_clean, region_or_other
from ordermart.plans.facts import join_facts
from ordermart.plans.sales import with_product
from ordermart.schemas import PURCHASED_AT
from ordermart.sources.shop import Layer
from ordermart.sources.store import TableStore

EXPORT_TABLE = "sales_wide"

_LOCATION_COLUMNS = ("customer_city", "customer_state", "customer_region")
_ITEM_COLUMNS = (
    "product_id",
    "product_category_name",
    "price",
    "freight_value",
    "total_amount",
)


def denormalize_sales(clean_layer: Layer) -> DataFrame:
    """Return all sales facts, regardless of order status, with dimension attributes in place of dimension keys."""
    orders = clean_layer.orders.selectExpr(
        "order_id", "customer_id", "order_status", f"{PURCHASED_AT} AS full_date"
    )
    items = with_product(clean_layer.order_items, clean_layer, "left").select(
        "order_id", "order_item_id", *_ITEM_COLUMNS
    )
    return (
        join_facts(
            items,
            orders,
            clean_layer.customers.select("customer_id", *_LOCATION_COLUMNS),
        )
        .withColumn("customer_region", region_or_other())
        .selectExpr(
            "order_id",
            "order_item_id",
            "order_status",
            "full_date",
            "year(full_date) AS year",
            "month(full_date) AS month",
            "customer_id",
            *_LOCATION_COLUMNS,
            *_ITEM_COLUMNS,
        )
    )


def sales_wide_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the wide sales table, partitioned by purchase year and month, and return the persisted table."""
    store = TableStore.for_job(spark, output_dir, "export")
    return store.replace(
        EXPORT_TABLE,
        denormalize_sales(read_clean(spark, data_dir)),
        partition_by=["year", "month"],
    )
