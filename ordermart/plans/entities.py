"""Deduplicated orders, customers and products for analyses that duplicates would distort."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.business import FIRST_ORDER_DATE, GUEST_PERSON_ID, LAST_ORDER_DATE
from ordermart.functions.money import exact_amount
from ordermart.functions.times import calendar_date
from ordermart.operators.dedup import first_per_key
from ordermart.operators.frames import filter_not_null
from ordermart.operators.joins import lookup_join
from ordermart.plans.cleaning import category_or_unknown, region_or_other
from ordermart.schemas import INGEST_SEQ, NATURAL_KEYS, PURCHASED_AT
from ordermart.sources.shop import Layer


def deduplicate_by_id(layer: Layer, table_name: str) -> DataFrame:
    """Deduplicate a table by its natural key, keeping the first ingested row and dropping null ids."""
    keys = NATURAL_KEYS[table_name]
    return first_per_key(
        filter_not_null(layer[table_name], keys[0]), keys, [INGEST_SEQ]
    ).drop(INGEST_SEQ)


def orders_with_customer(clean: Layer) -> DataFrame:
    """Left join deduplicated orders and customers. Unmatched orders get null customer columns and ``OTHER_REGION``."""
    joined = lookup_join(
        deduplicate_by_id(clean, "orders"),
        deduplicate_by_id(clean, "customers"),
        ["customer_id"],
    )
    return joined.withColumn("customer_region", region_or_other())


def has_customer_unique_id() -> Column:
    """Return a predicate matching rows whose ``customer_unique_id`` is neither null nor the guest placeholder."""
    return F.col("customer_unique_id") != GUEST_PERSON_ID


def orders_with_known_buyer(clean: Layer) -> DataFrame:
    """Return orders from identified buyers, including their ``customer_unique_id``."""
    return orders_with_customer(clean).filter(has_customer_unique_id())


def is_in_trading_period() -> Column:
    """Return a predicate matching purchases within the shop's trading period."""
    return calendar_date(PURCHASED_AT).between(FIRST_ORDER_DATE, LAST_ORDER_DATE)


def with_category(df: DataFrame, clean: Layer) -> DataFrame:
    """Add the ``product_category_name`` of each row's ``product_id``; the catch-all one if there is none."""
    categories = deduplicate_by_id(clean, "products").select(
        "product_id", "product_category_name"
    )
    return lookup_join(df, categories, ["product_id"]).withColumn(
        "product_category_name", category_or_unknown()
    )


def with_order_revenue(orders: DataFrame, clean: Layer) -> DataFrame:
    """Add ``revenue`` to deduplicated orders: the exact sum over all their item rows, or null if none has an amount."""
    items = filter_not_null(clean.order_items, "order_id")
    return orders.join(
        items.groupBy("order_id").agg(F.sum(exact_amount()).alias("revenue")),
        "order_id",
        "left",
    )
