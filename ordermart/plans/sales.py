"""Sales measures for aggregation, computed directly from the clean layer.

Totals match those of the fact table, without assigning surrogate keys or materializing the join fan-out.
Where duplicate order or customer ids would fan out an item, the duplicates are counted before the join and
the item's `MEASURES` are scaled by that count. A million duplicates of an id therefore produce one row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.business import DELIVERED
from ordermart.functions.money import exact, exact_amount, multiply_exact
from ordermart.operators.dedup import first_per_key
from ordermart.operators.joins import join_matching_nulls, null_safe_key
from ordermart.plans.cleaning import category_or_unknown, region_or_other
from ordermart.schemas import INGEST_SEQ
from ordermart.sources.shop import Layer

# Additive measures: the fact row count, plus the exact sum and non-null count of amounts and prices.
MEASURES = ("item_count", "revenue", "amount_count", "price_total", "price_count")

_CUSTOMER_ATTRIBUTES = ("customer_state", "customer_region", "has_customer")


def is_delivered() -> Column:
    """Return a predicate for delivered clean orders or fact rows, which count toward revenue."""
    return F.col("order_status") == DELIVERED


def with_measures(items: DataFrame) -> DataFrame:
    """Add row-level `MEASURES` to order items or fact rows."""
    return items.withColumns(
        {
            "item_count": F.expr("1L"),
            "revenue": exact_amount(),
            "amount_count": F.expr("bigint(total_amount IS NOT NULL)"),
            "price_total": exact("price"),
            "price_count": F.expr("bigint(price IS NOT NULL)"),
        }
    )


def sum_measures_by(sales: DataFrame, *keys: str | Column) -> DataFrame:
    """Sum the `MEASURES` per group. Spark prunes any that are unused downstream."""
    return sales.groupBy(*keys).agg(
        *[F.expr(f"sum({name}) AS {name}") for name in MEASURES]
    )


def with_customer_fanout(
    orders: DataFrame, customers: DataFrame, *attributes: str
) -> DataFrame:
    """Add the fan-out factor ``copies`` (fact rows per item) and customer ``attributes`` to order rows.

    Supported attributes are ``customer_state``, ``customer_region`` and ``has_customer``. If none are requested,
    only the few duplicate customer ids affect the result, so the rest are filtered out before the join.
    """
    group_cols = [name for name in attributes if name != "has_customer"]
    counts = customers.groupBy("customer_id", *group_cols).agg(
        F.count("*").alias("copies")
    )
    joined = join_matching_nulls(
        orders, counts if attributes else counts.filter("copies > 1"), ["customer_id"]
    )
    derived_cols = {
        "has_customer": F.expr("copies IS NOT NULL"),
        "customer_region": region_or_other(),
    }
    requested_cols = {
        name: column for name, column in derived_cols.items() if name in attributes
    }
    return joined.withColumns(
        {**requested_cols, "copies": F.expr("coalesce(copies, 1)")}
    )


def delivered_order_fanout(clean: Layer, *attributes: str) -> DataFrame:
    """Return the fan-out factor ``copies`` (fact rows per item) by delivered ``order_id`` and ``attributes``.

    Each attribute is a clean order column or a customer attribute supported by `with_customer_fanout`.
    """
    customer_attrs = [name for name in attributes if name in _CUSTOMER_ATTRIBUTES]
    orders = with_customer_fanout(
        clean.orders.filter(is_delivered()), clean.customers, *customer_attrs
    )
    return orders.groupBy("order_id", *attributes).agg(F.sum("copies").alias("copies"))


def _scale_measures(sales: DataFrame) -> DataFrame:
    money_cols = {
        name: multiply_exact(name, "copies") for name in ("revenue", "price_total")
    }
    return sales.withColumns(
        {name: money_cols.get(name, F.expr(f"{name} * copies")) for name in MEASURES}
    )


def apply_order_fanout(sales: DataFrame, order_fanout: DataFrame) -> DataFrame:
    """Join ``sales`` to the output of `delivered_order_fanout` and scale the `MEASURES` by ``copies``."""
    return _scale_measures(
        join_matching_nulls(sales, order_fanout, ["order_id"], "inner")
    )


def order_sales(clean: Layer, *attributes: str) -> DataFrame:
    """Return delivered sales `MEASURES` grouped by order and ``attributes`` (see `delivered_order_fanout`)."""
    items = with_measures(clean.order_items)
    orders = delivered_order_fanout(clean, *attributes)
    if "customer_id" in attributes:
        # Duplicates of an order id may reference any number of customers, so skew join splitting must stay possible.
        return apply_order_fanout(sum_measures_by(items, "order_id"), orders)
    join_key = null_safe_key("order_id").alias("_order")
    return _scale_measures(
        sum_measures_by(items, join_key)
        .join(orders.select("*", join_key), "_order")
        .drop("_order")
    )


def item_sales(clean: Layer, *attributes: str) -> DataFrame:
    """Return item-level delivered sales with the item columns, `MEASURES`, ``copies`` and ``attributes``."""
    return apply_order_fanout(
        with_measures(clean.order_items), delivered_order_fanout(clean, *attributes)
    )


def with_product(sales: DataFrame, clean: Layer, how: str = "inner") -> DataFrame:
    """Add category and weight band from each product's first ingested row. A left join keeps unknown products."""
    products = clean.products.select(
        INGEST_SEQ, "product_id", "product_category_name", "weight_category"
    )
    deduped_products = first_per_key(products, ["product_id"], [INGEST_SEQ]).drop(
        INGEST_SEQ
    )
    joined = join_matching_nulls(sales, deduped_products, ["product_id"], how)
    return joined.withColumn("product_category_name", category_or_unknown())


def product_sales(clean: Layer) -> DataFrame:
    """Return delivered sales per ``product_id``, including ids missing from the products table."""
    return sum_measures_by(item_sales(clean), "product_id")


def has_location(customers: DataFrame) -> Column:
    """Return a predicate for sales that get a location key in the fact table. Requires a ``has_customer`` column."""
    has_null_location = customers.agg(
        F.expr("count_if(customer_state IS NULL AND customer_city IS NULL) > 0")
    )
    return F.col("has_customer") | has_null_location.scalar()
