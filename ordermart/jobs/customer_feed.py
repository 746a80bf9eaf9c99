"""Apply the customer change feed to the current customer dimension and the address history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.jobs.feeds import (
    VERSION_COLUMNS,
    change_type,
    get_latest_updates,
    filter_newer_updates,
    quarantine,
)
from ordermart.operators.ordered import add_row_numbers
from ordermart.plans.cleaning import read_clean, standardise_customers
from ordermart.plans.customers import ADDRESS_COLUMNS, address_history
from ordermart.plans.dimensions import customer_dimension
from ordermart.schemas import STAR_SCHEMA
from ordermart.sources.keyed import MergedTable
from ordermart.sources.shop import read_regions, read_source, read_staged
from ordermart.sources.store import TableStore

QUARANTINE_TABLE = "refused_customer_updates"
HISTORY_TABLE = "customer_address_history"

_DIM_CUSTOMER = STAR_SCHEMA["dim_customer"]


def current_customers(store: TableStore) -> MergedTable:
    """Return the customer dimension table, which holds each customer's latest address."""
    columns = {**_DIM_CUSTOMER.columns, **VERSION_COLUMNS, "change_type": "string"}
    return MergedTable(store, "current_customers", columns, "customer_id")


def _rejection_reason() -> Column:
    """Return the reason an update violates the dimension's constraints, or null if it is valid."""
    max_lengths = {
        name: _DIM_CUSTOMER.max_lengths[name]
        for name in ("customer_id", *ADDRESS_COLUMNS)
    }
    length_errors = [
        F.when(F.length(name) > limit, f"overlong {name}")
        for name, limit in max_lengths.items()
    ]
    return F.coalesce(
        F.when(F.isnull("customer_id"), "missing customer_id"), *length_errors
    )


def merge_customers(table: MergedTable, updates: DataFrame, regions: DataFrame) -> None:
    """Upsert a change feed batch into the customer dimension and quarantine invalid updates.

    Existing customers keep their surrogate key, so stored facts remain valid. New customers get the next
    sequential keys in order of first appearance.
    """
    quarantine(
        table.store,
        QUARANTINE_TABLE,
        updates.withColumn("reason", _rejection_reason()).filter("reason IS NOT NULL"),
    )
    valid_updates = updates.filter(_rejection_reason().isNull())
    latest_updates = standardise_customers(
        get_latest_updates(valid_updates, "customer_id"), regions
    )
    changes = filter_newer_updates(table, latest_updates, "customer_key", "change_type")

    first_updates = valid_updates.groupBy("customer_id").agg(
        F.min("update_id").alias("first_update")
    )
    new_customers = (
        changes.filter("customer_key IS NULL")
        .drop("customer_key")
        .join(first_updates, "customer_id")
    )
    (max_key,) = table.versions().agg(F.zeroifnull(F.max("customer_key"))).first()
    inserts = add_row_numbers(
        new_customers, ["first_update"], "customer_key", start=max_key + 1
    ).drop("first_update")
    upserts = changes.filter("customer_key IS NOT NULL").unionByName(inserts)
    table.replace_keys(upserts.withColumn("change_type", change_type()))


def dim_customer_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the stored customer dimension, seeded from the clean layer, and return it."""
    table = current_customers(TableStore.for_job(spark, output_dir, "customers"))
    if not table.exists():
        dimension = customer_dimension(read_clean(spark, data_dir))
        table.create(
            dimension.withColumn("change_type", F.lit("kept")), dimension.count()
        )
    merge_customers(
        table,
        read_source(spark, data_dir, "customer_updates"),
        read_regions(spark, data_dir),
    )
    return table.read().select(*_DIM_CUSTOMER.columns, "change_type")


def customer_address_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store and return each customer's address history with validity periods (SCD Type 2)."""
    history = address_history(
        read_staged(spark, data_dir), read_source(spark, data_dir, "customer_updates")
    )
    return TableStore.for_job(spark, output_dir, "history").replace(
        HISTORY_TABLE, history
    )
