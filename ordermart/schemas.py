"""Schema definitions for the input tables and the star schema."""

from collections.abc import Mapping
from dataclasses import dataclass, field

# Ingestion sequence number. The first row for an id is the one with the lowest value.
INGEST_SEQ = "ingest_seq"

# Table name prefixes for each layer.
STAGING_PREFIX = "stg_"
CLEAN_PREFIX = "clean_"
REPORT_PREFIX = "report_"

PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY_AT = "order_estimated_delivery_date"
ORDER_TIMESTAMP_COLUMNS = (
    PURCHASED_AT,
    APPROVED_AT,
    SHIPPED_AT,
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
)

INPUT_COLUMNS = {
    "customers": {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_city": "string",
        "customer_state": "string",
    },
    "products": {
        "product_id": "string",
        "product_category_name": "string",
        "product_weight_g": "double",
        "product_description": "string",
    },
    "orders": dict.fromkeys(
        ("order_id", "customer_id", "order_status", *ORDER_TIMESTAMP_COLUMNS), "string"
    ),
    "order_items": {
        "order_id": "string",
        "order_item_id": "int",
        "product_id": "string",
        "price": "double",
        "freight_value": "double",
    },
}
INPUT_TABLES = tuple(INPUT_COLUMNS)
COLUMN_TYPES = {
    name: dtype for columns in INPUT_COLUMNS.values() for name, dtype in columns.items()
}

# Columns that may be missing from an export.
OPTIONAL_COLUMNS = (
    "customer_unique_id",
    "product_weight_g",
    "product_description",
    APPROVED_AT,
    SHIPPED_AT,
    ESTIMATED_DELIVERY_AT,
)

NATURAL_KEYS = {
    "customers": ("customer_id",),
    "products": ("product_id",),
    "orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
}

# Ordering columns for change feed records; the highest version supersedes the others.
VERSION = ("updated_at", "update_id")
_FEED_COLUMNS = {"update_id": "bigint", "updated_at": "timestamp_ntz"}

SOURCE_COLUMNS = {
    **{
        f"raw_{name}": {INGEST_SEQ: "bigint", **columns}
        for name, columns in INPUT_COLUMNS.items()
    },
    "order_updates": {**_FEED_COLUMNS, **INPUT_COLUMNS["orders"]},
    "customer_updates": {**_FEED_COLUMNS, **INPUT_COLUMNS["customers"]},
    "export_lines": {
        "line_id": "bigint",
        "file_kind": "string",
        "file_name": "string",
        "line_text": "string",
    },
    "export_blocks": {
        "block_id": "bigint",
        "export_date": "date",
        "file_kind": "string",
        "file_name": "string",
        "block_text": "string",
    },
    "state_regions": {"state_code": "string", "region_name": "string"},
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Render column names and types as a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


@dataclass(frozen=True)
class StarTable:
    """A star schema table definition. The first column is the surrogate primary key."""

    columns: Mapping[str, str]
    max_lengths: Mapping[str, int]
    foreign_keys: Mapping[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def schema(self) -> str:
        return to_ddl(self.columns)


FACT_TABLE = "fact_sales"
STAR_SCHEMA = {
    "dim_customer": StarTable(
        {
            "customer_key": "bigint",
            "customer_id": "string",
            "customer_city": "string",
            "customer_state": "string",
            "customer_region": "string",
        },
        max_lengths={
            "customer_id": 255,
            "customer_city": 255,
            "customer_state": 10,
            "customer_region": 50,
        },
    ),
    "dim_product": StarTable(
        {
            "product_key": "bigint",
            "product_id": "string",
            "product_category_name": "string",
            "product_weight_g": "double",
            "weight_category": "string",
        },
        max_lengths={
            "product_id": 255,
            "product_category_name": 255,
            "weight_category": 50,
        },
    ),
    "dim_date": StarTable(
        {
            "date_key": "bigint",
            "full_date": "timestamp_ntz",
            "year": "int",
            "month": "int",
            "day": "int",
            "hour": "int",
            "month_name": "string",
        },
        max_lengths={"month_name": 20},
    ),
    "dim_location": StarTable(
        {
            "location_key": "bigint",
            "customer_city": "string",
            "customer_state": "string",
            "customer_region": "string",
        },
        max_lengths={"customer_city": 255, "customer_state": 10, "customer_region": 50},
    ),
    FACT_TABLE: StarTable(
        {
            "sales_key": "bigint",
            "order_id": "string",
            "order_item_id": "int",
            "customer_key": "bigint",
            "product_key": "bigint",
            "date_key": "bigint",
            "location_key": "bigint",
            "price": "double",
            "freight_value": "double",
            "total_amount": "double",
            "order_status": "string",
            "delivery_time_days": "double",
        },
        max_lengths={"order_id": 255, "order_status": 50},
        foreign_keys={
            "customer_key": "dim_customer",
            "product_key": "dim_product",
            "date_key": "dim_date",
            "location_key": "dim_location",
        },
    ),
}
DIMENSIONS = tuple(name for name in STAR_SCHEMA if name != FACT_TABLE)
