"""Readers for the shop's source tables.

A source directory contains one ``<table>.parquet`` file or directory per table. The output directory of a
refresh is also a valid source: its staging tables are read in place of the four ``raw_`` tables and the
region lookup.
"""

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ordermart.business import REGION_STATES
from ordermart.operators.frames import constant_rows, nan_to_null
from ordermart.schemas import SOURCE_COLUMNS, STAGING_PREFIX, to_ddl
from ordermart.sources import files


class Layer:
    """The customers, products, orders and order items tables at one pipeline stage.

    ``table`` returns the DataFrame for a table name. It is called lazily and cached, so a job loads
    only the tables it needs. To wrap existing DataFrames, pass a dictionary's ``get``.
    """

    def __init__(self, table: Callable[[str], DataFrame]):
        self._table = functools.cache(table)

    def __getitem__(self, name: str) -> DataFrame:
        return self._table(name)

    @property
    def customers(self) -> DataFrame:
        return self["customers"]

    @property
    def products(self) -> DataFrame:
        return self["products"]

    @property
    def orders(self) -> DataFrame:
        return self["orders"]

    @property
    def order_items(self) -> DataFrame:
        return self["order_items"]

    def replacing(self, **overrides: DataFrame) -> "Layer":
        """Return a new layer with the given tables overridden."""
        return Layer(lambda name: overrides[name] if name in overrides else self[name])


def source_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Resolve a source table's path, falling back to its staging table if only that exists."""
    raw_path = f"{data_dir}/{name}.parquet"
    staging_path = f"{data_dir}/{STAGING_PREFIX}{name.removeprefix('raw_')}"
    return (
        staging_path
        if not files.exists(spark, raw_path) and files.exists(spark, staging_path)
        else raw_path
    )


def has_source(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the source table exists in ``data_dir``."""
    return files.exists(spark, source_path(spark, data_dir, name))


def read_source(
    spark: SparkSession, data_dir: str, name: str, infer_schema: bool = False
) -> DataFrame:
    """Read a source table, converting NaN to null.

    By default the declared schema is applied, and no file is opened until an action runs. With
    ``infer_schema`` the schema comes from the files, which may have extra or missing columns.
    """
    reader = (
        spark.read if infer_schema else spark.read.schema(to_ddl(SOURCE_COLUMNS[name]))
    )
    return nan_to_null(reader.parquet(source_path(spark, data_dir, name)))


def read_staged(
    spark: SparkSession, data_dir: str, infer_schema: bool = False
) -> Layer:
    """Return the four ``raw_`` tables as a layer, typed but not cleaned."""
    return Layer(lambda name: read_source(spark, data_dir, f"raw_{name}", infer_schema))


def read_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``state_code`` to ``region_name`` lookup from ``data_dir``, falling back to the built-in one."""
    if has_source(spark, data_dir, "state_regions"):
        return read_source(spark, data_dir, "state_regions")
    return default_regions(spark)


def default_regions(spark: SparkSession) -> DataFrame:
    """Return the built-in ``state_code`` to ``region_name`` lookup."""
    rows = [
        {"state_code": code, "region_name": region}
        for region, codes in REGION_STATES.items()
        for code in codes
    ]
    return constant_rows(spark, rows)
