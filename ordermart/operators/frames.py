"""Small helpers that build and combine DataFrames."""

import functools
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.values import explode_rows, named


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts
    )


def union_labelled(label_col: str, parts: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a column ``label_col`` with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in parts.items()
    )


def constant_rows(
    spark: SparkSession, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Build a small DataFrame from literal rows. Unlike ``createDataFrame``, this doesn't start a Python worker."""
    return spark.range(1, numPartitions=1).select(explode_rows(rows))


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select, order and cast columns to match ``schema``, filling missing columns with null."""
    existing_cols = set(df.columns)
    casts = [
        f"CAST({name if name in existing_cols else 'NULL'} AS {dtype}) AS {name}"
        for name, dtype in schema.items()
    ]
    return df.selectExpr(*casts)


def empty_dataframe(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows to be empty."""
    return conform_to_schema(spark.range(1).select(), schema).limit(0)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark would otherwise treat NaN as greater than any number."""
    float_cols = [
        (name, dtype) for name, dtype in df.dtypes if dtype in ("float", "double")
    ]
    return df.withColumns(
        {
            name: F.nanvl(named(name), F.lit(None).cast(dtype))
            for name, dtype in float_cols
        }
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this is pushed down to the file scan."""
    return df.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))
