"""Helpers for applying Python functions to the rows of each partition with bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice, repeat

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Approximate chunk size, in bytes or elements, for converting rows to and from Arrow.
_CHUNK_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 64

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "2m"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless the session already configures a limit.

    With long texts, Spark's default uses several hundred MB of off-heap memory per executor.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``func``, which takes rows as tuples and yields rows matching ``schema``."""
    limit_arrow_batches(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: _to_batches(func(_to_tuples(batches)), arrow_schema),
        spark_schema,
    )


def _to_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        rows_per_chunk = max(1, batch.num_rows * _CHUNK_BYTES // (batch.nbytes + 1))
        for start in range(0, batch.num_rows, rows_per_chunk):
            yield from zip(
                *map(_to_values, batch.slice(start, rows_per_chunk).columns),
                strict=True
            )


def _to_values(column: pa.Array) -> list:
    """Convert to a list like ``to_pylist``, without creating an Arrow scalar for each integer in a list or struct."""
    if pa.types.is_list(column.type):
        elements = iter(_to_values(column.flatten()))
        return [
            None if size is None else list(islice(elements, size))
            for size in _to_values(column.value_lengths())
        ]
    if (
        pa.types.is_struct(column.type)
        and column.type.num_fields
        and not column.null_count
    ):
        field_names = [field.name for field in column.type]
        field_values = zip(*map(_to_values, column.flatten()), strict=True)
        return list(map(dict, map(zip, repeat(field_names), field_values)))
    if pa.types.is_integer(column.type) and not column.null_count:
        return column.to_numpy().tolist()
    return column.to_pylist()


def _to_batches(
    rows: Iterable[tuple], arrow_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    variable_width_indices = [
        i
        for i, field in enumerate(arrow_schema)
        if not pa.types.is_primitive(field.type)
    ]
    chunk, estimated_size = [], 0
    for row in rows:
        chunk.append(row)
        estimated_size += _ROW_OVERHEAD_BYTES
        for i in variable_width_indices:
            if row[i] is not None:
                estimated_size += len(row[i])
        if estimated_size >= _CHUNK_BYTES:
            yield _to_batch(chunk, arrow_schema)
            chunk, estimated_size = [], 0
    if chunk:
        yield _to_batch(chunk, arrow_schema)


def _to_batch(rows: list[tuple], arrow_schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(zip(*rows, strict=True), arrow_schema, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(values, field.type) for values, field in columns], schema=arrow_schema
    )
