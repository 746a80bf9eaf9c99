"""Column expressions and joins shared by the corpus operators.

Operators select ``doc_id`` and ``text`` into their own projection, so other input column names cannot
conflict. Documents are keyed by id and text hash, which keeps results well defined when ids are null or
duplicated.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.joins import join_matching_nulls

DOCUMENT_KEY = ("doc_id", "text_hash")

# Row limit for `broadcast_if_small`. Assumes narrow rows with only a few numeric columns.
MAX_BROADCAST_ROWS = 1_000_000


def text_or_empty(column_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column_name).cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Encode ``text`` as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary").alias("text")


def document_id() -> Column:
    """Cast ``doc_id`` to a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def document_key() -> list[Column]:
    """Return the column expressions for `DOCUMENT_KEY`."""
    return [document_id(), F.xxhash64(text_or_empty()).alias("text_hash")]


def doc_id_sort_fields() -> list[Column]:
    """Return struct fields that sort by ``doc_id`` with nulls last."""
    return [F.col("doc_id").isNull().alias("without_id"), F.col("doc_id")]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once; inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it has at most `MAX_BROADCAST_ROWS` rows."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def exclude_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose `DOCUMENT_KEY` appears in the materialized DataFrame ``keys``."""
    keyed_docs = docs.select(F.struct("*").alias("row"), *document_key())
    return join_matching_nulls(
        keyed_docs, broadcast_if_small(keys), DOCUMENT_KEY, "left_anti"
    ).select("row.*")
