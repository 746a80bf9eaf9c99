"""Small test corpora. All text is synthetic, including the low-quality and edge-case rows."""

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row text_hash text_sha256 length size copies mass node source_size slot bits score kept group component first "
    "rank blocks point position number hash path units draw a.b"
).split()

_SYLLABLES = "ba ko ri tu men sol ver ti na lu gra pes don fi".split()
_FUNCTION_WORDS = "the of and to in that is with".split()


def table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame with ``num_partitions`` partitions, padding short rows with nulls."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=False)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    ).repartition(num_partitions)


def make_documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    return table(spark, DOCUMENT_SCHEMA, rows, num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ],
    )


def generate_prose(seed: object, num_words: int) -> str:
    """Generate a single line of ten-word sentences, with different text for each seed."""
    rng = random.Random(repr(seed))

    def generate_word(position: int) -> str:
        word = (
            rng.choice(_FUNCTION_WORDS)
            if position % 3 == 1
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        return word + "." * (position % 10 == 9 or position == num_words - 1)

    return " ".join(map(generate_word, range(num_words)))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_connected_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node ID to the smallest ID in its connected component."""
    components = {node: {node} for node in node_ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def query_duckdb(data_dir: str, statement: str) -> list[tuple]:
    """Run a DuckDB statement against the corpus tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "labels", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).fetchall()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
