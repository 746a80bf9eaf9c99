"""Build training sequences from raw documents: quality filtering, exact and near deduplication, mixing, and packing.

Each stage consumes the full output of the previous one. All but the last return rows of ``docs`` with their columns
unchanged, including any extra columns. In every stage, null text is treated as empty, text is never truncated, ids
and sources may be null, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from ordermart.llm.exact_dedup import drop_exact_duplicates
from ordermart.llm.jaccard_join import drop_near_duplicates
from ordermart.llm.mixing import mix_sources
from ordermart.llm.quality import drop_low_quality
from ordermart.llm.queries import (
    DEFAULT_MIX_CONFIG,
    train_quality_model_with_holdout,
    read_table,
    build_sequence_layout,
)
from ordermart.sources.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labels in ``sf_dir`` and drop rows scoring below 0.5. Without labels, keep all rows."""
    return drop_low_quality(docs, train_quality_model_with_holdout(docs, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles).

    Texts with no words are always kept. Rows with the same id and text are kept or dropped together.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times so that each source approximates its target share of words."""
    return mix_sources(docs, DEFAULT_MIX_CONFIG)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into training sequences. A document that appears twice is packed twice."""
    # Executor heaps have grown by this stage, so tokenisation trades some speed for memory. Token ids are unaffected.
    return build_sequence_layout(docs, remembered_words=150_000)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
