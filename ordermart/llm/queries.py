"""Corpus queries with production settings. Each takes a SparkSession and a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality), ``pages`` (page_id, url,
html) and ``embeddings`` (vec_id, embedding, label), each stored as ``<table>.parquet``.
"""

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.exact_dedup import find_exact_duplicates
from ordermart.llm.grid_join import find_near_duplicate_vectors
from ordermart.llm.jaccard_join import jaccard_components
from ordermart.llm.licenses import scan_licenses
from ordermart.llm.line_dedup import remove_repeated_passages
from ordermart.llm.main_text import extract_main_text
from ordermart.llm.mixing import MixConfig, plan_mix
from ordermart.llm.packing import place_pieces
from ordermart.llm.quality import QualityModel, score_quality, train_quality_model
from ordermart.llm.tokens import MAX_CACHED_WORDS, tokenize_into_pieces

DEFAULT_MIX_CONFIG = MixConfig(weights=(5, 2, 1), volume=1.5, max_copies=2)
SEQUENCE_TOKENS = 4096
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def statement(query_name: str) -> str:
    """Return the equivalent DuckDB SQL for the named query."""
    return (resources.files(__package__) / "sql" / f"{query_name}.sql").read_text(
        "utf-8"
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, removing boilerplate such as menus, ads and comments."""
    main_text_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return main_text_df.withColumn("n_chars", F.length("text").cast("long"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same text, ignoring whitespace differences."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate lines and duplicate passages of 20 or more words, keeping the first occurrence in the corpus."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to connected components, linking pairs with Jaccard similarity >= 0.85 on 4-word shingles."""
    return jaccard_components(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and connected component, linking same-label pairs with cosine similarity >= 0.93."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.93
    )


def _is_held_out() -> Column:
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False)
    )


def train_quality_model_with_holdout(docs_df: DataFrame, data_dir: str) -> QualityModel:
    """Train a classifier on ``docs_df`` and the ``labels`` table, holding out a deterministic third of the IDs."""
    return train_quality_model(
        docs_df,
        read_table(docs_df.sparkSession, data_dir, "labels").filter(~_is_held_out()),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs_df = read_table(spark, data_dir, "documents")
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scores_df = score_quality(
        docs_df, train_quality_model_with_holdout(docs_df, data_dir)
    )
    return scores_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted,
        "n_passages",
        "top_passage",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses named or quoted in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words to sample from each document under `DEFAULT_MIX_CONFIG`."""
    return plan_mix(read_table(spark, data_dir, "documents"), DEFAULT_MIX_CONFIG)


def build_sequence_layout(
    docs_df: DataFrame,
    tokenizer_dir: str | None = None,
    remembered_words: int = MAX_CACHED_WORDS,
) -> DataFrame:
    """Assign each document piece a position in a training sequence, replacing its token IDs with a checksum.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces_df = tokenize_into_pieces(
        docs_df,
        tokenizer_file,
        END_OF_DOCUMENT_ID,
        SEQUENCE_TOKENS,
        by_word=True,
        remembered_words=remembered_words,
    )
    return place_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack all documents into sequences of `SEQUENCE_TOKENS` tokens, aiming to minimize the sequence count."""
    return build_sequence_layout(read_table(spark, data_dir, "documents"))
