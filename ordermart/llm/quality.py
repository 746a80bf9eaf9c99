"""A multiple-instance quality classifier that treats each document as a bag of passages.

Labels are at the document level. The model learns attention weights over passages, so a long text can be
scored by its most relevant parts. Scores depend only on the text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.attention import Weights, fit, forward
from ordermart.llm.columns import (
    DOCUMENT_KEY,
    document_id,
    document_key,
    text_bytes,
    text_or_empty,
)
from ordermart.llm.passages import NUM_FEATURES, encode_passages
from ordermart.llm.tasks import limit_arrow_batches, map_rows
from ordermart.sources import files
from ordermart.sources.scratch import materialize


@dataclass(frozen=True)
class QualityModel:
    """Trained weights and the passage length used in training."""

    weights: Weights
    passage_words: int

    def assess(self, text: bytes) -> tuple[float, np.ndarray]:
        """Return the text's quality score and the attention weight of each passage."""
        result = forward(self.weights, [encode_passages(text, self.passage_words)])
        return float(result.scores[0]), result.attention


def save_model(spark: SparkSession, model: QualityModel, location: str) -> None:
    """Save a model as a single JSON file on any file system accessible to Spark."""
    weights = {name: values.tolist() for name, values in model.weights.items()}
    files.write_json(
        spark, location, {"weights": weights, "passage_words": model.passage_words}
    )


def load_model(spark: SparkSession, location: str) -> QualityModel:
    """Load a model written by `save_model`."""
    payload = files.read_json(spark, location)
    if payload is None:
        raise FileNotFoundError(f"There is no model at {location}.")
    return QualityModel(
        {name: np.array(values) for name, values in payload["weights"].items()},
        payload["passage_words"],
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_text_bytes: int = 64 << 20,
    passage_words: int = 64,
    steps: int = 600,
    seed: int = 0,
) -> QualityModel:
    """Train a model on the documents that have a ``quality`` of 0 or 1 in ``labels``, joined on ``doc_id``.

    Training uses a reproducible random sample of whole documents, limited to ``max_documents`` documents and
    ``max_text_bytes`` of text in total. Passages are encoded on the executors.

    Null ids, other label values and ids with conflicting labels are ignored, and duplicate rows count once.
    If there are no labelled documents, the model scores every text 0.5.
    """

    def encode(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (sort_key, label, encode_passages(text, passage_words).tobytes())
            for sort_key, label, text in rows
        )

    sample = _sample_training_documents(
        docs, labels, max_documents, max_text_bytes, seed
    )
    texts = docs.select(*document_key(), text_bytes()).join(
        F.broadcast(sample), list(DOCUMENT_KEY)
    )
    encoded = map_rows(
        texts.select("draw", "label", "text").distinct(),
        encode,
        "draw long, label int, bag binary",
    )
    examples = encoded.toArrow().sort_by("draw")
    bags = [
        np.frombuffer(bag.as_buffer(), np.float32).reshape(-1, NUM_FEATURES)
        for bag in examples["bag"]
    ]
    return QualityModel(
        fit(bags, examples["label"].to_numpy(), NUM_FEATURES, steps, seed),
        passage_words,
    )


def _sample_training_documents(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int,
    max_text_bytes: int,
    seed: int,
) -> DataFrame:
    valid_labels = labels.select(document_id(), F.col("quality").cast("double")).filter(
        "quality IN (0, 1)"
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .filter("quality IN (0, 1)")
    )
    sizes = docs.select(
        *document_key(), F.octet_length(text_or_empty()).alias("size")
    ).distinct()
    labelled = sizes.filter(F.col("size") <= max_text_bytes).join(
        consistent_labels, "doc_id"
    )
    sampled = (
        labelled.withColumn("draw", F.xxhash64(F.lit(seed), *DOCUMENT_KEY))
        .orderBy("draw")
        .limit(max_documents)
    )
    # The unpartitioned window is safe because the limit above bounds its input.
    cumulative_window = Window.orderBy("draw")
    within_budget = sampled.withColumn(
        "total", F.sum("size").over(cumulative_window)
    ).filter(F.col("total") <= max_text_bytes)
    return materialize(
        within_budget.select(
            *DOCUMENT_KEY, "draw", F.col("quality").cast("int").alias("label")
        ),
        "sample",
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, ``score``, ``n_passages`` and the highest-attention ``top_passage`` for each row of ``docs``.

    The score is the probability that the document is high quality. All passages are used regardless of text length,
    and attention ties go to the first passage. Null text is scored as empty. Ids pass through, including nulls and
    duplicates. Other columns are ignored, and empty input returns no rows. No shuffle is needed.
    """

    def score_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            score, attention = model.assess(text)
            yield doc_id, score, len(attention), int(attention.argmax())

    schema = "doc_id long, score double, n_passages long, top_passage long"
    return map_rows(docs.select(document_id(), text_bytes()), score_rows, schema)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to rows whose `score_quality` score is at least ``min_score``, preserving all columns."""
    limit_arrow_batches(docs.sparkSession)
    score_udf = F.udf(
        lambda text: model.assess(bytes(text))[0], "double", useArrow=True
    )
    return docs.filter(score_udf(text_or_empty().cast("binary")) >= min_score)
