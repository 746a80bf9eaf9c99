"""Tests for the attention classifier: gradients, attention weights and accuracy on held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ordermart.llm import attention, queries
from ordermart.llm.passages import NUM_FEATURES, encode_passages
from ordermart.llm.quality import (
    drop_low_quality,
    load_model,
    save_model,
    score_quality,
    train_quality_model,
)
from tests.llm.corpora import (
    query_duckdb,
    make_documents,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

LABEL_SCHEMA = "doc_id long, quality int"


def generate_prose_with_spam(seed, spam_index):
    """Generate ten passages of prose and replace the one at ``spam_index`` with synthetic spam."""
    words = generate_prose(seed, 640).split()
    words[64 * spam_index : 64 * (spam_index + 1)] = [
        "BUY",
        "NOW!!!",
        "$$$",
        str(seed),
    ] * 16
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            doc_id,
            (
                generate_prose(doc_id, 640)
                if doc_id % 2
                else generate_prose_with_spam(doc_id, doc_id % 7)
            ),
        )
        for doc_id in range(120)
    ]
    edge_case_labels = [(None, 1), (1, None), (3, 7), (4, 1), (5, 1), (999, 0)]
    labels_df = table(
        spark,
        LABEL_SCHEMA,
        [*((doc_id, doc_id % 2) for doc_id in range(120)), *edge_case_labels],
    )
    docs_df = make_documents(spark, [*rows, rows[0], (None, "no id"), (999, None)])
    return train_quality_model(
        with_conflicting_columns(docs_df),
        with_conflicting_columns(labels_df),
        steps=200,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in attention.initialize_weights(5, 0).items()
    }
    bags = [rng.normal(size=(size, 5)) for size in (1, 4, 7)]
    labels = np.array([1, 0, 1])

    def compute_loss(name, delta):
        scores = attention.forward(weights | {name: weights[name] + delta}, bags).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in attention.compute_gradients(weights, bags, labels).items():
        step = rng.normal(0, 1e-6, gradient.shape)
        assert (
            compute_loss(name, step) - compute_loss(name, -step)
        ) / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_attention_locates_spam_passage_from_document_labels(spark, model):
    rows = [
        *(
            (spam_index, generate_prose_with_spam(1000 + spam_index, spam_index))
            for spam_index in range(10)
        ),
        (10, generate_prose("unseen", 640)),
    ]
    *spam_rows, clean_row = sorted(
        score_quality(make_documents(spark, rows), model).collect()
    )
    assert clean_row.score > 0.9 and clean_row.n_passages == 10
    assert all(row.score < 0.1 and row.top_passage == row.doc_id for row in spam_rows)


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_corpus, tmp_path
):
    scored_rows = queries.quality_scores(spark, sample_corpus).collect()
    true_labels = dict(
        query_duckdb(sample_corpus, "SELECT doc_id, quality FROM labels")
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored_rows
    )
    for label in (0, 1):
        predicted = [
            row.predicted
            for row in scored_rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predicted.count(label) >= 0.9 * len(predicted) > 0

    held_out_ids = {row.doc_id for row in scored_rows if row.held_out}
    flipped_labels = [
        {"doc_id": doc_id, "quality": label ^ (doc_id in held_out_ids)}
        for doc_id, label in true_labels.items()
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_corpus}/documents.parquet")
    assert_same_rows(queries.quality_scores(spark, str(tmp_path)), scored_rows)


def test_edge_case_rows_are_scored_by_text_only(spark, model):
    clean_text = generate_prose("good", 300)
    long_text = generate_prose("long", 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, clean_text),
        (3, clean_text),
        (None, clean_text),
        (4, long_text),
        (5, generate_prose_with_spam(5, 9)),
    ]
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    scored_rows = score_quality(docs_df, model).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert (
        scores[1] == scores[2]
        and scores[3] == scores[None]
        and scores[5] < 0.5 < scores[4]
    )
    assert max(row.n_passages for row in scored_rows) >= 200_000 / 64
    assert_same_rows(
        drop_low_quality(docs_df, model),
        [row for row in docs_df.collect() if scores[row.doc_id] >= 0.5],
    )


def test_empty_labels_or_documents_cause_no_rejections(spark):
    docs_df = make_documents(spark, [(1, "some text")])
    untrained_model = train_quality_model(docs_df, table(spark, LABEL_SCHEMA, []))
    assert_same_rows(score_quality(docs_df, untrained_model), [(1, 0.5, 1, 0)])
    assert score_quality(make_documents(spark, []), untrained_model).isEmpty()


def test_training_sample_respects_document_and_byte_limits(spark, monkeypatch):
    sample_sizes = []
    monkeypatch.setattr(
        "ordermart.llm.quality.fit", lambda bags, *_: sample_sizes.append(len(bags))
    )
    docs_df = make_documents(spark, [(doc_id, f"{doc_id:010}") for doc_id in range(50)])
    labels_df = table(spark, LABEL_SCHEMA, [(doc_id, 1) for doc_id in range(50)])
    train_quality_model(docs_df, labels_df, max_documents=20)
    train_quality_model(docs_df, labels_df, max_text_bytes=75)
    assert sample_sizes == [20, 7]


def test_model_round_trip_preserves_score(spark, model, tmp_path):
    save_model(spark, model, str(tmp_path / "model.json"))
    text = generate_prose_with_spam(1, 1).encode()
    assert (
        load_model(spark, str(tmp_path / "model.json")).assess(text)[0]
        == model.assess(text)[0]
    )


@pytest.mark.parametrize("text", ["", " \n", "x", "\x00é 🙂", "y" * 5000, "a b " * 100])
def test_any_text_has_finite_features(text):
    features = encode_passages(text.encode(), 64)
    assert features.shape == (max(1, -(-len(text.split()) // 64)), NUM_FEATURES)
    assert ((features >= 0) & (features <= 1)).all()
