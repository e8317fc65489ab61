"""Tests for the toxicity model's gradients, held-out accuracy and calibration. The toxic words are made up."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from changequay.llm import queries, toxicity
from changequay.llm.text_cnn import TextCnn, compute_gradients, train_cnn
from tests.helpers import bag, make_df
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_prose,
    with_colliding_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    filters = tuple(rng.normal(size=(width, 2, 3)) for width in (1, 3))
    embeddings = np.vstack([rng.normal(size=(9, 3)), np.zeros(3)])
    model = TextCnn(
        np.arange(9), embeddings, filters, rng.normal(size=4), rng.normal(size=5) / 9
    )
    examples = [rng.integers(9, size=(n, 2)) for n in (0, 1, 7, 12)]
    labels = np.array([0, 1, 1, 0])

    def compute_loss() -> float:
        padded_indices, offsets = model.padded(
            np.concatenate(examples), np.array([0, 0, 1, 8, 20])
        )
        pooled = np.maximum.reduceat(
            model.convolve(model.embed(padded_indices), offsets[-1]),
            offsets[:-1],
            axis=1,
        )
        return -np.log(np.abs(1 - labels - model.classify(pooled.T)[1])).sum()

    gradients, row_indices, row_gradients = compute_gradients(model, examples, labels)
    embedding_gradients = np.zeros((9, 3))
    embedding_gradients[row_indices] = row_gradients
    for param, gradient in zip(
        (*filters, model.filter_bias, model.output, embeddings),
        (*gradients, embedding_gradients),
    ):
        for index in np.ndindex(gradient.shape):
            loss_before = compute_loss()
            param[index] += 1e-7
            assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-3
            )


def test_wide_filters_learn_toxic_phrase_of_individually_benign_words():
    labels = np.arange(600) % 2
    phrases = [
        (
            f"grum blat {generate_prose(n, 5)}"
            if label
            else f"grum {generate_prose(n, 5)} blat"
        )
        for n, label in enumerate(labels)
    ]
    texts = pa.array(
        [
            f"{generate_prose(1_000 + n, 10)} {phrase} {generate_prose(2_000 + n, 10)}"
            for n, phrase in enumerate(phrases)
        ]
    )
    model = train_cnn(texts[:400], labels[:400])
    assert np.mean((model.score(texts[400:]) >= 0.5) == labels[400:]) > 0.95


def test_detects_inflected_toxic_word_at_end_of_long_text(spark):
    texts = [
        generate_prose(n, 80)
        + ("" if n % 4 else f" {['grumblat', 'snarfoo'][n % 8 // 4]}")
        for n in range(200)
    ]
    labels_df = make_df(
        spark,
        [
            *((n, int(n % 4 == 0)) for n in range(200)),
            (0, 0),
            (1, None),
            (None, 1),
            (999, 1),
        ],
        LABELS_SCHEMA,
    )
    model = toxicity.fit_toxicity_model(make_docs_df(spark, texts), labels_df)
    long_text = generate_prose(500, 150_000)
    unseen_texts = [long_text + " “GRUMBLATS”!", "snarfoo", long_text, *EDGE_CASE_TEXTS]
    results = (
        toxicity.score_toxicity(
            with_colliding_columns(make_docs_df(spark, unseen_texts), "score"), model
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score >= 0.5 for row in results] == [True, True] + [False] * (
        len(unseen_texts) - 2
    )
    unbatched_scores = [model.score(pa.array([text or ""]))[0] for text in unseen_texts]
    assert [row.score for row in results] == pytest.approx(unbatched_scores, abs=1e-5)


def test_training_sample_respects_limits_and_deduplicates_texts(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity,
        "train_cnn",
        lambda texts, labels, options: (texts.to_pylist(), labels.tolist()),
    )
    docs_df = make_docs_df(
        spark,
        [
            generate_prose(n, 50) if n % 2 else "one text again and again"
            for n in range(100)
        ],
    )
    labels_df = make_df(spark, [(n, n % 2) for n in range(100)], LABELS_SCHEMA)
    limits = toxicity.SampleLimits(max_docs=7)
    assert toxicity.fit_toxicity_model(docs_df, labels_df, limits)[1] == [0] + [1] * 7
    texts, _ = toxicity.fit_toxicity_model(
        docs_df, labels_df, replace(limits, max_bytes=1_000)
    )
    assert 500 < len("".join(texts[1:])) <= 1_000


def test_model_trained_on_empty_tables_flags_nothing(spark):
    model = toxicity.fit_toxicity_model(
        make_df(spark, [], DOCS_SCHEMA), make_df(spark, [], LABELS_SCHEMA)
    )
    assert bag(
        toxicity.score_toxicity(make_docs_df(spark, ["a", None]), model).select("score")
    ) == {(0.25,): 2}
    assert toxicity.score_toxicity(make_docs_df(spark, []), model).collect() == []


def test_calibrates_threshold_per_language(spark):
    scores = {
        "shy": (0.1, 0.29),
        "loud": (0.8, 0.9),
        "plain": (0.0, 1.0),
        None: (0.1, 0.3),
    }
    rows = [
        (language, class_scores[label], label)
        for language, class_scores in scores.items()
        for label in (0, 1)
    ] * 10
    rows = [(n, *row) for n, row in enumerate([*rows, ("rare", 0.2, 1)])]
    scored_df = make_df(
        spark, rows, "doc_id long, lang string, score double, toxic int"
    )
    scored_df = with_colliding_columns(scored_df, "language", "threshold")
    flagged_df = toxicity.flag_toxic(
        scored_df, toxicity.calibrate_thresholds(scored_df, scored_df)
    )
    thresholds = dict(flagged_df.select("lang", "threshold").collect())
    assert thresholds == {
        "shy": 0.29,
        "loud": 0.81,
        "plain": 0.5,
        None: 0.5,
        "rare": 0.5,
    }
    assert flagged_df.filter("lang != 'rare' and int(flagged) != toxic").isEmpty()


def test_held_out_predictions_are_accurate_without_label_or_metadata_leakage(
    spark, medium_tables, tmp_path
):
    docs_df, labels_df = (
        spark.read.parquet(f"{medium_tables}/{name}.parquet")
        for name in ("documents", "labels")
    )
    scored_df = queries.score_document_toxicity(spark, medium_tables)
    confusion_matrix = bag(
        scored_df.filter("held_out")
        .join(labels_df, "doc_id")
        .select("toxic", "predicted")
    )
    assert (
        confusion_matrix[0, 1] <= 1
        and confusion_matrix[1, 1] >= 2 * confusion_matrix[1, 0]
    )

    flipped_label = (
        F.when(F.col("held_out"), 1 - F.col("toxic"))
        .otherwise(F.col("toxic"))
        .alias("toxic")
    )
    labels_df.join(scored_df, "doc_id").select("doc_id", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df.withColumns({"lang": F.lit("x"), "source": F.lit("y")}).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rescored_df = queries.score_document_toxicity(spark, str(tmp_path))
    assert bag(rescored_df.select("doc_id", "score")) == bag(
        scored_df.select("doc_id", "score")
    )
