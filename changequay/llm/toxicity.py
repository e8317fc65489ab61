"""Toxicity scoring with a convolutional network, and per-language threshold calibration.

The model is trained on a bounded sample of the labelled rows. Scoring covers all rows, and calibration uses all
labelled rows. A score depends only on the text; the language only determines which threshold applies.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changequay.execution import union_all
from changequay.functions.columns import column
from changequay.llm.batches import map_column
from changequay.llm.frames import pack_row, sanitize_text_column, unpack_row
from changequay.llm.sketching import compute_shingle_sets
from changequay.llm.text_cnn import CnnOptions, TextCnn, train_cnn
from changequay.operators.joins import Lookup
from changequay.workspace import materialize

DEFAULT_THRESHOLD = 0.5
_THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class SampleLimits:
    """Per-label limits on the collected training sample: document count and total bytes of untruncated text."""

    max_docs: int = 3000
    max_bytes: int = 8 << 20


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    options: CnnOptions = CnnOptions(),
) -> TextCnn:
    """Train on the ``text`` of a deterministic sample of the ``docs`` whose ``doc_id`` has a ``toxic`` label.

    Near-duplicates count once; otherwise all of their words would look toxic. Null ids and labels are skipped,
    and a document with several labels is toxic if any is positive. With empty input or a single class, the
    model returns a constant score. A text that alone exceeds the byte limit is skipped, never truncated.
    """
    doc_labels = _deduplicate_labels(labels)
    sample_hash = F.xxhash64("doc_id")
    sampled_labels = union_all(
        doc_labels.filter(F.col("label") == label)
        .orderBy(sample_hash)
        .limit(limits.max_docs)
        for label in (0, 1)
    )
    sample = docs.select("doc_id", sanitize_text_column()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sample = (
        sample.filter(F.octet_length("text") <= limits.max_bytes)
        .withColumn("family", map_column(_near_duplicate_keys, "long", F.col("text")))
        .groupBy("label", "family")
        .agg(F.min(F.struct(sample_hash.alias("draw"), "text")).alias("first"))
    )
    sample = materialize(
        sample.select(
            "label", "family", "first.*", F.octet_length("first.text").alias("n_bytes")
        ),
        "sample",
    )
    label_window = Window.partitionBy("label").orderBy("draw", "family")
    within_limits = (F.sum("n_bytes").over(label_window) <= limits.max_bytes) & (
        F.row_number().over(label_window) <= limits.max_docs
    )
    selected_keys = sample.select(
        "label", "family", within_limits.alias("fits")
    ).filter("fits")
    examples = (
        sample.join(F.broadcast(selected_keys), ["label", "family"])
        .select("label", "family", "text")
        .toArrow()
    )
    examples = examples.sort_by([("label", "ascending"), ("family", "ascending")])
    return train_cnn(
        examples["text"].combine_chunks(), examples["label"].to_numpy(), options
    )


def score_toxicity(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Add a ``score`` from 0 to 1 for the full ``text``. Null text is scored as an empty string.

    Rows are scored independently, so duplicates get the same score. Empty input gives empty output.
    """
    score = map_column(
        lambda texts: pa.array(model.score(texts).round(6)),
        "double",
        sanitize_text_column(),
    )
    return docs.withColumn("score", score)


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, language: str = "lang", min_toxic: int = 10
) -> DataFrame:
    """Return the ``threshold`` that maximises ``f1`` for each ``language`` with at least ``min_toxic`` toxic rows.

    Thresholds are multiples of 0.01. Ties go to the one closest to the default, then to the lower one.
    Scores are pre-aggregated into bins, so a language of any size has at most 101 rows. A null language
    gets no threshold.
    """
    score_bin = F.floor(F.round(F.col("score") * _THRESHOLD_STEPS, 6))
    counts = (
        scored.select(
            "doc_id",
            column(language).cast("string").alias("language"),
            score_bin.alias("step"),
        )
        .dropna()
        .join(_deduplicate_labels(labels), "doc_id")
        .groupBy("language", "step")
        .agg(F.count("*").alias("n"), F.sum("label").alias("n_toxic"))
    )
    is_flagged = (F.col("step") >= F.col("cut")).cast("long")
    f1 = F.try_divide(
        2 * F.sum(is_flagged * F.col("n_toxic")),
        F.sum(is_flagged * F.col("n") + F.col("n_toxic")),
    )
    candidates = (
        counts.withColumn(
            "cut", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
        )
        .groupBy("language", "cut")
        .agg(f1.alias("f1"), F.sum("n_toxic").alias("n_toxic"))
        .filter(F.col("n_toxic") >= min_toxic)
    )
    rank_key = F.struct(
        "f1", -F.abs(F.col("cut") - DEFAULT_THRESHOLD * _THRESHOLD_STEPS), -F.col("cut")
    )
    return candidates.groupBy("language").agg(
        (F.max_by("cut", rank_key) / _THRESHOLD_STEPS).alias("threshold"),
        F.max("f1").alias("f1"),
    )


def flag_toxic(
    scored: DataFrame, thresholds: DataFrame, language: str = "lang"
) -> DataFrame:
    """Add the ``threshold`` for each row's language (or the default), and set ``flagged`` if ``score`` reaches it."""
    rows = pack_row(
        scored, language=column(language).cast("string"), score=F.col("score")
    )
    rows = Lookup.of(thresholds.select("language", "threshold")).join_to(
        rows, "language", "left"
    )
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    return unpack_row(rows, threshold=threshold, flagged=F.col("score") >= threshold)


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("long") != 0).cast("int").alias("label")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def _near_duplicate_keys(texts: pa.Array) -> pa.Array:
    """Return the sum of each text's two smallest shingle hashes, which near-duplicates usually share."""
    shingles, offsets = compute_shingle_sets(texts, 5)
    keys = [
        text_shingles[:2].sum() for text_shingles in np.split(shingles, offsets[1:-1])
    ]
    return pa.array(np.array(keys, np.uint64).view(np.int64))
