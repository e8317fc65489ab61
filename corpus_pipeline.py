"""Pipeline that turns raw documents into a tokenized training mix.

Every stage takes a session, the documents from the previous stage, and the folder of input tables.
All stages but the last preserve their input columns. Each result is materialized as Parquet in the shared
folder, so losing an executor requires recomputing at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changequay.execution import repartition_small_scan
from changequay.functions.columns import column
from changequay.llm import bpe
from changequay.llm.batches import limit_arrow_batches
from changequay.llm.frames import pack_row, sanitize_text_column, unpack_row
from changequay.llm.language import fit_language_model, identify_languages
from changequay.llm.mixing import mix_sources
from changequay.llm.near_duplicates import drop_near_duplicates
from changequay.llm.queries import (
    TRAINING_MIX,
    assign_cyclic_weights,
    load_standard_vocabulary,
)
from changequay.llm.substrings import remove_repeated_passages
from changequay.plans.inputs import Inputs
from changequay.workspace import materialize


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters, or whose language is uncertain or not among the ``lang`` labels."""
    limit_arrow_batches(spark)
    packed = pack_row(
        repartition_small_scan(docs, "doc_id"),
        text=F.col("text"),
        lang=F.col("lang"),
        source=F.col("source"),
    )
    return unpack_row(
        identify_languages(
            packed, fit_language_model(packed), host=F.col("source")
        ).filter("kept")
    )


def keep_first_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (80% similarity on five-word shingles)."""
    limit_arrow_batches(spark)
    return _select_original_columns(docs, drop_near_duplicates(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, and drop documents emptied as a result."""
    limit_arrow_batches(spark)
    deduplicated = remove_repeated_passages(_pack_metadata(docs, "doc_id"))
    return _unpack_with_updated_text(
        docs, deduplicated.filter("n_removed = 0 or n_removed < n_words")
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample the training mix. A document that is sampled twice produces two rows."""
    limit_arrow_batches(spark)
    mixed = mix_sources(
        _pack_metadata(docs, "doc_id", "source"),
        assign_cyclic_weights(docs),
        TRAINING_MIX,
    )
    return _unpack_with_updated_text(docs, mixed)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids``, and flag whether they decode back to the text."""
    limit_arrow_batches(spark)
    return bpe.encode_and_decode(
        repartition_small_scan(docs, "doc_id"), load_standard_vocabulary()
    ).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == sanitize_text_column().cast("binary")).alias(
            "round_trips"
        ),
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_first_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix_to_target_weights),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on the ``documents`` table in ``sf_dir``."""
    docs = Inputs(spark, sf_dir).table("documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _select_original_columns(docs: DataFrame, result: DataFrame) -> DataFrame:
    return result.select(*map(column, docs.columns))


def _pack_metadata(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select ``text`` and ``required_cols``, and pack all non-text columns into ``row`` to avoid name collisions."""
    return docs.select(
        "text",
        *required_cols,
        F.struct(*map(column, docs.drop("text").columns)).alias("row"),
    )


def _unpack_with_updated_text(docs: DataFrame, updated: DataFrame) -> DataFrame:
    return _select_original_columns(
        docs,
        unpack_row(updated, text=F.col("text"), n_chars=F.length("text").cast("long")),
    )
