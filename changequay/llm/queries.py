"""Predefined corpus jobs. Each takes a SparkSession and a folder with one ``<name>.parquet`` per table.

- ``documents``: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.
- ``pages``: ``page_id``, ``url`` and ``html`` of crawled pages.
- ``labels``: ``doc_id`` and ``toxic`` (0 or 1) for a subset of the documents.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changequay.execution import repartition_small_scan
from changequay.llm import bpe, language, toxicity
from changequay.llm.batches import limit_arrow_batches
from changequay.llm.extraction import extract_main_text
from changequay.llm.frames import sanitize_text_column
from changequay.llm.mixing import MixOptions, plan_mix
from changequay.llm.near_duplicates import near_duplicate_groups
from changequay.llm.quality import assess_quality
from changequay.llm.sketching import SimilarityOptions
from changequay.llm.substrings import PassageOptions, remove_repeated_passages
from changequay.llm.urls import host_name
from changequay.plans.inputs import Inputs
from changequay.workspace import materialize

TRAINING_MIX = MixOptions(scale=1.5, max_repeats=2)

# Matches any run of ASCII whitespace other than a single space.
_IRREGULAR_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def identify_corpus_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of each document (keyed by ``doc_id``) and each page (keyed by ``page_id``).

    The text model is trained on the documents' ``lang``, which is not used as a signal for individual rows.
    Pages are classified from their main text, declared language and URL; documents from their text and source.
    """
    docs = _read_documents(spark, folder)
    pages = extract_main_text(_read_pages(spark, folder))
    model = language.fit_language_model(docs)
    likelihoods = language.text_likelihoods(sanitize_text_column(), model).alias("vote")
    declared = language.extract_declared_language(sanitize_text_column("html")).alias(
        "declared"
    )
    evidence = docs.select(
        "doc_id", F.col("source").cast("string").alias("host"), likelihoods
    ).unionByName(
        pages.select(
            "page_id",
            host_name(sanitize_text_column("url")).alias("host"),
            declared,
            likelihoods,
        ),
        allowMissingColumns=True,
    )
    evidence = materialize(evidence, "language-evidence")
    identified = language.identify_languages(
        evidence, model, F.col("host"), F.col("declared"), F.col("vote")
    )
    return identified.select(
        "doc_id", "page_id", "host", "declared", "language", "confidence", "kept"
    )


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = extract_main_text(_read_pages(spark, folder))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def tokenize_documents(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    tokenized = bpe.encode_and_decode(
        _read_documents(spark, folder), load_standard_vocabulary(tokenizer_dir)
    )
    return tokenized.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def assess_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic counts, distances from its language's baselines, and ``kept`` flag."""
    return assess_quality(_read_documents(spark, folder))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents at 85% Jaccard similarity of three-word shingles, marking each group's lowest id as kept."""
    return near_duplicate_groups(
        _read_documents(spark, folder),
        SimilarityOptions(shingle_words=3, min_percent=85),
    )


def cut_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove word 13-grams seen in an earlier document; return word counts and a digest of the remaining words."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    normalized_text = F.trim(F.regexp_replace("text", _IRREGULAR_SPACE, " "))
    deduplicated = remove_repeated_passages(docs, PassageOptions(min_words=13))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity. Labels in the 20% ``held_out`` split are not used for training or calibration.

    ``predicted`` applies a 0.5 cutoff to the score, and ``flagged`` applies the per-language ``threshold``.
    """
    docs = _read_documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = _table(spark, folder, "labels").filter(~held_out)
    model = toxicity.fit_toxicity_model(docs, labels)
    scored = toxicity.score_toxicity(docs, model).select(
        "doc_id", F.col("lang").cast("string"), "score"
    )
    scored = materialize(scored, "toxicity-scores")
    flagged = toxicity.flag_toxic(scored, toxicity.calibrate_thresholds(scored, labels))
    predicted = (
        (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted")
    )
    return flagged.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "threshold", "flagged"
    )


def plan_training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Plan how many words each document contributes to a mix 1.5 times the corpus size, using each at most twice."""
    weights = assign_cyclic_weights(_table(spark, folder, "documents"))
    plan = plan_mix(_read_documents(spark, folder), weights, TRAINING_MIX)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[int] = (5, 2, 1)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, ordered by source name with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", F.lit(list(cycle))[source_index % len(cycle)])
    )


def load_standard_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the 50k byte-level vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.read(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    )


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    limit_arrow_batches(spark)
    return Inputs(spark, folder).table(name)


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_small_scan(_table(spark, folder, "documents"), "doc_id")


def _read_pages(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_small_scan(_table(spark, folder, "pages"), "page_id")
