"""Tests that quality metrics match plain Python and filter decisions match labels. Low-quality texts are synthetic."""

import math
from collections import Counter

import numpy as np
import pytest

from changequay.llm import queries
from changequay.llm.quality import QualityRules, assess_quality
from tests.helpers import bag, make_df
from tests.llm import brute_force
from tests.llm.texts import EDGE_CASE_TEXTS, generate_prose, with_colliding_columns

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def js_distance(counts, other_counts) -> float:
    p, q = (
        np.array(histogram) / sum(histogram) for histogram in (counts, other_counts)
    )
    return math.sqrt(
        sum(a * math.log2(2 * a / (a + b)) for a, b in [*zip(p, q), *zip(q, p)] if a)
        / 2
    )


def test_basic_counts_for_edge_case_duplicate_and_long_texts(spark):
    at_limit = " ".join(["a b c d e", *map(str, range(40)), "a b c d e"])
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 6,
        "#*$%&|<>@ " * 3,
        at_limit,
        at_limit.replace(" 7 ", " "),
        generate_prose(1, 150_000),
    ] * 2
    docs = [
        (n % 5 or None, text, [None, "en", ""][n % 3]) for n, text in enumerate(texts)
    ]
    results = assess_quality(
        with_colliding_columns(
            make_df(spark, docs, LABELLED_SCHEMA), "language", "n_words", "kept"
        )
    ).collect()
    assert bag(row[:7] for row in results) == bag(
        (doc_id, *brute_force.basic_counts(text)) for doc_id, text, _ in docs
    )
    assert {row.kept for row in results if row.base_failed} == {False}
    assert assess_quality(make_df(spark, [], LABELLED_SCHEMA)).collect() == []


def test_rejects_language_distribution_outliers_and_keeps_short_prose(spark):
    clean_docs = [
        (generate_prose(n, 12 + 7 * n, language), language)
        for n in range(60)
        for language in ("en", "de")
    ]
    words = generate_prose(99, 300).split()
    keywords = " ".join(word for word in words if len(word) > 5)
    low_quality_texts = [
        " ".join(words).upper(),
        " | ".join(words),
        keywords,
        generate_prose(9, 300, "de"),
    ]
    docs = [
        *clean_docs,
        (generate_prose(5, 200, "fr"), "rare"),
        *((text, "en") for text in low_quality_texts),
    ]
    docs_df = make_df(spark, [(n, *doc) for n, doc in enumerate(docs)], LABELLED_SCHEMA)
    results = assess_quality(docs_df).orderBy("doc_id").collect()
    assert [row.kept for row in results] == [True] * (len(clean_docs) + 1) + [
        False
    ] * len(low_quality_texts)
    assert (
        results[0].word_distance is None
        and results[len(clean_docs)].word_distance is None
    )

    corpus_counts = Counter(
        word.lower()
        for text, language in docs
        if language == "en"
        for word in brute_force.words(text)
    )
    common_words = [
        word
        for word, n in corpus_counts.items()
        if n >= QualityRules().common_share * corpus_counts.total()
    ]
    doc_counts = Counter(brute_force.words(docs[100][0]))
    histograms = (
        [
            *(c[word] for word in common_words),
            c.total() - sum(c[word] for word in common_words),
        ]
        for c in (doc_counts, corpus_counts)
    )
    assert results[100].word_distance == pytest.approx(js_distance(*histograms))


def test_filter_decisions_match_sample_document_labels(spark, medium_tables):
    labels_df = spark.read.parquet(f"{medium_tables}/labels.parquet")
    assessed_df = (
        queries.assess_document_quality(spark, medium_tables)
        .filter("not base_failed")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = bag(assessed_df.select("quality", "kept"))
    assert (
        confusion_matrix[1, False] < 0.02 * confusion_matrix[1, True]
        and confusion_matrix[0, True] < 0.15 * confusion_matrix[0, False]
    )
