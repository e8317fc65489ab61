"""Tests that sketches estimate Jaccard similarity and near-duplicate groups match an all-pairs comparison."""

import random

import numpy as np
import pytest

from changequay.execution import session_settings
from changequay.llm import near_duplicates
from changequay.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from changequay.llm.sketching import SimilarityOptions, compute_similarity_sketches
from changequay.workspace import BROADCAST_LIMIT
from tests.helpers import bag, make_df
from tests.llm import brute_force
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_docs_df,
    replace_random_words,
    generate_prose,
    with_colliding_columns,
)


def assert_groups_match_brute_force(spark, docs, options):
    expected = brute_force.near_duplicate_groups(
        docs, options.shingle_words, options.min_percent
    )
    assert bag(
        near_duplicate_groups(make_df(spark, docs, DOCS_SCHEMA), options)
    ) == bag(expected)
    return expected


@pytest.mark.parametrize("n_union", [5, 50, 2_000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(n_union):
    n_pairs = 300
    sketch_size = 128
    set_size = 4 * n_union // 5
    unions = np.random.default_rng(0).integers(
        2**64, size=(n_pairs, n_union), dtype=np.uint64
    )
    offsets = np.arange(n_pairs + 1) * set_size
    left, right = (
        compute_similarity_sketches(sets.ravel(), offsets, sketch_size)
        for sets in (unions[:, :set_size], unions[:, -set_size:])
    )
    assert left.max() < np.iinfo(np.uint64).max
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.6, abs=0.01)
    assert estimates.std() < 1.15 * (0.6 * 0.4 / sketch_size) ** 0.5


def test_groups_edge_cases_transitive_chains_and_pairs_at_threshold(spark):
    def make_word_sequence(start, n_words):
        return " ".join(f"w{n}" for n in range(start, start + n_words))

    at_threshold = [
        make_word_sequence(1_000 * n, size)
        for n in range(1, 40)
        for size in (22, 19 - n % 2)
    ]
    chain = [make_word_sequence(50_000 + 3 * n, 60) for n in range(40)]
    long_text = generate_prose(1, 100_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "Two Words",
        "two\nwords",
        "É a",
        "é a",
        *at_threshold,
        *chain,
    ]
    texts += [long_text, replace_random_words(long_text, 1, 9)]
    docs = list(zip(random.Random(0).sample(range(-99, 999), len(texts)), texts))
    docs += [
        (None, chain[0]),
        docs[20],
        (docs[30][0], "another text"),
        (2**63 - 1, "another text"),
    ]
    assert_groups_match_brute_force(spark, docs, SimilarityOptions(3, 85))


@pytest.mark.parametrize("broadcast_limit", ["0", "1000000"])
def test_finds_pairs_not_linked_by_representative_in_large_buckets(
    spark, monkeypatch, broadcast_limit
):
    # With a few narrow LSH bands, the variants share every bucket with a representative too dissimilar to match them.
    base_text = generate_prose(2, 300)
    variants = [
        replace_random_words(base_text, seed, 4 + seed % 10) for seed in range(90)
    ]
    texts = [
        base_text,
        *variants,
        *(variant + " more" for variant in variants[::2]),
        *[base_text] * 60,
    ]
    monkeypatch.setattr(near_duplicates, "_TILE_ROWS", 16)
    with session_settings(spark, {BROADCAST_LIMIT: broadcast_limit}):
        groups = assert_groups_match_brute_force(
            spark, list(enumerate(texts)), SimilarityOptions(3, 85, band_size=1)
        )
    assert 20 < sum(is_kept for *_, is_kept in groups) < 80


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_prose(3, 200)
    docs = [
        (7, text),
        (4, replace_random_words(text, 0, 1)),
        (4, replace_random_words(text, 0, 1)),
        (9, generate_prose(4, 200)),
        (None, text),
        (1, None),
    ]
    deduplicated_df = drop_near_duplicates(
        with_colliding_columns(make_df(spark, docs, DOCS_SCHEMA), "kept", "count")
    )
    assert bag(deduplicated_df) == bag((*doc, "decoy", "decoy") for doc in docs[2:])


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_docs_df(spark, [])).collect() == []
