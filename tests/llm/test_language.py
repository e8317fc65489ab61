"""Tests for language identification: held-out accuracy of the text model and the effect of each signal."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from changequay.execution import session_settings
from changequay.llm import queries
from changequay.llm.language import (
    UNKNOWN,
    extract_declared_language,
    fit_language_model,
    identify_languages,
)
from changequay.workspace import BROADCAST_LIMIT
from tests.helpers import bag, make_df
from tests.llm.texts import (
    SYLLABLES,
    make_docs_df,
    generate_prose,
    with_colliding_columns,
)

LABELLED_SCHEMA = "text string, lang string"
UNDECIDED, GERMAN, ENGLISH, FRENCH = [1 / 3, 1 / 3, 1 / 3, 0.0], *np.eye(4)[:3].tolist()


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_prose(seed, 300, language), language)
        for seed in range(5)
        for language in SYLLABLES
    ]
    return fit_language_model(
        make_df(
            spark,
            [*rows, (None, "en"), ("123", "xx"), ("unlabelled", None)],
            LABELLED_SCHEMA,
        )
    )


def identify_by_case(spark, model, rows):
    signals_df = make_df(
        spark, rows, "case string, host string, declared string, vote array<double>"
    )
    identified_df = identify_languages(
        signals_df, model, F.col("host"), F.col("declared"), F.col("vote")
    )
    return {row.case: row for row in identified_df.collect() if row.case}


def test_accuracy_on_held_out_sample_documents(spark, medium_tables):
    docs_df = spark.read.parquet(f"{medium_tables}/documents.parquet")
    is_held_out = F.xxhash64("text") > 0
    results = identify_languages(
        docs_df.filter(is_held_out), fit_language_model(docs_df.filter(~is_held_out))
    ).collect()
    assert np.mean([row.kept and row.language == row.lang for row in results]) > 0.99


@pytest.mark.parametrize("broadcast_limit", ["0", "1000000"])
def test_ambiguous_text_falls_back_to_host_domain_suffix_or_markup(
    spark, model, broadcast_limit
):
    background_rows = [
        ("a.site.com", None, GERMAN),
        ("fr.site.com", None, FRENCH),
        *[("b.site.com", None, GERMAN)] * 3,
    ]
    background_rows += [("big.com", "en", ENGLISH)] * 6 + [
        ("shop.co.uk", None, FRENCH),
        ("news.co.uk", None, ENGLISH),
    ]
    cases = {
        "host": ("FR.site.com", None, "fr"),
        "domain": ("new.site.com", None, "de"),
        "long suffix": ("new.shop.co.uk", None, "fr"),
        "country": ("alone.fr", None, "fr"),
        "markup": (None, "fr-CA", "fr"),
        "nothing": (None, "xx", "en"),
    }
    rows = [
        (case, host, declared, UNDECIDED) for case, (host, declared, _) in cases.items()
    ]
    rows += [
        ("clear text", "a.site.com", "de", ENGLISH),
        *((None, *row) for row in background_rows * 40),
    ]
    with session_settings(spark, {BROADCAST_LIMIT: broadcast_limit}):
        actual = {
            case: row.language
            for case, row in identify_by_case(spark, model, rows).items()
        }
    assert actual == {
        "clear text": "en",
        **{case: expected for case, (*_, expected) in cases.items()},
    }


def test_posterior_matches_formula_with_leave_one_out_prior(spark, model):
    row_vote = np.array([0.5, 0.3, 0.2, 0.0])
    other_votes = np.array([0.0, 3.0, 1.0, 0.0])
    rows = [
        ("own", "a.com", "de", row_vote.tolist()),
        *((None, "a.com", None, vote) for vote in [ENGLISH] * 3 + [FRENCH]),
    ]
    prior = global_prior = (row_vote + other_votes + 1) / 9
    for _ in ("suffix", "domain", "host"):
        prior = (other_votes + 10 * prior) / 14
    posterior = (
        row_vote * prior * (0.1 * global_prior + 0.9 * np.array(GERMAN)) / global_prior
    )
    assert identify_by_case(spark, model, rows)["own"].confidence == pytest.approx(
        posterior.max() / posterior.sum(), abs=1e-6
    )


def test_downweights_unreliable_declared_language(spark, model):
    background_rows = [
        (None, None, "en", vote) for vote in (GERMAN, ENGLISH, FRENCH)
    ] + [(None, None, "de", GERMAN)]
    results = identify_by_case(
        spark,
        model,
        [
            *background_rows * 100,
            *((tag, None, tag, UNDECIDED) for tag in ("en", "de")),
        ],
    )
    assert (
        results["de"].confidence > 0.95
        and results["en"].confidence < 0.5
        and not results["en"].kept
    )


def test_rejects_unidentifiable_texts_and_does_not_truncate_long_texts(spark, model):
    mostly_french = (
        generate_prose(1, 20_000, "de") + " " + generate_prose(2, 200_000, "fr")
    )
    texts = [
        None,
        "",
        "12 + 3 = 15!",
        "Это совсем другой язык",
        generate_prose(7, 20, "de").upper(),
        mostly_french,
    ]
    docs_df = with_colliding_columns(
        make_docs_df(spark, texts), "vote", "host", "row", "language"
    )
    results = identify_languages(docs_df, model).orderBy("doc_id").collect()
    assert [row.kept for row in results] == [False] * 4 + [True] * 2
    assert [(row.language, row.vote) for row in results[3:]] == [
        (UNKNOWN, "decoy"),
        ("de", "decoy"),
        ("fr", "decoy"),
    ]
    assert identify_languages(docs_df.limit(0), model).collect() == []


def test_predicts_unknown_without_training_labels(spark):
    result_df = identify_languages(
        make_docs_df(spark, ["some text"]),
        fit_language_model(make_df(spark, [], LABELLED_SCHEMA)),
    )
    assert bag(result_df.select("language", "kept")) == bag([(UNKNOWN, False)])


def test_extracts_declared_language_from_html_or_meta_tag(spark):
    expected = {
        '<!doctype html><HTML class="a" LANG=\'de-AT\'><p lang="fr">': "de",
        '<html><meta content="fr" http-equiv="Content-Language">': "fr",
        '<html data-lang="es"><p lang="fr">': None,
        None: None,
    }
    pages_df = make_df(spark, list(zip(expected)), "html string")
    assert (
        dict(
            pages_df.select("html", extract_declared_language(F.col("html"))).collect()
        )
        == expected
    )


def test_returns_one_row_per_sample_document_and_page(spark, small_tables):
    results = queries.identify_corpus_languages(spark, small_tables).collect()
    row_counts = (
        spark.read.parquet(f"{small_tables}/{name}.parquet").count()
        for name in ("documents", "pages")
    )
    assert Counter(row.doc_id is None for row in results) == dict(
        zip((False, True), row_counts)
    )
    assert (
        np.mean([row.language == row.declared for row in results if row.doc_id is None])
        > 0.95
    )
