"""Tests that relative Lempel-Ziv parsing matches a brute-force lookup of all word n-grams."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from changequay.execution import session_settings
from changequay.llm import queries
from changequay.llm.substrings import (
    PassageOptions,
    find_long_factors,
    remove_repeated_passages,
)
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

WORDS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=30)


def assert_dedup_matches_brute_force(spark, docs, options):
    results = remove_repeated_passages(
        make_df(spark, docs, DOCS_SCHEMA), options
    ).collect()
    actual = (
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            b" ".join(brute_force.words(row.text)).decode(),
        )
        for row in results
    )
    assert bag(actual) == bag(brute_force.unrepeated_words(docs, options.min_words))
    return results


@settings(deadline=None, derandomize=True, database=None, max_examples=500)
@given(WORDS, st.lists(WORDS, max_size=3), st.integers(1, 4))
def test_factors_cover_exactly_the_ngrams_found_in_reference_blocks(
    words, blocks, width
):
    reference_ngrams = {
        ngram for block in blocks for ngram in brute_force.windows(block, width)
    }
    starts = [
        start
        for start, ngram in enumerate(brute_force.windows(words, width))
        if ngram in reference_ngrams
    ]
    factors = find_long_factors(words, list(enumerate(blocks)), width)
    assert {n for start, end, _ in factors for n in range(start, end)} == {
        s + n for s in starts for n in range(width)
    }


def test_finds_match_spanning_factor_boundary():
    blocks = [(1, b"a b c d".split()), (2, b"c d e".split())]
    assert list(find_long_factors(b"a b c d e f".split(), blocks, 3)) == [
        (0, 4, 1),
        (2, 5, 2),
    ]


@pytest.mark.parametrize(
    ("width", "block_words", "batch_rows"), [(1, 2, 5), (6, 4, 1), (13, 128, 10_000)]
)
def test_deduplicates_highly_repetitive_texts_and_edge_cases(
    spark, width, block_words, batch_rows
):
    rng = random.Random(width)
    texts = [
        " ".join(rng.choices("ab", k=rng.randrange(80))) for _ in range(60)
    ] + EDGE_CASE_TEXTS * 2
    docs = [
        (rng.choice([None, -(2**63), 2**63 - 1, *range(-5, 40)]), text)
        for text in texts
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        assert_dedup_matches_brute_force(
            spark, docs + docs[:5], PassageOptions(width, block_words)
        )


def test_deduplicates_common_passage_and_long_near_duplicate(spark):
    passage = generate_prose(0, 70)
    long_text = generate_prose(1, 200_000)
    texts = [
        f"{generate_prose(10 + n, 30)} {passage if n % 3 else ''} {generate_prose(900 + n, 30)}"
        for n in range(300)
    ]
    texts += [long_text, replace_random_words(long_text, 2, 500)]
    for row in assert_dedup_matches_brute_force(
        spark, list(enumerate(texts)), PassageOptions(min_words=20)
    ):
        for start, end, source_id in row.factors[:3]:
            assert source_id < row.doc_id
            assert " ".join(texts[row.doc_id].split()[start:end]) in " ".join(
                texts[source_id].split()
            )


def test_preserves_remaining_whitespace_and_extra_columns(spark):
    colliding_columns = ["row", "id", "anchors", "blocks", "reference", "a.b"]
    docs_df = with_colliding_columns(
        make_docs_df(spark, ["x y z", "\tkeep\n\nx  y\nz and\r\nthis "]),
        *colliding_columns,
        "n_words",
    )
    first, second = (
        remove_repeated_passages(docs_df, PassageOptions(3)).orderBy("doc_id").collect()
    )
    assert (first.text, second.text, second.n_words) == (
        "x y z",
        "\tkeep\n\nand\r\nthis ",
        6,
    )
    assert {second[name] for name in colliding_columns} == {"decoy"}
    assert remove_repeated_passages(make_docs_df(spark, [])).collect() == []


def test_deduplicates_sample_documents_with_single_text_shuffle(
    spark, small_tables, capsys
):
    docs = (
        spark.read.parquet(f"{small_tables}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = (
        (*fields, brute_force.sha256(remaining_text))
        for *fields, remaining_text in brute_force.unrepeated_words(docs, 13)
    )
    result_df = queries.cut_repeated_passages(spark, small_tables)
    assert bag(result_df) == bag(expected)
    result_df.explain()
    assert (
        capsys.readouterr()
        .out.split("== Initial Plan ==")[0]
        .count("PushedFilters: [IsNotNull(doc_id)]")
        == 1
    )
