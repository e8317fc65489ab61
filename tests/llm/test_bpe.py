"""Tests that BPE encoding matches tiktoken and round-trips losslessly."""

import os
import unicodedata
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from changequay.llm import bpe, queries
from changequay.llm.pieces import SPLIT_PATTERN, pretokenize
from tests.helpers import bag, make_df
from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_prose,
    with_colliding_columns,
)

RANK_FILES = ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]


@cache
def tokenizers(file_name=RANK_FILES[0]):
    return bpe.Vocabulary.read(
        Path(os.environ["TOKENIZER_DIR"], file_name)
    ), brute_force.load_tokenizer(file_name)


def assert_encodes_like_tiktoken(texts, file_name=RANK_FILES[0]):
    vocabulary, reference = tokenizers(file_name)
    actual = bpe.encode_shard(vocabulary, pa.array(texts, pa.string())).to_pylist()
    assert [
        text
        for text, ids in zip(texts, actual, strict=True)
        if ids != reference.encode_ordinary(text)
    ] == []


@pytest.mark.parametrize("file_name", RANK_FILES)
def test_repeats_contractions_and_whitespace_match_tiktoken(file_name):
    repeats = [
        unit * n
        for unit in ("a", " ", "\n", "=", "0", "ab", "é", ".", "\u00a0")
        for n in (*range(1, 20), 333)
    ]
    edge_cases = [
        "it's I'LL we've 'd",
        "a  b \n c\t\n",
        "<|endoftext|>",
        "日本語のテキスト",
        "x \u2003y\u2003 z",
        "",
    ]
    assert_encodes_like_tiktoken(
        [*repeats, *edge_cases, generate_prose(1, 500, "de")], file_name
    )


def test_assigned_unicode_characters_match_tiktoken():
    characters = [
        chr(codepoint)
        for codepoint in range(0x20000)
        if unicodedata.category(chr(codepoint)) not in ("Cn", "Cs")
    ]
    assert_encodes_like_tiktoken(
        [f"a{character}'s {character}\n\n{character}" for character in characters]
    )


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.text() | st.text(" \n'sate1.é"), min_size=1, max_size=8))
def test_arbitrary_text_matches_tiktoken(texts):
    assert_encodes_like_tiktoken(texts)


@settings(deadline=None, derandomize=True, database=None, max_examples=500)
@given(st.lists(st.text("  \n'''stdmrevla1.é\u2003")))
def test_standard_pretokenizer_matches_regex(texts):
    actual, expected = (
        pretokenize(pa.array(texts, pa.string()), pattern)
        for pattern in (SPLIT_PATTERN, f"({SPLIT_PATTERN})")
    )
    assert (
        actual[0].cast(pa.string()) == expected[0]
        and actual[1].tolist() == expected[1].tolist()
    )


def test_multi_megabyte_word_round_trips():
    vocabulary = tokenizers()[0]
    text = "a" * 1_000_001 + "ab" * 500_000
    assert bpe.decode_lists(
        vocabulary, bpe.encode_shard(vocabulary, pa.array([text]))
    ).to_pylist() == [text.encode()]


def test_edge_case_and_duplicate_rows_round_trip(spark):
    vocabulary, reference = tokenizers()
    docs = with_colliding_columns(
        make_docs_df(spark, EDGE_CASE_TEXTS), "token_ids", "decoded"
    )
    docs = docs.union(docs)
    expected = bag(
        (text, str(reference.encode_ordinary(text or "")), (text or "").encode())
        for text in EDGE_CASE_TEXTS * 2
    )
    for result in (
        bpe.decode(bpe.encode(docs, vocabulary), vocabulary),
        bpe.encode_and_decode(docs, vocabulary),
    ):
        assert (
            bag(result.selectExpr("text", "string(token_ids)", "decoded")) == expected
        )
    assert bpe.encode_and_decode(make_docs_df(spark, []), vocabulary).collect() == []


def test_invalid_token_ids_decode_to_null(spark):
    id_lists = [[64, 65], None, [], [64, None], [-1], [50_256], [127]]
    decoded = bpe.decode(
        make_df(spark, list(enumerate(id_lists)), "n int, token_ids array<long>"),
        tokenizers()[0],
    )
    assert [row.decoded for row in decoded.orderBy("n").collect()] == [
        b"ab",
        None,
        b"",
        None,
        None,
        None,
        b"\xc3",
    ]


def test_sample_document_digests_match_tiktoken(spark, small_tables):
    def compute_digests(doc):
        ids = tokenizers()[1].encode_ordinary(doc.text)
        return (
            doc.doc_id,
            len(ids),
            brute_force.sha256(" ".join(map(str, ids))),
            brute_force.sha256(doc.text),
        )

    docs = spark.read.parquet(f"{small_tables}/documents.parquet").collect()
    assert bag(queries.tokenize_documents(spark, small_tables)) == bag(
        map(compute_digests, docs)
    )
