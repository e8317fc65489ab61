"""Tests for Merkle trees (checked against hashlib), paragraph diffs and pairing of adjacent documents."""

import random

import pytest

from changequay.llm.merkle import compare_versions, diff_paragraphs, with_merkle_tree
from changequay.llm.neighbours import with_next_text
from tests.helpers import bag, make_df
from tests.llm.brute_force import merkle_root, paragraph_similarity
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    make_docs_df,
    generate_prose,
    with_colliding_columns,
)


def test_root_hashes_and_similarity_for_edge_case_and_long_texts(spark):
    many_lines = "\n".join(map(str, range(50_000)))
    texts = [
        *EDGE_CASE_TEXTS,
        "\n",
        "one\n",
        generate_prose(1, 900),
        generate_prose(1, 400),
        many_lines,
        many_lines + "0",
    ]
    pairs = [*zip(texts, texts[1:]), *zip(texts, texts)]
    pairs_df = with_colliding_columns(
        make_df(spark, pairs, "text string, other string"),
        "row",
        "tree0",
        "fingerprint",
    )
    compared_df = compare_versions(pairs_df, ["other"])
    assert_no_python_udfs(compared_df)
    results = compared_df.collect()
    assert len(results) == len(pairs)
    for row in results:
        assert (row.fingerprint, row.other_fingerprint) == (
            merkle_root(row.text),
            merkle_root(row.other),
        )
        assert (row.fingerprint == row.other_fingerprint) == (
            (row.text or "") == (row.other or "")
        )
        assert (row.near_other, row.tree0) == (
            pytest.approx(paragraph_similarity(row.text, row.other)),
            "decoy",
        )
    assert compare_versions(pairs_df.limit(0), ["other"]).collect() == []


def test_diff_locates_edits_and_unedited_sections_keep_their_hashes(spark):
    lines = [f"paragraph {n}" for n in range(1, 201)]
    edited_lines = [*lines[:9], "new", *lines[9:149], *lines[150:]]
    before_df = with_merkle_tree(
        make_df(
            spark,
            [(1, "\n".join(lines)), (2, "same"), (3, "gone"), (None, "x")] * 2,
            DOCS_SCHEMA,
        )
    )
    after_df = with_merkle_tree(
        make_df(spark, [(1, "\n".join(edited_lines)), (2, "same")], DOCS_SCHEMA)
    )
    old_hashes, new_hashes = (
        set(df.filter("doc_id = 1").select("tree.sections.hash").first()[0])
        for df in (before_df, after_df)
    )
    assert len(old_hashes) > 15 and len(old_hashes - new_hashes) <= 3
    diff_df = diff_paragraphs(before_df, after_df).select(
        "doc_id", "change", "paragraph"
    )
    assert bag(diff_df) == bag(
        [(1, "added", 10), (1, "removed", 150), (3, "removed", 1)]
    )


@pytest.mark.parametrize("n_docs", [0, 1, 3_000])
def test_pairs_each_document_with_next_across_partition_boundaries(spark, n_docs):
    rng = random.Random(n_docs)
    docs = [
        (rng.choice([rng.randrange(-(2**63), 2**63), rng.randrange(500)]), str(n % 700))
        for n in range(n_docs)
    ]
    sorted_docs = sorted(docs)
    expected = [
        (*doc, next_doc[1])
        for doc, next_doc in zip(sorted_docs, sorted_docs[1:] + sorted_docs[:1])
    ]
    paired_df = with_next_text(
        make_df(spark, [*docs, (None, None), (None, "x")], DOCS_SCHEMA)
    )
    assert bag(paired_df) == bag([*expected, (None, "", ""), (None, "x", "")])
    assert with_next_text(make_docs_df(spark, [])).collect() == []
