"""Tests for the corpus pipeline: each stage on targeted synthetic cases, and end to end on the sample documents."""

import pytest

import corpus_pipeline
from changequay.workspace import materialize
from tests.helpers import make_df
from tests.llm import brute_force
from tests.llm.texts import replace_random_words, generate_prose, with_colliding_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
COLLIDING_COLUMNS = [
    "row",
    "kept",
    "language",
    "n_words",
    "copy",
    "size",
    "decoded",
    "a.b",
]


def test_each_stage_handles_its_cases_and_preserves_clean_documents(spark):
    passage = generate_prose(100, 55)
    texts = {n: generate_prose(n, 150, ["en", "de"][n % 2]) for n in range(30)} | {
        30: generate_prose(30, 60_000)
    }
    texts |= {
        40: None,
        42: "",
        44: "1 2 3",
        50: texts[0],
        52: replace_random_words(texts[2], 0, 1),
    }
    texts |= {
        60: f"{generate_prose(60, 99)}\n{passage}",
        62: f"{passage}\n{generate_prose(62, 99)}",
        64: passage,
    }
    rows = [
        (n, text, ["en", "de"][n % 2], [None, "a", "b"][n % 3], len(text or ""))
        for n, text in texts.items()
    ]
    docs_df = with_colliding_columns(
        make_df(
            spark,
            [*rows, rows[4], (None, generate_prose(70, 99), None, None, None)],
            DOCUMENTS_SCHEMA,
        ),
        *COLLIDING_COLUMNS,
    )

    input_dtypes, stage_outputs = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, ""), name)
        stage_outputs[name] = docs_df.collect()
        if name != "bpe":
            assert docs_df.dtypes == input_dtypes and {
                row[column]
                for row in stage_outputs[name]
                for column in COLLIDING_COLUMNS
            } == {"decoy"}

    ids_by_stage = [
        {None, *texts},
        *({row.doc_id for row in output} for output in stage_outputs.values()),
    ]
    assert [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:4])
    ] == [{40, 42, 44}, {50, 52}, {64}]
    assert len(stage_outputs["near_dedup"]) == len(ids_by_stage[2])
    changed_texts = {
        row.doc_id: row.text
        for row in stage_outputs["substring_dedup"]
        if row.text != texts.get(row.doc_id, row.text)
    }
    assert changed_texts == {62: generate_prose(62, 99)}
    word_counts = {
        name: sum(len(row.text.split()) for row in stage_outputs[name])
        for name in ("substring_dedup", "source_mix")
    }
    assert word_counts["source_mix"] == pytest.approx(
        1.5 * word_counts["substring_dedup"], rel=0.01
    )
    assert all(row.n_chars == len(row.text) for row in stage_outputs["source_mix"])
    encode = brute_force.load_tokenizer().encode_ordinary
    assert sorted(row.token_ids for row in stage_outputs["bpe"]) == sorted(
        encode(row.text) for row in stage_outputs["source_mix"]
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_tokenized_sample_documents_round_trip(spark, small_tables):
    tokenized = corpus_pipeline.run(spark, small_tables).collect()
    assert len(tokenized) > 200 and all(
        row.round_trips and row.n_tokens for row in tokenized
    )
