"""Tests that apportionment matches a sequential reference implementation and source mixes meet their targets."""

import random
from collections import Counter

import pytest

from changequay.llm import queries
from changequay.llm.apportionment import allocate_seats
from changequay.llm.mixing import MixOptions, mix_sources, plan_mix
from tests.helpers import bag, make_df
from tests.llm import brute_force
from tests.llm.texts import EDGE_CASE_TEXTS, generate_prose, with_colliding_columns

SOURCE_DOCS_SCHEMA = "doc_id long, source string, text string"
WEIGHTS = {
    "large": 1.0,
    "small": 9.0,
    "middle": 2.5,
    None: 1.0,
    "blank": 3.0,
    "unwanted": 0.0,
    "absent": 4.0,
}


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(3)
    sources = (
        ["large"] * 400
        + ["middle"] * 150
        + [None] * 90
        + ["small"] * 8
        + ["unwanted", "unlisted"] * 5
    )
    rows = [
        (n, source, generate_prose(n, rng.randrange(1, 300)))
        for n, source in enumerate(sources)
    ]
    edge_case_rows = [(None, "middle", text) for text in EDGE_CASE_TEXTS]
    return [
        *rows,
        *rows[:9],
        *edge_case_rows,
        (-1, "blank", None),
        (-2, "large", generate_prose(0, 30_000)),
    ]


@pytest.fixture(scope="module")
def weights(spark):
    return make_df(spark, list(WEIGHTS.items()), "source string, weight double")


def assert_meets_targets(plan, weights, options):
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in plan:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = brute_force.capped_targets(
        source_sizes, weights, options.scale, options.max_repeats
    )
    for row in plan:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= options.max_repeats * row.size
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.01, abs=1)


def test_allocates_seats_by_highest_quotient(spark):
    rng = random.Random(1)
    cases = [
        (
            {
                party: rng.choice([0, 1, 3, 9, rng.randrange(10_000)])
                for party in range(rng.randint(1, 12))
            },
            n_seats,
        )
        for n_seats in [*range(40), *rng.sample(range(400), 40)]
    ]
    rows = [
        (n, party, n_votes, n_seats)
        for n, (votes, n_seats) in enumerate(cases)
        for party, n_votes in votes.items()
    ]
    votes_df = make_df(spark, rows, "house int, party int, votes long, n long")
    allocated_df = allocate_seats(votes_df, ["house"], "party", "votes", "n")
    expected = [
        (n, *allocation)
        for n, case in enumerate(cases)
        for allocation in brute_force.apportion_sequentially(*case).items()
    ]
    assert bag(allocated_df.select("house", "party", "seats")) == bag(expected)


@pytest.mark.parametrize(
    "options",
    [MixOptions(0.3, shard_docs=20), MixOptions(1.5), MixOptions(9, max_repeats=3)],
)
def test_each_source_meets_capped_target_within_tolerance(
    spark, docs, weights, options
):
    plan = plan_mix(
        make_df(spark, docs, SOURCE_DOCS_SCHEMA), weights, options
    ).collect()
    assert bag(row[:3] for row in plan) == bag(
        (*doc[:2], len(brute_force.words(doc[2]))) for doc in docs
    )
    assert_meets_targets(plan, WEIGHTS, options)


def test_mix_matches_plan_after_repartition_and_varies_with_seed(spark, docs, weights):
    docs_df = with_colliding_columns(
        make_df(spark, docs, SOURCE_DOCS_SCHEMA), "size", "row", "shard", "taken"
    )
    options = MixOptions(0.9)
    planned_word_counts = Counter()
    actual_word_counts = Counter()
    plan = plan_mix(docs_df, weights, options).collect()
    for row in plan:
        planned_word_counts[row.doc_id] += row.taken
    texts_by_id = {doc_id: text for doc_id, _, text in docs}
    for row in mix_sources(docs_df.repartition(5), weights, options).collect():
        actual_word_counts[row.doc_id] += len(brute_force.words(row.text))
        assert row.size == "decoy" and (
            row.doc_id is None or texts_by_id[row.doc_id].startswith(row.text)
        )
    assert actual_word_counts == +planned_word_counts
    assert bag(plan_mix(docs_df, weights, MixOptions(0.9, seed=1))) != bag(plan)


def test_handles_empty_table_and_empty_text(spark, weights):
    assert mix_sources(make_df(spark, [], SOURCE_DOCS_SCHEMA), weights).collect() == []
    assert plan_mix(
        make_df(spark, [(1, "large", "")], SOURCE_DOCS_SCHEMA), weights
    ).collect() == [(1, "large", 0, 0, 0.0, 0)]


def test_training_mix_meets_targets_on_sample_documents(spark, small_tables):
    plan = queries.plan_training_mix(spark, small_tables).collect()
    source_weights = {
        source: (5, 2, 1)[n % 3]
        for n, source in enumerate(sorted({row.source for row in plan}))
    }
    assert_meets_targets(plan, source_weights, queries.TRAINING_MIX)
