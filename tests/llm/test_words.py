"""Tests for word splitting and hashing, checked against a plain Python reference."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from changequay.llm.batches import slice_batches
from changequay.llm.words import Words, rolling_hashes
from tests.llm import brute_force

TEXTS = st.lists(
    st.lists(st.sampled_from([*"ab \t\n\x00é\u00a0", "abababab"])).map("".join),
    max_size=6,
)


@settings(deadline=None, derandomize=True, database=None)
@given(TEXTS, st.integers(1, 4))
def test_rolling_hashes_are_equal_iff_ngrams_are_equal(texts, width):
    words = Words.of(pa.array(["cut off", *texts]).slice(1))
    starts, text_indices = words.windows(width)
    indexed_ngrams = [
        (n, ngram)
        for n, text in enumerate(texts)
        for ngram in brute_force.windows(brute_force.words(text), width)
    ]
    assert text_indices.tolist() == [n for n, _ in indexed_ngrams]
    hashes = rolling_hashes(words.hashes(), width)[starts].tolist()
    ngrams = [ngram for _, ngram in indexed_ngrams]
    assert len(set(hashes)) == len(set(ngrams)) == len(set(zip(hashes, ngrams)))


def test_letters_only_mode_ignores_case_and_punctuation():
    plain, punctuated = (
        Words.of(pa.array([text]), letters_only=True)
        for text in ("ça va bien", "«ÇA» va—BIEN!! 12")
    )
    assert plain.hashes().tolist() == punctuated.hashes().tolist()


def test_slice_batches_splits_on_row_boundaries():
    texts = ["a" * size for size in (0, 4, 4, 4, 50, 0, 1)]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})], n_bytes=8)
    ]
    assert slices == [texts[:3], texts[3:5], texts[5:]]
