"""Word shingling, similarity sketches and exact Jaccard comparison."""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from changequay.llm.batches import (
    sizes_to_offsets,
    to_list_array,
    offsets_to_parent_indices,
    matrix_to_list_array,
    run_start_mask,
    to_struct_array,
)
from changequay.llm.words import GOLDEN_GAMMA, Words, as_bytes, mix64, rolling_hashes

PARITY_WORDS = 16

_EMPTY_SLOT = np.iinfo(np.uint64).max
_VALUE_BITS = np.uint64(44)


@dataclass(frozen=True)
class SimilarityOptions:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        shingle_words: Words per shingle. A shorter text forms a single shingle. Only ASCII letters are lowercased.
        min_percent: Minimum Jaccard similarity, in percent, for two shingle sets to match.
        band_size: Sketch coordinates per band. Larger bands produce fewer false-positive candidates.
        miss_rate: Maximum probability that a pair exactly at the threshold shares no band. Determines ``n_bands``.
    """

    shingle_words: int = 5
    min_percent: int = 80
    band_size: int = 5
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.band_size) < 1 or not (
            0 < self.min_percent <= 100 and 0 < self.miss_rate < 1
        ):
            raise ValueError(f"out of range: {self}")

    @property
    def n_bands(self) -> int:
        """The minimum number of bands that satisfies ``miss_rate``."""
        band_miss_prob = 1 - (self.min_percent / 100) ** self.band_size
        return (
            math.ceil(math.log(self.miss_rate, band_miss_prob)) if band_miss_prob else 1
        )


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, along with per-text offsets."""
    words = Words.of(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    window_hashes = rolling_hashes(word_hashes, width)
    shingles_per_text = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= width:
            shingles_per_text.append(np.sort(window_hashes[start : end - width + 1]))
        else:
            shingles_per_text.append(
                rolling_hashes(word_hashes[start:end], max(end - start, 1))
            )
    shingles = np.concatenate(shingles_per_text)
    text_indices = offsets_to_parent_indices(
        sizes_to_offsets([len(hashes) for hashes in shingles_per_text])
    )
    is_first_occurrence = run_start_mask(shingles, text_indices)
    return shingles[is_first_occurrence], sizes_to_offsets(
        np.bincount(text_indices[is_first_occurrence], minlength=len(shingles_per_text))
    )


def compute_similarity_sketches(
    elements: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Compute one sketch row of ``size`` coordinates per set.

    Two sketches match in a coordinate with probability equal to the sets' Jaccard similarity.

    Implements "Fast Similarity Sketching" (Dahlgaard, Knudsen and Thorup, 2017). Each round hashes every
    element to one bin, and a bin keeps the minimum value from its earliest round. After ``size`` rounds, each
    bin in turn receives all elements, so every coordinate is filled. A set exits early once its sketch is full
    (after one round for a large set). The fraction of matching coordinates obeys Chernoff bounds, as in MinHash.
    """
    sketches = np.full((len(offsets) - 1, size), _EMPTY_SLOT, np.uint64)
    set_indices = offsets_to_parent_indices(offsets)
    is_incomplete = np.diff(offsets) > 0
    for round_index, seed in enumerate(
        np.arange(1, 2 * size + 1, dtype=np.uint64) * GOLDEN_GAMMA
    ):
        if not len(elements):
            break
        hashes = mix64(elements + seed)
        bins = (
            (hashes % np.uint64(size)).view(np.int64)
            if round_index < size
            else round_index - size
        )
        values = (np.uint64(round_index) << _VALUE_BITS) | (
            hashes >> (np.uint64(64) - _VALUE_BITS)
        )
        np.minimum.at(sketches.ravel(), set_indices * size + bins, values)
        is_incomplete[is_incomplete] = (
            sketches[is_incomplete].max(axis=1) == _EMPTY_SLOT
        )
        is_active = is_incomplete[set_indices]
        elements = elements[is_active]
        set_indices = set_indices[is_active]
    return sketches


def band_texts(similarity: SimilarityOptions, texts: pa.Array) -> pa.StructArray:
    """Return each text's ``n_shingles``, a 128-bit ``digest`` of its shingle set, and its LSH band ``buckets``."""
    shingles, offsets = compute_shingle_sets(texts, similarity.shingle_words)
    sketches = compute_similarity_sketches(
        shingles, offsets, similarity.n_bands * similarity.band_size
    )
    band_hashes = rolling_hashes(
        mix64(sketches).reshape(-1, similarity.band_size).T, similarity.band_size
    )
    return to_struct_array(
        n_shingles=np.diff(offsets),
        digest=[
            hashlib.sha256(shingles[start:end]).digest()[:16]
            for start, end in pairwise(offsets)
        ],
        buckets=matrix_to_list_array(
            band_hashes.reshape(len(texts), -1).view(np.int64)
        ),
    )


def list_shingles(similarity: SimilarityOptions, texts: pa.Array) -> pa.StructArray:
    """Return each text's ``shingles`` and a ``parity`` bitmap in which every shingle flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    shingles, offsets = compute_shingle_sets(texts, similarity.shingle_words)
    parity = np.zeros((len(texts), PARITY_WORDS), np.uint64)
    parity_indices = offsets_to_parent_indices(offsets), (
        shingles % np.uint64(PARITY_WORDS)
    ).view(np.int64)
    np.bitwise_xor.at(
        parity, parity_indices, np.uint64(1) << (shingles >> np.uint64(58))
    )
    return to_struct_array(
        shingles=to_list_array(shingles.view(np.int64), offsets),
        parity=matrix_to_list_array(parity.view(np.int64)),
    )


def are_similar(
    similarity: SimilarityOptions, texts: pa.Array, others: pa.Array
) -> pa.Array:
    """Check whether each pair of texts meets the Jaccard threshold, using their full, unhashed shingle sets."""

    def build_shingle_set(text: bytes) -> set:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(similarity.shingle_words, len(words)))
                )
            )
        )

    results = []
    previous_other = None
    other_shingles = set()
    for text, other in zip(as_bytes(texts), as_bytes(others)):
        if other != previous_other:
            previous_other = other
            other_shingles = build_shingle_set(other)
        shingles = build_shingle_set(text)
        overlap = len(shingles & other_shingles)
        results.append(
            100 * overlap
            >= similarity.min_percent * (len(shingles) + len(other_shingles) - overlap)
            > 0
        )
    return pa.array(results, pa.bool_())
