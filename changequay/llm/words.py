"""Vectorised word tokenisation, and 64-bit hashing of words and word n-grams."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from changequay.llm.batches import sizes_to_offsets, offsets_to_parent_indices

SPACE = ord(" ")
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LETTER_OR_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else SPACE for byte in range(256)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the texts as UTF-8 bytes, which ``bytes.split`` splits on ASCII whitespace only."""
    return texts.cast(pa.large_binary()).to_pylist()


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and the offsets of each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def classify_characters(
    texts: pa.Array, classify: Callable[[str], int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and their classes. Each distinct character is classified once."""
    code_points = np.frombuffer(
        flatten_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    class_lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    class_lookup[code_points] = 1
    unique_code_points = np.flatnonzero(class_lookup)
    class_lookup[unique_code_points] = [
        classify(chr(code_point)) for code_point in unique_code_points
    ]
    return code_points, class_lookup[code_points]


def flatten_padded_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``flatten_bytes``, with a space at the start of each text and one more after the last."""
    data, offsets = flatten_bytes(texts)
    return np.insert(data, offsets, SPACE), offsets + np.arange(len(offsets))


def flatten_letter_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``flatten_padded_bytes``, but lowercased and with every non-letter replaced by a space."""
    data, offsets = flatten_padded_bytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM]", " ")
    )
    return np.frombuffer(data.tobytes().translate(_LETTER_OR_SPACE), np.uint8), offsets


@dataclass(frozen=True)
class Words:
    """Words stored as byte ranges of ``data``. Text ``i`` contains the words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, letters_only: bool = False) -> Words:
        """Split on ASCII whitespace or, with ``letters_only``, lowercase and split on non-letters."""
        data, text_offsets = (
            flatten_letter_bytes(texts) if letters_only else flatten_padded_bytes(texts)
        )
        is_space = (data == SPACE) | ((data >= ord("\t")) & (data <= ord("\r")))
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        starts = boundaries[::2].copy()
        return cls(
            data,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, text_offsets),
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or only its first ``prefix_bytes`` bytes. Words are read in 8-byte chunks."""
        lengths = (
            self.lengths
            if prefix_bytes is None
            else np.minimum(self.lengths, prefix_bytes)
        )
        uint64_view = np.ndarray(
            len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=(1,)
        )

        def hash_chunks(starts: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
            return mix64(
                (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(n_remaining, 8)])
                + n_remaining.view(np.uint64) * GOLDEN_GAMMA
            )

        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        chunk_offsets = sizes_to_offsets((lengths[long_words] - 1) // 8)
        word_indices = offsets_to_parent_indices(chunk_offsets)
        byte_offsets = 8 * (
            np.arange(len(word_indices)) - chunk_offsets[word_indices] + 1
        )
        tail_hashes = hash_chunks(
            self.starts[long_words][word_indices] + byte_offsets,
            lengths[long_words][word_indices] - byte_offsets,
        )
        hashes[long_words] += np.add.reduceat(tail_hashes, chunk_offsets[:-1])
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and text index of every sliding window of ``width`` words within a text."""
        window_offsets = sizes_to_offsets(np.maximum(self.counts() - width + 1, 0))
        text_indices = offsets_to_parent_indices(window_offsets)
        return (
            np.arange(len(text_indices)) + (self.bounds - window_offsets)[text_indices],
            text_indices,
        )


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive values along the first axis."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for step in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += hashes[step : step + n_windows]
    return mix64(combined)


def is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return whether each value is in ``value_set``, using a hash table."""
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def index_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``value_set``, or ``len(value_set)`` if it is not found."""
    return (
        pc.index_in(pa.array(values), pa.array(value_set))
        .fill_null(len(value_set))
        .to_numpy()
    )
