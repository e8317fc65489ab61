"""Pre-tokenization: split texts into the pieces that byte-pair encoding processes independently."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from changequay.llm.batches import sizes_to_offsets, run_start_mask, slice_batches
from changequay.llm.words import SPACE, classify_characters, flatten_bytes

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_CHAR_CLASS_PATTERN = regex.compile(r"(\s)|(\p{L})|(\p{N})|(.)")
_WHITESPACE = 1


def pretokenize(texts: pa.Array, pattern: str) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened matches of ``pattern`` in all texts, and each text's offsets into them.

    ``SPLIT_PATTERN`` uses a vectorized implementation that is many times faster than regex matching.
    """
    if pattern != SPLIT_PATTERN:
        pieces = [
            [match[0] for match in regex.finditer(pattern, text) if match[0]]
            for text in texts.to_pylist()
        ]
        return pa.array(pieces, pa.list_(pa.string())).flatten(), sizes_to_offsets(
            [len(text_pieces) for text_pieces in pieces]
        )
    data, text_offsets = flatten_bytes(texts)
    is_start = np.append(data & 0xC0 != 0x80, True)
    batches = slice_batches([pa.record_batch({"text": texts})])
    is_start[is_start] = np.concatenate(
        [*(_piece_start_mask(batch["text"]) for batch in batches), [True]]
    )
    piece_offsets = np.flatnonzero(is_start)
    pieces = pa.Array.from_buffers(
        pa.large_binary(),
        len(piece_offsets) - 1,
        [None, *map(pa.py_buffer, (piece_offsets, data))],
    )
    return pieces, np.searchsorted(piece_offsets, text_offsets)


def _piece_start_mask(texts: pa.Array) -> np.ndarray:
    """Return a boolean mask of the characters that start a ``SPLIT_PATTERN`` match."""
    code_points, classes = classify_characters(
        texts, lambda character: _CHAR_CLASS_PATTERN.match(character).lastindex
    )
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[sizes_to_offsets(pc.utf8_length(texts))] = True
    is_piece_start = is_text_start | np.append(run_start_mask(classes), True)

    # Split off the last whitespace character before non-whitespace. If it is a space, it prefixes the next piece.
    is_last_whitespace = (
        (classes[:-1] == _WHITESPACE)
        & (classes[1:] != _WHITESPACE)
        & ~is_text_start[1:-1]
    )
    is_piece_start[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == SPACE))
    is_piece_start[:-2] |= is_last_whitespace

    apostrophes = np.flatnonzero(is_piece_start[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_piece_start[matches + 1], is_piece_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    return is_piece_start[:-1]
