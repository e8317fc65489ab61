"""Byte-level byte-pair encoding (BPE), vectorized over a whole shard of the corpus.

Each task pre-tokenizes a few megabytes of documents into pieces and concatenates the distinct ones into a
linked list of bytes. An inverted index maps each mergeable token pair to its positions. Merges are applied
in rank order, each at all its positions at once, and only the affected neighbors are reindexed. A piece's
encoding is independent of its context, so shards need no shuffle and no shared word list.
"""

from __future__ import annotations

import base64
import heapq
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changequay.functions.columns import column
from changequay.llm.batches import (
    BATCH_BYTES,
    sizes_to_offsets,
    to_list_array,
    map_column,
    run_start_mask,
    to_struct_array,
)
from changequay.llm.frames import sanitize_text_column
from changequay.llm.pieces import SPLIT_PATTERN, pretokenize
from changequay.llm.words import flatten_bytes

_NONE = -1
_PAIR_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens indexed by rank, in training order: each merged token ranks after its two components.

    ``pairs`` holds the sorted keys ``left * len(tokens) + right`` of all mergeable pairs, and ``merged`` holds
    the resulting token ids.
    """

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    pattern: str

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Read a rank file with one Base64 token and its rank per line. Executors do not need the file."""
        fields = Path(path).read_bytes().split()
        return cls.of(
            {
                base64.b64decode(token): int(rank)
                for token, rank in zip(fields[::2], fields[1::2])
            },
            pattern,
        )

    @classmethod
    def of(cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Build a vocabulary from ``ranks``, which must include all 256 single-byte tokens."""
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        vocab_size = max(tokens_by_rank) + 1
        merges = sorted(
            (ranks[token[:split]] * vocab_size + ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pairs, merged = np.array([*merges, (vocab_size * vocab_size, _NONE)]).T
        tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(vocab_size)], pa.binary()
        )
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        return cls(tokens, byte_ids, pairs.copy(), merged.astype(np.int32), pattern)

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or -1 if the pair cannot be merged."""
        pairs = left.astype(np.int64) * len(self.tokens) + right
        indices = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[indices] == pairs, self.merged[indices], _NONE)


def encode(df: DataFrame, vocabulary: Vocabulary, text_col: str = "text") -> DataFrame:
    """Add ``token_ids`` with the encoding of the full text, without special tokens.

    Null or empty text produces no tokens. Text longer than the shard size is not split across shards. Rows
    are encoded independently, so duplicate rows get identical ids and empty input produces empty output.
    """
    ids = map_column(
        partial(encode_shard, vocabulary),
        "array<int>",
        sanitize_text_column(text_col),
        n_bytes=BATCH_BYTES,
    )
    return df.withColumn("token_ids", ids)


def decode(
    df: DataFrame, vocabulary: Vocabulary, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Add ``decoded`` with the concatenated token bytes. A partial encoding may not decode to valid UTF-8.

    The result is null if the list is null or contains a null or out-of-vocabulary id.
    """
    decode_udf = F.arrow_udf(lambda ids: decode_lists(vocabulary, ids), "binary")
    return df.withColumn("decoded", decode_udf(column(token_ids_col)))


def encode_and_decode(
    df: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Combine ``encode`` and ``decode`` in one UDF to avoid sending the token ids back to Python."""

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encode_shard(vocabulary, texts)
        return to_struct_array(token_ids=ids, decoded=decode_lists(vocabulary, ids))

    result = map_column(
        round_trip,
        "token_ids array<int>, decoded binary",
        sanitize_text_column(text_col),
        n_bytes=BATCH_BYTES,
    )
    return df.withColumns({name: result[name] for name in ("token_ids", "decoded")})


def encode_shard(vocabulary: Vocabulary, texts: pa.Array) -> pa.ListArray:
    """Return the token ids of each text, encoding each distinct piece in the shard only once."""
    pieces, piece_offsets = pretokenize(texts, vocabulary.pattern)
    pieces = pieces.dictionary_encode()
    encoded = _MergeState(vocabulary, pieces.dictionary).run().take(pieces.indices)
    return to_list_array(encoded.values, encoded.offsets.to_numpy()[piece_offsets])


def decode_lists(vocabulary: Vocabulary, token_ids: pa.ListArray) -> pa.Array:
    """Decode each list of token ids to bytes."""
    ids = token_ids.flatten()
    is_in_range = pc.and_(
        pc.greater_equal(ids, 0), pc.less(ids, len(vocabulary.tokens))
    )
    tokens = vocabulary.tokens.take(pc.if_else(is_in_range, ids, None))
    joined = pc.binary_join(
        to_list_array(tokens, sizes_to_offsets(token_ids.value_lengths().fill_null(0))),
        b"",
    )
    return pc.if_else(token_ids.is_valid(), joined, None)


class _MergeState:
    """BPE merge state. Each piece is a doubly linked list of tokens, stored at the position of their first byte.

    ``due`` holds the rank of the pair starting at each position, and ``index`` maps ranks to positions.
    Entries invalidated by a neighboring merge stay in ``index`` and are skipped when checked against ``due``.
    """

    def __init__(self, vocabulary: Vocabulary, pieces: pa.Array) -> None:
        data, self.bounds = flatten_bytes(pieces)
        self.vocabulary = vocabulary
        self.tokens = vocabulary.byte_ids[data]
        self.after = np.arange(1, len(data) + 1, dtype=np.int32)
        self.before = self.after - 2
        self.after[self.bounds[1:] - 1] = self.before[self.bounds[:-1]] = _NONE
        self.due = np.full(len(data), _NONE, np.int32)
        self.index: dict[int, list[np.ndarray]] = {}
        self.ranks: list[int] = []

    def run(self) -> pa.ListArray:
        """Apply all merges and return the token ids of each piece."""
        pair_starts = np.flatnonzero(self.after != _NONE).astype(np.int32)
        for start in range(0, len(pair_starts), _PAIR_BATCH_SIZE):
            self._index_pairs(pair_starts[start : start + _PAIR_BATCH_SIZE])
        while self.ranks:
            rank = heapq.heappop(self.ranks)
            positions = np.concatenate(self.index.pop(rank))
            if len(positions := positions[self.due[positions] == rank]):
                self._merge(self._without_overlaps(positions), rank)
        remaining = np.flatnonzero(self.tokens != _NONE)
        return to_list_array(
            self.tokens[remaining], np.searchsorted(remaining, self.bounds)
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs. In a run of identical tokens, keep every other pair, starting from the left."""
        if not (self.due[self.after[positions]] == self.due[positions[0]]).any():
            return positions
        positions = np.sort(positions)
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self.after[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        right_positions = self.after[positions]
        next_positions = self.after[positions] = self.after[right_positions]
        self.tokens[positions] = rank
        self.tokens[right_positions] = self.due[right_positions] = self.due[
            positions
        ] = _NONE
        pair_starts = positions[next_positions != _NONE]
        self.before[self.after[pair_starts]] = pair_starts
        prev_positions = self.before[positions]
        prev_positions = prev_positions[prev_positions != _NONE]
        # Skip preceding tokens created by this merge, since they are already in pair_starts.
        self._index_pairs(
            np.concatenate(
                [pair_starts, prev_positions[self.tokens[prev_positions] != rank]]
            )
        )

    def _index_pairs(self, positions: np.ndarray) -> None:
        ranks = self.due[positions] = self.vocabulary.merge_of(
            self.tokens[positions], self.tokens[self.after[positions]]
        )
        mergeable = np.flatnonzero(ranks != _NONE)
        if not len(mergeable):
            return
        rank_order = mergeable[np.argsort(ranks[mergeable])]
        positions = positions[rank_order]
        ranks = ranks[rank_order]
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(ranks)).tolist(), len(ranks)]
        ):
            if (rank := int(ranks[start])) not in self.index:
                heapq.heappush(self.ranks, rank)
            self.index.setdefault(rank, []).append(positions[start:end])
