"""Cross-document substring deduplication using relative Lempel-Ziv parsing.

A document's reference consists of all documents with a smaller id, split into overlapping blocks. An index
over all blocks finds the candidate blocks for each document, and the document is then factored greedily
against their words (Kuruppu, Puglisi and Zobel, "Relative Lempel-Ziv Compression of Genomes", 2010).

The index has two levels to keep unique text cheap to process:

1. The *anchor* (minimizer) of a word window is the minimum hash of the shorter n-grams inside it. Equal windows
   have equal anchors, and adjacent windows usually share one. Only anchors are shuffled for the whole corpus.
2. A window whose anchor occurs in two documents is indexed by its own hash, which maps to one earlier block
   containing it. A document therefore gets at most one block per window, however often a passage recurs.

Both levels resolve duplicates within a batch slice locally and salt them, so no passage creates a hot key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from changequay.functions.columns import struct_of
from changequay.llm.batches import to_list_array, map_rows, run_start_mask
from changequay.llm.frames import sanitize_text_column, unpack_row
from changequay.llm.words import Words, as_bytes, is_in, rolling_hashes

Factor = tuple[int, int, int]
"""A match as (start word index, exclusive end word index, source document id)."""

_BUCKETS_PER_PARTITION = 4
_FACTORS_TYPE = pa.list_(
    pa.struct([("start", pa.int64()), ("end", pa.int64()), ("source_id", pa.int64())])
)
_RESULT_SCHEMA = "text string, n_words long, n_removed long, factors array<struct<start: long, end: long, source_id: long>>"


@dataclass(frozen=True)
class PassageOptions:
    """Options for detecting repeated passages.

    Attributes:
        min_words: Minimum length, in words, of a repeated passage to remove.
        block_words: Number of windows that start in each reference block. Does not affect which words are removed.
    """

    min_words: int = 50
    block_words: int = 128

    def __post_init__(self) -> None:
        if min(self.min_words, self.block_words) < 1:
            raise ValueError("min_words and block_words must be positive")

    @property
    def anchor_words(self) -> int:
        """Anchor n-gram length: long enough to be rare, short enough for many windows to share an anchor."""
        return max(1, 2 * self.min_words // 5)


def remove_repeated_passages(
    docs: DataFrame, options: PassageOptions = PassageOptions()
) -> DataFrame:
    """Remove from ``text`` every span of ``min_words`` words that occurs in a document with a smaller ``doc_id``.

    Spans are matched word for word against the original input. Adds ``n_words`` (before removal), ``n_removed``
    and the removed ``factors``, as word ranges with a ``source_id``. Factors may overlap and may cite any earlier
    document containing the span. Whitespace after a removed span is also removed; the rest is unchanged.

    All rows are returned, and empty input gives empty output. Null text becomes an empty string. Duplicates
    within a document are kept, rows with the same id are not compared with each other, and rows with a null id
    are never compared. Texts are parsed without truncation, using memory proportional to their length.
    """
    passthrough = struct_of(name for name in docs.columns if name.lower() != "text")
    rows = docs.select(
        F.col("doc_id").cast("long").alias("id"),
        sanitize_text_column(),
        passthrough.alias("row"),
    )
    # Every step below reads all of these columns and rows so that they reuse a single shuffle of the texts.
    corpus = (
        rows.filter("id is not null")
        .repartition("id")
        .withColumnRenamed("id", "doc_id")
    )

    def join_to_corpus(per_doc: DataFrame) -> DataFrame:
        return corpus.join(per_doc.hint("merge"), "doc_id", "left")

    matches = _find_matching_blocks(
        join_to_corpus(_find_shared_anchors(corpus, options)), options
    )
    # Without the count, Spark would optimise this branch separately and compute the matches twice.
    requests = matches.groupBy(F.col("source_id").alias("doc_id"), "block").count()
    requests_by_doc = requests.groupBy("doc_id").agg(
        F.collect_list(F.struct("block", "count")).alias("blocks")
    )
    blocks = map_rows(
        join_to_corpus(requests_by_doc),
        partial(_extract_blocks, options),
        "source_id long, block int, words binary",
    )
    references = (
        matches.join(blocks.hint("merge"), ["source_id", "block"])
        .groupBy("doc_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("source_id", "block", "words")), asc=False
            ).alias("reference")
        )
    )
    null_reference = F.lit(None).cast(references.schema["reference"].dataType)
    to_parse = join_to_corpus(references).union(
        rows.filter("id is null").withColumn("reference", null_reference)
    )
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    parsed = map_rows(
        to_parse,
        partial(_remove_factors, options),
        StructType([rows.schema["row"], *result_schema]),
    )
    return unpack_row(parsed, **{name: F.col(name) for name in result_schema.names})


def find_long_factors(
    words: Sequence[bytes], blocks: Sequence[tuple[int, list[bytes]]], min_words: int
) -> Iterator[Factor]:
    """Parse ``words`` greedily against reference ``blocks``, and yield the factors of at least ``min_words``.

    A plain greedy parse would resume where a factor ends and miss a match that straddles that boundary,
    so windows that start inside a factor and extend past it are checked first.
    """
    reference, source_ids, index = [], [], {}
    for source_id, block in blocks:
        index.update(
            zip(
                map(hash, zip(*(block[step:] for step in range(min_words)))),
                count(len(reference)),
            )
        )
        reference += [*block, None]
        source_ids += [source_id] * (len(block) + 1)

    start = 0
    while start + min_words <= len(words):
        end = start
        if (
            ref_start := index.get(hash(tuple(words[start : start + min_words])))
        ) is not None:
            while end < len(words) and words[end] == reference[ref_start + end - start]:
                end += 1
        if end - start >= min_words:
            yield start, end, source_ids[ref_start]
        start = max(start, end - min_words) + 1


def _build_index(
    docs: DataFrame, kernel: Callable[[pa.RecordBatch], dict], extra_ddl: str
) -> DataFrame:
    """Build index entries with ``kernel``, partitioned by a ``bucket`` derived from ``key`` and ``salt``.

    Each slice's entries are packed into one row of arrays per bucket, which halves the shuffle size.
    """
    n_buckets = _BUCKETS_PER_PARTITION * int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def pack_by_bucket(batch: pa.RecordBatch) -> dict:
        entries = kernel(batch)
        buckets = (entries["key"] + entries["salt"]) % n_buckets
        order = np.argsort(buckets, kind="stable")
        offsets = np.append(np.flatnonzero(run_start_mask(buckets[order])), len(order))
        arrays = {
            name: to_list_array(pa.array(values).take(order), offsets)
            for name, values in entries.items()
        }
        return {**arrays, "bucket": buckets[order[offsets[:-1]]]}

    entry_schema = StructType.fromDDL(f"key long, salt long, doc_id long, {extra_ddl}")
    schema = StructType(
        [StructField(field.name, ArrayType(field.dataType)) for field in entry_schema]
    ).add("bucket", "long")
    return (
        map_rows(docs, pack_by_bucket, schema)
        .repartition("bucket")
        .select("bucket", F.inline(F.arrays_zip(*entry_schema.names)))
    )


def _find_shared_anchors(corpus: DataFrame, options: PassageOptions) -> DataFrame:
    """Return the ``anchors`` of each ``doc_id`` that also occur in another document."""
    entries = _build_index(
        corpus, partial(_build_anchor_entries, options), "repeats boolean"
    )
    is_shared = F.col("repeats") | (
        F.count("*").over(Window.partitionBy("key", "salt", "bucket")) > 1
    )
    shared = entries.withColumn("is_shared", is_shared).filter("is_shared")
    return shared.groupBy("doc_id").agg(F.collect_set("key").alias("anchors"))


def _find_matching_blocks(
    docs_with_anchors: DataFrame, options: PassageOptions
) -> DataFrame:
    """Return the ``source_id`` and ``block`` of earlier blocks that together cover every repeated window of ``doc_id``."""
    entries = _build_index(
        docs_with_anchors,
        partial(_build_window_entries, options),
        "block int, nearby_id long",
    )
    key_window = (
        Window.partitionBy("key", "salt", "bucket")
        .orderBy("doc_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    has_local_match = F.col("nearby_id").isNotNull()
    matches = entries.select(
        "doc_id",
        F.when(has_local_match, F.col("nearby_id"))
        .otherwise(F.first("doc_id").over(key_window))
        .alias("source_id"),
        F.when(has_local_match, F.col("block"))
        .otherwise(F.first("block").over(key_window))
        .alias("block"),
    )
    return matches.filter("source_id < doc_id and block is not null").distinct()


def _compute_anchors(hashes: np.ndarray, options: PassageOptions) -> np.ndarray:
    """Compute the anchor of the window starting at each word, as a sliding minimum found by doubling."""
    min_hashes = rolling_hashes(hashes, options.anchor_words)
    n_covered = 1
    n_ngrams = options.min_words - options.anchor_words + 1
    while step := min(n_covered, n_ngrams - n_covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered += step
    return min_hashes.view(np.int64)


def _rank_docs_per_key(
    keys: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate (key, document) pairs and rank the documents within each key by id.

    Returns, in text order, each pair's index, its rank, and the index of the first-ranked pair for its key.
    """
    indices = np.flatnonzero(run_start_mask(keys, doc_ids))
    indices = indices[np.lexsort((doc_ids[indices], keys[indices]))]
    indices = indices[run_start_mask(keys[indices], doc_ids[indices])]
    group_starts = np.maximum.accumulate(
        np.arange(len(indices)) * run_start_mask(keys[indices])
    )
    order = np.argsort(indices)
    return indices[order], order - group_starts[order], indices[group_starts[order]]


def _build_anchor_entries(options: PassageOptions, batch: pa.RecordBatch) -> dict:
    """Build anchor index entries. ``repeats`` flags anchors shared by several documents in the slice."""
    words = Words.of(batch["text"])
    starts, row_indices = words.windows(options.min_words)
    anchors = _compute_anchors(words.hashes(), options)[starts]
    doc_ids = batch["doc_id"].to_numpy()[row_indices]
    indices, ranks, first_indices = _rank_docs_per_key(anchors, doc_ids)
    is_repeated = np.bincount(first_indices)[first_indices] > 1
    return {
        "key": anchors[indices],
        "salt": ranks,
        "doc_id": doc_ids[indices],
        "repeats": is_repeated,
    }


def _build_window_entries(options: PassageOptions, batch: pa.RecordBatch) -> dict:
    """Build index entries for windows with a shared anchor.

    ``block`` refers to the earliest document in the slice that contains the window. ``nearby_id`` is
    that document's id, or null in its own entry.
    """
    words = Words.of(batch["text"])
    hashes = words.hashes()
    starts, row_indices = words.windows(options.min_words)
    is_shared = is_in(
        _compute_anchors(hashes, options)[starts], batch["anchors"].flatten().to_numpy()
    )
    starts = starts[is_shared]
    row_indices = row_indices[is_shared]
    window_hashes = rolling_hashes(hashes, options.min_words).view(np.int64)[starts]
    doc_ids = batch["doc_id"].to_numpy()[row_indices]
    indices, ranks, first_indices = _rank_docs_per_key(window_hashes, doc_ids)
    blocks = (
        (starts - words.bounds[row_indices])[first_indices] // options.block_words
    ).astype(np.int32)
    # Consecutive windows that map a later document to the same source block need only one entry.
    is_needed = (ranks == 0) | run_start_mask(
        doc_ids[indices], doc_ids[first_indices], blocks
    )
    indices = indices[is_needed]
    ranks = ranks[is_needed]
    first_indices = first_indices[is_needed]
    return {
        "key": window_hashes[indices],
        "salt": ranks,
        "doc_id": doc_ids[indices],
        "block": blocks[is_needed],
        "nearby_id": pa.array(doc_ids[first_indices], mask=ranks == 0),
    }


def _extract_blocks(options: PassageOptions, batch: pa.RecordBatch) -> dict:
    """Extract the requested blocks. Each overlaps the next so that it fully contains every window starting in it."""
    batch = batch.select(["doc_id", "text", "blocks"]).filter(
        batch["blocks"].is_valid()
    )
    words = Words.of(batch["text"])
    row_indices = batch["blocks"].value_parent_indices().to_numpy()
    blocks = batch["blocks"].flatten().field("block").to_numpy()
    in_range = blocks * options.block_words < words.counts()[row_indices]
    row_indices = row_indices[in_range]
    blocks = blocks[in_range]
    first_words = words.bounds[row_indices] + blocks * options.block_words
    last_words = (
        np.minimum(
            first_words + options.block_words + options.min_words - 1,
            words.bounds[row_indices + 1],
        )
        - 1
    )
    byte_ranges = zip(
        words.starts[first_words], words.starts[last_words] + words.lengths[last_words]
    )
    texts = pa.array(
        [words.data[start:end].tobytes() for start, end in byte_ranges], pa.binary()
    )
    return {
        "source_id": batch["doc_id"].to_numpy()[row_indices],
        "block": blocks,
        "words": texts,
    }


def _remove_factors(options: PassageOptions, batch: pa.RecordBatch) -> dict:
    words = Words.of(batch["text"])
    texts = as_bytes(batch["text"])
    n_removed = np.zeros(len(texts), np.int64)
    factors = [[] for _ in texts]
    for i, reference in enumerate(batch["reference"].to_pylist()):
        if reference and texts[i].strip():
            blocks = [
                (block["source_id"], block["words"].split()) for block in reference
            ]
            factors[i] = list(
                find_long_factors(texts[i].split(), blocks, options.min_words)
            )
            starts = words.starts[words.bounds[i] : words.bounds[i + 1]]
            indent = len(texts[i]) - len(texts[i].lstrip())
            texts[i], n_removed[i] = _remove_covered_words(
                texts[i], starts - starts[0] + indent, factors[i]
            )
    return {
        "row": batch["row"],
        "text": pa.array(texts, pa.string()),
        "n_words": words.counts(),
        "n_removed": n_removed,
        "factors": pa.array(factors, _FACTORS_TYPE),
    }


def _remove_covered_words(
    text: bytes, word_starts: np.ndarray, factors: Sequence[Factor]
) -> tuple[bytes, int]:
    """Return ``text`` without the words covered by ``factors``, and the number of words removed."""
    offsets = np.append(word_starts, len(text))
    segments = []
    n_removed = 0
    next_word = 0
    next_byte = 0
    for start, end, _ in factors:
        segments.append(text[next_byte : offsets[start]])
        n_removed += end - max(start, next_word)
        next_word, next_byte = end, offsets[end]
    return b"".join([*segments, text[next_byte:]]), n_removed
