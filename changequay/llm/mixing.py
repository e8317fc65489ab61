"""Mix sources to target weights by sampling fixed-size blocks of words.

Blocks are allocated to sources by the Sainte-Laguë method, and each source's blocks are allocated to its
shards in the same way. Each shard then fills its integer quota independently: its documents are concatenated
in seeded random order, repeating as needed, and blocks are taken from the start. Large sources are split
into many shards, and allocation operates on only one row per source or shard.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changequay.llm.apportionment import allocate_capped_shares, allocate_seats
from changequay.llm.batches import map_column
from changequay.llm.frames import pack_row, sanitize_text_column, unpack_row
from changequay.llm.words import Words
from changequay.operators.joins import Lookup
from changequay.workspace import materialize

MAX_SHARDS_PER_SOURCE = 65_536
_MIN_BLOCKS_PER_SOURCE = 500
_WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


@dataclass(frozen=True)
class MixOptions:
    """Size and sampling options for a mix.

    Attributes:
        scale: Word count of the mix, as a multiple of the total input word count.
        max_repeats: Maximum times a word can be sampled. A source's shortfall is redistributed to the others by weight.
        block_words: Block size in words. Reduced as needed to give each source 500 blocks.
        shard_docs: Target number of documents per shard, until a source reaches ``MAX_SHARDS_PER_SOURCE``.
        seed: Random seed for document sampling. The result does not depend on the partitioning.
    """

    scale: float = 1.0
    max_repeats: int = 2
    block_words: int = 1024
    shard_docs: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.scale < 0
            or min(self.max_repeats, self.block_words, self.shard_docs) < 1
        ):
            raise ValueError(f"out of range: {self}")


def plan_mix(
    docs: DataFrame, weights_df: DataFrame, options: MixOptions = MixOptions()
) -> DataFrame:
    """Compute how many words to sample from each document. The text is read once and is not shuffled.

    ``docs`` has ``doc_id``, ``source`` and ``text``, and ``weights_df`` has ``source`` and ``weight``. Returns
    ``doc_id``, ``source``, ``size`` in words, the source's ``source_size`` and ``target``, and ``taken``,
    the sampled word count including repeats. At most one document per shard is partially sampled.

    Null is a valid source. Multiple weights for a source are summed; sources with a missing, null or
    non-positive weight are excluded. Null or empty text has size 0, and long text can span blocks. Duplicate rows
    and rows with a null ID count as separate documents. Other columns are ignored. Empty input gives empty output.
    """
    sizes_df = materialize(
        docs.select(
            "doc_id",
            *(value.alias(name) for name, value in _sampling_columns(options).items()),
        ),
        "sizes",
    )
    plan_df = _select_blocks(sizes_df, sizes_df, weights_df, options)
    return plan_df.select(
        "doc_id", "origin.source", "size", "source_size", "target", "taken"
    )


def mix_sources(
    docs: DataFrame, weights_df: DataFrame, options: MixOptions = MixOptions()
) -> DataFrame:
    """Build the mix described by ``plan_mix``, emitting a row each time it is sampled, with a 1-based ``copy`` index.

    If a shard's last block ends inside a document, the ``text`` of that copy is truncated there.
    """
    packed_df = pack_row(docs, **_sampling_columns(options))
    sampled_df = _select_blocks(
        packed_df, materialize(packed_df.drop("row"), "sizes"), weights_df, options
    ).filter("taken > 0")
    copies_df = sampled_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size"))))
    )
    text = F.col("row.text").cast("string")
    n_words = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    truncated_text = F.array_join(
        F.slice(F.split(text, _WORD_END), 1, n_words.cast("int")), ""
    )
    return unpack_row(
        copies_df,
        text=F.when(n_words >= F.col("size"), text).otherwise(truncated_text),
        copy=F.col("copy"),
    )


def _source_join_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source"))


def _sampling_columns(options: MixOptions) -> dict[str, Column]:
    word_count = map_column(
        lambda texts: pa.array(Words.of(texts).counts()), "long", sanitize_text_column()
    )
    return {
        "origin": _source_join_key(),
        "size": word_count,
        "draw": F.xxhash64(F.lit(options.seed), "doc_id", "text"),
    }


def _compute_source_quotas(
    sizes_df: DataFrame, weights_df: DataFrame, options: MixOptions
) -> DataFrame:
    """Compute ``source_size``, ``target``, ``n_shards`` and ``n_blocks`` per ``origin``, plus the shared ``block_words``."""
    n_shards = F.least(
        F.ceil(F.count("*") / options.shard_docs), F.lit(MAX_SHARDS_PER_SOURCE)
    )
    sources_df = (
        sizes_df.groupBy("origin")
        .agg(F.sum("size").alias("source_size"), n_shards.alias("n_shards"))
        .join(
            weights_df.groupBy(_source_join_key().alias("origin")).agg(
                F.sum("weight").alias("weight")
            ),
            "origin",
            "left",
        )
        .withColumn(
            "weight",
            F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0)),
        )
        .withColumn("cap", F.col("source_size") * options.max_repeats)
    )
    global_window = Window.partitionBy()
    target = F.col("target")
    sources_df = allocate_capped_shares(
        sources_df, options.scale * F.sum("source_size").over(global_window)
    )
    max_block_words = F.floor(
        F.min(F.when(target > 0, target)).over(global_window) / _MIN_BLOCKS_PER_SOURCE
    )
    sources_df = (
        sources_df.withColumnRenamed("share", "target")
        .withColumn(
            "block_words",
            F.greatest(F.least(max_block_words, F.lit(options.block_words)), F.lit(1)),
        )
        .withColumn(
            "all_blocks",
            F.floor(F.sum(target).over(global_window) / F.col("block_words") + 0.5),
        )
    )
    quotas_df = allocate_seats(sources_df, [], "origin", "target", "all_blocks")
    return quotas_df.select(
        "origin",
        "source_size",
        "target",
        "n_shards",
        "block_words",
        F.col("seats").alias("n_blocks"),
    )


def _select_blocks(
    docs: DataFrame, sizes_df: DataFrame, weights_df: DataFrame, options: MixOptions
) -> DataFrame:
    """Add ``taken`` and the source quota columns to ``docs``. ``sizes_df`` holds its materialized sampling columns."""
    source_quotas = Lookup.of(_compute_source_quotas(sizes_df, weights_df, options))

    def assign_shards(df: DataFrame) -> DataFrame:
        return source_quotas.join_to(df, "origin", "left").withColumn(
            "shard", F.pmod("draw", "n_shards")
        )

    shards_df = (
        assign_shards(sizes_df)
        .groupBy("origin", "shard", "n_blocks")
        .agg(F.sum("size").alias("shard_size"))
    )
    quotas_df = materialize(
        allocate_seats(shards_df, ["origin"], "shard", "shard_size", "n_blocks").drop(
            "n_blocks"
        ),
        "quotas",
    )

    size = F.col("size")
    shard_size = F.greatest("shard_size", F.lit(1))
    preceding_window = (
        Window.partitionBy("origin", "shard")
        .orderBy("draw", "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    word_quota = F.least(
        F.col("seats") * F.col("block_words"), shard_size * options.max_repeats
    )
    remaining_words = word_quota % shard_size - F.zeroifnull(
        F.sum(size).over(preceding_window)
    )
    sampled_words = F.call_function("div", word_quota, shard_size) * size + F.least(
        F.greatest(remaining_words, F.lit(0)), size
    )
    return (
        assign_shards(docs)
        .join(quotas_df, ["origin", "shard"], "left")
        .withColumn("taken", sampled_words)
    )
