"""Pair each document with the next one in id order, without a single-partition sort of the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changequay.functions.columns import literal
from changequay.llm.frames import sanitize_text_column

MAX_RANGES = 65_536
_RANGES_PER_PARTITION = 8
_SAMPLES_PER_RANGE = 4


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and the ``next_text`` by ascending id, wrapping around from last to first.

    The corpus is range-partitioned on sampled ids, and the first document of each range is replicated to the
    previous range, so texts are shuffled only once. Ties on id are broken by text. A row with a null id is never
    another row's successor, and its next text is empty. Null texts become empty strings.
    """
    df = docs.select(F.col("doc_id").cast("long"), sanitize_text_column())
    boundaries = _sample_range_boundaries(df.select("doc_id").dropna())
    range_starts = literal(boundaries, "array<long>")
    doc_id = F.col("doc_id")
    range_id = F.col("own")

    df = df.withColumn("own", F.lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        df = df.withColumn(
            "own",
            F.when(
                F.get(range_starts, range_id + 2**bit) <= doc_id, range_id + 2**bit
            ).otherwise(range_id),
        )
    target_ranges = (
        F.when(doc_id.isNull(), F.array(-1 - F.pmod(F.hash("text"), F.lit(MAX_RANGES))))
        .when(
            F.get(range_starts, range_id) == doc_id,
            F.array(range_id, F.pmod(range_id - 1, F.lit(len(boundaries)))),
        )
        .otherwise(F.array(range_id))
    )
    exploded = df.select(
        "doc_id", "text", F.posexplode(target_ranges).alias("visit", "range")
    )
    next_text = F.lead("text").over(
        Window.partitionBy("range").orderBy("visit", "doc_id", "text")
    )
    paired = exploded.withColumn(
        "next_text", F.when(doc_id.isNull(), "").otherwise(next_text)
    )
    return paired.filter("visit = 0").select("doc_id", "text", "next_text")


def _sample_range_boundaries(ids: DataFrame) -> list[int]:
    """Return sorted range boundaries: the minimum id plus up to roughly ``MAX_RANGES`` sampled ids."""
    n_ids, min_id = ids.agg(F.count("*"), F.min("doc_id")).first()
    if not n_ids:
        return [0]
    n_ranges = min(
        _RANGES_PER_PARTITION
        * int(ids.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        MAX_RANGES,
    )
    sample = ids.sample(
        min(1.0, n_ranges * _SAMPLES_PER_RANGE / n_ids), seed=0
    ).collect()
    return sorted({min_id, *sorted(row.doc_id for row in sample)[::_SAMPLES_PER_RANGE]})
