"""Near-duplicate detection using similarity sketches, LSH banding, exact verification and connected components.

Grouping only needs connectivity, not every edge, so all-pairs comparison within an LSH bucket is avoided:

1. Documents with identical shingle sets are represented by the one with the smallest id.
2. Each bucket member is verified against the bucket's centre. This connects a cluster of near duplicates
   of any size with a linear number of comparisons.
3. If the non-centre members of a bucket still span several components, an exact similarity join finds every
   edge between those components, so bucket sizes are never capped.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changequay.llm.batches import map_column
from changequay.llm.frames import sanitize_text_column
from changequay.llm.sketching import (
    PARITY_WORDS,
    SimilarityOptions,
    are_similar,
    band_texts,
    list_shingles,
)
from changequay.operators.graphs import component_labels, connected_components
from changequay.operators.joins import Lookup, join_hot_keys
from changequay.workspace import materialize

_TILE_ROWS = 512


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityOptions = SimilarityOptions()
) -> DataFrame:
    """Assign each row of ``doc_id`` and ``text`` to a near-duplicate group.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``. ``component_id`` is the smallest id
    reachable through verified edges, and the document with that id is kept.

    Rows with a null id, a null text or no words are never matched and are kept. Rows sharing an id are treated
    as one document with several texts, and each still produces an output row. Texts are shingled without
    truncation. Other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text_column())
    sketch_schema = "n_shingles long, digest binary, buckets array<long>"
    sketch = map_column(partial(band_texts, similarity), sketch_schema, F.col("text"))
    sketches = materialize(
        texts.select("doc_id", sketch.alias("sketch")).select("doc_id", "sketch.*"),
        "sketches",
    )

    representatives, duplicate_edges = _split_exact_duplicates(
        sketches.filter("doc_id is not null and n_shingles > 0")
    )
    members = _get_bucket_members(representatives)
    candidates = Lookup.of(members.select("doc_id").distinct()).join_to(
        texts, "doc_id", "semi"
    )
    candidates = materialize(candidates.distinct(), "candidate-texts")

    non_centres = members.filter("doc_id != centre")
    labels = Lookup.of(
        component_labels(
            _verify_candidate_pairs(
                non_centres.select("doc_id", "centre"), candidates, similarity
            )
        )
    )
    edges = duplicate_edges.union(labels.table)
    unresolved = _find_unresolved_members(non_centres, labels)
    if not unresolved.table.isEmpty():
        pairs = _find_cross_component_pairs(
            unresolved.join_to(candidates, "doc_id"), similarity
        )
        edges = edges.union(_verify_candidate_pairs(pairs, candidates, similarity))

    components = connected_components(edges)
    component_lookup = Lookup.of(
        components.filter("node != least_node").select(
            F.col("node").alias("doc_id"), "least_node"
        )
    )
    return component_lookup.join_to(sketches, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("least_node", "doc_id").alias("component_id"),
        F.col("least_node").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityOptions = SimilarityOptions()
) -> DataFrame:
    """Return the rows kept by ``near_duplicate_groups`` with all their columns, deduplicated on id and text."""
    groups = near_duplicate_groups(docs, similarity).filter(F.col("doc_id").isNotNull())
    duplicate_ids = Lookup.of(
        groups.groupBy("doc_id", "kept").count().filter("not kept or count > 1")
    )
    deduplicated = duplicate_ids.join_to(docs, "doc_id", "anti")
    if not (repeated_kept_ids := duplicate_ids.table.filter("kept")).isEmpty():
        deduplicated = deduplicated.union(
            Lookup.of(repeated_kept_ids)
            .join_to(docs, "doc_id", "semi")
            .dropDuplicates(["doc_id", "text"])
        )
    return deduplicated


def _split_exact_duplicates(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the sketches of the lowest-id document per shingle set, and edges to it from its duplicates."""
    id_ranges = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    with_first_id = Lookup.of(id_ranges.filter("first < last").drop("last")).join_to(
        sketches, "digest", "left"
    )
    edges = with_first_id.filter("doc_id != first").select(
        F.col("doc_id").alias("node"), F.col("first").alias("other")
    )
    return with_first_id.filter("first is null or doc_id = first"), edges


def _get_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and the bucket's ``centre`` for buckets with more than one member.

    The centre is the member with the largest total bucket size. It tends to be the text the others were derived
    from, and to be the same across bands, which keeps the number of distinct candidate pairs low.
    """
    entries = sketches.select("doc_id", F.explode("buckets").alias("bucket"))
    members = (
        Lookup.of(entries.groupBy("bucket").count().filter("count > 1"))
        .join_to(entries, "bucket")
        .distinct()
    )
    total_bucket_size = F.sum("count").over(Window.partitionBy("doc_id"))
    members = materialize(
        members.select("bucket", "doc_id", total_bucket_size.alias("company")),
        "bucket-members",
    )
    centres = members.groupBy("bucket").agg(
        F.min(F.struct(-F.col("company"), "doc_id"))["doc_id"].alias("centre")
    )
    return Lookup.of(centres).join_to(members.drop("company"), "bucket")


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityOptions
) -> DataFrame:
    """Return the id ``pairs`` with similar texts, as ``node`` and ``other``. The second id may be a hot key."""
    pairs = pairs.toDF("doc_id", "other").filter("doc_id != other").distinct()
    with_left_text = materialize(pairs.join(texts, "doc_id"), "pairs")
    with_both_texts = join_hot_keys(
        with_left_text, texts.toDF("other", "other_text"), "other"
    )
    is_similar = map_column(
        partial(are_similar, similarity), "boolean", F.col("text"), F.col("other_text")
    )
    return with_both_texts.filter(is_similar).select(
        F.col("doc_id").alias("node"), "other"
    )


def _find_unresolved_members(non_centres: DataFrame, labels: Lookup) -> Lookup:
    """Return ``doc_id`` and component ``label`` of non-centre members in buckets where they span several components."""
    labelled = labels.join_to(
        non_centres.withColumn("node", F.col("doc_id")), "node", "left"
    )
    labelled = labelled.select(
        "bucket", "doc_id", F.coalesce("label", "doc_id").alias("label")
    )
    mixed_buckets = (
        labelled.groupBy("bucket")
        .agg((F.min("label") < F.max("label")).alias("is_mixed"))
        .filter("is_mixed")
    )
    return Lookup.of(
        Lookup.of(mixed_buckets)
        .join_to(labelled, "bucket")
        .select("doc_id", "label")
        .distinct()
    )


def _find_cross_component_pairs(
    docs: DataFrame, similarity: SimilarityOptions
) -> DataFrame:
    """Return candidate id pairs that include every similar pair of ``docs`` with different labels.

    Similar sets share one of their rarest shingles, which serves as the join key. For each shingle, pairs within
    the largest component are skipped, and the rest are partitioned into tiles and pruned by two exact upper
    bounds on the overlap.
    """
    prefixes = _select_prefix_shingles(docs, similarity)
    label_counts = prefixes.groupBy("shingle", "label").count()
    tile_grids = label_counts.groupBy("shingle").agg(
        F.max_by("label", "count").alias("largest"),
        F.ceil((F.sum("count") - F.max("count")) / _TILE_ROWS).alias("n_across"),
        F.ceil(F.sum("count") / _TILE_ROWS).alias("n_down"),
    )
    entries = Lookup.of(tile_grids.filter("n_across > 0")).join_to(prefixes, "shingle")

    def assign_tiles(
        df: DataFrame, alias: str, hash_axis: str, replicate_axis: str
    ) -> DataFrame:
        return df.select(
            "shingle",
            F.pmod(F.xxhash64("doc_id"), f"n_{hash_axis}").alias(hash_axis),
            F.explode(F.sequence(F.lit(0), F.col(f"n_{replicate_axis}") - 1)).alias(
                replicate_axis
            ),
            F.struct("doc_id", "label", "largest", "size", "n_left", "parity").alias(
                alias
            ),
        )

    a, b = F.col("a"), F.col("b")
    size_sum = a["size"] + b["size"]
    hamming_distance = sum(
        F.bit_count(a["parity"][i].bitwiseXOR(b["parity"][i]))
        for i in range(PARITY_WORDS)
    )
    return (
        assign_tiles(entries.filter("label != largest"), "a", "across", "down")
        .join(
            assign_tiles(entries, "b", "down", "across").hint("merge"),
            ["shingle", "across", "down"],
        )
        .filter((b["label"] == b["largest"]) | (b["label"] < a["label"]))
        .filter(
            _meets_similarity_threshold(
                F.least(a["n_left"], b["n_left"], (size_sum - hamming_distance) / 2),
                size_sum,
                similarity,
            )
        )
        .select(b["doc_id"], a["doc_id"])
    )


def _select_prefix_shingles(
    docs: DataFrame, similarity: SimilarityOptions
) -> DataFrame:
    """Select the shingles that could be a document's first match with a similar one from another component.

    With shingles sorted rarest first, ``n_left`` counts those from the current one onward, which bounds the overlap
    (prefix and positional filtering; Xiao, Wang, Lin and Yu, "Efficient Similarity Joins", 2008).
    """
    shingle_set = map_column(
        partial(list_shingles, similarity),
        "shingles array<long>, parity array<long>",
        F.col("text"),
    )
    shingled = materialize(
        docs.select(
            "doc_id",
            "label",
            F.xxhash64("text").alias("version"),
            shingle_set.alias("set"),
        ),
        "shingles",
    )
    postings = shingled.select(
        "doc_id", "version", "label", F.explode("set.shingles").alias("shingle")
    )
    spans_components = (F.min("label") < F.max("label")).alias("spans")
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("n"), spans_components)
        .filter("spans")
        .drop("spans")
    )

    sorted_shingles = (
        Lookup.of(shared_shingles)
        .join_to(postings, "shingle")
        .groupBy("doc_id", "version")
        .agg(
            F.sort_array(F.collect_list(F.struct("n", "shingle")))["shingle"].alias(
                "shared"
            )
        )
    )
    size = F.size("set.shingles").cast("long")
    n_remaining = F.size("shared") - F.col("place").cast("long")
    prefix_length = F.greatest(
        F.size("shared") - F.ceil(size * similarity.min_percent / 100) + 1, F.lit(0)
    )
    prefixes = (
        shingled.join(sorted_shingles.hint("merge"), ["doc_id", "version"])
        .select(
            "*",
            size.alias("size"),
            F.posexplode(F.slice("shared", 1, prefix_length)).alias("place", "shingle"),
        )
        .select(
            "shingle",
            "doc_id",
            "label",
            "size",
            n_remaining.alias("n_left"),
            "set.parity",
        )
    )
    prefixes = materialize(prefixes, "rarest-shingles")
    min_sizes = Lookup.of(
        prefixes.groupBy("shingle").agg(F.min("size").alias("smallest"))
    )
    can_meet_threshold = _meets_similarity_threshold(
        F.col("n_left"), F.col("size") + F.col("smallest"), similarity
    )
    return min_sizes.join_to(prefixes, "shingle").filter(can_meet_threshold)


def _meets_similarity_threshold(
    overlap: Column, size_sum: Column, similarity: SimilarityOptions
) -> Column:
    """Check the Jaccard threshold for two sets that share ``overlap`` shingles and whose sizes total ``size_sum``."""
    return 100 * overlap >= similarity.min_percent * (size_sum - overlap)
