"""Fingerprint documents with Merkle trees over paragraphs and sections, using only column expressions.

Each line of text is a paragraph, and its SHA-256 is a leaf. Sections use content-defined chunking: a section
ends at a blank paragraph or at one whose hash meets the boundary condition (one in eight). Inserting a paragraph
therefore changes only its own section. The root hashes the sections. Each level uses its own hash prefix for
domain separation, so text cannot be mistaken for an internal node.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changequay.functions.columns import let
from changequay.llm.frames import pack_row, sanitize_text_column, total, unpack_row
from changequay.workspace import materialize

_HASH_DIGITS = 64


def merkle_tree(text: Column) -> Column:
    """Build a struct of ``root``, ``sections`` and ``paragraphs`` for the full text, treating null as empty.

    Roots are equal if and only if the texts are equal. Each section has a ``hash``, the 1-based index of its
    ``first`` paragraph and a ``size``. Each paragraph has a ``hash`` and ``n_chars``. Runs in linear time.
    """

    def build_leaf(paragraph: Column) -> Column:
        return F.struct(
            _hash_node("paragraph", paragraph).alias("hash"),
            F.length(paragraph).alias("n_chars"),
        )

    def build_tree(paragraphs: Column, sections: Column) -> Column:
        root = _hash_node("root", F.array_join(sections["hash"], ""))
        return F.struct(
            root.alias("root"),
            sections.alias("sections"),
            paragraphs.alias("paragraphs"),
        )

    leaves = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), build_leaf)
    return let(
        leaves,
        lambda paragraphs: let(
            _build_sections(paragraphs),
            lambda sections: build_tree(paragraphs, sections),
        ),
    )


def with_merkle_tree(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add a ``tree`` column by computing ``merkle_tree`` independently per row. Empty input gives empty output."""
    return docs.withColumn("tree", merkle_tree(sanitize_text_column(text_col)))


def tree_similarity(left_tree: Column, right_tree: Column) -> Column:
    """Return the Dice coefficient (0 to 1) of two trees' distinct paragraphs, weighted by length.

    Equal roots short-circuit to 1. Blank paragraphs have zero weight.
    """

    def encode_leaves(tree: Column) -> Column:
        # Encode as strings because Spark intersects strings by hashing but compares structs pairwise.
        return F.array_distinct(
            F.transform(
                tree["paragraphs"], lambda leaf: F.concat(leaf["hash"], leaf["n_chars"])
            )
        )

    def sum_lengths(encoded_leaves: Column) -> Column:
        return total(
            F.transform(
                encoded_leaves,
                lambda leaf: F.substr(leaf, F.lit(_HASH_DIGITS + 1)).cast("long"),
            )
        )

    def compute_dice(left: Column, right: Column) -> Column:
        return F.zeroifnull(
            F.try_divide(
                2 * sum_lengths(F.array_intersect(left, right)),
                sum_lengths(left) + sum_lengths(right),
            )
        )

    similarity = let(
        encode_leaves(left_tree),
        lambda left: let(
            encode_leaves(right_tree), lambda right: compute_dice(left, right)
        ),
    )
    return F.when(left_tree["root"] == right_tree["root"], 1.0).otherwise(similarity)


def compare_versions(
    docs: DataFrame, version_cols: Sequence[str], text_col: str = "text"
) -> DataFrame:
    """Add the root hash of ``text_col`` as ``fingerprint``, plus ``<name>_fingerprint`` and ``near_<name>`` per version.

    ``version_cols`` lists other text columns, and ``near_<name>`` is their ``tree_similarity`` to ``text_col``.
    Null text is treated as empty. Rows are processed independently, so duplicates get the same result.
    Empty input gives empty output.
    """
    trees_df = pack_row(
        docs,
        **{
            f"tree{i}": merkle_tree(sanitize_text_column(name))
            for i, name in enumerate([text_col, *version_cols])
        },
    )
    new_cols = {"fingerprint": F.col("tree0.root")}
    for i, name in enumerate(version_cols, 1):
        new_cols[f"{name}_fingerprint"] = F.col(f"tree{i}.root")
        new_cols[f"near_{name}"] = tree_similarity(F.col("tree0"), F.col(f"tree{i}"))
    return unpack_row(trees_df, **new_cols)


def diff_paragraphs(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Find the paragraphs added or removed between document versions. Both inputs need ``doc_id`` and ``tree``.

    Returns ``doc_id``, ``change`` (``removed`` or ``added``), and the 1-based ``section`` and ``paragraph``
    indices in that version. Only subtrees that differ are expanded. Moved paragraphs are not reported.
    If a document is missing from one input, all its paragraphs are reported. Rows with a null ID are
    skipped, and the output is deduplicated.
    """

    def tag_version(df: DataFrame, change_type: str) -> DataFrame:
        return df.filter(F.col("doc_id").isNotNull()).select(
            "doc_id", "tree.*", F.lit(change_type).alias("change")
        )

    def find_unmatched(nodes_df: DataFrame, key: str) -> DataFrame:
        matched_df = (
            nodes_df.groupBy("doc_id", key)
            .agg(F.count_distinct("change").alias("n"))
            .filter("n = 2")
        )
        return nodes_df.join(matched_df, ["doc_id", key], "anti")

    roots_df = materialize(
        find_unmatched(
            tag_version(before_df, "removed").union(tag_version(after_df, "added")),
            "root",
        ),
        "edited-trees",
    )
    subtrees = F.transform(
        "sections",
        lambda section: section.withField(
            "leaves", F.slice("paragraphs", section["first"], section["size"])["hash"]
        ),
    )
    sections_df = roots_df.select("doc_id", "change", F.posexplode(subtrees)).select(
        "doc_id", "change", "pos", "col.*"
    )
    leaves_df = (
        find_unmatched(sections_df, "hash")
        .select("*", F.posexplode("leaves").alias("offset", "leaf"))
        .drop("leaves")
    )
    position_cols = (F.col("pos") + 1).alias("section"), (
        F.col("first") + F.col("offset")
    ).alias("paragraph")
    return (
        find_unmatched(leaves_df, "leaf")
        .select("doc_id", "change", *position_cols)
        .distinct()
    )


def _hash_node(level: str, content: Column) -> Column:
    return F.sha2(F.concat(F.lit(f"{level}:"), content), 256)


def _build_sections(paragraphs: Column) -> Column:
    def mark_section_end(paragraph: Column, index: Column) -> Column:
        ends_section = (
            (paragraph["n_chars"] == 0)
            | (paragraph["hash"] < "2")
            | (index + 1 == F.size(paragraphs))
        )
        return F.when(ends_section, index + 1)

    def build_section(previous_end: Column, end: Column) -> Column:
        start, size = previous_end + 1, end - previous_end
        section_hash = _hash_node(
            "section", F.array_join(F.slice(paragraphs, start, size)["hash"], "")
        )
        return F.struct(
            section_hash.alias("hash"), start.alias("first"), size.alias("size")
        )

    def split_sections(ends: Column) -> Column:
        return F.transform(
            ends,
            lambda end, i: build_section(F.coalesce(F.get(ends, i - 1), F.lit(0)), end),
        )

    return let(
        F.filter(
            F.transform(paragraphs, mark_section_end), lambda end: end.isNotNull()
        ),
        split_sections,
    )
