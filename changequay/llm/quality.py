"""Text quality filtering based on histogram distance from per-language baselines.

Two histograms are compared by Jensen-Shannon distance: character classes, which detect tables, all-caps text
and symbol noise, and the language's common words, which detect lists and keyword stuffing. The baselines are
per-language totals from the corpus itself. Short texts have more sampling noise, so the threshold widens as
texts get shorter, and below a minimum length a histogram is not evaluated.
"""

from __future__ import annotations

import math
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changequay.execution import collect_bounded
from changequay.functions.columns import column, let, literal
from changequay.llm.batches import (
    sizes_to_offsets,
    map_column,
    matrix_to_list_array,
    run_start_mask,
    slice_batches,
    to_struct_array,
)
from changequay.llm.frames import sanitize_text_column, total
from changequay.llm.words import (
    Words,
    as_bytes,
    classify_characters,
    index_in,
    is_in,
    rolling_hashes,
)
from changequay.operators.joins import Lookup
from changequay.workspace import materialize

CHAR_CLASSES = (
    "space",
    "symbol",
    "stop",
    "lower",
    "upper",
    "digit",
    "punctuation",
    "other",
)
_LISTED_CHARACTERS = {"space": " \t\n\v\f\r", "symbol": "#*$%&|<>", "stop": ".,"}
# Maps a Unicode category, or its first letter, to a character class.
_CATEGORIES = {
    "Lu": "upper",
    "L": "lower",
    "M": "lower",
    "N": "digit",
    "P": "punctuation",
}

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_REPEAT_WINDOW = 5
_SLICE_THRESHOLD_RATIO = 0.25


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a text must meet to be kept.

    Attributes:
        min_words: Minimum word count.
        max_repeat_percent: Maximum percentage of words covered by 5-grams that repeat within the text.
        max_char_distance, max_word_distance: Maximum distances for a very long text.
        chance_allowance: Extra tolerance, as a multiple of the divergence expected by chance at a text's length.
        min_judged_chars, min_judged_words: Minimum text lengths for each histogram to be evaluated.
        common_share: Minimum relative frequency for a word to count as common in a language.
        min_reference_words: A language with fewer words has no common words and falls back to the corpus-wide
            character class baseline.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_char_distance: float = 0.2
    max_word_distance: float = 0.3
    chance_allowance: float = 3.0
    min_judged_chars: int = 50
    min_judged_words: int = 50
    common_share: float = 0.003
    min_reference_words: int = 2000


def assess_quality(
    docs: DataFrame, language: str = "lang", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute counts, two distances and a ``kept`` flag for each row of ``doc_id``, ``text`` and ``language``.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of ``#*$%&|<>``),
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words``. ``base_failed``
    flags texts that are too short or too repetitive. ``char_distance`` and ``word_distance`` range from 0
    to 1, and are null when not evaluated. A row is ``kept`` if it passes every check; thresholds are inclusive.

    A null or empty text has no words and fails. Long texts are not truncated. Null is treated as a separate
    language. Duplicate rows are each counted, other columns are ignored, and empty input produces empty output.
    """
    df = docs.select(
        "doc_id",
        sanitize_text_column(),
        F.coalesce(column(language).cast("string"), F.lit("")).alias("language"),
    )
    profile_schema = ", ".join(
        [
            *(f"{name} long" for name in _COUNT_COLUMNS),
            "classes array<long>",
            "common array<long>",
        ]
    )
    profile = map_column(
        partial(_compute_text_profiles, _collect_frequent_words(df, rules)),
        profile_schema,
        df.text,
        df.language,
    )
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    profiles = df.select("doc_id", "language", profile.alias("profile")).select(
        "doc_id", "language", "profile.*"
    )
    profiles = materialize(
        profiles.withColumn("base_failed", base_failed), "text-profiles"
    )

    compared = _build_char_class_baselines(profiles, rules).join_to(
        profiles, "language", "left"
    )
    compared = _build_word_baselines(profiles, rules).join_to(
        compared, "language", "left"
    )
    n_chars = total(F.col("classes"))
    word_histogram = _append_other_bin(
        F.transform("common_places", lambda index: F.col("common")[index]), n_words
    )
    char_distance = F.when(
        n_chars >= rules.min_judged_chars,
        js_distance(F.col("classes"), F.col("usual_classes")),
    )
    word_distance = F.when(
        n_words >= rules.min_judged_words,
        js_distance(word_histogram, F.col("usual_words")),
    )
    compared = compared.withColumns(
        {"char_distance": char_distance, "word_distance": word_distance}
    )

    def is_within_threshold(
        distance_col: str, threshold: float, n_bins: Column, n_samples: Column
    ) -> Column:
        expected_divergence = F.try_divide(n_bins - 1, 8 * math.log(2) * n_samples)
        return F.coalesce(
            F.col(distance_col)
            <= F.sqrt(threshold**2 + rules.chance_allowance * expected_divergence),
            F.lit(True),
        )

    passes_checks = (
        ~F.col("base_failed")
        & is_within_threshold(
            "char_distance", rules.max_char_distance, F.size("classes"), n_chars
        )
        & is_within_threshold(
            "word_distance", rules.max_word_distance, F.size("usual_words"), n_words
        )
    )
    return compared.select(
        "doc_id",
        *_COUNT_COLUMNS,
        "base_failed",
        passes_checks.alias("kept"),
        "char_distance",
        "word_distance",
    )


def js_distance(counts: Column, other_counts: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance of two equal-length histograms; null if either is null or all 0."""

    def normalize(histogram: Column) -> Column:
        return let(
            histogram,
            lambda bins: let(
                total(bins), lambda n: F.transform(bins, lambda x: F.try_divide(x, n))
            ),
        )

    def divergence(p: Column, q: Column) -> Column:
        return (
            sum(
                F.when(prob == 0, 0.0).otherwise(prob * F.log2(2 * prob / (p + q)))
                for prob in (p, q)
            )
            / 2
        )

    return F.sqrt(
        F.abs(total(F.zip_with(normalize(counts), normalize(other_counts), divergence)))
    )


def _collect_frequent_words(
    df: DataFrame, rules: QualityRules
) -> dict[str, np.ndarray]:
    """Collect up to a few hundred word hashes per language, forming a superset of its common words.

    Each batch slice emits only words whose local frequency is at least a quarter of ``common_share``. This avoids
    shuffling the vocabulary, and a common word's emitted counts still reach three quarters of the threshold.
    """
    kernel = partial(_count_frequent_words, _SLICE_THRESHOLD_RATIO * rules.common_share)
    counts = df.select("text", "language").mapInArrow(
        kernel, "language string, word long, n long"
    )
    counts = materialize(
        counts.groupBy("language", "word").agg(F.sum("n").alias("n")), "frequent-words"
    )
    language_totals = counts.filter(
        F.col("word").isNull() & (F.col("n") >= rules.min_reference_words)
    )
    counts = Lookup.of(
        language_totals.select("language", F.col("n").alias("size"))
    ).join_to(counts.dropna(), "language")
    frequent = counts.filter(
        F.col("n") >= (1 - _SLICE_THRESHOLD_RATIO) * rules.common_share * F.col("size")
    )
    by_language = defaultdict(list)
    for language, word in sorted(
        collect_bounded(frequent.select("language", "word"), "common words")
    ):
        by_language[language].append(word)
    return {
        language: np.array(words).view(np.uint64)
        for language, words in by_language.items()
    }


def _build_word_baselines(profiles: DataFrame, rules: QualityRules) -> Lookup:
    """Build each language's baseline word histogram, ``usual_words``, from exact counts.

    ``common_places`` holds the indices of the common words within the language's frequent words.
    """
    counts = (
        profiles.select(
            "language", "n_words", F.posexplode("common").alias("place", "n")
        )
        .groupBy("language", "place")
        .agg(F.sum("n").alias("n"), F.sum("n_words").alias("size"))
        .filter((F.col("n") > 0) & (F.col("n") >= rules.common_share * F.col("size")))
        .groupBy("language", "size")
        .agg(F.sort_array(F.collect_list(F.struct("place", "n"))).alias("bins"))
    )
    baseline = _append_other_bin(F.col("bins.n"), F.col("size"))
    return Lookup.of(
        counts.select(
            "language",
            F.col("bins.place").alias("common_places"),
            baseline.alias("usual_words"),
        )
    )


def _build_char_class_baselines(profiles: DataFrame, rules: QualityRules) -> Lookup:
    """Build each language's baseline ``usual_classes`` histogram in two passes, excluding outliers in the second."""
    class_totals = F.array(
        *(F.sum(F.col("classes")[i]) for i in range(len(CHAR_CLASSES)))
    )
    valid_profiles = profiles.filter("not base_failed")
    initial_baselines = Lookup.of(
        valid_profiles.groupBy("language").agg(class_totals.alias("rough"))
    )
    is_inlier = js_distance(F.col("classes"), F.col("rough")) <= rules.max_char_distance
    masked = initial_baselines.join_to(valid_profiles, "language").withColumn(
        "classes", F.when(is_inlier, F.col("classes"))
    )
    refined = masked.groupBy("language").agg(
        class_totals.alias("classes"), F.sum("n_words").alias("size")
    )
    refined = materialize(refined, "classes")

    corpus_baseline = literal(refined.agg(class_totals).first()[0], "array<long>")
    has_language_baseline = (F.col("size") >= rules.min_reference_words) & F.col(
        "classes"
    )[0].isNotNull()
    baseline = F.when(has_language_baseline, F.col("classes")).otherwise(
        corpus_baseline
    )
    return Lookup.of(refined.select("language", baseline.alias("usual_classes")))


def _append_other_bin(counts: Column, n_words: Column) -> Column:
    """Append a bin for all remaining words to the common-word counts."""
    return let(
        counts,
        lambda common: F.array_append(common, n_words - total(common).cast("long")),
    )


def _group_words_by_language(
    texts: pa.Array, languages: pa.Array
) -> Iterator[tuple[str, np.ndarray, Words]]:
    for language in languages.unique():
        row_indices = np.flatnonzero(pc.equal(languages, language))
        yield language.as_py(), row_indices, Words.of(
            pc.ascii_lower(texts.take(row_indices))
        )


def _count_frequent_words(
    least_share: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield frequent-word counts per batch slice and language, plus a null-word row with the total word count."""
    for batch in slice_batches(batches):
        for language, _, words in _group_words_by_language(
            batch["text"], batch["language"]
        ):
            hashes = np.sort(words.hashes()).view(np.int64)
            run_starts = np.flatnonzero(run_start_mask(hashes))
            counts = np.diff(run_starts, append=len(hashes))
            is_frequent = counts >= least_share * len(hashes)
            output_words = pa.array(
                [None, *hashes[run_starts[is_frequent]].tolist()], pa.int64()
            )
            output_counts = np.append(len(hashes), counts[is_frequent])
            yield pa.record_batch(
                {
                    "language": pa.repeat(language, len(output_words)),
                    "word": output_words,
                    "n": output_counts,
                }
            )


def _compute_text_profiles(
    frequent: dict[str, np.ndarray], texts: pa.Array, languages: pa.Array
) -> pa.StructArray:
    frequent_counts = np.zeros(
        (len(texts), max(map(len, frequent.values()), default=0)), np.int64
    )
    for language, row_indices, words in _group_words_by_language(texts, languages):
        if (vocabulary := frequent.get(language)) is not None:
            histograms = _compute_histograms(
                index_in(words.hashes(), vocabulary), words.bounds, len(vocabulary) + 1
            )
            frequent_counts[row_indices, : len(vocabulary)] = histograms[:, :-1]
    words = Words.of(texts)
    class_counts = _compute_char_class_histograms(texts)
    lines_per_text = (
        [line for line in text.split(b"\n") if line.strip()] for text in as_bytes(texts)
    )
    return to_struct_array(
        n_words=words.counts(),
        word_chars=class_counts.sum(axis=1)
        - class_counts[:, CHAR_CLASSES.index("space")],
        n_symbols=class_counts[:, CHAR_CLASSES.index("symbol")],
        n_dup_lines=[len(lines) - len(set(lines)) for lines in lines_per_text],
        n_repeat_words=_count_repeat_words(words),
        classes=matrix_to_list_array(class_counts),
        common=matrix_to_list_array(frequent_counts),
    )


def _compute_histograms(
    bins: np.ndarray, offsets: np.ndarray, n_bins: int
) -> np.ndarray:
    n_texts = len(offsets) - 1
    flat_indices = np.repeat(np.arange(n_texts) * n_bins, np.diff(offsets)) + bins
    return np.bincount(flat_indices, minlength=n_texts * n_bins).reshape(
        n_texts, n_bins
    )


def _compute_char_class_histograms(texts: pa.Array) -> np.ndarray:
    _, classes = classify_characters(
        texts, lambda character: CHAR_CLASSES.index(_classify_character(character))
    )
    return _compute_histograms(
        classes, sizes_to_offsets(pc.utf8_length(texts)), len(CHAR_CLASSES)
    )


def _classify_character(character: str) -> str:
    category = unicodedata.category(character)
    explicit_classes = (
        name for name, members in _LISTED_CHARACTERS.items() if character in members
    )
    return next(
        explicit_classes,
        _CATEGORIES.get(category) or _CATEGORIES.get(category[0], "other"),
    )


def _count_repeat_words(words: Words) -> np.ndarray:
    window_starts, text_indices = words.windows(_REPEAT_WINDOW)
    keys = rolling_hashes(words.hashes(), _REPEAT_WINDOW)[
        window_starts
    ] + text_indices.view(np.uint64)
    sorted_keys = np.sort(keys)
    is_repeated = is_in(keys, sorted_keys[~run_start_mask(sorted_keys)])
    newly_covered = np.minimum(
        np.diff(window_starts[is_repeated], prepend=-_REPEAT_WINDOW), _REPEAT_WINDOW
    )
    return np.bincount(
        text_indices[is_repeated], newly_covered, len(words.counts())
    ).astype(np.int64)
