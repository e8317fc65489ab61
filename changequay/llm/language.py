"""Identify languages by Bayesian fusion of text, markup and hostname evidence.

    P(language | row)  ~  P(text | language) * P(declared | language) * P(language | host)

The text likelihood is a naive Bayes model of byte trigrams. The other two factors are estimated from the input
rows: each text contributes its likelihoods as a soft vote, and votes are summed by group. Smoothing is
hierarchical: host towards domain, domain towards top-level suffix, and suffix towards the global distribution.
As a result, long texts are classified mainly by their content, short texts rely more on the host prior, and
declared languages that are often wrong get little weight.
"""

from __future__ import annotations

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
from changequay.functions.columns import column, evaluate_once, let, literal
from changequay.llm.batches import map_column, matrix_to_list_array, slice_batches
from changequay.llm.frames import pack_row, sanitize_text_column, total, unpack_row
from changequay.llm.words import SPACE, flatten_letter_bytes
from changequay.operators.joins import Lookup
from changequay.workspace import materialize

UNKNOWN = "und"
MAX_LANGUAGES = 512

# Maps each country-code TLD to the predominant language of its sites.
_SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "hu": "hu",
    "ie": "en",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "no": "no",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ro": "ro",
    "ru": "ru",
    "se": "sv",
    "tr": "tr",
    "ua": "uk",
    "uk": "en",
    "us": "en",
    "vn": "vi",
}
_FEATURE_BITS = 16
_N_FEATURES = 1 << _FEATURE_BITS
_SMOOTHING_WEIGHT = 0.01
_TRIGRAMS_PER_BYTE = 3


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of the hashed trigrams for each of the ``languages``, with a trailing 0 for "no trigram".

    The last language is ``UNKNOWN``, which has a uniform trigram distribution.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


@dataclass(frozen=True)
class FusionOptions:
    """Options for weighting the sources of evidence.

    Attributes:
        strength: Smoothing strength, as the number of rows a group needs to match the weight of its parent level.
        declared_trust: Assumed accuracy of a declared language before any rows are observed.
        suffix_trust: Assumed accuracy of a country-code TLD's language before any rows are observed.
        min_confidence: Minimum posterior probability required to keep a row.
    """

    strength: float = 10.0
    declared_trust: float = 0.9
    suffix_trust: float = 0.7
    min_confidence: float = 0.6


def extract_declared_language(markup: Column) -> Column:
    """Return the ``html`` element's ``lang``, falling back to a ``content-language`` meta tag and then to null."""
    html_pattern = (
        r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
    )
    meta_pattern = r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
    return F.lower(
        F.coalesce(
            *(
                F.nullif(F.regexp_extract(markup, pattern, 1), F.lit(""))
                for pattern in (html_pattern, meta_pattern)
            )
        )
    )


def fit_language_model(docs: DataFrame, label_col: str = "lang") -> LanguageModel:
    """Fit a trigram model on the ``text`` of labelled rows. With no labelled rows, the model has only ``UNKNOWN``.

    Each task emits one count per language and trigram, so model size is independent of corpus size.
    """
    labelled_df = docs.select(
        sanitize_text_column(), column(label_col).cast("string").alias("label")
    ).filter(F.col("label") != UNKNOWN)
    counts_df = labelled_df.mapInArrow(
        _count_trigrams, "label string, feature long, n long"
    )
    counts_df = counts_df.groupBy("label", "feature").agg(F.sum("n").alias("n"))
    counts_df = materialize(counts_df, "trigram-counts")
    languages = sorted(
        row.label
        for row in collect_bounded(
            counts_df.select("label").distinct(), "labels", MAX_LANGUAGES
        )
    )

    table = counts_df.toArrow()
    frequencies = np.zeros((len(languages) + 1, _N_FEATURES))
    language_indices = pc.index_in(
        table["label"], pa.array(languages, pa.string())
    ).to_numpy()
    frequencies[language_indices, table["feature"].to_numpy()] = table["n"].to_numpy()
    frequencies[-1] = 1
    probs = (1 - _SMOOTHING_WEIGHT) * frequencies / frequencies.sum(
        axis=1, keepdims=True
    ) + _SMOOTHING_WEIGHT / _N_FEATURES
    return LanguageModel(
        (*languages, UNKNOWN),
        np.pad(np.log(probs), ((0, 0), (0, 1))).astype(np.float32),
    )


def text_likelihoods(text: Column, model: LanguageModel) -> Column:
    """Return the full text's likelihood per model language, normalised to sum to 1, or all 0 if it has no letters."""
    return map_column(partial(_compute_likelihoods, model), "array<double>", text)


def identify_languages(
    df: DataFrame,
    model: LanguageModel,
    host: Column | None = None,
    declared: Column | None = None,
    likelihoods: Column | None = None,
    options: FusionOptions = FusionOptions(),
) -> DataFrame:
    """Add the predicted ``language``, its posterior ``confidence``, and a ``kept`` flag.

    ``host`` is a hostname or any other source identifier, and ``declared`` is a language tag. ``text`` is
    scored twice, for vote aggregation and for prediction; pass materialized ``text_likelihoods`` to score it once.
    A row is rejected if it has no letters, matches no known language, or falls below ``min_confidence``.

    A null or empty text is assigned a language from the other evidence, and is rejected. A null or empty
    host or declared language is ignored. A row's own vote is excluded from its priors; duplicate rows
    each contribute a vote. Ties are broken alphabetically by language. Empty input gives empty output.
    """

    def normalise_name(name: Column | None) -> Column:
        return (
            F.lit("")
            if name is None
            else F.lower(F.coalesce(name.cast("string"), F.lit("")))
        )

    evidence_cols = {
        "host": normalise_name(host),
        "declared": F.regexp_extract(normalise_name(declared), "[a-z]+", 0),
        "vote": (
            text_likelihoods(sanitize_text_column(), model)
            if likelihoods is None
            else likelihoods
        ),
    }
    evidence_df = pack_row(
        df, **{name: evaluate_once(value) for name, value in evidence_cols.items()}
    )
    evidence_df, global_prior = _with_group_votes(evidence_df, len(model.languages))
    posterior_df = evidence_df.withColumn(
        "posterior",
        evaluate_once(_compute_posterior(global_prior, model.languages, options)),
    )

    confidence = F.array_max("posterior")
    language = literal(model.languages, "array<string>")[
        F.array_position("posterior", confidence) - 1
    ]
    is_kept = (
        (total(F.col("vote")) > 0)
        & (language != UNKNOWN)
        & (confidence >= options.min_confidence)
    )
    return unpack_row(
        posterior_df, language=language, confidence=F.round(confidence, 6), kept=is_kept
    )


def _with_group_votes(
    evidence_df: DataFrame, n_languages: int
) -> tuple[DataFrame, Column]:
    """Add vote totals for each row's host, domain, suffix and declared language. Also return the global prior."""
    vote_sums = F.array(
        *(F.zeroifnull(F.sum(F.col("vote")[i])) for i in range(n_languages))
    )
    votes_df = evidence_df.groupBy("host", "declared").agg(vote_sums.alias("vote"))
    # Under suffixes such as co.uk, a domain has three labels.
    n_labels = F.when(
        F.col("host").rlike(r"\.(ac|co|com|edu|gov|net|org)\.[a-z]{2}\z"), 3
    ).otherwise(2)
    votes_df = votes_df.withColumn(
        "domain",
        F.call_function("substring_index", F.col("host"), F.lit("."), -n_labels),
    )
    votes_df = materialize(
        votes_df.withColumn("suffix", F.regexp_extract("host", r"\.([^.]+)\z", 1)),
        "language-votes",
    )

    def sum_votes_by(level: str, *parent_levels: str) -> DataFrame:
        return (
            votes_df.filter(F.col(level) != "")
            .groupBy(level, *parent_levels)
            .agg(vote_sums.alias(f"{level}_votes"))
        )

    hosts_df = sum_votes_by("host", "domain", "suffix")
    for level in ("domain", "suffix"):
        hosts_df = Lookup.of(sum_votes_by(level)).join_to(hosts_df, level, "left")
    evidence_df = Lookup.of(sum_votes_by("declared")).join_to(
        evidence_df, "declared", "left"
    )
    global_votes = np.array(votes_df.agg(vote_sums).first()[0]) + 1
    return Lookup.of(hosts_df).join_to(evidence_df, "host", "left"), literal(
        list(global_votes / global_votes.sum()), "array<double>"
    )


def _compute_posterior(
    global_prior: Column, languages: tuple[str, ...], options: FusionOptions
) -> Column:
    language_codes = literal(languages, "array<string>")
    vote = F.col("vote")

    def normalise(weights: Column) -> Column:
        return let(
            weights,
            lambda values: let(
                total(values), lambda norm: F.transform(values, lambda x: x / norm)
            ),
        )

    def build_biased_prior(language: Column, trust: float) -> Column:
        def interpolate(code: Column, global_prob: Column) -> Column:
            return (1 - trust) * global_prob + F.when(
                code == language, trust
            ).otherwise(0.0)

        return normalise(F.zip_with(language_codes, global_prior, interpolate))

    def smooth_votes(level: str, parent_prior: Column) -> Column:
        other_votes = F.zip_with(
            F.coalesce(f"{level}_votes", vote),
            vote,
            lambda votes, row_vote: F.abs(votes - row_vote),
        )
        return normalise(
            F.zip_with(
                other_votes,
                parent_prior,
                lambda votes, prob: votes + options.strength * prob,
            )
        )

    prior = build_biased_prior(
        literal(_SUFFIX_LANGUAGES, "map<string, string>")[F.col("suffix")],
        options.suffix_trust,
    )
    for level in ("suffix", "domain", "host"):
        prior = smooth_votes(level, prior)
    declared_probs = smooth_votes(
        "declared", build_biased_prior(F.col("declared"), options.declared_trust)
    )
    markup_likelihood = F.zip_with(
        declared_probs, global_prior, lambda prob, global_prob: prob / global_prob
    )
    text_likelihood = F.when(total(vote) > 0, vote).otherwise(
        F.array_repeat(F.lit(1.0), len(languages))
    )
    return normalise(
        F.zip_with(
            F.zip_with(prior, markup_likelihood, lambda a, b: a * b),
            text_likelihood,
            lambda a, b: a * b,
        )
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the trigram hash centred on each letter byte (``_N_FEATURES`` for other bytes) and each text's offsets."""
    data, offsets = flatten_letter_bytes(texts)
    byte_windows = np.ndarray(len(data) - 1, "<u4", np.pad(data, (0, 3)), strides=(1,))
    features = (
        (byte_windows & np.uint32(0xFFFFFF)) * np.uint32(0x9E3779B1)
    ) >> np.uint32(32 - _FEATURE_BITS)
    return np.where(data[1:] == SPACE, np.intp(_N_FEATURES), features), offsets


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(int)
    for batch in slice_batches(batches):
        for label in batch["label"].unique():
            features, _ = _hash_trigrams(
                batch["text"].filter(pc.equal(batch["label"], label))
            )
            counts[label.as_py()] += np.bincount(features, minlength=_N_FEATURES)[
                :_N_FEATURES
            ]
    for label, feature_counts in counts.items():
        feature_ids = np.flatnonzero(feature_counts)
        yield pa.record_batch(
            {
                "label": pa.repeat(label, len(feature_ids)),
                "feature": feature_ids,
                "n": feature_counts[feature_ids],
            }
        )


def _compute_likelihoods(model: LanguageModel, texts: pa.Array) -> pa.Array:
    features, offsets = _hash_trigrams(texts)
    log_prob_sums = [
        np.add.reduceat(row.take(features), offsets[:-1])
        for row in model.log_probabilities
    ]
    # Trigrams overlap, so an unscaled product would count every byte three times.
    log_likelihoods = (
        np.stack(log_prob_sums, axis=1).astype(np.float64) / _TRIGRAMS_PER_BYTE
    )
    likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
    return matrix_to_list_array(
        likelihoods
        / likelihoods.sum(axis=1, keepdims=True)
        * (log_likelihoods[:, -1:] < 0)
    )
