"""A convolutional text classifier in NumPy (Kim, "Convolutional Neural Networks for Sentence Classification", 2014).

A word vector is the sum of the embeddings of the word and its stems, looked up by hash, so inflected forms
share weights. Filters of several widths are convolved over the whole text, followed by global max pooling
and a logistic output layer. Max pooling keeps a single abusive phrase from being averaged out in a long text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa

from changequay.llm.batches import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    run_start_mask,
    slice_batches,
)
from changequay.llm.words import Words, index_in

_STEM_BYTES = (4, 6)
_TRIGGER_PASSES = 8
_TRIGGER_PRIOR_TEXTS = 2
_UNEXPLAINED_RATE = 0.01
_FREQUENT_SHARE = 0.01


@dataclass(frozen=True)
class CnnOptions:
    """Hyperparameters for the network architecture and Adagrad training."""

    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    n_steps: int = 400
    batch_size: int = 32
    learning_rate: float = 0.1
    embedding_rate: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class TextCnn:
    """A text CNN. ``embeddings`` has one row per entry in ``hashes``, plus a final zero row for unknown hashes.

    Each array in ``filters`` has shape (width, filters, dimensions). The last element of ``output`` is its bias.
    """

    hashes: np.ndarray
    embeddings: np.ndarray
    filters: tuple[np.ndarray, ...]
    filter_bias: np.ndarray
    output: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, without truncation."""
        hashes, offsets = _hash_words(texts)
        token_ids, offsets = self.padded(
            index_in(hashes.ravel(), self.hashes).reshape(hashes.shape), offsets
        )
        pooled = np.maximum.reduceat(
            self.convolve(self.embed(token_ids), offsets[-1]), offsets[:-1], axis=1
        )
        return self.classify(pooled.T)[1]

    def padded(
        self, token_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Insert padding before each text and after the last, so that no filter spans two texts."""
        pad_width = max(map(len, self.filters))
        padded = np.insert(
            token_ids, np.repeat(offsets, pad_width), len(self.hashes), axis=0
        )
        return padded, offsets + pad_width * np.arange(len(offsets))

    def embed(self, token_ids: np.ndarray) -> np.ndarray:
        """Sum the word and stem embeddings into one vector per word."""
        return sum(self.embeddings.take(ids, axis=0) for ids in token_ids.T)

    def convolve(self, vectors: np.ndarray, n_positions: int) -> np.ndarray:
        """Compute the feature maps, with one row per filter and one column per position."""
        feature_maps = (
            sum(tap @ vectors[i : i + n_positions].T for i, tap in enumerate(bank))
            for bank in self.filters
        )
        return np.concatenate(list(feature_maps))

    def classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's ReLU features and probability from its max-pooled feature maps."""
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features.astype(np.float64) @ self.output[:-1] + self.output[-1]
        return features, (1 + np.tanh(logits / 2)) / 2


def train_cnn(
    texts: pa.Array, labels: np.ndarray, options: CnnOptions = CnnOptions()
) -> TextCnn:
    """Train a model on binary (0/1) ``labels``. Training is deterministic.

    Unless both classes are present, every text scores the smoothed positive rate, or 0.25 with no examples.
    """
    rng = np.random.default_rng(options.seed)
    if len(set(labels.tolist())) < 2:
        model = _init_network(np.zeros(0, np.uint32), np.zeros(0, bool), options, rng)
        model.output[:-1], model.output[-1] = 0, np.log(
            (labels.sum() + 0.25) / ((1 - labels).sum() + 0.75)
        )
        return model

    hashes, examples = _index_words(texts)
    token_sets = [_sorted_unique(example) for example in examples]
    doc_freqs = np.bincount(np.concatenate(token_sets))
    is_frequent = doc_freqs > max(_FREQUENT_SHARE * len(labels), 10)
    model = _init_network(hashes, is_frequent, options, rng)
    model.embeddings[:-1, 0] = 2 * np.sqrt(
        _estimate_trigger_strengths(token_sets, labels, doc_freqs)
    )
    dense_params = (*model.filters, model.filter_bias, model.output)
    dense_accums = [np.full_like(param, 1e-3) for param in dense_params]
    embedding_accum = np.full((len(hashes), 1), 1e-3, np.float32)
    for _ in range(options.n_steps):
        batch_indices = rng.integers(len(labels), size=options.batch_size)
        batch = [examples[i].copy() for i in batch_indices]
        # Mask the whole-word tokens in some examples so that stem embeddings generalise to unseen word forms.
        for example in batch[::4]:
            example[:, 0] = len(hashes)
        grads, token_ids, embedding_grads = compute_gradients(
            model, batch, labels[batch_indices]
        )
        for param, accum, grad in zip(dense_params, dense_accums, grads):
            accum += grad**2
            param -= options.learning_rate * grad / np.sqrt(accum)
        embedding_accum[token_ids] += (embedding_grads**2).mean(axis=1, keepdims=True)
        model.embeddings[token_ids] -= (
            options.embedding_rate
            * embedding_grads
            / np.sqrt(embedding_accum[token_ids])
        )

    is_used = model.embeddings[:-1].any(axis=1)
    return replace(
        model,
        hashes=hashes[is_used],
        embeddings=model.embeddings[np.append(is_used, True)],
    )


def compute_gradients(
    model: TextCnn, examples: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Backpropagate the summed log loss of ``examples``, each an array of embedding indices per word.

    Returns the dense gradients (filters, filter bias, output), the affected embedding indices, and their gradients.
    """
    token_ids, offsets = model.padded(
        np.concatenate(examples),
        sizes_to_offsets([len(example) for example in examples]),
    )
    vectors = model.embed(token_ids)
    feature_maps = model.convolve(vectors, offsets[-1])
    argmax = np.stack(
        [
            start + feature_maps[:, start:end].argmax(axis=1)
            for start, end in pairwise(offsets)
        ]
    )
    features, probabilities = model.classify(
        feature_maps[np.arange(len(feature_maps)), argmax]
    )

    errors = probabilities - labels
    pooled_grads = errors[:, None] * model.output[:-1] * (features > 0)
    grads, positions, position_grads = [], [], []
    n_banks = len(model.filters)
    for bank, bank_argmax, bank_errors in zip(
        model.filters, np.hsplit(argmax, n_banks), np.hsplit(pooled_grads, n_banks)
    ):
        receptive_fields = bank_argmax[:, None, :] + np.arange(len(bank))[:, None]
        grads.append(np.einsum("tf,twfd->wfd", bank_errors, vectors[receptive_fields]))
        positions.append(receptive_fields.ravel())
        position_grads.append(
            np.einsum("tf,wfd->twfd", bank_errors, bank).reshape(
                receptive_fields.size, -1
            )
        )

    unique_ids, inverse = np.unique(
        token_ids[np.concatenate(positions)].ravel(), return_inverse=True
    )
    embedding_grads = np.zeros((len(unique_ids), vectors.shape[1]))
    np.add.at(
        embedding_grads,
        inverse,
        np.repeat(np.concatenate(position_grads), token_ids.shape[1], axis=0),
    )
    in_vocab = unique_ids < len(model.hashes)
    grads += [pooled_grads.sum(axis=0), np.append(errors @ features, errors.sum())]
    return grads, unique_ids[in_vocab], embedding_grads[in_vocab]


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 32-bit hashes of each word and its stems, and the word offsets of each text."""
    words = Words.of(texts, letters_only=True)
    stem_hashes = (
        words.hashes(n_bytes) + np.uint64(n_bytes) for n_bytes in _STEM_BYTES
    )
    return (
        np.stack([words.hashes(), *stem_hashes], axis=1).astype(np.uint32),
        words.bounds,
    )


def _index_words(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the vocabulary of hashes in ``texts``, and each text encoded as indices into it."""
    hashed_batches = [
        _hash_words(batch["text"])
        for batch in slice_batches([pa.record_batch({"text": texts})])
    ]
    vocab = _sorted_unique(
        np.concatenate([_sorted_unique(hashes) for hashes, _ in hashed_batches])
    )
    examples = []
    for hashes, offsets in hashed_batches:
        hashes[:] = np.searchsorted(vocab, hashes)
        examples += np.split(hashes, offsets[1:-1])
    return vocab, examples


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values, axis=None)
    return sorted_values[run_start_mask(sorted_values)]


def _estimate_trigger_strengths(
    token_sets: Sequence[np.ndarray], labels: np.ndarray, doc_freqs: np.ndarray
) -> np.ndarray:
    """Estimate the probability that each token alone causes label 1, given the distinct token ids of each text.

    Max pooling passes gradients to only one position per filter, so with random initialisation a rare word in
    long texts is almost never learned. A few expectation-maximisation passes on a noisy-OR model identify such words.
    """
    positives = [ids for ids, label in zip(token_sets, labels) if label]
    token_ids = np.concatenate(positives)
    text_indices = offsets_to_parent_indices(
        sizes_to_offsets([len(ids) for ids in positives])
    )
    strengths = np.where(doc_freqs > _TRIGGER_PRIOR_TEXTS, 0.5, 0.0)
    for _ in range(_TRIGGER_PASSES):
        positive_probs = -np.expm1(
            np.bincount(text_indices, np.log1p(-strengths)[token_ids])
            - _UNEXPLAINED_RATE
        )
        strengths *= np.bincount(
            token_ids, (1 / positive_probs)[text_indices], len(strengths)
        ) / (doc_freqs + _TRIGGER_PRIOR_TEXTS)
    return strengths.round(2)


def _init_network(
    hashes: np.ndarray,
    is_frequent: np.ndarray,
    options: CnnOptions,
    rng: np.random.Generator,
) -> TextCnn:
    """Initialise a model. Rare words get zero embeddings; frequent words get random ones so phrases can be learned."""

    def random_normal(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    embeddings = np.zeros((len(hashes) + 1, options.dimensions), np.float32)
    embeddings[np.flatnonzero(is_frequent)] = random_normal(
        0.02, is_frequent.sum(), options.dimensions
    )
    filters = tuple(
        random_normal(0.3, width, options.filters_per_width, options.dimensions)
        for width in options.widths
    )
    n_filters = len(options.widths) * options.filters_per_width
    return TextCnn(
        hashes,
        embeddings,
        filters,
        np.zeros(n_filters, np.float32),
        np.abs(random_normal(0.1, n_filters + 1)),
    )
