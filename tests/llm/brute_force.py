"""Brute-force reference implementations of the corpus operators."""

import base64
import hashlib
import os
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from pathlib import Path

import tiktoken

from changequay.llm.pieces import SPLIT_PATTERN


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def windows(items: list, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def load_tokenizer(file_name: str = "byte_bpe_50k.tiktoken") -> tiktoken.Encoding:
    lines = Path(os.environ["TOKENIZER_DIR"], file_name).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def basic_counts(text: str | None) -> tuple:
    """Return n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed for a text."""
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = windows(doc_words, 5)
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(doc_words),
        sum(len(word.decode()) for word in doc_words),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(doc_words) < 10 or 100 * len(repeated) > 20 * len(doc_words),
    )


def shingle_set(text: str | None, width: int) -> set:
    doc_words = [word.lower() for word in words(text)]
    return set(windows(doc_words, min(width, len(doc_words)))) if doc_words else set()


def near_duplicate_groups(
    docs: list[tuple], width: int, threshold_pct: int
) -> list[tuple]:
    """Return doc_id, n_shingles, component_id and kept for each document, using all-pairs Jaccard similarity."""
    doc_shingles = [(doc_id, shingle_set(text, width)) for doc_id, text in docs]
    parent = {}

    def find_root(node):
        while node in parent:
            node = parent[node]
        return node

    for (a, set_a), (b, set_b) in combinations(
        [entry for entry in doc_shingles if entry[0] is not None and entry[1]], 2
    ):
        if 100 * min(len(set_a), len(set_b)) >= threshold_pct * max(
            len(set_a), len(set_b)
        ) and find_root(a) != find_root(b):
            n_shared = len(set_a & set_b)
            if 100 * n_shared >= threshold_pct * (len(set_a) + len(set_b) - n_shared):
                parent[max(find_root(a), find_root(b))] = min(
                    find_root(a), find_root(b)
                )
    return [
        (doc_id, len(shingles), find_root(doc_id), find_root(doc_id) == doc_id)
        for doc_id, shingles in doc_shingles
    ]


def unrepeated_words(docs: list[tuple], width: int) -> list[tuple]:
    """Remove n-grams seen in earlier documents. Return doc_id, n_words, n_removed and the space-joined remainder."""
    first_doc_id = {}
    for doc_id, text in sorted(
        (doc for doc in docs if doc[0] is not None), key=lambda doc: doc[0]
    ):
        for ngram in windows(words(text), width):
            first_doc_id.setdefault(ngram, doc_id)
    results = []
    for doc_id, text in docs:
        doc_words = words(text)
        ngrams = [] if doc_id is None else windows(doc_words, width)
        removed = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if first_doc_id[ngram] < doc_id
            for offset in range(width)
        }
        remaining_text = b" ".join(
            word for position, word in enumerate(doc_words) if position not in removed
        )
        results.append((doc_id, len(doc_words), len(removed), remaining_text.decode()))
    return results


def capped_targets(sizes: dict, weights: dict, scale: float, max_repeats: int) -> dict:
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    targets = defaultdict(Fraction)
    budget, uncapped = Fraction(scale) * sum(sizes.values()), {
        name for name in sizes if weights.get(name)
    }
    while uncapped:
        budget_per_weight = budget / sum(Fraction(weights[name]) for name in uncapped)
        capped = {
            name
            for name in uncapped
            if weights[name] * budget_per_weight > max_repeats * sizes[name]
        }
        if not capped:
            targets.update(
                {name: weights[name] * budget_per_weight for name in uncapped}
            )
            break
        targets.update({name: max_repeats * sizes[name] for name in capped})
        budget, uncapped = (
            budget - sum(targets[name] for name in capped),
            uncapped - capped,
        )
    return {name: float(targets[name]) for name in sizes}


def apportion_sequentially(weights: dict, total: int) -> dict:
    quotas = dict.fromkeys(weights, 0)
    for _ in range(total if any(weights.values()) else 0):
        quotas[
            min(
                weights,
                key=lambda name: (-Fraction(weights[name], 2 * quotas[name] + 1), name),
            )
        ] += 1
    return quotas


def merkle_root(text: str | None) -> str:
    sections = [""]
    for paragraph in (text or "").split("\n"):
        sections[-1] += (leaf := sha256(f"paragraph:{paragraph}"))
        if not paragraph or leaf[0] in "01":
            sections.append("")
    return sha256(
        "root:" + "".join(sha256(f"section:{leaves}") for leaves in sections if leaves)
    )


def paragraph_similarity(text_a: str | None, text_b: str | None) -> float:
    if (text_a or "") == (text_b or ""):
        return 1.0
    paragraphs_a, paragraphs_b = (
        set((text or "").split("\n")) for text in (text_a, text_b)
    )
    return (
        2
        * len("".join(paragraphs_a & paragraphs_b))
        / max(len("".join([*paragraphs_a, *paragraphs_b])), 1)
    )
