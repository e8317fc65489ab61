"""Extract the main text of web pages using tag-path ratios.

The paragraphs of an article share a root-to-leaf tag path, and that path has far more text and punctuation
per node than those of menus and notices (Wu, Li, Hu and Wu, "Web News Extraction via Path Ratios", 2013).
For each page, the ratios of every path are combined into one score. Scores are smoothed over the DOM tree, so
that headings, lists and quotes are boosted by the surrounding prose, and then thresholded.
Pages are processed independently, so no shuffle is needed.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from changequay.llm.batches import map_column
from changequay.llm.frames import sanitize_text_column
from changequay.llm.html_blocks import Block, Element, Page, parse_page

THRESHOLD = 0.3

# Tags, and words in a class, id or role attribute, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog footer header masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies reply share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split()
)
# Elements that divide a page into regions, as opposed to those that structure running text.
_REGION_TAGS = frozenset(["article", "div", "main", "section", "td"])

_PUNCTUATION = re.compile("[.,;:!?…、。，！？；：،؟।]")
# Class names that describe an element's state or metadata rather than its role, such as "has-sidebar".
_STATE_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:(?:has|with|no|tag|category)[-_]\S*|\S*[-_](?:enabled|disabled|allowed)\b)"
)
_NAME_WORD_PATTERNS = re.compile(r"\b[A-Za-z]+(?=\d?\b)"), re.compile(
    "[A-Za-z][a-z]{4,}"
)
_MARKED_CONTENT_WEIGHT = 8
_HEADLINE_WEIGHT = 4
_DECAY_PER_REGION = 0.5
_MAX_LINK_DENSITY = 0.7
_MINOR_SHARE = 0.25


def extract_main_text(
    pages: DataFrame, html_col: str = "html", threshold: float = THRESHOLD
) -> DataFrame:
    """Add a ``text`` column by applying ``main_text`` to each full page.

    The text is empty for null or empty markup and for pages without content. Time and memory are linear in
    page length. Rows are processed independently, so duplicates get the same result. Empty input gives empty output.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(page, threshold) for page in batch.to_pylist()], pa.string()
        )

    return pages.withColumn(
        "text", map_column(extract_batch, "string", sanitize_text_column(html_col))
    )


def main_text(markup: str, threshold: float = THRESHOLD) -> str:
    """Return the page's main text, one block per line, in document order.

    A block is included if its smoothed score is at least ``threshold`` times the best path score. Paths near
    a headline or inside ``article`` or ``main`` get a higher weight. Paths that tie for the best score all
    count as the best.
    """
    page = parse_page(markup)
    content_elements = _find_elements_in_tags(page, ["article", "main"])
    boilerplate = _find_boilerplate_elements(page, content_elements)
    blocks = [block for block in page.blocks if block.element not in boilerplate]

    headline_distances = _compute_region_distances(
        page, [block.element for block in blocks if block.element.tag == "h1"]
    )
    scores = {}
    for path_blocks in _group_by_tag_path(blocks):
        weight = max(
            1,
            _HEADLINE_WEIGHT
            * _DECAY_PER_REGION ** headline_distances[path_blocks[0].element],
        )
        weight *= (
            _MARKED_CONTENT_WEIGHT if path_blocks[0].element in content_elements else 1
        )
        scores |= dict.fromkeys(
            (block.element for block in path_blocks),
            weight * _score_tag_path(path_blocks),
        )
    if not (best_score := max(scores.values(), default=0)):
        return ""
    distances = _compute_region_distances(
        page, [element for element, score in scores.items() if score == best_score]
    )

    def smooth_score(element: Element) -> float:
        # Headlines are short and have little punctuation, so score them by position only.
        base_score = best_score if element.tag == "h1" else scores[element]
        return (
            base_score
            and (base_score + best_score) / 2 * _DECAY_PER_REGION ** distances[element]
        )

    return "\n".join(
        block.text
        for block in blocks
        if smooth_score(block.element) >= threshold * best_score
    )


def _group_by_tag_path(blocks: Sequence[Block]) -> Iterator[list[Block]]:
    """Yield the blocks grouped by tag path.

    Containers without a class, id or role can give unrelated regions the same path. Leading and trailing
    runs of blocks in such containers therefore get their own groups if they hold relatively little text.
    """
    blocks_by_path = defaultdict(list)
    for block in blocks:
        blocks_by_path[block.element.path].append(block)
    for path_blocks in blocks_by_path.values():
        runs = [
            (parent, list(run))
            for parent, run in groupby(path_blocks, lambda block: block.element.parent)
        ]
        lengths = [sum(len(block.text) for block in run) for _, run in runs]
        min_length = _MINOR_SHARE * max(lengths)
        is_unnamed = (
            parent and parent.tag in ("div", "td") and not parent.names
            for parent, _ in runs
        )
        is_minor = [
            bool(unnamed) and length < min_length
            for unnamed, length in zip(is_unnamed, lengths)
        ]
        start, end = is_minor.index(False), len(runs) - is_minor[::-1].index(False)
        yield [block for _, run in runs[start:end] for block in run]
        yield from (run for _, run in runs[:start] + runs[end:])


def _score_tag_path(blocks: Sequence[Block]) -> float:
    """Return the geometric mean of a path's text and punctuation ratios, per node and per parent.

    Link-heavy paths score 0. The per-parent ratios distinguish one multi-paragraph article from many
    single-paragraph comments.
    """
    n_chars = sum(len(block.text) for block in blocks)
    n_link_chars = sum(block.n_link_chars for block in blocks)
    if n_link_chars > _MAX_LINK_DENSITY * n_chars:
        return 0.0
    length = n_chars - n_link_chars
    n_punct = sum(len(_PUNCTUATION.findall(block.text)) for block in blocks)
    n_nodes = len(blocks)
    n_parents = len({block.element.parent for block in blocks})
    return (
        math.prod(
            [
                length / n_nodes,
                length / n_parents,
                1 + n_punct / n_nodes,
                1 + n_punct / n_parents,
            ]
        )
        ** 0.25
    )


def _compute_region_distances(
    page: Page, targets: Sequence[Element]
) -> dict[Element, float]:
    """Count the region boundaries between each element and the nearest element in ``targets``.

    An ``article`` is a single region regardless of its contents. A table cell is a region only if it contains a target.
    """
    article_elements = _find_elements_in_tags(page, ["article"])

    def is_boundary(element: Element) -> bool:
        return element.tag in _REGION_TAGS and (
            element.parent not in article_elements or element.tag == "article"
        )

    distances = defaultdict(lambda: math.inf, dict.fromkeys(targets, 0))
    targets_per_parent = Counter(element.parent for element in targets)
    distances.update(
        (parent, 0)
        for parent, n_children in targets_per_parent.items()
        if n_children > 1
    )
    for element in reversed(page.elements[1:]):
        distances[element.parent] = min(
            distances[element.parent], distances[element] + is_boundary(element)
        )
    for element in page.elements[1:]:
        step = is_boundary(element) and element.tag != "td"
        distances[element] = min(distances[element], distances[element.parent] + step)
    return distances


def _find_boilerplate_elements(
    page: Page, content_elements: set[Element]
) -> set[Element]:
    """Return the elements marked up as boilerplate (menus, ads, comments, etc.) and their descendants.

    Layout wrappers such as ``<div class="sidebar-layout">`` are exempt if they contain ``main``, or the headline
    and most of the text. Nested articles are treated as comments, following the HTML standard.
    """
    article_elements = _find_elements_in_tags(page, ["article"])
    n_chars: Counter[Element] = Counter()
    landmarks = defaultdict(set)
    for block in page.blocks:
        n_chars[block.element] += len(block.text)
    for element in reversed(page.elements[1:]):
        n_chars[element.parent] += n_chars[element]
        if element.tag in ("h1", "main") or element in landmarks:
            landmarks[element.parent] |= {element.tag} & {"h1", "main"} | landmarks[
                element
            ]

    def is_boilerplate(element: Element) -> bool:
        signals = _find_boilerplate_words(element.names) | (
            _BOILERPLATE_TAGS & {element.tag}
        )
        if element.tag == "article" and element.parent in article_elements:
            signals |= {"comment"}
        if (
            not signals
            or element.tag == "main"
            or (signals == {"header"} and element in content_elements)
        ):
            return False
        can_be_wrapper = element.tag not in _BOILERPLATE_TAGS or element.tag == "form"
        has_main_content = (
            "h1" in landmarks[element]
            and 2 * n_chars[element] > n_chars[page.elements[0]]
        )
        return not (
            "main" in landmarks[element] or (can_be_wrapper and has_main_content)
        )

    candidates = (
        element
        for element in page.elements
        if element.names or element.tag in _BOILERPLATE_TAGS
    )
    return _find_subtree_elements(page, set(filter(is_boilerplate, candidates)))


def _find_boilerplate_words(names: str) -> frozenset[str]:
    """Return the boilerplate keywords in an element's class, id and role.

    Short keywords must be whole tokens to avoid false matches in generated names. Long ones also match in camel case.
    """
    names = _STATE_CLASS_PATTERN.sub("", names).replace("_", " ")
    return _BOILERPLATE_WORDS.intersection(
        word.lower()
        for pattern in _NAME_WORD_PATTERNS
        for word in pattern.findall(names)
    )


def _find_elements_in_tags(page: Page, tags: Sequence[str]) -> set[Element]:
    return _find_subtree_elements(
        page, {element for element in page.elements if element.tag in tags}
    )


def _find_subtree_elements(page: Page, roots: set[Element]) -> set[Element]:
    """Return ``roots`` and all their descendants."""
    found = set(roots)
    for element in page.elements:
        if element.parent in found:
            found.add(element)
    return found
