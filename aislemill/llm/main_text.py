"""Extract a page's main content from its text blocks, using how often each block repeats across the host."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from enum import IntEnum
from itertools import filterfalse
from typing import NamedTuple

from aislemill.llm.html_blocks import HEADING_TAGS, Element, Page

# Tags that contain prose rather than layout.
_PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)

# Per-character weight in an element's score, indexed by BlockFrequency. Repeated text only breaks ties,
# so that a page that duplicates other pages still has main content.
_WEIGHTS = (1.0, 1e-3, 1e-6)

# An ``<article>`` without the title is treated as a teaser or comment unless it exceeds this share of the page's text.
MIN_ARTICLE_SHARE = 0.25

# Score multiplier for the element that contains the text following the title.
TITLE_BONUS = 4


class BlockFrequency(IntEnum):
    """How widely most of a block's words are repeated across the pages of its host."""

    UNIQUE = 0
    REPEATED = 1
    SITE_WIDE = 2


class _TextRun(NamedTuple):
    element: int
    spread: int
    text: str


def main_text(page: Page, spreads: Sequence[int]) -> str:
    """Return the article's text, one block per line. ``spreads`` holds each block's :class:`BlockFrequency`.

    Unique text runs identify the article container. Outside it, all text repeated across the host
    is removed. Inside it, repeated layout and site-wide text are removed, but prose shared with
    only some other articles is kept. Link lists and elements marked up as boilerplate (menus,
    ads, comments and so on) are always removed.
    """
    elements = page.elements
    runs = _select_content_runs(page, spreads)
    weights = [0.0] * len(elements)
    for run in runs:
        weights[run.element] += len(run.text) * _WEIGHTS[run.spread]
    title_candidates = (
        run.element for run in runs if elements[run.element].tag == "h1"
    )
    title_idx = max(title_candidates, key=weights.__getitem__, default=None)

    container_idx = _find_article_element(
        elements, weights, title_idx
    ) or _find_densest_container(elements, runs, weights, title_idx)
    in_container = _below(elements, [container_idx])
    in_sections = _below(elements, _continuations(elements, container_idx))
    weight_by_path: Counter[int] = Counter()
    for element, weight, is_inside in zip(elements, weights, in_container):
        weight_by_path[element.path] += weight * is_inside
    ((body_path, _),) = weight_by_path.most_common(1)
    is_duplicate = _is_site_wide_article(
        [run for run in runs if in_container[run.element]], title_idx
    )

    def should_keep(idx: int, frequency: int) -> bool:
        if idx == title_idx and frequency < BlockFrequency.SITE_WIDE:
            return True
        if in_container[idx] and (
            elements[idx].tag in _PROSE_TAGS or elements[idx].path == body_path
        ):
            return frequency < BlockFrequency.SITE_WIDE or is_duplicate
        return in_sections[idx] and frequency == BlockFrequency.UNIQUE

    return "\n".join(run.text for run in runs if should_keep(run.element, run.spread))


def _below(elements: list[Element], roots: Iterable[int]) -> list[bool]:
    """Return a mask of the ``roots`` and all their descendants."""
    mask = [False] * len(elements)
    for root in roots:
        mask[root] = True
    for idx, element in enumerate(elements):
        mask[idx] |= mask[element.parent]
    return mask


def _subtree_totals(elements: list[Element], values: Iterable[float]) -> list[float]:
    """Sum ``values`` over each element and its descendants."""
    totals = list(values)
    for idx in range(len(elements) - 1, 0, -1):
        totals[elements[idx].parent] += totals[idx]
    return totals


def _select_content_runs(page: Page, spreads: Sequence[int]) -> list[_TextRun]:
    """Return the blocks that are neither boilerplate nor links.

    An article with a title is not boilerplate, even if its markup refers to its comments.
    Neither is a form or other wrapper that contains the title and most of the unique text.
    """
    elements, weights = page.elements, [0.0] * len(page.elements)
    for block, frequency in zip(page.blocks, spreads):
        weights[block.element] += len(block.text) * _WEIGHTS[frequency]
    weights = _subtree_totals(elements, weights)
    content_tag_counts = _subtree_totals(
        elements, (element.tag in ("h1", "main") for element in elements)
    )

    def has_main_content(idx: int) -> bool:
        return content_tag_counts[idx] > 0 and (
            elements[idx].tag == "article" or 2 * weights[idx] > weights[0]
        )

    boilerplate_candidates = (
        idx for idx, element in enumerate(elements) if element.is_furniture
    )
    is_boilerplate = _below(
        elements, filterfalse(has_main_content, boilerplate_candidates)
    )
    return [
        _TextRun(idx, frequency, text)
        for (idx, is_link, text), frequency in zip(page.blocks, spreads)
        if not is_boilerplate[idx]
        and not (
            is_link
            and (
                frequency > BlockFrequency.UNIQUE
                or elements[idx].tag not in ("h1", "p")
            )
        )
    ]


def _find_article_element(
    elements: list[Element], weights: list[float], title_idx: int | None
) -> int | None:
    """Find the ``<article>`` that contains the title, falling back to the one with the most unique text."""
    totals = _subtree_totals(elements, weights)
    has_title = _subtree_totals(
        elements, (idx == title_idx for idx in range(len(elements)))
    )
    articles = [
        (has_title[idx], totals[idx], idx)
        for idx, element in enumerate(elements)
        if element.tag == "article"
        and (has_title[idx] or totals[idx] > MIN_ARTICLE_SHARE * totals[0])
    ]
    return max(articles)[-1] if articles else None


def _find_densest_container(
    elements: list[Element],
    runs: list[_TextRun],
    weights: list[float],
    title_idx: int | None,
) -> int:
    """Find the element with the most unique paragraph text. Paragraphs one level deeper get half weight."""
    block_counts = Counter(run.element for run in runs)

    def get_container(idx: int) -> int:
        has_paragraphs = block_counts[idx] > 1 or elements[idx].tag == "td"
        return (
            idx if has_paragraphs and elements[idx].tag != "p" else elements[idx].parent
        )

    scores = [0.0] * len(elements)
    for idx in block_counts:
        scores[get_container(idx)] += weights[idx]
        scores[elements[get_container(idx)].parent] += weights[idx] / 2
    if title_idx is not None:
        body_paragraphs = (
            run.element
            for run in runs
            if run.element > title_idx and elements[run.element].tag == "p"
        )
        scores[get_container(next(body_paragraphs, title_idx))] *= TITLE_BONUS
    return max(range(len(elements)), key=scores.__getitem__)


def _continuations(elements: list[Element], container_idx: int) -> list[int]:
    """Return the container and other sections with the same path. Each ``<article>`` is treated as standalone."""
    if elements[container_idx].tag == "article":
        return [container_idx]
    return [
        idx
        for idx, element in enumerate(elements)
        if element.path == elements[container_idx].path
    ]


def _is_site_wide_article(runs: list[_TextRun], title_idx: int | None) -> bool:
    """Check whether the host's pages duplicate this article: its title and most text, or nearly all its text."""
    site_wide_runs = [run for run in runs if run.spread == BlockFrequency.SITE_WIDE]
    shared_chars = sum(len(run.text) for run in site_wide_runs)
    total_chars = sum(len(run.text) for run in runs)
    return (
        shared_chars
        > (0.5 if any(run.element == title_idx for run in site_wide_runs) else 0.95)
        * total_chars
    )
