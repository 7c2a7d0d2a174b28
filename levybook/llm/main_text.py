"""Extract the main text of web pages using tag path ratios.

An article's paragraphs share a tag path from the root and have high text and punctuation density per node;
menus, notices and comments do not. See Wu, Li, Hu and Wu, "Web news extraction via path ratios" (2013).
Ratios cannot distinguish a one-line article from a one-line notice, so elements marked up as boilerplate are
removed first, and paths far from the headline are discounted.
"""

from collections import Counter, defaultdict
from itertools import takewhile
from math import exp, sqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levybook.llm.arrays import iter_decoded_texts
from levybook.llm.html_blocks import (
    HEADING_TAGS,
    SECTION_TAGS,
    TextBlock,
    Element,
    parse_html,
)
from levybook.llm.html_furniture import find_boilerplate

_PUNCTUATION = ".,;:!?。，、；：！？،؟।"

_NEIGHBOUR_WEIGHTS = [(offset, exp(-(offset**2) / 2)) for offset in (-2, -1, 0, 1, 2)]
_DISCOUNT = 0.25
_TRAILING_DISCOUNT = 0.55


def with_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add or replace ``text`` with the article extracted from ``html``, one block per line in document order.

    A tag path counts as content if its score is at least ``threshold`` times the page's highest score. Character
    references are decoded, and whitespace within a block is collapsed. Null, empty or boilerplate-only HTML
    yields an empty string. Pages are parsed in full regardless of length or nesting depth, even if malformed.
    All rows, including duplicates, and all other columns are preserved.
    """

    @F.arrow_udf("string")
    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_main_text(html, threshold) for html in iter_decoded_texts(batch)),
            pa.string(),
        )

    return pages.withColumn("text", extract("html"))


def extract_main_text(html: str, threshold: float = 0.5) -> str:
    """Extract the main text of a single page. See :func:`with_main_text` for details."""
    elements, blocks = parse_html(html)
    boilerplate = find_boilerplate(elements, blocks)
    elements = [element for element in elements if element not in boilerplate]
    blocks = [block for block in blocks if block.element not in boilerplate]
    if not any(block.unlinked for block in blocks):
        return ""
    headline = _find_headline(blocks)
    proximity = _compute_headline_proximity(elements, headline)
    path_ratios = _smooth_ratios(blocks, _compute_fused_ratios(elements, blocks))
    # Headings are added later with their article, and are only scored if there is no other text.
    candidates = [
        block
        for block in blocks
        if block.unlinked and block.element.tag not in HEADING_TAGS
    ] or blocks
    scores = _discount_trailing_paths(
        {
            block: path_ratios[block.element.path] * proximity[block.element]
            for block in candidates
        }
    )
    min_score = threshold * max(scores.values())
    content_blocks = [block for block in candidates if scores[block] >= min_score]
    return "\n".join(
        block.text
        for block in _add_related_blocks(content_blocks, elements, blocks, headline)
    )


def _find_headline(blocks: list[TextBlock]) -> TextBlock | None:
    """Return the longest ``h1`` block. An ``h1`` followed by a menu is assumed to be the site name and skipped."""
    headings = (
        block
        for i, block in enumerate(blocks)
        if block.element.tag == "h1"
        and sum(not next_block.unlinked for next_block in blocks[i + 1 : i + 5]) < 3
    )
    return max(headings, key=lambda block: block.unlinked, default=None)


def _compute_fused_ratios(
    elements: list[Element], blocks: list[TextBlock]
) -> dict[int, float]:
    """Score each path by the geometric mean of text length and punctuation count, normalized by nodes and containers.

    A container is the nearest section with multiple blocks. An article spans few, whereas each comment has its own.
    """
    block_counts = Counter(block.element for block in blocks)
    container_by_element = {}
    for element in reversed(elements):
        block_counts[element.parent] += block_counts[element]
    for element in elements:
        is_container = element.section is element and block_counts[element] > 1
        container_by_element[element] = (
            element if is_container else container_by_element.get(element.parent)
        )

    text_lengths = Counter()
    punct_counts = Counter()
    node_counts = Counter()
    containers = defaultdict(set)
    for block in blocks:
        path = block.element.path
        text_lengths[path] += block.unlinked
        punct_counts[path] += (
            sum(map(block.text.count, _PUNCTUATION)) * block.unlinked / len(block.text)
        )
        node_counts[path] += 1
        containers[path].add(container_by_element[block.element])
    return {
        path: sqrt(
            text_lengths[path]
            * (punct_counts[path] + 1)
            / (node_counts[path] * len(containers[path]))
        )
        for path in node_counts
    }


def _smooth_ratios(
    blocks: list[TextBlock], ratios: dict[int, float]
) -> dict[int, float]:
    """Apply Gaussian smoothing across neighbouring blocks in the same section, then average the ratios per path."""
    totals, node_counts = Counter(), Counter()
    for i, block in enumerate(blocks):
        weighted_sum = total_weight = 0.0
        for offset, weight in _NEIGHBOUR_WEIGHTS:
            if (
                0 <= i + offset < len(blocks)
                and blocks[i + offset].element.section is block.element.section
            ):
                weighted_sum += weight * ratios[blocks[i + offset].element.path]
                total_weight += weight
        totals[block.element.path] += weighted_sum / total_weight
        node_counts[block.element.path] += 1
    return {path: totals[path] / node_counts[path] for path in node_counts}


def _compute_headline_proximity(
    elements: list[Element], headline: TextBlock | None
) -> dict[Element, float]:
    """Weight each element by its proximity to the headline, or to the first article if there is no headline.

    The weight decays with each level from that anchor up to their lowest common ancestor.
    """
    articles = (
        element
        for tag in ("article", "main")
        for element in elements
        if element.tag == tag
    )
    anchor = headline.element.parent if headline else next(articles, elements[0])
    proximity = {
        element: _DISCOUNT ** min(distance, 8)
        for distance, element in enumerate(anchor.lineage())
    }
    for element in elements:
        proximity.setdefault(element, proximity.get(element.parent))
    return proximity


def _discount_trailing_paths(scores: dict[TextBlock, float]) -> dict[TextBlock, float]:
    """Discount paths that first appear after the last top-scoring block, such as comments and teasers."""
    max_score = max(scores.values())
    last_top_block = [block for block, score in scores.items() if score == max_score][
        -1
    ]
    seen_paths = {
        last_top_block.element.path,
        *(
            block.element.path
            for block in takewhile(lambda b: b is not last_top_block, scores)
        ),
    }
    return {
        block: score if block.element.path in seen_paths else score * _TRAILING_DISCOUNT
        for block, score in scores.items()
    }


def _add_related_blocks(
    content_blocks: list[TextBlock],
    elements: list[Element],
    blocks: list[TextBlock],
    headline: TextBlock | None,
) -> list[TextBlock]:
    """Extend the content blocks with the headline and any related lead, headings, lists, quotes and tables."""
    selected, content_sections = {*content_blocks, headline}, {
        block.element.section for block in content_blocks
    }
    content_sections |= {
        element
        for element in elements
        if element.tag == "td" and element.parent.section in content_sections
    }
    selected_indices = [i for i, block in enumerate(blocks) if block in selected]
    for i, block in enumerate(blocks):
        is_heading = block.element.tag in HEADING_TAGS
        is_enclosed = (
            selected_indices[0] - (is_heading and not headline)
            <= i
            < selected_indices[-1]
            and block.element.tag not in SECTION_TAGS
        )
        if (is_enclosed or block.element.section in content_sections) and (
            block.unlinked or is_heading
        ):
            selected.add(block)
    return [block for block in blocks if block in selected]
