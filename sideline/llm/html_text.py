"""Main-text extraction using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Prose has a high text-to-tag ratio and menus have a low one. Per-line ratios are smoothed and split
into two clusters; the dense lines locate the content, and the region around them is returned.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sideline.functions.columns import column
from sideline.llm.html_lines import HEADING_TAGS, Block, Line, parse_lines
from sideline.llm.words import make_text_udf

# Fraction of a block's score propagated to its parent. Values below 1 favour the innermost block.
PARENT_TEXT_RATIO = 0.7
# Weight of text outside an element that contains both the headline and some prose.
OFF_HEADLINE_WEIGHT = 0.1
# Lines with at least this link density are menu entries, except for paragraphs and headings.
MENU_LINK_DENSITY = 0.8


def extract_main_text(
    pages: DataFrame,
    html_col: str = "html",
    output_col: str = "text",
    sigma: float = 1.5,
) -> DataFrame:
    """Add each page's article text as ``output_col``, replacing any column of that name.

    Blocks are joined in document order with blank lines, with character references decoded and
    whitespace collapsed. ``sigma`` is the smoothing width, in lines. Null, empty or content-free
    pages produce an empty string; malformed markup is parsed on a best-effort basis. All rows are
    preserved, including duplicates, and no shuffle is required.
    """
    if sigma <= 0:
        raise ValueError("sigma must be positive.")

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article(html, sigma) for html in batch.to_pylist()], pa.string()
        )

    return pages.withColumn(
        output_col, make_text_udf(extract_batch, "string")(column(html_col))
    )


def extract_article(html: str, sigma: float) -> str:
    """Extract the article text from a single HTML page."""
    lines, blocks = parse_lines(html)
    chars = _compute_weighted_chars(lines)
    ratios = chars / [max(line.n_tags, 1) for line in lines]
    if not ratios.any():
        return ""
    smoothed = gaussian_smooth(ratios, sigma) * (ratios > 0)
    dense_idx = np.flatnonzero(smoothed >= cluster_threshold(smoothed)).tolist()
    region = _find_content_region(
        lines, blocks, dict(zip(dense_idx, chars[dense_idx], strict=True))
    )
    return "\n\n".join(line.text for line in lines[region] if not _is_boilerplate(line))


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Convolve ``values`` with a Gaussian kernel, zero-padding both ends."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the minimum value of the upper cluster in the optimal k-means split with k = 2.

    The lower centroid is fixed at zero, so a page that is all prose is not split in half.
    """
    descending = np.sort(values)[::-1]
    explained_sum_sq = np.cumsum(descending) ** 2 / np.arange(1, len(descending) + 1)
    return descending[explained_sum_sq.argmax()]


def _is_boilerplate(line: Line) -> bool:
    is_prose = line.block.tag == "p" or line.block.tag in HEADING_TAGS
    is_menu = not is_prose and line.link_chars >= MENU_LINK_DENSITY * len(line.text)
    return line.block.furniture or is_menu


def _count_prose_chars(line: Line) -> int:
    return 0 if _is_boilerplate(line) else len(line.text) - line.link_chars


def _compute_weighted_chars(lines: list[Line]) -> np.ndarray:
    chars = np.array([_count_prose_chars(line) for line in lines], float)
    for headline in (line for line in lines if line.is_headline):
        container = headline.block.article or headline.block.container
        if np.count_nonzero(chars[container.start : container.stop]) > 1:
            chars[: container.start] *= OFF_HEADLINE_WEIGHT
            chars[container.stop :] *= OFF_HEADLINE_WEIGHT
    return chars


def _find_content_region(
    lines: list[Line], blocks: list[Block], dense_chars: dict[int, float]
) -> slice:
    """Expand the dense lines to their enclosing elements, so an article keeps its short lines."""
    scores: Counter[Block] = Counter()
    for idx, chars in dense_chars.items():
        scores[lines[idx].block.container] += chars
    for block in reversed(blocks[1:]):
        # An article or main element is self-contained, so its score is not propagated.
        if block in scores and block.article is not block:
            scores[block.parent] += PARENT_TEXT_RATIO * scores[block]
    best = max(scores, key=scores.get)
    if best.article:
        return slice(best.article.start, best.article.stop)

    containers = [
        lines[idx].block.container
        for idx in dense_chars
        if best.start <= idx < best.stop
    ]
    start, stop = min(block.start for block in containers), max(
        block.stop for block in containers
    )
    if not any(line.is_headline for line in lines[start:stop]):
        start = _find_first_heading_above(lines, start)
    return slice(start, stop)


def _find_first_heading_above(lines: list[Line], start: int) -> int:
    for idx in range(start - 1, -1, -1):
        if lines[start].is_headline:
            break
        if lines[idx].block.tag in HEADING_TAGS and _count_prose_chars(lines[idx]):
            start = idx
        elif not lines[idx].block.furniture:
            break
    return start
