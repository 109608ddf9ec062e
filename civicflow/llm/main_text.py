"""Extract the main content of web pages using line-block text density.

Stripping the markup leaves one line per text block, with blank lines where the layout changes.
Line lengths summed over a sliding window rise sharply where the body text begins and drop to zero
where it ends; the lines in between are kept. Elements marked as menus, adverts, comments or similar
boilerplate are removed with the markup. Elements marked as main content or as an article only
increase the weight of their lines.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from civicflow.llm.corpus import text_or_empty
from civicflow.llm.page_lines import Line, extract_page_lines
from civicflow.llm.words import iter_chunks

_MIN_MENU_LINKS = 3
_WORD_CHARACTER = re.compile(r"\w")


@dataclass(frozen=True)
class LineBlockConfig:
    """A window of ``lines`` lines is dense if it reaches ``surge_share`` of the page's peak density.

    Main content lines are weighted by ``mark_weight``. Article lines are too, but this does not
    raise the threshold for other lines, since the article may be a teaser next to the main story.
    """

    lines: int = 3
    surge_share: float = 0.5
    mark_weight: int = 5


def extract_main_text(
    pages_df: DataFrame, config: LineBlockConfig = LineBlockConfig()
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's full ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in page order. Malformed markup is parsed on a best-effort basis. The text is empty
    for null or empty HTML and for boilerplate-only pages. Null and duplicate IDs and URLs pass
    through unchanged, and other columns are ignored. No shuffle is required.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            texts = [
                extract_page_text(html, config) for html in chunk["text"].to_pylist()
            ]
            yield chunk.set_column(2, "text", pa.array(texts, chunk["text"].type))

    html_df = pages_df.select("page_id", "url", text_or_empty("html").alias("text"))
    return html_df.mapInArrow(extract_partition, html_df.schema)


def extract_page_text(html: str, config: LineBlockConfig = LineBlockConfig()) -> str:
    """Extract the main text from a single HTML page."""
    lines = list(_drop_menus(extract_page_lines(html)))
    if not lines:
        return ""
    steps = (
        1 if line.continues(prev_line) else 1 + config.lines
        for prev_line, line in pairwise(lines)
    )
    positions = np.cumsum([0, *steps])

    def compute_density(weights: np.ndarray) -> np.ndarray:
        # density[i] covers the window ending at position i; an extra blank line ends the last block.
        lengths = np.zeros(positions[-1] + 2)
        lengths[positions] = weights * [max(len(line.unlinked), 1) for line in lines]
        return np.convolve(lengths, np.ones(config.lines))

    weights = np.where([line.block.in_main for line in lines], config.mark_weight, 1)
    threshold = config.surge_share * compute_density(weights).max()
    density = compute_density(
        weights * np.where(_flag_article_lines(lines), config.mark_weight, 1)
    )
    dense_idx = np.flatnonzero(density >= threshold)
    empty_idx = np.flatnonzero(density == 0)
    bounds = (
        empty_idx[empty_idx < dense_idx[0]].max(initial=0),
        empty_idx[empty_idx > dense_idx[-1]].min(),
    )
    start, end = np.searchsorted(positions, bounds)
    return "\n".join(
        line.text for line in lines[_extend_to_headline(lines, start) : end]
    )


def _flag_article_lines(lines: list[Line]) -> list[bool]:
    """Flag article lines, provided they include a headline or a quarter of the non-link text."""
    article_lines = [line for line in lines if line.block.article]
    is_significant = any(
        line.block.tag == "h1" for line in article_lines
    ) or 4 * _unlinked_text_length(article_lines) >= _unlinked_text_length(lines)
    return [is_significant and line.block.article is not None for line in lines]


def _unlinked_text_length(lines: list[Line]) -> int:
    return sum(len(line.unlinked) for line in lines)


def _extend_to_headline(lines: list[Line], start: int) -> int:
    """Move ``start`` back to its article's headline, which is too short to count as dense."""
    if article := lines[start].block.article:
        for idx, line in enumerate(lines[:start]):
            if line.block.tag == "h1" and line.block.article is article:
                return idx
    return start


def _drop_menus(lines: list[Line]) -> Iterator[Line]:
    """Drop runs of link-only lines that contain at least ``_MIN_MENU_LINKS`` links in total."""
    for is_link_only, group in groupby(lines, _is_link_only):
        group_lines = list(group)
        if (
            not is_link_only
            or sum(line.links for line in group_lines) < _MIN_MENU_LINKS
        ):
            yield from group_lines


def _is_link_only(line: Line) -> bool:
    return line.links > 0 and not _WORD_CHARACTER.search(line.unlinked)
