"""Main text extraction from web pages using tag-path ratios (based on Wu, Li, Hu and Wu, 2013).

An article's paragraphs share a tag path from the root, and are longer and more heavily punctuated
than text on other paths. Text length and punctuation are therefore aggregated per path, smoothed
across paths in the same text flow, combined into one score and compared with a threshold.

The ratios alone would misclassify a long reader comment or cookie notice as the article. When the
markup identifies boilerplate or the article region, only the remaining candidate paths are scored.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import fmean

import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.llm.batches import Columns, with_computed_columns
from tickloom.llm.html_blocks import HEADINGS, PUNCTUATION, Block, Page
from tickloom.llm.html_regions import (
    ARTICLE_TAGS,
    find_candidate_blocks,
    find_opening_flow,
)

# Weight of the surrounding text flow in a path's smoothed ratios.
_SMOOTHING = 0.6


def extract_main_text(pages: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Add a ``text`` column extracted from each row's full ``html``; see :func:`main_text`.

    Pages are processed independently, so there is no shuffle and no skew from a dominant host. All
    rows are preserved, including duplicates. Null or empty pages and pages without an article yield
    an empty string. Malformed markup is parsed on a best-effort basis. Other columns are passed
    through, and an existing ``text`` column is replaced.
    """

    def extract_batch(batch: pa.Array) -> Columns:
        sources = batch.cast(pa.binary()).fill_null(b"").to_pylist()
        return [
            [
                main_text(source.decode(errors="replace"), threshold)
                for source in sources
            ]
        ]

    return with_computed_columns(pages, "html", extract_batch, "text string")


def main_text(html: str, threshold: float = 0.3) -> str:
    """Extract the blocks whose paths score at least ``threshold`` times the article body's score.

    The body is the highest-scoring text flow. The title and headings in its flow need not meet the
    threshold. Character references are decoded, whitespace within a block is collapsed, and blocks
    are joined in page order with blank lines. Tied paths are all included.
    """
    blocks, title = find_candidate_blocks(Page(html))
    path_stats = _aggregate_tag_paths(blocks)
    scores = _score_tag_paths(path_stats, _find_lead_flows(blocks, title))

    def is_content(block: Block) -> bool:
        element = block.element
        if path_stats[element.path].is_link_list():
            return block is title
        in_title_flow = title is not None and element.flow == title.element.flow
        return scores[element.path] >= threshold or (
            in_title_flow and element.tag in HEADINGS
        )

    return "\n\n".join(block.text for block in blocks if is_content(block))


@dataclass
class _TagPathStats:
    """Aggregate statistics for the blocks on one tag path."""

    flow: int
    blocks: int = 0
    chars: float = 0
    link_chars: float = 0
    marks: int = 0

    def is_link_list(self) -> bool:
        return self.link_chars > 2 * self.chars

    def ratios(self) -> tuple[float, float, float]:
        """Return total text length, text length per block, and 1 + punctuation count per block."""
        return self.chars, self.chars / self.blocks, 1 + self.marks / self.blocks


def _aggregate_tag_paths(blocks: list[Block]) -> dict[int, _TagPathStats]:
    path_stats = {
        block.element.path: _TagPathStats(block.element.flow) for block in blocks
    }
    for block in blocks:
        stats = path_stats[block.element.path]
        stats.blocks += 1
        stats.chars += len(block.text) * (1 - block.link_share)
        stats.link_chars += len(block.text) * block.link_share
        stats.marks += len(PUNCTUATION.findall(block.text))
    return path_stats


def _find_lead_flows(blocks: list[Block], title: Block | None) -> set[int | None]:
    """Return the text flows that open the article after its title."""
    if title not in blocks:
        return set()
    opening_flow = find_opening_flow(blocks[blocks.index(title) :])
    return (
        {opening_flow, title.element.flow}
        if title.element.parent.tag in ARTICLE_TAGS
        else {opening_flow}
    )


def _geometric_mean(ratios: Sequence[float]) -> float:
    return math.prod(ratios) ** (1 / len(ratios))


def _score_tag_paths(
    path_stats: dict[int, _TagPathStats], lead_flows: set[int | None]
) -> dict[int, float]:
    """Score paths by the geometric mean of their smoothed ratios, normalized so the body averages 1.

    Each path is smoothed towards the length-weighted mean of its text flow. This boosts headings,
    list items and table cells only when they appear between an article's paragraphs. Paths in
    ``lead_flows`` are smoothed towards the best flow instead, so a long body does not outweigh them.
    Link lists are not scored.
    """
    flows = defaultdict(dict)
    for path_id, stats in path_stats.items():
        if not stats.is_link_list():
            flows[stats.flow][path_id] = stats.ratios()
    if not flows:
        return {}
    flow_means, scores = {}, {}
    for flow, path_ratios in flows.items():
        weights = [path_stats[path_id].chars for path_id in path_ratios]
        flow_means[flow] = [
            fmean(values, weights) for values in zip(*path_ratios.values())
        ]
    body_flow = max(flow_means, key=lambda flow: _geometric_mean(flow_means[flow]))
    for flow, path_ratios in flows.items():
        target_means = flow_means[body_flow if flow in lead_flows else flow]
        for path_id, ratios in path_ratios.items():
            smoothed = [
                ratio + _SMOOTHING * (mean - ratio)
                for ratio, mean in zip(ratios, target_means)
            ]
            scores[path_id] = _geometric_mean(smoothed)
    body_scores = [scores[path_id] for path_id in flows[body_flow]]
    mean_body_score = fmean(
        body_scores, [path_stats[path_id].chars for path_id in flows[body_flow]]
    )
    # Clamp the mean so that rounding error cannot push it above the best path's score.
    normalizer = min(mean_body_score, max(body_scores))
    return {path_id: score / normalizer for path_id, score in scores.items()}
