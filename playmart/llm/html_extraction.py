"""Extract a web page's main text by labelling its blocks with a minimum cut.

A classifier scores each block with the log odds of being content. The costs of labelling it
boilerplate or content are its source and sink capacities, respectively. Consecutive and sibling
blocks are connected by smoothness edges whose weights decay with tree distance. The minimum cut
gives the labelling with the lowest total cost, so a short line or link surrounded by content is
kept, while an isolated sentence surrounded by navigation is dropped.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.html_blocks import HEADINGS, Block, Element, parse_page
from playmart.llm.html_regions import PageLayout, Region
from playmart.llm.min_cut import solve_min_cut
from playmart.llm.tasks import add_computed_columns, map_batches, sanitize_text

# Default feature weights before training, as contributions to the log odds of content.
_PRIOR_WEIGHTS = {
    "constant": -4.0,
    "log_words": 0.4,
    "ends_a_sentence": 0.5,
    "is_paragraph": 0.5,
    "is_heading": 0.5,
    "is_title": 4.0,
    "is_in_core": 4.5,
}
# Log-odds offset per region. Learned log odds are clipped so they cannot override explicit markup.
_REGION_LOG_ODDS = {
    Region.FURNITURE: -12.0,
    Region.OUTSIDE: -6.0,
    Region.UNKNOWN: 0.0,
    Region.HINTED: 1.0,
    Region.ARTICLE: 6.0,
}
_MAX_LEARNED_LOG_ODDS = 3.0
_ALL_LINKS_LOG_ODDS = -10.0
# Penalty for labelling adjacent siblings differently; halves with each extra step in the tree.
_SMOOTHNESS, _FURTHEST_STEPS = 2.0, 8
_CAPACITY_UNITS = 1000
_SENTENCE_END = re.compile(r"""[.!?…。！？]["'”’»)]?\Z""")


@dataclass(frozen=True)
class BlockClassifier:
    """A logistic model that predicts whether a block is content from text and layout features."""

    weights: tuple[float, ...] = tuple(_PRIOR_WEIGHTS.values())

    def log_odds(self, block: Block, layout: PageLayout) -> float:
        model_score = math.sumprod(self.weights, _extract_features(block, layout))
        link_penalty = (
            0 if block is layout.title else _ALL_LINKS_LOG_ODDS * block.link_density**2
        )
        region_score = _REGION_LOG_ODDS[layout.regions[block.element]]
        return (
            region_score
            + link_penalty
            + max(-_MAX_LEARNED_LOG_ODDS, min(model_score, _MAX_LEARNED_LOG_ODDS))
        )


def extract_main_text(
    pages_df: DataFrame,
    classifier: BlockClassifier | None = None,
    *,
    html: str = "html",
) -> DataFrame:
    """Add each page's main ``text`` and its length in code points, ``n_chars``, without a shuffle.

    Removes menus, headers, footers, sidebars, notices, ads, forms, scripts and user comments.
    The remaining blocks have entities decoded and whitespace collapsed, and are joined with blank
    lines in document order. Null or empty HTML and pages without content produce an empty string;
    malformed or truncated markup is parsed on a best-effort basis. All rows and other columns are
    preserved; existing ``text`` and ``n_chars`` columns are overwritten.
    """
    extract = partial(main_text, classifier=classifier or BlockClassifier())

    def extract_batch(html_batch: pa.Array) -> dict:
        texts = list(map(extract, html_batch.to_pylist()))
        return {"text": texts, "n_chars": list(map(len, texts))}

    return add_computed_columns(
        pages_df, [sanitize_text(html)], extract_batch, "text string, n_chars bigint"
    )


def main_text(html: str, classifier: BlockClassifier) -> str:
    """Return the text of the page's blocks that the minimum cut labels as content."""
    page = parse_page(html)
    layout = PageLayout(page)
    # The cut depends only on the difference between the costs -log(1 - p) and -log(p): the log odds.
    terminal_capacities = [
        round(_CAPACITY_UNITS * classifier.log_odds(b, layout)) for b in page.blocks
    ]
    content_mask = solve_min_cut(
        terminal_capacities, _smoothness_edges(page.blocks, layout)
    )
    return "\n\n".join(
        block.text for block, is_content in zip(page.blocks, content_mask) if is_content
    )


def train_block_classifier(
    pages_df: DataFrame,
    *,
    html: str = "html",
    sample_pages: int = 1000,
    max_blocks: int = 50_000,
    prior_strength: float = 0.05,
) -> BlockClassifier:
    """Train a block classifier using labels derived from semantic article markup.

    The model can then classify pages without such markup. Samples about ``sample_pages`` pages by
    hash and fits an L2-regularised logistic regression on at most ``max_blocks`` of their blocks.
    ``prior_strength`` controls shrinkage towards the default weights, which are used unchanged if
    no sampled page has article markup.
    """
    html_df = pages_df.select(sanitize_text(html).alias("html"))
    is_sampled = F.xxhash64("html") / 2.0**64 + 0.5 < sample_pages / max(
        pages_df.count(), 1
    )
    examples_df = map_batches(
        html_df.filter(is_sampled).distinct(),
        _extract_training_examples,
        "row array<double>",
    )
    rows = examples_df.orderBy(F.xxhash64("row")).limit(max_blocks).toArrow()["row"]
    if not len(rows):
        return BlockClassifier()
    rows = rows.combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    labels, features = rows[:, 0], rows[:, 1:]
    weights = prior = np.array(BlockClassifier().weights)
    # This upper bound on the Hessian guarantees descent, whereas Newton steps can overshoot.
    hessian_bound = features.T @ features / (4 * len(rows)) + prior_strength * np.eye(
        len(prior)
    )
    while True:
        errors = 1 / (1 + np.exp(-features @ weights)) - labels
        gradient = features.T @ errors / len(rows) + prior_strength * (weights - prior)
        if np.abs(gradient).max() < 1e-8:
            return BlockClassifier(tuple(weights.round(4).tolist()))
        weights = weights - np.linalg.solve(hessian_bound, gradient)


def _extract_training_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the label and features of every block, for each page with article markup."""
    for batch in batches:
        for html in batch["html"]:
            page = parse_page(html.as_py())
            layout = PageLayout(page)
            labels = [
                float(layout.regions[b.element] is Region.ARTICLE) for b in page.blocks
            ]
            if any(labels):
                yield {
                    "row": [
                        [y, *_extract_features(b, layout)]
                        for y, b in zip(labels, page.blocks)
                    ]
                }


def _extract_features(block: Block, layout: PageLayout) -> tuple[float, ...]:
    tag = block.element.box.tag
    return (
        1.0,
        # Assume six characters per word, which also handles languages written without spaces.
        math.log1p(len(block.text) / 6),
        float(_SENTENCE_END.search(block.text[-2:]) is not None),
        float(tag in ("p", "blockquote", "pre")),
        float(tag in HEADINGS),
        float(block is layout.title),
        float(block.element in layout.core),
    )


def _smoothness_edges(
    blocks: Sequence[Block], layout: PageLayout
) -> Iterator[tuple[int, int, int]]:
    """Yield weighted edges linking each block to the previous block and to its previous sibling.

    Blocks marked as boilerplate are skipped, so an inline ad neither disconnects the surrounding
    content nor biases it towards boilerplate.
    """
    prev_index, last_child_by_parent = None, {}
    for index, block in enumerate(blocks):
        if layout.regions[block.element] is Region.FURNITURE:
            continue
        box = block.element.box
        if prev_index is not None:
            distance = _tree_distance(blocks[prev_index].element.box, box)
            yield prev_index, index, round(
                _CAPACITY_UNITS * _SMOOTHNESS / 2 ** max(distance - 2, 0)
            )
        sibling_index = last_child_by_parent.get(box.parent, prev_index)
        if sibling_index != prev_index:
            yield sibling_index, index, round(_CAPACITY_UNITS * _SMOOTHNESS / 2)
        prev_index = last_child_by_parent[box.parent] = index


def _tree_distance(left: Element, right: Element) -> int:
    for distance in range(_FURTHEST_STEPS):
        if left is right:
            return distance
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
    return _FURTHEST_STEPS
