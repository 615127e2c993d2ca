"""Main-text extraction from web pages by minimum-cut labelling.

Each block of a page is a graph node. Its log-odds of being content, from a classifier and the
surrounding markup, set its capacity to the source or the sink. Blocks that are consecutive or
share a parent element are connected by edges whose weight decreases with distance in the DOM tree.
The minimum cut is the labelling that best satisfies both the per-block and the pairwise terms.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.llm import frames
from gaugeline.llm.fitting import fit_map_estimate, sigmoid
from gaugeline.llm.html_blocks import Block, Region, split_into_blocks
from gaugeline.llm.min_cut import min_cut_source_side

# The classifier's features and their prior weights, in log-odds.
PRIOR_WEIGHTS = {
    "bias": -3.9,
    "log_length": 0.8,
    "link_share": -8.0,
    "ends_sentence": 0.7,
    "is_paragraph": 0.7,
    "is_heading": 1.5,
    "is_headline": 5.0,
    "family_share": 4.0,
    "in_largest_family": 4.5,
    "claims_copyright": -2.0,
}

_MAX_LOG_ODDS = 4.0
# Log-odds contributed by markup, keyed by the page's most informative region and then by the block's region.
_MARKUP_LOG_ODDS = {
    Region.ARTICLE: {Region.ARTICLE: 5.0, Region.MAIN: -1.0, Region.UNMARKED: -4.5},
    Region.MAIN: {Region.ARTICLE: 1.0, Region.MAIN: 1.0, Region.UNMARKED: -4.5},
    Region.UNMARKED: {Region.ARTICLE: 1.0, Region.MAIN: 1.0, Region.UNMARKED: 0.0},
}
_BOILERPLATE_LOG_ODDS = -10.0
# A region needs this fraction of the non-boilerplate text to be informative, since teasers are also marked as articles.
_MIN_REGION_SHARE = 0.15
# Penalty for labelling two siblings differently: two such neighbours outweigh the classifier, but one does not.
# It decays with the square of the tree distance and is scaled down sharply across regions.
_SIBLING_COST = 2.5
_ACROSS_REGIONS = 0.05
_FAR_STEPS = 8
_CAPACITY_UNITS = 100


def fit_block_classifier(
    pages: DataFrame, sample_pages: int = 500, max_blocks: int = 50_000
) -> dict[str, float]:
    """Fit the classifier's weights to a crawl, using at most ``max_blocks`` blocks from about ``sample_pages`` pages.

    Labels come from pages whose markup identifies the article or the boilerplate. The features describe
    text and structure, so they generalise to pages without such markup. Returns the prior if there are no labels.
    """
    sample = pages.sample(
        min(1.0, sample_pages / max(pages.count(), 1)), seed=0
    ).select(frames.valid_text("html"))
    examples = frames.map_batches(
        sample, _extract_labelled_blocks, "features array<double>, is_content boolean"
    )
    rows = (
        examples.orderBy(F.xxhash64("features"), "is_content")
        .limit(max_blocks)
        .collect()
    )
    features = np.array([row.features for row in rows]).reshape(
        len(rows), len(PRIOR_WEIGHTS)
    )

    def predict_with_jacobian(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        probs = sigmoid(features @ weights)
        return probs, features * (probs * (1 - probs))[:, None]

    labels = np.array([row.is_content for row in rows], bool)
    prior = np.array(list(PRIOR_WEIGHTS.values()))
    # Blocks from the same site are highly correlated, so scale the prior's strength with the sample size.
    weights = fit_map_estimate(
        predict_with_jacobian, labels, prior, stiffness=1 + len(rows) / 4
    )
    return dict(zip(PRIOR_WEIGHTS, weights.tolist()))


def _extract_labelled_blocks(column: pa.Array) -> frames.Columns:
    features, labels = [], []
    for page in column.drop_null().to_pylist():
        blocks = split_into_blocks(page)
        for block, values in zip(blocks, _extract_block_features(blocks)):
            if block.element.region not in (Region.UNMARKED, Region.MAIN):
                features.append([float(value) for value in values])
                labels.append(block.element.region is Region.ARTICLE)
    return {"features": features, "is_content": labels}


def extract_main_text(
    pages: DataFrame, weights: Mapping[str, float] = PRIOR_WEIGHTS
) -> DataFrame:
    """Add ``text``, the content blocks of ``html`` joined by single spaces in page order, and its length ``n_chars``.

    Null, empty or boilerplate-only HTML yields empty text. Malformed or truncated markup is
    parsed on a best-effort basis. A block is excluded when both labels have the same cost.
    """
    extract = partial(_extract_page_text, [weights[name] for name in PRIOR_WEIGHTS])

    def extract_batch(column: pa.Array) -> frames.Columns:
        texts = list(map(extract, column.fill_null("").to_pylist()))
        return {"text": texts, "n_chars": list(map(len, texts))}

    return frames.annotate(
        pages, extract_batch, "text string, n_chars long", frames.valid_text("html")
    )


def _extract_page_text(weights: list[float], page: str) -> str:
    blocks = split_into_blocks(page)
    terminal_capacities = []
    for features, markup_log_odds in zip(
        _extract_block_features(blocks), _markup_log_odds(blocks)
    ):
        log_odds = max(
            -_MAX_LOG_ODDS, min(_MAX_LOG_ODDS, math.sumprod(weights, features))
        )
        terminal_capacities.append(
            round(_CAPACITY_UNITS * (log_odds + markup_log_odds))
        )
    return " ".join(
        blocks[index].text
        for index in sorted(
            min_cut_source_side(terminal_capacities, _smoothness_edges(blocks))
        )
    )


def _extract_block_features(blocks: list[Block]) -> Iterator[tuple[float, ...]]:
    """Yield each block's feature vector, in ``PRIOR_WEIGHTS`` order.

    A family is a group of sibling blocks, and ``family_share`` is its fraction of the non-link text. The largest
    family also includes the lists, tables and quotations nested in it.
    """
    chars_by_parent = Counter()
    for block in blocks:
        if block.element.region in _MARKUP_LOG_ODDS:
            chars_by_parent[block.element.parent or block.element] += len(
                block.text
            ) * (1 - block.link_share)
    largest_parent = max(chars_by_parent, key=chars_by_parent.get, default=None)
    non_link_chars = max(chars_by_parent.total(), 1)
    for block in blocks:
        element = block.element
        in_largest = element.region in _MARKUP_LOG_ODDS and element.lies_in(
            largest_parent, 4
        )
        yield (
            1.0,
            math.log(len(block.text) / 50),
            block.link_share,
            block.text[-1] in ".!?…。！？",
            element.name in ("p", "blockquote", "pre"),
            element.name in ("h1", "h2", "h3", "h4", "h5", "h6"),
            element.name == "h1",
            chars_by_parent[largest_parent if in_largest else element.parent]
            / non_link_chars,
            in_largest,
            "©" in block.text,
        )


def _markup_log_odds(blocks: list[Block]) -> Iterator[float]:
    """Yield each block's markup log-odds. Links get only half of a positive score, so link lists can still be excluded."""
    chars_by_region = Counter()
    for block in blocks:
        chars_by_region[block.element.region] += len(block.text)
    min_chars = _MIN_REGION_SHARE * sum(
        chars_by_region[region] for region in _MARKUP_LOG_ODDS
    )
    log_odds_by_region = next(
        table
        for region, table in _MARKUP_LOG_ODDS.items()
        if chars_by_region[region] >= min_chars
    )
    for block in blocks:
        log_odds = log_odds_by_region.get(block.element.region, _BOILERPLATE_LOG_ODDS)
        yield log_odds * (1 - block.link_share / 2) if log_odds > 0 else log_odds


def _smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    """Yield weighted edges connecting each block to the previous block and to its previous sibling."""
    last_index_by_parent = {}
    for index, block in enumerate(blocks):
        element = block.element
        for prev_index in {index - 1, last_index_by_parent.get(element.parent, -1)} - {
            -1
        }:
            neighbour = blocks[prev_index].element
            weight = (
                _SIBLING_COST / max(element.steps_to(neighbour, _FAR_STEPS) / 2, 1) ** 2
            )
            if neighbour.region is not element.region:
                weight *= _ACROSS_REGIONS
            yield prev_index, index, round(_CAPACITY_UNITS * weight)
        last_index_by_parent[element.parent] = index
