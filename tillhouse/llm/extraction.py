"""Extract the main text of web pages.

Gradient-boosted trees predict the log odds that each node of a page contains main text. Independent per-node
predictions can be inconsistent, as when a long reader comment is kept inside a dropped comment section.
Decoding therefore selects the most likely set of nodes in which every kept node has a kept parent.
"""

from __future__ import annotations

from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.boosting import BoostedTrees, fit_trees
from tillhouse.llm.corpus import make_text_udf, text_or_empty
from tillhouse.llm.dom import Forest, node_features, parse_pages
from tillhouse.llm.layouts import generate_synthetic_pages

NUM_SYNTHETIC_PAGES = 1500


def extract_main_text(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """Add or replace the `text` column with the main text of `html`, preserving all rows and other columns.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined
    by newlines in document order. A page that is null, empty or has no main text yields an empty string. Each
    page is processed whole and independently, so duplicate rows get the same text and no shuffle is needed.

    Args:
        model: A model from `fit_extractor`. Defaults to `general_extractor()`.
    """
    extract_udf = make_text_udf(
        partial(main_texts, model=model or general_extractor()), "string"
    )
    return pages.withColumn("text", extract_udf(text_or_empty("html")))


@cache
def general_extractor() -> BoostedTrees:
    """Return the default model, trained deterministically on synthetic pages only."""
    return _fit_node_classifier(generate_synthetic_pages(NUM_SYNTHETIC_PAGES))


def fit_extractor(
    labelled_pages: DataFrame, max_pages: int = 1000, max_page_bytes: int = 2**18
) -> BoostedTrees:
    """Train on synthetic pages plus a bounded sample of pages with `html` and ground-truth main `text`."""
    sample = (
        labelled_pages.select("html", "text")
        .where(F.octet_length("html") + F.octet_length("text") <= max_page_bytes)
        .orderBy(F.xxhash64("html", "text"))
        .take(max_pages)
    )
    return _fit_node_classifier(
        [*sample, *generate_synthetic_pages(NUM_SYNTHETIC_PAGES)]
    )


def main_texts(pages: pa.Array, model: BoostedTrees) -> pa.Array:
    """Return the main text of each page in an Arrow batch."""
    forest = parse_pages(pages.to_pylist())
    keep_mask = decode(
        forest, model.log_odds(node_features(forest)) * ~forest.wrappers()
    )
    blocks = [
        text if keep else "" for text, keep in zip(forest.texts, keep_mask.tolist())
    ]
    return pa.array(
        [
            "\n".join(filter(None, blocks[root : forest.ends[root]]))
            for root in forest.roots()
        ],
        pa.string(),
    )


def decode(forest: Forest, log_odds: np.ndarray) -> np.ndarray:
    """Return a mask of the nodes that maximise total log odds, given that every kept node's parent is also kept.

    Scores are computed bottom-up: a node's score is its own log odds plus the positive scores of its children.
    """
    scores = log_odds.tolist()
    parents = forest.parents.tolist()
    for node in reversed(range(len(scores))):
        if scores[node] > 0 and parents[node] != node:
            scores[parents[node]] += scores[node]
    return forest.above(np.array(scores) <= 0) == 0


def _fit_node_classifier(pages: list[tuple[str, str]]) -> BoostedTrees:
    """Fit the classifier, labelling a node positive if any text run in its subtree is a line of the main text."""
    forest = parse_pages(html for html, _ in pages)
    is_main = []
    for root, (_, text) in zip(forest.roots(), pages):
        main_lines = {" ".join(line.split()) for line in text.splitlines()} - {""}
        is_main += [
            block in main_lines for block in forest.texts[root : forest.ends[root]]
        ]
    return fit_trees(node_features(forest), forest.below(np.array(is_main)) > 0)
