"""Train the main content extractor, decode its scores into a consistent node selection, and apply it to a column."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from tillhouse.llm.arrays import Ragged
from tillhouse.llm.webpages.boosting import ObliviousTree, fit_trees, log_odds
from tillhouse.llm.webpages.dom import (
    ARTICLE,
    CONTAINER,
    HEADLINE,
    ROLE_BITS,
    TEXT,
    Forest,
)
from tillhouse.llm.webpages.features import Tree, node_features
from tillhouse.llm.webpages.layouts import MAIN_LETTER, generate_example_pages

_LAYOUT_EXAMPLES = 500


def decode(parents: list[int], scores: list[float]) -> list[bool]:
    """Return a mask of the nodes that maximize the total score, subject to the tree constraints.

    A node can be selected only if its parent is, and an element with children only if at least one child is.
    """
    gains = list(scores)
    best_child = [-1] * len(parents)
    for node in reversed(range(len(parents))):
        if best_child[node] >= 0 and gains[best_child[node]] < 0:
            gains[node] += gains[best_child[node]]
        parent = parents[node]
        if parent != node:
            if gains[node] > 0:
                gains[parent] += gains[node]
            if best_child[parent] < 0 or gains[node] >= gains[best_child[parent]]:
                best_child[parent] = node
    selected = []
    for node, parent in enumerate(parents):
        selected.append(
            (parent == node or selected[parent])
            and (gains[node] > 0 or best_child[parent] == node)
        )
    return selected


@dataclass(frozen=True)
class Extractor:
    """Boosted tree model that predicts whether a node contains main content."""

    trees: list[ObliviousTree]

    def extract(self, pages: list[str | None]) -> list[str]:
        """Extract the main text of each page in a batch."""
        forest = Forest(pages)
        tree = Tree(forest)
        selected = decode(
            forest.parents, log_odds(self.trees, node_features(tree)).tolist()
        )
        blocks = np.flatnonzero(np.array(selected, bool) & (tree.groups == TEXT))
        blocks_by_page = np.split(
            blocks, np.searchsorted(blocks, tree.stops[tree.is_root])
        )[:-1]
        return [
            "\n\n".join([forest.texts[block] for block in page_blocks.tolist()])
            for page_blocks in blocks_by_page
        ]

    def main_text(self, html: Column | str) -> Column:
        """Extract a full page's article text, without menus, headers, footers, sidebars, notices, ads, forms or comments.

        Character references are decoded, whitespace within a block is collapsed, and blocks are separated by a blank
        line. Malformed markup is parsed as far as a browser would parse it. Null pages, empty pages and pages with no
        article yield an empty string. This is a column expression: it preserves all rows, including duplicates, and
        leaves other columns unchanged.
        """

        @arrow_udf("string")
        def article(pages: pa.Array) -> pa.Array:
            chunks = (
                self.extract(pages[rows].to_pylist())
                for rows, _ in Ragged.from_arrow(pages).slices(1 << 20)
            )
            return pa.concat_arrays([pa.array(chunk, pa.string()) for chunk in chunks])

        return article(make_valid_utf8(html))


def _examples_from_layouts() -> list[tuple[np.ndarray, np.ndarray]]:
    forest = Forest(generate_example_pages(_LAYOUT_EXAMPLES))
    tree = Tree(forest)
    return [
        (
            node_features(tree),
            tree.below(np.array([MAIN_LETTER in text for text in forest.texts])) > 0,
        )
    ]


def _examples_from_markup(pages: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build weakly labeled examples from pages with exactly one ``article`` or ``main`` element.

    Text in that element is labeled as main content unless it is marked up as boilerplate. Each page is also included
    with its semantic hints removed, so the model learns to recognize the layout without them.
    """
    tree = Tree(Forest(pages))
    is_article = tree.groups == ARTICLE
    in_article = tree.above(is_article) > 0
    in_boilerplate = (
        tree.above(
            in_article & ~is_article & ((tree.roles & ~ROLE_BITS["content"]) > 0)
        )
        > 0
    )
    is_main = (
        (tree.groups == TEXT)
        & in_article
        & (~in_boilerplate | (tree.groups[tree.parents] == HEADLINE))
    )
    has_single_article = tree.below(is_article)[tree.roots] == 1
    labels = tree.below(is_main)[has_single_article] > 0
    features_with_hints = node_features(tree)[:, has_single_article]
    tree.roles[:], tree.groups[is_article] = 0, CONTAINER
    return [
        (features_with_hints, labels),
        (node_features(tree)[:, has_single_article], labels),
    ]


def fit_extractor(pages: list[str]) -> Extractor:
    """Fit an extractor on the built-in layouts and any ``pages`` whose semantic markup identifies the article."""
    features, labels = zip(*_examples_from_layouts(), *_examples_from_markup(pages))
    return Extractor(fit_trees(np.hstack(features), np.concatenate(labels)))


def train_extractor(
    pages: DataFrame, max_pages: int = 100, max_page_bytes: int = 100_000
) -> Extractor:
    """Train an extractor on crawled pages with ``page_id`` and ``html`` columns. The DataFrame may be empty.

    Args:
        max_pages: maximum number of pages to train on, sampled by a hash of ``page_id``.
        max_page_bytes: larger pages are excluded from the training sample. Extraction has no size limit.
    """
    id_hash = xxhash64("page_id")
    max_hash = (
        pages.select(id_hash.alias("draw"))
        .orderBy("draw")
        .limit(max_pages)
        .agg(F.max("draw"))
        .first()[0]
    )
    sample = pages.filter(
        (id_hash <= lit(max_hash)) & (octet_length("html") <= max_page_bytes)
    )
    sample = (
        sample.select(make_valid_utf8("html").alias("html"))
        .orderBy("html")
        .take(max_pages)
    )
    return fit_extractor([row.html for row in sample])
