"""Per-node features for main content extraction, vectorized over a whole forest."""

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.webpages.dom import (
    ARTICLE,
    HEADLINE,
    PARAGRAPH,
    ROLE_BITS,
    TEXT,
    Forest,
)

_CONTENT = ROLE_BITS["content"]


class Tree:
    """A forest stored as NumPy arrays. Nodes are in document order, so each subtree is a contiguous index range."""

    def __init__(self, forest: Forest):
        columns = (
            forest.parents,
            forest.stops,
            forest.groups,
            forest.roles,
            forest.link_chars,
        )
        self.parents, self.stops, self.groups, self.roles, self.link_chars = (
            np.array(x, np.int64) for x in columns
        )
        self.chars = np.array([len(text) for text in forest.texts], np.int64)
        self.ends_sentence = np.array(
            [text.endswith((".", "!", "?", "。")) for text in forest.texts], bool
        )
        self.nodes = np.arange(len(self.parents))
        self.is_root = self.parents == self.nodes
        self.roots = np.maximum.accumulate(self.nodes * self.is_root)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree, including the node itself."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.stops] - prefix_sums[:-1]

    def above(self, mask: np.ndarray) -> np.ndarray:
        """Count each node's ancestors where ``mask`` is true, including the node itself."""
        return np.cumsum(
            mask - np.bincount(self.stops[mask], minlength=len(mask) + 1)[:-1]
        )

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self where ``mask`` is true, falling back to its root."""
        ancestors = np.where(mask, self.nodes, self.parents)
        while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
            ancestors = next_ancestors
        return ancestors

    def highest(self, values: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Return the maximum of ``values`` within each node's group."""
        group_max = np.zeros(len(values), values.dtype)
        np.maximum.at(group_max, groups, values)
        return group_max[groups]


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def node_features(tree: Tree) -> np.ndarray:
    """Build the feature matrix, with shape ``(n_features, n_nodes)``."""
    nodes = tree.nodes
    parents = tree.parents
    roots = tree.roots
    stops = tree.stops
    is_text = tree.groups == TEXT
    chars = tree.below(tree.chars)
    link_chars = tree.below(tree.link_chars)
    n_blocks = tree.below(is_text)
    non_link_chars = chars - link_chars
    depth = tree.above(np.ones(len(nodes), bool))
    link_density = _ratio(link_chars, chars)
    page_share = _ratio(non_link_chars, non_link_chars[roots])
    n_headlines = tree.below(tree.groups == HEADLINE)
    n_articles = tree.below(tree.groups == ARTICLE)

    is_boilerplate = (tree.roles & ~_CONTENT) > 0
    is_content = tree.roles == _CONTENT
    boilerplate = tree.nearest(is_boilerplate)
    content = tree.nearest(is_content)

    # A block's container is its nearest ancestor with more than one text block. The body is the container with the
    # most non-link, non-boilerplate text on the page.
    container = tree.nearest(n_blocks > 1)[parents]
    content_chars = (tree.chars - tree.link_chars) * (
        ~is_boilerplate[boilerplate] | (n_headlines[boilerplate] > 0)
    )
    container_chars = np.bincount(container, content_chars, len(nodes))
    is_body = (container_chars == tree.highest(container_chars, roots)) & (
        container_chars > 0
    )
    n_bodies = tree.below(is_body)
    branch = tree.nearest((n_bodies[parents] > 0) & (n_bodies == 0))
    has_headline = (
        np.bincount(container[tree.groups == HEADLINE], minlength=len(nodes)) > 0
    )
    # Comments and teasers repeat a small group of blocks, one of which is mostly link text.
    link_block_ratio = _ratio(tree.below(2 * tree.link_chars > tree.chars), n_blocks)

    n_siblings = np.bincount(parents[~tree.is_root], minlength=len(nodes))[parents]
    has_next = stops < stops[parents]
    next_sibling = np.where(has_next, stops, nodes)
    prev_sibling = nodes.copy()
    prev_sibling[stops[has_next]] = nodes[has_next]

    def sum_preceding(values: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[:-1] - prefix_sums[roots]

    density_features = [
        chars,
        n_blocks,
        link_density,
        page_share,
        _ratio(chars, stops - nodes),
        _ratio(tree.below(tree.ends_sentence), n_blocks),
        tree.below(tree.groups == PARAGRAPH),
    ]
    role_features = [
        is_boilerplate,
        is_content,
        *((tree.roles[boilerplate] & bit) > 0 for bit in ROLE_BITS.values()),
        is_boilerplate[boilerplate],
        is_content[content],
        depth[boilerplate] - depth[content],
        is_boilerplate[boilerplate] & (n_bodies[boilerplate] == 0),
        n_headlines[boilerplate] > 0,
        tree.below(is_content) > 0,
        tree.above(tree.groups == ARTICLE) - (n_articles[roots] > 0),
    ]
    position_features = [
        depth,
        tree.groups,
        tree.groups[parents],
        tree.groups[container],
        tree.groups[branch],
        n_headlines + (tree.groups[parents] == HEADLINE) > 0,
        n_headlines[parents[branch]] > 0,
        sum_preceding(tree.groups == HEADLINE) - n_headlines[roots],
        _ratio(sum_preceding(tree.chars), chars[roots]),
        n_bodies > 0,
        tree.above(is_body),
        sum_preceding(is_body),
        tree.above(has_headline),
        tree.below(has_headline),
    ]
    neighbors = (prev_sibling, next_sibling, container, branch)
    context_features = [
        n_siblings,
        _ratio(non_link_chars, tree.highest(non_link_chars * ~tree.is_root, parents)),
        _ratio(chars * n_siblings, chars[parents]),
        *(
            values[neighbor]
            for neighbor in neighbors
            for values in (page_share, link_density)
        ),
        n_blocks[branch],
        n_blocks[container],
        link_block_ratio,
        link_block_ratio[container],
    ]
    return np.array(
        [*density_features, *role_features, *position_features, *context_features],
        np.float32,
    )
