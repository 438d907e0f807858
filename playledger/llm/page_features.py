"""DOM node features for the content extraction model: markup, text length and position."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

import numpy as np

from playledger.llm.dom import TEXT_TAG, Page
from playledger.llm.page_names import (
    CAPTION_PATTERN,
    MAX_CAPTION_CHARS,
    CONTENT,
    FURNITURE,
    HEADER,
    hint,
)
from playledger.llm.tree_model import ForestFeatures, Forest
from playledger.llm.words import sizes_to_offsets

# Tags grouped by role. Unlisted tags are treated as generic containers.
_TAG_GROUPS = {
    "text": TEXT_TAG,
    "root": "body",
    "article": "article",
    "main": "main",
    "header": "header hgroup",
    "furniture": "nav menu aside footer form dialog",
    "control": "input button select label fieldset legend",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p pre",
    "list": "ul ol dl table blockquote figure details",
    "item": "li dt dd tr td th thead tbody tfoot caption figcaption summary",
    "container": "",
}
_GROUP_ID_BY_NAME = {name: group_id for group_id, name in enumerate(_TAG_GROUPS)}
_GROUP_ID_BY_TAG = {
    tag: _GROUP_ID_BY_NAME[name]
    for name, tags in _TAG_GROUPS.items()
    for tag in tags.split()
}

# Copyright and cookie notices in English, German, French and Spanish.
_LEGAL_NOTICE_PATTERN = re.compile(
    "©|copyright|rights reserved|rechte vorbehalten|droits réservés|derechos reservados"
    "|(?:uses?|verwende[nt]|utilis(?:e|ons) des|utiliza(?:mos)?|usamos) cookies"
)
_LEGAL_NOTICE_MAX_CHARS = 300
_PLAIN, _CAPTIONING, _LEGAL = range(3)

_CHAR_COUNT_BINS = (1, 12, 30, 80, 250, 1000)
# The first bin edge separates zero from even the shortest line of the longest page.
_RATIO_BINS = (1e-12, 0.1, 0.3, 0.6, 0.9, 0.999)
_VALUES_PER_FEATURE = 512
NUM_FEATURES = 19 * _VALUES_PER_FEATURE
NUM_EDGE_TYPES = 3


def _classify_text(text: str) -> int:
    if 0 < len(text) <= MAX_CAPTION_CHARS and CAPTION_PATTERN.fullmatch(text):
        return _CAPTIONING
    is_legal_notice = 0 < len(
        text
    ) <= _LEGAL_NOTICE_MAX_CHARS and _LEGAL_NOTICE_PATTERN.search(text.lower())
    return _LEGAL if is_legal_notice else _PLAIN


def _bucketize_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.digitize(numerator / np.maximum(denominator, 1), _RATIO_BINS)


def _position_relative_to(forest: Forest, is_reference: np.ndarray) -> np.ndarray:
    """Encode each node's position relative to its page's reference node.

    The codes are 0 (self), 1 (ancestor), 2 (descendant), 3 (following), 4 (preceding) and
    5 (the page has no reference node).
    """
    references_seen = np.cumsum(is_reference)
    references_seen -= (references_seen - is_reference)[forest.roots][forest.trees]
    contains_reference = forest.sum_below(is_reference) > 0
    conditions = [
        is_reference,
        contains_reference,
        forest.any_above(is_reference),
        references_seen > 0,
    ]
    return np.select(
        [*conditions, contains_reference[forest.roots][forest.trees]], range(5), 5
    )


class _NodeArrays:
    """Node attributes of a batch of pages, as arrays. Character counts exclude descendants."""

    def __init__(self, pages: Sequence[Page]):
        nodes = [node for page in pages for node in page.nodes]
        sizes = np.array([len(page.nodes) for page in pages])
        local_parents = np.array([node.parent for node in nodes])
        # In this array, a root is its own parent.
        self.parents = np.maximum(local_parents, 0) + np.repeat(
            sizes_to_offsets(sizes)[:-1], sizes
        )
        self.forest = Forest(np.where(local_parents < 0, -1, self.parents))
        self.roots = self.forest.roots[self.forest.trees]

        self.group = np.array(
            [
                _GROUP_ID_BY_TAG.get(node.tag, _GROUP_ID_BY_NAME["container"])
                for node in nodes
            ]
        )
        self.hint = np.array([hint(node.names) for node in nodes])
        self.wording = np.array([_classify_text(node.text) for node in nodes])
        self.chars = np.array([len(node.text) for node in nodes])
        self.link_chars = np.array([node.link_chars for node in nodes])
        self.echoes_title = self.among("headline", "heading")[self.parents] & np.array(
            [
                len(n.text) > 3 and n.text in page.title
                for page in pages
                for n in page.nodes
            ]
        )
        signatures: dict[tuple, int] = {}
        signature_ids = np.array(
            [signatures.setdefault((n.tag, n.names), len(signatures)) for n in nodes]
        )
        self._look = self.forest.parents * len(signatures) + signature_ids

        self.marked = self.among("furniture", "control") | (self.hint >= FURNITURE)
        is_article = self.among("article") | (self.hint == CONTENT)
        is_header = self.among("header") | (self.hint == HEADER)
        self.in_article = self.forest.any_above(is_article | self.among("main"))
        self.in_masthead = self.forest.any_above(is_header & ~is_article[self.parents])

    def among(self, *groups: str) -> np.ndarray:
        return np.isin(self.group, [_GROUP_ID_BY_NAME[name] for name in groups])

    def holds(self, mask: np.ndarray) -> np.ndarray:
        return self.forest.sum_below(mask) > 0

    def twins_of(self, mask: np.ndarray) -> np.ndarray:
        """Flag siblings with the same tag and names as a node in ``mask``, e.g. article sections."""
        return np.isin(self._look, self._look[mask]) & ~mask

    def captioned(self) -> np.ndarray:
        """Flag elements whose first text is a heading such as "3 comments"."""
        is_caption = (self.wording == _CAPTIONING) & self.among("heading")[self.parents]
        containers = self.parents[self.parents[is_caption]]
        chars_before = np.cumsum(self.chars) - self.chars
        mask = np.zeros(len(is_caption), bool)
        mask[containers[chars_before[containers] == chars_before[is_caption]]] = True
        return mask & ~self.among("root", "main", "article")

    def like_siblings(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its siblings with the same tag and names."""
        _, group_ids = np.unique(self._look, return_inverse=True)
        return np.where(
            self.among("root"), values, np.bincount(group_ids, values)[group_ids]
        )

    def headline(self) -> np.ndarray:
        """Flag each page's best headline candidate, if it scores more than half the maximum."""
        is_h1 = self.among("headline")[self.parents] & (self.chars > 0)
        score = 2 * is_h1 + 2 * self.echoes_title + 3 * ~self.in_masthead
        score += 3 * (self.chars > self.link_chars) + 4 * ~self.forest.any_above(
            self.marked
        )
        return self.forest.best_of_tree((score - 7) * (is_h1 | self.echoes_title))

    def story(self, is_headline: np.ndarray, content_chars: np.ndarray) -> np.ndarray:
        """Flag the innermost element containing both the headline and enough body text."""
        body_chars = self.forest.sum_below(content_chars * ~is_headline)
        has_enough_text = body_chars >= np.clip(0.3 * body_chars[self.roots], 1, 120)
        return self.forest.best_of_tree(
            (np.arange(len(has_enough_text)) + 1)
            * (has_enough_text & self.holds(is_headline))
        )

    def densest(self, content_chars: np.ndarray) -> np.ndarray:
        """Flag the element with the most content text in its direct child paragraphs."""
        in_paragraph = self.among("paragraph", "heading", "headline")[self.parents]
        containers = np.where(in_paragraph, self.parents[self.parents], self.parents)
        return self.forest.best_of_tree(
            np.bincount(containers, content_chars, len(content_chars))
        )


def _cross_features(*values: np.ndarray) -> np.ndarray:
    """Encode a feature cross as one integer. All features but the first must be below 8."""
    return reduce(lambda acc, value: 8 * acc + value, values)


def extract_node_features(pages: Sequence[Page]) -> ForestFeatures:
    """Build a forest from one or more pages and compute the features of each node."""
    nodes = _NodeArrays(pages)
    forest = nodes.forest
    is_text = nodes.among("text")
    is_block = nodes.among("headline", "heading", "paragraph", "list", "item")
    node_type = np.select([is_text, is_block], [0, 1], 2)
    subtree_chars = forest.sum_below(nodes.chars)

    is_headline = nodes.headline()
    contains_headline = nodes.holds(is_headline)
    is_captioned = nodes.captioned()
    in_boilerplate = forest.any_above(
        (nodes.marked | nodes.in_masthead | is_captioned) & ~contains_headline
    )
    own_content_chars = (nodes.chars - nodes.link_chars) * ~in_boilerplate
    content_chars = forest.sum_below(own_content_chars)
    is_article_root = nodes.story(is_headline, own_content_chars)
    is_densest = nodes.densest(own_content_chars)
    article_position = _position_relative_to(forest, is_article_root)
    # If no element wraps the article, its blocks are siblings of the boilerplate.
    is_flat = is_article_root[nodes.roots]
    text_node_counts = forest.sum_below(is_text)
    text_class = (forest.sum_below(nodes.wording) * (text_node_counts == 1)).astype(int)
    link_density = _bucketize_ratio(forest.sum_below(nodes.link_chars), subtree_chars)

    columns = [
        _cross_features(nodes.group, contains_headline),
        _cross_features(nodes.group, article_position),
        _cross_features(nodes.group, link_density),
        _cross_features(nodes.hint, contains_headline, node_type),
        _cross_features(
            2 * nodes.marked + nodes.in_masthead,
            contains_headline,
            nodes.holds(nodes.echoes_title),
        ),
        _cross_features(in_boilerplate, nodes.in_article, node_type),
        _cross_features(
            nodes.holds(nodes.among("control")), contains_headline, node_type
        ),
        _cross_features(np.digitize(subtree_chars, _CHAR_COUNT_BINS), node_type),
        _cross_features(
            np.digitize(
                subtree_chars / np.maximum(text_node_counts, 1), _CHAR_COUNT_BINS
            ),
            node_type,
        ),
        _cross_features(
            _bucketize_ratio(content_chars, content_chars[nodes.roots]), node_type
        ),
        _cross_features(
            _bucketize_ratio(content_chars, content_chars[nodes.parents]), node_type
        ),
        _cross_features(_position_relative_to(forest, is_headline), node_type),
        _cross_features(
            _position_relative_to(forest, is_densest), article_position, node_type
        ),
        _cross_features(
            2 * nodes.twins_of(is_article_root) + nodes.twins_of(is_densest),
            nodes.hint,
            node_type,
        ),
        _cross_features(nodes.echoes_title, article_position, node_type),
        _cross_features(2 * text_class + nodes.in_article, is_flat, node_type),
        _cross_features(is_captioned, contains_headline, node_type),
        _cross_features(
            2 * is_flat + is_article_root[nodes.parents], link_density, node_type
        ),
        _cross_features(
            _bucketize_ratio(
                nodes.like_siblings(content_chars), content_chars[nodes.parents]
            ),
            is_flat,
            node_type,
        ),
    ]
    features = (
        np.stack(columns) + np.arange(0, NUM_FEATURES, _VALUES_PER_FEATURE)[:, None]
    )
    return ForestFeatures(forest, features.T, node_type)
