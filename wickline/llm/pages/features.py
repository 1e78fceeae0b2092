"""Features of DOM nodes: tags, attribute tokens, subtree density, depth and sibling statistics.

No feature depends on the words in the text, so they are language-independent.
"""

import re
from collections.abc import Callable, Iterator

import numpy as np

from wickline.llm.arrays import lengths_to_offsets
from wickline.llm.pages.dom import TEXT, Forest

# Tags and common class, id and role tokens, grouped by the page section they indicate.
_TAG_GROUPS = {
    "text": TEXT,
    "paragraph": "p",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl li dt dd",
    "quote": "blockquote pre",
    "table": "table thead tbody tr td th caption",
    "figure": "figure figcaption",
    "article": "article",
    "main": "main",
    "header": "header",
    "margin": "nav menu aside footer dialog address",
    "form": "form fieldset button",
}
_TOKEN_GROUPS = {
    "named_content": "article body content entry main post prose story text txt",
    "named_header": "header head hd hdr masthead top topbar banner brand logo",
    "named_margin": """nav navbar navigation menu breadcrumb crumb pager pagination toolbar footer foot ftr
        bottom copyright legal contentinfo colophon sidebar side aside rail widget complementary""",
    "named_extra": """ad advert advertisement advertising adsbygoogle sponsor sponsored promo promotion share sharing
        social related recommended recommendation popular trending teaser more tag meta byline author bio""",
    "named_notice": """cookie consent gdpr notice notification alert alertdialog popup modal overlay dialog paywall
        disclaimer newsletter subscribe signup login search""",
    "named_comment": "comment commentlist cmt reply replies respond response discussion thread feedback reaction",
}
_GROUPS = [*_TAG_GROUPS, *_TOKEN_GROUPS, "hidden"]
_BIT = {group: 1 << index for index, group in enumerate(_GROUPS)}
_TAG_BITS = {
    tag: _BIT[group] for group, tags in _TAG_GROUPS.items() for tag in tags.split()
}
_TOKEN_BITS = {
    token: _BIT[group]
    for group, tokens in _TOKEN_GROUPS.items()
    for token in tokens.split()
}
_BOILERPLATE_MASK = sum(
    _BIT[group]
    for group in ("margin", "named_extra", "named_notice", "named_comment", "hidden")
)

_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?:^|\s)(?:class|id|role|itemprop|aria-label)\s*=\s*("[^"]*"|'[^']*'|\S+)""",
    re.IGNORECASE,
)
_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_PATTERN = re.compile(
    r"""display:\s*none|visibility:\s*hidden|aria-hidden=["']?true|[\s"']hidden(?![\w-])""",
    re.IGNORECASE,
)
_SENTENCE_ENDS = tuple('.!?。！？"”')
# Only non-link characters beyond this threshold count towards a text run's prose length.
_SHORT_CHARS = 20


class Tree:
    """Array representation of a forest's structure. Each root is its own parent."""

    def __init__(self, forest: Forest):
        self.ends = np.array(forest.ends, np.int64)
        self.nodes = np.arange(len(self.ends))
        parents = np.array(forest.parents, np.int64)
        self.is_root = parents < 0
        self.parents = np.where(self.is_root, self.nodes, parents)
        self.roots = np.maximum.accumulate(np.where(self.is_root, self.nodes, 0))
        self.depths = self.on_path(np.ones_like(self.nodes)).astype(np.int64) - 1

    def in_subtree(self, values: np.ndarray) -> np.ndarray:
        """Sum integer ``values`` over each node and its descendants."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def on_path(self, values: np.ndarray) -> np.ndarray:
        """Sum integer ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.ends, values, len(values) + 1)[:-1])

    def earlier_in_page(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[:-1] - prefix_sums[self.roots]

    def among_children(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.parents, values * ~self.is_root, len(values))

    def best_in_page(self, values: np.ndarray) -> np.ndarray:
        """Return the argmax of ``values`` within each node's page, breaking ties by document order."""
        return np.lexsort((-values, self.roots))[self.roots]


def node_features(forest: Forest, tree: Tree) -> np.ndarray:
    """Return the feature matrix, with one row per feature and one column per node."""
    return np.array(
        [values.astype(np.float32) for values in _iter_features(forest, tree)]
    )


def _iter_features(forest: Forest, tree: Tree) -> Iterator[np.ndarray]:
    flags = _map_distinct(
        lambda tag: _TAG_BITS.get(tag, 0), forest.tags
    ) | _map_distinct(_get_attribute_flags, forest.attributes)
    in_group = {
        group: (flags & bit > 0).astype(np.int64) for group, bit in _BIT.items()
    }
    node_chars = np.fromiter(map(len, forest.texts), np.int64)
    node_link_chars = np.array(forest.link_chars, np.int64)
    chars, link_chars, run_counts = map(
        tree.in_subtree, (node_chars, node_link_chars, in_group["text"])
    )
    node_prose_chars = np.maximum(node_chars - 2 * node_link_chars - _SHORT_CHARS, 0)
    prose_chars = tree.in_subtree(node_prose_chars)
    title_counts = tree.in_subtree(in_group["title"])
    # Exempt nodes that contain a title: an article's wrapper may be named after adjacent boilerplate, such as a sidebar.
    boilerplate_depth = tree.on_path(
        (flags & (_BOILERPLATE_MASK | _BIT["named_margin"] | _BIT["form"]) > 0)
        & (title_counts == 0)
    )

    yield from in_group.values()
    yield from (tree.on_path(in_group[group]) for group in _GROUPS[1:])
    yield from (boilerplate_depth, title_counts, tree.depths)
    for group in ("article", "main", "named_content", "form"):
        subtree_counts = tree.in_subtree(in_group[group])
        yield from (subtree_counts, subtree_counts[tree.roots])

    link_density = _share(link_chars, chars)
    sentence_counts = tree.in_subtree(
        np.array([text.endswith(_SENTENCE_ENDS) for text in forest.texts], np.int64)
    )
    tag_counts = tree.in_subtree(
        np.array(forest.inline_tags, np.int64) + 1 - in_group["text"]
    )
    content_chars = tree.in_subtree(node_prose_chars * (boilerplate_depth == 0))
    subtree_features = [
        chars,
        run_counts,
        link_density,
        _share(chars, run_counts),
        _share(content_chars, content_chars[tree.roots]),
    ]
    yield from (
        _share(chars, tag_counts),
        _share(sentence_counts, run_counts),
        _share(prose_chars, prose_chars[tree.roots]),
        chars[tree.roots],
    )
    for node_indices in (tree.nodes, tree.parents, tree.parents[tree.parents]):
        yield from (values[node_indices] for values in subtree_features)

    yield from _sibling_features(forest, tree, chars, link_density, run_counts)
    grandparents = tree.parents[tree.parents]
    content_scores = np.bincount(
        grandparents,
        np.sqrt(node_prose_chars) * np.where(boilerplate_depth > 0, 0.1, 1.0),
        len(grandparents),
    )
    heading_scores = (
        (2 * in_group["title"] + in_group["heading"])
        * (boilerplate_depth == 0)
        * (link_density < 0.5)
    )
    title_node = tree.best_in_page(
        heading_scores
        * (1 + 0.4 * _share(content_chars, content_chars[tree.roots])[tree.parents])
    )
    yield from (
        _share(content_scores, content_scores[tree.best_in_page(content_scores)])[
            grandparents
        ],
        tree.earlier_in_page(in_group["title"]),
    )
    yield _share(tree.earlier_in_page(node_prose_chars), prose_chars[tree.roots])
    for reference_node in (title_node, tree.best_in_page(content_scores)):
        yield from _relative_position_features(reference_node, tree, node_prose_chars)


def _sibling_features(
    forest: Forest,
    tree: Tree,
    chars: np.ndarray,
    link_density: np.ndarray,
    run_counts: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield features that compare each node with its siblings and detect nesting in repeated containers."""
    sibling_counts = tree.among_children(chars > 0)[tree.parents]
    yield from (
        sibling_counts,
        _share(chars, chars[tree.parents]),
        _share(chars * sibling_counts, chars[tree.parents]),
    )
    next_sibling = np.where(tree.ends < tree.ends[tree.parents], tree.ends, -1)
    prev_sibling = np.full(len(next_sibling), -1)
    prev_sibling[next_sibling[next_sibling >= 0]] = tree.nodes[next_sibling >= 0]
    for sibling in (prev_sibling, next_sibling):
        yield from (
            np.where(sibling < 0, -1, values[sibling])
            for values in (chars, link_density)
        )
    signature_to_id: dict[tuple[int, str, str], int] = {}
    signature_ids = [
        signature_to_id.setdefault(key, len(signature_to_id))
        for key in zip(tree.parents.tolist(), forest.tags, forest.attributes)
    ]
    repeat_counts = np.bincount(signature_ids)[signature_ids]
    yield from (repeat_counts, tree.on_path((repeat_counts > 1) & (run_counts > 1)))


def _relative_position_features(
    reference_node: np.ndarray, tree: Tree, node_prose_chars: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each node's position relative to its page's ``reference_node``, in tree levels and prose characters."""
    contains_reference = (tree.nodes <= reference_node) & (reference_node < tree.ends)
    is_branching = tree.among_children(tree.ends > tree.nodes) > 1
    prose_offsets = tree.earlier_in_page(node_prose_chars)
    yield from (
        contains_reference,
        np.sign(tree.nodes - reference_node),
        prose_offsets - prose_offsets[reference_node],
    )
    # The reference node's container is its nearest ancestor that has additional prose.
    prose_chars = tree.in_subtree(node_prose_chars)
    container_depth = tree.on_path(
        contains_reference & (prose_chars > prose_chars[reference_node])
    )
    yield container_depth[reference_node] - container_depth
    for node_mask in (np.ones_like(contains_reference), is_branching):
        depth = tree.on_path(node_mask)
        common_depth = tree.on_path(node_mask & contains_reference)
        yield from (
            depth - common_depth,
            depth[reference_node] - common_depth,
            common_depth,
        )


def _get_attribute_flags(attributes: str) -> int:
    """Return a bitmask of the groups matched by an element's attributes."""
    flags = _BIT["hidden"] if _HIDDEN_PATTERN.search(attributes) else 0
    for token in _TOKEN_PATTERN.findall(
        " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes))
    ):
        flags |= _TOKEN_BITS.get(token.lower()) or _TOKEN_BITS.get(
            token.lower().removesuffix("s"), 0
        )
    return flags


def _map_distinct(function: Callable[[str], int], values: list[str]) -> np.ndarray:
    results = {value: function(value) for value in set(values)}
    return np.fromiter(map(results.get, values), np.int64, len(values))


def _share(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
