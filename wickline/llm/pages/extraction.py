"""Extract the main text of web pages by classifying DOM nodes with gradient-boosted trees.

The model predicts the log-odds that each node contains main text. Thresholding nodes independently could keep a
paragraph inside a dropped container, so each page is decoded jointly. The decoder returns the most likely
selection in which every selected node has a selected parent and every selected element has a selected child.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import batched, compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, from_json, length, lit, to_json

from wickline.llm.arrays import lengths_to_offsets
from wickline.llm.pages.boosting import BoostedTrees, fit_trees
from wickline.llm.pages.dom import Forest
from wickline.llm.pages.features import Tree, node_features
from wickline.llm.pages.practice import practice_page
from wickline.llm.samples import stratified_sample
from wickline.llm.tasks import Columns, with_computed_columns
from wickline.scratch import scratch_scope

MAX_TRAINING_BYTES = 16 << 20
_PAGES_PER_BATCH = 200


@dataclass(frozen=True)
class Extractor:
    trees: BoostedTrees

    def extract(self, pages: pa.Array) -> Columns:
        forest = Forest()
        for html in pages.fill_null("").to_pylist():
            forest.add_page(html)
        tree = Tree(forest)
        has_text = np.array([bool(text) for text in forest.texts])
        is_main = (
            decode(tree, self.trees.log_odds(node_features(forest, tree)), has_text)
            & has_text
        ).tolist()
        page_bounds = pairwise([*np.flatnonzero(tree.is_root), len(is_main)])
        return {
            "text": [
                "\n".join(compress(forest.texts[start:end], is_main[start:end]))
                for start, end in page_bounds
            ]
        }


def fit_extractor(
    labeled_pages: DataFrame | None = None,
    practice_pages: int = 3000,
    max_training_bytes: int = MAX_TRAINING_BYTES,
) -> Extractor:
    """Train an extractor on ``practice_pages`` synthetic pages, plus a sample of ``labeled_pages`` if given.

    Labeled pages have ``html`` and its main ``text``, one block per line. ``max_training_bytes`` caps the sample.
    """
    examples = [practice_page(seed) for seed in range(practice_pages)]
    if labeled_pages is not None:
        pairs = labeled_pages.select(
            lit(0).alias("all"), to_json(array("html", "text")).alias("text")
        )
        with scratch_scope():
            sample = stratified_sample(pairs, "all", max_training_bytes).orderBy("text")
            examples += [
                row[0]
                for row in sample.select(from_json("text", "array<string>")).collect()
            ]
    features, labels = map(
        np.hstack,
        zip(
            *map(
                _build_training_data, batched(examples or [("", "")], _PAGES_PER_BATCH)
            )
        ),
    )
    if not labels.any():
        raise ValueError("no training page holds any of its main text")
    return Extractor(fit_trees(features, labels))


def extract_main_text(pages: DataFrame, extractor: Extractor) -> DataFrame:
    """Add ``text``, the main text extracted from the full ``html``, and ``n_chars``, its length in code points.

    Blocks are emitted in document order, one per line; ``<br>`` ends a block. Character references are decoded,
    and whitespace within a block is collapsed to single spaces. Null, empty or boilerplate-only pages produce an
    empty string. A node with zero log-odds is dropped. Extraction is deterministic, and empty input produces
    empty output.
    """
    extracted = with_computed_columns(
        pages, extractor.extract, "text string", column="html"
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def decode(tree: Tree, log_odds: np.ndarray, has_text: np.ndarray) -> np.ndarray:
    """Return a mask of the consistent node set with the highest total log-odds, by dynamic programming over depth."""
    by_depth = np.argsort(tree.depths, kind="stable")
    levels = [
        by_depth[start:end]
        for start, end in pairwise(lengths_to_offsets(np.bincount(tree.depths)))
    ]
    scores = log_odds.copy()
    best_child_scores = np.where(has_text, 0.0, -np.inf)
    for depth, nodes in reversed(list(enumerate(levels))):
        scores[nodes] += np.minimum(best_child_scores[nodes], 0)
        if depth:
            np.add.at(scores, tree.parents[nodes], np.maximum(scores[nodes], 0))
            np.maximum.at(best_child_scores, tree.parents[nodes], scores[nodes])
    is_candidate = (scores > 0) | (
        ~tree.is_root & (scores == best_child_scores[tree.parents])
    )
    return tree.on_path(~is_candidate) == 0


def _build_training_data(
    examples: Iterable[tuple[str | None, str | None]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return features and labels for nodes with text in their subtree. A label is true if any of it is main text."""
    forest, is_main = Forest(), []
    for html, text in examples:
        forest.add_page(html or "")
        main_blocks = {" ".join(line.split()) for line in (text or "").split("\n")} - {
            ""
        }
        is_main += [
            node_text in main_blocks for node_text in forest.texts[len(is_main) :]
        ]
    tree = Tree(forest)
    subtree_has_text = (
        tree.in_subtree(np.array([bool(text) for text in forest.texts])) > 0
    )
    return (
        node_features(forest, tree)[:, subtree_has_text],
        tree.in_subtree(np.array(is_main))[subtree_has_text] > 0,
    )
