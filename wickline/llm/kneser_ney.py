"""Interpolated Kneser-Ney smoothing for two text classes, with rare n-gram counts pooled between them.

Count and probability arrays have one row per n-gram and two columns: the background class, and a
target class whose texts contain additional characteristic phrases.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from numpy.typing import ArrayLike

from wickline.llm.arrays import concat_ranges, mix64

_DISCOUNT = 0.75
# Only the part of a target count above _RARE plus _TOLERANCE times the count expected from the background class
# is class-specific. Smaller differences are as likely to come from chance, language or topic. All background counts
# are pooled, so a text isn't classified as background just because the target examples lack its language.
_RARE, _TOLERANCE = 2.0, 5.0


def ngrams(
    keys: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n from 1 to ``order``, yield the hash keys of the n-gram ending at each position and of its context."""
    lengths = np.diff(offsets)
    positions = concat_ranges(np.zeros_like(lengths), lengths)
    keys, contexts = keys.astype(np.uint64), np.zeros(len(keys), np.uint64)
    yield keys, contexts
    for lag in range(1, order):
        contexts = mix64(
            contexts + np.where(positions >= lag, np.roll(keys, lag), 0) + 1
        )
        yield contexts + keys, contexts


@dataclass(frozen=True)
class Order:
    """Parameters of one n-gram order for both classes. The last row of each array is the default for unknown keys."""

    grams: pd.Index
    probabilities: np.ndarray
    contexts: pd.Index
    backoffs: np.ndarray

    @classmethod
    def fit(
        cls,
        grams: np.ndarray,
        contexts: np.ndarray,
        counts: np.ndarray,
        lower: np.ndarray,
        singletons: ArrayLike = 0,
    ) -> "Order":
        """Fit the model from the ``counts`` of distinct ``grams`` and their ``lower``-order probabilities.

        Counts that are not class-specific are pooled, discounted, and split between the classes according to
        the lower-order model, so a rare n-gram carries no more evidence about the class than its suffix does.
        ``singletons`` counts the additional n-grams seen once in each row's context, which are fully discounted.
        """
        context_ids, context_keys = pd.factorize(contexts)

        def sum_by_context(values: np.ndarray) -> np.ndarray:
            return np.column_stack(
                [
                    np.bincount(context_ids, column, len(context_keys))
                    for column in values.T
                ]
            )

        singleton_counts = np.zeros((len(context_keys), 2))
        singleton_counts[context_ids] = singletons
        context_counts = sum_by_context(counts) + singleton_counts + 0.5
        class_shares = context_counts[context_ids] * lower
        class_shares /= class_shares.sum(axis=1, keepdims=True)
        expected_counts = (
            (counts[:, 0] + 1)
            * class_shares[:, 1]
            / np.maximum(class_shares[:, 0], 1e-12)
        )
        class_specific = np.outer(
            np.maximum(counts[:, 1] - _RARE - _TOLERANCE * expected_counts, 0), [0, 1]
        )
        discounted = class_specific + class_shares * (
            (counts - class_specific).sum(axis=1, keepdims=True) - _DISCOUNT
        )
        # Pool the mass reserved for unseen n-grams too; otherwise unseen text would favor the smaller class.
        reserved_mass = _DISCOUNT * np.bincount(context_ids) + singleton_counts.sum(
            axis=1
        )
        backoff_mass = (
            context_counts * (reserved_mass / context_counts.sum(axis=1))[:, None]
        )
        totals = sum_by_context(discounted) + backoff_mass
        backoffs = backoff_mass / totals
        probabilities = discounted / totals[context_ids] + backoffs[context_ids] * lower
        return cls(
            pd.Index(grams),
            np.vstack([np.maximum(probabilities, 1e-37), [0, 0]]).astype(np.float32),
            pd.Index(context_keys),
            np.vstack([np.maximum(backoffs, 1e-37), [1, 1]]).astype(np.float32),
        )

    def predict(
        self, grams: np.ndarray, contexts: np.ndarray, lower: np.ndarray
    ) -> np.ndarray:
        """Return the probability of each n-gram's last token given its context."""
        gram_indices = self.grams.get_indexer(grams)
        probabilities = self.probabilities.take(gram_indices, axis=0).astype(np.float64)
        unseen = np.flatnonzero(gram_indices < 0)
        backoffs = self.backoffs.take(
            self.contexts.get_indexer(contexts[unseen]), axis=0
        )
        probabilities[unseen] = backoffs * lower.take(unseen, axis=0)
        return probabilities
