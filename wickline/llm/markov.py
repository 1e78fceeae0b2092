"""Scaled forward-backward algorithm for a hidden Markov model, vectorized across sequences."""

from dataclasses import dataclass

import numpy as np

from wickline.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    slice_by_size,
)

# Maximum number of symbols whose state probabilities are held in memory, unless a single sequence is longer.
_SYMBOLS_AT_ONCE = 1 << 20
# Number of symbols whose state probabilities fit in the CPU cache.
_CACHED_SYMBOLS = 1 << 11
# Self-transition weight at the start of training. Sticky states learn languages and topics first.
_PERSISTENCE = 0.98
# Total pseudo-count for smoothing each state's emissions, distributed according to the overall symbol frequencies.
_EMISSION_PRIOR = 500.0


@dataclass(frozen=True)
class HiddenMarkov:
    """An HMM with probabilities ``start[state]``, ``transition[state, next]`` and ``emission[symbol, state]``."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def around(
        cls, frequencies: np.ndarray, n_states: int, seed: int
    ) -> "HiddenMarkov":
        """Initialize a model whose per-state emissions are random perturbations of the overall ``frequencies``."""
        noise = np.random.default_rng(seed).lognormal(
            0.0, 0.5, (len(frequencies), n_states)
        )
        emission = frequencies[:, None] * noise
        transition = _PERSISTENCE * np.eye(n_states) + (1 - _PERSISTENCE) / n_states
        return cls(
            np.full(n_states, 1 / n_states), transition, emission / emission.sum(axis=0)
        )

    @property
    def size(self) -> int:
        """The number of parameters, which is also the length of the expected counts vector."""
        return self.start.size + self.transition.size + self.emission.size

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalized over all state paths."""
        step_offsets, packed_indices = _pack_time_major(np.diff(offsets))
        packed_symbols = np.empty_like(symbols)
        packed_symbols[packed_indices] = symbols
        return row_sums(
            np.log10(self._forward(packed_symbols, step_offsets))[packed_indices],
            offsets,
        )

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the expected start, transition and emission counts (the Baum-Welch E-step)."""
        model_f32 = HiddenMarkov(
            *(
                probs.astype(np.float32)
                for probs in (self.start, self.transition, self.emission)
            )
        )
        lengths = np.diff(offsets)
        by_length = np.argsort(lengths)
        counts = np.zeros(self.size)
        for batch in slice_by_size(lengths[by_length], _SYMBOLS_AT_ONCE):
            sequence_ids = by_length[batch]
            step_offsets, packed_indices = _pack_time_major(lengths[sequence_ids])
            packed_symbols = np.empty(len(packed_indices), np.int64)
            packed_symbols[packed_indices] = symbols[
                concat_ranges(offsets[sequence_ids], lengths[sequence_ids])
            ]
            counts += model_f32._forward_backward(packed_symbols, step_offsets)
        return counts

    def reestimated(
        self, counts: np.ndarray, frequencies: np.ndarray
    ) -> "HiddenMarkov":
        """Re-estimate the model from the expected ``counts`` (the M-step), smoothed so no probability is zero."""
        n_states = len(self.start)
        start, transition, emission = np.split(
            counts.reshape(-1, n_states), [1, 1 + n_states]
        )
        start = start[0] + 1 / n_states
        transition = transition + 1 / n_states
        emission = emission + _EMISSION_PRIOR * frequencies[:, None]
        return HiddenMarkov(
            start / start.sum(),
            transition / transition.sum(axis=1, keepdims=True),
            emission / emission.sum(axis=0),
        )

    def _forward(
        self,
        symbols: np.ndarray,
        step_offsets: list[int],
        alphas: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return each symbol's probability given its prefix. Write the state probabilities to ``alphas`` if given."""
        scales = np.empty(len(symbols), self.start.dtype)
        ones = np.ones_like(self.start)
        predicted = self.start[None, :]
        for start, end in zip(step_offsets, step_offsets[1:]):
            out_buffer = None if alphas is None else alphas[start:end]
            alpha = self.emission.take(
                symbols[start:end], axis=0, out=out_buffer, mode="clip"
            )
            alpha *= predicted[: end - start]
            scales[start:end] = scale = alpha @ ones
            alpha /= scale[:, None]
            predicted = alpha @ self.transition
        return scales

    def _forward_backward(
        self, symbols: np.ndarray, step_offsets: list[int]
    ) -> np.ndarray:
        posteriors = np.empty((len(symbols), len(self.start)), self.start.dtype)
        scales = self._forward(symbols, step_offsets, posteriors)
        beta = np.ones_like(posteriors[: step_offsets[1]])
        transitions = np.zeros(self.transition.shape)
        transition_transposed = self.transition.T.copy()
        for prev_start, start, end in reversed(
            list(zip(step_offsets, step_offsets[1:], step_offsets[2:]))
        ):
            active_beta = beta[: end - start]
            posteriors[start:end] *= active_beta
            weighted_beta = self.emission.take(symbols[start:end], axis=0)
            weighted_beta *= active_beta
            weighted_beta /= scales[start:end, None]
            transitions += (
                posteriors[prev_start : prev_start + end - start].T @ weighted_beta
            )
            np.dot(weighted_beta, transition_transposed, out=active_beta)
        posteriors[: step_offsets[1]] *= beta
        emissions = np.zeros(self.emission.size)
        # Viewing pairs of floats as complex numbers accumulates the counts of two states in one operation.
        view_dtype = np.float64 if len(self.start) % 2 else np.complex128
        flat_indices = np.arange(emissions.view(view_dtype).size).reshape(
            len(self.emission), -1
        )
        for start in range(0, len(symbols), _CACHED_SYMBOLS):
            block = slice(start, start + _CACHED_SYMBOLS)
            weights = posteriors[block].astype(np.float64).view(view_dtype).ravel()
            np.add.at(
                emissions.view(view_dtype),
                flat_indices.take(symbols[block], axis=0).ravel(),
                weights,
            )
        return np.concatenate(
            [
                posteriors[: step_offsets[1]].sum(axis=0),
                (transitions * self.transition).ravel(),
                emissions,
            ]
        )


def _pack_time_major(lengths: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Pack sequences in time-major order, longest first, so the active sequences form a prefix at every time step.

    Returns the offsets of the time steps and the packed index of each symbol.
    """
    ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    offsets = lengths_to_offsets(len(lengths) - np.cumsum(np.bincount(lengths))[:-1])
    return offsets.tolist(), offsets[
        concat_ranges(np.zeros_like(lengths), lengths)
    ] + np.repeat(ranks, lengths)
