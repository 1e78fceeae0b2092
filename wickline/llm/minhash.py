"""Shingling and banded MinHash signatures using one-permutation hashing.

A single hash assigns a text's shingles to signature bins, and each bin keeps its minimum. An empty bin copies the
first non-empty bin in its own random probe sequence, which is the same for all texts. See Shrivastava,
"Optimal Densification for Fast and Accurate Minwise Hashing" (2017).
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wickline.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    mark_run_starts,
    mix64,
    hash_windows,
)
from wickline.llm.tasks import Columns
from wickline.llm.words import split_words


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH: sets with Jaccard similarity s share a bucket with probability 1 - (1 - s^band_bins)^bands.

    With the defaults, the false negative rate is 5e-6 at a similarity of 0.75 and 5e-8 at 0.8.
    """

    shingle_words: int = 5
    bands: int = 32
    band_bins: int = 4

    def sketch(self, texts: pa.Array) -> Columns:
        """Summarize each text's shingle set as its size, a 128-bit fingerprint and one LSH bucket per band."""
        shingles, offsets = self.shingle_sets(texts)
        bins = self.signatures(shingles, offsets).reshape(
            len(texts), self.bands, self.band_bins
        )
        buckets = mix64(np.arange(self.bands))
        for bin_index in range(self.band_bins):
            buckets = mix64(buckets + bins[:, :, bin_index])
        return {
            "n_shingles": np.diff(offsets),
            "fingerprint": [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(offsets)
            ],
            "buckets": pa.FixedSizeListArray.from_arrays(
                buckets.view(np.int64).ravel(), self.bands
            ),
        }

    def full_sets(self, texts: pa.Array) -> Columns:
        shingles, offsets = self.shingle_sets(texts)
        return {"shingles": pa.ListArray.from_arrays(offsets, shingles.view(np.int64))}

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes and the row offsets. A short text forms one shingle."""
        words = split_words(pc.ascii_lower(texts))
        keys = hash_windows(words.keys, self.shingle_words)
        is_shingle_start = words.begin_window(self.shingle_words)
        for n_words in range(1, self.shingle_words):
            starts = words.bounds[:-1][words.counts == n_words]
            keys[starts] = hash_windows(
                words.keys[starts[:, None] + np.arange(n_words)].ravel(), n_words
            )[::n_words]
            is_shingle_start[starts] = True
        shingles = keys[is_shingle_start]
        offsets = lengths_to_offsets(row_sums(is_shingle_start, words.bounds))
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first_occurrence = mark_run_starts(shingles) | mark_run_starts(
            offsets_to_row_indices(offsets)
        )
        return shingles[is_first_occurrence], lengths_to_offsets(
            row_sums(is_first_occurrence, offsets)
        )

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one signature per sorted shingle set. Bins are key ranges, so a bin's first key is its minimum."""
        n_bins = self.bands * self.band_bins
        flat_indices = offsets_to_row_indices(offsets) * n_bins + (
            (shingles >> 32) * n_bins >> 32
        ).view(np.int64)
        is_bin_min = mark_run_starts(flat_indices)
        bins = np.zeros((len(offsets) - 1, n_bins), np.uint64)
        filled = np.zeros((len(offsets) - 1, n_bins), bool)
        bins.flat[flat_indices[is_bin_min]], filled.flat[flat_indices[is_bin_min]] = (
            shingles[is_bin_min],
            True,
        )

        text_ids, empty_bins = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
        for probe_bins in self._donors:
            if not len(text_ids):
                break
            is_hit = filled[text_ids, probe_bins[empty_bins]]
            bins[text_ids[is_hit], empty_bins[is_hit]] = bins[
                text_ids[is_hit], probe_bins[empty_bins[is_hit]]
            ]
            text_ids = text_ids[~is_hit]
            empty_bins = empty_bins[~is_hit]
        return bins

    @cached_property
    def _donors(self) -> np.ndarray:
        """The bin to probe, indexed by attempt and empty bin. Probes never repeat, since the result can't change."""
        n_bins = self.bands * self.band_bins
        return np.argsort(
            mix64(np.arange(1, n_bins * n_bins + 1)).reshape(n_bins, n_bins), axis=0
        )
