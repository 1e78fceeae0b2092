"""Language identification by word frequencies, backing off to character n-grams.

A word seen in any language's training data is scored by its log frequency in each language. An out-of-vocabulary
word gets the mean score of its longest known character n-grams. A text's score is the sum over its words,
which are lowercased runs of letters. The method follows Jauhiainen et al., "HeLI, a Word-Based Backoff
Method for Language Identification" (2016).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.arrays import (
    distinct,
    offsets_to_row_indices,
    concat_ranges,
    mark_run_starts,
    hash_windows,
)
from wickline.llm.samples import stratified_sample
from wickline.llm.tasks import (
    Columns,
    chunk_texts,
    summarize_partitions,
    with_computed_columns,
)
from wickline.llm.words import Words, split_letters
from wickline.scratch import scratch_scope

UNDETERMINED = "und"
MAX_TRAINING_BYTES = 32 << 20

_LONGEST_NGRAM = 5
# An unseen feature is scored as if it occurred this many times in the language with the most training text.
_UNSEEN_PSEUDO_COUNT = 0.1


@dataclass(frozen=True)
class _Frequencies:
    """Sparse table mapping each key to its languages and their log frequencies relative to the unseen baseline."""

    keys: pd.Index
    bounds: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    @classmethod
    def of(cls, counts: pa.Table, labels: pa.Array) -> "_Frequencies":
        counts = counts.sort_by([("key", "ascending"), ("label", "ascending")])
        keys = counts["key"].to_numpy().view(np.uint64)
        occurrences = counts["count"].to_numpy()
        languages = pc.index_in(counts["label"], labels).to_numpy()
        totals = np.bincount(languages, occurrences)
        gains = np.log(
            occurrences
            / totals[languages]
            * totals.max(initial=1)
            / _UNSEEN_PSEUDO_COUNT
        )
        starts = np.flatnonzero(mark_run_starts(keys))
        return cls(
            pd.Index(keys[starts]),
            np.append(starts, len(keys)),
            languages,
            gains.astype(np.float32),
        )

    def add_to(
        self,
        scores: np.ndarray,
        text_ids: np.ndarray,
        key_ids: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Add the weighted gains of the keys at ``key_ids`` to rows ``text_ids`` of ``scores``, in place."""
        lengths = self.bounds[key_ids + 1] - self.bounds[key_ids]
        entries = concat_ranges(self.bounds[key_ids], lengths)
        flat_indices = (
            np.repeat(text_ids * scores.shape[1], lengths) + self.languages[entries]
        )
        gains = self.gains[entries] * np.repeat(weights, lengths)
        scores += np.bincount(flat_indices, gains, scores.size).reshape(scores.shape)


@dataclass(frozen=True)
class LanguageProfiles:
    """Frequency profiles for ``languages``: ``tables[0]`` holds words and ``tables[n]`` holds character n-grams."""

    languages: tuple[str, ...]
    tables: tuple[_Frequencies, ...]

    def identify(self, texts: pa.Array) -> Columns:
        words = split_letters(texts)
        scores = np.zeros((len(texts), max(1, len(self.languages))))
        key_ids = self.tables[0].keys.get_indexer(words.keys)
        known = np.flatnonzero(key_ids >= 0)
        unscored = np.flatnonzero(key_ids < 0)
        self.tables[0].add_to(
            scores, words.owners[known], key_ids[known], np.ones(len(known))
        )
        for length in range(_LONGEST_NGRAM, 0, -1):
            keys, word_ids = _character_ngrams(words, unscored, length)
            key_ids = self.tables[length].keys.get_indexer(keys)
            word_ids = word_ids[key_ids >= 0]
            key_ids = key_ids[key_ids >= 0]
            match_counts = np.bincount(word_ids, minlength=len(unscored))
            self.tables[length].add_to(
                scores,
                words.owners[unscored[word_ids]],
                key_ids,
                1 / match_counts[word_ids],
            )
            unscored = unscored[match_counts == 0]

        has_prediction = (words.counts > 0) & bool(self.languages)
        labels = np.array([*self.languages, UNDETERMINED], object)
        confidence = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        return {
            "lang_pred": labels[np.where(has_prediction, scores.argmax(axis=1), -1)],
            "lang_score": np.where(has_prediction, confidence, 0.0),
        }


def fit_languages(
    examples: DataFrame, max_training_bytes: int = MAX_TRAINING_BYTES
) -> LanguageProfiles:
    """Fit language profiles on ``text`` and ``lang``, sampling at most ``max_training_bytes`` of text.

    The byte budget is split equally across languages. It also limits the size of the profiles, which have at most
    a few entries per byte. Rows without a ``lang`` or without any letters are ignored.
    """
    with scratch_scope():
        sample = stratified_sample(examples, "lang", max_training_bytes)
        partial_counts = summarize_partitions(
            sample, _count, "label string, length int, key long, count long"
        )
        counts = (
            partial_counts.groupBy("label", "length", "key")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
    labels = counts["label"].unique().sort()
    by_length = (
        counts.filter(pc.equal(counts["length"], length))
        for length in range(_LONGEST_NGRAM + 1)
    )
    return LanguageProfiles(
        tuple(labels.to_pylist()),
        tuple(_Frequencies.of(group, labels) for group in by_length),
    )


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its normalized likelihood ``lang_score`` from the full ``text``.

    Text that is null or has no letters gets ``und`` with a score of 0, as does all text if the profiles are empty.
    Ties, e.g. for an unknown script, resolve to the first language by name. Empty input produces empty output.
    """
    return with_computed_columns(
        docs, profiles.identify, "lang_pred string, lang_score double"
    )


def _character_ngrams(
    words: Words, indices: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram keys of the space-padded words at ``indices``, and each source word's position in that list."""
    char_codes, offsets = words.characters(indices)
    word_ids = offsets_to_row_indices(offsets)
    if length == 1:
        within_word = char_codes != ord(" ")
        return char_codes[within_word].astype(np.uint64), word_ids[within_word]
    keys = hash_windows(np.append(ord(" "), char_codes).astype(np.uint64), length)[:-1]
    within_word = np.arange(len(char_codes)) + length <= offsets[1:][word_ids] + 1
    return keys[within_word], word_ids[within_word]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Count words (reported as length 0) and their character n-grams for each label."""
    for batch in batches:
        for label in batch["label"].unique():
            for texts in chunk_texts(
                batch["text"].filter(pc.equal(batch["label"], label))
            ):
                words = split_letters(texts)
                vocab_indices, codes = distinct(words.keys)
                word_counts = np.bincount(codes)
                features = [(words.keys[vocab_indices], np.arange(len(vocab_indices)))]
                features += [
                    _character_ngrams(words, vocab_indices, n)
                    for n in range(1, _LONGEST_NGRAM + 1)
                ]
                for length, (keys, word_ids) in enumerate(features):
                    unique_indices, codes = distinct(keys)
                    yield {
                        "label": pa.repeat(label, len(unique_indices)),
                        "length": np.full(len(unique_indices), length),
                        "key": keys[unique_indices].view(np.int64),
                        "count": np.bincount(codes, word_counts[word_ids]).astype(
                            np.int64
                        ),
                    }
