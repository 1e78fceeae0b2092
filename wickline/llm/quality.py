"""Quality filtering with two heuristic rules and a likelihood ratio of trusted text to the raw corpus.

Both corpora are modeled as multinomials over hashed unigrams and bigrams, as in Xie et al., "Data Selection for
Language Models via Importance Resampling" (2023). A threshold replaces resampling to keep results deterministic.
Tokens are case-sensitive runs of letters, of digits or of other visible characters.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wickline.llm.arrays import mark_windows, distinct, row_sums, hash_windows
from wickline.llm.tasks import (
    Columns,
    chunk_texts,
    sum_over_batches,
    sanitize_utf8,
    with_computed_columns,
)
from wickline.llm.words import split_by_char_type, split_words

_SYMBOLS = b"#*$%&|<>"
# ASCII whitespace and UTF-8 continuation bytes.
_WHITESPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_REPEAT_NGRAM_SIZE = 3
_STATISTICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class QualityModel:
    """Natural log of the trusted-to-raw probability ratio for each hash bucket."""

    log_ratios: np.ndarray

    def measure(self, texts: pa.Array) -> Columns:
        buckets, text_indices = _hash_ngrams(texts, len(self.log_ratios))
        totals = np.bincount(text_indices, self.log_ratios[buckets], len(texts))
        return {
            **_compute_text_statistics(texts),
            "quality_score": totals
            / np.maximum(np.bincount(text_indices, None, len(texts)), 1),
        }


def fit_quality(
    trusted: DataFrame, raw: DataFrame, num_buckets: int = 1 << 18, prior: float = 5.0
) -> QualityModel:
    """Fit a quality model from the n-gram counts of all ``text`` in both corpora.

    The trusted multinomial is smoothed towards the raw one with a weight of ``prior`` n-grams per bucket. A bucket
    that a small trusted set misses by chance therefore has little effect, and an empty corpus gives log ratios of 0.
    """
    trusted_counts = _count(trusted, num_buckets)
    raw_counts = _count(raw, num_buckets)
    expected_counts = (
        raw_counts * trusted_counts.sum() / raw_counts.sum()
        if raw_counts.any()
        else trusted_counts
    )
    ratios = (trusted_counts + prior) / (expected_counts + prior)
    return QualityModel(np.log(ratios / np.average(ratios, weights=raw_counts + 1e-9)))


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    min_score: float = -0.4,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add statistics of the full ``text``, its ``quality_score`` and the ``kept`` flag.

    - ``n_words``, ``word_chars``: number of words split on ASCII whitespace, and their total code points.
    - ``n_symbols``: number of characters in ``#*$%&|<>``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by trigrams that occur more than once in the text.
    - ``base_failed``: fewer than ``min_words`` words, or over ``max_repeat_percent`` of them in repeated trigrams.
    - ``quality_score``: mean log-likelihood ratio per n-gram, or 0 if there are no n-grams.
    - ``kept``: not ``base_failed``, and ``quality_score`` is at least ``min_score``. The default threshold is
      negative because scores in a uniformly high-quality corpus are centered on 0.

    Null text is treated as empty and fails. Identical texts get the same result, and empty input returns no rows.
    """
    scored_df = with_computed_columns(
        docs, model.measure, f"{_STATISTICS_SCHEMA}, quality_score double"
    )
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    flagged_df = scored_df.withColumn(
        "base_failed", (col("n_words") < min_words) | is_repetitive
    )
    return flagged_df.withColumn(
        "kept", ~col("base_failed") & (col("quality_score") >= min_score)
    )


def _hash_ngrams(texts: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of every unigram and bigram."""
    tokens = split_by_char_type(texts)
    is_bigram_start = tokens.begin_window(2)
    keys = np.concatenate([tokens.keys, hash_windows(tokens.keys, 2)[is_bigram_start]])
    return ((keys >> 32) * num_buckets >> 32).view(np.int64), np.concatenate(
        [tokens.owners, tokens.owners[is_bigram_start]]
    )


def _count(docs: DataFrame, num_buckets: int) -> np.ndarray:
    def count_ngrams(batch: pa.RecordBatch) -> np.ndarray:
        return sum(
            np.bincount(_hash_ngrams(texts, num_buckets)[0], None, num_buckets)
            for texts in chunk_texts(batch["text"])
        )

    return sum_over_batches(docs.select(sanitize_utf8()), count_ngrams, num_buckets)


def _compute_text_statistics(texts: pa.Array) -> Columns:
    words = split_words(texts)
    starts = np.flatnonzero(words.begin_window(_REPEAT_NGRAM_SIZE))
    _, ngram_ids = distinct(
        (hash_windows(words.keys, _REPEAT_NGRAM_SIZE) + words.owners.astype(np.uint64))[
            starts
        ]
    )
    is_repeated = np.zeros(len(words.keys), bool)
    is_repeated[starts] = np.bincount(ngram_ids)[ngram_ids] > 1

    encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    lines_per_text = (
        [line for line in text.split(b"\n") if line.strip()] for text in encoded
    )
    return {
        "n_words": words.counts,
        "word_chars": [
            len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES))
            for text in encoded
        ],
        "n_symbols": [
            len(text) - len(text.translate(None, _SYMBOLS)) for text in encoded
        ],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": row_sums(
            mark_windows(is_repeated, _REPEAT_NGRAM_SIZE), words.bounds
        ),
    }
