"""Text scoring with a hidden Markov language model trained on the full corpus using Baum-Welch.

Texts are split on ASCII whitespace with A-Z lowercased, and an end token is appended. A state emits a token in
two steps. First it picks a *symbol*: the end token, one of the most frequent words, or a class of rarer words
with the same first and last characters. Then the word is drawn from its class by count, independently of the
state. The HMM parameters therefore have a fixed size and are serialized with each task, while the word counts,
which grow with the corpus, stay in a table.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from wickline.llm.arrays import (
    lengths_to_offsets,
    distinct,
    find,
    from_binary,
    row_sums,
    mix64,
    to_binary,
)
from wickline.llm.markov import HiddenMarkov
from wickline.llm.shards import SHARD_BYTES, Shards
from wickline.llm.tasks import (
    Columns,
    chunk_texts,
    sum_over_batches,
    summarize_partitions,
    sanitize_utf8,
    with_computed_columns,
)
from wickline.llm.words import Words, split_words
from wickline.scratch import materialize, scratch_scope

# Symbol ids are assigned in order: word classes, the end token, then frequent words.
_NUM_WORD_CLASSES = 1 << 13
_END_SYMBOL = _NUM_WORD_CLASSES
_SYMBOL_DTYPE = np.dtype("<u2")
# Additive smoothing for word counts. Each class also reserves one unknown word with only this count.
_PSEUDO_COUNT = 0.5
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class Alphabet:
    """Hash keys of the ``frequent`` words, plus per-symbol counts of training ``tokens`` and distinct ``words``."""

    frequent: pd.Index
    tokens: np.ndarray
    words: np.ndarray

    @property
    def weights(self) -> np.ndarray:
        """The smoothed count of each symbol."""
        return self.tokens + _PSEUDO_COUNT * np.where(
            np.arange(len(self.words)) < _END_SYMBOL, self.words + 1, 1
        )

    def symbols(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol ids of all tokens and the offsets that delimit each text."""
        ranks = self.frequent.get_indexer(words.keys)
        symbols = np.where(
            ranks < 0, _hash_word_classes(words), _END_SYMBOL + 1 + ranks
        ).astype(_SYMBOL_DTYPE)
        return np.insert(symbols, words.bounds[1:], _END_SYMBOL), lengths_to_offsets(
            words.counts + 1
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model: the full ``vocabulary`` (``key``, ``count``), the symbol alphabet and the HMM."""

    vocabulary: DataFrame
    alphabet: Alphabet
    chain: HiddenMarkov

    @property
    def train_tokens(self) -> int:
        return int(self.alphabet.tokens.sum())


def fit_language_model(
    docs: DataFrame,
    num_states: int = 16,
    iterations: int = 6,
    frequent_words: int = 8192,
    seed: int = 0,
) -> LanguageModel:
    """Train on the full ``text`` of every document, with exactly ``iterations`` passes of Baum-Welch.

    Each pass reads a materialized encoding (two bytes per token) and sums the expected counts across partitions.
    Null text is treated as a single end token. With empty input, all symbols are equally likely.
    """
    if _END_SYMBOL + frequent_words > np.iinfo(_SYMBOL_DTYPE).max:
        raise ValueError(
            f"frequent_words must be at most {np.iinfo(_SYMBOL_DTYPE).max - _END_SYMBOL}"
        )
    texts = docs.select(sanitize_utf8())
    partial_counts = summarize_partitions(
        texts, _count_words, "key long, symbol int, count long"
    )
    vocabulary = materialize(
        partial_counts.groupBy("key").agg(
            F.min("symbol").alias("symbol"), F.sum("count").alias("count")
        )
    )
    alphabet = _build_alphabet(vocabulary, texts.count(), frequent_words)

    frequencies = alphabet.weights / alphabet.weights.sum()
    chain = HiddenMarkov.around(frequencies, num_states, seed)
    with scratch_scope():
        encoded_df = materialize(
            with_computed_columns(
                texts, partial(_encode, alphabet), "symbols binary"
            ).drop("text")
        )
        for _ in range(iterations):
            counts = sum_over_batches(
                encoded_df, partial(_compute_expected_counts, chain), chain.size
            )
            chain = chain.reestimated(counts, frequencies)
    return LanguageModel(vocabulary.select("key", "count"), alphabet, chain)


def score_texts(
    docs: DataFrame, model: LanguageModel, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Score the full ``text`` of each document, returning one row per input row with its ``doc_id``.

    ``score`` is the text's log10 probability. ``base_score`` is the same under a unigram model with add-0.5 smoothing
    and one unknown word. ``n_known`` of the ``n_tokens`` tokens were seen in training. Null or empty text is treated
    as a single end token. Rows with null or duplicate ids are preserved, and empty input returns no rows.
    """
    shards = Shards.of(
        docs.select(col("doc_id").cast("long"), sanitize_utf8()), shard_bytes
    )
    counts = shards.apply(_distinct_words, "shard int, key long").join(
        model.vocabulary, "key"
    )
    return shards.apply(
        partial(_score_shard, model.alphabet, model.chain), _SCORE_SCHEMA, counts
    )


def _words(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts))


def _hash_word_classes(words: Words) -> np.ndarray:
    """Assign each word to a class by hashing its first three bytes and its last byte."""
    last_indices = words.ends - 1
    signatures = words.data[last_indices].astype(np.uint32)
    for offset in range(3):
        signatures = (
            signatures << 8
            | words.data[np.minimum(words.starts + offset, last_indices)]
        )
    return (mix64(signatures) & (_NUM_WORD_CLASSES - 1)).view(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for texts in chunk_texts(batch["text"], SHARD_BYTES):
            words = _words(texts)
            unique_indices, word_ids = distinct(words.keys)
            keys = words.keys[unique_indices].view(np.int64)
            yield {
                "key": keys,
                "symbol": _hash_word_classes(words)[unique_indices],
                "count": np.bincount(word_ids),
            }


def _build_alphabet(vocabulary: DataFrame, texts: int, frequent_words: int) -> Alphabet:
    """Build the alphabet by collecting the frequent words and per-class totals, both of bounded size."""
    frequent = (
        vocabulary.orderBy(desc("count"), "key")
        .limit(frequent_words)
        .toArrow()
        .to_pandas()
    )
    classes = vocabulary.groupBy("symbol").agg(
        F.sum("count").alias("tokens"), count("*").alias("words")
    )
    classes = classes.toArrow().to_pandas()
    token_counts = np.concatenate(
        [np.zeros(_NUM_WORD_CLASSES, np.int64), [texts], frequent["count"]]
    )
    distinct_counts = (token_counts > 0).astype(np.int64)
    token_counts[classes["symbol"]], distinct_counts[classes["symbol"]] = (
        classes["tokens"],
        classes["words"],
    )
    np.subtract.at(
        token_counts, frequent["symbol"].to_numpy(), frequent["count"].to_numpy()
    )
    np.subtract.at(distinct_counts, frequent["symbol"].to_numpy(), 1)
    return Alphabet(
        pd.Index(frequent["key"].to_numpy().view(np.uint64)),
        token_counts,
        distinct_counts,
    )


def _encode(alphabet: Alphabet, texts: pa.Array) -> Columns:
    return {"symbols": to_binary(*alphabet.symbols(_words(texts)))}


def _compute_expected_counts(chain: HiddenMarkov, batch: pa.RecordBatch) -> np.ndarray:
    return chain.expected_counts(*from_binary(batch["symbols"], _SYMBOL_DTYPE))


def _distinct_words(docs: pa.Table) -> Columns:
    keys = pd.unique(_words(docs["text"]).keys).view(np.int64)
    return {"shard": pa.repeat(docs["shard"][0], len(keys)), "key": keys}


def _score_shard(
    alphabet: Alphabet, chain: HiddenMarkov, docs: pa.Table, known: pa.Table
) -> Columns:
    words = _words(docs["text"])
    symbols, offsets = alphabet.symbols(words)
    counts = np.append(known["count"].to_numpy(), 0)[
        find(words.keys.view(np.int64), known["key"].to_numpy())
    ]
    counts = np.insert(counts, words.bounds[1:], alphabet.tokens[_END_SYMBOL])
    log_counts = np.log10(counts + _PSEUDO_COUNT)
    smoothed_total = alphabet.tokens.sum() + _PSEUDO_COUNT * (alphabet.words.sum() + 1)
    log_probs_given_symbols = row_sums(
        log_counts - np.log10(alphabet.weights)[symbols], offsets
    )
    return {
        "doc_id": docs["doc_id"],
        "n_tokens": np.diff(offsets),
        "n_known": row_sums(counts > 0, offsets),
        "base_score": row_sums(log_counts - np.log10(smoothed_total), offsets),
        "score": chain.log10_likelihoods(symbols, offsets) + log_probs_given_symbols,
    }
