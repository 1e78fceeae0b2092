"""Score toxicity as the per-word log-likelihood ratio of toxic and non-toxic Kneser-Ney language models.

Each model backs off from word bigrams to unigrams and then to character n-grams, so that unseen variants of
a known insult also contribute. Words are lowercased runs of letters. Every order uses continuation counts
(the distinct contexts of an n-gram) rather than raw frequencies, so a heavily duplicated passage carries no
more weight than a single copy.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count_if,
    exp,
    expr,
    lit,
    pmod,
    struct,
    zeroifnull,
)

from wickline.llm.arrays import distinct, offsets_to_row_indices, row_sums
from wickline.llm.kneser_ney import Order, ngrams
from wickline.llm.samples import stratified_sample
from wickline.llm.tasks import (
    Columns,
    chunk_texts,
    summarize_partitions,
    with_computed_columns,
)
from wickline.llm.words import Words, split_letters, split_words
from wickline.scratch import materialize, scratch_scope

MAX_TRAINING_BYTES = 12 << 20

_SPELLING_ORDER, _WORD_ORDER = 4, 2
_NUM_CODE_POINTS = 0x110000
_NUM_FOLDS = 3
_CLASSES = ("ordinary", "toxic")
_NGRAM_COLUMNS = ("level", "item", "context", "shorter", "word")
_NGRAM_SETTINGS_SCHEMA = "toxic boolean, fold int, level int, item long, context long, shorter long, word string, setting int"


@dataclass(frozen=True)
class ClassModels:
    """Character (``spelling``) and word (``wording``) models for both classes, by ascending n-gram order."""

    spelling: tuple[Order, ...]
    wording: tuple[Order, ...]

    def ratios(self, texts: pa.Array) -> Columns:
        """Return each text's toxic to non-toxic log-likelihood ratio (natural log), divided by its word count."""
        words = split_letters(texts)
        oov_indices = np.flatnonzero(self.wording[0].grams.get_indexer(words.keys) < 0)
        probabilities = np.empty((len(words.keys), 2))
        probabilities[oov_indices] = _spelling_probabilities(
            self.spelling, words, oov_indices
        )
        for order, (grams, contexts) in zip(
            self.wording, ngrams(words.keys, words.bounds, _WORD_ORDER)
        ):
            probabilities = order.predict(grams, contexts, probabilities)
        word_log_ratios = np.log(probabilities[:, 1] / probabilities[:, 0])
        ratios = row_sums(word_log_ratios, words.bounds) / np.maximum(words.counts, 1)
        return {"toxic_ratio": pa.array(ratios, mask=words.counts == 0)}


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class language models with logistic calibration: log-odds are ``(ratio - threshold) * slope``."""

    classes: ClassModels
    threshold: float
    slope: float


def fit_toxicity(
    examples: DataFrame, max_training_bytes: int = MAX_TRAINING_BYTES
) -> ToxicityModel:
    """Fit a model on ``text`` and ``toxic`` (0 or 1), sampling at most ``max_training_bytes`` of text.

    This limit also bounds the model size, which is at most a few entries per byte. The threshold is tuned on
    held-out texts using cross-validation. Rows with a missing label or text are ignored. Unless both classes
    have examples, the model classifies everything as non-toxic.
    """
    with scratch_scope():
        labelled = examples.select(
            "text", (col("toxic").cast("int") == 1).alias("toxic")
        )
        sample = stratified_sample(labelled, "toxic", max_training_bytes)
        sample = sample.withColumn("fold", pmod(F.hash("text"), lit(_NUM_FOLDS)))
        counts = materialize(_count_ngram_settings(sample))
        held_out = pa.concat_tables(
            _with_toxic_ratio(
                sample.filter(col("fold") == fold),
                _build_class_models(counts, f"without_{fold}"),
            )
            .select("label", "toxic_ratio")
            .dropna()
            .toArrow()
            for fold in range(_NUM_FOLDS)
        )
        threshold, slope = _calibrate(
            held_out["toxic_ratio"].to_numpy(), held_out["label"].to_numpy()
        )
        return ToxicityModel(_build_class_models(counts, "all"), threshold, slope)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxic_ratio``, ``toxicity`` (0 to 1) and ``is_toxic`` (true when ``toxicity`` is at least 0.5).

    Only ``text`` is read, without truncation. Texts that are null or contain no letters get a null ratio and
    a toxicity of 0. Identical texts get identical scores, and empty input produces empty output.
    """
    log_odds = (col("toxic_ratio") - model.threshold) * model.slope
    scored = _with_toxic_ratio(docs, model.classes).withColumn(
        "toxicity", zeroifnull(1 / (1 + exp(-log_odds)))
    )
    return scored.withColumn("is_toxic", col("toxicity") >= 0.5)


def _with_toxic_ratio(docs: DataFrame, class_models: ClassModels) -> DataFrame:
    return with_computed_columns(docs, class_models.ratios, "toxic_ratio double")


def _count_ngram_settings(sample: DataFrame) -> DataFrame:
    """Compute per-class n-gram continuation counts, overall (``all``) and excluding each fold (``without_<fold>``)."""
    continuations = (
        summarize_partitions(sample, _extract_ngram_settings, _NGRAM_SETTINGS_SCHEMA)
        .groupBy(*_NGRAM_COLUMNS, "toxic", "setting")
        .agg(bit_or(expr("shiftleft(1, fold)")).alias("folds"))
    )
    splits = {"all": lit(True)} | {
        f"without_{fold}": col("folds") != 1 << fold for fold in range(_NUM_FOLDS)
    }

    def count_by_class(in_split: Column) -> Column:
        counts = (
            count_if(in_split & (col("toxic") == is_toxic)).cast("int")
            for is_toxic in (False, True)
        )
        return struct(*(count.alias(name) for count, name in zip(counts, _CLASSES)))

    return continuations.groupBy(*_NGRAM_COLUMNS).agg(
        *(count_by_class(cond).alias(split) for split, cond in splits.items())
    )


def _extract_ngram_settings(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for toxic, fold in np.ndindex(2, _NUM_FOLDS):
            mask = pc.and_(
                pc.equal(batch["label"], bool(toxic)), pc.equal(batch["fold"], fold)
            )
            for texts in chunk_texts(batch["text"].filter(mask)):
                for level, columns in enumerate(
                    _iter_ngram_levels(split_letters(texts))
                ):
                    constants = {"toxic": bool(toxic), "fold": fold, "level": level}
                    yield columns | {
                        name: np.full(len(columns["item"]), x)
                        for name, x in constants.items()
                    }


def _iter_ngram_levels(words: Words) -> Iterator[dict]:
    """Yield the distinct (n-gram, continuation context) pairs for each order, starting with character n-grams.

    An n-gram is an ``item`` following a ``context``; ``shorter`` is its backoff context. The continuation context
    (``setting``) identifies the preceding item or, for the highest-order character n-grams, the containing word.
    """
    vocab_indices, _ = distinct(words.keys)
    codes, offsets = words.characters(vocab_indices)
    char_levels = list(ngrams(codes, offsets, _SPELLING_ORDER))
    char_levels.append(
        (
            char_levels[-1][0]
            + words.keys[vocab_indices][offsets_to_row_indices(offsets)],
            None,
        )
    )
    word_levels = list(ngrams(words.keys, words.bounds, _WORD_ORDER + 1))
    for levels in (char_levels, word_levels):
        items, backoff_contexts = levels[0]
        for context_len, ((grams, contexts), (continuations, _)) in enumerate(
            pairwise(levels)
        ):
            indices, _ = distinct(continuations)
            # Sort by n-gram so that the shuffle data compresses well.
            indices = indices[np.argsort(grams[indices])]
            keys = {"item": items, "context": contexts, "shorter": backoff_contexts}
            yield {
                name: values[indices].view(np.int64) for name, values in keys.items()
            } | {
                "word": (
                    words.spell(indices)
                    if levels is word_levels and not context_len
                    else pa.nulls(len(indices))
                ),
                "setting": continuations[indices].astype(np.int32),
            }
            backoff_contexts = contexts


def _collect_counts(counts: DataFrame, split: str) -> pa.Table:
    """Collect the counts for one training ``split`` to the driver.

    Most word bigrams are singletons, so these are aggregated into one row per context, with a null ``item``.
    """
    observed = counts.select(*_NGRAM_COLUMNS, f"{split}.*").filter(
        "ordinary + toxic > 0"
    )
    is_singleton = (col("level") > _SPELLING_ORDER) & expr("ordinary + toxic = 1")
    totals = (F.sum(name).cast("int").alias(name) for name in _CLASSES)
    singletons = observed.filter(is_singleton).groupBy("level", "context").agg(*totals)
    return (
        observed.filter(~is_singleton)
        .unionByName(singletons, allowMissingColumns=True)
        .toArrow()
    )


def _build_class_models(counts: DataFrame, split: str) -> ClassModels:
    """Build the models from the counts for one training ``split``, with each order backing off to the one below."""
    table = _collect_counts(counts, split)
    orders: list[Order] = []
    for level in range(_SPELLING_ORDER + _WORD_ORDER):
        at_level = pc.field("level") == level
        has_item = pc.field("item").is_valid()
        rows = table.filter(at_level & has_item).sort_by(
            [("context", "ascending"), ("item", "ascending")]
        )
        items, contexts, backoff = (
            rows[name].to_numpy().view(np.uint64)
            for name in ("item", "context", "shorter")
        )
        if level == 0:
            lower_probs = np.full((len(rows), 2), 1 / _NUM_CODE_POINTS)
        elif level == _SPELLING_ORDER:
            vocab = chunk_texts(rows["word"].combine_chunks(), 1 << 18)
            word_probs = [
                _spelling_probabilities(
                    orders, split_words(chunk), np.arange(len(chunk))
                )
                for chunk in vocab
            ]
            lower_probs = np.vstack([np.empty((0, 2)), *word_probs])
        else:
            lower_probs = (
                orders[-1]
                .probabilities[orders[-1].grams.get_indexer(backoff + items)]
                .astype(np.float64)
            )
        singletons = table.filter(at_level & ~has_item)
        singletons = singletons.take(
            pc.index_in(rows["context"], singletons["context"].combine_chunks())
        )
        orders.append(
            Order.fit(
                contexts + items,
                contexts,
                _stack_class_counts(rows),
                lower_probs,
                _stack_class_counts(singletons),
            )
        )
    return ClassModels(tuple(orders[:_SPELLING_ORDER]), tuple(orders[_SPELLING_ORDER:]))


def _stack_class_counts(counts: pa.Table) -> np.ndarray:
    return np.column_stack([counts[name].fill_null(0) for name in _CLASSES])


def _spelling_probabilities(
    char_orders: Sequence[Order], words: Words, indices: np.ndarray
) -> np.ndarray:
    """Return character-model probabilities for the words at ``indices``.

    Probabilities that would underflow are rescaled to preserve the ratio between the classes.
    """
    codes, offsets = words.characters(indices)
    probabilities = np.full((len(codes), 2), 1 / _NUM_CODE_POINTS)
    for order, (grams, contexts) in zip(
        char_orders, ngrams(codes, offsets, _SPELLING_ORDER)
    ):
        probabilities = order.predict(grams, contexts, probabilities)
    log_probs = np.column_stack(
        [row_sums(column, offsets) for column in np.log(probabilities).T]
    )
    log_probs -= np.minimum(log_probs.max(axis=1, keepdims=True) + 200, 0)
    return np.exp(np.maximum(log_probs, -400))


def _calibrate(ratios: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Grid-search the threshold that minimizes held-out errors and the slope that maximizes the likelihood."""
    if is_toxic.all() or not is_toxic.any():
        return float("inf"), 1.0
    non_toxic_median = float(np.median(ratios[~is_toxic]))
    gap = max(float(np.median(ratios[is_toxic])) - non_toxic_median, 1e-3)
    signs = np.where(is_toxic, 1.0, -1.0)

    def likelihoods(threshold: float, slope: float) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(0.5 * signs * (ratios - threshold) * slope)

    # A soft error count centers the threshold in the margin between the classes.
    threshold = max(
        non_toxic_median + np.linspace(0.1, 1, 91) * gap,
        key=lambda t: likelihoods(t, 64 / gap).sum(),
    )
    slope = max(
        np.geomspace(1, 64, 25) / gap,
        key=lambda s: np.log(likelihoods(threshold, s) + 1e-3).sum(),
    )
    return float(threshold), float(slope)
