import math
from collections import Counter
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    by_id,
    documents,
    split_lowercase_words,
    speech,
    with_clashing_columns,
)
from wickline.llm import markov
from wickline.llm.arrays import lengths_to_offsets
from wickline.llm.markov import HiddenMarkov
from wickline.llm.scoring import fit_language_model, score_texts


def test_likelihoods_and_expected_counts_match_the_sum_over_all_paths(monkeypatch):
    monkeypatch.setattr(markov, "_SYMBOLS_AT_ONCE", 8)
    rng = np.random.default_rng(6)
    hmm = HiddenMarkov(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T
    )
    sequences = [[0, 3, 1], [2], [1, 1, 0, 2, 3], [3, 0, 0]]
    log_likelihoods = []
    counts = np.zeros((1 + 3 + 4, 3))
    for symbols in sequences:
        weighted_counts = np.zeros_like(counts)
        total_prob = 0.0
        for path in product(range(3), repeat=len(symbols)):
            cells = [
                (0, path[0]),
                *((1 + a, b) for a, b in pairwise(path)),
                *zip(np.add(symbols, 4), path),
            ]
            path_prob = math.prod(
                np.vstack([hmm.start, hmm.transition, hmm.emission])[cell]
                for cell in cells
            )
            np.add.at(weighted_counts, tuple(zip(*cells)), path_prob)
            total_prob += path_prob
        log_likelihoods.append(math.log10(total_prob))
        counts += weighted_counts / total_prob
    flattened = np.concatenate(sequences), lengths_to_offsets(
        [len(symbols) for symbols in sequences]
    )
    assert hmm.log10_likelihoods(*flattened) == pytest.approx(log_likelihoods)
    assert hmm.expected_counts(*flattened) == pytest.approx(counts.ravel(), rel=1e-4)


def test_hmm_learns_languages_and_beats_unigram_baseline_on_held_out_texts(spark):
    alphabets = ("abcdef", "mnopqr", "uvwxyz")
    train_df = documents(
        spark, [(n, speech(n, 80, alphabets[n % 3])) for n in range(300)]
    )
    model = fit_language_model(train_df, frequent_words=100)
    held_out = [speech(-n, 60, letters) for n, letters in enumerate(alphabets, 1000)]
    shuffled_words = Random(7).sample(" ".join(held_out).split(), 180)
    rows = [
        *enumerate(held_out),
        (3, " ".join(held_out)),
        (4, " ".join(shuffled_words)),
    ]
    scored = by_id(score_texts(documents(spark, rows), model, shard_bytes=1500))
    assert all(scored[n].score > scored[n].base_score + 0.3 * 60 for n in range(3))
    assert (
        scored[3].base_score == pytest.approx(scored[4].base_score)
        and scored[3].score > scored[4].score + 60
    )


def test_base_scores_are_exact_with_edge_case_rows_and_column_name_collisions(spark):
    train_rows = EDGE_CASE_ROWS[:-2]
    model = fit_language_model(
        with_clashing_columns(documents(spark, train_rows)), iterations=1
    )
    counts = Counter(
        token
        for _, text in train_rows
        for token in [*split_lowercase_words(text), None]
    )
    scored = score_texts(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS)), model
    ).collect()
    assert model.train_tokens == counts.total() and len(scored) == len(EDGE_CASE_ROWS)
    for row in scored:
        freqs = np.array(
            [
                counts[token]
                for token in [
                    *split_lowercase_words(dict(EDGE_CASE_ROWS)[row.doc_id]),
                    None,
                ]
            ]
        )
        base_score = np.log10(
            (freqs + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))
        ).sum()
        assert (
            row[1:4] == (len(freqs), np.count_nonzero(freqs), pytest.approx(base_score))
            and -math.inf < row.score < 0
        )


def test_model_trained_on_empty_input_can_score(spark):
    model = fit_language_model(documents(spark, []), iterations=1)
    assert score_texts(documents(spark, []), model).count() == 0
    assert (
        -math.inf < score_texts(documents(spark, [(1, "a b")]), model).first().score < 0
    )
