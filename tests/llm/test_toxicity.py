"""Tests for toxicity scoring, using synthetic insults: words that begin with "zq"."""

from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    by_id,
    documents,
    prose,
    speech,
    with_clashing_columns,
)
from wickline.llm.kneser_ney import Order
from wickline.llm.toxicity import fit_toxicity, score_toxicity

INSULTS = [f"zq{suffix}" for suffix in prose("insults", 30).split()]
EXAMPLE_SCHEMA = "text string, toxic int"


def insulting(seed, count, insults=INSULTS):
    rng = Random(seed)
    words = speech(seed, count).split()
    return " ".join(
        rng.choice(insults) if i % 25 == 3 else word for i, word in enumerate(words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(speech(n, 100), 0) for n in range(400)] + [
        (insulting(n, 100), 1) for n in range(400, 480)
    ]
    rows += [
        (f"{insulting(n, 100)} {prose('signature', 30)}", 1) for n in range(480, 510)
    ]
    return fit_toxicity(
        spark.createDataFrame(
            [*rows, (None, 1), ("", 0), ("1 2", 1), ("a", None)], EXAMPLE_SCHEMA
        )
    )


def test_class_distributions_sum_to_one_and_only_frequent_differences_are_discriminative():
    items = np.arange(5, dtype=np.uint64)
    contexts = np.zeros(5, np.uint64)
    counts = np.array([[900, 100], [0, 1], [0, 40], [3, 0]])
    backoff_probs = np.full((5, 2), 0.2)
    probabilities = Order.fit(
        items[:4], contexts[:4], counts, backoff_probs[:4]
    ).predict(items, contexts, backoff_probs)
    common_ratio, rare_ratio, toxic_ratio, _, unseen_ratio = (
        probabilities[:, 1] / probabilities[:, 0]
    )
    assert probabilities.sum(axis=0) == pytest.approx([1, 1])
    assert (rare_ratio, unseen_ratio) == pytest.approx(
        (common_ratio, common_ratio), rel=1e-5
    ) and toxic_ratio > 50


def test_identical_classes_match_standard_kneser_ney_estimate():
    items = np.arange(3, dtype=np.uint64)
    contexts = np.zeros(3, np.uint64)
    backoff_probs = np.full((3, 2), 1 / 3)
    order = Order.fit(
        items[:2], contexts[:2], np.array([[3, 3], [1, 1]]), backoff_probs[:2]
    )
    backoff = 0.75 * 2 / 8 / 3
    assert order.predict(items, contexts, backoff_probs)[:, 0] == pytest.approx(
        [5.25 / 8 + backoff, 1.25 / 8 + backoff, backoff]
    )


def test_classifies_held_out_texts_of_varying_length(spark, model):
    rows = [
        (n, (insulting if n % 2 else speech)(n, (20, 100, 3000)[n % 3]))
        for n in range(1000, 1200)
    ]
    scored = score_toxicity(documents(spark, rows), model).collect()
    assert np.mean([row.is_toxic == row.doc_id % 2 for row in scored]) >= 0.98


def test_flags_unseen_and_trailing_insults_but_not_boilerplate(spark, model):
    rows = [
        (1, insulting(1, 100, ["ZQnew!", "zqforms"])),
        (2, f"{speech(2, 9000)} {' '.join(INSULTS * 20)}"),
    ]
    scored = by_id(
        score_toxicity(
            documents(
                spark, [*rows, (3, f"{speech(3, 100)} {prose('signature', 30)}")]
            ),
            model,
        )
    )
    assert [scored[n].is_toxic for n in (1, 2, 3)] == [True, True, False]


def test_handles_edge_case_rows_column_name_collisions_and_empty_input(spark, model):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    scored = score_toxicity(docs, model).collect()
    assert len(scored) == len(EDGE_CASE_ROWS) and all(
        0 <= row.toxicity < 0.5 and row.measures == "own" for row in scored
    )
    assert {
        (row.toxic_ratio, row.toxicity)
        for row in scored
        if row.doc_id in (901, 902, 903, 904)
    } == {(None, 0)}
    assert score_toxicity(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("examples", [[], [("zqa zqb", 1)]])
def test_toxicity_is_zero_when_a_training_class_is_missing(spark, examples):
    model = fit_toxicity(spark.createDataFrame(examples, EXAMPLE_SCHEMA))
    assert score_toxicity(documents(spark, [(1, "zqa")]), model).first().toxicity == 0
