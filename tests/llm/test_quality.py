import math

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    by_id,
    documents,
    speech,
    with_clashing_columns,
    words_of,
)
from wickline.llm.quality import fit_quality, score_quality


def test_quality_statistics_match_hand_computed_values(spark):
    docs = documents(
        spark,
        [
            (1, "a b c #é\n \n \na b c #é\na b c #é \n<x|y>"),
            (2, "a b c"),
            (3, "x x x x y z w v"),
        ],
    )
    scored = by_id(
        score_quality(docs, fit_quality(docs, docs), min_words=4).drop(
            "text", "lang", "source"
        )
    )
    assert scored[1] == (1, 13, 20, 6, 1, 12, pytest.approx(0), True, False)
    assert scored[2] == (2, 3, 3, 0, 0, 0, pytest.approx(0), True, False)
    assert scored[3] == (3, 8, 8, 0, 0, 4, pytest.approx(0), False, True)


def test_score_is_mean_log_ratio_of_trusted_and_raw_multinomials(spark):
    trusted_df = documents(spark, [(1, "a b")])
    raw_df = documents(spark, [(1, "a b"), (2, "a"), (3, "c c")])
    scored = score_quality(
        trusted_df, fit_quality(trusted_df, raw_df, prior=1e-9)
    ).first()
    assert scored.quality_score == pytest.approx(
        (math.log(7 / 6) + 2 * math.log(7 / 3)) / 3, abs=1e-3
    )


def test_rejects_low_quality_text_that_passes_rules_and_keeps_clean_untrusted_text(
    spark,
):
    # Deliberately corrupt every fifth text.
    rows = [
        (n, speech(n, 90) if n % 5 else speech(n, 90).upper().replace(" ", "!! "))
        for n in range(500)
    ]
    docs = documents(spark, rows)
    scored = score_quality(
        docs, fit_quality(docs.filter("doc_id % 5 = 1"), docs)
    ).collect()
    assert all(
        row.kept == bool(row.doc_id % 5) and not row.base_failed for row in scored
    )


def test_handles_edge_cases_column_collisions_and_empty_input(spark):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    scored = score_quality(docs, fit_quality(docs.limit(0), docs)).collect()
    assert len(scored) == len(EDGE_CASE_ROWS)
    for row in scored:
        words = words_of(row.text)
        assert (row.n_words, row.word_chars, row.kept) == (
            len(words),
            len("".join(words)),
            len(words) >= 50,
        )
    assert (
        score_quality(docs.limit(0), fit_quality(docs.limit(0), docs.limit(0))).count()
        == 0
    )
