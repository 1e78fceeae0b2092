import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    by_id,
    documents,
    prose,
    speech,
    with_clashing_columns,
)
from wickline.llm.language import fit_languages, identify_language


def predict_languages(spark, examples, *texts):
    profiles = fit_languages(
        documents(spark, [(0, text, lang) for lang, text in examples])
    )
    predictions = by_id(identify_language(documents(spark, enumerate(texts)), profiles))
    return [
        (predictions[n].lang_pred, predictions[n].lang_score) for n in range(len(texts))
    ]


def test_scores_known_words_by_frequency_and_unknown_words_by_longest_known_ngrams(
    spark,
):
    examples = [
        ("aa", "both both both stoneq qqq"),
        ("bb", "both stones stoned stoner stonex"),
    ]
    shared, known, unknown, char_backoff, unseen_script = predict_languages(
        spark, examples, "Both!", "stoneq", "qstonez", "zqz", "月"
    )
    assert shared == ("aa", pytest.approx(0.75)) and unseen_script == ("aa", 0.5)
    assert [known[0], unknown[0], char_backoff[0]] == ["aa", "bb", "aa"]


def test_identifies_held_out_texts_with_unseen_words_and_uses_full_text(spark):
    alphabets = {"aa": "abcdefgh", "bb": "abcdeéöñ", "cc": "абвгдежз"}
    examples = [
        (lang, speech(n, 50, letters))
        for lang, letters in alphabets.items()
        for n in range(20)
    ]
    examples += [("aa", speech(n, 50, alphabets["aa"])) for n in range(20, 400)]
    texts = [
        generate(999, 12, letters).upper()
        for letters in alphabets.values()
        for generate in (speech, prose)
    ]
    texts.append(
        f"{speech(1, 4000, alphabets['aa'])} {speech(1, 9000, alphabets['cc'])}"
    )
    predictions = predict_languages(spark, examples, *texts)
    assert [lang for lang, _ in predictions] == [
        "aa",
        "aa",
        "bb",
        "bb",
        "cc",
        "cc",
        "cc",
    ]


def test_handles_edge_cases_column_collisions_and_empty_input(spark):
    docs = with_clashing_columns(
        documents(
            spark, [(*row, ("aa", None)[n % 2]) for n, row in enumerate(EDGE_CASE_ROWS)]
        )
    )
    profiles = fit_languages(docs)
    predictions = identify_language(docs, profiles).collect()
    assert (
        len(predictions) == len(EDGE_CASE_ROWS)
        and identify_language(docs.limit(0), profiles).count() == 0
    )
    for row in predictions:
        assert (row.lang_pred, row.lang_score) == (
            ("und", 0) if row.doc_id in (901, 902, 903, 904) else ("aa", 1)
        )
    assert predict_languages(spark, [], "text") == [("und", 0)]
