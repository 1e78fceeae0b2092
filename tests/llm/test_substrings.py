from collections import Counter
from random import Random

import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    by_id,
    documents,
    prose,
    with_clashing_columns,
    words_of,
)
from wickline.llm.substrings import remove_repeats


def brute_force_substring_dedup(rows, width):
    """Yield each row's ID, word count, removed count and remaining words, using an index of all n-grams."""

    def enumerate_ngrams(words):
        return enumerate(zip(*(words[offset:] for offset in range(width))))

    first_doc_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for _, ngram in enumerate_ngrams(words_of(text)):
            first_doc_by_ngram.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        words = words_of(text)
        starts = [
            i
            for i, ngram in enumerate_ngrams(words)
            if doc_id is not None and first_doc_by_ngram[ngram] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(width)}
        yield doc_id, len(words), len(removed), tuple(
            word for i, word in enumerate(words) if i not in removed
        )


def outcome(rows):
    return Counter(
        (row.doc_id, row.n_words, row.n_removed, tuple(words_of(row.text)))
        for row in rows
    )


@pytest.mark.parametrize(
    ("width", "alphabet"), [(13, "ab"), (4, "abcdefgh"), (1, prose(0, 9000).split())]
)
def test_dense_random_repeats_match_brute_force_across_shards(spark, width, alphabet):
    rng = Random(width)
    rows = [
        (n - 70, " ".join(rng.choices(alphabet, k=rng.randrange(70))))
        for n in range(150)
    ]
    deduped = remove_repeats(documents(spark, rows), width, shard_bytes=5000).collect()
    assert outcome(deduped) == Counter(brute_force_substring_dedup(rows, width))
    assert (
        0 < sum(row.n_removed for row in deduped) < sum(row.n_words for row in deduped)
    )


def test_detects_minimum_length_repeats_at_every_offset_and_ignores_shorter_ones(spark):
    original = prose("original", 40).split()
    rows = [(0, " ".join(original))]
    for start in range(28):
        rows += [
            (
                1000 + start,
                " ".join([f"a{start}", *original[start : start + 13], f"b{start}"]),
            )
        ]
        rows += [
            (
                2000 + start,
                " ".join([f"c{start}", *original[start : start + 12], f"d{start}"]),
            )
        ]
    deduped = by_id(remove_repeats(documents(spark, rows)))
    assert [deduped[doc_id].repeats for doc_id, _ in rows] == [
        [],
        *[[(1, 13)], []] * 28,
    ]


def test_removes_maximal_span_and_preserves_remaining_whitespace(spark):
    shared = prose("shared", 60)
    unique = prose("own", 20)
    rows = [
        (1, shared),
        (2, f" Title\n\n{shared}\nend  here\n"),
        (3, f"{unique} {unique}"),
        (4, shared.upper()),
    ]
    deduped = by_id(remove_repeats(documents(spark, rows)))
    assert (deduped[2].text, deduped[2].repeats) == (" Title\n\nend  here\n", [(1, 60)])
    assert [deduped[doc_id].text == text for doc_id, text in rows] == [
        True,
        False,
        True,
        True,
    ]


def test_handles_edge_case_rows_column_name_collisions_and_empty_input(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (950, f"new {LONG_TEXT[5000:]}"),
        (None, LONG_TEXT[:500]),
        (951, prose("nameless", 60)),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    deduped = remove_repeats(docs, shard_bytes=1 << 20).collect()
    assert outcome(deduped) == Counter(brute_force_substring_dedup(rows, 13))
    assert {(row.shard, row["a.b"]) for row in deduped} == {("own", "own")}
    assert [row.doc_id for row in deduped if row.text is None] == [901]
    assert remove_repeats(docs.limit(0)).count() == 0
    assert remove_repeats(docs.filter("doc_id = 901")).count() == 1
