from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    by_id,
    documents,
    split_lowercase_words,
    prose,
    with_clashing_columns,
)
from wickline.llm import near_duplicates
from wickline.llm.minhash import MinHash
from wickline.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def shingles(text):
    words = split_lowercase_words(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_duplicate_groups(rows):
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    components = {doc_id: doc_id for doc_id in sets}
    for left_id, right_id in combinations(sets, 2):
        if sets[left_id] and 100 * len(sets[left_id] & sets[right_id]) >= 75 * len(
            sets[left_id] | sets[right_id]
        ):
            min_root, max_root = sorted((components[left_id], components[right_id]))
            components = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in components.items()
            }
    return {
        doc_id: (doc_id, len(sets[doc_id]), root, root == doc_id)
        for doc_id, root in components.items()
    }


def replace_words(text, positions, replacement):
    return " ".join(
        replacement if i in positions else word for i, word in enumerate(text.split())
    )


@pytest.mark.parametrize("size", [8, 40, 1000])
def test_minhash_estimates_jaccard_similarity_regardless_of_empty_bins(size):
    texts = [prose(seed, size + 4) for seed in range(300)]
    truncated = [text.rsplit(" ", size // 4)[0] for text in texts]
    sigs, truncated_sigs = (
        MinHash().signatures(*MinHash().shingle_sets(pa.array(batch)))
        for batch in (texts, truncated)
    )
    assert sigs.all() and np.mean(sigs == truncated_sigs) == pytest.approx(
        0.75, abs=0.015
    )


def test_matches_brute_force_on_large_clusters_chains_boilerplate_and_exact_threshold(
    spark,
):
    rng = Random(1)
    base = prose("base", 100)
    chain = prose("chain", 400).split()
    edge = prose("edge", 44).split()
    texts = [
        replace_words(base, rng.sample(range(100), rng.randint(1, 6)), rng.choice("xy"))
        for _ in range(200)
    ]
    texts += [base, base.upper(), *[base] * 50]
    texts += [" ".join(chain[start : start + 84]) for start in range(0, 300, 10)]
    texts += [f"{prose('boilerplate', 60)} {prose(n, 5 + n % 20)}" for n in range(100)]
    texts += [
        " ".join(edge),
        " ".join(edge[:34]),
        " ".join(edge[11:]),
        "a b",
        "A\nb",
        "a b c",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert by_id(
        near_duplicate_groups(documents(spark, rows))
    ) == brute_force_duplicate_groups(rows)


def test_resolves_edges_outside_star_clusters_when_all_documents_share_one_bucket(
    spark, monkeypatch
):
    class SingleBucketMinHash(MinHash):
        def signatures(self, shingles, bounds):
            return np.zeros((len(bounds) - 1, 1), np.uint64)

    monkeypatch.setattr(near_duplicates, "_HUB_GROWTH", 3)
    monkeypatch.setattr(near_duplicates, "MAX_BROADCAST_KEYS", 0)
    rng = Random(2)
    rows = [
        (n, " ".join(prose(seed, 60) for seed in sorted(rng.sample(range(16), 9))))
        for n in range(60)
    ]
    expected = brute_force_duplicate_groups(rows)
    assert 10 < sum(is_kept for *_, is_kept in expected.values()) < 58
    assert (
        by_id(
            near_duplicate_groups(
                documents(spark, rows),
                minhash=SingleBucketMinHash(bands=1, band_bins=1),
            )
        )
        == expected
    )


def test_handles_edge_cases_and_column_collisions(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (950, LONG_TEXT[100:]),
        (951, prose("nameless", 60)),
        (952, None),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    expected = brute_force_duplicate_groups(
        [row for row in rows if row[0] is not None]
    ) | {None: (None, 56, None, True)}
    assert Counter(map(tuple, near_duplicate_groups(docs).collect())) == Counter(
        expected[doc_id] for doc_id, _ in rows
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        {doc_id for doc_id, _ in rows} - {950}
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
