"""Helpers for building small test corpora. All words and texts are synthetic."""

import re
from random import Random

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"


def prose(seed, count, letters="abcdefghiklmnoprstu"):
    """Generate ``count`` random words with almost no repeated bigrams."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(count)
    )


def speech(seed, count, letters="abcdefghiklmnoprstu"):
    """Sample ``count`` Zipf-distributed words from a synthetic language determined by ``letters``."""
    vocabulary = prose(letters, 400, letters).split()
    return " ".join(
        Random(seed).choices(vocabulary, [1 / rank for rank in range(1, 401)], k=count)
    )


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return words_of((text or "").encode().lower().decode())


def documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text) tuples with optional trailing language and source."""
    return spark.createDataFrame(
        [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
    ).coalesce(2)


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


LONG_TEXT = prose("long", 200_000)
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n\v\f\r"),
    (904, "12 + 3.5 = ?"),
    (905, "Ünï\u00a0code 月 😀 e\u0301 \x00 \x1c\x85"),
    (906, "x" * 50_000),
    (907, LONG_TEXT),
    *[(908, prose("twice", 60))] * 2,
    (None, prose("nameless", 60)),
    (-(2**63), "lowest id"),
    (2**63 - 1, "highest id"),
]


def with_clashing_columns(df):
    """Add columns whose names collide with the operators' output and intermediate columns."""
    column_names = "shard measures plan row score size kept n_words Toxicity lang_pred count bucket label copies a.b"
    return df.selectExpr("*", *(f"'own' AS `{name}`" for name in column_names.split()))
