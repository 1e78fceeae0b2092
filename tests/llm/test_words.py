import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, prose, words_of
from wickline.llm.samples import stratified_sample, join_labels
from wickline.llm.shards import Shards
from wickline.llm.tasks import with_computed_columns
from wickline.llm.words import split_by_char_type, split_letters, split_words

TEXTS = st.lists(
    st.none() | st.text("abAÉé月😀 \n\t\v\x00\xa0.1", max_size=120), max_size=6
)


def to_word_lists(words):
    all_words = words.spell(np.arange(len(words.starts))).to_pylist()
    return [all_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@given(TEXTS)
@settings(deadline=None, database=None)
def test_tokenization_matches_regex_reference(texts):
    array = pa.array(["skipped", *texts], pa.string())[1:]
    assert to_word_lists(split_words(array)) == [words_of(text) for text in texts]
    assert to_word_lists(split_letters(array)) == [
        regex.findall(r"\pL+", (text or "").lower()) for text in texts
    ]
    assert to_word_lists(split_by_char_type(array)) == [
        regex.findall(r"\pL+|\pN+|[^\s\pL\pN]+", text or "") for text in texts
    ]


def test_word_hash_depends_on_every_byte_but_not_on_adjacent_words():
    words = [
        "a" * prefix_len + char + "a" * suffix_len
        for prefix_len in range(80)
        for suffix_len in range(12)
        for char in ("b", "\x00")
    ]
    keys, reversed_keys = (
        split_words(pa.array([" ".join(sequence)])).keys
        for sequence in (words, words[::-1])
    )
    assert len(set(keys)) == len(words) and list(keys) == list(reversed_keys[::-1])


def test_combining_marks_attach_to_letters_and_are_not_standalone_tokens():
    assert to_word_lists(split_letters(pa.array(["\u0301", "हिन्दी E\u0301e"]))) == [
        [],
        ["हिन्दी", "e\u0301e"],
    ]


def test_invalid_utf8_is_passed_to_tasks_as_replacement_characters(spark):
    # This text is deliberately corrupted for the test.
    docs = spark.sql("SELECT CAST(X'61FF2062' AS STRING) AS text")
    assert (
        with_computed_columns(docs, lambda texts: {"seen": texts}, "seen string")
        .select("seen")
        .first()[0]
        == "a\ufffd b"
    )


def test_stratified_sample_fills_but_never_exceeds_quotas_regardless_of_partitioning(
    spark,
):
    rows = [(n, prose(n, 10), "common") for n in range(2000)] + [
        (0, "one text", "rare")
    ] * 900
    docs = documents(
        spark, [*rows, (1, "x" * 9000, "rare"), (2, "unlabelled"), (3, None, "rare")]
    )
    sample, repartitioned = (
        sorted(stratified_sample(docs.repartition(n), "lang", 16_000).collect())
        for n in (1, 3)
    )
    assert sample == repartitioned and [
        text for label, text in sample if label == "rare"
    ] == ["one text"]
    assert 7000 < sum(len(text) for label, text in sample if label == "common") <= 8000


def test_join_labels_drops_conflicting_and_null_labels(spark):
    labels = [(1, 1), (1, 1), (1, None), (2, 0), (2, 1), (3, None), (None, 1)]
    docs = documents(spark, [(1, "a"), (2, "b"), (3, "c"), (None, "d")])
    result_df = join_labels(
        docs, spark.createDataFrame(labels, "doc_id long, toxic int"), "toxic"
    )
    assert result_df.collect() == [(1, "a", 1)]


def test_skewed_ids_are_balanced_across_shards(spark):
    rows = [
        (doc_id, "same text") for doc_id in [*range(1000), *[7] * 1000, *[None] * 1000]
    ]
    shards = Shards.of(documents(spark, rows), shard_bytes=20_000)
    sizes = [size for _, size in shards.rows.groupBy("shard").count().collect()]
    assert (len(sizes), sum(sizes)) == (shards.count, 3000) and max(
        sizes
    ) < 1.3 * 3000 / shards.count
