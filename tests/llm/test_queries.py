"""Integration tests for the corpus queries and pipeline on snapshot data."""

import html
import re
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparison import assert_same_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    by_id,
    documents,
    with_clashing_columns,
    words_of,
)
from tests.llm.test_mixing import assert_near_targets
from tests.llm.test_near_duplicates import brute_force_duplicate_groups as components
from tests.llm.test_packing import assert_round_trip, token_ids
from tests.llm.test_substrings import brute_force_substring_dedup as kept_words
from wickline.llm import queries, queries_sql
from wickline.scratch import materialize


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


def stored(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet")


def run_reference_sql(folder, statement, **tables):
    with duckdb.connect() as connection:
        for name, table in (
            {name: stored(folder, name) for name in ("documents", "embeddings")}
            | tables
        ).items():
            connection.register(name, table)
        return pa.table(connection.sql(statement))


def get_fold_index(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES_SQL),
        (queries.quality_verdicts, queries_sql.QUALITY_STATISTICS_SQL),
        (queries.nearest_vectors, queries_sql.NEAREST_VECTORS_SQL),
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    expected = run_reference_sql(folder, statement)
    assert_same_table(
        query(spark, folder).toArrow().select(expected.column_names), expected
    )


def test_page_texts_match_article_content(spark, folder):
    text_by_page_id = {
        row.page_id: row.text for row in queries.page_texts(spark, folder).collect()
    }
    for page in stored(folder, "pages").to_pylist():
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        assert text_by_page_id[page["page_id"]] == "\n".join(filter(None, lines))


def test_detects_toxicity_in_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.1")
    scored = queries.toxicity_scores(spark, folder).toPandas()
    assert (
        scored.held_out == [get_fold_index(doc_id, 5) == 0 for doc_id in scored.doc_id]
    ).all()
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.5)).all()
    )
    held_out = scored[scored.held_out].merge(stored(folder, "labels").to_pandas())
    assert (
        held_out.query("toxic == 1").predicted.mean() > 0.85
        and held_out.query("toxic == 0").predicted.mean() < 0.01
    )


def test_identifies_languages_of_held_out_documents(spark, folder):
    predictions = (
        queries.document_languages(spark, folder)
        .toPandas()
        .merge(stored(folder, "documents").to_pandas())
    )
    assert (
        predictions.held_out
        == [get_fold_index(doc_id, 3) == 1 for doc_id in predictions.doc_id]
    ).all()
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() > 0.97


def test_quality_predictions_match_labels_when_rules_pass(spark, folder):
    scored = (
        queries.quality_verdicts(spark, folder)
        .toPandas()
        .merge(stored(folder, "labels").to_pandas())
    )
    assert (scored.kept == scored.quality)[~scored.base_failed].mean() > 0.98


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, folder):
    scored = queries.language_model_scores(spark, folder).toArrow()
    training_ids = pa.table(
        {
            "doc_id": [
                n for n in scored["doc_id"].to_pylist() if get_fold_index(n, 5) != 1
            ]
        }
    )
    expected = run_reference_sql(
        folder, queries_sql.UNIGRAM_SCORES_SQL, training=training_ids
    )
    assert_same_table(scored.select(expected.column_names), expected)
    assert scored.to_pandas().query("held_out").eval("score > base_score").mean() > 0.9


def test_source_mix_meets_targets(spark, folder):
    mixed = queries.source_mix(spark, folder).collect()
    assert len(mixed) == len(stored(folder, "documents")) and all(
        row.taken == row.size * row.copies for row in mixed
    )
    assert_near_targets(mixed)


def test_packed_pieces_have_valid_checksums_and_low_padding(spark, folder):
    docs = stored(folder, "documents")
    pieces = queries.packed_pieces(spark, folder).collect()
    tokens = dict(zip(docs["doc_id"].to_pylist(), token_ids(docs["text"].to_pylist())))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            np.array([*tokens[piece.doc_id], 1], "<u4")[piece.start :][: piece.length]
        )
    n_tokens = sum(piece.length for piece in pieces)
    assert (
        n_tokens
        == sum(len(ids) + 1 for ids in tokens.values())
        > 0.99 * 2048 * len({p.sequence_id for p in pieces})
    )


def test_each_stage_processes_previous_stage_output_including_edge_cases(
    spark, data_root
):
    folder = str(data_root / "sf0.001")
    edge_case_df = documents(spark, EDGE_CASE_ROWS).selectExpr(
        "*", "CAST(length(text) AS LONG) AS n_chars"
    )
    docs = input_df = with_clashing_columns(
        queries.read_table(spark, folder, "documents").union(edge_case_df)
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, folder))
        stage_outputs.append(docs.collect())
    non_toxic, deduped, substring_deduped, mixed, pieces = stage_outputs

    kept_ids = {row.doc_id for row in non_toxic}
    labels = stored(folder, "labels").to_pylist()
    assert (
        all(label["doc_id"] in kept_ids for label in labels if not label["toxic"])
        and {901, 902, None} < kept_ids
    )
    assert (
        np.mean([label["doc_id"] in kept_ids for label in labels if label["toxic"]])
        < 0.6
    )
    groups = components([row[:2] for row in non_toxic if row.doc_id not in (None, 907)])
    assert {row.doc_id for row in deduped} == {
        doc_id for doc_id, *_, is_kept in groups.values() if is_kept
    } | {None, 907}
    expected = {
        n: words
        for n, _, n_removed, words in kept_words([row[:2] for row in deduped], 13)
        if words or not n_removed
    }
    assert {
        row.doc_id: tuple(words_of(row.text)) for row in substring_deduped
    } == expected
    assert all(
        row.n_chars == len(row.text) and row.n_words == "own"
        for row in substring_deduped
        if row.text is not None
    )
    assert set(mixed) <= set(substring_deduped) and len(mixed) > len(substring_deduped)
    assert_round_trip(pieces, mixed)


def test_pipeline_handles_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        pq.write_table(stored(folder, name)[:0], tmp_path / f"{name}.parquet")
    assert by_id(corpus_pipeline.run(spark, str(tmp_path))) == {}
