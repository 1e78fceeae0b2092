"""Queries that run each operator with its production settings on a full table in a snapshot folder."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, regexp_replace, sha2, trim

from wickline.llm import (
    language,
    mixing,
    near_duplicates,
    packing,
    quality,
    scoring,
    search,
    substrings,
    toxicity,
)
from wickline.llm.pages.extraction import extract_main_text, fit_extractor
from wickline.llm.samples import in_fold, join_labels
from wickline.session import configure

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{folder}/{name}.parquet")


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labeled ``docs``, holding out one fifth for evaluation."""
    return toxicity.fit_toxicity(
        join_labels(docs, labels.filter(~in_fold(5, 0)), "toxic")
    )


def build_production_mix_plan(sizes: DataFrame) -> DataFrame:
    """Build a mix plan from document sizes using the production source weights."""
    weights = mixing.cyclic_weights(sizes, SOURCE_WEIGHTS)
    return mixing.plan_mix(
        sizes, mixing.compute_source_targets(sizes, weights, MIX_BUDGET, MAX_EPOCHS)
    )


def pack_training_documents(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``docs`` with the production tokenizer, loaded from ``$TOKENIZER_DIR`` by default."""
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    return packing.pack_documents(
        docs, tokenizer_path, END_ID, cache_words=True
    ).withColumn("ids_crc32", crc32("ids"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted_df = extract_main_text(
        read_table(spark, folder, "pages"), fit_extractor()
    )
    return extracted_df.select("page_id", "url", "text", "n_chars")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity."""
    docs = read_table(spark, folder, "documents")
    return toxicity.score_toxicity(
        docs, train_toxicity_model(docs, read_table(spark, folder, "labels"))
    ).select(
        "doc_id",
        in_fold(5, 0).alias("held_out"),
        col("toxicity").alias("score"),
        col("is_toxic").cast("int").alias("predicted"),
        "toxic_ratio",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the number of words each document contributes to the mix."""
    sizes = mixing.document_sizes(read_table(spark, folder, "documents"))
    sampled_word_count = (col("copies") * col("size")).alias("taken")
    mix_df = mixing.with_copy_counts(sizes, build_production_mix_plan(sizes))
    return mix_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_word_count,
        "source",
        "copies",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words removed from each document as duplicates of earlier documents, and hash the remaining words."""
    deduplicated_df = substrings.remove_repeats(
        read_table(spark, folder, "documents").select("doc_id", "text").fillna("")
    )
    normalized_text = trim(
        regexp_replace("text", r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the documents that pass the quality filter, using those labeled as good as the trusted corpus."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    trusted = join_labels(docs, read_table(spark, folder, "labels"), "quality").filter(
        "quality = 1"
    )
    return quality.score_quality(docs, quality.fit_quality(trusted, docs)).drop("text")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbors by inner product for every hundredth embedding, excluding self-matches."""
    vectors = read_table(spark, folder, "embeddings").withColumn(
        "vector", search.quantize("embedding", 1024)
    )
    return search.top_inner_products(
        vectors.filter(col("vec_id") % 100 == 0), vectors, k=10
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep in each group."""
    return near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_training_documents(read_table(spark, folder, "documents")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "padded_length",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log-likelihood under a model trained on four fifths of the corpus."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(5, 1)
    model = scoring.fit_language_model(docs.filter(~held_out))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    return scoring.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the corpus."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(3, 1)
    predictions = language.identify_language(
        docs, language.fit_languages(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )
