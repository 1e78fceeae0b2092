"""Exact top-k maximum inner product search over integer vectors.

Candidates are scanned in descending norm order, so the Cauchy-Schwarz bound |q| |v| never increases and a query
can stop once the bound drops below its k-th best score. Vectors are first rotated into the candidates' SVD
basis. The partial inner product over the leading dimensions, plus the product of the two residual norms, is an
upper bound on the score. Exact integer scores are computed only for pairs that this bound cannot prune. See
Li et al., "FEXIPRO: Fast and Exact Inner Product Retrieval in Recommender Systems" (2017).

Each task processes one block of candidates and one group of queries. The block with the largest norms is searched
first, giving each query a score threshold that is used to prune the remaining blocks.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    spark_partition_id,
    sqrt,
    transform,
    when,
)

from wickline.llm.arrays import mark_run_starts
from wickline.llm.tasks import arrow_schema, sum_over_batches, to_arrow_table
from wickline.operators.keyed import top_per_group
from wickline.scratch import materialize, materialize_and_measure

_MATCH_SCHEMA = "query_id long, vec_id long, score long"
# Inner products of vectors with norms below this limit fit in 64 bits.
_MAX_NORM = 3e9
# Fraction of the candidates' total squared norm captured by the leading dimensions.
_LEADING_ENERGY = 0.85
# Upper bounds are padded by this fraction of |q| |v|, which far exceeds floating-point rounding error.
_TOLERANCE = 1e-9
_ROWS_PER_BATCH = 256
_VALUES_PER_BATCH = 1 << 21


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to floor(scale * x). Return null if any component is null or non-finite."""
    all_finite = forall(
        vector, lambda x: coalesce(F.abs(x.cast("double")) < float("inf"), lit(False))
    )
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = 10, block_rows: int = 8192
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer array ``vector``; other columns are ignored. Candidates with the
    query's own id are excluded. If fewer than ``k`` remain, all are returned. Ties go to the smaller id.
    Vectors with fewer dimensions are zero-padded. Rows are dropped if the id, the vector or any component is
    null, or if the norm is large enough for a score to overflow. Duplicate candidates are kept. Identical
    queries are deduplicated, and different queries with the same id share one ranking. If either input is
    empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    candidates = _with_norm(candidates)
    candidate_count, dim = candidates.agg(count("*"), F.max(size("vector"))).first()
    block_count = max(1, math.ceil(candidate_count / block_rows))
    by_norm = candidates.repartitionByRange(block_count, desc("length"), "vec_id")
    blocks, (first_block, last_block) = materialize_and_measure(
        by_norm.withColumn("block", spark_partition_id()),
        array(F.min("block"), F.max("block")),
    )
    queries, query_count = materialize_and_measure(
        _with_norm(queries).distinct(), count("*")
    )
    group_count = max(1, math.ceil(query_count / block_rows))
    queries = queries.withColumn("group", pmod(F.hash("vec_id"), lit(group_count)))
    first_block = first_block or 0
    last_block = last_block or 0
    search = _TopKSearch(*_fit_rotation(blocks, dim or 1), k)

    initial_queries = queries.withColumns(
        {"block": lit(first_block), "floor": lit(-math.inf)}
    )
    all_groups = explode(sequence(lit(0), lit(group_count - 1)))
    initial_candidates = blocks.filter(col("block") == first_block).withColumn(
        "group", all_groups
    )
    initial_top_k = materialize(
        _select_top_k(search.run(initial_queries, initial_candidates), k)
    )
    thresholds = initial_top_k.filter(col("rank") == k).select(
        col("query_id").alias("vec_id"), "score"
    )
    query_block_pairs = (
        queries.join(thresholds, "vec_id", "left")
        .withColumn("floor", coalesce(col("score").cast("double"), lit(-math.inf)))
        .withColumn("block", explode(sequence(lit(first_block), lit(last_block))))
        .join(blocks.groupBy("block").agg(F.max("length").alias("longest")), "block")
        .filter(
            (col("block") > first_block)
            & (col("length") * col("longest") * (1 + _TOLERANCE) >= col("floor"))
        )
        .select(initial_queries.columns)
    )
    remaining_blocks = blocks.join(
        query_block_pairs.select("block", "group").distinct(), "block"
    )
    return _select_top_k(
        initial_top_k.drop("rank").unionByName(
            search.run(query_block_pairs, remaining_blocks)
        ),
        k,
    )


def _with_norm(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    norm = sqrt(
        aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    return df.withColumn("length", norm).filter(
        isnotnull("vec_id") & (col("length") < _MAX_NORM)
    )


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    ranked = top_per_group(matches, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded or truncated to ``dim`` columns."""
    vectors = pc.list_slice(vectors, 0, dim)
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors)
    )
    return matrix


def _fit_rotation(candidates: DataFrame, dim: int) -> tuple[np.ndarray, int]:
    """Return the right singular vectors, by descending singular value, and the number of leading dimensions."""

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        vectors = _to_matrix(batch["vector"], dim).astype(np.float64)
        return (vectors.T @ vectors).ravel()

    gram = sum_over_batches(candidates.select("vector"), compute_gram_matrix, dim * dim)
    axes, energies, _ = np.linalg.svd(gram.reshape(dim, dim))
    return axes, 1 + int(
        np.searchsorted(np.cumsum(energies), _LEADING_ENERGY * energies.sum())
    )


@dataclass(frozen=True)
class _RotatedVectors:
    """Vectors with their ``leading`` rotated coordinates and the norm of the remaining ones (``rest``)."""

    ids: np.ndarray
    exact: np.ndarray
    lengths: np.ndarray
    leading: np.ndarray
    rest: np.ndarray


@dataclass(frozen=True)
class _TopKSearch:
    axes: np.ndarray
    leading: int
    k: int

    def run(self, queries: DataFrame, blocks: DataFrame) -> DataFrame:
        """Cogroup queries and candidates by (block, group) and find each query's top-k matches per block."""
        candidates = blocks.toDF(*(f"of_{name}" for name in blocks.columns))
        pa_schema = arrow_schema(_MATCH_SCHEMA)
        cogrouped = queries.groupBy("block", "group").cogroup(
            candidates.groupBy("of_block", "of_group")
        )
        return cogrouped.applyInArrow(
            lambda group, block: to_arrow_table(self._tile(group, block), pa_schema),
            _MATCH_SCHEMA,
        )

    def _rotate(
        self, ids: pa.Array, vectors: pa.Array, norms: pa.Array
    ) -> _RotatedVectors:
        matrix = _to_matrix(vectors, len(self.axes))
        leading, residual = np.split(matrix @ self.axes, [self.leading], axis=1)
        return _RotatedVectors(
            ids.to_numpy(),
            matrix,
            norms.to_numpy(),
            leading,
            np.linalg.norm(residual, axis=1),
        )

    def _tile(self, query_group: pa.Table, block: pa.Table) -> dict[str, np.ndarray]:
        block = block.sort_by([("of_length", "descending"), ("of_vec_id", "ascending")])
        queries = self._rotate(
            query_group["vec_id"], query_group["vector"], query_group["length"]
        )
        items = self._rotate(block["of_vec_id"], block["of_vector"], block["of_length"])
        thresholds = query_group["floor"].to_numpy().copy()
        top_k = np.empty((3, 0), np.int64)
        for start in range(0, len(block), _ROWS_PER_BATCH):
            batch = slice(start, start + _ROWS_PER_BATCH)
            norm_bounds = queries.lengths * items.lengths[start]
            cutoffs = thresholds - _TOLERANCE * norm_bounds
            active = np.flatnonzero(norm_bounds >= cutoffs)
            if not len(active):
                break
            upper_bounds = queries.leading[active] @ items.leading[batch].T
            upper_bounds += np.outer(queries.rest[active], items.rest[batch])
            ids_differ = queries.ids[active, None] != items.ids[batch]
            rows, columns = np.nonzero(
                ids_differ & (upper_bounds >= cutoffs[active, None])
            )
            rows, columns = active[rows], columns + start
            matches = [
                rows,
                items.ids[columns],
                _compute_exact_scores(queries.exact, rows, items.exact, columns),
            ]
            top_k = self._keep_best(np.hstack([top_k, matches]), thresholds)
        return {
            "query_id": queries.ids[top_k[0]],
            "vec_id": top_k[1],
            "score": top_k[2],
        }

    def _keep_best(self, matches: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Keep the top ``k`` (query index, candidate id, score) columns for each query.

        Tightens ``thresholds`` in place for queries that have ``k`` matches.
        """
        matches = matches[:, np.lexsort((matches[1], -matches[2], matches[0]))]
        positions = np.arange(matches.shape[1])
        ranks = (
            1
            + positions
            - np.maximum.accumulate(np.where(mark_run_starts(matches[0]), positions, 0))
        )
        np.maximum.at(
            thresholds, matches[0, ranks == self.k], matches[2, ranks == self.k]
        )
        return matches[:, ranks <= self.k]


def _compute_exact_scores(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(rows), np.int64)
    batch_size = max(1, _VALUES_PER_BATCH // left.shape[1])
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = np.einsum("ij,ij->i", left[rows[batch]], right[columns[batch]])
    return scores
