"""Approximate nearest-neighbor search over symbols' hourly returns, avoiding an all-pairs comparison.

Each symbol is a unit vector of hourly log returns. As in an inverted file (IVF) index, about sqrt(n) symbols serve as
pivots, and every symbol is assigned to its nearest pivot's cell. A query probes only its nearest cells. The number
of probes is calibrated to reach 99 percent recall against the exact neighbors of a sample. Pivots are excluded from
the sample because, as cell centers, they would overestimate recall.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    lit,
    log,
    percentile,
    pmod,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    unix_seconds,
    xxhash64,
)

from wickline.analytics.market import get_period_open_close
from wickline.operators.keyed import top_per_group
from wickline.scratch import materialize, materialize_and_measure
from wickline.session import ship_code

SAMPLE_SIZE = 256
TARGET_RECALL = 0.99
# Per-task limits on the number of vectors and returns on each side (queries and candidates).
TILE_SIZE = 2048
_MAX_RETURNS_PER_TILE = 4_000_000
_HOURS_PER_BLOCK = 1024

_PAIR_SCHEMA = "symbol string, peer_symbol string, similarity double"


def similar_symbols(
    candles: DataFrame,
    top_k: int = 5,
    sample_size: int = SAMPLE_SIZE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Find the ``top_k`` peers of each symbol with nonzero hourly returns, by cosine similarity.

    Similarities are exact; only the choice of peers is approximate.
    """
    vectors, (symbol_count, max_vector_length) = materialize_and_measure(
        _build_unit_vectors(candles), array(F.count("*"), F.max(size("hours")))
    )
    tile_size = max(
        1, min(tile_size, _MAX_RETURNS_PER_TILE // (max_vector_length or 1))
    )
    pivots = _sample_vectors(vectors, max(math.isqrt(symbol_count), top_k + 1))
    non_pivots = vectors.join(pivots, "symbol", "left_anti")
    sample = _sample_vectors(non_pivots, sample_size)

    def find_nearest_cells(queries: DataFrame, num_cells: int) -> DataFrame:
        nearest_pivots = _find_nearest_neighbors(queries, pivots, num_cells, tile_size)
        return nearest_pivots.select(
            "symbol", col("peer_symbol").alias("cell"), col("peer_rank").alias("depth")
        )

    pivot_cells = pivots.select("symbol", col("symbol").alias("cell"))
    cell_assignments = materialize(
        find_nearest_cells(non_pivots, 1).drop("depth").union(pivot_cells)
    )
    exact_neighbors = _find_nearest_neighbors(sample, vectors, top_k, tile_size).join(
        cell_assignments.toDF("peer_symbol", "cell"), "peer_symbol"
    )
    neighbor_cell_ranks = exact_neighbors.join(
        find_nearest_cells(sample, symbol_count + 1), ["symbol", "cell"]
    )
    # Every cell contains at least its pivot, so probing top_k cells always yields enough candidates.
    num_probes = max(
        top_k,
        math.ceil(
            neighbor_cell_ranks.agg(percentile("depth", TARGET_RECALL)).first()[0] or 1
        ),
    )
    probed_cells = materialize(
        find_nearest_cells(vectors, num_probes).drop("depth").union(pivot_cells)
    )
    return _find_nearest_neighbors(
        vectors.join(probed_cells, "symbol"),
        vectors.join(cell_assignments, "symbol"),
        top_k,
        tile_size,
    )


def _build_unit_vectors(candles: DataFrame) -> DataFrame:
    log_return = col("move")
    return (
        get_period_open_close(candles, "hour")
        .select(
            "symbol",
            unix_seconds("period_start").alias("hour"),
            log(col("close_price") / col("open_price")).alias("move"),
        )
        .where((log_return != 0) & (F.abs(log_return) < float("inf")))
        .groupBy("symbol")
        .agg(
            collect_list(struct("hour", log_return)).alias("path"),
            sqrt(F.sum(log_return * log_return)).alias("norm"),
        )
        .select(
            "symbol",
            col("path.hour").alias("hours"),
            transform("path.move", lambda value: value / col("norm")).alias("moves"),
        )
    )


def _sample_vectors(vectors: DataFrame, count: int) -> DataFrame:
    sampled_symbols = (
        vectors.select("symbol").orderBy(xxhash64("symbol"), "symbol").limit(count)
    )
    return materialize(vectors.join(sampled_symbols, "symbol", "left_semi"))


def _find_nearest_neighbors(
    queries: DataFrame, candidates: DataFrame, top_k: int, tile_size: int
) -> DataFrame:
    """Find each query's ``top_k`` most similar candidates, excluding itself.

    If both sides have a ``cell`` column, only rows in the same cell are compared. Each cell is
    processed as a grid of tiles, and each tile emits only its top pairs.
    """

    def group_by_tile(
        df: DataFrame, split_axis: str, replicate_axis: str
    ) -> GroupedData:
        """Hash-partition a cell's rows along one axis of its grid and replicate them along the other."""
        tile_indices = {
            split_axis: pmod(F.hash("symbol"), col(split_axis)),
            replicate_axis: explode(sequence(lit(0), col(replicate_axis) - 1)),
        }
        tiled_vectors = df.select(
            "symbol",
            "hours",
            "moves",
            "cell",
            *(tile_indices[axis].alias(axis) for axis in axes),
        )
        # Re-alias the columns so the two sides of the cogroup are unambiguous despite their shared lineage.
        return tiled_vectors.toDF(*tiled_vectors.columns).groupBy("cell", *axes)

    def count_tiles(df: DataFrame, axis: str) -> DataFrame:
        return df.groupBy("cell").agg(ceil(F.count("*") / tile_size).alias(axis))

    ship_code()
    axes = ("searcher_tile", "member_tile")
    if "cell" in candidates.columns:
        grid = materialize(
            count_tiles(queries, axes[0]).join(count_tiles(candidates, axes[1]), "cell")
        )
        queries, candidates = queries.join(grid, "cell"), candidates.join(grid, "cell")
    else:
        tile_counts = (lit(1 + df.count() // tile_size) for df in (queries, candidates))
        single_cell_columns = {
            "cell": lit(""),
            **dict(zip(axes, tile_counts, strict=True)),
        }
        queries, candidates = queries.withColumns(
            single_cell_columns
        ), candidates.withColumns(single_cell_columns)
    cogrouped_tiles = group_by_tile(queries, *axes).cogroup(
        group_by_tile(candidates, *reversed(axes))
    )
    pairs = cogrouped_tiles.applyInPandas(
        lambda query_pdf, candidate_pdf: _find_top_k_pairs(
            query_pdf, candidate_pdf, top_k
        ),
        _PAIR_SCHEMA,
    )
    top_pairs = top_per_group(
        pairs, ["symbol"], [desc("similarity"), "peer_symbol"], top_k, "peer_rank"
    )
    return top_pairs.select("symbol", "peer_rank", "peer_symbol", "similarity")


def _find_top_k_pairs(
    queries: pd.DataFrame, candidates: pd.DataFrame, top_k: int
) -> pd.DataFrame:
    """Return each query's most similar candidates, excluding itself and breaking ties by ascending symbol."""
    if queries.empty or candidates.empty:
        return pd.DataFrame()
    candidates = candidates.sort_values("symbol")
    # Round so that equal similarities tie regardless of floating-point summation order.
    similarity = np.round(_compute_cosine_similarities(queries, candidates), 12)
    top_indices = np.argsort(-similarity, axis=1, kind="stable")[:, : top_k + 1]
    pairs = pd.DataFrame(
        {
            "symbol": np.repeat(queries["symbol"].to_numpy(), top_indices.shape[1]),
            "peer_symbol": candidates["symbol"].to_numpy()[top_indices].ravel(),
            "similarity": np.take_along_axis(similarity, top_indices, axis=1).ravel(),
        }
    )
    return pairs[pairs["symbol"] != pairs["peer_symbol"]]


def _compute_cosine_similarities(left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
    """Compute pairwise dot products of sparse unit vectors, densifying one block of hours at a time."""
    vectors = pd.concat([left, right])
    row_indices = np.repeat(np.arange(len(vectors)), vectors["hours"].map(len))
    column_indices, hours = pd.factorize(np.concatenate(list(vectors["hours"])))
    returns = np.concatenate(list(vectors["moves"]))
    dot_products = np.zeros((len(left), len(right)))
    for block_start in range(0, len(hours), _HOURS_PER_BLOCK):
        in_block = (block_start <= column_indices) & (
            column_indices < block_start + _HOURS_PER_BLOCK
        )
        dense = np.zeros(
            (len(vectors), min(_HOURS_PER_BLOCK, len(hours) - block_start))
        )
        dense[row_indices[in_block], column_indices[in_block] - block_start] = returns[
            in_block
        ]
        dot_products += dense[: len(left)] @ dense[len(left) :].T
    return dot_products
