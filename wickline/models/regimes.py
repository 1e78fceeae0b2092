"""Calm and turbulent volatility regimes from a two-state hidden Markov model of minute returns.

Returns are normalized by each symbol's median absolute return, so one model covers the whole market. It is trained
with Baum-Welch. A symbol's Markov chain spans its full history, but the work is partitioned by day: each day is
smoothed for all four (entry, exit) state pairs, then a short forward-backward pass over the symbol's days gives
the posterior probability of each pair.
"""

import warnings
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    first,
    floor,
    isnotnull,
    lag,
    least,
    lit,
    log,
    nullifzero,
    percentile_approx,
    sort_array,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    zeroifnull,
)

from wickline.functions.clock import time_bucket
from wickline.operators.selections import closes
from wickline.operators.series import with_nearby_minutes
from wickline.operators.summaries import with_symbol_summary
from wickline.scratch import materialize
from wickline.session import ship_code

# Cap moves at this multiple of the median move, so that one bad tick can't dominate a state.
MAX_MOVE = 12.0
# Bounds that keep a state from collapsing to zero variance on flat prices, or from becoming absorbing.
_MIN_VARIANCE = 0.1
_SWITCH_RANGE = (1e-4, 0.5)

_COUNTS = (
    "calm_minutes",
    "turbulent_minutes",
    "calm_squares",
    "turbulent_squares",
    "stayed_calm",
    "flared_up",
    "calmed_down",
    "stayed_turbulent",
)


@dataclass(frozen=True)
class RegimeModel:
    """HMM parameters: each state's emission variance and per-minute probability of switching to the other."""

    calm_variance: float = 1.5
    turbulent_variance: float = 15.0
    flare_up: float = 0.03
    calm_down: float = 0.1

    def smooth(self, days: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each day's relative likelihood and each minute's state posteriors, by entry and exit state.

        The posteriors form a matrix with the previous candle's state as row and the current state as column.
        """
        switch_rate = self.flare_up + self.calm_down
        stationary = np.array([self.calm_down, self.flare_up]) / switch_rate
        decay = ((1 - switch_rate) ** _elapsed_minutes(days))[:, None, None]
        variances = np.array([self.calm_variance, self.turbulent_variance])
        log_density = np.nan_to_num(
            -0.5 * (_flatten_moves(days)[:, None] ** 2 / variances + np.log(variances))
        )
        density = np.exp(log_density - log_density.max(axis=1, keepdims=True)) + 1e-50
        steps = (decay * np.eye(2) + (1 - decay) * stationary) * density[:, None, :]

        lengths = pc.list_value_length(days["moves"]).to_numpy()
        alpha, beta = _forward_backward(steps, lengths)
        joint = np.einsum("nia,nab,nbj->nijab", alpha, steps, beta)
        totals = joint.sum(axis=(3, 4))
        return totals[np.cumsum(lengths) - 1], joint / totals[..., None, None]

    def refitted(self, counts: Row) -> "RegimeModel":
        """Re-estimate the model from expected counts (M-step), using current parameters as one pseudo-observation."""
        calm = (counts.calm_squares + self.calm_variance) / (counts.calm_minutes + 1)
        turbulent = (counts.turbulent_squares + self.turbulent_variance) / (
            counts.turbulent_minutes + 1
        )
        p_to_turbulent = (counts.flared_up + self.flare_up) / (
            counts.flared_up + counts.stayed_calm + 1
        )
        p_to_calm = (counts.calmed_down + self.calm_down) / (
            counts.calmed_down + counts.stayed_turbulent + 1
        )
        transition_probs = np.clip([p_to_turbulent, p_to_calm], *_SWITCH_RANGE).tolist()
        return RegimeModel(
            max(calm, _MIN_VARIANCE),
            max(turbulent, calm, _MIN_VARIANCE),
            *transition_probs,
        )


def volatility_regimes(
    candles: DataFrame, max_move: float = MAX_MOVE, max_iterations: int = 200
) -> DataFrame:
    """Return the ``regime`` and ``turbulent_probability`` of every candle with a positive close."""
    days = materialize(build_daily_moves(candles, max_move))
    return assign_regimes(days, fit_regimes(days, max_iterations))


def build_daily_moves(candles: DataFrame, max_move: float = MAX_MOVE) -> DataFrame:
    """Build one row per symbol and day with its ``minutes``, median-normalized ``moves`` and ``minute_before``.

    The move is null when the previous minute has no candle. It is a missing observation, but still has a state.
    """
    lagged = with_nearby_minutes(
        closes(candles), {"earlier": (first("close_price"), -1, -1)}
    )
    abs_return = F.abs(log(col("close_price") / col("earlier")))
    returns = lagged.withColumn("size", when(abs_return < float("inf"), abs_return))
    medians = returns.groupBy("symbol").agg(
        percentile_approx(nullifzero("size"), 0.5).alias("typical")
    )
    move = when(
        isnotnull("size"),
        least(zeroifnull(col("size") / col("typical")), lit(max_move)),
    )
    point = struct(
        floor(unix_seconds("candle_time") / 60).alias("minute"), move.alias("move")
    )
    minute_before = lag(array_max("minutes")).over(
        Window.partitionBy("symbol").orderBy("day")
    )
    days = materialize(
        with_symbol_summary(returns, medians)
        .groupBy("symbol", unix_seconds(time_bucket("candle_time", "day")).alias("day"))
        .agg(sort_array(collect_list(point)).alias("points"))
        .select(
            "symbol",
            "day",
            col("points.minute").alias("minutes"),
            col("points.move").alias("moves"),
        )
    )
    return days.join(
        days.select("symbol", "day", minute_before.alias("minute_before")),
        ["symbol", "day"],
    )


def fit_regimes(
    days: DataFrame, max_iterations: int = 200, tolerance: float = 0.01
) -> RegimeModel:
    """Fit on ``build_daily_moves`` output until all parameters converge within relative ``tolerance``, or warn."""
    model = RegimeModel()
    for _ in range(max_iterations):
        counts = (
            _compute_daily_posteriors(days, model)
            .agg(*(zeroifnull(F.sum(name)).alias(name) for name in _COUNTS))
            .first()
        )
        previous, model = model, model.refitted(counts)
        if np.allclose(astuple(model), astuple(previous), rtol=tolerance, atol=0):
            return model
    warnings.warn(
        f"the regimes haven't converged in {max_iterations} iterations",
        RuntimeWarning,
        stacklevel=2,
    )
    return model


def assign_regimes(days: DataFrame, model: RegimeModel) -> DataFrame:
    """Label each minute from ``build_daily_moves`` with its most likely state given the symbol's full history."""

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            day_idx = pc.list_parent_indices(batch["minutes"])
            boundary_probs = (
                batch["ends"].flatten().to_numpy().reshape(-1, 2, 2)[day_idx]
            )
            p_turbulent = np.einsum(
                "nij,nija->n", boundary_probs, model.smooth(batch)[1][..., 1]
            ).clip(0, 1)
            symbols = batch["symbol"].take(day_idx)
            yield pa.record_batch(
                {
                    "symbol": symbols,
                    "minute": batch["minutes"].flatten(),
                    "p": p_turbulent,
                }
            )

    days_with_posteriors = days.join(
        _compute_daily_posteriors(days, model).drop(*_COUNTS), ["symbol", "day"]
    )
    return days_with_posteriors.mapInArrow(
        predict_batches, "symbol string, minute bigint, p double"
    ).select(
        "symbol",
        timestamp_seconds(col("minute") * 60).alias("candle_time"),
        when(col("p") > 0.5, "turbulent").otherwise("calm").alias("regime"),
        col("p").alias("turbulent_probability"),
    )


def _compute_daily_posteriors(days: DataFrame, model: RegimeModel) -> DataFrame:
    """Compute the entry/exit state posteriors (``ends``) and expected counts for each symbol and day (E-step)."""

    def summarize_days(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            likelihoods, joint = model.smooth(batch)
            moves = _flatten_moves(batch)[:, None, None, None]
            is_consecutive = (_elapsed_minutes(batch) == 1)[:, None, None, None]
            occupancy = joint.sum(axis=3) * ~np.isnan(moves)
            counts = np.concatenate(
                [
                    occupancy,
                    occupancy * np.nan_to_num(moves) ** 2,
                    joint.reshape(-1, 2, 2, 4) * is_consecutive,
                ],
                3,
            )
            starts = np.flatnonzero(
                np.diff(pc.list_parent_indices(batch["moves"]), prepend=-1)
            )
            summaries = np.concatenate(
                [likelihoods[..., None], np.add.reduceat(counts, starts)], 3
            )
            yield batch.select(["symbol", "day"]).append_column(
                "summary", pa.array(map(np.ravel, summaries))
            )

    def smooth_across_days(group: pa.Table) -> pa.Table:
        group = group.sort_by("day")
        summaries = (
            pc.list_flatten(group["summary"]).to_numpy().reshape(len(group), 2, 2, -1)
        )
        alpha, beta = _forward_backward(summaries[..., 0], np.array([len(group)]))
        boundary_probs = np.einsum("nia,nab,nbj->nab", alpha, summaries[..., 0], beta)
        boundary_probs /= boundary_probs.sum(axis=(1, 2), keepdims=True)
        counts = dict(
            zip(
                _COUNTS,
                np.einsum("nij,nijc->cn", boundary_probs, summaries[..., 1:]),
                strict=True,
            )
        )
        return pa.table(
            {
                "symbol": group["symbol"],
                "day": group["day"],
                "ends": list(map(np.ravel, boundary_probs)),
                **counts,
            }
        )

    ship_code()
    key_schema = "symbol string, day bigint"
    counts_schema = ", ".join(f"{name} double" for name in _COUNTS)
    summaries = days.mapInArrow(summarize_days, f"{key_schema}, summary array<double>")
    return summaries.groupBy("symbol").applyInArrow(
        smooth_across_days, f"{key_schema}, ends array<double>, {counts_schema}"
    )


def _split_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int = 256
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(offset, max_rows) for offset in range(0, len(batch), max_rows)
        )


def _flatten_moves(days: pa.RecordBatch) -> np.ndarray:
    return days["moves"].flatten().to_numpy(zero_copy_only=False)


def _elapsed_minutes(days: pa.RecordBatch) -> np.ndarray:
    """Return the minutes elapsed since the previous candle, or infinity for a symbol's first candle."""
    minutes = days["minutes"].flatten().to_numpy()
    day_idx = pc.list_parent_indices(days["minutes"]).to_numpy()
    minute_before = (
        days["minute_before"].cast(pa.float64()).fill_null(-np.inf).to_numpy()[day_idx]
    )
    return minutes - np.where(
        np.diff(day_idx, prepend=-1) == 0, np.roll(minutes, 1), minute_before
    )


def _forward_backward(
    steps: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the scaled products of the step matrices before (alpha) and after (beta) each step in its sequence.

    Each iteration advances all sequences by one step in a single vectorized operation.
    """
    alpha, beta = np.tile(np.eye(2), (2, len(steps), 1, 1))
    ends = np.cumsum(lengths)
    for offset in range(1, lengths.max()):
        is_active = lengths > offset
        fwd_idx = (ends - lengths)[is_active] + offset
        bwd_idx = ends[is_active] - 1 - offset
        forward = alpha[fwd_idx - 1] @ steps[fwd_idx - 1]
        backward = steps[bwd_idx + 1] @ beta[bwd_idx + 1]
        alpha[fwd_idx] = forward / forward.sum(axis=(1, 2), keepdims=True)
        beta[bwd_idx] = backward / backward.sum(axis=(1, 2), keepdims=True)
    return alpha, beta
