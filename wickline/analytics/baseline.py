"""An outlier-resistant volume baseline, computed by iterative three-sigma clipping.

Clipping only removes the largest values, so the remainder is always "all values up to some v". One
ordered scan therefore gives, for every v, the threshold that would apply if v were the largest left.
Clipping is then a fold over those statistics in descending order, with no rescan of the candles per iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    greatest,
    least,
    lit,
    sort_array,
    sqrt,
    struct,
    when,
)

from wickline.functions.measures import is_high_volume
from wickline.operators.selections import filter_positive
from wickline.operators.series import Series, Sum, Total
from wickline.operators.summaries import with_symbol_summary
from wickline.scratch import materialize_and_measure

# Distinct volumes per symbol in each chunk. If clipping has not converged, the next chunk is processed.
CHUNK_SIZE = 50_000
# Keep values equal to the threshold despite floating-point error.
_LIMIT_TOLERANCE_FACTOR = 1 + 1e-12

_CLIPPING_STATE_SCHEMA = (
    "struct<ceiling:double,round_count:int,kept_count:bigint,baseline_volume:double>"
)


def spike_free_baseline(
    candles: DataFrame, sigmas: float = 3.0, stretch: int = CHUNK_SIZE
) -> DataFrame:
    """Compute the mean of each symbol's positive volumes after removing outliers.

    Each iteration removes all values strictly above the mean plus ``sigmas`` population standard
    deviations, until none are removed. ``stretch`` is the chunk size, in distinct volumes per symbol.
    """
    volume = col("total_volume")
    volumes = filter_positive(candles, "total_volume").select("symbol", volume)
    cumulative_stats = _compute_cumulative_stats(volumes, sigmas)

    def get_chunk(offset: int) -> DataFrame:
        chunk = cumulative_stats.filter(
            col("depth").between(offset, offset + stretch - 1)
        )
        return chunk.groupBy("symbol").agg(
            sort_array(collect_list("rung"), asc=False).alias("rungs")
        )

    def clip_chunk(state: Column) -> Column:
        return coalesce(aggregate("rungs", state, _sigma_clip_step), state).alias(
            "walk"
        )

    initial_state = struct(lit(float("inf")), lit(0), lit(None), lit(None)).cast(
        _CLIPPING_STATE_SCHEMA
    )
    unconverged_count_expr = count_if(col("walk.kept_count").isNull())
    states, unconverged_count = materialize_and_measure(
        get_chunk(0).select("symbol", clip_chunk(initial_state)), unconverged_count_expr
    )
    offset = 0
    while unconverged_count:
        offset += stretch
        next_states = states.join(get_chunk(offset), "symbol", "left").select(
            "symbol", clip_chunk(col("walk"))
        )
        states, unconverged_count = materialize_and_measure(
            next_states, unconverged_count_expr
        )

    baseline = col("walk.baseline_volume")
    return (
        volumes.join(states, "symbol")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("candle_count"),
            F.max("walk.kept_count").alias("kept_count"),
            F.max("walk.round_count").alias("round_count"),
            avg(volume).alias("plain_mean"),
            least(F.max(baseline), avg(volume)).alias("baseline_volume"),
            count_if(is_high_volume(volume, baseline)).alias("spike_count"),
        )
    )


def _compute_cumulative_stats(volumes: DataFrame, sigmas: float) -> DataFrame:
    """Return a ``rung`` struct per distinct volume with its cumulative count, mean and clipping threshold.

    Values are shifted by the symbol's minimum to keep the variance of near-equal values numerically stable.
    """
    volume = col("total_volume")
    frequency = col("count")
    shifted_volume = volume - col("smallest")
    min_volumes = volumes.groupBy("symbol").agg(F.min(volume).alias("smallest"))
    prefix_sums = Series.by_amount("total_volume").scan(
        with_symbol_summary(volumes.groupBy("symbol", volume).count(), min_volumes),
        count_below=Sum(frequency),
        sum_below=Sum(frequency * shifted_volume),
        squares_below=Sum(frequency * shifted_volume * shifted_volume),
        rungs_below=Sum(lit(1)),
        rung_count=Total(lit(1)),
    )
    count = col("count_below") + frequency
    mean = (col("sum_below") + frequency * shifted_volume) / count
    variance = (
        col("squares_below") + frequency * shifted_volume * shifted_volume
    ) / count - mean * mean
    stats = struct(
        shifted_volume.alias("excess"),
        count.alias("count"),
        (col("smallest") + mean).alias("mean"),
        (
            (mean + sigmas * sqrt(greatest(variance, lit(0.0))))
            * _LIMIT_TOLERANCE_FACTOR
        ).alias("limit"),
    )
    descending_rank = col("rung_count") - col("rungs_below") - 1
    return prefix_sums.select(
        "symbol", descending_rank.alias("depth"), stats.alias("rung")
    )


def _sigma_clip_step(walk: Column, rung: Column) -> Column:
    """Update the clipping state ``walk`` with one volume's cumulative statistics, ``rung``.

    Skip values already clipped. At the largest remaining value, start another iteration or stop if converged.
    """
    clipped_state = walk.withField("ceiling", rung["limit"]).withField(
        "round_count", walk["round_count"] + 1
    )
    converged_state = walk.withField("kept_count", rung["count"]).withField(
        "baseline_volume", rung["mean"]
    )
    is_clipped = (walk["round_count"] > 0) & (rung["excess"] > walk["ceiling"])
    return (
        when(walk["kept_count"].isNotNull() | is_clipped, walk)
        .when(rung["excess"] > rung["limit"], clipped_state)
        .otherwise(converged_state)
    )
