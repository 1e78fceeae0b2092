"""Symbol segmentation by activity, turnover and price range."""

import warnings

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    lit,
    log,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from wickline.functions.numbers import has_multiple_values
from wickline.operators.selections import filter_positive
from wickline.scratch import cached, materialize

_FEATURES = ("log_minutes", "log_turnover", "mean_log_range")
# K-means can produce an empty cluster, in which case the fit is retried with the next seed.
_SEEDS = range(1, 11)


def segment_symbols(
    candles: DataFrame, segments: int = 4, max_iterations: int = 300, tasks: int = 8
) -> DataFrame:
    """Return each symbol's three features and its ``segment`` from k-means on their standardized values.

    The seeded initialization depends on the number of ``tasks``, not on the input's size or partitioning. Warns
    if the fit reaches ``max_iterations``.
    """
    features = materialize(
        filter_positive(
            candles, "high_price", "low_price", "close_price", "total_volume"
        )
        .groupBy("symbol")
        .agg(
            log(count("*")).alias("log_minutes"),
            log(avg(col("close_price") * col("total_volume"))).alias("log_turnover"),
            avg(log(col("high_price") / col("low_price"))).alias("mean_log_range"),
        )
    )
    finite_cols = [when(F.abs(name) < float("inf"), col(name)) for name in _FEATURES]
    stats = [
        struct(avg(value), when(has_multiple_values(value), stddev_pop(value)))
        for value in finite_cols
    ]
    distinct_count, *stats = features.agg(count_distinct(*_FEATURES), *stats).first()
    if distinct_count < 2:
        return features.withColumn("segment", lit(0))

    # Rounding, fixed partitioning and sorting make the seeded initialization, and so the result, deterministic.
    z_scores = [
        zeroifnull(F.round((value - mean) / stddev, 9)) if stddev else lit(0.0)
        for value, (mean, stddev) in zip(finite_cols, stats, strict=True)
    ]
    assembled = features.withColumn("features", array_to_vector(array(*z_scores)))
    training = assembled.repartition(tasks, "symbol").sortWithinPartitions("symbol")
    kmeans = KMeans(k=segments, maxIter=max_iterations, predictionCol="segment")
    with cached(training):
        for seed in _SEEDS:
            model = kmeans.setSeed(seed).setInitSteps(seed + 1).fit(training)
            if sum(size > 0 for size in model.summary.clusterSizes) == min(
                segments, distinct_count
            ):
                break
    if model.summary.numIter >= max_iterations:
        warnings.warn(
            f"the segments haven't converged in {max_iterations} iterations",
            RuntimeWarning,
            stacklevel=2,
        )
    return model.transform(assembled).drop("features")
