"""Per-symbol anomaly detection on minute candles using volume, trade count, range and price change.

Each symbol's baseline is a multivariate Gaussian over four log-scaled features. It is fitted twice, the
second time excluding outliers from the first fit so that they don't inflate the variance. A candle's
score is its Mahalanobis distance: high volume is expected with many trades, but anomalous with few.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    greatest,
    lit,
    signum,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from wickline.operators.summaries import with_symbol_summary

FEATURES = ("volume", "trade_count", "price_range", "price_change")
# 99.9th percentile of the distance for normal candles (chi-squared, four degrees of freedom).
ANOMALY_DISTANCE = 18.467**0.5

# The smallest quantity that exchanges quote.
_MIN_LOT_SIZE = 1e-8
# Variance floor, so that a tiny change in a previously constant feature isn't flagged.
_MIN_VARIANCE = 0.01
# Shrink covariances with a prior of this many uncorrelated minutes to stabilize thinly traded symbols.
_PRIOR_MINUTES = 5


def score_candle_anomalies(candles: DataFrame) -> DataFrame:
    """Return each candle's ``anomaly_score``, ``is_anomaly`` and ``main_feature`` (largest absolute z-score).

    Missing features add nothing to the score. The score is null for a symbol without a complete candle.
    """
    features = _build_features(candles)
    complete = features.dropna(subset=FEATURES)
    inliers = _score_features(complete, _fit(complete)).filter(
        col("anomaly_score") <= ANOMALY_DISTANCE
    )
    z_scores = [
        struct(
            F.abs(_centred(name)) / sqrt(_covariance(name, name)),
            lit(name).alias("feature"),
        )
        for name in FEATURES
    ]
    score = col("anomaly_score")
    return _score_features(features, _fit(inliers)).select(
        "symbol",
        "candle_time",
        score,
        coalesce(score > ANOMALY_DISTANCE, lit(False)).alias("is_anomaly"),
        when(score > 0, greatest(*z_scores)["feature"]).alias("main_feature"),
    )


def _build_features(candles: DataFrame) -> DataFrame:
    """Build features using asinh, a log-like transform that is also defined for zero and negative values."""
    measures = {
        "volume": col("total_volume") / _MIN_LOT_SIZE,
        "trade_count": col("trade_count").cast("double"),
        "price_range": try_divide("price_range", F.abs("high_price")) * 10_000,
        "price_change": col("price_change_pct") * 100,
    }
    return candles.select(
        "symbol",
        "candle_time",
        *(
            when(F.abs(value) < 1e150, signum(value) * asinh(F.abs(value))).alias(name)
            for name, value in measures.items()
        ),
    )


def _fit(features: DataFrame) -> DataFrame:
    """Compute each symbol's means, covariance matrix and its Cholesky factor."""
    shrinkage = count("*") / (count("*") + _PRIOR_MINUTES)
    model = features.groupBy("symbol").agg(
        *(avg(name).alias(f"mean_{name}") for name in FEATURES),
        *(
            (var_pop(name) + _MIN_VARIANCE).alias(f"cov_{name}_{name}")
            for name in FEATURES
        ),
        *(
            (covar_pop(a, b) * shrinkage).alias(f"cov_{b}_{a}")
            for a, b in combinations(FEATURES, 2)
        ),
    )
    for index, column in enumerate(FEATURES):
        residuals = {
            row: _covariance(row, column)
            - sum(
                _cholesky_factor(row, prev) * _cholesky_factor(column, prev)
                for prev in FEATURES[:index]
            )
            for row in FEATURES[index:]
        }
        model = model.withColumns(
            {
                f"factor_{row}_{column}": value / sqrt(residuals[column])
                for row, value in residuals.items()
            }
        )
    return model


def _score_features(features: DataFrame, model: DataFrame) -> DataFrame:
    """Compute the Mahalanobis distance, whitening the features by forward substitution."""
    scored = with_symbol_summary(features, model, "left")
    for index, name in enumerate(FEATURES):
        explained = sum(
            _cholesky_factor(name, prev) * col(f"surprise_{prev}")
            for prev in FEATURES[:index]
        )
        whitened = zeroifnull(_centred(name) - explained) / _cholesky_factor(name, name)
        scored = scored.withColumn(f"surprise_{name}", whitened)
    return scored.withColumn(
        "anomaly_score", sqrt(sum(col(f"surprise_{n}") ** 2 for n in FEATURES))
    )


def _centred(name: str) -> Column:
    return col(name) - col(f"mean_{name}")


def _covariance(row: str, column: str) -> Column:
    return col(f"cov_{row}_{column}")


def _cholesky_factor(row: str, column: str) -> Column:
    return col(f"factor_{row}_{column}")
