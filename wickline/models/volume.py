"""Next-minute volume forecasts and spike predictions for each symbol.

One model is trained for the whole market on candles before a split time, using features that are independent
of each symbol's scale. Features use only earlier minutes, and predictions start at the split time.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    first,
    greatest,
    least,
    lit,
    log,
    signum,
    try_divide,
)

from wickline.functions.clock import as_utc
from wickline.functions.measures import is_high_volume
from wickline.operators.candles import mean_volume
from wickline.operators.selections import filter_positive
from wickline.operators.series import Series, Sum, with_nearby_minutes
from wickline.operators.summaries import with_symbol_summary
from wickline.scratch import materialize

# Window lengths in minutes for the rolling mean features. Each window ends before the predicted minute.
_LOOKBACKS = (1, 3, 10, 60)
_LOOKBACK_FEATURES = [f"recent_{minutes}" for minutes in _LOOKBACKS]
# A small ridge penalty keeps the fit well defined with collinear features or perfectly separable classes.
_RIDGE_PENALTY = 1e-4
# Round coefficients so that task completion order can't change a prediction.
_COEFFICIENT_DECIMALS = 6
# Clip log values to this magnitude so that exp() doesn't overflow or underflow.
_MAX_LOG = 700.0
# Fraction of the baseline added to each volume to avoid log(0).
_VOLUME_FLOOR = 0.02


def forecast_minute_volume(candles: DataFrame, split: datetime) -> DataFrame:
    """Predict the volume of each candle at or after ``split`` that has a candle in the previous minute.

    A linear model predicts the change in log volume from the rolling and long-run means, relative to the
    previous minute's log volume. Without training data, the forecast falls back to the previous volume.
    """
    volume = col("total_volume")
    log_volume = _clip_log(log(volume))
    history = Series.of_candles().scan(
        filter_positive(candles, "total_volume").select(
            "symbol", "candle_time", volume
        ),
        level_sum=Sum(log_volume),
        level_count=Sum(lit(1)),
    )
    prev_log_volume = col(_LOOKBACK_FEATURES[0])
    features = {name: col(name) - prev_log_volume for name in _LOOKBACK_FEATURES[1:]}
    features["long_run"] = try_divide("level_sum", "level_count") - prev_log_volume
    examples = materialize(
        _build_examples(history, log_volume).withColumns(
            {**features, "label": log_volume - prev_log_volume}
        )
    )
    predicted_change = _fit(examples, list(features), "gaussian", split)
    return examples.filter(col("candle_time") >= as_utc(split)).select(
        "symbol",
        "candle_time",
        volume.alias("actual_volume"),
        "previous_volume",
        exp(_clip_log(prev_log_volume + predicted_change)).alias("predicted_volume"),
    )


def predict_volume_spikes(candles: DataFrame, split: datetime) -> DataFrame:
    """Predict the spike probability of each candle at or after ``split`` that has a candle in the previous minute.

    A spike is a volume above twice the symbol's mean before ``split``; symbols without that baseline are
    excluded. The model is a logistic regression on recent log volumes relative to the baseline.
    """
    volume = col("total_volume")
    baseline = col("mean_volume")
    volumes = candles.filter(volume >= 0).select("symbol", "candle_time", volume)
    baselines = mean_volume(volumes.filter(col("candle_time") < as_utc(split)))
    relative_volume = coalesce(
        try_divide(volume, baseline), signum(volume) / _VOLUME_FLOOR
    )
    log_volume = _clip_log(log(relative_volume + _VOLUME_FLOOR))
    examples = _build_examples(with_symbol_summary(volumes, baselines), log_volume)
    examples = materialize(
        examples.withColumn("label", is_high_volume(volume, baseline).cast("double"))
    )
    log_odds = _fit(examples, _LOOKBACK_FEATURES, "binomial", split)
    return examples.filter(col("candle_time") >= as_utc(split)).select(
        "symbol",
        "candle_time",
        (col("label") > 0).alias("is_spike"),
        (1 / (1 + exp(-_clip_log(log_odds)))).alias("spike_probability"),
    )


def _build_examples(volumes: DataFrame, log_volume: Column) -> DataFrame:
    """Add the mean ``log_volume`` over each lookback, keeping only rows with a candle in the previous minute."""
    window_aggs = {
        f"recent_{minutes}": (avg("level"), -minutes, -1) for minutes in _LOOKBACKS
    }
    window_aggs["previous_volume"] = first("total_volume"), -1, -1
    examples = with_nearby_minutes(volumes.withColumn("level", log_volume), window_aggs)
    return examples.filter(col("previous_volume").isNotNull()).drop("level")


def _fit(
    examples: DataFrame, features: Sequence[str], family: str, split: datetime
) -> Column:
    """Fit a GLM for ``label`` on the examples before ``split`` and return its linear predictor."""
    training = examples.filter(col("candle_time") < as_utc(split))
    min_label, max_label = training.agg(F.min("label"), F.max("label")).first()
    if min_label is None:
        return lit(0.0)
    if min_label == max_label:
        return lit(
            min_label if family == "gaussian" else _MAX_LOG * (2 * min_label - 1)
        )
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(
        training
    )
    model = GeneralizedLinearRegression(
        family=family, regParam=_RIDGE_PENALTY, tol=1e-4
    ).fit(assembled)
    weights = model.coefficients.toArray().round(_COEFFICIENT_DECIMALS).tolist()
    intercept = lit(round(model.intercept, _COEFFICIENT_DECIMALS))
    return sum(
        (weight * col(name) for weight, name in zip(weights, features, strict=True)),
        intercept,
    )


def _clip_log(log_value: Column) -> Column:
    return greatest(least(log_value, lit(_MAX_LOG)), lit(-_MAX_LOG))
