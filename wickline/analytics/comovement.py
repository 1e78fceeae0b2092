"""Return correlations against benchmark pairs, and clusters of correlated symbols."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    zeroifnull,
)

from wickline.analytics.indicators import minute_returns
from wickline.functions.numbers import correlation, slope
from wickline.operators.graph import connected_components
from wickline.scratch import materialize


def return_correlations(
    candles: DataFrame, benchmarks: DataFrame, min_minutes: int = 10
) -> DataFrame:
    """Compute the correlation and beta of every symbol's minute returns against each benchmark's.

    Each return is joined only to benchmark returns for the same minute, so the cost is the number of
    returns times the number of benchmarks, rather than quadratic in the number of symbols.
    """
    benchmark_returns = minute_returns(
        candles.join(benchmarks, "symbol", "left_semi")
    ).withColumnsRenamed({"symbol": "benchmark", "log_return": "benchmark_return"})
    return (
        minute_returns(candles)
        .join(benchmark_returns, "candle_time")
        .filter(col("symbol") != col("benchmark"))
        .groupBy("symbol", "benchmark")
        .agg(
            count("*").alias("minute_count"),
            correlation("log_return", "benchmark_return").alias("correlation"),
            slope("log_return", "benchmark_return").alias("beta"),
        )
        .filter(col("minute_count") >= min_minutes)
    )


def comovement_groups(
    candles: DataFrame,
    benchmarks: DataFrame,
    min_minutes: int = 30,
    min_correlation: float = 0.6,
) -> DataFrame:
    """Group all symbols into connected components, using strong symbol-benchmark correlations as edges."""
    correlated_pairs = return_correlations(candles, benchmarks, min_minutes).filter(
        col("correlation") >= min_correlation
    )
    endpoints = [
        least("symbol", "benchmark").alias("node"),
        greatest("symbol", "benchmark").alias("peer"),
    ]
    edges = materialize(correlated_pairs.select(*endpoints).distinct())
    degrees = (
        edges.select(explode(array("node", "peer")).alias("node"))
        .groupBy("node")
        .count()
    )
    components = connected_components(edges)
    component_sizes = components.groupBy("root").agg(count("*").alias("size"))
    connected_symbols = (
        components.join(component_sizes, "root")
        .join(degrees, "node")
        .withColumnRenamed("node", "symbol")
    )
    return (
        candles.select("symbol")
        .distinct()
        .join(connected_symbols, "symbol", "left")
        .select(
            "symbol",
            coalesce("root", "symbol").alias("group_symbol"),
            coalesce("size", lit(1)).alias("group_size"),
            zeroifnull("count").alias("link_count"),
        )
    )
