"""Registry of all snapshot queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wickline.plans import (
    activity,
    audits,
    candles,
    estimates,
    history,
    ingest,
    operations,
    prices,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        ingest,
        history,
        candles,
        operations,
        streams,
        audits,
        activity,
        prices,
        estimates,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function) and function.__module__ == module.__name__
}
