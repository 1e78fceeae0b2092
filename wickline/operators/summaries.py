"""Join aggregates back onto their source rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide

from wickline.scratch import materialize


def with_symbol_summary(
    df: DataFrame, summary: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a ``summary`` with one row per symbol onto ``df``.

    The summary is materialized first so Spark knows its size. Below the session's broadcast threshold
    ``df`` is not shuffled. Above it ``df`` is shuffled, and adaptive execution splits skewed partitions.
    """
    return df.join(materialize(summary), "symbol", how)


def with_share(df: DataFrame, amount_col: str, output_col: str) -> DataFrame:
    """Add ``output_col``: each row's ``amount_col`` as a fraction of the total over all rows.

    ``df`` is materialized and summed in a scalar subquery, which avoids both a single-partition
    window and a second scan of the source.
    """
    df = materialize(df)
    return df.withColumn(
        output_col, try_divide(amount_col, df.agg(F.sum(amount_col)).scalar())
    )
