"""Low watermark tracking: a lower bound on the arrival time of a stream's unread messages.

A stream that processes its backlog in several micro-batches may read messages out of order. Such a stream
carries one of two progress columns, which is used to compute the low watermark after each batch.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_micros, unix_micros

_FILE, _LANE = "_file", "_lane"


def file_progress(folder: str) -> Column:
    """Build the progress column for Parquet files in ``folder``, read in landing order regardless of arrival times."""
    return struct(lit(folder).alias("folder"), *_file_identity()).alias(_FILE)


def lane_progress(partition: Column, lower_bound: Column) -> Column:
    """Build the progress column for source partitions that all advance in each batch.

    No subsequent message in ``partition`` may have an arrival time before ``lower_bound``.
    """
    return struct(
        partition.alias("lane"), unix_micros(lower_bound).alias("floor")
    ).alias(_LANE)


def without_progress(messages: DataFrame) -> DataFrame:
    return messages.drop(_FILE, _LANE)


class LowWaterMark:
    """Tracks the low watermark for one run of a stream. ``arrival`` names the arrival time column."""

    def __init__(self, arrival: str):
        self._arrival = arrival
        # One entry per backlog file, as in Spark's own file listing.
        self._unread: dict[str, Row] = {}

    def after(self, batch_df: DataFrame) -> int | None:
        """Return the low watermark after ``batch_df`` in epoch microseconds, or ``None`` if nothing is unread."""
        if _FILE in batch_df.columns:
            return self._after_files(batch_df)
        if _LANE in batch_df.columns:
            partition_bounds = batch_df.groupBy(f"{_LANE}.lane").agg(
                F.max(f"{_LANE}.floor").alias("floor")
            )
            return partition_bounds.agg(F.min("floor")).first()[0] or 0
        return None

    def _after_files(self, batch_df: DataFrame) -> int | None:
        files = batch_df.select(f"{_FILE}.*").distinct().collect()
        if not files:
            return 0
        batch_paths = {file.path for file in files}
        mtimes = [file.landed for file in files]
        if not batch_paths <= self._unread.keys():
            reader = batch_df.sparkSession.read.schema(
                batch_df.select(self._arrival).schema
            )
            df = reader.option("recursiveFileLookup", "true").parquet(files[0].folder)
            backlog_df = df.filter(
                col("_metadata.file_modification_time")
                >= timestamp_micros(lit(min(mtimes)))
            )
            file_stats = backlog_df.groupBy(*_file_identity()).agg(
                F.min(unix_micros(self._arrival)).alias("first")
            )
            self._unread = {file.path: file for file in file_stats.collect()}
        self._unread = {
            path: file
            for path, file in self._unread.items()
            if path not in batch_paths and file.landed >= max(mtimes)
        }
        return min((file.first for file in self._unread.values()), default=None)


def _file_identity() -> list[Column]:
    mtime = unix_micros("_metadata.file_modification_time")
    return [col("_metadata.file_path").alias("path"), mtime.alias("landed")]
