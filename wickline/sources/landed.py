"""Batch and streaming readers for landed input files, using explicit schemas."""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, shiftright, xxhash64
from pyspark.sql.streaming import DataStreamReader

from wickline import schemas
from wickline.session import configure, ship_code
from wickline.sources.files import Location
from wickline.sources.progress import file_progress, lane_progress

INPUT_SCHEMAS = {
    "trades": schemas.TRADES,
    "trade_frames": schemas.TRADE_FRAMES,
    "trade_topic": schemas.TRADE_TOPIC,
    "kline_pages": schemas.KLINE_PAGES,
    "candles_1m": schemas.CANDLES,
    "candle_updates": schemas.CANDLE_UPDATES,
    "symbols": schemas.SYMBOLS,
    "symbol_listings": schemas.SYMBOL_LISTINGS,
    "watchlist": schemas.WATCHLIST,
    "history_replies": schemas.HISTORY_REPLIES,
}
_MESSAGE_INPUTS = ("trade_frames", "trade_topic")


def read_landed(spark: SparkSession, dataset: str, path: str) -> DataFrame:
    """Read a Parquet file or folder tree using the schema for ``dataset``."""
    reader = configure(spark).read.schema(INPUT_SCHEMAS[dataset])
    return reader.option("recursiveFileLookup", "true").parquet(path)


def read_landed_if_exists(
    spark: SparkSession, dataset: str, path: str
) -> DataFrame | None:
    """Commit any files left by a failed writer, then read the folder, or return None if it has no data.

    Only the folder's single writer should call this.
    """
    folder = Location(spark, path)
    if folder.holds_uncommitted_files():
        read_landed(spark, dataset, path).limit(0).write.mode("append").parquet(path)
    return read_landed(spark, dataset, path) if folder.holds_data() else None


def stream_landed(
    spark: SparkSession, dataset: str, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files in arrival order using the schema for ``dataset``."""
    stream = (
        _stream_reader(spark, files_per_batch)
        .schema(INPUT_SCHEMAS[dataset])
        .parquet(_to_stream_path(spark, path))
    )
    return (
        stream.select("*", file_progress(path))
        if files_per_batch and dataset in _MESSAGE_INPUTS
        else stream
    )


def stream_frame_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw frames from newline-delimited text files of any size, as written by a socket recorder.

    ``received_at`` is the file's modification time. ``frame_id`` starts from a hash of the file path and
    increases through the file. Empty lines also count as frames and are rejected like any other invalid JSON.
    """
    ship_code()
    base_id = shiftright(xxhash64("_metadata.file_path"), 1) + 2 * col(
        "_metadata.file_block_start"
    )
    lines = _stream_reader(spark, files_per_batch).text(_to_stream_path(spark, path))
    frames = lines.select(base_id, "_metadata.file_modification_time", "value").toDF(
        *schemas.TRADE_FRAMES.names
    )
    numbered_df = frames.mapInArrow(_add_line_numbers, schemas.TRADE_FRAMES)
    return (
        numbered_df.select("*", lane_progress(lit(0), col("received_at")))
        if files_per_batch
        else numbered_df
    )


def _add_line_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each line's index within its file split to the split's shared base ``frame_id``."""
    line_counts: Counter[int] = Counter()
    for batch in batches:
        base_ids = batch["frame_id"].to_pandas()
        line_numbers = base_ids.groupby(base_ids).cumcount() + base_ids.map(line_counts)
        line_counts.update(base_ids.value_counts().to_dict())
        yield batch.set_column(0, "frame_id", pa.array(base_ids + line_numbers))


def _stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Build a stream reader that includes late files. By default, Spark skips files a week older than the newest."""
    reader = configure(spark).readStream.options(
        recursiveFileLookup=True, maxFileAge="3650d"
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since file stream sources require a folder or glob pattern."""
    location = Location(spark, path)
    if not location.is_file():
        return path
    folder, name = location.uri.rsplit("/", 1)
    return f"{folder}/{{{name}}}"
