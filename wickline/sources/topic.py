"""The trade topic, backed by either a Kafka broker or a folder that emulates one.

Both implementations read and write records with the ``schemas.TRADE_TOPIC`` schema.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    split,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamReader

from wickline.operators.keyed import KeySet
from wickline.schemas import TOPIC_ARRIVAL_ORDER, TRADE_TOPIC
from wickline.session import configure, get_settings_by_prefix
from wickline.sources.files import Location, enable_timestamp_statistics
from wickline.sources.landed import read_landed_if_exists, read_landed, stream_landed
from wickline.sources.progress import lane_progress, without_progress

# Session settings with this prefix are passed as options to Spark's Kafka connector.
SETTINGS_PREFIX = "spark.wickline.topic."
_KAFKA_SCHEME = "kafka://"
# This header holds a record's timestamp, partition and offset, and the earliest timestamp in its publish batch.
_POSITION_HEADER = "wickline-position"


@dataclass(frozen=True)
class FolderTopic:
    """An append-only folder of Parquet records.

    The publisher assigns each record its timestamp, partition and offset. Records whose position already
    exists are skipped, so publishing a batch is idempotent.
    """

    path: str
    files_per_batch: int | None = None

    def publish(self, records: DataFrame) -> None:
        spark = records.sparkSession
        records = records.select(TRADE_TOPIC.names)
        if (
            published_df := read_landed_if_exists(spark, "trade_topic", self.path)
        ) is not None:
            records = KeySet.of(records, TOPIC_ARRIVAL_ORDER).without_stored(
                records, published_df
            )
        with enable_timestamp_statistics(spark):
            records.write.mode("append").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return read_landed(spark, "trade_topic", self._existing(spark))

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_landed(
            spark, "trade_topic", self._existing(spark), self.files_per_batch
        )

    def _existing(self, spark: SparkSession) -> str:
        """Return the topic path, creating it if needed, since a consumer may start before the first publish."""
        folder = Location(spark, self.path)
        if not folder.exists():
            folder.make_folder()
        return self.path


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic, read from the earliest offset. Requires Spark's Kafka connector.

    Tasks publish in parallel, and a batch may be sent twice. Each record therefore carries the publisher's position
    in a header, which readers use instead of the broker's to restore ordering and identify duplicates.
    Records without the header, or all records if ``broker_positions`` is set, use the broker's position and
    ``LogAppendTime``.

    ``options`` are passed to the connector: ``maxOffsetsPerTrigger`` limits the batch size, and ``minPartitions``
    splits a hot partition across several tasks.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "kafka"
    broker_positions: bool = False

    def publish(self, records: DataFrame) -> None:
        time_us = unix_micros("appended_at")
        position = concat_ws(
            " ",
            time_us,
            "topic_partition",
            "topic_offset",
            records.agg(F.min(time_us)).scalar(),
        )
        header = struct(
            lit(_POSITION_HEADER).alias("key"), position.cast("binary").alias("value")
        )
        messages = records.select("record_key", "record_value", array(header)).toDF(
            "key", "value", "headers"
        )
        messages.write.format(self.connector).options(
            **self._options(topic=self.name)
        ).mode("append").save()

    def read(self, spark: SparkSession) -> DataFrame:
        return without_progress(self._records(configure(spark).read))

    def stream(self, spark: SparkSession) -> DataFrame:
        records = self._records(configure(spark).readStream)
        return (
            records
            if "maxoffsetspertrigger" in map(str.lower, self.options)
            else without_progress(records)
        )

    def _records(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        options = self._options(
            subscribe=self.name, startingOffsets="earliest", includeHeaders="true"
        )
        position_headers = F.filter(
            "headers",
            lambda h: (h["key"] == _POSITION_HEADER) & (not self.broker_positions),
        )
        position = split(
            get(position_headers, 0)["value"].cast("string"), " "
        ).try_cast("array<long>")
        time_us, partition, offset, batch_start_us = (
            get(position, index) for index in range(4)
        )
        messages = reader.format(self.connector).options(**options).load()
        return messages.select(
            coalesce(partition, "partition").alias("topic_partition"),
            coalesce(offset, "offset").alias("topic_offset"),
            coalesce(timestamp_micros(time_us), "timestamp").alias("appended_at"),
            col("key").alias("record_key"),
            col("value").alias("record_value"),
            lane_progress(
                col("partition"),
                coalesce(timestamp_micros(batch_start_us), "timestamp"),
            ),
        )

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


Topic = FolderTopic | KafkaTopic


def open_topic(
    spark: SparkSession, address: str, files_per_batch: int | None = None
) -> Topic:
    """Return a ``KafkaTopic`` for a ``kafka://SERVERS/NAME`` address, or a ``FolderTopic`` for any other path."""
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(address, files_per_batch)
    servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected {_KAFKA_SCHEME}SERVERS/NAME, got {address!r}")
    return KafkaTopic(servers, name, get_settings_by_prefix(spark, SETTINGS_PREFIX))
