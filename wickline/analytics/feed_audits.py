"""Audits of the trade topic: ingestion outcomes, id collisions, offset gaps and late arrivals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_remove,
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    count_if,
    greatest,
    length,
    lit,
    min_by,
    regexp_extract_all,
    row_number,
    size,
    struct,
    transform,
    unix_millis,
    when,
    zeroifnull,
)

from wickline.functions.clock import (
    DAY,
    MILLISECOND,
    MINUTE,
    RETENTION_DAYS,
    time_bucket,
)
from wickline.operators.keyed import first_by
from wickline.operators.messages import filter_accepted, decode_records
from wickline.operators.series import TRADE_SLICES, Max, Previous, Series
from wickline.operators.summaries import with_share
from wickline.schemas import TOPIC_ARRIVAL_ORDER
from wickline.scratch import materialize


def ingest_outcomes(records: DataFrame, trades: DataFrame) -> DataFrame:
    """Count delivered rows by hour, partition and the outcome they would have if loaded into ``trades``.

    The outcome is the first match among ``redelivered``, ``invalid``, ``already_stored``,
    ``repeated_id`` and ``inserted``. Records are pre-aggregated by id, hour and partition before ids are
    compared, so a heavily duplicated id doesn't cause skew.
    """
    hour = time_bucket("appended_at", "hour").alias("hour_start")
    id_counts = (
        decode_records(records)
        .withColumn("trade_id", when(col("reason").isNull(), col("trade_id")))
        .groupBy(*TOPIC_ARRIVAL_ORDER, "trade_id")
        .count()
        .groupBy("trade_id", hour, "topic_partition")
        .agg(
            F.count("*").alias("records"),
            F.sum(col("count") - 1).alias("copies"),
            F.min("appended_at").alias("first_seen"),
        )
    )
    stored_ids = trades.select("trade_id", lit(True).alias("is_stored"))
    arrival_window = Window.partitionBy("trade_id").orderBy(
        "first_seen", "topic_partition"
    )
    is_new = col("trade_id").isNotNull() & col("is_stored").isNull()
    outcome_counts = {
        "redelivered": col("copies"),
        "invalid": when(col("trade_id").isNull(), col("records")),
        "already_stored": when(col("is_stored"), col("records")),
        "repeated_id": when(is_new, col("records") - col("firsts")),
        "inserted": when(is_new, col("firsts")),
    }
    return (
        id_counts.join(stored_ids, "trade_id", "left")
        .withColumn("firsts", (row_number().over(arrival_window) == 1).cast("long"))
        .groupBy("hour_start", "topic_partition")
        .agg(
            *(F.sum(count).alias(outcome) for outcome, count in outcome_counts.items())
        )
        .unpivot(
            ["hour_start", "topic_partition"],
            list(outcome_counts),
            "outcome",
            "record_count",
        )
        .filter(col("record_count") > 0)
    )


def trade_id_collisions(records: DataFrame, trades: DataFrame) -> DataFrame:
    """Find trades dropped by deduplicating on id alone, because another symbol used the id first."""
    first_arrivals = (
        filter_accepted(decode_records(records))
        .groupBy("trade_id", "symbol")
        .agg(F.min(struct(*TOPIC_ARRIVAL_ORDER)).alias("arrival"))
    )
    first_symbols = first_arrivals.groupBy("trade_id").agg(
        min_by("symbol", "arrival").alias("first_symbol")
    )
    stored_symbols = trades.select(
        "trade_id", col("symbol").alias("stored_symbol"), lit(True).alias("is_stored")
    )
    kept_symbol = when(col("is_stored"), col("stored_symbol")).otherwise(
        col("first_symbol")
    )
    return (
        first_arrivals.join(first_symbols, "trade_id")
        .join(stored_symbols, "trade_id", "left")
        .filter(~col("symbol").eqNullSafe(kept_symbol))
        .select(
            "trade_id",
            col("symbol").alias("lost_symbol"),
            kept_symbol.alias("kept_symbol"),
            when(col("is_stored"), "stored").otherwise("topic").alias("kept_from"),
            col("arrival.appended_at").alias("first_seen"),
        )
    )


def topic_offset_audit(records: DataFrame) -> DataFrame:
    """Report each partition's offset range, redelivered rows, missing offsets and share of records.

    Offsets are packed into 64-bit bitmaps before the shuffle. Gaps within a bitmap are runs of zero bits,
    so only the bitmaps need sorting to find the gaps between them.
    """
    offset = col("topic_offset")
    bits = col("bits")
    offset_mask = call_function(
        "shiftleft", lit(1).cast("long"), offset.bitwiseAND(63).cast("int")
    )
    bitmaps = records.groupBy(
        "topic_partition", offset.bitwiseAND(-64).alias("word_start")
    ).agg(
        bit_or(offset_mask).alias("bits"),
        F.min(offset).alias("first"),
        F.max(offset).alias("last"),
        F.count("*").alias("rows"),
    )
    bitmaps_with_previous = Series.by_number(
        "word_start", keys=["topic_partition"]
    ).scan(bitmaps, previous=Previous(col("last")))
    inner_gaps = transform(
        regexp_extract_all(F.bin(bits), lit("(0+)1")), lambda zero_run: length(zero_run)
    )
    gap_before = zeroifnull(col("first") - col("previous") - 1)
    gaps = array_remove(array_append(inner_gaps.cast("array<bigint>"), gap_before), 0)
    distinct_offset_count = F.sum(bit_count(bits))
    partition_stats = (
        bitmaps_with_previous.withColumn("gaps", gaps)
        .groupBy("topic_partition")
        .agg(
            F.min("first").alias("first_offset"),
            F.max("last").alias("last_offset"),
            distinct_offset_count.alias("record_count"),
            (F.sum("rows") - distinct_offset_count).alias("redelivered_count"),
            F.sum(size("gaps")).alias("gap_count"),
            (F.max("last") - F.min("first") - distinct_offset_count + 1).alias(
                "missing_count"
            ),
            zeroifnull(F.max(array_max("gaps"))).alias("longest_gap"),
        )
    )
    return with_share(partition_stats, "record_count", "record_share")


def feed_lateness(
    records: DataFrame, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Report arrival delay and out-of-order metrics per symbol, using each trade's first delivery."""
    trades = filter_accepted(decode_records(records)).select(
        "symbol", "trade_id", "trade_time", *TOPIC_ARRIVAL_ORDER
    )
    trade_time_ms = unix_millis("trade_time")
    first_arrivals = materialize(
        first_by(trades, ["symbol", "trade_id"], TOPIC_ARRIVAL_ORDER).drop("trade_id")
    )
    arrivals_with_max_time = Series.by_time(
        *TOPIC_ARRIVAL_ORDER, slices=TRADE_SLICES
    ).scan(first_arrivals, newest_before=Max(trade_time_ms))
    delay_ms = unix_millis("appended_at") - trade_time_ms
    out_of_order_ms = greatest("newest_before", trade_time_ms) - trade_time_ms
    return arrivals_with_max_time.groupBy("symbol").agg(
        F.count("*").alias("trade_count"),
        avg(delay_ms).alias("mean_delay_ms"),
        F.max(delay_ms).alias("max_delay_ms"),
        count_if(delay_ms > MINUTE // MILLISECOND).alias("over_minute_count"),
        count_if(delay_ms > retention_days * DAY // MILLISECOND).alias(
            "over_retention_count"
        ),
        count_if(out_of_order_ms > 0).alias("out_of_order_count"),
        F.max(out_of_order_ms).alias("max_disorder_ms"),
    )
