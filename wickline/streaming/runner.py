"""Run a stream through a micro-batch handler, with optional per-run limits.

Spark may replay a batch after a restart, so every handler must be idempotent.
"""

import math
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import datetime
from time import monotonic
from typing import NoReturn

from py4j.protocol import Py4JJavaError
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wickline.functions.clock import EPOCH, as_utc, micros
from wickline.operators.arrival import ArrivalOrder
from wickline.scratch import cached, scratch_scope
from wickline.sources.files import Location
from wickline.sources.progress import LowWaterMark, without_progress
from wickline.streaming.waiting import PendingMessageBuffer

Counts = Mapping[str, int]
BatchHandler = Callable[[DataFrame, int], Counts]

_POLL_SECONDS = 0.5
_IDLE_STATUS = "Waiting for data to arrive"


@dataclass(frozen=True)
class RunLimits:
    """Stop conditions for a run. By default, it stops after processing all input available at its start.

    With ``follow`` it waits for more input. After ``max_seconds`` it finishes the current batch and stops,
    even on an idle feed. Jobs that read messages also stop after ``max_messages`` valid ones, and leave
    those that arrived after ``until`` unprocessed. The next run resumes exactly where the last one stopped.
    """

    follow: bool = False
    max_seconds: float | None = None
    max_messages: int | None = None
    until: datetime | None = None
    cancelled: threading.Event | None = None

    def __post_init__(self) -> None:
        if self.max_messages is not None and self.max_messages < 1:
            raise ValueError(f"max_messages must be positive, got {self.max_messages}")

    @property
    def cuts_batches(self) -> bool:
        return self.max_messages is not None or self.until is not None


NO_LIMITS = RunLimits()
# A short trial run: 500 messages or five minutes, whichever comes first.
TRIAL_RUN = RunLimits(max_messages=500, max_seconds=300)


def run_stream(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: Location,
    limits: RunLimits = NO_LIMITS,
    output_mode: str = "append",
) -> dict[str, int]:
    """Call ``handler(batch, batch_id)`` until the run ends, and sum the counts it returns."""
    if limits.cuts_batches:
        raise ValueError("this job takes no message limit and no arrival limit")
    totals: Counter[str] = Counter()

    def on_batch(batch: DataFrame, batch_id: int) -> bool:
        totals.update(handler(batch, batch_id))
        return True

    _run_query(stream, on_batch, checkpoint, limits, output_mode)
    return dict(totals)


def run_feed(
    messages: DataFrame,
    decode: Callable[[DataFrame], DataFrame],
    arrival_columns: Sequence[str],
    handler: Callable[[DataFrame], Counts],
    checkpoint: Location,
    limits: RunLimits = NO_LIMITS,
) -> dict[str, int]:
    """Call ``handler`` with decoded, cached chunks of ``messages`` until the run ends.

    Chunks follow ``arrival_columns`` order regardless of batch boundaries: a message is buffered until no unread
    message can precede it. It is out of order only if it becomes visible after processing has passed its position.

    Spark's checkpoint only tracks whole batches. A run that reaches its message limit mid-batch saves a bookmark
    and leaves the batch uncommitted; the next run replays the batch and skips to the bookmark.
    """
    totals: Counter[str] = Counter()
    order, low_watermark = ArrivalOrder(arrival_columns), LowWaterMark(
        arrival_columns[0]
    )
    buffer = PendingMessageBuffer(
        messages.sparkSession, checkpoint, without_progress(messages).schema, order
    )
    until_micros = (
        math.inf if limits.until is None else micros(as_utc(limits.until) - EPOCH)
    )
    remaining, is_finished = limits.max_messages, False

    def process_through(
        batch: DataFrame | None, batch_id: int | None, cutoff_micros: float
    ) -> bool:
        """Process messages that arrived at or before ``cutoff_micros``. Return whether the run may continue."""
        nonlocal remaining
        end_position = (
            None if cutoff_micros == math.inf else order.end_of(cutoff_micros)
        )
        ready = order.through(buffer.unhandled(batch, batch_id), end_position)
        if remaining is not None:
            ready, count, last_position = order.first(ready, decode, remaining)
            remaining, end_position = remaining - count, last_position or end_position
        with cached(decode(ready)) as decoded:
            totals.update(handler(decoded))
        if end_position and batch is not None and remaining != 0:
            buffer.keep(order.after(batch, end_position), batch_id)
        if buffer or remaining == 0:
            buffer.mark_handled(end_position, batch_id)
        return remaining != 0

    def on_batch(batch: DataFrame, batch_id: int) -> bool:
        nonlocal is_finished
        if is_finished:
            return False
        first_unread_micros = low_watermark.after(batch)
        if first_unread_micros is None:
            return process_through(without_progress(batch), batch_id, until_micros)
        is_finished = first_unread_micros > until_micros
        return process_through(
            without_progress(batch),
            batch_id,
            min(until_micros, first_unread_micros - 1),
        )

    def on_drained() -> bool:
        nonlocal is_finished
        if buffer.may_hold_any_through(until_micros) and not process_through(
            None, None, until_micros
        ):
            return False
        is_finished = is_finished or bool(buffer)
        return not is_finished

    _run_query(messages, on_batch, checkpoint, limits, "append", on_drained)
    return dict(totals)


@contextmanager
def stoppable(limits: RunLimits) -> Iterator[RunLimits]:
    """Yield a copy of ``limits`` that cancels a run on another thread when the context exits."""
    cancelled = threading.Event()
    try:
        yield replace(limits, cancelled=cancelled)
    finally:
        cancelled.set()


def initialize_once(checkpoint: Location, initializer: Callable[[], object]) -> None:
    """Run ``initializer`` before a job's first batch, unless it has already succeeded for this checkpoint."""
    marker = checkpoint / "prepared"
    if not marker.exists():
        initializer()
        marker.touch()


def _run_query(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], bool],
    checkpoint: Location,
    limits: RunLimits,
    output_mode: str,
    on_drained: Callable[[], bool] = lambda: True,
) -> None:
    """Run the query until it terminates, times out or ``on_batch`` reports an incomplete batch.

    ``on_drained`` is called when no input is left, never during a batch. It returns whether to wait for more.
    """
    spark = stream.sparkSession
    deadline = monotonic() + (
        math.inf if limits.max_seconds is None else limits.max_seconds
    )
    query_future: Future[StreamingQuery] = Future()
    started_batch_id: int | None = None
    limit_reached = False
    callback_lock = threading.Lock()

    def is_timed_out_or_cancelled() -> bool:
        return monotonic() >= deadline or bool(
            limits.cancelled and limits.cancelled.is_set()
        )

    def process_within_limits(batch: DataFrame, batch_id: int) -> None:
        nonlocal started_batch_id, limit_reached
        with callback_lock, scratch_scope():
            if not limit_reached and not is_timed_out_or_cancelled():
                started_batch_id = batch_id
                if on_batch(_rebind_to_session(spark, batch), batch_id):
                    return
            limit_reached = True
        _stop_without_commit(query_future.result())

    def drain() -> None:
        nonlocal limit_reached
        with callback_lock, scratch_scope():
            limit_reached = limit_reached or not on_drained()

    def is_between_batches() -> bool:
        progress = query.lastProgress
        if started_batch_id is None or progress is None:
            return started_batch_id is None
        # An idle stream reports the id of the next batch, without an addBatch duration.
        return (progress.batchId, "addBatch" in progress.durationMs) > (
            started_batch_id,
            False,
        )

    writer = stream.writeStream.foreachBatch(process_within_limits).outputMode(
        output_mode
    )
    if not limits.follow:
        writer = writer.trigger(availableNow=True)
    query = writer.option("checkpointLocation", checkpoint.uri).start()
    query_future.set_result(query)
    try:
        while not query.awaitTermination(_POLL_SECONDS):
            if limits.follow and query.status["message"] == _IDLE_STATUS:
                drain()
            if (limit_reached or is_timed_out_or_cancelled()) and is_between_batches():
                return
        drain()
    except StreamingQueryException:
        if not limit_reached:
            raise
    finally:
        query.stop()


def _stop_without_commit(query: StreamingQuery) -> NoReturn:
    """Stop a query from inside a batch. Returning from the handler would commit that batch.

    On the stream's own thread, ``stop()`` raises an interruption, which Spark treats as a clean shutdown.
    Spark detects it by matching the error text against a regex that overflows on a full stack trace.
    """
    try:
        query.stop()
    except Py4JJavaError as interruption:
        cause = interruption.java_exception
        cause.setStackTrace(cause.getStackTrace()[:1])
        raise
    raise InterruptedError("the run reached its limit inside a batch")


def _rebind_to_session(spark: SparkSession, batch: DataFrame) -> DataFrame:
    """Rebind a batch from the stream's private session to the caller's.

    The caller's session has adaptive query execution enabled, and its readers see the tables the handler writes.
    """
    return spark.range(0).select().limit(0).unionByName(batch, allowMissingColumns=True)
