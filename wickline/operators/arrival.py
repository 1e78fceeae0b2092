"""Message selection by position in arrival order."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, timestamp_micros, unix_micros

from wickline.operators.messages import filter_accepted
from wickline.operators.series import TRADE_SLICES, Series
from wickline.scratch import materialize

# A timestamp in epoch microseconds, followed by integer tie-breakers.
ArrivalPosition = list[int]

_GREATEST_LONG = 2**63 - 1
_HEAD_ROOM = 3
_MAX_HEAD_ROWS = 100_000


@dataclass(frozen=True)
class ArrivalOrder:
    """Message ordering by ``columns``: a timestamp and its tie-breakers. Rows equal on all of them are duplicates."""

    columns: Sequence[str]

    @property
    def place(self) -> Column:
        return array(unix_micros(self.columns[0]), *self.columns[1:])

    def end_of(self, microsecond: int) -> ArrivalPosition:
        return [microsecond, *(_GREATEST_LONG for _ in self.columns[1:])]

    def after(self, messages: DataFrame, place: ArrivalPosition | None) -> DataFrame:
        """Filter to messages after ``place``, if given. The timestamp predicate lets Parquet skip row groups."""
        if place is None:
            return messages
        return messages.filter(
            (col(self.columns[0]) >= _position_timestamp(place))
            & (self.place > _position_literal(place))
        )

    def through(self, messages: DataFrame, place: ArrivalPosition | None) -> DataFrame:
        """Filter to messages up to and including ``place``, if given."""
        if place is None:
            return messages
        return messages.filter(
            (col(self.columns[0]) <= _position_timestamp(place))
            & (self.place <= _position_literal(place))
        )

    def first(
        self, messages: DataFrame, decode: Callable[[DataFrame], DataFrame], count: int
    ) -> tuple[DataFrame, int, ArrivalPosition | None]:
        """Return the messages through the ``count``-th valid one, the valid count, and that message's position.

        If fewer are valid, return all messages and no position. The earliest few rows nearly always contain
        enough, so they are tried first to avoid decoding and shuffling a large backlog.
        """
        if _HEAD_ROOM * count <= _MAX_HEAD_ROWS:
            head = materialize(
                messages.orderBy(*self.columns).limit(_HEAD_ROOM * count)
            )
            head_positions = (
                filter_accepted(decode(head))
                .select(*self.columns)
                .distinct()
                .orderBy(*self.columns)
                .limit(count)
            )
            valid_count, cutoff = head_positions.agg(
                F.count("*"), F.max(self.place)
            ).first()
            if valid_count == count:
                return self.through(head, cutoff), valid_count, cutoff
        valid_positions = materialize(
            filter_accepted(decode(messages)).select(*self.columns).distinct()
        )
        numbered = Series.by_time(*self.columns, slices=TRADE_SLICES, keys=()).numbered(
            valid_positions
        )
        valid_count, cutoff = (
            numbered.filter(col("row_no") < count)
            .agg(F.count("*"), F.max(self.place))
            .first()
        )
        return (
            (self.through(messages, cutoff), valid_count, cutoff)
            if valid_count == count
            else (messages, valid_count, None)
        )


def take_messages(
    messages: DataFrame,
    decode: Callable[[DataFrame], DataFrame],
    arrival: Sequence[str],
    count: int,
) -> DataFrame:
    """Return the first ``count`` valid messages to arrive, decoded. Redelivered messages are deduplicated."""
    earliest, _, _ = ArrivalOrder(arrival).first(messages, decode, count)
    return filter_accepted(decode(earliest)).dropDuplicates(list(arrival))


def _position_timestamp(place: ArrivalPosition) -> Column:
    return timestamp_micros(lit(place[0]))


def _position_literal(place: ArrivalPosition) -> Column:
    return array(*(lit(part).cast("long") for part in place))
