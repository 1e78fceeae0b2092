"""Buffer streamed messages until they can be processed in arrival order."""

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickline.operators.arrival import ArrivalOrder, ArrivalPosition
from wickline.sources.files import Location, ManagedFolder, enable_timestamp_statistics


class PendingMessageBuffer:
    """Unprocessed messages from earlier batches, persisted alongside a job's checkpoint.

    Each batch's remainder is written once. A *bookmark* records the position through which the batches so far have
    been processed. It doesn't apply to later batches, so a late message is still processed. Remainders and bookmarks
    are both tracked in the names of marker files, which are created atomically.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: Location,
        schema: StructType,
        order: ArrivalOrder,
    ):
        self._reader = spark.read.schema(schema)
        self._order = order
        self._rest_folder = checkpoint / "waiting"
        self._bookmark_folder = checkpoint / "handled"
        self._rests: dict[int, tuple[ArrivalPosition, Location]] = {}
        for path in self._rest_folder.find("*/_last_*"):
            folder, encoded_position = path.split("/_last_")
            self._rests[int(folder.split("-")[0])] = (
                _parse_name(encoded_position),
                self._rest_folder / folder,
            )
        self._bookmarks: list[tuple[int, ArrivalPosition, Location]] = []
        for name in self._bookmark_folder.names():
            batch_id, *position = _parse_name(name.rsplit("-", 1)[0])
            self._bookmarks.append((batch_id, position, self._bookmark_folder / name))
        self._forget_handled()

    def __bool__(self) -> bool:
        return bool(self._rests)

    def may_hold_any_through(self, cutoff_micros: float) -> bool:
        """Return whether any buffered message could have arrived at or before ``cutoff_micros``."""
        return any(
            (self._bookmark(batch_id) or []) < self._order.end_of(cutoff_micros)
            for batch_id in self._rests
        )

    def unhandled(self, batch: DataFrame | None, batch_id: int | None) -> DataFrame:
        """Return the unprocessed messages from the buffer and from a new or replayed ``batch``."""
        batches = {} if batch is None else {batch_id: batch}
        batches |= {
            buffered_id: self._reader.parquet(folder.uri)
            for buffered_id, (_, folder) in self._rests.items()
        }
        return reduce(
            DataFrame.union,
            (self._order.after(df, self._bookmark(id_)) for id_, df in batches.items()),
        )

    def keep(self, remainder: DataFrame, batch_id: int) -> None:
        """Persist a batch's unprocessed messages so that the stream can commit the batch."""
        if batch_id in self._rests:
            return
        folder = ManagedFolder(self._rest_folder, str(batch_id))
        observation = Observation()
        with enable_timestamp_statistics(remainder.sparkSession):
            observed = remainder.observe(
                observation, F.max(self._order.place).alias("last")
            )
            observed.sortWithinPartitions(*self._order.columns).write.parquet(
                folder.uri
            )
        if last_position := observation.get["last"]:
            (folder / f"_last_{_format_name(last_position)}").touch()
            self._rests[batch_id] = last_position, folder
        else:
            folder.remove()

    def mark_handled(
        self, position: ArrivalPosition | None, batch_id: int | None
    ) -> None:
        """Mark messages so far as processed through ``position``, or all buffered messages if it is None."""
        position = position or max(
            last_position for last_position, _ in self._rests.values()
        )
        batch_id = max(self._rests) if batch_id is None else batch_id
        bookmark = ManagedFolder(
            self._bookmark_folder, _format_name([batch_id, *position])
        )
        bookmark.touch()
        outdated = [
            entry
            for entry in self._bookmarks
            if entry[0] <= batch_id and entry[1] <= position
        ]
        self._bookmarks = [
            entry for entry in self._bookmarks if entry not in outdated
        ] + [(batch_id, position, bookmark)]
        for *_, file in outdated:
            _remove_if_owned(file)
        self._forget_handled()

    def _bookmark(self, batch_id: int) -> ArrivalPosition | None:
        return max(
            (
                position
                for max_batch_id, position, _ in self._bookmarks
                if max_batch_id >= batch_id
            ),
            default=None,
        )

    def _forget_handled(self) -> None:
        for batch_id, (last_position, folder) in list(self._rests.items()):
            if last_position <= (self._bookmark(batch_id) or []):
                del self._rests[batch_id]
                _remove_if_owned(folder)


def _remove_if_owned(location: Location) -> None:
    if isinstance(location, ManagedFolder):
        location.remove()


def _format_name(numbers: list[int]) -> str:
    return "_".join(map(str, numbers))


def _parse_name(name: str) -> list[int]:
    return [int(part) for part in name.split("_")]
