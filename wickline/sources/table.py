"""Keyed Parquet tables in the Spark catalog, partitioned by UTC day and optionally by hour bucket.

Parquet has no key constraints or row-level updates, so an insert is an anti-join followed by an append, and an
update or delete overwrites only the affected partitions. Writes are serialized by acquiring a lease for each one.
"""

from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    hour,
    lit,
    when,
)
from pyspark.sql.types import StructType

from wickline.functions.clock import HOUR, as_utc, shift, time_bucket, utc_date
from wickline.operators.keyed import KeySet, first_by
from wickline.operators.selections import retained
from wickline.scratch import cached
from wickline.sources.files import Location, ManagedFolder, enable_timestamp_statistics
from wickline.sources.lease import Lease

_DAY, _HOUR = "day", "hour"
_PARTITION_TYPES = {_DAY: "DATE", _HOUR: "INT"}

# Hours per partition for tables whose rows get updated. This bounds how much data one update rewrites.
MUTABLE_PARTITION_HOURS = 6

# Called with the existing rows and the incoming rows.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and key. If a ``time`` column is set, each partition spans ``hours`` hours."""

    name: str
    schema: StructType
    key: tuple[str, ...]
    time: str | None = None
    hours: int = 24

    def partitioning(self) -> dict[str, Column]:
        """Return the partition column expressions, derived from the ``time`` column."""
        columns = {_DAY: utc_date(self.time)} if self.time else {}
        if self.hours < 24:
            columns[_HOUR] = hour(time_bucket(self.time, self.hours * HOUR))
        return columns


def to_sql_literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Table:
    """A table in a store. Opening it registers it in the catalog if needed and preserves any existing rows.

    Partitions are identified by relative path, such as ``day=2025-01-04/hour=6``. An unpartitioned table has
    a single partition, "".
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        database: str,
        root: Location,
        writable: bool,
    ):
        self.spec = spec
        self.name = f"`{database}`.`{spec.name}`"
        self._spark = spark
        self._files = root / spec.name
        self._staging = root / f"_staging/{spec.name}"
        self._lease = Lease(root / f"_leases/{spec.name}")
        self._writable = writable
        self._partitioning = spec.partitioning()
        self._partition = _partition_path(self._partitioning)
        self._cataloged: set[str] = set()
        self._declare()
        self._catch_up()

    def read(
        self,
        start: datetime | None = None,
        end: datetime | None = None,
        symbols: DataFrame | Sequence[str] | None = None,
    ) -> DataFrame:
        """Read the rows that exactly match ``symbols``, from ``start`` (inclusive) to ``end`` (exclusive).

        Each filter is optional. Day partitions outside the range are pruned. A list of symbols is pushed down
        to skip row groups; a DataFrame of symbols is semi-joined instead.
        """
        df = self._stored()
        if isinstance(symbols, DataFrame):
            df = df.join(symbols, "symbol", "left_semi")
        elif symbols is not None:
            df = df.filter(col("symbol").isin(list(symbols)))
        if start is not None:
            min_time = as_utc(start)
            df = df.filter(
                (col(_DAY) >= min_time.date()) & (col(self.spec.time) >= min_time)
            )
        if end is not None:
            max_time = as_utc(end) - timedelta(microseconds=1)
            df = df.filter(
                (col(_DAY) <= max_time.date()) & (col(self.spec.time) <= max_time)
            )
        return df.select(self.spec.schema.names)

    def read_days(self, days: Iterable[str] | None) -> DataFrame:
        """Read the rows for the given ISO dates, or all rows if ``days`` is ``None``."""
        df = self._stored()
        if days is not None and self.spec.time:
            df = df.filter(col(_DAY).isin(list(days)))
        return df.drop(*self._partitioning)

    def read_periods(self, periods: DataFrame, duration: timedelta) -> DataFrame:
        """Read the rows in ``periods``, given as (``period_start``, ``symbol``) pairs. No period may span midnight."""
        period_keys = KeySet.of(periods, ["period_start", "symbol"])
        time = col(self.spec.time)
        df = self.read_days(period_keys.days).filter(
            (time >= period_keys.low) & (time < shift(period_keys.high, duration))
        )
        matched_df = period_keys.find_in(
            df.withColumn("period_start", time_bucket(time, duration))
        )
        return matched_df.select(self.spec.schema.names)

    def is_blank(self) -> bool:
        """Return whether the table has no files. The check itself runs no Spark job."""
        self._catch_up()
        return not self._cataloged

    @contextmanager
    def exclusive(self) -> Iterator[None]:
        """Hold the table's write lease during the block.

        Every write acquires the lease itself, so a job needs this only when a write depends on an earlier read.
        """
        if not self._writable:
            raise PermissionError(
                f"{self.name} belongs to a store that wasn't opened as writable"
            )
        with self._lease.held() as newly_acquired:
            if newly_acquired:
                self._settle()
            yield

    def append(self, df: DataFrame) -> int:
        """Append rows whose keys are known to be new. Returns the number of rows written."""
        with self.exclusive():
            return self._write(df, overwrite=False)

    def absent(
        self, df: DataFrame, arrival: Sequence[str] = (), cutoff: datetime | None = None
    ) -> DataFrame | None:
        """Return the rows ``insert_absent`` would insert, or ``None`` if the result is known to be empty."""
        key_cols = list(self.spec.key)
        deduped_df = (
            first_by(df, key_cols, arrival) if arrival else df.dropDuplicates(key_cols)
        )
        deduped_df = deduped_df.select(self.spec.schema.names)
        if self.is_blank():
            return deduped_df
        keys = KeySet.of(df, key_cols)
        if not keys.count:
            return None
        stored_df = self.read_days(keys.days if key_cols[0] == self.spec.time else None)
        return keys.without_stored(
            deduped_df,
            retained(stored_df, self.spec.time, cutoff) if cutoff else stored_df,
        )

    def insert_absent(
        self, df: DataFrame, arrival: Sequence[str] = (), cutoff: datetime | None = None
    ) -> int:
        """Insert the first row for each new key, ordered by ``arrival``. Stored rows are never updated.

        Without ``arrival``, rows that share a key are assumed to be identical. Stored rows older than ``cutoff``
        are ignored when deduplicating. ``df`` is evaluated more than once, so cache it if it is expensive.
        Returns the number of rows inserted.
        """
        with self.exclusive():
            new_df = self.absent(df, arrival, cutoff)
            return 0 if new_df is None else self.append(new_df)

    def upsert(
        self,
        df: DataFrame,
        merge: MergeFunction | None = None,
        find_changes: MergeFunction | None = None,
    ) -> int:
        """Upsert ``df``, which has one row per key, rewriting only the affected partitions. Returns its row count.

        ``merge`` returns the new contents of those partitions. By default, an incoming row replaces the stored row
        with the same key. ``find_changes`` selects the new or changed rows; partitions without any are skipped.
        """
        df = df.select(self.spec.schema.names)
        with self.exclusive():
            if self.is_blank():
                return self.append(df)
            stored_df = self._stored()
            with cached(df):
                count, partitions = df.agg(
                    F.count("*"), collect_set(self._partition)
                ).first()
                if find_changes and count:
                    partitions = self._partitions_of(
                        find_changes(self._within(stored_df, partitions), df)
                    )
                incoming_df = df.filter(self._partition.isin(partitions))
                self._rewrite(
                    (merge or self._replaced)(
                        self._within(stored_df, partitions), incoming_df
                    ),
                    partitions,
                )
        return count

    def replace(self, old_df: DataFrame, new_df: DataFrame) -> None:
        """Delete the stored rows in ``old_df`` and insert ``new_df`` in a single write."""
        with self.exclusive():
            stored_df = self._stored()
            with cached(new_df.select(self.spec.schema.names)) as new_df:
                partitions = self._partitions_of(
                    new_df.union(old_df.select(new_df.columns))
                )
                remaining_df = self._within(stored_df, partitions).join(
                    old_df, list(self.spec.key), "left_anti"
                )
                self._rewrite(remaining_df.unionByName(new_df), partitions)

    def revise(self, df: DataFrame, is_changed: Column) -> None:
        """Rewrite the partitions with a changed row. ``df`` must hold all stored rows, as updated, plus any new ones.

        Hold ``exclusive`` from the read of the stored rows through this call. ``df`` is evaluated twice, so cache
        its expensive inputs.
        """
        with self.exclusive():
            partitions = self._partitions_of(df.filter(is_changed))
            self._rewrite(df.filter(self._partition.isin(partitions)), partitions)

    def delete_before(self, cutoff: datetime) -> int:
        """Delete the rows with a timestamp strictly before ``cutoff``. Returns the number of rows deleted.

        Fully expired partitions are dropped without copying data. Only the one containing the cutoff is rewritten.
        """
        cutoff = as_utc(cutoff)
        with self.exclusive():
            if not any(
                name.split("/")[0] <= f"{_DAY}={cutoff.date()}"
                for name in self._cataloged
            ):
                return 0
            stored_df = self._stored()
            is_expired = col(self.spec.time) < cutoff
            partition_aggs = (
                collect_set(when(cond, self._partition))
                for cond in (is_expired, ~is_expired)
            )
            candidates_df = stored_df.filter(col(_DAY) <= cutoff.date())
            count, expired_partitions, live_partitions = candidates_df.agg(
                count_if(is_expired), *partition_aggs
            ).first()
            self._empty(set(expired_partitions) - set(live_partitions))
            mixed_partitions = set(expired_partitions) & set(live_partitions)
            self._rewrite(
                retained(
                    self._within(stored_df, mixed_partitions), self.spec.time, cutoff
                ),
                mixed_partitions,
            )
        return count

    def compact(self, days: Sequence[str]) -> None:
        """Compact the small files that micro-batch appends have left in the partitions for ``days``."""
        with self.exclusive():
            df = self.read_days(days)
            self._rewrite(df, self._partitions_of(df))

    def _declare(self) -> None:
        column_defs = [
            f"`{field.name}` {field.dataType.simpleString()}"
            for field in self.spec.schema
        ]
        partition_ddl = ", ".join(
            f"{name} {_PARTITION_TYPES[name]}" for name in self._partitioning
        )
        if _HOUR in self._partitioning and self._files.find(f"{_DAY}=*/*.parquet"):
            raise ValueError(
                f"{self._files.uri} is partitioned by day alone; append its rows to a new store"
            )
        self._files.make_folder()
        self._spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.name} ({", ".join(column_defs)})
                USING parquet OPTIONS (partitionOverwriteMode = 'dynamic')
                {partition_ddl and f"PARTITIONED BY ({partition_ddl})"}
                LOCATION {to_sql_literal(self._files.uri)}"""
        )

    def _catch_up(self) -> None:
        """Sync with other writers. If writable, also wait for an in-progress write or recover an interrupted one."""
        if self._writable and (
            self._files.holds_uncommitted_files() or self._unpublished()
        ):
            with self.exclusive():
                pass
        self._sync_catalog()

    def _sync_catalog(self) -> None:
        """Register new partitions in the catalog. Missing ones are not dropped, as an overwrite may be in progress."""
        partitions = self._present()
        if self._partitioning and partitions - self._cataloged:
            self._spark.catalog.recoverPartitions(self.name)
        self._cataloged = partitions

    def _present(self) -> set[str]:
        if not self._partitioning:
            return {""} if self._files.holds_data() else set()
        return set(
            self._files.find("/".join(f"{name}=*" for name in self._partitioning))
        )

    def _settle(self) -> None:
        """Recover interrupted appends and overwrites. Only the lease holder can be sure they aren't still running."""
        if self._files.holds_uncommitted_files():
            self._spark.sql(
                f"INSERT INTO {self.name} SELECT * FROM {self.name} WHERE false"
            )
        self._sync_catalog()
        for staging_dir in self._unpublished():
            self._publish(staging_dir)
            (staging_dir / "published").touch()

    def _unpublished(self) -> list[Location]:
        ready_dirs = (
            self._staging / path.split("/")[0]
            for path in self._staging.find("*/ready*")
        )
        return [
            staging_dir
            for staging_dir in ready_dirs
            if not (staging_dir / "published").exists()
        ]

    def _rewrite(self, df: DataFrame, partitions: Collection[str]) -> None:
        """Overwrite ``partitions`` with ``df``, which may be derived from this table.

        A partition overwrite deletes the old files before the new ones are in place, so the data is first written
        to a staging directory. If the overwrite is interrupted, the next writer retries it from the staged copy.
        """
        existing_partitions = self._cataloged & set(partitions)
        if not existing_partitions:
            if partitions:
                self.append(df)
            return
        staging_dir = ManagedFolder(self._staging, "rewrite")
        metrics = Observation()
        observed_df = df.select(self.spec.schema.names).observe(
            metrics, collect_set(self._partition).alias("filled")
        )
        try:
            with enable_timestamp_statistics(self._spark):
                observed_df.write.parquet((staging_dir / "rows").uri)
            self._lease.check()
        except BaseException:
            staging_dir.remove()
            raise
        ready_marker = ManagedFolder(staging_dir, "ready")
        ready_marker.make_folder()
        self._publish(staging_dir)
        ready_marker.remove()
        staging_dir.remove()
        self._empty(existing_partitions - set(metrics.get["filled"] or ()))

    def _publish(self, staging_dir: Location) -> None:
        staged_df = self._spark.read.schema(self.spec.schema).parquet(
            (staging_dir / "rows").uri
        )
        self._write(staged_df, overwrite=True)

    def _write(self, df: DataFrame, overwrite: bool) -> int:
        """Write well-sized files sorted by symbol and key, so that Parquet statistics enable data skipping.

        Rebalancing lets Spark coalesce small partitions into one task and split large ones across many. Daily
        partitions are few and large, so they are also distributed by symbol.
        """
        df = df.select(self.spec.schema.names)
        cluster_cols = [*self._partitioning, "symbol"] if self._partitioning else []
        output_df = df.select(
            "*", *(value.alias(name) for name, value in self._partitioning.items())
        )
        rebalanced_df = output_df.hint(
            "rebalance",
            *(self._partitioning if _HOUR in self._partitioning else cluster_cols),
        )
        metrics = Observation()
        observed_df = rebalanced_df.observe(metrics, F.count("*").alias("rows"))
        self._lease.check()
        with enable_timestamp_statistics(self._spark):
            observed_df.sortWithinPartitions(
                *cluster_cols, *self.spec.key
            ).write.insertInto(self.name, overwrite)
        self._cataloged = self._present()
        return metrics.get["rows"]

    def _empty(self, partitions: Iterable[str]) -> None:
        null_values = ", ".join("NULL" for _ in self.spec.schema)
        clauses = [_partition_clause(name) for name in sorted(partitions)]
        for clause in clauses:
            self._lease.check()
            self._spark.sql(
                f"INSERT OVERWRITE {self.name} {clause} SELECT {null_values} WHERE false"
            )
        if clauses:
            self._spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(clauses)}"
            )
            self._cataloged = self._present()

    def _stored(self) -> DataFrame:
        self._catch_up()
        self._spark.catalog.refreshTable(self.name)
        return self._spark.table(self.name)

    def _within(self, stored_df: DataFrame, partitions: Collection[str]) -> DataFrame:
        partition_path = _partition_path(
            {column: col(column) for column in self._partitioning}
        )
        return stored_df.filter(partition_path.isin(list(partitions))).drop(
            *self._partitioning
        )

    def _partitions_of(self, df: DataFrame) -> list[str]:
        return df.agg(collect_set(self._partition)).first()[0]

    def _replaced(self, stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return stored_df.join(
            incoming_df, list(self.spec.key), "left_anti"
        ).unionByName(incoming_df)


def _partition_path(partitioning: dict[str, Column]) -> Column:
    segments = (
        concat(lit(f"{name}="), value.cast("string"))
        for name, value in partitioning.items()
    )
    return concat_ws("/", *segments)


def _partition_clause(partition_path: str) -> str:
    column_values = (segment.split("=") for segment in partition_path.split("/"))
    return f"PARTITION ({', '.join(f'{name} = {to_sql_literal(value)}' for name, value in column_values)})"
