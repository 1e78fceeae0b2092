"""JDBC access to the relational database that serves the dashboard."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wickline.scratch import is_local
from wickline.session import get_settings_by_prefix

# Session settings under this prefix become JDBC options: url, user, password and so on.
SETTINGS_PREFIX = "spark.wickline.jdbc."

_ROWS_PER_STATEMENT = 10_000
_WRITE_ATTEMPTS = 3


@dataclass(frozen=True)
class Relation:
    """A table to publish, with its rows, SQL column types and primary key."""

    name: str
    rows: DataFrame
    column_types: str
    key: tuple[str, ...]


@dataclass(frozen=True)
class Database:
    """A database client configured with JDBC options and a maximum number of concurrent connections."""

    options: Mapping[str, str] = field(repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database | None":
        """Return the database configured in the session settings, or None if no JDBC URL is set."""
        options = get_settings_by_prefix(spark, SETTINGS_PREFIX)
        return cls(options) if "url" in options else None

    @classmethod
    def in_process(cls, spark: SparkSession, name: str = "wickline") -> "Database":
        """Return an in-memory Derby database embedded in the Spark JVM for local testing. It opens no port."""
        if not is_local(spark):
            raise ValueError(
                f"set {SETTINGS_PREFIX}url: executors can't share an in-process database"
            )
        system = spark._jvm.java.lang.System
        if system.getProperty("derby.stream.error.method") is None:
            system.setProperty("derby.stream.error.method", "java.io.Writer.nullWriter")
        return cls({"url": f"jdbc:derby:memory:{name};create=true"}, connections=4)

    def publish(self, spark: SparkSession, relations: Sequence[Relation]) -> list[int]:
        """Atomically replace the tables in ``relations`` and return their row counts.

        Each is written in parallel to a staging table, where its primary key is added. A single transaction then
        swaps them in, so readers see either the old rows or the new ones, and a failed load changes nothing.
        """
        suffix = uuid.uuid4().hex[:12]
        staged = {relation.name: f"{relation.name}_{suffix}" for relation in relations}
        try:
            row_counts = [
                self._stage(relation, staged[relation.name]) for relation in relations
            ]
            rename_sql = (
                "RENAME TABLE {} TO {}"
                if self._is_derby
                else "ALTER TABLE {} RENAME TO {}"
            )
            drop_statements = [
                f"DROP TABLE {name}" for name in staged if self._exists(spark, name)
            ]
            self._transact(
                spark,
                [
                    *drop_statements,
                    *(rename_sql.format(src, dst) for dst, src in staged.items()),
                ],
            )
        except Exception:
            self._transact(
                spark,
                [
                    f"DROP TABLE {name}"
                    for name in staged.values()
                    if self._exists(spark, name)
                ],
            )
            raise
        return row_counts

    def read_table(
        self, spark: SparkSession, table: str, partition_column: str | None = None
    ) -> DataFrame:
        """Read a table, using parallel connections over ranges of ``partition_column`` if given."""
        if partition_column:
            query = f'SELECT MIN("{partition_column}") AS low, MAX("{partition_column}") AS high FROM {table}'
            bounds = self._load(spark, query=query)
            lower, upper = bounds.select(
                *(col(name).cast("string") for name in bounds.columns)
            ).first()
            if lower != upper:
                partition_options = {
                    "partitionColumn": partition_column,
                    "lowerBound": lower,
                    "upperBound": upper,
                }
                return self._load(
                    spark,
                    dbtable=table,
                    numPartitions=self.connections,
                    **partition_options,
                )
        return self._load(spark, dbtable=table)

    @property
    def _is_derby(self) -> bool:
        return self.options["url"].startswith("jdbc:derby:")

    def _stage(self, relation: Relation, table: str) -> int:
        """Load a staging table, add its primary key and return its row count.

        A task lost just after committing inserts duplicates on retry, so a row count mismatch triggers a rewrite.
        """
        spark = relation.rows.sparkSession
        expected_count = relation.rows.count()
        writer = relation.rows.write.format("jdbc").options(
            dbtable=table,
            createTableColumnTypes=relation.column_types,
            batchsize=_ROWS_PER_STATEMENT,
            numPartitions=self.connections,
        )
        for _ in range(_WRITE_ATTEMPTS):
            writer.options(**self.options).mode("overwrite").save()
            if (
                self._load(spark, query=f"SELECT COUNT(*) AS n FROM {table}").first()[0]
                == expected_count
            ):
                pk_cols = [f'"{column}"' for column in relation.key]
                not_null_ddl = [
                    f"ALTER TABLE {table} ALTER COLUMN {column} SET NOT NULL"
                    for column in pk_cols
                ]
                self._transact(
                    spark,
                    [
                        *not_null_ddl,
                        f"ALTER TABLE {table} ADD PRIMARY KEY ({', '.join(pk_cols)})",
                    ],
                )
                return expected_count
        raise RuntimeError(
            f"{table} doesn't hold the {expected_count} rows that were written"
        )

    def _exists(self, spark: SparkSession, table: str) -> bool:
        with self._connection(spark) as connection:
            metadata = connection.getMetaData()
            name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
            return metadata.getTables(None, connection.getSchema(), name, None).next()

    def _transact(self, spark: SparkSession, statements: Sequence[str]) -> None:
        with self._connection(spark) as connection:
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()

    @contextmanager
    def _connection(self, spark: SparkSession) -> Iterator[JavaObject]:
        """Open a JDBC connection and roll back any uncommitted changes on exit."""
        properties = spark._jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(
                self.options["url"], properties
            )
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            finally:
                connection.rollback()

    def _load(self, spark: SparkSession, **options: object) -> DataFrame:
        reader = spark.read.format("jdbc").option("fetchsize", _ROWS_PER_STATEMENT)
        return reader.options(**self.options, **options).load()
