"""JDBC access to replica tables in an external database."""

from __future__ import annotations

import logging
import re
import time
import zlib
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rowtide.operators.combine import create_empty_df
from rowtide.operators.latest import live_records
from rowtide.schemas import PARTITION, POSITION, RECORD_SCHEMA
from rowtide.session import is_local_mode, new_scratch_dir
from rowtide.sources.files import Folder

log = logging.getLogger(__name__)

# Spark config key for the JDBC URL used by jobs that are not given a database.
URL_SETTING = "spark.rowtide.database.url"

# Some databases cannot compare unbounded text columns; topic names have at most 249 characters.
_KEY_COLUMN_TYPES = "topic VARCHAR(249)"
# One index enforces unique positions; the other orders each row's records by version.
_INDEXES = {
    "position": ("UNIQUE INDEX", POSITION),
    "versions": ("INDEX", ("id", "source_ts_ms")),
}


@dataclass(frozen=True)
class Database:
    """A JDBC database with its connection limit and retry settings.

    `options` are passed to Spark's JDBC source, e.g. credentials, or `createTableOptions` for the
    clause a columnar database needs after the column list. That clause must also define the key.
    """

    spark: SparkSession
    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 20
    attempts: int = 3
    first_pause_seconds: float = 1.0

    @classmethod
    def of_session(cls, spark: SparkSession) -> Database:
        """Return the session's configured database, defaulting to embedded Derby in local mode."""
        if url := spark.conf.get(URL_SETTING, None):
            return cls(spark, url)
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {URL_SETTING} to a database that all executors can reach"
            )
        db_dir = Folder(spark, urlparse(new_scratch_dir(spark, "database")).path)
        db_dir.create()
        spark._jvm.System.setProperty(
            "derby.stream.error.file", f"{db_dir.path}/messages.log"
        )
        return cls(spark, f"jdbc:derby:{db_dir.path}/replica;create=true")

    def create_table(self, table: str) -> None:
        """Create a table with the record schema, and its indexes, if they do not exist."""
        empty_df = create_empty_df(self.spark, RECORD_SCHEMA)
        self._write(empty_df, table, "ignore", createTableColumnTypes=_KEY_COLUMN_TYPES)
        if "createTableOptions" in self.options:
            return
        with closing(self._connect(table)) as connection:
            index_info = connection.getMetaData().getIndexInfo(
                None, None, table, False, True
            )
            existing = {
                index_info.getString("INDEX_NAME") for _ in iter(index_info.next, False)
            }
            for prefix, (index_type, columns) in _INDEXES.items():
                if (
                    index_name := f"{prefix}_{zlib.crc32(table.encode()):08x}"
                ) not in existing:
                    on_clause = f"{self._quoted(table)} ({', '.join(map(self._quoted, columns))})"
                    statement = (
                        f"CREATE {index_type} {self._quoted(index_name)} ON {on_clause}"
                    )
                    connection.createStatement().executeUpdate(statement)

    def read(
        self, table: str, column_range: tuple[str, int, int] | None = None
    ) -> DataFrame:
        """Read a full table, or an inclusive column range with one partition per connection."""
        reader = self.spark.read.format("jdbc").options(**self._target(table))
        if column_range is None:
            return reader.load()
        column, lower, upper = column_range
        partitioning = {
            "lowerBound": lower,
            "upperBound": upper,
            "numPartitions": self._lanes(),
        }
        df = reader.options(partitionColumn=column, **partitioning).load()
        return df.filter(F.col(column).between(lower, upper))

    def read_current(self, table: str, min_id: int, max_id: int) -> DataFrame:
        """Read the latest record of each non-deleted row in an id range, using the id index."""
        return live_records(self.read(table, ("id", min_id, max_id)))

    def insert(self, table: str, df: DataFrame, batch_size: int = 1000) -> None:
        """Idempotently bulk-insert records, retrying with exponential backoff.

        Each attempt first filters out positions that are already stored. If Spark reruns a task
        that already committed, the table's unique key rejects its rows and fails the attempt.
        Retries and replayed batches therefore never insert duplicates.
        """
        ranges = (
            df.groupBy(*PARTITION)
            .agg(F.min("msg_offset"), F.max("msg_offset"))
            .collect()
        )
        if not ranges:
            return
        for attempt in range(1, self.attempts + 1):
            try:
                new_df = df.join(
                    self._present(table, ranges), list(POSITION), "left_anti"
                )
                # The shuffle completes the lookup before any insert and sets the connection count.
                repartitioned_df = new_df.repartition(self._lanes(), *POSITION)
                self._write(
                    repartitioned_df, table, "append", batchsize=str(max(batch_size, 1))
                )
                return
            except (Py4JJavaError, PySparkException):
                if attempt == self.attempts:
                    raise
                log.warning(
                    "insert into %s failed, attempt %d", table, attempt, exc_info=True
                )
                time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))

    def _present(self, table: str, offset_ranges: list[Row]) -> DataFrame:
        """Read the stored positions within each topic partition's offset range."""
        topic, partition, offset = map(self._quoted, POSITION)
        predicates = [
            f"{topic} = {self._dialect().compileValue(topic_name)} AND {partition} = {partition_id}"
            f" AND {offset} BETWEEN {min_offset} AND {max_offset}"
            for topic_name, partition_id, min_offset, max_offset in offset_ranges
        ]
        existing_df = self.spark.read.jdbc(
            self.url,
            self._quoted(table),
            predicates=predicates,
            properties=dict(self.options),
        )
        return existing_df.select(*POSITION).coalesce(self._lanes())

    def _connect(self, table: str):
        """Open a JDBC connection on the driver using Spark's connection factory."""
        jvm = self.spark._jvm
        options_class = getattr(
            jvm, "org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions"
        )
        options = options_class(jvm.PythonUtils.toScalaMap(self._target(table)))
        return self._dialect().createConnectionFactory(options).apply(-1)

    def _dialect(self):
        return getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )

    def _write(self, df: DataFrame, table: str, mode: str, **options: str) -> None:
        writer = df.select(RECORD_SCHEMA.names).write.format("jdbc").mode(mode)
        writer.options(**options).options(**self._target(table)).save()

    def _target(self, table: str) -> dict[str, str]:
        return {**self.options, "url": self.url, "dbtable": self._quoted(table)}

    def _lanes(self) -> int:
        return min(self.max_connections, self.spark.sparkContext.defaultParallelism)

    def _quoted(self, name: str) -> str:
        """Quote an identifier for the dialect, since Spark puts table names into SQL verbatim."""
        if re.search(r"""["`\\]""", name):
            raise ValueError(f"a table name must hold no quote or backslash: {name}")
        return self._dialect().quoteIdentifier(name)
