"""Table definitions and dataset access for the inventory database."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowtide.functions.times import epoch_ms
from rowtide.schemas import MESSAGE_SCHEMA, RECORD_SCHEMA, log_schema
from rowtide.session import configure, new_scratch_dir
from rowtide.settings import Field, SourceTable, Task
from rowtide.sources.files import stream_files
from rowtide.sources.store import Store, Table
from rowtide.sources.topics import FolderTopics

_TIMESTAMP_FIELDS = (Field("created_at", "timestamp"), Field("updated_at", "timestamp"))

CUSTOMERS = SourceTable(
    "inventory",
    "customers",
    (
        Field("id", "bigint"),
        Field("first_name", "string", required=True, max_length=50),
        Field("last_name", "string", required=True, max_length=50),
        Field("email", "string", required=True, max_length=100, unique=True),
        *_TIMESTAMP_FIELDS,
    ),
)

PRODUCTS = SourceTable(
    "inventory",
    "products",
    (
        Field("id", "bigint"),
        Field("name", "string", required=True, max_length=100),
        Field("description", "string"),
        Field("weight", "decimal(8,2)"),
        *_TIMESTAMP_FIELDS,
    ),
)

ORDERS = SourceTable(
    "inventory",
    "orders",
    (
        Field("o_orderkey", "bigint"),
        Field("o_custkey", "bigint"),
        Field("o_orderstatus", "string"),
        Field("o_totalprice", "double"),
        Field("o_orderdate", "timestamp_ntz"),
        Field("o_orderpriority", "string"),
    ),
    key="o_orderkey",
)

CAPTURED_TABLES = (CUSTOMERS, PRODUCTS)

# Timestamps of the two full exports of each captured table.
OLD_EXPORT_MS = epoch_ms("2024-01-29T06:00")
NEW_EXPORT_MS = epoch_ms("2024-02-05")

# Rows up to this id are seed data, which statements never delete.
LAST_PROTECTED_ID = 100


@dataclass(frozen=True)
class Dataset:
    """A data directory with one Parquet file or subdirectory per table, named `<table>.parquet`."""

    spark: SparkSession
    path: str

    def __post_init__(self) -> None:
        configure(self.spark)

    def read(self, name: str) -> DataFrame:
        """Read a table by name, inferring the schema from its Parquet files."""
        return self.spark.read.parquet(self._location(name))

    def history(self) -> DataFrame:
        """Read the replica's change history."""
        return self._declared("sink_history", RECORD_SCHEMA)

    def migration_history(self) -> DataFrame:
        """Read the change history of additional tables whose schemas evolved during ingestion."""
        return self._declared("migration_history", RECORD_SCHEMA)

    def schema_notices(self) -> DataFrame:
        """Read the source's schema change history."""
        return self._declared("schema_notices", MESSAGE_SCHEMA)

    def history_stream(self) -> DataFrame:
        return stream_files(self.spark, self._location("sink_history"), RECORD_SCHEMA)

    def topics(self) -> FolderTopics:
        """Return the broker's messages as file-backed topics."""
        return FolderTopics(self.spark, self._location("topic_messages"))

    def messages(self) -> DataFrame:
        return self.topics().read()

    def message_stream(self) -> DataFrame:
        return stream_files(
            self.spark, self._location("topic_messages"), MESSAGE_SCHEMA
        )

    def log(self) -> DataFrame:
        """Read the decoded row changes from the source's binlog."""
        return self._declared("binlog_rows", log_schema(CAPTURED_TABLES))

    def log_stream(self) -> DataFrame:
        return stream_files(
            self.spark, self._location("binlog_rows"), log_schema(CAPTURED_TABLES)
        )

    def export(self, table: SourceTable, version: str) -> DataFrame:
        """Read the `old` or `new` full export of a source table."""
        return self._declared(f"{table.name}_{version}", table.schema)

    def exports(self, version: str) -> dict[SourceTable, DataFrame]:
        return {table: self.export(table, version) for table in CAPTURED_TABLES}

    def tasks(self) -> list[Task]:
        """Collect the loader's task settings, a small table that does not grow with the data."""
        return [
            Task(**row.asDict())
            for row in sorted(set(self.read("sink_tasks").collect()))
        ]

    def new_folder(self, purpose: str) -> str:
        """Return a new scratch directory in shared storage for job output."""
        return new_scratch_dir(self.spark, purpose)

    def new_store(self, purpose: str) -> Store:
        return Store(self.spark, self.new_folder(purpose))

    def saved(self, table: Table, df: DataFrame) -> DataFrame:
        """Write `df` to a table in a new store and read it back."""
        store = self.new_store(table.name)
        store.commit(replace={table: df})
        return store.read(table)

    def _declared(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._location(name))

    def _location(self, name: str) -> str:
        return f"{str(self.path).rstrip('/')}/{name}.parquet"
