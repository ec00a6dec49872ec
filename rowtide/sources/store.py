"""Parquet tables with atomic multi-table commits.

Data is only ever written to new directories, called parts. A small versioned pointer file then
lists the parts of each table, so readers see all of a commit or none of it, and a job that fails
midway leaves the previous snapshot intact.
"""

from __future__ import annotations

import bisect
import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.functions.text import quoted
from rowtide.operators.combine import create_empty_df
from rowtide.session import run_concurrently
from rowtide.sources.files import Folder, write_parquet

Transform = Callable[[DataFrame], DataFrame]

# Merge-on-read tables up to this size are fully compacted on each write, since that is cheap.
_SMALL_TABLE_ROWS = 10_000
# Small parts of an append-only table are compacted once about `_SMALL_FOLDERS` have accumulated.
_SMALL_FOLDER_ROWS = 1_000_000
_SMALL_FOLDERS = 32
# Maximum number of narrow rows, such as keys or offsets, to broadcast instead of shuffle.
_BROADCAST_ROWS = 1_000_000
# Buckets are id ranges, so new ids land in the same bucket. Together they cover all 32-bit ids.
_IDS_PER_BUCKET, _BUCKETS = 2**24, 256
# Spark infers these partition columns from the store's paths, so tables must not use these names.
RESERVED_NAMES = _WRITER, _BUCKET = "written_by", "id_bucket"
_POINTERS = "_commits"
_POINTERS_PER_FOLDER = 1000


@dataclass(frozen=True)
class Table:
    """A table's physical layout and how new rows are merged with existing ones.

    `merge` reduces rows to their net effect, such as the latest per key, and must give the same
    result when applied incrementally. It makes the table merge-on-read: a commit writes only its
    own rows, and readers merge the few uncompacted parts. If `key` lists the merge key columns,
    which must be narrow and non-null, readers merge only the keys changed by recent commits.

    A `bucketed` table has separate parts per `id` range, each merged and compacted independently.
    Large parts of a `ranged` table are range-partitioned across files, so lookups open few files.
    """

    name: str
    partition_by: tuple[str, ...] = ()
    order_by: tuple[str, ...] = ()
    merge: Transform | None = None
    key: tuple[str, ...] = ()
    bucketed: bool = False
    ranged: bool = False


class _Part(NamedTuple):
    folder: str
    rows: int
    bucket: int = 0
    sealed: bool = False


class _TableManifest(NamedTuple):
    """A table's entry in a pointer file. Parts are ordered from oldest to newest."""

    schema: dict[str, Any]
    parts: list[_Part]


class Store:
    """A snapshot of the tables under a path, as of the latest commit when the store was opened.

    A commit raises `FileExistsError` if a concurrent writer committed first. `marks` holds small
    commit metadata, such as the last batch applied, so that a rerun knows where to resume.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self.version = self._newest_version()
        state = (
            json.loads(self._folder.read_text(_pointer_path(self.version)))
            if self.version
            else {}
        )
        self.marks: dict[str, Any] = state.get("marks", {})
        self._tables = {
            name: _TableManifest(schema, [_Part(*part) for part in parts])
            for name, (schema, parts) in state.get("tables", {}).items()
        }

    def holds(self, table: Table) -> bool:
        return table.name in self._tables

    def has_rows(self, table: Table) -> bool:
        return bool(self._parts(table))

    def stored_rows(self, table: Table) -> int:
        """Return the physical row count; reading a merge-on-read table may yield fewer rows."""
        return _rows(self._parts(table))

    def create(self, schemas: Mapping[Table, StructType]) -> None:
        """Create empty tables for those that do not exist yet."""
        missing = [table for table in schemas if not self.holds(table)]
        self._publish(
            {
                table.name: _TableManifest(schemas[table].jsonValue(), [])
                for table in missing
            }
        )

    def read(self, table: Table, key_filter: Transform | None = None) -> DataFrame:
        """Read a table. `key_filter` runs pre-merge, so it must keep or drop all rows of a key."""
        if not self.holds(table):
            raise LookupError(f"{self.path} has no table {table.name}")

        def scan(parts: Iterable[_Part]) -> DataFrame:
            df = self._scan(table, parts)
            return key_filter(df) if key_filter else df

        buckets = _group_by_bucket(self._parts(table))
        delta_parts = [part for parts in buckets for part in parts[1:]]
        if not table.merge or not delta_parts:
            return scan(self._parts(table))
        compacted_df = scan(parts[0] for parts in buckets if len(parts) == 1)
        base_df = scan(parts[0] for parts in buckets if len(parts) > 1)
        delta_df = scan(delta_parts)
        if not table.key or _rows(delta_parts) > _BROADCAST_ROWS:
            return table.merge(delta_df.unionByName(base_df)).unionByName(compacted_df)
        key = list(table.key)
        delta_keys = F.broadcast(delta_df.select(*table.key))
        merged_df = table.merge(
            delta_df.unionByName(base_df.join(delta_keys, key, "left_semi"))
        )
        return merged_df.unionByName(
            base_df.join(delta_keys, key, "left_anti")
        ).unionByName(compacted_df)

    def read_buckets_of(self, table: Table, df: DataFrame) -> DataFrame:
        """Read the unmerged rows of the buckets that the ids in `df` map to."""
        bucket_ids = {
            bucket for (bucket,) in df.select(_bucket_column()).distinct().collect()
        }
        return self._scan(
            table, (part for part in self._parts(table) if part.bucket in bucket_ids)
        )

    def read_unsealed(self, table: Table) -> DataFrame | None:
        """Return the rows added since the table was last sealed, or None if no rows are sealed."""
        parts = self._parts(table)
        unsealed_parts = [part for part in parts if not part.sealed]
        return (
            self._scan(table, unsealed_parts)
            if len(unsealed_parts) < len(parts)
            else None
        )

    def lookup(self, table: Table) -> DataFrame:
        """Read a narrow lookup table for a join, with a broadcast hint if it is small enough."""
        df = self.read(table)
        return F.broadcast(df) if self.stored_rows(table) <= _BROADCAST_ROWS else df

    def commit(
        self,
        add: Mapping[Table, DataFrame] | None = None,
        replace: Mapping[Table, DataFrame] | None = None,
        marks: Mapping[str, Any] | None = None,
        *,
        replace_buckets: Mapping[Table, DataFrame] | None = None,
        seal: Table | None = None,
    ) -> None:
        """Atomically append to tables, overwrite tables, or overwrite buckets that receive rows.

        `seal` marks all rows of an append-only table as processed, until it is overwritten.
        """
        writes = [(table, df, self._parts(table)) for table, df in (add or {}).items()]
        overwrites = {**(replace or {}), **(replace_buckets or {})}
        writes += [(table, df, []) for table, df in overwrites.items()]
        results = run_concurrently(self.spark, lambda args: self._write(*args), writes)
        tables = self._tables | {
            table.name: result for (table, *_), result in zip(writes, results)
        }
        for table in replace_buckets or ():
            parts = tables[table.name].parts
            overwritten_buckets = {part.bucket for part in parts}
            parts += [
                part
                for part in self._parts(table)
                if part.bucket not in overwritten_buckets
            ]
        if seal:
            schema, parts = tables[seal.name]
            tables[seal.name] = _TableManifest(
                schema, [part._replace(sealed=True) for part in parts]
            )
        changed_tables = {
            name: manifest
            for name, manifest in tables.items()
            if name not in self._tables or manifest.parts != self._tables[name].parts
        }
        self._publish(changed_tables, marks)

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned directories, which can be deleted once readers finish.

        Directories of a commit that may still be in progress are excluded.
        """
        referenced = {
            part.folder for manifest in self._tables.values() for part in manifest.parts
        }
        folders = [
            f"{table}/{name}"
            for table in self._tables
            for name in self._folder.names(table)
            if name < self._next_prefix()
        ]
        for parent in sorted(
            {folder.rpartition("/")[0] for folder in referenced} & set(folders)
        ):
            referenced.add(parent)
            folders += [f"{parent}/{name}" for name in self._folder.names(parent)]
        folders += [
            f"{_POINTERS}/{name}" for name in self._folder.names(_POINTERS)[:-2]
        ]
        return [
            f"{self.path}/{folder}" for folder in folders if folder not in referenced
        ]

    def _parts(self, table: Table) -> list[_Part]:
        return self._tables[table.name].parts if self.holds(table) else []

    def _scan(self, table: Table, parts: Iterable[_Part]) -> DataFrame:
        schema = StructType.fromJson(self._tables[table.name].schema)
        if not (paths := [f"{self.path}/{part.folder}" for part in parts]):
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.path}/{table.name}"
        )
        return reader.parquet(*paths).select(*map(quoted, schema.names))

    def _write(self, table: Table, df: DataFrame, parts: list[_Part]) -> _TableManifest:
        """Write `df` to a new directory, compacting `parts` as needed; return the new manifest."""
        parts_to_compact = _select_parts_to_compact(table, parts)
        retained = [part for part in parts if part not in parts_to_compact]
        if parts_to_compact:
            df = df.unionByName(self._scan(table, sorted(parts_to_compact)))
            df = df if table.merge else df.hint("rebalance")
        df = table.merge(df) if table.merge else df
        if table.ranged and (not parts or _rows(parts_to_compact) > _SMALL_TABLE_ROWS):
            df = df.repartitionByRange(*table.order_by)
        if retained and dict(df.dtypes) != dict(self._scan(table, []).dtypes):
            raise ValueError(
                f"the columns {df.dtypes} are not those of table {table.name}"
            )
        folder = f"{table.name}/{self._next_prefix()}-{uuid.uuid4().hex[:12]}"
        return _TableManifest(
            df.schema.jsonValue(), retained + self._write_parts(table, df, folder)
        )

    def _write_parts(self, table: Table, df: DataFrame, folder: str) -> list[_Part]:
        path = f"{self.path}/{folder}"
        if not table.bucketed:
            row_count = write_parquet(df, path, table.partition_by, table.order_by)
            return [_Part(folder, row_count)] if row_count else []
        df = df.withColumn(_BUCKET, _bucket_column())
        # Rebalance to avoid small files: the merge shuffle spreads each bucket across all tasks.
        df = df.hint("rebalance", _BUCKET) if table.merge else df
        row_count = write_parquet(
            df, path, (_BUCKET, *table.partition_by), table.order_by
        )
        sizes = [
            (int(name.partition("=")[2]), row_count)
            for name in self._folder.names(folder)
        ]
        if len(sizes) > 1:
            sizes = self.spark.read.parquet(path).groupBy(_BUCKET).count().collect()
        return [
            _Part(f"{folder}/{_BUCKET}={bucket}", size, bucket)
            for bucket, size in sizes
        ]

    def _next_prefix(self) -> str:
        return f"{_WRITER}={self.version + 1:010d}"

    def _publish(
        self, tables: dict[str, _TableManifest], marks: Mapping[str, Any] | None = None
    ) -> None:
        if not tables and not marks:
            return
        state = {
            "tables": self._tables | tables,
            "marks": {**self.marks, **(marks or {})},
        }
        self._folder.publish_text(_pointer_path(self.version + 1), json.dumps(state))
        self._tables, self.marks = state["tables"], state["marks"]
        self.version += 1

    def _newest_version(self) -> int:
        """Binary search the contiguous versions for the latest, avoiding a full file listing."""
        folders = self._folder.names(_POINTERS)
        if not folders:
            return 0
        first_version = max(int(folders[-1]), 1)
        versions = range(first_version, first_version + _POINTERS_PER_FOLDER)
        count = bisect.bisect(
            versions, False, key=lambda v: not self._folder.holds(_pointer_path(v))
        )
        return first_version + count - 1


def _pointer_path(version: int) -> str:
    return f"{_POINTERS}/{version - version % _POINTERS_PER_FOLDER:010d}/{version:010d}.json"


def _bucket_column() -> Column:
    return F.pmod(F.floor(F.col("id") / _IDS_PER_BUCKET), F.lit(_BUCKETS))


def _group_by_bucket(parts: Iterable[_Part]) -> list[list[_Part]]:
    buckets = defaultdict(list)
    for part in parts:
        buckets[part.bucket].append(part)
    return list(buckets.values())


def _select_parts_to_compact(table: Table, parts: list[_Part]) -> set[_Part]:
    """Select the parts that the next commit compacts together with its new rows.

    If many large buckets are eligible, they are spread over commits so that none rewrites them all.
    """
    if table.merge and _rows(parts) <= _SMALL_TABLE_ROWS:
        return set(parts)
    buckets = _group_by_bucket(part for part in parts if not part.sealed)
    selected = set()
    for candidates in sorted(
        (_compaction_candidates(table, bucket) for bucket in buckets), key=_rows
    ):
        selected.update(candidates if _rows(selected) < _IDS_PER_BUCKET else ())
    return selected


def _compaction_candidates(table: Table, parts: list[_Part]) -> list[_Part]:
    """Return a bucket's parts, starting at the oldest that is small relative to all newer parts.

    This size-tiered compaction rewrites each row a logarithmic number of times.
    """
    start, newer_rows = len(parts), 0
    for index in reversed(range(len(parts))):
        size = parts[index].rows
        if table.merge:
            eligible = size <= newer_rows
        elif size < _SMALL_FOLDER_ROWS:
            eligible = (
                size * _SMALL_FOLDERS <= newer_rows
                and len(parts) - index >= _SMALL_FOLDERS
            )
        else:
            break
        start = index if eligible else start
        newer_rows = newer_rows + size
    return parts[start:]


def _rows(parts: Iterable[_Part]) -> int:
    return sum(part.rows for part in parts)
