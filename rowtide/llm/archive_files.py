"""Stream archive files to and from shared storage within Spark tasks."""

from __future__ import annotations

import gzip
import io
import posixpath
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowtide.sources.files import materialize

_GZIP_MAGIC = b"\x1f\x8b"
_BUFFER_BYTES = 2**20
_ROWS_PER_BATCH, _BYTES_PER_BATCH = 256, 2**24

Row = dict[str, object]


def distribute_files(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    """Recursively list a folder's non-empty, non-hidden files and return them with the task count.

    Each row has a `path` and a `task` (its partition ID). There is almost always one file per
    partition.
    """
    paths_df = (
        spark.read.format("binaryFile")
        .load(folder, recursiveFileLookup=True)
        .select("path")
    )
    num_tasks = max(paths_df.count(), 1)
    assigned_df = paths_df.repartitionByRange(num_tasks, "path").withColumn(
        "task", F.spark_partition_id()
    )
    return (
        materialize(assigned_df, "archive-files").repartitionById(num_tasks, "task"),
        num_tasks,
    )


def map_partition_rows(
    df: DataFrame, func: Callable[[Iterator[Row]], Iterable[Row]], schema: str
) -> DataFrame:
    """Apply `func` to each partition's rows, using small batches to bound memory usage."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, _ROWS_PER_BATCH)
            for batch in batches
            for offset in range(0, batch.num_rows, _ROWS_PER_BATCH)
        )
        buffer, buffered_bytes = [], 0
        for result in func(row for chunk in chunks for row in chunk.to_pylist()):
            buffer.append(result)
            buffered_bytes += sum(
                len(value) for value in result.values() if isinstance(value, bytes)
            )
            if len(buffer) == _ROWS_PER_BATCH or buffered_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_partition, schema)


@contextmanager
def reading(uri: str) -> Iterator[BinaryIO]:
    """Open a file for reading, decompressing it if gzipped. Corrupt gzip data raises an error."""
    filesystem, path = _resolve_path(uri)
    with io.BufferedReader(
        filesystem.open_input_stream(path, compression=None), _BUFFER_BYTES
    ) as raw:
        try:
            yield (
                gzip.GzipFile(fileobj=raw, mode="rb")
                if raw.peek(2)[:2] == _GZIP_MAGIC
                else raw
            )
        except (zlib.error, gzip.BadGzipFile) as error:
            raise ValueError(f"{uri} cannot be decompressed") from error


@contextmanager
def writing(uri: str, gzip_level: int) -> Iterator[Callable[[bytes], int]]:
    """Yield a function that appends one gzip member to a file and returns the member's size.

    Output goes to a unique hidden temporary file that is renamed on success, so failed or duplicate
    task attempts never leave a partial archive.
    """
    filesystem, path = _resolve_path(uri)
    temp_path = posixpath.join(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield lambda record: stream.write(gzip.compress(record, gzip_level, mtime=0))
    filesystem.move(temp_path, path)


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read `length` bytes, or fewer if the file is truncated.

    Reads in chunks so that a corrupt length does not preallocate memory.
    """
    chunks = []
    try:
        while length and (chunk := stream.read1(min(length, _BUFFER_BYTES))):
            chunks.append(chunk)
            length -= len(chunk)
    except EOFError:
        pass
    return b"".join(chunks)


def _resolve_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path (unescaped, scheme optional) to a filesystem and path."""
    return fs.FileSystem.from_uri(
        uri if uri.startswith("/") else quote(uri, safe="/:@")
    )
