"""Directory and small-file utilities for Spark's configured file system. Nothing is overwritten."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import quote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.session import unless_set, new_scratch_dir

_BATCH_BYTES_PER_CORE = 512 * 2**20
# Lookups in sorted files read whole Parquet pages, so keep the pages small.
_SORTED_PAGE_ROWS = 1000
# Lets Spark coalesce a small cached batch into a few partitions, producing fewer output files.
_CACHE_COALESCE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}
# Paths written by `materialize` within the innermost `temporary_copies` block.
_MATERIALIZED_PATHS: ContextVar[list[str]] = ContextVar("copies")


class Folder:
    """A directory accessed through the Hadoop FileSystem API, which Spark's readers also use."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path_class(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def create(self) -> None:
        self._files.mkdirs(self._entry(""))

    def holds(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def is_single_file(self) -> bool:
        return self._files.isFile(self._entry(""))

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted names of direct children, or an empty list if the path is missing."""
        entries = (
            self._files.listStatus(self._entry(subdir)) if self.holds(subdir) else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically write a new text file, failing if it already exists."""
        target_path = self._entry(name)
        staging_path = self._path_class(
            target_path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._files.create(staging_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.take_in(staging_path.toString(), name)

    @contextmanager
    def drafting(self, name: str) -> Iterator[str]:
        """Yield a staging directory path and rename it to `name` only if the block succeeds."""
        staging_path = f"{self.path}/draft-{uuid.uuid4().hex}"
        yield staging_path
        self.take_in(staging_path, name)

    def take_in(self, path: str, name: str) -> None:
        """Atomically move a completed file or directory here from the same file system."""
        if self.holds(name) or not self._files.rename(
            self._path_class(path), self._entry(name)
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def _remove(self) -> None:
        self._files.delete(self._entry(""), True)

    def _entry(self, name: str):
        return self._path_class(f"{self.path}/{name}")


def folder_name(prefix: str, name: str) -> str:
    """Escape a name from configuration or data into a single safe path segment."""
    return f"{prefix}-{quote(name, safe='').replace('%', '+')}"


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a single file, or the existing and newly arriving files in a directory.

    If `files_per_batch` is omitted, a backlog is read in micro-batches sized to the cluster.
    """
    if Folder(spark, path).is_single_file():
        # The file stream source only accepts directories and globs, so match the file with a glob.
        parent, _, name = path.rpartition("/")
        path = f"{parent or '.'}/{{{name}}}"
    reader = (
        spark.readStream.schema(schema).format(file_format).options(**options or {})
    )
    if files_per_batch is not None:
        return reader.option("maxFilesPerTrigger", max(files_per_batch, 1)).load(path)
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", batch_bytes).load(path)


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    order_by: Sequence[str] = (),
) -> int:
    """Write rows to a new directory, sorting each file by `order_by`, and return the row count."""
    observation = Observation()
    rows = rows.observe(observation, F.count("*").alias("rows"))
    if order_by:
        rows = rows.sortWithinPartitions(*partition_by, *order_by)
    # Readers only get the path after the write completes, so no _SUCCESS marker is needed.
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    if order_by:
        writer = writer.option("parquet.page.row.count.limit", _SORTED_PAGE_ROWS)
    writer.partitionBy(*partition_by).parquet(path)
    return observation.get["rows"]


def materialize_counted(rows: DataFrame, prefix: str) -> tuple[DataFrame, int]:
    """Write rows to shared storage to truncate their lineage; return the copy and its row count.

    Unlike a cache, the copy survives executor loss, and Spark knows its actual size when it
    chooses a join strategy.
    """
    path = new_scratch_dir(rows.sparkSession, prefix)
    row_count = write_parquet(rows, path)
    _MATERIALIZED_PATHS.get([]).append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), row_count


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Like `materialize_counted`, but return only the DataFrame."""
    return materialize_counted(rows, prefix)[0]


@contextmanager
def temporary_copies(spark: SparkSession) -> Iterator[None]:
    """Delete the copies that `materialize` writes within the block when it exits successfully.

    The block must persist its result elsewhere. Copies written by concurrent jobs are unaffected.
    """
    materialized_paths: list[str] = []
    token = _MATERIALIZED_PATHS.set(materialized_paths)
    try:
        yield
    finally:
        _MATERIALIZED_PATHS.reset(token)
    for path in materialized_paths:
        Folder(spark, path)._remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows for reuse across writes and unpersist them on exit. Lost blocks are recomputed.

    Caching is eager so that Spark knows the data size when it chooses a join strategy.
    """
    with unless_set(rows.sparkSession, _CACHE_COALESCE_SETTINGS):
        rows.persist()
    try:
        write_noop(rows.select())
        yield rows
    finally:
        rows.unpersist()


def write_noop(rows: DataFrame) -> None:
    """Force evaluation of a DataFrame by writing it to the no-op sink."""
    rows.write.format("noop").mode("append").save()
