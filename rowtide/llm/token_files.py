"""Encode documents as token ids and store them as Parquet optimized for selective reads.

A dataset consists of a `parts` directory, with one row per document and its token ids as an array,
and a small `index` with each part's start offset in the global token stream. The index is written
last, so it acts as a completion marker. Row groups and pages are kept small and every page is
indexed: a lookup by id or stream offset decodes only a few pages, and reading lengths skips the ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.llm.encoding import Encoder
from rowtide.llm.frames import share, get_shuffle_partitions, text_or_empty
from rowtide.llm.text import chunk_texts

_TEXT_BYTES_PER_BATCH = 2**21
# The index has one row per part and is broadcast if it has at most this many rows.
_MAX_BROADCAST_PARTS = 1_000_000


@dataclass(frozen=True)
class ParquetLayout:
    """Row group, page and encoding settings for the Parquet writer.

    Dictionary encoding bit-packs ids based on the number of distinct tokens, which suits text.
    Delta encoding suits ids that are close to their neighbours; the other columns always use it.
    Readers decode a row group's documents together, so its row count determines their memory usage.
    """

    id_encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 2**25
    row_group_rows: int = 1024
    page_bytes: int = 2**18
    page_rows: int = 256
    compression: str = "zstd"

    def options(self) -> dict[str, str | int | bool]:
        if self.id_encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.id_encoding!r}")
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.id_encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.block.row.count.limit": self.row_group_rows,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


class TokenFiles:
    """Reader and writer for a token dataset stored in a directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self.path = spark, path.rstrip("/")

    def write(
        self,
        docs_df: DataFrame,
        encoder: Encoder,
        *,
        layout: ParquetLayout = ParquetLayout(),
        by_id: bool = True,
        id_column: str = "doc_id",
        text: str = "text",
    ) -> TokenFiles:
        """Tokenize each row's full text and write it to this directory, which must be new.

        The stream is sorted by ascending id, nulls first, with a text hash as the tiebreaker. If
        `by_id` is false, input partition and row order is preserved and there is no shuffle. Null
        or empty text produces only the end token. Duplicate rows are kept, other columns are
        ignored, and empty input produces an empty dataset.
        """
        df = docs_df.select(
            F.col(id_column).alias("doc_id"), text_or_empty(text).alias("text")
        )
        if by_id:
            # Include the input partition id so that many identical rows can span partitions.
            df = df.withColumns(
                {"tie": F.xxhash64("text"), "origin": F.spark_partition_id()}
            )
            df = df.repartitionByRange(
                get_shuffle_partitions(docs_df), "doc_id", "tie", "origin"
            )
            df = df.sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
        _encode_partitions(df, encoder).write.options(**layout.options()).save(
            f"{self.path}/parts", format="parquet"
        )
        part_sizes_df = (
            self._parts().groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
        )
        start = F.sum("part_tokens").over(Window.orderBy("part")) - F.col("part_tokens")
        part_sizes_df.withColumn("part_start", start).write.parquet(
            f"{self.path}/index"
        )
        return self

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start` offset in the stream, `n_tokens` and `ids`.

        Supports column pruning and predicate pushdown on `doc_id`.
        """
        return self._placed(self._parts())

    def tokens_between(self, range_start: int, range_end: int) -> DataFrame:
        """Read the tokens from offset `range_start` (inclusive) to `range_end` (exclusive).

        Returns one row per document: `doc_id` and the `start` and `ids` of its slice.
        """
        part_start = F.col("part_start")
        offset = F.col("offset")
        overlapping_parts_df = self._index().filter(
            (part_start < range_end) & (part_start + F.col("part_tokens") > range_start)
        )
        part_position = F.struct("part", "part_start")
        first, last = overlapping_parts_df.agg(
            F.min(part_position), F.max(part_position)
        ).first()
        in_range = F.lit(False)
        if first and range_start < range_end:
            in_range = (
                F.col("part").between(first.part, last.part)
                & (
                    (F.col("part") > first.part)
                    | (F.col("end_offset") > range_start - first.part_start)
                )
                & ((F.col("part") < last.part) | (offset < range_end - last.part_start))
            )
        start = F.greatest("start", F.lit(range_start))
        length = F.least(F.col("start") + F.col("n_tokens"), F.lit(range_end)) - start
        ids = F.slice(
            "ids", (start - F.col("start") + 1).cast("int"), length.cast("int")
        )
        docs_df = self._placed(self._parts().filter(in_range))
        return docs_df.select("doc_id", start.alias("start"), ids.alias("ids"))

    def _placed(self, df: DataFrame) -> DataFrame:
        index_df = self._index()
        if index_df.count() <= _MAX_BROADCAST_PARTS:
            index_df = F.broadcast(index_df)
        start = (F.col("part_start") + F.col("offset")).alias("start")
        return df.join(index_df, "part").select("doc_id", start, "n_tokens", "ids")

    def _parts(self) -> DataFrame:
        return self._spark.read.parquet(f"{self.path}/parts")

    def _index(self) -> DataFrame:
        return self._spark.read.parquet(f"{self.path}/index")


def checksum(ids: Column | str) -> Column:
    """Compute the CRC-32 of an array of ids encoded as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("long")
    def crc32(id_lists: pa.Array) -> pa.Array:
        values = id_lists.values.to_numpy().astype("<i4", copy=False)
        offsets = id_lists.offsets.to_pylist()
        checksums = [
            zlib.crc32(values[start:end]) for start, end in zip(offsets, offsets[1:])
        ]
        return pa.array(checksums, pa.int64())

    return crc32(ids)


def _encode_partitions(df: DataFrame, encoder: Encoder) -> DataFrame:
    """Encode each partition as one `part`, recording each document's token offsets within it."""
    broadcast_encoder = share(df.sparkSession, encoder)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in batches:
            row_offset = 0
            for texts in chunk_texts(batch["text"], _TEXT_BYTES_PER_BATCH):
                ids = broadcast_encoder.value.encode(texts)
                offsets = token_offset + ids.offsets.to_numpy().astype(np.int64)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].slice(row_offset, len(texts)),
                        "offset": offsets[:-1],
                        "end_offset": offsets[1:],
                        "n_tokens": np.diff(offsets),
                        "ids": ids,
                    }
                )
                token_offset = offsets[-1]
                row_offset = row_offset + len(texts)

    id_type = df.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {id_type}, offset long, end_offset long, n_tokens long, ids array<int>"
    )
    return df.mapInArrow(encode_batches, schema).withColumn(
        "part", F.spark_partition_id()
    )
