"""Serialize and parse WARC 1.1 records (ISO 28500), and read archives into a DataFrame."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.archive_files import (
    Row,
    distribute_files,
    read_up_to,
    reading,
    map_partition_rows,
)
from rowtide.operators.skew import salted_join
from rowtide.sources.files import materialize

HTTP_RESPONSE = "application/http;msgtype=response"

_END_OF_RECORD = b"\r\n\r\n"
_BLANK_LINE_PATTERN = re.compile(rb"\n\r?\n")
_MAX_LINE_BYTES = 2**22
# Columns read directly from a record's header fields.
_HEADER_BY_COLUMN = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "refers_to": "warc-refers-to",
    "truncated": "warc-truncated",
}


def digest(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest that web archives store after the `sha1:` prefix."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its head (including the trailing blank line) and payload."""
    head_end = (
        match.end() if (match := _BLANK_LINE_PATTERN.search(block)) else len(block)
    )
    return block[:head_end], block[head_end:]


def format_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record, omitting null fields and adding the block's digest and length."""
    headers = {
        **fields,
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"".join([f"WARC/1.1\r\n{lines}\r\n".encode(), block, _END_OF_RECORD])


def parse_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's fields (with lowercase names) and block; raise `ValueError` if corrupt."""
    while version_line := stream.readline(_MAX_LINE_BYTES):
        if not version_line.strip():
            continue
        if not version_line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {version_line[:40]!r}")
        fields, name = {}, ""
        while (
            line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace").rstrip()
        ):
            if line[0] in " \t" and name:
                fields[name] += f" {line.strip()}"
            else:
                name, _, value = line.partition(":")
                name = name.lower()
                fields[name] = value.strip()
        length = int(fields.get("content-length", ""))
        block = read_up_to(stream, max(length, 0))
        expected_digest = fields.get("warc-block-digest", "")
        is_verifiable = re.fullmatch(r"sha1:[A-Z2-7]{32}", expected_digest)
        if len(block) != length or (
            is_verifiable and expected_digest != f"sha1:{digest(block)}"
        ):
            raise ValueError(f"record {fields.get('warc-record-id')} is damaged")
        yield fields, block


def read_warc(
    spark: SparkSession, directory: str, with_payloads: bool = True
) -> DataFrame:
    """Read the archives under a directory, one row per record; each file is streamed by one task.

    Returns `path`, `record_id`, `record_type`, `url`, `date`, `content_type`, `refers_to`,
    `truncated`, `http_head` (if any), and the record's own `payload` with its `payload_bytes` and
    `payload_digest`. A directory with no files produces an empty DataFrame.
    """

    def read_records(files: Iterator[Row]) -> Iterator[Row]:
        for file in files:
            with reading(file["path"]) as stream:
                for fields, block in parse_warc(stream):
                    is_http = fields.get("content-type", "").startswith(
                        "application/http"
                    )
                    head, payload = split_http(block) if is_http else (b"", block)
                    yield {
                        column: fields.get(name)
                        for column, name in _HEADER_BY_COLUMN.items()
                    } | {
                        "path": file["path"],
                        "http_head": head.decode("latin-1") or None,
                        "payload_bytes": len(payload),
                        "payload_digest": digest(payload),
                        "payload": payload,
                    }

    string_columns = ", ".join(
        f"{name} string" for name in ("path", *_HEADER_BY_COLUMN, "http_head")
    )
    schema = f"{string_columns}, payload_bytes long, payload_digest string"
    files_df, _ = distribute_files(spark, directory)
    records_df = map_partition_rows(
        files_df, read_records, f"{schema}, payload binary" if with_payloads else schema
    )
    return records_df.withColumn("date", F.try_to_timestamp("date"))


def resolve_revisits(records_df: DataFrame, *columns: str) -> DataFrame:
    """Add `original`, a struct of `columns` from a revisit's target or else the record itself.

    The struct is null for a revisit whose target is missing from the input. Any number of revisits
    can reference the same record.
    """
    records_df = materialize(records_df, "warc-records")
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    original = F.struct(*columns)
    originals_df = records_df.filter(~is_revisit).withColumn("original", original)
    targets_df = originals_df.select(F.col("record_id").alias("refers_to"), "original")
    revisits_df = records_df.filter(is_revisit).drop("original")
    return originals_df.unionByName(
        salted_join(revisits_df, targets_df, ["refers_to"], ["record_id"], "left")
    )
