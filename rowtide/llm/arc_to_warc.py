"""Convert a collection of ARC files to WARC, deduplicating payloads across the collection.

Payloads are never shuffled. A first pass lists every response with its digest, Spark selects one
original per digest, and a second pass streams each file again to write its WARC. All generated WARC
metadata is derived deterministically from the ARC files, so task retries are idempotent.
"""

from __future__ import annotations

import ipaddress
import posixpath
import re
import uuid
from collections import Counter
from collections.abc import Iterator
from datetime import datetime
from itertools import groupby
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.arc import ArcRecord, parse_arc
from rowtide.llm.archive_files import (
    Row,
    distribute_files,
    reading,
    map_partition_rows,
    writing,
)
from rowtide.llm.warc import HTTP_RESPONSE, digest, format_record, split_http
from rowtide.operators.skew import salted_join
from rowtide.sources.files import Folder, materialize

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_RECORD_TYPES = ("warcinfo", "response", "revisit", "resource", "metadata")
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_RESPONSE_SCHEMA = (
    "task int, path string, number long, record_id string, url string, date string,"
    " http_head string, payload_bytes long, payload_digest string"
)


class _Capture(NamedTuple):
    """An ARC record with its derived WARC metadata."""

    arc: ArcRecord
    record_id: str
    record_type: str
    http_head: bytes
    payload: bytes
    payload_digest: str


def convert(
    spark: SparkSession,
    arc_folder: str,
    warc_folder: str,
    *,
    min_revisit_bytes: int = 0,
    precedence: Column | None = None,
    gzip_level: int = 4,
) -> DataFrame:
    """Write one WARC file per ARC file to a new or empty folder and return per-file record counts.

    An ARC file header becomes `warcinfo`, an HTTP capture a `response`, any other capture a
    `resource`, and an unparseable line `metadata`. Among non-truncated responses with identical
    payloads of at least `min_revisit_bytes`, one is kept as the original and the rest become
    `revisit` records containing only their HTTP headers. The original has the lowest `precedence`,
    an expression over `url`, `date` and `http_head` that defaults to the date. Nulls sort last, and
    ties are broken by path and position in the file. Empty payloads and duplicate records get no
    special handling. An input folder with no files produces no rows.

    Each task holds one record in memory at a time. Folders must be absolute paths or URIs
    accessible to PyArrow.
    """
    output_folder = Folder(spark, warc_folder)
    if output_folder.names():
        raise FileExistsError(f"{warc_folder} is not empty")
    output_folder.create()
    (files_df, num_tasks), output_dir = (
        distribute_files(spark, arc_folder),
        output_folder.path,
    )
    responses_df = map_partition_rows(files_df, _list_responses, _RESPONSE_SCHEMA)
    responses_df = responses_df.filter(F.col("payload_bytes") >= min_revisit_bytes)
    revisits_df = _find_revisits(
        responses_df, F.col("date") if precedence is None else precedence
    )
    # Each file has a marker row with a null `number`, which sorts before its revisit rows.
    plan_df = files_df.unionByName(revisits_df, allowMissingColumns=True)
    plan_df = plan_df.repartitionById(num_tasks, "task").sortWithinPartitions(
        "path", "number"
    )

    def write_files(rows: Iterator[Row]) -> Iterator[Row]:
        for path, file_rows in groupby(rows, lambda row: row["path"]):
            next(file_rows)
            yield _convert_file(path, file_rows, output_dir, gzip_level)

    counts_ddl = ", ".join(f"{name} long" for name in _RECORD_TYPES)
    report_df = map_partition_rows(
        plan_df, write_files, f"arc_path string, warc_path string, {counts_ddl}"
    )
    return materialize(report_df, "converted-archives")


def _list_responses(files: Iterator[Row]) -> Iterator[Row]:
    for file in files:
        for record_index, capture in enumerate(_read_captures(file["path"])):
            if capture.record_type == "response" and not capture.arc.truncated:
                yield file | {
                    "number": record_index,
                    "record_id": capture.record_id,
                    "url": _encode_uri(capture.arc.url),
                    "date": _format_timestamp(capture.arc.date),
                    "http_head": capture.http_head.decode("latin-1"),
                    "payload_bytes": len(capture.payload),
                    "payload_digest": capture.payload_digest,
                }


def _find_revisits(responses_df: DataFrame, precedence: Column) -> DataFrame:
    """Return the `path` and `number` of each response that duplicates an `original`'s payload."""
    rank = F.struct(
        precedence.isNull().alias("last"), precedence.alias("value"), "path", "number"
    )
    ranked_df = materialize(
        responses_df.withColumn("rank", rank).drop("http_head"), "arc-responses"
    )
    payload_keys = ["payload_digest", "payload_bytes"]
    original = F.min_by(F.struct("record_id", "url", "date"), "rank").alias("original")
    duplicates_df = (
        ranked_df.groupBy(*payload_keys)
        .agg(original, F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return (
        salted_join(
            ranked_df,
            materialize(duplicates_df, "shared-payloads"),
            payload_keys,
            ["path", "number"],
        )
        .filter(F.col("record_id") != F.col("original.record_id"))
        .select("task", "path", "number", "original")
    )


def _convert_file(
    path: str, revisits: Iterator[Row], output_dir: str, gzip_level: int
) -> Row:
    """Convert one ARC file to WARC. `revisits` must be sorted by record number."""
    stem = re.sub(r"[^A-Za-z0-9.-]+", "-", posixpath.basename(path).split(".arc")[0])
    file_name = f"{stem}-{digest(path.encode())[:13].lower()}.warc.gz"
    counts = Counter(dict.fromkeys(_RECORD_TYPES, 0))
    revisit = next(revisits, None)
    warcinfo_id = None
    with writing(f"{output_dir}/{file_name}", gzip_level) as write_record:
        for record_index, capture in enumerate(_read_captures(path)):
            headers, block = (
                _build_warc_headers(capture, file_name, warcinfo_id),
                capture.arc.content,
            )
            if revisit and revisit["number"] == record_index:
                headers, block = (
                    headers | _build_revisit_headers(revisit["original"]),
                    capture.http_head,
                )
                revisit = next(revisits, None)
            if capture.record_type == "warcinfo":
                warcinfo_id = capture.record_id
            write_record(format_record(headers, block))
            counts[headers["WARC-Type"]] += 1
    return {"arc_path": path, "warc_path": f"{output_dir}/{file_name}", **counts}


def _read_captures(path: str) -> Iterator[_Capture]:
    with reading(path) as stream:
        for record_index, record in enumerate(parse_arc(stream)):
            record_type, content = _infer_record_type(record), record.content
            http_head, payload = (
                split_http(content) if record_type == "response" else (b"", content)
            )
            record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{path}#{record_index}")
            yield _Capture(
                record,
                f"<{record_id.urn}>",
                record_type,
                http_head,
                payload,
                digest(payload),
            )


def _infer_record_type(record: ArcRecord) -> str:
    if record.url is None:
        return "metadata"
    if record.describes_file:
        return "warcinfo"
    return "response" if record.content.startswith(b"HTTP/") else "resource"


def _build_warc_headers(
    capture: _Capture, file_name: str, warcinfo_id: str | None
) -> dict[str, str | None]:
    record = capture.arc
    record_type = capture.record_type
    is_media_type = re.fullmatch(r"[\w.+-]+/[ -~]+", record.content_type, re.ASCII)
    content_type = record.content_type if is_media_type else "application/octet-stream"
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": _format_timestamp(record.date),
        "Content-Type": HTTP_RESPONSE if record_type == "response" else content_type,
        "WARC-Truncated": "unspecified" if record.truncated else None,
    }
    if record_type == "warcinfo":
        return headers | {"WARC-Filename": file_name}
    headers["WARC-Warcinfo-ID"] = warcinfo_id
    if record_type == "metadata":
        return headers
    return headers | {
        "WARC-Target-URI": _encode_uri(record.url),
        "WARC-IP-Address": _parse_ip_address(record.address),
        "WARC-Payload-Digest": f"sha1:{capture.payload_digest}",
    }


def _build_revisit_headers(original: Row) -> dict[str, str]:
    return {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
    }


def _encode_uri(url: str) -> str:
    return quote(url, safe=_URL_SAFE_CHARS, errors="surrogateescape")


def _format_timestamp(timestamp: datetime) -> str:
    return timestamp.isoformat().replace("+00:00", "Z")


def _parse_ip_address(address: str) -> str | None:
    """Return the IP address, or None if it is invalid or a placeholder such as `0.0.0.0` or `-`."""
    try:
        return None if ipaddress.ip_address(address).is_unspecified else address
    except ValueError:
        return None
