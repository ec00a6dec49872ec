"""Tests for ARC and WARC handling. All captures are synthetic; some are deliberately corrupt."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zlib
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from rowtide.llm.arc import parse_arc
from rowtide.llm.arc_to_warc import convert
from rowtide.llm.warc import format_record, parse_warc, read_warc, resolve_revisits
from tests.building import collect_rows

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
# A payload containing bytes that look like ARC and WARC record headers.
FAKE_RECORD_PAYLOAD = b"\nhttp://x.test/ 1.1.1.1 20000101000000 text/html 3\nabc\r\n\r\nWARC/1.1\r\n\xff\x00"


def record(
    version: int, url: str, content: bytes, date="19961104142103", kind="text/html"
) -> bytes:
    v2_fields = " 200 - - 0 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.7 {date} {kind}{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
    )


def description(version: int) -> bytes:
    return record(version, "filedesc://old.arc", f"{version} 0 Test\nfields\n".encode())


def convert_and_read(spark, base_dir: Path, files: dict[str, bytes], **options):
    (base_dir / "arc").mkdir()
    for name, content in files.items():
        (base_dir / "arc" / name).write_bytes(content)
    report = convert(spark, str(base_dir / "arc"), str(base_dir / "warc"), **options)
    return report, read_warc(spark, str(base_dir / "warc"))


def test_parses_arc_v1_and_v2_by_declared_length():
    parts = [
        description(1),
        record(1, "http://a.test/with a blank", FAKE_RECORD_PAYLOAD, kind="a/b; c=d"),
    ]
    parts += [description(2), record(2, "http://b.test/", b"", date="19970102")]
    _, first, second_file_header, second = parse_arc(io.BytesIO(b"".join(parts)))
    assert (first.url, first.address, first.content) == (
        "http://a.test/with a blank",
        "192.0.2.7",
        FAKE_RECORD_PAYLOAD,
    )
    assert first.date == datetime(1996, 11, 4, 14, 21, 3, tzinfo=timezone.utc)
    assert (first.content_type, second.content_type) == ("a/b; c=d", "text/html")
    assert second_file_header.describes_file and not first.describes_file
    assert (second.url, second.content, second.date.day) == ("http://b.test/", b"", 2)


@pytest.mark.parametrize(
    "line",
    [
        b"junk\n",
        b"no-such-month 1 19961304 t - - - - - 0\n",
        b"negative-length 1 19961104 t - - - - - -1\n",
        record(1, "of-the-other-version", b"")[:-1],
    ],
)
def test_parsing_continues_after_malformed_header(line):
    stream = io.BytesIO(description(2) + line + record(2, "http://a.test/", b"whole"))
    parsed = [(arc_record.url, arc_record.content) for arc_record in parse_arc(stream)]
    assert parsed[1:] == [(None, line), ("http://a.test/", b"whole")]


def test_corrupt_warc_record_raises():
    valid = format_record({"WARC-Type": "resource"}, FAKE_RECORD_PAYLOAD)
    assert [block for _, block in parse_warc(io.BytesIO(valid * 2))] == [
        FAKE_RECORD_PAYLOAD
    ] * 2
    for corrupt in (valid[:-9], valid.replace(b"abc", b"abd"), b"x" + valid):
        with pytest.raises(ValueError):
            list(parse_warc(io.BytesIO(corrupt)))


def test_conversion_sets_record_type_id_date_and_digest(spark, tmp_path):
    large_payload = hashlib.shake_128(b"long").digest(3_000_000)
    v2_records = [
        description(2),
        record(2, "http://é.test/a b", HTTP_HEADER + FAKE_RECORD_PAYLOAD),
        record(2, "ftp://f/", large_payload),
    ]
    v1_archive = (
        description(1)
        + b"junk\n"
        + record(1, "http://cut.test/", HTTP_HEADER + b"abcdef")[:-3]
    )
    files = {
        "a 100%.arc.gz": b"".join(map(gzip.compress, v2_records)),
        "b.arc": v1_archive,
    }
    report, records = convert_and_read(spark, tmp_path, files)
    captures = records.filter(F.col("record_type") != "warcinfo")
    assert collect_rows(captures, "record_type", "url", "truncated", "payload") == [
        ("metadata", None, None, b"junk\n"),
        ("resource", "ftp://f/", None, large_payload),
        ("response", "http://%C3%A9.test/a%20b", None, FAKE_RECORD_PAYLOAD),
        ("response", "http://cut.test/", "unspecified", b"abcd"),
    ]
    ids, dates = zip(*collect_rows(records, "record_id", "date"))
    assert len(set(ids)) == 6 and all(
        record_id.startswith("<urn:uuid:") for record_id in ids
    )
    assert set(dates) == {datetime(1996, 11, 4, 14, 21, 3, tzinfo=timezone.utc)}
    counts = collect_rows(report, "warcinfo", "response", "resource", "metadata")
    assert counts == [(1, 1, 0, 1), (1, 1, 1, 0)]
    [warc_path] = (tmp_path / "warc").glob("a*.warc.gz")
    decompressor = zlib.decompressobj(wbits=31)
    assert decompressor.decompress(warc_path.read_bytes()).count(b"WARC-Type") == 1
    digest_header = b"WARC-Payload-Digest: sha1:" + base64.b32encode(
        hashlib.sha1(FAKE_RECORD_PAYLOAD).digest()
    )
    assert digest_header in gzip.decompress(decompressor.unused_data)


def test_truncated_gzip_keeps_partial_payload(spark, tmp_path):
    large_payload = hashlib.shake_128(b"long").digest(100_000)
    compressed = gzip.compress(
        description(1) + record(1, "http://a.test/", HTTP_HEADER + large_payload)
    )
    _, records = convert_and_read(spark, tmp_path, {"a.arc.gz": compressed[:-20_000]})
    [(payload,)] = collect_rows(
        records.filter(F.col("truncated").isNotNull()), "payload"
    )
    assert len(payload) > 70_000 and large_payload.startswith(payload)


def test_corrupt_gzip_fails_job_with_file_name(spark, tmp_path):
    corrupt = gzip.compress(description(1)) + b"no gzip member"
    with pytest.raises(PythonException, match="a.arc.gz cannot be decompressed"):
        convert_and_read(spark, tmp_path, {"a.arc.gz": corrupt})


def test_duplicate_payloads_become_revisits_of_earliest_across_files(
    spark, tmp_path, tiny_pieces
):
    def make_capture(day: int, payload: bytes) -> bytes:
        return record(
            1,
            f"http://{day}.test/",
            HTTP_HEADER + payload,
            date=f"199601{day:02d}000000",
        )

    duplicates = [make_capture(day, b"the same") for day in (*range(3, 28), 3)]
    files = {
        "a.arc": b"".join(duplicates) + make_capture(1, b"") * 2,
        "b.arc": make_capture(2, b"the same"),
    }
    _, records = convert_and_read(spark, tmp_path, files, min_revisit_bytes=1)
    resolved_df = resolve_revisits(records, "url", "payload")
    assert collect_rows(
        resolved_df, "record_type", "payload", "original.url", "original.payload"
    ) == [
        *[("response", b"", "http://1.test/", b"")] * 2,
        ("response", b"the same", "http://2.test/", b"the same"),
        *[("revisit", b"", "http://2.test/", b"the same")] * 26,
    ]
    assert set(collect_rows(records, "http_head")) == {(HTTP_HEADER.decode(),)}


def test_empty_input_yields_no_records_and_non_empty_output_dir_raises(spark, tmp_path):
    report, records = convert_and_read(spark, tmp_path, {})
    assert report.count() == records.count() == 0
    with pytest.raises(FileExistsError):
        convert(spark, str(tmp_path / "arc"), str(tmp_path))
