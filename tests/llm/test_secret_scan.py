"""All credentials in these tests are fake."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from rowtide.llm.secret_scan import BASE_RULES, BlobLedger, Rule
from tests.building import make_df, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    plan_uses_python,
    with_conflicting_columns,
)

HEX = "0123456789abcdef" * 2
REFERENCE_RULES = [
    ("assign", BASE_RULES[0].pattern, 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]


@pytest.fixture
def ledger(spark, tmp_path) -> BlobLedger:
    return BlobLedger(spark, str(tmp_path / "ledger"))


def plain_findings(text: str | None) -> list[tuple[str, int, int, int]]:
    matches = [
        (kind, match.start(), *match.span(group))
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(matches, key=lambda finding: finding[1])


def findings(scanned, sort_key: str = "doc_id") -> list[list[tuple]]:
    return [
        list(map(tuple, row.findings)) for row in scanned.orderBy(sort_key).collect()
    ]


def test_findings_match_reference_regex_search(spark, ledger):
    fragments = [
        "Token",
        "api_KEY",
        "passwd'",
        "=",
        " : ",
        '"',
        "AKIA",
        "MADEUP",
        HEX,
        HEX[1:],
        "😀",
        " ",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token: abcdefghij",
        f"secret={HEX}",
        f"é {HEX}\n" * 30_000,
    ]
    scanned = ledger.scan(documents(spark, texts), BASE_RULES)
    assert findings(scanned) == list(map(plain_findings, texts))
    assert not plan_uses_python(scanned)


def test_detects_url_passwords_jwts_and_private_keys(spark, ledger):
    texts = [
        "see ftp://user:madeup@host.test/",
        "a eyJmadeup00.eyJmadeup00.madeup00 b",
        "-----BEGIN MADE UP PRIVATE KEY-----\nAAAA\n-----END",
        "http://host.test:8080/a@b",
    ]
    expected = [
        [("url_password", 7, 15, 21)],
        [("jwt", 2, 2, 34)],
        [("private_key", 0, 0, 41)],
        [],
    ]
    assert findings(ledger.scan(documents(spark, texts))) == expected


def test_scans_only_new_content_and_rule_version_pairs(spark, ledger):
    def scan(texts: list[str], *rules: Rule) -> tuple[list, int]:
        count_before = ledger.entries().select(F.explode("rules")).count()
        rows = ({"path": f"file{n}", "text": text} for n, text in enumerate(texts))
        matches = findings(
            ledger.scan(make_df(spark, rows, "path string, text string"), rules), "path"
        )
        return (
            matches,
            ledger.entries().select(F.explode("rules")).count() - count_before,
        )

    short_pin_rule = Rule("pin", r"\d{3,}")
    long_pin_rule = Rule("pin", r"\d{4,}")
    word_rule = Rule("word", "ab")
    pin, ab = ("pin", 3, 3, 6), ("word", 0, 0, 2)
    assert scan(["ab 123", "ab 123", "x"], short_pin_rule, word_rule) == (
        [[ab, pin], [ab, pin], []],
        4,
    )
    assert scan(["x", "ab 123"], word_rule, short_pin_rule) == ([[], [ab, pin]], 0)
    assert scan(["ab 123", "5678"], long_pin_rule, word_rule) == (
        [[ab], [("pin", 0, 0, 4)]],
        3,
    )
    ledger.entries().write.parquet(ledger.path, mode="append")
    assert scan(["ab 123"], short_pin_rule) == ([[pin]], 0)


def test_previously_scanned_content_is_not_reshuffled(spark, ledger, work, monkeypatch):
    def count_shuffled_rows(last_text: str) -> int:
        work()
        scanned = ledger.scan(documents(spark, [*map(str, range(1000)), last_text]))
        assert scanned.filter(F.size("findings") > 0).count() == 1
        return work().shuffled

    count_shuffled_rows(HEX)
    shuffled_with_broadcast = count_shuffled_rows(f"{HEX} 1")
    monkeypatch.setattr("rowtide.llm.secret_scan._BROADCAST_BLOBS", 0)
    assert count_shuffled_rows(f"{HEX} 2") >= shuffled_with_broadcast + 1000


def test_reports_findings_for_every_row_with_duplicate_content(
    spark, ledger, tiny_pieces
):
    docs = documents(spark, [*[(1, HEX)] * 40, (None, HEX), (2, None)])
    scanned = ledger.scan(with_conflicting_columns(docs, "blob", "findings", "rules"))
    assert scanned.columns[-5:] == ["row", "odd.`name`", "rules", "blob", "findings"]
    counts = collect_rows(scanned.select("doc_id", F.size("findings")))
    assert counts == [(None, 1), *[(1, 1)] * 40, (2, 0)]
    assert ledger.entries().count() == 2


def test_empty_input_returns_no_rows(spark, ledger):
    assert ledger.scan(documents(spark, []).select("text")).collect() == []
