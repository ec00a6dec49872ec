"""Tests for JDBC loading against an embedded, in-process database."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.errors import PySparkException

from rowtide.schemas import RECORD_SCHEMA
from rowtide.sources.database import Database
from rowtide.sources.files import materialize
from tests.building import make_df, record, collect_rows, collect_values


@pytest.fixture(scope="module")
def database(spark) -> Database:
    return replace(Database.of_session(spark), max_connections=2, first_pause_seconds=0)


def test_retry_inserts_only_missing_records(spark, database, monkeypatch):
    records = make_df(
        spark, [record(n, n, n, data="é\n" * 40_000) for n in range(6)], RECORD_SCHEMA
    )
    database.create_table("retried")
    original_write = Database._write
    partition_counts = []

    def write_half_then_fail(self, df, *args, **kwargs):
        partition_counts.append(df.rdd.getNumPartitions())
        original_write(
            self,
            df.filter("id < 3") if len(partition_counts) == 1 else df,
            *args,
            **kwargs,
        )
        if len(partition_counts) == 1:
            raise PySparkException("connection lost")

    monkeypatch.setattr(Database, "_write", write_half_then_fail)
    database.insert("retried", records)
    assert collect_rows(database.read("retried")) == collect_rows(records)
    assert len(partition_counts) == 2 and max(partition_counts) <= 2


def test_insert_raises_on_persistent_failure(spark, database):
    with pytest.raises(Exception, match="(?i)absent"):
        database.insert("absent", make_df(spark, [record(1, 1, 1)], RECORD_SCHEMA))


def test_table_name_cannot_inject_sql(database):
    database.create_table("a; DROP TABLE b")
    assert database.read("a; DROP TABLE b").columns == RECORD_SCHEMA.names
    with pytest.raises(ValueError, match="no quote"):
        database.create_table('a" (x INT); --')


def test_task_retry_after_commit_is_idempotent(spark, database, monkeypatch):
    rows = [
        record(10**9 * (n % 2) + n, n, n, msg_partition=n % 2, topic="it's")
        for n in range(6)
    ]
    records = make_df(spark, rows, RECORD_SCHEMA)
    original_write = Database._write
    batches = []
    for _ in range(2):
        database.create_table("repeated")

    def write_twice(self, missing_df, *args, **kwargs):
        batches.append(batch_df := materialize(missing_df, "sent"))
        for _ in range(2):
            original_write(self, batch_df, *args, **kwargs)

    monkeypatch.setattr(Database, "_write", write_twice)
    database.insert("repeated", records)
    assert [batch_df.count() for batch_df in batches] == [6, 0]
    assert collect_rows(database.read("repeated")) == collect_rows(records)


def test_reads_current_rows_in_id_range(spark, database):
    rows = [
        record(1, 1, 20),
        record(2, 1, 10),
        record(3, 2, 5),
        record(4, 2, 6, "d"),
        record(5, 9, 1),
    ]
    database.create_table("versions")
    database.insert("versions", make_df(spark, rows, RECORD_SCHEMA))
    assert collect_values(database.read_current("versions", 0, 8), "msg_offset") == [1]
