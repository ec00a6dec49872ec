"""Tests for the CLI using the example settings."""

from __future__ import annotations

import json
import os
import re
import signal
import threading
import time
from pathlib import Path

import pytest

from rowtide.cli import main
from rowtide.deployment import Deployment
from rowtide.inventory import CAPTURED_TABLES
from rowtide.queries import all_queries
from rowtide.queries.capture import REPLICATE_SOURCE_END_TO_END_SQL
from rowtide.sources.database import Database
from rowtide.sources.topics import KafkaTopics
from tests.comparing import assert_same_table, run_sql

ROOT = Path(__file__).parents[1]
SETTINGS_PATH = str(ROOT / "examples" / "settings.json")


@pytest.fixture(autouse=True)
def folder(spark, data_root, tmp_path, monkeypatch) -> str:
    monkeypatch.setenv("WORK", str(tmp_path))
    monkeypatch.setenv("DATA", f"{data_root}/sf0.001")
    return f"{data_root}/sf0.001"


def test_replicate_maintain_and_query(spark, folder, tmp_path, capsys):
    main(["capture", SETTINGS_PATH, "--once"])
    main(["replicate", SETTINGS_PATH, "--once"])
    for job in ("compact", "sort", "rebuild", "replay", "erase", "expire"):
        main(["maintain", SETTINGS_PATH, job, "customers", "--before", "2024-02-06"])
    main(
        [
            "sql",
            SETTINGS_PATH,
            "SELECT id, email FROM customers",
            "--output",
            str(tmp_path / "result"),
        ]
    )
    expected_sql = f"""SELECT id, email FROM ({REPLICATE_SOURCE_END_TO_END_SQL})
        WHERE topic = 'customers'"""
    assert_same_table(
        spark.read.parquet(str(tmp_path / "result")), run_sql(expected_sql, folder)
    )
    capsys.readouterr()
    main(["status", SETTINGS_PATH])
    capture, customers, products = map(json.loads, capsys.readouterr().out.splitlines())
    assert capture["capture"]["published"] > 0 and products["records"] > 0
    assert customers["unused_folders"] and not products["unused_folders"]


def test_live_tables_match_replica(spark, tmp_path):
    for command in ("replicate", "watch"):
        main([command, SETTINGS_PATH, "--once"])
    statement = """SELECT
        (SELECT sum(products) FROM product_totals) - (SELECT count(*) FROM products) AS products,
        (SELECT max(rejected + repeated) FROM ingest_outcomes) AS passed_over"""
    main(["sql", SETTINGS_PATH, statement, "--output", str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).collect() == [(0, 0)]


def test_repair_resets_table_to_newer_export(spark, folder, tmp_path):
    main(["replicate", SETTINGS_PATH, "--once"])
    settings = json.loads(Path(SETTINGS_PATH).read_text())
    settings["capture"]["exported_at"] = "2024-03-01"
    (tmp_path / "later.json").write_text(json.dumps(settings))
    main(["maintain", str(tmp_path / "later.json"), "repair", "products"])
    Deployment.from_file(spark, SETTINGS_PATH).register_views()
    expected = run_sql("SELECT id, name, weight FROM products_new", folder)
    assert_same_table(spark.sql("SELECT id, name, weight FROM products"), expected)


def test_load_database_loads_all_captured_messages(spark, tmp_path):
    settings = json.loads(Path(SETTINGS_PATH).read_text())
    settings["database"] = {"url": Database.of_session(spark).url, "max_connections": 2}
    path = tmp_path / "with_database.json"
    path.write_text(json.dumps(settings))
    for command in ("capture", "load-database"):
        main([command, str(path), "--once"])
    deployment = Deployment.from_file(spark, str(path))
    loaded_count = sum(
        deployment.database().read(table.name).count() for table in CAPTURED_TABLES
    )
    assert loaded_count == deployment.topics().read().count() > 0


def test_loader_resumes_from_consumer_group_offsets_and_reports_gaps(
    spark, tmp_path, capsys
):
    main(["capture", SETTINGS_PATH, "--once"])
    commit_sql = """SELECT 'replica' AS consumer_group, 'products' AS topic, 0 AS msg_partition,
        -5L AS next_offset, now() AS commit_time"""
    spark.sql(commit_sql).write.parquet(str(tmp_path / "commits"))
    main(["load", SETTINGS_PATH, "--once", "--commits", str(tmp_path / "commits")])
    capsys.readouterr()
    main(["status", SETTINGS_PATH])
    _, customers, products = map(json.loads, capsys.readouterr().out.splitlines())
    assert customers["gaps"] == [] and [
        gap["saved_offset"] for gap in products["gaps"]
    ] == [-5]


@pytest.mark.parametrize("command", ["load", "replicate"])
def test_sigterm_stops_running_loader(spark, command):
    original_handler = signal.getsignal(signal.SIGTERM)

    def send_sigterm_when_handler_installed() -> None:
        while signal.getsignal(signal.SIGTERM) == original_handler:
            time.sleep(0.05)
        os.kill(os.getpid(), signal.SIGTERM)

    threading.Thread(target=send_sigterm_when_handler_installed, daemon=True).start()
    main([command, SETTINGS_PATH])
    assert not spark.streams.active
    assert signal.getsignal(signal.SIGTERM) == original_handler


def test_query_command_prints_result(folder, capsys):
    main(["query", "live_row_counts", folder])
    assert "deleted_keys" in capsys.readouterr().out


def test_every_query_is_documented():
    documented = re.findall(
        r"^\| `(\w+)` \|", (ROOT / "docs" / "queries.md").read_text(), re.M
    )
    assert set(all_queries()) <= set(documented)


def test_settings_declare_tables_topics_and_default_tasks(spark, monkeypatch):
    example_deployment = Deployment.from_file(spark, SETTINGS_PATH)
    assert tuple(example_deployment.tables()) == CAPTURED_TABLES
    minimal_deployment = Deployment(
        spark,
        {
            "tables": example_deployment.settings["tables"],
            "topics": {"brokers": ["a.test:1"]},
        },
    )
    assert [(task.topic, task.earliest) for task in minimal_deployment.tasks()] == [
        ("customers", True),
        ("products", True),
    ]
    assert isinstance(minimal_deployment.topics(), KafkaTopics)
    with pytest.raises(ValueError, match='"replica" section'):
        minimal_deployment.loader()
    monkeypatch.delenv("WORK")
    with pytest.raises(ValueError, match="WORK"):
        Deployment.from_file(spark, SETTINGS_PATH)
