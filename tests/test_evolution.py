"""Tests that typed tables evolve with schema notices and payload drift without data loss."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from rowtide.inventory import Dataset
from rowtide.plans.definitions import find_schema_violations, parse_table_definitions
from rowtide.plans.evolution import evolve_schema, get_typed_table
from rowtide.queries.maintenance import evolve_typed_tables
from rowtide.schemas import MESSAGE_SCHEMA, RECORD_SCHEMA
from rowtide.settings import Field, SourceTable
from rowtide.sources.store import Store
from tests.building import make_df, message, notice, record, collect_rows

FIELDS = (Field("id", "bigint"), Field("name", "string"), Field("age", "bigint"))
TABLE = SourceTable("inventory", "customers", FIELDS)
PAYLOADS = [
    {"id": 1, "name": "a", "age": 3, "score": 1, "tags": ["x"], "Odd name": 1},
    {"id": 2, "name": "b", "age": "old", "score": 2.5, "tags": []},
    {"id": 3, "name": None, "score": "high", "rare": True},
]


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path))


@pytest.fixture
def follow(spark, store):
    def run_evolution(*notices, payloads=PAYLOADS):
        records_df = make_df(
            spark,
            [record(p["id"], p["id"], 1, data=p) for p in payloads],
            RECORD_SCHEMA,
        )
        report = evolve_schema(
            store, TABLE, records_df, get_table_definitions(spark, notices)
        ).collect()
        return {
            row.column_name: (row.data_type, row.action, row.evidence) for row in report
        }

    return run_evolution


def get_table_definitions(spark, notices):
    return parse_table_definitions(make_df(spark, notices, MESSAGE_SCHEMA), "inventory")


def test_payload_fields_are_added_as_columns_and_retained(store, follow):
    assert follow() == {
        "name": ("string", "kept", "settings"),
        "age": ("bigint", "kept", "settings"),
        "Odd name": ("bigint", "added", "payload"),
        "rare": ("boolean", "added", "payload"),
        "score": ("double", "added", "payload"),
        "tags": ("array<string>", "added", "payload"),
    }
    typed_df = store.read(get_typed_table(TABLE))
    assert collect_rows(
        typed_df, "id", "age", "score", "tags", "Odd name", "rare", "other_fields"
    ) == [
        (1, 3, 1.0, ["x"], 1, None, []),
        (2, None, 2.5, [], None, None, [("age", '"old"')]),
        (3, None, None, None, None, True, [("score", '"high"')]),
    ]
    next_report = follow(payloads=[{"id": 1}])
    assert len(next_report) == 6 and {
        action for _, action, _ in next_report.values()
    } == {"kept"}


def test_latest_notice_adds_retypes_and_drops_columns(store, follow):
    decimal_type = {"typeName": "DECIMAL", "length": 6, "scale": 1}
    notices = [
        notice(1, 1, id="INT", name="TEXT"),
        notice(2, 2, id="INT", age=decimal_type, rare="BOOLEAN"),
        message(3, '{"ts_ms": 3, "tableChanges": []}', "mysql"),
        notice(4, 4, "products", id="INT"),
    ]
    report = follow(*notices)
    assert report["age"] == ("decimal(6,1)", "retyped", "notice")
    assert report["rare"] == ("boolean", "added", "notice")
    assert report["name"] == ("string", "dropped", "notice")
    typed_df = store.read(get_typed_table(TABLE))
    assert collect_rows(typed_df, "id", "age", "rare") == [
        (1, Decimal(3), None),
        (2, None, None),
        (3, None, True),
    ]
    rerun_report = follow(*notices)
    assert "name" not in rerun_report and rerun_report["score"] == (
        "double",
        "kept",
        "payload",
    )


def test_arbitrary_field_names_and_temporal_types_map_to_columns(store, follow):
    source_types = {
        "loyaltyTier": "ENUM",
        "due": "DATE",
        "sent": "DATETIME",
        'a."`b': "JSON",
    }
    values = {"loyaltyTier": "gold", "due": -1, "sent": 1500, 'a."`b': {"x": [1]}}
    colliding_fields = {"loyaltytier": "lower", "ID": 8, "other_fields": True, "": None}
    payloads = [{"id": 1} | values | colliding_fields, {"id": 2, "due": 2**40}]
    report = follow(notice(1, 1, id="INT", **source_types), payloads=payloads)
    assert report["loyaltyTier"] == ("string", "added", "notice")
    first, second = (
        store.read(get_typed_table(TABLE)).orderBy("id").toArrow().to_pylist()
    )
    assert first == {
        "id": 1,
        "loyaltyTier": "gold",
        "due": date(1969, 12, 31),
        "sent": datetime(1970, 1, 1, 0, 0, 1, 500_000),
        'a."`b': '{"x":[1]}',
        "_2": None,
        "ID_2": 8,
        "loyaltytier_2": "lower",
        "other_fields_2": True,
        "source_ts_ms": 1,
        "other_fields": [],
    }
    assert (second["due"], second["other_fields"]) == (None, [("due", str(2**40))])


def test_trailing_drop_in_notice_overrides_earlier_table_change(follow):
    value = json.loads(notice(1, 1, name="TEXT")["msg_value"])
    value["tableChanges"].append(value["tableChanges"][0] | {"type": "DROP"})
    report = follow(
        message(1, json.dumps(value), "mysql"), payloads=[{"id": 1, "name": "a"}]
    )
    assert report == {
        "name": ("string", "dropped", "notice"),
        "age": ("bigint", "dropped", "notice"),
    }


def test_exceeding_max_columns_raises(follow, monkeypatch):
    monkeypatch.setattr("rowtide.plans.evolution.MAX_COLUMNS", 5)
    with pytest.raises(ValueError, match="more than 5 fields"):
        follow()


@pytest.mark.parametrize("broadcast_limit", [100, 0])
def test_records_are_validated_against_schema_as_of_event_time(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr("rowtide.plans.definitions._BROADCAST_COLUMNS", broadcast_limit)
    notices = [
        notice(1, 10, age={"typeName": "INT", "optional": False}, extra="JSON"),
        notice(2, 30, superseded="INT"),
        notice(3, 20, age="VARCHAR"),
        notice(4, "5", undated="INT"),
    ]
    versions = [
        (9, {"age": "early"}),
        (10, {"age": None, "extra": None}),
        (19, {"age": "7", "Extra": None}),
        (20, {"age": "7"}),
        (30, {"age": 7}),
        (30, [1]),
    ]
    records = [
        record(n, 1, version, data=data) for n, (version, data) in enumerate(versions)
    ]
    violations_df = find_schema_violations(
        make_df(spark, records * 2, RECORD_SCHEMA),
        get_table_definitions(spark, notices),
    )
    assert collect_rows(
        violations_df, "msg_offset", "notice_offset", "field", "fault"
    ) == [
        (1, 1, "age", "null_required"),
        (2, 1, "Extra", "undeclared"),
        (2, 1, "age", "wrong_type"),
        (2, 1, "extra", "absent"),
        (4, 3, "age", "wrong_type"),
    ]


def test_new_payload_fields_are_added_to_inventory_tables(spark, data_root):
    report_df = evolve_typed_tables(spark, f"{data_root}/sf0.01")
    added = collect_rows(
        report_df.filter("action = 'added' AND filled_rows > 0"), "topic", "column_name"
    )
    assert added == [("customers", "loyalty_tier"), ("products", "attrs")]


def test_migrated_table_schemas_match_latest_notice(spark, data_root, store):
    data = Dataset(spark, f"{data_root}/sf0.01")
    definitions_df = parse_table_definitions(data.schema_notices(), "inventory")
    report_by_field = {}
    for name in ("shipments", "vendors"):
        table = SourceTable("inventory", name, FIELDS[:1])
        report = evolve_schema(
            store, table, data.migration_history(), definitions_df
        ).collect()
        report_by_field |= {
            row.field: (row.data_type, row.action, row.filled_rows > 0)
            for row in report
        }
    assert report_by_field["dueDate"] == ("date", "added", True)
    assert report_by_field["shipped_at"] == ("timestamp_ntz", "added", True)
    assert report_by_field["loyaltyTier"] == ("string", "added", True)
    assert (
        report_by_field["Cost (net)"][1:]
        == report_by_field["größe"][1:]
        == ("added", True)
    )
    assert report_by_field["phone"] == ("string", "dropped", False)
