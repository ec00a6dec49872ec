"""Tests for message validation and flattening. The malformed messages are synthetic."""

from __future__ import annotations

import json
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rowtide.functions.json import json_differs, parse_json, register_json_functions
from rowtide.inventory import PRODUCTS
from rowtide.operators.envelopes import (
    COMMIT_TIME,
    get_accepted_records,
    validate_messages,
    get_rejected_messages,
    build_row_messages,
    to_typed_rows,
)
from rowtide.schemas import MESSAGE_SCHEMA, RECORD_SCHEMA
from rowtide.settings import Field, SourceTable
from tests.building import (
    at,
    envelope,
    make_df,
    message,
    record,
    collect_rows,
    collect_values,
)

REJECTED = {
    "empty": [None, "", " \t\r\n"],
    "bad_json": [
        '{"op":"c"',
        '{"op":"c"} x',
        '{"op":"c"},{"op":"d"}',
        '{"op":"c"}] x',
        '{"op":"c"},1]',
        "{'op':'c'}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        '{"a":"\t"}',
        '\ufeff{"op":"c"}',
        "\f",
    ],
    "not_object": ["5", "[1]", '"text"', "true"],
    "bad_op": ['{"op":5}', '{"op":"c","op":[]}', '{"op":5,"ts_ms":"1"}'],
    "bad_ts_ms": [
        '{"ts_ms":"1"}',
        '{"ts_ms":1.0}',
        '{"ts_ms":1e3}',
        f'{{"ts_ms":{2**63}}}',
    ],
    "bad_source": ['{"source":"s"}', '{"source":[]}'],
    "id_out_of_range": [
        '{"after":{"id":-1}}',
        '{"before":{"id":4294967296}}',
        '{"after":{"id":1e30}}',
    ],
}

DEFAULT_PARSED_ROW = {
    "reason": None,
    "id": 0,
    "data": "",
    "op": "",
    "is_deleted": 0,
    "source_ts_ms": 0,
    "source_db": "",
    "source_table": "",
}
ACCEPTED = {
    "null": {},
    ' {"op":null,"ts_ms":null,"source":null,"other":1}\n': {},
    '{"OP":"c","Ts_ms":5}': {},
    '{"op":5,"op":"x"}': {"op": "x"},
    '{"op":"D","ts_ms":-5}': {"op": "D"},
    f'{{"ts_ms":{2**63 - 1}}}': {"source_ts_ms": 2**63 - 1},
    '{"source":{"db":5,"table":"t","ts_ms":9}}': {"source_table": "t"},
    '{"before":{"id":1},"after":{"id":2}}': {"id": 2, "data": '{"id":2}'},
    '{"before":{"id":1},"op":"d"}': {
        "id": 1,
        "data": '{"id":1}',
        "op": "d",
        "is_deleted": 1,
    },
    '{"before":{"id":3},"after":{}}': {"data": "{}"},
    '{"before":{"id":3},"after":"{}"}': {"id": 3, "data": '{"id":3}'},
    '{"after":{"id":"7"}}': {"data": '{"id":"7"}'},
    '{"after":{"id":true}}': {"data": '{"id":true}'},
    '{"after":{"id":7.9}}': {"id": 7, "data": '{"id":7.9}'},
    '{"after":{"id":-0.5}}': {"data": '{"id":-0.5}'},
    '{"after":{"id":4294967295}}': {"id": 4294967295, "data": '{"id":4294967295}'},
    '{"after":{"b":1,"a":{"d":1,"c":2}}}': {"data": '{"a":{"c":2,"d":1},"b":1}'},
    '{"after":{"n":9007199254740993}}': {"data": '{"n":9007199254740993}'},
}


@pytest.fixture(scope="module")
def checked(spark):
    values = [*ACCEPTED, *(value for values in REJECTED.values() for value in values)]
    return validate_messages(
        make_df(spark, [message(*item) for item in enumerate(values)], MESSAGE_SCHEMA)
    )


@pytest.fixture(scope="module")
def by_value(checked):
    return {row.msg_value: row for row in checked.collect()}


@pytest.mark.parametrize("reason", REJECTED)
def test_rejection_reason_is_first_failed_check(by_value, reason):
    assert {
        value: by_value[value].reason for value in REJECTED[reason]
    } == dict.fromkeys(REJECTED[reason], reason)


@pytest.mark.parametrize("value", ACCEPTED)
def test_accepted_messages_are_flattened(by_value, value):
    assert {
        name: by_value[value][name] for name in DEFAULT_PARSED_ROW
    } == DEFAULT_PARSED_ROW | ACCEPTED[value]


def test_every_message_is_accepted_or_rejected(checked):
    records = get_accepted_records(checked)
    assert records.columns == RECORD_SCHEMA.names
    assert collect_values(records, "_raw_message") == sorted(ACCEPTED)
    assert get_rejected_messages(checked).count() == checked.count() - len(ACCEPTED)
    assert {ts.microsecond for ts in collect_values(records, "_ingestion_time")} == {0}


def test_json_validation_matches_strict_parser_on_fuzzed_input(spark):
    def parse_strict(text: str) -> list:
        try:
            return [json.loads(text, parse_constant=int)]
        except ValueError:
            return []

    rng, texts = random.Random(1), set()
    for _ in range(20_000):
        chars = list('{"a":{"id":-10.5e1,"b":["\\u00e9\\n",true,null]},"op":"c","n":0}')
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(chars) + 1)
            replacement = rng.choice(
                ["", "NaN", *"{}[],:\"'\\/ \t\n\0\x7f\xa0019.-+eEx"]
            )
            chars[index : index + rng.randrange(2)] = replacement
        texts.add("".join(chars))
    parsed_df, document = parse_json(
        make_df(spark, [{"text": t} for t in texts], "text string"), "text"
    )
    results = collect_rows(parsed_df.select("text", document.exists()))
    assert [
        text for text, is_valid in results if is_valid != bool(parse_strict(text))
    ] == []
    assert 1000 < sum(is_valid for _, is_valid in results) < len(results) - 1000


def test_commit_time_can_be_used_as_version(spark):
    value = '{"after":{"id":1},"source":{"ts_ms":7},"ts_ms":9}'
    messages = make_df(spark, [message(0, value)], MESSAGE_SCHEMA)
    assert collect_values(validate_messages(messages), "source_ts_ms") == [9]
    assert collect_values(validate_messages(messages, COMMIT_TIME), "source_ts_ms") == [
        7
    ]


def test_typed_columns_are_null_for_invalid_values(spark):
    payloads = [
        '{"name":"a\\u00e9","weight":0.125,"created_at":"1970-01-01T00:00:01Z"}',
        '{"name":404,"weight":"1.5","created_at":"1970-01-01T00:00:01.5Z"}',
        '{"weight":-1.005e0,"created_at":"2024-02-30T00:00:00Z"}',
        '{"weight":999999.995,"created_at":1000}',
        '{"name":"a"} x',
    ]
    records = make_df(
        spark, [record(n, n, 1, data=d) for n, d in enumerate(payloads)], RECORD_SCHEMA
    )
    assert collect_rows(
        to_typed_rows(records, PRODUCTS), "id", "name", "weight", "created_at"
    ) == [
        (0, "aé", Decimal("0.13"), at(1000)),
        (1, None, None, None),
        (2, None, Decimal("-1.01"), None),
        (3, None, None, None),
        (4, None, None, None),
    ]


def test_rows_with_arbitrary_schema_round_trip_through_messages(spark):
    types = {"code": "int", "flag": "boolean", "day": "date", "tags": "array<string>"}
    types |= {"ratio": "double", "price": "decimal(30,4)", "note": "string"}
    table = SourceTable(
        "shop", "things", tuple(Field(*item) for item in types.items()), key="code"
    )
    values = (
        5,
        True,
        at(0).date(),
        ["a", '"'],
        1e-300,
        Decimal(10**25) + Decimal("0.5"),
        "\0\n😀",
    )
    source_df = make_df(spark, [dict(zip(types, values)), {"code": 6}], table.schema)
    messages = build_row_messages(source_df, table, "r", 1).select("msg_value")
    assert collect_rows(
        to_typed_rows(validate_messages(messages), table)
    ) == collect_rows(source_df)


def test_delete_message_contains_only_before_image(spark):
    table = SourceTable(
        "inventory", "customers", (Field("id", "bigint"), Field("note", "string"))
    )
    delete_message = build_row_messages(
        make_df(spark, [{"id": 3}], table.schema), table, "d", 8
    ).first()
    assert delete_message.msg_key == '{"id":3}'
    expected = envelope("d", 8, before={"id": 3, "note": None})
    assert json.loads(delete_message.msg_value) == json.loads(expected)


def test_json_differs_compares_by_value(spark):
    equal_pairs = [
        ("1", "1.0"),
        ("100", "1e2"),
        ('"A"', '"\\u0041"'),
        ('{"a":[1e0],"b":0}', '{"b":-0.0,"a":[1]}'),
    ]
    unequal_pairs = [
        ("1", '"1"'),
        ("[1,2]", "[2,1]"),
        ('["1.0"]', '["1"]'),
        (str(2**53), str(2**53 + 1)),
    ]
    pairs_df = make_df(
        spark,
        [{"a": a, "b": b} for a, b in equal_pairs + unequal_pairs],
        "a string, b string",
    )
    parsed_df, left = parse_json(pairs_df, "a")
    parsed_df, right = parse_json(parsed_df, "b")
    diff_df = parsed_df.filter(json_differs(left.text(), right.text()))
    assert collect_rows(diff_df, "a", "b") == sorted(unequal_pairs)


def test_json_string_sql_function_extracts_strings(spark):
    register_json_functions(spark)
    texts = [
        '{"n":"Ann"}',
        '{"n":404}',
        '{"m":"Bo"}',
        "",
        '{"n":"x"} junk',
        '{"n":"x"},1',
        None,
    ]
    payloads_df = make_df(spark, [{"data": text} for text in texts], "data string")
    names_df = payloads_df.select(F.expr("json_string(data, 'n')").alias("name"))
    assert collect_values(names_df, "name") == [*[""] * 6, "Ann"]
