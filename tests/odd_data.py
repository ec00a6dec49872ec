"""A seeded dataset with ties, duplicates, boundary values and malformed JSON.

All names, email addresses and corrupted messages are synthetic test data.
"""

from __future__ import annotations

import json
import random
from decimal import Decimal
from pathlib import Path
from typing import Any

from pyspark.sql.types import StructType

from rowtide.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, epoch_ms
from rowtide.inventory import CAPTURED_TABLES, CUSTOMERS, ORDERS, PRODUCTS
from rowtide.schemas import MESSAGE_SCHEMA, RECORD_SCHEMA, log_schema
from tests.building import Row, at, write_file

# Cutoff times used by the queries, and offsets that fall on or next to a threshold.
_TIME_BOUNDARIES = [
    "2024-01-08",
    "2024-01-15",
    "2024-01-15T12:00",
    "2024-01-22",
    "2024-01-29T06:00",
]
_LOG_TIME_BOUNDARIES = ["2024-02-05", "2024-02-06T10:00", "2024-02-06T11:00"]
_TIME_OFFSETS_MS = [
    0,
    0,
    1,
    -1,
    5000,
    30 * MINUTE_MS,
    30 * MINUTE_MS + 1,
    HOUR_MS,
    HOUR_MS + 1,
    -DAY_MS,
]

_TEXTS = [
    "Ann",
    "ann",
    " Ann",
    "Ann Lee",
    "",
    "é",
    "e\u0301",
    'a"b\\c\n',
    "😀" * 50,
    "x" * 47,
]
_EMAILS = [
    "a@x.test",
    "A@X.test",
    "b@x.test",
    "É@x.test",
    "é@x.test",
    "",
    "updated_a@x.test",
]
_NUMBERS = [
    "1",
    "1.0",
    "1e0",
    "0.125",
    "-0.125",
    "999999.99",
    "999999.995",
    "1e9",
    "0",
    "2.5",
]
_MISMATCHED_TYPE_VALUES = [
    "null",
    "404",
    "true",
    '"3.5"',
    "[1, 2]",
    '{"b": 1, "a": 2.0}',
    '{"a": 2, "b": 1}',
]
_TIMESTAMPS = [
    "2024-01-02T03:04:05Z",
    "2024-02-30T00:00:00Z",
    "2024-01-02 03:04:05",
    "2024-01-02T03:04Z",
]
_EDGE_CASE_IDS = [
    '"7"',
    "7.9",
    "-0.5",
    "-1",
    "4294967295",
    "4294967296",
    "1e30",
    "null",
    "true",
]
_CORRUPTION_TEMPLATES = [
    "{} x",
    "{}]",
    "{}, 1",
    "[{}]",
    '{{"a": NaN, "b": {}}}',
    '{{"a": 01, "b": {}}}',
    " {}\n",
]
_NON_ENVELOPES = [
    None,
    "",
    " \n",
    "null",
    "5",
    '"text"',
    "{}",
    "{'op': 'c'}",
    '{"op": "c",}',
]


def write_edge_case_dataset(output_dir: Path, seed: int, size: int = 300) -> None:
    """Write every table that the queries read; with `size` 0, only `sink_tasks` has rows."""
    generator = _DataGenerator(seed)
    commits_ddl = (
        "consumer_group string, topic string, msg_partition int, next_offset bigint"
    )
    signups_ddl = "signup_id bigint, first_name string, last_name string, email string"
    tasks_ddl = (
        "task_name string, topic string, consumer_group string, earliest boolean"
    )
    tables = {
        "sink_history": (generator.history(size), RECORD_SCHEMA),
        "topic_messages": (generator.messages(size), MESSAGE_SCHEMA),
        "binlog_rows": (generator.log(size), log_schema(CAPTURED_TABLES)),
        "customers_old": (generator.export(size // 12), CUSTOMERS.schema),
        "customers_new": (generator.export(size // 12), CUSTOMERS.schema),
        "products_old": (generator.export(size // 12), PRODUCTS.schema),
        "products_new": (generator.export(size // 12), PRODUCTS.schema),
        "customer_signups": (
            generator.signups(size // 5),
            f"{signups_ddl}, submitted_at timestamp",
        ),
        "consumer_commits": (
            generator.commits(size),
            f"{commits_ddl}, commit_time timestamp",
        ),
        "sink_tasks": (
            generator.tasks(),
            f"{tasks_ddl}, table_name string, buffer_size int, flush_interval int",
        ),
        "orders": (generator.orders(size // 12), ORDERS.schema),
        "events": (
            generator.events(size),
            "event_id bigint, ts timestamp_ntz, user_id bigint",
        ),
        "migration_history": (generator.history(size // 10), RECORD_SCHEMA),
        "schema_notices": (generator.notices(size // 8), MESSAGE_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        generator.shuffle(rows)
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        write_file(output_dir / f"{name}.parquet", rows, schema)


class _DataGenerator(random.Random):
    def history(self, size: int) -> list[Row]:
        rows = []
        for position in self._positions(size):
            row_id = self._id()
            version = self._rarely(self._moment(), 0, 5, 2**53)
            op = self._op()
            row = {
                **position,
                "id": row_id,
                "data": self._rarely(
                    self._image(row_id), "", "[1]", self._image(row_id) + " x"
                ),
                "op": op,
                "is_deleted": self._rarely(int(op == "d"), 0, 2),
                "source_ts_ms": version,
                "source_db": "inventory",
                "source_table": position["topic"],
                "_raw_message": self._envelope(row_id, op, version) or "",
                "_ingestion_time": at(self._moment() + self._rarely(0, 0.5)),
            }
            reingest_overrides = {
                "_ingestion_time": at(epoch_ms("2024-01-30")),
                "op": self._op(),
                "id": self._id(),
            }
            rows += [row, *self._rarely([], [row], [row | reingest_overrides])]
        return rows

    def messages(self, size: int) -> list[Row]:
        rows = []
        for position in self._positions(size):
            row_id = self._id()
            edge_case_keys = [
                None,
                "",
                "7",
                '{"id": 7}',
                '{"id":"7"}',
                '{"id":7.0}',
                '{"id":7} x',
            ]
            row = {
                **position,
                "msg_time": at(self._moment() + self._rarely(0, 0.001)),
                "msg_key": self._rarely(f'{{"id":{row_id}}}', *edge_case_keys),
                "msg_value": self._envelope(row_id, self._op(), self._moment()),
            }
            resent_row = row | {"msg_offset": position["msg_offset"] + 10**12}
            rows += [row, *self._rarely([], [row, row], [resent_row])]
        return rows

    def notices(self, size: int) -> list[Row]:
        rows = []
        for offset, ts_ms in enumerate(sorted(self._moment() for _ in range(size))):
            table_changes = [self._table_change() for _ in range(self.randrange(3))]
            schema_change = {
                "ts_ms": self._rarely(ts_ms, self._moment(), str(ts_ms), 1.5),
                "tableChanges": self._rarely(
                    table_changes, None, {}, json.dumps(table_changes)
                ),
            }
            payload = self._rarely(
                json.dumps(schema_change), None, json.dumps(schema_change) + " x"
            )
            row = {
                "topic": "mysql",
                "msg_partition": 0,
                "msg_offset": offset,
                "msg_value": payload,
            }
            rows += [row | {"msg_time": at(ts_ms)}] * self._rarely(1, 2)
        return rows

    def log(self, size: int) -> list[Row]:
        excluded_tables = [
            ("inventory", "a.b"),
            ("staging", "customers"),
            ("", "x"),
            ("inventory", "Products"),
        ]
        rows = []
        for position in self.sample(range(10 * size), size):
            table = self._rarely(
                ("inventory", self.choice(["customers", "products"])), *excluded_tables
            )
            kind = self._rarely(
                self.choice(["insert", "update", "update", "delete"]), "UPDATE"
            )
            before = self._row(self._rarely(self._id(), None, -1, 2**32))
            after = self.choice(
                [before, self._row(before["id"]), self._row(self._id())]
            )
            rows.append(
                {
                    "log_pos": position,
                    "txn_id": self.randrange(2 * size),
                    "commit_time": at(
                        self._moment(_LOG_TIME_BOUNDARIES) + self._rarely(0, -0.001)
                    ),
                    "db_name": table[0],
                    "table_name": table[1],
                    "kind": kind,
                    "before_row": self._rarely(
                        None if kind == "insert" else before, None, before
                    ),
                    "after_row": self._rarely(
                        None if kind == "delete" else after, None, after
                    ),
                }
            )
        return rows

    def export(self, size: int) -> list[Row]:
        ids = self.sample([-25, *range(20), *range(95, 110), 2**32], size)
        return [
            self.choice([self, _DataGenerator(row_id)])._row(row_id) for row_id in ids
        ]

    def signups(self, size: int) -> list[Row]:
        rows = []
        for signup_id in range(size):
            email = self.choice([*_EMAILS, *[f"N{self.randrange(size)}@x.test"] * 7])
            row = {
                "signup_id": signup_id,
                "first_name": self._rarely(self.choice(_TEXTS), None, "😀" * 51),
                "last_name": self._rarely(self.choice(_TEXTS), None),
                "email": self._rarely(email, None, "x" * 101),
                "submitted_at": at(self._moment()),
            }
            rows += [row] * self._rarely(1, 2)
        return rows

    def commits(self, size: int) -> list[Row]:
        return [
            {
                **position,
                "consumer_group": self.choice(["first", "second", "retired"]),
                "next_offset": self._rarely(position["msg_offset"], -1, 10**13),
                "commit_time": at(self.randrange(2)),
            }
            for position in self._positions(size)[: size // 12]
        ]

    def tasks(self) -> list[Row]:
        task_configs = [
            ("customers", "first", True, "customers"),
            ("customers", "first", True, "customers"),
            ("customers", "second", False, "customers"),
            ("products", "first", True, "customers"),
            ("products", "second", False, "tail"),
            ("empty", "first", True, "empty"),
        ]
        column_names = ("topic", "consumer_group", "earliest", "table_name")
        common_config = {"task_name": "task", "buffer_size": 100, "flush_interval": 5}
        return [
            dict(zip(column_names, config)) | common_config for config in task_configs
        ]

    def orders(self, size: int) -> list[Row]:
        prices = [None, 0.1, 1e-9, 1.7e308, 123456789.125, float("nan"), float("-inf")]
        return [
            {
                "o_orderkey": key,
                "o_custkey": self.choice([None, 1, 2**63 - 1, -(2**63)]),
                "o_orderstatus": self.choice([None, *_TEXTS]),
                "o_totalprice": self.choice(prices),
                "o_orderdate": self._rarely(
                    at(self.choice([-1.5, 1999])).replace(tzinfo=None), None
                ),
            }
            for key in [-1, 2**32, 2**32 - 1, *range(size)][:size]
        ]

    def events(self, size: int) -> list[Row]:
        return [
            {
                "event_id": self.randrange(size // 2),
                "ts": self._rarely(at(self._moment() + 0.9).replace(tzinfo=None), None),
                "user_id": self._rarely(self._id(), None),
            }
            for _ in range(size)
        ]

    def _rarely(self, default: Any, *alternatives: Any) -> Any:
        return self.choice(alternatives) if self.random() < 0.15 else default

    def _id(self) -> int:
        return self.choice([7, self.randrange(14), self.randrange(98, 110)])

    def _op(self) -> str:
        return self._rarely(self.choice("ccuuudddr"), "", "D", "t")

    def _moment(self, boundaries: list[str] = _TIME_BOUNDARIES) -> int:
        return epoch_ms(self.choice(boundaries)) + self.choice(_TIME_OFFSETS_MS)

    def _positions(self, size: int) -> list[Row]:
        return [
            {
                "topic": self._rarely(
                    self.choice(["customers", "products"]), "mysql", "Customers"
                ),
                "msg_partition": self.randrange(2),
                "msg_offset": offset,
            }
            for offset in self.sample(range(size + size // 5), size)
        ]

    def _table_change(self) -> Row:
        column_names = [
            "id",
            "first_name",
            "email",
            "Email",
            "weight",
            "name",
            'a."b"',
            "",
            5,
            None,
        ]
        types = ["INT", "DECIMAL", "VARCHAR", "BOOLEAN", "JSON", "DATE", "int", None]
        optional_flags = [True, False, 0]
        columns = [
            {
                "name": name,
                "typeName": self.choice(types),
                "optional": self.choice(optional_flags),
            }
            for name in self.choices(column_names, k=8)
        ]
        table = self._rarely(
            self.choice(["customers", "products"]), "Customers", 'a"."products'
        )
        return {
            "type": self._rarely("ALTER", "DROP", None),
            "id": self._rarely(
                f'"inventory"."{table}"', f'"staging"."{table}"', table, None
            ),
            "table": self._rarely(
                {"columns": [*columns, None]}, None, {"columns": "none"}
            ),
        }

    def _row(self, row_id: int | None) -> Row:
        weights = [
            None,
            Decimal("1.00"),
            Decimal("0.13"),
            Decimal("-999999.99"),
            Decimal("0.00"),
        ]
        return {
            "id": row_id,
            "first_name": self.choice(_TEXTS),
            "last_name": self._rarely(self.choice(_TEXTS), "x" * 51),
            "name": self.choice(_TEXTS),
            "email": self._rarely(self.choice(_EMAILS), "x" * 93),
            "description": self.choice([None, "", " ", "text"]),
            "weight": self.choice(weights),
            "created_at": self.choice([None, at(-0.5), at(1999)]),
            "updated_at": self.choice(
                [None, at(epoch_ms("2024-01-29") - self.randrange(2))]
            ),
        }

    def _image(self, row_id: int) -> str:
        def pick_json_string(choices: list[str]) -> str:
            return json.dumps(self.choice(choices), ensure_ascii=self.random() < 0.5)

        fields = [
            ("id", self._rarely(str(row_id), *_EDGE_CASE_IDS)),
            (
                "first_name",
                self._rarely('"Ann"', pick_json_string([*_TEXTS, "😀" * 51])),
            ),
            ("last_name", '"ann"'),
            (
                "email",
                pick_json_string(self._rarely([f"{row_id // 2}@x.test"], _EMAILS)),
            ),
            ("name", pick_json_string(_TEXTS)),
            ("weight", self.choice(_NUMBERS)),
            ("created_at", pick_json_string(_TIMESTAMPS)),
        ]
        extra_key = self.choice(
            ["email", "weight", "name", "description", "Email", 'a."b"', ""]
        )
        return self._object(
            [
                *fields,
                *self.choice([[], [(extra_key, self.choice(_MISMATCHED_TYPE_VALUES))]]),
            ]
        )

    def _envelope(self, row_id: int, op: str, version: int) -> str | None:
        source_fields = [
            ("db", self._rarely('"inventory"', "5")),
            ("table", '"customers"'),
            ("ts_ms", self._rarely(str(self._moment()), "-1", "1.5")),
            ("gtid", self._rarely(f'"g:{self.randrange(60)}"', '""', "null", "5")),
        ]
        fields = [
            ("before", "null" if op in ("c", "r") else self._image(row_id)),
            ("after", "null" if op == "d" else self._image(row_id)),
            ("source", self._object(source_fields)),
            ("op", json.dumps(op)),
            (
                "ts_ms",
                self._rarely(
                    str(version), "-5", "1.0", "1e3", str(2**63), str(2**63 - 1)
                ),
            ),
        ]
        duplicate_field = (
            self.choice(fields)[0],
            self.choice([*_MISMATCHED_TYPE_VALUES, "{}"]),
        )
        payload = self._object([*fields, *self._rarely([], [duplicate_field])])
        corrupted = (
            self.choice(_CORRUPTION_TEMPLATES).format(payload),
            payload[:-9],
            self.choice(_NON_ENVELOPES),
        )
        return self._rarely(payload, *corrupted)

    def _object(self, fields: list[tuple[str, str]]) -> str:
        sampled_fields = (field for field in fields if self.random() > 0.03)
        return (
            "{"
            + ", ".join(
                f"{json.dumps(name)}: {value}" for name, value in sampled_fields
            )
            + "}"
        )
