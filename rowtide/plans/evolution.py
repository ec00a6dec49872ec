"""Schema evolution for typed replica tables.

The replica stores payloads as JSON, so no data is lost while a typed table lags the source schema:
new or retyped columns are backfilled from the payloads, and unmapped values stay in `other_fields`.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from itertools import count

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rowtide.functions.images import cast_json_value
from rowtide.functions.json import Json, json_type, parse_json
from rowtide.functions.text import quoted
from rowtide.functions.times import DAY_MS, epoch_ms
from rowtide.operators.latest import live_records, filter_by_topic
from rowtide.plans.definitions import DEFINITION_ORDER
from rowtide.settings import Field, SourceTable
from rowtide.sources.files import materialize
from rowtide.sources.store import RESERVED_NAMES, Store, Table

# Maximum number of columns in a source table; exceeding it implies that field names hold data.
MAX_COLUMNS = 4096

# Maps source column types to target types; unlisted types fall back to string.
_SOURCE_TYPES = {
    **dict.fromkeys(
        ["TINYINT", "SMALLINT", "MEDIUMINT", "INT", "INTEGER", "BIGINT"], "bigint"
    ),
    **dict.fromkeys(["FLOAT", "DOUBLE", "REAL"], "double"),
    **dict.fromkeys(["BOOL", "BOOLEAN"], "boolean"),
    "DATE": "date",
    "DATETIME": "timestamp_ntz",
    "TIMESTAMP": "timestamp",
    "JSON": "json",
}
_TIMESTAMP_RANGE_MS = epoch_ms("0001-01-01"), epoch_ms("9999-12-31T23:59:59.999")


@dataclass(frozen=True)
class PlannedColumn:
    """A payload field, its type and the type's origin (`evidence`): settings, notice or payload.

    `column` is the field name, with a numeric suffix if it would collide with another in Spark.
    """

    name: str
    type: str
    evidence: str
    column: str | None = None


def get_typed_table(table: SourceTable) -> Table:
    """Return the store table that holds the typed rows of a source table."""
    return Table(f"typed_{table.name}", order_by=(table.key,))


def evolve_schema(
    store: Store, table: SourceTable, records: DataFrame, definitions: DataFrame
) -> DataFrame:
    """Rewrite a typed table with the current source schema and return a per-column report.

    The latest of the table's `definitions` overrides the settings. Every other field of a live row
    is promoted to a permanent column, regardless of frequency or name, unless a definition has
    dropped it. Raises `ValueError` if there are more than `MAX_COLUMNS` columns.
    """
    live_df = live_records(records, table.topic).select("id", "data", "source_ts_ms")
    live_df = materialize(live_df, "live-records")
    configured = [
        PlannedColumn(field.name, field.type, "settings") for field in table.fields
    ]
    state_key = f"columns of {table.name}"
    state = store.marks.get(
        state_key, {"columns": list(map(vars, configured)), "declared": table.columns}
    )
    previous_plan = [PlannedColumn(**col) for col in state["columns"]]
    latest_declared, all_declared = _get_declared_columns(
        filter_by_topic(definitions, table.name)
    )
    declared_names = {"id", *state["declared"], *(col.name for col in all_declared)}
    promoted = {
        col.name: col for col in previous_plan if col.name not in declared_names
    }
    promoted |= {
        col.name: col for col in _infer_payload_columns(live_df, declared_names)
    }
    plan = [
        *(configured if latest_declared is None else latest_declared),
        *promoted.values(),
    ]
    if len(plan) > MAX_COLUMNS:
        raise ValueError(
            f"the payloads of {table.name} have more than {MAX_COLUMNS} fields"
        )
    plan = _deduplicate_column_names(
        [col for col in plan if col.name != table.key], previous_plan, table.key
    )
    store.commit(
        replace={get_typed_table(table): _backfill_rows(live_df, table, plan)},
        marks={
            state_key: {
                "columns": list(map(vars, plan)),
                "declared": sorted(declared_names),
            }
        },
    )
    newly_declared = (col for col in all_declared if col.name not in state["declared"])
    current_names = {table.key, *(col.name for col in plan)}
    dropped = {
        col.name: col
        for col in (*newly_declared, *previous_plan)
        if col.name not in current_names
    }
    previous_types = {col.name: col.type for col in previous_plan}
    return _build_evolution_report(
        store.read(get_typed_table(table)),
        table,
        plan,
        previous_types,
        dropped.values(),
    )


def _get_declared_columns(
    definitions: DataFrame,
) -> tuple[list[PlannedColumn] | None, list[PlannedColumn]]:
    """Return the latest definition's columns (or None) and every column's latest declaration."""

    def to_planned_columns(declarations: Iterable[Row]) -> list[PlannedColumn]:
        return [
            PlannedColumn(row.name, _map_source_type(row), "notice")
            for row in declarations
        ]

    order = F.struct("effective_ms", *DEFINITION_ORDER)
    [latest_columns] = definitions.agg(F.max_by("columns", order)).first()
    if latest_columns is None:
        return None, []
    exploded = definitions.withColumn("column", F.explode("columns"))
    latest_by_name = exploded.groupBy("column.name").agg(
        F.max_by("column", order).alias("last")
    )
    return to_planned_columns(latest_columns), to_planned_columns(
        latest_by_name.select("last.*").orderBy("name").collect()
    )


def _map_source_type(declaration: Row) -> str:
    base_type = (declaration.type_name or "").upper().removesuffix(" UNSIGNED")
    if base_type in ("DECIMAL", "NUMERIC"):
        precision = declaration.length or 10
        scale = declaration.scale or 0
        return (
            f"decimal({precision},{scale})"
            if 0 <= scale <= precision <= 38
            else "double"
        )
    return _SOURCE_TYPES.get(base_type, "string")


def _infer_payload_columns(
    live_df: DataFrame, declared_names: Iterable[str]
) -> list[PlannedColumn]:
    """Infer a column for each undeclared payload field from its most frequent JSON type."""
    parsed, image = parse_json(live_df, "data")
    value = Json(F.col("value"))
    value_type = F.col("kind")
    entries = parsed.select(F.explode(image.fields())).filter(
        ~F.col("key").isin(*declared_names)
    )
    field_stats = entries.groupBy("key").agg(
        F.mode(F.when(value.is_set(), json_type(F.col("value"))), True).alias("kind"),
        F.max(value.is_number() & value.integer().isNull()).alias("fractional"),
    )
    data_type = (
        F.when(
            value_type == "number",
            F.when(F.col("fractional"), "double").otherwise("bigint"),
        )
        .when(value_type == "object", "map<string,string>")
        .when(value_type == "array", "array<string>")
        .otherwise(F.coalesce(value_type, F.lit("string")))
    )
    inferred = field_stats.select("key", data_type).take(MAX_COLUMNS + 1)
    return [
        PlannedColumn(name, type_name, "payload")
        for name, type_name in sorted(inferred)
    ]


def _deduplicate_column_names(
    plan: list[PlannedColumn], previous_plan: list[PlannedColumn], key: str
) -> list[PlannedColumn]:
    """Assign unique column names, preserving those already assigned.

    Spark column names are case-insensitive, so `Tier` becomes `Tier_2` if `tier` exists.
    """
    column_names = {col.name: col.column for col in previous_plan if col.column}
    reserved = ("", key, "source_ts_ms", "other_fields", *RESERVED_NAMES)
    used_names = {name.lower() for name in (*reserved, *column_names.values())}
    for name in (col.name for col in plan if col.name not in column_names):
        candidates = (f"{name}_{suffix}" if suffix > 1 else name for suffix in count(1))
        column_names[name] = next(c for c in candidates if c.lower() not in used_names)
        used_names.add(column_names[name].lower())
    return [replace(col, column=column_names[col.name]) for col in plan]


def _backfill_rows(
    live_df: DataFrame, table: SourceTable, plan: list[PlannedColumn]
) -> DataFrame:
    """Build typed rows, keeping unmapped or uncastable values as JSON text in `other_fields`."""
    parsed, image = parse_json(live_df, "data")
    fields_df = parsed.select("id", "source_ts_ms", image.fields().alias("fields"))
    casts = {
        f"value_{i}": _cast_to_planned_type(Json(F.col("fields")[col.name]), col)
        for i, col in enumerate(plan)
    }
    populated = (
        F.when(F.col(alias).isNotNull(), col.name) for alias, col in zip(casts, plan)
    )
    mapped_names = F.array_compact(F.array(F.lit("id"), F.lit(table.key), *populated))
    unmapped_fields = F.map_filter(
        "fields",
        lambda name, value: ~F.array_contains("placed", name)
        & ~F.is_variant_null(value),
    )
    typed_df = fields_df.withColumns(casts).withColumn("placed", mapped_names)
    return typed_df.select(
        F.col("id").alias(table.key),
        *(F.col(alias).alias(col.column) for alias, col in zip(casts, plan)),
        "source_ts_ms",
        F.transform_values(unmapped_fields, lambda _, value: F.to_json(value)).alias(
            "other_fields"
        ),
    )


def _cast_to_planned_type(value: Json, column: PlannedColumn) -> Column:
    """Cast a JSON value to the column's type.

    The source encodes dates as epoch days and local timestamps as epoch milliseconds.
    """
    number = value.integer()
    if column.type == "json":
        return F.when(value.is_set(), value.text())
    if (column.type, column.evidence) == ("date", "notice"):
        in_range = number.between(*(ms // DAY_MS for ms in _TIMESTAMP_RANGE_MS))
        return F.date_from_unix_date(F.when(in_range, number).cast("int"))
    if (column.type, column.evidence) == ("timestamp_ntz", "notice"):
        return F.timestamp_millis(
            F.when(number.between(*_TIMESTAMP_RANGE_MS), number)
        ).cast(column.type)
    return cast_json_value(value, Field(column.name, column.type))


def _build_evolution_report(
    typed_df: DataFrame,
    table: SourceTable,
    plan: list[PlannedColumn],
    previous_types: Mapping[str, str],
    dropped: Iterable[PlannedColumn],
) -> DataFrame:
    def build_entry(col: PlannedColumn, action: str, non_null_count: Column) -> Column:
        metadata = {
            "field": col.name,
            "column_name": col.column or col.name,
            "data_type": col.type,
        }
        metadata |= {"action": action, "evidence": col.evidence}
        return F.struct(
            *(F.lit(value).alias(name) for name, value in metadata.items()),
            F.count("*").alias("table_rows"),
            non_null_count.cast("bigint").alias("filled_rows"),
            F.count(F.col("other_fields")[col.name]).alias("untyped_rows"),
        )

    def get_action(col: PlannedColumn) -> str:
        if col.name not in previous_types:
            return "added"
        return "kept" if previous_types[col.name] == col.type else "retyped"

    entries = [
        build_entry(col, get_action(col), F.count(quoted(col.column))) for col in plan
    ]
    entries += [
        build_entry(replace(col, evidence="notice"), "dropped", F.lit(0))
        for col in dropped
    ]
    # A placeholder entry for the key sets the array's element type when there are no other entries.
    key_entry = build_entry(
        PlannedColumn(table.key, "bigint", "settings"), "kept", F.count("*")
    )
    summary = typed_df.agg(
        F.slice(F.array(key_entry, *entries), 2, len(entries)).alias("lines")
    )
    return summary.select(F.lit(table.topic).alias("topic"), F.inline("lines"))
