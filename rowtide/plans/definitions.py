"""Parse the schema history of source tables and validate records against it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.json import Json, json_type, parse_json
from rowtide.operators.intervals import as_of_join
from rowtide.operators.latest import distinct_messages, get_max_row_per_key
from rowtide.schemas import POSITION
from rowtide.sources.files import materialize

DEFINITION_ORDER = ("notice_offset", "entry_no")

# Source column types serialized as JSON numbers. BOOLEAN maps to a boolean, JSON to any value,
# and all other types to strings.
_NUMBER_TYPES = ("INT", "BIGINT", "DECIMAL", "DOUBLE", "DATE", "DATETIME")
# Broadcast the definitions if their total column count is within this threshold.
_BROADCAST_COLUMNS = 200_000


def parse_table_definitions(schema_changes: DataFrame, database: str) -> DataFrame:
    """Parse schema change messages into one row per entry for a table in `database`.

    Each row has the table name as `topic`, `notice_offset`, `entry_no`, `effective_ms` (null if the
    message omits it) and the declared `columns`. Unnamed columns are skipped, and for duplicate
    names the last is kept. A DROP has no columns.
    """
    parsed, message = parse_json(distinct_messages(schema_changes), "msg_value")
    entries = parsed.select(
        F.col("msg_offset").alias("notice_offset"),
        message["ts_ms"].integer().alias("effective_ms"),
        F.posexplode(message["tableChanges"].elements()).alias("entry_no", "entry"),
    )
    entry = Json(F.col("entry"))
    prefix = f'"{database}"."'
    suffix = F.substr(entry["id"].string(), F.lit(len(prefix) + 1))
    raw_cols = F.when(
        ~entry["type"].string().eqNullSafe("DROP"), entry["table"]["columns"].elements()
    )
    named_cols = F.filter(
        F.transform(raw_cols, _parse_column_definition), lambda c: c["name"].isNotNull()
    )

    def is_last_occurrence(column: Column, index: Column) -> Column:
        later_names = F.slice("columns.name", index + 2, F.size("columns"))
        return ~F.array_contains(later_names, column["name"])

    return (
        entries.filter(entry["id"].string().startswith(prefix) & suffix.endswith('"'))
        .select(
            F.left(suffix, F.length(suffix) - 1).alias("topic"),
            *DEFINITION_ORDER,
            "effective_ms",
            F.coalesce(named_cols, F.array()).alias("columns"),
        )
        .withColumn("columns", F.filter("columns", is_last_occurrence))
    )


def find_schema_violations(history: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return each payload `field` that violates the schema in effect at its record's source time.

    `fault` is undeclared, absent, null_required or wrong_type. Records are skipped if they predate
    all definitions of their table or their payload is not a JSON object.
    """
    records = history.select(*POSITION, "id", "source_ts_ms", "data")
    parsed, image = parse_json(_with_effective_definition(records, definitions), "data")
    fields_df = parsed.select(
        *POSITION, "id", "definition.*", image.fields().alias("fields")
    )
    results = F.map_zip_with(
        "declared",
        "fields",
        lambda _, column, value: _classify_violation(column, value),
    )
    violations = F.explode(
        F.map_filter(results, lambda _, violation: violation.isNotNull())
    )
    return fields_df.select(
        *POSITION, "id", "notice_offset", violations.alias("field", "fault")
    ).distinct()


def _parse_column_definition(listed: Column) -> Column:
    column = Json(listed)
    return F.struct(
        column["name"].string().alias("name"),
        column["typeName"].string().alias("type_name"),
        column["length"].integer().alias("length"),
        column["scale"].integer().alias("scale"),
        column["optional"].boolean().eqNullSafe(False).alias("required"),
    )


def _with_effective_definition(records: DataFrame, definitions: DataFrame) -> DataFrame:
    """Join each record to the latest definition, in message order, that had already taken effect."""
    time = F.col("source_ts_ms")
    start = F.col("effective_ms")
    end = F.col("until_ms")
    window = Window.partitionBy("topic").orderBy(start)
    position = F.struct(*DEFINITION_ORDER)
    declared = F.map_from_arrays("columns.name", "columns").alias("declared")
    timestamped = definitions.filter(start.isNotNull())
    intervals = materialize(
        get_max_row_per_key(timestamped, ["topic", "effective_ms"], DEFINITION_ORDER)
        .withColumn("takes_over", position == F.max(position).over(window))
        .filter("takes_over")
        .select(
            "topic",
            start,
            F.lead(start).over(window).alias("until_ms"),
            F.struct("notice_offset", declared).alias("definition"),
        ),
        "definitions",
    )
    [size] = intervals.agg(F.sum(F.size("definition.declared") + 1)).fillna(0).first()
    if size <= _BROADCAST_COLUMNS:
        joined = records.join(F.broadcast(intervals), "topic")
        return joined.filter((time >= start) & (end.isNull() | (time < end)))
    versions = intervals.withColumnRenamed("effective_ms", "source_ts_ms")
    joined = as_of_join(records, versions, ["topic"], "source_ts_ms", "definition")
    return joined.filter(F.col("definition").isNotNull())


def _classify_violation(column: Column, value: Column) -> Column:
    dtype = column["type_name"]
    expected = F.when(dtype.isin(*_NUMBER_TYPES), "number").when(
        dtype == "BOOLEAN", "boolean"
    )
    is_wrong_type = ~dtype.eqNullSafe("JSON") & (
        json_type(value) != expected.otherwise("string")
    )
    return (
        F.when(column.isNull(), "undeclared")
        .when(value.isNull(), "absent")
        .when(F.is_variant_null(value), F.when(column["required"], "null_required"))
        .when(is_wrong_type, "wrong_type")
    )
