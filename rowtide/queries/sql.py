"""Shared DuckDB fragments for the reference SQL that defines each query's expected result."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

POSITION = "topic, msg_partition, msg_offset"
VERSION_ORDER = "source_ts_ms, msg_partition, msg_offset"
NEWEST_FIRST = (
    "source_ts_ms DESC, msg_partition DESC, msg_offset DESC, _ingestion_time DESC"
)
ROW_KEY_WINDOW = f"PARTITION BY topic, id ORDER BY {VERSION_ORDER}"
PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

MESSAGES = "(SELECT DISTINCT * FROM topic_messages)"
CHANGES = f"""(
    SELECT * FROM sink_history
    QUALIFY row_number() OVER (PARTITION BY {POSITION} ORDER BY _ingestion_time) = 1)"""

_NUMERIC_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def latest_records(
    where: str = "true", partition_by: str = "topic, id", source: str = "sink_history"
) -> str:
    """Select the latest record matching `where` per key, with the parsed payload as `image`."""
    return f"""(
        SELECT *, {document("data")} AS image FROM {source} WHERE {where}
        QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY {NEWEST_FIRST}) = 1)"""


def checked(source: str = MESSAGES) -> str:
    """Flatten messages into record fields and add a rejection `reason` to the invalid ones."""
    return rf"""(
        WITH parsed AS (SELECT *, {document("msg_value")} AS envelope FROM {source}),
        parts AS (
            SELECT *, {json_field("envelope", "source")} AS origin,
                coalesce({nested("envelope", "after")}, {nested("envelope", "before")}) AS image
            FROM parsed),
        keyed AS (SELECT *, coalesce(trunc({number("image", "id")}), 0) AS given_id FROM parts)
        SELECT * EXCLUDE (envelope, origin, given_id),
            CASE WHEN NOT regexp_matches(coalesce(msg_value, ''), '[^ \t\r\n]') THEN 'empty'
                WHEN envelope IS NULL THEN 'bad_json'
                WHEN json_type(envelope) NOT IN ('OBJECT', 'NULL') THEN 'not_object'
                WHEN json_type({json_field("envelope", "op")}) NOT IN ('VARCHAR', 'NULL') THEN 'bad_op'
                WHEN json_type({json_field("envelope", "ts_ms")}) <> 'NULL'
                    AND {integer("envelope", "ts_ms")} IS NULL THEN 'bad_ts_ms'
                WHEN json_type(origin) NOT IN ('OBJECT', 'NULL') THEN 'bad_source'
                WHEN given_id NOT BETWEEN 0 AND 4294967295 THEN 'id_out_of_range' END AS reason,
            try_cast(given_id AS BIGINT) AS id,
            coalesce(image::VARCHAR, '') AS data,
            coalesce({string("envelope", "op")}, '') AS op,
            (op = 'd')::INT AS is_deleted,
            greatest({integer("envelope", "ts_ms")}, 0) AS source_ts_ms,
            coalesce({string("origin", "db")}, '') AS source_db,
            coalesce({string("origin", "table")}, '') AS source_table
        FROM keyed)"""


def document(text: str) -> str:
    """Parse text as strict JSON, or NULL if invalid; DuckDB itself accepts NaN and trailing commas."""
    strings_blanked = rf"""regexp_replace({text}, '"(?:[^"\\]|\\.)*"', '""', 'g')"""
    is_nonstandard = rf"regexp_matches({strings_blanked}, '(?i)nan|inf|,\s*[\]}}]')"
    return (
        f"(CASE WHEN json_valid({text}) AND NOT {is_nonstandard} THEN {text} END)::JSON"
    )


def json_field(json: str, name: str) -> str:
    """Extract a field from a JSON object, using the last occurrence of a duplicate key."""
    index_from_end = f"list_position(list_reverse(json_keys(v)), '{name}')"
    return _bind_value(json, f"list_reverse(json_extract(v, '$.*'))[{index_from_end}]")


def nested(json: str, name: str) -> str:
    return _bind_value(
        json_field(json, name), "CASE WHEN json_type(v) = 'OBJECT' THEN v END"
    )


def elements(json: str, name: str) -> str:
    elements_expr = "CASE WHEN json_type(v) = 'ARRAY' THEN json_extract(v, '$[*]') END"
    return _bind_value(json_field(json, name), elements_expr)


def string(json: str, name: str) -> str:
    return _bind_value(
        json_field(json, name), "CASE WHEN json_type(v) = 'VARCHAR' THEN v ->> '$' END"
    )


def string_fields(json: str, *names: str) -> str:
    return ", ".join(f'{string(json, name)} AS "{name}"' for name in names)


def integer(json: str, name: str) -> str:
    is_integer = "json_type(v) IN ('BIGINT', 'UBIGINT')"
    return _bind_value(
        json_field(json, name),
        f"CASE WHEN {is_integer} THEN try_cast(v::TEXT AS BIGINT) END",
    )


def number(json: str, name: str, data_type: str = "DOUBLE") -> str:
    cast_expr = f"CASE WHEN json_type(v) IN {_NUMERIC_TYPES} THEN try_cast(v::TEXT AS {data_type}) END"
    return _bind_value(json_field(json, name), cast_expr)


def timestamp_fields(json: str, *names: str) -> str:
    is_timestamp = r"regexp_full_match(v, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\dZ')"
    cast_expr = f"CASE WHEN {is_timestamp} THEN try_cast(v AS TIMESTAMPTZ) END"
    return ", ".join(
        f"{_bind_value(string(json, name), cast_expr)} AS {name}" for name in names
    )


def fold_case(text: str) -> str:
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def floor_to(value: str, step: int) -> str:
    return f"({value} - ({value} % {step} + {step}) % {step})"


def epoch_ms(timestamp: str) -> str:
    """Convert a timestamp to epoch milliseconds, rounding down."""
    return f"({floor_to(f'epoch_us({timestamp})', 1000)} // 1000)"


def truncate_time(timestamp: str, step_ms: int) -> str:
    """Truncate a timestamp to a multiple of `step_ms`, such as a second, hour or day."""
    return f"make_timestamptz({floor_to(f'epoch_us({timestamp})', step_ms * 1000)})"


def utc_date(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def image(row: str, table: str) -> str:
    """Build the JSON row image of a customer or product."""
    content_columns = {
        "customers": "first_name last_name email",
        "products": "name description weight",
    }
    entries = [
        f"'{name}', {row}.{name}" for name in ("id", *content_columns[table].split())
    ]
    entries += [
        f"'{name}', strftime(make_timestamp(epoch_us({row}.{name})), '%Y-%m-%dT%H:%M:%SZ')"
        for name in ("created_at", "updated_at")
    ]
    return f"json_object({', '.join(entries)})"


def envelope(
    table: str, before: str, after: str, ts_ms: str | int, source_time: bool
) -> str:
    """Build the CDC envelope for `op` from the before and after rows of a customer or product."""
    source = (
        f"'db', 'inventory', 'table', '{table}'" + f", 'ts_ms', {ts_ms}" * source_time
    )
    return f"""json_object(
        'before', CASE WHEN op IN ('u', 'd') THEN {image(before, table)} END,
        'after', CASE WHEN op <> 'd' THEN {image(after, table)} END,
        'source', json_object({source}), 'op', op, 'ts_ms', {ts_ms})::VARCHAR"""


def message_key(row_id: str) -> str:
    return f"""'{{"id":' || {row_id} || '}}'"""


def _bind_value(value: str, expression: str) -> str:
    """Build SQL that evaluates `expression` with `v` bound to `value`."""
    return f"list_transform([{value}], lambda v: {expression})[1]"
