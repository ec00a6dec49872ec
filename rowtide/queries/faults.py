"""Data quality checks for missing, late or invalid changes and partially visible transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.inventory import CAPTURED_TABLES, CUSTOMERS, Dataset
from rowtide.operators.skew import ensure_min_parallelism
from rowtide.plans import faults, offsets
from rowtide.plans.definitions import find_schema_violations, parse_table_definitions
from rowtide.queries import sql

_CONTENT_FIELDS = sorted(
    field.name for table in CAPTURED_TABLES for field in table.content
)
_SOURCE_SQL = sql.nested(sql.document("_raw_message"), "source")


def lost_offset_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find offset ranges missing from the replica and count their messages still on the broker."""
    dataset = Dataset(spark, sf_dir)
    return offsets.lost_offset_ranges(dataset.history(), dataset.messages())


LOST_OFFSET_RANGES_SQL = f"""
    WITH runs AS (
        SELECT topic, msg_partition, msg_offset + 1 AS first_offset,
            lead(msg_offset) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) - 1
                AS last_offset
        FROM (SELECT DISTINCT {sql.POSITION} FROM sink_history))
    SELECT *, last_offset - first_offset + 1 AS missing, (
        SELECT count(DISTINCT msg_offset) FROM topic_messages AS held
        WHERE held.topic = runs.topic AND held.msg_partition = runs.msg_partition
            AND msg_offset BETWEEN first_offset AND last_offset) AS still_on_broker
    FROM runs WHERE first_offset <= last_offset"""


def before_image_breaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find updates and deletes whose before image does not match the previous stored version."""
    return faults.find_before_image_mismatches(
        ensure_min_parallelism(Dataset(spark, sf_dir).history()), _CONTENT_FIELDS
    )


def _content_sql(image: str) -> str:
    field_exprs = (
        f"coalesce({sql.number(image, name)}::TEXT, {sql.json_field(image, name)}::TEXT, 'null')"
        for name in _CONTENT_FIELDS
    )
    return f"[{', '.join(field_exprs)}]"


BEFORE_IMAGE_BREAKS_SQL = f"""
    WITH images AS (
        SELECT *, {sql.nested(sql.document("_raw_message"), "before")} AS expected,
            lag({sql.document("data")}) OVER w AS previous,
            lag(source_ts_ms) OVER w AS previous_ts_ms
        FROM {sql.CHANGES} WHERE id <> 0 WINDOW w AS ({sql.ROW_KEY_WINDOW})),
    contents AS MATERIALIZED (
        SELECT *, {_content_sql("expected")} AS was, {_content_sql("previous")} AS held FROM images
        WHERE op IN ('u', 'd') AND expected IS NOT NULL AND previous_ts_ms IS NOT NULL)
    SELECT {sql.POSITION}, id, source_ts_ms, previous_ts_ms,
        list_filter({_CONTENT_FIELDS}, lambda name, i: was[i] <> held[i]) AS differing_fields
    FROM contents WHERE was <> held"""


def operation_sequence_faults(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find changes whose operation is invalid given the row's previous operation."""
    return faults.find_invalid_op_sequences(Dataset(spark, sf_dir).history())


OPERATION_SEQUENCE_FAULTS_SQL = f"""
    SELECT *, CASE WHEN op NOT IN ('c', 'u', 'd', 'r') THEN 'unknown_op'
        WHEN previous_op <> 'd' THEN CASE op WHEN 'c' THEN 'create_of_existing' END
        WHEN op = 'u' THEN 'update_of_missing' WHEN op = 'd' THEN 'delete_of_missing' END AS fault
    FROM (
        SELECT {sql.POSITION}, id, op, source_ts_ms,
            last_value(CASE WHEN op IN ('c', 'u', 'd', 'r') THEN op END IGNORE NULLS)
                OVER ({sql.ROW_KEY_WINDOW} {sql.PRECEDING_ROWS_FRAME}) AS previous_op
        FROM {sql.CHANGES} WHERE id <> 0)
    WHERE fault IS NOT NULL"""


def late_and_tied_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find changes that arrived after a newer or equal version of the same row."""
    return faults.find_late_and_tied_changes(Dataset(spark, sf_dir).history())


LATE_AND_TIED_CHANGES_SQL = f"""
    SELECT {sql.POSITION}, id, op, source_ts_ms,
        max(source_ts_ms) OVER (PARTITION BY topic, id
            ORDER BY _ingestion_time, msg_partition, msg_offset {sql.PRECEDING_ROWS_FRAME})
            AS newest_before_ms,
        newest_before_ms - source_ts_ms AS behind_ms, if(behind_ms = 0, 'tied', 'late') AS kind
    FROM {sql.CHANGES} WHERE id <> 0 QUALIFY behind_ms >= 0"""


def commit_time_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find rows whose latest version differs when ordered by commit time instead of capture time."""
    return faults.find_commit_time_conflicts(
        ensure_min_parallelism(Dataset(spark, sf_dir).history())
    )


COMMIT_TIME_CONFLICTS_SQL = f"""
    WITH changes AS (
        SELECT *, greatest({sql.integer(_SOURCE_SQL, "ts_ms")}, 0) AS commit_ms FROM {sql.CHANGES}),
    a AS (FROM changes QUALIFY lead(true) OVER ({sql.ROW_KEY_WINDOW}) IS NULL),
    b AS (FROM changes QUALIFY lead(true) OVER (
        PARTITION BY topic, id ORDER BY commit_ms, msg_partition, msg_offset) IS NULL)
    SELECT topic, id, a.msg_offset AS capture_offset, b.msg_offset AS commit_offset,
        a.source_ts_ms AS capture_ms, b.commit_ms,
        a.is_deleted <> b.is_deleted OR a.data <> b.data AS state_differs
    FROM a JOIN b USING (topic, id)
    WHERE a.msg_partition <> b.msg_partition OR a.msg_offset <> b.msg_offset"""


def split_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find source transactions that replica readers could see partially applied."""
    return faults.find_split_transactions(
        ensure_min_parallelism(Dataset(spark, sf_dir).history())
    )


SPLIT_TRANSACTIONS_SQL = f"""
    SELECT gtid, count(*) AS row_count, count(DISTINCT topic) AS topic_count,
        min(visible) AS first_visible, max(visible) AS last_visible
    FROM (
        SELECT gtid, topic, id, min(_ingestion_time) AS visible
        FROM (SELECT *, {sql.string_fields(_SOURCE_SQL, "gtid")} FROM {sql.CHANGES})
        WHERE gtid <> '' GROUP BY ALL)
    GROUP BY gtid HAVING count(DISTINCT visible) > 1"""


def payload_schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each payload field and JSON type with the times it was first and last seen."""
    return faults.payload_fields(Dataset(spark, sf_dir).history())


PAYLOAD_SCHEMA_DRIFT_SQL = f"""
    WITH objects AS (
        SELECT *, count(*) OVER (PARTITION BY topic) AS total
        FROM (SELECT *, {sql.document("data")} AS image FROM {sql.CHANGES})
        WHERE json_type(image) = 'OBJECT'),
    fields AS (
        SELECT {sql.POSITION}, _ingestion_time, total, entry.key AS field,
            arg_max(entry.type, entry.id) AS kind
        FROM objects, json_each(image) AS entry GROUP BY ALL)
    SELECT topic, field,
        CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS json_type,
        count(*) AS changes, min(_ingestion_time) AS first_seen, max(_ingestion_time) AS last_seen,
        count(*) / min(total) AS share
    FROM fields GROUP BY ALL"""


def check_records_against_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find payload fields that violate the table schema in effect at the time of the change."""
    dataset = Dataset(spark, sf_dir)
    records = ensure_min_parallelism(
        dataset.history().unionByName(dataset.migration_history())
    )
    return find_schema_violations(
        records, parse_table_definitions(dataset.schema_notices(), CUSTOMERS.database)
    )


CHECK_RECORDS_AGAINST_SCHEMA_SQL = f"""
    WITH notices AS (
        SELECT DISTINCT msg_offset AS notice_offset, {sql.document("msg_value")} AS notice
        FROM schema_notices),
    entries AS (
        SELECT notice_offset, {sql.integer("notice", "ts_ms")} AS effective_ms, entry, entry_no,
            {sql.string("entry", "id")} AS table_id
        FROM notices, unnest({sql.elements("notice", "tableChanges")})
            WITH ORDINALITY AS listed(entry, entry_no)),
    declared AS (
        SELECT notice_offset, entry_no, {sql.string("spec", "name")} AS field,
            coalesce({sql.string("spec", "typeName")}, '') AS type_name,
            {sql.json_field("spec", "optional")}::VARCHAR = 'false' AS required
        FROM entries, unnest({sql.elements(sql.json_field("entry", "table"), "columns")})
            WITH ORDINALITY AS listed(spec, place)
        WHERE field IS NOT NULL AND {sql.string("entry", "type")} IS DISTINCT FROM 'DROP'
        QUALIFY place = max(place) OVER (PARTITION BY notice_offset, entry_no, field)),
    records AS MATERIALIZED (
        SELECT *, {sql.document("data")} AS image, row_number() OVER () AS record_no
        FROM (FROM sink_history UNION ALL BY NAME FROM migration_history)),
    defined AS MATERIALIZED (
        SELECT record_no, {sql.POSITION}, id, image, notice_offset, entry_no
        FROM records JOIN entries
            ON table_id = '"inventory"."' || topic || '"' AND effective_ms <= source_ts_ms
        WHERE json_type(image) = 'OBJECT'
        QUALIFY row_number() OVER (
            PARTITION BY record_no ORDER BY notice_offset DESC, entry_no DESC) = 1),
    present AS (
        SELECT record_no, field, arg_max(json_type(content), place) AS kind
        FROM (
            SELECT record_no, unnest(json_keys(image)) AS field,
                unnest(json_extract(image, '$.*')) AS content,
                generate_subscripts(json_keys(image), 1) AS place
            FROM defined)
        GROUP BY ALL),
    wanted AS (
        SELECT record_no, field, type_name, required
        FROM defined JOIN declared USING (notice_offset, entry_no))
    SELECT DISTINCT {sql.POSITION}, id, notice_offset, field,
        CASE WHEN type_name IS NULL THEN 'undeclared' WHEN kind IS NULL THEN 'absent'
            WHEN kind = 'NULL' THEN if(required, 'null_required', NULL)
            WHEN type_name = 'JSON' THEN NULL
            WHEN NOT CASE WHEN type_name = 'BOOLEAN' THEN kind = 'BOOLEAN'
                WHEN type_name IN ('INT', 'BIGINT', 'DECIMAL', 'DOUBLE', 'DATE', 'DATETIME')
                THEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') ELSE kind = 'VARCHAR' END
            THEN 'wrong_type' END AS fault
    FROM present FULL JOIN wanted USING (record_no, field) JOIN defined USING (record_no)
    WHERE fault IS NOT NULL"""


def message_key_faults(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find messages whose key is missing, malformed or does not match the changed row's id."""
    return faults.find_message_key_mismatches(
        ensure_min_parallelism(Dataset(spark, sf_dir).messages())
    )


MESSAGE_KEY_FAULTS_SQL = f"""
    SELECT {sql.POSITION}, {sql.integer("image", "id")} AS row_id,
        {sql.integer(sql.document("msg_key"), "id")} AS key_id,
        CASE WHEN msg_key IS NULL THEN 'no_key' WHEN key_id IS NULL THEN 'bad_key'
            ELSE 'mismatch' END AS fault
    FROM {sql.checked()} WHERE row_id IS NOT NULL AND key_id IS DISTINCT FROM row_id"""
