"""Audit trail queries for the inventory tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.inventory import CUSTOMERS, Dataset
from rowtide.operators.skew import ensure_min_parallelism
from rowtide.plans import audit, identity
from rowtide.plans.ordering import order_by_images
from rowtide.queries import sql


def change_list_with_previous(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every row change with its version number and the previous version."""
    return audit.build_change_log(Dataset(spark, sf_dir).history())


CHANGE_LIST_WITH_PREVIOUS_SQL = f"""
    SELECT {sql.POSITION}, id, row_number() OVER w AS version_no, op, data, source_ts_ms,
        lag(op) OVER w AS previous_op, lag(data) OVER w AS previous_data,
        source_ts_ms - lag(source_ts_ms) OVER w AS ms_since_previous,
        lead(op) OVER w IS NULL AS is_latest
    FROM {sql.CHANGES} WINDOW w AS ({sql.ROW_KEY_WINDOW})"""


def field_level_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the old and new values of each update's changed fields, for any payload schema."""
    return audit.get_field_changes(
        ensure_min_parallelism(Dataset(spark, sf_dir).history())
    )


FIELD_LEVEL_DIFF_SQL = f"""
    WITH updates AS (
        SELECT {sql.POSITION}, id, source_ts_ms, {sql.document("_raw_message")} AS envelope,
            {sql.nested("envelope", "before")} AS was, {sql.nested("envelope", "after")} AS now
        FROM {sql.CHANGES} WHERE op = 'u'),
    images AS (
        SELECT *, unnest(['old', 'new']) AS side, unnest([was, now]) AS image
        FROM updates WHERE was IS NOT NULL AND now IS NOT NULL),
    fields AS (
        SELECT {sql.POSITION}, images.id, source_ts_ms, side, entry.key AS field,
            arg_max(entry.value, entry.id)::VARCHAR AS text
        FROM images, json_each(image) AS entry GROUP BY ALL),
    leaves AS (
        SELECT text, list_sort(list((node.fullkey, CASE
            WHEN node.type IN ('OBJECT', 'ARRAY') THEN node.type
            WHEN node.type = 'DOUBLE' THEN regexp_replace(node.value::VARCHAR, '\\.0$', '')
            ELSE node.value::VARCHAR END))) AS leaves
        FROM (SELECT DISTINCT text FROM fields), json_tree(text) AS node GROUP BY text)
    SELECT {sql.POSITION}, field, id, source_ts_ms,
        CASE WHEN count(*) = 2 THEN 'changed' WHEN min(side) = 'new' THEN 'added' ELSE 'removed' END
            AS kind,
        min(text) FILTER (side = 'old') AS old_value, min(text) FILTER (side = 'new') AS new_value
    FROM fields JOIN leaves USING (text)
    GROUP BY {sql.POSITION}, field, id, source_ts_ms
    HAVING count(*) = count(DISTINCT leaves.leaves)"""


def row_lifetimes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each row's lifetime from creation to deletion, including reused ids."""
    return audit.get_row_lifetimes(Dataset(spark, sf_dir).history())


ROW_LIFETIMES_SQL = f"""
    WITH spells AS (
        SELECT *, count(*) FILTER (is_deleted <> 0) OVER ({sql.ROW_KEY_WINDOW} {sql.PRECEDING_ROWS_FRAME}) AS spell
        FROM {sql.CHANGES} WHERE id <> 0)
    SELECT topic, id, row_number() OVER (PARTITION BY topic, id ORDER BY spell) AS life_no,
        first(op ORDER BY {sql.VERSION_ORDER}) AS start_op, min(source_ts_ms) AS start_ms,
        max(source_ts_ms) FILTER (is_deleted <> 0) AS end_ms, end_ms - start_ms AS duration_ms,
        count(*) FILTER (is_deleted = 0) AS live_changes
    FROM spells GROUP BY topic, id, spell HAVING live_changes > 0"""


def restore_deleted_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest restorable image of each deleted row."""
    return audit.get_last_live_images(Dataset(spark, sf_dir).history())


RESTORE_DELETED_ROWS_SQL = f"""
    SELECT topic, id, gone.source_ts_ms AS deleted_ms,
        if(live.data IS NULL, 'delete', 'history') AS image_from,
        coalesce(live.source_ts_ms, gone.source_ts_ms) AS image_ms,
        coalesce(live.data, gone.data) AS data
    FROM {sql.latest_records("id <> 0")} AS gone
    LEFT JOIN {sql.latest_records("is_deleted = 0")} AS live USING (topic, id)
    WHERE gone.is_deleted <> 0"""


def order_changes_by_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank each row's changes by version and by the order their before and after images imply."""
    return order_by_images(ensure_min_parallelism(Dataset(spark, sf_dir).history()))


def email_overlap_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find pairs of customers who had the same email at the same time in the replica."""
    return identity.find_overlapping_duplicates(
        Dataset(spark, sf_dir).history(), CUSTOMERS.topic, "email"
    )


_CUSTOMER_EMAILS_SQL = f"""(
    SELECT *, {sql.fold_case(sql.string(sql.document("data"), "email"))} AS email
    FROM sink_history WHERE topic = 'customers' AND id <> 0)"""

EMAIL_OVERLAP_INTERVALS_SQL = f"""
    WITH held AS (
        SELECT id, email, source_ts_ms AS since,
            lead(source_ts_ms) OVER ({sql.ROW_KEY_WINDOW}, _ingestion_time) AS ended
        FROM {_CUSTOMER_EMAILS_SQL} QUALIFY is_deleted = 0)
    SELECT email, a.id AS id_a, b.id AS id_b, min(greatest(a.since, b.since)) AS first_overlap_ms,
        bool_or(a.ended IS NULL AND b.ended IS NULL) AS still_open
    FROM held AS a JOIN held AS b USING (email)
    WHERE a.id < b.id AND coalesce(greatest(a.since, b.since) < least(a.ended, b.ended), true)
    GROUP BY ALL"""


def link_customers_by_email(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group customer ids that ever shared an email, directly or transitively."""
    groups = identity.group_linked_rows(
        Dataset(spark, sf_dir).history(), CUSTOMERS.topic, "email"
    )
    return groups.withColumnRenamed("group_items", "group_emails")


LINK_CUSTOMERS_BY_EMAIL_SQL = f"""
    WITH RECURSIVE held AS (
        SELECT DISTINCT id, nullif(email, '') AS email FROM {_CUSTOMER_EMAILS_SQL}),
    reach(id, other) AS (
        SELECT id, id FROM held
        UNION
        SELECT reach.id, b.id
        FROM reach JOIN held AS a ON a.id = other JOIN held AS b USING (email)),
    grouped AS (SELECT id, min(other) AS group_id FROM reach GROUP BY id)
    SELECT * FROM grouped JOIN (
        SELECT group_id, count(DISTINCT id) AS group_size, count(DISTINCT email) AS group_emails
        FROM grouped JOIN held USING (id) GROUP BY group_id) USING (group_id)"""
