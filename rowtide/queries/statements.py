"""Bulk DML statements on the source tables; each writes the table and its change messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.text import ascii_lower
from rowtide.functions.times import epoch_ms, instant
from rowtide.inventory import (
    CUSTOMERS,
    LAST_PROTECTED_ID,
    OLD_EXPORT_MS,
    PRODUCTS,
    Dataset,
)
from rowtide.operators.envelopes import build_row_messages
from rowtide.operators.latest import filter_by_topic
from rowtide.operators.skew import ensure_min_parallelism
from rowtide.plans.statements import EditableTable
from rowtide.queries import sql
from rowtide.schemas import DELETE
from rowtide.settings import SourceTable

STATEMENT_MS = epoch_ms("2024-02-05T12:00")
STALE_BEFORE_MS = epoch_ms("2024-01-29")


def apply_changes_to_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the customer change messages into the old export; return the merged table."""
    data = Dataset(spark, sf_dir)
    customers = _editable_table(data, CUSTOMERS, "old")
    messages = ensure_min_parallelism(filter_by_topic(data.messages(), CUSTOMERS.topic))
    customers.merge("catch up", messages, since_ms=OLD_EXPORT_MS)
    return customers.rows()


APPLY_CHANGES_TO_CUSTOMERS_SQL = f"""
    WITH deciding AS (
        SELECT * FROM {sql.checked()}
        WHERE topic = 'customers' AND reason IS NULL AND id <> 0 AND source_ts_ms >= {OLD_EXPORT_MS}
        QUALIFY lead(true) OVER ({sql.ROW_KEY_WINDOW}) IS NULL)
    SELECT * FROM customers_old ANTI JOIN deciding USING (id)
    UNION ALL
    SELECT id, {sql.string_fields("image", "first_name", "last_name", "email")},
        {sql.timestamp_fields("image", "created_at", "updated_at")}
    FROM deciding WHERE op <> 'd'"""


def insert_customer_signups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert the signups with lowercased emails; return each signup's status and new id."""
    data = Dataset(spark, sf_dir)
    customers = _editable_table(data, CUSTOMERS, "new")
    signups = data.read("customer_signups").withColumn("email", ascii_lower("email"))
    customers.insert("signups", signups, request_key="signup_id", time="submitted_at")
    return customers.outcome().select("signup_id", "status", "id", "email")


INSERT_CUSTOMER_SIGNUPS_SQL = f"""
    WITH signups AS (
        SELECT DISTINCT signup_id, submitted_at, {sql.fold_case("email")} AS email,
            CASE WHEN first_name IS NULL OR last_name IS NULL OR email IS NULL THEN 'missing_value'
                WHEN greatest(length(first_name), length(last_name)) > 50 OR length(email) > 100
                THEN 'too_long' END AS fault
        FROM customer_signups),
    decided AS (
        SELECT *, CASE WHEN fault IS NOT NULL THEN fault
            WHEN email IN (SELECT {sql.fold_case("email")} FROM customers_new)
                OR row_number() OVER claims > 1
            THEN 'duplicate_email' ELSE 'inserted' END AS status
        FROM signups WINDOW claims AS (PARTITION BY fault, email ORDER BY submitted_at, signup_id))
    SELECT signup_id, status,
        CASE status WHEN 'inserted' THEN (SELECT coalesce(max(id), 0) FROM customers_new)
            + row_number() OVER (PARTITION BY status ORDER BY submitted_at, signup_id) END AS id,
        email
    FROM decided"""


def bulk_update_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add a marker to stale customers' first name and email; return all customers with their status."""
    customers = _editable_table(Dataset(spark, sf_dir), CUSTOMERS, "new")
    is_stale = F.col("updated_at").isNull() | (
        F.col("updated_at") < instant(STALE_BEFORE_MS)
    )
    assignments = {
        "email": F.concat(F.lit("updated_"), "email"),
        "first_name": F.concat("first_name", F.lit("-MOD")),
    }
    customers.update("mark stale customers", is_stale, assignments, STATEMENT_MS)
    statuses = customers.outcome().select("id", "status")
    rows = customers.rows().join(statuses, "id", "left").fillna({"status": "untouched"})
    return rows.select("id", "status", *CUSTOMERS.columns[1:])


BULK_UPDATE_CUSTOMERS_SQL = f"""
    WITH decided AS (
        SELECT *, CASE WHEN {sql.epoch_ms("updated_at")} >= {STALE_BEFORE_MS} THEN 'untouched'
            WHEN length(email) + 8 > 100 OR length(first_name) + 4 > 50
                OR 'updated_' || {sql.fold_case("email")}
                    IN (SELECT {sql.fold_case("email")} FROM customers_new)
            THEN 'refused' ELSE 'updated' END AS status
        FROM customers_new)
    SELECT id, status, first_name || if(status = 'updated', '-MOD', '') AS first_name, last_name,
        if(status = 'updated', 'updated_', '') || email AS email, created_at,
        if(status = 'updated', make_timestamptz({STATEMENT_MS}000), updated_at) AS updated_at
    FROM decided"""


def bulk_reweigh_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Set null or non-positive weights to a pseudorandom value below 10; return old and new weights.

    The weight is derived from a hash of the id, so it is deterministic across retries and reruns.
    """
    products = _editable_table(Dataset(spark, sf_dir), PRODUCTS, "new")
    has_invalid_weight = F.col("weight").isNull() | (F.col("weight") <= 0)
    new_weight = (F.pmod(F.xxhash64("id"), F.lit(999)) + 1) / 100
    products.update(
        "reweigh products", has_invalid_weight, {"weight": new_weight}, STATEMENT_MS
    )
    weight_columns = F.col("before.weight").alias("old_weight"), F.col(
        "after.weight"
    ).alias("new_weight")
    return products.outcome().select("id", "status", *weight_columns)


def bulk_delete_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delete the unprotected products without a description; return them with their messages."""
    products = _editable_table(Dataset(spark, sf_dir), PRODUCTS, "new")
    has_no_description = F.col("description").isNull() | (F.col("description") == "")
    is_unprotected = F.col("id") > LAST_PROTECTED_ID
    products.delete(
        "drop undescribed products", is_unprotected & has_no_description, STATEMENT_MS
    )
    delete_messages = build_row_messages(
        products.outcome(), PRODUCTS, DELETE, STATEMENT_MS, ["name", "weight"]
    )
    return delete_messages.select(
        "id", "name", "weight", "op", "ts_ms", "msg_key", "msg_value"
    )


BULK_DELETE_PRODUCTS_SQL = f"""
    SELECT id, name, weight, 'd' AS op, {STATEMENT_MS} AS ts_ms, {sql.message_key("id")} AS msg_key,
        {sql.envelope("products", "product", "product", STATEMENT_MS, source_time=False)}
            AS msg_value
    FROM products_new AS product
    WHERE id > {LAST_PROTECTED_ID} AND coalesce(description, '') = ''"""


def _editable_table(
    data: Dataset, table: SourceTable, export_version: str
) -> EditableTable:
    return EditableTable(
        data.new_store(table.name), table, data.export(table, export_version)
    )
