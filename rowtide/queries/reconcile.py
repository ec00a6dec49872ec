"""Reconciliation of the replica against the source's constraints and old exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.inventory import CAPTURED_TABLES, CUSTOMERS, OLD_EXPORT_MS, Dataset
from rowtide.plans import reconcile
from rowtide.plans.repair import repair_from_snapshot
from rowtide.queries import sql
from rowtide.sources.replica import import_history


def reconcile_replica_with_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the rows that are missing, extra or different in the replica."""
    data = Dataset(spark, sf_dir)
    return reconcile.find_discrepancies(data.history(), data.exports("old"))


RECONCILE_REPLICA_WITH_SOURCE_SQL = f"""
    WITH exported AS (
        SELECT 'customers' AS topic, id, [email, first_name, last_name] AS given FROM customers_old
        UNION ALL SELECT 'products', id, [description, name, weight::TEXT] FROM products_old),
    replica AS (
        SELECT topic, id, source_ts_ms,
            {sql.string_fields("image", "email", "first_name", "last_name", "description", "name")},
            {sql.number("image", "weight", "DECIMAL(38, 2)")}::TEXT AS weight,
            CASE WHEN is_deleted <> 0 THEN NULL WHEN topic = 'products'
                THEN [description, name, weight] ELSE [email, first_name, last_name] END AS held
        FROM {sql.latest_records("topic IN ('customers', 'products')")})
    SELECT topic, id,
        CASE WHEN held IS NULL THEN 'missing' WHEN given IS NULL THEN 'extra' ELSE 'different' END
            AS status,
        list_filter(
            if(topic = 'products', ['description', 'name', 'weight'],
                ['email', 'first_name', 'last_name']),
            lambda n, i: len(given) = len(held) AND given[i] IS DISTINCT FROM held[i])
            AS differing_columns,
        source_ts_ms AS replica_ts_ms
    FROM exported FULL JOIN replica USING (topic, id) WHERE given IS DISTINCT FROM held"""


def drift_by_id_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare source and replica customers by checksums over ranges of 20 ids."""
    data = Dataset(spark, sf_dir)
    export = data.export(CUSTOMERS, "old")
    return reconcile.range_checksums(data.history(), CUSTOMERS, export, range_size=20)


def sampled_drift_estimate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the replica's rate of missing or mismatched customers from a 20% source sample."""
    data = Dataset(spark, sf_dir)
    export = data.export(CUSTOMERS, "old")
    return reconcile.sampled_drift(data.history(), CUSTOMERS, export, fraction=0.2)


def check_replica_constraints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find current rows that violate the source's NOT NULL, type, size or UNIQUE constraints."""
    return reconcile.constraint_violations(
        Dataset(spark, sf_dir).history(), CAPTURED_TABLES
    )


CHECK_REPLICA_CONSTRAINTS_SQL = f"""
    WITH rules(topic, field, required, numeric, most) AS (VALUES
        ('customers', 'first_name', true, false, 50), ('customers', 'last_name', true, false, 50),
        ('customers', 'email', true, false, 100), ('products', 'name', true, false, 100),
        ('products', 'description', false, false, NULL),
        ('products', 'weight', false, true, 999999.99)),
    fields AS (
        SELECT *, list_reverse(json_extract(image, '$.*'))[
                list_position(list_reverse(json_keys(image)), field)] AS content,
            coalesce(json_type(content), 'NULL') AS kind, content ->> '$' AS text
        FROM {sql.latest_records()} JOIN rules USING (topic) WHERE is_deleted = 0)
    SELECT topic, id, field, CASE WHEN kind = 'NULL' THEN if(required, 'missing', NULL)
        WHEN NOT if("numeric", kind IN ('BIGINT', 'UBIGINT', 'DOUBLE'), kind = 'VARCHAR')
        THEN 'wrong_type'
        WHEN if("numeric", abs(try_cast(text AS DOUBLE)), length(text)) > most THEN 'too_large'
        END AS rule
    FROM fields WHERE rule IS NOT NULL
    UNION ALL
    SELECT topic, id, field, 'duplicate' FROM fields WHERE field = 'email' AND kind = 'VARCHAR'
    QUALIFY count(*) OVER (PARTITION BY {sql.fold_case("text")}) > 1"""


def repair_replica_from_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the old exports into a copy of the replica; return the action taken for each row."""
    data = Dataset(spark, sf_dir)
    store = data.new_store("repaired-replica")
    import_history(store, data.history())
    return repair_from_snapshot(store, data.exports("old"), OLD_EXPORT_MS)


REPAIR_REPLICA_FROM_SNAPSHOT_SQL = f"""
    WITH exported AS (
        SELECT 'customers' AS topic, id, true AS given FROM customers_old
        UNION ALL SELECT 'products', id, true FROM products_old),
    decided AS (
        SELECT *, CASE WHEN source_ts_ms > {OLD_EXPORT_MS} THEN 'kept_newer'
            WHEN given THEN if(is_deleted = 0, 'refreshed', 'added')
            ELSE if(is_deleted = 0, 'removed', 'kept_deleted') END AS "action"
        FROM {sql.latest_records("topic IN ('customers', 'products')")}
        FULL JOIN exported USING (topic, id))
    SELECT topic, id, "action", op, is_deleted, source_ts_ms
    FROM decided WHERE "action" LIKE 'kept%'
    UNION ALL
    SELECT topic, id, "action", if(given, 'r', 'd'), if(given, 0, 1), {OLD_EXPORT_MS}
    FROM decided WHERE "action" NOT LIKE 'kept%'"""
