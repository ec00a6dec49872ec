"""Transaction analysis queries on the source binlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.functions.times import epoch_ms
from rowtide.inventory import Dataset
from rowtide.plans import transactions
from rowtide.queries import sql
from rowtide.sources.store import Table

INCIDENT_WINDOW_MS = epoch_ms("2024-02-06T10:00"), epoch_ms("2024-02-06T11:00")
INVERSE_CHANGES = Table("inverse_changes", order_by=("undo_no",))

_COMMIT_MS_SQL = sql.epoch_ms("commit_time")
_IN_INCIDENT_WINDOW_SQL = (
    f"{_COMMIT_MS_SQL} BETWEEN {INCIDENT_WINDOW_MS[0]} AND {INCIDENT_WINDOW_MS[1] - 1}"
)
_TRANSACTIONS_SQL = f"""(
    SELECT txn_id, min(log_pos) AS first_pos, bool_or({_IN_INCIDENT_WINDOW_SQL}) AS in_bad_hour
    FROM binlog_rows GROUP BY txn_id)"""
_AFFECTED_ROWS_SQL = f"""(
    SELECT DISTINCT txn_id, first_pos, [db_name, table_name, id::TEXT] AS source_row
    FROM (SELECT *, unnest([before_row.id, after_row.id]) AS id FROM binlog_rows)
    JOIN {_TRANSACTIONS_SQL} USING (txn_id) WHERE id IS NOT NULL)"""


def transaction_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows affected by each source transaction to identify bulk statements."""
    return transactions.transaction_sizes(Dataset(spark, sf_dir).log())


TRANSACTION_ROW_COUNTS_SQL = """
    SELECT txn_id, min(log_pos) AS first_pos, max(commit_time) AS commit_time,
        count(*) FILTER (kind = 'insert') AS inserts, count(*) FILTER (kind = 'update') AS updates,
        count(*) FILTER (kind = 'delete') AS deletes,
        count(*) FILTER (kind = 'update' AND before_row IS NOT NULL AND after_row IS NOT NULL
            AND struct_update(before_row, updated_at := 0)
                IS NOT DISTINCT FROM struct_update(after_row, updated_at := 0)) AS idle_updates,
        count(DISTINCT [db_name, table_name]) AS tables_touched
    FROM binlog_rows GROUP BY txn_id"""


def undo_binlog_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the incident window's inverse changes; return them in undo order with conflicts flagged."""
    data = Dataset(spark, sf_dir)
    inverse_changes = data.saved(
        INVERSE_CHANGES, transactions.inverse_changes(data.log(), *INCIDENT_WINDOW_MS)
    )
    action_columns = ("db_name", "table_name", "undo_kind", "match_id", "restore_id")
    return inverse_changes.select("log_pos", "undo_no", *action_columns, "conflict")


UNDO_BINLOG_WINDOW_SQL = f"""
    WITH later AS (
        SELECT db_name, table_name, unnest([before_row.id, after_row.id]) AS id
        FROM binlog_rows WHERE {_COMMIT_MS_SQL} >= {INCIDENT_WINDOW_MS[1]})
    SELECT log_pos, row_number() OVER (ORDER BY log_pos DESC) AS undo_no, db_name, table_name,
        CASE kind WHEN 'insert' THEN 'delete' WHEN 'delete' THEN 'insert' ELSE kind END
            AS undo_kind,
        after_row.id AS match_id, before_row.id AS restore_id,
        EXISTS (
            FROM later WHERE later.db_name = done.db_name AND later.table_name = done.table_name
                AND later.id IN (done.before_row.id, done.after_row.id)) AS "conflict"
    FROM binlog_rows AS done WHERE kind IN ('insert', 'update', 'delete') AND {_IN_INCIDENT_WINDOW_SQL}"""


def trace_primary_key_moves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trace rows through primary key changes to their final id."""
    return transactions.primary_key_changes(Dataset(spark, sf_dir).log())


TRACE_PRIMARY_KEY_MOVES_SQL = """
    WITH RECURSIVE departures AS (
        SELECT log_pos, db_name, table_name, before_row.id AS from_id, after_row.id AS to_id, kind
        FROM binlog_rows
        WHERE kind = 'delete' OR kind = 'update' AND before_row.id <> after_row.id),
    moves AS (
        SELECT *, (
            SELECT min(log_pos) FROM departures AS other
            WHERE other.db_name = one.db_name AND other.table_name = one.table_name
                AND other.from_id = one.to_id AND other.log_pos > one.log_pos) AS next_pos
        FROM departures AS one WHERE kind = 'update'),
    walk(log_pos, final_id, hops, ahead) AS (
        SELECT log_pos, to_id, 1::BIGINT, next_pos FROM moves
        UNION ALL
        SELECT walk.log_pos, to_id, hops + 1, next_pos
        FROM walk JOIN moves ON moves.log_pos = ahead)
    SELECT log_pos, db_name, table_name, from_id, to_id, final_id, hops,
        ahead IS NOT NULL AS deleted
    FROM moves JOIN walk USING (log_pos) QUALIFY hops = max(hops) OVER (PARTITION BY log_pos)"""


def transaction_replay_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the transactions into groups that can be replayed in parallel."""
    return transactions.replay_groups(Dataset(spark, sf_dir).log())


TRANSACTION_REPLAY_GROUPS_SQL = f"""
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT txn_id AS a, min(txn_id) OVER (PARTITION BY source_row) AS b FROM {_AFFECTED_ROWS_SQL}),
    labels(txn_id, group_id) USING KEY (txn_id) AS (
        SELECT DISTINCT txn_id, txn_id FROM binlog_rows
        UNION ALL
        SELECT b, min(changed.group_id)
        FROM labels AS changed
        JOIN (FROM links UNION SELECT b, a FROM links) ON a = changed.txn_id
        JOIN recurring.labels AS known ON known.txn_id = b
        WHERE changed.group_id < known.group_id GROUP BY b)
    SELECT txn_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
        row_number() OVER (PARTITION BY group_id ORDER BY first_pos) AS replay_no
    FROM labels JOIN {_TRANSACTIONS_SQL} USING (txn_id)"""


def tainted_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the incident window's transactions and later ones that transitively depend on them."""
    return transactions.tainted_transactions(
        Dataset(spark, sf_dir).log(), *INCIDENT_WINDOW_MS
    )


TAINTED_TRANSACTIONS_SQL = f"""
    WITH RECURSIVE touches AS MATERIALIZED {_AFFECTED_ROWS_SQL},
    tainted(txn_id, first_pos, depth) USING KEY (txn_id) AS (
        SELECT txn_id, first_pos, 0::BIGINT FROM {_TRANSACTIONS_SQL} WHERE in_bad_hour
        UNION ALL
        SELECT DISTINCT later.txn_id, later.first_pos, tainted.depth + 1
        FROM tainted JOIN touches AS own USING (txn_id) JOIN touches AS later USING (source_row)
        ANTI JOIN recurring.tainted AS known ON known.txn_id = later.txn_id
        WHERE later.first_pos > own.first_pos)
    SELECT * FROM tainted"""
