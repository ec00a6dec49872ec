"""Jobs that rewrite the replica: sorting, compaction, retention, erasure, rebuild and backfill.

Each job reads records from a DataFrame and commits its result to a store, which may also be the
source of those records. Commits are atomic, so readers never see an intermediate state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators.envelopes import (
    CAPTURE_TIME,
    get_accepted_records,
    validate_messages,
)
from rowtide.operators.latest import (
    deduplicate_deliveries,
    is_live,
    get_latest_for_topic,
    get_latest_records,
    latest_value,
    filter_by_topic,
)
from rowtide.operators.skew import (
    KeySalter,
    find_hot_key_boundaries,
    salt_hash,
    salted_join,
)
from rowtide.schemas import POSITION, RECORD_ORDER, RECORD_SCHEMA, ROW_KEY
from rowtide.sources.files import materialize
from rowtide.sources.replica import (
    CURRENT,
    HISTORY,
    QUARANTINE,
    to_current_schema,
    commit_messages,
    filter_new_messages,
    filter_new_rejections,
)
from rowtide.sources.store import Store, Table

# One record per row key, with the number of stored records merged into it.
COMPACTED = Table("compacted", partition_by=("topic",), order_by=("id",), bucketed=True)

# Columns that an older loader may have derived differently from the current one.
_DERIVED_COLUMNS = ("id", "op", "is_deleted", "source_ts_ms")
# Matches an id in raw message text, even if truncated, double-encoded or of the wrong type.
_ID_REFERENCE_PATTERN = r'"id\\*"\s*:\s*\\*"?(\d{1,18})(?!\d)'


def sort_history(store: Store, history: DataFrame) -> None:
    """Rewrite the history range-partitioned by key, so that a lookup by id reads few files.

    Range boundaries can fall anywhere, so a hot key or duplicates of a record can span files.
    """
    salted = history.withColumn("tie", salt_hash(*POSITION))
    partitioned = salted.repartitionByRange(*ROW_KEY, "_ingestion_time", "tie")
    store.commit(replace={HISTORY: partitioned.drop("tie")})


def compact(store: Store) -> None:
    """Incrementally update the store's compacted table from its history.

    Reads only records committed since the last compaction, regardless of their timestamps. Falls
    back to a full compaction if the history has been rewritten since then.
    """
    new_records = store.read_unsealed(HISTORY)
    if new_records is None:
        store.commit(
            replace={COMPACTED: _compact_history(store.read(HISTORY))}, seal=HISTORY
        )
    else:
        store.commit(
            replace_buckets={COMPACTED: _merge_affected_buckets(store, new_records)},
            seal=HISTORY,
        )


def upsert_compacted(store: Store, records: DataFrame, label: str) -> None:
    """Upsert externally stored records into the compacted table. Idempotent per `label`."""
    if (idempotency_key := f"folded {label}") not in store.marks:
        store.commit(
            replace_buckets={COMPACTED: _merge_affected_buckets(store, records)},
            marks={idempotency_key: True},
        )


def expire(store: Store, history: DataFrame, cutoff_ms: int) -> None:
    """Retain only changes at or after the cutoff, plus each row's last change before it.

    That baseline preserves the current state and time travel to any point since the cutoff.
    """
    changes = deduplicate_deliveries(history)
    is_recent = F.col("source_ts_ms") >= cutoff_ms
    # Baselines are selected using only the key columns, so the payloads are shuffled only once.
    baselines = get_latest_records(changes.filter(~is_recent))
    baselines = baselines.select(*POSITION, F.lit(True).alias("is_baseline"))
    retained = changes.join(baselines, list(POSITION), "left").filter(
        is_recent | F.col("is_baseline")
    )
    store.commit(replace={HISTORY: retained.select(history.columns)})


def erase_deleted(store: Store, history: DataFrame, topic: str) -> DataFrame:
    """Redact the payload in all records of the topic's deleted rows, keeping their versions.

    Quarantined messages that reference a deleted id are also redacted. Returns the topic's records
    as written, with an `erased` flag. If the store already held the history, the payloads are
    physically deleted only once its `unused_folders` are removed.
    """
    deleted = get_latest_for_topic(history, topic).filter(~is_live())
    deleted = materialize(
        deleted.select("id", F.lit(True).alias("erased")), "erased-ids"
    )
    salter = KeySalter.sampled(
        filter_by_topic(history, topic), ["id"], spread_by=RECORD_ORDER
    )

    def flag_erased(records: DataFrame) -> DataFrame:
        return salter.join(records, deleted, "left").fillna({"erased": False})

    payload_cols = ("data", "_raw_message")
    redactions = {
        name: F.when(F.col("erased"), "").otherwise(F.col(name))
        for name in payload_cols
    }
    redacted = (
        flag_erased(filter_by_topic(history, topic))
        .withColumns(redactions)
        .drop("erased")
    )
    other_topics = history.filter(F.col("topic") != topic)
    tables = _build_table_rewrites(store, other_topics.unionByName(redacted))
    if store.has_rows(QUARANTINE):
        tables[QUARANTINE] = _redact_quarantined_messages(
            store.read(QUARANTINE), topic, deleted
        )
    store.commit(replace=tables)
    # Only records with an empty payload can have been erased, so the rest skip the second join.
    written = filter_by_topic(store.read(HISTORY), topic)
    is_blank = F.col("data") == ""
    unredacted = written.filter(~is_blank).withColumn("erased", F.lit(False))
    return unredacted.unionByName(flag_erased(written.filter(is_blank)))


def rebuild_from_raw(
    store: Store, history: DataFrame, version_field: str = CAPTURE_TIME
) -> DataFrame:
    """Reprocess all raw messages with the current rules, keeping positions and ingestion times.

    Records whose message now fails validation are quarantined. Returns the rejected and corrected
    records with their `status`.
    """
    stored = F.struct(*_DERIVED_COLUMNS).alias("stored")
    raw_message = F.col("_raw_message").alias("msg_value")
    messages = history.select(*POSITION, "_ingestion_time", stored, raw_message)
    validated = validate_messages(messages, version_field)
    is_valid = F.col("reason").isNull()
    discrepancies = validated.filter(
        ~is_valid | (F.struct(*_DERIVED_COLUMNS) != F.col("stored"))
    )
    discrepancies = materialize(
        discrepancies.drop("data", "source_db", "source_table"), "rebuilt"
    )
    store.commit(
        replace=_build_table_rewrites(
            store, get_accepted_records(validated, F.col("_ingestion_time"))
        ),
        add={QUARANTINE: filter_new_rejections(store, discrepancies)},
    )
    return discrepancies.select(
        *POSITION,
        "_ingestion_time",
        F.when(is_valid, "corrected").otherwise("rejected").alias("status"),
        *(F.when(is_valid, F.col(name)).alias(name) for name in _DERIVED_COLUMNS),
    )


def backfill(store: Store, messages: DataFrame) -> DataFrame:
    """Load messages that the store has not yet ingested or rejected, and return the new records."""
    validated = materialize(
        validate_messages(filter_new_messages(store, messages)), "backfill"
    )
    commit_messages(store, validated)
    return get_accepted_records(validated).drop("_ingestion_time")


def quarantine(store: Store, messages: DataFrame) -> None:
    """Validate all messages and quarantine the rejected ones, skipping any already quarantined."""
    store.commit(
        add={QUARANTINE: filter_new_rejections(store, validate_messages(messages))}
    )


def _build_table_rewrites(store: Store, history: DataFrame) -> dict[Table, DataFrame]:
    """Return replacement data for the history table and any existing tables derived from it."""
    tables = {HISTORY: history}
    if store.holds(CURRENT):
        tables[CURRENT] = to_current_schema(history)
    if store.holds(COMPACTED):
        tables[COMPACTED] = _compact_history(history)
    return tables


def _redact_quarantined_messages(
    rejected: DataFrame, topic: str, deleted_ids: DataFrame
) -> DataFrame:
    referenced_ids = F.regexp_extract_all(
        "msg_value", F.lit(_ID_REFERENCE_PATTERN)
    ).cast("array<bigint>")
    references = filter_by_topic(rejected, topic).select(
        *POSITION, F.explode(referenced_ids).alias("id")
    )
    matches = (
        salted_join(references, deleted_ids, ["id"], spread_by=POSITION)
        .drop("id")
        .distinct()
    )
    redacted = F.when(F.col("erased"), "").otherwise(F.col("msg_value"))
    return (
        rejected.join(matches, list(POSITION), "left")
        .withColumn("msg_value", redacted)
        .drop("erased")
    )


def _merge_affected_buckets(store: Store, records: DataFrame) -> DataFrame:
    """Return the affected buckets of the compacted table with `records` merged in."""
    existing = (
        store.read_buckets_of(COMPACTED, records) if store.has_rows(COMPACTED) else None
    )
    return _compact_history(records, existing)


def _compact_history(
    history: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Compact to one record per key with one range shuffle, pre-aggregating hot keys first."""
    records = history.withColumn("rows_merged", F.lit(1))
    if hot_keys := find_hot_key_boundaries(history, ROW_KEY):
        is_hot = F.xxhash64(*ROW_KEY).isin(*hot_keys)
        records = records.filter(~is_hot).unionByName(
            _merge_by_key(records.filter(is_hot))
        )
    records = records if existing is None else records.unionByName(existing)
    return _merge_by_key(records.repartitionByRange(*ROW_KEY))


def _merge_by_key(records: DataFrame) -> DataFrame:
    value_struct = F.struct(
        *(name for name in RECORD_SCHEMA.names if name not in ROW_KEY)
    )
    return (
        records.groupBy(*ROW_KEY)
        .agg(
            latest_value(value_struct).alias("record"),
            F.sum("rows_merged").alias("rows_merged"),
        )
        .select(*ROW_KEY, "record.*", "rows_merged")
    )
