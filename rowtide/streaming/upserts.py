"""Streaming upserts that keep the latest record per key, bootstrapped from existing records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rowtide.operators.envelopes import (
    get_accepted_records,
    validate_messages,
    clear_accepted_raw_text,
)
from rowtide.operators.skew import ensure_min_parallelism
from rowtide.sources.files import cached
from rowtide.sources.replica import (
    CURRENT,
    QUARANTINE,
    to_current_schema,
    filter_new_rejections,
)
from rowtide.sources.store import Store
from rowtide.streaming.runner import CommitMetadata, start_exactly_once_commits


def start_upserts(
    store: Store,
    initial_df: DataFrame,
    messages: DataFrame,
    interval_seconds: int | None = None,
) -> StreamingQuery:
    """Upsert a message stream into the store's current table, keeping the latest version per key.

    The table is bootstrapped from `initial_df` if it does not exist. Each batch writes only its
    own latest records, so its cost is independent of the table size.
    """
    if not store.holds(CURRENT):
        store.commit(add={CURRENT: to_current_schema(initial_df, from_topic=False)})
    return start_exactly_once_commits(messages, store.path, _upsert, interval_seconds)


def _upsert(store: Store, batch: DataFrame, marks: CommitMetadata) -> None:
    with cached(
        clear_accepted_raw_text(validate_messages(ensure_min_parallelism(batch)))
    ) as validated_df:
        additions = {
            CURRENT: to_current_schema(get_accepted_records(validated_df)),
            QUARANTINE: filter_new_rejections(store, validated_df),
        }
        store.commit(add=additions, marks=marks)
