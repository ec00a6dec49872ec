"""Bulk INSERT, UPDATE, DELETE and MERGE on a typed table, enforcing the source's constraints.

Each statement atomically commits the table, its change messages and its own name. Readers never
see partial results, the messages always match the table, and reruns are idempotent.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.constraints import has_null_required_field, too_long
from rowtide.functions.text import ascii_lower
from rowtide.functions.times import instant
from rowtide.operators.combine import union_by_name
from rowtide.operators.envelopes import (
    get_accepted_records,
    build_change_messages,
    validate_messages,
    build_row_messages,
    to_typed_rows,
    clear_accepted_raw_text,
)
from rowtide.operators.latest import get_max_row_per_key
from rowtide.operators.skew import salted_join
from rowtide.operators.timeline import Timeline, count_before
from rowtide.schemas import CHANGE_ORDER, CREATE, DELETE, INVALID_ID, UPDATE
from rowtide.settings import SourceTable
from rowtide.sources.files import cached, materialize
from rowtide.sources.replica import QUARANTINE, filter_new_rejections
from rowtide.sources.store import Store, Table
from rowtide.sources.topics import Topics, publish_batch

log = logging.getLogger(__name__)

ROWS = Table("rows")
# Change messages from all statements, tagged by the `statement` column.
OUTBOX = Table("outbox")
# The `status` of each row or request processed by the last statement.
OUTCOME = Table("outcome")
# Insert requests rejected for violating a constraint.
REFUSED = Table("refused")


@dataclass(frozen=True)
class EditableTable:
    """A source table persisted in `store`; reads return `initial` until the first statement.

    Each statement returns its row counts by status.
    """

    store: Store
    table: SourceTable
    initial: DataFrame

    def rows(self) -> DataFrame:
        is_stored = self.store.holds(ROWS)
        return (
            self.store.read(ROWS)
            if is_stored
            else self.initial.select(self.table.columns)
        )

    def outcome(self) -> DataFrame:
        return self.store.read(OUTCOME)

    def messages(self, statement: str) -> DataFrame:
        return (
            self.store.read(OUTBOX)
            .filter(F.col("statement") == statement)
            .drop("statement")
        )

    def publish(self, statement: str, topics: Topics) -> None:
        """Publish a statement's change messages to the table's topic."""
        publish_batch(topics, self.messages(statement), f"statement {statement}")

    def insert(
        self, statement: str, requests: DataFrame, request_key: str, time: str
    ) -> dict[str, int]:
        """Insert requests in `time` order, assigning sequential ids after the table's maximum id.

        A request is rejected if a required value is null, a string is too long, or its unique
        value duplicates that of an existing row or an earlier valid request (case-insensitive).
        """
        if statement in self.store.marks:
            return self.store.marks[statement]
        outcome = self._insert_outcome(
            requests.dropDuplicates([request_key]), request_key, time
        )
        outcome = materialize(outcome, "insert")
        is_inserted = F.col("status") == "inserted"
        timestamps = {
            field.name: F.col(time) for field in self.table.fields if field.is_time
        }
        inserted = outcome.filter(is_inserted).withColumns(timestamps)
        rows = inserted.select(self.table.columns)
        additions = {
            ROWS: rows if self.store.holds(ROWS) else self.rows().unionByName(rows),
            REFUSED: outcome.filter(~is_inserted).drop(self.table.key),
            OUTBOX: build_row_messages(
                inserted, self.table, CREATE, F.unix_millis(time)
            ),
        }
        return self._commit(statement, outcome, additions, {})

    def update(
        self,
        statement: str,
        condition: Column,
        assignments: Mapping[str, Column],
        ts_ms: int,
    ) -> dict[str, int]:
        """Apply `assignments` to the rows matching `condition` and set their `updated_at`.

        A row is rejected and left unchanged if a required value would be null, a string would be
        too long, or its new unique value already exists or is also assigned to another row.
        """
        if invalid_columns := assignments.keys() - (
            set(self.table.columns) - {self.table.key}
        ):
            raise ValueError(
                f"cannot assign to a key or to unknown columns: {sorted(invalid_columns)}"
            )
        if statement in self.store.marks:
            return self.store.marks[statement]
        outcome = materialize(
            self._update_outcome(condition, assignments, ts_ms), "update"
        )
        is_updated = F.col("status") == "updated"
        row = F.when(is_updated, F.col("after")).otherwise(F.col("before")).alias("row")
        rows = _exclude_matching(self.rows(), condition).unionByName(
            outcome.select(row).select("row.*")
        )
        changes = outcome.filter(is_updated).withColumns(
            {"op": F.lit(UPDATE), "ts_ms": F.lit(ts_ms)}
        )
        messages = build_change_messages(changes, self.table)
        return self._commit(statement, outcome, {OUTBOX: messages}, {ROWS: rows})

    def delete(self, statement: str, condition: Column, ts_ms: int) -> dict[str, int]:
        """Delete the rows matching `condition`."""
        if statement in self.store.marks:
            return self.store.marks[statement]
        outcome = self.rows().filter(condition).withColumn("status", F.lit("deleted"))
        messages = build_row_messages(outcome, self.table, DELETE, ts_ms)
        remaining = _exclude_matching(self.rows(), condition)
        return self._commit(statement, outcome, {OUTBOX: messages}, {ROWS: remaining})

    def merge(
        self, statement: str, messages: DataFrame, since_ms: int
    ) -> dict[str, int]:
        """Apply the latest change per key among messages with a version at or after `since_ms`.

        The messages come from the table's own topic, so no new ones are emitted. Rejected messages
        are written to the store's quarantine table.
        """
        if statement in self.store.marks:
            return self.store.marks[statement]
        with cached(clear_accepted_raw_text(validate_messages(messages))) as validated:
            outcome = materialize(
                self._merge_outcome(get_accepted_records(validated), since_ms), "merge"
            )
            upserts = outcome.filter(F.col("status").isin("inserted", "updated"))
            unchanged = self.rows().join(outcome, self.table.key, "left_anti")
            merged = upserts.select(self.table.columns).unionByName(unchanged)
            quarantined = {QUARANTINE: filter_new_rejections(self.store, validated)}
            return self._commit(statement, outcome, quarantined, {ROWS: merged})

    def _commit(
        self,
        statement: str,
        outcome: DataFrame,
        add: dict[Table, DataFrame],
        replace: dict[Table, DataFrame],
    ) -> dict[str, int]:
        counts = dict(sorted(outcome.groupBy("status").count().collect()))
        if OUTBOX in add:
            add[OUTBOX] = add[OUTBOX].withColumn("statement", F.lit(statement))
        self.store.commit(add, {**replace, OUTCOME: outcome}, marks={statement: counts})
        log.info("%s on %s: %s", statement, self.table.name, counts)
        return counts

    def _unique_column(self) -> str | None:
        names = [field.name for field in self.table.content if field.unique]
        if len(names) > 1:
            raise ValueError(f"statements enforce one unique column, not {names}")
        return names[0] if names else None

    def _merge_outcome(self, records: DataFrame, since_ms: int) -> DataFrame:
        """Return the latest version of each changed row with its merge `status`."""
        is_eligible = (F.col("id") != INVALID_ID) & (F.col("source_ts_ms") >= since_ms)
        latest = get_max_row_per_key(records.filter(is_eligible), ["id"], CHANGE_ORDER)
        key, exists = self.table.key, F.col("exists")
        status = (
            F.when(F.col("op") == DELETE, F.when(exists, "deleted").otherwise("absent"))
            .when(exists, "updated")
            .otherwise("inserted")
        )
        return (
            to_typed_rows(latest, self.table, also=["op"])
            .join(self.rows().select(key, F.lit(True).alias("exists")), key, "left")
            .select(*self.table.columns, status.alias("status"))
        )

    def _update_outcome(
        self, condition: Column, assignments: Mapping[str, Column], ts_ms: int
    ) -> DataFrame:
        """Return each target row's key, `status`, `before` image and proposed `after` image."""
        key = self.table.key
        fields = self.table.fields
        after = F.col("after")
        values = {"updated_at": instant(ts_ms), **assignments}
        assigned = (
            values.get(f.name, F.col(f.name)).cast(f.type).alias(f.name) for f in fields
        )
        images = F.struct(*self.table.columns).alias("before"), F.struct(
            *assigned
        ).alias("after")
        targets = self._with_taken(
            self.rows().filter(condition).select(key, *images), assignments
        )
        changed = [field for field in fields if field.name in assignments]
        is_rejected = (
            has_null_required_field(after, changed)
            | too_long(after, changed)
            | F.col("taken")
        )
        status = F.when(is_rejected, "refused").otherwise("updated")
        return targets.select(key, status.alias("status"), "before", after)

    def _with_taken(
        self, targets: DataFrame, assignments: Mapping[str, Column]
    ) -> DataFrame:
        """Flag as `taken` any changed unique value that matches another row's old or new value."""
        unique_column = self._unique_column()
        if unique_column not in assignments:
            return targets.withColumn("taken", F.lit(False))
        old, new = (
            ascii_lower(F.col(image)[unique_column]) for image in ("before", "after")
        )
        existing = self.rows().select(
            ascii_lower(unique_column).alias("claim"),
            ascii_lower(unique_column).alias("origin"),
        )
        proposed = targets.withColumns({"claim": new, "origin": old})
        conflicts = (
            existing.unionByName(proposed.select(existing.columns))
            .groupBy("claim")
            .agg((F.min("origin") != F.max("origin")).alias("contested"))
            .filter("contested")
        )
        joined = salted_join(proposed, conflicts, ["claim"], [self.table.key], "left")
        return joined.withColumn("taken", F.col("contested") & (new != old))

    def _insert_outcome(
        self, requests: DataFrame, request_key: str, time: str
    ) -> DataFrame:
        """Add each request's `status` and, if it is inserted, its generated key."""
        key = self.table.key
        unique_column = self._unique_column()
        request = F.struct("*")
        violation = F.when(
            has_null_required_field(request, self.table.content), "missing_value"
        )
        violation = violation.when(too_long(request, self.table.content), "too_long")
        validated = requests.withColumn("status", violation)
        valid = validated.filter(F.col("status").isNull()).withColumn(
            "is_request", F.lit(True)
        )
        accepted = valid
        if unique_column:
            # Deduplicate on the unique column; existing rows take precedence over requests.
            accepted = (
                union_by_name(
                    [
                        valid,
                        self.rows().select(
                            unique_column, F.lit(False).alias("is_request")
                        ),
                    ]
                )
                .groupBy(
                    ascii_lower(unique_column),
                    F.when(F.isnull(unique_column), F.col(request_key)),
                )
                .agg(F.min(F.struct("is_request", time, request_key)).alias("first"))
                .select("first.*")
                .filter("is_request")
            )
        timeline = Timeline(valid, ["is_request"], [F.unix_micros(time), request_key])
        max_id = self.rows().agg(F.zeroifnull(F.max(key))).first()[0]
        new_ids = timeline.scan(accepted, ahead=count_before()).select(
            request_key, (F.col("ahead") + max_id + 1).alias(key)
        )
        status = F.when(F.col(key).isNotNull(), "inserted").otherwise(
            f"duplicate_{unique_column}"
        )
        with_ids = validated.join(new_ids, request_key, "left")
        return with_ids.withColumn("status", F.coalesce("status", status))


def _exclude_matching(rows: DataFrame, condition: Column) -> DataFrame:
    """Return the rows for which `condition` is false or null."""
    return rows.filter(~condition.eqNullSafe(True))
