"""Helpers for counting change events by operation code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowtide.schemas import CREATE, DELETE, KNOWN_OPS, SNAPSHOT, UPDATE

_OP_BY_COUNT_COLUMN = {
    "creates": CREATE,
    "updates": UPDATE,
    "deletes": DELETE,
    "snapshots": SNAPSHOT,
}
OP_COUNT_COLUMNS = (*_OP_BY_COUNT_COLUMN, "other_ops")


def op_flags() -> dict[str, Column]:
    """Map each name in `OP_COUNT_COLUMNS` to a predicate matching the `op` values it counts."""
    op = F.col("op")
    return {name: op == code for name, code in _OP_BY_COUNT_COLUMN.items()} | {
        "other_ops": ~op.isin(*KNOWN_OPS)
    }
