"""Pushdown filters that let Parquet skip stored rows which cannot match a batch."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_CELLS, _MAX_RANGES = 4096, 128
_COARSENING_BITS = 8


def build_range_filter(batch: DataFrame, column: str) -> Column:
    """Build a predicate of a few ranges covering all values of an integer column in the batch.

    It may match other values too, so follow it with an exact join. On files sorted by the column,
    the number of rows read scales with the batch size rather than the table size.
    """
    for bits in range(0, 64, _COARSENING_BITS):
        buckets = (
            batch.select(F.shiftright(F.col(column).cast("bigint"), bits))
            .dropna()
            .distinct()
        )
        buckets = sorted(bucket for (bucket,) in buckets.take(_MAX_CELLS + 1))
        if len(buckets) <= _MAX_CELLS:
            break
    if not buckets:
        return F.lit(False)
    gaps = [(left, right) for left, right in pairwise(buckets) if right > left + 1]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    bounds = sorted(
        [buckets[0], *(bucket for gap in widest_gaps for bucket in gap), buckets[-1]]
    )
    ranges = (
        f"{column} BETWEEN {first << bits}L AND {(last + 1 << bits) - 1}L"
        for first, last in zip(bounds[::2], bounds[1::2])
    )
    return F.expr(" OR ".join(ranges))
