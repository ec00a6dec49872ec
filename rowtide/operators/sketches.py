"""Frequent item estimation in bounded memory, using the Misra-Gries sketch."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.sources.files import materialize


def estimate_frequent_items(
    df: DataFrame, group: str, item: str, counters: int
) -> DataFrame:
    """Estimate the count of each `item` per `group`; both must be non-null string columns.

    Each task keeps at most `counters` items per group, and the task summaries are then summed.
    `estimate` never overcounts, and undercounts by at most `group_rows` / (`counters` + 1),
    regardless of row order or partitioning; an omitted item has an estimate of 0. Spark's built-in
    `freqItems` returns no counts, and `approx_top_k` offers no such error bound.
    """

    # Nested so that it is pickled by value and executors don't need this package installed.
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summaries: dict[str, tuple[pd.Series, int]] = {}
        for batch in batches:
            for key, items in batch.groupby(group)[item]:
                counts, total = summaries.get(key, (None, 0))
                counts = pd.concat([counts, items.value_counts()])
                counts = counts.groupby(level=0, sort=False).sum()
                if len(counts) > counters:
                    counts -= counts.nlargest(counters + 1).iloc[-1]
                summaries[key] = counts[counts > 0], total + len(items)
        for key, (counts, total) in summaries.items():
            yield pd.DataFrame(
                {group: key, item: [*counts.index, None], "count": [*counts, total]}
            )

    schema = f"{group} string, {item} string, count bigint"
    summaries = df.select(group, item).mapInPandas(summarize, schema)
    sums = materialize(
        summaries.groupBy(group, item).agg(F.sum("count").alias("sum")), "frequent"
    )
    totals = sums.where(F.isnull(item)).select(group, F.col("sum").alias("group_rows"))
    return sums.dropna().withColumnRenamed("sum", "estimate").join(totals, group)
