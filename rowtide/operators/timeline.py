"""Ordered per-key window computations that stay parallel under key skew.

A standard window sorts all rows of a key in one task. A `Timeline` splits each hot key into
consecutive segments, evaluates the window within each segment, and carries values across segment
boundaries using a one-row summary of each segment. All other keys use a standard window.

    timeline = Timeline(history, keys=("topic", "id"), order=("source_ts_ms", "msg_offset"))
    timeline.scan(changes, earlier=count_before(), previous_op=last_before(F.col("op")))
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rowtide.operators.skew import KeySalter, find_hot_key_boundaries, get_segment_index
from rowtide.sources.files import materialize

Scan = Callable[..., DataFrame]


@dataclass(frozen=True, eq=False)
class WindowMeasure:
    """A window computation that can be evaluated per segment and then merged.

    `summarize` aggregates a segment from its values and sort keys. The same `over` function is
    applied both within each segment and across the summaries; `combine` merges the two results.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column] = F.coalesce


def sum_before(value: Column) -> WindowMeasure:
    """Sum `value` over the key's preceding rows; the first row gets 0."""
    return WindowMeasure(
        value,
        over=lambda values, window: F.coalesce(
            F.sum(values).over(_preceding_rows_window(window)), F.lit(0)
        ),
        summarize=lambda values, _: F.sum(values),
        combine=lambda within, across: within + F.coalesce(across, F.lit(0)),
    )


def count_before(condition: Column | None = None) -> WindowMeasure:
    """Count the key's preceding rows, optionally only those matching `condition`."""
    return sum_before(F.lit(True if condition is None else condition).cast("bigint"))


def sum_of_all(value: Column) -> WindowMeasure:
    """Sum `value` over all rows of the key."""
    return WindowMeasure(
        value,
        over=lambda values, window: F.sum(values).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
        summarize=lambda values, _: F.sum(values),
        combine=lambda within, across: F.coalesce(across, within),
    )


def max_before(value: Column) -> WindowMeasure:
    """Get the maximum value among the key's preceding rows."""
    return WindowMeasure(
        value,
        over=lambda values, window: F.max(values).over(_preceding_rows_window(window)),
        summarize=lambda values, _: F.max(values),
        combine=F.greatest,
    )


def last_before(value: Column) -> WindowMeasure:
    """Get the last non-null value among the key's preceding rows."""
    return WindowMeasure(
        value,
        over=lambda values, window: F.last(values, ignorenulls=True).over(
            _preceding_rows_window(window)
        ),
        summarize=lambda values, sort_key: F.max_by(
            values, F.when(values.isNotNull(), sort_key)
        ),
    )


def next_value(value: Column) -> WindowMeasure:
    """Get the value from the key's next row. Nullable values must be wrapped in a struct."""
    return WindowMeasure(
        value,
        over=lambda values, window: F.lead(values).over(window),
        summarize=F.min_by,
    )


class Timeline:
    """A per-key row ordering, with segment boundaries for the hot keys.

    `like` is sampled once to find the boundaries. They never affect results, so `like` can be a
    cheaper proxy for the data scanned later, such as the table before deduplication. Keys and
    `order` values must be non-null, and `order` values must be integers.
    """

    def __init__(
        self, like: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> None:
        self.keys = list(keys)
        self._order = [
            F.col(value) if isinstance(value, str) else value for value in order
        ]
        self._cuts = find_hot_key_boundaries(like, self.keys, self._order)

    def scan(self, df: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column per measure."""
        return self.apply(df, lambda subset, scan: scan(subset, **measures))

    def apply(
        self, df: DataFrame, func: Callable[[DataFrame, Scan], DataFrame]
    ) -> DataFrame:
        """Apply a per-key transformation, passing it a `scan`-like function to call as needed.

        `func` must process keys independently. It runs once for regular keys, whose scans share one
        shuffle, and once for hot keys, the only ones whose rows are materialized. Spark pushes the
        hot-key filter down through all steps that use the same keys.
        """

        def plain_scan(subset: DataFrame, **measures: WindowMeasure) -> DataFrame:
            return self._windowed(subset, self.keys, measures)

        if not self._cuts:
            return func(df, plain_scan)
        is_hot = F.xxhash64(*self.keys).isin(*self._cuts)
        return func(df.filter(~is_hot), plain_scan).unionByName(
            func(df.filter(is_hot), self._segmented)
        )

    def spread(self, spread_by: Sequence[str]) -> KeySalter:
        """Return a `KeySalter` for joining on the same keys without resampling."""
        return KeySalter(self.keys, spread_by, self._cuts)

    def _segmented(self, df: DataFrame, **measures: WindowMeasure) -> DataFrame:
        segment_keys = [*self.keys, "_segment"]
        segmented = materialize(df.withColumn("_segment", self._segment()), "segments")
        windowed = self._windowed(segmented, segment_keys, measures)
        joined = windowed.join(
            self._from_other_segments(segmented, measures), segment_keys
        )
        return joined.select(
            *df.columns,
            *(
                measure.combine(F.col(name), F.col(f"_outside_{name}")).alias(name)
                for name, measure in measures.items()
            ),
        )

    def _windowed(
        self, df: DataFrame, keys: list[str], measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*self._order)
        columns = (m.over(m.value, window).alias(name) for name, m in measures.items())
        return df.select("*", *columns)

    def _from_other_segments(
        self, df: DataFrame, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        summaries = df.groupBy(*self.keys, "_segment").agg(
            *(m.summarize(m.value, self._place()).alias(n) for n, m in measures.items())
        )
        window = Window.partitionBy(*self.keys).orderBy("_segment")
        columns = (
            m.over(F.col(n), window).alias(f"_outside_{n}") for n, m in measures.items()
        )
        return summaries.select(*self.keys, "_segment", *columns)

    def _segment(self) -> Column:
        boundaries = sorted(
            [key, *bound] for key, bounds in self._cuts.items() for bound in bounds
        )
        return get_segment_index(boundaries, self._place(F.xxhash64(*self.keys)))

    def _place(self, *prefix: Column) -> Column:
        return F.array(*prefix, *(value.cast("bigint") for value in self._order))


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
