"""Bottom-k sketches of word shingles, implemented with built-in column expressions.

A sketch is the sorted array of a text's k smallest distinct shingle hashes. It is a uniform sample
coordinated across texts, so sketches merge losslessly and estimate the overlap between two texts
(Broder, 1997; Beyer et al., 2007). Estimates have an error of about 1 / sqrt(k) and are exact for
fewer than k shingles.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.frames import text_or_empty

# Up to this rank, Spark applies a window group limit in each task before the shuffle.
_MAX_K = 1000


@dataclass(frozen=True)
class BottomK:
    """Bottom-k sketch settings. Only sketches with the same settings can be merged or compared."""

    k: int = 128
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 2 <= self.k <= _MAX_K or self.shingle_words < 1:
            raise ValueError(
                f"k must be from 2 to {_MAX_K}, and a shingle needs a word"
            )

    def sketch(self, text: Column | str) -> Column:
        """Compute the sketch of a full text of any length, lowercased and split on whitespace.

        A text shorter than `shingle_words` forms a single shingle. Null texts and texts without
        words produce an empty sketch.
        """

        def hash_shingles(words: Column) -> Column:
            starts = F.sequence(
                F.lit(0), F.greatest(F.size(words) - self.shingle_words, F.lit(0))
            )
            offsets = range(self.shingle_words)
            hashes = F.transform(
                starts,
                lambda start: F.xxhash64(*(F.get(words, start + i) for i in offsets)),
            )
            return F.when(F.size(words) > 0, hashes).otherwise(F.array())

        tokens = F.array_remove(F.split(F.lower(text_or_empty(text)), r"\s+"), "")
        return self._smallest(F.flatten(F.transform(F.array(tokens), hash_shingles)))

    def add_sketches(self, docs_df: DataFrame, text: str = "text") -> DataFrame:
        """Add or replace the `sketch` column, preserving duplicate rows."""
        return docs_df.withColumn("sketch", self.sketch(text))

    def merge(self, *sketches: Column) -> Column:
        """Merge sketches into the exact sketch of the union of their shingles, ignoring nulls.

        To reproduce the sketch of a chunked text, adjacent chunks must overlap by
        `shingle_words - 1` words.
        """
        return self._smallest(
            F.concat(*(F.coalesce(sketch, F.array()) for sketch in sketches))
        )

    def merge_groups(
        self, df: DataFrame, keys: Sequence[str], sketch: str = "sketch"
    ) -> DataFrame:
        """Merge the sketches in each group. Null keys form a group; empty input returns no rows.

        Each task emits at most k hashes per group, so groups can be arbitrarily large.
        """
        hashes_df = df.select(
            F.struct(*keys).alias("key"), F.explode_outer(sketch).alias("hash")
        )
        rank = F.row_number().over(
            Window.partitionBy("key").orderBy(F.asc_nulls_last("hash"))
        )
        return (
            hashes_df.distinct()
            .withColumn("rank", rank)
            .filter(F.col("rank") <= self.k)
            .groupBy("key")
            .agg(F.sort_array(F.collect_list("hash")).alias("merged"))
            .select("key.*", F.col("merged").alias(sketch))
        )

    def distinct_count(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles from the k-th smallest hash."""
        hash_span = (
            F.get(sketch, self.k - 1).cast("decimal(20)") + 2**62 + 2**62 + 1
        ).cast("double")
        return F.coalesce(
            (self.k - 1) * 2.0**64 / hash_span, F.array_size(sketch).cast("double")
        )

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two texts' shingle sets; 1 if both are empty."""
        return self._shared_part(left, right, F.array_union)

    def containment(self, inner: Column, outer: Column) -> Column:
        """Estimate the fraction of `inner`'s shingles that occur in `outer`; 1 if `inner` is empty.

        Returns null if `outer` is so much longer that its sketch's hash range covers none of them.
        """
        return self._shared_part(inner, outer, lambda left, _: left)

    def _shared_part(
        self,
        left: Column,
        right: Column,
        get_base_set: Callable[[Column, Column], Column],
    ) -> Column:
        """Estimate the intersection as a fraction of the base set.

        Only hashes up to the smaller k-th hash count, as both sketches are complete in that range.
        """
        cutoff = F.least(F.get(left, self.k - 1), F.get(right, self.k - 1))
        base_set = get_base_set(left, right)
        sorted_hashes = F.sort_array(F.array_union(base_set, F.array(cutoff)))
        num_in_range = F.array_position(sorted_hashes, cutoff) - (
            ~F.array_contains(base_set, cutoff)
        ).cast("int")
        sample_size = F.coalesce(num_in_range, F.array_size(base_set))
        num_shared = F.array_size(F.array_intersect(left, right))
        return F.when(F.array_size(base_set) == 0, 1.0).otherwise(
            F.try_divide(num_shared, sample_size)
        )

    def _smallest(self, hashes: Column) -> Column:
        return F.slice(F.sort_array(F.array_distinct(hashes)), 1, self.k)


def to_hex(sketch: Column) -> Column:
    """Format a sketch as a string with 16 hexadecimal digits per hash."""
    return F.lower(
        F.array_join(F.transform(sketch, lambda x: F.lpad(F.hex(x), 16, "0")), "")
    )
