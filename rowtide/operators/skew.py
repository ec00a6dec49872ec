"""Detect hot keys that are too large for one task, and salt them to avoid skewed joins."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Session config key for the minimum number of rows per segment of a hot key.
MIN_SEGMENT_ROWS_CONF = "spark.rowtide.minPieceRows"
_DEFAULT_MIN_SEGMENT_ROWS = 25_000

_SEGMENTS_PER_PARTITION = 4
_MAX_SEGMENTS = 8192
_SAMPLES_PER_SEGMENT = 32


def find_hot_key_boundaries(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column] = (),
    work_per_row: int = 1,
) -> dict[int, list[list[int]]]:
    """Map the hash of each hot key to the `order` values that split its rows into even segments.

    A segment is a fraction of an average shuffle partition. Boundaries come from a sample of at
    most about 250,000 rows, regardless of input size. They only affect partitioning, so a poor
    sample slows the job but never changes its result. A higher `work_per_row` lowers the minimum
    segment size.
    """
    conf = df.sparkSession.conf
    total_rows = df.count()
    num_segments = (
        int(conf.get("spark.sql.shuffle.partitions")) * _SEGMENTS_PER_PARTITION
    )
    rows_per_segment = max(
        math.ceil(
            int(conf.get(MIN_SEGMENT_ROWS_CONF, str(_DEFAULT_MIN_SEGMENT_ROWS)))
            / work_per_row
        ),
        total_rows // min(num_segments, _MAX_SEGMENTS),
    )
    if total_rows <= 2 * rows_per_segment:
        return {}
    step = min(_SAMPLES_PER_SEGMENT, rows_per_segment)
    samples = defaultdict(list)
    sample_df = df.sample(step / rows_per_segment, seed=0).select(
        F.xxhash64(*keys), *order
    )
    for key, *sort_key in sample_df.collect():
        samples[key].append(sort_key)
    return {
        key: sorted(vals)[step::step]
        for key, vals in samples.items()
        if len(vals) > 2 * step
    }


def get_segment_index(boundaries: Sequence[Sequence[int]], sort_key: Column) -> Column:
    """Count the sorted `boundaries` at or before `sort_key`, an integer array, by binary search."""
    bounds = F.from_json(F.lit(json.dumps(boundaries)), "array<array<bigint>>")
    steps = F.array(
        *(F.lit(2**bit) for bit in reversed(range(len(boundaries).bit_length() or 1)))
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds, index + step - 1) <= sort_key, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that has too few splits to keep the cores busy.

    Intended for jobs that parse every row of a single file or partition; large inputs are unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() <= cores else df


def salt_hash(*columns: str) -> Column:
    """Hash `columns` with the partition id, to separate identical rows from different partitions.

    Unlike a random salt, the value is stable across task retries.
    """
    return F.hash(*columns, F.spark_partition_id())


@dataclass(frozen=True)
class KeySalter:
    """Salts the `hot` keys from `find_hot_key_boundaries` to join a lookup with few rows per key.

    A hot key's rows are salted with a hash of the `spread_by` columns, and its lookup rows are
    replicated once per salt value. Other keys are not split. For joins with high fan-out, raise
    `work_per_row`: smaller keys are then salted too, and Spark cannot coalesce the partitions.
    """

    keys: Sequence[str]
    spread_by: Sequence[str]
    hot: Mapping[int, Sequence]
    work_per_row: int = 1

    @classmethod
    def sampled(
        cls,
        like: DataFrame,
        keys: Sequence[str],
        spread_by: Sequence[str],
        work_per_row: int = 1,
    ) -> KeySalter:
        """Create a salter for the hot keys found by sampling `like`."""
        return cls(
            keys,
            spread_by,
            find_hot_key_boundaries(like, keys, (), work_per_row),
            work_per_row,
        )

    def join(self, df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join `df` to `lookup`, salting hot keys. `how` is inner, left, left_semi or left_anti."""
        if not self.hot:
            return df.join(lookup, list(self.keys), how)
        key_hash = F.xxhash64(
            *(F.col(key).cast(df.schema[key].dataType) for key in self.keys)
        )
        max_segments = max(map(len, self.hot.values())) + 1
        num_salts = F.when(key_hash.isin(*self.hot), max_segments).otherwise(1)
        salted = df.withColumn("_salt", F.pmod(salt_hash(*self.spread_by), num_salts))
        replicated = lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        if self.work_per_row > 1:
            num_partitions = int(
                df.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            salted = salted.repartition(num_partitions, *self.keys, "_salt").hint(
                "merge"
            )
        return salted.join(replicated, [*self.keys, "_salt"], how).drop("_salt")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Run one `KeySalter` join; pass `like` to sample a cheaper input with the same hot keys."""
    return KeySalter.sampled(df if like is None else like, keys, spread_by).join(
        df, lookup, how
    )
