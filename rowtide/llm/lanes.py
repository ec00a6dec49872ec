"""Bucket 64-bit fingerprints so that any two within a Hamming radius share at least one bucket.

Given radius + 1 disjoint bit masks, two fingerprints that differ in at most radius bits are equal
under at least one mask. A bucket can therefore be split into one bucket per mask and masked value
without losing any pair. Buckets are split repeatedly while the comparisons saved outweigh the cost.

Masks use the highest-variance bits within the bucket. A few arbitrary bits are enough to separate
unrelated texts, but a cluster of near-duplicates agrees on most bits and only splits on the rest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators.combine import union_by_name
from rowtide.operators.skew import salted_join
from rowtide.sources.files import materialize, materialize_counted

# Approximate number of fingerprints sampled from a bucket of `bucket_size`.
_SAMPLES_PER_BUCKET = 128
# A fine split shuffles no more data than a coarse one, so target this fraction of `bucket_size`.
# Smaller buckets would produce tiles too small to compare efficiently.
_SPLIT_TARGET_RATIO = 1 / 4


def assign_buckets(
    fingerprints_df: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Return a row for each distinct `fingerprint` and each bucket (`lane`) it is assigned to.

    Buckets within a small multiple of `bucket_size` are not split. Masks are chosen from a sample,
    which affects performance but never causes a pair within the radius to be missed.
    """
    bucket, mask = F.col("lane"), F.col("mask")
    child_bucket = F.xxhash64(bucket, mask, F.col("fingerprint").bitwiseAND(mask))
    finalized_dfs = []
    pending_df = fingerprints_df.select(
        "fingerprint", F.lit(0).cast("long").alias("lane")
    )
    while pending_df.count() > radius * bucket_size:
        splits_df, num_splits = materialize_counted(
            _plan_bucket_splits(pending_df, radius, bucket_size), "lane-splits"
        )
        if not num_splits:
            break
        bucketed_df = materialize(
            salted_join(pending_df, splits_df, ["lane"], ["fingerprint"], "left")
            .withColumn("mask", F.explode_outer("masks"))
            .select(
                "fingerprint",
                child_bucket.alias("lane"),
                mask.isNull().alias("settled"),
            ),
            "lanes",
        )
        finalized_dfs.append(bucketed_df.filter("settled"))
        pending_df = bucketed_df.filter("not settled")
    return union_by_name([*finalized_dfs, pending_df]).select("fingerprint", "lane")


def choose_masks(
    bit_frequencies: np.ndarray, radius: int, wanted: float
) -> list[int] | None:
    """Choose masks that split a bucket to well below the `wanted` fraction of its size.

    `bit_frequencies` gives the fraction of the bucket's fingerprints that have each bit set. The
    best remaining bit is greedily assigned to the mask with the highest collision probability.

    Returns None if the split is not worth its cost. Assigning a fingerprint to one more bucket is
    assumed to cost as much as comparing it against a bucket of the target size.
    """
    bit_match_probs = bit_frequencies**2 + (1 - bit_frequencies) ** 2
    masks = np.zeros(radius + 1, np.int64)
    collision_probs = np.ones(radius + 1)
    for bit in np.argsort(bit_match_probs, kind="stable"):
        least_selective = collision_probs.argmax()
        if (
            collision_probs[least_selective] <= _SPLIT_TARGET_RATIO * wanted
            or bit_match_probs[bit] == 1
        ):
            break
        masks[least_selective] |= 1 << bit
        collision_probs[least_selective] *= bit_match_probs[bit]
    return masks.tolist() if collision_probs.sum() + radius * wanted < 1 else None


def _plan_bucket_splits(
    bucketed_df: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Return the `masks` for each bucket (`lane`) that is worth splitting."""
    sample_interval = max(bucket_size // _SAMPLES_PER_BUCKET, 1)

    @F.arrow_udf("array<long>")
    def compute_masks(counts: pa.Array, bit_counts: pa.Array) -> pa.Array:
        bucket_stats = zip(
            counts.to_numpy(), bit_counts.flatten().to_numpy().reshape(-1, 64)
        )
        masks = [
            choose_masks(ones / n, radius, bucket_size / (n * sample_interval))
            for n, ones in bucket_stats
        ]
        return pa.array(masks, pa.list_(pa.int64()))

    bit_sums = F.array(
        *(F.expr(f"sum(getbit(fingerprint, {bit}))") for bit in range(64))
    )
    return (
        bucketed_df.filter(
            F.pmod(F.hash("fingerprint", "lane"), F.lit(sample_interval)) == 0
        )
        .groupBy("lane")
        .agg(F.count("*").alias("count"), bit_sums.alias("per_bit"))
        .filter(F.col("count") * sample_interval > radius * bucket_size)
        .select("lane", compute_masks("count", "per_bit").alias("masks"))
        .filter(F.col("masks").isNotNull())
    )
