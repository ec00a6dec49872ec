from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rowtide.llm.lanes import choose_masks, assign_buckets
from tests.building import collect_rows


def make_skewed_fingerprints(num_clustered: int, num_uniform: int) -> np.ndarray:
    """Generate distinct fingerprints, including a cluster that varies only in the top 20 bits."""
    rng = np.random.default_rng(0)
    clustered = rng.integers(0, 2**20, num_clustered) << 44 | 0x5A5A5A5A5A5
    return np.unique(
        np.append(clustered, rng.integers(-(2**63), 2**63 - 1, num_uniform))
    )


def collect_lanes(
    spark, fingerprints: np.ndarray, radius: int, lane_size: int
) -> list[list[int]]:
    df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    buckets = defaultdict(list)
    for fingerprint, bucket_id in collect_rows(assign_buckets(df, radius, lane_size)):
        buckets[bucket_id].append(fingerprint)
    return list(buckets.values())


def pairs_within_radius(fingerprints: np.ndarray, radius: int) -> set[tuple[int, int]]:
    distances = np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
    return set(map(tuple, fingerprints[np.argwhere(distances <= radius)].tolist()))


@pytest.mark.parametrize("radius", [0, 3])
def test_splits_skewed_bucket_without_losing_pairs_within_radius(spark, radius):
    fingerprints = make_skewed_fingerprints(1500, 3000)
    buckets = collect_lanes(spark, fingerprints, radius, lane_size=16)
    colocated_pairs = set().union(
        *(pairs_within_radius(np.array(bucket), radius) for bucket in buckets)
    )
    assert colocated_pairs == pairs_within_radius(fingerprints, radius)
    assert max(map(len, buckets)) < 200


def test_small_input_stays_in_one_bucket(spark):
    fingerprints = make_skewed_fingerprints(20, 20)
    assert collect_lanes(spark, fingerprints, 3, lane_size=16) == [
        fingerprints.tolist()
    ]


def test_masks_are_disjoint_and_use_only_varying_bits():
    masks = choose_masks(np.array([0.0, 1.0] * 24 + [0.5] * 16), radius=3, wanted=1e-6)
    assert all(left & right == 0 for left, right in combinations(masks, 2))
    assert len(masks) == 4 and sum(masks) == -(2**48)


def test_single_split_shrinks_buckets_well_below_split_threshold():
    masks = choose_masks(np.full(64, 0.5), radius=3, wanted=2**-7)
    assert [mask.bit_count() for mask in masks] == [9] * 4


@pytest.mark.parametrize(("varying_bits", "wanted"), [(8, 1e-6), (64, 0.25)])
def test_skips_split_that_does_not_reduce_cost(varying_bits, wanted):
    bit_frequencies = np.where(np.arange(64) < varying_bits, 0.5, 0.0)
    assert choose_masks(bit_frequencies, radius=3, wanted=wanted) is None
