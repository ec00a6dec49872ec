"""Balanced, stable shard assignment using consistent hashing.

Uses a Maglev lookup table (Eisenbud et al., 2016), filled from per-shard slot permutations. The
table size is independent of the data size, so it is broadcast and each row is assigned with one
hash and one lookup, without a shuffle. Adding or removing a shard moves little more than that
shard's share of the rows.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Iterator, Sequence
from itertools import count, cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.frames import prefix_columns, restore_columns

DEFAULT_SLOTS = 65_537
MAX_SLOTS = 2**22


def make_shard_names(num_shards: int) -> list[str]:
    return [f"shard-{index:05d}" for index in range(num_shards)]


def build_lookup_table(shards: Sequence[str], slots: int = DEFAULT_SLOTS) -> list[str]:
    """Build the slot-to-shard table, assigning shards their next preferred free slot round-robin.

    Slot counts differ by at most one, so 100 slots per shard keeps the imbalance within 1%. The
    table depends on the set of shard names, not on their order.
    """
    names = sorted(set(shards))
    if not names or len(names) != len(shards):
        raise ValueError("give at least one shard, and no name twice")
    if not len(names) <= slots <= MAX_SLOTS or not _is_prime(slots):
        raise ValueError(
            f"slots must be a prime from the number of shards to {MAX_SLOTS}"
        )
    slot_to_shard: dict[int, str] = {}
    round_robin = cycle([(name, _iter_slot_permutation(name, slots)) for name in names])
    for name, preferences in islice(round_robin, slots):
        slot_to_shard[
            next(slot for slot in preferences if slot not in slot_to_shard)
        ] = name
    return [slot_to_shard[slot] for slot in range(slots)]


def assign_shards(
    df: DataFrame,
    shards: Sequence[str],
    key: str = "doc_id",
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add `slot` and `shard` columns, replacing any existing columns with those names.

    Keys are cast to string before hashing, so their type does not matter. Rows with equal keys,
    including null keys, go to the same shard. All rows are preserved, including duplicates, and
    empty input returns an empty DataFrame.
    """
    slot = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(slots)).cast("int")
    lookup = _lookup_table_to_df(df.sparkSession, build_lookup_table(shards, slots))
    return restore_columns(
        prefix_columns(df, slot=slot).join(F.broadcast(lookup), "slot"), "slot", "shard"
    )


def write_shards(
    df: DataFrame,
    path: str,
    shards: Sequence[str],
    key: str = "doc_id",
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Write the output of `assign_shards` to a new `path`, partitioned by shard, and read it back.

    Spark splits large shards across multiple tasks and files, including shards skewed by a hot key.
    """
    sharded = assign_shards(df, shards, key, slots)
    sharded.hint("rebalance", "shard").write.parquet(
        path, partitionBy="shard", compression="zstd"
    )
    return df.sparkSession.read.schema(sharded.schema).parquet(path)


def _iter_slot_permutation(shard: str, slots: int) -> Iterator[int]:
    """Yield slots in the shard's preference order. `slots` is prime, so any step visits all."""
    digest = hashlib.sha256(shard.encode()).digest()
    start = int.from_bytes(digest[:8]) % slots
    step = int.from_bytes(digest[8:16]) % (slots - 1) + 1
    return (position % slots for position in count(start, step))


def _lookup_table_to_df(spark: SparkSession, slot_to_shard: list[str]) -> DataFrame:
    shard_ids = {name: index for index, name in enumerate(sorted(set(slot_to_shard)))}
    table = F.from_json(
        F.lit(json.dumps([shard_ids[name] for name in slot_to_shard])), "array<int>"
    )
    names = F.from_json(F.lit(json.dumps(list(shard_ids))), "array<string>")
    slots = spark.range(len(slot_to_shard), numPartitions=1).select(
        F.col("id").cast("int").alias("slot")
    )
    return slots.withColumn("shard", names[table[F.col("slot")]])


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % factor for factor in range(2, math.isqrt(number) + 1)
    )
