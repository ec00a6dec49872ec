"""Resample sources to target mixture weights using Poisson replication.

A source's sampling rate is its target size divided by its actual size. Each document's copy count
is drawn from a Poisson distribution with that mean, using inverse transform sampling on a hash of
its id and text. Sampling needs no coordination and is deterministic across runs, partitionings and
retries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.frames import prefix_columns, get_shuffle_partitions, restore_columns
from rowtide.operators.skew import find_hot_key_boundaries, salted_join
from rowtide.sources.files import materialize

# Broadcast threshold for the CDF table, as a total number of 8-byte values.
_BROADCAST_VALUES = 1_000_000
# Maximum number of copies of a document that a task generates in one chunk.
_COPIES_PER_CHUNK = 1000


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 1.0,
    epochs: float = 1.0,
    size: Column | None = None,
    source: str = "source",
) -> DataFrame:
    """Compute the `amount`, `target_share` and required sampling `rate` for each `source`.

    `amount` is the document count, or the sum of `size` if given (null and negative sizes count as
    0). The target mixture size is `epochs` times the total amount. `weights` are relative, and
    unlisted sources get weight 0. By default, a source's weight is `amount ** (1 / temperature)`.
    Null is treated as a regular source. A source with amount 0 gets rate 0, and its weight is
    redistributed to the others.
    """
    if temperature <= 0 or not all(
        0 <= n < math.inf for n in (epochs, *(weights or {}).values())
    ):
        raise ValueError(
            "temperature must be positive; epochs and weights finite, not negative"
        )
    doc_size = (
        F.lit(1.0) if size is None else F.greatest(size.cast("double"), F.lit(0.0))
    )
    doc_sizes = docs.select(
        F.col(source).cast("string").alias("source"), doc_size.alias("amount")
    )
    amount = F.col("amount")
    weight = (
        F.pow(amount, 1 / temperature)
        if weights is None
        else _lookup_source_weight(weights)
    )
    sources = materialize(
        doc_sizes.groupBy("source")
        .agg(F.sum(amount).alias("amount"))
        .withColumn("weight", F.when(amount > 0, weight).otherwise(0.0)),
        "sources",
    )
    total_amount, total_weight = sources.agg(F.sum(amount), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = F.when(
        amount > 0, share * (epochs * (total_amount or 0.0)) / amount
    ).otherwise(0.0)
    return sources.select(
        "source", amount, share.alias("target_share"), rate.alias("rate")
    )


def replicate(
    docs: DataFrame,
    rates: DataFrame,
    *,
    seed: int = 0,
    source: str = "source",
    key: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Replicate documents at their source's `rate` and globally shuffle the copies.

    Adds `copy` (a zero-based index per document) and `shuffle_key` (the output sort key), replacing
    any existing columns with those names. Documents that sample 0 copies or whose source has no
    rate are dropped. The `key` columns determine the sample; they must start with an id and may be
    null. Duplicate rows each get the same number of copies. Empty input returns an empty DataFrame.
    """
    row_hash = F.xxhash64(F.lit(seed), *key)
    id_hash = F.xxhash64(key[0])
    # Salt hot keys, or the copies of a heavily duplicated row would share shuffle keys and skew.
    salt = F.when(
        id_hash.isin(*find_hot_key_boundaries(docs, key[:1])), F.spark_partition_id()
    )
    prefixed = prefix_columns(
        docs,
        source_key=_null_safe_source_key(F.col(source)),
        identity=row_hash,
        apart=salt,
    )
    cdfs = materialize(_build_poisson_cdfs(rates), "poisson-laws")
    num_values, max_copies = cdfs.agg(
        F.sum(F.size("cumulative")), F.max(F.col("least") + F.size("cumulative"))
    ).first()
    if (num_values or 0) <= _BROADCAST_VALUES:
        joined = prefixed.join(F.broadcast(cdfs), "source_key")
    else:
        joined = salted_join(prefixed, cdfs, ["source_key"], spread_by=["identity"])
    uniform = _hash_to_unit_interval(F.col("identity"))
    copies = F.col("least") + F.size(
        F.filter("cumulative", lambda cum_prob: cum_prob <= uniform)
    )
    with_counts = joined.withColumn("copies", copies)
    exploded = _explode_copies(
        with_counts, in_portions=(max_copies or 0) > _COPIES_PER_CHUNK
    )
    keyed = exploded.withColumn(
        "shuffle_key", _hash_to_unit_interval(F.xxhash64("identity", "copy", "apart"))
    )
    # Keys are uniform, so equal-width ranges balance the partitions without a sampling pass.
    num_partitions = get_shuffle_partitions(docs)
    return (
        restore_columns(keyed, "copy", "shuffle_key")
        .repartitionById(
            num_partitions, (F.col("shuffle_key") * num_partitions).cast("int")
        )
        .sortWithinPartitions("shuffle_key")
    )


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Build a truncated Poisson CDF (`cumulative`) per source, starting at count `least`.

    The truncated tail mass is below the resolution of the uniform sample. Probabilities are
    computed from a running sum of log ratios to stay numerically stable at large rates.
    """
    rate, count = F.col("rate"), F.col("count")
    half_width = 9 * F.sqrt(rate) + 12
    bounds = rates.filter(rate > 0).select(
        _null_safe_source_key(F.col("source")).alias("source_key"),
        rate,
        F.greatest(F.floor(rate - half_width), F.lit(0)).alias("least"),
    )
    counts = bounds.withColumn(
        "count", F.explode(F.sequence("least", F.ceil(rate + half_width)))
    )
    source_window = Window.partitionBy("source_key")
    running_window = source_window.orderBy(count)
    log_ratio = F.when(count > F.col("least"), F.log(rate / count)).otherwise(0.0)
    cum_mass = counts.withColumn(
        "mass", F.exp(F.sum(log_ratio).over(running_window))
    ).withColumn("mass", F.sum("mass").over(running_window))
    return (
        cum_mass.withColumn(
            "reached", F.col("mass") / F.max("mass").over(source_window)
        )
        .groupBy("source_key", "least")
        .agg(F.sort_array(F.collect_list("reached")).alias("cumulative"))
    )


def _explode_copies(df: DataFrame, in_portions: bool) -> DataFrame:
    """Explode rows into numbered copies; `in_portions` repartitions by chunk to limit skew."""
    copies, first = F.col("copies"), F.col("first")
    chunk_starts = F.when(
        copies > 0, F.sequence(F.lit(0), copies - 1, F.lit(_COPIES_PER_CHUNK))
    )
    chunks = df.withColumn("first", F.explode(chunk_starts))
    if in_portions:
        chunks = chunks.repartition(
            get_shuffle_partitions(df), "identity", "apart", "first"
        )
    last = F.least(first + _COPIES_PER_CHUNK, copies) - 1
    return chunks.withColumn("copy", F.explode(F.sequence(first, last)))


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    if not weights:
        return F.lit(0.0)
    pairs = (
        (_null_safe_source_key(F.lit(name)), F.lit(float(weight)))
        for name, weight in weights.items()
    )
    weight_map = F.create_map(*(column for pair in pairs for column in pair))
    return F.coalesce(
        F.try_element_at(weight_map, _null_safe_source_key(F.col("source"))), F.lit(0.0)
    )


def _null_safe_source_key(source: Column) -> Column:
    """Build a null-safe join key: null matches null and never collides with a source name."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _hash_to_unit_interval(hash_col: Column) -> Column:
    """Map a 64-bit hash to a double in [0, 1)."""
    return F.shiftrightunsigned(hash_col, 11) / float(2**53)
