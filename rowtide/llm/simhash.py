"""Group near-duplicate texts by the Hamming distance between their 64-bit SimHash fingerprints.

Distinct fingerprints are grouped into tiles that each have a single popcount. Tile pairs are
compared exhaustively using XOR and popcount. A pair is skipped if its popcounts differ by more than
the radius, since it cannot contain a match.

Popcount pruning alone skips only half of all tile pairs, so the cost would still be quadratic in
the size of the corpus or of a dense near-duplicate cluster. Large inputs are therefore tiled within
the buckets from `rowtide.llm.lanes`, which guarantee that every matching pair shares a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.frames import (
    prefix_columns,
    get_shuffle_partitions,
    text_or_empty,
    restore_columns,
)
from rowtide.llm.lanes import assign_buckets
from rowtide.llm.text import as_bytes, chunk_texts
from rowtide.operators.graphs import connected_components
from rowtide.operators.skew import salted_join
from rowtide.operators.stars import contract_edges, label_components
from rowtide.sources.files import materialize

_SEED = 42
_TILES_PER_BUCKET = 16
# Small enough that the per-bit counts of a batch fit in 16 bits.
_HASHES_PER_BATCH = 2**15
# Fingerprints compared against a tile at once, sized so the XOR results stay in the CPU cache.
_ROWS_PER_BATCH = 64


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a signed long: the bitwise majority of its XXH64 shingle hashes.

    Lowercases only A-Z, splits words on ASCII whitespace, and counts every occurrence of a shingle.
    Text shorter than `shingle_words` words forms one shingle. Null or wordless text returns 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs a word")

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        digests = (
            _simhash(raw, shingle_words)
            for chunk in chunk_texts(texts)
            for raw in as_bytes(chunk)
        )
        return pa.array(np.frombuffer(b"".join(digests), np.int64))

    return simhash(text_or_empty(text))


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    radius: int = 3,
    tile_size: int = 1024,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its component's minimum id).

    Fingerprints are connected if their Hamming distance is at most `radius`. They are deduplicated
    before comparison, and each task contracts its edges to star graphs, so groups can be any size.
    Texts are never truncated. Null and empty texts all have fingerprint 0 and form one group. Null
    ids are ignored for `component_id` unless the group has no other id. Duplicate rows are
    preserved, and empty input returns an empty DataFrame.
    """
    if not 0 <= radius < 64 or tile_size < 1:
        raise ValueError(
            "radius must be from 0 to 63, and a tile must hold a fingerprint"
        )
    hash_col = fingerprint(text, shingle_words).alias("fingerprint")
    doc_hashes = materialize(
        docs.select(F.col(id_column).alias("doc_id"), hash_col), "simhashes"
    )
    distinct_hashes = materialize(
        doc_hashes.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "different-simhashes",
    )
    edges = _find_edges(_build_tiles(distinct_hashes, radius, tile_size), radius)
    labels = connected_components(materialize(edges, "simhash-links")).toDF(
        "fingerprint", "label"
    )
    labeled = materialize(
        distinct_hashes.join(labels, "fingerprint", "left").withColumn(
            "label", F.coalesce("label", "fingerprint")
        ),
        "labelled-simhashes",
    )
    min_ids = labeled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    components = salted_join(
        labeled, materialize(min_ids, "least-ids"), ["label"], ["fingerprint"]
    )
    grouped = salted_join(doc_hashes, components, ["fingerprint"], spread_by=["doc_id"])
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    radius: int = 3,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the minimum id is kept. Ties between equal or null ids are broken by a hash of the
    text, and exact duplicates are reduced to one row.
    """
    row_key = F.struct(
        F.col(id_column).isNull().alias("lacks_id"),
        F.col(id_column).alias("id"),
        F.xxhash64(text_or_empty(text)).alias("content"),
    )
    keyed = docs.select(row_key.alias("doc_id"), F.col(text).alias("text"))
    groups = find_near_duplicate_groups(
        keyed, shingle_words=shingle_words, radius=radius
    )
    # A string key lets the deduplication and join share a partitioning, so rows shuffle only once.
    canonical_keys = groups.select(
        F.to_json("component_id").alias("identity")
    ).distinct()
    deduplicated = prefix_columns(docs, identity=F.to_json(row_key)).dropDuplicates(
        ["identity"]
    )
    return restore_columns(deduplicated.join(canonical_keys, "identity", "left_semi"))


def _simhash(raw: bytes, shingle_words: int) -> bytes:
    words = raw.lower().split()
    shingles = zip(*(words[shift:] for shift in range(min(shingle_words, len(words)))))
    digests = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    hashes = np.fromiter(digests, np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _build_tiles(distinct_hashes: DataFrame, radius: int, tile_size: int) -> DataFrame:
    """Hash-partition fingerprints into tiles within each bucket (`lane`) and popcount (`ones`)."""
    group_keys = ["lane", "ones"]
    bucketed = assign_buckets(
        distinct_hashes, radius, tile_size * _TILES_PER_BUCKET
    ).withColumn("ones", F.bit_count("fingerprint"))
    tile_counts = bucketed.groupBy(*group_keys).agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    joined = salted_join(
        bucketed, materialize(tile_counts, "tile-counts"), group_keys, ["fingerprint"]
    )
    tile_id = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).alias("tile")
    tiles = joined.groupBy(*group_keys, tile_id).agg(
        F.collect_list("fingerprint").alias("members")
    )
    return materialize(tiles, "tiles")


def _find_edges(tiles: DataFrame, radius: int) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the full match graph."""
    tile_keys = ["lane", "ones", "tile"]
    probes = tiles.select(
        "lane",
        F.struct("ones", "tile").alias("origin"),
        F.col("members").alias("visitors"),
        F.explode(F.sequence("ones", F.col("ones") + radius)).alias("ones"),
    )
    candidates = probes.join(tiles.select(*tile_keys), ["lane", "ones"]).filter(
        F.col("origin") <= F.struct("ones", "tile")
    )
    # Tiles are small but expensive to compare, so stop AQE from coalescing partitions by size.
    pairs = candidates.repartition(get_shuffle_partitions(tiles), *tile_keys).join(
        tiles, tile_keys
    )
    return (
        pairs.select("visitors", "members")
        .mapInArrow(
            lambda batches: contract_edges(_compare_tile_pairs(batches, radius)),
            "node long, centre long",
        )
        .filter(F.col("node") != F.col("centre"))
        .toDF("a", "b")
    )


def _compare_tile_pairs(
    tile_pairs: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield each tile pair's matches as star graphs, so dense clusters emit one edge per node."""
    for batch in tile_pairs:
        for pair in zip(batch["visitors"], batch["members"]):
            left, right = (tile.values.to_numpy() for tile in pair)
            if len(
                matches := np.flatnonzero(_hamming_distances(left, right) <= radius)
            ):
                (rows, columns), nodes = np.divmod(matches, len(right)), np.append(
                    left, right
                )
                roots = nodes[label_components(rows, len(left) + columns, len(nodes))]
                if (is_leaf := nodes != roots).any():
                    yield pa.record_batch({"a": nodes[is_leaf], "b": roots[is_leaf]})


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the pairwise Hamming distances between the fingerprints of two tiles."""
    distances = np.empty((len(left), len(right)), np.uint8)
    for start in range(0, len(left), _ROWS_PER_BATCH):
        rows = slice(start, start + _ROWS_PER_BATCH)
        np.bitwise_count(
            (left[rows, None] ^ right).view(np.uint64), out=distances[rows]
        )
    return distances
