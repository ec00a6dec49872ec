"""Find benchmark items in documents using size-partitioned MinHash containment search.

A document contains an item if it has at least `threshold` of the item's word shingles. A short item
is a tiny fraction of a long document, so fixed-length signatures would rarely match. As in LSH
Ensemble (Zhu et al., 2016), texts are therefore partitioned by size, and each pair of partitions is
tuned for its worst case: it uses the shortest signature that still finds the smallest contained
item in the largest document. Signatures use one permutation hashing (Li et al., 2012), so sorting a
text's hashes once yields signatures of every length.

Candidate pairs whose signatures match in enough bins are verified against the actual words.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.frames import share, text_or_empty
from rowtide.llm.text import chunk_texts, shingles, hash_words, words
from rowtide.sources.files import materialize

# A hash and its text's index within the chunk are packed into a single 64-bit sort key.
_HASH_BITS = 44
_PREFILTER_BITS = 22
_BYTES_PER_ITEM = 64
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SearchConfig:
    """Containment threshold and recall settings for the search.

    Case and punctuation are ignored. A text shorter than `shingle_words` forms a single shingle, so
    such an item only matches documents with exactly the same words. Null texts and texts without
    words match nothing.

    `miss_rate` is the approximate upper bound on the false negative rate for a pair at the
    threshold. Items are indexed in blocks of about `block_bytes`, and the documents are scanned
    once per block.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6
    block_bytes: int = 2**24

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold and miss_rate must lie between 0 and 1")
        if self.shingle_words < 1 or self.block_bytes < 1:
            raise ValueError("shingle_words and block_bytes must be positive")

    def tune(self, size_class: int) -> tuple[int, float]:
        """Return the minimum matching bins and load factor (shingles per bin) for a size class.

        Applies to items with at least 2 ** `size_class` shingles. A shared shingle produces a
        matching bin if it is that bin's minimum in both texts. The Chernoff bound limits the load
        factor so that a quarter of the shared shingles still do so.
        """
        min_shared = max(math.ceil(self.threshold * 2**size_class - _TOLERANCE), 1)
        min_matches = math.ceil(min_shared / 4)
        cutoff = (min_matches - 1) / min_shared
        load_factor = 4.0
        while True:
            p_match = -math.expm1(-load_factor) / load_factor
            p_miss = (
                math.exp(-min_shared * _bernoulli_kl_divergence(cutoff, p_match))
                if p_match > cutoff
                else 1
            )
            if p_miss <= self.miss_rate:
                return min_matches, load_factor
            load_factor /= 1.25


def find_contamination(
    docs_df: DataFrame,
    items_df: DataFrame,
    config: SearchConfig = SearchConfig(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Return `doc_id`, `item_id` and the exact `containment` for each item found in a document.

    `shared_shingles` counts how many of the item's `item_shingles` occur in the document. Documents
    are searched in full regardless of length and are never shuffled. IDs, including nulls, are
    passed through unchanged. Duplicate documents are reported separately, while items are
    deduplicated. The result is empty if either input is empty.
    """
    block_dfs = []
    for matches in _build_matchers(
        items_df, config, text_or_empty(text), item_id, item_text
    ):
        pairs_df = docs_df.select(F.col(id_column).alias("doc_id"), F.inline(matches))
        block_dfs.append(materialize(pairs_df, "contamination"))
    containment = F.col("shared_shingles") / F.col("item_shingles")
    return reduce(DataFrame.unionByName, block_dfs).withColumn(
        "containment", containment
    )


def drop_contaminated(
    docs_df: DataFrame,
    items_df: DataFrame,
    config: SearchConfig = SearchConfig(),
    *,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Drop the documents that `find_contamination` would report, leaving other rows unchanged."""
    matchers = _build_matchers(
        items_df, config, text_or_empty(text), item_id, item_text
    )
    for block_id, matches in enumerate(matchers):
        # Materialize between blocks so that a task holds only one block in memory.
        docs_df = (
            materialize(docs_df, "uncontaminated") if block_id else docs_df
        ).filter(F.size(matches) == 0)
    return docs_df


class _Signatures(NamedTuple):
    """Each text's distinct hashes in ascending order. Hashes with equal leading bits form a bin.

    `owners` holds each hash's text index, and `novelty` its XOR with the preceding hash. A hash is
    the minimum of its bin if `novelty` is nonzero after shifting out the bits below the bin prefix.
    """

    hashes: np.ndarray
    owners: np.ndarray
    novelty: np.ndarray

    def select(self, rows: np.ndarray) -> _Signatures:
        return _Signatures(*(column[rows] for column in self))


class _IndexPartition:
    """Item signatures for one size class, indexed by hash."""

    def __init__(
        self, items: _Signatures, size_class: int, config: SearchConfig
    ) -> None:
        self._items = items.select(np.argsort(items.hashes))
        self._largest = 2 ** (size_class + 1)
        self._needed, self._load = config.tune(size_class)
        self._sieve = np.zeros(
            2 ** min(len(items.hashes).bit_length() + 6, _PREFILTER_BITS), bool
        )
        self._sieve[items.hashes & len(self._sieve) - 1] = True

    def candidates(
        self, docs: _Signatures, doc_sizes: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each document's index with the items whose signatures match it in enough bins."""
        max_union_size = 2 ** np.ceil(np.log2(np.maximum(doc_sizes, 1))) + self._largest
        bin_bits = np.clip(np.ceil(np.log2(max_union_size / self._load)), 0, _HASH_BITS)
        lower_bits = _HASH_BITS - bin_bits.astype(np.int64)
        minima = docs.select(np.flatnonzero(docs.novelty >> lower_bits[docs.owners]))
        minima = minima.select(
            np.flatnonzero(self._sieve[minima.hashes & len(self._sieve) - 1])
        )
        starts = np.searchsorted(self._items.hashes, minima.hashes, "left")
        ends = np.searchsorted(self._items.hashes, minima.hashes, "right")
        doc_indices, starts, ends = (
            column[starts < ends] for column in (minima.owners, starts, ends)
        )
        for doc_index in np.flatnonzero(np.bincount(doc_indices) >= self._needed):
            doc_slice = slice(*np.searchsorted(doc_indices, [doc_index, doc_index + 1]))
            hits = self._items.select(
                np.concatenate(list(map(np.arange, starts[doc_slice], ends[doc_slice])))
            )
            matched_items = hits.owners[hits.novelty >> lower_bits[doc_index] > 0]
            item_indices, match_counts = np.unique(matched_items, return_counts=True)
            if (match_counts >= self._needed).any():
                yield int(doc_index), item_indices[match_counts >= self._needed]


class ItemIndex:
    """An index over a block of items (`item_id`, `text`), partitioned by shingle count."""

    def __init__(self, items: pa.Table, config: SearchConfig) -> None:
        self._search = config
        self._ids, self._texts = (
            items[name].combine_chunks() for name in ("item_id", "text")
        )
        parts, offset = [], 0
        for chunk in chunk_texts(self._texts):
            part = _compute_signatures(chunk, config.shingle_words)
            parts.append(part._replace(owners=part.owners + offset))
            offset += len(chunk)
        signatures = _Signatures(*map(np.concatenate, zip(*parts)))
        size_classes = np.log2(
            np.bincount(signatures.owners)[signatures.owners]
        ).astype(int)
        self._partitions = [
            _IndexPartition(
                signatures.select(size_classes == size_class), size_class, config
            )
            for size_class in np.unique(size_classes).tolist()
        ]

    def matches(self, texts: pa.Array) -> pa.ListArray:
        """Return the items contained in each text."""
        signatures = _compute_signatures(texts, self._search.shingle_words)
        doc_sizes = np.bincount(signatures.owners, minlength=len(texts))
        candidates = defaultdict(list)
        for partition in self._partitions:
            for doc_index, item_indices in partition.candidates(signatures, doc_sizes):
                candidates[doc_index].extend(item_indices)
        results = [[] for _ in range(len(texts))]
        for doc_index, item_indices in candidates.items():
            results[doc_index] = list(
                self._verify(texts.slice(doc_index, 1), item_indices)
            )
        count_fields = [
            (name, pa.int64()) for name in ("shared_shingles", "item_shingles")
        ]
        return pa.array(
            results, pa.list_(pa.struct([("item_id", self._ids.type), *count_fields]))
        )

    def _verify(
        self, doc: pa.Array, item_indices: list[int]
    ) -> Iterator[tuple[object, int, int]]:
        [doc_shingles] = self._shingle_sets(doc)
        for item_index, item_shingles in zip(
            item_indices, self._shingle_sets(self._texts.take(item_indices))
        ):
            num_shared = len(item_shingles & doc_shingles)
            if num_shared >= self._search.threshold * len(item_shingles) - _TOLERANCE:
                yield self._ids[item_index].as_py(), num_shared, len(item_shingles)

    def _shingle_sets(self, texts: pa.Array) -> Iterator[set[tuple[str, ...]]]:
        for chunk in chunk_texts(texts):
            for tokens in words(chunk):
                width = min(self._search.shingle_words, len(tokens))
                yield set(zip(*(tokens[shift:] for shift in range(width))))


def _build_matchers(
    items_df: DataFrame,
    config: SearchConfig,
    text: Column,
    item_id: str,
    item_text: str,
) -> Iterator[Column]:
    """Yield one column expression per block of items, listing those contained in `text`."""
    items_df = items_df.select(
        F.col(item_id).alias("item_id"), text_or_empty(item_text).alias("text")
    )
    items_df = items_df.distinct()
    [total_bytes] = items_df.agg(
        F.sum(F.octet_length("text") + _BYTES_PER_ITEM)
    ).first()
    num_blocks = max(math.ceil((total_bytes or 0) / config.block_bytes), 1)
    for block_id in range(num_blocks):
        block_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        )
        yield _build_block_matcher(block_df, config, text)


def _build_block_matcher(
    block_df: DataFrame, config: SearchConfig, text: Column
) -> Column:
    broadcast_index = share(
        block_df.sparkSession, ItemIndex(block_df.toArrow(), config)
    )
    id_type = block_df.schema["item_id"].dataType.simpleString()

    @F.arrow_udf(
        f"array<struct<item_id: {id_type}, shared_shingles: long, item_shingles: long>>"
    )
    def find_contained_items(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [broadcast_index.value.matches(chunk) for chunk in chunk_texts(texts)]
        )

    return find_contained_items(text)


def _compute_signatures(texts: pa.Array, shingle_words: int) -> _Signatures:
    hashes, text_indices = shingles(hash_words(texts), shingle_words)
    keys = np.sort(
        text_indices.astype(np.int64) << _HASH_BITS
        | (hashes >> 64 - _HASH_BITS).view("i8")
    )
    xor_deltas = keys ^ np.roll(keys, 1)
    xor_deltas[:1] = 2**_HASH_BITS
    keys = keys[xor_deltas != 0]
    xor_deltas = xor_deltas[xor_deltas != 0]
    return _Signatures(keys & 2**_HASH_BITS - 1, keys >> _HASH_BITS, xor_deltas)


def _bernoulli_kl_divergence(observed: float, expected: float) -> float:
    """Return the KL divergence of Bernoulli(`observed`) from Bernoulli(`expected`)."""
    outcome_probs = ((observed, expected), (1 - observed, 1 - expected))
    return sum(p * math.log(p / q) if q else math.inf for p, q in outcome_probs if p)
