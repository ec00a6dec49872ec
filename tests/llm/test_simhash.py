from __future__ import annotations

import random
import re
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from rowtide.llm.simhash import (
    _compare_tile_pairs,
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from tests.building import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def plain_simhash(text: str | None, width: int = 3) -> int:
    lowered = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        words[n : n + width] for n in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints: list[int], radius: int) -> list[int]:
    component_ids = [None] * len(fingerprints)
    for root in range(len(fingerprints)):
        stack = [root] if component_ids[root] is None else []
        while stack:
            node = stack.pop()
            for candidate, bits in enumerate(fingerprints):
                if (
                    component_ids[candidate] is None
                    and (fingerprints[node] ^ bits).bit_count() <= radius
                ):
                    component_ids[candidate] = root
                    stack.append(candidate)
    return component_ids


def make_near_duplicate_chains(num_chains: int, chain_length: int) -> list[str]:
    """Generate chains in which consecutive texts differ by one word, and return the texts shuffled."""
    rng, texts = random.Random(1), []
    for chain in range(num_chains):
        words = generate_text(chain, 200).split()
        for step in range(chain_length):
            words[rng.randrange(len(words))] = f"new{step}"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("width", [1, 3])
def test_fingerprints_match_reference_simhash(spark, width):
    texts = [
        *EDGE_CASE_TEXTS,
        "tied vote of two",
        generate_text(1, 50),
        generate_text(2, 40_000),
    ]
    actual = collect_rows(
        documents(spark, texts).select("doc_id", fingerprint("text", width))
    )
    assert [bits % 2**64 for _, bits in actual] == [
        plain_simhash(text, width) for text in texts
    ]


@pytest.mark.parametrize(("radius", "tile_size"), [(3, 1024), (3, 2), (5, 1)])
def test_groups_match_brute_force_comparison(spark, tiny_pieces, radius, tile_size):
    texts = [
        *make_near_duplicate_chains(4, 80),
        *[generate_text(0, 200)] * 100,
        *EDGE_CASE_TEXTS,
    ]
    expected = reference_components(list(map(plain_simhash, texts)), radius)
    assert 10 < len(set(expected)) < 200
    groups = find_near_duplicate_groups(
        documents(spark, texts), radius=radius, tile_size=tile_size
    )
    assert collect_rows(groups, "doc_id", "component_id") == list(enumerate(expected))


def test_dense_tiles_emit_at_most_one_edge_per_fingerprint():
    clusters = [np.arange(512), ~np.arange(512)]
    left, right = np.concatenate(clusters).reshape(-1, 2).T.tolist()
    [edges] = _compare_tile_pairs(
        iter([pa.record_batch({"visitors": [left], "members": [right]})]), radius=3
    )
    expected = {
        (int(member), int(cluster[0])) for cluster in clusters for member in cluster[1:]
    }
    assert sorted(zip(*edges.to_pydict().values())) == sorted(expected)


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text_a, text_b, text_c = (generate_text(seed, 3000) for seed in range(3))
    rows = [
        (5, text_a),
        (4, text_a + " more"),
        (4, text_a + " more"),
        (None, text_a),
        (4, text_b),
        (None, text_c),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (9, ""), (8, None)]), "fingerprint", "identity"
    )
    deduped = drop_near_duplicates(docs)
    assert deduped.dtypes == docs.dtypes
    expected = [
        (None, text_c),
        *sorted([(4, text_a + " more"), (4, text_b)]),
        (8, None),
    ]
    assert collect_rows(deduped, "doc_id", "text") == expected


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
