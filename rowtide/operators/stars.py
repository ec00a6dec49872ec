"""Contract each partition's edges into star graphs, preserving connectivity with fewer edges."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Limit on the number of edges a task contracts at once, which bounds its memory usage.
_EDGES_PER_PORTION = 2_000_000


def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert edges (`a`, `b`) into star edges (`node`, `centre`) with the same connectivity."""
    chunk, num_edges = [], 0
    for batch in batches:
        chunk.append(batch)
        num_edges += batch.num_rows
        if num_edges >= _EDGES_PER_PORTION:
            yield _contract_to_stars(chunk)
            chunk, num_edges = [], 0
    if num_edges:
        yield _contract_to_stars(chunk)


def label_components(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node in `range(num_nodes)` with the smallest node in its connected component."""
    labels = np.arange(num_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels, compressed := labels[labels]):
            labels = compressed
        is_unmerged = labels[src] != labels[dst]
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
    return labels


def _contract_to_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = [batch[column].to_numpy() for column in ("a", "b") for batch in batches]
    nodes, indices = np.unique(np.concatenate(endpoints), return_inverse=True)
    centres = nodes[label_components(*np.split(indices, 2), len(nodes))]
    return pa.record_batch({"node": nodes, "centre": centres})
