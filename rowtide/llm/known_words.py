"""A bounded per-worker cache mapping words to token IDs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Per-worker cache limits on word count, word bytes and token ID count: 60 MB in total.
_KNOWN_WORDS = 1_200_000
_KNOWN_BYTES = 14_000_000
_KNOWN_IDS = 5_000_000
_SLOTS = 2**22


class WordTokenCache:
    """Caches words and their token IDs in flat arrays, using a quarter of the memory of a dict.

    Each hash slot points to the last word inserted there. A word evicted by a collision is simply
    re-encoded.
    """

    def __init__(self) -> None:
        self._words = _RaggedArray(pa.binary(), np.empty(_KNOWN_BYTES, np.uint8))
        self._ids = _RaggedArray(pa.list_(pa.int32()), np.empty(_KNOWN_IDS, np.int32))
        self._slots = np.zeros(_SLOTS, np.int32)

    def look_up(
        self,
        words: pa.Array,
        encode: Callable[[Sequence[bytes]], Iterator[pa.ListArray]],
    ) -> pa.ListArray:
        """Return token IDs for an array of distinct words, encoding only the cache misses."""
        word_array = words.to_numpy(zero_copy_only=False)
        slots = (
            np.fromiter(map(hash, word_array), np.int64, len(word_array)) & _SLOTS - 1
        )
        entry_indices = self._slots[slots]
        misses = pc.indices_nonzero(
            pc.not_equal(self._words.take(entry_indices), words)
        ).to_numpy()
        ids = pa.concat_arrays(
            [self._ids.take(entry_indices), *encode(word_array[misses])]
        )
        new_words = words.take(misses)
        new_ids = ids[len(words) :]
        if self._words.has_room(new_words) and self._ids.has_room(new_ids):
            self._slots[slots[misses]] = self._words.append(new_words)
            self._ids.append(new_ids)
        result_indices = np.arange(len(words))
        result_indices[misses] = np.arange(len(words), len(ids))
        return ids.take(result_indices)


class _RaggedArray:
    """A preallocated, append-only array of byte strings or numeric lists. Entry 0 is empty."""

    def __init__(self, kind: pa.DataType, buffer: np.ndarray) -> None:
        self._kind, self._values = kind, buffer
        self._ends = np.zeros(_KNOWN_WORDS + 2, np.int32)
        self._count = 1

    def take(self, indices: np.ndarray) -> pa.Array:
        offsets = pa.py_buffer(self._ends)
        if pa.types.is_list(self._kind):
            layout = {"buffers": [None, offsets], "children": [pa.array(self._values)]}
        else:
            layout = {"buffers": [None, offsets, pa.py_buffer(self._values)]}
        return pa.Array.from_buffers(self._kind, self._count, **layout).take(indices)

    def has_room(self, entries: pa.Array) -> bool:
        required_size = self._ends[self._count] + len(self._flat(entries)[1])
        return self._count + len(entries) < len(self._ends) and required_size <= len(
            self._values
        )

    def append(self, entries: pa.Array) -> np.ndarray:
        """Append entries and return their indices."""
        (ends, values), size = self._flat(entries), self._ends[self._count]
        indices = self._count + np.arange(len(entries))
        self._values[size : size + len(values)] = values
        self._ends[indices + 1] = size + ends
        self._count += len(entries)
        return indices

    def _flat(self, entries: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        _, offsets_buffer, *_, values_buffer = entries.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int32)[entries.offset :][
            : len(entries) + 1
        ]
        values = np.frombuffer(values_buffer or b"", self._values.dtype)[
            offsets[0] : offsets[-1]
        ]
        return offsets[1:] - offsets[0], values
