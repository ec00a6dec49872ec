"""Tokenize text batches into flat NumPy arrays of characters, words and n-grams within a task.

Words are lowercased runs of letters, marks and digits; all other characters are separators. Null
text is treated as empty. Batches are processed in chunks and very long texts in windows, which
limits memory use for such texts to about 20 bytes per character.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough for a chunk's arrays to stay in the CPU cache.
_CHUNK_BYTES = 2**18
_WINDOW = 2**19
_SPACE = ord(" ")
# Constants from the SplitMix64 generator (all odd).
_BASE = 0x9E3779B97F4A7C15
_FIRST_MIXER = 0xBF58476D1CE4E5B9
_SECOND_MIXER = 0x94D049BB133111EB


class Tokens(NamedTuple):
    """Flattened tokens for a batch of texts. `owners` holds the text index of each token."""

    values: np.ndarray
    owners: np.ndarray


def chunk_texts(texts: pa.Array, size: int = _CHUNK_BYTES) -> Iterator[pa.Array]:
    """Split a batch at text boundaries into consecutive chunks of about `size` bytes."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    )
    boundaries = np.flatnonzero(np.diff(end_offsets // size)) + 1
    for start, end in pairwise([0, *boundaries, len(texts)]):
        yield texts.slice(start, end - start)


def as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def extract_letters(texts: pa.Array) -> Tokens:
    """Return the code points of each text's letters, with a single space around each run."""
    codepoints, lengths = _normalize_texts(texts, "LM")
    keep_mask = codepoints != _SPACE
    keep_mask[1:] |= codepoints[:-1] != _SPACE
    keep_mask[np.cumsum(lengths) - lengths] = True
    text_ids = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    return Tokens(codepoints[keep_mask], text_ids[keep_mask])


def hash_words(texts: pa.Array) -> Tokens:
    """Compute a 64-bit polynomial hash of each word's code points, independent of its offset."""
    codepoints, lengths = _normalize_texts(texts, "LMN")
    in_word = codepoints != _SPACE
    starts = np.flatnonzero(in_word[1:] > in_word[:-1]) + 1
    hashes = np.empty(len(starts), np.uint64)
    boundaries = np.unique(
        np.searchsorted(starts, range(0, len(codepoints) + _WINDOW, _WINDOW))
    )
    for lo, hi in pairwise(boundaries):
        window = codepoints[starts[lo] : starts[hi] if hi < len(starts) else None]
        offsets = starts[lo:hi] - starts[lo]
        sums = np.add.reduceat((window - _SPACE) * _powers(_BASE, len(window)), offsets)
        hashes[lo:hi] = mix_hashes(
            sums * _powers(pow(_BASE, -1, 2**64), len(window))[offsets]
        )
    word_counts = np.diff(np.searchsorted(starts, np.cumsum(lengths)), prepend=0)
    return Tokens(hashes, np.repeat(np.arange(len(texts), dtype=np.int32), word_counts))


def words(texts: pa.Array) -> list[list[str]]:
    """Split each text into words, using the same tokenization as `hash_words`."""
    codepoints, lengths = _normalize_texts(texts, "LMN")
    joined = codepoints.tobytes().decode("utf-32-le")
    return [
        joined[start:end].split() for start, end in pairwise([0, *np.cumsum(lengths)])
    ]


def ngrams(tokens: Tokens, width: int) -> Tokens:
    """Hash every n-gram of `width` tokens, without crossing text boundaries."""
    count = max(len(tokens.values) - width + 1, 0)
    hashes = combine(*(tokens.values[shift : shift + count] for shift in range(width)))
    same_text = tokens.owners[:count] == tokens.owners[width - 1 :]
    return Tokens(hashes[same_text], tokens.owners[:count][same_text])


def ngram_windows(tokens: Tokens, width: int) -> Iterator[Tokens]:
    """Yield the output of `ngrams` in windows of bounded size."""
    for start in range(0, len(tokens.values), _WINDOW):
        yield ngrams(
            Tokens(*(arr[start : start + _WINDOW + width - 1] for arr in tokens)), width
        )


def shingles(tokens: Tokens, width: int) -> Tokens:
    """Like `ngrams`, but pad non-empty texts with fewer than `width` tokens to produce one hash."""
    counts = np.bincount(tokens.owners)
    pad_counts = np.where(counts > 0, np.maximum(width - counts, 0), 0)
    pad_positions = np.repeat(np.cumsum(counts), pad_counts)
    text_ids = np.insert(tokens.owners, pad_positions, tokens.owners[pad_positions - 1])
    return ngrams(Tokens(np.insert(tokens.values, pad_positions, 0), text_ids), width)


def combine(*columns: np.ndarray) -> np.ndarray:
    """Combine unsigned integer arrays into element-wise hashes. Argument order matters."""
    hashes = np.ones(len(columns[0]), np.uint64)
    for column in columns:
        hashes *= _BASE
        hashes += column
    return mix_hashes(hashes)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer in place, avalanching the bits without adding collisions."""
    hashes ^= hashes >> 30
    hashes *= _FIRST_MIXER
    hashes ^= hashes >> 27
    hashes *= _SECOND_MIXER
    hashes ^= hashes >> 31
    return hashes


def _normalize_texts(texts: pa.Array, categories: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and lengths of the texts, each padded with a space on both sides.

    Characters in the given major Unicode categories are lowercased; all others become spaces.
    """
    padded = [f" {raw.decode(errors='replace')} " for raw in as_bytes(texts)]
    codepoints = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").copy()
    for start in range(0, len(codepoints), _WINDOW):
        window = codepoints[start : start + _WINDOW].astype(np.intp)
        char_counts = np.bincount(window)
        lookup = np.full(len(char_counts), _SPACE, codepoints.dtype)
        for character in map(chr, np.flatnonzero(char_counts)):
            if unicodedata.category(character)[0] in categories:
                lookup[ord(character)] = ord(character.lower()[0])
        codepoints[start : start + _WINDOW] = lookup[window]
    return codepoints, np.fromiter(map(len, padded), np.intp, len(padded))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))
