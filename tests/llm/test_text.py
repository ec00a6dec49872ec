from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm import text
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

TEXTS = st.lists(
    st.none() | st.text(max_size=30) | st.text("aB 1é,İ", max_size=30), max_size=6
)
fast_settings = settings(max_examples=60, deadline=None, database=None)


def plain_words(one: str | None, categories: str = "LMN") -> list[str]:
    normalized_chars = (
        c.lower()[0] if unicodedata.category(c)[0] in categories else " "
        for c in one or ""
    )
    return "".join(normalized_chars).split()


def assert_hashes_one_to_one(tokens: text.Tokens, expected: list[list]) -> None:
    flattened = [item for items in expected for item in items]
    assert tokens.owners.tolist() == [
        n for n, items in enumerate(expected) for _ in items
    ]
    hashes = tokens.values.tolist()
    assert len(set(zip(flattened, hashes))) == len(set(flattened)) == len(set(hashes))


@fast_settings
@given(TEXTS)
def test_words_and_hashes_match_reference_tokenization(texts):
    batch = pa.array(texts, pa.string())
    expected = list(map(plain_words, texts))
    assert text.words(batch) == expected
    assert_hashes_one_to_one(text.hash_words(batch), expected)


@fast_settings
@given(TEXTS, st.integers(1, 4))
def test_shingles_respect_text_boundaries_and_cover_short_texts(texts, width):
    expected = [
        [
            tuple(words[n : n + width])
            for n in range(max(len(words) - width + 1, bool(words)))
        ]
        for words in map(plain_words, texts)
    ]
    word_hashes = text.hash_words(pa.array(texts, pa.string()))
    assert_hashes_one_to_one(text.shingles(word_hashes, width), expected)


@fast_settings
@given(TEXTS)
def test_extract_letters_pads_words_with_single_spaces(texts):
    code_points, row_indices = text.extract_letters(pa.array(texts, pa.string()))
    decoded = [
        "".join(map(chr, code_points[row_indices == n])) for n in range(len(texts))
    ]
    assert decoded == [" ".join(["", *plain_words(value, "LM"), ""]) for value in texts]


def test_hashes_are_independent_of_window_size(monkeypatch):
    def compute_hashes() -> tuple[list, list]:
        windows = text.ngram_windows(text.extract_letters(texts), 3)
        return list(zip(*text.hash_words(texts))), [
            ngram for window in windows for ngram in zip(*window)
        ]

    texts = pa.array(
        [*EDGE_CASE_TEXTS, generate_text(1, 50), "x" * 40 + " " * 40, "End"]
    )
    expected = compute_hashes()
    monkeypatch.setattr(text, "_WINDOW", 7)
    assert compute_hashes() == expected


def test_chunks_cover_batch_in_order_with_bounded_size():
    texts = pa.array([None, *("x" * n for n in np.arange(200) % 40), "y" * 500])
    chunks = list(text.chunk_texts(texts, 100))
    assert pa.concat_arrays(chunks) == texts
    assert all(
        sum(len(value or "") for value in chunk.to_pylist()[1:]) <= 100
        for chunk in chunks
    )
