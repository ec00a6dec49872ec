from __future__ import annotations

import struct
import zlib
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rowtide.llm import known_words
from rowtide.llm.encoding import Encoder, get_tokenizer_path
from rowtide.llm.token_files import ParquetLayout, TokenFiles, checksum
from tests.building import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)

END = 1
TEXT_FRAGMENTS = [*" \n\x0b\x1c\x7f\x85\xa0\u0301Σe9.", "'s", "<|endoftext|>"]


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(get_tokenizer_path("word_bpe_49k.json"), END, word_by_word=True)


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END,
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        max_size=5,
    )
)
def test_word_by_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    batch = pa.array(["left out", *texts], pa.string())[1:]
    assert encoder.encode(batch).to_pylist() == list(map(plain_ids, texts))


@pytest.mark.parametrize(
    "limit", ["_KNOWN_WORDS", "_KNOWN_BYTES", "_KNOWN_IDS", "_SLOTS"]
)
def test_encodes_words_beyond_cache_limit(plain_ids, monkeypatch, limit):
    monkeypatch.setattr(
        known_words, limit, 64 if limit in ("_KNOWN_WORDS", "_SLOTS") else 320
    )
    encoder = Encoder(get_tokenizer_path("word_bpe_49k.json"), END, word_by_word=True)
    for text in (generate_text(1, 50), generate_text(2, 200), generate_text(1, 60)):
        assert encoder.encode(pa.array([text])).to_pylist() == [plain_ids(text)]


def test_whitespace_preserving_tokenizer_requires_full_text_encoding():
    path = get_tokenizer_path("byte_bpe_50k.json")
    [ids] = Encoder(path, END).encode(pa.array(["a  b\n"])).to_pylist()
    assert ids == [
        *Tokenizer.from_file(path).encode("a  b\n", add_special_tokens=False).ids,
        END,
    ]
    with pytest.raises(ValueError):
        Encoder(path, END, word_by_word=True)


def test_token_ids_round_trip_in_doc_id_order(spark, tmp_path, encoder, plain_ids):
    rows = [
        (None, "no id"),
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 150_000)]),
        *[(20, "again")] * 30,
    ]
    docs = with_conflicting_columns(
        documents(spark, rows[::-1]), "ids", "part", "offset", "tie"
    )
    stored = TokenFiles(spark, str(tmp_path)).write(docs, encoder).documents()
    token_ids = [plain_ids(text) for _, text in rows]
    expected = [
        (start, doc_id, len(ids), ids, zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for start, (doc_id, _), ids in zip(
            accumulate(map(len, token_ids), initial=0), rows, token_ids
        )
    ]
    assert (
        collect_rows(
            stored.select("start", "doc_id", "n_tokens", "ids", checksum("ids"))
        )
        == expected
    )


def test_reads_token_range_in_input_order(spark, tmp_path, encoder, plain_ids):
    rows = [(50 - n, generate_text(n, n)) for n in range(40)]
    files = TokenFiles(spark, str(tmp_path)).write(
        documents(spark, rows), encoder, by_id=False
    )
    stream = [token_id for _, text in rows for token_id in plain_ids(text)]
    for start, end in [
        (0, 1),
        (3, 900),
        (len(stream) - 2, 10**9),
        (7, 7),
        (10**9, 10**10),
    ]:
        slices = collect_rows(files.tokens_between(start, end), "start", "ids")
        assert [token_id for _, ids in slices for token_id in ids] == stream[start:end]
    plan = get_executed_plan(files.documents().filter("doc_id = 20").select("n_tokens"))
    assert "EqualTo(doc_id,20)" in plan and "ids" not in plan


@pytest.mark.parametrize(
    ("choice", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_files_use_requested_parquet_layout(
    spark, tmp_path, encoder, choice, stored_as
):
    docs = documents(spark, [generate_text(n, 300) for n in range(200)]).coalesce(1)
    layout = ParquetLayout(choice, row_group_bytes=2**16, page_bytes=2**13)
    TokenFiles(spark, str(tmp_path)).write(docs, encoder, layout=layout, by_id=False)
    [footer] = map(pq.read_metadata, tmp_path.glob("parts/*.parquet"))
    columns = map(footer.row_group(0).column, range(footer.num_columns))
    columns_by_path = {column.path_in_schema: column for column in columns}
    assert footer.num_row_groups > 1
    assert stored_as in columns_by_path["ids.list.element"].encodings
    assert "DELTA_BINARY_PACKED" in columns_by_path["offset"].encodings
    assert all(
        column.has_offset_index and column.has_column_index
        for column in columns_by_path.values()
    )


def test_row_groups_respect_row_limit(spark, tmp_path, encoder):
    docs = documents(spark, ["a b"] * 250).coalesce(1)
    layout = ParquetLayout(row_group_rows=100)
    TokenFiles(spark, str(tmp_path)).write(docs, encoder, layout=layout, by_id=False)
    [footer] = map(pq.read_metadata, tmp_path.glob("parts/*.parquet"))
    assert [footer.row_group(n).num_rows for n in range(footer.num_row_groups)] == [
        100,
        100,
        50,
    ]


@pytest.mark.parametrize("by_id", [True, False])
def test_empty_input_writes_empty_dataset(spark, tmp_path, encoder, by_id):
    files = TokenFiles(spark, str(tmp_path)).write(
        documents(spark, []), encoder, by_id=by_id
    )
    assert files.documents().collect() == []
