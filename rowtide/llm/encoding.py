"""Encode batches of text as token IDs using the `tokenizers` library."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rowtide.llm.known_words import WordTokenCache
from rowtide.llm.text import as_bytes, chunk_texts

_ENCODE_BATCH_SIZE = 512
# Uncached words are joined into one text for encoding, delimited by this control character.
_SEPARATOR = b" \x7f "
_PROBE_TEXT = " It's  a\tTest,\r\n(of 12 wörds)\n\nthat \u0301end . "


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts without truncation, appending `end_id` and no other special tokens.

    The tokenizer file is loaded where the encoder is created and shipped to executors from there.

    `word_by_word` is for tokenizers that discard whitespace and never merge across it. It produces
    the same IDs several times faster by encoding each distinct word once. A tokenizer that fails a
    spot check for this property is rejected.
    """

    def __init__(self, path: str, end_id: int, word_by_word: bool = False) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._word_by_word = word_by_word
        self._known: WordTokenCache | None = None
        probe = pa.array([_PROBE_TEXT])
        if word_by_word and self._by_words(probe, WordTokenCache()) != self._whole(
            probe
        ):
            raise ValueError(
                f"{path} does not encode words independently of each other"
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return one list of token IDs per text, treating nulls as empty strings."""
        if self._word_by_word:
            self._known = self._known or WordTokenCache()
            token_ids = self._by_words(texts.fill_null(""), self._known)
        else:
            token_ids = self._whole(texts)
        offsets = token_ids.offsets.to_numpy()
        ids_with_eos = np.insert(token_ids.values.to_numpy(), offsets[1:], self._end_id)
        return pa.ListArray.from_arrays(
            offsets + np.arange(len(offsets), dtype=np.int32), ids_with_eos
        )

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        id_arrays = [pa.array([], pa.list_(pa.int32()))]
        chunk_batches = (
            batched(as_bytes(chunk), _ENCODE_BATCH_SIZE) for chunk in chunk_texts(texts)
        )
        for batch in chain.from_iterable(chunk_batches):
            decoded = [raw.decode(errors="replace") for raw in batch]
            encodings = self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
            id_arrays.append(
                pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
            )
        return pa.concat_arrays(id_arrays)

    def _by_words(self, texts: pa.Array, cache: WordTokenCache) -> pa.ListArray:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.values.view(pa.binary()).dictionary_encode()
        ids_per_word = cache.look_up(words.dictionary, self._new_word_ids).take(
            words.indices
        )
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(word_lists.offsets), ids_per_word.values
        )

    def _new_word_ids(self, words: Sequence[bytes]) -> Iterator[pa.ListArray]:
        """Encode uncached words in separator-joined batches.

        Encoding words individually is much slower, so it is only a fallback for batches in which
        the separator token is ambiguous.
        """
        batches = list(batched(words, _ENCODE_BATCH_SIZE))
        joined = [_SEPARATOR, *(_SEPARATOR.join([*batch, b""]) for batch in batches)]
        separator_ids, *encoded = (
            id_list.values.to_numpy() for id_list in self._whole(pa.array(joined))
        )
        for batch, ids in zip(batches, encoded):
            word_ends = (
                np.flatnonzero(ids == separator_ids[0])
                if len(separator_ids) == 1
                else ()
            )
            if len(word_ends) == len(batch):
                offsets = np.append(0, word_ends - np.arange(len(word_ends))).astype(
                    np.int32
                )
                yield pa.ListArray.from_arrays(offsets, np.delete(ids, word_ends))
            else:
                yield self._whole(pa.array(batch))
