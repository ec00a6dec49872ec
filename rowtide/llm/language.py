"""Language detection based on character n-grams.

Each language has a Bloom filter of its n-grams. The filters share their hash functions and are
stored bit-sliced: a slot holds one bit per language, so ANDing an n-gram's slots gives a bitmask of
the languages that contain it. The predicted language is the one that matches the most n-grams in
the text, after correcting for each filter's false positive rate.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.frames import prefix_columns, share, restore_columns
from rowtide.llm.text import Tokens, extract_letters, ngram_windows, chunk_texts
from rowtide.sources.files import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 512

# An n-gram's slot indices are three bit fields of its hash. The filters use 128 KB per language.
_PROBES, _SLOT_BITS = 3, 20
_SLOTS = 2**_SLOT_BITS
_COUNTS_PER_BATCH = 2**20
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True, eq=False)
class LanguageFilters:
    """Bit-sliced Bloom filters. `masks[i][slot]` holds the bits of languages 8 * i to 8 * i + 7."""

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted language (`lang_pred`) and `score` for each text."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letters = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        if self.languages and has_letters.true_count:
            hit_rates = self.known_shares(texts.filter(has_letters))
            row_mask = has_letters.to_numpy(zero_copy_only=False)
            labels[row_mask] = np.array(self.languages, object)[
                hit_rates.argmax(axis=1)
            ]
            scores[row_mask] = hit_rates.max(axis=1)
        columns = [pa.array(labels, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    def known_shares(self, texts: pa.Array) -> np.ndarray:
        """Estimate the n-gram hit rate per text and language, corrected for false positives."""
        hits = np.zeros((len(texts), len(self.masks), 8))
        totals = np.zeros((len(texts), 1))
        for hashes, text_ids in _iter_char_ngrams(texts, self.orders):
            slots = [
                hashes.view(np.int64) >> i * _SLOT_BITS & _SLOTS - 1
                for i in range(_PROBES)
            ]
            for group, masks in enumerate(self.masks):
                hit_masks = np.bitwise_and.reduce([masks[slot] for slot in slots])
                mask_counts = np.bincount(
                    text_ids * 256 + hit_masks, minlength=256 * len(texts)
                )
                hits[:, group] += mask_counts.reshape(-1, 256) @ _BYTE_TO_BITS
            totals[:, 0] += np.diff(
                np.searchsorted(text_ids, np.arange(len(texts) + 1, dtype="i4"))
            )
        hit_rates = hits.reshape(len(texts), -1)[:, : len(self.languages)] / np.maximum(
            totals, 1
        )
        fp_rates = self.false_positive_rates
        return np.clip((hit_rates - fp_rates) / (1 - fp_rates), 0, 1)


def fit_filters(
    docs: DataFrame,
    *,
    orders: Sequence[int] = (2, 4),
    min_share: float = 1e-5,
    min_ratio: float = 0.1,
    text: str = "text",
    language: str = "lang",
) -> LanguageFilters:
    """Fit the Bloom filters on the full text of every row with a non-null `language`.

    An n-gram is added to a language's filter if its relative frequency there is at least
    `min_share`, and at least `min_ratio` times its highest frequency in any language. This removes
    noise from quotations and mislabeled rows, and caps each filter at 1 / `min_share` n-grams
    regardless of corpus size. Duplicate rows are all counted, rows without letters are ignored,
    and empty input produces a model with no languages.
    """
    if not orders or min(orders) < 1 or not 1 / _SLOTS <= min_share <= 1:
        raise ValueError(
            f"orders must be positive, and min_share from {1 / _SLOTS:.0e} to 1"
        )
    examples = docs.select(
        F.col(language).cast("string").alias("lang"),
        F.col(text).cast("string").alias("text"),
    ).filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = materialize(
        examples.mapInArrow(
            lambda batches: _count(batches, orders), "lang string, gram long, n long"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n")),
        "ngram-counts",
    )
    totals = dict(sorted(counts.groupBy("lang").sum("n").take(MAX_LANGUAGES + 1)))
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(
            f"column {language!r} names more than {MAX_LANGUAGES} languages"
        )
    masks = np.zeros((math.ceil(len(totals) / 8), _SLOTS), np.uint8)
    if totals:
        words = _build_mask_words(
            _select_language_ngrams(counts, totals, min_share, min_ratio)
        ).toArrow()
        masks.reshape(-1).view("<i8")[words["word"].to_numpy()] = words[
            "bits"
        ].to_numpy()
    fill_ratios = [
        np.count_nonzero(masks[i // 8] & 1 << i % 8) / _SLOTS
        for i in range(len(totals))
    ]
    return LanguageFilters(
        tuple(totals), tuple(orders), masks, np.array(fill_ratios) ** _PROBES
    )


def detect_language(
    docs: DataFrame, filters: LanguageFilters, text: str = "text"
) -> DataFrame:
    """Add `lang_pred` and `score` columns, replacing any existing columns with those names.

    The score (0 to 1) is the fraction of the full text's n-grams found in the predicted language,
    corrected for false positives. Ties are broken by language name, ascending. The result is `und`
    with score 0 if the text is null or has no letters, or if the model has no languages. Does not
    trigger a shuffle.
    """
    predicted = prefix_columns(
        docs, found=_build_prediction_column(docs, filters, text)
    ).select("*", "found.*")
    return restore_columns(predicted, "lang_pred", "score")


def filter_by_language(
    docs: DataFrame,
    filters: LanguageFilters,
    *,
    languages: Collection[str] | None = None,
    min_score: float = 0.3,
    text: str = "text",
) -> DataFrame:
    """Keep rows that `detect_language` assigns to one of `languages` with at least `min_score`.

    Rows are returned unchanged. Defaults to all fitted languages; `und` rows are always dropped.
    """
    prediction = _build_prediction_column(docs, filters, text)
    allowed = set(filters.languages if languages is None else languages) - {
        UNDETERMINED
    }
    return docs.filter(
        prediction["lang_pred"].isin(*allowed) & (prediction["score"] >= min_score)
    )


def _build_prediction_column(
    docs: DataFrame, filters: LanguageFilters, text: str
) -> Column:
    shared = share(docs.sparkSession, filters)

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [shared.value.predict(chunk) for chunk in chunk_texts(texts)]
        )

    return predict_language(F.col(text).cast("string"))


def _count(
    batches: Iterator[pa.RecordBatch], orders: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each batch's n-gram counts by language before the shuffle."""

    def merge_counts(
        lang: pa.Scalar, partials: list[tuple[np.ndarray, np.ndarray]]
    ) -> pa.RecordBatch:
        grams, counts = map(np.concatenate, zip(*partials))
        grams, inverse = np.unique(grams.view(np.int64), return_inverse=True)
        sums = np.bincount(inverse, counts).astype(np.int64)
        return pa.record_batch(
            {"lang": pa.repeat(lang, len(grams)), "gram": grams, "n": sums}
        )

    for batch in batches:
        for lang in batch["lang"].unique():
            partials, texts = [], batch["text"].filter(pc.equal(batch["lang"], lang))
            for hashes, _ in (
                window
                for chunk in chunk_texts(texts)
                for window in _iter_char_ngrams(chunk, orders)
            ):
                if sum(len(grams) for grams, _ in partials) >= _COUNTS_PER_BATCH:
                    yield merge_counts(lang, partials)
                    partials = []
                partials.append(np.unique(hashes, return_counts=True))
            yield merge_counts(lang, partials)


def _iter_char_ngrams(texts: pa.Array, orders: Sequence[int]) -> Iterator[Tokens]:
    characters = extract_letters(texts)
    return (window for order in orders for window in ngram_windows(characters, order))


def _select_language_ngrams(
    counts: DataFrame, totals: dict[str, int], min_share: float, min_ratio: float
) -> DataFrame:
    """Return the pairs of language index (`number`) and `gram` that meet both thresholds."""
    lang_index = (F.array_position(F.lit(list(totals)), F.col("lang")) - 1).cast("int")
    total = F.lit([float(count) for count in totals.values()])[lang_index]
    freqs = counts.select(
        lang_index.alias("number"), "gram", (F.col("n") / total).alias("share")
    )
    return (
        freqs.filter(F.col("share") >= min_share)
        .withColumn("greatest", F.max("share").over(Window.partitionBy("gram")))
        .filter(F.col("share") >= min_ratio * F.col("greatest"))
    )


def _build_mask_words(members: DataFrame) -> DataFrame:
    """Return the index (`word`) and `bits` of each nonzero 64-bit word in the mask table."""
    slots = (
        F.shiftright("gram", i * _SLOT_BITS).bitwiseAND(_SLOTS - 1)
        for i in range(_PROBES)
    )
    probes = members.select("number", F.explode(F.array(*slots)).alias("slot"))
    bit_index = (F.shiftright("number", 3) * _SLOTS + F.col("slot")) * 8 + F.col(
        "number"
    ) % 8
    return (
        probes.select(bit_index.alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
    )
