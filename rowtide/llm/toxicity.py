"""Score toxicity by comparing a text's likelihood under two Kneser-Ney bigram models.

Separately trained models differ by chance on every rare word, and that noise outweighs the few
informative words. Both models therefore use the same counts, split between the classes (Kneser-Ney
on fractional counts; Zhang and Chiang, 2014). A bigram backs off to the class shares of its two
words, and a word to the overall class share, unless its own evidence differs significantly.
Evidence is a continuation count (distinct preceding words), so duplicated passages count only once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.frames import (
    prefix_columns,
    share,
    get_shuffle_partitions,
    text_or_empty,
    restore_columns,
)
from rowtide.llm.text import chunk_texts, hash_words
from rowtide.sources.files import materialize

# With a discount of 1, words and bigrams seen only once need no entry in the model.
_DISCOUNT = 1
# Prior odds that an n-gram is used differently by the two classes.
_OWN_SHARE_PRIOR_ODDS = 1e-3
# Maximum toxic fraction of the sample. Rare words are easier to detect against a majority class.
_TOXIC_FRACTION = 0.2
# Words are keyed by 32 bits of their hash; `_START` is the start-of-text token.
_START, _WORD_MASK = 0, 2**32 - 1


@dataclass(frozen=True, eq=False)
class _LookupTable:
    """Map sorted `keys` to rows of `values`; the last row is the default for missing keys."""

    keys: np.ndarray
    values: np.ndarray

    def __getitem__(self, wanted: np.ndarray) -> np.ndarray:
        unique_keys, inverse_indices = np.unique(wanted, return_inverse=True)
        row_indices = np.searchsorted(self.keys, unique_keys)
        if len(self.keys):
            row_indices[self.keys.take(row_indices, mode="clip") != unique_keys] = len(
                self.keys
            )
        return self.values.take(row_indices[inverse_indices], axis=0)


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """The two bigram models; each quantity has a non-toxic column followed by a toxic column.

    `words` holds a word's continuation probability, then the backoff mass and the total count of
    the bigrams that start with it. `pairs` holds discounted bigram counts.
    """

    words: _LookupTable
    pairs: _LookupTable
    prior_log_odds: float

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the mean word log-probability per text and class, or 0 for text without words."""
        words, text_indices = _compute_word_keys(texts)
        is_first = np.diff(text_indices, prepend=-1) != 0
        word_stats = self.words[words]
        prev_stats = np.roll(word_stats, 1, axis=0)
        prev_stats[is_first] = self.words[np.array([_START])]
        bigram_counts = self.pairs[_get_previous_words(words, is_first) << 32 | words]
        log_probs = np.log(
            (bigram_counts + prev_stats[:, 2:4] * word_stats[:, :2]) / prev_stats[:, 4:]
        )
        sums = np.column_stack(
            [np.bincount(text_indices, column, len(texts)) for column in log_probs.T]
        )
        return (
            sums
            / np.maximum(np.bincount(text_indices, minlength=len(texts)), 1)[:, None]
        )


def fit_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    *,
    max_examples: int = 10_000,
    max_characters: int = 50_000_000,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Fit a model on a sample of the documents labelled toxic (1) or non-toxic (0) in `labels_df`.

    Documents are sampled by id hash. The sample has at most `max_examples` full texts totalling at
    most `max_characters`, which bounds the model size. Null ids and labels are skipped, an id with
    both labels is treated as toxic, and rows are deduplicated. If either class has no words, the
    two models are identical and every text scores the smoothed fraction of toxic labels.
    """
    id_labels_df = (
        labels_df.select(
            F.col(id_column).alias("id"), (F.col(label).cast("int") > 0).alias("toxic")
        )
        .dropna()
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
    )
    n_toxic, n_non_toxic = id_labels_df.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    texts_df = docs_df.select(
        F.col(id_column).alias("id"), text_or_empty(text).alias("text")
    )
    max_toxic = math.ceil(max_examples * _TOXIC_FRACTION)
    sampled_ids_df = _sample_ids(
        id_labels_df.filter("toxic"), n_toxic, max_toxic
    ).union(
        _sample_ids(
            id_labels_df.filter("not toxic"), n_non_toxic, max_examples - max_toxic
        )
    )
    bigrams_df = _count_bigrams(
        _select_training_examples(texts_df, sampled_ids_df, max_characters)
    )
    return ToxicityModel(
        *_build_smoothed_tables(bigrams_df), math.log((n_toxic + 1) / (n_non_toxic + 2))
    )


def score_toxicity(
    docs_df: DataFrame,
    model: ToxicityModel,
    *,
    text: str = "text",
    reference_words: int = 250,
) -> DataFrame:
    """Add `score`, `predicted` and `log_ratio`, replacing any existing columns with those names.

    `log_ratio` is the full text's toxic minus non-toxic log-likelihood, per word. `score` is the
    probability that a text of `reference_words` such words is toxic, and `predicted` is 1 if
    `score` is at least 0.5. Null text or text without words has ratio 0 and scores the fraction of
    toxic labels. There is no shuffle: duplicate rows are kept and empty input gives empty output.
    """
    broadcast_model = share(docs_df.sparkSession, model)

    @F.arrow_udf("double")
    def log_ratio(texts: pa.Array) -> pa.Array:
        log_probs = np.concatenate(
            [
                broadcast_model.value.log_likelihoods(chunk)
                for chunk in chunk_texts(texts)
            ]
        )
        return pa.array(log_probs[:, 1] - log_probs[:, 0])

    log_odds = reference_words * F.col("log_ratio") + model.prior_log_odds
    scored_df = (
        prefix_columns(docs_df, log_ratio=log_ratio(text_or_empty(text)))
        .withColumn("score", 1 / (1 + F.exp(-log_odds)))
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )
    return restore_columns(scored_df, "score", "predicted", "log_ratio")


def _sample_ids(id_labels_df: DataFrame, n_ids: int, wanted: int) -> DataFrame:
    """Sample the `wanted` ids with the lowest hashes, prefiltering to avoid sorting all `n_ids`."""
    hash_threshold = int(min((2 * wanted + 100) / max(n_ids, 1), 1) * 2**62)
    ranked_df = id_labels_df.withColumn(
        "rank", F.shiftrightunsigned(F.xxhash64("id"), 2)
    )
    return (
        ranked_df.filter(F.col("rank") <= hash_threshold).orderBy("rank").limit(wanted)
    )


def _select_training_examples(
    texts_df: DataFrame, sampled_ids_df: DataFrame, max_characters: int
) -> DataFrame:
    """Select the sampled texts by ascending `rank`, up to a total length of `max_characters`."""
    examples_df = texts_df.join(F.broadcast(sampled_ids_df), "id").select(
        "rank", "toxic", "text"
    )
    examples_df = materialize(
        examples_df.filter(F.length("text") <= max_characters).distinct(), "examples"
    )
    lengths_df = examples_df.groupBy("rank").agg(
        F.sum(F.length("text")).alias("length")
    )
    cumulative_df = lengths_df.withColumn(
        "so_far", F.sum("length").over(Window.orderBy("rank"))
    )
    [last_rank] = (
        cumulative_df.filter(F.col("so_far") <= max_characters)
        .agg(F.max("rank"))
        .first()
    )
    return examples_df.filter(F.col("rank") <= F.lit(last_rank))


def _count_bigrams(examples_df: DataFrame) -> DataFrame:
    """Return each bigram (`pair`) with its `count`, `toxic_rate` and continuation counts."""

    def extract_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["toxic"].to_numpy(zero_copy_only=False).astype(np.int8)
            for texts in chunk_texts(batch["text"]):
                words, text_indices = _compute_word_keys(texts)
                is_first = np.diff(text_indices, prepend=-1) != 0
                prev_words = _get_previous_words(words, is_first)
                columns = [
                    prev_words << 32 | words,
                    _get_previous_words(prev_words, is_first),
                    labels[text_indices],
                ]
                yield pa.record_batch(columns, ["pair", "context", "toxic"])
                labels = labels[len(texts) :]

    count = F.col("count")
    toxic_count = F.col("toxic")
    return materialize(
        examples_df.repartition(get_shuffle_partitions(examples_df), "rank")
        .mapInArrow(extract_bigrams, "pair long, context long, toxic byte")
        .groupBy("pair", "context")
        .agg(F.count("*").alias("count"), F.sum(toxic_count).alias("toxic"))
        .groupBy("pair")
        .agg(
            F.sum(count).alias("count"),
            (F.sum(toxic_count) / F.sum(count)).alias("toxic_rate"),
            *_aggregate_evidence(toxic_count / count),
        ),
        "word-pairs",
    )


def _build_smoothed_tables(bigrams_df: DataFrame) -> tuple[_LookupTable, _LookupTable]:
    """Build the smoothed unigram and bigram lookup tables for `ToxicityModel`."""
    word_columns = {
        "previous": F.shiftrightunsigned("pair", 32),
        "word": F.pmod("pair", F.lit(2**32)),
    }
    bigrams_df = bigrams_df.withColumns(word_columns)
    words_df = materialize(
        bigrams_df.groupBy("word").agg(*_aggregate_evidence(F.col("toxic_rate"))),
        "words",
    )
    [base_rate] = words_df.agg(F.sum("toxic_contexts") / F.sum("contexts")).first()
    if base_rate is None or not 0 < base_rate < 1:
        return _empty_lookup_table([1.0] * 6), _empty_lookup_table([0.0] * 2)
    words_df = words_df.withColumn("share", _estimate_toxic_share(F.lit(base_rate)))
    informative_df = words_df.filter(F.col("share") != base_rate)
    odds_ratios_df = F.broadcast(
        informative_df.select("word", _odds(F.col("share")) / _odds(F.lit(base_rate)))
    )
    backoff_odds = _odds(F.lit(base_rate)) * F.col("first_lean") * F.col("second_lean")
    bigrams_df = (
        bigrams_df.join(
            odds_ratios_df.toDF("previous", "first_lean"), "previous", "left"
        )
        .join(odds_ratios_df.toDF("word", "second_lean"), "word", "left")
        .fillna(1.0, ["first_lean", "second_lean"])
        .withColumn("share", _estimate_toxic_share(backoff_odds / (1 + backoff_odds)))
    )
    discounted_counts = _split_by_class(F.col("count") - _DISCOUNT)
    repeated_df = bigrams_df.filter(F.col("count") > _DISCOUNT).select(
        "pair", *discounted_counts
    )
    return _build_unigram_table(words_df, bigrams_df), _collect_lookup_table(
        repeated_df, [0.0] * 2
    )


def _build_unigram_table(words_df: DataFrame, bigrams_df: DataFrame) -> _LookupTable:
    """Build the unigram table, spreading backoff mass evenly over known words and one OOV token."""
    contexts = F.col("contexts")
    backoff_mass = list(map(F.sum, _split_by_class(F.lit(_DISCOUNT))))
    vocab_size, *sums = words_df.agg(
        F.count("*"), *backoff_mass, *map(F.sum, _split_by_class(contexts))
    ).first()
    oov_probs = [
        mass / (vocab_size + 1) / total for mass, total in zip(sums[:2], sums[2:])
    ]
    continuation_probs = (
        discounted / total + oov_prob
        for discounted, total, oov_prob in zip(
            _split_by_class(contexts - _DISCOUNT), sums[2:], oov_probs
        )
    )
    continuation_df = words_df.filter(contexts > _DISCOUNT).select(
        "word", *continuation_probs
    )
    backoff_df = (
        bigrams_df.groupBy(F.col("previous").alias("word"))
        .agg(
            *backoff_mass,
            *map(F.sum, _split_by_class(F.col("count"))),
            F.max("count").alias("most"),
        )
        .filter(F.col("most") > _DISCOUNT)
        .drop("most")
    )
    return _collect_lookup_table(
        continuation_df.join(backoff_df, "word", "full"),
        [*oov_probs, 1.0, 1.0, 1.0, 1.0],
    )


def _aggregate_evidence(toxic_rate: Column) -> tuple[Column, Column]:
    """Return aggregates for an n-gram's context count, unweighted and weighted by `toxic_rate`."""
    return F.count("*").alias("contexts"), F.sum(toxic_rate).alias("toxic_contexts")


def _estimate_toxic_share(backoff: Column) -> Column:
    """Return an n-gram's own toxic share if Schwarz's criterion (BIC) favours it, else `backoff`."""
    total = F.col("contexts")
    toxic = F.col("toxic_contexts")
    estimate = (toxic + backoff) / (total + 1)
    gain = toxic * F.log(estimate / backoff) + (total - toxic) * (
        F.log1p(-estimate) - F.log1p(-backoff)
    )
    return F.when(
        gain - F.log1p(total) / 2 > -math.log(_OWN_SHARE_PRIOR_ODDS), estimate
    ).otherwise(backoff)


def _split_by_class(count: Column) -> tuple[Column, Column]:
    return (
        F.greatest(1 - F.col("share"), F.lit(math.ulp(1.0))) * count,
        F.col("share") * count,
    )


def _odds(probability: Column) -> Column:
    return probability / (1 - probability)


def _collect_lookup_table(df: DataFrame, defaults: list[float]) -> _LookupTable:
    """Collect a table keyed by the first column, using `defaults` for nulls and missing keys."""
    keys, *columns = (
        df.toDF(*(f"c{n}" for n in range(len(df.columns)))).toArrow().columns
    )
    order = np.argsort(keys.to_numpy())
    filled = [
        column.fill_null(default).to_numpy()[order]
        for column, default in zip(columns, defaults)
    ]
    return _LookupTable(
        keys.to_numpy()[order], np.vstack([np.column_stack(filled), defaults])
    )


def _empty_lookup_table(defaults: list[float]) -> _LookupTable:
    return _LookupTable(np.empty(0, np.int64), np.array([defaults]))


def _compute_word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, text_indices = hash_words(texts)
    return np.maximum(hashes.view(np.int64) & _WORD_MASK, _START + 1), text_indices


def _get_previous_words(words: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    return np.where(is_first, _START, np.roll(words, 1))
