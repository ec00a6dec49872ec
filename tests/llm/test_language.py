"""These tests use synthetic languages generated from random syllables."""

from __future__ import annotations

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from rowtide.llm import language
from rowtide.llm.language import fit_filters, detect_language, filter_by_language
from tests.building import collect_rows, collect_values
from tests.llm.corpus import (
    documents,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)

LANGUAGE_NAMES = [f"l{number:02d}" for number in range(11)]


def generate_language_text(lang: str, seed: int, num_words: int = 60) -> str:
    rng = random.Random(lang)
    syllables = (rng.choice("bcdfgklmnprstß") + rng.choice("aeiouéø") for _ in range(9))
    return generate_text(seed, num_words, " ".join(syllables))


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (n, generate_language_text(lang, n), lang)
        for lang in LANGUAGE_NAMES
        for n in range(30)
    ]
    rows += [
        (1, generate_language_text("l01", 1, 20), "l00"),
        (None, None, "l00"),
        (2, "123", "digits"),
        (3, "x", None),
    ]
    return fit_filters(with_conflicting_columns(documents(spark, rows), "gram", "n"))


def test_detects_language_of_unseen_texts(spark, filters):
    rows = [
        (n, generate_language_text(lang, n, 8).title(), lang)
        for lang in LANGUAGE_NAMES
        for n in range(100, 120)
    ]
    rows.append(
        (
            0,
            f"{generate_language_text('l02', 1, 500)} {generate_language_text('l10', 1, 100_000)}",
            "l10",
        )
    )
    predictions = detect_language(documents(spark, rows), filters)
    assert filters.languages == tuple(
        LANGUAGE_NAMES
    ) and "Exchange" not in get_executed_plan(predictions)
    for lang, predicted, score in collect_rows(
        predictions, "lang", "lang_pred", "score"
    ):
        assert lang == predicted and 0.8 < score <= 1


def test_mislabeled_text_does_not_contaminate_filter(filters):
    [hit_rates] = filters.known_shares(pa.array([generate_language_text("l01", 1, 20)]))
    assert hit_rates[0] < 0.4 and hit_rates[1] > 0.95


def test_corrects_for_false_positives_in_saturated_filter(filters):
    noise = (np.random.default_rng(0).random(filters.masks.shape[1]) < 0.8).astype(
        np.uint8
    )
    masks = filters.masks.copy()
    fp_rates = filters.false_positive_rates.copy()
    masks[0] |= noise
    fp_rates[0] = 0.8**3
    texts = pa.array([generate_language_text("l05", 1, 2000)])
    hit_rates = replace(
        filters, masks=masks, false_positive_rates=fp_rates
    ).known_shares(texts)
    assert hit_rates == pytest.approx(filters.known_shares(texts), abs=0.1)


def test_texts_without_letters_are_undetermined(spark, filters):
    rows = [None, "", " \n", "12 … 😀", "\u0301", (None, None), (None, None), (9, "漢")]
    docs = with_conflicting_columns(documents(spark, rows), "score", "found")
    actual = collect_rows(detect_language(docs, filters), "lang_pred", "score", "found")
    assert actual == [("l00", 0, "theirs"), *[("und", 0, "theirs")] * 7]


def test_keeps_only_recognized_and_requested_languages(spark, filters):
    texts = [
        generate_language_text("l03", 1),
        generate_language_text("l04", 1),
        "xqzw " * 20,
        "42",
        None,
    ]
    docs = with_conflicting_columns(documents(spark, texts), "lang_pred")
    assert collect_rows(filter_by_language(docs, filters)) == collect_rows(docs)[:2]
    assert collect_values(
        filter_by_language(docs, filters, languages=["l04"]), "doc_id"
    ) == [1]


def test_empty_training_set_predicts_undetermined(spark):
    empty_docs = documents(spark, [])
    empty_filters = fit_filters(empty_docs)
    assert collect_values(
        detect_language(documents(spark, ["text"]), empty_filters), "lang_pred"
    ) == ["und"]
    assert filter_by_language(empty_docs, empty_filters).count() == 0


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError):
        fit_filters(documents(spark, [(0, "text", lang) for lang in "abc"]))
