"""These tests use synthetic text with made-up toxic terms."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from rowtide.llm.toxicity import fit_model, score_toxicity
from tests.building import make_df, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

SYLLABLES = "ba ce di fo gu"
# The last term is toxic only as a bigram; both of its words are common in non-toxic texts.
TOXIC_TERMS = ["zork", "blug", "snarf", "pop hop"]


def written(seed: int, toxic: bool, num_words: int = 120) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, num_words, SYLLABLES).split()
    for i in range(0, num_words, 12):
        words[i] = rng.choice(["pop", "hop"])
    for i in range(5, num_words if toxic else 0, 36):
        words[i] = rng.choice(TOXIC_TERMS)
    return " ".join(words)


def make_labels_df(spark, labels):
    return make_df(
        spark,
        ({"doc_id": doc_id, "toxic": label} for doc_id, label in labels),
        "doc_id long, toxic int",
    )


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 5 == 0)) for n in range(300)]
    rows = [(n, written(n, bool(label))) for n, label in labels]
    # Near-duplicates of one toxic text; the model must not learn their harmless sign-off as toxic.
    near_duplicates = [
        (n, f"{n} {written(0, True)} kind regards") for n in range(300, 340)
    ]
    labels += [
        *((n, 1) for n, _ in near_duplicates),
        (None, 1),
        (1, None),
        (0, 0),
        (999, 1),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, *near_duplicates, rows[1], (None, "x")]),
        "toxic",
        "rank",
    )
    return fit_model(
        docs, with_conflicting_columns(make_labels_df(spark, labels), "text")
    )


def test_classifies_unseen_texts(spark, model):
    texts = [written(1000 + n, n % 2 == 1) for n in range(200)]
    scored = collect_rows(
        score_toxicity(documents(spark, texts), model), "doc_id", "predicted"
    )
    assert sum(doc_id % 2 == predicted for doc_id, predicted in scored) >= 198


def test_learns_toxic_bigrams_but_not_duplicated_boilerplate(spark, model):
    clean_text = generate_text(5, 20, SYLLABLES)
    texts = [
        f"{clean_text} {suffix}"
        for suffix in ("pop hop", "hop pop", "kind regards", "ZORK!")
    ]
    scored = collect_rows(
        score_toxicity(documents(spark, texts), model), "doc_id", "predicted"
    )
    assert [predicted for _, predicted in scored] == [1, 0, 0, 1]


@pytest.mark.parametrize("previous", ["pop", "zork", "babace", "neverseen"])
def test_next_word_probabilities_sum_to_one_for_both_classes(model, previous):
    vocabulary = {word for n in range(300) for word in written(n, n % 5 == 0).split()}
    vocabulary |= {*map(str, range(300, 340)), "kind", "regards"}
    bigram_log_likelihoods = model.log_likelihoods(
        pa.array([f"{previous} {word}" for word in [*vocabulary, "unknown"]])
    )
    next_word_probs = np.exp(
        2 * bigram_log_likelihoods - model.log_likelihoods(pa.array([previous]))
    )
    assert next_word_probs.sum(axis=0) == pytest.approx([1, 1])


def test_log_ratio_is_length_normalized_and_covers_full_text(spark, model):
    toxic_text = written(1, True)
    clean_text = written(2, False, 100_000)
    docs = documents(
        spark,
        [toxic_text, f"{toxic_text} " * 1000, clean_text, clean_text + " zork" * 5000],
    )
    single, repeated, clean, with_toxic_suffix = collect_rows(
        score_toxicity(docs, model), "doc_id", "log_ratio"
    )
    assert (
        single[1] == pytest.approx(repeated[1], abs=0.02)
        and clean[1] < 0 < with_toxic_suffix[1]
    )


def test_scores_edge_case_rows(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, (None, "zork"), (None, "zork")]), "score"
    )
    scored = collect_rows(
        score_toxicity(docs, model), "doc_id", "score", "predicted", "row"
    )
    assert [row[2:] for row in scored] == [(1, "theirs")] * 2 + [(0, "theirs")] * len(
        EDGE_CASE_TEXTS
    )
    assert scored[2][1] == scored[3][1] == pytest.approx(0.3, abs=0.01)
    assert score_toxicity(docs.limit(0), model).count() == 0


@pytest.mark.parametrize(
    ("labels", "bounds"),
    [([], {}), ([(0, 0), (1, 0)], {}), ([(0, 1), (1, 0)], {"max_characters": 9})],
)
def test_log_ratio_is_zero_when_a_class_has_no_training_words(spark, labels, bounds):
    docs = documents(spark, ["zork zork", "fine fine"])
    scored = score_toxicity(
        docs, fit_model(docs, make_labels_df(spark, labels), **bounds)
    )
    assert collect_rows(scored, "log_ratio", "predicted") == [(0.0, 0)] * 2
