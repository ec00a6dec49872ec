from __future__ import annotations

import random
import re

import pytest

from rowtide.llm.decontamination import (
    SearchConfig,
    drop_contaminated,
    find_contamination,
)
from tests.building import make_df, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)


def make_items_df(spark, rows):
    pairs = (row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows))
    return make_df(
        spark,
        ({"item_id": item_id, "text": text} for item_id, text in pairs),
        "item_id long, text string",
    )


def plain_shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def reference_matches(
    texts, items, threshold: float = 0.8
) -> list[tuple[int, int, float]]:
    shingles_by_item = list(map(plain_shingles, items))
    return [
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in enumerate(map(plain_shingles, texts))
        for item_id, item_shingles in enumerate(shingles_by_item)
        if item_shingles
        and len(item_shingles & doc_shingles) / len(item_shingles) >= threshold
    ]


@pytest.mark.parametrize(
    "search",
    [SearchConfig(), SearchConfig(threshold=0.4), SearchConfig(block_bytes=8000)],
)
def test_matches_equal_brute_force_reference(spark, search):
    rng = random.Random(0)
    items = [
        generate_text(i, num_words)
        for i, num_words in enumerate([5, 6, 9, 14, 20, 37, 70, 200, 600] * 3)
    ]
    texts = []
    for i in range(250):
        item_words = rng.choice(items).split()
        excerpt = item_words[: round(len(item_words) * rng.uniform(0.5, 1.2))]
        split_at = rng.choice([0, len(excerpt) // 2])
        filler = [
            generate_text(1000 + 3 * i + k, rng.choice([0, 3, 100, 3000]))
            for k in range(3)
        ]
        texts.append(
            " ".join(
                [
                    filler[0],
                    *excerpt[split_at:],
                    filler[1],
                    *excerpt[:split_at],
                    filler[2],
                ]
            )
        )
    matches_df = find_contamination(
        documents(spark, texts), make_items_df(spark, items), search
    )
    expected = reference_matches(texts, items, search.threshold)
    assert 50 < len(expected) < 230
    assert collect_rows(matches_df, "doc_id", "item_id", "containment") == expected


def test_threshold_is_inclusive_and_matching_ignores_case_and_punctuation(spark):
    item_words = generate_text(1, 14).split()
    long_text = f"{generate_text(2, 200_000)} {' '.join(item_words[:12])}"
    texts = [long_text, " ".join(item_words[:11]), ",\n".join(item_words).upper()]
    matches_df = find_contamination(
        documents(spark, texts), make_items_df(spark, [" ".join(item_words)])
    )
    assert collect_rows(matches_df) == [(0, 0, 8, 10, 0.8), (2, 0, 10, 10, 1.0)]


def test_longer_items_need_shorter_signatures():
    loads = [SearchConfig().tune(item_class)[1] for item_class in range(12)]
    assert loads[0] < 1e-5 and loads[3] < loads[6] < loads[11] and loads[11] > 2


def test_handles_null_duplicate_and_edge_case_rows(spark):
    item = generate_text(1, 20)
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            (20, item),
            (20, item),
            (None, item),
            (21, "just two words"),
        ],
    )
    items_df = make_items_df(
        spark, [None, "", "two, words", (None, item), (7, item), (7, item)]
    )
    matches_df = find_contamination(
        with_conflicting_columns(docs_df, "item_id"),
        with_conflicting_columns(items_df, "doc_id"),
    )
    expected = [(None, None), (None, 7), (4, 2), *[(20, None)] * 2, *[(20, 7)] * 2]
    assert collect_rows(matches_df, "doc_id", "item_id") == expected


def test_preserves_clean_documents_without_shuffle(spark):
    item = generate_text(1, 20)
    docs_df = with_conflicting_columns(
        documents(spark, [f"Quote: {item}!", *EDGE_CASE_TEXTS]),
        "item_id",
        "containment",
    )
    clean_df = drop_contaminated(docs_df, make_items_df(spark, [item]))
    assert collect_rows(clean_df) == collect_rows(docs_df)[
        1:
    ] and "Exchange" not in get_executed_plan(clean_df)


def test_drops_contaminated_documents_across_all_item_blocks(spark):
    items = [generate_text(i, 20) for i in range(6)]
    docs_df = documents(spark, [*items, "clean"])
    clean_df = drop_contaminated(
        docs_df, make_items_df(spark, items), SearchConfig(block_bytes=500)
    )
    assert collect_rows(clean_df, "text") == [("clean",)]


def test_empty_documents_or_items_yield_no_matches(spark):
    assert (
        find_contamination(documents(spark, []), make_items_df(spark, ["a b"])).count()
        == 0
    )
    assert (
        drop_contaminated(documents(spark, ["a b"]), make_items_df(spark, [])).count()
        == 1
    )
