"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two WORDS",
    "1 2 3 …",
    "É é İß 😀 漢字\x0b\x1cx",
    "a " * 9,
]


def generate_text(
    seed: int, num_words: int, syllables: str = "ba ce di fo gu ha je ki lo mu"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join("".join(rng.choices(syllable_list, k=3)) for _ in range(num_words))


def documents(spark: SparkSession, rows: Iterable[tuple | str | None]) -> DataFrame:
    """Build documents from (id, text, language, source) tuples, or from texts with index as ID."""
    tuples = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    columns = ("doc_id", "text", "lang", "source")
    return make_df(spark, (dict(zip(columns, row)) for row in tuples), DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's own, plus one whose name needs escaping."""
    extra_columns = (
        F.lit("theirs").alias(name) for name in ("row", "odd.`name`", *names)
    )
    return df.select("*", *extra_columns)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def plan_uses_python(df: DataFrame) -> bool:
    return any(
        marker in get_executed_plan(df)
        for marker in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )
