from __future__ import annotations

import math
from collections import Counter
from itertools import count

import pytest
from pyspark.sql import functions as F

from rowtide.llm import mixing
from rowtide.llm.mixing import replicate, compute_sampling_rates
from tests.building import make_df, collect_rows
from tests.llm.corpus import documents, plan_uses_python, with_conflicting_columns


def make_rates_df(spark, **rates: float):
    rows = ({"source": source, "rate": rate} for source, rate in rates.items())
    return make_df(spark, rows, "source string, rate double")


def reference_poisson(rate: float, quantile: float) -> int:
    cdf = 0.0
    for copies in count():
        cdf += math.exp(copies * math.log(rate) - rate - math.lgamma(copies + 1))
        if cdf > quantile:
            return copies


def test_computes_sampling_rates_from_source_sizes_and_weights(spark):
    rows = [
        (1, "x" * 30, "", "a"),
        (2, "x" * 10, "", None),
        (3, "x" * 60, "", "c"),
        (4, None, "", "d"),
    ]
    weights = {"a": 3, None: 1, "d": 5, "absent": 7}
    rates = compute_sampling_rates(
        documents(spark, rows), weights, epochs=2, size=F.length("text")
    )
    assert collect_rows(rates) == [
        (None, 10, 0.25, 5),
        ("a", 30, 0.75, 5),
        ("c", 60, 0, 0),
        ("d", 0, 0, 0),
    ]


def test_temperature_flattens_source_distribution(spark):
    docs = documents(spark, [(n, "", "", "big" if n else "small") for n in range(10)])
    shares = collect_rows(
        compute_sampling_rates(docs, temperature=2), "source", "target_share"
    )
    assert shares == [("big", 0.75), ("small", 0.25)]


@pytest.mark.parametrize("broadcast_values", [10**6, 0])
def test_copy_counts_match_inverse_poisson_cdf(
    spark, tiny_pieces, monkeypatch, broadcast_values
):
    monkeypatch.setattr(mixing, "_BROADCAST_VALUES", broadcast_values)
    rates = {"rare": 0.2, "usual": 3.0, "huge": 2500.0}
    sources = [*["rare"] * 150, *["usual"] * 50, *["huge"] * 3]
    docs = documents(spark, [(n, "", "", source) for n, source in enumerate(sources)])
    doc_hashes = collect_rows(
        docs.select("doc_id", F.xxhash64(F.lit(7), "doc_id", "text"))
    )
    expected = [
        (doc_id, copy)
        for doc_id, doc_hash in doc_hashes
        for copy in range(
            reference_poisson(rates[sources[doc_id]], doc_hash % 2**64 / 2**64)
        )
    ]
    assert (
        collect_rows(
            replicate(docs, make_rates_df(spark, **rates), seed=7), "doc_id", "copy"
        )
        == expected
    )


def test_mixture_matches_target_weights_in_every_slice(spark):
    source = F.when(F.col("id") < 18_000, "web").otherwise("books").alias("source")
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), source, F.lit("").alias("text")
    )
    rates = compute_sampling_rates(docs, {"web": 1, "books": 1})
    mixed = replicate(docs, rates)
    table = mixed.toArrow()
    assert table.num_rows == pytest.approx(20_000, rel=0.03)
    for start in range(0, 18_000, 2000):
        assert Counter(table["source"][start : start + 2000].to_pylist())[
            "web"
        ] in range(900, 1100)
    keys = table["shuffle_key"].to_pylist()
    assert keys == sorted(keys) and not plan_uses_python(mixed)
    assert replicate(docs.repartition(3), rates).toArrow() == table


def test_preserves_edge_case_rows_and_extra_columns(spark):
    rows = [
        (1, None, None, None),
        (1, None, None, None),
        (None, "x" * 10**6, None, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "copy", "rate", "least")
    mixed = replicate(docs, compute_sampling_rates(docs, epochs=8))
    assert mixed.columns[-6:] == [
        "row",
        "odd.`name`",
        "rate",
        "least",
        "copy",
        "shuffle_key",
    ]
    copies = Counter(
        collect_rows(mixed.select("doc_id", "copy", F.length("text"), "rate"))
    )
    assert copies[1, 0, None, "theirs"] == 2 and copies[None, 0, 10**6, "theirs"] == 1


def test_samples_null_ids_independently_and_spreads_duplicates_across_partitions(
    spark, tiny_pieces
):
    text = F.when(F.col("id") % 2 == 0, "same").otherwise(F.col("id").cast("string"))
    columns = {"doc_id": F.lit(None).cast("long"), "text": text, "source": F.lit("web")}
    mixed = replicate(
        spark.range(0, 4000, 1, 40).withColumns(columns), make_rates_df(spark, web=3.0)
    )
    rows = collect_rows(mixed.select("text", "copy", F.spark_partition_id()))
    assert len(set(Counter(text for text, *_ in rows).values())) > 5
    partition_counts = Counter(
        partition_id for text, copy, partition_id in rows if (text, copy) == ("same", 0)
    )
    assert partition_counts.total() == 2000 and max(partition_counts.values()) < 800


def test_empty_input_or_weights_return_no_rows(spark):
    empty_docs = documents(spark, [])
    single_doc = documents(spark, ["text"])
    assert replicate(empty_docs, compute_sampling_rates(empty_docs)).count() == 0
    assert replicate(single_doc, compute_sampling_rates(single_doc, {})).count() == 0


@pytest.mark.parametrize(
    "settings", [{"weights": {"a": -1}}, {"temperature": 0}, {"epochs": math.nan}]
)
def test_rejects_invalid_sampling_settings(spark, settings):
    with pytest.raises(ValueError):
        compute_sampling_rates(documents(spark, []), **settings)
