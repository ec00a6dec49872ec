"""Check the built-in corpus queries and pipeline against pure Python references on the test datasets."""

from __future__ import annotations

import hashlib
import struct
import zlib
from collections import Counter
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

import corpus_pipeline
from rowtide.llm import queries
from rowtide.llm.encoding import get_tokenizer_path
from rowtide.llm.frames import read_table
from rowtide.llm.sharding import build_lookup_table, make_shard_names
from rowtide.sources.files import materialize
from tests.building import collect_rows, collect_values
from tests.llm.corpus import documents, with_conflicting_columns
from tests.llm.test_decontamination import reference_matches
from tests.llm.test_secret_scan import plain_findings
from tests.llm.test_sharding import expected_shard
from tests.llm.test_simhash import reference_components, plain_simhash


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def texts(folder) -> list[str]:
    """Return the document texts indexed by doc_id, which starts at 0."""
    return (
        pq.read_table(f"{folder}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.fixture(scope="module")
def items(folder) -> list[str]:
    return (
        pq.read_table(f"{folder}/benchmark.parquet")
        .sort_by("item_id")["text"]
        .to_pylist()
    )


def stage_results(spark, docs, folder) -> list:
    results = []
    for name, stage in corpus_pipeline.STAGES:
        results.append(docs := materialize(stage(spark, docs, folder), name))
    return results


def test_shard_documents(spark, folder, texts):
    lookup_table = build_lookup_table(make_shard_names(queries.SHARDS))
    expected = [
        (doc_id, expected_shard(doc_id, lookup_table)) for doc_id in range(len(texts))
    ]
    assert (
        collect_rows(queries.shard_documents(spark, folder), "doc_id", "shard")
        == expected
    )


def test_simhash_components(spark, folder, texts):
    fingerprints = list(map(plain_simhash, texts))
    expected = zip(
        range(len(texts)),
        (f"{fp:016x}" for fp in fingerprints),
        reference_components(fingerprints, 3),
    )
    assert collect_rows(queries.simhash_components(spark, folder)) == list(expected)


def test_scan_secrets(spark, folder, texts):
    actual = collect_rows(queries.scan_secrets(spark, folder))
    for (_, *counts, digest, spans), base_findings in zip(
        actual, map(plain_findings, texts), strict=True
    ):
        expected_spans = [
            f"{kind}:{start}:{end}" for kind, start, _, end in base_findings
        ]
        kind_counts = Counter(kind for kind, *_ in base_findings)
        assert counts == [
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        ]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert set(expected_spans) <= set(spans.split(","))


def test_mix_sources(spark, folder, texts):
    mixed = collect_rows(queries.mix_sources(spark, folder), "doc_id", "text")
    assert all(text == texts[doc_id] for doc_id, text in mixed)
    assert sum(len(text) for _, text in mixed) == pytest.approx(
        sum(map(len, texts)), rel=0.3
    )


def test_write_token_files(spark, folder, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    token_ids = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]
    expected = [
        (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for doc_id, (start, ids) in enumerate(
            zip(accumulate(map(len, token_ids), initial=0), token_ids)
        )
    ]
    assert collect_rows(queries.write_token_files(spark, folder)) == expected


def test_benchmark_contamination(spark, folder, texts, items):
    matches = collect_rows(
        queries.benchmark_contamination(spark, folder),
        "doc_id",
        "item_id",
        "containment",
    )
    assert matches and matches == reference_matches(texts, items)


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored = queries.score_toxicity(spark, folder).join(
        read_table(spark, folder, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        collect_rows(scored.filter("held_out"), "toxic", "predicted")
    )
    assert (
        confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 50 * confusion_matrix[0, 1]
    )


def test_languages_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    predictions = queries.identify_languages(spark, folder).join(
        read_table(spark, folder, "documents"), "doc_id"
    )
    rows = collect_rows(predictions, "doc_id", "held_out", "lang", "lang_pred")
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, *_ in rows
    )
    is_correct = [
        lang == predicted for _, held_out, lang, predicted in rows if held_out
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_each_pipeline_stage_produces_expected_output(spark, folder, texts, items):
    docs = read_table(spark, folder, "documents")
    filtered, deduped, decontaminated, mixed, tokens = stage_results(
        spark, docs, folder
    )
    assert (
        filtered.dtypes
        == deduped.dtypes
        == decontaminated.dtypes
        == mixed.dtypes
        == docs.dtypes
    )
    assert collect_rows(filtered) == collect_rows(docs)
    deduped_ids = set(reference_components(list(map(plain_simhash, texts)), 3))
    assert collect_values(deduped, "doc_id") == sorted(deduped_ids)
    clean_ids = deduped_ids - {doc_id for doc_id, *_ in reference_matches(texts, items)}
    assert collect_values(decontaminated, "doc_id") == sorted(clean_ids) and len(
        clean_ids
    ) < len(deduped_ids) < len(texts)
    sampled_ids = collect_values(mixed, "doc_id")
    assert set(sampled_ids) <= clean_ids and len(set(sampled_ids)) < len(sampled_ids)
    stream_doc_ids = [doc_id for _, doc_id in collect_rows(tokens, "start", "doc_id")]
    assert sorted(stream_doc_ids) == sampled_ids != stream_doc_ids
    summary_cols = "doc_id", "n_tokens", "ids_crc32"
    assert collect_rows(
        corpus_pipeline.run(spark, folder), *summary_cols
    ) == collect_rows(tokens, *summary_cols)


def test_pipeline_resumes_from_failed_stage(
    spark, folder, texts, tmp_path, monkeypatch
):
    def make_stages(**conditions: str) -> list:
        filters = [
            (name, lambda _, docs, __, condition=condition: docs.filter(condition))
            for name, condition in conditions.items()
        ]
        return [*filters, corpus_pipeline.STAGES[-1]]

    error_expr = "raise_error('arranged failure') IS NULL"
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", make_stages(first="doc_id > 0", second=error_expr)
    )
    with pytest.raises(PySparkException, match="arranged failure"):
        corpus_pipeline.run_with_checkpoints(spark, folder, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", make_stages(first=error_expr, second="doc_id <> 1")
    )
    files = corpus_pipeline.run_with_checkpoints(spark, folder, str(tmp_path))
    assert files.path == f"{tmp_path}/token_output"
    assert collect_values(files.documents(), "doc_id") == list(range(2, len(texts)))


def test_pipeline_rejects_checkpoints_from_different_input(spark, folder, tmp_path):
    (tmp_path / "origin.txt").write_text("elsewhere")
    with pytest.raises(FileExistsError, match="a build of elsewhere"):
        corpus_pipeline.run_with_checkpoints(spark, folder, str(tmp_path))


def test_pipeline_handles_edge_case_rows(spark, folder, texts):
    rows = [
        *((n, texts[1], "en") for n in range(1, 9)),
        (None, texts[2] * 500),
        (9, None),
        (10, ""),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows + rows), "copy", "shuffle_key", "score", "identity"
    )
    filtered, deduped, decontaminated, mixed, tokens = stage_results(
        spark, docs, folder
    )
    assert filtered.count() == 18 and collect_values(decontaminated, "doc_id") == [
        None,
        1,
    ]
    assert mixed.dtypes == docs.dtypes and collect_values(
        tokens, "doc_id"
    ) == collect_values(mixed, "doc_id")


def test_pipeline_handles_empty_input(spark, folder):
    results = stage_results(spark, documents(spark, []), folder)
    assert [result.count() for result in results] == [0] * 5
