"""Queries that run the corpus operators with production settings.

Each query takes a SparkSession and a directory of Parquet tables. Any output files are written to a
new directory in shared storage.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm import decontamination, language, mixing, sharding, simhash, toxicity
from rowtide.llm.encoding import Encoder, get_tokenizer_path
from rowtide.llm.frames import is_held_out, read_table
from rowtide.llm.secret_scan import BASE_RULES, BlobLedger
from rowtide.llm.token_files import TokenFiles, checksum
from rowtide.session import new_scratch_dir

log = logging.getLogger(__name__)

SHARDS = 64
# Weight sources by the square root of their size to downweight dominant ones.
MIXING_TEMPERATURE = 2.0
VOCABULARY, END_ID = "word_bpe_49k.json", 1


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard the documents by id and read their shard assignments back from the output files."""
    shards = sharding.make_shard_names(SHARDS)
    path = new_scratch_dir(spark, "shards")
    sharded = sharding.write_shards(
        read_table(spark, sf_dir, "documents"), path, shards
    )
    return sharded.select("doc_id", "slot", "shard")


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def scan_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document counts and a digest of base rule findings, plus `spans` for all rules."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        fields = ("kind", "start", "end")
        spans = F.transform(
            findings, lambda x: F.concat_ws(":", *(x[field] for field in fields))
        )
        return F.array_join(spans, ",")

    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    base_kinds = [rule.kind for rule in BASE_RULES]
    return (
        BlobLedger(spark, new_scratch_dir(spark, "ledger"))
        .scan(docs)
        .select(
            "doc_id",
            *(
                F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
                for kind in base_kinds
            ),
            F.sha2(format_spans(filter_findings(*base_kinds)), 256).alias(
                "base_sha256"
            ),
            format_spans(F.col("findings")).alias("spans"),
        )
    )


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample and shuffle the documents into a mixture with roughly the same character count."""
    return sample_with_temperature(read_table(spark, sf_dir, "documents"))


def write_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write token ids in document id order and read per-document metadata back from the files."""
    return write_and_describe_tokens(read_table(spark, sf_dir, "documents"), by_id=True)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the matched item and its overlap."""
    docs, items = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, items)


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with models trained on the labels that are not `held_out`."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_model(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out())
    )
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect each document's language with filters fitted on documents that are not `held_out`."""
    docs = read_table(spark, sf_dir, "documents")
    predictions = language.detect_language(
        docs.select("doc_id", "text"), fit_language_filters(docs)
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def fit_language_filters(docs: DataFrame) -> language.LanguageFilters:
    return language.fit_filters(docs.filter(~is_held_out()))


def sample_with_temperature(docs: DataFrame) -> DataFrame:
    rates = mixing.compute_sampling_rates(
        docs, temperature=MIXING_TEMPERATURE, size=F.length("text")
    )
    return mixing.replicate(docs, rates)


def write_token_dataset(docs: DataFrame, path: str, by_id: bool) -> TokenFiles:
    encoder = Encoder(get_tokenizer_path(VOCABULARY), END_ID, word_by_word=True)
    return TokenFiles(docs.sparkSession, path).write(docs, encoder, by_id=by_id)


def write_and_describe_tokens(docs: DataFrame, by_id: bool) -> DataFrame:
    """Write a token dataset and read back each document's offset, token count and checksum."""
    files = write_token_dataset(
        docs, new_scratch_dir(docs.sparkSession, "tokens"), by_id
    )
    log.info("the token dataset is in %s", files.path)
    return files.documents().select(
        "doc_id", "start", "n_tokens", checksum("ids").alias("ids_crc32")
    )
