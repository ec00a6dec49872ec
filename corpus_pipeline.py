"""Five-stage pipeline that converts raw documents into shuffled training tokens.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the document schema. See the corresponding operator in `rowtide.llm` for
how each stage handles nulls, empty text, duplicate rows and empty tables.

    spark-submit corpus_pipeline.py DATA OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm import decontamination, language, simhash
from rowtide.llm.frames import prefix_columns, read_table, restore_columns
from rowtide.llm.queries import (
    fit_language_filters,
    write_and_describe_tokens,
    sample_with_temperature,
    write_token_dataset,
)
from rowtide.llm.token_files import TokenFiles
from rowtide.session import build_session
from rowtide.sources.files import Folder, materialize, temporary_copies, write_parquet

# Marker file that records the input directory of a build.
_ORIGIN_FILE = "origin.txt"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus's labelled languages.

    A corpus with no language labels is returned unchanged, since no filters can be fitted.
    """
    filters = fit_language_filters(docs)
    return language.filter_by_language(docs, filters) if filters.languages else docs


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of documents linked by SimHash Hamming distance <= 3."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle using temperature-scaled source weights; copies keep their `doc_id`."""
    required_columns = {name: F.col(name) for name in ("doc_id", "text", "source")}
    return restore_columns(
        sample_with_temperature(prefix_columns(docs, **required_columns))
    )


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token ids in shuffled order and return per-document metadata read from the output.

    Order is preserved within each chunk of the mixture; chunks follow Spark's file read order.
    """
    return write_and_describe_tokens(docs, by_id=False)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, output: str) -> TokenFiles:
    """Like `run`, but checkpoint each stage to `output/<stage name>` and return the token files.

    A stage's directory is published only on completion, so an interrupted build resumes from the
    first missing stage. Raises FileExistsError if `output` was started from a different data
    directory. Completed stages leave no intermediate results in shared storage.
    """
    folder = Folder(spark, output)
    docs = read_table(spark, sf_dir, "documents")
    if not folder.holds(_ORIGIN_FILE):
        folder.publish_text(_ORIGIN_FILE, sf_dir)
    if (origin := folder.read_text(_ORIGIN_FILE)).rstrip("/") != sf_dir.rstrip("/"):
        raise FileExistsError(f"{output} holds a build of {origin}")
    *document_stages, (token_stage_name, _) = STAGES
    for name, stage in document_stages:
        if not folder.holds(name):
            with temporary_copies(spark), folder.drafting(name) as staging_path:
                write_parquet(stage(spark, docs, sf_dir), staging_path)
        docs = spark.read.schema(docs.schema).parquet(f"{folder.path}/{name}")
    if not folder.holds(token_stage_name):
        with folder.drafting(token_stage_name) as staging_path:
            write_token_dataset(docs, staging_path, by_id=False)
    return TokenFiles(spark, f"{folder.path}/{token_stage_name}")


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into shuffled training tokens."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder, or that of a build to go on with")
    args = parser.parse_args()
    files = run_with_checkpoints(
        build_session("corpus pipeline"), args.data, args.output
    )
    doc_count, token_count = (
        files.documents().agg(F.count("*"), F.sum("n_tokens")).first()
    )
    print(f"{doc_count} documents with {token_count or 0} tokens are in {files.path}")


if __name__ == "__main__":
    main()
