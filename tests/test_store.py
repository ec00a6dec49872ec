"""Test that commits are atomic, fault tolerant and efficient as a table grows."""

from __future__ import annotations

import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rowtide import session
from rowtide.operators.combine import make_sum_merge
from rowtide.sources import store as store_module
from rowtide.sources.files import (
    Folder,
    folder_name,
    materialize,
    stream_files,
    temporary_copies,
)
from rowtide.sources.store import Store, Table
from rowtide.streaming.runner import start_foreach_batch
from tests.building import collect_rows, collect_values

LEFT = Table("left")
RIGHT = Table("right", partition_by=("kind",), order_by=("id",))
TOTALS = Table("totals", merge=make_sum_merge("n"))


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "store")


def count_input_directories(df) -> int:
    return len({Path(file_path).parent for file_path in df.inputFiles()})


def test_reader_has_snapshot_isolation(spark, path):
    writer = Store(spark, path)
    writer.commit(add={LEFT: spark.range(2)})
    reader = Store(spark, path)
    writer.commit(replace={LEFT: spark.range(5, 6)}, marks={"step": 2})
    assert (reader.stored_rows(LEFT), writer.stored_rows(LEFT)) == (2, 1)
    assert collect_values(reader.read(LEFT), "id") == [0, 1]
    assert collect_values(Store(spark, path).read(LEFT), "id") == [5]
    assert Store(spark, path).marks == {"step": 2}


def test_failed_commit_leaves_all_tables_unchanged(spark, path):
    df = spark.range(2).withColumn("kind", F.lit("007"))
    Store(spark, path).commit(add={LEFT: df, RIGHT: df})
    failing_df = df.withColumn("id", F.raise_error("stopped").cast("bigint"))
    with pytest.raises(PySparkException, match="stopped"):
        Store(spark, path).commit(
            add={LEFT: df}, replace={RIGHT: failing_df}, marks={"done": True}
        )
    store = Store(spark, path)
    assert (
        collect_rows(store.read(LEFT))
        == collect_rows(store.read(RIGHT))
        == [(0, "007"), (1, "007")]
    )
    assert store.marks == {}


def test_second_concurrent_writer_fails(spark, path):
    first_writer = Store(spark, path)
    second_writer = Store(spark, path)
    first_writer.commit(add={LEFT: spark.range(1)})
    with pytest.raises(FileExistsError):
        second_writer.commit(add={LEFT: spark.range(5)})
    assert Store(spark, path).read(LEFT).count() == 1


def test_empty_append_creates_no_commit(spark, path):
    store = Store(spark, path)
    store.create({LEFT: spark.range(0).schema})
    store.commit(add={LEFT: spark.range(0)})
    assert Store(spark, path).version == 1
    assert store.read(LEFT).collect() == []
    with pytest.raises(LookupError):
        store.read(RIGHT)


def test_merge_table_compacts_small_directories_without_rewriting_base_files(
    spark, path, monkeypatch
):
    monkeypatch.setattr(store_module, "_SMALL_TABLE_ROWS", 0)
    store = Store(spark, path)
    store.commit(add={TOTALS: spark.range(1000).withColumn("n", F.lit(1))})
    base_files = set(store.read(TOTALS).inputFiles())
    for i in range(12):
        store.commit(add={TOTALS: spark.range(i, i + 2).withColumn("n", F.lit(-1))})
    totals_df = Store(spark, path).read(TOTALS)
    assert collect_rows(totals_df) == [(n, -1) for n in range(1, 12)] + [
        (n, 1) for n in range(13, 1000)
    ]
    assert count_input_directories(totals_df) <= 5
    assert base_files <= set(totals_df.inputFiles())


@pytest.mark.parametrize("limit, broadcasts", [(2, True), (1, False)])
def test_recent_keys_are_broadcast_only_up_to_a_limit(
    spark, path, monkeypatch, capsys, limit, broadcasts
):
    monkeypatch.setattr(store_module, "_SMALL_TABLE_ROWS", 0)
    monkeypatch.setattr(store_module, "_BROADCAST_ROWS", limit)
    store = Store(spark, path)
    keyed_table = replace(TOTALS, key=("id",))
    for ids_df in (spark.range(3), spark.range(2, 4)):
        store.commit(add={keyed_table: ids_df.select(F.lit(1).alias("n"), "id")})
    assert collect_rows(store.read(keyed_table), "id", "n") == [
        (0, 1),
        (1, 1),
        (2, 2),
        (3, 1),
    ]
    store.read(keyed_table).explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == broadcasts


def test_small_batch_touches_only_affected_buckets(spark, path, monkeypatch, work):
    for name, value in {
        "_SMALL_TABLE_ROWS": 0,
        "_IDS_PER_BUCKET": 100,
        "_BROADCAST_ROWS": 0,
    }.items():
        monkeypatch.setattr(store_module, name, value)
    store = Store(spark, path)
    table = replace(TOTALS, key=("id",), bucketed=True)
    store.commit(add={table: spark.range(2000).withColumn("n", F.lit(1))})
    initial_files = set(store.read(table).inputFiles())
    work()
    for _ in range(3):
        store.commit(add={table: spark.range(300, 400).withColumn("n", F.lit(1))})
    assert work().written == 300
    assert collect_rows(store.read(table)) == [
        (n, 4 if n // 100 == 3 else 1) for n in range(2000)
    ]
    assert work().shuffled == 200
    [superseded_dir] = {
        name.rpartition("/")[0]
        for name in initial_files - set(store.read(table).inputFiles())
    }
    assert superseded_dir.endswith("=3")
    assert superseded_dir.removeprefix("file://") in store.unused_folders()
    assert len(store.unused_folders()) == 2


def test_bucket_compaction_is_staggered_across_commits(spark, path, monkeypatch, work):
    monkeypatch.setattr(store_module, "_SMALL_TABLE_ROWS", 0)
    monkeypatch.setattr(store_module, "_IDS_PER_BUCKET", 100)
    store = Store(spark, path)
    table = replace(TOTALS, key=("id",), bucketed=True)
    rows_written = []
    for batch_size in (300, 300, 0, 0, 0, 0):
        store.commit(add={table: spark.range(batch_size).withColumn("n", F.lit(1))})
        rows_written.append(work().written)
    assert rows_written == [300, 300, 100, 100, 100, 0]
    assert collect_rows(store.read(table)) == [(n, 2) for n in range(300)]


def test_compaction_keeps_sealed_and_unsealed_rows_separate(spark, path, monkeypatch):
    monkeypatch.setattr(store_module, "_SMALL_FOLDERS", 2)
    store = Store(spark, path)
    store.commit(add={LEFT: spark.range(1)}, seal=LEFT)
    for i in range(1, 6):
        store.commit(add={LEFT: spark.range(i, i + 1)})
    assert store.unused_folders()
    assert collect_values(Store(spark, path).read_unsealed(LEFT), "id") == [
        1,
        2,
        3,
        4,
        5,
    ]
    store.commit(replace={LEFT: store.read(LEFT)})
    assert store.read_unsealed(LEFT) is None


def test_append_rejects_schema_mismatch(spark, path):
    store = Store(spark, path)
    store.commit(add={LEFT: spark.range(1)})
    with pytest.raises(ValueError, match="not those of table left"):
        store.commit(add={LEFT: spark.range(1).select(F.col("id").cast("int"))})


def test_append_table_compacts_small_directories(spark, path, monkeypatch):
    monkeypatch.setattr(store_module, "_SMALL_FOLDERS", 3)
    store = Store(spark, path)
    for i in range(6):
        store.commit(add={LEFT: spark.range(i, i + 1)})
    assert collect_values(store.read(LEFT), "id") == list(range(6))
    assert (count_input_directories(store.read(LEFT)), store.stored_rows(LEFT)) == (
        2,
        6,
    )
    assert len(store.unused_folders()) == 4
    assert not any(
        unused_dir in file_path
        for unused_dir in store.unused_folders()
        for file_path in store.read(LEFT).inputFiles()
    )


def test_store_opens_after_unused_directories_are_removed(spark, path, monkeypatch):
    monkeypatch.setattr(store_module, "_POINTERS_PER_FOLDER", 4)
    Store(spark, path).commit(add={LEFT: spark.range(1)})
    for version in range(2, 18):
        Store(spark, path).commit(marks={"version": version})
        assert Store(spark, path).version == version
    unused_dirs = Store(spark, path).unused_folders()
    assert len(unused_dirs) == 3
    for unused_dir in unused_dirs:
        shutil.rmtree(unused_dir)
    assert Store(spark, path).marks == {"version": 17}
    assert Store(spark, path).read(LEFT).count() == 1


def test_folder_name_prevents_path_traversal_and_collisions():
    names = ["..", "../x", "a/b", "a+2Fb", "a%2Fb", "*", ""]
    dir_names = [folder_name("table", name) for name in names]
    assert len(set(dir_names)) == len(names)
    assert not any(char in dir_name for dir_name in dir_names for char in "/*%")


def test_materialize_writes_to_checkpoint_directory(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file_path for file_path in files
    )


def count_checkpoints(spark, prefix: str) -> int:
    return len(
        list(Path(spark.conf.get("spark.checkpoint.dir")).glob(f"rowtide/{prefix}-*"))
    )


def test_temporary_copies_removes_only_checkpoints_created_in_its_scope(spark):
    existing_df = materialize(spark.range(2), "earlier")
    with temporary_copies(spark):
        with temporary_copies(spark):
            session.run_concurrently(
                spark, lambda _: materialize(existing_df, "inner"), [1, 2]
            )
            assert count_checkpoints(spark, "inner") == 2
        outer_df = materialize(existing_df, "outer")
        assert count_checkpoints(spark, "inner") == 0 and outer_df.count() == 2
    assert count_checkpoints(spark, "outer") == 0 and existing_df.count() == 2


def test_temporary_checkpoints_are_removed_after_each_micro_batch(spark, path):
    numbers_df = spark.range(3, numPartitions=3)
    observed_counts = []
    numbers_df.write.parquet(f"{path}/numbers")

    def process_batch(batch_df, _):
        observed_counts.append(
            (
                materialize(batch_df, "of-a-batch").count(),
                count_checkpoints(spark, "of-a-batch"),
            )
        )

    stream_df = stream_files(
        spark, f"{path}/numbers", numbers_df.schema, files_per_batch=1
    )
    start_foreach_batch(stream_df, path, process_batch).awaitTermination()
    assert (
        observed_counts == [(1, 1)] * 3 and count_checkpoints(spark, "of-a-batch") == 0
    )


def test_cluster_requires_checkpoint_directory(spark, monkeypatch):
    unconfigured_spark = spark.newSession()
    monkeypatch.setattr(type(unconfigured_spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(
        unconfigured_spark.sparkContext, "getCheckpointDir", lambda: None
    )
    assert "rowtide-" in session.new_scratch_dir(unconfigured_spark, "local")
    monkeypatch.setattr(unconfigured_spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.new_scratch_dir(unconfigured_spark, "shared")


def test_staging_directory_is_published_only_on_success(spark, path):
    folder = Folder(spark, path)
    with pytest.raises(RuntimeError), folder.drafting("result") as staging_dir:
        Path(staging_dir, "half").mkdir(parents=True)
        raise RuntimeError("arranged failure")
    assert not folder.holds("result")
    with folder.drafting("result") as staging_dir:
        Path(staging_dir, "whole").mkdir(parents=True)
    assert folder.names("result") == ["whole"]
