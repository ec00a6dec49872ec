from __future__ import annotations

import os
import tempfile
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from rowtide.inventory import CAPTURED_TABLES
from rowtide.operators.skew import MIN_SEGMENT_ROWS_CONF
from rowtide.queries import Query
from rowtide.schemas import MESSAGE_SCHEMA, RECORD_SCHEMA, log_schema
from rowtide.session import build_session
from rowtide.sources.store import Store
from tests.building import COMMIT_SCHEMA, collect_rows, write_file
from tests.measuring import measured
from tests.odd_data import write_edge_case_dataset

# The tests run thousands of tiny jobs, which benefit from fast JIT compilation and a small heap.
_TEST_SPARK_SETTINGS = {
    "spark.driver.memory": "3g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn256m"
    ),
    "spark.buffer.pageSize": "1m",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        **_TEST_SPARK_SETTINGS,
    }
    session = build_session("rowtide tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_folder(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a small dataset in which nearly every row is an edge case."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_dataset(data_dir, seed=1)
    return str(data_dir)


@pytest.fixture
def tiny_pieces(spark: SparkSession) -> Iterator[None]:
    """Lower the skew threshold so that a key with only a few rows counts as a hot key."""
    spark.conf.set(MIN_SEGMENT_ROWS_CONF, "2")
    yield
    spark.conf.unset(MIN_SEGMENT_ROWS_CONF)


@pytest.fixture
def work(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Iterator[Callable]:
    """Yield a function that counts the rows read, shuffled and written since its last call."""
    with measured(spark, tmp_path_factory.mktemp("events")) as get_metrics_delta:
        yield get_metrics_delta


@pytest.fixture
def run(spark: SparkSession, tmp_path: Path) -> Callable[..., list[tuple]]:
    """Run a predefined query on the given test rows and collect all or selected columns."""
    schemas = {
        "sink_history": RECORD_SCHEMA,
        "topic_messages": MESSAGE_SCHEMA,
        "binlog_rows": log_schema(CAPTURED_TABLES),
        "consumer_commits": StructType.fromDDL(COMMIT_SCHEMA),
        "events": StructType.fromDDL(
            "event_id bigint, ts timestamp_ntz, user_id bigint"
        ),
    }

    def run_query(query: Query, columns: str = "", **tables: list) -> list[tuple]:
        data_dir = Path(tempfile.mkdtemp(dir=tmp_path))
        for name, schema in schemas.items():
            write_file(data_dir / f"{name}.parquet", tables.get(name, [])[::-1], schema)
        return collect_rows(query(spark, str(data_dir)), *columns.split())

    return run_query


@pytest.fixture
def crash(monkeypatch: pytest.MonkeyPatch) -> Callable[..., None]:
    """Fail the next commit of rows, or of metadata key `mark`, `before` or `after` publishing."""
    commit, publish = Store.commit, Store._publish

    def inject_failure(
        phase: str, path_part: str = "", mark: str | None = None
    ) -> None:
        def failing_commit(store: Store, *args, marks=None, **kwargs):
            is_target = (
                mark in (marks or {}) if mark else any([*args, *kwargs.values()])
            )
            if path_part not in store.path or not is_target:
                return commit(store, *args, marks=marks, **kwargs)
            monkeypatch.setattr(Store, "commit", commit)
            store._publish = (
                partial(publish, store) if phase == "after" else lambda *_: None
            )
            commit(store, *args, marks=marks, **kwargs)
            raise RuntimeError("arranged crash")

        monkeypatch.setattr(Store, "commit", failing_commit)

    return inject_failure
