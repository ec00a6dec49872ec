"""Count the rows Spark reads, shuffles and writes using a per-test event log."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class JobMetrics(NamedTuple):
    read: int
    shuffled: int
    written: int


@contextmanager
def measured(spark: SparkSession, folder: Path) -> Iterator[Callable[[], JobMetrics]]:
    """Yield a function that returns row counts summed over all tasks since its previous call."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = sc.getConf()
    for name in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{name}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "test", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)

    def read_new_metrics() -> JobMetrics:
        sc.listenerBus().waitUntilEmpty()
        task_metrics = [
            json.loads(line)["Task Metrics"]
            for line in event_log
            if '"Task Metrics":' in line
        ]
        return JobMetrics(
            read=sum(task["Input Metrics"]["Records Read"] for task in task_metrics),
            shuffled=sum(
                task["Shuffle Write Metrics"]["Shuffle Records Written"]
                for task in task_metrics
            ),
            written=sum(
                task["Output Metrics"]["Records Written"] for task in task_metrics
            ),
        )

    try:
        with (folder / "test.inprogress").open() as event_log:
            yield read_new_metrics
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
