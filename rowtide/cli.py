"""The command line: run a replication, look after its replica, or run a ready-made query."""

from __future__ import annotations

import argparse
import json
import logging
import signal
import threading
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from rowtide.deployment import Deployment
from rowtide.functions.times import epoch_ms
from rowtide.plans import maintenance
from rowtide.plans.mending import replay_quarantine
from rowtide.plans.repair import repair_from_snapshot
from rowtide.queries import all_queries
from rowtide.session import build_session
from rowtide.settings import group_tasks_by_target
from rowtide.sources.files import temporary_copies
from rowtide.sources.replica import HISTORY, QUARANTINE, Replica
from rowtide.streaming.buffers import BUFFER, flush_buffer
from rowtide.streaming.capture import replicate
from rowtide.streaming.clocks import WallClock
from rowtide.streaming.database_loader import load_database
from rowtide.streaming.positions import GAPS
from rowtide.streaming.runner import await_all

_MAX_SHOW_ROWS = 20
_MAINTENANCE_JOBS = (
    "sort",
    "compact",
    "expire",
    "erase",
    "rebuild",
    "replay",
    "repair",
)


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rowtide").setLevel(logging.INFO)
    spark = build_session(f"rowtide {options.command}")
    with temporary_copies(spark):
        if options.command == "query":
            _write_or_show(
                all_queries()[options.name](spark, options.data), options.output
            )
        else:
            options.run(Deployment.from_file(spark, options.settings), options)


def _capture(deployment: Deployment, options: argparse.Namespace) -> None:
    """Publish a snapshot if the log position is missing or lost, then the source's log."""
    with _stop_on_signal(options) as stop:
        deployment.capture().run(deployment.snapshot(), deployment.log(), stop)


def _load(deployment: Deployment, options: argparse.Namespace) -> None:
    """Load the tasks' topics into the replica."""
    commits = (
        deployment.spark.read.parquet(options.commits) if options.commits else None
    )
    with _stop_on_signal(options) as stop:
        deployment.loader().run(stop and WallClock(stop), commits)


def _load_database(deployment: Deployment, options: argparse.Namespace) -> None:
    """Load the tasks' topics into the external database."""
    state = Replica(deployment.spark, f"{deployment.replica().path}/database")
    with _stop_on_signal(options) as stop:
        load_database(
            deployment.topics(), deployment.database(), deployment.tasks(), state, stop
        )


def _replicate(deployment: Deployment, options: argparse.Namespace) -> None:
    """Run capture and loading together."""
    stages = deployment.capture(), deployment.loader()
    with _stop_on_signal(options) as stop:
        replicate(*stages, deployment.snapshot(), deployment.log(), stop)


def _watch(deployment: Deployment, options: argparse.Namespace) -> None:
    """Keep the live tables that the settings list up to date."""
    with _stop_on_signal(options) as stop:
        await_all(deployment.start_live_tables(options.follow), stop)


def _sql(deployment: Deployment, options: argparse.Namespace) -> None:
    """Run a Spark SQL statement on the replica's views."""
    deployment.register_views()
    _write_or_show(deployment.spark.sql(options.statement), options.output)


def _status(deployment: Deployment, _: argparse.Namespace) -> None:
    """Print, as JSON lines, how far capture has come and what each replica table holds."""
    if "capture" in deployment.settings:
        print(json.dumps({"capture": deployment.capture().progress()}))
    for target in group_tasks_by_target(deployment.tasks()):
        store = deployment.replica().store(target.tasks[0])
        tables = {"records": HISTORY, "buffered": BUFFER, "rejected": QUARANTINE}
        line = {"table": target.name, "topics": target.topics}
        line |= {name: store.stored_rows(table) for name, table in tables.items()}
        gaps = store.read(GAPS).collect() if store.has_rows(GAPS) else []
        line |= {
            "gaps": [gap.asDict() for gap in gaps],
            "unused_folders": store.unused_folders(),
        }
        print(json.dumps(line))


def _maintain(deployment: Deployment, options: argparse.Namespace) -> None:
    """Rewrite a replica table; stop its loader first."""
    targets = {
        target.name: target for target in group_tasks_by_target(deployment.tasks())
    }
    if not (target := targets.get(options.table)):
        raise SystemExit(f"no task loads a table named {options.table}")
    if options.job == "expire" and options.before is None:
        raise SystemExit("expire needs --before")
    store = deployment.replica().store(target.tasks[0])
    flush_buffer(store, int(time.time()), "maintenance")
    history = store.read(HISTORY)
    match options.job:
        case "sort":
            maintenance.sort_history(store, history)
        case "compact":
            maintenance.compact(store)
        case "expire":
            maintenance.expire(store, history, options.before)
        case "erase":
            for topic in target.topics:
                maintenance.erase_deleted(store, store.read(HISTORY), topic)
        case "rebuild":
            maintenance.rebuild_from_raw(
                store, history, deployment.loader().version_field
            )
        case "replay":
            outcomes = replay_quarantine(store, deployment.loader().version_field)
            outcomes.groupBy("status").count().show()
        case "repair":
            snapshot = deployment.snapshot()
            own = {
                one: rows
                for one, rows in snapshot.exports.items()
                if one.topic in target.topics
            }
            repair_from_snapshot(store, own, snapshot.taken_ms)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rowtide", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def command(run: Callable[..., None]) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_").replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.add_argument("settings", help="the JSON settings file")
        added.set_defaults(run=run)
        return added

    for run in (_capture, _load, _load_database, _replicate, _watch):
        command(run).add_argument(
            "--once", dest="follow", action="store_false", help="stop when caught up"
        )
    commands.choices["load"].add_argument(
        "--commits",
        help="a Parquet table of consumer groups' positions for new tables to start at",
    )
    command(_status)
    maintain = command(_maintain)
    maintain.add_argument("job", choices=_MAINTENANCE_JOBS)
    maintain.add_argument("table")
    maintain.add_argument(
        "--before", type=epoch_ms, help="the ISO time to expire up to"
    )
    sql = command(_sql)
    sql.add_argument("statement")
    query = commands.add_parser(
        "query", help="Run a ready-made query on a data folder."
    )
    query.add_argument("name", choices=sorted(all_queries()), metavar="name")
    query.add_argument("data", help="the folder with the Parquet tables")
    for reader in (sql, query):
        reader.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )
    return parser


@contextmanager
def _stop_on_signal(options: argparse.Namespace) -> Iterator[threading.Event | None]:
    """An event that SIGINT and SIGTERM set, or none for a job that is to run only once."""
    if not options.follow:
        yield None
        return
    stop = threading.Event()
    signals = (signal.SIGINT, signal.SIGTERM)
    previous = {
        number: signal.signal(number, lambda *_: stop.set()) for number in signals
    }
    try:
        yield stop
    finally:
        for number, handler in previous.items():
            signal.signal(number, handler)


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(_MAX_SHOW_ROWS, truncate=80)
