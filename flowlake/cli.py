"""Ingest network flows, maintain the data lake, and prepare data for intrusion detection."""

from __future__ import annotations

import csv
import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from flowlake.datasets import DATASETS, TOPICS, RawTables
from flowlake.models.detector import Detector
from flowlake.operators import audits
from flowlake.operators.duplicates import distinct_payloads
from flowlake.operators.sampling import ATTACK_FRACTION, SEED
from flowlake.plans import maintenance, preparation
from flowlake.plans.file_checks import check_stored_files
from flowlake.plans.publishing import Publishing, ingest_drop, publish_drop
from flowlake.queries.catalog import named_queries
from flowlake.session import build_session
from flowlake.sources.csv_drop import CsvDrop, ListedFile, read_drop
from flowlake.sources.lake import Lake
from flowlake.sources.location import Location
from flowlake.sources.message_log import KafkaLog, MessageLog
from flowlake.sources.scratch import materialize
from flowlake.streaming import feeds, monitors
from flowlake.streaming.landing import land_topics
from flowlake.streaming.replay import ROWS_PER_STEP, replay_drop
from flowlake.streaming.runner import IDLE_SECONDS

_MAX_DISPLAY_ROWS = 100

_MONITORS = {
    "topic_totals": monitors.track_topic_totals,
    "attack_rate": monitors.track_attack_rate,
    "arrivals": monitors.track_loads,
    "dead_letters": feeds.feed_dead_letters,
    "distinct_messages": feeds.feed_distinct_messages,
    "unified_flows": feeds.feed_unified_flows,
}

_OPTIONS = {
    "--manifest": dict(
        required=True, help="CSV file with the columns file_path, dataset, topic"
    ),
    "--kafka": dict(
        metavar="SERVERS", help="bootstrap servers; default: the lake's own log"
    ),
    "--follow": dict(
        action="store_const", const=IDLE_SECONDS, help="go on until idle for 60 s"
    ),
    "--multiline": dict(action="store_true", help="let quoted fields hold line breaks"),
    "--run": dict(
        help="names the progress; use a new name to send the same files again"
    ),
    "--files-per-send": dict(
        type=int, default=Publishing.files_per_send, help="most at once"
    ),
    "--expect": dict(
        required=True, nargs="+", metavar="DATASET=ROWS", help="rows to find"
    ),
    "--rows-per-step": dict(
        type=int, default=ROWS_PER_STEP, help="most lines sent in one step"
    ),
    "--pause": dict(type=float, default=0.0, help="seconds between two steps"),
    "--fraction": dict(
        type=float, default=ATTACK_FRACTION, help="mean copies of an attack flow"
    ),
    "--seed": dict(type=int, default=SEED, help="seed of the oversampling"),
    "--distinct-payloads": dict(
        action="store_true", help="also drop rows exported or sent again"
    ),
    "--into": dict(required=True, help="root of the new, compacted lake"),
    "--out": dict(
        help="lake root for what the query stores; default: a scratch folder"
    ),
    "--save": dict(
        help="new Parquet folder for the result; default: show its first rows"
    ),
    "--model": dict(
        default="intrusion_detector", help="its name under the lake's models"
    ),
    "feed": dict(choices=_MONITORS, metavar="feed", help="one of: %(choices)s"),
    "name": dict(choices=named_queries(), metavar="name", help="one of: %(choices)s"),
}


def publish(lake: Lake, args: Namespace) -> None:
    """Publish the manifest's CSV files to their topics, skipping those already published."""
    publish_drop(
        _read_csv_input(lake, args),
        _open_message_log(lake, args),
        lake,
        _publish_config(args),
    )


def replay(lake: Lake, args: Namespace) -> None:
    """Start or resume a sequential, rate-limited replay of the manifest's CSV files."""
    rate_limit = dict(rows_per_step=args.rows_per_step, pause_seconds=args.pause)
    replay_drop(
        _read_csv_input(lake, args),
        _open_message_log(lake, args),
        lake,
        name=args.run or "replay",
        **rate_limit,
    )


def land(lake: Lake, args: Namespace) -> None:
    """Write new messages from the topics to the raw tables."""
    land_topics(_open_message_log(lake, args), lake, idle_seconds=args.follow)


def stream(lake: Lake, args: Namespace) -> None:
    """Update a feed table with new messages from the topics, and show it."""
    table = lake.feed(args.feed)
    progress = lake.progress(args.feed)
    _show_report(
        _MONITORS[args.feed](
            _open_message_log(lake, args), table, progress, args.follow
        )
    )


def score(lake: Lake, args: Namespace) -> None:
    """Score new messages with a saved detector, and show the alerts."""
    detector = Detector.load(lake.model(args.model))
    feed_name = f"scores_of_{args.model}"
    table = lake.feed(feed_name)
    progress = lake.progress(feed_name)
    scores = feeds.feed_scores(
        detector, _open_message_log(lake, args), table, progress, args.follow
    )
    _show_report(scores.filter("alert"))


def ingest(lake: Lake, args: Namespace) -> None:
    """Publish the CSV files and land them in the raw tables, resuming an interrupted run."""
    ingest_drop(
        _read_csv_input(lake, args),
        lake,
        _open_message_log(lake, args),
        _publish_config(args),
    )


def prepare(lake: Lake, args: Namespace) -> None:
    """Build the training set from the raw tables, and show its reports."""
    raw = _read_raw_tables(lake)
    if args.distinct_payloads:
        raw = {
            d: distinct_payloads(df).drop("n_copies", "n_sends")
            for d, df in raw.items()
        }
    prepared = preparation.prepare(raw, lake, args.fraction, args.seed)
    for report in prepared.reports.values():
        _show_report(report)


def run(lake: Lake, args: Namespace) -> None:
    """Ingest the CSV files, then prepare the training set."""
    ingest(lake, args)
    prepare(lake, args)


def verify(lake: Lake, args: Namespace) -> int:
    """Summarize the saved training set; fail if any feature vector is invalid."""
    preparation.preview_training_set(lake.training_set)
    return _check_report(
        preparation.describe_training_set(lake.training_set), "n_bad_vectors > 0"
    )


def audit(lake: Lake, args: Namespace) -> int:
    """Show storage usage and reconcile row counts with the publish log; fail on a mismatch."""
    raw = lake.read_raw()
    files = lake.list_files()
    publish_log = lake.read_publish_log()
    _show_report(
        audits.folder_usage(files)
        .filter("size(split(folder, '/')) <= 3")
        .orderBy("folder")
    )
    _show_report(
        audits.reconcile_files(raw, publish_log).filter("status != 'complete'")
    )
    return _check_report(
        audits.audit_datasets(raw, files, publish_log, "/raw", any_depth=True), "NOT ok"
    )


def check(lake: Lake, args: Namespace) -> int:
    """Validate every raw file; fail on unreadable files or unexpected row counts."""
    expected = {
        name: int(n_rows)
        for name, n_rows in (entry.split("=") for entry in args.expect)
    }
    return _check_report(
        check_stored_files(lake, expected), "n_unreadable > 0 OR NOT rows_ok"
    )


def backfill(lake: Lake, args: Namespace) -> None:
    """Backfill the raw tables with missing messages that the topics still retain."""
    maintenance.backfill(_open_message_log(lake, args).read(TOPICS), lake)


def compact(lake: Lake, args: Namespace) -> None:
    """Compact the raw tables into a new lake, with one directory per source file."""
    _show_report(
        maintenance.compact(_read_raw_tables(lake), Lake(lake.spark, args.into))
    )


def reload(lake: Lake, args: Namespace) -> None:
    """Reload the manifest's CSV files, replacing their existing rows."""
    maintenance.reload_drop(_read_csv_input(lake, args), lake)


def query(lake: Lake, args: Namespace) -> None:
    """Run a named query on a lake or a directory of tables."""
    query_fn = named_queries()[args.name]
    accepts_out = "out" in inspect.signature(query_fn).parameters
    result = query_fn(
        lake.spark, lake.root, **({"out": args.out} if accepts_out else {})
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        _show_report(result)


_READ_OPTIONS = ["--manifest", "--multiline"]
_PUBLISH_OPTIONS = [*_READ_OPTIONS, "--kafka", "--run", "--files-per-send"]
_PREPARE_OPTIONS = ["--fraction", "--seed", "--distinct-payloads"]

_COMMANDS: dict[Callable[[Lake, Namespace], int | None], list[str]] = {
    publish: _PUBLISH_OPTIONS,
    replay: [*_READ_OPTIONS, "--kafka", "--run", "--rows-per-step", "--pause"],
    land: ["--kafka", "--follow"],
    stream: ["feed", "--kafka", "--follow"],
    score: ["--model", "--kafka", "--follow"],
    ingest: _PUBLISH_OPTIONS,
    prepare: _PREPARE_OPTIONS,
    run: [*_PUBLISH_OPTIONS, *_PREPARE_OPTIONS],
    verify: [],
    audit: [],
    check: ["--expect"],
    backfill: ["--kafka"],
    compact: ["--into"],
    reload: _READ_OPTIONS,
    query: ["name", "--out", "--save"],
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested command and return its exit code."""
    parser = ArgumentParser(prog="flowlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in _COMMANDS.items():
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            handler.__name__, help=help_text, description=help_text
        )
        subparser.set_defaults(function=handler)
        subparser.add_argument("lake", help="root folder of the lake")
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("flowlake").setLevel(logging.INFO)
    return args.function(Lake(build_session(), args.lake), args) or 0


def _read_csv_input(lake: Lake, args: Namespace) -> CsvDrop:
    manifest = csv.DictReader(
        Location(lake.spark, args.manifest).read_text().splitlines()
    )
    files = [
        ListedFile(
            row["file_path"], row["dataset"], row["topic"], row.get("header") or None
        )
        for row in manifest
    ]
    return read_drop(lake.spark, files, multiline=args.multiline)


def _publish_config(args: Namespace) -> Publishing:
    return Publishing(args.run or Publishing.name, args.files_per_send)


def _open_message_log(lake: Lake, args: Namespace) -> MessageLog:
    return KafkaLog(lake.spark, args.kafka) if args.kafka else lake.topics.create()


def _read_raw_tables(lake: Lake) -> RawTables:
    if not any(lake.raw(dataset).exists() for dataset in DATASETS):
        raise SystemExit(f"{lake.root} holds no raw tables")
    return lake.read_raw()


def _check_report(report: DataFrame, failure_condition: str) -> int:
    report = materialize(report)
    _show_report(report)
    return 0 if report.filter(failure_condition).isEmpty() else 1


def _show_report(report: DataFrame) -> None:
    report.show(_MAX_DISPLAY_ROWS, truncate=60)
