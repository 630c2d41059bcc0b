"""Publish a CSV drop to topics, and run end-to-end ingestion from the drop to the raw lake."""

from __future__ import annotations

import json
import logging
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    current_timestamp,
    explode,
    greatest,
    least,
    lit,
    sequence,
    transform,
)

from flowlake.functions.text import base_name
from flowlake.operators.csv_records import (
    validate_lines,
    count_lines,
    is_accepted,
    number_lines,
    to_messages,
    to_payloads,
)
from flowlake.session import run_concurrently
from flowlake.sources.csv_drop import CsvDrop
from flowlake.sources.lake import Lake
from flowlake.sources.load_table import LoadTable
from flowlake.sources.location import Location, generate_run_name
from flowlake.sources.message_log import MessageLog
from flowlake.sources.scratch import materialize
from flowlake.streaming.landing import land_topics

logger = logging.getLogger(__name__)

ROWS_PER_ENTRY = 10_000

_QUARANTINE_COLUMNS = (
    "file_path",
    "line_no",
    "reason",
    "n_fields",
    "expected_fields",
    "line_bytes",
)


@dataclass(frozen=True)
class Publishing:
    """Settings for publishing a CSV drop.

    Attributes:
        name: Progress journal name. Each path is sent once per name; a new name resends it.
        files_per_send: Number of files per batch, which limits the work lost on failure.
        max_files: Stop after this many manifest entries, leaving the rest for a later run.
    """

    name: str = "publishing"
    files_per_send: int = 100
    max_files: int | None = None


@dataclass(frozen=True)
class IngestTotals:
    """Per-topic counts of rows sent and rows written to the lake by an ingestion run."""

    sent: dict[str, int]
    written: dict[str, int]


def publish_drop(
    drop: CsvDrop, log: MessageLog, lake: Lake, how: Publishing = Publishing()
) -> dict[str, int]:
    """Send one keyed JSON message per accepted line that no earlier run has sent.

    Files are sent in manifest order. Each batch is journaled in the lake before it is sent, and
    committed to the publish log once confirmed. Uncommitted batches are retried first under their
    original send IDs. Rejected lines are quarantined, and a missing file only causes a warning.
    Returns per-topic row counts for the batches started by this run.
    """
    journal = lake.progress(how.name)
    publish_log = LoadTable(lake.publish_log)
    started_batches = {
        send_id: json.loads((journal / send_id).read_text())
        for send_id in journal.names()
    }
    for send_id, paths in started_batches.items():
        if not publish_log.has_load(send_id):
            _send(drop.only(paths), log, lake, send_id)

    entries = sorted(drop.manifest.select("list_pos", "file_path").collect())[
        : how.max_files
    ]
    sent_paths = {path for paths in started_batches.values() for path in paths}
    pending_paths = [path for _, path in entries if path not in sent_paths]
    sent_counts = Counter()
    for start in range(0, len(pending_paths), how.files_per_send):
        batch, send_id = (
            drop.only(pending_paths[start : start + how.files_per_send]),
            generate_run_name(),
        )
        if existing_paths := [
            path for (path,) in batch.headers.select("file_path").collect()
        ]:
            (journal / send_id).publish_text(json.dumps(existing_paths))
            sent_counts.update(_send(batch, log, lake, send_id))
        else:
            logger.warning("%s: listed but missing", ", ".join(batch.paths))
    return dict(sent_counts)


def quarantine_lines(
    validated: DataFrame, quarantine: Location, run: str | None = None
) -> DataFrame:
    """Write the rejected lines with their original bytes, once per ``run``, and return them."""
    rejected = validated.filter(~is_accepted()).select(*_QUARANTINE_COLUMNS)
    folder = quarantine / f"run={run or generate_run_name()}"
    folder.write_once(rejected.hint("rebalance").write.parquet)
    return folder.spark.read.schema(rejected.schema).parquet(folder.pattern)


def ingest_drop(
    drop: CsvDrop,
    lake: Lake,
    log: MessageLog | None = None,
    how: Publishing = Publishing(),
) -> IngestTotals:
    """Publish the drop and land its messages, by default through a log in the lake's ``topics``.

    Repeating the call resumes after any interruption, so each line produces one flow and is logged
    exactly once. Setting ``max_files`` skips the landing step.

    Raises ``RuntimeError`` if fewer rows land than were sent. More rows may land if the log
    redelivers messages or contains earlier ones.
    """
    log = log or lake.topics.create()
    sent = publish_drop(drop, log, lake, how)
    written = land_topics(log, lake) if how.max_files is None else {}
    for topic, n_written in written.items():
        if n_written < sent.get(topic, 0):
            raise RuntimeError(
                f"{topic}: sent {sent[topic]} rows but landed only {n_written}"
            )
    return IngestTotals(sent, written)


def record_sent(line_counts: DataFrame, lake: Lake, send_id: str) -> dict[str, int]:
    """Append a sent batch's ``count_lines`` output to the publish log; return rows per topic."""
    n_rows = col("n_rows")
    max_rows = lit(ROWS_PER_ENTRY)
    offsets = sequence(lit(0), greatest(n_rows - 1, lit(0)), max_rows)
    entry_sizes = transform(offsets, lambda offset: least(n_rows - offset, max_rows))
    entries = line_counts.filter(col("n_missing") == 0).select(
        "dataset",
        "topic",
        base_name(col("file_path")).alias("source_file"),
        current_timestamp().alias("flushed_at"),
        explode(entry_sizes).alias("rows_sent"),
    )
    LoadTable(lake.publish_log).append_once(send_id, [entries])
    per_dataset, per_topic = Counter(), Counter()
    for file in line_counts.sortWithinPartitions("list_pos").toLocalIterator():
        per_dataset[file.dataset] += file.n_rows
        per_topic[file.topic] += file.n_rows
        if file.n_missing:
            logger.warning("%s: listed but missing", file.file_path)
        else:
            logger.info(
                "%s: %d sent, %d rejected", file.file_path, file.n_rows, file.n_rejected
            )
    for dataset, n_sent in per_dataset.items():
        logger.info("dataset %s: %d rows sent", dataset, n_sent)
    return dict(per_topic)


def _send(drop: CsvDrop, log: MessageLog, lake: Lake, send_id: str) -> dict[str, int]:
    validated = validate_lines(drop)
    *_, line_counts = run_concurrently(
        log.spark,
        [
            lambda: log.send(
                to_messages(to_payloads(number_lines(validated), drop)), send_id
            ),
            lambda: quarantine_lines(validated, lake.rejected_lines, send_id),
            lambda: materialize(count_lines(validated, drop)),
        ],
    )
    return record_sent(line_counts, lake, send_id)
