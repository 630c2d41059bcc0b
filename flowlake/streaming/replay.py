"""Rate-limited replay of stored CSV files into the topics."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, format_string

from flowlake.datasets import LINE_ID
from flowlake.operators import csv_records
from flowlake.operators.frames import broadcast_if_small
from flowlake.operators.ordering import number_rows
from flowlake.plans.publishing import quarantine_lines, record_sent
from flowlake.session import run_concurrently
from flowlake.sources.csv_drop import CsvDrop
from flowlake.sources.lake import Lake
from flowlake.sources.location import Location
from flowlake.sources.message_log import MessageLog
from flowlake.sources.scratch import splittable_writer
from flowlake.streaming.runner import batch_name, running, stream_id, stream_writer

ROWS_PER_STEP = 5_000_000

# Every trigger lists the entire source folder, so archive its contents after this many steps.
_STEPS_PER_START = 30
_STEP_COLUMNS = ("topic", "msg_key", "payload", "_dataset", "_source_file", LINE_ID)


def replay_drop(
    drop: CsvDrop,
    log: MessageLog,
    lake: Lake,
    *,
    name: str = "replay",
    rows_per_step: int = ROWS_PER_STEP,
    pause_seconds: float = 0.0,
) -> dict[str, int]:
    """Like ``publish_drop``, but as a rate-limited stream that sends files in manifest order.

    The first run for a ``name`` stages the drop as steps of at most ``rows_per_step`` lines from
    one file. Steps are then moved into the stream's source folder, ``pause_seconds`` apart, and
    each is sent as one parallel micro-batch. Later runs with the same name ignore ``drop`` and
    resume with the remaining steps, so each drop needs its own name.
    """
    if rows_per_step < 1:
        raise ValueError(f"a step needs at least one row, not {rows_per_step}")
    spark, folder = lake.spark, lake.progress(name)
    folder.write_once(
        lambda path: _prepare_steps(drop, lake, Location(spark, path), rows_per_step)
    )
    pending_steps = (folder / "waiting").names()
    for start in range(0, max(len(pending_steps), 1), _STEPS_PER_START):
        _send_steps(
            pending_steps[start : start + _STEPS_PER_START], folder, log, pause_seconds
        )
    totals = spark.read.parquet((folder / "totals").pattern)
    return record_sent(totals, lake, stream_id(folder / "stream"))


def _send_steps(
    steps: Sequence[str], folder: Location, log: MessageLog, pause_seconds: float
) -> None:
    """Start the stream, drain any backlog from an interrupted run, then send ``steps``."""
    source_dir = folder / "released"
    progress = folder / "stream"
    sent_batch_ids: list[int] = []

    def send_batch(messages: DataFrame, batch_id: int) -> None:
        log.send(messages, batch_name(progress, batch_id))
        sent_batch_ids.append(batch_id)

    reader = log.spark.readStream.schema(
        ", ".join(f"`{name}` string" for name in _STEP_COLUMNS)
    )
    payloads = reader.parquet(source_dir.pattern, recursiveFileLookup=True)
    writer = stream_writer(csv_records.to_messages(payloads)).foreachBatch(send_batch)
    with running(writer, progress) as query:
        query.processAllAvailable()
        for step in steps:
            sent_batch_ids.clear()
            (folder / "waiting" / step).move_to(source_dir / step)
            # ``processAllAvailable`` can miss the step if its file listing began before the move.
            while not sent_batch_ids:
                query.processAllAvailable()
                if not query.isActive:
                    raise InterruptedError("the replay's stream was stopped")
            time.sleep(pause_seconds)
    for step in source_dir.names():
        (source_dir / step).move_to(folder / "sent" / step)


def _prepare_steps(
    drop: CsvDrop, lake: Lake, folder: Location, rows_per_step: int
) -> None:
    validated = csv_records.validate_lines(drop)
    lines, files = run_concurrently(
        lake.spark,
        [
            lambda: csv_records.number_lines(validated),
            lambda: number_rows(
                drop.manifest, [], ["list_pos", "file_path"], "file_no"
            ),
        ],
    )

    def write_steps() -> None:
        # Zero-pad the partition names so that they sort in send order.
        step = format_string(
            "%012d-%012d", "file_no", expr(f"position DIV {rows_per_step:d}")
        )
        steps = (
            csv_records.to_payloads(lines, drop)
            .join(broadcast_if_small(files.select("file_path", "file_no")), "file_path")
            .select(*_STEP_COLUMNS, step.alias("step"))
        )
        splittable_writer(steps).partitionBy("step").parquet((folder / "waiting").path)

    run_concurrently(
        lake.spark,
        [
            write_steps,
            lambda: quarantine_lines(validated, lake.rejected_lines),
            lambda: csv_records.count_lines(validated, drop).write.parquet(
                (folder / "totals").path
            ),
        ],
    )
    (folder / "released").make_folder()
    (folder / "sent").make_folder()
