"""Exactly-once ingestion of the flow topics into the lake's raw tables, with schema evolution."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from flowlake.datasets import DATASETS, Dataset
from flowlake.operators.frames import repartition_small_scan
from flowlake.operators.messages import dead_letters
from flowlake.operators.parsed_messages import ParsedMessages, parse_once
from flowlake.session import run_concurrently
from flowlake.sources.lake import Lake
from flowlake.sources.load_table import ROWS_PER_FILE, LoadTable
from flowlake.sources.location import Location
from flowlake.sources.message_log import MessageLog
from flowlake.streaming.runner import batch_name, run_stream, stream_writer

logger = logging.getLogger(__name__)


def land_topics(
    log: MessageLog,
    lake: Lake,
    progress: Location | None = None,
    *,
    idle_seconds: float | None = None,
    rows_per_file: int = ROWS_PER_FILE,
    datasets: Sequence[Dataset] = DATASETS,
) -> dict[str, int]:
    """Append each valid message to its dataset's raw table and return row counts per topic.

    Undecodable messages are quarantined. Null rates are checked per range of 50,000 offsets in a
    partition, so the average over a large batch cannot mask a bad range. Offsets are committed
    only after the data files, and a batch retried after a crash writes no duplicates. See
    ``run_stream`` for stop conditions.
    """
    progress = progress or lake.progress("landing")
    row_counts = Counter({dataset.topic: 0 for dataset in datasets})

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_id = batch_name(progress, batch_id)
        row_counts.update(land_batch(batch_df, lake, load_id, rows_per_file, datasets))

    run_stream(
        stream_writer(log.stream(list(row_counts))).foreachBatch(write_batch),
        progress,
        idle_seconds,
    )
    for topic, n_rows in row_counts.items():
        logger.info("%s: %d rows written", topic, n_rows)
    return dict(row_counts)


def land_batch(
    batch_df: DataFrame,
    lake: Lake,
    load_id: str,
    rows_per_file: int,
    datasets: Sequence[Dataset],
) -> dict[str, int]:
    """Validate and write one micro-batch, returning the number of valid messages per topic."""
    with parse_once(repartition_small_scan(batch_df)) as parsed:
        columns_by_topic = parsed.count_names()
        dfs_by_table = {lake.dead_letters: [dead_letters(parsed.messages)]} | {
            lake.raw(dataset): parsed.lake_parts(
                dataset.topic, columns_by_topic[dataset.topic]
            )
            for dataset in datasets
            if dataset.topic in columns_by_topic
        }
        append_jobs = [
            partial(LoadTable(table, rows_per_file).append_once, load_id, dfs)
            for table, dfs in dfs_by_table.items()
        ]
        return run_concurrently(
            lake.spark, [partial(_validate_messages, parsed), *append_jobs]
        )[0]


def _validate_messages(parsed: ParsedMessages) -> Counter[str]:
    valid_counts = Counter()
    for range_stats in parsed.check_runs().collect():
        valid_counts[range_stats.topic] += range_stats.n_rows
        logger.log(
            logging.DEBUG if range_stats.ok else logging.WARNING,
            "%(topic)s, partition %(msg_partition)d from offset %(first_offset)d: %(n_rows)d rows "
            "and %(n_cols)d columns; the worst column is %(max_null_pct).1f%% null",
            range_stats.asDict(),
        )
    return valid_counts
