"""Streaming aggregations that upsert into a small table after every micro-batch.

No watermark is set, so late messages are always counted. State grows with the log's time span,
not its message count. Each function returns the table as of the end of the run; see
``run_stream`` for stop conditions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, timestamp_micros, unix_micros

from flowlake.datasets import DATASETS, TOPICS
from flowlake.functions.numbers import floor_to
from flowlake.operators.cleaning import binary_label, by_topic
from flowlake.operators.messages import to_lake_rows, value_size, with_decode_error
from flowlake.operators.sessions import merge_spans
from flowlake.sources.keyed_table import KeyedTable
from flowlake.sources.location import Location
from flowlake.sources.message_log import MessageLog
from flowlake.streaming.runner import (
    IDLE_SECONDS,
    StateSize,
    require_checkpoint,
    run_stream,
    stream_writer,
)

LATE_AFTER_MS = 60_000

_MINUTE_MS = 60_000


def track_topic_totals(
    log: MessageLog,
    table: Location,
    progress: Location,
    idle_seconds: float | None = None,
) -> DataFrame:
    """Count total messages, decodable messages and payload bytes per topic."""
    totals = (
        with_decode_error(log.stream(TOPICS))
        .groupBy("topic")
        .agg(
            F.count("*").alias("n_messages"),
            count_if(col("fault").isNull()).alias("n_rows"),
            F.sum(value_size()).alias("n_bytes"),
        )
    )
    return _upsert_aggregate(totals, ["topic"], table, progress, idle_seconds)


def track_attack_rate(
    log: MessageLog,
    table: Location,
    progress: Location,
    idle_seconds: float | None = None,
) -> DataFrame:
    """Count rows, attacks and late arrivals per topic and one-minute window of send time."""
    label_columns = {name for dataset in DATASETS for name in dataset.labels.columns}
    raw_df = to_lake_rows(
        log.stream(TOPICS),
        [*sorted(label_columns), "_ingest_ts"],
        keep=["topic", "msg_time"],
    )
    sent_at_ms = col("_ingest_ts")
    # Use decimals: a corrupt send time can overflow a bigint when converted to microseconds.
    is_late = (
        unix_micros("msg_time")
        > (sent_at_ms.cast("decimal(20)") + LATE_AFTER_MS) * 1000
    )
    n_attack = F.sum(by_topic(binary_label))
    rates = (
        raw_df.filter(sent_at_ms >= 0)
        .groupBy("topic", floor_to(sent_at_ms, _MINUTE_MS).alias("minute_start_ms"))
        .agg(
            F.count("*").alias("n_rows"),
            n_attack.alias("n_attack"),
            (n_attack / F.count("*")).alias("attack_share"),
            count_if(is_late).alias("n_late"),
        )
    )
    return _upsert_aggregate(
        rates, ["topic", "minute_start_ms"], table, progress, idle_seconds
    )


def track_loads(
    log: MessageLog,
    table: Location,
    progress: Location,
    idle_seconds: float | None = None,
) -> DataFrame:
    """Sessionize messages into loads separated by more than ``IDLE_SECONDS`` of inactivity.

    The table stores arrivals per time bucket. Buckets are merged into loads on read, so a late
    message can still extend a load or merge two loads.
    """
    gap_us = int(IDLE_SECONDS * 1_000_000)
    arrived_at_us = unix_micros("msg_time")
    counts = {f"n_{d.name}": count_if(col("topic") == d.topic) for d in DATASETS}
    buckets = (
        log.stream(TOPICS)
        .groupBy(floor_to(arrived_at_us, gap_us).alias("slot"))
        .agg(
            F.min(arrived_at_us).alias("first"),
            F.max(arrived_at_us).alias("last"),
            *(count.alias(name) for name, count in counts.items()),
        )
    )
    stored_buckets = _upsert_aggregate(buckets, ["slot"], table, progress, idle_seconds)
    return merge_spans(stored_buckets, gap_us, list(counts)).select(
        timestamp_micros("first").alias("run_start"),
        timestamp_micros("last").alias("run_end"),
        *counts,
    )


def _upsert_aggregate(
    agg_df: DataFrame,
    key_columns: Sequence[str],
    folder: Location,
    progress: Location,
    idle_seconds: float | None,
) -> DataFrame:
    require_checkpoint(folder, progress)
    table = KeyedTable(folder, key_columns, agg_df.schema)
    writer = (
        stream_writer(agg_df, StateSize.SMALL)
        .outputMode("update")
        .foreachBatch(table.upsert)
    )
    run_stream(writer, progress, idle_seconds)
    return table.read()
