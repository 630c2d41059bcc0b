"""Streaming jobs that run until their input is drained. Rerun with the same ``out`` to resume."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, length, map_values, size

from flowlake.datasets import FEATURES
from flowlake.models.detector import Detector
from flowlake.operators.audits import summarize_rows
from flowlake.operators.messages import MESSAGE_ID, decode, value_size
from flowlake.sources.lake import Lake
from flowlake.sources.location import Location
from flowlake.sources.message_log import MessageLog
from flowlake.sources.tables import Tables
from flowlake.streaming import feeds, monitors
from flowlake.streaming.landing import land_topics
from flowlake.streaming.replay import replay_drop


def land_topics_to_lake(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Land both topics as validated Parquet files in the raw lake, and summarize each row."""
    lake = Lake.at(spark, out)
    land_topics(Tables(spark, folder).message_log(), lake)
    return summarize_rows(lake.read_raw())


def stream_replay_csv(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Replay the CSV files into the topics one at a time, and report which step sent each line."""
    lake = Lake.at(spark, out)
    message_log = lake.topics.create()
    replay_drop(Tables(spark, folder).csv_drop(), message_log, lake)
    return decode(message_log.read()).select(
        "topic",
        "_source_file",
        col("msg_key").cast("string"),
        size("payload").alias("n_fields"),
        length(concat_ws("", map_values("payload"))).cast("bigint").alias("n_chars"),
        message_log.send_number().alias("step_no"),
    )


def stream_topic_totals(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Maintain running totals of each topic's messages, decodable rows and bytes."""
    return _run_streaming_job(
        monitors.track_topic_totals, "topic_totals", spark, folder, out
    )


def stream_attack_rate(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Monitor the attack rate and late arrivals per topic in one-minute windows of send time."""
    return _run_streaming_job(
        monitors.track_attack_rate, "attack_rate", spark, folder, out
    )


def stream_drain_runs(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Sessionize message arrivals into loads, using a consumer idle timeout of 60 s."""
    return _run_streaming_job(monitors.track_loads, "arrivals", spark, folder, out)


def stream_dead_letters(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Route undecodable messages to a dead-letter table, each with its failure reason."""
    dead_letters_df = _run_streaming_job(
        feeds.feed_dead_letters, "dead_letters", spark, folder, out
    )
    return dead_letters_df.select(
        *MESSAGE_ID, "msg_time", "reason", value_size().alias("n_bytes")
    )


def stream_drop_redeliveries(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Deduplicate redelivered messages, regardless of how often or how late they arrive."""
    messages_df = _run_streaming_job(
        feeds.feed_distinct_messages, "distinct_messages", spark, folder, out
    )
    return messages_df.select(
        "topic", "_source_file", "_ingest_ts", value_size().alias("n_bytes")
    )


def stream_unified_flows(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Incrementally update a table of cleaned, labelled flows directly from the topics."""
    return _run_streaming_job(
        feeds.feed_unified_flows, "unified_flows", spark, folder, out
    )


def stream_score_flows(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Score incoming flows with a detector that is trained on the lake and saved on first run."""
    lake = Lake.at(spark, out)
    model_location = lake.model("stream_detector")
    if not model_location.exists():
        Detector.train(Tables(spark, folder).flows(*FEATURES, "binary_label")).save(
            model_location
        )
    job = partial(feeds.feed_scores, Detector.load(model_location))
    return _run_streaming_job(job, "scores", spark, folder, lake.root)


def _run_streaming_job(
    job: Callable[[MessageLog, Location, Location], DataFrame],
    name: str,
    spark: SparkSession,
    folder: str,
    out: str | None,
) -> DataFrame:
    lake = Lake.at(spark, out)
    return job(
        Tables(spark, folder).message_log(), lake.feed(name), lake.progress(name)
    )
