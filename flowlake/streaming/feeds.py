"""Streaming jobs that append to a Parquet table with exactly-once semantics across restarts.

Each function returns the table as of the end of the run; see ``run_stream`` for stop conditions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from flowlake.datasets import DATASETS, LINE_ID, TOPICS, UNIFIED_COLUMNS
from flowlake.functions.hashing import fingerprint
from flowlake.functions.json_objects import read_values_and_digest
from flowlake.models.detector import ALERT_THRESHOLD, Detector
from flowlake.operators.cleaning import clean_by_topic, with_features
from flowlake.operators.duplicates import FLOW_KEY, flow_key
from flowlake.operators.messages import (
    MESSAGE_ID,
    dead_letters,
    to_lake_rows,
    lake_column_exprs,
    with_decode_error,
    with_lineage,
)
from flowlake.sources.location import Location
from flowlake.sources.message_log import MessageLog
from flowlake.streaming.runner import (
    StateSize,
    require_checkpoint,
    run_stream,
    stream_writer,
)

_CLEANING_INPUTS = sorted(
    {name for dataset in DATASETS for name in dataset.cleaning_inputs}
)


def feed_dead_letters(
    log: MessageLog,
    table: Location,
    progress: Location,
    idle_seconds: float | None = None,
) -> DataFrame:
    """Append undecodable messages with their original bytes and the decode error."""
    return _append_stream(
        dead_letters(with_decode_error(log.stream(TOPICS))),
        table,
        progress,
        idle_seconds,
    )


def feed_distinct_messages(
    log: MessageLog,
    table: Location,
    progress: Location,
    idle_seconds: float | None = None,
) -> DataFrame:
    """Append valid messages in full, with lineage, deduplicated by topic, value and line ID."""
    messages = _deduplicate_stream(
        with_lineage(log.stream(TOPICS)), "topic", "msg_value", "msg_line_id"
    )
    return _append_stream(messages, table, progress, idle_seconds, StateSize.LARGE)


def feed_unified_flows(
    log: MessageLog,
    table: Location,
    progress: Location,
    idle_seconds: float | None = None,
) -> DataFrame:
    """Append one unified flow per topic and distinct lake row, bypassing the raw tables."""
    columns = [*_CLEANING_INPUTS, "_source_file", "_ingest_ts"]
    # The send time is compared numerically, so exclude its string form from the digest.
    parsed = read_values_and_digest(col("msg_value"), columns, ignore="_ingest_ts")
    keyed_df = (
        log.stream(TOPICS)
        .select("topic", "msg_line_id", parsed.alias("parsed"))
        .filter(col("parsed.fault").isNull())
        .selectExpr("topic", *lake_column_exprs([*columns, "digest", LINE_ID]))
        .select("*", flow_key(["topic", "digest", "_ingest_ts", LINE_ID]))
    )
    flows = with_features(clean_by_topic(_deduplicate_stream(keyed_df, FLOW_KEY)))
    return _append_stream(
        flows.select(*UNIFIED_COLUMNS), table, progress, idle_seconds, StateSize.LARGE
    )


def feed_scores(
    detector: Detector,
    log: MessageLog,
    table: Location,
    progress: Location,
    idle_seconds: float | None = None,
) -> DataFrame:
    """Append the detector's score and an alert flag for every valid message."""
    raw_df = to_lake_rows(log.stream(TOPICS), _CLEANING_INPUTS, keep=MESSAGE_ID)
    scores = detector.score(with_features(clean_by_topic(raw_df))).select(
        *MESSAGE_ID,
        "binary_label",
        "score",
        (col("score") >= ALERT_THRESHOLD).alias("alert"),
    )
    return _append_stream(scores, table, progress, idle_seconds)


def _deduplicate_stream(df: DataFrame, *key_columns: str) -> DataFrame:
    """Deduplicate on ``key_columns`` with no watermark, keeping 16 bytes of state per key.

    Streaming ``dropDuplicates`` shuffles every row, so a heavily duplicated key would overload one
    task. To limit this skew, rows are first deduplicated within each Arrow batch.
    """

    @arrow_udf("boolean")
    def is_first_in_batch(keys: pa.Array) -> pa.Array:
        return pc.equal(pc.index_in(keys, value_set=keys), np.arange(len(keys)))

    return (
        df.withColumn("_identity", fingerprint(key_columns))
        .filter(is_first_in_batch.asNondeterministic()("_identity"))
        .dropDuplicates(["_identity"])
        .drop("_identity")
    )


def _append_stream(
    df: DataFrame,
    table: Location,
    progress: Location,
    idle_seconds: float | None,
    state_size: StateSize = StateSize.NONE,
) -> DataFrame:
    require_checkpoint(table, progress)
    writer = stream_writer(df, state_size).format("parquet").option("path", table.path)
    run_stream(writer, progress, idle_seconds)
    return table.spark.read.schema(df.schema).parquet(table.path)
