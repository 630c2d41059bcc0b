"""Helpers for starting a streaming query from its checkpoint and running it to completion."""

from __future__ import annotations

import json
import time
from collections.abc import Iterator
from contextlib import contextmanager
from enum import Enum, auto

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flowlake.session import with_isolated_session
from flowlake.sources.location import Location

IDLE_SECONDS = 60.0

_POLL_SECONDS = 0.1
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StateSize(Enum):
    """Expected state size of a stream. Every batch commits one state store per shuffle partition.

    ``SMALL`` state, such as per-minute aggregates, uses four state stores regardless of cluster
    size. ``LARGE`` state, with one entry per message, is stored off-heap in RocksDB.
    """

    NONE = auto()
    SMALL = auto()
    LARGE = auto()


def stream_writer(df: DataFrame, state: StateSize = StateSize.NONE) -> DataStreamWriter:
    """Return a stream writer in an isolated session configured for the given ``state`` size."""
    defaults = {
        _SHUFFLE_PARTITIONS_KEY: str(df.sparkSession.sparkContext.defaultParallelism)
    }
    defaults |= _ROCKSDB_STATE_SETTINGS if state is StateSize.LARGE else {}
    overrides = {_SHUFFLE_PARTITIONS_KEY: "4"} if state is StateSize.SMALL else {}
    return with_isolated_session(df, defaults, overrides).writeStream


def run_stream(
    writer: DataStreamWriter, progress: Location, idle_seconds: float | None = None
) -> None:
    """Run a stream from its checkpoint. A failed batch raises and is retried on the next run.

    Without ``idle_seconds``, process the input available at startup and then stop.
    Otherwise, keep consuming until no new data has arrived for that many seconds.
    """
    if idle_seconds is None:
        with running(writer.trigger(availableNow=True), progress) as query:
            query.awaitTermination()
    else:
        with running(writer, progress) as query:
            _await_idle(query, idle_seconds)


@contextmanager
def running(writer: DataStreamWriter, progress: Location) -> Iterator[StreamingQuery]:
    """Start a streaming query checkpointed at ``progress`` and stop it when the context exits."""
    query = writer.option("checkpointLocation", progress.path).start()
    try:
        yield query
    finally:
        query.stop()


def require_checkpoint(table: Location, progress: Location) -> None:
    """Raise if a non-empty table has no checkpoint: a new stream would skip its first batches."""
    if table.names() and not progress.exists():
        raise FileNotFoundError(
            f"{table.path} has rows, but no progress is at {progress.path}"
        )


def stream_id(progress: Location) -> str:
    """Read the query ID, which is stable across restarts, from the checkpoint metadata."""
    return json.loads((progress / "metadata").read_text())["id"]


def batch_name(progress: Location, batch_id: int) -> str:
    """Return a micro-batch name that is stable across retries and unique across streams."""
    return f"{stream_id(progress)}-{batch_id:08d}"


def _await_idle(query: StreamingQuery, idle_seconds: float) -> None:
    last_offset = None
    last_active_at = time.monotonic()
    while query.isActive and time.monotonic() - last_active_at <= idle_seconds:
        time.sleep(_POLL_SECONDS)
        last_progress = query.lastProgress
        offset = last_progress and last_progress.sources[0].endOffset
        if (
            last_progress is None
            or offset != last_offset
            or query.status["isDataAvailable"]
        ):
            last_offset = offset
            last_active_at = time.monotonic()
    # Wait for any batch that just started, and propagate the exception if the query failed.
    query.processAllAvailable()
