"""Group events into sessions that end after an inactivity gap.

``session_window`` sorts all events of a key in one task. Instead, events are pre-aggregated into
time buckets as wide as the gap: events in a bucket always share a session, and the number of
buckets per key is bounded by its time range, regardless of event volume. A *span* is one such
bucket, or several consecutive ones, with the ``first`` and ``last`` timestamps of its events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when

from flowlake.functions.numbers import floor_to

_SLOTS_PER_PERIOD = 100_000


def with_session_start(
    spans: DataFrame, keys: Sequence[str], max_gap: int
) -> DataFrame:
    """Add ``session_start``: the first timestamp of the session that each span belongs to."""
    window = Window.partitionBy(*keys).orderBy("first")
    is_same_session = col("first") - lag("last").over(window) <= max_gap
    with_starts = spans.withColumn(
        "session_start", when(is_same_session, None).otherwise(col("first"))
    )
    return with_starts.withColumn("session_start", F.max("session_start").over(window))


def merge_spans(spans: DataFrame, max_gap: int, count_cols: Sequence[str]) -> DataFrame:
    """Merge the spans of a single timeline into sessions, summing ``count_cols``.

    Each period is merged independently; only sessions near period boundaries are then combined.
    """

    def merge_within_periods(df: DataFrame) -> DataFrame:
        return (
            with_session_start(df, ["period"], max_gap)
            .groupBy("period", col("session_start").alias("first"))
            .agg(
                F.max("last").alias("last"),
                *(F.sum(name).alias(name) for name in count_cols),
            )
        )

    period_length = max_gap * _SLOTS_PER_PERIOD
    first = col("first")
    last = col("last")
    period = col("period")
    partial_sessions = merge_within_periods(
        spans.withColumn("period", floor_to(first, period_length))
    )
    is_interior = (first - period > max_gap) & (period + period_length - last > max_gap)
    regrouped = partial_sessions.withColumn("period", when(is_interior, period))
    return merge_within_periods(regrouped).drop("period")
