"""Exact rolling activity counts for a flow's two hosts over the minute up to its start.

A plain sliding window would sort all of a host's flows in one task. Instead, flows are
pre-aggregated per second and partitioned by clock hour, so a window partition holds at most one row
for each second of an hour and of the preceding minute. A *contact* is a second in which one host
started flows to another.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    zeroifnull,
)

from flowlake.functions.numbers import floor_to
from flowlake.operators.frames import join_summary, broadcast_if_small
from flowlake.session import run_concurrently
from flowlake.sources.scratch import materialize

COUNTS = ("src_flows", "src_peers", "dst_flows", "dst_peers")

_MINUTE, _HOUR = 60, 3600
_PEER_COLUMNS = {"src": "dst_ip", "dst": "src_ip"}


def with_rolling_host_counts(flows: DataFrame) -> DataFrame:
    """Add the ``COUNTS``: flows and distinct non-null peers per host, role and source dataset.

    The window runs from 59 seconds before the flow's start through that start. Counts are null if
    the host or the start is null. ``flows`` is read twice and should be materialized.
    """
    contacts = materialize(_aggregate_contacts(flows))
    jobs = [partial(_rolling_counts_for_role, contacts, role) for role in _PEER_COLUMNS]
    for role, rolling_counts in zip(
        _PEER_COLUMNS, run_concurrently(flows.sparkSession, jobs)
    ):
        flows = join_summary(
            flows, rolling_counts, ["source_dataset", f"{role}_ip", "start"]
        )
    return flows


def _aggregate_contacts(flows: DataFrame) -> DataFrame:
    """Count ``n_flows`` per contact, and flag if it ``opens`` or ``closes`` a host pair's session.

    A session ends after a minute of inactivity, so a pair's sessions never overlap in a window.
    """
    pair_keys = ["source_dataset", "src_ip", "dst_ip"]
    start = col("start")
    # A contact in the last minute of an hour also counts towards the next hour.
    hours = array_distinct(
        array(floor_to(start, _HOUR), floor_to(start + _MINUTE - 1, _HOUR))
    )
    window = Window.partitionBy(*pair_keys, "hour").orderBy("start")
    gaps = {
        "opens": start - lag(start).over(window),
        "closes": lead(start).over(window) - start,
    }
    return (
        flows.filter(start.isNotNull())
        .groupBy(*pair_keys, "start")
        .agg(count("*").alias("n_flows"))
        .withColumn("hour", explode(hours))
        .withColumns(
            {name: coalesce(gap >= _MINUTE, lit(True)) for name, gap in gaps.items()}
        )
    )


def _rolling_counts_for_role(contacts: DataFrame, role: str) -> DataFrame:
    """Compute the rolling counts at each ``start`` where a host has a flow in ``role``."""
    host_col = f"{role}_ip"
    has_peer = isnotnull(_PEER_COLUMNS[role])
    partition_keys = ["source_dataset", host_col, "hour"]
    window = Window.partitionBy(*partition_keys).orderBy("start")
    cumulative_window = window.rangeBetween(Window.unboundedPreceding, 0)
    expired_window = window.rangeBetween(Window.unboundedPreceding, -_MINUTE)

    def rolling_count(added_col: str, removed_col: str) -> Column:
        return F.sum(added_col).over(cumulative_window) - zeroifnull(
            F.sum(removed_col).over(expired_window)
        )

    rolling_counts = (
        contacts.filter(isnotnull(host_col))
        .groupBy(*partition_keys, "start")
        .agg(
            F.sum("n_flows").alias("n_flows"),
            *(
                count_if(has_peer & col(name)).alias(name)
                for name in ("opens", "closes")
            ),
        )
        .select(
            *partition_keys,
            "start",
            rolling_count("n_flows", "n_flows").alias(f"{role}_flows"),
            rolling_count("opens", "closes").alias(f"{role}_peers"),
        )
        .filter(col("start") >= col("hour"))
        .drop("hour")
    )
    return broadcast_if_small(materialize(rolling_counts))
