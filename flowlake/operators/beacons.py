"""Detect beaconing: host pairs that communicate at regular intervals.

Each pair's flows are first reduced to distinct seconds per day, and its gaps to counts per length.
This limits skew: a task's rows for one pair are bounded by the number of seconds in a day,
regardless of traffic volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    greatest,
    isnotnull,
    lag,
    sort_array,
    unix_seconds,
    when,
)

from flowlake.functions.numbers import floor_to
from flowlake.sources.scratch import materialize

_IP_PAIR_COLUMNS = ("src_ip", "dst_ip")
_DAY_SECONDS = 86_400


def find_beacons(
    flows: DataFrame,
    min_contacts: int = 10,
    min_gap_seconds: int = 10,
    jitter_pct: int = 10,
    min_regular_pct: int = 75,
) -> DataFrame:
    """Find directed IP pairs with at least ``min_regular_pct`` of their gaps near the median gap.

    A contact is a second in which one of the pair's flows starts (``started_at``). A gap between
    consecutive contacts is regular if it is within ``jitter_pct`` of the exact median.
    """
    gap, n = col("gap"), col("n")
    window = Window.partitionBy(*_IP_PAIR_COLUMNS)
    twice_running_count = 2 * F.sum(n).over(window.orderBy(gap))
    n_gaps = F.sum(n).over(window)
    median_conditions = {
        "lower": twice_running_count >= n_gaps,
        "upper": twice_running_count > n_gaps,
    }
    # Twice the median is an integer, which keeps the comparison exact at the jitter threshold.
    twice_median = col("twice_the_median")
    is_regular = 100 * F.abs(2 * gap - twice_median) <= jitter_pct * twice_median
    return (
        _count_gaps(flows)
        .withColumns(
            {name: when(cond, gap) for name, cond in median_conditions.items()}
        )
        .withColumn(
            "twice_the_median",
            F.min("lower").over(window) + F.min("upper").over(window),
        )
        .groupBy(*_IP_PAIR_COLUMNS)
        .agg(
            (F.sum(n) + 1).alias("n_contacts"),
            F.sum(when(is_regular, n).otherwise(0)).alias("n_regular"),
            (F.min(twice_median) / 2).alias("median_gap"),
            F.min("first").alias("first_contact"),
            F.max("last").alias("last_contact"),
        )
        .filter(
            (col("n_contacts") >= min_contacts) & (col("median_gap") >= min_gap_seconds)
        )
        .filter(100 * col("n_regular") >= min_regular_pct * (col("n_contacts") - 1))
    )


def find_beacon_episodes(
    flows: DataFrame,
    min_contacts: int = 10,
    min_gap_seconds: int = 10,
    jitter_pct: int = 20,
) -> DataFrame:
    """Find beaconing episodes per directed IP pair, regardless of its traffic before and after.

    An episode is a maximal run of consecutive gaps of at least ``min_gap_seconds`` in which
    adjacent gaps differ by at most ``jitter_pct`` of the longer one. A beacon that pauses or
    changes its period yields several episodes. Shorter gaps are filtered out before partitioning
    by pair, so a pair's row count is bounded by the time span rather than by traffic volume.
    """
    window = Window.partitionBy(*_IP_PAIR_COLUMNS).orderBy("begin")
    gap = col("gap")
    prev_gap = lag("gap").over(window)
    is_within_jitter = 100 * F.abs(gap - prev_gap) <= jitter_pct * greatest(
        gap, prev_gap
    )
    continues_episode = is_within_jitter & (col("begin") == lag("end").over(window))
    return (
        _contact_gaps(flows)
        .filter(gap >= min_gap_seconds)
        .withColumn("opens", when(continues_episode, None).otherwise(col("begin")))
        .withColumn("first_contact", F.max("opens").over(window))
        .groupBy(*_IP_PAIR_COLUMNS, "first_contact")
        .agg(
            F.max("end").alias("last_contact"),
            (count("*") + 1).alias("n_contacts"),
            avg(gap).alias("mean_gap"),
            F.min(gap).alias("min_gap"),
            F.max(gap).alias("max_gap"),
        )
        .filter(col("n_contacts") >= min_contacts)
    )


def _count_gaps(flows: DataFrame) -> DataFrame:
    """Count occurrences of each ``gap`` per IP pair, with the earliest start and latest end."""
    return (
        _contact_gaps(flows)
        .groupBy(*_IP_PAIR_COLUMNS, "gap")
        .agg(
            count("*").alias("n"),
            F.min("begin").alias("first"),
            F.max("end").alias("last"),
        )
    )


def _contact_gaps(flows: DataFrame) -> DataFrame:
    """Return each ``gap`` between a pair's consecutive contacts, with its ``begin`` and ``end``."""
    src_ip = col("src_ip")
    dst_ip = col("dst_ip")
    epoch_second = col("second")
    daily_contacts = materialize(
        flows.withColumn("second", unix_seconds("started_at"))
        .filter(
            (src_ip != "")
            & (dst_ip != "")
            & (src_ip != dst_ip)
            & epoch_second.isNotNull()
        )
        .groupBy(*_IP_PAIR_COLUMNS, floor_to(epoch_second, _DAY_SECONDS).alias("day"))
        .agg(sort_array(collect_set(epoch_second)).alias("seconds"))
    )
    same_day_gaps = daily_contacts.selectExpr(
        *_IP_PAIR_COLUMNS,
        "inline(transform(seconds, (s, at) -> (get(seconds, at - 1) AS begin, s AS end)))",
    )
    prev_contact = lag("last").over(
        Window.partitionBy(*_IP_PAIR_COLUMNS).orderBy("end")
    )
    cross_day_gaps = daily_contacts.selectExpr(
        *_IP_PAIR_COLUMNS, "array_min(seconds) AS end", "array_max(seconds) AS last"
    ).select(*_IP_PAIR_COLUMNS, prev_contact.alias("begin"), "end")
    return (
        same_day_gaps.unionByName(cross_day_gaps)
        .filter(isnotnull("begin"))
        .withColumn("gap", col("end") - col("begin"))
    )
