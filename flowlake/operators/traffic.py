"""Host traffic analytics: top talkers, scan detection, flood detection and attack episodes.

Flows are always pre-aggregated by destination or time bucket to avoid skew, so the rows of a
gateway or a flooded server never end up in a single task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    from_json,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    row_number,
)

from flowlake.datasets import RawTables
from flowlake.functions.labels import is_attack
from flowlake.functions.numbers import floor_to
from flowlake.operators.cleaning import ENDPOINT_COLUMNS, clean_rows, with_endpoints
from flowlake.operators.frames import join_summary, group_by_task, union_by_name
from flowlake.operators.sessions import with_session_start
from flowlake.sources.scratch import materialize

# 2**12 HyperLogLog registers give a standard error of 1.6%; small sets are counted exactly.
_SKETCH_BITS = 12
# A frequent-items sketch overcounts by at most (this factor / capacity) * total rows.
_FREQUENT_ITEMS_ERROR = 2.7

_HOST_KEY = ("source_dataset", "host")


def rank_talkers(flows: DataFrame, n_hosts: int = 20) -> DataFrame:
    """Return the top ``n_hosts`` source hosts by total bytes for each source dataset."""
    rank_window = Window.partitionBy("source_dataset").orderBy(
        desc("total_bytes"), "host"
    )
    metrics = {
        "total_bytes": F.sum("total_bytes"),
        "n_flows": count("*"),
        "n_attack": count_if(is_attack()),
        "n_peers": count_distinct("dst_ip"),
    }
    return (
        _filter_known_hosts(flows)
        .groupBy(*_HOST_KEY)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= n_hosts)
        .select("source_dataset", "place", "host", *metrics)
    )


def find_scans(
    flows: DataFrame, min_targets: int = 10, max_packets: int = 3
) -> DataFrame:
    """Find one-minute tumbling windows where a host sent short flows to many (host, port) pairs."""
    return (
        _filter_known_hosts(flows, "start", "dst_ip", "dst_port")
        .filter(col("fwd_pkts") + col("bwd_pkts") <= max_packets)
        .groupBy(*_HOST_KEY, floor_to(col("start"), 60).alias("minute_start"))
        .agg(
            count_distinct("dst_ip", "dst_port").alias("n_targets"),
            count("*").alias("n_probes"),
            count_if(is_attack()).alias("n_attack"),
        )
        .filter(col("n_targets") >= min_targets)
    )


def find_floods(
    flows: DataFrame, min_flows: int = 10, min_factor: float = 5.0
) -> DataFrame:
    """Find the minutes in which a service received at least ``min_factor`` times its baseline.

    The baseline, ``usual_flows``, is the service's mean flow count over all clock minutes in which
    the source dataset has any flow to a known service.
    """
    service_key = ["source_dataset", "host", "port"]
    per_minute = materialize(
        flows.dropna(subset=["start", "dst_ip", "dst_port"])
        .withColumnsRenamed({"dst_ip": "host", "dst_port": "port"})
        .groupBy(*service_key, floor_to(col("start"), 60).alias("minute_start"))
        .agg(
            count("*").alias("n_flows"),
            count_distinct("src_ip").alias("n_sources"),
            count_if(is_attack()).alias("n_attack"),
        )
    )
    per_source = per_minute.groupBy("source_dataset").agg(
        count_distinct("minute_start").alias("n_minutes")
    )
    baseline = F.sum("n_flows").over(Window.partitionBy(*service_key)) / col(
        "n_minutes"
    )
    return (
        per_minute.join(broadcast(per_source), "source_dataset")
        .select(*per_minute.columns, baseline.alias("usual_flows"))
        .filter(
            col("n_flows") >= greatest(lit(min_flows), min_factor * col("usual_flows"))
        )
    )


def find_episodes(flows: DataFrame, max_gap_seconds: int = 300) -> DataFrame:
    """Sessionize each host's attack flows, allowing at most ``max_gap_seconds`` between starts."""
    per_target = materialize(
        _filter_known_hosts(flows.filter(is_attack()), "start")
        .groupBy(
            *_HOST_KEY, floor_to(col("start"), max_gap_seconds).alias("slot"), "dst_ip"
        )
        .agg(
            F.min("start").alias("first"),
            F.max("start").alias("last"),
            count("*").alias("n_flows"),
            F.sum("total_bytes").alias("total_bytes"),
        )
    )
    slots = per_target.groupBy(*_HOST_KEY, "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    episodes = with_session_start(slots, _HOST_KEY, max_gap_seconds).drop(
        "first", "last"
    )
    return (
        join_summary(per_target, episodes, [*_HOST_KEY, "slot"])
        .groupBy(*_HOST_KEY, col("session_start").alias("first_start"))
        .agg(
            F.max("last").alias("last_start"),
            F.sum("n_flows").alias("n_flows"),
            count_distinct("dst_ip").alias("n_targets"),
            F.sum("total_bytes").alias("total_bytes"),
        )
    )


def attack_edges(raw: RawTables) -> DataFrame:
    """Return a ``src`` to ``dst`` edge for every attack row between known hosts.

    Duplicate rows only repeat an edge, so deduplication is skipped and only three columns are read.
    """
    attacks = {d: clean_rows(table, d).filter(is_attack()) for d, table in raw.items()}
    edges = _filter_known_hosts(_endpoints(attacks), "dst_ip")
    return edges.select(col("host").alias("src"), col("dst_ip").alias("dst"))


def estimate_fanout(raw: RawTables) -> DataFrame:
    """Count raw rows and estimate distinct destinations and ports for each source host."""

    def approx_distinct(column: str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(column, _SKETCH_BITS))

    return (
        _filter_known_hosts(_endpoints(raw))
        .groupBy("host")
        .agg(
            count("*").alias("n_rows"),
            approx_distinct("dst_ip").alias("approx_destinations"),
            approx_distinct("dst_port").alias("approx_ports"),
        )
    )


def find_heavy_targets(
    raw: RawTables, share: float = 0.002, error: float = 0.0003
) -> DataFrame:
    """Find heavy hitters: destination (host, port) pairs with at least ``share`` of the raw rows.

    Only one fixed-size sketch per task is shuffled. Counts are overestimated by at most ``error``
    times the total row count, so targets within that margin of the threshold may also be reported.
    """
    if not 0 < error < share / 2:
        raise ValueError("error must be positive and below half of share")
    k = math.ceil(1 / (share - error))
    capacity = math.ceil(_FREQUENT_ITEMS_ERROR / error)
    targets = _endpoints(raw).dropna(subset=["dst_ip", "dst_port"])
    sketch = expr(
        f"approx_top_k_accumulate(to_json(array(dst_ip, dst_port)), {capacity})"
    )
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {capacity}), {k})"
    )
    return (
        group_by_task(targets)
        .agg(sketch.alias("sketch"), count("*").alias("n_rows"))
        # Group by a constant: otherwise an empty partition yields an unmergeable empty sketch.
        .groupBy(lit("all"))
        .agg(top_k.alias("top"), F.sum("n_rows").alias("n_total"))
        .select(inline("top"), "n_total")
        .filter(col("count") / col("n_total") >= share)
        .withColumn("target", from_json("item", "array<string>"))
        .selectExpr(
            "target[0] AS host", "target[1] AS port", "count AS approx_rows", "n_total"
        )
    )


def _endpoints(raw: RawTables) -> DataFrame:
    return union_by_name(
        with_endpoints(raw[dataset], dataset).select(*ENDPOINT_COLUMNS)
        for dataset in raw
    )


def _filter_known_hosts(flows: DataFrame, *required_columns: str) -> DataFrame:
    return flows.dropna(subset=["src_ip", *required_columns]).withColumnRenamed(
        "src_ip", "host"
    )
