"""Network traffic analysis: host communication, attack timelines and lateral movement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlake.datasets import (
    FLOW_LABEL_COLUMNS,
    FLOW_LINEAGE_COLUMNS,
    MEASURES,
    UNIFIED_COLUMNS,
)
from flowlake.operators import graphs, traffic
from flowlake.operators.beacons import find_beacon_episodes, find_beacons
from flowlake.operators.cleaning import with_features
from flowlake.operators.duplicates import FLOW_KEY
from flowlake.operators.host_context import COUNTS, with_rolling_host_counts
from flowlake.sources.lake import Lake, overwrite
from flowlake.sources.tables import Tables

_HOST_COLUMNS = ("source_dataset", "binary_label", "src_ip", "dst_ip")


def top_talkers(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the top 20 hosts by bytes per source dataset, with their attack and peer counts."""
    return traffic.rank_talkers(
        Tables(spark, folder).flows(*_HOST_COLUMNS, "total_bytes")
    )


def scan_suspects(spark: SparkSession, folder: str) -> DataFrame:
    """Flag hosts that probe ten or more targets in a minute, with labels for comparison."""
    flows_df = Tables(spark, folder).flows(
        *_HOST_COLUMNS, "dst_port", "start", "fwd_pkts", "bwd_pkts"
    )
    return traffic.find_scans(flows_df)


def flood_victims(spark: SparkSession, folder: str) -> DataFrame:
    """Flag minutes when a service's flows far exceed its baseline, with labels for comparison."""
    return traffic.find_floods(
        Tables(spark, folder).flows(*_HOST_COLUMNS, "dst_port", "start")
    )


def flow_context_features(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write each flow with rolling one-minute flow and peer counts for both of its hosts."""
    id_columns = ["src_ip", "dst_ip", "start", FLOW_KEY]
    # Add the derived features last to keep them out of the shuffles.
    flows_df = Tables(spark, folder).stored_flows(
        *MEASURES, *FLOW_LABEL_COLUMNS, *FLOW_LINEAGE_COLUMNS, *id_columns
    )
    enriched_df = (
        with_features(with_rolling_host_counts(flows_df))
        .select(*UNIFIED_COLUMNS, *id_columns, *COUNTS)
        .withColumnRenamed("start", "flow_start")
    )
    stored_df = overwrite(Lake.at(spark, out) / "flow_context", enriched_df)
    return stored_df.select(
        *FLOW_LINEAGE_COLUMNS, "binary_label", "src_ip", "dst_ip", "flow_start", *COUNTS
    )


def beaconing_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find host pairs that connect at near-constant intervals, typical of command and control."""
    return find_beacons(Tables(spark, folder).read("edge_flows"))


def beacon_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find episodes of regular beaconing, to detect beacons that pause or change their interval."""
    return find_beacon_episodes(Tables(spark, folder).read("edge_flows"))


def attack_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each host's attack flows into episodes, using a five-minute inactivity gap."""
    return traffic.find_episodes(
        Tables(spark, folder).flows(*_HOST_COLUMNS, "start", "total_bytes")
    )


def attack_host_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group hosts into campaigns using the connected components of the attack graph."""
    return graphs.connected_components(
        traffic.attack_edges(Tables(spark, folder).raw())
    )


def attack_spread_hops(spark: SparkSession, folder: str) -> DataFrame:
    """Trace lateral movement as each host's hop count from the nearest original attacker."""
    return graphs.hops_from_origins(traffic.attack_edges(Tables(spark, folder).raw()))


def approx_host_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how many destinations and ports each host contacts, to find super-spreaders."""
    return traffic.estimate_fanout(Tables(spark, folder).raw())


def approx_heavy_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Find the services that receive 0.2% or more of all flows, a common flood indicator."""
    return traffic.find_heavy_targets(Tables(spark, folder).raw())
