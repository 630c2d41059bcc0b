"""Test connected components and hop counts against pure-Python reference implementations."""

import random
from collections import namedtuple
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from flowlake.operators import graphs
from flowlake.operators.frames import create_small_df
from flowlake.sources.scratch import ScratchTable
from tests.comparing import collect_tuples

Stored = namedtuple("Stored", "columns n_rows n_alive")


def random_graph(seed):
    rng = random.Random(seed)
    return [
        (f"h{rng.randrange(150)}", f"h{rng.randrange(150)}") for _ in range(60 * seed)
    ]


def shuffled_chain(length):
    return list(
        pairwise(f"c{n}" for n in random.Random(0).sample(range(length), length))
    )


def small_random_graphs():
    rng = random.Random(0)
    return [
        (f"{graph_id}-{rng.randrange(8)}", f"{graph_id}-{rng.randrange(8)}")
        for graph_id in range(1500)
        for _ in range(rng.randrange(6, 15))
    ]


def with_reverse_edges(edges):
    return edges + [(dst, src) for src, dst in edges]


GRAPHS = {
    "sparse": random_graph(2),
    "dense": random_graph(4),
    "many_small": small_random_graphs(),
    "long_chain_with_replies": with_reverse_edges(shuffled_chain(700))
    + [("origin", "c7")],
    "loops_and_cycles": [
        tuple(pair) for pair in "aa bb bc cd de ec ef xy yz zx zw".split()
    ],
    "ties_by_code_point": [
        ("\U0001f600", "m"),
        ("\uff5e", "m"),
        ("m", "n"),
        ("m", "n"),
    ],
    "hub": [("hub", f"s{n}") for n in range(300)] + [("s7", "s8"), ("a", "s9")],
    "long_chain_beside_a_cycle": shuffled_chain(1500)
    + [("x", "y"), ("y", "z"), ("z", "x")],
}


def reference_components(edges):
    components = {host: {host} for edge in edges for host in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (host, min(component), len(component)) for host, component in components.items()
    )


def reference_hops(edges):
    edges = {(src, dst) for src, dst in edges if src != dst}
    frontier = {
        src: src for src in {src for src, _ in edges} - {dst for _, dst in edges}
    }
    visited, hops = {}, 0
    while frontier:
        visited.update(
            {host: (host, hops, origin) for host, origin in frontier.items()}
        )
        candidates = [
            (dst, frontier[src])
            for src, dst in edges
            if src in frontier and dst not in visited
        ]
        frontier, hops = dict(sorted(candidates, reverse=True)), hops + 1
    return sorted(visited.values())


@pytest.fixture
def stored_tables(monkeypatch):
    """Record each scratch table written (about one per iteration) with the live table count."""
    writes, live_tables = [], set()
    original_init = ScratchTable.__init__
    original_drop = ScratchTable.drop

    def record_write(table, df):
        original_init(table, df)
        live_tables.add(table)
        n_rows = sum(
            pq.read_metadata(file).num_rows for file in table.rows.inputFiles()
        )
        writes.append(Stored(df.columns, n_rows, len(live_tables)))

    monkeypatch.setattr(ScratchTable, "__init__", record_write)
    monkeypatch.setattr(
        ScratchTable,
        "drop",
        lambda table: (original_drop(table), live_tables.remove(table)),
    )
    return writes


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_connected_components_match_reference(spark, stored_tables, edges):
    components_df = graphs.connected_components(
        create_small_df(spark, edges, "src string, dst string")
    )
    assert collect_tuples(components_df) == reference_components(edges)
    assert len(stored_tables) < 20


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_hop_counts_match_reference(spark, stored_tables, edges):
    hops_df = graphs.hops_from_origins(
        create_small_df(spark, edges, "src string, dst string")
    )
    assert collect_tuples(hops_df) == reference_hops(edges)
    assert len(stored_tables) < 20


def test_ladder_graph_writes_only_deltas_and_drops_scratch_tables(spark, stored_tables):
    edges = [
        (f"{a}{level}", f"{b}{level + 1}")
        for level in range(20)
        for a in "lr"
        for b in "lr"
    ]
    hops_df = graphs.hops_from_origins(
        create_small_df(spark, edges, "src string, dst string")
    )
    assert collect_tuples(hops_df) == reference_hops(edges)

    route_counts = [table.n_rows for table in stored_tables if "route" in table.columns]
    edge_counts = [table.n_rows for table in stored_tables if "length" in table.columns]
    assert route_counts.count(2) == 21 and len(route_counts) <= 24
    assert (
        edge_counts == sorted(set(edge_counts), reverse=True) and len(edge_counts) <= 3
    )
    assert max(table.n_alive for table in stored_tables) <= 12


def test_skewed_hub_edges_are_spread_across_partitions(
    spark, configure, many_partitions, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    original_offer_routes = graphs.offer_routes
    partition_sizes = []

    def record_partition_sizes(edges_df, frontier_df):
        candidates_df = original_offer_routes(edges_df, frontier_df)
        partition_sizes.extend(
            n for _, n in candidates_df.groupBy(spark_partition_id()).count().collect()
        )
        return candidates_df

    monkeypatch.setattr(graphs, "offer_routes", record_partition_sizes)
    hub_edges_df = spark.range(4000).selectExpr("'hub' AS src", "string(id) AS dst")
    assert graphs.hops_from_origins(hub_edges_df).count() == 4001
    assert sum(partition_sizes) == 4000 and max(partition_sizes) <= 2000
