"""Exact connected components and shortest paths for a host graph of ``src`` to ``dst`` edges.

Both algorithms compress paths, so a chain of n hosts takes about log n iterations. No iteration
adds edges, a high-degree node's edges are never shuffled to a single task, and each iteration is
materialized in the shared checkpoint directory until it is no longer needed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    struct,
    when,
    zeroifnull,
)

from flowlake.operators.frames import (
    salted_join,
    broadcast_or_salted_join,
    union_by_name,
)
from flowlake.sources.scratch import ScratchTable, materialize

_COMPACTION_INTERVAL = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each host with its component's label (the minimum host) and size."""
    labels = label_components(edges)
    sizes = labels.groupBy("component").agg(count("*").alias("n_hosts"))
    return salted_join(labels, sizes, "component", "node").select(
        col("node").alias("host"), "component", "n_hosts"
    )


def label_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node of its ``component``.

    Edges are treated as undirected. Uses the alternating large-star and small-star algorithm from
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    undirected = materialize(
        edges.selectExpr(
            "greatest(src, dst) AS high", "least(src, dst) AS low"
        ).distinct()
    )
    is_self_loop = col("high") == col("low")
    iterations = _iterate_step(undirected.filter(~is_self_loop), _link_to_min_neighbour)
    stars = next(
        table.rows.drop("changed") for table, n_changed in iterations if not n_changed
    )
    return (
        stars.unionByName(undirected.filter(is_self_loop))
        .select(explode(array("high", "low")).alias("node"), "low")
        .groupBy("node")
        .agg(F.min("low").alias("component"))
    )


def hops_from_origins(edges: DataFrame) -> DataFrame:
    """Return each origin and reachable host with its minimum ``hops`` from any ``origin``.

    An origin has outgoing edges but no incoming edges. Ties are broken by the lowest origin.
    Chains are first compressed into weighted shortcut edges. Each iteration then relaxes only the
    edges out of the frontier (hosts whose route just changed), and writes only improved routes.
    """
    unique_edges = ScratchTable(edges.filter(col("src") != col("dst")).distinct())
    sources, targets = (
        unique_edges.rows.select(name).toDF("host").distinct()
        for name in ("src", "dst")
    )
    initial_route = expr("struct(0L AS hops, host AS origin)")
    route_tables = [
        ScratchTable(
            sources.join(targets, "host", "left_anti").withColumn(
                "route", initial_route
            )
        )
    ]
    weighted_edges = _compress_paths(unique_edges.rows)
    unique_edges.drop()
    while not route_tables[-1].rows.isEmpty():
        if len(route_tables) > _COMPACTION_INTERVAL:
            route_tables, weighted_edges = _compact_and_prune(
                route_tables, weighted_edges
            )
        known_routes = union_by_name(table.rows for table in route_tables)
        route_tables.append(
            ScratchTable(
                _find_improved_routes(
                    offer_routes(weighted_edges.rows, route_tables[-1].rows),
                    known_routes,
                )
            )
        )
    weighted_edges.drop()
    routes = _shortest_routes(union_by_name(table.rows for table in route_tables))
    return routes.select(
        "host", col("route.hops").cast("int").alias("hops"), "route.origin"
    )


def offer_routes(roads: DataFrame, changed: DataFrame) -> DataFrame:
    """Return a candidate ``route`` to the target ``host`` of each edge from a ``changed`` host."""
    return (
        broadcast_or_salted_join(
            roads, changed.withColumnRenamed("host", "src"), "src", "dst"
        )
        .filter(isnotnull("route"))
        .selectExpr(
            "dst AS host", "struct(route.hops + length AS hops, route.origin) AS route"
        )
    )


def _find_improved_routes(candidates: DataFrame, known_routes: DataFrame) -> DataFrame:
    """Run one Bellman-Ford step: keep each host's best candidate if it beats ``known_routes``."""
    is_dominated = (col("host") == col("known_host")) & (
        col("known_route") <= col("route")
    )
    return _shortest_routes(candidates).join(
        known_routes.toDF("known_host", "known_route"), is_dominated, "left_anti"
    )


def _compact_and_prune(
    route_tables: list[ScratchTable], roads: ScratchTable
) -> tuple[list[ScratchTable], ScratchTable]:
    """Merge all route tables but the latest, and prune edges into hosts whose route is final."""
    *earlier, frontier = route_tables
    merged = ScratchTable(
        _shortest_routes(union_by_name(table.rows for table in earlier))
    )
    (min_hops,) = frontier.rows.select(F.min("route.hops")).first()
    settled = merged.rows.filter(col("route.hops") <= min_hops).withColumnRenamed(
        "host", "dst"
    )
    joined = broadcast_or_salted_join(roads.rows, settled, "dst", "src")
    remaining_edges = ScratchTable(joined.filter(isnull("route")).drop("route"))
    for table in (*earlier, roads):
        table.drop()
    return [merged, frontier], remaining_edges


def _shortest_routes(routes: DataFrame) -> DataFrame:
    return routes.groupBy("host").agg(F.min("route").alias("route"))


def _iterate_step(
    edges: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> Iterator[tuple[ScratchTable, int]]:
    """Repeat ``step``, yielding each result and its ``changed`` count. Only the latest is kept."""
    table = ScratchTable(step(edges))
    while True:
        yield table, table.rows.filter("changed").count()
        previous = table
        table = ScratchTable(step(table.rows.drop("changed")))
        previous.drop()


def _compress_paths(links: DataFrame) -> ScratchTable:
    """Shortcut chains until the changed count is zero or plateaus, as cycles keep changing."""
    n_edges, prev_n_changed = links.count(), 0
    iterations = _iterate_step(
        links.selectExpr("*", "1L AS length"), partial(_shortcut_edges, longest=n_edges)
    )
    for weighted_edges, n_changed in islice(iterations, max(n_edges.bit_length(), 1)):
        if n_changed in (0, prev_n_changed):
            break
        prev_n_changed = n_changed
    return weighted_edges


def _link_to_min_neighbour(links: DataFrame) -> DataFrame:
    high = col("high")
    low = col("low")
    lowest = col("lowest")

    def find_min_neighbours(edges: DataFrame, key: str) -> DataFrame:
        return edges.groupBy(high.alias(key)).agg(F.min(low).alias("lowest"))

    # Large-star: replace each edge's lower endpoint with that node's minimum neighbour.
    large_star = salted_join(
        links, find_min_neighbours(links, "low"), "low", high
    ).select(
        high, coalesce(lowest, low).alias("low"), lowest.isNotNull().alias("changed")
    )
    # Small-star: keep only each node's minimum neighbour, and connect the other neighbours to it.
    return (
        salted_join(large_star, find_min_neighbours(large_star, "high"), "high", low)
        .select(
            when(low == lowest, high).otherwise(low).alias("high"),
            lowest.alias("low"),
            (col("changed") | (low != lowest)).alias("changed"),
        )
        .groupBy("high", "low")
        .agg(bool_or("changed").alias("changed"))
    )


def _shortcut_edges(roads: DataFrame, longest: int) -> DataFrame:
    """Extend each edge backwards if a shortest path can reach its source in only one way.

    This applies when the source has a single predecessor, excluding the edge's own target. Cycles
    produce self-loops and edges of more than ``longest`` hops; no shortest path uses these.
    """
    in_edge = struct("src", "length")
    predecessors = roads.groupBy("dst").agg(
        F.min(in_edge).alias("first"),
        F.max(in_edge).alias("last"),
        (count("*") == 2).alias("two_ways"),
    )
    first, last = col("first"), col("last")
    sole_in_edge = (
        when(first["src"] == last["src"], first)
        .when(col("two_ways") & (last["src"] == col("dst")), first)
        .when(col("two_ways") & (first["src"] == col("dst")), last)
    )
    return (
        salted_join(roads, predecessors.withColumnRenamed("dst", "src"), "src", "dst")
        .select(
            coalesce(sole_in_edge["src"], col("src")).alias("src"),
            "dst",
            (col("length") + zeroifnull(sole_in_edge["length"])).alias("length"),
            sole_in_edge.isNotNull().alias("changed"),
        )
        .filter((col("src") != col("dst")) & (col("length") <= longest))
    )
