"""Link 64-bit fingerprints within a small Hamming distance using the pigeonring principle.

Split the bits into m segments arranged in a ring. If two fingerprints differ in at most t bits,
there is a starting segment from which every chain of l consecutive segments differs in at most
l * t / m bits (Qin and Xiao, "Pigeonring", 2018). With m = 2t + 1, the first two segments of that
chain match exactly, so they serve as the bucket key for grouping candidates. Longer chains prune
the candidates in each bucket, and the remaining pairs are verified by full Hamming distance.

Oversized buckets are split before comparison. Their members share the key, so the same principle
applies to the remaining bits and produces smaller buckets without losing any edges.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    inline,
    lit,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)

from flowlake.llm.workers import runs
from flowlake.operators.frames import broadcast_or_salted_join, union_by_name
from flowlake.sources.scratch import materialize

BUCKET_LIMIT = 2048

_MAX_BATCH_MEMBERS = 2**15


@dataclass(frozen=True)
class Ring:
    """Segment layout for the lowest ``width`` bits, with Hamming distance limit ``max_bits``."""

    width: int
    max_bits: int

    @property
    def segments(self) -> int:
        """Number of segments in the ring."""
        return 2 * self.max_bits + 1

    @property
    def key_bits(self) -> int:
        """Bit width of the longest chain that must match exactly."""
        return max(
            self.bits(n) for n in range(self.segments + 1) if self.budget(n) == 0
        )

    def bits(self, n: int) -> int:
        """Return segment ``n``'s bit offset, also the minimum width of an ``n``-segment chain."""
        return n * self.width // self.segments

    def budget(self, n: int) -> int:
        """Return the maximum Hamming distance allowed for a chain of ``n`` segments."""
        return n * self.max_bits // self.segments

    def without_key(self) -> Ring:
        """Return a ring over the bits that remain after removing the key."""
        return replace(self, width=self.width - self.key_bits)


def link_fingerprints(
    fingerprints: DataFrame, max_bits: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return edges (``src``, ``dst``) that transitively connect all pairs within ``max_bits``.

    ``fingerprint`` values must be unique. Each task reduces the pairs it finds to a spanning
    forest. Buckets larger than ``bucket_limit`` are split before pairwise comparison.
    """
    if not 0 <= max_bits < 32:
        raise ValueError(f"max_bits must be from 0 to 31: {max_bits}")
    ring, edge_dfs = Ring(64, max_bits), []
    members = fingerprints.selectExpr(
        "fingerprint", "0L AS bucket", "fingerprint AS free_bits"
    )
    while True:
        bucketed = members.select("fingerprint", inline(array(*_segment_keys(ring))))
        next_ring = ring.without_key()
        oversized_buckets = materialize(
            bucketed.groupBy("bucket")
            .agg(count("*").alias("crowd"))
            .filter((col("crowd") > bucket_limit) & lit(next_ring.key_bits > 0))
        )
        joined = broadcast_or_salted_join(
            bucketed, oversized_buckets, "bucket", "fingerprint"
        )
        edge_dfs.append(_link_within_buckets(joined.filter("crowd IS NULL"), ring))
        if oversized_buckets.isEmpty():
            return union_by_name(edge_dfs)
        free_bits = shiftrightunsigned("turned", ring.key_bits).alias("free_bits")
        members = materialize(
            joined.filter("crowd > 0").select("fingerprint", "bucket", free_bits)
        )
        ring = next_ring


def _segment_keys(ring: Ring) -> Iterator[Column]:
    """Yield each segment's ``bucket`` hash and the bits rotated to start there (``turned``)."""
    for segment in range(ring.segments):
        start = ring.bits(segment)
        rotated = shiftrightunsigned("free_bits", start)
        if start:
            wrapped = shiftrightunsigned(
                shiftleft("free_bits", 64 - start), 64 - ring.width
            )
            rotated = rotated.bitwiseOR(wrapped)
        key = shiftleft(rotated, 64 - ring.key_bits)
        bucket = xxhash64("bucket", lit(segment), key)
        yield struct(bucket.alias("bucket"), rotated.alias("turned"))


def _link_within_buckets(bucketed: DataFrame, ring: Ring) -> DataFrame:
    return (
        bucketed.groupBy("bucket")
        .agg(collect_list(struct("fingerprint", "turned")).alias("members"))
        .filter(size("members") > 1)
        .select("members")
        .mapInArrow(partial(_spanning_forest_edges, ring=ring), "src long, dst long")
    )


def _spanning_forest_edges(
    batches: Iterable[pa.RecordBatch], ring: Ring
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        for start, stop in runs(sizes, _MAX_BATCH_MEMBERS):
            members = batch["members"][start:stop].flatten()
            fingerprints, rotated = (field.to_numpy() for field in members.flatten())
            bucket_ends = np.repeat(np.cumsum(sizes[start:stop]), sizes[start:stop])
            pairs = find_close_pairs(
                fingerprints.view("u8"), rotated.view("u8"), bucket_ends, ring
            )
            nodes, node_indices = np.unique(fingerprints[pairs], return_inverse=True)
            roots = nodes[
                _label_components(len(nodes), node_indices.reshape(pairs.shape))
            ]
            yield pa.record_batch({"src": nodes, "dst": roots}).filter(nodes != roots)


def find_close_pairs(
    fingerprints: np.ndarray, rotated: np.ndarray, bucket_ends: np.ndarray, ring: Ring
) -> np.ndarray:
    """Return a (2, n) index array of same-bucket pairs that pass the chain and distance checks."""
    pairs = [np.empty((2, 0), np.intp)]
    indices = np.arange(len(rotated))
    for step in range(1, (bucket_ends - indices).max()):
        candidates = indices = indices[indices + step < bucket_ends[indices]]
        diff_bits = rotated[candidates] ^ rotated[candidates + step]
        for n in filter(ring.budget, range(ring.segments)):
            in_budget = np.bitwise_count(
                diff_bits & 2 ** ring.bits(n) - 1
            ) <= ring.budget(n)
            candidates = candidates[in_budget]
            diff_bits = diff_bits[in_budget]
        distance = np.bitwise_count(
            fingerprints[candidates] ^ fingerprints[candidates + step]
        )
        matches = candidates[distance <= ring.max_bits]
        pairs.append(np.stack([matches, matches + step]))
    return np.concatenate(pairs, axis=1)


def _label_components(n_nodes: int, edges: np.ndarray) -> np.ndarray:
    parents = np.arange(n_nodes)
    while (edges := edges[:, parents[edges[0]] != parents[edges[1]]]).size:
        roots = parents[edges]
        np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
        while (parents != parents[parents]).any():
            parents = parents[parents]
    return parents
