"""SimHash near-duplicate detection: group documents by the Hamming distance of fingerprints."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, isnull, struct
from xxhash import xxh64_digest

from flowlake.llm.expressions import DOC, unwrap, wrap
from flowlake.llm.pigeonring import link_fingerprints
from flowlake.llm.workers import make_text_udf
from flowlake.operators.frames import salted_join, broadcast_or_salted_join
from flowlake.operators.graphs import label_components
from flowlake.sources.scratch import materialize

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**13


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and the ``component_id`` of its group.

    Text is split on ASCII whitespace, with A-Z lowercased. Each shingle of ``shingle_words`` words
    is hashed with XXH64, and a fingerprint bit is set if more than half of the hashes set it.
    Fingerprints within a Hamming distance of ``max_bits`` are linked, and each connected component
    is labeled with its lowest ``doc_id``.

    Shorter texts form a single shingle. Null and blank texts have fingerprint 0 and are linked as
    usual. Duplicate rows are preserved. Null ids are skipped when labeling, so ``component_id`` is
    null only if every id in the group is null. Other columns are ignored.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    component_ids = _find_group_representatives(fingerprints, max_bits).selectExpr(
        "fingerprint", "first.doc_id AS component_id"
    )
    labeled = salted_join(fingerprints, component_ids, "fingerprint", "doc_id")
    return labeled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Keep exactly one row per group from ``simhash_groups``, with all its columns.

    The row with the lowest id is kept. Ties from duplicate or all-null ids are broken arbitrarily.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    representatives = materialize(
        _find_group_representatives(fingerprints, max_bits)
        .filter("fingerprint = first.fingerprint")
        .select("fingerprint", "first.doc_id")
    )
    ids_with_drops = materialize(
        fingerprints.selectExpr("doc_id", "1 AS n_rows", "0 AS n_kept")
        .unionByName(representatives.selectExpr("doc_id", "0 AS n_rows", "1 AS n_kept"))
        # Wrap the id in an array to get a null-safe join key.
        .groupBy(array("doc_id").alias("id"))
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_kept").alias("n_kept"))
        .filter("n_kept < n_rows")
        .select("id", "n_kept")
    )
    joined = broadcast_or_salted_join(
        wrap(docs, array("doc_id").alias("id")), ids_with_drops, "id", f"{DOC}.text"
    )
    retained_docs = unwrap(joined.filter("n_kept IS NULL"))
    if ids_with_drops.filter("n_kept > 0").isEmpty():
        return retained_docs
    # When only some rows of an id are kept, recompute their fingerprints to distinguish them.
    ambiguous_docs = materialize(
        joined.filter("n_kept > 0")
        .select(
            DOC, "id", _fingerprint(docs.sparkSession, col(DOC)["text"], shingle_words)
        )
        .dropDuplicates(["id", "fingerprint"])
    )
    representative_keys = representatives.select(
        array("doc_id").alias("id"), "fingerprint"
    )
    return retained_docs.union(
        unwrap(
            ambiguous_docs.join(representative_keys, ["id", "fingerprint"], "left_semi")
        )
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = _fingerprint(docs.sparkSession, col("text"), shingle_words)
    return materialize(docs.select("doc_id", fingerprint))


def _find_group_representatives(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Map each distinct ``fingerprint`` to ``first``, its group representative's id and fingerprint.

    Duplicates are combined map-side before any shuffle, so only distinct fingerprints are compared.
    """
    sort_key = struct(isnull("doc_id").alias("lacks_id"), "doc_id", "fingerprint")
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )
    components = label_components(link_fingerprints(nodes, max_bits))
    linked = materialize(
        nodes.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint")
    )
    representatives = linked.groupBy("component").agg(F.min(sort_key).alias("first"))
    assignments = salted_join(
        linked.drop("doc_id"), representatives, "component", "fingerprint"
    )
    return nodes.join(assignments, "fingerprint", "left").select(
        "fingerprint", coalesce("first", sort_key).alias("first")
    )


def _fingerprint(spark: SparkSession, text: Column, shingle_words: int) -> Column:
    if shingle_words < 1:
        raise ValueError(f"a shingle needs a word: {shingle_words}")
    return make_text_udf(spark, "long", _SimHasher, shingle_words)(text).alias(
        "fingerprint"
    )


@dataclass(frozen=True)
class _SimHasher:
    shingle_words: int

    def __call__(self, texts: pa.StringArray) -> list[int]:
        return [
            self._vote(text.lower().split())
            for text in texts.cast(pa.binary()).to_pylist()
        ]

    def _vote(self, words: list[bytes]) -> int:
        shingle_size = min(self.shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(islice(words, i, None) for i in range(shingle_size)))
        )
        hashes = map(xxh64_digest, shingles, repeat(_SEED))
        bit_weights = np.zeros(64, np.int64)
        while batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
            bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, 64)
            bit_weights += 2 * bits.sum(axis=0, dtype=np.int16) - len(bits)
        return int.from_bytes(np.packbits(bit_weights > 0), "big", signed=True)
