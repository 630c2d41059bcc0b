"""PII detection and redaction, seeded by format matches and extended by context patterns.

The words around each identifier-like value are its *patterns*. Patterns and distinct values form a
bipartite graph that Spark scores iteratively, as in Snowball (Agichtein and Gravano, 2000): each
pattern is scored from the values it occurs with, and high-confidence patterns label new values.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from itertools import count, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    inline,
    lit,
    lower,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from flowlake.functions.hashing import fingerprint
from flowlake.llm.expressions import DOC, unwrap
from flowlake.llm.identifiers import PII_KINDS, MENTIONS_SCHEMA, MentionExtractor
from flowlake.llm.workers import make_text_udf
from flowlake.operators.frames import salted_join, broadcast_or_salted_join
from flowlake.sources.scratch import ScratchTable, materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for propagating confidence through context patterns.

    A pattern's confidence for a kind is the total confidence of its distinct values of that kind,
    divided by the sum of its distinct value count and the smoothing term ``doubt``. A pattern that
    reaches ``min_confidence`` propagates its confidence, multiplied by ``decay``, to its other
    values. This repeats until convergence; the decay limits semantic drift from the seeds.
    ``passes`` optionally caps the iterations, and a warning is logged if it ends a run early.
    """

    min_confidence: float = 0.7
    doubt: float = 2.0
    decay: float = 0.95
    passes: int | None = None

    def __post_init__(self) -> None:
        if self.decay > 1 or self.doubt < 0:
            raise ValueError(f"confidences might never settle with {self}")


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` for each row, sorted by start and then by kind.

    Each span has a ``kind``, ``start`` and ``end`` in code points, a ``confidence`` and a
    ``by_format`` flag. The flag is true for direct format matches, and false for values split from
    an adjacent number or discovered from context. ``seeds`` (``value``, ``kind``) optionally adds
    known identifiers of any kind. A value discovered in one document is flagged in all of them.

    Null and empty texts have no spans. Duplicate rows and null IDs are processed normally, but
    duplicates add no weight to a pattern. Ties between kinds go to the last by name.
    Other columns are ignored.
    """
    annotated_docs = _with_spans(
        docs.select("doc_id", "text"), seeds, settings, col("doc_id")
    )
    return annotated_docs.select("doc_id", coalesce("spans", array()).alias("spans"))


def redact_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Replace each span from ``find_personal_data`` with ``[KIND]``, keeping all rows and columns.

    Overlapping spans are merged and labeled with the first span's kind. Null texts stay null.
    """
    annotated_docs = _with_spans(docs, seeds, settings, struct("*").alias(DOC))
    text, spans = col(DOC)["text"], col("spans")
    # Only send texts that need redaction to the Python worker.
    redacted = arrow_udf(_redact, "string")(when(spans.isNotNull(), text), spans)
    return unwrap(annotated_docs, coalesce(redacted, text))


def bootstrap(
    edges: DataFrame, seeds: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Return ``value``, ``kind`` and ``confidence`` for ``seeds`` and values inferred from them.

    ``edges`` must contain distinct (``pattern``, ``value``) pairs.
    """
    degree = col("degree")
    # Prune patterns with too few values to ever reach min_confidence. This removes most patterns.
    pattern_divisors = (
        edges.groupBy("pattern")
        .agg(F.count("*").alias("degree"))
        .filter(degree / (degree + settings.doubt) >= settings.min_confidence)
        .select("pattern", (degree + settings.doubt).alias("divisor"))
    )
    graph = materialize(
        salted_join(edges, pattern_divisors, "pattern", "value").filter("divisor > 0")
    )
    scores = ScratchTable(
        _select_best_kinds(seeds.selectExpr("value", "kind", "1D AS confidence"))
    )
    for _ in islice(count(), settings.passes):
        trusted_patterns = ScratchTable(
            broadcast_or_salted_join(graph, scores.rows, "value", "pattern")
            .filter("kind IS NOT NULL")
            .groupBy("pattern", "kind")
            .agg(F.round(F.sum("confidence") / first("divisor"), 9).alias("confidence"))
            .filter(col("confidence") >= settings.min_confidence)
        )
        propagated = (
            broadcast_or_salted_join(graph, trusted_patterns.rows, "pattern", "value")
            .filter("kind IS NOT NULL")
            .select(
                "value",
                "kind",
                (col("confidence") * settings.decay).alias("confidence"),
            )
        )
        prev_scores = scores
        scores = ScratchTable(_select_best_kinds(scores.rows.unionByName(propagated)))
        has_converged = (
            _total_confidence(scores.rows) - _total_confidence(prev_scores.rows) < 0.01
        )
        prev_scores.drop()
        trusted_patterns.drop()
        if has_converged:
            break
    else:
        logger.warning(
            "not settled after %d passes: identifiers may be missed", settings.passes
        )
    return scores.rows


def _total_confidence(scores: DataFrame) -> float:
    return scores.select(F.sum("confidence")).first()[0] or 0.0


def _select_best_kinds(candidates: DataFrame) -> DataFrame:
    best = F.max(struct("confidence", "kind")).alias("best")
    return (
        candidates.groupBy("value")
        .agg(best)
        .select("value", "best.kind", "best.confidence")
    )


def _with_spans(
    docs: DataFrame,
    seeds: DataFrame | None,
    settings: BootstrapConfig,
    passthrough_col: Column,
) -> DataFrame:
    """Return each row's ``passthrough_col`` and nullable ``spans``, joined on text hash, not ID."""
    text_key = fingerprint(["text"]).alias("text_key")
    mentions_udf = make_text_udf(docs.sparkSession, MENTIONS_SCHEMA, MentionExtractor)
    doc_mentions = docs.select(text_key, mentions_udf("text").alias("mentions"))
    mentions = materialize(
        doc_mentions.select("text_key", inline("mentions")).distinct()
    )

    all_seeds = mentions.filter("kind IS NOT NULL").select("value", "kind")
    if seeds is not None:
        all_seeds = all_seeds.union(seeds.select(lower("value"), "kind").dropna())
    edges = materialize(
        mentions.select("value", explode("patterns").alias("pattern")).distinct()
    )
    scores = bootstrap(edges, all_seeds, settings).withColumnRenamed(
        "kind", "learnt_kind"
    )

    kind = coalesce("kind", "learnt_kind")
    span = struct(
        "start",
        array_position(lit(list(PII_KINDS)), kind).alias("rank"),
        "end",
        kind.alias("kind"),
        "by_format",
        "confidence",
    )
    sorted_spans = transform(
        sort_array(collect_list(span)), lambda s: s.dropFields("rank")
    )
    spans = materialize(
        broadcast_or_salted_join(mentions, scores, "value", "text_key")
        .filter(kind.isNotNull())
        .groupBy("text_key")
        .agg(sorted_spans.alias("spans"))
    )
    keyed_docs = docs.select(
        passthrough_col, text_key, xxhash64("doc_id").alias("spread")
    )
    return broadcast_or_salted_join(keyed_docs, spans, "text_key", "spread")


def _redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def redact(text: str, text_spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in text_spans:
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
            cursor = max(cursor, span["end"])
        return "".join([*parts, text[cursor:]])

    pairs = zip(texts.to_pylist(), spans.to_pylist())
    return pa.array(
        [text and redact(text, text_spans) for text, text_spans in pairs], pa.string()
    )
