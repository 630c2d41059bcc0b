"""Labelled example sampling and score calibration for the classifiers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    broadcast,
    col,
    crc32,
    exp,
    lit,
    posexplode,
)

from flowlake.functions.hashing import sample_uniform
from flowlake.llm.expressions import let, shingle_hashes, split_words
from flowlake.sources.scratch import materialize

_SHINGLE_WORDS = 5
_NEWTON_STEPS = 50
_L2_PENALTY = 0.01


def is_held_out(doc_id: Column) -> Column:
    """Flag a deterministic 20% of ids as the test set. Null ids are never held out."""
    return (crc32(doc_id.cast("string")) % 5).eqNullSafe(0)


def sample_at_most(df: DataFrame, limit: int, *key_cols: str) -> DataFrame:
    """Sample up to ``limit`` rows by key, pre-filtering so only about that many reach one task."""
    sample_value = sample_uniform(limit, *key_cols)
    n_rows = df.count()
    if n_rows <= limit:
        return df
    return (
        df.filter(sample_value < (1.1 * limit + 10) / n_rows)
        .orderBy(sample_value)
        .limit(limit)
    )


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for a sample of ``labels`` (``doc_id``, ``label``).

    Labels other than 0 and 1 and texts without words are dropped, as is any text that shares its
    minimum or maximum shingle hash with a lower ``doc_id`` of the same class. This reduces
    duplicates and near-duplicates, since a model would overfit to the wording of a large cluster.
    """
    valid_labels = (
        labels.select("doc_id", col("label").cast("int"))
        .filter("label IN (0, 1)")
        .distinct()
    )
    min_max_hashes = let(
        shingle_hashes(split_words(col("text")), _SHINGLE_WORDS),
        lambda hashes: array(array_min(hashes), array_max(hashes)),
    )
    examples = materialize(
        docs.select("doc_id", "text")
        .join(broadcast(sample_at_most(valid_labels, max_examples, "doc_id")), "doc_id")
        .withColumn("extremes", min_max_hashes)
    )
    deduped_keys = (
        examples.select("doc_id", "label", posexplode("extremes").alias("side", "hash"))
        .filter("hash IS NOT NULL")
        .groupBy("label", "side", "hash")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id", "label")
        .count()
        .filter("count > 1")
    )
    return examples.drop("extremes").join(
        broadcast(deduped_keys), ["doc_id", "label"], "left_semi"
    )


@dataclass(frozen=True)
class Calibration:
    """Logistic calibration that maps raw scores to the probability of label 1."""

    intercept: float
    weights: tuple[float, ...]

    def probability(self, scores: Sequence[Column]) -> Column:
        """Return the calibrated probability, given one raw score per weight."""
        terms = (
            weight * score for weight, score in zip(self.weights, scores, strict=True)
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def refitted(self, examples: DataFrame, scores: Sequence[Column]) -> Calibration:
        """Fit Platt scaling on ``examples``, or return this calibration if a class is missing.

        ``examples`` is collected to the driver, so it should be a bounded sample.
        """
        score_cols = (score.alias(f"score_{i}") for i, score in enumerate(scores))
        table = examples.select("label", *score_cols).toArrow()
        labels, *columns = (column.to_numpy() for column in table.columns)
        n_positive = labels.sum()
        n_negative = len(labels) - labels.sum()
        if not (n_positive and n_negative):
            return self
        # Label smoothing keeps the weights finite when the classes are perfectly separable.
        targets = np.where(
            labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        scales = np.array([1, *(np.abs(column).mean() or 1 for column in columns)])
        inputs = np.column_stack([np.ones(len(labels)), *columns]) / scales
        coefs = np.zeros(len(scales))
        for _ in range(_NEWTON_STEPS):
            probs = (1 + np.tanh(inputs @ coefs / 2)) / 2
            gradient = inputs.T @ (probs - targets) + _L2_PENALTY * coefs
            hessian = inputs.T * (probs * (1 - probs)) @ inputs + _L2_PENALTY * np.eye(
                len(coefs)
            )
            coefs -= np.linalg.solve(hessian, gradient) / 2
        intercept, *weights = np.round(coefs / scales, 9).tolist()
        return Calibration(intercept, tuple(weights))
