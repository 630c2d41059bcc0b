"""Feature and label preparation for the flow models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, log2, rint, zeroifnull

from flowlake.datasets import FEATURES
from flowlake.functions.numbers import log_scale
from flowlake.sources.scratch import materialize

# MLlib averages adjacent values to get a split threshold, so clip features to avoid overflow.
_MAX_FEATURE_VALUE = 1e300
_MIN_TASKS, _CELLS_PER_TASK = 8, 1_000_000


def log_features() -> Column:
    """Return an array of ``ln(1 + value)`` per feature, as raw values span orders of magnitude."""
    return array(*(log_scale(col(name)) for name in FEATURES))


def feature_vector() -> Column:
    """Assemble the nine features into MLlib's ``features`` vector, clipped to a finite range."""
    clipped = (
        expr(f"greatest(least({name}, {_MAX_FEATURE_VALUE}D), -{_MAX_FEATURE_VALUE}D)")
        for name in FEATURES
    )
    return array_to_vector(array(*clipped)).alias("features")


def count_cells(
    flows: DataFrame,
    group_cols: Sequence[str],
    *aggregates: Column,
    grid: int | None = None,
) -> DataFrame:
    """Materialise ``n_flows`` and any extra ``aggregates``, grouped by cell and ``group_cols``.

    A cell is a group of flows with identical features, so training on the counts is lossless. With
    ``grid``, positive features are first quantised to that many steps per power of two, and other
    values become 0. This bounds the number of cells at any input size, at the cost of precision.

    Every action on the result repeats the shuffle and sort, so wrap it in ``cached`` for training.
    """
    features = [_quantize_log_scale(name, grid) if grid else name for name in FEATURES]
    counts = flows.groupBy(*group_cols, *features).agg(
        count("*").alias("n_flows"), *aggregates
    )
    cells = materialize(counts)
    # MLlib samples by position, so reproducible models need deterministic partitioning and order.
    n_partitions = max(cells.count() // _CELLS_PER_TASK, _MIN_TASKS)
    return cells.repartition(n_partitions, *FEATURES).sortWithinPartitions(
        *FEATURES, *group_cols
    )


def as_label(label_col: str, n_classes: int) -> Column:
    """Cast a column to MLlib's ``label``, declaring all classes even if absent from the data."""
    metadata = {"ml_attr": {"type": "nominal", "num_vals": max(n_classes, 2)}}
    return col(label_col).cast("double").alias("label", metadata=metadata)


def _quantize_log_scale(name: str, steps_per_doubling: int) -> Column:
    step = rint(log2(name) * steps_per_doubling)
    return zeroifnull(F.pow(2.0, step / steps_per_doubling)).alias(name)
