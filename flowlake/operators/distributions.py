"""Describe the distributions of the nine features and compare them between groups of flows.

The exact rank statistics first count flows per distinct value, which avoids skew from hot values
like 0, and are then derived from running totals computed across multiple tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    sqrt,
    try_divide,
    when,
)

from flowlake.datasets import FEATURES
from flowlake.functions.numbers import (
    SCALE_FACTORS,
    binary_magnitude,
    safe_scale_factor,
)
from flowlake.operators.composition import flows_per_class, flows_per_source
from flowlake.operators.frames import group_by_task
from flowlake.operators.ordering import with_running_totals

PERCENTILES = (1, 25, 50, 75, 95, 99)

# A KLL sketch of this size has a rank error of about 0.04%.
_SKETCH_SIZE = 8192


def describe_features(flows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the zero count, range, mean, sample stddev and exact median per group and feature."""
    value = col("value")
    n = col("n")
    n_flows = col("n_total")
    # Keep sums at three scales, since a group's safe scale is known only after aggregation.
    scaled_sums = {
        f"sum_{i}": value * scale * n for i, scale in enumerate(SCALE_FACTORS)
    }
    counts = _count_values(flows, keys, count("*").alias("n")).withColumns(scaled_sums)
    ranked = with_running_totals(
        counts, [*keys, "feature_no"], "value", ["n", *scaled_sums]
    )

    def compute_moments(sum_column: str, scale: float) -> Column:
        sum_squares = F.sum(
            n * F.pow(value * scale - col(f"{sum_column}_total") / n_flows, 2)
        )
        sum_squares = when(F.min(value) == F.max(value), 0.0).otherwise(sum_squares)
        mean = F.sum(sum_column) / F.sum(n)
        std = sqrt(try_divide(sum_squares, F.sum(n) - 1))
        return when(
            safe_scale_factor(F.max(F.abs(value))) == scale,
            array(mean / scale, std / scale),
        )

    moments = coalesce(*map(compute_moments, scaled_sums, SCALE_FACTORS))
    lower_median = F.min(when(2 * col("n_so_far") >= n_flows, value))
    upper_median = F.min(when(2 * col("n_so_far") > n_flows, value))
    return _aggregate_by_feature(
        ranked,
        keys,
        F.sum(n).alias("n_flows"),
        F.sum(when(value == 0, n).otherwise(0)).alias("n_zero"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        moments[0].alias("mean_value"),
        moments[1].alias("std_value"),
        (lower_median / 2 + upper_median / 2).alias("median_value"),
    )


def class_separation(flows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC per group and feature.

    This is the probability that an attack has a greater value than a normal flow; ties count 0.5.
    """
    counts = _count_values(flows, keys, *flows_per_class())
    ranked = with_running_totals(
        counts, [*keys, "feature_no"], "value", ["n_normal", "n_attack"]
    )
    concordant_pairs = col("n_attack") * (col("n_normal_so_far") - col("n_normal") / 2)
    total_pairs = F.sum("n_normal").cast("double") * F.sum("n_attack")
    return _aggregate_by_feature(
        ranked,
        keys,
        F.sum("n_normal").alias("n_normal"),
        F.sum("n_attack").alias("n_attack"),
        try_divide(F.sum(concordant_pairs), total_pairs).alias("auc"),
    )


def source_drift(flows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between the sources per group and feature."""
    source_counts = flows_per_source()
    counts = _count_values(flows, keys, *source_counts.values())
    ranked = with_running_totals(
        counts, [*keys, "feature_no"], "value", list(source_counts)
    )
    cdf_a, cdf_b = (
        try_divide(f"{name}_so_far", f"{name}_total") for name in source_counts
    )
    return _aggregate_by_feature(
        ranked,
        keys,
        *(F.sum(name).alias(name) for name in source_counts),
        F.max(F.abs(cdf_a - cdf_b)).alias("ks_distance"),
    )


def log_histograms(flows: DataFrame) -> DataFrame:
    """Count flows by class, feature and log2 bucket. Non-positive values go in the null bucket."""
    return (
        _unpivot_features(flows)
        .groupBy("feature_no", binary_magnitude(col("value")).alias("bucket"))
        .agg(*flows_per_class())
        .select(_feature_name(), "bucket", "n_normal", "n_attack")
    )


def estimate_quantiles(
    flows: DataFrame, keys: Sequence[str], percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles using one mergeable KLL sketch per group and feature."""
    sketches = (kll_sketch_agg_double(name, _SKETCH_SIZE) for name in FEATURES)
    merged = kll_merge_agg_double("sketch", _SKETCH_SIZE)
    estimates = kll_sketch_get_quantile_double(
        merged, lit([pct / 100 for pct in percentiles])
    )
    return (
        group_by_task(flows, *keys)
        .agg(count("*").alias("n_flows"), array(*sketches).alias("sketches"))
        .select(*keys, "n_flows", posexplode("sketches").alias("feature_no", "sketch"))
        .groupBy(*keys, "feature_no")
        .agg(F.sum("n_flows").alias("n_flows"), estimates.alias("estimates"))
        .select("*", posexplode("estimates").alias("pct_no", "estimate"))
        .withColumn("pct", lit(list(percentiles))[col("pct_no")])
        .select(*keys, _feature_name(), "pct", "n_flows", "estimate")
    )


def _unpivot_features(flows: DataFrame) -> DataFrame:
    return flows.select("*", posexplode(array(*FEATURES)).alias("feature_no", "value"))


def _count_values(flows: DataFrame, keys: Sequence[str], *counts: Column) -> DataFrame:
    return _unpivot_features(flows).groupBy(*keys, "feature_no", "value").agg(*counts)


def _aggregate_by_feature(
    values: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    return (
        values.groupBy(*keys, "feature_no")
        .agg(_feature_name(), *aggregates)
        .drop("feature_no")
    )


def _feature_name() -> Column:
    return lit(list(FEATURES))[col("feature_no")].alias("feature")
