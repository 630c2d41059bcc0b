"""Compute Pearson correlations of the nine features for several class weightings in one pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    greatest,
    least,
    lit,
    nanvl,
    nullifzero,
    posexplode,
    signum,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from flowlake.datasets import FEATURES
from flowlake.functions.labels import is_attack
from flowlake.functions.numbers import safe_scale_factor


def correlation_matrix(flows: DataFrame, **attack_weights: float) -> DataFrame:
    """Return one row per ordered feature pair, with a column for each of ``attack_weights``.

    Attack flows get the given weight and normal flows get weight 1. The flows are scanned once to
    compute per-class moments, from which every weighting is derived. A correlation is null if
    either feature is constant.
    """
    a, b = col("a"), col("b")
    feature_names = lit(list(FEATURES))
    # A row with null moments keeps all pairs in the result when the input is empty.
    placeholder = flows.sparkSession.range(1, numPartitions=1).select()
    pairs = (
        _scaled_moments(flows)
        .unionByName(placeholder, allowMissingColumns=True)
        .select("*", posexplode(feature_names).alias("a", "feature_a"))
        .select("*", posexplode(feature_names).alias("b", "feature_b"))
    )

    def has_variance(feature_index: Column) -> Column:
        return F.min(col("lowest")[feature_index]) < F.max(
            col("highest")[feature_index]
        )

    def compute_correlation(weight: float) -> Column:
        denominator = sqrt(_co_moment(a, a, weight)) * sqrt(_co_moment(b, b, weight))
        corr = nanvl(try_divide(_co_moment(a, b, weight), denominator), lit(None))
        should_clamp = (col("feature_a") == col("feature_b")) | (F.abs(corr) > 1)
        return when(
            has_variance(a) & has_variance(b),
            when(should_clamp, signum(corr)).otherwise(corr),
        )

    return pairs.groupBy("feature_a", "feature_b").agg(
        *(
            compute_correlation(weight).alias(name)
            for name, weight in attack_weights.items()
        )
    )


def _scaled_moments(flows: DataFrame) -> DataFrame:
    """Compute per-class moments, rescaling in a second pass only if squares would over/underflow."""
    moments = flows.sparkSession.createDataFrame(
        _moments_per_class(flows).toArrow()
    ).coalesce(1)

    def max_magnitude(feature_index: int) -> Column:
        max_abs = F.max(
            greatest(col("highest")[feature_index], -col("lowest")[feature_index])
        )
        return nullifzero(max_abs)

    scales = moments.select(
        *(safe_scale_factor(max_magnitude(i)) for i in range(len(FEATURES)))
    ).first()
    scaled_columns = {
        name: col(name) * scale for name, scale in zip(FEATURES, scales) if scale != 1
    }
    return (
        _moments_per_class(flows.withColumns(scaled_columns))
        if scaled_columns
        else moments
    )


def _moments_per_class(flows: DataFrame) -> DataFrame:
    """Return one row per class, with each statistic as an array indexed by feature."""
    # Computing one matrix row per group keeps the aggregate small enough for codegen.
    matrix_rows = (
        flows.select("*", posexplode(array(*FEATURES)).alias("feature_no", "value"))
        .groupBy("binary_label", "feature_no")
        .agg(
            count("*").alias("n"),
            avg("value").alias("means"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
            array(*(covar_pop("value", name) for name in FEATURES)).alias(
                "covariances"
            ),
        )
    )
    stat_columns = ("means", "lowest", "highest", "covariances")
    return (
        matrix_rows.groupBy("binary_label", "n")
        .agg(
            sort_array(collect_list(struct("feature_no", *stat_columns))).alias("nine")
        )
        .select("binary_label", "n", *(f"nine.{name}" for name in stat_columns))
    )


def _co_moment(a: Column, b: Column, attack_weight: float) -> Column:
    """Compute the weighted sum of products of deviations, as within- plus between-class terms."""
    weight = col("n") * when(is_attack(), float(attack_weight)).otherwise(1.0)
    w_attack = F.sum(when(is_attack(), weight))
    w_normal = F.sum(when(~is_attack(), weight))
    sign = when(is_attack(), 1).otherwise(-1)
    means = col("means")
    within_class = F.sum(weight * col("covariances")[least(a, b)][greatest(a, b)])
    mean_diff_product = F.sum(sign * means[a]) * F.sum(sign * means[b])
    return within_class + zeroifnull(
        w_attack * w_normal / (w_attack + w_normal) * mean_diff_product
    )
