"""Exploratory analysis of raw columns, labels and features before training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlake.datasets import FEATURES, FLOW_LABEL_COLUMNS, MEASURES
from flowlake.operators import column_profiles, composition, distributions
from flowlake.operators.correlation import correlation_matrix
from flowlake.operators.duplicates import FLOW_KEY
from flowlake.operators.sampling import ATTACK_FRACTION, rebalance, sample_rebalanced
from flowlake.sources.tables import Tables

_SOURCE_AND_CLASS = ("source_dataset", "binary_label")
_PREVIEW_ROWS = 10_000


def column_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the null, blank, NaN, infinite and unparseable values that zero-filling would hide."""
    return column_profiles.count_value_kinds(Tables(spark, folder).raw())


def approx_column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each raw column's cardinality to detect constant and identifier columns."""
    return column_profiles.estimate_cardinality(Tables(spark, folder).raw())


def label_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count flows per source file whose label is invalid or conflicts with the attack family."""
    columns = (
        "source_dataset",
        "_source_file",
        *FLOW_LABEL_COLUMNS,
        "has_usable_label",
    )
    return composition.audit_labels(Tables(spark, folder).flows(*columns))


def conflicting_flow_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Find flows with matching measures but conflicting labels, which no detector can separate."""
    return composition.label_conflicts(
        Tables(spark, folder).flows(*_SOURCE_AND_CLASS, *MEASURES)
    )


def family_traffic_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute flow, byte and packet totals by source, class and attack family."""
    traffic_columns = ("flow_duration", "fwd_pkts", "bwd_pkts", "total_bytes")
    flows = Tables(spark, folder).flows(
        "source_dataset", *FLOW_LABEL_COLUMNS, *traffic_columns
    )
    return composition.family_traffic(flows)


def family_taxonomy(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize attack family spellings into one taxonomy for both sources."""
    flows = Tables(spark, folder).flows("source_dataset", "attack_family")
    return composition.merge_family_spellings(flows)


def feature_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each feature by source and class: range, mean, spread, exact median and zeros."""
    return distributions.describe_features(
        _read_features(spark, folder), _SOURCE_AND_CLASS
    )


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate six percentiles of each feature per source and class, without sorting."""
    return distributions.estimate_quantiles(
        _read_features(spark, folder), _SOURCE_AND_CLASS
    )


def feature_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Count normal and attack flows in power-of-two bins for each feature."""
    return distributions.log_histograms(_read_features(spark, folder))


def feature_class_separation(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how well each feature alone separates attacks from normal flows in each source."""
    return distributions.class_separation(
        _read_features(spark, folder), ["source_dataset"]
    )


def source_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure feature drift between the sources to assess whether they can be combined."""
    return distributions.source_drift(_read_features(spark, folder), ["binary_label"])


def feature_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute feature correlations over all flows, unweighted and with rebalancing weights."""
    return correlation_matrix(
        _read_features(spark, folder), corr=1, corr_balanced=ATTACK_FRACTION
    )


def feature_correlation_sampled(spark: SparkSession, folder: str) -> DataFrame:
    """Compute feature correlations on a uniform, deterministic sample of 10,000 rebalanced rows.

    The features are heavy-tailed, so including or omitting one outlier can greatly change a
    coefficient.
    """
    flows = Tables(spark, folder).stored_flows(*FEATURES, "binary_label", FLOW_KEY)
    return correlation_matrix(
        sample_rebalanced(rebalance(flows), _PREVIEW_ROWS), corr=1
    )


def _read_features(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).flows(*_SOURCE_AND_CLASS, *FEATURES)
