"""Queries that train and evaluate models on the flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlake.datasets import (
    FEATURES,
    FLOW_LABEL_COLUMNS,
    FLOW_LINEAGE_COLUMNS,
    UNIFIED_COLUMNS,
)
from flowlake.functions.labels import is_attack
from flowlake.models import evaluation
from flowlake.models.baseline import fit_logistic_weights
from flowlake.models.detector import Detector
from flowlake.models.families import FamilyClassifier, filter_attacks_with_family
from flowlake.models.profiles import TrafficProfiles
from flowlake.operators.duplicates import FLOW_KEY
from flowlake.operators.frames import create_small_df
from flowlake.operators.sampling import HELD_OUT, is_held_out
from flowlake.sources.lake import Lake
from flowlake.sources.scratch import materialize
from flowlake.sources.tables import Tables


def train_intrusion_detector(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Train a detector on rebalanced flows, save it and score the 20% holdout set."""
    flows = Tables(spark, folder).stored_flows(*UNIFIED_COLUMNS, HELD_OUT, FLOW_KEY)
    model_location = Lake.at(spark, out).model("intrusion_detector")
    evaluation.train_with_hold_out(flows).save(model_location)
    scored = Detector.load(model_location).score(flows.filter(is_held_out()))
    prediction = evaluation.is_alert().cast("int").alias("prediction")
    return scored.select(
        *FLOW_LINEAGE_COLUMNS, *FLOW_LABEL_COLUMNS, "score", prediction
    )


def detector_threshold_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, recall and false positives on the holdout set at 20 alert thresholds."""
    return evaluation.threshold_curve(_held_out_scores(spark, folder))


def detector_family_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Compute holdout recall per attack family to identify poorly detected families."""
    return evaluation.family_recall(_held_out_scores(spark, folder))


def detector_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the detector's features by importance; the importances sum to 1."""
    flows = Tables(spark, folder).flows(*FEATURES, "binary_label", HELD_OUT, FLOW_KEY)
    importances = evaluation.train_with_hold_out(flows).importances()
    ranking = sorted(importances, key=importances.get, reverse=True)
    rows = [
        (rank, feature, importances[feature])
        for rank, feature in enumerate(ranking, start=1)
    ]
    return create_small_df(spark, rows, "place int, feature string, importance double")


def tune_oversampling_fraction(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validate oversampling fractions and forest depths, excluding the 20% holdout set."""
    flows = Tables(spark, folder).flows(*FEATURES, "binary_label", HELD_OUT, FLOW_KEY)
    return evaluation.cross_validate(flows.filter(~is_held_out()))


def holdout_leakage(spark: SparkSession, folder: str) -> DataFrame:
    """Count holdout flows that share a payload with a training flow, which inflates metrics."""
    return evaluation.count_leaked(Tables(spark, folder).raw())


def cross_source_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Score each source with a detector trained only on the other, to test generalization."""
    scored = evaluation.score_across_sources(Tables(spark, folder).stored_flows())
    return scored.select(
        *FLOW_LINEAGE_COLUMNS, *FLOW_LABEL_COLUMNS, "trained_on", "score"
    )


def train_family_classifier(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Train and save an attack family classifier, then predict the family of holdout attacks."""
    attacks = materialize(
        filter_attacks_with_family(
            Tables(spark, folder).flows(*UNIFIED_COLUMNS, HELD_OUT)
        )
    )
    model_location = Lake.at(spark, out).model("family_classifier")
    FamilyClassifier.train(attacks.filter(~is_held_out())).save(model_location)
    predictions = FamilyClassifier.load(model_location).predict(
        attacks.filter(is_held_out())
    )
    return predictions.select(*FLOW_LINEAGE_COLUMNS, "family_key", "predicted_key")


def fit_logistic_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a logistic regression baseline on log-transformed features and return its weights."""
    return fit_logistic_weights(
        Tables(spark, folder).stored_flows(*FEATURES, "binary_label")
    )


def cluster_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster flows into eight traffic profiles, unsupervised, to show which contain attacks."""
    flows = Tables(spark, folder).stored_flows(
        *FEATURES, *FLOW_LINEAGE_COLUMNS, "binary_label"
    )
    clustered = TrafficProfiles.learn(flows).assign(flows)
    return clustered.select(
        *FLOW_LINEAGE_COLUMNS, "binary_label", "total_bytes", "cluster", "distance"
    )


def score_flow_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Fit profiles on normal traffic only and compute anomaly scores for the 20% holdout set."""
    flows = Tables(spark, folder).stored_flows(*UNIFIED_COLUMNS, HELD_OUT)
    normal = flows.filter(~is_attack() & ~is_held_out())
    scored = TrafficProfiles.learn(normal).score_anomalies(flows.filter(is_held_out()))
    return scored.select(*FLOW_LINEAGE_COLUMNS, *FLOW_LABEL_COLUMNS, "anomaly_score")


def _held_out_scores(spark: SparkSession, folder: str) -> DataFrame:
    flows = Tables(spark, folder).stored_flows(*UNIFIED_COLUMNS, HELD_OUT, FLOW_KEY)
    return evaluation.train_with_hold_out(flows).score(flows.filter(is_held_out()))
