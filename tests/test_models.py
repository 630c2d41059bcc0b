"""Tests for model quality on held-out flows."""

from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from flowlake.datasets import FEATURES
from flowlake.models.detector import Detector
from flowlake.models.evaluation import cross_validate
from flowlake.models.families import FamilyClassifier
from flowlake.models.forest import ForestConfig
from flowlake.models.inputs import count_cells
from flowlake.models.profiles import TrafficProfiles
from flowlake.operators.cleaning import unified_flows
from flowlake.operators.duplicates import FLOW_KEY
from flowlake.queries import detection, streams
from flowlake.queries.cross_checks import prepend_ctes, load_statements
from flowlake.sources.tables import Tables
from tests.building import raw_tables, unsw_row, write_tables
from tests.comparing import assert_same_rows, collect_dicts, run_sql, collect_tuples


def to_pandas(df):
    return pd.DataFrame(collect_dicts(df))


def area_under_roc(pdf, score_col="score"):
    is_attack = pdf.binary_label == 1
    min_rank_sum = is_attack.sum() * (is_attack.sum() + 1) / 2
    return (pdf[score_col].rank()[is_attack].sum() - min_rank_sum) / (
        is_attack.sum() * (~is_attack).sum()
    )


def log_features(flows):
    return np.log1p(flows[list(FEATURES)].clip(lower=0).to_numpy())


@pytest.fixture(scope="module")
def flows(sample):
    return pd.DataFrame(run_sql(sample, load_statements()["unify_flows"]))


@pytest.fixture(scope="module")
def held_out(flows):
    return flows[flows._ingest_ts % 5 == 0]


@pytest.fixture(scope="module")
def scored(spark, sample):
    return to_pandas(detection.train_intrusion_detector(spark, sample))


def test_detector_detects_held_out_attacks(scored, held_out):
    true_positives = (scored.prediction & scored.binary_label).sum()
    assert sorted(scored._ingest_ts) == sorted(held_out._ingest_ts)
    assert (
        scored.score.between(0, 1).all()
        and (scored.prediction == (scored.score >= 0.5)).all()
    )
    assert area_under_roc(scored) >= 0.9
    assert (
        2 * true_positives / (scored.prediction.sum() + scored.binary_label.sum())
        >= 0.8
    )


def test_held_out_flows_do_not_leak_into_training(spark, tmp_path):
    train_rows = [unsw_row(_ingest_ts=1)]
    test_rows = [
        unsw_row(sbytes="1e9", label="1", attack_cat="DoS", _ingest_ts=5 * n)
        for n in range(9)
    ]
    input_dir = write_tables(tmp_path, raw_unsw=train_rows + test_rows)
    assert (
        collect_tuples(detection.train_intrusion_detector(spark, input_dir), "score")
        == [(0.0,)] * 9
    )
    predictions_df = detection.train_family_classifier(spark, input_dir)
    assert collect_tuples(predictions_df, "predicted_key") == [(None,)] * 9


@pytest.mark.parametrize("name", ["train_intrusion_detector", "score_flow_anomalies"])
def test_scores_are_independent_of_row_order(spark, data_dir, tmp_path, name):
    for table in ("raw_unsw.parquet", "raw_cic.parquet"):
        pq.write_table(
            pq.read_table(data_dir / "sf0.1" / table)[::-1], tmp_path / table
        )
    query = getattr(detection, name)
    original_df = query(spark, str(data_dir / "sf0.1"))
    reversed_df = query(spark, str(tmp_path))
    assert_same_rows(collect_dicts(reversed_df), collect_dicts(original_df))


def test_threshold_curve_matches_detector_scores(spark, sample, scored):
    curve = collect_dicts(detection.detector_threshold_curve(spark, sample))
    assert sorted(row["threshold"] for row in curve) == [
        step / 20 for step in range(20)
    ]
    for row in curve:
        is_alert = scored.score >= row["threshold"]
        is_attack = scored.binary_label == 1
        assert (row["n_flows"], row["n_alerts"]) == (len(scored), is_alert.sum())
        assert row["recall"] == pytest.approx(is_alert[is_attack].mean())
        assert row["false_alarm_rate"] == pytest.approx(is_alert[~is_attack].mean())


def test_family_recall_matches_detector_alerts(spark, sample, scored):
    attacks = scored[scored.binary_label == 1]
    family_keys = (
        attacks.attack_family.fillna("")
        .str.replace("[^A-Za-z0-9]", "", regex=True)
        .str.lower()
    )
    groups = attacks.groupby(
        ["source_dataset", family_keys.replace("", "unknown")]
    ).prediction
    expected = [(*key, len(alerts), alerts.sum()) for key, alerts in groups]
    rows = collect_tuples(detection.detector_family_recall(spark, sample))
    assert [row[:4] for row in rows] == expected


def test_feature_importances_are_ranked_and_sum_to_one(spark, sample):
    ranks, features, importances = zip(
        *collect_tuples(detection.detector_feature_importance(spark, sample))
    )
    assert ranks == tuple(range(1, 10)) and set(features) == set(FEATURES)
    assert list(importances) == sorted(importances, reverse=True) and sum(
        importances
    ) == pytest.approx(1)


def test_tuning_validates_each_training_flow_once_and_selects_best_f1(
    spark, sample, flows, held_out
):
    trials = to_pandas(detection.tune_oversampling_fraction(spark, sample))
    assert len(trials) == 6 and (trials.n_flows == len(flows) - len(held_out)).all()
    assert (
        list(trials.f1[trials.is_best]) == [trials.f1.max()] and trials.f1.max() >= 0.8
    )
    assert trials.groupby("fraction").recall.mean().is_monotonic_increasing


def test_detector_generalizes_across_sources(spark, sample, flows):
    scores_pdf = to_pandas(detection.cross_source_detection(spark, sample))
    assert (
        len(scores_pdf) == len(flows)
        and (scores_pdf.trained_on != scores_pdf.source_dataset).all()
    )
    assert all(
        area_under_roc(source_pdf) >= 0.8
        for _, source_pdf in scores_pdf.groupby("source_dataset")
    )


def test_cross_source_score_is_null_with_single_source(spark, tmp_path):
    scores_df = detection.cross_source_detection(
        spark, write_tables(tmp_path, raw_unsw=[unsw_row()])
    )
    assert collect_tuples(scores_df, "trained_on", "score") == [("CICIDS", None)]


def test_family_classifier_accuracy_on_held_out_attacks(spark, sample, lake):
    predictions_pdf = to_pandas(
        detection.train_family_classifier(spark, sample, lake.root)
    )
    assert (
        len(predictions_pdf) >= 200
        and (predictions_pdf.family_key == predictions_pdf.predicted_key).mean() >= 0.75
    )
    assert Path(lake.model("family_classifier").path).is_dir()


def test_attacks_score_as_anomalies(spark, sample, held_out):
    scores_pdf = to_pandas(detection.score_flow_anomalies(spark, sample))
    assert (
        len(scores_pdf) == len(held_out) and np.isfinite(scores_pdf.anomaly_score).all()
    )
    assert area_under_roc(scores_pdf, "anomaly_score") >= 0.85


def test_every_valid_message_is_scored(spark, sample):
    scores_pdf = to_pandas(streams.stream_score_flows(spark, sample))
    assert len(scores_pdf) == len(
        run_sql(sample, prepend_ctes("SELECT topic FROM good_messages"))
    )
    assert (scores_pdf.alert == (scores_pdf.score >= 0.5)).all() and area_under_roc(
        scores_pdf
    ) >= 0.9


def test_logistic_regression_loss_matches_newton_optimum(spark, sample, flows):
    inputs = np.c_[log_features(flows), np.ones(len(flows))]
    labels = flows.binary_label.to_numpy()
    l2_penalty = np.r_[np.full(9, 0.005), 0]

    def objective(weights):
        margin = inputs @ weights
        return (
            np.mean(np.logaddexp(0, margin) - labels * margin) + l2_penalty @ weights**2
        )

    newton_weights = np.zeros(10)
    for _ in range(25):
        probs = 1 / (1 + np.exp(-inputs @ newton_weights))
        gradient = (
            inputs.T @ (probs - labels) / len(flows) + 2 * l2_penalty * newton_weights
        )
        hessian = inputs.T * probs * (1 - probs) @ inputs / len(flows) + np.diag(
            2 * l2_penalty
        )
        newton_weights -= np.linalg.solve(hessian, gradient)

    fitted = to_pandas(detection.fit_logistic_baseline(spark, sample)).set_index("term")
    assert (fitted.n_flows == len(flows)).all()
    assert (
        objective(fitted.weight[[*FEATURES, "intercept"]].to_numpy())
        <= objective(newton_weights) + 1e-5
    )


def test_clusters_have_low_inertia_and_correct_centroid_distances(spark, sample, flows):
    flows_df = Tables(spark, sample).stored_flows()
    clustered_pdf = to_pandas(TrafficProfiles.learn(flows_df).assign(flows_df))
    points = log_features(clustered_pdf)
    centroids = np.array(
        [points[clustered_pdf.cluster == cluster].mean(axis=0) for cluster in range(8)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert len(clustered_pdf) == len(flows)
    assert list(clustered_pdf.distance) == pytest.approx(
        distances[range(len(clustered_pdf)), clustered_pdf.cluster]
    )
    assert (distances.argmin(axis=1) == clustered_pdf.cluster).mean() >= 0.98
    assert (clustered_pdf.distance**2).sum() <= 0.25 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_count_cells_quantizes_features_only_when_grid_is_set(spark):
    sizes = [-1, 0, 1e-300, 1, 1.1, 3, 3]
    rows = [
        unsw_row(sbytes=str(size), dbytes="0", note=str(n))
        for n, size in enumerate(sizes)
    ]
    flows_df = unified_flows(raw_tables(spark, rows))
    assert collect_tuples(count_cells(flows_df, []), "fwd_bytes", "n_flows") == list(
        Counter(sizes).items()
    )
    quantized = collect_tuples(
        count_cells(flows_df, [], grid=1), "fwd_bytes", "n_flows"
    )
    assert quantized == [(0, 2), (2.0**-997, 1), (1, 2), (4, 2)]


@pytest.mark.parametrize(
    "learn",
    [
        lambda flows: cross_validate(flows, forests=[ForestConfig(2, 2)]),
        lambda flows: Detector.train(flows, ForestConfig(2, 2)),
        lambda flows: FamilyClassifier.train(flows, ForestConfig(2, 2)),
        TrafficProfiles.learn,
    ],
    ids=["tuning", "detector", "families", "profiles"],
)
def test_training_repartitions_cells_once_and_unpersists_them(
    spark, rows_shuffled_by, learn
):
    n_flows = 10_000
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    flows_df = spark.range(0, n_flows, 1, 4).selectExpr(
        *(f"double(id) AS {name}" for name in FEATURES),
        "int(id % 2) AS binary_label",
        "string(id % 3) AS family_key",
        f"id AS {FLOW_KEY}",
    )
    cached_before = set(get_cached_rdds())
    # Expect one shuffle to aggregate the cell counts and one to repartition them.
    assert 2 * n_flows <= rows_shuffled_by(lambda: learn(flows_df)) < 2.5 * n_flows
    assert set(get_cached_rdds()) <= cached_before


def test_predictive_feature_ranks_first(spark, tmp_path):
    rows = [
        unsw_row(
            dur="0",
            spkts="0",
            dpkts=str(100 + n % 2),
            sbytes=str(n // 2),
            label=str(n % 2),
        )
        for n in range(400)
    ]
    ranking_df = detection.detector_feature_importance(
        spark, write_tables(tmp_path, raw_unsw=rows)
    )
    rank, feature, importance = collect_tuples(ranking_df)[0]
    assert (rank, feature) == (1, "bwd_pkts") and importance > 0.5


def test_family_classifier_handles_high_cardinality_noisy_labels(spark, tmp_path):
    noisy_rows = [unsw_row(label="1", attack_cat=f"junk{n}") for n in range(10_001)]
    valid_rows = [
        unsw_row(
            label="1", attack_cat=family, sbytes=size, spkts=size, _ingest_ts=ingest_ts
        )
        for family, size in (("DoS", "9000"), ("Worms", "7"))
        for ingest_ts in range(1, 6)
    ]
    predictions_df = detection.train_family_classifier(
        spark, write_tables(tmp_path, raw_unsw=noisy_rows + valid_rows)
    )
    assert collect_tuples(predictions_df, "family_key", "predicted_key") == [
        ("dos", "dos"),
        ("worms", "worms"),
    ]
