"""Detector evaluation on held-out flows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import chain, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
    sequence,
    try_divide,
    when,
)

from flowlake.datasets import CIC, FEATURES, UNSW, Dataset, RawTables, payload_columns
from flowlake.functions.hashing import fingerprint, sample_uniform
from flowlake.functions.labels import family_key, is_attack
from flowlake.models.detector import ALERT_THRESHOLD, Detector
from flowlake.models.forest import ForestConfig
from flowlake.models.inputs import count_cells
from flowlake.operators.cleaning import binary_label
from flowlake.operators.duplicates import FLOW_KEY, earliest_ingest_ts, flow_key
from flowlake.operators.frames import (
    create_small_df,
    union_by_name,
    add_missing_string_columns,
)
from flowlake.operators.sampling import (
    SEED,
    is_held_out,
    rebalance,
    with_oversample_counts,
    with_hold_out,
)
from flowlake.session import run_concurrently
from flowlake.sources.scratch import cached

OVERSAMPLING_FRACTIONS = (1.0, 1.5, 3.0)
FOREST_CONFIGS = (
    ForestConfig(n_trees=8, max_depth=5),
    ForestConfig(n_trees=8, max_depth=8),
)

# MLlib caches a copy of the cells for each running fit, so limit concurrency on large inputs.
_TRIALS_AT_ONCE, _CELLS_AT_ONCE = 8, 64_000_000


def train_with_hold_out(flows: DataFrame) -> Detector:
    """Train a detector on the training split, rebalancing only after the holdout is removed."""
    return Detector.train(rebalance(flows.filter(~is_held_out())))


def count_leaked(raw_tables: RawTables) -> DataFrame:
    """Count held-out flows, and those whose payload also occurs in training, per source and class.

    Only fingerprints are shuffled, and duplicate payloads are pre-aggregated before each shuffle.
    """

    def select_keys(dataset: Dataset) -> DataFrame:
        df = add_missing_string_columns(raw_tables[dataset], dataset.labels.columns)
        return df.select(
            lit(dataset.tag).alias("source_dataset"),
            binary_label(dataset).alias("binary_label"),
            fingerprint(payload_columns(df)).alias("payload"),
            flow_key(df.columns),
            "_ingest_ts",
        )

    group_cols = ["source_dataset", "binary_label"]
    n_leaked = F.sum(when(col("is_learnt"), col("n_held_out")).otherwise(0))
    grouped_flows = union_by_name(map(select_keys, raw_tables)).groupBy(
        *group_cols, "payload", FLOW_KEY
    )
    return (
        with_hold_out(grouped_flows.agg(earliest_ingest_ts()))
        .groupBy(*group_cols, "payload")
        .agg(
            count_if(is_held_out()).alias("n_held_out"),
            bool_or(~is_held_out()).alias("is_learnt"),
        )
        .filter(col("n_held_out") > 0)
        .groupBy(*group_cols)
        .agg(F.sum("n_held_out").alias("n_held_out"), n_leaked.alias("n_leaked"))
        .withColumn("leaked_share", col("n_leaked") / col("n_held_out"))
    )


def is_alert() -> Column:
    """Return whether a flow's score meets the alert threshold."""
    return col("score") >= ALERT_THRESHOLD


def score_across_sources(flows: DataFrame) -> DataFrame:
    """Score each source's flows with a detector ``trained_on`` the other source.

    The score is null if the training source has no flows. ``flows`` is scanned twice and should be
    materialised.
    """

    def train_and_score(train_dataset: Dataset, test_dataset: Dataset) -> DataFrame:
        detector = Detector.train(
            flows.filter(col("source_dataset") == train_dataset.tag)
        )
        test_flows = flows.filter(col("source_dataset") == test_dataset.tag)
        scored = detector.score(
            test_flows.withColumn("trained_on", lit(train_dataset.tag))
        )
        return scored.withColumn("score", when(lit(detector.is_trained), col("score")))

    jobs = [partial(train_and_score, UNSW, CIC), partial(train_and_score, CIC, UNSW)]
    return union_by_name(run_concurrently(flows.sparkSession, jobs))


def threshold_curve(scored: DataFrame, n_steps: int = 20) -> DataFrame:
    """Compute alert metrics at ``n_steps`` evenly spaced thresholds starting from 0."""
    steps = sequence(lit(0), lit(n_steps - 1))
    return (
        scored.groupBy(
            "binary_label", floor(col("score") * n_steps).alias("score_step")
        )
        .agg(count("*").alias("n_flows"))
        .withColumn("step", explode(steps))
        .groupBy((col("step") / n_steps).alias("threshold"))
        .agg(*_alert_metrics(col("score_step") >= col("step")))
    )


def family_recall(scored: DataFrame) -> DataFrame:
    """Compute attack recall per source and family key."""
    key = coalesce(family_key(col("attack_family")), lit("unknown")).alias("family_key")
    return (
        scored.filter(is_attack())
        .groupBy("source_dataset", key)
        .agg(
            count("*").alias("n_attack"),
            count_if(is_alert()).alias("n_detected"),
            avg(is_alert().cast("int")).alias("recall"),
            avg("score").alias("mean_score"),
        )
    )


def cross_validate(
    flows: DataFrame,
    fractions: Sequence[float] = OVERSAMPLING_FRACTIONS,
    forests: Sequence[ForestConfig] = FOREST_CONFIGS,
    n_folds: int = 3,
) -> DataFrame:
    """Grid-search oversampling fractions and forest configs, flagging the top F1 as ``is_best``.

    Only the training folds are rebalanced. Flows with identical features share a fold, so that
    duplicates cannot leak between training and validation. All trials share one scan of the flows
    and one cached copy of their cells.
    """
    spark = flows.sparkSession
    weight_cols = {fraction: f"copies_{i}" for i, fraction in enumerate(fractions)}
    for fraction, name in weight_cols.items():
        flows = with_oversample_counts(flows, fraction, name=name)
    cells = count_cells(
        flows.withColumn("fold", floor(sample_uniform(SEED, *FEATURES) * n_folds)),
        ["fold", "binary_label"],
        *(F.sum(name).alias(name) for name in weight_cols.values()),
    )

    def run_trial(fraction: float, config: ForestConfig, fold: int) -> list[tuple]:
        rebalanced = cells.withColumn("n_flows", col(weight_cols[fraction])).filter(
            "n_flows > 0"
        )
        detector = Detector.train_on_cells(
            rebalanced.filter(col("fold") != fold), config
        )
        scored = detector.score(cells.filter(col("fold") == fold))
        confusion_counts = (
            scored.groupBy("binary_label", is_alert()).sum("n_flows").collect()
        )
        return [
            (float(fraction), config.n_trees, config.max_depth, *row)
            for row in confusion_counts
        ]

    trials = [
        partial(run_trial, *params)
        for params in product(fractions, forests, range(n_folds))
    ]
    with cached(cells):
        max_cached_copies = _CELLS_AT_ONCE // max(cells.count(), 1)
        trial_results = run_concurrently(
            spark, trials, min(max(max_cached_copies, 1), _TRIALS_AT_ONCE)
        )
    confusion_df = create_small_df(
        spark,
        chain.from_iterable(trial_results),
        "fraction double, n_trees int, max_depth int, "
        "binary_label int, alert boolean, n_flows bigint",
    )
    param_cols = ["fraction", "n_trees", "max_depth"]
    metrics = confusion_df.groupBy(*param_cols).agg(*_alert_metrics(col("alert")))
    best_params = (
        metrics.orderBy(desc("f1"), *param_cols).limit(1).select(*param_cols, lit(True))
    )
    return metrics.join(
        best_params.toDF(*param_cols, "is_best"), param_cols, "left"
    ).fillna(False)


def _alert_metrics(alert: Column) -> list[Column]:
    """Return classification metric aggregates for ``alert``, weighting rows by ``n_flows``."""

    def count_flows(condition: Column) -> Column:
        return F.sum(when(condition, col("n_flows")).otherwise(0))

    alerts = count_flows(alert)
    attacks = count_flows(is_attack())
    true_positives = count_flows(alert & is_attack())
    return [
        F.sum("n_flows").alias("n_flows"),
        alerts.alias("n_alerts"),
        try_divide(true_positives, alerts).alias("precision"),
        try_divide(true_positives, attacks).alias("recall"),
        try_divide(2 * true_positives, alerts + attacks).alias("f1"),
        try_divide(alerts - true_positives, count_flows(~is_attack())).alias(
            "false_alarm_rate"
        ),
    ]
