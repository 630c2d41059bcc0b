"""Build and save the rebalanced training set, snapshots and reports from the raw lake."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    size,
    struct,
    when,
)

from flowlake.datasets import FEATURES, Dataset, RawTables
from flowlake.operators.cleaning import clean_flows, to_flows
from flowlake.operators.composition import class_balance, source_shares, stage_counts
from flowlake.operators.correlation import correlation_matrix
from flowlake.operators.frames import union_by_name, union_and_sum
from flowlake.operators.sampling import (
    ATTACK_FRACTION,
    SEED,
    rebalance,
    with_oversample_counts,
)
from flowlake.session import run_concurrently
from flowlake.sources.lake import Lake, overwrite
from flowlake.sources.location import Location

logger = logging.getLogger(__name__)

TRAINING_LABELS = ("binary_label", "source_dataset", "attack_family")


@dataclass(frozen=True)
class PreparationResult:
    """Outputs of a preparation run, each read back from its saved files."""

    unified: DataFrame
    training_set: DataFrame
    reports: dict[str, DataFrame]


def prepare(
    raw: RawTables, lake: Lake, fraction: float = ATTACK_FRACTION, seed: int = SEED
) -> PreparationResult:
    """Clean, unify and rebalance ``raw``, overwriting the derived tables and reports in ``lake``.

    Deduplication is the only step that shuffles the flows. Each later step reads the saved output
    of an earlier one, and the reports describe the exact sample that was saved.
    """
    snapshots = run_concurrently(
        lake.spark, [partial(snapshot, raw[d], d, lake) for d in raw]
    )
    unified = overwrite(lake.unified, union_by_name(map(to_flows, snapshots, raw)))
    training_set = save_training_set(unified, lake.training_set, fraction, seed)
    report_builders = {
        "stage_rows": lambda: _count_stage_rows(raw, dict(zip(raw, snapshots))),
        "class_balance": lambda: class_balance(
            with_oversample_counts(unified, fraction, seed)
        ),
        "source_shares": lambda: source_shares(unified),
        "correlation": lambda: correlation_matrix(
            rebalance(unified, fraction, seed), corr=1
        ),
        "training_set": lambda: describe_training_set(lake.training_set),
    }

    def write_report(name: str) -> DataFrame:
        return overwrite(lake.report(name), report_builders[name]())

    reports = run_concurrently(
        lake.spark, [partial(write_report, name) for name in report_builders]
    )
    logger.info(
        "reports saved under %s: %s",
        (lake / "reports").path,
        ", ".join(report_builders),
    )
    return PreparationResult(unified, training_set, dict(zip(report_builders, reports)))


def snapshot(raw: DataFrame, dataset: Dataset, lake: Lake) -> DataFrame:
    """Overwrite the cleaned snapshot of ``dataset``, preserving all source columns."""
    return overwrite(lake.snapshot(dataset), clean_flows(raw, dataset))


def save_training_set(
    flows: DataFrame,
    folder: Location,
    fraction: float = ATTACK_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Rebalance ``flows``, assemble unscaled feature vectors and overwrite the training set."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    assembled = assembler.transform(rebalance(flows, fraction, seed))
    return overwrite(folder, assembled.select("features", *TRAINING_LABELS))


def describe_training_set(folder: Location) -> DataFrame:
    """Summarize the saved files: one row per column, with overall row and invalid vector counts."""
    training_set = folder.spark.read.parquet(folder.pattern)
    values = col("values")
    is_valid = (size(values) == len(FEATURES)) & ~array_contains(values, float("nan"))
    columns = (
        struct(lit(position), lit(name), lit(data_type))
        for position, (name, data_type) in enumerate(training_set.dtypes, start=1)
    )
    return (
        training_set.withColumn(
            "values", when(isnotnull("features"), vector_to_array("features"))
        )
        .agg(
            count_if(col("binary_label") == 0).alias("n_normal"),
            count_if(~is_valid.eqNullSafe(True)).alias("n_bad_vectors"),
            count("*").alias("n_rows"),
        )
        .select(
            inline(array(*columns)).alias("column_no", "column_name", "data_type"), "*"
        )
    )


def preview_training_set(folder: Location, n_rows: int = 5) -> list[Row]:
    """Log and return the labels of a few saved rows."""
    rows = (
        folder.spark.read.parquet(folder.pattern).select(*TRAINING_LABELS).take(n_rows)
    )
    for row in rows:
        logger.info("saved row: %s", row.asDict())
    return rows


def _count_stage_rows(raw: RawTables, cleaned: RawTables) -> DataFrame:
    counts = [
        table.select(lit(dataset.name).alias("dataset"), count("*").alias(name))
        for name, tables in {"n_rows": raw, "n_distinct": cleaned}.items()
        for dataset, table in tables.items()
    ]
    return stage_counts(union_and_sum(["dataset"], *counts))
