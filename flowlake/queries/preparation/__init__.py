"""Cleaning, unifying and rebalancing the flows into a training set."""

from __future__ import annotations

from functools import partial

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from flowlake.datasets import (
    CIC,
    DATASETS,
    FEATURES,
    FLOW_LABEL_COLUMNS,
    FLOW_LINEAGE_COLUMNS,
    UNIFIED_COLUMNS,
    UNSW,
    Dataset,
)
from flowlake.operators import composition
from flowlake.operators.cleaning import FLOW_COLUMNS
from flowlake.operators.duplicates import FLOW_KEY, count_rows, distinct_payloads
from flowlake.operators.frames import union_by_name, union_and_sum
from flowlake.operators.sampling import rebalance, with_oversample_counts
from flowlake.plans import preparation
from flowlake.plans.publishing import ingest_drop
from flowlake.plans.typed_tables import BAD_COLUMNS, write_typed_table
from flowlake.session import run_concurrently
from flowlake.sources.lake import Lake, overwrite
from flowlake.sources.tables import Tables


def clean_unsw_flows(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Snapshot the distinct ``unsw`` rows with numeric measures, standardized names and labels."""
    return _clean(UNSW, spark, folder, out)


def clean_cic_flows(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Snapshot the distinct ``cic`` rows with numeric measures, durations in seconds and labels."""
    return _clean(CIC, spark, folder, out)


def enforce_documented_types(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write the raw rows with their documented types, and quarantine rows with type mismatches."""
    tables = Tables(spark, folder)
    lake = Lake.at(spark, out)

    def enforce_types(dataset: Dataset) -> DataFrame:
        typed_df, invalid_df = write_typed_table(
            tables.raw_table(dataset), dataset, lake
        )
        lineage_columns = [
            lit(dataset.name).alias("dataset"),
            "_source_file",
            "_ingest_ts",
        ]
        return typed_df.select(
            *lineage_columns,
            array().cast("array<string>").alias("bad_columns"),
            col(dataset.dst_port).alias("dst_port"),
            col(dataset.key_fields["duration"]).cast("double").alias("duration"),
        ).unionByName(
            invalid_df.select(*lineage_columns, col(BAD_COLUMNS).alias("bad_columns")),
            allowMissingColumns=True,
        )

    return union_by_name(
        run_concurrently(
            spark, [partial(enforce_types, dataset) for dataset in DATASETS]
        )
    )


def unify_flows(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write both sources to one table of labelled flows with the nine features.

    Other flow queries accept that table, ``<out>/unified``, as their folder and skip cleaning.
    """
    flows_df = Tables(spark, folder).flows(*FLOW_COLUMNS)
    return overwrite(Lake.at(spark, out).unified, flows_df).select(*UNIFIED_COLUMNS)


def dedup_flow_payloads(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Deduplicate re-exported or resent flows, writing the earliest record with its copy count."""
    tables = Tables(spark, folder)
    lake = Lake.at(spark, out)

    def deduplicate(dataset: Dataset) -> DataFrame:
        deduplicated_df = distinct_payloads(tables.raw_table(dataset))
        return overwrite(lake / "deduplicated" / dataset.name, deduplicated_df).select(
            lit(dataset.name).alias("dataset"),
            "_source_file",
            "_ingest_ts",
            *(col(source).alias(name) for name, source in dataset.key_fields.items()),
            "n_copies",
            "n_sends",
        )

    return union_by_name(
        run_concurrently(spark, [partial(deduplicate, dataset) for dataset in DATASETS])
    )


def oversample_attacks(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write the rebalanced flows, and return each flow with its oversampling count, ``copies``."""
    flows_df = Tables(spark, folder).stored_flows(*UNIFIED_COLUMNS, FLOW_KEY)
    overwrite(Lake.at(spark, out) / "rebalanced", rebalance(flows_df))
    return with_oversample_counts(flows_df).select(
        *FLOW_LINEAGE_COLUMNS, *FLOW_LABEL_COLUMNS, "copies"
    )


def prepare_training_set(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Build the training set, and count each distinct row in the flows and in the saved set."""
    prepared = preparation.prepare(Tables(spark, folder).raw(), Lake.at(spark, out))
    label_columns = preparation.TRAINING_LABELS
    flows_df = prepared.unified.select(
        array(*FEATURES).alias("features"), *label_columns, lit(1).alias("n_flows")
    )
    training_df = prepared.training_set.select(
        vector_to_array("features").alias("features"),
        *label_columns,
        lit(1).alias("n_saved"),
    )
    return union_and_sum(["features", *label_columns], flows_df, training_df)


def verify_training_set(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Save the training set, then verify its columns, size and vectors from the files alone."""
    target = Lake.at(spark, out).training_set
    flows_df = Tables(spark, folder).flows(
        *FEATURES, *preparation.TRAINING_LABELS, FLOW_KEY
    )
    preparation.save_training_set(flows_df, target)
    preparation.preview_training_set(target)
    return preparation.describe_training_set(target)


def csv_to_training_set(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Build and save the training set from CSV files, and count flows and saved rows per family."""
    lake = Lake.at(spark, out)
    ingest_drop(Tables(spark, folder).csv_drop(), lake)
    prepared = preparation.prepare(lake.read_raw(), lake)
    group_keys = ["source_dataset", *FLOW_LABEL_COLUMNS]
    flows_df = prepared.unified.select(
        *group_keys, lit(1).alias("n_flows"), "total_bytes"
    )
    training_df = prepared.training_set.select(*group_keys, lit(1).alias("n_saved"))
    return union_and_sum(group_keys, flows_df, training_df)


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw, cleaned and unified rows, to show what cleaning removes."""
    return composition.stage_counts(count_rows(Tables(spark, folder).raw()))


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count the normal and attack flows before rebalancing."""
    return composition.class_counts(Tables(spark, folder).flows("binary_label"))


def class_distribution_balanced(spark: SparkSession, folder: str) -> DataFrame:
    """Count the flows in each class before and after rebalancing."""
    flows_df = Tables(spark, folder).flows("binary_label", FLOW_KEY)
    return composition.class_balance(with_oversample_counts(flows_df))


def dataset_composition(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source dataset's share of the unified flows."""
    return composition.source_shares(Tables(spark, folder).flows("source_dataset"))


def _clean(
    dataset: Dataset, spark: SparkSession, folder: str, out: str | None
) -> DataFrame:
    raw_df = Tables(spark, folder).raw_table(dataset)
    snapshot_df = preparation.snapshot(raw_df, dataset, Lake.at(spark, out))
    return snapshot_df.select(
        *dataset.measures, *FLOW_LABEL_COLUMNS, *FLOW_LINEAGE_COLUMNS
    )
