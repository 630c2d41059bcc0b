"""Break down flow counts by pipeline stage, class, source and attack family."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    when,
    zeroifnull,
)

from flowlake.datasets import DATASETS, FLOW_LABEL_COLUMNS, MEASURES
from flowlake.functions.labels import NORMAL, class_name, family_key, is_attack


def flows_per_source() -> dict[str, Column]:
    """Return aggregates named ``n_<dataset>`` that count each source's flows."""
    return {
        f"n_{d.name}": count_if(col("source_dataset") == d.tag).alias(f"n_{d.name}")
        for d in DATASETS
    }


def flows_per_class() -> list[Column]:
    """Return the ``n_normal`` and ``n_attack`` count aggregates."""
    return [
        count_if(~is_attack()).alias("n_normal"),
        count_if(is_attack()).alias("n_attack"),
    ]


def stage_counts(counts: DataFrame) -> DataFrame:
    """Derive row counts per stage from each raw ``dataset``'s ``n_rows`` and ``n_distinct``."""
    dataset = col("dataset")
    stages = {
        **{f"raw_{d.name}": when(dataset == d.name, col("n_rows")) for d in DATASETS},
        **{
            f"clean_{d.name}": when(dataset == d.name, col("n_distinct"))
            for d in DATASETS
        },
        "unified": col("n_distinct"),
    }
    totals = counts.agg(
        *(zeroifnull(F.sum(n)).alias(stage) for stage, n in stages.items())
    )
    return totals.unpivot([], list(stages), "stage", "n_rows")


def class_counts(flows: DataFrame) -> DataFrame:
    """Count the flows of each class present in the data."""
    return _aggregate_by_class(flows, count("*").alias("n_flows"))


def class_balance(flows: DataFrame) -> DataFrame:
    """Count rows per class before and after rebalancing, using the ``copies`` column."""
    return _aggregate_by_class(
        flows, count("*").alias("n_before"), F.sum("copies").alias("n_after")
    )


def source_shares(flows: DataFrame) -> DataFrame:
    """Return each source's flow count and percentage of the total, rounded to one decimal."""
    source_counts = (
        count_if(col("source_dataset") == d.tag).alias(d.tag) for d in DATASETS
    )
    # Use integer arithmetic for exact half-up rounding.
    permille = expr("(2000 * n_flows + n_all) DIV (2 * n_all)")
    return (
        flows.agg(count("*").alias("n_all"), *source_counts)
        .unpivot("n_all", None, "source_dataset", "n_flows")
        .filter(col("n_flows") > 0)
        .select("source_dataset", "n_flows", (permille / 10.0).alias("pct"))
    )


def family_traffic(flows: DataFrame) -> DataFrame:
    """Aggregate flows, bytes, packets and mean duration by source, class and attack family."""
    return flows.groupBy("source_dataset", *FLOW_LABEL_COLUMNS).agg(
        count("*").alias("n_flows"),
        F.sum("total_bytes").alias("total_bytes"),
        F.sum(col("fwd_pkts") + col("bwd_pkts")).alias("total_pkts"),
        avg("flow_duration").alias("mean_duration"),
    )


def merge_family_spellings(flows: DataFrame) -> DataFrame:
    """Return one row per family key, using its most frequent spelling as the canonical name."""
    family = col("attack_family")
    source_counts = flows_per_source()
    most_frequent = F.min(when(family.isNotNull(), struct(-col("n_flows"), family)))
    return (
        flows.groupBy(family)
        .agg(count("*").alias("n_flows"), *source_counts.values())
        .groupBy(coalesce(family_key(family), lit("unknown")).alias("family_key"))
        .agg(
            most_frequent["attack_family"].alias("family_name"),
            count(family).alias("n_spellings"),
            *(F.sum(name).alias(name) for name in source_counts),
        )
    )


def audit_labels(flows: DataFrame) -> DataFrame:
    """Count labels defaulted to attack and class/family mismatches per source file."""
    family = coalesce("attack_family", lit(""))
    return flows.groupBy("source_dataset", "_source_file").agg(
        count("*").alias("n_flows"),
        count_if(is_attack()).alias("n_attack"),
        count_if(~col("has_usable_label")).alias("n_defaulted"),
        count_if(is_attack() & family.isin("", NORMAL)).alias(
            "n_attack_without_family"
        ),
        count_if(~is_attack() & (family != NORMAL)).alias("n_normal_with_family"),
    )


def label_conflicts(flows: DataFrame) -> DataFrame:
    """Find identical measures labelled both normal and attack in a source, with counts per class."""
    return (
        flows.groupBy("source_dataset", *MEASURES)
        .agg(*flows_per_class())
        .filter((col("n_normal") > 0) & (col("n_attack") > 0))
    )


def _aggregate_by_class(flows: DataFrame, *aggregates: Column) -> DataFrame:
    name = class_name(col("binary_label")).alias("class_name")
    return flows.groupBy("binary_label").agg(name, *aggregates)
