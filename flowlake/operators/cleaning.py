"""Clean raw string rows from either dataset into labelled flows with the nine shared features."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from flowlake.datasets import (
    DATASETS,
    FLOW_LABEL_COLUMNS,
    MEASURES,
    UNIFIED_COLUMNS,
    Dataset,
    RawTables,
)
from flowlake.functions.numbers import rate, to_measure
from flowlake.functions.text import null_if_empty
from flowlake.operators.duplicates import (
    FLOW_KEY,
    deduplicate_rows,
    earliest_ingest_ts,
    with_flow_key,
)
from flowlake.operators.frames import union_by_name, add_missing_string_columns
from flowlake.operators.sampling import HELD_OUT, with_hold_out

ENDPOINT_COLUMNS = ("src_ip", "dst_ip", "dst_port")

# The full flow schema. Flows without a usable label default to the attack class.
FLOW_COLUMNS = (
    *UNIFIED_COLUMNS,
    *ENDPOINT_COLUMNS,
    "start",
    "has_usable_label",
    HELD_OUT,
    FLOW_KEY,
)


def binary_label(dataset: Dataset) -> Column:
    """Return a raw row's class: 0 if it is labelled normal, otherwise 1."""
    return when(dataset.labels.says_normal(), 0).otherwise(1)


def cleaned_columns(dataset: Dataset) -> dict[str, Column]:
    """Map unified column names to expressions for the numeric measures, class, family and source."""
    measures = {
        name: to_measure(col(source)) for name, source in dataset.measures.items()
    }
    measures["flow_duration"] /= dataset.ticks_per_second
    return {
        **measures,
        "binary_label": binary_label(dataset),
        "attack_family": dataset.labels.family(),
        "source_dataset": lit(dataset.tag),
    }


def clean_rows(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Add ``cleaned_columns`` to each row, treating missing raw columns as null."""
    return add_missing_string_columns(raw_df, dataset.cleaning_inputs).withColumns(
        cleaned_columns(dataset)
    )


def by_topic(build_expr: Callable[[Dataset], Column]) -> Column:
    """Evaluate ``build_expr`` for the dataset that matches each row's ``topic``."""
    return coalesce(*(when(col("topic") == d.topic, build_expr(d)) for d in DATASETS))


def clean_by_topic(raw_df: DataFrame) -> DataFrame:
    """Clean rows of all topics in one pass, so that a stream reads its source only once."""
    exprs_by_dataset = {dataset: cleaned_columns(dataset) for dataset in DATASETS}

    def unify_column(name: str) -> Column:
        return by_topic(lambda dataset: exprs_by_dataset[dataset][name])

    return raw_df.withColumns(
        {c: unify_column(c) for c in (*MEASURES, *FLOW_LABEL_COLUMNS, "source_dataset")}
    )


def clean_flows(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Deduplicate and clean raw rows, keeping the flow key and all source columns."""
    return clean_rows(deduplicate_rows(raw_df), dataset)


def with_features(cleaned: DataFrame) -> DataFrame:
    """Add the four features derived from the measures. Supports streaming DataFrames."""
    duration = col("flow_duration")
    fwd_pkts = col("fwd_pkts")
    bwd_pkts = col("bwd_pkts")
    total_bytes = col("fwd_bytes") + col("bwd_bytes")
    return cleaned.withColumns(
        {
            "total_bytes": total_bytes,
            "flow_pkts_per_sec": rate(fwd_pkts + bwd_pkts, duration),
            "flow_bytes_per_sec": rate(total_bytes, duration),
            "down_up_ratio": rate(bwd_pkts, fwd_pkts),
        }
    )


def with_endpoints(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Add ``ENDPOINT_COLUMNS`` and ``start`` (in epoch seconds), each null if unknown."""
    endpoints = dict(
        zip(ENDPOINT_COLUMNS, (dataset.src_ip, dataset.dst_ip, dataset.dst_port))
    )
    return add_missing_string_columns(
        raw_df, [*endpoints.values(), dataset.start]
    ).withColumns(
        {
            **{name: null_if_empty(col(source)) for name, source in endpoints.items()},
            "start": dataset.read_start(col(dataset.start)),
        }
    )


def to_flows(cleaned: DataFrame, dataset: Dataset) -> DataFrame:
    """Convert cleaned rows that have a flow key to the shared ``FLOW_COLUMNS`` schema."""
    has_usable_label = dataset.labels.says_normal() | dataset.labels.says_attack()
    flows = with_hold_out(with_endpoints(with_features(cleaned), dataset))
    return flows.withColumn(
        "has_usable_label", has_usable_label.eqNullSafe(True)
    ).select(*FLOW_COLUMNS)


def unified_flows(raw_tables: RawTables, *columns: str) -> DataFrame:
    """Return one flow per distinct raw row across all datasets, with a subset of ``FLOW_COLUMNS``.

    Rows are deduplicated by fingerprint after cleaning, so the single shuffle moves only 16 bytes
    plus the selected ``columns`` per flow. ``columns`` defaults to ``UNIFIED_COLUMNS``.
    """
    columns = columns or UNIFIED_COLUMNS
    flows = union_by_name(
        to_flows(clean_rows(with_flow_key(raw_tables[d]), d), d) for d in raw_tables
    )
    required_columns = dict.fromkeys((FLOW_KEY, "source_dataset", *columns))
    grouped = flows.groupBy(
        *(c for c in required_columns if c not in ("_ingest_ts", HELD_OUT))
    )
    return with_hold_out(grouped.agg(earliest_ingest_ts())).select(*columns)
