"""Audit the raw lake against its file listing, the publish log and the message log."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    explode,
    expr,
    lit,
    regexp_extract,
    split,
    transform,
    when,
)

from flowlake.datasets import (
    DATASETS,
    LINEAGE_COLUMNS,
    Dataset,
    RawTables,
    payload_columns,
)
from flowlake.functions.names import quoted
from flowlake.functions.text import base_name, parent_folder
from flowlake.operators.duplicates import FLOW_KEY, count_rows, with_flow_key
from flowlake.operators.frames import (
    create_small_df,
    union_by_name,
    union_and_sum,
    add_missing_string_columns,
)
from flowlake.operators.messages import with_lineage, with_row_key
from flowlake.operators.ordering import find_gaps

LISTED_ROOT = "/data"
RAW_FOLDER = f"{LISTED_ROOT}/raw"
TOLERANCE_PCT = 1


def audit_datasets(
    raw_tables: RawTables,
    listing: DataFrame,
    publish_log: DataFrame,
    raw_folder: str = RAW_FOLDER,
    *,
    any_depth: bool = False,
) -> DataFrame:
    """Count files, rows and distinct rows per dataset, and check distinct rows against rows sent.

    Only files directly in the dataset's folder are counted, unless ``any_depth`` is set.
    """
    subfolder_pattern = "(?:.*/)?" if any_depth else ""
    dataset_names = [dataset.name for dataset in raw_tables]
    datasets = create_small_df(
        listing.sparkSession, zip(dataset_names), "dataset string"
    )
    files = listing.select(
        _match_raw_file(
            raw_folder, rf"{subfolder_pattern}[^/]*\.parquet[^/]*", 1
        ).alias("dataset"),
        lit(1).alias("n_files"),
    )
    expected_counts = publish_log.select(
        "dataset", col("rows_sent").alias("expected_rows")
    )
    return (
        union_and_sum(
            ["dataset"], datasets, files, count_rows(raw_tables), expected_counts
        )
        .filter(col("dataset").isin(dataset_names))
        .withColumn("ok", is_within_tolerance(col("n_distinct"), col("expected_rows")))
    )


def reconcile_files(raw_tables: RawTables, publish_log: DataFrame) -> DataFrame:
    """Compare sent and landed row counts, marking each source file complete, short or surplus."""
    file_keys = ["dataset", "source_file"]
    landed = count_rows(raw_tables, "_source_file").toDF(
        *file_keys, "rows_landed", "rows_distinct"
    )
    rows_distinct = col("rows_distinct")
    rows_sent = col("rows_sent")
    status = (
        when(is_within_tolerance(rows_distinct, rows_sent), "complete")
        .when(rows_distinct < rows_sent, "short")
        .otherwise("surplus")
    )
    totals = union_and_sum(
        file_keys, publish_log.select(*file_keys, "rows_sent"), landed
    )
    return totals.withColumn("status", status)


def trace_file_lineage(
    manifest: DataFrame,
    publish_log: DataFrame,
    messages: DataFrame,
    raw_tables: RawTables,
) -> DataFrame:
    """Count each manifest file's logged, sent and landed rows and its distinct flows."""
    join_keys = ["topic", "_source_file"]
    manifest_files = manifest.select(
        "topic", base_name(col("file_path")).alias("_source_file")
    )
    logged_counts = publish_log.select("topic", "source_file", "rows_sent").toDF(
        *join_keys, "rows_logged"
    )
    landed_counts = [
        count_rows({dataset: table}, "_source_file")
        .select(lit(dataset.topic), "_source_file", "n_rows", "n_distinct")
        .toDF(*join_keys, "rows_landed", "n_flows")
        for dataset, table in raw_tables.items()
    ]
    ts_aggs = {
        "first_ingest_ts": F.min("_ingest_ts"),
        "last_ingest_ts": F.max("_ingest_ts"),
    }
    sent_stats = (
        with_lineage(messages)
        .groupBy(*join_keys)
        .agg(
            count("*").alias("rows_sent"),
            *(agg.alias(name) for name, agg in ts_aggs.items()),
        )
    )
    count_columns = ["rows_logged", "rows_sent", "rows_landed", "n_flows"]
    return (
        manifest_files.filter(
            col("topic").isin(*(dataset.topic for dataset in raw_tables))
        )
        .distinct()
        .join(
            union_and_sum(join_keys, logged_counts, *landed_counts), join_keys, "left"
        )
        .join(sent_stats, join_keys, "left")
        .select(*join_keys, *count_columns, *ts_aggs)
        .fillna(0, count_columns)
    )


def folder_usage(listing: DataFrame) -> DataFrame:
    """Return the file count, bytes and replicated bytes of each folder, including subfolders."""
    metrics = ("n_files", "size_bytes", "replicated_bytes")
    parts = col("parts")
    ancestors = transform(
        parts, lambda _, depth: array_join(F.slice(parts, 1, depth + 1), "/")
    )
    return (
        listing.groupBy(parent_folder(col("file_path")).alias("parent"))
        .agg(
            count("*").alias("n_files"),
            F.sum("size_bytes").alias("size_bytes"),
            F.sum(col("size_bytes") * col("replication")).alias("replicated_bytes"),
        )
        .withColumn("parts", split("parent", "/"))
        .withColumn("folder", explode(ancestors))
        .filter(col("folder") != "")
        .groupBy("folder")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )


def find_missing_parts(listing: DataFrame, raw_folder: str = RAW_FOLDER) -> DataFrame:
    """Find gaps in the numbering of each dataset's non-empty ``part_<number>.parquet`` files."""
    part_pattern = r"part_(\d{1,18})\.parquet"
    part_files = listing.filter(col("size_bytes") > 0).select(
        _match_raw_file(raw_folder, part_pattern, 1).alias("dataset"),
        _match_raw_file(raw_folder, part_pattern, 2).try_cast("bigint").alias("number"),
    )
    return find_gaps(part_files.dropna(), ["dataset"], "number")


def find_backlog(messages: DataFrame, raw_tables: RawTables) -> DataFrame:
    """Count total, malformed and pending (valid but not landed) messages per topic partition."""
    keyed_messages, landed_keys = [], []
    for dataset, table in raw_tables.items():
        topic_messages = messages.filter(col("topic") == dataset.topic)
        keyed_messages.append(with_row_key(topic_messages, table.columns))
        landed_keys.append(
            with_flow_key(table).select(lit(dataset.topic).alias("topic"), FLOW_KEY)
        )
    key_stats = (
        union_by_name(keyed_messages)
        .groupBy("topic", "msg_partition", FLOW_KEY)
        .agg(
            count("*").alias("n"),
            F.min("msg_offset").alias("first"),
            F.max("msg_offset").alias("last"),
        )
    )
    lake_lookup = union_by_name(landed_keys).distinct().withColumn("in_lake", lit(True))
    is_malformed = col(FLOW_KEY).isNull()
    is_pending = ~is_malformed & col("in_lake").isNull()
    return (
        key_stats.join(lake_lookup, ["topic", FLOW_KEY], "left")
        .groupBy("topic", "msg_partition")
        .agg(
            F.sum("n").alias("n_messages"),
            F.min("first").alias("first_offset"),
            F.max("last").alias("last_offset"),
            F.sum(when(is_malformed, col("n")).otherwise(0)).alias("n_bad"),
            F.sum(when(is_pending, col("n")).otherwise(0)).alias("n_pending"),
            F.min(when(is_pending, col("first"))).alias("resume_offset"),
        )
    )


def summarize_rows(raw_tables: RawTables) -> DataFrame:
    """Return the lineage, three key fields and payload size of each raw row."""

    def summarize_dataset(dataset: Dataset) -> DataFrame:
        table = add_missing_string_columns(
            raw_tables[dataset], dataset.key_fields.values()
        )
        payload_sql = ", ".join(map(quoted, payload_columns(table)))
        # concat_ws skips nulls, so the delimited string has one separator per non-null value.
        undelimited = f"concat_ws('', {payload_sql})"
        delimited = f"concat_ws(',', '', {payload_sql})"
        return table.select(
            lit(dataset.topic).alias("topic"),
            *LINEAGE_COLUMNS,
            *(col(source).alias(name) for name, source in dataset.key_fields.items()),
            expr(
                f"octet_length({delimited}) - octet_length({undelimited}) AS n_values"
            ),
            expr(f"bigint(length({undelimited})) AS n_chars"),
        )

    return union_by_name(map(summarize_dataset, raw_tables))


def is_within_tolerance(actual: Column, expected: Column) -> Column:
    """Check whether the actual count is within ``TOLERANCE_PCT`` percent of the expected count."""
    return (
        100 * F.abs(actual - expected).cast("decimal(20)") <= TOLERANCE_PCT * expected
    )


def _match_raw_file(raw_folder: str, file_pattern: str, group: int) -> Column:
    """Extract a regex group from a file path in a raw table's folder; group 1 is the dataset."""
    dataset_pattern = "|".join(dataset.name for dataset in DATASETS)
    pattern = rf"\A{re.escape(raw_folder)}/({dataset_pattern})/{file_pattern}\z"
    return regexp_extract("file_path", pattern, group)
