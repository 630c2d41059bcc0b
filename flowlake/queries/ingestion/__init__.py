"""Ingestion of CSV capture files into the topics and the raw lake."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from flowlake.datasets import LINEAGE_COLUMNS, TOPICS
from flowlake.operators.audits import summarize_rows, trace_file_lineage
from flowlake.operators.csv_records import (
    validate_lines,
    count_lines,
    line_text,
    profile_columns,
    with_payload,
)
from flowlake.operators.frames import union_by_name
from flowlake.operators.messages import decode
from flowlake.plans.publishing import (
    Publishing,
    ingest_drop,
    publish_drop,
    quarantine_lines,
)
from flowlake.sources.lake import Lake
from flowlake.sources.scratch import materialize
from flowlake.sources.tables import Tables


def publish_csv_to_topics(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Publish each listed CSV file to its dataset's topic, and return the messages as read back.

    Malformed lines are quarantined, and a missing file is skipped with a warning.
    """
    lake = Lake.at(spark, out)
    publish_drop(Tables(spark, folder).csv_drop(), lake.topics.create(), lake)
    return decode(lake.topics.read()).select(
        "topic", col("msg_key").cast("string"), "payload", *LINEAGE_COLUMNS
    )


def ingest_csv_to_lake(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Ingest the listed CSV files into the raw lake via the topics, and summarize each row."""
    lake = Lake.at(spark, out)
    ingest_drop(Tables(spark, folder).csv_drop(), lake)
    return summarize_rows(lake.read_raw())


def ingest_resume_after_stop(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Simulate a restart: ingest up to half the files, then all twice, with counts per run."""
    drop = Tables(spark, folder).csv_drop()
    lake = Lake.at(spark, out)
    half_count = drop.manifest.count() // 2
    reports = []
    for run_no, max_files in enumerate((half_count, None, None), start=1):
        ingest_drop(drop, lake, how=Publishing(max_files=max_files))
        stages = lake.read_publish_log(), lake.topics.read(TOPICS), lake.read_raw()
        counts_df = trace_file_lineage(drop.manifest, *stages)
        reports.append(materialize(counts_df.select(lit(run_no).alias("run_no"), "*")))
    return union_by_name(reports)


def ingest_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows, rejected lines and missing files of a CSV drop without publishing it.

    Returns one row per listed file, plus a subtotal per dataset with a null ``file_path``.
    """
    drop = Tables(spark, folder).csv_drop()
    return (
        count_lines(validate_lines(drop), drop)
        .groupingSets([["dataset", "file_path"], ["dataset"]], "dataset", "file_path")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_rows", "n_rejected", "n_missing"))
        )
    )


def csv_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each file's columns to detect header drift, padding and corruption before loading."""
    return profile_columns(Tables(spark, folder).csv_drop())


def csv_rejected_lines(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Quarantine malformed lines, and return the location and rejection reason of each."""
    validated_df = validate_lines(Tables(spark, folder).csv_drop())
    rejected_df = quarantine_lines(validated_df, Lake.at(spark, out).rejected_lines)
    return rejected_df.withColumn("line_text", line_text()).drop("line_bytes")


def csv_multiline_records(spark: SparkSession, folder: str) -> DataFrame:
    """Reassemble records with line breaks in quoted fields, and return each one's line range."""
    drop = replace(Tables(spark, folder).csv_drop(), multiline=True)
    records_df = validate_lines(drop).filter(col("line_no") == col("first_line_no"))
    status = coalesce("reason", lit("accepted")).alias("status")
    location_columns = ["file_path", "first_line_no", "last_line_no"]
    return with_payload(records_df, drop).select(*location_columns, status, "payload")
