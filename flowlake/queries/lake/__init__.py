"""Raw lake audits and maintenance. Jobs that modify the lake work on a copy in ``out``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, input_file_name, lit, when

from flowlake.datasets import FLOW_LABEL_COLUMNS, TOPICS, RawTables
from flowlake.operators import audits
from flowlake.operators.cleaning import by_topic
from flowlake.operators.csv_records import get_delivered_files
from flowlake.operators.frames import (
    join_summary,
    union_by_name,
    union_and_sum,
    add_missing_string_columns,
)
from flowlake.plans.flow_store import FlowStore
from flowlake.plans.maintenance import backfill, compact, copy_raw, reload_drop
from flowlake.sources.lake import Lake
from flowlake.sources.tables import Tables

_FILE_KEY = ["dataset", "_source_file"]


def audit_raw_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Check after a load that each dataset's distinct row count is within 1% of the rows sent."""
    tables = Tables(spark, folder)
    files_df = tables.listing()
    publish_log_df = tables.publish_log()
    return audits.audit_datasets(
        tables.raw(), files_df, publish_log_df, any_depth=tables.is_lake()
    )


def reconcile_sent_landed(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile sent and landed row counts per source file to locate missing or extra rows."""
    tables = Tables(spark, folder)
    return audits.reconcile_files(tables.raw(), tables.publish_log())


def lake_storage_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate file counts, bytes and replicated bytes under every folder of the lake."""
    return audits.folder_usage(Tables(spark, folder).listing())


def missing_lake_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in the raw file sequence numbers caused by failed uploads."""
    return audits.find_missing_parts(Tables(spark, folder).listing())


def partition_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Count messages missing from the lake per topic partition, and return the resume offset."""
    tables = Tables(spark, folder)
    return audits.find_backlog(tables.flow_messages(), tables.raw())


def backfill_lake_from_topics(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Backfill retained messages missing from the lake, and count rows added per source file."""
    tables = Tables(spark, folder)
    lake = Lake.at(spark, out)
    raw_tables = tables.raw()
    copy_raw(raw_tables, lake)
    backfill(tables.flow_messages(), lake)
    before_df = _aggregate_by_source_file(raw_tables, count("*").alias("rows_before"))
    after_df = _aggregate_by_source_file(
        lake.read_raw(), count("*").alias("rows_after")
    )
    return union_and_sum(_FILE_KEY, before_df, after_df).selectExpr(
        *_FILE_KEY,
        "rows_before",
        "rows_after - rows_before AS rows_added",
        "rows_after",
    )


def reload_source_files(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Reload the CSV drop into the lake, and mark each source file as kept, replaced or added."""
    tables = Tables(spark, folder)
    lake = Lake.at(spark, out)
    raw_tables, drop = tables.raw(), tables.csv_drop()
    copy_raw(raw_tables, lake, by_source_file=True)
    reload_drop(drop, lake)
    delivered_df = (
        get_delivered_files(drop)
        .filter(col("topic").isin(*TOPICS))
        .withColumn("dataset", by_topic(lambda dataset: lit(dataset.name)))
        .select(*_FILE_KEY, lit(1).alias("deliveries"))
    )
    before_df = _aggregate_by_source_file(raw_tables, count("*").alias("rows_before"))
    after_df = _aggregate_by_source_file(
        {
            d: add_missing_string_columns(df, ["label"])
            for d, df in lake.read_raw().items()
        },
        count("*").alias("rows_after"),
        count_distinct("label").alias("n_labels"),
    )
    action = (
        when(col("deliveries") == 0, "kept")
        .when(col("rows_before") > 0, "replaced")
        .otherwise("added")
    )
    return (
        union_and_sum(_FILE_KEY, delivered_df, before_df, after_df)
        .filter(col("rows_before") + col("rows_after") > 0)
        .select(
            *_FILE_KEY, action.alias("action"), "rows_before", "rows_after", "n_labels"
        )
    )


def compact_lake_by_source_file(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Partition the lake by source file, dropping redelivered rows and compacting small files."""
    lake = Lake.at(spark, out)
    before_df = compact(Tables(spark, folder).raw(), lake).selectExpr(
        *_FILE_KEY, "n_rows AS rows_before"
    )
    after_df = _aggregate_by_source_file(
        {
            d: df.withColumn("_path", input_file_name())
            for d, df in lake.read_raw().items()
        },
        count("*").alias("rows_after"),
        F.min("_ingest_ts").alias("first_ingest_ts"),
        F.max("_ingest_ts").alias("last_ingest_ts"),
        count_distinct("_path").alias("n_files"),
    )
    return join_summary(before_df, after_df, _FILE_KEY)


def upsert_unified_flows(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Upsert retained messages into the distinct flows table, after an initial load if needed."""
    tables = Tables(spark, folder)
    store = FlowStore(Lake.at(spark, out) / "distinct_flows")
    if not store.exists():
        store.load(tables.raw())
    store.upsert(tables.flow_messages())
    output_columns = (
        "first_ingest_ts",
        "last_ingest_ts",
        "flow_duration",
        "total_bytes",
        *FLOW_LABEL_COLUMNS,
    )
    return store.read().select("source_dataset", *output_columns, "outcome")


def _aggregate_by_source_file(raw_tables: RawTables, *aggregates: Column) -> DataFrame:
    return union_by_name(
        df.groupBy("_source_file").agg(lit(dataset.name).alias("dataset"), *aggregates)
        for dataset, df in raw_tables.items()
    )
