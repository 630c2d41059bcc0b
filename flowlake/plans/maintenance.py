"""Raw lake maintenance jobs: backfill, reload and compaction.

Each job is safe to rerun after an interruption and never deletes files. Only one job may write to
a lake at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, row_number

from flowlake.datasets import DATASETS, Dataset, RawTables, payload_columns
from flowlake.functions.hashing import sample_uniform
from flowlake.operators.csv_records import get_delivered_files, to_lake_rows
from flowlake.operators.duplicates import (
    FLOW_KEY,
    count_copies,
    deduplicate_rows,
    with_flow_key,
)
from flowlake.operators.frames import (
    join_summary,
    broadcast_if_small,
    add_missing_string_columns,
)
from flowlake.operators.parsed_messages import parse_once
from flowlake.session import run_concurrently
from flowlake.sources.csv_drop import CsvDrop
from flowlake.sources.lake import Lake, read_raw_table
from flowlake.sources.load_table import ROWS_PER_FILE, LoadTable
from flowlake.sources.location import generate_run_name
from flowlake.sources.scratch import materialize

# Rows are assigned to files by hash, so leave headroom for uneven distribution.
_TARGET_FILL_RATIO = 0.9
# With up to this many copies per row, the input for one data file still fits in a single task.
_DUPLICATE_SKEW_THRESHOLD = 20


def copy_raw(raw: RawTables, lake: Lake, *, by_source_file: bool = False) -> None:
    """Write ``raw``, including duplicates, as the raw tables of a new lake."""

    def copy_dataset(dataset: Dataset) -> None:
        table = LoadTable(lake.raw(dataset))
        if by_source_file:
            table.create_by_source(raw[dataset])
        else:
            table.append_once("copy", [raw[dataset]])

    _run_per_dataset(raw, lake, copy_dataset)


def backfill(messages: DataFrame, lake: Lake) -> None:
    """Append the distinct rows of the retained ``messages`` that are missing from the raw tables.

    Rows are compared on all columns, including any that the messages introduce. On the lake side,
    only fingerprints are shuffled.
    """

    def backfill_dataset(dataset: Dataset) -> None:
        folder = lake.raw(dataset)
        table = read_raw_table(folder)
        columns = sorted({*payload_columns(table), *fields_by_topic[dataset.topic]})
        rows = parsed.lake_rows(dataset.topic, columns)
        existing_keys = (
            with_flow_key(add_missing_string_columns(table, rows.columns))
            .select(FLOW_KEY)
            .distinct()
        )
        missing = (
            deduplicate_rows(rows).join(existing_keys, FLOW_KEY, "anti").drop(FLOW_KEY)
        )
        LoadTable(folder).append_once(generate_run_name(), [missing])

    with parse_once(messages) as parsed:
        fields_by_topic = parsed.count_names()
        _run_per_dataset(
            [dataset for dataset in DATASETS if dataset.topic in fields_by_topic],
            lake,
            backfill_dataset,
        )


def reload_drop(drop: CsvDrop, lake: Lake) -> None:
    """Replace the rows of every delivered file. See ``LoadTable.replace_sources``."""

    def reload_dataset(dataset: Dataset) -> None:
        entries = drop.manifest.filter(col("topic") == dataset.topic)
        dataset_drop = drop.only(
            [path for (path,) in entries.select("file_path").collect()]
        )
        table = LoadTable(lake.raw(dataset))
        table.replace_sources(
            get_delivered_files(dataset_drop), to_lake_rows(dataset_drop)
        )

    _run_per_dataset(DATASETS, lake, reload_dataset)


def compact(
    raw: RawTables, target: Lake, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Deduplicate ``raw`` and write it to a new lake as compacted files, grouped by source file.

    Each source file is split across one task per output file. Returns the ``n_rows`` and
    ``n_distinct`` counts of ``raw`` for each ``dataset`` and ``_source_file``.
    """
    counts = materialize(
        count_copies(raw, "_source_file")
        .groupBy("dataset", "_source_file")
        .agg(
            F.sum("n_copies").alias("n_rows"),
            count("*").alias("n_distinct"),
            F.max("n_copies").alias("most_copies"),
        )
    )
    n_files = ceil(col("n_distinct") / (rows_per_file * _TARGET_FILL_RATIO)).alias(
        "_n_files"
    )
    dedup_window = Window.partitionBy(FLOW_KEY, "_source_file", "_file_no").orderBy(
        "_ingest_ts"
    )

    def compact_dataset(dataset: Dataset) -> None:
        file_stats = counts.filter(col("dataset") == dataset.name)
        # Repartitioning by file already colocates duplicates. Only heavy skew needs an extra shuffle.
        is_skewed = not file_stats.filter(
            col("most_copies") > _DUPLICATE_SKEW_THRESHOLD
        ).isEmpty()
        keyed = (
            deduplicate_rows(raw[dataset]) if is_skewed else with_flow_key(raw[dataset])
        )
        file_counts = broadcast_if_small(file_stats.select("_source_file", n_files))
        rows = (
            join_summary(keyed, file_counts, ["_source_file"])
            .withColumn(
                "_file_no", floor(sample_uniform(0, FLOW_KEY) * col("_n_files"))
            )
            .repartition("_source_file", "_file_no")
            .withColumn("_copy_no", row_number().over(dedup_window))
            .filter(col("_copy_no") == 1)
            .drop(FLOW_KEY, "_n_files", "_file_no", "_copy_no")
        )
        LoadTable(target.raw(dataset), rows_per_file).create_by_source(rows)

    _run_per_dataset(raw, target, compact_dataset)
    return counts.drop("most_copies")


def _run_per_dataset(
    datasets: Iterable[Dataset], lake: Lake, job: Callable[[Dataset], None]
) -> None:
    run_concurrently(lake.spark, [partial(job, dataset) for dataset in datasets])
