"""Validate a lake by reading every raw file, without relying on a manifest or log.

A Spark scan ignores empty and hidden files and does not report which corrupt files it skipped.
Tasks therefore list and read the files with PyArrow, which requires the lake to be on a mounted
disk, HDFS or an object store that PyArrow can access.
"""

from __future__ import annotations

import logging
import sys
from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyarrow.parquet import ParquetFile
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from flowlake.operators.audits import is_within_tolerance
from flowlake.operators.frames import create_small_df, union_and_sum
from flowlake.sources.lake import Lake
from flowlake.sources.scratch import materialize

logger = logging.getLogger(__name__)

_FILES_PER_TASK = 50
_FILES_SCHEMA = pa.schema({"dataset": pa.string(), "path": pa.string()})
_READ_RESULT_SCHEMA = pa.schema(
    [*_FILES_SCHEMA, ("n_rows", pa.int64()), ("error", pa.string())]
)


def check_stored_files(lake: Lake, expected_rows: Mapping[str, int]) -> DataFrame:
    """Count total and unreadable files per dataset, and compare readable rows to ``expected_rows``.

    Logs a warning for each unreadable file. Does not modify the lake.
    """
    files = validate_raw_files(lake, list(expected_rows))
    for file in files.filter(isnotnull("error")).toLocalIterator():
        logger.warning("%s is unreadable: %s", file.path, file.error)
    actual = files.selectExpr(
        "dataset", "1 AS n_files", "int(error IS NOT NULL) AS n_unreadable", "n_rows"
    )
    expected = create_small_df(
        lake.spark, expected_rows.items(), "dataset string, expected_rows bigint"
    )
    totals = union_and_sum(["dataset"], actual, expected)
    return totals.withColumn(
        "rows_ok", is_within_tolerance(col("n_rows"), col("expected_rows"))
    )


def validate_raw_files(lake: Lake, datasets: Iterable[str]) -> DataFrame:
    """Read the datasets' ``*.parquet`` files recursively; return ``n_rows`` or ``error`` for each."""
    uri = (lake / "raw").arrow_uri()
    parallelism = lake.spark.sparkContext.defaultParallelism
    file_system, raw_path = FileSystem.from_uri(uri)
    entries = [
        (dataset, entry.path, entry.is_file)
        for dataset in datasets
        for entry in file_system.get_file_info(
            FileSelector(f"{raw_path}/{dataset}", True)
        )
    ]
    files = materialize(
        create_small_df(
            lake.spark, entries, "dataset string, path string, is_file boolean"
        )
        .repartition(parallelism)
        .mapInArrow(partial(_list_files, uri), "dataset string, path string")
        .filter(col("path").endswith(".parquet"))
    )
    return materialize(
        files.repartition(
            max(files.count() // _FILES_PER_TASK, parallelism)
        ).mapInArrow(
            partial(_validate_files, uri),
            "dataset string, path string, n_rows bigint, error string",
        )
    )


def _list_files(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, _ = FileSystem.from_uri(uri)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        paths = [entry["path"]]
        if not entry["is_file"]:
            file_infos = file_system.get_file_info(
                FileSelector(entry["path"], recursive=True)
            )
            paths = [info.path for info in file_infos if info.is_file]
        yield pa.RecordBatch.from_pylist(
            [entry | {"path": path} for path in paths], _FILES_SCHEMA
        )


def _validate_files(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, _ = FileSystem.from_uri(uri)
    for batch in batches:
        results = [
            file | _validate_parquet_file(file_system, file["path"])
            for file in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(results, _READ_RESULT_SCHEMA)


def _validate_parquet_file(file_system: FileSystem, path: str) -> dict[str, int | str]:
    """Decode every page, since a valid footer does not guarantee that the data is intact."""
    with file_system.open_input_file(path) as source:
        try:
            batches = ParquetFile(source, page_checksum_verification=True).iter_batches(
                10_000
            )
            return {"n_rows": sum(map(len, batches))}
        except (pa.ArrowInvalid, OSError) as error:
            return {"error": str(error)}


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
