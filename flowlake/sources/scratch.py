"""Scratch storage in the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from flowlake.sources.location import Location, TemporaryFolder, generate_run_name

_SPLITTABLE_WRITE_OPTIONS = {
    "parquet.block.size": 4 * 2**20,
    "maxRecordsPerFile": 250_000,
}


def splittable_writer(frame: DataFrame) -> DataFrameWriter:
    """Return a writer whose Parquet files split evenly across read tasks.

    Spark assigns whole row groups to tasks by byte size. Repetitive data compresses so well that
    a single row group of the default 128 MB can take many minutes to process.
    """
    return frame.write.options(**_SPLITTABLE_WRITE_OPTIONS)


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique output path for a job whose caller did not specify one."""
    return (_shared_folder(spark) / f"{prefix}-{generate_run_name()}").path


class ScratchTable:
    """A temporary Parquet table that materializes ``frame`` and exposes it as ``rows``.

    Unlike a cache, it survives executor loss. Unlike ``checkpoint()``, it is computed only once
    and supports column pruning in downstream reads.
    """

    def __init__(self, frame: DataFrame) -> None:
        spark = frame.sparkSession
        self._folder = TemporaryFolder(_shared_folder(spark), "stage")
        splittable_writer(frame).mode("append").parquet(self._folder.location.path)
        self.rows = spark.read.schema(frame.schema).parquet(
            self._folder.location.pattern
        )

    def drop(self) -> None:
        """Delete the table's files now instead of on application exit."""
        self._folder.remove()


def materialize(frame: DataFrame) -> DataFrame:
    """Return ``frame`` backed by a ``ScratchTable`` that is kept until the application exits."""
    return ScratchTable(frame).rows


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``frame`` for the duration of the ``with`` block.

    Unlike a ``ScratchTable``, this preserves partitioning and ordering. Partitions are recomputed
    after executor loss, so ``frame`` should read from materialized data.
    """
    frame.persist()
    try:
        frame.count()
        yield frame
    finally:
        frame.unpersist()


def _shared_folder(spark: SparkSession) -> Location:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return Location(spark, checkpoint_dir)
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = Location(spark, f"file:{Path(tempfile.gettempdir()).as_posix()}")
    sc.setCheckpointDir(TemporaryFolder(temp_dir, "flowlake").location.path)
    return Location(spark, sc.getCheckpointDir())
