"""Data lake folder layout and table access."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr

from flowlake.datasets import DATASETS, Dataset, RawTables
from flowlake.sources.load_table import LoadTable
from flowlake.sources.location import Location
from flowlake.sources.message_log import FolderLog
from flowlake.sources.scratch import work_folder

UNIFIED_FOLDER = "unified"
LINEAGE_SCHEMA = "_dataset string, _source_file string, _ingest_ts bigint"
PUBLISH_LOG_SCHEMA = "dataset string, topic string, source_file string, flushed_at timestamp, rows_sent bigint"


@dataclass(frozen=True)
class Lake:
    """The folder layout under a lake root::

    raw/<dataset>              string-typed rows as landed, with lineage
    quarantine/csv_lines       malformed CSV lines
    quarantine/messages        undecodable messages
    quarantine/types           raw rows that don't match the documented types
    debug/<dataset>_clean      cleaned rows with all source columns
    unified                    the flows of all datasets with their nine features
    processed/<dataset>        raw rows cast to the documented types
    processed/unified_clean    the training set
    logs/ingestion             published row counts per source file
    reports, models, feeds, topics, checkpoints
    """

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Lake:
        """Return the lake at ``root``, or an empty one in the shared checkpoint folder if unset."""
        return cls(spark, root or work_folder(spark, "lake"))

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, self.root) / name

    def raw(self, dataset: Dataset) -> Location:
        """Return the location of a dataset's raw table."""
        return self / "raw" / dataset.name

    def snapshot(self, dataset: Dataset) -> Location:
        """Return the location of a dataset's cleaned snapshot."""
        return self / "debug" / f"{dataset.name}_clean"

    def model(self, name: str) -> Location:
        """Return the location of a saved model."""
        return self / "models" / name

    def report(self, name: str) -> Location:
        """Return the location of a saved report."""
        return self / "reports" / name

    def feed(self, name: str) -> Location:
        """Return the location of a streaming job's output table."""
        return self / "feeds" / name

    def progress(self, job_name: str) -> Location:
        """Return the default checkpoint location for a streaming job."""
        return self / "checkpoints" / job_name

    @property
    def topics(self) -> FolderLog:
        """The lake's file-based message log, for ingesting without a broker."""
        return FolderLog(self.spark, (self / "topics").path)

    @property
    def unified(self) -> Location:
        """The location of the unified flows."""
        return self / UNIFIED_FOLDER

    @property
    def training_set(self) -> Location:
        """The location of the training set."""
        return self / "processed" / "unified_clean"

    @property
    def rejected_lines(self) -> Location:
        """The quarantine location for malformed CSV lines."""
        return self / "quarantine" / "csv_lines"

    @property
    def dead_letters(self) -> Location:
        """The quarantine location for undecodable messages."""
        return self / "quarantine" / "messages"

    @property
    def publish_log(self) -> Location:
        """The location of the log of published row counts per source file."""
        return self / "logs" / "ingestion"

    def list_files(self) -> DataFrame:
        """List lake files with root-relative ``file_path``, ``size_bytes`` and ``replication``.

        The listing runs on executors and reads no file content. Like any scan, it skips hidden and
        empty files. ``replication`` is the file system's default.
        """
        root = Location(self.spark, self.root)
        files_df = self.spark.read.load(
            root.pattern, "binaryFile", recursiveFileLookup=True
        )
        return files_df.select(
            substr("path", lit(len(root.absolute().path) + 1)).alias("file_path"),
            col("length").alias("size_bytes"),
            lit(root.default_replication()).alias("replication"),
        )

    def read_raw(self) -> RawTables:
        """Read the raw tables of all datasets."""
        return {dataset: read_raw_table(self.raw(dataset)) for dataset in DATASETS}

    def read_publish_log(self) -> DataFrame:
        """Read the publish log, which records acknowledged row counts per source file."""
        return LoadTable(self.publish_log).read(PUBLISH_LOG_SCHEMA)


def read_raw_table(folder: Location) -> DataFrame:
    """Read the raw table in ``folder``. It has only the lineage columns until data has landed."""
    return LoadTable(folder).read(LINEAGE_SCHEMA)


def overwrite(target: Location, df: DataFrame) -> DataFrame:
    """Overwrite the derived table at ``target`` with ``df``, and return a scan of it."""
    target.overwrite(df.write.parquet)
    return target.spark.read.schema(df.schema).parquet(target.pattern)
