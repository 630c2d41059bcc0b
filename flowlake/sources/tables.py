"""Input tables for the named queries, resolved by name within a single folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from flowlake.datasets import DATASETS, TOPICS, UNIFIED_COLUMNS, Dataset, RawTables
from flowlake.operators.audits import LISTED_ROOT
from flowlake.operators.cleaning import unified_flows
from flowlake.operators.frames import repartition_small_scan
from flowlake.sources.csv_drop import CsvDrop
from flowlake.sources.lake import UNIFIED_FOLDER, Lake, read_raw_table
from flowlake.sources.location import Location
from flowlake.sources.message_log import FolderLog
from flowlake.sources.scratch import materialize


@dataclass(frozen=True)
class Tables:
    """A folder containing one ``<name>.parquet`` file or subfolder per table.

    A lake root can be used instead to supply the raw tables, both logs and the file listing.
    Queries that only read flows can use its ``unified`` folder, a snapshot as of the last write.
    """

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a table by name."""
        return self.spark.read.parquet(self._location(name).pattern)

    def raw_table(self, dataset: Dataset) -> DataFrame:
        """Read the ``raw_<dataset>`` table."""
        name = f"raw_{dataset.name}"
        lake_location = self._lake.raw(dataset)
        # Check the parent, since a dataset's folder does not exist until it has been ingested.
        if self._only_in_lake(name, lake_location.parent):
            return read_raw_table(lake_location)
        return self.read(name)

    def raw(self) -> RawTables:
        """Read the raw tables of all datasets."""
        return {dataset: self.raw_table(dataset) for dataset in DATASETS}

    def flows(self, *columns: str) -> DataFrame:
        """Return the unified flows, selecting from the columns that ``unified_flows`` supports."""
        if self.folder.rstrip("/").endswith(f"/{UNIFIED_FOLDER}"):
            snapshot_df = self.spark.read.parquet(
                Location(self.spark, self.folder).pattern
            )
            return snapshot_df.select(*(columns or UNIFIED_COLUMNS))
        return unified_flows(self.raw(), *columns)

    def stored_flows(self, *columns: str) -> DataFrame:
        """Materialize the unified flows for jobs that read them multiple times."""
        return materialize(self.flows(*columns))

    def csv_drop(self) -> CsvDrop:
        """Build a ``CsvDrop`` from ``source_manifest``, ``csv_headers`` and ``csv_lines``."""
        return CsvDrop.from_tables(
            *map(self.read, ("source_manifest", "csv_headers", "csv_lines"))
        )

    def publish_log(self) -> DataFrame:
        """Read the ``publish_log`` table."""
        if self._only_in_lake("publish_log", self._lake.publish_log):
            return self._lake.read_publish_log()
        return self.read("publish_log")

    def listing(self) -> DataFrame:
        """Read the ``lake_listing`` table, or list a lake's files as if its root were ``/data``."""
        if not self.is_lake():
            return self.read("lake_listing")
        files = self._lake.list_files()
        return files.withColumn("file_path", concat(lit(LISTED_ROOT), "file_path"))

    def is_lake(self) -> bool:
        """Return whether the folder is a lake root with no ``lake_listing`` table."""
        return self._only_in_lake("lake_listing", self._lake / "raw")

    def message_log(self) -> FolderLog:
        """Return the message log stored in ``topic_messages`` or the lake's ``topics`` folder."""
        return FolderLog(
            self.spark, self._find("topic_messages", self._lake / "topics").path
        )

    def flow_messages(self) -> DataFrame:
        """Read the retained messages from all dataset topics."""
        return repartition_small_scan(self.message_log().read(TOPICS))

    @property
    def _lake(self) -> Lake:
        return Lake(self.spark, self.folder)

    def _location(self, name: str) -> Location:
        return self._lake / f"{name}.parquet"

    def _only_in_lake(self, name: str, lake_location: Location) -> bool:
        return not self._location(name).exists() and lake_location.exists()

    def _find(self, name: str, lake_location: Location) -> Location:
        return (
            lake_location
            if self._only_in_lake(name, lake_location)
            else self._location(name)
        )
