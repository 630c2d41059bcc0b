"""A merge-on-read Parquet table with one row per key, supporting upserts without a rewrite."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import lit, row_number
from pyspark.sql.types import StructType

from flowlake.operators.frames import union_by_name
from flowlake.sources.location import Location

_FULL, _CHANGES = "full", "changes"


@dataclass(frozen=True)
class KeyedTable:
    """Versioned subfolders of full snapshots or deltas; reads return the latest row per key.

    Each subfolder is written atomically and is immutable, so an interrupted write leaves the
    previous version readable and retries are idempotent. Subfolders older than the latest snapshot
    are no longer read. Those older than the previous snapshot are archived in the hidden
    ``_folded``, so listing time does not grow with the number of writes. Keys must not be null.

    Attributes:
        max_changes: Maximum number of deltas a reader has to merge. The next upsert
            compacts them into a full snapshot.
    """

    folder: Location
    keys: Sequence[str]
    schema: StructType | str
    max_changes: int = 16

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        reader = self.folder.spark.read.schema(self.schema)
        version_dfs = [
            reader.parquet((self.folder / name).pattern)
            for name in self._current_names()
        ]
        if not version_dfs:
            return self.folder.spark.createDataFrame([], self.schema)
        snapshot_df, *delta_dfs = version_dfs
        if not delta_dfs:
            return snapshot_df
        changes_df = union_by_name(
            df.withColumn("_age", lit(-i)) for i, df in enumerate(delta_dfs)
        )
        recency_window = Window.partitionBy(*self.keys).orderBy("_age")
        latest_df = changes_df.withColumn(
            "_age", row_number().over(recency_window)
        ).filter("_age = 1")
        unchanged_df = snapshot_df.join(changes_df, list(self.keys), "left_anti")
        return unchanged_df.unionByName(latest_df.drop("_age")).select(
            snapshot_df.columns
        )

    def next_version(self) -> int:
        """Return the next version number, or 0 for a new table."""
        names = self.folder.names()
        return int(names[-1].partition("-")[0]) + 1 if names else 0

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert ``df``, which must have one row per key, unless ``version`` is already written."""
        if version < self.next_version():
            # A replayed micro-batch must still be computed, or its state would not be committed.
            df.write.format("noop").mode("append").save()
            return
        current_names = self._current_names()
        self._write(df, version, _CHANGES if current_names else _FULL)
        if len(current_names) > self.max_changes:
            self._write(self.read(), version, _FULL)
            self._put_aside(before=current_names[0])

    def _put_aside(self, before: str) -> None:
        """Archive subfolders older than ``before``. Newly compacted ones may still have readers."""
        archive_folder = self.folder / "_folded" / before
        for name in self.folder.names():
            if name < before:
                archive_folder.make_folder()
                (self.folder / name).move_to(archive_folder / name)

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        (self.folder / f"{version:012d}-{kind}").write_once(df.write.parquet)

    def _current_names(self) -> list[str]:
        """Return the subfolder names of the latest snapshot and all subsequent deltas."""
        names = self.folder.names()
        return names[
            max(
                (i for i, name in enumerate(names) if name.endswith(_FULL)), default=0
            ) :
        ]
