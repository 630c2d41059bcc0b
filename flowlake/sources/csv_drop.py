"""A drop of CSV capture files, read as raw lines so that each file can have its own header."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    lit,
    regexp_replace,
)

from flowlake.operators.frames import create_small_df
from flowlake.operators.ordering import number_scanned_rows
from flowlake.sources.location import Location
from flowlake.sources.scratch import materialize

MANIFEST_SCHEMA = (
    "file_path string, dataset string, topic string, header string, list_pos bigint"
)
# Start offset of the input split, the part of a file that a single task reads sequentially.
SPLIT = "split"


class ListedFile(NamedTuple):
    """A manifest entry: a file to publish, with its dataset and target topic.

    ``header`` supplies the comma-separated column names for a file without a header row.
    """

    file_path: str
    dataset: str
    topic: str
    header: str | None = None


@dataclass(frozen=True)
class CsvDrop:
    """The files to publish and their content. A listed file absent from ``headers`` is missing.

    Attributes:
        manifest: ``file_path`` (unique), ``dataset``, ``topic`` and ``list_pos``.
        open_files: Returns the headers and data lines of the given paths, or of all for ``None``.
        multiline: Whether a quoted field may span multiple lines.
        paths: The subset of files to read, or ``None`` for all.
    """

    manifest: DataFrame
    open_files: Callable[[Sequence[str] | None], tuple[DataFrame, DataFrame]]
    multiline: bool = False
    paths: Sequence[str] | None = None

    @classmethod
    def from_tables(
        cls, manifest_df: DataFrame, headers_df: DataFrame, lines_df: DataFrame
    ) -> CsvDrop:
        """Create a drop from files already split into ``headers_df`` and ``lines_df``."""

        def open_files(paths: Sequence[str] | None) -> tuple[DataFrame, DataFrame]:
            path_filter = lit(True) if paths is None else col("file_path").isin(*paths)
            return headers_df.filter(path_filter), lines_df.filter(path_filter)

        return cls(manifest_df, open_files)

    @property
    def headers(self) -> DataFrame:
        """Header rows: ``file_path`` (unique) and ``header_bytes``, the file's first line."""
        return self._content[0]

    @property
    def lines(self) -> DataFrame:
        """Data lines: ``file_path``, ``line_no`` and ``line_bytes``, plus ``SPLIT`` if ordered."""
        return self._content[1]

    def only(self, paths: Sequence[str]) -> CsvDrop:
        """Return a drop restricted to ``paths``, which reads no other files."""
        manifest_df = self.manifest.filter(col("file_path").isin(*paths))
        return replace(self, manifest=manifest_df, paths=paths)

    @cached_property
    def _content(self) -> tuple[DataFrame, DataFrame]:
        return self.open_files(self.paths)


def read_drop(
    spark: SparkSession, files: Sequence[ListedFile], *, multiline: bool = False
) -> CsvDrop:
    """Read the listed files in place, splitting large files across tasks.

    Raw bytes and original line numbers are preserved. An empty file is treated as missing.
    """
    if len({file.file_path for file in files}) < len(files):
        raise ValueError("the manifest lists a file twice")
    entries = [(*file, position) for position, file in enumerate(files, start=1)]
    manifest_df = create_small_df(spark, entries, MANIFEST_SCHEMA).drop("header")

    def open_files(paths: Sequence[str] | None) -> tuple[DataFrame, DataFrame]:
        lines_df = _read_lines(
            spark, [f for f in files if paths is None or f.file_path in paths]
        )
        is_first_line = col("line_no") == 1
        header = coalesce(col("header").cast("binary"), "line_bytes").alias(
            "header_bytes"
        )
        return (
            materialize(lines_df.filter(is_first_line).select("file_path", header)),
            lines_df.filter(~is_first_line | isnotnull("header")).drop("header"),
        )

    return CsvDrop(manifest_df, open_files, multiline)


def _read_lines(spark: SparkSession, files: Sequence[ListedFile]) -> DataFrame:
    locations = {file: Location(spark, file.file_path) for file in files}
    locations = {
        file: location for file, location in locations.items() if location.is_file()
    }
    if not locations:
        return create_small_df(
            spark,
            [],
            "file_path string, header string, line_no bigint, line_bytes binary",
        )
    lines_df = spark.read.text(
        [location.pattern for location in locations.values()]
    ).select(
        _normalize_uri(col("_metadata.file_path")).alias("uri"),
        col("_metadata.file_block_start").alias(SPLIT),
        col("value").cast("binary").alias("line_bytes"),
    )
    file_lookup_df = create_small_df(
        spark,
        [
            (location.uri(), file.file_path, file.header)
            for file, location in locations.items()
        ],
        "uri string, file_path string, header string",
    ).withColumn("uri", _normalize_uri(col("uri")))
    return (
        number_scanned_rows(lines_df, "uri", SPLIT, "position")
        .join(broadcast(file_lookup_df), "uri")
        .selectExpr(
            "file_path", "header", "position + 1 AS line_no", "line_bytes", SPLIT
        )
    )


def _normalize_uri(uri: Column) -> Column:
    """Normalize ``file:///a`` to the equivalent ``file:/a``."""
    return regexp_replace(uri, r"\A([^/]*:)///", "$1/")
