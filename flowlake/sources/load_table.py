"""An incrementally loaded Parquet table with additive schema evolution."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote, urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, substring_index
from pyspark.sql.types import StructField, StructType

from flowlake.datasets import LINE_ID
from flowlake.functions.json_objects import normalize_column_name
from flowlake.functions.names import quoted
from flowlake.functions.text import folder_name
from flowlake.operators.frames import broadcast_if_small, create_small_df
from flowlake.sources.location import Location, TemporaryFolder, generate_run_name

ROWS_PER_FILE = 50_000

# Subfolders use Hive-style partition names so that other tools can discover their files. The space
# in the partition key prevents collisions with lake column names.
_FILE_SET = "file set"
_LOAD = f"{_FILE_SET}=load-"
_SOURCE = f"{_FILE_SET}=source-"


@dataclass(frozen=True)
class LoadTable:
    """A Parquet table with one partition per load or per source file.

    A load is committed with a single rename, regardless of its file count. New columns are first
    recorded in the ``_columns`` schema log, so readers need not open every file to get the schema.
    Staged and replaced files are stored next to the table folder, never inside it.
    """

    folder: Location
    rows_per_file: int = ROWS_PER_FILE

    def read(self, empty_schema: str = "") -> DataFrame:
        """Read the table, or return an empty DataFrame with ``empty_schema`` if it has no files.

        Raw CSV column names written by other tools, such as `` Flow Duration``, are normalized.
        """
        schema = self._noted_schema() or self._schema_of_files()
        if not schema:
            return create_small_df(self.folder.spark, [], empty_schema)
        return _normalize_column_names(self._scan(schema, [self.folder]))

    def has_load(self, load_id: str) -> bool:
        """Return whether rows were appended under ``load_id``."""
        return (self.folder / f"{_LOAD}{load_id}").exists()

    def append_once(self, load_id: str, dfs: Iterable[DataFrame]) -> None:
        """Append ``dfs``, whose schemas may differ, unless ``load_id`` is already committed."""
        if self.has_load(load_id):
            return
        partition = f"{_LOAD}{load_id}"
        with TemporaryFolder(self.folder.parent, "_load") as staging:
            fields = [f for df in dfs for f in self._write(df, lit(partition), staging)]
            if (staging / partition).exists():
                self._note_columns(fields)
                (staging / partition).move_to(self.folder / partition)

    def create_by_source(self, df: DataFrame) -> None:
        """Create a new table with one partition per ``_source_file``."""

        def write(path: str) -> None:
            table = LoadTable(Location(self.folder.spark, path))
            table._note_columns(df.schema.fields)
            self._write(df, _source_folder(), table.folder)

        if not self.folder.write_once(write):
            raise FileExistsError(f"{self.folder.path} already exists")

    def replace_sources(self, sources: DataFrame, df: DataFrame) -> None:
        """Replace all rows whose ``_source_file`` is in ``sources`` with the rows of ``df``.

        Source partitions are swapped without being read. In load partitions, only data files with
        matching rows are rewritten. All new files are staged, then the old files are moved out,
        and only then are the new ones moved in, so old and new rows never mix. An interrupted
        swap is completed by the next call. Old files are retained under ``_exchanges``.
        """
        swap_root = self.folder.parent / "_exchanges" / self.folder.name
        for name in swap_root.names()[-1:]:
            self._finish(swap_root / name)
        swap_dir = swap_root / f"{len(swap_root.names()):08d}"
        swap_dir.write_once(
            self._preparation(sources.select("_source_file").distinct(), df)
        )
        self._finish(swap_dir)

    def _preparation(self, sources: DataFrame, df: DataFrame) -> Callable[[str], None]:
        entries = self.folder.names()
        source_partitions = {
            name for (name,) in sources.select(_source_folder()).collect()
        }
        loads = [self.folder / name for name in entries if not name.startswith(_SOURCE)]
        schema, sources = (
            self._noted_schema() or self._schema_of_files(),
            broadcast_if_small(sources),
        )
        files = (
            self._files_holding(sources, self._scan(schema, loads))
            if loads and schema
            else []
        )

        def stage_swap(path: str) -> None:
            swap_dir = Location(self.folder.spark, path)
            self._note_columns(self._write(df, _source_folder(), swap_dir / "new"))
            if files:
                affected_df = self._scan(schema, [self.folder / file for file in files])
                retained_df = affected_df.join(sources, "_source_file", "anti")
                self._write(
                    retained_df, lit(f"{_LOAD}{generate_run_name()}"), swap_dir / "new"
                )
            replaced_paths = [*sorted(source_partitions.intersection(entries)), *files]
            (swap_dir / "leaving.json").write_text(json.dumps(replaced_paths))

        return stage_swap

    def _files_holding(self, sources: DataFrame, df: DataFrame) -> list[str]:
        """Return the table-relative paths of the files in ``df`` with rows from ``sources``."""
        lineage = df.select("_source_file", "_metadata.file_path")
        uris = (
            lineage.join(sources, "_source_file", "semi")
            .select("file_path")
            .distinct()
            .collect()
        )
        depth = urlsplit(self.folder.uri()).path.count("/") + 1
        return sorted(
            unquote(urlsplit(uri).path).split("/", depth)[-1] for (uri,) in uris
        )

    def _finish(self, swap_dir: Location) -> None:
        manifest = swap_dir / "leaving.json"
        old_dir = swap_dir / "old"
        new_dir = swap_dir / "new"
        if manifest.exists():
            for path in json.loads(manifest.read_text()):
                if (self.folder / path).exists():
                    (old_dir / path).parent.make_folder()
                    (self.folder / path).move_to(old_dir / path)
            manifest.move_to(swap_dir / "left.json")
        for name in new_dir.names():
            (new_dir / name).move_to(self.folder / name)

    def _write(
        self, df: DataFrame, partition: Column, target: Location
    ) -> list[StructField]:
        """Append ``df`` with a partitioned write, which creates no files for empty tasks."""
        output_df = df.withColumn(_FILE_SET, substring_index(partition, "=", -1))
        writer = output_df.write.options(
            compression="snappy", maxRecordsPerFile=self.rows_per_file
        )
        writer.mode("append").partitionBy(_FILE_SET).parquet(target.path)
        return df.schema.fields

    def _scan(self, schema: StructType, locations: Sequence[Location]) -> DataFrame:
        reader = self.folder.spark.read.schema(schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*(location.pattern for location in locations))

    def _noted_schema(self) -> StructType:
        log_dir = self.folder / "_columns"
        entries = (json.loads((log_dir / name).read_text()) for name in log_dir.names())
        fields_by_name = {
            field["name"]: field for fields in entries for field in fields
        }
        return StructType(list(map(StructField.fromJson, fields_by_name.values())))

    def _note_columns(self, fields: Sequence[StructField]) -> None:
        log_dir = self.folder / "_columns"
        known = set(self._noted_schema().names)
        inferred = [] if known else self._schema_of_files().fields
        if added := [
            field.jsonValue()
            for field in (*inferred, *fields)
            if field.name not in known
        ]:
            (
                log_dir / f"{len(log_dir.names()):06d}-{generate_run_name()}.json"
            ).publish_text(json.dumps(added))

    def _schema_of_files(self) -> StructType:
        """Infer the schema from the data files, for tables written by other tools."""
        reader = self.folder.spark.read.options(
            mergeSchema=True, recursiveFileLookup=True
        )
        try:
            if self.folder.names():
                return reader.parquet(self.folder.pattern).schema
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
        return StructType()


def _source_folder() -> Column:
    """Build the partition name. Paths can't encode every string, so ``_source_file`` is stored too."""
    return concat(lit(_SOURCE), folder_name(col("_source_file")))


def _normalize_column_names(df: DataFrame) -> DataFrame:
    variants_by_name: dict[str, list[str]] = {}
    for column in df.columns:
        name = column if column == LINE_ID else normalize_column_name(column.strip(" "))
        variants_by_name.setdefault(name, []).insert(0, quoted(column))
    if list(variants_by_name) == df.columns:
        return df
    return df.selectExpr(
        *(
            f"coalesce({', '.join(cols)}) AS {quoted(name)}"
            for name, cols in variants_by_name.items()
        )
    )
