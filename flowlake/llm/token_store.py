"""Storage for a tokenized corpus, as files of directly addressable codes sorted by ``doc_id``."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    lit,
    sequence,
    xxhash64,
    zeroifnull,
)

from flowlake.llm.addressable_codes import TokenFile, write_file
from flowlake.llm.offsets import LOCAL_OFFSETS_SCHEMA, with_global_offsets
from flowlake.llm.tokenizing import Encoder, Vocabulary
from flowlake.llm.workers import binary_array, document_slices, cache_per_worker, runs
from flowlake.sources.location import Location
from flowlake.sources.scratch import materialize

FILE_TOKENS = 2**24

_READ_BATCH_TOKENS = 2**19


@dataclass(frozen=True)
class TokenStore:
    """A directory of token ``files`` and a Parquet ``manifest`` that lists them.

    Tasks write the files through PyArrow, so the directory must be on a mounted disk, HDFS or an
    object store that PyArrow can access. Task failures are safe: each attempt uses unique file
    names, and a file only becomes visible through the manifest, which is committed last.
    """

    spark: SparkSession
    folder: str

    def write(
        self, docs: DataFrame, vocabulary: Vocabulary, file_tokens: int = FILE_TOKENS
    ) -> None:
        """Tokenize ``docs`` and overwrite the store, with about ``file_tokens`` tokens per file.

        A null or empty text is stored as just the end-of-document id, and a very long text can
        push its file over the target size. Null ids sort first. Rows with duplicate ids are all
        stored, ordered by text hash. Other columns are ignored, and an empty corpus produces an
        empty manifest.
        """
        self._files.make_folder()
        get_encoder = cache_per_worker(self.spark, Encoder, vocabulary)
        files_uri = self._files.arrow_uri()
        sort_keys = ["doc_id", xxhash64("text")]
        written_files = (
            docs.select(col("doc_id").cast("long"), "text")
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(
                lambda batches: _write_files(
                    batches, get_encoder(), files_uri, file_tokens
                ),
                f"file string, n_bytes long, n_docs long, {LOCAL_OFFSETS_SCHEMA}",
            )
        )
        manifest = with_global_offsets(materialize(written_files))
        self._manifest.overwrite(manifest.write.parquet)

    def manifest(self) -> DataFrame:
        """Return ``n_bytes``, ``n_docs``, ``n_tokens`` and ``first_token`` for each ``file``."""
        return self.spark.read.parquet(self._manifest.pattern)

    def documents(self) -> DataFrame:
        """Read each document's ``doc_id``, ``start``, ``n_tokens`` and 32-bit token ``ids``."""
        manifest = self.manifest()
        files_uri = self._files.arrow_uri()
        n_files, n_tokens = manifest.select(
            count("*"), zeroifnull(F.sum("n_tokens"))
        ).first()
        n_tasks = max(
            n_tokens // FILE_TOKENS, self.spark.sparkContext.defaultParallelism
        )
        return manifest.repartitionByRange(
            max(min(n_tasks, n_files), 1), "first_token"
        ).mapInArrow(
            lambda batches: _read_documents(batches, files_uri),
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each ``position``, dropping out-of-range positions."""

        def to_bucket(position: Column) -> Column:
            return call_function("div", position, lit(FILE_TOKENS))

        position = col("position")
        first_token = col("first_token")
        last_token = first_token + col("n_tokens") - 1
        files_uri = self._files.arrow_uri()
        file_buckets = explode(sequence(to_bucket(first_token), to_bucket(last_token)))
        return (
            positions.select(
                position.cast("long"), to_bucket(position).alias("stretch")
            )
            .join(self.manifest().withColumn("stretch", file_buckets), "stretch")
            .filter(position.between(first_token, last_token))
            .select("file", "first_token", "position")
            .sortWithinPartitions("position")
            .mapInArrow(
                lambda batches: _read_tokens(batches, files_uri),
                "position long, token_id long",
            )
        )

    @property
    def _files(self) -> Location:
        return Location(self.spark, self.folder) / "files"

    @property
    def _manifest(self) -> Location:
        return Location(self.spark, self.folder) / "manifest"


def _write_files(
    batches: Iterable[pa.RecordBatch],
    encoder: Encoder,
    files_uri: str,
    file_tokens: int,
) -> Iterator[pa.RecordBatch]:
    file_system, folder = FileSystem.from_uri(files_uri)
    partition_id = TaskContext.get().partitionId()
    token_offset = 0
    for file_index, chunks in enumerate(
        _split_into_files(batches, encoder, file_tokens)
    ):
        doc_ids, doc_lengths, token_ids = zip(*chunks)
        file_name = (
            f"tokens-{partition_id:07}-{file_index:05}-{uuid.uuid4().hex[:16]}.dac"
        )
        with file_system.open_output_stream(f"{folder}/{file_name}") as sink:
            write_file(
                sink, pa.concat_arrays(doc_ids), np.concatenate(doc_lengths), token_ids
            )
            n_bytes, n_tokens = sink.tell(), sum(map(len, token_ids))
        yield pa.record_batch(
            {
                "file": [file_name],
                "n_bytes": [n_bytes],
                "n_docs": [sum(map(len, doc_ids))],
                "n_tokens": [n_tokens],
                "part": pa.array([partition_id], pa.int32()),
                "tokens_before": [token_offset],
            }
        )
        token_offset += n_tokens


def _split_into_files(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, file_tokens: int
) -> Iterator[list[tuple[pa.Array, np.ndarray, np.ndarray]]]:
    chunks, n_tokens = [], 0
    for doc_ids, texts in document_slices(batches):
        token_ids, offsets = encoder(texts)
        # Copy the document ids so the source batch, including its texts, can be freed.
        chunks.append((pa.concat_arrays([doc_ids]), np.diff(offsets), token_ids))
        n_tokens += len(token_ids)
        if n_tokens >= file_tokens:
            yield chunks
            chunks, n_tokens = [], 0
    if chunks:
        yield chunks


def _read_documents(
    batches: Iterable[pa.RecordBatch], files_uri: str
) -> Iterator[pa.RecordBatch]:
    for file, (entry,) in _iter_file_groups(batches, files_uri):
        doc_ids, doc_offsets = file.documents()
        for start, stop in runs(np.diff(doc_offsets), _READ_BATCH_TOKENS):
            offsets = doc_offsets[start : stop + 1]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:stop],
                    "start": entry["first_token"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": binary_array(
                        file.tokens(offsets[0], offsets[-1]), offsets - offsets[0]
                    ),
                }
            )


def _read_tokens(
    batches: Iterable[pa.RecordBatch], files_uri: str
) -> Iterator[pa.RecordBatch]:
    for file, rows in _iter_file_groups(batches, files_uri):
        local_offsets = [row["position"] - row["first_token"] for row in rows]
        yield pa.record_batch(
            {
                "position": [row["position"] for row in rows],
                "token_id": [
                    int(file.tokens(offset, offset + 1)[0]) for offset in local_offsets
                ],
            }
        )


def _iter_file_groups(
    batches: Iterable[pa.RecordBatch], files_uri: str
) -> Iterator[tuple[TokenFile, list[dict]]]:
    """Group consecutive rows in each batch by ``file``, and yield the open file with its rows."""
    file_system, folder = FileSystem.from_uri(files_uri)
    for batch in batches:
        for file_name, rows in groupby(batch.to_pylist(), itemgetter("file")):
            with file_system.open_input_file(f"{folder}/{file_name}") as source:
                yield TokenFile(source), list(rows)
