"""Sequence packing: concatenate tokenized documents and split them into fixed-length sequences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    greatest,
    inline,
    least,
    lit,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
)

from flowlake.llm.expressions import let
from flowlake.llm.offsets import LOCAL_OFFSETS_SCHEMA, with_global_offsets
from flowlake.llm.tokenizing import TOKEN_ID_DTYPE, Encoder, Vocabulary
from flowlake.llm.workers import binary_array, document_slices, cache_per_worker
from flowlake.sources.scratch import materialize


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, sequence_length: int
) -> DataFrame:
    """Tokenize documents, split them at sequence boundaries and return one row per chunk.

    A chunk holds ``length`` of the document's ``doc_tokens`` tokens, beginning at ``start`` and
    encoded as little-endian 32-bit ``ids``. It is located at ``offset`` within ``sequence_id``.
    Documents are concatenated in input partition order, so they are not shuffled, and only the
    last sequence can be incomplete.

    Null and empty texts produce only the end token, and long texts span multiple sequences.
    Duplicate rows and null IDs are packed normally; other columns are ignored.
    """
    if sequence_length < 1:
        raise ValueError(f"a sequence needs room for a token: {sequence_length}")
    doc_start = col("first_token")
    n_tokens = col("n_tokens")

    def get_sequence_id(position: Column) -> Column:
        return call_function("div", position, lit(sequence_length))

    def build_chunk(ids: Column, seq_id: Column) -> Column:
        global_start = greatest(doc_start, seq_id * sequence_length)
        length = (
            least(doc_start + n_tokens, (seq_id + 1) * sequence_length) - global_start
        )
        start = global_start - doc_start
        bytes_per_token = TOKEN_ID_DTYPE.itemsize
        return struct(
            start.alias("start"),
            length.alias("length"),
            seq_id.alias("sequence_id"),
            (global_start % sequence_length).alias("offset"),
            substring(ids, bytes_per_token * start + 1, bytes_per_token * length).alias(
                "ids"
            ),
        )

    seq_ids = sequence(
        get_sequence_id(doc_start), get_sequence_id(doc_start + n_tokens - 1)
    )
    chunks = let(
        col("ids"),
        lambda ids: transform(seq_ids, lambda seq_id: build_chunk(ids, seq_id)),
    )
    tokenized_docs = with_global_offsets(materialize(_tokenize(docs, vocabulary)))
    return tokenized_docs.select("doc_id", n_tokens.alias("doc_tokens"), inline(chunks))


def assemble_sequences(
    chunks: DataFrame, sequence_length: int, pad_id: int
) -> DataFrame:
    """Return one row per sequence with padded ``ids``, unpadded ``n_tokens`` and ``boundaries``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padding = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return (
        chunks.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            rpad(token_ids, TOKEN_ID_DTYPE.itemsize * sequence_length, padding).alias(
                "ids"
            ),
            transform("pieces", lambda chunk: chunk.dropFields("ids")).alias(
                "boundaries"
            ),
        )
    )


def _tokenize(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    get_encoder = cache_per_worker(docs.sparkSession, Encoder, vocabulary)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        token_count = 0
        for doc_ids, texts in document_slices(batches):
            token_ids, offsets = get_encoder()(texts)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "ids": binary_array(token_ids, offsets),
                    "n_tokens": np.diff(offsets),
                    "part": np.full(len(texts), partition_id, np.int32),
                    "tokens_before": token_count + offsets[:-1],
                }
            )
            token_count += len(token_ids)

    doc_texts = docs.select(col("doc_id").cast("long"), "text")
    return doc_texts.mapInArrow(
        tokenize, f"doc_id long, ids binary, {LOCAL_OFFSETS_SCHEMA}"
    )
