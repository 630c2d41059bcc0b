"""Executor-side Python utilities: per-worker object caching and size-bounded Arrow batches."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

T = TypeVar("T")
TextBatchFunction = Callable[[pa.StringArray], Sequence | pa.Array]

_SLICE_BYTES = 2 * 2**20


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args: object
) -> Callable[[], T]:
    """Return a getter that lazily evaluates ``factory(*args)`` once per Python worker.

    The arguments are broadcast, so their size must be bounded. The instance lives as long as the
    worker holds the broadcast, which lets it cache state across tasks.
    """
    pickled_factory = cloudpickle.dumps(partial(factory, *args))
    broadcast = spark.sparkContext.broadcast({"recipe": pickled_factory})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = pickle.loads(cache["recipe"])()
        return cache["built"]

    return get_or_create


def make_text_udf(
    spark: SparkSession,
    return_type: str,
    factory: Callable[..., TextBatchFunction],
    *args: object,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from ``factory(*args)``, a batch function with one result per text."""
    get_batch_fn = cache_per_worker(spark, factory, *args)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def read_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in text_slices(batch):
                yield pa.array(get_batch_fn()(texts), arrow_type)

    # Mark as nondeterministic, or pushing down a filter on the result would evaluate the UDF twice.
    return arrow_udf(read_texts, return_type).asNondeterministic()


def document_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, pa.StringArray]]:
    """Yield the ``doc_id`` values and texts of each batch, split by ``text_slices``."""
    for batch in batches:
        offset = 0
        for texts in text_slices(batch["text"]):
            yield batch["doc_id"].slice(offset, len(texts)), texts
            offset += len(texts)


def text_slices(texts: pa.Array) -> Iterator[pa.StringArray]:
    """Yield ``texts`` in slices of about 2 MiB, replacing nulls with empty strings."""
    for start, stop in runs(
        pc.binary_length(texts).fill_null(0).to_numpy(), _SLICE_BYTES
    ):
        yield texts[start:stop].cast(pa.string()).fill_null("")


def runs(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges whose total size exceeds ``limit`` by at most one item."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


def bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of string or binary ``values``, and their offsets into it."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array by splitting ``data`` at ``offsets`` (in elements, not bytes)."""
    byte_offsets = pa.array(offsets * data.itemsize).cast(pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_matching_texts(
    texts: pa.StringArray, pattern: str
) -> Iterator[tuple[int, str]]:
    """Yield the position and value of each text that contains a match for the RE2 ``pattern``."""
    for position in pc.indices_nonzero(
        pc.match_substring_regex(texts, pattern)
    ).to_pylist():
        yield position, texts[position].as_py()
