"""Text and document column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    lit,
    regexp_extract_all,
    size,
    struct,
    transform,
    xxhash64,
)

WORD = r"[^\x20\x09-\x0D]+"

# Struct column that holds a document's original columns, so they can't collide with an operator's.
DOC = "doc"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark would otherwise recompute it for each element of an array that ``body`` iterates over.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def split_words(text: Column) -> Column:
    """Split ``text`` on ASCII whitespace. A null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD), 0)


def shingle_hashes(words: Column, length: int) -> Column:
    """Hash each space-joined shingle of ``length`` words with XXH64 (seed 42).

    Input shorter than ``length`` yields a single shorter shingle, and empty input yields none.
    """

    def hash_shingles(bound_words: Column) -> Column:
        def hash_shingle(word: Column, index: Column) -> Column:
            next_words = (
                get(bound_words, index + offset) for offset in range(1, length)
            )
            return xxhash64(concat_ws(" ", word, *next_words))

        n_shingles = greatest(size(bound_words) - length + 1, lit(1))
        return transform(F.slice(bound_words, 1, n_shingles), hash_shingle)

    return let(words, hash_shingles)


def wrap(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Nest all columns in the ``DOC`` struct to avoid name collisions with ``extra_cols``."""
    return docs.select(struct("*").alias(DOC), *extra_cols)


def unwrap(wrapped: DataFrame, text: Column | None = None) -> DataFrame:
    """Restore the original columns from the ``DOC`` struct, replacing ``text`` if given."""
    if text is None:
        return wrapped.select(f"{DOC}.*")
    docs = unwrap(wrapped.select(col(DOC).withField("text", text).alias(DOC)))
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast("long"))
