"""Row numbers, running totals and gap detection within groups of any size.

A window over a whole group runs in one task. Instead, rows are range-partitioned into chunks of
roughly equal size, regardless of group. Each range is processed independently, and only one summary
per range and group is needed to carry results forward to the next range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    raise_error,
    spark_partition_id,
    when,
    zeroifnull,
)

from flowlake.functions.numbers import floor_to
from flowlake.operators.frames import join_summary, broadcast_if_small
from flowlake.sources.scratch import materialize

BLOCK_ROWS = 10_000

_RANGE, _SERIAL = "_range", "_serial"


def number_rows(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``: the zero-based row number in each group, ordered by ``order_cols``."""
    partitioned = _range_partition(df, [*keys, *order_cols]).sortWithinPartitions(
        *keys, *order_cols
    )
    indexed = materialize(
        partitioned.withColumn(_SERIAL, monotonically_increasing_id())
    )
    chunk_stats = broadcast_if_small(_count_chunks(indexed, keys, _RANGE))
    return _number_within_groups(
        indexed, chunk_stats, [*keys, _RANGE], output_col
    ).drop(_RANGE)


def number_scanned_rows(
    df: DataFrame, key: str, split_col: str, output_col: str
) -> DataFrame:
    """Number the rows of each file ``key`` in scan order, without shuffling or materializing them.

    A first scan counts the rows per ``split_col``, and those counts are broadcast. A later scan
    fails if it splits the files differently.
    """
    indexed = df.withColumn(_SERIAL, monotonically_increasing_id())
    return _number_within_groups(
        indexed,
        broadcast(_count_chunks(indexed, [key], split_col)),
        [key, split_col],
        output_col,
    )


def number_by_blocks(
    df: DataFrame, key: str, order_col: str, output_col: str
) -> DataFrame:
    """Number each group by a unique integer ``order_col``, in one shuffle and without storing rows."""
    blocks = df.withColumn(_RANGE, floor_to(col(order_col), BLOCK_ROWS))
    block_row_number = F.row_number().over(
        Window.partitionBy(key, _RANGE).orderBy(order_col)
    )
    chunk_stats = broadcast_if_small(
        _count_chunks(blocks.withColumn(_SERIAL, lit(1)), [key], _RANGE)
    )
    return _number_within_groups(
        blocks.withColumn(_SERIAL, block_row_number),
        chunk_stats,
        [key, _RANGE],
        output_col,
    ).drop(_RANGE)


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add ``<col>_so_far`` (including the current row) and ``<col>_total`` within each group.

    Intended for a small, fixed number of large groups, such as source by feature: one summary per
    group and range is broadcast. ``order_col`` must be unique within a group.
    """
    partitioned = materialize(_range_partition(df, [*keys, order_col]))
    group_window = Window.partitionBy(*keys)
    preceding_ranges = group_window.orderBy(_RANGE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    range_offsets = (
        partitioned.groupBy(*keys, _RANGE)
        .agg(*(F.sum(c).alias(c) for c in value_cols))
        .select(
            *keys,
            _RANGE,
            *(
                zeroifnull(F.sum(c).over(preceding_ranges)).alias(f"{c}_so_far")
                for c in value_cols
            ),
            *(F.sum(c).over(group_window).alias(f"{c}_total") for c in value_cols),
        )
    )
    range_window = (
        Window.partitionBy(*keys, _RANGE)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"{c}_so_far": col(f"{c}_so_far") + F.sum(c).over(range_window)
        for c in value_cols
    }
    return (
        join_summary(partitioned, broadcast(range_offsets), [*keys, _RANGE])
        .withColumns(running_totals)
        .drop(_RANGE)
    )


def find_gaps(df: DataFrame, keys: Sequence[str], sequence_col: str) -> DataFrame:
    """Find the ranges of integers missing from ``sequence_col``, from 0 to each group's maximum."""
    current = col(sequence_col)
    previous = col("previous")
    range_window = Window.partitionBy(*keys, _RANGE).orderBy(sequence_col)
    neighbours = _range_partition(
        df.select(*keys, sequence_col).distinct(), [*keys, sequence_col]
    ).select(
        "*",
        lag(sequence_col).over(range_window).alias("previous"),
        lead(sequence_col).over(range_window).alias("next"),
    )
    # The boundary rows of all ranges share a window partition; inner gaps stay partitioned by range.
    is_boundary = previous.isNull() | col("next").isNull()
    boundary_window = Window.partitionBy(
        *keys, when(~is_boundary, col(_RANGE))
    ).orderBy(sequence_col)
    return (
        neighbours.filter(is_boundary | (current - previous > 1))
        .withColumn(
            "previous",
            coalesce(previous, lag(sequence_col, default=-1).over(boundary_window)),
        )
        .filter(current - previous > 1)
        .select(
            *keys,
            (previous + 1).alias("first_missing"),
            (current - 1).alias("last_missing"),
            (current - previous - 1).alias("n_missing"),
        )
    )


def _count_chunks(df: DataFrame, keys: Sequence[str], chunk_col: str) -> DataFrame:
    """Compute each chunk's row count, first serial number and row offset within its group."""
    size = count("*").alias("_size")
    first_serial = F.min(_SERIAL).alias("_first")
    offset = F.sum("_size").over(Window.partitionBy(*keys).orderBy(chunk_col)) - col(
        "_size"
    )
    return materialize(
        df.groupBy(*keys, chunk_col)
        .agg(size, first_serial)
        .withColumn("_before", offset)
    )


def _number_within_groups(
    df: DataFrame, chunk_stats: DataFrame, chunk_keys: Sequence[str], output_col: str
) -> DataFrame:
    """Convert serial numbers that are consecutive within each chunk to per-group row numbers."""
    index_in_chunk = col(_SERIAL) - col("_first")
    row_number = when(
        index_in_chunk.between(0, col("_size") - 1), col("_before") + index_in_chunk
    )
    return (
        join_summary(df, chunk_stats, chunk_keys)
        .withColumn(
            output_col,
            row_number.otherwise(raise_error("the rows changed between two scans")),
        )
        .drop(_SERIAL, "_size", "_first", "_before")
    )


def _range_partition(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Range-partition ``df``. Each scan resamples the boundaries, so materialize before reuse."""
    return df.repartitionByRange(*order_cols).withColumn(_RANGE, spark_partition_id())
