"""Split each topic's valid messages into fixed-size batches and run data quality checks on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    format_string,
    lit,
    posexplode_outer,
    when,
)

from flowlake.functions.hashing import fingerprint
from flowlake.functions.json_objects import signature_fields
from flowlake.operators.frames import join_summary
from flowlake.operators.messages import (
    MESSAGE_ID,
    with_decode_error,
    with_payload_schema,
)
from flowlake.operators.ordering import number_rows
from flowlake.sources.load_table import ROWS_PER_FILE
from flowlake.sources.scratch import materialize

MAX_NULL_PCT = 50

_ARRIVAL_ORDER_COLUMNS = ("msg_time", "msg_partition", "msg_offset")


def assign_batches(messages: DataFrame, batch_size: int = ROWS_PER_FILE) -> DataFrame:
    """Assign each valid message a batch number, a row index within the batch and a file name."""
    valid_messages = (
        with_decode_error(messages)
        .filter(col("fault").isNull())
        .select("topic", *_ARRIVAL_ORDER_COLUMNS)
    )
    batch_no = expr(f"position DIV {batch_size:d}")
    return _sort_by_arrival(materialize(valid_messages)).select(
        *MESSAGE_ID,
        batch_no.alias("batch_no"),
        (col("position") % batch_size).cast("int").alias("row_in_batch"),
        format_string("part_%05d.parquet", batch_no).alias("file_name"),
    )


def check_batches(messages: DataFrame, batch_sizes: Sequence[int]) -> DataFrame:
    """Compute row and column counts and maximum null and blank rates per batch, for each size."""
    valid_messages = materialize(
        with_payload_schema(messages)
        .filter(col("fault").isNull())
        .select(
            "topic",
            *_ARRIVAL_ORDER_COLUMNS,
            "outline",
            fingerprint(["outline"]).alias("outline_id"),
        )
    )
    batch_keys = ["topic", "batch_size", "batch_no"]
    signature_counts = (
        _sort_by_arrival(valid_messages.drop("outline"))
        .withColumn("batch_size", explode(lit(list(batch_sizes))))
        .withColumn("batch_no", expr("position DIV batch_size"))
        .groupBy(*batch_keys, "outline_id")
        .count()
    )
    signatures = valid_messages.select("outline_id", "outline").distinct()
    return null_rates(
        join_summary(signature_counts, signatures, ["outline_id"]), batch_keys
    )


def null_rates(signature_counts: DataFrame, batch_keys: Sequence[str]) -> DataFrame:
    """Check each batch's null rates, given a message ``count`` per schema signature (``outline``)."""
    count = col("count")
    fields = posexplode_outer(signature_fields(col("outline")))
    is_null = col("member.is_null")
    is_empty = col("member.is_empty")
    field_counts = (
        signature_counts.select(*batch_keys, count, fields.alias("at", "member"))
        .groupBy(*batch_keys, "member.field")
        .agg(
            # Count each message once: under its first field, or under null if it has none.
            F.sum(when(col("at") > 0, 0).otherwise(count)).alias("n_rows"),
            F.sum(when(~is_null, count).otherwise(0)).alias("n_not_null"),
            F.sum(when(~is_null & ~is_empty, count).otherwise(0)).alias("n_not_blank"),
        )
    )

    def max_missing_pct(populated_column: str) -> Column:
        min_populated = F.min(when(col("field").isNotNull(), col(populated_column)))
        return coalesce(
            100.0 * (F.sum("n_rows") - min_populated) / F.sum("n_rows"), lit(0.0)
        )

    return (
        field_counts.groupBy(*batch_keys)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("field").cast("int").alias("n_cols"),
            max_missing_pct("n_not_null").alias("max_null_pct"),
            max_missing_pct("n_not_blank").alias("max_blank_pct"),
        )
        .withColumn("ok", col("max_null_pct") <= MAX_NULL_PCT)
    )


def _sort_by_arrival(materialized: DataFrame) -> DataFrame:
    """Number each topic's rows in arrival order.

    Sorting samples its input first, so pass materialized rows to avoid parsing them twice.
    """
    return number_rows(materialized, ["topic"], _ARRIVAL_ORDER_COLUMNS, "position")
