"""Decode flow messages. A message is valid if its value is a single JSON object in valid UTF-8.

Functions that do not aggregate also work on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    inline,
    length,
    regexp_extract,
    when,
    zeroifnull,
)

from flowlake.datasets import DATASETS, LINE_ID, LINEAGE_COLUMNS
from flowlake.functions.json_objects import (
    signature_fields,
    read_members,
    read_signature,
    read_values,
)
from flowlake.functions.names import quoted
from flowlake.operators.duplicates import FLOW_KEY, flow_key
from flowlake.operators.frames import join_summary, add_missing_string_columns
from flowlake.operators.ordering import find_gaps
from flowlake.sources.scratch import materialize

MESSAGE_ID = ("topic", "msg_partition", "msg_offset")


def with_decode_error(messages: DataFrame) -> DataFrame:
    """Add ``fault``: the decode error, or null for a valid message."""
    return messages.withColumn("fault", read_values(col("msg_value"), [])["fault"])


def dead_letters(messages: DataFrame) -> DataFrame:
    """Return messages that have a ``fault``, with their raw bytes and the error as ``reason``."""
    return messages.filter(col("fault").isNotNull()).select(
        *MESSAGE_ID, "msg_key", "msg_value", "msg_time", col("fault").alias("reason")
    )


def value_size() -> Column:
    """Return the size of the message value in bytes, or 0 if it is null."""
    return zeroifnull(length("msg_value")).cast("bigint")


def decode(messages: DataFrame) -> DataFrame:
    """Decode valid messages of any schema into a ``payload`` map and lineage columns."""
    return _good(
        messages, read_members(col("msg_value"), apart=LINEAGE_COLUMNS)
    ).selectExpr(
        *messages.columns,
        "map_from_arrays(parsed.result.names, parsed.result.values) AS payload",
        *lake_column_exprs(LINEAGE_COLUMNS, "parsed.result.apart[{}]"),
    )


def with_lineage(messages: DataFrame) -> DataFrame:
    """Return the valid messages with their lineage fields added as columns."""
    valid_df = _good(messages, read_values(col("msg_value"), LINEAGE_COLUMNS))
    return valid_df.selectExpr(*messages.columns, *lake_column_exprs(LINEAGE_COLUMNS))


def to_lake_rows(
    messages: DataFrame, columns: Sequence[str], keep: Iterable[str] = ()
) -> DataFrame:
    """Parse valid messages into the lake ``columns``, preceded by the message columns ``keep``."""
    valid_df = _good(messages, read_values(col("msg_value"), columns, lake_names=True))
    return valid_df.selectExpr(*keep, *lake_column_exprs(columns))


def with_row_key(messages: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each message's id and its ``FLOW_KEY`` over ``columns`` (null if it is invalid)."""
    parsed = read_values(col("msg_value"), columns, lake_names=True)
    metadata_sql = f"struct({', '.join(MESSAGE_ID)}, parsed.fault) AS `its message`"
    key = when(col("its message.fault").isNull(), flow_key(columns))
    return (
        add_missing_string_columns(messages, ["msg_line_id"])
        .withColumn("parsed", parsed)
        .selectExpr(metadata_sql, *lake_column_exprs(columns))
        .select("its message.*", key.alias(FLOW_KEY))
    )


def lake_column_exprs(
    columns: Sequence[str], template: str = "parsed.result[{}]"
) -> list[str]:
    """Build expressions for lake ``columns`` from a SQL ``template`` that reads a field by index.

    All are strings except ``_ingest_ts``, and all come from JSON fields except the line id.
    """
    overrides = {
        "_ingest_ts": f"try_cast({template} AS bigint)",
        LINE_ID: "msg_line_id",
    }
    return [
        f"{overrides.get(name, template).format(index)} AS {quoted(name)}"
        for index, name in enumerate(columns)
    ]


def with_payload_schema(messages: DataFrame) -> DataFrame:
    """Add ``fault`` and, for valid messages, their schema signature as ``outline``."""
    return messages.withColumn("parsed", read_signature(col("msg_value"))).selectExpr(
        *messages.columns, "parsed.fault", "parsed.result AS outline"
    )


def field_counts(messages_with_schema: DataFrame) -> DataFrame:
    """Count, per topic, the valid messages where each field is present, null, empty and absent."""
    schema_counts = materialize(
        messages_with_schema.filter(col("fault").isNull())
        .groupBy("topic", "outline")
        .agg(
            count("*").alias("n"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
    )
    field_stats = (
        schema_counts.select("*", inline(signature_fields(col("outline"))))
        .groupBy("topic", "field")
        .agg(
            F.sum("n").alias("n_present"),
            F.sum(when(col("is_null"), col("n")).otherwise(0)).alias("n_null"),
            F.sum(when(col("is_empty"), col("n")).otherwise(0)).alias("n_empty"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    totals = schema_counts.groupBy("topic").agg(F.sum("n").alias("n_messages"))
    return join_summary(field_stats, totals, ["topic"]).select(
        "topic",
        "field",
        "n_present",
        "n_null",
        "n_empty",
        (col("n_messages") - col("n_present")).alias("n_absent"),
        "first_seen",
        "last_seen",
    )


def find_key_gaps(messages: DataFrame) -> DataFrame:
    """Find gaps in the positions encoded in valid messages' keys, per topic and source file."""
    prefixes = "|".join(dataset.name for dataset in DATASETS)
    key = col("msg_key").cast("string")
    digits = regexp_extract(key, rf"\A(?:{prefixes})_(\d{{1,18}})\z", 1)
    positions = (
        with_lineage(messages)
        .select("topic", "_source_file", digits.try_cast("bigint").alias("position"))
        .dropna()
    )
    return find_gaps(positions, ["topic", "_source_file"], "position")


def _good(messages: DataFrame, parsed: Column) -> DataFrame:
    return messages.withColumn("parsed", parsed).filter(col("parsed.fault").isNull())
