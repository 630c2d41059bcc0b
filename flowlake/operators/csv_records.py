"""Validate the lines of a CSV drop and convert them to messages, lake rows and reports.

Each line is one record, unless the drop is ``multiline``. Empty lines are skipped. A record is
rejected if it has an unclosed quote or its field count differs from the header's. Names and values
are stripped of whitespace. For duplicate column names, the last occurrence is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    broadcast,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    element_at,
    explode,
    expr,
    length,
    lit,
    map_from_arrays,
    posexplode,
    reflect,
    reverse,
    sequence,
    size,
    struct,
    substr,
    to_json,
    transform,
    when,
)

from flowlake.datasets import LINE_ID, LINEAGE_COLUMNS
from flowlake.functions.csv_fields import (
    count_fields,
    header_names,
    may_be_padded,
    rejection_reason,
    split_fields,
    stripped_fields,
)
from flowlake.functions.json_objects import string_array_literal
from flowlake.functions.names import as_lake_name, quoted
from flowlake.functions.text import base_name, decode_utf8, strip
from flowlake.operators.frames import broadcast_if_small, repartition_small_scan
from flowlake.operators.multiline import validate_multiline_records
from flowlake.operators.ordering import number_by_blocks, number_scanned_rows
from flowlake.sources.csv_drop import SPLIT, CsvDrop


def get_delivered_files(drop: CsvDrop) -> DataFrame:
    """Return manifest entries that have a header, with ``_source_file`` and the header ``names``."""
    return drop.manifest.join(drop.headers, "file_path").select(
        *drop.manifest.columns,
        base_name(col("file_path")).alias("_source_file"),
        header_names(col("header_bytes")).alias("names"),
    )


def validate_lines(drop: CsvDrop) -> DataFrame:
    """Validate the records of the delivered files, setting ``reason`` on rejected ones."""
    field_counts = get_delivered_files(drop).select(
        "file_path", size("names").alias("expected_fields")
    )
    # Force a broadcast to preserve the order of already ordered lines. This is safe because their
    # file list already fit in the caller's memory.
    field_counts = (
        broadcast(field_counts)
        if SPLIT in drop.lines.columns
        else broadcast_if_small(field_counts)
    )
    lines = drop.lines.join(field_counts, "file_path")
    if drop.multiline:
        return validate_multiline_records(lines.drop(SPLIT))
    return (
        lines.filter(length("line_bytes") > 0)
        .withColumn("n_fields", count_fields(line_text()))
        .withColumn("reason", rejection_reason(col("n_fields"), col("expected_fields")))
    )


def number_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the accepted records, numbered within each file by a zero-based ``position``."""
    accepted_lines = validated_lines.filter(is_accepted())
    if SPLIT in accepted_lines.columns:
        return number_scanned_rows(accepted_lines, "file_path", SPLIT, "position")
    return number_by_blocks(accepted_lines, "file_path", "line_no", "position")


def is_accepted() -> Column:
    """Check whether a validated line is a well-formed record."""
    return col("reason").isNull()


def line_text() -> Column:
    """Decode a line's bytes as UTF-8."""
    return decode_utf8(col("line_bytes"))


def with_payload(validated_lines: DataFrame, drop: CsvDrop) -> DataFrame:
    """Add each record's manifest entry and, if it is accepted, its fields as a ``payload`` map."""
    file_schemas = get_delivered_files(drop).withColumn(
        "kept", _last_occurrence_positions(col("names"))
    )
    file_schemas = file_schemas.withColumn("names", _elements_at("names", "kept"))
    has_duplicate_names = size("kept") < size("fields")
    values = when(has_duplicate_names, _elements_at("fields", "kept")).otherwise(
        col("fields")
    )
    payload = when(is_accepted(), map_from_arrays("names", values))
    return _with_fields(validated_lines, file_schemas).withColumn("payload", payload)


def to_payloads(numbered_lines: DataFrame, drop: CsvDrop) -> DataFrame:
    """Serialize each numbered line to a JSON ``payload``, with its topic and ``msg_key``."""
    return with_payload(numbered_lines, drop).select(
        "file_path",
        "position",
        "topic",
        concat_ws("_", "dataset", "position").alias("msg_key"),
        to_json("payload").alias("payload"),
        col("dataset").alias("_dataset"),
        "_source_file",
        LINE_ID,
    )


def to_messages(payloads: DataFrame) -> DataFrame:
    """Convert ``to_payloads`` output to messages, each stamped with its creation time.

    Supports streaming DataFrames. Identical lines can get the same millisecond timestamp, so the
    line ID is needed to distinguish them from a redelivery.
    """
    lineage = [
        col("_dataset"),
        col("_source_file"),
        _executor_timestamp().alias("_ingest_ts"),
    ]
    # Merge the two JSON objects by concatenation, as a map cannot mix numeric and string values.
    json_prefix = expr("left(binary(payload), octet_length(payload) - 1)")
    json_suffix = substr(to_json(struct(*lineage)).cast("binary"), lit(2))
    value = concat(json_prefix, lit(b","), json_suffix)
    key = col("msg_key").cast("binary")
    line_id = col(LINE_ID).alias("msg_line_id")
    return payloads.select("topic", key, value.alias("msg_value"), line_id)


def to_lake_rows(drop: CsvDrop) -> DataFrame:
    """Convert a CSV drop directly to the lake rows that publishing and landing would produce."""
    files = get_delivered_files(drop).withColumn(
        "names", transform("names", as_lake_name)
    )
    name_rows = files.select(explode("names").alias("name")).distinct().collect()
    lineage = [*LINEAGE_COLUMNS, LINE_ID]
    columns = sorted({row.name for row in name_rows}.difference(lineage))
    # Search in reverse so that colliding names resolve to the last occurrence; 0 means absent.
    reverse_positions = transform(
        string_array_literal(columns),
        lambda name: array_position(reverse("names"), name).cast("int"),
    )
    file_schemas = files.select(
        "file_path", "dataset", "_source_file", reverse_positions.alias("from_end")
    )
    return (
        _with_fields(validate_lines(drop).filter(is_accepted()), file_schemas)
        .withColumns({"_dataset": col("dataset"), "_ingest_ts": _executor_timestamp()})
        .selectExpr(
            *(
                f"get(fields, size(fields) - from_end[{i}]) AS {quoted(name)}"
                for i, name in enumerate(columns)
            ),
            *map(quoted, lineage),
        )
    )


def count_lines(validated_lines: DataFrame, drop: CsvDrop) -> DataFrame:
    """Add accepted and rejected line counts and a 0/1 ``n_missing`` flag to each manifest entry."""
    counts = validated_lines.groupBy("file_path").agg(
        count_if(is_accepted()).alias("n_rows"), count("reason").alias("n_rejected")
    )
    delivered_files = drop.headers.select(
        "file_path", lit(0).cast("bigint").alias("n_missing")
    )
    return (
        drop.manifest.join(counts, "file_path", "left")
        .join(delivered_files, "file_path", "left")
        .fillna({"n_rows": 0, "n_rejected": 0, "n_missing": 1})
    )


def profile_columns(drop: CsvDrop) -> DataFrame:
    """Profile padding, empty values, encoding errors and max length per delivered file and column."""
    lines = validate_lines(
        CsvDrop.from_tables(
            drop.manifest, drop.headers, repartition_small_scan(drop.lines)
        )
    )
    raw_value, value = col("raw"), col("value")
    column_stats = (
        lines.filter(is_accepted())
        .select("file_path", line_text().alias("text"))
        .withColumn("padded", may_be_padded(col("text")))
        .select(
            "file_path",
            "padded",
            posexplode(split_fields(col("text"))).alias("at", "raw"),
        )
        .withColumn("value", when(col("padded"), strip(raw_value)).otherwise(raw_value))
        .groupBy("file_path", (col("at") + 1).alias("column_no"))
        .agg(
            count("*").alias("n_values"),
            count_if(raw_value != value).alias("n_padded"),
            count_if(value == "").alias("n_empty"),
            count_if(value.contains("\ufffd")).alias("n_damaged"),
            F.max(length(value)).alias("max_length"),
        )
    )
    header_columns = (
        get_delivered_files(drop)
        .withColumn("column_no", explode(_last_occurrence_positions(col("names"))))
        .withColumn("column_name", element_at("names", col("column_no")))
    )
    count_columns = ["n_values", "n_padded", "n_empty", "n_damaged"]
    return (
        header_columns.join(column_stats, ["file_path", "column_no"], "left")
        .select("file_path", "column_name", "column_no", *count_columns, "max_length")
        .fillna(0, count_columns)
    )


def _with_fields(validated_lines: DataFrame, file_schemas: DataFrame) -> DataFrame:
    return (
        validated_lines.withColumn("text", line_text())
        .withColumn(LINE_ID, concat_ws(":", "file_path", "line_no"))
        .join(broadcast_if_small(file_schemas), "file_path")
        .withColumn("fields", stripped_fields(col("text")))
    )


def _last_occurrence_positions(names: Column) -> Column:
    """Return the one-based position of the last occurrence of each name."""
    return F.filter(
        sequence(lit(1), size(names)),
        lambda pos: ~array_contains(
            F.slice(names, pos + 1, size(names)), names[pos - 1]
        ),
    )


def _elements_at(array: str, positions: str) -> Column:
    return transform(positions, lambda position: element_at(array, position))


def _executor_timestamp() -> Column:
    """Read the executor's clock per row, since ``current_timestamp`` is fixed for a whole query."""
    return reflect(lit("java.lang.System"), lit("currentTimeMillis")).cast("bigint")
