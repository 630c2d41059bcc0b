"""Reassemble CSV records with line breaks in quoted fields, without reading files sequentially.

Whether a line ends inside quotes depends on whether it started inside them. Each line and each
block of lines is therefore evaluated for both initial states: it either sets, preserves or toggles
the quote state. Blocks are processed in parallel, and only their summaries are combined per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_if,
    explode,
    isnotnull,
    isnull,
    lag,
    last,
    least,
    length,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from flowlake.functions.csv_fields import count_fields, rejection_reason
from flowlake.functions.numbers import floor_to
from flowlake.functions.text import decode_utf8
from flowlake.operators.frames import broadcast_if_small
from flowlake.operators.ordering import BLOCK_ROWS
from flowlake.sources.scratch import materialize

_BLOCK = ["file_path", "block"]
_RECORD = ["file_path", "first_line_no"]
_VALIDATION_COLUMNS = (
    *_RECORD,
    "last_line_no",
    "n_fields",
    "expected_fields",
    "reason",
)
_RESULT_COLUMNS = (*_VALIDATION_COLUMNS, "line_no", "line_bytes")


def validate_multiline_records(
    lines: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Group ``lines`` into possibly multiline records and validate against ``expected_fields``.

    A valid record becomes one row, with its lines joined by line feeds. A rejected record can span
    the rest of the file, so it is never reassembled: each line remains a separate row with the
    ``reason``. Every row has the ``first_line_no`` and ``last_line_no`` of its record.
    """
    assigned = _assign_lines_to_records(lines, block_rows).withColumn(
        "n_commas", _count_delimiters()
    )
    is_single_line = ~col("starts_quoted") & ~col("ends_quoted")
    reason = rejection_reason(col("n_fields"), col("expected_fields"))
    single_lines = (
        assigned.filter(is_single_line & (length("line_bytes") > 0))
        .withColumns({"last_line_no": col("line_no"), "n_fields": col("n_commas") + 1})
        .withColumn("reason", reason)
    )
    fragments = materialize(assigned.filter(~is_single_line))
    n_fields = when(
        ~bool_and("ends_quoted"), least(F.sum("n_commas") + 1, lit(2**31 - 1))
    )
    validation_results = (
        fragments.groupBy(*_RECORD, "expected_fields")
        .agg(
            F.max("line_no").alias("last_line_no"),
            n_fields.cast("int").alias("n_fields"),
            collect_set("block").alias("block"),
        )
        .select(*_RECORD, "last_line_no", "n_fields", reason.alias("reason"), "block")
        .withColumn("block", explode("block"))
    )
    validated = fragments.join(validation_results, [*_RECORD, "block"])
    sorted_lines = sort_array(collect_list(struct("line_no", "line_bytes")))[
        "line_bytes"
    ]
    reassembled = (
        validated.filter(isnull("reason"))
        .groupBy(*_VALIDATION_COLUMNS)
        .agg(
            F.min("line_no").alias("line_no"),
            array_join(sorted_lines.cast("array<string>"), "\n")
            .cast("binary")
            .alias("line_bytes"),
        )
    )
    rejected = validated.filter(isnotnull("reason"))
    return (
        single_lines.select(*_RESULT_COLUMNS)
        .unionByName(reassembled)
        .unionByName(rejected.select(*_RESULT_COLUMNS))
    )


def _assign_lines_to_records(lines: DataFrame, block_rows: int) -> DataFrame:
    """Add ``starts_quoted``, ``ends_quoted`` and the ``first_line_no`` of each line's record."""
    block_window = Window.partitionBy(*_BLOCK).orderBy("line_no")
    file_window = Window.partitionBy("file_path").orderBy("block")
    text = decode_utf8(col("line_bytes"))
    cases = {"outside": False, "inside": True}
    line_end_states = [
        count_fields(concat(lit(prefix), text)).isNull() for prefix in ("", '"')
    ]

    def build_line_state(case: str) -> Column:
        starts_quoted = col(f"starts_{case}")
        first_line_no = F.max(when(~starts_quoted, col("line_no"))).over(block_window)
        return struct(
            starts_quoted.alias("starts"),
            col(case).alias("ends"),
            first_line_no.alias("first"),
        )

    start_states = {
        f"starts_{c}": lag(c, 1, state).over(block_window) for c, state in cases.items()
    }
    candidate_states = materialize(
        lines.withColumn("block", floor_to(col("line_no"), block_rows))
        .withColumns(dict(zip(cases, line_end_states)))
        .withColumns(
            {
                case: _quote_state_after(state, block_window)
                for case, state in cases.items()
            }
        )
        .withColumns(start_states)
        .select(
            *lines.columns,
            "block",
            *(build_line_state(case).alias(case) for case in cases),
        )
    )
    resolved_state = when(col("enters_quoted"), col("inside")).otherwise(col("outside"))
    preceding_blocks = file_window.rowsBetween(Window.unboundedPreceding, -1)
    block_states = materialize(
        candidate_states.groupBy(*_BLOCK)
        .agg(*(max_by(case, "line_no").alias(case) for case in cases))
        .withColumn(
            "leaves_quoted",
            _quote_state_after(False, file_window, "outside.ends", "inside.ends"),
        )
        .withColumn("enters_quoted", lag("leaves_quoted", 1, False).over(file_window))
        .select(
            *_BLOCK,
            "enters_quoted",
            F.max(resolved_state["first"]).over(preceding_blocks).alias("open"),
        )
    )
    return candidate_states.join(broadcast_if_small(block_states), _BLOCK).select(
        *lines.columns,
        "block",
        resolved_state["starts"].alias("starts_quoted"),
        resolved_state["ends"].alias("ends_quoted"),
        coalesce(resolved_state["first"], "open").alias("first_line_no"),
    )


def _quote_state_after(
    initial_state: bool,
    window: WindowSpec,
    outside_col: str = "outside",
    inside_col: str = "inside",
) -> Column:
    """Return whether a quote is open after each row, given its end state for either start state."""
    outside = col(outside_col)
    inside = col(inside_col)
    toggled = count_if(outside & ~inside).over(window) % 2 == 1
    last_reset = last(
        when(outside == inside, outside != toggled), ignorenulls=True
    ).over(window)
    return coalesce(last_reset, lit(initial_state)) != toggled


def _count_delimiters() -> Column:
    prefix = when(col("starts_quoted"), '"')
    suffix = when(col("ends_quoted"), '"')
    return (
        count_fields(concat_ws("", prefix, decode_utf8(col("line_bytes")), suffix)) - 1
    )
