"""Parse messages once and reuse the result for validation, column discovery and lake rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    array_position,
    col,
    explode,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    pmod,
    size,
    transform,
    when,
)

from flowlake.datasets import LINE_ID, LINEAGE_COLUMNS
from flowlake.functions.json_objects import (
    string_array_literal,
    signature_fields,
    read_lake_row,
)
from flowlake.functions.numbers import floor_to
from flowlake.operators.batches import null_rates
from flowlake.operators.frames import broadcast_if_small, add_missing_string_columns
from flowlake.operators.messages import MESSAGE_ID, lake_column_exprs

VALIDATION_BATCH_SIZE = 50_000
# Up to this many columns share the same files. The limit only affects which file a message goes to.
FILE_COLUMNS = 500

_VALIDATION_BATCH_KEY = ("topic", "msg_partition", "first_offset")


@dataclass(frozen=True)
class ParsedMessages:
    """Messages parsed into value arrays, with the few schema signatures that describe them.

    Attributes:
        messages: Each message with its ``fault`` if invalid, or its ``outline_id`` and ``values``.
        runs: The ``count`` of each ``outline_id`` per batch of a partition's offsets.
        outlines: Each schema signature (``outline``) and its id, with a size-based join hint.
    """

    messages: DataFrame
    runs: DataFrame
    outlines: DataFrame

    def check_runs(self) -> DataFrame:
        """Compute ``null_rates`` per topic, partition and batch starting at ``first_offset``."""
        return null_rates(
            self.runs.join(self.outlines, "outline_id"), _VALIDATION_BATCH_KEY
        )

    def count_names(self) -> dict[str, Counter[str]]:
        """Count the valid messages containing each payload column, for each topic that has any."""
        fields = explode_outer(signature_fields(col("outline"))["field"])
        exploded = self.runs.join(self.outlines, "outline_id").withColumn(
            "field", fields
        )
        counts = defaultdict(Counter)
        for topic, name, count in (
            exploded.groupBy("topic", "field").sum("count").collect()
        ):
            counts[topic].update(
                {} if name in (None, *LINEAGE_COLUMNS) else {name: count}
            )
        return dict(counts)

    def lake_rows(self, topic: str, payload_cols: Sequence[str]) -> DataFrame:
        """Return the valid messages of ``topic`` with ``payload_cols`` and the lineage columns."""
        return self._rows(topic, payload_cols, self.outlines)

    def lake_parts(self, topic: str, counts: Counter[str]) -> Iterator[DataFrame]:
        """Yield the valid messages of ``topic`` with all their columns, given its ``count_names``.

        Above ``FILE_COLUMNS`` columns, messages with rare ones are split into separate DataFrames
        with only the columns they need, so they neither widen nor slow down the rest.
        """
        if len(counts) <= FILE_COLUMNS:
            yield self.lake_rows(topic, sorted(counts))
            return
        _, cutoff = counts.most_common(FILE_COLUMNS + 1)[-1]
        common_cols = [
            *LINEAGE_COLUMNS,
            *(name for name, count in counts.items() if count > cutoff),
        ]
        field_names = signature_fields(col("outline"))["field"]
        rare_cols = array_except(field_names, string_array_literal(common_cols))
        bucket = pmod(
            F.hash(array_min(rare_cols)), lit(math.ceil(len(counts) / FILE_COLUMNS))
        )
        part = when(size(rare_cols) > 0, bucket).otherwise(-1)
        topic_schemas = self.runs.filter(col("topic") == topic).join(
            self.outlines, "outline_id"
        )
        part_fields = topic_schemas.withColumn("part", part).select(
            "part", explode_outer(field_names)
        )
        columns_by_part = defaultdict(set)
        for part_id, name in part_fields.distinct().collect():
            columns_by_part[part_id].update({name} & counts.keys())
        for part_id, payload_cols in sorted(columns_by_part.items()):
            yield self._rows(
                topic, sorted(payload_cols), self.outlines.filter(part == part_id)
            )

    def _rows(
        self, topic: str, payload_cols: Sequence[str], schemas: DataFrame
    ) -> DataFrame:
        columns = [*payload_cols, *LINEAGE_COLUMNS, LINE_ID]
        field_names = array(signature_fields(col("outline"))["field"])
        indices = transform(
            string_array_literal(columns),
            lambda name: array_position("names", name).cast("int") - 1,
        )
        # Use explode so that the field names are evaluated once per schema, not once per column.
        schema_fields = schemas.select(
            "outline_id", explode(field_names).alias("names")
        )
        return (
            self.messages.filter(col("topic") == topic)
            .join(
                schema_fields.select("outline_id", indices.alias("places")),
                "outline_id",
            )
            .selectExpr(*lake_column_exprs(columns, "get(values, places[{}])"))
        )


@contextmanager
def parse_once(messages: DataFrame) -> Iterator[ParsedMessages]:
    """Parse and cache ``messages`` within the context. Only invalid ones keep their raw bytes."""
    parsed = (
        add_missing_string_columns(messages, ["msg_line_id"])
        .withColumn("parsed", read_lake_row(col("msg_value")))
        .select(
            *MESSAGE_ID,
            "msg_key",
            when(isnotnull("parsed.fault"), col("msg_value")).alias("msg_value"),
            "msg_time",
            "msg_line_id",
            "parsed.fault",
            "parsed.result.*",
        )
        .persist()
    )
    batch_counts = (
        parsed.filter(isnull("fault"))
        .withColumn("first_offset", floor_to(col("msg_offset"), VALIDATION_BATCH_SIZE))
        .groupBy(*_VALIDATION_BATCH_KEY, "outline_id", "outline")
        .count()
        .persist()
    )
    try:
        schemas = batch_counts.select("outline_id", "outline").dropna().distinct()
        yield ParsedMessages(
            parsed, batch_counts.drop("outline"), broadcast_if_small(schemas)
        )
    finally:
        batch_counts.unpersist()
        parsed.unpersist()
