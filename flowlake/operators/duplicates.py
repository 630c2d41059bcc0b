"""Count and deduplicate raw rows. Values are compared as stored, with null-safe equality.

Duplicates are partially aggregated before every shuffle, so heavily repeated rows cause no skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, min_by, struct, zeroifnull

from flowlake.datasets import LINE_ID, LINEAGE_COLUMNS, RawTables, payload_columns
from flowlake.functions.hashing import fingerprint
from flowlake.functions.names import quoted
from flowlake.operators.frames import union_by_name

# Flows have no natural key, so a fingerprint of the whole raw row is used as a surrogate key.
FLOW_KEY = "_flow_key"


def flow_key(columns: Sequence[str]) -> Column:
    """Build the ``FLOW_KEY``, which two raw rows share only if they match on all ``columns``.

    ``_ingest_ts`` is excluded for rows with a line id: a retried send gives the same line a new
    timestamp, and must not create a second flow.
    """
    ingest_ts_sql = (
        f"if({quoted(LINE_ID)} IS NULL, _ingest_ts, NULL)" if LINE_ID in columns else ""
    )
    return fingerprint(columns, _ingest_ts=ingest_ts_sql).alias(FLOW_KEY)


def earliest_ingest_ts() -> Column:
    """Return an aggregate for the earliest ``_ingest_ts`` among a flow's duplicates."""
    return F.min("_ingest_ts").alias("_ingest_ts")


def with_flow_key(raw_df: DataFrame) -> DataFrame:
    """Add a ``FLOW_KEY`` computed from all columns."""
    return raw_df.withColumn(FLOW_KEY, flow_key(raw_df.columns))


def deduplicate_rows(raw_df: DataFrame) -> DataFrame:
    """Return the deduplicated rows with their ``FLOW_KEY``.

    Each row is shuffled as a single struct alongside its key, to avoid hashing it column by column.
    """
    return (
        raw_df.select(flow_key(raw_df.columns), struct("*").alias("row"))
        .groupBy(FLOW_KEY)
        .agg(min_by("row", zeroifnull("row._ingest_ts")).alias("row"))
        .select("row.*", FLOW_KEY)
    )


def distinct_payloads(raw_df: DataFrame) -> DataFrame:
    """Return the earliest row for each distinct payload, with all its columns.

    ``n_copies`` counts the rows with that payload and ``n_sends`` counts their distinct lineages.
    """
    lineage = [name for name in (*LINEAGE_COLUMNS, LINE_ID) if name in raw_df.columns]
    keyed = raw_df.select(
        fingerprint(payload_columns(raw_df)).alias("payload_key"),
        struct("*").alias("row"),
        *lineage,
    )
    earliest = keyed.groupBy("payload_key").agg(
        min_by("row", struct("_ingest_ts", "_source_file", "_dataset")).alias("row"),
        count("*").alias("n_copies"),
    )
    send_counts = (
        keyed.drop("row")
        .distinct()
        .groupBy("payload_key")
        .agg(count("*").alias("n_sends"))
    )
    return earliest.join(send_counts, "payload_key").select(
        "row.*", "n_copies", "n_sends"
    )


def count_copies(raw_tables: RawTables, *group_cols: str) -> DataFrame:
    """Return the ``dataset``, ``group_cols`` and ``n_copies`` of each distinct row."""
    keys = union_by_name(
        with_flow_key(table).select(
            lit(dataset.name).alias("dataset"), *group_cols, FLOW_KEY
        )
        for dataset, table in raw_tables.items()
    )
    return keys.groupBy("dataset", *group_cols, FLOW_KEY).agg(
        count("*").alias("n_copies")
    )


def count_rows(raw_tables: RawTables, *group_cols: str) -> DataFrame:
    """Count ``n_rows`` and ``n_distinct`` by ``dataset`` and ``group_cols``; omit empty groups."""
    groups = count_copies(raw_tables, *group_cols).groupBy("dataset", *group_cols)
    return groups.agg(F.sum("n_copies").alias("n_rows"), count("*").alias("n_distinct"))
