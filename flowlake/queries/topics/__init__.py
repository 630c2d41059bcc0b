"""Queries that inspect the retained message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlake.datasets import LINEAGE_COLUMNS
from flowlake.operators.batches import check_batches, assign_batches
from flowlake.operators.messages import (
    MESSAGE_ID,
    decode,
    field_counts,
    find_key_gaps,
    with_payload_schema,
)
from flowlake.sources.load_table import ROWS_PER_FILE
from flowlake.sources.tables import Tables

# Small batches expose short bursts of bad rows that would be averaged out in a full-size batch.
_SMALL_BATCH = 500


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every valid message into a payload map and lineage columns, without a schema."""
    return decode(Tables(spark, folder).flow_messages()).select(
        *MESSAGE_ID, "payload", *LINEAGE_COLUMNS
    )


def discover_message_fields(spark: SparkSession, folder: str) -> DataFrame:
    """List each topic's fields, how often they are null, empty or missing, and when they occur."""
    return field_counts(with_payload_schema(Tables(spark, folder).flow_messages()))


def cut_count_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each topic's valid messages, in arrival order, to numbered batches of 50,000."""
    return assign_batches(Tables(spark, folder).flow_messages())


def batch_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Check each batch of 50,000 and of 500 messages for columns with a null rate above 50%."""
    return check_batches(
        Tables(spark, folder).flow_messages(), [ROWS_PER_FILE, _SMALL_BATCH]
    )


def message_key_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the key ranges of each source file that have no decodable message."""
    return find_key_gaps(Tables(spark, folder).flow_messages())
