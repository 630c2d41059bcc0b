"""A persistent table of cleaned, deduplicated flows, updated incrementally from messages."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, least, lit, struct, when

from flowlake.datasets import (
    DATASETS,
    FEATURES,
    FLOW_LABEL_COLUMNS,
    Dataset,
    RawTables,
    payload_columns,
)
from flowlake.functions.hashing import fingerprint
from flowlake.operators.cleaning import clean_rows, with_features
from flowlake.operators.frames import union_by_name
from flowlake.operators.messages import to_lake_rows
from flowlake.sources.keyed_table import KeyedTable
from flowlake.sources.location import Location

_KEY = ["source_dataset", "payload_key"]
_SCHEMA = (
    "source_dataset string, payload_key binary, "
    + "".join(f"{name} double, " for name in FEATURES)
    + "binary_label int, attack_family string, "
    + "first_ingest_ts bigint, last_ingest_ts bigint, outcome string"
)


@dataclass(frozen=True)
class FlowStore:
    """One row per source and distinct payload, with features and first and last ingest timestamps.

    ``outcome`` records the latest change to the flow: ``inserted``, ``updated``, or ``unchanged``
    since the initial load. The payload columns are fixed at load time, so keys stay stable when
    messages add new fields.
    """

    folder: Location

    def exists(self) -> bool:
        """Return whether the store has been loaded."""
        return self.folder.exists()

    def load(self, raw: RawTables) -> None:
        """Create the store from the raw tables."""
        columns = {
            dataset.name: payload_columns(table) for dataset, table in raw.items()
        }
        flows = _deduplicate_flows(
            [_clean_flows(raw[d], d, columns[d.name]) for d in raw]
        )

        def write(path: str) -> None:
            store = FlowStore(Location(self.folder.spark, path))
            store._payload_columns.write_text(json.dumps(columns))
            store._flows.upsert(
                flows.withColumn("outcome", lit("unchanged")), version=0
            )

        if not self.folder.write_once(write):
            raise FileExistsError(self.folder.path)

    def upsert(self, messages: DataFrame) -> None:
        """Insert new flows and extend existing flows' ingest time ranges, writing only changes."""
        columns = json.loads(self._payload_columns.read_text())
        incoming = []
        for dataset in (d for d in DATASETS if d.name in columns):
            topic_messages = messages.filter(col("topic") == dataset.topic)
            rows = to_lake_rows(topic_messages, [*columns[dataset.name], "_ingest_ts"])
            incoming.append(_clean_flows(rows, dataset, columns[dataset.name]))
        ingest_range = struct("first_ingest_ts", "last_ingest_ts")
        existing = self.read().select(*_KEY, ingest_range.alias("known"))
        changes = (
            _deduplicate_flows(incoming)
            .join(existing, _KEY, "left")
            .withColumn(
                "first_ingest_ts", least("first_ingest_ts", "known.first_ingest_ts")
            )
            .withColumn(
                "last_ingest_ts", greatest("last_ingest_ts", "known.last_ingest_ts")
            )
            .filter(~ingest_range.eqNullSafe(col("known")))
            .withColumn(
                "outcome", when(isnull("known"), "inserted").otherwise("updated")
            )
        )
        self._flows.upsert(changes.drop("known"), self._flows.next_version())

    def read(self) -> DataFrame:
        """Return the current flows."""
        return self._flows.read()

    @property
    def _flows(self) -> KeyedTable:
        return KeyedTable(self.folder / "flows", _KEY, _SCHEMA)

    @property
    def _payload_columns(self) -> Location:
        return self.folder / "payload_columns.json"


def _clean_flows(
    df: DataFrame, dataset: Dataset, hash_columns: Sequence[str]
) -> DataFrame:
    flows = with_features(
        clean_rows(df.withColumn("payload_key", fingerprint(hash_columns)), dataset)
    )
    return flows.select(*_KEY, *FEATURES, *FLOW_LABEL_COLUMNS, "_ingest_ts")


def _deduplicate_flows(cleaned: Sequence[DataFrame]) -> DataFrame:
    return (
        union_by_name(cleaned)
        .groupBy(*_KEY, *FEATURES, *FLOW_LABEL_COLUMNS)
        .agg(
            F.min("_ingest_ts").alias("first_ingest_ts"),
            F.max("_ingest_ts").alias("last_ingest_ts"),
        )
    )
