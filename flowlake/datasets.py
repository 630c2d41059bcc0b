"""Flow dataset definitions and the unified schema they share after cleaning.

All differences between sensor export formats are declared in a ``Dataset``, which keeps the
operators dataset-agnostic.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from flowlake.functions.labels import CodedLabels, LabelRule, NamedLabels
from flowlake.functions.numbers import to_flag, to_integer, to_number
from flowlake.functions.times import seconds_from_digits, seconds_from_utc_text

LINEAGE_COLUMNS = ("_dataset", "_source_file", "_ingest_ts")
# Row-level lineage: the source file path and line number, or null if the producer omitted them.
# Sent outside the message value. Normalized field names have no spaces, so this cannot collide.
LINE_ID = "line id"

# Measures common to all datasets, and features in feature vector order.
MEASURES = ("flow_duration", "fwd_bytes", "bwd_bytes", "fwd_pkts", "bwd_pkts")
FEATURES = (
    *MEASURES,
    "total_bytes",
    "flow_pkts_per_sec",
    "flow_bytes_per_sec",
    "down_up_ratio",
)

# Non-feature columns of a cleaned flow.
FLOW_LINEAGE_COLUMNS = ("source_dataset", "_source_file", "_ingest_ts")
FLOW_LABEL_COLUMNS = ("binary_label", "attack_family")
UNIFIED_COLUMNS = (*FEATURES, *FLOW_LABEL_COLUMNS, *FLOW_LINEAGE_COLUMNS)


@dataclass(frozen=True, eq=False)
class Dataset:
    """Naming, transport and parsing configuration for one sensor's flows.

    Attributes:
        name: Directory name in the lake's raw layer.
        tag: Value of ``source_dataset`` in the unified flows.
        topic: Topic that the dataset's messages are published to.
        measures: Maps each cleaned numeric column to its raw source column.
        ticks_per_second: Number of raw duration units per second.
        labels: Rule for deriving the class and attack family.
        src_ip, dst_ip, dst_port, start: Raw column names for a flow's endpoints and start time.
        read_start: Parses the raw start time into epoch seconds.
        documented_types: Maps each raw column with a documented type to a parser for that type.
    """

    name: str
    tag: str
    topic: str
    measures: Mapping[str, str]
    ticks_per_second: float
    labels: LabelRule
    src_ip: str
    dst_ip: str
    dst_port: str
    start: str
    read_start: Callable[[Column], Column]
    documented_types: Mapping[str, Callable[[Column], Column]]

    @property
    def key_fields(self) -> dict[str, str]:
        """The raw columns used to identify a row in reports."""
        duration = self.measures["flow_duration"]
        label = self.labels.columns[0]
        return {"src_ip": self.src_ip, "duration": duration, "label": label}

    @property
    def cleaning_inputs(self) -> tuple[str, ...]:
        """The raw columns read by the cleaning step."""
        return (*self.measures.values(), *self.labels.columns)


UNSW = Dataset(
    name="unsw",
    tag="UNSW",
    topic="unsw-raw",
    measures={
        "flow_duration": "dur",
        "fwd_bytes": "sbytes",
        "bwd_bytes": "dbytes",
        "fwd_pkts": "spkts",
        "bwd_pkts": "dpkts",
        **{name: name for name in ("sttl", "dttl", "sloss", "dloss", "sload", "dload")},
    },
    ticks_per_second=1.0,
    labels=CodedLabels(code="label", category="attack_cat"),
    src_ip="srcip",
    dst_ip="dstip",
    dst_port="dsport",
    start="stime",
    read_start=seconds_from_digits,
    documented_types={
        **dict.fromkeys(
            ("sport", "dsport", "sbytes", "dbytes", "sttl", "dttl"), to_integer
        ),
        "dur": to_number,
        "label": to_flag,
    },
)

CIC = Dataset(
    name="cic",
    tag="CICIDS",
    topic="cic-raw",
    measures={
        "flow_duration": "flow_duration",
        "fwd_bytes": "total_length_of_fwd_packets",
        "bwd_bytes": "total_length_of_bwd_packets",
        "fwd_pkts": "total_fwd_packets",
        "bwd_pkts": "total_backward_packets",
    },
    ticks_per_second=1_000_000.0,
    labels=NamedLabels(name="label", benign="benign"),
    src_ip="source_ip",
    dst_ip="destination_ip",
    dst_port="destination_port",
    start="start_time",
    read_start=seconds_from_utc_text,
    documented_types=dict.fromkeys(
        (
            "source_port",
            "destination_port",
            "protocol",
            "flow_duration",
            "total_fwd_packets",
        ),
        to_integer,
    ),
)

DATASETS = (UNSW, CIC)
TOPICS = tuple(dataset.topic for dataset in DATASETS)

RawTables = Mapping[Dataset, DataFrame]


def payload_columns(raw_df: DataFrame) -> list[str]:
    """Return a raw table's column names, excluding lineage columns."""
    return [name for name in raw_df.columns if name not in (*LINEAGE_COLUMNS, LINE_ID)]
