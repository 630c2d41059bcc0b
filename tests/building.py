"""Test data builders and fault injection. All hosts, flows and corrupt bytes are synthetic."""

import json
from datetime import datetime, timedelta, timezone
from itertools import accumulate, count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from flowlake.datasets import CIC, UNSW
from flowlake.sources.location import Location

START = datetime(2024, 1, 1, tzinfo=timezone.utc)
START_MS = int(START.timestamp() * 1000)

_TEXT = pa.string()
_BYTES = pa.binary()
_LONG = pa.int64()
_TIME = pa.timestamp("us", "UTC")
_offsets = count(1000)


def _raw_schema(dataset):
    endpoints = [dataset.src_ip, dataset.dst_ip, dataset.dst_port, dataset.start]
    payload = [*endpoints, *dataset.cleaning_inputs, *dataset.documented_types, "note"]
    return {
        **dict.fromkeys([*payload, "_dataset", "_source_file"], _TEXT),
        "_ingest_ts": _LONG,
    }


SCHEMAS = {
    "raw_unsw": _raw_schema(UNSW),
    "raw_cic": _raw_schema(CIC),
    "source_manifest": dict(
        file_path=_TEXT, dataset=_TEXT, topic=_TEXT, list_pos=_LONG
    ),
    "csv_headers": dict(file_path=_TEXT, header_bytes=_BYTES),
    "csv_lines": dict(file_path=_TEXT, line_no=_LONG, line_bytes=_BYTES),
    "topic_messages": dict(
        topic=_TEXT,
        msg_partition=_LONG,
        msg_offset=_LONG,
        msg_key=_BYTES,
        msg_value=_BYTES,
        msg_time=_TIME,
    ),
    "publish_log": dict(dataset=_TEXT, source_file=_TEXT, rows_sent=_LONG),
    "lake_listing": dict(file_path=_TEXT, size_bytes=_LONG, replication=pa.int32()),
    "edge_flows": dict(src_ip=_TEXT, dst_ip=_TEXT, started_at=_TIME),
}


def unsw_row(**overrides):
    """Build a benign ``unsw`` row with ``overrides`` applied."""
    measures = dict(dur="2", sbytes="100", dbytes="300", spkts="4", dpkts="6")
    lineage = dict(_dataset="unsw", _source_file="u.csv", _ingest_ts=START_MS + 1)
    return {
        "srcip": "a",
        "dstip": "b",
        **measures,
        "label": "0",
        **lineage,
        **overrides,
    }


def cic_row(**overrides):
    """Build a benign ``cic`` row with ``overrides`` applied."""
    measures = dict(zip(CIC.measures.values(), ["2500000", "10", "30", "1", "1"]))
    lineage = dict(_dataset="cic", _source_file="c.csv", _ingest_ts=START_MS + 1)
    return {"source_ip": "a", **measures, "label": "BENIGN", **lineage, **overrides}


def message(value, topic="unsw-raw", *, at=0.0, key=None, partition=0):
    """Build a message timestamped ``at`` seconds after ``START``; a dict is serialized as JSON."""
    return dict(
        topic=topic,
        msg_partition=partition,
        msg_offset=next(_offsets),
        msg_key=key,
        msg_value=json.dumps(value).encode() if isinstance(value, dict) else value,
        msg_time=START + timedelta(seconds=at),
    )


def flows_between_hosts(src_ip, dst_ip, gaps, first=0.0):
    """Build edge flows spaced by ``gaps``, starting ``first`` seconds after ``START``."""
    timestamps = (
        START + timedelta(seconds=offset) for offset in accumulate(gaps, initial=first)
    )
    return [dict(src_ip=src_ip, dst_ip=dst_ip, started_at=ts) for ts in timestamps]


def csv_tables(files):
    """Build the three CSV input tables from a map of ``/<dataset>/...`` to lines or ``None``."""
    manifest, headers, lines = [], [], []
    for position, (path, content) in enumerate(files.items()):
        name = path.split("/")[1]
        manifest.append(
            dict(file_path=path, dataset=name, topic=f"{name}-raw", list_pos=position)
        )
        if content is not None:
            headers.append(dict(file_path=path, header_bytes=content[0]))
            numbered = enumerate(content[1:], start=2)
            lines += [
                dict(file_path=path, line_no=n, line_bytes=line) for n, line in numbered
            ]
    return dict(source_manifest=manifest, csv_headers=headers, csv_lines=lines[::-1])


def arrow_table(name, rows):
    """Build an Arrow table from ``rows`` using the schema of table ``name``."""
    return pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[name]))


def raw_tables(spark, unsw_rows=(), cic_rows=()):
    """Build the raw UNSW and CIC DataFrames, keyed by dataset."""
    return {
        UNSW: spark.createDataFrame(arrow_table("raw_unsw", unsw_rows)),
        CIC: spark.createDataFrame(arrow_table("raw_cic", cic_rows)),
    }


def write_tables(folder, **tables):
    """Write all input tables to ``folder`` and return its path. Omitted tables are empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), Path(folder, f"{name}.parquet")
        )
    return str(folder)


def deliver(log, *messages):
    """Append ``messages`` to a file-based log as a new Parquet file and return the log."""
    file = Path(log.create().path, f"arrival-{next(_offsets)}.parquet")
    pq.write_table(arrow_table("topic_messages", messages), file)
    return log


def inject_move_failure(monkeypatch, nth, path_substring):
    """Raise ``OSError`` on the ``nth`` move whose target path contains ``path_substring``."""
    original_move = Location.move_to
    matched_targets = []

    def fail_once(source, target):
        if path_substring in target.path:
            matched_targets.append(target)
            if len(matched_targets) == nth:
                raise OSError("power cut")
        original_move(source, target)

    monkeypatch.setattr(Location, "move_to", fail_once)
