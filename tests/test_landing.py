"""Tests for landing messages in the lake. The undecodable values are synthetic."""

import threading
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from flowlake.datasets import CIC, UNSW
from flowlake.functions import json_objects
from flowlake.operators.audits import summarize_rows
from flowlake.streaming.landing import land_topics
from tests.building import cic_row, deliver, inject_move_failure, message, unsw_row
from tests.comparing import collect_dicts, collect_tuples


def data_files(directory):
    return set(Path(directory.path).rglob("*.parquet"))


def numbered_messages(numbers):
    return [message(unsw_row(_ingest_ts=number)) for number in numbers]


def landed_numbers(lake):
    return [number for (number,) in collect_tuples(lake.read_raw()[UNSW], "_ingest_ts")]


def test_routes_rows_by_topic_to_row_limited_snappy_files(spark, lake):
    other_messages = [
        message(cic_row(), "cic-raw"),
        message(b"[]", key=b"k"),
        message(b"?", "health"),
    ]
    deliver(lake.topics, *numbered_messages(range(90)), *other_messages)
    rows_written = land_topics(lake.topics, lake, rows_per_file=4)

    assert rows_written == {"unsw-raw": 90, "cic-raw": 1}
    assert landed_numbers(lake) == list(range(90))
    assert len(data_files(lake.raw(CIC))) == 1
    for metadata in map(pq.read_metadata, data_files(lake.raw(UNSW))):
        assert 1 <= metadata.num_rows <= 4
        assert metadata.row_group(0).column(0).compression == "SNAPPY"
    dead_letters_df = spark.read.parquet(lake.dead_letters.path)
    assert collect_tuples(dead_letters_df, "msg_key", "msg_value", "reason") == [
        (b"k", b"[]", "not_object")
    ]


def test_batch_without_valid_messages_writes_no_data_file(lake):
    assert land_topics(deliver(lake.topics, message(b"")), lake) == {
        "unsw-raw": 0,
        "cic-raw": 0,
    }
    assert not list(Path(lake.root, "raw").rglob("*.parquet"))


def test_incremental_run_appends_only_new_messages_and_evolves_schema(lake):
    land_topics(deliver(lake.topics, message({"a": "1"})), lake)
    initial_mtimes = {
        file: file.stat().st_mtime_ns for file in data_files(lake.raw(UNSW))
    }

    deliver(lake.topics, message({"a": "1"}), message({"VLAN Tag": ""}))
    assert land_topics(lake.topics, lake)["unsw-raw"] == 2
    assert land_topics(lake.topics, lake)["unsw-raw"] == 0

    rows = collect_tuples(lake.read_raw()[UNSW], "a", "vlan_tag")
    assert rows == [(None, ""), ("1", None), ("1", None)]
    assert initial_mtimes == {file: file.stat().st_mtime_ns for file in initial_mtimes}


def test_accepts_arbitrary_field_names(lake):
    names = [
        "topic",
        "fault",
        "parsed",
        "outline",
        "row",
        "by-source-file",
        "a.b",
        "`",
        "\tx",
        "",
    ]
    names += ["values", "places", "msg_line_id", "_line_id", "a,b", "%2c", "{}"]
    land_topics(
        deliver(lake.topics, message({name: name + "!" for name in names})), lake
    )
    (row,) = collect_dicts(lake.read_raw()[UNSW])
    assert [row[name] for name in names] == [name + "!" for name in names]


@pytest.mark.parametrize(("n_absent", "warns"), [(2, False), (3, True)])
def test_mostly_null_batches_are_flagged_but_written(lake, caplog, n_absent, warns):
    rows = [message({} if n < n_absent else {"a": ""}) for n in range(4)]
    land_topics(deliver(lake.topics, *rows), lake)
    assert ("WARNING" in caplog.text) is warns
    assert lake.read_raw()[UNSW].count() == 4


@pytest.mark.parametrize("failing_move", [1, 2, 4])
def test_rows_land_exactly_once_after_mid_batch_failure(
    lake, monkeypatch, failing_move
):
    inject_move_failure(monkeypatch, failing_move, "/raw/")
    deliver(lake.topics, *numbered_messages(range(20)), message(cic_row(), "cic-raw"))
    with pytest.raises(StreamingQueryException, match="power cut"):
        land_topics(lake.topics, lake, rows_per_file=2)
    land_topics(lake.topics, lake, rows_per_file=2)
    assert landed_numbers(lake) == list(range(20)) and lake.read_raw()[CIC].count() == 1


def test_two_streams_can_share_a_lake(lake):
    deliver(lake.topics, *numbered_messages([1]))
    for job in ("one", "other"):
        land_topics(lake.topics, lake, lake.progress(job))
    assert landed_numbers(lake) == [1, 1]


def test_live_stream_consumes_new_messages_until_idle_timeout(lake):
    deliver(lake.topics, *numbered_messages([1]))
    threading.Timer(2, deliver, [lake.topics, *numbered_messages([2])]).start()
    assert land_topics(lake.topics, lake, idle_seconds=3)["unsw-raw"] == 2


def test_live_stream_stops_when_no_messages_arrive(lake):
    assert land_topics(lake.topics.create(), lake, idle_seconds=0.5)["unsw-raw"] == 0


def test_oversized_messages_land_intact_without_widening_other_file_schemas(
    spark, lake
):
    wide_payload = {f"m{n}": str(n) for n in range(10_001)}
    long_name = "n" * 60_000
    nested_json = "[" * 20_000 + "]" * 20_000
    oversized = [
        wide_payload,
        {"a": "long", long_name: "x"},
        b'{"a": "deep", "b": %s}' % nested_json.encode(),
    ]
    deliver(lake.topics, *map(message, [{"a": "1"}, *oversized, {"a": "2"}, b"{"]))

    assert land_topics(lake.topics, lake)["unsw-raw"] == 5
    assert spark.read.parquet(lake.dead_letters.path).count() == 1
    files = map(pq.ParquetFile, data_files(lake.raw(UNSW)))
    stored_rows = [row for file in files for row in file.read().to_pylist()]
    populated = [
        {name: value for name, value in row.items() if value} for row in stored_rows
    ]
    assert len(populated) == 5 and all(
        row in populated for row in [*oversized[:2], {"a": "deep", "b": nested_json}]
    )
    assert all(len(row) == 5 for row in stored_rows if row.get("a") in ("1", "2"))
    assert collect_tuples(lake.read_raw()[UNSW].filter("m0 = '0'"), "a", "m10000") == [
        (None, "10000")
    ]


def test_flags_mostly_null_offset_range_within_larger_batch(lake, caplog):
    values = [b'{"a": "1"}'] * 100_000 + [b'{"a": null}'] * 50_000
    deliver(
        lake.topics,
        *({**message(v), "msg_offset": offset} for offset, v in enumerate(values)),
    )
    land_topics(lake.topics, lake)
    (warning,) = (record for record in caplog.records if record.levelname == "WARNING")
    assert (
        "from offset 100000: 50000 rows" in warning.message
        and "100.0% null" in warning.message
    )


def test_each_message_is_parsed_once(spark, lake, monkeypatch):
    n_parsed = spark.sparkContext.accumulator(0)
    original_read = json_objects._ObjectReader.read

    def count_and_read(reader, value):
        n_parsed.add(1)
        return original_read(reader, value)

    monkeypatch.setattr(json_objects._ObjectReader, "read", count_and_read)
    deliver(
        lake.topics,
        *numbered_messages(range(30)),
        message(cic_row(), "cic-raw"),
        message(b"?"),
    )
    land_topics(lake.topics, lake)
    assert n_parsed.value == 32


def test_payload_fields_do_not_collide_with_line_id(lake):
    land_topics(
        deliver(lake.topics, message({"_line_id": "1", "line id": "2", "a": ""})), lake
    )
    assert collect_tuples(summarize_rows(lake.read_raw()), "n_values") == [(3,)]
