"""Tests for streaming monitors and feeds across restarts. Undecodable payloads are synthetic."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from flowlake.queries.streams import stream_score_flows
from flowlake.sources.keyed_table import KeyedTable
from flowlake.streaming import feeds, monitors
from tests.building import (
    START,
    START_MS,
    cic_row,
    deliver,
    message,
    unsw_row,
    write_tables,
)
from tests.comparing import collect_tuples


def run(job, lake, *messages):
    return job(
        deliver(lake.topics, *messages), lake.feed("test"), lake.progress("test")
    )


def test_topic_totals_are_not_double_counted_on_crash_after_upsert(lake, monkeypatch):
    job = monitors.track_topic_totals
    original_upsert = KeyedTable.upsert
    assert collect_tuples(run(job, lake, message(b"{}"), message(None))) == [
        ("unsw-raw", 2, 1, 2)
    ]

    def crash_after_upsert(table, df, version):
        original_upsert(table, df, version)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", crash_after_upsert)
        run(job, lake, message(b"{}", "cic-raw"), message(b"{}", "health"))

    totals_df = run(job, lake, message(b"x", "cic-raw"))
    assert collect_tuples(totals_df) == [("cic-raw", 2, 1, 3), ("unsw-raw", 2, 1, 2)]


@pytest.mark.parametrize("job", [monitors.track_topic_totals, feeds.feed_dead_letters])
def test_resuming_existing_table_without_checkpoint_raises(lake, job):
    run(job, lake, message(None))
    with pytest.raises(FileNotFoundError, match="no progress"):
        job(lake.topics, lake.feed("test"), lake.progress("elsewhere"))


def test_monitor_limits_state_store_partitions(lake, configure):
    configure({"spark.sql.shuffle.partitions": "500"})
    run(monitors.track_topic_totals, lake, message(None))
    assert len(list(Path(lake.progress("test").path).glob("state/0/[0-9]*"))) == 4


def test_late_row_updates_its_event_time_window(lake):
    job = monitors.track_attack_rate
    on_time_message = message(unsw_row(_ingest_ts=START_MS), at=60)
    next_day_message = message(
        cic_row(_ingest_ts=START_MS + 86_400_000), "cic-raw", at=86_400
    )
    run(job, lake, on_time_message, next_day_message, message(unsw_row(_ingest_ts=-1)))
    rates_df = run(
        job, lake, message(unsw_row(_ingest_ts=START_MS, label="x"), at=60.000001)
    )
    assert collect_tuples(rates_df) == [
        ("cic-raw", START_MS + 86_400_000, 1, 0, 0.0, 0),
        ("unsw-raw", START_MS, 2, 1, 0.5, 1),
    ]


def test_late_message_merges_two_load_sessions(lake):
    job = monitors.track_loads
    initial_messages = [
        message(None, at=30),
        message(b"{}", "health", at=90),
        message(None, at=150),
    ]
    assert run(job, lake, *initial_messages).count() == 2
    loads_df = run(
        job, lake, message(b"?", "cic-raw", at=90), message(None, at=210.000001)
    )
    start_ts, end_ts, next_load_ts = (
        START + timedelta(seconds=offset) for offset in (30, 150, 210.000001)
    )
    assert collect_tuples(loads_df) == [
        (start_ts, end_ts, 2, 1),
        (next_load_ts, next_load_ts, 1, 0),
    ]


def test_dead_letters_are_written_once_with_raw_bytes(lake):
    run(feeds.feed_dead_letters, lake, message(b"\xff", key=b"\xfe"), message(b"{}"))
    dead_letters_df = run(feeds.feed_dead_letters, lake, message(None))
    assert collect_tuples(dead_letters_df, "reason", "msg_key", "msg_value") == [
        ("bad_utf8", b"\xfe", b"\xff"),
        ("empty", None, None),
    ]


def test_redelivered_messages_are_deduplicated_across_restarts(lake):
    job = feeds.feed_distinct_messages
    run(job, lake, *(message(b'{"a":1}', partition=n % 3) for n in range(25_000)))
    second_batch = [
        message(b'{"a":1}', at=10**7),
        message(b'{"a": 1}'),
        message(b'{"a":1}', "cic-raw"),
    ]
    assert collect_tuples(run(job, lake, *second_batch), "topic", "msg_value") == [
        ("cic-raw", b'{"a":1}'),
        ("unsw-raw", b'{"a": 1}'),
        ("unsw-raw", b'{"a":1}'),
    ]


def test_flows_are_deduplicated_by_normalized_row_across_restarts(lake):
    job = feeds.feed_unified_flows
    run(job, lake, message({"dur": "2", "Label": "0", "_ingest_ts": 7}))
    flows_df = run(
        job,
        lake,
        message({"_ingest_ts": "007", "label": 0, "unknown": None, "DUR": "2"}),
        message({"dur": "2", "Label": "0", "_ingest_ts": 7, "unknown": ""}),
        message({"Flow Duration": "500000"}, "cic-raw"),
    )
    assert collect_tuples(
        flows_df, "source_dataset", "flow_duration", "attack_family", "_ingest_ts"
    ) == [
        ("CICIDS", 0.5, None, None),
        ("UNSW", 2.0, "Normal", 7),
        ("UNSW", 2.0, "Normal", 7),
    ]


def test_scoring_resumes_with_saved_model(spark, tmp_path, lake):
    def make_rows(large_flow_label):
        return [
            unsw_row(label="0"),
            unsw_row(sbytes="1e9", dur="1e3", spkts="1e6", label=large_flow_label),
        ]

    small_flow, large_flow = map(message, make_rows("0"))
    first_dir = write_tables(
        tmp_path / "first", raw_unsw=make_rows("1"), topic_messages=[small_flow]
    )
    second_dir = write_tables(
        tmp_path / "second", raw_unsw=make_rows("0"), topic_messages=[large_flow]
    )

    stream_score_flows(spark, first_dir, lake.root)
    scores_df = stream_score_flows(spark, second_dir, lake.root)

    assert Path(lake.model("stream_detector").path).is_dir()
    assert collect_tuples(scores_df, "msg_offset", "alert") == [
        (small_flow["msg_offset"], False),
        (large_flow["msg_offset"], True),
    ]
