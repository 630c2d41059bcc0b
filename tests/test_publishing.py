"""Tests for publishing CSV files as messages and lake rows. Malformed lines are synthetic."""

import csv
import json
import re
import time
from pathlib import Path

import pytest

from flowlake.datasets import CIC, LINE_ID, UNSW
from flowlake.operators.cleaning import unified_flows
from flowlake.operators.csv_records import (
    validate_lines,
    number_lines,
    to_lake_rows,
    to_payloads,
)
from flowlake.operators.duplicates import distinct_payloads
from flowlake.plans import publishing
from flowlake.plans.maintenance import reload_drop
from flowlake.plans.publishing import (
    IngestTotals,
    Publishing,
    ingest_drop,
    publish_drop,
)
from flowlake.queries import ingestion, streams
from flowlake.queries.cross_checks import prepend_ctes
from flowlake.queries.lake import reconcile_sent_landed
from flowlake.sources.csv_drop import ListedFile, read_drop
from flowlake.sources.message_log import FolderLog
from flowlake.sources.tables import Tables
from flowlake.streaming.replay import replay_drop
from tests.building import csv_tables, write_tables
from tests.comparing import assert_same_rows, collect_dicts, run_sql, collect_tuples

FILES = {
    "/unsw/z.csv": [
        b"a, a,Label",
        b"1,2,0",
        b"",
        b"1,2",
        b'1,"2,0',
        b'3," x""y ",\x96',
        b"1,2,0",
    ],
    "/unsw/gone.csv": None,
    "/unsw/bare.csv": [b"a"],
    "/cic/y.csv": [b"Flow ID,b/c,B C,x.`y`,", b",1,2,3,4", b"1,2,3,4,5,6"],
}


def make_csv_drop(spark, base_dir, files):
    return Tables(
        spark, write_tables(base_dir / "tables", **csv_tables(files))
    ).csv_drop()


def test_publish_sends_messages_quarantines_bad_lines_and_logs_counts(
    spark, tmp_path, lake, caplog
):
    start_ms = int(time.time() * 1000)
    sent_counts = publish_drop(make_csv_drop(spark, tmp_path, FILES), lake.topics, lake)

    assert sent_counts == {"unsw-raw": 3, "cic-raw": 1}
    assert "/unsw/gone.csv: listed but missing" in caplog.text
    messages = collect_tuples(lake.topics.read(["unsw-raw"]), "msg_key", "msg_value")
    payloads = {key: json.loads(value) for key, value in messages}
    assert all(
        start_ms <= value.pop("_ingest_ts") <= time.time() * 1000
        for value in payloads.values()
    )
    lineage = {"_dataset": "unsw", "_source_file": "z.csv"}
    assert payloads == {
        b"unsw_0": {"a": "2", "Label": "0", **lineage},
        b"unsw_1": {"a": 'x"y', "Label": "\ufffd", **lineage},
        b"unsw_2": {"a": "2", "Label": "0", **lineage},
    }
    assert collect_tuples(
        spark.read.parquet(lake.rejected_lines.path), "reason", "line_bytes"
    ) == [
        ("too_few_fields", b"1,2"),
        ("too_many_fields", b"1,2,3,4,5,6"),
        ("unclosed_quote", b'1,"2,0'),
    ]
    log_entries = collect_tuples(
        spark.read.parquet(lake.publish_log.path), "source_file", "rows_sent"
    )
    assert log_entries == [("bare.csv", 0), ("y.csv", 1), ("z.csv", 3)]


def test_failed_send_does_not_write_publish_log(spark, tmp_path, lake, monkeypatch):
    def failing_send(*_):
        raise OSError("log is down")

    monkeypatch.setattr(FolderLog, "send", failing_send)
    with pytest.raises(OSError, match="log is down"):
        publish_drop(make_csv_drop(spark, tmp_path, FILES), lake.topics, lake)
    assert not lake.publish_log.exists()


def test_ingestion_fails_when_sent_rows_do_not_land(spark, tmp_path, lake, monkeypatch):
    original_send = FolderLog.send
    monkeypatch.setattr(
        FolderLog,
        "send",
        lambda log, df, send_id: original_send(log, df.limit(1), send_id),
    )
    with pytest.raises(RuntimeError, match="landed only"):
        ingest_drop(make_csv_drop(spark, tmp_path, FILES), lake)


def test_to_lake_rows_matches_landed_rows(spark, tmp_path, lake):
    files = {
        "/cic/y.csv": FILES["/cic/y.csv"],
        "/cic/w.csv": [b"_Dataset,new", b"x, y"],
    }
    drop = make_csv_drop(spark, tmp_path, files)
    ingest_drop(drop, lake)
    landed_df = lake.read_raw()[CIC].drop("_ingest_ts")
    assert collect_tuples(landed_df, "b_c", "flow_id", "_dataset", LINE_ID) == [
        (None, None, "cic", "/cic/w.csv:2"),
        ("2", "", "cic", "/cic/y.csv:2"),
    ]
    direct_rows = collect_dicts(to_lake_rows(drop).drop("_ingest_ts"))
    assert len(direct_rows) == 2 and all(
        row in direct_rows for row in collect_dicts(landed_df)
    )


def test_line_numbers_are_preserved_across_file_splits(
    spark, tmp_path, lake, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    lines = [
        b"n,text",
        *(b"" if n % 50 == 0 else b"%d,\x96" % n for n in range(2, 3000)),
    ]
    large_file = tmp_path / "tap [a] (old)+1 100%.csv"
    small_file = tmp_path / "small.csv"
    large_file.write_bytes(b"\r\n".join(lines))
    small_file.write_bytes(b"\xef\xbb\xbftext,n\nhello,7\n")
    files = [
        ListedFile(str(path), "unsw", "unsw-raw")
        for path in (large_file, tmp_path / "no", small_file)
    ]

    drop = read_drop(spark, files)

    large_file_df = drop.lines.filter(drop.lines.file_path == str(large_file))
    assert (
        collect_tuples(large_file_df, "line_no", "line_bytes")
        == list(enumerate(lines, start=1))[1:]
    )
    n_rows = sum(map(bool, lines))
    assert ingest_drop(drop, lake) == IngestTotals(
        sent={"unsw-raw": n_rows}, written={"unsw-raw": n_rows, "cic-raw": 0}
    )
    filtered_df = lake.read_raw()[UNSW].filter("n = '7'").select("text", "_source_file")
    assert collect_tuples(filtered_df) == [
        ("hello", small_file.name),
        ("\ufffd", large_file.name),
    ]


@pytest.fixture(scope="module")
def python_published(sample):
    """Build the expected messages for the sample drop using Python's ``csv`` module."""
    files_query = "SELECT * FROM source_manifest JOIN csv_headers USING (file_path) ORDER BY list_pos"
    lines = run_sql(sample, "SELECT * FROM csv_lines ORDER BY line_no")
    messages = []
    for file in run_sql(sample, files_query):
        (columns,) = csv.reader([file["header_bytes"].decode("utf-8-sig")])
        raw_lines = [
            line["line_bytes"]
            for line in lines
            if line["file_path"] == file["file_path"]
        ]
        parsed = [
            list(csv.reader([raw_line.decode(errors="replace"), "next"]))
            for raw_line in raw_lines
        ]
        valid_rows = [
            fields
            for fields, *sentinel in parsed
            if sentinel and len(fields) == len(columns)
        ]
        messages += [
            {
                "topic": file["topic"],
                "msg_key": f"{file['dataset']}_{position}",
                "payload": {
                    name.strip(): field.strip() for name, field in zip(columns, fields)
                },
                "_dataset": file["dataset"],
                "_source_file": Path(file["file_path"]).name,
            }
            for position, fields in enumerate(valid_rows)
        ]
    return messages


def test_publishes_all_sample_rows(spark, sample, python_published):
    published_df = ingestion.publish_csv_to_topics(spark, sample).drop("_ingest_ts")
    assert_same_rows(collect_dicts(published_df), python_published)


def test_ingests_all_sample_rows(spark, sample):
    expected_query = """
        SELECT topic, _dataset, _source_file,
            coalesce(lake_row['srcip'], lake_row['source_ip']) AS src_ip,
            coalesce(lake_row['dur'], lake_row['flow_duration']) AS duration,
            lake_row['label'] AS label, cardinality(lake_row) AS n_values,
            length(array_to_string(map_values(lake_row), '')) AS n_chars
        FROM published_rows"""
    landed_df = ingestion.ingest_csv_to_lake(spark, sample).drop("_ingest_ts")
    assert_same_rows(
        collect_dicts(landed_df), run_sql(sample, prepend_ctes(expected_query))
    )


def test_replays_sample_in_order(spark, sample, python_published):
    files = list(dict.fromkeys(row["_source_file"] for row in python_published))
    expected = [
        {
            **{name: row[name] for name in ("topic", "_source_file", "msg_key")},
            "n_fields": len(row["payload"]),
            "n_chars": sum(map(len, row["payload"].values())),
            "step_no": files.index(row["_source_file"]),
        }
        for row in python_published
    ]
    assert_same_rows(collect_dicts(streams.stream_replay_csv(spark, sample)), expected)


def test_rate_limited_replay_resumes_without_duplicates(
    spark, tmp_path, lake, monkeypatch
):
    drop = make_csv_drop(spark, tmp_path, FILES)
    original_send, calls = FolderLog.send, []

    def crash_after_second_send(log, df, send_id):
        original_send(log, df, send_id)
        calls.append(send_id)
        if len(calls) == 2:
            raise OSError("power cut")

    monkeypatch.setattr(FolderLog, "send", crash_after_second_send)
    with pytest.raises(Exception, match="power cut"):
        replay_drop(drop, lake.topics, lake, rows_per_step=2)
    for _ in range(2):
        replay_drop(drop, lake.topics, lake, rows_per_step=2)

    assert collect_tuples(lake.topics.read(), FolderLog.send_number(), "msg_key") == [
        (0, b"unsw_0"),
        (0, b"unsw_1"),
        (1, b"unsw_2"),
        (2, b"cic_0"),
    ]
    assert len(calls) == 4
    assert collect_tuples(spark.read.parquet(lake.publish_log.path), "rows_sent") == [
        (0,),
        (1,),
        (3,),
    ]
    assert spark.read.parquet(lake.rejected_lines.path).count() == 3


def test_replay_preserves_order_across_many_steps(spark, tmp_path, lake):
    drop = make_csv_drop(spark, tmp_path, {"/unsw/a.csv": [b"n", *[b"1"] * 33]})
    assert replay_drop(drop, lake.topics, lake, rows_per_step=1) == {"unsw-raw": 33}
    messages = collect_tuples(lake.topics.read(), FolderLog.send_number(), "msg_key")
    assert messages == [(step, b"unsw_%d" % step) for step in range(33)]


def test_ingestion_yields_one_flow_per_line_with_per_row_timestamps(
    spark, sample, lake
):
    n_lines = ingestion.ingest_csv_to_lake(spark, sample, lake.root).count()
    flows = collect_tuples(unified_flows(lake.read_raw(), "_ingest_ts", "held_out"))
    assert len(flows) == n_lines and any(held_out for _, held_out in flows)
    assert all(held_out == (ingest_ts % 5 == 0) for ingest_ts, held_out in flows)
    assert set(collect_tuples(reconcile_sent_landed(spark, lake.root), "status")) == {
        ("complete",)
    }
    assert (
        distinct_payloads(lake.read_raw()[UNSW]).filter("n_copies != n_sends").isEmpty()
    )

    reload_drop(Tables(spark, sample).csv_drop(), lake)
    assert unified_flows(lake.read_raw()).count() == n_lines


@pytest.mark.parametrize(
    ("owner", "step", "failing_call", "logged"),
    [
        (FolderLog, "send", 2, 3),
        (publishing, "record_sent", 2, 3),
        (publishing, "land_topics", 1, 4),
    ],
)
def test_resumed_ingestion_lands_each_line_exactly_once(
    spark, tmp_path, lake, monkeypatch, owner, step, failing_call, logged
):
    drop = make_csv_drop(spark, tmp_path, FILES)
    config = Publishing(files_per_send=2)
    original_step, calls = getattr(owner, step), []

    def fail_once(*args):
        calls.append(args)
        if len(calls) == failing_call:
            raise OSError("power cut")
        return original_step(*args)

    monkeypatch.setattr(owner, step, fail_once)
    with pytest.raises(OSError, match="power cut"):
        ingest_drop(drop, lake, how=config)
    assert (
        sum(n for (n,) in collect_tuples(lake.read_publish_log(), "rows_sent"))
        == logged
    )

    ingest_drop(drop, lake, how=config)
    assert collect_tuples(lake.read_publish_log(), "rows_sent") == [(0,), (1,), (3,)]
    assert [df.count() for df in lake.read_raw().values()] == [3, 1]
    assert spark.read.parquet(lake.rejected_lines.path).count() == 3


def test_republished_lines_are_deduplicated_keeping_earliest_timestamp(
    spark, tmp_path, lake
):
    drop = make_csv_drop(spark, tmp_path, FILES)
    ingest_drop(drop, lake)
    initial_flows = collect_tuples(unified_flows(lake.read_raw()))
    ingest_drop(drop, lake, how=Publishing(name="again"))
    assert lake.read_raw()[UNSW].count() == 6
    assert (
        len(initial_flows) == 4
        and collect_tuples(unified_flows(lake.read_raw())) == initial_flows
    )


def test_simulated_restart_reports_per_file_counts_at_each_stage(spark, tmp_path, lake):
    files = {**FILES, "/unsw/z.csv": [b"n", *[b"1"] * 20_001]}
    tables_dir = write_tables(tmp_path / "tables", **csv_tables(files))
    report_df = ingestion.ingest_resume_after_stop(spark, tables_dir, lake.root).drop(
        "topic"
    )
    rows = {row[:2]: row[2:] for row in collect_tuples(report_df)}

    assert len(rows) == 12 and rows[1, "y.csv"] == rows[3, "gone.csv"] == (
        0,
        0,
        0,
        0,
        None,
        None,
    )
    assert rows[1, "z.csv"][:4] == (20_001, 20_001, 0, 0) and rows[2, "y.csv"][:4] == (
        1,
        1,
        1,
        1,
    )
    assert (
        rows[2, "z.csv"] == rows[3, "z.csv"] == (*[20_001] * 4, *rows[1, "z.csv"][4:])
    )
    publish_log_df = lake.read_publish_log().filter("source_file = 'z.csv'")
    assert collect_tuples(publish_log_df, "rows_sent") == [(1,), (10_000,), (10_000,)]


def test_line_numbering_uses_single_scan_and_no_shuffle(spark, tmp_path, capsys):
    Path(tmp_path, "a.csv").write_text("a,b\n1,2\nshort\n\n3,4\n")
    drop = read_drop(spark, [ListedFile(str(tmp_path / "a.csv"), "unsw", "unsw-raw")])
    payloads_df = to_payloads(number_lines(validate_lines(drop)), drop)
    payloads_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan text") == 1 and not re.search(r"\bExchange", plan)
    assert collect_tuples(payloads_df, "position", "payload") == [
        (0, '{"a":"1","b":"2"}'),
        (1, '{"a":"3","b":"4"}'),
    ]
