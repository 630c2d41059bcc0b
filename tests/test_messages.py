"""Tests for message decoding and batching. The malformed values are synthetic."""

import json
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from flowlake.functions.json_objects import read_members
from flowlake.operators import messages
from flowlake.operators.batches import check_batches, assign_batches
from tests.building import arrow_table, message
from tests.comparing import evaluate, collect_dicts, collect_tuples

DECODE_ERROR_CASES = {
    None: "empty",
    b"": "empty",
    b'{"a": "\x96"}': "bad_utf8",
    b'{"a": "\xed\xa0\x80"}': "bad_utf8",
    b" ": "bad_json",
    b'{"a": 1': "bad_json",
    b'{"a": 1} x': "bad_json",
    b"{}{}": "bad_json",
    b'{"a": 1,}': "bad_json",
    b"{'a': 1}": "bad_json",
    b'{"a": NaN}': "bad_json",
    b'{"a": 01}': "bad_json",
    b'{"a": "\t"}': "bad_json",
    b'{"a": "\\x"}': "bad_json",
    b"\xef\xbb\xbf{}": "bad_json",
    b"[" * 200_000: "bad_json",
    b'{"a": ' + b"[" * 20_000 + b"1,]" + b"]" * 19_999 + b"}": "bad_json",
    b'{"a":' * 20_000 + b"{1:2}" + b"}" * 20_000: "bad_json",
    b'{"a":' * 20_000 + b"0" + b"}" * 20_001: "bad_json",
    b'{"a": [' * 20_000 + b'{ }, [ ], "]", null' + b" ] }" * 20_000: None,
    b"[" * 20_000 + b"]" * 20_000: "not_object",
    b"[{}]": "not_object",
    b"null": "not_object",
    b'"{}"': "not_object",
    b"12": "not_object",
    b" \r\n{}\t": None,
    b'{"a": ' + b"9" * 5000 + b"}": None,
}


def make_log_df(spark, *rows):
    return spark.createDataFrame(arrow_table("topic_messages", rows))


def test_accepts_only_a_single_strict_json_object(spark):
    errors = evaluate(
        spark, lambda value: read_members(value)["fault"], DECODE_ERROR_CASES, "binary"
    )
    assert errors == list(DECODE_ERROR_CASES.values())


def test_decode_preserves_value_text_and_keeps_last_duplicate_key(spark):
    value = (
        b' {"n":1.50, "e": 1E3, "t" : true, "o": {"k": [1,  "}"]}, "z": null, "s": "",'
        b' "d": "1", "\\u0064": "2", "u": "\\ud83d\\ude00\\ud800", "_ingest_ts": "12"} '
    )
    (row,) = collect_dicts(messages.decode(make_log_df(spark, message(value))))
    assert row["payload"] == {
        "n": "1.50",
        "e": "1E3",
        "t": "true",
        "o": '{"k": [1,  "}"]}',
        "z": None,
        "s": "",
        "d": "2",
        "u": "\U0001f600\ufffd",
    }
    assert (row["_dataset"], row["_source_file"], row["_ingest_ts"]) == (None, None, 12)


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(st.dictionaries(st.text(), st.none() | st.text()), min_size=1),
    st.booleans(),
)
def test_json_round_trip(spark, payloads, ensure_ascii):
    values = [
        json.dumps(payload, ensure_ascii=ensure_ascii).encode() for payload in payloads
    ]
    results = evaluate(
        spark, lambda value: read_members(value)["result"], values, "binary"
    )
    assert [
        dict(zip(result["names"], result["values"])) for result in results
    ] == payloads


def test_handles_column_name_collisions_and_invalid_ingest_timestamps(
    spark, either_ansi_mode
):
    log_df = make_log_df(
        spark,
        message(b'{"A b": "1", "a/B": "2", "_INGEST TS": 5}'),
        message(b'{"A b": "1", "a/B": "2", "A b": "3", "_ingest_ts": 1.5}'),
        message(b'{"a_b": "1", "A B": null, "_ingest_ts": 99999999999999999999}'),
    )
    result_df = messages.to_lake_rows(log_df, ["a_b", "_ingest_ts"])
    assert collect_tuples(result_df) == [(None, None), ("2", 5), ("3", None)]


def test_batches_follow_arrival_order_across_partitions_and_skip_invalid_messages(
    spark, many_partitions
):
    rng = random.Random(1)
    rows = [
        message(value, at=rng.choice([0, 0, 1, n]), partition=n % 3)
        for n, value in enumerate(rng.choices([b"{}", b"{}", b"x"], k=400))
    ]
    valid_rows = [row for row in rows if row["msg_value"] == b"{}"]
    valid_rows.sort(
        key=lambda row: (row["msg_time"], row["msg_partition"], row["msg_offset"])
    )
    batches_df = assign_batches(make_log_df(spark, *rows), batch_size=7)
    assert collect_tuples(
        batches_df, "batch_no", "row_in_batch", "msg_offset", "file_name"
    ) == [
        (n // 7, n % 7, row["msg_offset"], f"part_{n // 7:05d}.parquet")
        for n, row in enumerate(valid_rows)
    ]


def test_batch_check_allows_up_to_50_percent_nulls(spark):
    payloads = (
        [{"a": "1"}, {"a": ""}, {"a": None}, {}] + [{"b": "1"}, {}, {}, {}] + [{}]
    )
    checks_df = check_batches(make_log_df(spark, *map(message, payloads)), [4])
    assert collect_tuples(checks_df.drop("topic", "batch_size")) == [
        (0, 4, 1, 50.0, 75.0, True),
        (1, 4, 1, 75.0, 75.0, False),
        (2, 1, 0, 0.0, 0.0, True),
    ]


def test_counts_fields_with_arbitrary_names(spark):
    names = ["", "%2C", "a,b", "n" * 60_000]
    log_df = make_log_df(spark, message(dict.fromkeys(names, "1")))
    fields = collect_tuples(
        messages.field_counts(messages.with_payload_schema(log_df)), "field"
    )
    assert fields == list(zip(names)) and collect_tuples(
        check_batches(log_df, [4]), "n_cols"
    ) == [(4,)]
