"""Tests for backfill, reload, compaction and upserts, including reruns and failure recovery."""

import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from flowlake.datasets import UNSW
from flowlake.plans.file_checks import check_stored_files
from flowlake.plans.flow_store import FlowStore
from flowlake.plans.maintenance import backfill, compact, copy_raw, reload_drop
from flowlake.queries.cross_checks import prepend_ctes
from flowlake.queries.lake import compact_lake_by_source_file
from flowlake.sources.lake import Lake
from flowlake.sources.tables import Tables
from flowlake.streaming.landing import land_topics
from tests.building import (
    arrow_table,
    cic_row,
    csv_tables,
    deliver,
    inject_move_failure,
    message,
    raw_tables,
    unsw_row,
    write_tables,
)
from tests.comparing import assert_same_rows, collect_dicts, run_sql, collect_tuples


def make_messages_df(spark, *rows):
    return spark.createDataFrame(arrow_table("topic_messages", map(message, rows)))


def test_backfill_adds_each_missing_row_once_and_evolves_schema(
    spark, lake, monkeypatch
):
    copy_raw(raw_tables(spark, [unsw_row(), unsw_row()]), lake)
    new_row = unsw_row(note="new")
    extra_column_row = {**unsw_row(), "VLAN Tag": "7"}
    retained_df = make_messages_df(
        spark, {**unsw_row(), "VLAN Tag": None}, new_row, new_row, extra_column_row
    )
    inject_move_failure(monkeypatch, 2, "/raw/unsw")

    with pytest.raises(OSError):
        backfill(retained_df, lake)
    for _ in range(2):
        backfill(retained_df, lake)

    rows = collect_tuples(lake.read_raw()[UNSW], "note", "vlan_tag")
    assert rows == [(None, None), (None, None), (None, "7"), ("new", None)]


@pytest.fixture
def new_exports(spark, tmp_path):
    files = {
        "/unsw/again.csv": [b"note", b"new", b"new"],
        "/unsw/emptied.csv": [b"note"],
        "/unsw/missing.csv": None,
        "/cic/other.csv": [b"note", b"new"],
    }
    return Tables(
        spark, write_tables(tmp_path / "tables", **csv_tables(files))
    ).csv_drop()


@pytest.mark.parametrize(
    ("by_source_file", "failing_move"), [(True, 2), (True, 4), (True, 5), (False, 4)]
)
def test_reload_replaces_whole_files_only(
    spark, lake, new_exports, monkeypatch, by_source_file, failing_move
):
    source_files = ["again.csv", "emptied.csv", "missing.csv", "other.csv", "other.csv"]
    existing_raw = raw_tables(
        spark, [unsw_row(note="old", _source_file=name) for name in source_files]
    )
    copy_raw(existing_raw, lake, by_source_file=by_source_file)
    inject_move_failure(monkeypatch, failing_move, "/unsw/")

    with pytest.raises(OSError):
        reload_drop(new_exports, lake)
    rows_after_failure = set(
        collect_tuples(lake.read_raw()[UNSW], "_source_file", "note")
    )
    assert len(rows_after_failure) == len(dict(rows_after_failure))
    reload_drop(new_exports, lake)

    assert collect_tuples(lake.read_raw()[UNSW], "_source_file", "note") == [
        ("again.csv", "new"),
        ("again.csv", "new"),
        ("missing.csv", "old"),
        ("other.csv", "old"),
        ("other.csv", "old"),
    ]


def test_landing_and_reload_can_alternate_without_compaction(
    spark, tmp_path, new_exports
):
    lake = Lake(spark, str(tmp_path / "a lake [100%]"))
    land_topics(deliver(lake.topics, message(unsw_row(note="apart"))), lake)
    unaffected_files = set(lake.read_raw()[UNSW].inputFiles())
    for run_id in ("1", "2"):
        mixed_rows = [
            unsw_row(note=run_id, _source_file=name)
            for name in ["again.csv", "k.csv"] * 20
        ]
        land_topics(deliver(lake.topics, *map(message, mixed_rows)), lake)
        reload_drop(new_exports, lake)

    raw_df = lake.read_raw()[UNSW]
    assert unaffected_files < set(raw_df.inputFiles())
    assert collect_tuples(raw_df.groupBy("_source_file", "note").count()) == [
        ("again.csv", "new", 2),
        ("k.csv", "1", 20),
        ("k.csv", "2", 20),
        ("u.csv", "apart", 1),
    ]


@pytest.mark.parametrize("copies", [3, 30])
def test_compaction_limits_small_files_and_preserves_source_names(
    spark, tmp_path, lake, many_partitions, copies
):
    edge_case_names = ["", "007", "a=b/c", "..", "süd [1]*", "A", "a", "%41"]
    rows = [unsw_row(note=str(n % 1000)) for n in range(1000 * copies)]
    rows += [unsw_row(_source_file=name) for name in edge_case_names]
    raw = raw_tables(spark, rows)

    compact(raw, lake, rows_per_file=300)

    assert collect_tuples(lake.read_raw()[UNSW]) == collect_tuples(raw[UNSW].distinct())
    partition_dirs = [
        Path(lake.raw(UNSW).path, name) for name in lake.raw(UNSW).names()
    ]
    assert len(partition_dirs) == len(edge_case_names) + 1
    for partition_dir in partition_dirs:
        row_counts = [
            pq.read_metadata(file).num_rows for file in partition_dir.glob("*.parquet")
        ]
        assert max(row_counts) <= 300 and len(row_counts) <= 2 * math.ceil(
            sum(row_counts) / 300
        )
    recompacted_lake = Lake(spark, str(tmp_path / "again"))
    compact(lake.read_raw(), recompacted_lake)
    assert collect_tuples(recompacted_lake.read_raw()[UNSW]) == collect_tuples(
        lake.read_raw()[UNSW]
    )


def test_compaction_never_overwrites_a_lake(spark, lake):
    copy_raw(raw_tables(spark, [unsw_row()], [cic_row()]), lake)
    with pytest.raises(Exception, match="already exists"):
        compact(lake.read_raw(), lake)
    assert lake.read_raw()[UNSW].count() == 1


def test_sample_lake_compaction_matches_reference_sql(spark, sample):
    statement = """
        SELECT dataset, _source_file, count(*) AS rows_before, count(DISTINCT cells) AS rows_after,
            min(_ingest_ts) AS first_ingest_ts, max(_ingest_ts) AS last_ingest_ts, 1 AS n_files
        FROM raw_rows GROUP BY dataset, _source_file"""
    report_df = compact_lake_by_source_file(spark, sample)
    assert_same_rows(collect_dicts(report_df), run_sql(sample, prepend_ctes(statement)))


def test_upsert_is_idempotent_and_atomic(spark, lake, monkeypatch):
    def make_flow(duration, ingest_ts):
        return unsw_row(dur=str(duration), _ingest_ts=ingest_ts)

    def read_stored_rows():
        columns = ["flow_duration", "first_ingest_ts", "last_ingest_ts", "outcome"]
        return collect_tuples(store.read(), *columns)

    store = FlowStore(lake / "flows")
    store.load(
        raw_tables(
            spark,
            [make_flow(1, 10), make_flow(1, 30), make_flow(2, 10), make_flow(3, 10)],
        )
    )
    initial_rows = read_stored_rows()
    extra_column_row = {**make_flow(2, 5), "VLAN Tag": "7"}
    updates_df = make_messages_df(
        spark,
        make_flow(1, 20),
        extra_column_row,
        make_flow(3, None),
        make_flow(4, None),
        make_flow(5, 1),
    )

    inject_move_failure(monkeypatch, 1, "/flows/")
    with pytest.raises(OSError):
        store.upsert(updates_df)
    assert read_stored_rows() == initial_rows

    for _ in range(2):
        store.upsert(updates_df)
        assert read_stored_rows() == [
            (1, 10, 30, "unchanged"),
            (2, 5, 10, "updated"),
            (3, 10, 10, "unchanged"),
            (4, None, None, "inserted"),
            (5, 1, 1, "inserted"),
        ]


def test_validates_stored_files_against_expected_row_counts(spark, lake, caplog):
    copy_raw(raw_tables(spark, [unsw_row()] * 99), lake)
    table_dir = Path(lake.raw(UNSW).path)
    valid_bytes = next(table_dir.rglob("*.parquet")).read_bytes()
    # Simulate corrupt uploads. The last file has a valid footer but corrupt data pages.
    corrupt_files = {
        "_hidden/empty.parquet": b"",
        "cut.parquet": valid_bytes[:-9],
        "notes.txt": b"",
    }
    corrupt_files["pages.parquet"] = valid_bytes[:4] + bytes(200) + valid_bytes[204:]
    (table_dir / "_hidden").mkdir()
    for name, content in corrupt_files.items():
        (table_dir / name).write_bytes(content)
    paths_before = sorted(Path(lake.root).rglob("*"))

    report_df = check_stored_files(lake, {"unsw": 100, "cic": 1})

    n_files = len(list(table_dir.rglob("*.parquet")))
    assert collect_tuples(report_df) == [
        ("cic", 0, 0, 0, 1, False),
        ("unsw", n_files, 3, 99, 100, True),
    ]
    assert all(
        (name in caplog.text) == name.endswith(".parquet") for name in corrupt_files
    )
    assert sorted(Path(lake.root).rglob("*")) == paths_before
