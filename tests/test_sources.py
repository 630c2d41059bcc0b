"""Tests for scratch storage, lake readers, keyed tables and message logs."""

import pickle
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from flowlake.datasets import CIC, LINE_ID, TOPICS
from flowlake.operators.frames import create_small_df
from flowlake.session import with_isolated_session
from flowlake.sources.keyed_table import KeyedTable
from flowlake.sources.lake import overwrite
from flowlake.sources.load_table import LoadTable
from flowlake.sources.location import Location
from flowlake.sources.message_log import (
    MESSAGE_SCHEMA,
    KafkaLog,
    from_kafka_records,
    to_kafka_records,
)
from flowlake.sources.scratch import materialize, work_folder
from flowlake.streaming.landing import land_topics
from tests.comparing import collect_tuples

KAFKA_RECORD_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
    "headers array<struct<key: string, value: binary>>"
)


def test_scratch_tables_are_written_to_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(checkpoint_dir in file for file in files)
    assert work_folder(spark, "test").startswith(checkpoint_dir)


def test_work_folder_raises_on_cluster_without_checkpoint_dir():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_folder(SimpleNamespace(conf={}, sparkContext=fake_context), "test")


def test_isolated_session_applies_config_precedence_without_modifying_parent(
    spark, configure
):
    set_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    configure({set_key: "5"})
    isolated_df = with_isolated_session(
        spark.range(2), defaults={set_key: "3", unset_key: "3"}, overrides={}
    )
    assert [isolated_df.sparkSession.conf.get(key) for key in (set_key, unset_key)] == [
        "5",
        "3",
    ]
    isolated_df = with_isolated_session(
        spark.range(2), defaults={}, overrides={set_key: "3"}
    )
    assert (
        isolated_df.sparkSession.conf.get(set_key) == "3" and isolated_df.count() == 2
    )
    assert (spark.conf.get(set_key), spark.conf.get(unset_key, None)) == ("5", None)


def test_session_with_application_level_config_can_be_isolated(spark, tmp_path):
    checkpoint_key = "spark.checkpoint.dir"
    partitions_key = "spark.sql.shuffle.partitions"
    parent_session = spark.newSession()
    for key, value in {checkpoint_key: str(tmp_path), partitions_key: "5"}.items():
        # Mimic how ``getOrCreate`` applies its config to an existing session.
        parent_session._jsparkSession.sessionState().conf().setConfString(key, value)
    isolated_df = with_isolated_session(
        parent_session.range(2), defaults={}, overrides={}
    )
    assert (
        isolated_df.sparkSession.conf.get(partitions_key) == "5"
        and isolated_df.count() == 2
    )


def test_overwrite_preserves_table_on_failure_and_backs_it_up_on_success(spark, lake):
    overwrite(lake.unified, spark.range(1))
    with pytest.raises(Exception, match="bad row"):
        overwrite(
            lake.unified,
            spark.range(2).filter("assert_true(id = 0, 'bad row') IS NULL"),
        )
    assert spark.read.parquet(lake.unified.path).count() == 1

    assert overwrite(lake.unified, spark.range(3)).count() == 3
    (backup_dir,) = Path(lake.root, "_replaced").iterdir()
    assert spark.read.parquet(str(backup_dir)).count() == 1


def test_multi_file_append_is_idempotent_and_commits_with_one_rename(
    spark, lake, monkeypatch
):
    table = LoadTable(lake.raw(CIC), rows_per_file=1)
    original_move = Location.move_to
    moves = []
    table.append_once("first", [spark.range(1)])
    monkeypatch.setattr(
        Location, "move_to", lambda *args: moves.append(original_move(*args))
    )
    for _ in range(2):
        table.append_once("load", [spark.range(1, 250)])
    assert len(moves) == 1 and len(table.folder.names()) == 2
    assert collect_tuples(spark.read.parquet(table.folder.path), "id") == [
        (n,) for n in range(250)
    ]


def test_load_table_resolves_schema_without_reading_data_files(spark, lake):
    table = LoadTable(lake.raw(CIC))
    spark.sql("SELECT 'x' AS from_elsewhere").write.parquet(table.folder.path)
    table.append_once(
        "load", [spark.sql("SELECT 'y' AS a"), spark.sql("SELECT 1L AS b")]
    )
    for file in Path(table.folder.path).rglob("*.parquet"):
        file.write_bytes(b"made unreadable for the test")
    assert table.read().dtypes == [
        ("from_elsewhere", "string"),
        ("a", "string"),
        ("b", "bigint"),
    ]


def test_read_raw_normalizes_column_names_and_merges_schemas(lake):
    raw_dir = Path(lake.raw(CIC).path)
    raw_dir.mkdir(parents=True)
    pq.write_table(
        pa.table({" Flow Duration": ["1"], "Label": ["x"]}), raw_dir / "a.parquet"
    )
    pq.write_table(
        pa.table({"flow_duration": ["2"], "Fwd Packets/s": ["3"]}),
        raw_dir / "b.parquet",
    )
    rows = collect_tuples(
        lake.read_raw()[CIC], "flow_duration", "label", "fwd_packets_s"
    )
    assert rows == [("1", "x", None), ("2", None, "3")]


def test_list_files_returns_paths_and_sizes(lake):
    for name, size in {"raw/cic/a b.parquet": 3, "models/m": 5}.items():
        Path(lake.root, name).parent.mkdir(parents=True)
        Path(lake.root, name).write_bytes(bytes(size))
    assert collect_tuples(lake.list_files()) == [
        ("/models/m", 5, 1),
        ("/raw/cic/a b.parquet", 3, 1),
    ]


def test_keyed_table_upserts_once_per_version_and_compacts_changes(spark, lake):
    schema, expected = "key int, version int", {}
    table = KeyedTable(lake / "table", ["key"], schema, max_changes=2)
    assert table.read().isEmpty()
    for version, keys in enumerate([[1, 2], [2, 3], [2], [], [1, 4]]):
        table.upsert(
            create_small_df(spark, [(key, version) for key in keys], schema), version
        )
        table.upsert(create_small_df(spark, [(9, -1)], schema), version)
        expected.update(dict.fromkeys(keys, version))
        assert dict(collect_tuples(table.read())) == expected
    assert {Path(file).parent.name[-9:] for file in table.read().inputFiles()} == {
        "0003-full",
        "4-changes",
    }


def test_keyed_table_directory_listing_stays_bounded(spark, lake):
    table = KeyedTable(lake / "table", ["id"], "id bigint", max_changes=1)
    for version in range(10):
        table.upsert(spark.range(version, version + 1), version)
        assert len(table.folder.names()) <= 5
    assert table.read().count() == 10


def test_folder_log_assigns_unique_increasing_offsets_and_skips_duplicate_sends(
    spark, lake
):
    messages_df = spark.range(50).selectExpr(
        "'t' AS topic", "X'00' AS msg_key", "X'01' AS msg_value"
    )
    for send_id in ("b", "a", "b"):
        lake.topics.send(messages_df, send_id)
    stored = collect_tuples(
        lake.topics.read(), "msg_offset", "msg_partition", "msg_time"
    )
    assert len({row[:2] for row in stored}) == len(stored) == 100
    assert [row[2] for row in stored] == sorted(row[2] for row in stored)


def test_kafka_options_use_earliest_offsets_and_acks_all(spark):
    log = KafkaLog(spark, "broker.invalid:9092", {"kafka.linger.ms": "50"})
    source_options = log.source_options(TOPICS)
    sink_options = log.sink_options()
    assert (source_options["subscribe"], source_options["startingOffsets"]) == (
        "unsw-raw,cic-raw",
        "earliest",
    )
    assert (sink_options["kafka.acks"], sink_options["kafka.linger.ms"]) == (
        "all",
        "50",
    )


def test_kafka_record_conversion_round_trips(spark):
    records_df = create_small_df(
        spark, [(b"k", b"v", "t", 1, 2, datetime(2024, 1, 1), [])], KAFKA_RECORD_SCHEMA
    )
    messages_df = from_kafka_records(records_df)
    assert messages_df.dtypes == create_small_df(spark, [], MESSAGE_SCHEMA).dtypes
    assert collect_tuples(to_kafka_records(messages_df), "topic", "key", "value") == [
        ("t", b"k", b"v")
    ]


@pytest.fixture
def kafka(spark, tmp_path):
    """Return a KafkaLog whose fake connector writes one file per record and reads in key order."""

    def read_records(topics):
        stored = (
            pickle.loads(file.read_bytes())
            for file in sorted(tmp_path.glob("*.record"))
        )
        return [
            (key, value, topic, 0, offset, datetime.now(), headers)
            for offset, (topic, key, value, headers) in enumerate(stored)
            if topic in topics.split(",")
        ]

    class Writer(DataSourceWriter):
        def write(self, rows):
            for row in rows:
                Path(tmp_path, f"{row.key.decode()}.record").write_bytes(
                    pickle.dumps(tuple(row))
                )
            return WriterCommitMessage()

    class Reader(DataSourceReader):
        def __init__(self, topics):
            self.topics = topics

        def read(self, partition):
            yield from read_records(self.topics)

    class StreamReader(SimpleDataSourceStreamReader):
        def __init__(self, topics):
            self.topics = topics

        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            end = {"next": len(read_records(self.topics))}
            return self.readBetweenOffsets(start, end), end

        def readBetweenOffsets(self, start, end):
            return iter(read_records(self.topics)[start["next"] : end["next"]])

    class FakeKafkaSource(DataSource):
        def schema(self):
            return KAFKA_RECORD_SCHEMA

        def reader(self, schema):
            return Reader(self.options["subscribe"])

        def simpleStreamReader(self, schema):
            return StreamReader(self.options["subscribe"])

        def writer(self, schema, overwrite):
            return Writer()

    spark.dataSource.register(FakeKafkaSource)
    return KafkaLog(spark, "broker.invalid:9092", connector=FakeKafkaSource.name())


def send(log, *rows):
    schema = "topic string, msg_key binary, msg_value binary, msg_line_id string"
    log.send(create_small_df(log.spark, rows, schema), "unused")


def test_kafka_log_sends_and_reads_through_fake_connector(kafka):
    rows = [("wanted", b"k1", b"{}", "a.csv:2"), ("other", b"k2", b"[]", None)]
    send(kafka, *rows)
    messages_df = kafka.read(["wanted"])
    assert (
        collect_tuples(messages_df, "topic", "msg_key", "msg_value", "msg_line_id")
        == rows[:1]
    )


def test_kafka_stream_lands_and_resumes_from_checkpoint(kafka, lake):
    for number in ("1", "2"):
        send(
            kafka,
            ("cic-raw", number.encode(), b'{"a": %s}' % number.encode(), f"f:{number}"),
        )
        assert land_topics(kafka, lake) == {"unsw-raw": 0, "cic-raw": 1}
    assert collect_tuples(lake.read_raw()[CIC], "a", LINE_ID) == [
        ("1", "f:1"),
        ("2", "f:2"),
    ]
