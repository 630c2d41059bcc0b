"""Test the CLI end to end, from CSV ingestion to a verified training set."""

from pathlib import Path

import pytest

from flowlake.cli import main
from flowlake.datasets import UNSW
from flowlake.queries.lake import audit_raw_lake
from flowlake.sources.lake import Lake
from tests.comparing import collect_tuples


@pytest.fixture
def manifest(tmp_path):
    (tmp_path / "tap.csv").write_text("dur,sbytes,Label\n1,10,0\n1,10,0\n2,99,1\n")
    (tmp_path / "meter.csv").write_text(
        " Flow Duration, Label\n1000000,BENIGN\nshort\n"
    )
    dataset_by_file = {"tap.csv": "unsw", "meter.csv": "cic", "gone.csv": "cic"}
    entries = [
        f"{tmp_path / name},{dataset},{dataset}-raw"
        for name, dataset in dataset_by_file.items()
    ]
    (tmp_path / "manifest.csv").write_text(
        "\n".join(["file_path,dataset,topic", *entries])
    )
    return str(tmp_path / "manifest.csv")


def test_run_verify_audit_and_query(spark, lake, manifest, tmp_path):
    assert main(["run", lake.root, "--manifest", manifest]) == 0
    assert main(["verify", lake.root]) == 0
    assert main(["audit", lake.root]) == 0
    assert main(["check", lake.root, "--expect", "unsw=3", "cic=1"]) == 0
    assert main(["check", lake.root, "--expect", "unsw=4"]) == 1
    assert collect_tuples(
        audit_raw_lake(spark, lake.root).filter("dataset = 'cic'")
    ) == [("cic", 1, 1, 1, 1, True)]

    for name, input_dir in {
        "from_raw": lake.root,
        "from_stored": lake.unified.path,
    }.items():
        output_path = str(tmp_path / name)
        assert (
            main(["query", input_dir, "class_distribution", "--save", output_path]) == 0
        )
        assert collect_tuples(spark.read.parquet(output_path)) == [
            (0, "Normal", 3),
            (1, "Attack", 1),
        ]

    main(["prepare", lake.root, "--distinct-payloads"])
    assert spark.read.parquet(lake.unified.path).count() == 3


def test_manifest_supplies_column_names_for_headerless_csv(lake, tmp_path):
    Path(tmp_path, "bare.csv").write_text("1,0\n2,1\n")
    manifest = tmp_path / "manifest.csv"
    entry = f'{tmp_path}/bare.csv,unsw,unsw-raw,"dur,Label"'
    manifest.write_text(f"file_path,dataset,topic,header\n{entry}")
    main(["ingest", lake.root, "--manifest", str(manifest)])
    assert collect_tuples(lake.read_raw()[UNSW], "dur", "label") == [
        ("1", "0"),
        ("2", "1"),
    ]


def test_audit_fails_until_published_rows_are_backfilled(lake, manifest):
    main(["publish", lake.root, "--manifest", manifest])
    assert main(["audit", lake.root]) == 1
    main(["backfill", lake.root])
    assert main(["audit", lake.root]) == 0


def test_replay_land_compact_and_reload(spark, lake, manifest, tmp_path):
    compacted_lake = Lake(spark, str(tmp_path / "tidy"))
    main(["replay", lake.root, "--manifest", manifest, "--rows-per-step", "2"])
    main(["land", lake.root])
    assert main(["audit", lake.root]) == 0
    main(["compact", lake.root, "--into", compacted_lake.root])
    assert collect_tuples(compacted_lake.read_raw()[UNSW], "sbytes") == [
        ("10",),
        ("10",),
        ("99",),
    ]

    Path(tmp_path, "tap.csv").write_text("sbytes\n7\n")
    main(["reload", compacted_lake.root, "--manifest", manifest])
    assert collect_tuples(compacted_lake.read_raw()[UNSW], "sbytes") == [("7",)]


def test_single_ingest_yields_holdout_split_and_all_rows_are_scored(
    spark, lake, manifest, tmp_path
):
    Path(tmp_path, "tap.csv").write_text("sbytes,Label\n" + "10,0\n9000,1\n" * 10_000)
    main(["ingest", lake.root, "--manifest", manifest])
    output_path = str(tmp_path / "scores")
    main(
        [
            "query",
            lake.root,
            "train_intrusion_detector",
            "--out",
            lake.root,
            "--save",
            output_path,
        ]
    )
    held_out_df = lake.read_raw()[UNSW].filter("_ingest_ts % 5 = 0")
    assert 0 < held_out_df.count() < 20_000
    assert collect_tuples(
        spark.read.parquet(output_path), "_ingest_ts"
    ) == collect_tuples(held_out_df, "_ingest_ts")

    main(["score", lake.root])
    scores_df = spark.read.parquet(lake.feed("scores_of_intrusion_detector").path)
    assert collect_tuples(scores_df.filter("alert"), "binary_label") == [(1,)] * 10_000


def test_stream_writes_published_rows_to_feed(spark, lake, manifest):
    main(["publish", lake.root, "--manifest", manifest])
    main(["stream", lake.root, "unified_flows"])
    flows_df = spark.read.parquet(lake.feed("unified_flows").path)
    assert collect_tuples(flows_df, "fwd_bytes") == [(0,), (10,), (10,), (99,)]


def test_nonexistent_lake_path_is_rejected_and_not_created(lake):
    with pytest.raises(SystemExit, match="no raw tables"):
        main(["prepare", lake.root])
    assert not Path(lake.root).exists()
