"""Tests for training set preparation and its reports."""

import math
from collections import Counter
from operator import itemgetter

import pytest
from pyspark.ml.linalg import Vectors

from flowlake.datasets import CIC, FEATURES, UNSW
from flowlake.plans.preparation import (
    TRAINING_LABELS,
    describe_training_set,
    prepare,
    preview_training_set,
)
from flowlake.queries import preparation
from flowlake.queries.cross_checks import load_statements
from tests.building import cic_row, csv_tables, raw_tables, unsw_row, write_tables
from tests.comparing import collect_dicts, run_sql, collect_tuples


def is_within_sampling_tolerance(n_saved, n_attacks):
    return abs(n_saved - 1.5 * n_attacks) <= 3 + 5 * math.sqrt(1.5 * n_attacks)


@pytest.fixture(scope="module")
def flows(sample):
    return run_sql(sample, load_statements()["unify_flows"])


def test_training_set_and_reports_use_the_same_random_sample(
    spark, sample, lake, flows
):
    rows = collect_dicts(preparation.prepare_training_set(spark, sample, lake.root))

    get_labels = itemgetter(*TRAINING_LABELS)
    expected = Counter((*map(flow.get, FEATURES), *get_labels(flow)) for flow in flows)
    assert {
        (*row["features"], *get_labels(row)): row["n_flows"] for row in rows
    } == expected
    counts_before, counts_after = Counter(), Counter()
    for row in rows:
        assert row["binary_label"] == 1 or row["n_saved"] == row["n_flows"]
        counts_before[row["binary_label"]] += row["n_flows"]
        counts_after[row["binary_label"]] += row["n_saved"]
    assert is_within_sampling_tolerance(counts_after[1], counts_before[1])

    def read_report(name):
        return collect_tuples(spark.read.parquet(lake.report(name).path))

    class_balance = [
        (0, "Normal", counts_before[0], counts_after[0]),
        (1, "Attack", counts_before[1], counts_after[1]),
    ]
    assert read_report("class_balance") == class_balance
    assert (
        collect_tuples(preparation.class_distribution_balanced(spark, sample))
        == class_balance
    )
    assert read_report("stage_rows") == collect_tuples(
        preparation.stage_row_counts(spark, sample)
    )
    assert read_report("source_shares") == collect_tuples(
        preparation.dataset_composition(spark, sample)
    )
    assert len(read_report("correlation")) == 81
    expected_counts = (counts_after[0], 0, counts_after[0] + counts_after[1])
    assert read_report("training_set") == collect_tuples(
        preparation.verify_training_set(spark, sample)
    )
    assert read_report("training_set") == [
        (1, "features", "vector", *expected_counts),
        (2, "binary_label", "int", *expected_counts),
        (3, "source_dataset", "string", *expected_counts),
        (4, "attack_family", "string", *expected_counts),
    ]
    assert len(preview_training_set(lake.training_set)) == 5


def test_oversampling_writes_the_reported_row_count(spark, sample, lake, flows):
    rows = collect_dicts(preparation.oversample_attacks(spark, sample, lake.root))
    attack_copies = [row["copies"] for row in rows if row["binary_label"]]
    assert len(rows) == len(flows)
    assert is_within_sampling_tolerance(sum(attack_copies), len(attack_copies))
    rebalanced_df = spark.read.parquet((lake / "rebalanced").path)
    assert rebalanced_df.count() == sum(attack_copies) + len(rows) - len(attack_copies)


def test_prepare_rerun_overwrites_snapshots_and_training_set(spark, lake):
    prepare(raw_tables(spark, [unsw_row(note="old")], [cic_row()]), lake)
    prepared = prepare(raw_tables(spark, [unsw_row(note="new")]), lake)

    snapshot_df = spark.read.parquet(lake.snapshot(UNSW).path)
    assert collect_tuples(snapshot_df, "note", "fwd_bytes") == [("new", 100.0)]
    assert "total_bytes" not in snapshot_df.columns
    assert spark.read.parquet(lake.snapshot(CIC).path).isEmpty()
    (saved_row,) = prepared.training_set.collect()
    assert saved_row == (
        Vectors.dense(2, 100, 300, 4, 6, 400, 5, 200, 1.5),
        0,
        "UNSW",
        "Normal",
    )


def test_counts_invalid_feature_vectors(spark, lake):
    vectors = [
        Vectors.sparse(9, {}),
        None,
        Vectors.dense(1),
        Vectors.dense([math.nan] * 9),
    ]
    df = spark.createDataFrame(
        [(vector, 0) for vector in vectors], ["features", "binary_label"]
    )
    df.write.parquet(lake.training_set.path)
    assert describe_training_set(lake.training_set).first().n_bad_vectors == 3


def test_duplicate_csv_lines_remain_separate_flows_end_to_end(spark, tmp_path):
    lines = [b"sbytes,Label", b"5,0", b"5,0", *[b"7,1"] * 400]
    files = {"/unsw/a/x.csv": lines, "/unsw/b/x.csv": lines[:2], "/cic/gone.csv": None}
    input_dir = write_tables(tmp_path, **csv_tables(files))
    normal_summary, attack_summary = collect_tuples(
        preparation.csv_to_training_set(spark, input_dir)
    )
    assert normal_summary == ("UNSW", 0, "Normal", 3, 15.0, 3)
    assert attack_summary[:5] == ("UNSW", 1, "Normal", 400, 2800.0)
    assert is_within_sampling_tolerance(attack_summary[5], 400)
