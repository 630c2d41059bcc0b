"""Test cleaning, deduplication and rebalancing on small synthetic tables."""

import math

import pytest

from flowlake.datasets import FEATURES, UNSW
from flowlake.operators.cleaning import clean_flows, unified_flows
from flowlake.operators.composition import source_shares
from flowlake.operators.correlation import correlation_matrix
from flowlake.operators.duplicates import FLOW_KEY, distinct_payloads
from flowlake.operators.sampling import (
    rebalance,
    sample_rebalanced,
    with_oversample_counts,
)
from tests.building import cic_row, raw_tables, unsw_row
from tests.comparing import collect_dicts, collect_tuples


def test_derives_features_from_raw_columns(spark, either_ansi_mode):
    raw = raw_tables(
        spark,
        [unsw_row(), unsw_row(dur="-1"), unsw_row(dur="Inf", spkts="n/a")],
        [cic_row()],
    )
    assert collect_tuples(unified_flows(raw, *FEATURES)) == [
        (-1, 100, 300, 4, 6, 400, 0, 0, 1.5),
        (0, 100, 300, 0, 6, 400, 0, 0, 0),
        (2, 100, 300, 4, 6, 400, 5, 200, 1.5),
        (2.5, 10, 30, 1, 1, 40, 0.8, 16, 1),
    ]


def test_normalizes_numeric_labels(spark):
    cases = [
        ("0", None, 0, "Normal"),
        (" 0.0 ", " ", 0, "Normal"),
        ("-0", " Worms ", 0, "Worms"),
        ("1", "\tDoS", 1, "\tDoS"),
        ("0.5", "", 1, "Normal"),
        ("x", "", 1, "Normal"),
        (None, "", 1, "Normal"),
    ]
    rows = [
        unsw_row(label=case[0], attack_cat=case[1], _ingest_ts=n)
        for n, case in enumerate(cases)
    ]
    flows_df = unified_flows(
        raw_tables(spark, rows), "_ingest_ts", "binary_label", "attack_family"
    )
    assert [row[1:] for row in collect_tuples(flows_df)] == [case[2:] for case in cases]


def test_normalizes_text_labels(spark):
    cases = [
        (" Benign ", 0, "Normal"),
        ("BENIGN\t", 1, "BENIGN\t"),
        (" DoS Hulk", 1, "DoS Hulk"),
        ("  ", 1, ""),
        (None, 1, None),
    ]
    raw = raw_tables(
        spark,
        [],
        [cic_row(label=case[0], _ingest_ts=n) for n, case in enumerate(cases)],
    )
    flows_df = unified_flows(raw, "_ingest_ts", "binary_label", "attack_family")
    assert [row[1:] for row in collect_tuples(flows_df)] == [case[1:] for case in cases]


def test_deduplicates_only_identical_raw_rows(spark):
    raw = raw_tables(
        spark,
        [
            unsw_row(),
            unsw_row(),
            unsw_row(dur="2.0"),
            unsw_row(note=""),
            unsw_row(_ingest_ts=9),
        ],
    )
    assert unified_flows(raw, "flow_duration").count() == 4
    assert clean_flows(raw[UNSW], UNSW).count() == 4


def test_missing_columns_are_treated_as_null(spark):
    raw_df = raw_tables(spark, [unsw_row(label="1")])[UNSW].drop(
        "attack_cat", "sbytes", "stime"
    )
    flows_df = unified_flows({UNSW: raw_df}, "fwd_bytes", "attack_family", "start")
    assert collect_tuples(flows_df) == [(0.0, "Normal", None)]


def test_payload_deduplication_keeps_earliest_row_intact(spark):
    late = unsw_row(_ingest_ts=9, _source_file="a")
    early = unsw_row(_ingest_ts=5, _source_file="b")
    tied = unsw_row(_ingest_ts=5, _source_file="c")
    raw_df = raw_tables(spark, [late, late, tied, early])[UNSW]
    assert collect_dicts(distinct_payloads(raw_df)) == [
        {**dict.fromkeys(raw_df.columns), **early, "n_copies": 4, "n_sends": 3}
    ]


def test_source_shares_round_half_up_to_one_decimal(spark):
    raw = raw_tables(spark, [unsw_row(note=str(n)) for n in range(1999)], [cic_row()])
    shares_df = source_shares(unified_flows(raw, "source_dataset"))
    assert collect_tuples(shares_df) == [("CICIDS", 1, 0.1), ("UNSW", 1999, 100.0)]


def test_correlation_is_numerically_stable_and_null_for_constant_columns(
    spark, either_ansi_mode
):
    rows = [
        unsw_row(sbytes=str(10**10 + n), dpkts=str(-n), label=str(n % 2))
        for n in range(50)
    ]
    matrix_df = correlation_matrix(
        unified_flows(raw_tables(spark, rows)), plain=1, weighted=1.5
    )
    cells = {row[:2]: row[2:] for row in collect_tuples(matrix_df)}
    assert cells["fwd_bytes", "bwd_pkts"] == pytest.approx((-1, -1))
    assert cells["fwd_bytes", "fwd_bytes"] == (1, 1)
    assert (
        cells["fwd_bytes", "fwd_pkts"] == cells["fwd_pkts", "fwd_pkts"] == (None, None)
    )
    assert len(cells) == 81 and all(cells[a, b] == cells[b, a] for a, b in cells)


@pytest.fixture(scope="module")
def mostly_attacks(spark):
    rows = [unsw_row(label="1" if n % 5 else "0", _ingest_ts=n) for n in range(10_000)]
    return raw_tables(spark, rows)[UNSW]


def flows_with_key(raw_df):
    return unified_flows({UNSW: raw_df}, "_ingest_ts", "binary_label", FLOW_KEY)


def test_attacks_are_poisson_oversampled_even_as_majority_class(mostly_attacks):
    counts_df = (
        with_oversample_counts(flows_with_key(mostly_attacks))
        .groupBy("binary_label", "copies")
        .count()
    )
    counts = {row[:2]: row[2] for row in collect_tuples(counts_df)}
    assert counts[0, 1] == 2000
    for copies in range(4):
        expected = 8000 * math.exp(-1.5) * 1.5**copies / math.factorial(copies)
        assert abs(counts[1, copies] - expected) < 4 * math.sqrt(expected)


def test_oversampling_depends_on_seed_not_partitioning_or_column_order(mostly_attacks):
    def collect_copy_counts(raw_df, seed):
        return collect_tuples(
            with_oversample_counts(flows_with_key(raw_df), seed=seed),
            "_ingest_ts",
            "copies",
        )

    reordered_df = mostly_attacks.repartition(5).select(mostly_attacks.columns[::-1])
    assert (
        collect_copy_counts(mostly_attacks, 1)
        == collect_copy_counts(reordered_df, 1)
        != collect_copy_counts(mostly_attacks, 2)
    )


def test_rebalance_replicates_each_flow_by_its_oversample_count(mostly_attacks):
    flows_df = flows_with_key(mostly_attacks)
    copy_counts = collect_tuples(
        with_oversample_counts(flows_df), "_ingest_ts", "copies"
    )
    expected = [
        (ingest_ts, copy_no)
        for ingest_ts, copies in copy_counts
        for copy_no in range(copies)
    ]
    assert collect_tuples(rebalance(flows_df), "_ingest_ts", "copy_no") == expected


def test_sampling_preserves_rebalanced_class_proportions(mostly_attacks):
    sample = collect_tuples(
        sample_rebalanced(rebalance(flows_with_key(mostly_attacks)), 3500),
        "binary_label",
    )
    assert len(sample) == 3500
    assert sample.count((0,)) == pytest.approx(3500 * 2000 / 14000, abs=80)
