"""Tests for reports against hand-computed values, covering both sides of each threshold."""

import math
from datetime import timedelta

import pytest

from flowlake.queries.catalog import named_queries
from tests.building import (
    START,
    cic_row,
    flows_between_hosts,
    csv_tables,
    message,
    unsw_row,
    write_tables,
)
from tests.comparing import collect_tuples

ATTACK = dict(label="1", attack_cat="DoS")


@pytest.fixture
def report(spark, tmp_path):
    def run_report(query_name, condition="true", **tables):
        result_df = named_queries()[query_name](spark, write_tables(tmp_path, **tables))
        return collect_tuples(result_df.filter(condition))

    return run_report


def flows(n, **overrides):
    """Build ``n`` distinct flows that share the column values in ``overrides``."""
    return [unsw_row(note=str(i), **overrides) for i in range(n)]


def rows_with_sizes(sizes, **overrides):
    return [
        unsw_row(note=str(n), sbytes=str(size), **overrides)
        for n, size in enumerate(sizes)
    ]


def test_top_talkers_breaks_tie_at_rank_20_by_host(report):
    top_rows = [unsw_row(srcip=f"h{n:02}", sbytes=str(1000 - n)) for n in range(18)]
    busy_host_rows = [
        unsw_row(srcip="z", dstip=dst, **ATTACK) for dst in ("z", "p", "")
    ] + flows(1, srcip="z")
    tied_rows = [unsw_row(srcip=host) for host in ("y", "X", "", None)]
    actual = report(
        "top_talkers", raw_unsw=top_rows + busy_host_rows + tied_rows + tied_rows
    )
    assert actual[:2] == [
        ("UNSW", 1, "z", 1600, 4, 3, 3),
        ("UNSW", 2, "h00", 1300, 1, 0, 1),
    ]
    assert actual[19:] == [("UNSW", 20, "X", 400, 1, 0, 1)]


def test_scan_requires_ten_targets_in_one_minute_tumbling_window(report):
    def make_probes(host, n_targets, **last_row_overrides):
        common_fields = dict(srcip=host, spkts="1", dpkts="2", stime="60")
        rows = [
            unsw_row(dsport=str(port), **common_fields) for port in range(n_targets)
        ]
        return [*rows[:-1], rows[-1] | last_row_overrides]

    scan_rows = make_probes("ten", 10, stime="119") + make_probes("ten", 1, **ATTACK)
    other_rows = (
        make_probes("nine", 9)
        + make_probes("late", 10, stime="120")
        + make_probes("long", 10, dpkts="3")
    )
    assert report("scan_suspects", raw_unsw=scan_rows + other_rows) == [
        ("UNSW", "ten", 60, 10, 11, 1)
    ]


def test_flood_requires_ten_flows_and_five_times_baseline(report):
    baseline = [unsw_row(dsport="1", stime=str(60 * minute)) for minute in range(10)]
    flooded = flows(10, dsport="80", stime="0") + flows(
        10, dsport="80", stime="60", **ATTACK
    )
    steady = flows(10, dsport="53", stime="0") + flows(11, dsport="53", stime="60")
    below_threshold = flows(9, dsport="22", stime="0")
    assert report(
        "flood_victims", raw_unsw=baseline + flooded + steady + below_threshold
    ) == [
        ("UNSW", "b", "53", 60, 11, 1, 0, 2.1),
        ("UNSW", "b", "80", 0, 10, 1, 0, 2.0),
        ("UNSW", "b", "80", 60, 10, 1, 10, 2.0),
    ]


def test_attack_episodes_split_on_gaps_over_300_seconds(report):
    attacks = [
        unsw_row(stime=str(ts), dstip=dst, **ATTACK)
        for ts, dst in zip((10, 310, 611), "xy ")
    ]
    assert report("attack_episodes", raw_unsw=[*attacks, unsw_row(stime="460")]) == [
        ("UNSW", "a", 10, 310, 2, 2, 800),
        ("UNSW", "a", 611, 611, 1, 1, 400),
    ]


def test_rolling_window_includes_preceding_59_seconds(report):
    events = [
        (30, "x"),
        (89, "y"),
        (89, "y"),
        (90, ""),
        (100, "y"),
        (149, "x"),
        ("-", "x"),
    ]
    rows = [
        unsw_row(stime=str(ts), dstip=dst, note=str(n))
        for n, (ts, dst) in enumerate(events)
    ]
    assert [
        row[5:] for row in report("flow_context_features", raw_unsw=rows + rows)
    ] == [
        (None, 90, 3, 1, None, None),
        ("x", None, None, None, None, None),
        ("x", 30, 1, 1, 1, 1),
        ("x", 149, 3, 2, 1, 1),
        ("y", 89, 3, 2, 2, 1),
        ("y", 89, 3, 2, 2, 1),
        ("y", 100, 4, 1, 3, 1),
    ]


def test_beacon_episode_ends_when_interval_changes_by_over_20_percent(report):
    gaps_by_host = {
        "pauses": [60] * 9 + [90_000] + [60] * 9,
        "slows": [80] * 9 + [101] * 9,
        "wavers": [80, 100] * 5,
        "too few": [60] * 8,
        "too fast": [9] * 20,
        "fast": [10] * 9,
        "interrupted": [60] * 5 + [1] + [60] * 5,
    }
    edge_flows = [
        row
        for host, gaps in gaps_by_host.items()
        for row in flows_between_hosts(host, "b", gaps) * 2
    ]
    start_ts = int(START.timestamp())
    episodes = [
        (host, first_ts - start_ts, last_ts - start_ts, *rest)
        for host, _, first_ts, last_ts, *rest in report(
            "beacon_episodes", edge_flows=edge_flows
        )
    ]
    assert episodes == [
        ("fast", 0, 90, 10, 10.0, 10, 10),
        ("pauses", 0, 540, 10, 60.0, 60, 60),
        ("pauses", 90_540, 91_080, 10, 60.0, 60, 60),
        ("slows", 0, 720, 10, 80.0, 80, 80),
        ("slows", 720, 1629, 10, 101.0, 101, 101),
        ("wavers", 0, 900, 11, 90.0, 80, 100),
    ]


def test_beacon_requires_ten_contacts_ten_second_interval_and_75_percent_regularity(
    report,
):
    gaps_by_host = {
        "ten": [10] * 9 + [0.5],
        "nine": [10] * 8,
        "fast": [9] * 9,
        "three quarters": [90, 110, *[100] * 7, 89, 111, 200_000],
        "fewer": [89, 110, *[100] * 7, 89, 111, 200_000],
        "even": [20] * 5 + [21] * 5,
    }
    edge_flows = [
        row
        for host, gaps in gaps_by_host.items()
        for row in flows_between_hosts(host, "c2", gaps)
    ]
    start_ts = int(START.timestamp())
    assert report("beaconing_pairs", edge_flows=edge_flows) == [
        ("even", "c2", 11, 10, 20.5, start_ts, start_ts + 205),
        ("ten", "c2", 10, 9, 10, start_ts, start_ts + 90),
        ("three quarters", "c2", 13, 9, 100, start_ts, start_ts + 201_100),
    ]


def test_holdout_leakage_requires_training_flow_with_same_payload(report):
    ingest_times = {
        "leaked": (5, 10, 11, 12),
        "held out twice": (5, 10),
        "learnt": (1,),
        "7": (5,),
    }
    rows = [
        unsw_row(note=note, _ingest_ts=ts)
        for note, times in ingest_times.items()
        for ts in times
    ]
    rows += [unsw_row(note="7.0", _ingest_ts=1), unsw_row(_ingest_ts=1, **ATTACK)]
    assert report("holdout_leakage", raw_unsw=rows + rows) == [("UNSW", 0, 5, 2, 0.4)]


def test_rows_with_type_violations_are_quarantined(report):
    cases = [
        dict(dsport=" +80.0\t", dur="-1e3", sport="9" * 18, sttl=" ", label="01"),
        dict(dsport="0x50", sport="9" * 19, dur="Inf"),
        dict(label="2", sbytes="1.5"),
    ]
    rows = [unsw_row(_ingest_ts=i, **overrides) for i, overrides in enumerate(cases)]
    assert [row[3:] for row in report("enforce_documented_types", raw_unsw=rows)] == [
        ([], 80, -1000),
        (["dsport", "dur", "sport"], None, None),
        (["label", "sbytes"], None, None),
    ]


def test_label_conflict_requires_both_classes_with_identical_features(report):
    rows = flows(2) + flows(1, dur="2.0", **ATTACK) + flows(3, dur="3", **ATTACK)
    assert report("conflicting_flow_labels", raw_unsw=rows) == [
        ("UNSW", 2, 100, 300, 4, 6, 2, 1)
    ]


def test_family_names_are_normalized_to_most_frequent_spelling(report):
    raw_unsw = flows(2, attack_cat="port-scan") + flows(1, attack_cat="dos")
    raw_cic = [cic_row(label=name) for name in ("Port Scan", "DoS", None, "?")]
    assert report("family_taxonomy", raw_unsw=raw_unsw, raw_cic=raw_cic) == [
        ("dos", "DoS", 2, 1, 1),
        ("portscan", "port-scan", 2, 2, 1),
        ("unknown", "?", 1, 0, 2),
    ]


def test_family_traffic_summary_deduplicates_rows(report):
    rows = [
        unsw_row(),
        unsw_row(),
        unsw_row(dur="-1", sbytes="n/a"),
        unsw_row(**ATTACK),
    ]
    assert report("family_traffic_summary", raw_unsw=rows, raw_cic=[cic_row()]) == [
        ("CICIDS", 0, "Normal", 1, 40, 2, 2.5),
        ("UNSW", 0, "Normal", 2, 700, 20, 0.5),
        ("UNSW", 1, "DoS", 1, 400, 10, 2),
    ]


def test_label_audit_counts_defaulted_and_inconsistent_labels(report):
    labels = [
        ("0", "DoS"),
        ("1.0", "DoS"),
        ("1", ""),
        ("0.5", "DoS"),
        (None, None),
        ("0", None),
    ]
    raw_unsw = [unsw_row(label=label, attack_cat=family) for label, family in labels]
    raw_cic = [cic_row(label=name) for name in ("benign", " ", "Bot")]
    assert report("label_audit", raw_unsw=raw_unsw, raw_cic=raw_cic) == [
        ("CICIDS", "c.csv", 3, 2, 1, 1, 0),
        ("UNSW", "u.csv", 6, 4, 2, 2, 1),
    ]


@pytest.mark.parametrize("unit", [1, 1e200, 1e-200])
def test_feature_statistics_handle_even_row_count_at_any_magnitude(report, unit):
    rows = rows_with_sizes([unit * size for size in (0, 0, 2, 6)]) + rows_with_sizes(
        [5], **ATTACK
    )
    normal, attack = report(
        "feature_statistics", "feature = 'fwd_bytes'", raw_unsw=rows
    )
    assert normal[3:5] == (4, 2) and attack[3:] == (1, 0, 5, 5, 5, None, 5)
    assert [stat / unit for stat in normal[5:]] == pytest.approx(
        [0, 6, 2, math.sqrt(8), 1]
    )


def test_correlation_is_numerically_stable_with_extreme_value(report):
    rows = [
        unsw_row(sbytes=size, dur=dur)
        for size, dur in (("0", "1"), ("1", "2"), ("1e200", "3"))
    ]
    pair_filter = (
        "feature_a = 'fwd_bytes' AND feature_b IN ('fwd_bytes', 'flow_duration')"
    )
    correlations = [
        row[2] for row in report("feature_correlation", pair_filter, raw_unsw=rows)
    ]
    assert correlations == pytest.approx([math.sqrt(3) / 2, 1])


def test_histogram_buckets_begin_at_powers_of_two(report):
    rows = rows_with_sizes([-1, 0, 0.75, 7.999, 8]) + rows_with_sizes(
        [8, 15.999, 16], **ATTACK
    )
    actual = report("feature_histograms", "feature = 'fwd_bytes'", raw_unsw=rows)
    assert [row[1:] for row in actual] == [
        (None, 2, 0),
        (-1, 1, 0),
        (2, 1, 0),
        (3, 1, 2),
        (4, 0, 1),
    ]


def test_class_separation_gives_ties_half_weight(report):
    tables = dict(
        raw_unsw=rows_with_sizes([1, 2, 2, 4]) + rows_with_sizes([2, 3], **ATTACK),
        raw_cic=[cic_row()],
    )
    assert report("feature_class_separation", "feature = 'fwd_bytes'", **tables) == [
        ("CICIDS", "fwd_bytes", 1, 0, None),
        ("UNSW", "fwd_bytes", 4, 2, 5 / 8),
    ]


def test_feature_drift_treats_ties_as_one_cdf_step(report):
    raw_cic = [
        cic_row(total_length_of_fwd_packets=size, note=str(n))
        for n, size in enumerate("22235")
    ]
    tables = dict(
        raw_unsw=rows_with_sizes([1, 2, 2, 2]) + rows_with_sizes([1], **ATTACK),
        raw_cic=raw_cic,
    )
    assert report("source_feature_drift", "feature = 'fwd_bytes'", **tables) == [
        (0, "fwd_bytes", 4, 5, pytest.approx(0.4)),
        (1, "fwd_bytes", 1, 0, None),
    ]


def test_column_profile_excludes_rejected_lines(report):
    lines = [b"a,b, a", b'1," x ",\x96', b"2, ,abc", b"rejected, and much longer"]
    tables = csv_tables({"/unsw/u.csv": lines, "/cic/c.csv": [b"z"]})
    assert report("csv_column_profile", **tables) == [
        ("/cic/c.csv", "z", 1, 0, 0, 0, 0, None),
        ("/unsw/u.csv", "a", 3, 2, 0, 0, 1, 3),
        ("/unsw/u.csv", "b", 2, 2, 2, 1, 0, 1),
    ]


def test_field_discovery_counts_present_null_empty_and_missing(report):
    payloads = [{"a": "1"}, {"a": None, "A": 0}, b'{"a": null, "a": ""}', {}, b'{"a"']
    messages = [
        message(payload, at=seconds) for seconds, payload in enumerate(payloads)
    ]
    second = timedelta(seconds=1)
    assert report("discover_message_fields", topic_messages=messages) == [
        ("unsw-raw", "A", 1, 0, 0, 3, START + second, START + second),
        ("unsw-raw", "a", 3, 1, 1, 1, START, START + 2 * second),
    ]


def test_partition_resumes_at_first_valid_message_missing_from_lake(report):
    payloads = [
        unsw_row(),
        b"?",
        {**unsw_row(), "new": "1"},
        unsw_row(note=""),
        unsw_row(note=""),
        unsw_row(),
    ]
    messages = [
        message(payload, partition=n // 5) | {"msg_offset": n}
        for n, payload in enumerate(payloads)
    ]
    assert report(
        "partition_backlog", topic_messages=messages, raw_unsw=[unsw_row()]
    ) == [
        ("unsw-raw", 0, 5, 0, 4, 1, 2, 3),
        ("unsw-raw", 1, 1, 5, 5, 0, 0, None),
    ]


def test_reconciliation_marks_file_complete_within_one_percent_tolerance(report):
    landed_rows = [
        row for n in (98, 99, 101, 102) for row in flows(n, _source_file=f"{n:03}")
    ]
    file_names = ["000", "098", "099", "101", "102"]
    publish_log = [
        dict(dataset="unsw", source_file=name, rows_sent=50) for name in file_names * 2
    ]
    actual = report(
        "reconcile_sent_landed",
        raw_unsw=landed_rows + landed_rows[:5],
        publish_log=publish_log,
    )
    assert [row[2:] for row in actual] == [
        (100, 0, 0, "short"),
        (100, 103, 98, "short"),
        (100, 99, 99, "complete"),
        (100, 101, 101, "complete"),
        (100, 102, 102, "surplus"),
    ]


def test_storage_usage_rolls_up_subdirectories(report):
    files = [("/a/b/x", 10, 3), ("/a/b/_y", 0, 3), ("/a/z", 5, 2), ("/top", 7, 1)]
    listing = [
        dict(zip(("file_path", "size_bytes", "replication"), file)) for file in files
    ]
    actual = report("lake_storage_usage", lake_listing=listing)
    assert actual == [("/a", 3, 15, 40), ("/a/b", 2, 10, 30)]


def test_empty_and_incomplete_part_files_count_as_missing(report):
    sizes = {
        "part_00002.parquet": 1,
        "part_3.parquet": 1,
        "part_4.parquet": 0,
        "part_6.parquet": 1,
    }
    sizes |= {"part_5.parquet._COPYING_": 1, "old/part_0.parquet": 1}
    listing = [
        dict(file_path=f"/data/raw/cic/{name}", size_bytes=n)
        for name, n in sizes.items()
    ]
    actual = report("missing_lake_files", lake_listing=listing)
    assert actual == [("cic", 0, 1, 2), ("cic", 4, 5, 2)]
