"""Test that sketch and sample estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from flowlake.datasets import FEATURES, UNSW
from flowlake.operators.duplicates import FLOW_KEY
from flowlake.operators.sampling import rebalance, sample_rebalanced
from flowlake.operators.traffic import estimate_fanout, find_heavy_targets
from flowlake.queries import exploration, traffic
from flowlake.queries.cross_checks import prepend_ctes
from flowlake.sources.tables import Tables
from tests.comparing import run_sql, collect_tuples

ENDPOINTS = """(
    SELECT nullif(srcip, '') AS src, nullif(dstip, '') AS dst, nullif(dsport, '') AS port
    FROM (SELECT srcip, dstip, dsport FROM raw_unsw
        UNION ALL SELECT source_ip, destination_ip, destination_port FROM raw_cic))"""


@pytest.fixture(scope="module")
def large(data_dir):
    """Return the path to tables with high enough cardinality to make the sketches approximate."""
    return str(data_dir / "sf0.1")


def query_exact_results(input_dir, n_keys, statement):
    rows = [tuple(row.values()) for row in run_sql(input_dir, prepend_ctes(statement))]
    return {row[:n_keys]: row[n_keys:] for row in rows}


def test_quantile_rank_error_is_within_one_thousandth(spark, large):
    select_clause = (
        "SELECT source_dataset, binary_label, feature, list(value ORDER BY value)"
    )
    values_by_group = query_exact_results(
        large, 3, f"{select_clause} FROM feature_values GROUP BY ALL"
    )
    rows = collect_tuples(exploration.approx_feature_quantiles(spark, large))
    assert len(rows) == 6 * len(values_by_group)
    for *group, pct, n_flows, estimate in rows:
        (sorted_values,) = values_by_group[tuple(group)]
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        tolerance = 1 + n_flows / 1000
        assert n_flows == len(sorted_values) and min_rank <= max_rank
        assert min_rank - tolerance <= n_flows * pct / 100 <= max_rank + tolerance


def test_cardinality_estimates_are_within_five_percent(spark, large):
    exact_counts = query_exact_results(
        large,
        2,
        " UNION ALL ".join(
            f"""SELECT '{name}', name, count(*), count(DISTINCT value) FROM (UNPIVOT raw_{name}
                ON COLUMNS(* EXCLUDE (_dataset, _source_file, _ingest_ts))) GROUP BY name"""
            for name in ("unsw", "cic")
        ),
    )
    rows = collect_tuples(exploration.approx_column_cardinality(spark, large))
    assert len(rows) == len(exact_counts)
    for dataset, column, n_values, estimate in rows:
        assert n_values == exact_counts[dataset, column][0]
        assert estimate == pytest.approx(exact_counts[dataset, column][1], rel=0.05)


def test_fanout_estimates_are_within_ten_percent(spark, large):
    aggregates = "count(*), count(DISTINCT dst), count(DISTINCT port)"
    exact_counts = query_exact_results(
        large,
        1,
        f"SELECT src, {aggregates} FROM {ENDPOINTS} WHERE src NOTNULL GROUP BY 1",
    )
    rows = collect_tuples(traffic.approx_host_fanout(spark, large))
    assert len(rows) == len(exact_counts)
    for host, n_rows, *estimates in rows:
        assert n_rows == exact_counts[(host,)][0]
        assert estimates == pytest.approx(exact_counts[(host,)][1:], rel=0.1)


def test_heavy_hitters_are_reported_and_infrequent_targets_excluded(spark, large):
    non_null_endpoints = f"{ENDPOINTS} WHERE dst NOTNULL AND port NOTNULL"
    exact_counts = query_exact_results(
        large, 2, f"SELECT dst, port, count(*) FROM {non_null_endpoints} GROUP BY ALL"
    )
    total = sum(n for (n,) in exact_counts.values())
    rows = collect_tuples(traffic.approx_heavy_targets(spark, large))
    assert {key for key, (n,) in exact_counts.items() if n >= 0.002 * total} <= {
        r[:2] for r in rows
    }
    for host, port, estimate, n_total in rows:
        (n_rows,) = exact_counts[host, port]
        assert n_total == total and n_rows >= 0.0015 * total
        assert abs(estimate - n_rows) <= 0.0005 * total


def test_sketches_stay_accurate_for_high_fanout_host(spark, many_partitions):
    destination = when(col("id") % 500 == 0, "flooded").otherwise(
        col("id").cast("string")
    )
    columns = {"srcip": lit("scanner"), "dstip": destination, "dsport": lit("80")}
    raw = {UNSW: spark.range(500_000).withColumns(columns)}
    assert collect_tuples(find_heavy_targets(raw)) == [
        ("flooded", "80", pytest.approx(1000, abs=250), 500_000)
    ]
    assert collect_tuples(estimate_fanout(raw)) == [
        ("scanner", 500_000, pytest.approx(499_001, rel=0.1), 1)
    ]


def rebalanced_flows(spark, input_dir):
    return rebalance(
        Tables(spark, input_dir).flows(*FEATURES, "binary_label", FLOW_KEY)
    )


def sampled_matrix(spark, input_dir):
    rows = collect_tuples(exploration.feature_correlation_sampled(spark, input_dir))
    cells = {(a, b): corr for a, b, corr in rows}
    return np.array([[cells[a, b] for b in FEATURES] for a in FEATURES])


def test_correlation_uses_all_rows_for_small_dataset(spark, sample):
    rows = collect_tuples(rebalanced_flows(spark, sample), *FEATURES)
    assert len(rows) < 10_000
    assert sampled_matrix(spark, sample) == pytest.approx(
        np.corrcoef(rows, rowvar=False)
    )


def test_correlation_uses_sample_for_large_dataset(spark, large):
    rows = collect_tuples(
        sample_rebalanced(rebalanced_flows(spark, large), 10_000), *FEATURES
    )
    assert len(rows) == 10_000
    assert sampled_matrix(spark, large) == pytest.approx(
        np.corrcoef(rows, rowvar=False)
    )
