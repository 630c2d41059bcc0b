"""Test per-flow host counts over a rolling one-minute window, and their shuffle cost."""

import random

import pytest

from flowlake.datasets import UNIFIED_COLUMNS
from flowlake.operators import host_context
from flowlake.operators.duplicates import FLOW_KEY
from flowlake.operators.frames import create_small_df
from flowlake.operators.host_context import COUNTS, with_rolling_host_counts
from flowlake.queries.traffic import flow_context_features
from flowlake.sources.tables import Tables
from tests.building import cic_row, unsw_row, write_tables
from tests.comparing import collect_tuples


@pytest.mark.parametrize("join", ["broadcast", "merge"])
def test_rolling_counts_are_exact_across_hour_boundaries(
    spark, monkeypatch, many_partitions, join
):
    monkeypatch.setattr(host_context, "broadcast_if_small", lambda df: df.hint(join))
    rng, hosts = random.Random(1), [*"abcdA", None]
    start_times = [
        hour * 3600 + second for hour in (-1, 0, 1) for second in range(-130, 130)
    ]
    column_values = (["UNSW", "CICIDS"], hosts, hosts, start_times + [None] * 20)
    rows = [(row_id, *map(rng.choice, column_values)) for row_id in range(1500)]

    def reference_counts(flow, host_idx, peer_idx):
        if flow[host_idx] is None or flow[4] is None:
            return None, None
        window = set(range(flow[4] - 59, flow[4] + 1))
        host_rows = (
            row for row in rows if (row[1], row[host_idx]) == (flow[1], flow[host_idx])
        )
        peers = [row[peer_idx] for row in host_rows if row[4] in window]
        return len(peers), len(set(peers) - {None})

    schema = (
        "number int, source_dataset string, src_ip string, dst_ip string, start bigint"
    )
    assert collect_tuples(
        with_rolling_host_counts(create_small_df(spark, rows, schema))
    ) == [
        (*flow, *reference_counts(flow, 2, 3), *reference_counts(flow, 3, 2))
        for flow in rows
    ]


def test_rolling_counts_shuffle_about_six_rows_per_flow(spark, rows_shuffled_by):
    n_flows = 5000
    flows_df = spark.range(n_flows).selectExpr(
        "'UNSW' AS source_dataset",
        "string(id % 101) AS src_ip",
        "string(id % 103) AS dst_ip",
        "id * 7 AS start",
        f"id AS {FLOW_KEY}",
    )
    # Computing host contacts takes two shuffles, and the source and destination counts two each.
    assert (
        0
        < rows_shuffled_by(lambda: with_rolling_host_counts(flows_df).collect())
        < 6.5 * n_flows
    )


def test_flow_context_table_includes_features_and_counts(spark, tmp_path, lake):
    rows = [unsw_row(dur=str(n), sbytes=str(7 * n), spkts=str(n % 3)) for n in range(6)]
    input_dir = write_tables(tmp_path, raw_unsw=rows, raw_cic=[cic_row()])
    flow_context_features(spark, input_dir, lake.root)
    context_df = spark.read.parquet((lake / "flow_context").path)
    assert context_df.columns == [
        *UNIFIED_COLUMNS,
        "src_ip",
        "dst_ip",
        "flow_start",
        FLOW_KEY,
        *COUNTS,
    ]
    assert collect_tuples(context_df, *UNIFIED_COLUMNS) == collect_tuples(
        Tables(spark, input_dir).flows()
    )
