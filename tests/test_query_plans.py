"""Tests for physical plan properties that affect scalability."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, repeat, spark_partition_id, when

from flowlake.operators import frames, host_context
from flowlake.operators.traffic import attack_edges
from flowlake.queries import topics, traffic
from flowlake.sources.scratch import materialize
from flowlake.sources.tables import Tables
from tests.comparing import collect_tuples


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_unified_flows_use_one_column_pruned_shuffle_and_no_python_udfs(
    spark, sample, plan_of
):
    plan = plan_of(Tables(spark, sample).flows("binary_label"))
    (shuffle_keys,) = re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    assert re.findall(r"(\w+)#", shuffle_keys) == [
        "_flow_key",
        "source_dataset",
        "binary_label",
    ]
    assert "Python" not in plan


def test_attack_edges_prunes_each_scan_to_three_columns(spark, sample, plan_of):
    plan = plan_of(attack_edges(Tables(spark, sample).raw()))
    assert [schema.count(":") for schema in re.findall(r"ReadSchema: (.*)", plan)] == [
        3,
        3,
    ]


@pytest.mark.parametrize("query", [topics.decode_messages, topics.message_key_gaps])
def test_topic_filter_is_pushed_down_and_messages_are_parsed_once(
    spark, sample, plan_of, query
):
    plan = plan_of(query(spark, sample))
    assert plan.count("read_json_objects") == 1
    assert "PushedFilters: [In(topic" in plan


def test_top_talkers_applies_partial_window_group_limit(spark, sample, plan_of):
    plan = plan_of(traffic.top_talkers(spark, sample))
    assert re.search(r"WindowGroupLimit .* 20, Partial", plan)


def test_broadcast_if_small_respects_size_limit(spark, plan_of):
    df = spark.range(10)
    lookup_df = spark.range(100).withColumn("text", repeat(lit("x"), 100))
    assert "BroadcastHashJoin" in plan_of(
        df.join(frames.broadcast_if_small(lookup_df), "id")
    )
    assert "Broadcast" not in plan_of(
        df.join(frames.broadcast_if_small(lookup_df, 10_000), "id")
    )


def test_join_summary_uses_skew_join_for_hot_key(spark, configure, plan_of):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    skewed_df = spark.range(90_000).withColumn(
        "key", when(col("id") % 3 > 0, col("id"))
    )
    joined_df = frames.join_summary(
        skewed_df, skewed_df.groupBy("key").count(), ["key"]
    )
    assert sum(row["count"] == 30_000 for row in joined_df.collect()) == 30_000
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize(
    "src_ip, dst_ip, counts",
    [
        ("string(id)", "'victim'", (1, 1, 60_000, 60_000)),
        ("'attacker'", "'victim'", (60_000, 1, 60_000, 1)),
        ("string(NULL)", "string(NULL)", (None,) * 4),
    ],
    ids=["many sources", "one pair", "unknown hosts"],
)
def test_rolling_host_counts_spread_skewed_flows_across_partitions(
    spark, configure, many_partitions, monkeypatch, src_ip, dst_ip, counts
):
    monkeypatch.setattr(host_context, "broadcast_if_small", lambda df: df.hint("merge"))
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.files.maxPartitionBytes": "1m",
        }
    )
    flood_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id",
        "'UNSW' source_dataset",
        f"{src_ip} src_ip",
        f"{dst_ip} dst_ip",
        "0L start",
    )
    unrelated_df = spark.sql("SELECT -1, 'UNSW', 'a', 'b', 0")
    enriched_df = host_context.with_rolling_host_counts(
        materialize(flood_df.union(unrelated_df))
    )
    rows = enriched_df.select(
        "id", *host_context.COUNTS, spark_partition_id()
    ).collect()
    partition_sizes = Counter(row[1:] for row in rows if row.id >= 0)
    assert {row[:4] for row in partition_sizes} == {counts}
    assert partition_sizes.total() == 60_000 and max(partition_sizes.values()) < 10_000


@pytest.mark.parametrize("limit_bytes", [0, 10**6], ids=["salted", "broadcast"])
def test_lookup_join_spreads_hot_key_across_partitions(
    spark, configure, many_partitions, limit_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(0, 9000, 1, 8).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    joined_df = frames.broadcast_or_salted_join(
        df, df.groupBy("key").count(), "key", "id", limit_bytes
    )
    grouped = joined_df.select("count", spark_partition_id().alias("task")).groupBy(
        "count", "task"
    )
    partition_sizes = collect_tuples(grouped.agg(F.count("*").alias("n_rows")))
    assert sum(n for count, _, n in partition_sizes if count == 1) == 6000
    hot_key_sizes = [n for count, _, n in partition_sizes if count == 3000]
    assert sum(hot_key_sizes) == 3000 and max(hot_key_sizes) < 600
