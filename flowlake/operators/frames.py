"""General DataFrame helpers for unions, missing columns, repartitioning and joins."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    to_json,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BROADCAST_LIMIT_BYTES = 32 * 2**20

_TASK_BUCKETS = 500
_SALT_BUCKETS = 4096


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few Python rows via Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs``, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_and_sum(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` and sum each non-key column by ``keys``, using 0 where there are no values.

    This replaces a full outer join of aggregates with a single shuffle.
    """
    combined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
    value_cols = [name for name in combined.columns if name not in keys]
    return combined.groupBy(*keys).agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in value_cols)
    )


def add_missing_string_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Add a null string column for each of ``names`` that is missing from ``df``."""
    existing = set(df.columns)
    missing = {name: lit(None).cast("string") for name in names if name not in existing}
    return df.withColumns(missing) if missing else df


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with few splits across all cores before expensive per-row work.

    Input with at least half as many partitions as cores is returned unchanged, so only small
    input is shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism)
    )


def group_by_task(df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` and a bucket of partition ids, for two-stage aggregation of sketches.

    With a single stage, one task would have to merge the sketches from all other tasks.
    """
    return df.withColumn("_share", spark_partition_id() % _TASK_BUCKETS).groupBy(
        *keys, "_share"
    )


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Measure ``df`` and hint a broadcast join if it fits the limit, or else a sort-merge join.

    Spark's own estimate is based on compressed sizes, which are unreliable for repetitive text.
    """
    return df.hint("broadcast" if _measure_size_bytes(df) <= limit_bytes else "merge")


def join_summary(df: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join ``df`` to a ``summary`` that has one row per key.

    The join is null-safe. That condition also forces a separate shuffle of an aggregated summary,
    without which adaptive query execution would not split a skewed key of ``df`` across tasks.
    """
    aliases = {key: f"_summary_{key}" for key in keys}
    condition = reduce(
        operator.and_, (col(k).eqNullSafe(col(a)) for k, a in aliases.items())
    )
    return df.join(summary.withColumnsRenamed(aliases), condition, "left").drop(
        *aliases.values()
    )


def salted_join(
    df: DataFrame, summary: DataFrame, key: str, salt: Column | str
) -> DataFrame:
    """Left-join ``summary``, which has few rows per ``key``, salting the join key to avoid skew.

    Rows are bucketed by ``salt``, which can be any value that varies within a key. A summary row
    is replicated only to the buckets its key occupies, so non-skewed keys add little overhead.
    """
    salted = df.withColumn("_salt", pmod(F.hash(salt), lit(_SALT_BUCKETS)))
    salts_by_key = salted.groupBy(key).agg(collect_set("_salt").alias("_salt"))
    replicated = summary.join(salts_by_key, key).withColumn("_salt", explode("_salt"))
    return salted.join(replicated, [key, "_salt"], "left").drop("_salt")


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt: Column | str,
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Left-join ``lookup_df`` by broadcast if its measured size fits, or else by ``salted_join``."""
    if _measure_size_bytes(lookup_df) <= limit_bytes:
        return df.join(broadcast(lookup_df), key, "left")
    return salted_join(df, lookup_df, key, salt)


def _measure_size_bytes(df: DataFrame) -> int:
    return df.select(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
