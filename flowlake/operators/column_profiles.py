"""Profile every payload column of the raw tables, using a single scan per profile."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
    when,
)

from flowlake.datasets import RawTables, payload_columns
from flowlake.functions.names import quoted
from flowlake.functions.numbers import number_kind
from flowlake.operators.frames import group_by_task, create_small_df, union_by_name

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14

_KINDS_PER_COUNT = {
    "n_null": ["null"],
    "n_blank": ["blank"],
    "n_nan": ["nan"],
    "n_infinite": ["infinite"],
    "n_number": ["number", "negative"],
    "n_other": ["other"],
    "n_negative": ["negative"],
}


def count_value_kinds(raw_tables: RawTables) -> DataFrame:
    """Count the null, blank, NaN, infinite, numeric, negative and other values in each column."""

    def profile_table(table: DataFrame, columns: list[str]) -> DataFrame:
        return (
            table.selectExpr(
                f"posexplode(array({', '.join(columns)})) AS (column_no, text)"
            )
            .groupBy("column_no", number_kind(col("text")).alias("kind"))
            .count()
            .select(
                "column_no",
                *(
                    when(col("kind").isin(kinds), col("count")).alias(name)
                    for name, kinds in _KINDS_PER_COUNT.items()
                ),
            )
        )

    return _sum_per_column(raw_tables, profile_table, list(_KINDS_PER_COUNT))


def estimate_cardinality(raw_tables: RawTables) -> DataFrame:
    """Return the non-null count and approximate distinct count of each column."""

    def profile_table(table: DataFrame, columns: list[str]) -> DataFrame:
        # Hash values first: the sketch skips empty strings, which count as a value here.
        sketches = (
            f"struct(count({name}) AS n_values, "
            f"hll_sketch_agg(nvl2({name}, xxhash64({name}), NULL), {_SKETCH_BITS}) AS sketch)"
            for name in columns
        )
        return (
            group_by_task(table)
            .agg(expr(f"array({', '.join(sketches)}) AS sketches"))
            .select(posexplode("sketches").alias("column_no", "column"))
            .groupBy("column_no")
            .agg(
                F.sum("column.n_values").alias("n_values"),
                hll_sketch_estimate(hll_union_agg("column.sketch")).alias(
                    "approx_distinct"
                ),
            )
        )

    return _sum_per_column(raw_tables, profile_table, ["n_values", "approx_distinct"])


def _sum_per_column(
    raw_tables: RawTables,
    profiler: Callable[[DataFrame, list[str]], DataFrame],
    metrics: list[str],
) -> DataFrame:
    """Sum the ``metrics`` that ``profiler`` returns per ``column_no``, defaulting to 0."""
    spark = next(iter(raw_tables.values())).sparkSession
    zero_rows = [
        (d.name, name, *[0] * len(metrics))
        for d in raw_tables
        for name in payload_columns(raw_tables[d])
    ]
    schema = ", ".join(
        ["dataset string", "column_name string", *(f"{c} bigint" for c in metrics)]
    )
    dfs = [create_small_df(spark, zero_rows, schema)]
    for dataset, table in raw_tables.items():
        if columns := payload_columns(table):
            column_name = lit(columns)[col("column_no")].alias("column_name")
            profile = profiler(table, [quoted(column) for column in columns])
            dfs.append(
                profile.select(
                    lit(dataset.name).alias("dataset"), column_name, *metrics
                )
            )
    return (
        union_by_name(dfs)
        .groupBy("dataset", "column_name")
        .agg(*(F.sum(c).alias(c) for c in metrics))
    )
