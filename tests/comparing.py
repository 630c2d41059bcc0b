"""Helpers for asserting on Spark results and computing expected rows with DuckDB."""

import math
from pathlib import Path

import duckdb
from pyspark.sql.functions import col

from flowlake.operators.frames import create_small_df


def collect_dicts(df):
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist(maps_as_pydicts="strict")


def collect_tuples(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    rows = collect_dicts(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_nulls_first)


def evaluate(spark, column_fn, values, data_type="string"):
    """Apply ``column_fn`` to a column of ``values`` and return the results in input order."""
    input_df = create_small_df(
        spark, enumerate(values), f"n int, value {data_type}"
    ).repartition(2)
    rows = collect_dicts(input_df.select("n", column_fn(col("value")).alias("result")))
    return [row["result"] for row in sorted(rows, key=lambda row: row["n"])]


def run_sql(input_dir, statement):
    """Run a DuckDB statement against the Parquet tables in ``input_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return (
            connection.sql(statement)
            .to_arrow_table()
            .to_pylist(maps_as_pydicts="strict")
        )


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, with a float tolerance to allow for summation order."""
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert list(got) == list(wanted)
        assert all(
            map(_values_equal, got.values(), wanted.values())
        ), f"{got} != {wanted}"


def _values_equal(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted


def _row_sort_key(row):
    normalized = [sorted(v.items()) if isinstance(v, dict) else v for v in row.values()]
    doubles = [value for value in normalized if isinstance(value, float)]
    return (
        str([str(value) for value in normalized if not isinstance(value, float)]),
        doubles,
    )


def _nulls_first(row):
    return [(value is not None, value) for value in row]
