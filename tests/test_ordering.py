"""Tests for row numbering, running totals, gaps and sessions on groups that span partitions."""

import random
from collections import Counter
from itertools import groupby, pairwise

import pytest

from flowlake.operators.frames import create_small_df
from flowlake.operators.ordering import find_gaps, number_rows, with_running_totals
from flowlake.operators.sessions import merge_spans
from tests.comparing import collect_tuples

pytestmark = pytest.mark.usefixtures("many_partitions")

KEYS = ["hot"] * 8 + ["rare", None]


def test_rows_are_numbered_within_their_group(spark):
    rng = random.Random(1)
    rows = [
        (sort_key, rng.choice(KEYS)) for sort_key in rng.sample(range(10**12), 2000)
    ]
    counts, expected = Counter(), []
    for sort_key, key in sorted(rows):
        expected.append((sort_key, key, counts[key]))
        counts[key] += 1
    df = create_small_df(spark, rows, "at bigint, key string")
    assert collect_tuples(number_rows(df, ["key"], ["at"], "n")) == expected


def test_running_totals_accumulate_across_range_partitions(spark):
    rng = random.Random(2)
    rows = [
        (float(sort_key), rng.choice(KEYS), rng.randrange(5))
        for sort_key in range(2000)
    ]
    totals_by_key, running_totals = Counter(), []
    for sort_key, key, amount in rows:
        totals_by_key[key] += amount
        running_totals.append((sort_key, key, totals_by_key[key]))
    df = create_small_df(
        spark, rng.sample(rows, len(rows)), "at double, key string, n bigint"
    )
    totals_df = with_running_totals(df, ["key"], "at", ["n"])
    assert collect_tuples(totals_df, "at", "key", "n_so_far", "n_total") == [
        (*row, totals_by_key[row[1]]) for row in running_totals
    ]


@pytest.mark.parametrize("highest", [50, 700, 10**18])
def test_finds_gaps_within_and_across_range_partitions(spark, highest):
    rng = random.Random(highest)
    rows = [(rng.choice("aaaaab"), rng.randrange(highest)) for _ in range(1500)]
    expected = [
        (key, low + 1, high - 1, high - low - 1)
        for key, group in groupby(sorted(set(rows)), lambda row: row[0])
        for low, high in pairwise([-1, *(number for _, number in group)])
        if high - low > 1
    ]
    df = create_small_df(spark, rows, "key string, number bigint")
    assert collect_tuples(find_gaps(df, ["key"], "number")) == expected


def test_merges_spans_across_time_bucket_boundaries(spark):
    rng = random.Random(3)
    boundary_times = {
        n * 100_000 + rng.randrange(-6, 7) for n in range(-9, 9) for _ in range(6)
    }
    long_session_times = range(1_950_000, 2_450_000, 2)
    times = sorted(boundary_times.union(long_session_times))
    expected = []
    for time in times:
        if expected and time - expected[-1][1] <= 2:
            expected[-1] = (expected[-1][0], time, expected[-1][2] + 1)
        else:
            expected.append((time, time, 1))
    spans_df = create_small_df(
        spark, [(t, t, 1) for t in times], "first bigint, last bigint, n bigint"
    )
    assert collect_tuples(merge_spans(spans_df, 2, ["n"])) == expected
