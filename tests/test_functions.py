"""Test numeric, time, text, hashing and sampling functions. The malformed values are synthetic."""

import math
import sys
from itertools import product

import pytest
from pyspark.sql.functions import avg, var_pop

from flowlake.functions import numbers, text, times
from flowlake.functions.hashing import fingerprint, sample_poisson, sample_uniform
from flowlake.functions.json_objects import normalize_column_name
from flowlake.functions.names import as_lake_name
from flowlake.operators.frames import create_small_df
from tests.comparing import evaluate

MEASURE_AND_KIND = {
    None: (0.0, "null"),
    "": (0.0, "blank"),
    " \t": (0.0, "blank"),
    "7": (7.0, "number"),
    "\t+7.5 \n": (7.5, "number"),
    "1e3": (1000.0, "number"),
    "2.5E-1": (0.25, "number"),
    ".5": (0.5, "number"),
    "5.": (5.0, "number"),
    "-0": (0.0, "number"),
    "-1": (-1.0, "negative"),
    "nAn": (0.0, "nan"),
    "Infinity": (0.0, "infinite"),
    " -inf": (0.0, "infinite"),
    "1e999": (0.0, "infinite"),
    "-1e999": (0.0, "infinite"),
    "9" * 400: (0.0, "infinite"),
    "-": (0.0, "other"),
    "-nan": (0.0, "other"),
    "1,024": (0.0, "other"),
    "1_000": (0.0, "other"),
    "1d": (0.0, "other"),
    "0x1p3": (0.0, "other"),
    "\u0667": (0.0, "other"),
    "\u00a07": (0.0, "other"),
}


def test_parses_and_classifies_dirty_numeric_strings(spark, either_ansi_mode):
    measures = evaluate(spark, numbers.to_measure, MEASURE_AND_KIND)
    kinds = evaluate(spark, numbers.number_kind, MEASURE_AND_KIND)
    assert dict(zip(MEASURE_AND_KIND, zip(measures, kinds))) == MEASURE_AND_KIND


def test_binary_magnitude_is_exact_around_every_power_of_two(spark, either_ansi_mode):
    powers = [math.ldexp(1, exponent) for exponent in range(-1074, 1024)]
    values = [
        math.nextafter(power, target)
        for power in powers
        for target in (0, power, math.inf)
    ]
    values += [sys.float_info.max, -8.0, math.inf]
    expected = [
        math.frexp(value)[1] - 1 if 0 < value < math.inf else None for value in values
    ]
    assert evaluate(spark, numbers.binary_magnitude, values, "double") == expected


def test_floor_to_rounds_negative_values_down(spark):
    floors = evaluate(
        spark, lambda value: numbers.floor_to(value, 60), [-1, 0, 59, 60], "bigint"
    )
    assert floors == [-60, 0, 0, 60]


def test_parses_start_times_to_epoch_seconds(spark, either_ansi_mode):
    utc_cases = {
        "1970-01-02 00:00:01": 86401,
        "2024-02-29 10:00:00": 1709200800,
        "2024-02-30 10:00:00": None,
        "2024-01-01 24:00:00": None,
        "2024-01-01 10:00:00\n": None,
        "2024-1-1 10:00:00": None,
        "7/3/2024 9:05": None,
    }
    assert evaluate(spark, times.seconds_from_utc_text, utc_cases) == list(
        utc_cases.values()
    )
    epoch_cases = {
        "007": 7,
        "9999999999": 9999999999,
        "1" * 11: None,
        " 7": None,
        "-7": None,
        "": None,
    }
    assert evaluate(spark, times.seconds_from_digits, epoch_cases) == list(
        epoch_cases.values()
    )


def test_strip_matches_python_for_low_code_points_and_bom(spark):
    padded = [
        f"{chr(code)}a{chr(code)}b{chr(code) * 2}" for code in [*range(0x3100), 0xFEFF]
    ]
    assert evaluate(spark, text.strip, padded) == [value.strip() for value in padded]


def test_invalid_utf8_replacement_matches_python(spark):
    boundary_bytes = b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe2\xed\xf0\xf4\xf5"
    inputs = [bytes(sequence) for sequence in product(boundary_bytes, repeat=4)]
    decoded = evaluate(spark, text.decode_utf8, inputs, "binary")
    mismatches = [
        raw
        for raw, actual in zip(inputs, decoded)
        if actual != raw.decode(errors="replace")
    ]
    assert mismatches[:5] == []


def test_folder_names_are_path_safe_and_unique(spark):
    names = ["", "a b", "a+b", "A b", "..", "süd", "a/b", "x" * 500, "x" * 501]
    folders = evaluate(spark, text.folder_name, names)
    assert len({folder.lower() for folder in folders}) == len(names)
    assert all(
        folder.isascii() and len(folder) < 100 and "/" not in folder
        for folder in folders
    )


def test_spark_and_python_column_name_normalization_match(spark):
    names = ["Flow Duration", "Fwd Packets/s", "_Dataset", "GRÖSSE", "a.b`c", ""]
    assert evaluate(spark, as_lake_name, names) == [
        normalize_column_name(name) for name in names
    ]
    assert normalize_column_name("Fwd Packets/s") == "fwd_packets_s"


def test_fingerprints_distinguish_nulls_blanks_and_shifted_values(spark):
    values = [None, "", "a", "aa", "\x00", ",", "ÿ", "þ", "\ufffd", "null"]
    df = create_small_df(
        spark, product(values, repeat=3), "a string, b string, `c.d` string"
    )
    keys = df.select(
        fingerprint(["a", "b", "c.d"]), fingerprint(["c.d", "a", "b"])
    ).collect()
    assert len({key for key, _ in keys}) == len(values) ** 3
    assert all(key == reordered for key, reordered in keys)


@pytest.mark.parametrize("mean", [0, 0.2, 1.5, 40])
def test_poisson_samples_have_expected_mean_and_variance(spark, mean):
    poisson_col = sample_poisson(mean, sample_uniform(1, "id"))
    moments = spark.range(200_000).agg(avg(poisson_col), var_pop(poisson_col)).first()
    assert tuple(moments) == pytest.approx((mean, mean), rel=0.03)
