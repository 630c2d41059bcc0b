"""Test CSV line parsing against Python's ``csv.reader``. The malformed lines are synthetic."""

import csv
from itertools import product

from flowlake.functions import csv_fields
from tests.comparing import evaluate

LINES = [
    "".join(chars) for size in range(1, 8) for chars in product('a," ', repeat=size)
]


def parse_with_python_csv(line):
    """Return the line's fields, or ``None`` if an unterminated quote consumes the next line."""
    records = list(csv.reader([line, "next"]))
    return records[0] if len(records) == 2 else None


def test_count_split_and_strip_match_python_for_all_short_lines(spark):
    counts = evaluate(spark, csv_fields.count_fields, LINES)
    split = evaluate(spark, csv_fields.split_fields, LINES)
    stripped = evaluate(spark, csv_fields.stripped_fields, LINES)
    for line, count, fields, values in zip(LINES, counts, split, stripped):
        expected = parse_with_python_csv(line)
        if expected is None:
            assert count is None, line
        else:
            assert (count, fields) == (len(expected), expected), line
            assert values == [field.strip() for field in expected], line


def test_very_long_lines_are_parsed_without_truncation(spark):
    line = '"' + 'x"", ' * 200_000 + '",a' + " " * 200_000 + "b\u3000" + ',""' * 20_000
    (fields,) = evaluate(spark, csv_fields.stripped_fields, [line])
    assert [len(field) for field in fields] == [799_999, 200_002, *[0] * 20_000]
    assert evaluate(spark, csv_fields.count_fields, [line]) == [20_002]


def test_header_parsing_strips_leading_bom_quotes_and_whitespace(spark):
    header = '\ufeff" a,b",\u00a0Flow ID\t,\ufeffc\r'.encode()
    names = evaluate(spark, csv_fields.header_names, [header, b""], "binary")
    assert names == [["a,b", "Flow ID", "\ufeffc"], [""]]
