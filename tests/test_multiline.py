"""Tests for CSV records with multiline quoted fields. The malformed lines are synthetic."""

import csv
import random

from flowlake.datasets import UNSW
from flowlake.plans.publishing import ingest_drop
from flowlake.queries.ingestion import csv_multiline_records
from flowlake.sources.csv_drop import ListedFile, read_drop
from tests.building import csv_tables, write_tables
from tests.comparing import assert_same_rows, collect_dicts, run_sql, collect_tuples


def read_with_python_csv(path, columns, lines):
    """Parse (line number, text) pairs with Python's CSV reader and yield the records."""
    line_numbers, texts = zip(*lines)
    # Escape embedded line breaks: they are data, but csv.reader rejects them outside quotes.
    escaped_lines = [
        text.replace("\r", "").replace("\n", "") + "\n" for text in texts
    ]
    reader = csv.reader([*escaped_lines, "\n"])
    lines_read = 0
    for fields in reader:
        start_index = lines_read
        lines_read = reader.line_num
        if fields:
            status = {-1: "too_few_fields", 0: "accepted", 1: "too_many_fields"}[
                (len(fields) > len(columns)) - (len(fields) < len(columns))
            ]
            status = "unclosed_quote" if lines_read > len(lines) else status
            values = (f.replace("", "\r").replace("", "\n").strip() for f in fields)
            yield dict(
                file_path=path,
                first_line_no=line_numbers[start_index],
                last_line_no=line_numbers[min(lines_read, len(lines)) - 1],
                status=status,
                payload=dict(zip(columns, values)) if status == "accepted" else None,
            )


def expected_records(input_dir):
    lines = run_sql(input_dir, "SELECT * FROM csv_lines ORDER BY line_no")
    for file in run_sql(
        input_dir, "SELECT * FROM source_manifest JOIN csv_headers USING (file_path)"
    ):
        (columns,) = csv.reader([file["header_bytes"].decode("utf-8-sig")])
        file_lines = [line for line in lines if line["file_path"] == file["file_path"]]
        if file_lines := [
            (line["line_no"], line["line_bytes"].decode(errors="replace"))
            for line in file_lines
        ]:
            yield from read_with_python_csv(
                file["file_path"], [name.strip() for name in columns], file_lines
            )


def test_random_quoting_matches_python_csv_reader(spark, tmp_path):
    rng = random.Random(0)

    def make_random_line():
        return b"".join(
            rng.choices([b'"', b",", b',"', b"x", b"\x96"], k=rng.randrange(4))
        )

    files = {
        f"/unsw/{n}.csv": [b"a,b", *(make_random_line() for _ in range(200))]
        for n in range(8)
    }
    tables = csv_tables(files)
    for row in tables["csv_lines"]:
        row["line_no"] *= 3_700
    input_dir = write_tables(tmp_path, **tables)
    expected = list(expected_records(input_dir))
    assert len({record["status"] for record in expected}) == 4
    assert_same_rows(collect_dicts(csv_multiline_records(spark, input_dir)), expected)


def test_sample_drop_matches_python_csv_reader(spark, sample):
    assert_same_rows(
        collect_dicts(csv_multiline_records(spark, sample)),
        list(expected_records(sample)),
    )


def test_file_ingestion_preserves_line_breaks_when_multiline_is_enabled(
    spark, tmp_path, lake
):
    file = tmp_path / "a.csv"
    file.write_bytes(b'n,note\r\n1,"two\r\n\r\n""lines"""\r\n2,x\r\n3,"cut\r\n4,y')
    csv_drop = read_drop(
        spark, [ListedFile(str(file), "unsw", "unsw-raw")], multiline=True
    )
    ingest_drop(csv_drop, lake)
    assert collect_tuples(lake.read_raw()[UNSW], "n", "note") == [
        ("1", 'two\n\n"lines"'),
        ("2", "x"),
    ]
    rejected = collect_tuples(
        spark.read.parquet(lake.rejected_lines.path), "line_no", "reason"
    )
    assert rejected == [(6, "unclosed_quote"), (7, "unclosed_quote")]
