"""Run every query against empty tables and synthetic tables of valid edge-case rows."""

import pytest

from flowlake.queries.catalog import named_queries
from flowlake.queries.cross_checks import load_statements
from tests.building import (
    START_MS,
    cic_row,
    flows_between_hosts,
    csv_tables,
    message,
    unsw_row,
    write_tables,
)
from tests.comparing import assert_same_rows, run_sql

QUERIES = named_queries()
STATEMENTS = load_statements()

EMPTY_INPUT_ROW_COUNTS = {
    "approx_column_cardinality": 32,
    "audit_raw_lake": 2,
    "column_quality_profile": 32,
    "detector_feature_importance": 9,
    "feature_correlation": 81,
    "feature_correlation_sampled": 81,
    "stage_row_counts": 5,
    "verify_training_set": 4,
}


def edge_case_unsw_rows():
    attack_fields = dict(label="1", attack_cat="Port Scan", spkts="1", dpkts="2")
    return [
        *[unsw_row()] * 40,
        *(
            unsw_row(
                **attack_fields, stime=str(60 + n), dsport=str(n % 11), _ingest_ts=n
            )
            for n in range(61)
        ),
        *(
            unsw_row(**attack_fields, srcip="slow", dstip="a", stime=str(ts))
            for ts in (0, 300, 601, 601, 900)
        ),
        *(
            unsw_row(srcip=f"tied{n}", dsport="80", stime="5", _source_file="")
            for n in range(25)
        ),
        *(unsw_row(dsport="53", stime=str(3600 * hour)) for hour in range(1, 9)),
        unsw_row(**attack_fields, srcip="", stime="1"),
        unsw_row(**attack_fields, srcip="origin", dstip="slow"),
        unsw_row(**attack_fields, srcip="self", dstip="self", stime="-"),
        unsw_row(dur="1e-9", sbytes="9e15", dbytes="-5", label=None, _ingest_ts=-5),
        {"_dataset": "cic", "_source_file": "süd (1)+.csv", "_ingest_ts": 0},
    ]


def edge_case_cic_rows():
    return [
        cic_row(),
        cic_row(
            label="PortScan", destination_ip="slow", start_time="1969-12-31 23:59:59"
        ),
        cic_row(
            label=" \ufffd ", flow_duration="NaN", start_time="2024-02-30 10:00:00"
        ),
        cic_row(label=None, _ingest_ts=10),
        cic_row(label="", _ingest_ts=10),
    ]


def edge_case_messages():
    return [
        *(message(unsw_row(), key=b"unsw_3", partition=n % 2) for n in range(5)),
        message(
            {**unsw_row(_ingest_ts=START_MS + 9), "VLAN Tag": "1"},
            key=b"cic_007",
            at=60,
        ),
        message({**unsw_row(), "VLAN Tag": None}, key=b"unsw_" + b"9" * 18, at=120.5),
        message(unsw_row(_source_file=None, _ingest_ts="soon"), key=b"unsw_1"),
        message(unsw_row(_ingest_ts=2**63 - 1), key=b"\xff"),
        message({}, "cic-raw", key=b"cic_1\n"),
        message(cic_row(label="Bot"), "cic-raw", key=b"cic_0", at=-86_400),
        *(
            message(value, "cic-raw", partition=7)
            for value in (None, b"", b"\x96", b"{", b"[]")
        ),
        message(unsw_row(), "UNSW-RAW", at=90),
    ]


EDGE_CASE_FILES = {
    "/unsw/u.csv": [
        b"\xef\xbb\xbfdur, dur,Label",
        b" 1,\xc2\xa02,0",
        b"",
        b" ",
        b'a,"b',
        b",,,",
    ],
    "/unsw/more/u.csv": [b"label", b'"x"y"', b"\x96"],
    "/unsw/": [b"a"],
    "/cic/c.csv": None,
    "/health/c.csv": [b"queue", b"1"],
}

EDGE_CASE_PATHS = [
    "/data/raw/unsw/part_3.parquet",
    "/data/raw/unsw/part_00003.parquet",
    "/data/raw/unsw/part_4.parquet._COPYING_",
    "/data/raw/unsw/sub/part_9.parquet",
    "/data/raw/cic/PART_1.PARQUET",
    "//double//slash",
    "relative/file",
    "/top",
    "bare",
]


@pytest.fixture(scope="module")
def odd(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        **csv_tables(EDGE_CASE_FILES),
        raw_unsw=edge_case_unsw_rows(),
        raw_cic=edge_case_cic_rows(),
        topic_messages=edge_case_messages(),
        publish_log=[
            dict(dataset="cic", source_file="c.csv", rows_sent=5),
            dict(dataset="unsw", source_file="", rows_sent=26),
            dict(dataset="other", source_file="o.csv", rows_sent=0),
        ],
        lake_listing=[
            dict(file_path=path, size_bytes=2**40, replication=3)
            for path in EDGE_CASE_PATHS
        ],
        edge_flows=[
            *flows_between_hosts("a", "b", [60] * 12, first=-START_MS / 1000 - 300.5),
            *(
                row
                for host in (None, "", "a")
                for row in flows_between_hosts("a", host, [60] * 12)
            ),
            dict(src_ip="a", dst_ip="b"),
        ],
    )


@pytest.fixture(scope="module")
def odd_results(start_queries, odd):
    return start_queries(QUERIES, odd)


@pytest.fixture(scope="module")
def empty_results(start_queries, tmp_path_factory):
    return start_queries(QUERIES, write_tables(tmp_path_factory.mktemp("empty")))


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_edge_case_rows(odd_results, odd, name):
    rows = odd_results[name].result()
    assert rows
    if name in STATEMENTS:
        assert_same_rows(rows, run_sql(odd, STATEMENTS[name]))


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_input(empty_results, name):
    assert len(empty_results[name].result()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
