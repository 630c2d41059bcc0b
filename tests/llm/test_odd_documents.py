"""Operator and stage edge cases: nulls, duplicates, long texts, column conflicts, empty tables."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from flowlake.llm import queries
from flowlake.llm.secret_scan import SecretFilter, find_candidates, scan_secrets
from flowlake.operators.frames import create_small_df
from tests.llm.texts import DOCUMENT_SCHEMA, make_prose

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    """doc id kept clean_text fingerprint leaks spans score label hits ids n_tokens part
    start text_key spread path value word n_kept _salt a.b `""".split()
)

# The benchmark item, insult, email address and token are synthetic.
BENCHMARK_ITEM = "Which made-up river flows through the made-up town?"
FLAGGED_TEXT = f"{make_prose(1)}\nYou idiot, write to a@example.com, token=q8Zk2LmP0vXw. {BENCHMARK_ITEM}"
FLAGGED_TEXT += "\nReleased under the MIT License."
LONG_TEXT = f"{make_prose(2, 150_000)}\n{FLAGGED_TEXT}"
TEXTS = [
    (None, None),
    (None, make_prose(3)),
    (None, make_prose(3)),
    (1, ""),
    (2, FLAGGED_TEXT),
    (2, FLAGGED_TEXT),
    (2, make_prose(4)),
    (3, LONG_TEXT),
    (4, make_prose(4)),
]
IDS = Counter(doc_id for doc_id, _ in TEXTS)


def scanned_secrets(spark, folder):
    docs = queries.read_documents(spark, folder)
    unlabeled_df = find_candidates(docs).withColumn("label", lit(None).cast("int"))
    return scan_secrets(docs, SecretFilter.fit(unlabeled_df), col("source"))


def as_query(stage):
    return lambda spark, folder: stage(
        spark, queries.read_documents(spark, folder), folder
    )


JOBS = {
    "licenses": queries.document_licenses,
    "toxicity": queries.toxicity_scores,
    "groups": queries.near_duplicate_groups,
    "verdicts": queries.quality_verdicts,
    "personal_data": queries.personal_data_spans,
    "leaks": queries.benchmark_leaks,
    "secrets": scanned_secrets,
    "tokens": queries.stored_tokens,
    "quality": queries.quality_scores,
    **{name: as_query(stage) for name, stage in corpus_pipeline.STAGES},
}


def start_jobs(spark, folder, texts):
    rows = [(doc_id, text, None, None, None) for doc_id, text in texts]
    extra_cols = [lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    labels = [(None, 1, 1), (1, None, None), (2, 1, 1), (2, 1, 1), (3, 0, 0), (9, 0, 0)]
    items = [(None, BENCHMARK_ITEM), (None, BENCHMARK_ITEM), (1, None)]
    tables = {
        "documents": create_small_df(spark, rows, DOCUMENT_SCHEMA).select(
            "*", *extra_cols
        ),
        "labels": create_small_df(
            spark, labels if texts else [], "doc_id long, quality int, toxic int"
        ),
        "benchmark": create_small_df(
            spark, items if texts else [], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    with ThreadPoolExecutor(4) as pool:
        futures = {
            n: pool.submit(lambda job: job(spark, folder).collect(), JOBS[n])
            for n in JOBS
        }
    return lambda name: futures[name].result()


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    return start_jobs(spark, str(tmp_path_factory.mktemp("odd")), TEXTS)


@pytest.fixture(scope="module")
def result_of_nothing(spark, tmp_path_factory):
    return start_jobs(spark, str(tmp_path_factory.mktemp("empty")), [])


def count_doc_ids(rows, predicate=lambda row: True):
    return Counter(row.doc_id for row in rows if predicate(row))


@pytest.mark.parametrize(
    ("name", "is_marked"),
    [
        ("licenses", lambda row: row.licenses == ["MIT"]),
        ("toxicity", lambda row: row.n_hits == 1),
        ("personal_data", lambda row: row.n_email == 1),
    ],
)
def test_reports_preserve_all_rows_and_scan_long_texts_in_full(result, name, is_marked):
    assert count_doc_ids(result(name)) == IDS and count_doc_ids(
        result(name), is_marked
    ) == {2: 2, 3: 1}


def test_finding_counts_for_duplicate_rows(result):
    assert count_doc_ids(result("leaks")) == {2: 2, 3: 1}
    assert count_doc_ids(result("secrets"), lambda row: row.is_secret) == {2: 1, 3: 1}


@pytest.mark.parametrize("name", ["toxicity", "quality"])
def test_every_row_has_a_score(result, name):
    assert count_doc_ids(result(name), lambda row: 0 <= row.score <= 1) == IDS


def test_null_and_empty_texts_have_zero_words_and_share_a_duplicate_group(result):
    assert count_doc_ids(result("verdicts"), lambda row: row.n_words == 0) == {
        None: 1,
        1: 1,
    }
    assert count_doc_ids(result("verdicts"), lambda row: row.kept) == IDS - Counter(
        [None, 1]
    )
    assert Counter(
        (row.doc_id, row.component_id) for row in result("groups")
    ) == Counter(
        [(None, 1), (None, None), (None, None), (1, 1), *[(2, 2)] * 3, (3, 3), (4, 2)]
    )


def test_all_rows_are_tokenized_and_packed_and_null_ids_sort_first(result):
    token_rows = sorted(result("tokens"), key=lambda row: row.start)
    assert [row.doc_id for row in token_rows] == [doc_id for doc_id, _ in TEXTS]
    assert count_doc_ids(token_rows, lambda row: row.n_tokens == 1) == {None: 1, 1: 1}
    first_chunks = [chunk for chunk in result("packing") if chunk.start == 0]
    assert count_doc_ids(first_chunks) == IDS
    assert sum(c.length for c in result("packing")) == sum(
        c.doc_tokens for c in first_chunks
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality_rules", [row for row in TEXTS if row[1]]),
        ("simhash_near_dedup", [TEXTS[n] for n in (1, 3, 4, 6, 7)]),
        (
            "benchmark_decontamination",
            [row for row in TEXTS if BENCHMARK_ITEM not in (row[1] or "")],
        ),
        (
            "pii_redaction",
            [(n, t and t.replace("a@example.com", "[EMAIL]")) for n, t in TEXTS],
        ),
    ],
)
def test_stages_return_expected_rows_and_preserve_columns(result, name, expected):
    rows = result(name)
    assert Counter(row[:2] for row in rows) == Counter(expected)
    assert all(
        list(row[5:]) == list(row.asDict())[5:] == CONFLICTING_COLUMNS for row in rows
    )
    assert all(row.n_chars in (None, len(row.text or "")) for row in rows)


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows(result_of_nothing, name):
    assert result_of_nothing(name) == []
