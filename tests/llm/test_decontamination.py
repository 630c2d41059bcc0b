"""Tests for fuzzy matching of benchmark items, checked against a reference edit distance."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from flowlake.llm import decontamination, queries
from flowlake.llm.cgk import CgkHasher
from flowlake.llm.decontamination import LeakSearchConfig, drop_contaminated, find_leaks
from flowlake.llm.words import closest_passage
from flowlake.operators.frames import create_small_df
from tests.llm.texts import collect_sorted_by_id, make_corpus, edit_distance, words


def make_benchmark(spark, texts):
    return create_small_df(spark, enumerate(texts), "item_id long, text string")


def apply_random_edits(item, n_edits, rng):
    edited = list(item)
    for pos in sorted(rng.sample(range(len(item)), n_edits), reverse=True):
        edited[pos : pos + 1] = rng.choice([["changed"], ["added", edited[pos]], []])
    return edited


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), min_size=1), st.lists(st.integers(0, 2)))
def test_closest_passage_minimizes_edit_distance(pattern, symbols):
    edits, start, end = closest_passage(np.array(pattern), np.array(symbols))
    assert edits == edit_distance(pattern, symbols, True)
    assert edits == edit_distance(pattern, symbols[start:end])


def test_cgk_walks_realign_after_insertion():
    texts = np.random.default_rng(0).integers(2**32, size=(200, 61), dtype=np.uint32)
    original = np.delete(texts, 2, axis=1)
    inserted = texts[:, :60].copy()
    hasher = CgkHasher(60, n_walks=4)
    assert (original != inserted).mean() > 0.95
    assert (hasher.embed(original) != hasher.embed(inserted)).mean() < 0.3


def test_meets_recall_target_at_max_edits_without_false_positives(spark):
    rng = random.Random(0)
    items = [
        words(f"item {n}", size)
        for n, size in enumerate([5, 9, 14, 23, 37, 59, 74, 160])
    ]
    injected = [
        (
            item_id,
            words(n, 9)
            + apply_random_edits(item, len(item) // 5 + (n > 39), rng)
            + words(-n, n % 3),
        )
        for item_id, item in enumerate(items)
        for n in range(45)
    ]
    distances = [
        edit_distance(items[item_id], text, True) for item_id, text in injected
    ]
    expected = {
        (doc_id, item_id, distances[doc_id])
        for doc_id, (item_id, _) in enumerate(injected)
        if distances[doc_id] <= len(items[item_id]) // 5
    }
    docs = make_corpus(spark, [" ".join(text) for _, text in injected])
    rows = find_leaks(docs, make_benchmark(spark, map(" ".join, items))).collect()
    actual = {
        (row.doc_id, leak.item_id, leak.edits) for row in rows for leak in row.leaks
    }
    assert (
        len(expected) < len(injected)
        and actual <= expected
        and len(actual) >= 0.95 * len(expected)
    )


def test_matching_ignores_case_and_punctuation_in_all_blocks(spark):
    items = [
        "Was ist die Größe Éines Apfels?",
        None,
        "",
        "too short",
        "今天天气很好",
        "a a a a a a",
    ]
    texts = ["\U0001f600 was IST,\ndie größe -- éines apfels!", "too short"]
    texts += ["他说今天天气很好吧", "a " * 99]
    config = LeakSearchConfig(block_bytes=1)
    rows = collect_sorted_by_id(
        find_leaks(make_corpus(spark, texts), make_benchmark(spark, items), config)
    )
    assert [row.leaks for row in rows] == [
        [(0, 0, 6, 2, 36)],
        [],
        [(4, 0, 6, 2, 8)],
        [(5, 0, 6, 0, 11)],
    ]


def test_short_items_match_exactly_and_skipped_count_is_logged(spark, caplog):
    # The questions and surrounding text are synthetic.
    thai = "เมืองหลวงของประเทศไทยคืออะไร"
    phrases = "ข้อใดเป็นผลไม้ มะม่วง ข้าว หรือปลา"
    items = ["Define photosynthesis.", thai, phrases, "too short", "yes", "?"]
    texts = [
        "\U0001f600 DEFINE:\nphotosynthesis! Define photosynthesis.",
        f"ถามว่า{thai}ครับ",
    ]
    texts += [
        f"ถามว่า{phrases}ครับ",
        phrases,
        "redefine photosynthesis",
        "define photosynthesises",
    ]
    texts += ["yes, too short to define", "photosynthesis", thai[:-1], "", None]
    for config in (LeakSearchConfig(), LeakSearchConfig(block_bytes=1)):
        caplog.clear()
        rows = collect_sorted_by_id(
            find_leaks(
                make_corpus(spark, texts).coalesce(1),
                make_benchmark(spark, items),
                config,
            )
        )
        assert [row.leaks for row in rows[:4]] == [
            [(0, 0, 2, 2, 24)],
            [(1, 0, 1, 6, 6 + len(thai))],
            [(2, 0, 4, 6, 6 + len(phrases))],
            [(2, 0, 4, 0, len(phrases))],
        ]
        assert not any(row.leaks for row in rows[4:])
        assert caplog.messages == ["benchmark items too short to be searched: 3"]


def test_verification_is_limited_to_a_window_around_each_match(monkeypatch):
    items = [" ".join(words(f"item {n}", 20 + n % 70)) for n in range(300)]
    text, window_sizes = " ".join(items), []

    def closest_passage_spy(pattern, symbols):
        window_sizes.append(len(symbols))
        return closest_passage(pattern, symbols)

    monkeypatch.setattr(decontamination, "closest_passage", closest_passage_spy)
    index = decontamination._BenchmarkIndex(list(enumerate(items)), LeakSearchConfig())
    _, leaks = decontamination._LeakScanner(index)(pa.array(["no item", text]))
    spans = [
        (item_id, edits, text[start:end])
        for item_id, edits, _, start, end in sorted(leaks)
    ]
    assert spans == [(item_id, 0, item) for item_id, item in enumerate(items)]
    assert max(window_sizes) < len(text.split()) / 10


def test_multi_block_search_keeps_clean_rows_without_checkpointing_text(spark):
    items = [" ".join(words(f"item {n}", 12)) for n in range(3)]
    rows = [
        (None, items[0]),
        (None, "clean"),
        (1, None),
        (1, items[1]),
        (2, items[2]),
    ] * 2
    docs = create_small_df(spark, rows, "doc_id long, text string").selectExpr(
        "*", "7 AS leaks"
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    clean_rows = drop_contaminated(
        docs, make_benchmark(spark, items), LeakSearchConfig(block_bytes=1)
    ).collect()
    assert (
        sorted(map(tuple, clean_rows), key=str)
        == [(1, None, 7)] * 2 + [(None, "clean", 7)] * 2
    )
    new_files = set(checkpoint_dir.rglob("*.parquet")) - existing_files
    columns = {name for file in new_files for name in pq.read_schema(file).names}
    assert columns == {"text_key", "leak", "leaks"}


def test_sample_leaks_match_substring_search(spark, sample, sample_texts):
    items = pq.read_table(f"{sample}/benchmark.parquet").to_pylist()
    expected = {
        (doc_id, item["item_id"])
        for doc_id, text in sample_texts.items()
        for item in items
        if item["text"].casefold() in text.casefold()
    }
    assert (
        expected
        and {row[:2] for row in queries.benchmark_leaks(spark, sample).collect()}
        == expected
    )
