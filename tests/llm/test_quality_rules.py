"""Tests for line-level cleaning, with counts checked against a pure Python reference."""

import random
import re
from collections import Counter

from flowlake.llm import queries
from flowlake.llm.quality_rules import QualityRules, clean_documents, evaluate_documents
from tests.llm.texts import collect_sorted_by_id, make_corpus, make_prose


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n for i, ngram in enumerate(trigrams) if counts[ngram] > 1 for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def test_counts_match_reference_on_random_texts(spark, either_ansi_mode):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "A",
        "\U0001f600",
        "#|",
        "\xa0",
        "\x1c",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\v",
    ]
    texts = [None, *("".join(rng.choices(fragments, k=size)) for size in range(400))]
    assert [
        row[1:7]
        for row in collect_sorted_by_id(evaluate_documents(make_corpus(spark, texts)))
    ] == [counted(text) for text in texts]


def test_base_rules_require_fifty_words_and_at_most_half_repeated(spark):
    def make_text(n_words, n_repeated=0):
        return " ".join(
            ["x"] * n_repeated + [f"w{n}." for n in range(n_words - n_repeated)]
        )

    rows = collect_sorted_by_id(
        evaluate_documents(
            make_corpus(
                spark,
                [make_text(49), make_text(50), make_text(50, 25), make_text(50, 26)],
            )
        )
    )
    assert [row.base_failed for row in rows] == [True, False, False, True]
    assert [row.kept for row in rows] == [False, True, True, False]


def test_each_rule_removes_only_matching_lines(spark):
    failing = {
        "navigation": ["Home | News | About us.", "» Read more"],
        "boilerplate": ["This site uses cookies.", "© 2020. All Rights Reserved."],
        "punctuation": [
            "no end at all",
            "Buy### now$$$ here.",
            "THIS LINE IS NOTHING BUT NOISE.",
        ],
    }
    passing = [
        'He said "no."',
        "",
        "Why?",
        " ",
        "这是一句话。",
        "A sentence ends here. Mostly",
        "",
    ]
    body = "\n".join([make_prose(1, 200), *passing, make_prose(2, 20)])
    texts = [f"{lines[0]}\n{body}\n{lines[1]}" for lines in failing.values()] + [
        f"{body}\nWhy?"
    ]
    rows = collect_sorted_by_id(evaluate_documents(make_corpus(spark, texts)))
    assert all(row.kept and row.clean_text == body for row in rows)
    removed_counts = [tuple(row[f"n_{rule}_lines"] for rule in failing) for row in rows]
    assert removed_counts == [(2, 0, 0), (0, 2, 0), (0, 0, 2), (0, 1, 0)]


def test_max_lost_share_threshold_is_inclusive(spark):
    body = make_prose(3)
    texts = [f"{body}\n{'x' * (len(body) - 1 + extra)}" for extra in (0, 1)]
    cleaned_df = clean_documents(
        make_corpus(spark, texts), QualityRules(max_lost_share=0.5)
    )
    assert cleaned_df.collect() == [(0, body)]


def test_cleaning_evaluates_rules_once_without_shuffles_or_udfs(spark, sample, capsys):
    clean_documents(spark.read.parquet(f"{sample}/documents.parquet")).explain()
    plan = capsys.readouterr().out
    assert plan.count("xxhash64") == 1 and not re.search("Exchange|Python|Arrow", plan)


def test_sample_results_match_reference_counts_and_quality_labels(
    spark, sample, sample_texts, sample_labels
):
    rows = collect_sorted_by_id(queries.quality_verdicts(spark, sample))
    assert [row[1:7] for row in rows] == list(map(counted, sample_texts.values()))
    labeled_rows = [
        row for row in rows if row.doc_id in sample_labels and not row.base_failed
    ]
    assert all(row.kept == sample_labels[row.doc_id]["quality"] for row in labeled_rows)
