"""Tests for format- and context-based PII detection. All addresses and numbers are synthetic."""

import hashlib
import random
import re
from itertools import product

import pyarrow as pa

from flowlake.llm import queries
from flowlake.llm.identifiers import MentionExtractor
from flowlake.llm.personal_data import (
    BootstrapConfig,
    bootstrap,
    find_personal_data,
    redact_personal_data,
)
from flowlake.operators.frames import create_small_df
from tests.llm.texts import collect_sorted_by_id, make_corpus


def digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_terms = (
        d * 2 - 9 * (d > 4) if i % 2 else d for i, d in enumerate(digits(text)[::-1])
    )
    return 12 <= len(digits(text)) <= 19 and sum(luhn_terms) % 10 == 0


FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 9 <= len(digits(text)) <= 15),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in FORMATS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_format_detection_matches_reference_regexes():
    rng = random.Random(0)
    fragments = [
        *"a_@.. -+(\né0",
        "12",
        "255.",
        "256.",
        "1.1.",
        "4111 ",
        "x@y.z",
        "+1 555",
        "0000",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(3000)]
    actual = [
        [m[:3] for m in mentions if m[3]]
        for mentions in MentionExtractor()(pa.array(texts))
    ]
    assert list(map(sorted, actual)) == [
        sorted(reference_spans(text)) for text in texts
    ]
    assert {kind for spans in actual for kind, _, _ in spans} == set(FORMATS)


def test_long_repetitive_input_does_not_take_quadratic_time():
    texts = [
        "1" * 300_000,
        "a" * 300_000 + "@",
        "1 " * 100_000,
        "@" * 100_000,
        "1." * 100_000,
    ]
    assert len(MentionExtractor()(pa.array(texts))) == 5


def test_sample_spans_include_regex_matches_and_adjacent_identifiers(
    spark, sample, sample_texts
):
    def serialize_spans(spans):
        return ",".join(
            ":".join(map(str, span)) for span in sorted(spans, key=lambda s: s[1])
        )

    for row in collect_sorted_by_id(queries.personal_data_spans(spark, sample)):
        text = sample_texts[row.doc_id]
        spans = reference_spans(text)
        extra_spans = [
            (match.lastgroup, *match.span())
            for match in re.finditer(
                r"(?P<card>\b\d{16}\b)|(?P<phone>\+1 \(\d+\) \d+-\d+)", text
            )
            if FORMATS[match.lastgroup][1](match[0])
            and not any(
                start < match.end() and match.start() < end for _, start, end in spans
            )
        ]
        counts = [sum(span[0] == kind for span in spans) for kind in FORMATS]
        digest = hashlib.sha256(serialize_spans(spans).encode()).hexdigest()
        assert row[1:] == (
            *counts,
            digest,
            serialize_spans(spans + extra_spans),
            len(extra_spans),
        )


def test_bootstrap_iteratively_discovers_new_formats_from_context(spark):
    seeds = [f"Please dial +1 555 010 {n:04} today." for n in range(60)]
    first_hop = [f"Or dial 555-02{n:02} instead." for n in range(18)]
    linking_texts = [f"Hotline: 555-02{n:02}" for n in range(18)]
    second_hop = "Hotline: 0800/77777"
    no_context = "It was 0800/77777 all along."
    duplicates = ["Invoice +1 555 010 9999"] * 30
    texts = [
        *seeds,
        *first_hop,
        *linking_texts,
        *duplicates,
        "Invoice 2024-0001",
        second_hop,
        no_context,
    ]
    docs = make_corpus(spark, texts)

    rows = collect_sorted_by_id(find_personal_data(docs))
    assert [len(row.spans) for row in rows] == [
        text != "Invoice 2024-0001" for text in texts
    ]
    (hop1_span,), (hop2_span,) = rows[len(seeds)].spans, rows[-1].spans
    assert (hop2_span.kind, no_context[hop2_span.start : hop2_span.end]) == (
        "phone",
        "0800/77777",
    )
    assert not hop2_span.by_format and hop2_span.confidence < hop1_span.confidence < 1
    assert not collect_sorted_by_id(
        find_personal_data(docs, settings=BootstrapConfig(passes=1))
    )[-1].spans


def make_chain_graph(spark, n_steps, width):
    """Build edges and seeds where each value shares a pattern with all values in the prior step."""
    values = spark.range((n_steps + 1) * width).selectExpr(
        "id AS value", f"id DIV {width} AS step"
    )
    patterns = values.filter("step > 0").selectExpr(
        "value AS pattern", "step - 1 AS step"
    )
    prev_step_edges = patterns.join(values, "step").select("pattern", "value")
    edges = prev_step_edges.union(patterns.selectExpr("pattern", "pattern AS value"))
    return edges, values.filter("step = 0").selectExpr("value", "'phone' AS kind")


def test_bootstrap_propagates_until_confidence_drops_below_threshold(spark, caplog):
    labeled_df = bootstrap(
        *make_chain_graph(spark, n_steps=7, width=200), BootstrapConfig()
    )
    assert sorted(row.value for row in labeled_df.collect()) == list(
        range(200 + 6 * 200)
    )
    assert "not settled" not in caplog.text


def test_bootstrap_warns_when_pass_limit_is_reached_before_convergence(spark, caplog):
    bootstrap(*make_chain_graph(spark, n_steps=2, width=30), BootstrapConfig(passes=1))
    assert "not settled after 1 passes" in caplog.text


def test_custom_seeds_add_new_pii_type_and_overlapping_spans_are_merged(spark):
    seed_rows = [(f"PX{n:06}", "passport") for n in range(9)]
    texts = [f"passport no. {value}" for value, _ in seed_rows]
    texts += [
        "\U0001f600 passport no. ZZ987654, a@example.com",
        "at +1 0000 0000 0009 now",
    ]
    seeds = create_small_df(spark, seed_rows, "value string, kind string")
    assert [
        row.text
        for row in collect_sorted_by_id(
            redact_personal_data(make_corpus(spark, texts), seeds)
        )[-2:]
    ] == [
        "\U0001f600 passport no. [PASSPORT], [EMAIL]",
        "at [PHONE] now",
    ]


def test_redacts_adjacent_identifiers(spark):
    values = {
        "PHONE": "+1 (569) 555-6633",
        "CARD": "4111111111111111",
        "IP": "192.0.2.198",
        "EMAIL": "ann.42@example.com",
    }
    pairs = list(product(values, repeat=2))
    texts = [f"see {values[first]} {values[second]} now" for first, second in pairs]
    assert [
        row.text
        for row in collect_sorted_by_id(redact_personal_data(make_corpus(spark, texts)))
    ] == [f"see [{first}] [{second}] now" for first, second in pairs]


def test_splits_adjacent_numbers_only_if_they_pass_validation(spark):
    texts = [
        "+1 (569) 555-6633 4111-1111-1111-1111",
        "4111111111111112 4111111111111113",
        "123456.4111111111111111 2020 2021",
    ]
    rows = collect_sorted_by_id(find_personal_data(make_corpus(spark, texts)))
    assert [
        [(s.kind, s.start, s.end, s.by_format) for s in row.spans] for row in rows
    ] == [
        [("phone", 0, 17, False), ("card", 18, 37, False)],
        [],
        [],
    ]
