"""Tests for license scanning. The notices and their wording variations are synthetic."""

import textwrap

import pytest

from flowlake.llm import queries
from flowlake.llm.license_templates import TEMPLATES, LicenseTemplate
from flowlake.llm.licenses import scan_licenses
from tests.llm.texts import collect_sorted_by_id, make_corpus, make_prose

MIT = max((text for name, text in TEMPLATES if name == "MIT"), key=len)


def as_comment(text):
    return textwrap.indent(textwrap.fill(text, 60), " * ")


def test_each_template_matches_only_its_own_license(spark):
    names, template_texts = zip(*TEMPLATES)
    texts = [
        f"{make_prose(n)}\n{as_comment(text)}\n{make_prose(-n)}"
        for n, text in enumerate(template_texts)
    ]
    rows = collect_sorted_by_id(
        scan_licenses(make_corpus(spark, [*texts, "\n\n".join(template_texts)]))
    )
    assert [tuple(f.license for f in row.findings) for row in rows] == [
        *zip(names),
        names,
    ]
    assert all(
        f.confirmed and f.missing == f.added == [] for row in rows for f in row.findings
    )


def test_confirmation_depends_on_diff_from_template(spark):
    cases = {
        "Distributed under the Apache Licence, v2.": ("Apache-2.0", True, [], []),
        MIT.replace("AUTHORS", "WRITERS"): ("MIT", True, ["authors"], ["writers"]),
        MIT.replace("and/or sell", "and/or not sell"): ("MIT", False, [], ["not"]),
        "Licensed under the Apache License, Version 1.1": (
            "Apache-2.0",
            False,
            ["2"],
            ["1.1"],
        ),
        "This is not licensed under the MIT License.": ("MIT", False, [], ["not"]),
    }
    rows = collect_sorted_by_id(scan_licenses(make_corpus(spark, cases)))
    actual = [
        (f.license, f.confirmed, f.missing, f.added)
        for row in rows
        for f in row.findings
    ]
    assert actual == list(cases.values())
    assert [row.licenses for row in rows] == [["Apache-2.0"], ["MIT"], [], [], []]


def test_detects_notice_next_to_partial_match_of_longer_templates(spark):
    header = """Copyright (c) 2015 Acme. All rights reserved.
    This program is free software; you can redistribute it and/or modify it under the terms of the
    GNU General Public License version 2 as published by the Free Software Foundation."""
    (row,) = scan_licenses(make_corpus(spark, [header])).collect()
    assert row.licenses == ["GPL-2.0", "LicenseRef-All-Rights-Reserved"]


def test_detects_verbatim_notice_despite_low_compression_gain(spark):
    # The sentence fragments around the notice are synthetic.
    text = "multiple times in the same. All rights reserved. match statement, the interpreter may"
    (row,) = scan_licenses(make_corpus(spark, [text])).collect()
    assert row.licenses == ["LicenseRef-All-Rights-Reserved"]
    assert row.findings[0].reduction < 0.4


def test_spans_use_code_point_offsets_and_incidental_mentions_are_ignored(spark):
    notice = (
        "\U0001f600 é. All rights reserved. "
        + "A driving licence needs permission. " * 300
    )
    (row,) = scan_licenses(make_corpus(spark, [notice * 2])).collect()
    assert [f[1:3] for f in row.findings] == [
        (pos + 5, pos + 24) for pos in (0, len(notice))
    ]


def test_rejects_template_that_cannot_match_any_block(spark):
    with pytest.raises(ValueError, match="Beerware"):
        scan_licenses(
            make_corpus(spark, []),
            [LicenseTemplate("Beerware", "You can buy me a beer in return.")],
        )


def test_detects_all_notices_in_sample(spark, sample, sample_texts):
    notices = {
        "Apache-2.0": "under the apache license, version 2.0",
        "CC-BY-NC-4.0": "under cc by-nc 4.0",
        "GPL-3.0": "under the gnu general public license, version 3",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
        "MIT": "under the mit license",
    }
    assert [
        row.licenses
        for row in collect_sorted_by_id(queries.document_licenses(spark, sample))
    ] == [
        [name for name, notice in notices.items() if notice in text.lower()]
        for text in sample_texts.values()
    ]
