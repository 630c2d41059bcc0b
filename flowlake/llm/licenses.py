"""License detection using conditional compression.

A text block compresses much better when the template it was copied from is used as the zstandard
dictionary. This ranks the templates, but cannot distinguish "version 2" from "version 3" and may
miss short notices, so it only determines the order of the word-level comparisons. The job is a
single scan: templates are sent to the executors and no data is shuffled.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from difflib import SequenceMatcher
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, sort_array

from flowlake.llm.license_templates import TEMPLATES, LicenseTemplate
from flowlake.llm.words import closest_passage
from flowlake.llm.workers import iter_matching_texts, make_text_udf

LICENSE_CUE_PATTERN = (
    r"(?i)licen[cs]|copyright|rights\s+reserved|permission|distribut|warrant|liab"
    r"|(?:released|published|available)\s+under"
)

# Spelling variants and verbs that are interchangeable in a license grant.
_SYNONYMS = {
    "licence": "license",
    "licenced": "licensed",
    "released": "licensed",
    "published": "licensed",
    "distributed": "licensed",
    "available": "licensed",
    "v": "version",
    "https": "http",
}
_NEGATIONS = frozenset("neither never no non nor not without".split())
# Adding or removing any of these words, or a number, indicates a different license.
_DISTINGUISHING_WORDS = _NEGATIONS | frozenset(
    """affero agpl apache bsd cc commercial eclipse except gnu gpl isc later lesser lgpl mit mozilla
    nc nd noderivatives noncommercial only sa sharealike""".split()
)
# Captures words and version numbers, but not numbered list markers.
_TOKEN = re.compile(r"(?m)^[^\w\n]*\d[.)] |(\d+(?:\.\d+)*|[^\W\d_]+)")
_FINDINGS_SCHEMA = (
    "array<struct<license: string, start: int, end: int, reduction: double, confirmed: boolean,"
    " n_matched: int, missing: array<string>, added: array<string>>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    cue_pattern: str = LICENSE_CUE_PATTERN,
    max_edit_ratio: float = 0.25,
) -> DataFrame:
    """Return ``doc_id``, the sorted confirmed ``licenses`` and all ``findings`` for each row.

    Candidate blocks are extracted around matches of ``cue_pattern``, which must match every
    template. A finding is a passage whose word-level edit distance from a template is at most
    ``max_edit_ratio`` times the template's word count. It includes the span in code points, the
    size ``reduction`` relative to the bytes saved on the template itself, and the ``missing`` and
    ``added`` words. It is not ``confirmed`` if any of these is a number, negation or license name.

    When findings overlap, the one with the highest score (matched words minus differences) is kept.
    Ties prefer confirmed findings, then the first license by name. Null and empty texts have no
    findings, and long texts are not truncated. Duplicate rows and null IDs are scanned normally;
    other columns are ignored.
    """
    if licenses_without_cue := [
        name for name, text in templates if not re.search(cue_pattern, text)
    ]:
        raise ValueError(f"no cue occurs in the templates of {licenses_without_cue}")
    scan_udf = make_text_udf(
        docs.sparkSession,
        _FINDINGS_SCHEMA,
        _LicenseScanner,
        templates,
        cue_pattern,
        max_edit_ratio,
    )
    confirmed_licenses = F.filter("findings", lambda finding: finding["confirmed"])[
        "license"
    ]
    return docs.select("doc_id", scan_udf("text").alias("findings")).select(
        "doc_id",
        sort_array(array_distinct(confirmed_licenses)).alias("licenses"),
        "findings",
    )


class _Finding(NamedTuple):
    license: str
    start: int
    end: int
    reduction: float
    confirmed: bool
    n_matched: int
    missing: list[str]
    added: list[str]

    def lead(self) -> int:
        return self.n_matched - len(self.missing) - len(self.added)

    def rank(self) -> tuple:
        return -self.lead(), not self.confirmed, self.license, self.start


class _CompiledTemplate:
    """A template's normalized words and a compressor that uses them as a raw dictionary."""

    def __init__(self, template: LicenseTemplate) -> None:
        self.license = template.license
        self.words = [
            _normalize_token(token)
            for token in _tokenize(template.text, 0, len(template.text))
        ]
        self._counts, content = Counter(self.words), _content(self.words)
        self.compress = _build_compressor(content)
        self.own_saving = max(
            len(_build_compressor(b"")(content)) - len(self.compress(content)), 1
        )

    def n_absent(self, word_counts: Counter[str]) -> int:
        """Count the template words missing from a block with the given ``word_counts``."""
        shared = self._counts.keys() & word_counts.keys()
        return len(self.words) - sum(
            min(self._counts[word], word_counts[word]) for word in shared
        )


class _LicenseScanner:
    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        cue_pattern: str,
        max_edit_ratio: float,
    ) -> None:
        self._cues = re.compile(cue_pattern)
        self._max_edit_share = max_edit_ratio
        self._wordings = list(map(_CompiledTemplate, templates))
        self._compress = _build_compressor(b"")
        # Double both sizes to allow for edits, comment markers and indentation.
        self._stride = 2 * max(
            (len(template.words) for template in self._wordings), default=1
        )
        self._reach = 2 * max(
            (self._longest_without_cue(text) for _, text in templates), default=0
        )

    def __call__(self, texts: pa.StringArray) -> list[list[_Finding]]:
        findings: list[list[_Finding]] = [[] for _ in range(len(texts))]
        for row_index, text in iter_matching_texts(texts, self._cues.pattern):
            candidates = [f for block in self._blocks(text) for f in self._read(block)]
            covered = bytearray(len(text))
            for finding in sorted(candidates, key=_Finding.rank):
                if not any(covered[finding.start : finding.end]):
                    covered[finding.start : finding.end] = b"\1" * (
                        finding.end - finding.start
                    )
                    findings[row_index].append(finding)
            findings[row_index].sort(key=lambda finding: finding.start)
        return findings

    def _longest_without_cue(self, text: str) -> int:
        """Return the window radius needed around each cue to cover the whole template."""
        offsets = [cue.start() for cue in self._cues.finditer(text)]
        return max(
            offsets[0],
            len(text) - offsets[-1],
            *((b - a) // 2 for a, b in pairwise(offsets)),
        )

    def _blocks(self, text: str) -> Iterator[list[re.Match]]:
        """Yield token blocks around cues, splitting long spans with overlap so any template fits."""
        spans: list[list[int]] = []
        for cue in self._cues.finditer(text):
            if not spans or cue.start() - self._reach > spans[-1][1]:
                spans.append([max(cue.start() - self._reach, 0), 0])
            spans[-1][1] = cue.start() + self._reach
        for tokens in (_tokenize(text, *span) for span in spans):
            for start in range(0, max(len(tokens) - self._stride, 1), self._stride):
                yield tokens[start : start + 2 * self._stride]

    def _read(self, block: list[re.Match]) -> Iterator[_Finding]:
        """Yield the best finding in a block, then repeat on the tokens before and after it."""
        pending = [block]
        while pending:
            tokens = pending.pop()
            if best := self._best(tokens):
                yield best
                pending.append([token for token in tokens if token.end() <= best.start])
                pending.append([token for token in tokens if token.start() >= best.end])

    def _best(self, tokens: list[re.Match]) -> _Finding | None:
        """Return the top-ranked finding across all templates, or None if nothing matches."""
        words = list(map(_normalize_token, tokens))
        best = None
        for bytes_saved, n_absent, template in self._candidates(words):
            # An absent word counts as both unmatched and missing, so it lowers the score by two.
            if best and len(template.words) - 2 * n_absent < best.lead():
                continue
            if finding := self._compare(
                bytes_saved / template.own_saving, template, tokens, words
            ):
                best = min(best or finding, finding, key=_Finding.rank)
        return best

    def _candidates(self, words: list[str]) -> list[tuple[int, int, _CompiledTemplate]]:
        """Return (bytes saved, absent word count, template) tuples, by bytes saved descending.

        Each absent word costs one edit, so templates with too many can be safely pruned.
        """
        word_counts = Counter(words)
        content = _content(words)
        baseline_size = len(self._compress(content))
        candidates = [
            (baseline_size - len(template.compress(content)), n_absent, template)
            for template in self._wordings
            if (n_absent := template.n_absent(word_counts))
            <= self._max_edit_share * len(template.words)
            and n_absent < len(template.words)
        ]
        return sorted(candidates, key=lambda candidate: -candidate[0])

    def _compare(
        self,
        reduction: float,
        template: _CompiledTemplate,
        tokens: list[re.Match],
        words: list[str],
    ) -> _Finding | None:
        edit_distance, start, end = closest_passage(
            np.array(template.words), np.array(words, str)
        )
        if edit_distance > self._max_edit_share * len(template.words):
            return None
        passage = words[start:end]
        missing, added = [], [word for word in words[:start][-1:] if word in _NEGATIONS]
        opcodes = SequenceMatcher(
            None, template.words, passage, autojunk=False
        ).get_opcodes()
        for tag, i1, i2, j1, j2 in opcodes:
            if tag != "equal":
                missing += template.words[i1:i2]
                added += passage[j1:j2]
        confirmed = not any(
            word in _DISTINGUISHING_WORDS or word[0].isdigit()
            for word in missing + added
        )
        span = tokens[start].start(), tokens[end - 1].end()
        n_matched = len(template.words) - len(missing)
        return _Finding(
            template.license, *span, reduction, confirmed, n_matched, missing, added
        )


def _tokenize(text: str, start: int, end: int) -> list[re.Match]:
    return [token for token in _TOKEN.finditer(text, start, end) if token[1]]


def _normalize_token(token: re.Match) -> str:
    word = token[1].lower().removesuffix(".0")
    return _SYNONYMS.get(word, word)


def _content(words: list[str]) -> bytes:
    """Encode words with trailing padding, since zstandard does not match the last input bytes."""
    return " ".join(["", *words, ""]).encode() + bytes(range(16))


def _build_compressor(dictionary: bytes) -> Callable[[bytes], bytes]:
    """Build a lazy-matching compressor; faster strategies miss short notices in unrelated text."""
    return zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(
            dictionary, zstandard.DICT_TYPE_RAWCONTENT
        ),
        compression_params=zstandard.ZstdCompressionParameters(
            window_log=15,
            hash_log=12,
            chain_log=12,
            min_match=6,
            strategy=zstandard.STRATEGY_LAZY2,
        ),
    ).compress
