"""Extract known PII formats and other identifier-like values from text, with their context."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import pyarrow as pa

from flowlake.llm.workers import iter_matching_texts

PII_KINDS = ("email", "ip", "card", "phone")
MENTIONS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, by_format: boolean, value: string,"
    " patterns: array<string>>>"
)

_MAILBOX_CHARACTERS = frozenset(f"{string.ascii_letters}{string.digits}._%+-")
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehind does not affect the matches, but avoids retrying at every digit of a long number.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# A card number whose boundaries are unambiguous, even next to other numbers.
_COMPACT_CARD = re.compile(
    r"(?<![\w.+-])(?:[0-9]{13,19}|[0-9]{4}(?:-[0-9]{4}){3})(?![\w-]|\.[0-9])"
)
_MASK_CHAR = "\n"

_CANDIDATE = re.compile(
    r"""(?<![\w.+@-])(?:
        [\w.+-]+\ ?[\[(]at[\])]\ ?[\w-]+(?:(?:\.|\ ?[\[(]dot[\])]\ ?)[\w-]+)+  # disguised address
      | [\w.+-]*@\w[\w-]{2,}(?:\.[\w-]+)*                                      # address or handle
      | (?P<code>
            \+?\(?[0-9]+(?:(?:\)?[\ ./-]\(?|\))[0-9]+){1,8}(?![\w-])           # grouped digits
          | [A-Za-z_-]*[0-9][\w-]*                                             # letters and digits
        )
    )""",
    re.VERBOSE | re.IGNORECASE,
)
_MIN_CODE_DIGITS = 5
_PII_HINT = r"[0-9@]|[\[(][aA][tT][\])]"
_LINE_WITH_PII_HINT = re.compile(rf"(?:{_PII_HINT})[^\n]*")
_CONTEXT_WORD = re.compile(r"[^\W\d_]+")
_CONTEXT_CHARACTERS = 60


class MentionExtractor:
    """Extracts each text's mentions as ``MENTIONS_SCHEMA``. ``kind`` is null for unknown formats."""

    def __call__(self, texts: pa.StringArray) -> list[list[tuple]]:
        mentions: list[list[tuple]] = [[] for _ in range(len(texts))]
        for text_idx, text in iter_matching_texts(texts, _PII_HINT):
            # No identifier or context spans a line break.
            for hint_match in _LINE_WITH_PII_HINT.finditer(text):
                offset = text.rfind("\n", 0, hint_match.start()) + 1
                line = text[offset : hint_match.end()]
                mentions[text_idx] += [
                    (
                        kind,
                        offset + a,
                        offset + b,
                        by_format,
                        line[a:b].lower(),
                        _context_patterns(line, a, b),
                    )
                    for kind, a, b, by_format in _find_spans(line)
                ]
        return mentions


def _find_spans(line: str) -> Iterator[tuple[str | None, int, int, bool]]:
    """Yield format matches, then matches hidden by adjacent values, then unclassified candidates.

    Adjacent numbers merge into a single match that fails validation, so each pass masks its
    matches before the remaining text is searched again.
    """
    masked = line
    for matcher, by_format in (
        (_find_format_matches, True),
        (_find_compact_cards, False),
        (_find_format_matches, False),
    ):
        if spans := list(matcher(masked)):
            yield from ((*span, by_format) for span in spans)
            masked = _mask_spans(masked, spans)
    for match in _CANDIDATE.finditer(line):
        is_distinctive = not match["code"] or len(_digits(match)) >= _MIN_CODE_DIGITS
        if is_distinctive and _MASK_CHAR not in masked[match.start() : match.end()]:
            yield None, *match.span(), False


def _mask_spans(line: str, spans: list[tuple[str, int, int]]) -> str:
    characters = list(line)
    for _, start, end in spans:
        characters[start:end] = _MASK_CHAR * (end - start)
    return "".join(characters)


def _find_format_matches(line: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost matches of each PII format, skipping those that fail its validation."""
    prev_end = 0
    # Scanning backwards from each @ takes linear time, unlike a regex search for the local part.
    for domain in _MAIL_DOMAIN.finditer(line):
        start = domain.start()
        while start > prev_end and line[start - 1] in _MAILBOX_CHARACTERS:
            start -= 1
        if start < domain.start():
            prev_end = domain.end()
            yield "email", start, prev_end
    for match in _IP.finditer(line):
        if all(float(octet) <= 255 for octet in match[0].split(".")):
            yield "ip", *match.span()
    for match in _CARD.finditer(line):
        if 12 <= len(digits := _digits(match)) <= 19 and _passes_luhn(digits):
            yield "card", *match.span()
    for match in _PHONE.finditer(line):
        if 9 <= len(_digits(match)) <= 15:
            yield "phone", *match.span()


def _find_compact_cards(line: str) -> Iterator[tuple[str, int, int]]:
    for match in _COMPACT_CARD.finditer(line):
        if _passes_luhn(_digits(match)):
            yield "card", *match.span()


def _context_patterns(line: str, start: int, end: int) -> list[str]:
    """Build a value's context patterns: the previous word, the previous two, and one on each side."""
    before = _CONTEXT_WORD.findall(line, max(start - _CONTEXT_CHARACTERS, 0), start)[
        -2:
    ]
    after = _CONTEXT_WORD.findall(line, end, end + _CONTEXT_CHARACTERS)[:1]
    patterns = ([*before[-1:], "_"], [*before, "_"], [*before[-1:], "_", *after])
    return sorted(
        {" ".join(pattern).lower() for pattern in patterns if len(pattern) > 1}
    )


def _digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character in string.digits]


def _passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0
