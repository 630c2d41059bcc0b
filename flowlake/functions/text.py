"""Helpers for decoding and trimming strings and parsing paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    sha2,
    substring,
    substring_index,
    when,
)

# Unicode whitespace, plus the four ASCII separators that ``str.strip`` also removes.
WHITE_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"


def decode_utf8(raw: Column) -> Column:
    """Decode UTF-8 bytes, replacing each invalid sequence with U+FFFD."""
    return make_valid_utf8(raw.cast("string"))


def strip(text: Column) -> Column:
    """Strip all leading and trailing whitespace, unlike ``trim``, which only removes spaces."""
    return regexp_replace(
        text, rf"\A{WHITE_SPACE}++|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z", ""
    )


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def base_name(path: Column) -> Column:
    """Return the part of ``path`` after the last slash."""
    return substring_index(path, "/", -1)


def parent_folder(path: Column) -> Column:
    """Return the part of ``path`` before the last slash, or an empty string if it has no slash."""
    return regexp_extract(path, r"(?s)\A(.*)/", 1)


def folder_name(text: Column) -> Column:
    """Build a short, filesystem-safe ASCII directory name that is unique to ``text``."""
    slug = substring(regexp_replace(text, "[^A-Za-z0-9_.-]", "-"), 1, 60)
    return concat_ws("-", slug, substring(sha2(text, 256), 1, 24))
