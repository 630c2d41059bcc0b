"""Parse CSV lines when the number of columns varies by file.

``from_csv`` requires one schema for all rows and cannot distinguish missing fields from empty
ones. Quoting follows RFC 4180: a double quote opens a quoted section only at the start of a
field. Inside it, commas are literal and a doubled quote is an escaped quote.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
    zip_with,
)

from flowlake.functions.text import WHITE_SPACE, decode_utf8, strip

_OPENING_QUOTE = r'(?<![^,])"'
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
# Matches a comma and the next field. Group 1 is the quoted section, group 2 the unquoted text.
_FIELD = rf'\G,(?:"({_QUOTED_TEXT})"?)?([^,]*+)'
# Matches whitespace next to a comma, a quote or either end of the line.
_PADDING = rf'(?s){WHITE_SPACE}(?:(?![^,"])|(?<![^,"].))'


def count_fields(line: Column) -> Column:
    """Count the fields in ``line``, or return null if it has an unclosed quote."""
    masked = regexp_replace(line, f'{_OPENING_QUOTE}{_QUOTED_TEXT}"', "_")
    return when(~line.contains('"'), _count_commas(line) + 1).when(
        ~masked.rlike(_OPENING_QUOTE), _count_commas(masked) + 1
    )


def rejection_reason(n_fields: Column, n_expected: Column) -> Column:
    """Return the rejection reason for a ``count_fields`` result, or null for a valid record."""
    return (
        when(n_fields == n_expected, None)
        .when(n_fields < n_expected, "too_few_fields")
        .when(n_fields > n_expected, "too_many_fields")
        .otherwise("unclosed_quote")
    )


def split_fields(line: Column) -> Column:
    """Split ``line`` into an array of unquoted fields."""
    delimited = concat(lit(","), line)
    unquoted = zip_with(
        regexp_extract_all(delimited, lit(_FIELD), 1),
        regexp_extract_all(delimited, lit(_FIELD), 2),
        lambda quoted, rest: concat(replace(quoted, lit('""'), lit('"')), rest),
    )
    return when(line.contains('"'), unquoted).otherwise(split(line, ","))


def stripped_fields(line: Column) -> Column:
    """Split ``line`` into unquoted fields and strip their surrounding whitespace."""
    fields = split_fields(line)
    return when(may_be_padded(line), transform(fields, strip)).otherwise(fields)


def may_be_padded(line: Column) -> Column:
    """Check whether any field may need stripping, using one scan instead of one per field."""
    return line.rlike(_PADDING)


def header_names(header_bytes: Column) -> Column:
    """Parse the column names from a header line, removing any byte-order mark (BOM)."""
    return stripped_fields(regexp_replace(decode_utf8(header_bytes), r"\A\uFEFF", ""))


def _count_commas(text: Column) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(",")))
