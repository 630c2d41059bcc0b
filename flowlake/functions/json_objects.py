"""Strict parsing of message values that should each contain one JSON object.

``from_json`` is unsuitable: it ignores trailing text, keeps both values of a duplicate key,
rewrites ``1.50`` as ``1.5`` and cannot match ``Label`` to ``label``. Instead, each value is parsed
once with the standard library, in Arrow batches, and only the data a job needs is returned.

Each ``read_*`` function returns ``struct<fault, result>``. For valid input, ``fault`` is null.
Otherwise ``result`` is null and ``fault`` is the first applicable error code: ``empty``,
``bad_utf8``, ``bad_json``, ``not_object``. With ``lake_names``, keys are normalized to lake column
names. For duplicate or colliding keys, the last value is kept.
"""

from __future__ import annotations

import hashlib
import json
import re
import sys
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    lit,
    replace,
    split,
    struct,
    substr,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type

Members = dict[str, str | None]

# A message takes ten times its size as Python objects, so parse small slices to limit memory use.
_SLICE_ROWS = 500
_SIGNATURE_CACHE_SIZE = 1000

_STRING_LIST_TYPE = pa.list_(pa.string())
_FLAT_TYPES = frozenset({str, type(None)})
_WHITESPACE = re.compile(r"[ \t\r\n]*")
_PUNCTUATION = re.compile(r"[ \t\r\n,:]*")
_CLOSING_BRACKETS = {"{": "}", "[": "]"}
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


def read_members(value: Column, apart: Sequence[str] = ()) -> Column:
    """Return arrays of the ``apart`` fields' values and the remaining ``names`` and ``values``.

    Strings are unescaped; other values keep their original JSON text.
    """

    def split_members(members: Members) -> tuple:
        return (
            [members.pop(name, None) for name in apart],
            list(members),
            list(members.values()),
        )

    result_type = pa.struct(
        dict.fromkeys(["apart", "names", "values"], _STRING_LIST_TYPE)
    )
    return _read_objects(value, split_members, result_type, lake_names=False)


def read_values(
    value: Column, names: Sequence[str], *, lake_names: bool = False
) -> Column:
    """Extract the named fields as an array of values, with null for missing fields."""

    def extract_values(members: Members) -> list[str | None]:
        return list(map(members.get, names))

    return _read_objects(value, extract_values, _STRING_LIST_TYPE, lake_names)


def read_values_and_digest(
    value: Column, names: Sequence[str], *, ignore: str
) -> Column:
    """Extract the named lake columns, followed by a digest of all columns except ``ignore``.

    The digest is independent of field order and excludes null fields.
    """

    def extract_values_and_digest(members: Members) -> list[str | None]:
        non_null_names = sorted(
            [n for n, v in members.items() if v is not None and n != ignore]
        )
        # Decoded text never contains a lone surrogate, so it is a safe separator.
        serialized = "\ud800".join([*non_null_names, *map(members.get, non_null_names)])
        digest = hashlib.sha256(
            serialized.encode("utf-16-le", "surrogatepass")
        ).hexdigest()
        return [*map(members.get, names), digest]

    return _read_objects(
        value, extract_values_and_digest, _STRING_LIST_TYPE, lake_names=True
    )


def read_signature(value: Column) -> Column:
    """Return the object's signature: a string encoding its field names and null/empty flags.

    Decode it with ``signature_fields``. Millions of messages share a few signatures, so field
    counts can be aggregated per signature.
    """
    cache = _SignatureCache()
    return _read_objects(
        value, lambda members: cache.of(members)[1], pa.string(), False
    )


def read_lake_row(value: Column) -> Column:
    """Return the object's ``values``, its signature (``outline``) and the signature's id.

    The signature holds the lake column names. To keep the result small, ``outline`` is null if
    an earlier row in the same task already emitted it.
    """
    cache = _SignatureCache()

    def build_row(members: Members) -> tuple:
        signature_id, signature, is_new = cache.of(members)
        return signature_id, signature if is_new else None, list(members.values())

    row_type = pa.struct(
        {"outline_id": pa.binary(), "outline": pa.string(), "values": _STRING_LIST_TYPE}
    )
    return _read_objects(value, build_row, row_type, lake_names=True)


def signature_fields(signature: Column) -> Column:
    """Decode a signature into an array of ``struct<field, is_null, is_empty>``."""

    def decode_field(entry: Column) -> Column:
        name = replace(substr(entry, lit(2)), lit("%2C"), lit(","))
        return struct(
            replace(name, lit("%25"), lit("%")).alias("field"),
            entry.startswith("n").alias("is_null"),
            entry.startswith("e").alias("is_empty"),
        )

    return transform(array_remove(split(signature, ","), ""), decode_field)


def string_array_literal(names: Sequence[str]) -> Column:
    """Build an array of ``names``, sent to Spark as a single literal regardless of its size."""
    return signature_fields(lit(_encode_signature(dict.fromkeys(names))))["field"]


def normalize_column_name(name: str) -> str:
    """Lowercase a field name and replace spaces and slashes with underscores."""
    return name.lower().replace(" ", "_").replace("/", "_")


def _read_objects(
    value: Column,
    extract: Callable[[Members], object],
    result_type: pa.DataType,
    lake_names: bool,
) -> Column:
    output_type = pa.struct({"fault": pa.string(), "result": result_type})

    def read_slice(values: pa.Array) -> pa.Array:
        errors, results = [], []
        for error, members in map(_ObjectReader(lake_names).read, values.to_pylist()):
            errors.append(error)
            results.append(None if error else extract(members))
        arrays = [pa.array(errors, pa.string()), pa.array(results, result_type)]
        return pa.StructArray.from_arrays(arrays, fields=list(output_type))

    def read_json_objects(values: pa.Array) -> pa.Array:
        offsets = range(0, max(len(values), 1), _SLICE_ROWS)
        return pa.concat_arrays(
            [read_slice(values.slice(i, _SLICE_ROWS)) for i in offsets]
        )

    udf = arrow_udf(read_json_objects, from_arrow_type(output_type))
    # Mark the UDF nondeterministic to prevent filter pushdown from parsing every value again.
    return udf.asNondeterministic()(value)


def _encode_signature(members: Members) -> str:
    prefixes = {None: "n", "": "e"}
    return ",".join(
        prefixes.get(value, "*") + name.replace("%", "%25").replace(",", "%2C")
        for name, value in members.items()
    )


class _SignatureCache:
    def __init__(self) -> None:
        self._seen: dict[tuple, tuple[bytes, str, bool]] = {}

    def of(self, members: Members) -> tuple[bytes, str, bool]:
        """Return ``(signature_id, signature, is_new)``; ``is_new`` is true on a cache miss."""
        cache_key = (*members, *(member for member in members.items() if not member[1]))
        if cached := self._seen.get(cache_key):
            return cached
        if len(self._seen) > _SIGNATURE_CACHE_SIZE:
            self._seen.clear()
        signature = _encode_signature(members)
        signature_id = hashlib.sha256(signature.encode()).digest()[:16]
        self._seen[cache_key] = signature_id, signature, False
        return signature_id, signature, True


class _ObjectReader:
    def __init__(self, lake_names: bool) -> None:
        self._json = json.JSONDecoder(
            parse_int=str, parse_float=str, parse_constant=_reject_constant
        )
        self._lake_names = lake_names
        self._renamed: dict[tuple[str, ...], list[str]] = {}

    def read(self, value: bytes | None) -> tuple[str | None, Members | None]:
        if not value:
            return "empty", None
        try:
            text = value.decode()
            parsed = self._json.decode(text)
        except UnicodeDecodeError:
            return "bad_utf8", None
        except ValueError:
            return "bad_json", None
        except RecursionError:
            return self._read_deeply_nested(text)
        if not isinstance(parsed, dict):
            return "not_object", None
        members = self._rename(parsed) if self._lake_names else parsed
        is_flat = _FLAT_TYPES.issuperset(map(type, parsed.values()))
        has_surrogates = "\\" in text and ("\\ud" in text or "\\uD" in text)
        if is_flat and len(members) == len(parsed) and not has_surrogates:
            return None, members
        return None, self._read_one_by_one(text)

    def _read_deeply_nested(self, text: str) -> tuple[str | None, Members | None]:
        try:
            if _skip_whitespace(text, self._end_of_value(text, 0)) < len(text):
                return "bad_json", None
        except ValueError:
            return "bad_json", None
        if not text.startswith("{", _skip_whitespace(text, 0)):
            return "not_object", None
        return None, self._read_one_by_one(text)

    def _rename(self, members: Members) -> Members:
        names = tuple(members)
        renamed = self._renamed.get(names)
        if renamed is None:
            renamed = self._renamed[names] = [
                normalize_column_name(name) for name in names
            ]
        return dict(zip(renamed, members.values()))

    def _read_one_by_one(self, text: str) -> Members:
        """Parse a valid object with nested values, colliding keys or escaped surrogates."""
        members: Members = {}
        pos = _PUNCTUATION.match(text, text.index("{") + 1).end()
        while text[pos] != "}":
            name, pos = self._json.raw_decode(text, pos)
            start = _PUNCTUATION.match(text, pos).end()
            end = self._end_of_value(text, start)
            value = text[start:end]
            if value[0] in '"n':
                value = self._json.decode(value)
            value = value and _replace_lone_surrogates(value)
            members[
                _replace_lone_surrogates(
                    normalize_column_name(name) if self._lake_names else name
                )
            ] = value
            pos = _PUNCTUATION.match(text, end).end()
        return members

    def _end_of_value(self, text: str, pos: int) -> int:
        """Validate the value at ``pos`` and return its end offset.

        Avoids recursion to support any nesting depth.
        """
        bracket_stack: list[str] = []
        while True:
            if bracket_stack and bracket_stack[-1] == "}":
                _, pos = self._json.raw_decode(text, _expect_char('"', text, pos) - 1)
                pos = _expect_char(":", text, pos)
            pos = _skip_whitespace(text, pos)
            if closing_bracket := _CLOSING_BRACKETS.get(text[pos : pos + 1]):
                bracket_stack.append(closing_bracket)
                pos += 1
                if not text.startswith(closing_bracket, _skip_whitespace(text, pos)):
                    continue
            else:
                _, pos = self._json.raw_decode(text, pos)
            while bracket_stack and text.startswith(
                bracket_stack[-1], _skip_whitespace(text, pos)
            ):
                pos = _expect_char(bracket_stack.pop(), text, pos)
            if not bracket_stack:
                return pos
            pos = _expect_char(",", text, pos)


def _skip_whitespace(text: str, pos: int) -> int:
    return _WHITESPACE.match(text, pos).end()


def _expect_char(char: str, text: str, pos: int) -> int:
    pos = _skip_whitespace(text, pos)
    if not text.startswith(char, pos):
        raise ValueError(f"expected {char} at {pos}")
    return pos + 1


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _replace_lone_surrogates(text: str) -> str:
    return _LONE_SURROGATE.sub("\ufffd", text)


# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
