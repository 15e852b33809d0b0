"""Strict JSON validation and lenient JSON path extraction.

Spark's JSON parsers normalize numbers, but 7.40 and 7.4 are different results in FHIR. Their
handling of duplicate keys also depends on a session setting. This module therefore validates with
the parser but extracts values verbatim from the source text. For duplicate keys, the last value
is used.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    btrim,
    coalesce,
    get,
    get_json_object,
    json_object_keys,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    reverse,
    struct,
    substring,
    transform,
    when,
)

from carelake.functions.binding import let

# Documents nested deeper than this are rejected.
MAX_DEPTH = 200

# Below the top level, path lookups can only skip sibling values nested up to this depth.
_PATH_DEPTH = 24

_STRING = r'"[^"\\]*(?:\\.[^"\\]*)*+"'

# Spark's parser accepts control characters and single quotes, so the first regex pass rejects them.
_STRICT_STRING = r'"[^"\\\x00-\x1f]*(?:\\.[^"\\\x00-\x1f]*)*+"'


def _build_value_pattern(depth: int, string_pattern: str = _STRING) -> str:
    """Build a regex for one value. Possessive quantifiers give linear time and low stack usage."""
    container, unquoted = "(?!)", r"""[^"'\[\]{}]*"""
    for _ in range(depth):
        container = (
            rf"[\[{{]{unquoted}(?:(?:{string_pattern}|{container}){unquoted})*+[\]}}]"
        )
    return rf"(?:{string_pattern}|{container}|[\w.+-]++)"


_MEMBER = rf"\G\s*+[{{,]\s*+({_STRICT_STRING}\s*+:\s*+({_build_value_pattern(MAX_DEPTH, _STRICT_STRING)}))"
_END = r"\G(?:\A\s*+\{)?\s*+\}[ \t\n\r]*+\z"


def parse_object(text: Column) -> Column:
    """Parse ``text`` into ``keys`` and raw ``values``; null unless it is exactly one object."""
    parsed = struct(
        json_object_keys(text).alias("keys"),
        regexp_extract_all(text, lit(f"{_MEMBER}|{_END}"), 2).alias("values"),
    )

    def null_if_invalid(obj: Column) -> Column:
        # The parser ignores trailing content, so require one extra match for the end of the input.
        return when(array_size(obj["values"]) == array_size(obj["keys"]) + 1, obj)

    return let(parsed, null_if_invalid)


def extract_members(text: Column) -> Column:
    """Extract each ``"key": value`` pair of a well-formed object, in the order of its ``keys``."""
    return regexp_extract_all(text, lit(_MEMBER), 1)


def _build_object_pattern(key: str, depth: int) -> str:
    """Build an object regex whose group 1 is the last value for ``key``, which may be escaped."""
    key_pattern = "".join(
        rf"(?:{re.escape(char)}|\\u(?i:{ord(char):04x}))" for char in key
    )
    value_pattern = _build_value_pattern(depth)
    pair_pattern = (
        rf'"{key_pattern}"\s*+:\s*+({value_pattern})|{_STRING}\s*+:\s*+{value_pattern}'
    )
    return rf"\{{\s*+(?:(?:{pair_pattern})\s*+,?\s*+)*+\}}"


def extract_value(text: Column, key: str, depth: int = MAX_DEPTH) -> Column:
    """Extract the raw JSON for ``key`` from well-formed ``text``, or an empty string if missing."""
    return regexp_extract(text, rf"\A{_build_object_pattern(key, depth)}", 1)


def get_member(document: Column, key: Column) -> Column:
    """Return the raw JSON for ``key`` in a parsed object, or null if missing."""
    keys = document["keys"]
    reverse_position = nullif(array_position(reverse(keys), key).cast("int"), lit(0))
    return get(document["values"], array_size(keys) - reverse_position)


def get_json_at_path(document: Column, path: str) -> Column:
    """Return the raw JSON at a path like ``$.name[0].family`` in a parsed object.

    A missing path returns an empty string or null.
    """
    key, *segments = re.findall(r"\[0\]|\w+", path)
    text = get_member(document, lit(key))
    for segment in segments:
        if segment == "[0]":
            text = regexp_extract(
                text, rf"\A\[\s*+({_build_value_pattern(_PATH_DEPTH)})", 1
            )
        else:
            text = extract_value(text, segment, _PATH_DEPTH)
    return text


def as_text(value: Column) -> Column:
    """Decode a JSON string, or return a number or boolean verbatim. Other values become null."""

    def decode_scalar(raw: Column) -> Column:
        is_string = raw.startswith('"')
        return (
            when(is_string & raw.contains("\\"), get_json_object(raw, "$"))
            .when(is_string, btrim(raw, lit('"')))
            .when(~substring(raw, 1, 1).isin("", "{", "[", "n"), raw)
        )

    return let(value, decode_scalar)


def get_scalar_at_path(document: Column, path: str) -> Column:
    """Return the scalar at ``path`` in a parsed object, or null if missing or not a scalar."""
    return as_text(get_json_at_path(document, path))


def get_array_at_path(document: Column, path: str, key: str | None = None) -> Column:
    """Return the raw JSON array elements at ``path`` in a parsed object; empty if not an array.

    If ``key`` is given, return each element's value for that key, or an empty string if missing.
    """
    value_pattern = _build_value_pattern(MAX_DEPTH)
    element_pattern = (
        f"(?:{_build_object_pattern(key, MAX_DEPTH)}|{value_pattern})"
        if key
        else f"({value_pattern})"
    )
    array_json = coalesce(get_json_at_path(document, path), lit(""))
    return regexp_extract_all(array_json, lit(rf"\G\s*+[\[,]\s*+{element_pattern}"), 1)


def find_first_element(
    document: Column, path: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return the first parsed object matching ``predicate`` in the array at ``path``, or null."""
    return get(
        F.filter(transform(get_array_at_path(document, path), parse_object), predicate),
        0,
    )
