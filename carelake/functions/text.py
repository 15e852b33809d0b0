"""Cleaning, matching and hashing of text columns."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, md5, nullif, to_json, trim, when

NUMBER_PATTERN = r"^ *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"


def empty_to_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return empty_to_null(trim(text))


def read_number(text: Column) -> Column:
    """Parse decimal text as a finite double. ``7,4``, ``<0.1``, ``NaN`` and ``1d`` become null."""
    number = text.try_cast("double")
    return when(text.rlike(NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def contains_any(text: Column, words: Iterable[str]) -> Column:
    return any_of(text.contains(word) for word in words)


def first_label(rules: Mapping[str, Column], default: str | None = None) -> Column:
    """Return the label of the first matching rule, or ``default`` if none match."""
    (label, condition), *remaining_rules = rules.items()
    case_expr = when(condition, label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def surrogate_key(*columns: str) -> Column:
    """Return a stable hash of the key columns. JSON encoding avoids ambiguous concatenation."""
    return md5(to_json(array(*columns)))
