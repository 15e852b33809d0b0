"""Generate candidate PII spans and extract the features used to classify them.

No pattern recurses or backtracks more than linearly, so a megabyte of digits or letters is safe.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    forall,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
)

from carelake.functions.binding import let
from carelake.llm.spans import build_span, find_matches

KINDS = ("email", "ip", "card", "phone", "ssn")

_CONTEXT_CHARACTERS = 32

_LOCAL = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]"
_AT = r"(?: ?[\[({]at[\])}] ?| @ )"
_DOT = r"(?: ?[\[({]dot[\])}] ?| dot |\.)"

# Context keywords: preceding words that suggest a value is or is not PII, and trailing units.
PERSONAL_CUES = (
    "call",
    "phone",
    "tel",
    "mobile",
    "fax",
    "contact",
    "card",
    "visa",
    "mastercard",
    "amex",
    "ssn",
    "social security",
    "ip",
    "host",
    "client",
    "address",
    "mail",
    "write to",
)
IMPERSONAL_CUES = (
    "order",
    "invoice",
    "tracking",
    "serial",
    "isbn",
    "sku",
    "part",
    "version",
    "release",
    "build",
    "section",
    "total",
    "price",
    "timestamp",
    "checksum",
    "pages",
    "population",
)
UNITS = (
    "usd",
    "eur",
    "dollars",
    "km",
    "kg",
    "mg",
    "ms",
    "bytes",
    "items",
    "people",
    "%",
)


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column, min_digits: int) -> Column:
    def validate(digits: Column) -> Column:
        def add_digit(acc: Column, position: Column) -> Column:
            term = (F.ascii(substring(digits, -position, lit(1))) - ord("0")) * (
                2 - position % 2
            )
            return acc + when(term > 9, term - 9).otherwise(term)

        checksum = aggregate(sequence(lit(1), length(digits)), lit(0), add_digit)
        return when(
            length(digits).between(min_digits, 19), checksum % 10 == 0
        ).otherwise(False)

    return let(_digits(value), validate)


def _has_valid_octets(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike("^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


class CandidateGenerator(NamedTuple):
    """A regex ``pattern`` with an optional ``check``, gated by the prefilter flag in ``sign``."""

    kind: str
    sign: str
    pattern: str
    check: Callable[[Column], Column] | None = None


# Well-formed values, which are always treated as PII.
STRICT_GENERATORS = (
    CandidateGenerator(
        "email", "at", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++"
    ),
    CandidateGenerator(
        "ip",
        "digit",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _has_valid_octets,
    ),
    CandidateGenerator(
        "card", "digit", "[0-9](?:[ -]?[0-9])++", lambda value: _passes_luhn(value, 16)
    ),
    CandidateGenerator(
        "phone",
        "digit",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_digits(value)).between(8, 15),
    ),
)

# High-recall patterns. Their matches may overlap and are classified by the model.
LOOSE_GENERATORS = (
    CandidateGenerator(
        "email", "at", rf"(?<!{_LOCAL}){_LOCAL}++{_AT}{_LABEL}++(?:{_DOT}{_LABEL}++)++"
    ),
    CandidateGenerator(
        "ip", "digit", r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])"
    ),
    CandidateGenerator(
        "ip", "colon", r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}"
    ),
    CandidateGenerator("card", "digit", "(?<![0-9])[0-9]{13,19}(?![0-9])"),
    CandidateGenerator(
        "card", "digit", "(?<![0-9])[0-9]{4}(?:[ .-][0-9]{4,6}){2,3}(?![0-9])"
    ),
    CandidateGenerator(
        "phone", "digit", r"(?<![0-9])[+(]?[0-9](?:[ ().-]{0,2}[0-9]){6,14}(?![0-9])"
    ),
    CandidateGenerator(
        "phone",
        "digit",
        r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
    ),
    CandidateGenerator(
        "ssn", "digit", "(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])"
    ),
)

# Value formats. Each pattern becomes one binary feature.
_FORMAT_PATTERNS = (
    r"^\+",
    r"^\(?0",
    r"\([0-9]{2,4}\)",
    r"^[0-9]+$",
    r"^(\+[0-9]{1,3}[ .-]?)?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}$",
    r"^[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}$",
    r"^[0-9]{4}([ .-][0-9]{4}){3}$",
    r"^[0-9]{1,3}([ .][0-9]{3})+$",
    r"^[0-9]+\.[0-9]+$",
    r"^\(?(19|20)[0-9]{2}[ .-]|^[0-3]?[0-9][.-][0-3]?[0-9][.-](19|20)[0-9]{2}",
    r"^97[89]",
    r"::|(:.+){7}",
    r"[A-Za-z]{2}$",
)


def compute_prefilter_flags(text: Column) -> Column:
    """Compute cheap flags that let most texts skip most of the regex patterns."""
    has_at = greatest(*[text.contains(marker) for marker in ("@", "at]", "at)", "at}")])
    return struct(
        has_at.alias("at"),
        text.rlike("[0-9]").alias("digit"),
        text.contains(":").alias("colon"),
    )


def _generate_candidates(
    generator: CandidateGenerator, text: Column, flags: Column, context_chars: int = 0
) -> Column:
    matches = find_matches(
        when(flags[generator.sign], text), generator.pattern, context_chars
    )
    if generator.check:
        matches = F.filter(matches, lambda match: generator.check(match["value"]))
    return transform(
        matches, lambda match: match.withField("kind", lit(generator.kind))
    )


def _extract_features(candidate: Column) -> Column:
    """Build a feature vector from a candidate's format and context."""
    value, before, after = (candidate[name] for name in ("value", "before", "after"))
    features = [
        *[candidate["kind"] == kind for kind in KINDS],
        length(value),
        length(_digits(value)),
        *[
            regexp_count(value, lit(pattern))
            for pattern in ("[0-9]+", r"\.", "-", " ", ":")
        ],
        _passes_luhn(value, 13),
        _has_valid_octets(translate(value, "[]", "")),
        *[value.rlike(pattern) for pattern in _FORMAT_PATTERNS],
        *[
            before.rlike(rf"(?i)\b({'|'.join(cues)})\b\W*(\w+\W+)?$")
            for cues in (PERSONAL_CUES, IMPERSONAL_CUES)
        ],
        after.rlike(rf"(?i)^ ?({'|'.join(UNITS)})(?!\w)"),
        before.rlike(r"([\w/$€£]|\w[.-])\z"),
        after.rlike(r"^([\w/]|[.,:-][0-9])"),
    ]
    return array(*[feature.cast("double") for feature in features])


def find_strict_spans(text: Column, flags: Column) -> Column:
    """Return the spans of well-formed values. ``flags`` comes from ``compute_prefilter_flags``."""
    matches = concat(
        *[
            _generate_candidates(generator, text, flags)
            for generator in STRICT_GENERATORS
        ]
    )
    return transform(matches, lambda match: build_span(match["kind"], match))


def candidates(text: Column, flags: Column) -> Column:
    """Return the spans matched by the loose generators, each with its ``features``."""
    matches = [
        _generate_candidates(generator, text, flags, _CONTEXT_CHARACTERS)
        for generator in LOOSE_GENERATORS
    ]
    return transform(
        concat(*matches),
        lambda match: build_span(
            match["kind"], match, features=_extract_features(match)
        ),
    )
