"""Column expressions for locating and redacting regex matches in text.

A span is a struct of ``kind``, ``start`` and ``end``, using zero-based code point offsets with an
exclusive end. All expressions are row-local and run in near-linear time regardless of match count.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    decode,
    encode,
    floor,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
)

from carelake.functions.binding import let


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute cumulative sums or maxima of non-negative integers in O(log n) passes."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(array: Column) -> Column:
        last_step = floor(log2(greatest(size(array), lit(1))))
        return aggregate(sequence(lit(0), last_step), array, scan_step)

    return let(values, scan)


def find_matches(text: Column, pattern: str, context_chars: int = 0) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern`` as an array of structs.

    Each has ``start``, ``end``, ``value``, ``before`` and ``after``. The last two contain up to
    ``context_chars`` characters, stopping at the adjacent match. Spark has no function that returns
    all match offsets, so they are computed as a prefix sum of the match and gap lengths.
    """

    def build_match_structs(matches: Column, gaps: Column) -> Column:
        lengths = transform(matches, lambda value, i: length(gaps[i]) + length(value))
        return transform(
            prefix_scan(lengths, lambda a, b: a + b),
            lambda end, i: struct(
                (end - length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
                substring(gaps[i], -context_chars, context_chars).alias("before"),
                substring(gaps[i + 1], 1, context_chars).alias("after"),
            ),
        )

    def locate_matches(matches: Column) -> Column:
        match_structs = let(
            split(text, pattern), lambda gaps: build_match_structs(matches, gaps)
        )
        return when(size(matches) > 0, match_structs).otherwise(F.array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def build_span(kind: Column, match: Column, **extra_fields: Column) -> Column:
    fields = {
        "kind": kind,
        "start": match["start"],
        "end": match["end"],
        **extra_fields,
    }
    return struct(*[value.alias(name) for name, value in fields.items()])


def sort_by_keys(items: Column, key_func: Callable[[Column], list[Column]]) -> Column:
    keyed = transform(
        items, lambda item: struct(F.array(*key_func(item)), item.alias("item"))
    )
    return sort_array(keyed)["item"]


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first one's placeholder. Text with no spans is unchanged.
    """

    def rebuild_text(sorted_spans: Column, max_ends: Column, utf32: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            is_group_start = span["start"] >= coalesce(get(max_ends, i - 1), lit(0))
            placeholder = when(
                is_group_start, concat(lit("["), upper(span["kind"]), lit("]"))
            )
            gap_end = coalesce(get(sorted_spans, i + 1)["start"] * 4, length(utf32))
            # Prepend a space so that decoding does not strip a leading byte order mark.
            gap = substring(utf32, max_ends[i] * 4 + 1, gap_end - max_ends[i] * 4)
            padded_gap = decode(concat(encode(lit(" "), "UTF-32"), gap), "UTF-32")
            return concat_ws("", placeholder, substr(padded_gap, lit(2)))

        suffix = array_join(transform(sorted_spans, build_segment), "")
        return concat(substring(text, lit(1), sorted_spans[0]["start"]), suffix)

    def redact(sorted_spans: Column) -> Column:
        # UTF-32 is fixed-width, which allows random access without scanning the preceding text.
        return let(
            prefix_scan(sorted_spans["end"], greatest),
            lambda max_ends: let(
                encode(text, "UTF-32"),
                lambda utf32: rebuild_text(sorted_spans, max_ends, utf32),
            ),
        )

    sorted_spans = sort_by_keys(spans, lambda span: [span["start"], -span["end"]])
    return when(size(spans) > 0, let(sorted_spans, redact)).otherwise(text)
