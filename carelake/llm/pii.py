"""Detect and redact PII: email and IP addresses, and card, phone and Social Security numbers.

Well-formed values are always treated as PII. For the rest, loose patterns generate overlapping
candidates, boosted trees score their format and context, and a calibrated threshold per kind
filters them. The trees are compiled into a SQL expression, so a corpus is processed using only
built-in Spark functions, in one pass and without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    create_map,
    exists,
    explode,
    expr,
    get,
    greatest,
    lit,
    transform,
    xxhash64,
    zip_with,
)

from carelake.functions.binding import let
from carelake.llm.pii_candidates import (
    KINDS,
    candidates,
    compute_prefilter_flags,
    find_strict_spans,
)
from carelake.llm.pii_examples import generate_synthetic_examples
from carelake.llm.rows import (
    columns_by_name,
    restore_original_columns,
    nest_original_columns,
    whole_text,
)
from carelake.llm.spans import build_span, redact_spans, prefix_scan, sort_by_keys
from carelake.ml.boosting import TreeParams, TreeEnsemble, fit_isotonic, fit_trees
from carelake.operators.keyed import evaluate_once

# Maximum number of labelled candidates used to fit the model.
MAX_FIT_CANDIDATES = 50_000

# Minimum calibrated PII probability for a candidate to be selected.
MIN_PROBABILITY = 0.6

_TREE_PARAMS = TreeParams(trees=60, depth=4, learning_rate=0.3, min_leaf_rows=10)


@dataclass(frozen=True)
class SpanModel:
    """A tree ensemble that scores candidates, with a margin threshold for each PII kind."""

    trees: TreeEnsemble
    thresholds: dict[str, float]


def _with_candidates(df: DataFrame) -> DataFrame:
    df = evaluate_once(df, "signs", compute_prefilter_flags(col("text")))
    return evaluate_once(df, "candidates", candidates(col("text"), col("signs")))


def fit_span_model(
    labelled: DataFrame,
    min_probability: float = MIN_PROBABILITY,
    max_candidates: int = MAX_FIT_CANDIDATES,
) -> SpanModel:
    """Fit a model on texts whose ``spans`` (``start``, ``end``) annotate all of their PII.

    A candidate is positive if it exactly matches an annotated span. The trees are trained on two
    thirds of the texts, and the held-out third calibrates their margins per kind. A kind that is
    missing from the held-out set is never selected.
    """
    start = col("candidate.start")
    end = col("candidate.end")
    is_positive = exists(
        "spans", lambda span: (span["start"] == start) & (span["end"] == end)
    )
    examples = (
        _with_candidates(labelled.select(whole_text(), "spans"))
        .withColumn("candidate", explode("candidates"))
        .select(
            xxhash64("text").alias("draw"),
            "candidate.kind",
            "candidate.features",
            coalesce(is_positive, lit(False)).cast("double").alias("label"),
        )
        .orderBy("draw", "kind", "features", "label")
        .take(max_candidates)
    )
    if not examples:
        raise ValueError("The labelled texts hold no candidate to learn from")
    text_hashes, kinds, features, labels = map(np.array, zip(*examples))
    is_held_out = text_hashes % 3 == 0
    trees = fit_trees(features[~is_held_out], labels[~is_held_out], _TREE_PARAMS)
    margins, thresholds = trees.margins(features), {}
    for kind in KINDS:
        mask = is_held_out & (kinds == kind)
        thresholds[kind] = fit_isotonic(margins[mask], labels[mask]).margin_for(
            min_probability
        )
    return SpanModel(trees, thresholds)


_default_model: list[SpanModel] = []


def get_default_model(spark: SparkSession) -> SpanModel:
    """Return the model fitted on synthetic examples. It is corpus-independent, so it is cached."""
    if not _default_model:
        _default_model.append(fit_span_model(generate_synthetic_examples(spark)))
    return _default_model[0]


def _select_candidates(model: SpanModel) -> Column:
    """Return the spans in the ``candidates`` column that meet their threshold, with margins."""
    margins = expr(
        f"transform(candidates.features, x -> {model.trees.margin_sql('x')})"
    )
    scored = zip_with(
        "candidates",
        margins,
        lambda span, margin: build_span(span["kind"], span, margin=margin),
    )
    thresholds = create_map(
        *[lit(part) for item in model.thresholds.items() for part in item]
    )
    return F.filter(scored, lambda span: span["margin"] >= thresholds[span["kind"]])


def _resolve_spans(strict: Column, selected: Column) -> Column:
    """Return all strict spans plus selected spans not nested in another, by kind and start."""
    strict_margin = lit(float("inf"))

    def drop_nested(sorted_spans: Column) -> Column:
        def filter_by_max_end(running_max_end: Column) -> Column:
            return F.filter(
                sorted_spans,
                lambda span, i: (span["margin"] == strict_margin)
                | (span["end"] > coalesce(get(running_max_end, i - 1), lit(0))),
            )

        return let(prefix_scan(sorted_spans["end"], greatest), filter_by_max_end)

    spans = concat(
        transform(strict, lambda s: build_span(s["kind"], s, margin=strict_margin)),
        selected,
    )
    resolved = let(
        sort_by_keys(spans, lambda s: [s["start"], -s["end"], -s["margin"]]),
        drop_nested,
    )
    kinds = lit(list(KINDS))
    return transform(
        sort_by_keys(
            resolved, lambda s: [array_position(kinds, s["kind"]), s["start"]]
        ),
        lambda s: build_span(s["kind"], s, is_strict=s["margin"] == strict_margin),
    )


def _with_spans(docs: DataFrame, model: SpanModel | None) -> DataFrame:
    model = model or get_default_model(docs.sparkSession)
    candidates_df = _with_candidates(nest_original_columns(docs, whole_text()))
    spans = _resolve_spans(
        find_strict_spans(col("text"), col("signs")), _select_candidates(model)
    )
    return evaluate_once(candidates_df, "personal_data", spans)


def detect_pii(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Add a ``personal_data`` column of spans with ``kind``, ``start``, ``end`` and ``is_strict``.

    Spans are sorted in ``KINDS`` order, then by start. Among candidates with identical offsets, a
    strict match takes precedence, then the highest score. Null or empty text has no spans. Rows
    are processed independently, so duplicates are preserved, and other columns pass through
    unchanged, including nulls.
    """
    return restore_original_columns(
        _with_spans(docs, model), columns_by_name("personal_data")
    )


def redact_pii(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Like ``detect_pii``, but also replace each span in ``text`` with a tag such as ``[EMAIL]``.

    Span offsets refer to the original text. Null text is returned as an empty string.
    """
    text = redact_spans(col("text"), col("personal_data"))
    return restore_original_columns(
        _with_spans(docs, model), {"text": text, **columns_by_name("personal_data")}
    )
