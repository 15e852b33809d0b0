"""Document quality rules and host-level blocking.

If most of a host's pages are low quality, the rest are not trusted either. Small samples, such as
three failures in four pages, are unreliable, so each host's failure rates are shrunk towards the
corpus rates using a beta prior fitted across all hosts. Only built-in Spark functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sequence,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_parse_url,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from carelake.functions.binding import let
from carelake.llm.arrays import doubling_steps
from carelake.llm.rows import (
    SPACE,
    restore_original_columns,
    nest_original_columns,
    whole_text,
)
from carelake.operators.skew import SkewAwareLookup
from carelake.session import materialize

REPEAT_WINDOW = 8

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Lower and upper bounds on the prior's effective sample size, in documents.
_PRIOR_WEIGHT = (5.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Document thresholds (word count or percentage) and the failure rate that blocks a host."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbol_percent: int = 20
    max_dup_line_percent: int = 50
    # Words identical to the preceding word.
    max_stutter_percent: int = 40
    max_host_failure_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        """Return each rule's failure condition over the document metric columns."""
        n_words = col("n_words")
        return {
            "short": n_words < self.min_words,
            "repetitive": 100 * col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbols": 100 * col("n_symbols") > self.max_symbol_percent * n_words,
            "dup_lines": 100 * col("n_dup_lines")
            > self.max_dup_line_percent * col("n_lines"),
            "stutter": 100 * col("n_stutter") > self.max_stutter_percent * n_words,
        }

    def fails_any(self) -> Column:
        return greatest(*self.failures().values())


DEFAULT_RULES = QualityRules()


def extract_host(source: Column) -> Column:
    """Return the URL host, falling back to ``source`` itself, lowercased and without ``www.``."""
    host = coalesce(try_parse_url(source, lit("HOST")), source)
    return regexp_replace(lower(host), r"^www\.", "")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the text."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram, next_ngram = (
                get(sorted_ngrams, i + offset)["window"] for offset in (-1, 1)
            )
            return (ngram["window"] == prev_ngram) | (ngram["window"] == next_ngram)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(lengths, lit(0), lambda acc, x: acc + x)

    def build_ngram(start: Column) -> Column:
        ngram = concat_ws(
            " ", *[words[start + offset] for offset in range(REPEAT_WINDOW)]
        )
        return struct(ngram.alias("window"), start.alias("start"))

    def combine_hashes(hashes: Column, shift: Column) -> Column:
        size = F.size(hashes) - shift
        slices = F.slice(hashes, 1, size), F.slice(hashes, shift + 1, size)
        return zip_with(*slices, lambda left, right: xxhash64(left, right))

    # N-gram hashes rule out duplicates in most texts. Only the rest need an exact comparison.
    last_start = F.size(words) - REPEAT_WINDOW
    shifts = lit(list(doubling_steps(REPEAT_WINDOW)))
    hashes = aggregate(
        shifts, transform(words, lambda word: xxhash64(word)), combine_hashes
    )
    sorted_ngrams = sort_array(transform(sequence(lit(0), last_start), build_ngram))
    return (
        when(last_start < 1, 0)
        .when(F.size(array_distinct(hashes)) > last_start, 0)
        .otherwise(let(let(sorted_ngrams, find_duplicate_starts), count_covered_words))
    )


def _compute_metrics(docs: DataFrame) -> DataFrame:
    """Return one narrow row of metrics per document. ``digest`` is a hash of its text."""
    text = col("text")
    words = col("words")
    lines = col("lines")
    metrics = {
        "n_words": F.size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_stutter": F.size(F.filter(words, lambda word, i: word == get(words, i - 1))),
    }
    return (
        docs.select(
            "doc_id",
            extract_host(col("source").cast("string")).alias("host"),
            whole_text(),
        )
        .withColumn("words", array_remove(split(text, f"[{SPACE}]"), ""))
        .withColumn(
            "lines", F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
        )
        .select(
            "doc_id",
            "host",
            xxhash64(text).alias("digest"),
            *[value.cast("long").alias(name) for name, value in metrics.items()],
        )
    )


def fit_beta_prior(
    n_hosts: int,
    n_docs: float,
    sum_sq_docs: float,
    n_failed: float,
    weighted_sq_rates: float,
) -> tuple[float, float]:
    """Estimate the mean and weight of a beta prior on host failure rates by the method of moments.

    With ``n`` documents and ``k`` failures per host, the last four arguments are the sums of ``n``,
    ``n * n``, ``k`` and ``k * k / n``. Variance beyond sampling noise is attributed to hosts.
    """
    min_weight, max_weight = _PRIOR_WEIGHT
    mean = n_failed / n_docs if n_docs else 0.0
    if not 0 < mean < 1:
        return mean, max_weight
    overdispersion = (weighted_sq_rates - n_failed * mean) / (mean * (1 - mean)) - (
        n_hosts - 1
    )
    scale = n_docs - sum_sq_docs / n_docs - (n_hosts - 1)
    if min(overdispersion, scale) <= 1e-9:
        return mean, max_weight
    return mean, min(max(scale / overdispersion - 1, min_weight), max_weight)


def _evaluate_host_metrics(metrics_df: DataFrame, rules: QualityRules) -> DataFrame:
    failures = {**rules.failures(), "failure": rules.fails_any()}
    host_counts = materialize(
        metrics_df.dropna(subset="host")
        .groupBy("host")
        .agg(
            count("*").alias("n_docs"),
            *[count_if(condition).alias(name) for name, condition in failures.items()],
        )
    )
    n_docs = col("n_docs").cast("double")

    def sum_moments(name: str) -> Column:
        terms = [
            lit(1.0),
            n_docs,
            n_docs * n_docs,
            col(name),
            col(name) / n_docs * col(name),
        ]
        return array(*[zeroifnull(F.sum(term)) for term in terms])

    sums = host_counts.agg(*map(sum_moments, failures)).first()
    priors = {name: fit_beta_prior(*values) for name, values in zip(failures, sums)}
    rates = {
        f"{name}_rate": (col(name) + mean * weight) / (n_docs + weight)
        for name, (mean, weight) in priors.items()
    }
    (mean, weight), rate = priors["failure"], rates["failure_rate"]
    is_outlier = rate - 2 * sqrt(rate * (1 - rate) / (n_docs + weight + 1)) > mean
    return host_counts.select(
        "host",
        "n_docs",
        col("failure").alias("n_failed"),
        *[value.alias(name) for name, value in rates.items()],
        ((rate > rules.max_host_failure_rate) & is_outlier).alias("host_blocked"),
    )


def evaluate_hosts(docs: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Return each host's document counts, smoothed failure rates and ``host_blocked`` flag.

    Rates are reported per rule and overall. A host is blocked if its overall rate exceeds the
    threshold and is more than two posterior standard deviations above the corpus rate. Documents
    with a null ``source`` have no host.
    """
    return _evaluate_host_metrics(materialize(_compute_metrics(docs)), rules)


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    metrics_df = materialize(_compute_metrics(docs))
    hosts = _evaluate_host_metrics(metrics_df, rules).select(
        "host", col("failure_rate").alias("host_failure_rate"), "host_blocked"
    )
    failures = rules.failures()
    failed_rules = array(
        *[when(condition, lit(name)) for name, condition in failures.items()]
    )
    return (
        SkewAwareLookup(hosts, ["host"])
        .join(metrics_df, "left")
        .fillna({"host_blocked": False})
        .select(
            "doc_id",
            *QUALITY_METRICS,
            (failures["short"] | failures["repetitive"]).alias("base_failed"),
            (~rules.fails_any() & ~col("host_blocked")).alias("kept"),
            array_join(failed_rules, ",").alias("failed_rules"),
            "host",
            "host_failure_rate",
            "host_blocked",
            "digest",
        )
    )


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return each row's ``doc_id``, ``QUALITY_METRICS``, failed rules and host status.

    ``base_failed`` flags text that is too short or too repetitive. A document is ``kept`` if it
    passes every rule and its host is not blocked. Null text has no words and therefore fails. If
    ``source`` is null, only the text rules apply. Duplicate rows and rows with null ids each count
    as a separate document. Other columns are ignored.
    """
    return _apply_quality_rules(docs, rules).drop("digest")


def drop_rejected(docs: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Return the rows of ``docs`` that ``evaluate_documents`` marks as ``kept``, unchanged."""
    join_keys = ["doc_id", "host", "digest"]
    rejected = SkewAwareLookup(
        _apply_quality_rules(docs, rules)
        .filter("NOT kept")
        .select(join_keys)
        .distinct(),
        join_keys,
    )
    host = extract_host(col("source").cast("string")).alias("host")
    keyed_docs = nest_original_columns(
        docs, "doc_id", host, xxhash64(whole_text()).alias("digest")
    )
    return restore_original_columns(rejected.join(keyed_docs, "left_anti"))
