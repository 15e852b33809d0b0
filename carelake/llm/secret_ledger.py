"""Incremental secret scanning across all file versions, deduplicated by content.

Each text is a content-addressed blob, keyed by its SHA-256. A ledger records which rule versions
have run on each blob, along with their findings. A scan only processes (blob, rule version) pairs
missing from the ledger: all rules for new content, and new or changed rules for existing content.
Findings are then joined back to every path containing the blob. The ledger stores offsets, never
the secrets themselves. Only built-in Spark functions are used.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    flatten,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    transform,
    unhex,
    when,
)

from carelake.llm.rows import (
    restore_original_columns,
    nest_original_columns,
    whole_text,
)
from carelake.llm.spans import build_span, find_matches, sort_by_keys
from carelake.operators.skew import SkewAwareLookup
from carelake.sources.files import HadoopFileSystem

_FINDINGS_TYPE = (
    "array<struct<kind: string, start: int, end: int, rule_version: string>>"
)
_ENTRIES_SCHEMA = (
    f"blob_id binary, rule_versions array<string>, findings {_FINDINGS_TYPE}"
)


@dataclass(frozen=True)
class SecretRule:
    """Reports each full ``pattern`` match whose ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0
    # Substring present in every match, used as a prefilter to skip the regex for most blobs.
    marker: str = ""

    @property
    def version(self) -> str:
        """Version id that changes whenever the rule definition changes."""
        return f"{self.kind}-{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def findings(self, text: Column) -> Column:
        def meets_min_length(match: Column) -> Column:
            secret = match["value"]
            if self.group:
                secret = regexp_extract(secret, self.pattern, self.group)
            return length(secret) >= self.min_length

        matches = find_matches(when(text.contains(self.marker), text), self.pattern)
        return transform(
            F.filter(matches, meets_min_length),
            lambda match: build_span(
                lit(self.kind), match, rule_version=lit(self.version)
            ),
        )


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", min_length=18, marker="AKIA"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)

# Credentials that are recognized by their published format.
FORMAT_RULES = (
    SecretRule(
        "pem",
        r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{1,36}-----)?",
        marker="PRIVATE KEY",
    ),
    SecretRule(
        "jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+", marker="eyJ"
    ),
    SecretRule("bearer", r"\bBearer [A-Za-z0-9._~+/-]{20,}+=*", marker="Bearer "),
    SecretRule("login", r"(?<=://)[^\s:/@]{1,128}+:[^\s/@]{3,128}+(?=@)", marker="://"),
)

RULES = (*BASE_RULES, *FORMAT_RULES)


def _blob_id() -> Column:
    return unhex(sha2(whole_text(), 256)).alias("blob_id")


class SecretLedger:
    """An append-only ledger of scan results, stored as Parquet files in ``ledger_dir``.

    ``versions_df`` has a ``text`` column and any columns identifying its source, such as path and
    revision. An interrupted scan is safe to retry; duplicate entries do not affect the results.
    """

    def __init__(
        self, spark: SparkSession, ledger_dir: str, rules: Sequence[SecretRule] = RULES
    ):
        self._spark = spark
        self._folder = str(ledger_dir)
        self._rules = rules

    def _current(self) -> Column:
        return array(*[lit(rule.version) for rule in self._rules])

    def entries(self) -> DataFrame:
        """Return one row per blob and scan, with the applied ``rule_versions`` and ``findings``."""
        paths = (
            [self._folder] if HadoopFileSystem(self._spark).exists(self._folder) else []
        )
        return self._spark.read.schema(_ENTRIES_SCHEMA).parquet(*paths)

    def pending(self, versions_df: DataFrame) -> DataFrame:
        """Return the blobs that still need scanning, with their pending ``rule_versions``."""
        applied_versions = flatten(collect_set("rule_versions"))
        return (
            versions_df.select(_blob_id())
            .distinct()
            .join(self.entries(), "blob_id", "left")
            .groupBy("blob_id")
            .agg(array_except(self._current(), applied_versions).alias("rule_versions"))
            .filter(size("rule_versions") > 0)
        )

    def scan(self, versions_df: DataFrame) -> int:
        """Scan and record the pending (blob, rule version) pairs, and return the pair count."""
        pending_lookup = SkewAwareLookup(self.pending(versions_df), ["blob_id"])
        n_pairs = pending_lookup.stored.agg(F.sum(size("rule_versions"))).first()[0]
        if not n_pairs:
            return 0
        blobs_df = versions_df.select(_blob_id(), whole_text())
        if pending_lookup.is_small:
            blobs_df = pending_lookup.matching(blobs_df)
        findings = [
            rule.findings(
                when(array_contains("rule_versions", rule.version), col("text"))
            )
            for rule in self._rules
        ]
        # Blobs are deduplicated map-side before the shuffle, and the join reuses that shuffle.
        (
            blobs_df.dropDuplicates(["blob_id"])
            .join(pending_lookup.stored, "blob_id")
            .select("blob_id", "rule_versions", concat(*findings).alias("findings"))
            .write.mode("append")
            .parquet(self._folder)
        )
        return n_pairs

    def findings(self, versions_df: DataFrame) -> DataFrame:
        """Add ``secrets`` to scanned rows: the current rules' spans, sorted by start and rule."""
        rule_versions = self._current()
        current_findings = F.filter(
            "findings", lambda span: array_contains(rule_versions, span["rule_version"])
        )
        sorted_findings = sort_by_keys(
            array_distinct(flatten(collect_list("findings"))),
            lambda span: [
                span["start"],
                array_position(rule_versions, span["rule_version"]),
            ],
        )
        secrets_df = (
            self.entries()
            .select("blob_id", current_findings.alias("findings"))
            .filter(size("findings") > 0)
            .groupBy("blob_id")
            .agg(
                transform(
                    sorted_findings, lambda span: build_span(span["kind"], span)
                ).alias("secrets")
            )
        )
        joined_df = SkewAwareLookup(secrets_df, ["blob_id"]).join(
            nest_original_columns(versions_df, _blob_id()), "left"
        )
        return restore_original_columns(
            joined_df, {"secrets": coalesce("secrets", array())}
        )


def find_secrets(
    versions_df: DataFrame, ledger_dir: str, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Update the ledger in ``ledger_dir`` and add a ``secrets`` column of spans to every row.

    Null text is treated as an empty blob. Rows with identical text, including duplicate rows, are
    scanned once and all receive the findings. Other columns pass through unchanged, even if null.
    """
    ledger = SecretLedger(versions_df.sparkSession, ledger_dir, rules)
    ledger.scan(versions_df)
    return ledger.findings(versions_df)
