"""Product events: the registry of required properties, validation and enrichment."""

import json
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_size,
    bool_and,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    create_map,
    get,
    lit,
    nullif,
    sha2,
    struct,
    to_json,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from carelake.functions.json_text import (
    get_member,
    extract_members,
    parse_object,
    get_scalar_at_path,
    get_json_at_path,
)
from carelake.functions.text import empty_to_null
from carelake.functions.times import truncate_to_hour, timestamp_literal
from carelake.operators.gaps import GAP_KEY
from carelake.operators.keyed import evaluate_once, union_all
from carelake.operators.skew import SkewAwareLookup
from carelake.sources.tables import create_literal_df

RETRIEVED = "patient_record_retrieved"
GAP_FLAGGED = "care_gap_flagged"
QUERIED = "fhir_query_executed"
CONSOLIDATED = "document_consolidated"
DASHBOARD_VIEWED = "dashboard_viewed"
EXPORTED = "warehouse_export_triggered"

# The known event names and the properties that each requires.
EVENT_REGISTRY = {
    RETRIEVED: (
        "patient_id",
        "customer_id",
        "source_hie_count",
        "resource_types",
        "total_resource_count",
        "latency_ms",
        "has_new_records",
    ),
    GAP_FLAGGED: (
        "patient_id",
        "customer_id",
        "condition_type",
        "days_since_obs",
        "gap_type",
        "risk_tier",
        "ml_risk_score",
    ),
    QUERIED: (
        "customer_id",
        "query_type",
        "resource_type",
        "record_count",
        "duration_ms",
        "cache_hit",
    ),
    CONSOLIDATED: (
        "patient_id",
        "customer_id",
        "source_count",
        "dedup_removed",
        "final_count",
        "dedup_rate",
    ),
    DASHBOARD_VIEWED: (
        "customer_id",
        "dashboard_type",
        "patient_count",
        "filter_applied",
    ),
    EXPORTED: (
        "customer_id",
        "export_type",
        "record_count",
        "destination",
        "duration_ms",
    ),
}

SCHEMA_VERSION = "1.0"
UNKNOWN_CUSTOMER = "unknown"
BATCH_KEY = ["distinct_id", "batch_hour"]


def is_known() -> Column:
    return coalesce(col("event_name").isin(*EVENT_REGISTRY), lit(False))


def _required_properties() -> Column:
    pairs = [
        lit(item)
        for name, required in EVENT_REGISTRY.items()
        for item in (name, list(required))
    ]
    return try_element_at(create_map(*pairs), col("event_name"))


def deduplicate_new_events(
    events: DataFrame, existing_tables: Sequence[DataFrame]
) -> DataFrame:
    """Deduplicate events and drop those whose id is already in ``existing_tables``.

    Duplicates are identical rows, so partial aggregation removes them before the shuffle. Ids
    increase over time, so the id range filter lets the scan skip older files.
    """
    event_id = col("event_id")
    new_events = events.distinct()
    if existing_tables:
        min_id, max_id = events.agg(F.min(event_id), F.max(event_id)).first()
        existing_ids = union_all(table.select(event_id) for table in existing_tables)
        new_events = new_events.join(
            existing_ids.filter(event_id.between(min_id, max_id)),
            "event_id",
            "left_anti",
        )
    return new_events


def parse_properties(events: DataFrame) -> DataFrame:
    """Add ``fields``: the parsed properties, or null if they are not a single JSON object."""
    return evaluate_once(events, "fields", parse_object(col("properties")))


def get_property_text(name: str) -> Column:
    """Return a property from ``fields``: strings unquoted, JSON null as null, others as raw JSON."""
    raw_json = get_json_at_path(col("fields"), name)
    return coalesce(
        get_scalar_at_path(col("fields"), name), nullif(raw_json, lit("null"))
    )


def event_date() -> Column:
    return col("occurred_at").cast("date")


def add_validation_columns(events: DataFrame) -> DataFrame:
    """Validate each event against the registry. Supports streaming DataFrames.

    Adds ``fields``, ``is_known``, ``missing`` (null if unknown), ``is_valid`` and ``sender``.
    """
    present_keys = coalesce("fields.keys", array())
    customer_id = get_property_text("customer_id")
    return (
        parse_properties(events)
        .withColumns(
            {
                "is_known": is_known(),
                "missing": array_except(_required_properties(), present_keys),
                "sender": coalesce(
                    empty_to_null("distinct_id"), customer_id, lit(UNKNOWN_CUSTOMER)
                ),
            }
        )
        .withColumn("is_valid", col("is_known") & (array_size("missing") == 0))
    )


def validate_events(events: DataFrame) -> DataFrame:
    """Return one validation result per event, deduplicating last to avoid shuffling properties."""
    results = add_validation_columns(events).select(
        "event_id", "event_name", "is_known", "missing", "is_valid"
    )
    return results.distinct()


def _merge_json_properties(
    properties: Column, fields: Column, overrides: Mapping[str, str]
) -> Column:
    """Merge ``overrides`` into the JSON object ``properties``, replacing existing keys.

    Other members keep their original JSON text. Malformed properties are treated as empty.
    """
    retained = F.filter(
        extract_members(properties),
        lambda _, i: ~get(fields["keys"], i).isin(*overrides),
    )
    members = concat_ws(
        ",", retained, lit(json.dumps(overrides, separators=(",", ":"))[1:-1])
    )
    return concat(lit("{"), members, lit("}"))


def add_tracking_metadata(tracked_at: datetime) -> Column:
    """Return ``properties`` with tracking metadata added. Requires the parsed ``fields`` column."""
    metadata = {
        "_schema_version": SCHEMA_VERSION,
        "_tracked_at": tracked_at.isoformat(),
    }
    return _merge_json_properties(col("properties"), col("fields"), metadata)


def build_tracked_events(
    validated_events: DataFrame, tracked_at: datetime
) -> DataFrame:
    """Return known events, including incomplete ones, with their sender and tracking metadata."""
    return validated_events.filter("is_known").select(
        "event_id",
        "event_name",
        col("sender").alias("distinct_id"),
        "missing",
        array_size("missing").alias("n_missing"),
        lit(SCHEMA_VERSION).alias("_schema_version"),
        timestamp_literal(tracked_at).alias("_tracked_at"),
        add_tracking_metadata(tracked_at).alias("properties"),
        "occurred_at",
        "received_at",
    )


def filter_unknown_events(events: DataFrame) -> DataFrame:
    return events.filter(~is_known())


def batch_hour() -> Column:
    return truncate_to_hour(col("received_at")).alias("batch_hour")


def validate_batches(events: DataFrame) -> DataFrame:
    """Count invalid events per sender and arrival hour, accepting only batches that have none."""
    results = add_validation_columns(events).select(
        "event_id",
        col("sender").alias("distinct_id"),
        batch_hour(),
        "is_known",
        "is_valid",
    )
    is_known = col("is_known")
    is_valid = col("is_valid")
    return (
        results.distinct()
        .groupBy(*BATCH_KEY)
        .agg(
            count("*").alias("n_events"),
            count_if(~is_known).alias("n_unknown"),
            count_if(is_known & ~is_valid).alias("n_incomplete"),
            bool_and(is_valid).alias("accepted"),
            F.min(when(~is_valid, col("event_id"))).alias("first_bad_event_id"),
        )
    )


def select_retryable_events(events: DataFrame, batch_results: DataFrame) -> DataFrame:
    """Return valid events from rejected batches, which would be accepted if resent separately."""
    rejected_batches = (
        batch_results.filter("NOT accepted")
        .select(*BATCH_KEY)
        .toDF("sender", "batch_hour")
    )
    valid_events = (
        add_validation_columns(events)
        .filter("is_valid")
        .select(*events.columns, "sender", batch_hour())
    )
    return (
        SkewAwareLookup(rejected_batches, rejected_batches.columns)
        .matching(valid_events)
        .select(*events.columns)
    )


def count_schema_violations(events: DataFrame) -> DataFrame:
    """Count missing and null values for each event name and required property.

    Events are pre-aggregated by violation pattern, so only a few rows are joined to the registry.
    """
    null_properties = F.filter(
        _required_properties(), lambda key: get_member(col("fields"), key) == "null"
    )
    violation_patterns = (
        add_validation_columns(events.filter(is_known()))
        .select(
            "event_id",
            "event_name",
            "occurred_at",
            "missing",
            null_properties.alias("nulls"),
        )
        .distinct()
        .groupBy("event_name", "missing", "nulls")
        .agg(count("*").alias("events"), F.max("occurred_at").alias("last_at"))
    )
    registry = create_literal_df(
        events.sparkSession,
        [
            {"event_name": name, "property": key}
            for name, keys in EVENT_REGISTRY.items()
            for key in keys
        ],
        "event_name string, property string",
    )
    is_missing = array_contains("missing", col("property"))
    is_null = array_contains("nulls", col("property"))
    return (
        registry.join(violation_patterns, "event_name", "left")
        .groupBy("event_name", "property")
        .agg(
            zeroifnull(F.sum("events")).alias("n_events"),
            F.sum(when(is_missing, col("events")).otherwise(0)).alias("n_missing"),
            F.sum(when(is_null, col("events")).otherwise(0)).alias("n_null"),
            F.max(when(is_missing, col("last_at"))).alias("last_missing_at"),
        )
        .select(
            "event_name",
            "property",
            "n_events",
            "n_missing",
            "n_null",
            try_divide("n_missing", "n_events").alias("missing_rate"),
            "last_missing_at",
        )
    )


def build_care_gap_events(
    gaps: DataFrame, scores: DataFrame, customer_id: str, pseudonym_key: str = ""
) -> DataFrame:
    """Build one ``care_gap_flagged`` event per open, high-risk gap, with its source values.

    The patient id in the event properties is hashed. A secret ``pseudonym_key`` prevents anyone
    who knows the id from recomputing that hash.
    """
    flagged_gaps = gaps.filter("gap_flag").join(
        scores.filter("high_risk_flag"), GAP_KEY
    )
    property_sources = {
        "days_since_obs": "days_since_gap_obs",
        "gap_type": "gap_loinc_code",
        "risk_tier": "risk_tier",
        "ml_risk_score": "gap_risk_score",
    }
    property_cols = [
        col(column).alias(name) for name, column in property_sources.items()
    ]
    properties = struct(
        sha2(concat(lit(pseudonym_key), "patient_id"), 256).alias("patient_id"),
        lit(customer_id).alias("customer_id"),
        "condition_type",
        *property_cols,
    )
    return flagged_gaps.select(
        *GAP_KEY,
        lit(GAP_FLAGGED).alias("event_name"),
        lit(customer_id).alias("distinct_id"),
        *property_cols,
        to_json(properties, {"ignoreNullFields": "false"}).alias("properties"),
    )
