"""Write product events with lenient or strict validation, and emit events from the gap mart."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from carelake.operators.events import (
    BATCH_KEY,
    batch_hour,
    build_care_gap_events,
    event_date,
    add_validation_columns,
    validate_batches,
    build_tracked_events,
    add_tracking_metadata,
    filter_unknown_events,
    deduplicate_new_events,
    validate_events,
)
from carelake.operators.skew import SkewAwareLookup
from carelake.session import materialize
from carelake.sources.lake import Lake, Snapshot, Transaction, get_distinct_partitions

log = logging.getLogger(__name__)

TRACKED_EVENTS = "events/tracked"
UNKNOWN_EVENTS = "quarantine/events"
BATCH_VALIDATION_RESULTS = "audit/event_batches"

# The lake marker that counts strict tracking attempts.
ATTEMPTS = "strict_tracking/attempts"


class BatchesRejectedError(RuntimeError):
    """Raised when strict tracking rejects batches. ``missing`` is None for unknown event names."""

    def __init__(self, n_batches: int, event_id: int, missing: list[str] | None):
        reason = (
            "has an unknown name" if missing is None else f"lacks {', '.join(missing)}"
        )
        super().__init__(
            f"Refused {n_batches} batches; the first bad event, {event_id}, {reason}"
        )
        self.n_batches = n_batches
        self.event_id = event_id
        self.missing = missing


def gap_events_name(tracked_at: datetime) -> str:
    return f"events/care_gap_flagged_{tracked_at:%Y%m%d}"


def _filter_new_events(transaction: Transaction, events: DataFrame) -> DataFrame:
    """Deduplicate ``events`` against the tracked and quarantined events.

    A duplicate has the same date as its original, so only matching date partitions are read.
    """
    output_tables = list(filter(transaction.has, (TRACKED_EVENTS, UNKNOWN_EVENTS)))
    dates = get_distinct_partitions(events, event_date()) if output_tables else []
    return deduplicate_new_events(
        events, [transaction.read(table, dates) for table in output_tables]
    )


def track_events(
    transaction: Transaction, events: DataFrame, tracked_at: datetime
) -> DataFrame:
    """Deduplicate events, append known ones to the tracked table and quarantine the rest.

    Events missing required properties are tracked with a warning. Returns the newly tracked events.
    """
    new_events = _filter_new_events(transaction, events)
    transaction.append(UNKNOWN_EVENTS, filter_unknown_events(new_events), event_date())
    known_events = build_tracked_events(add_validation_columns(new_events), tracked_at)
    tracked_events = transaction.append(TRACKED_EVENTS, known_events, event_date())
    incomplete_counts = dict(
        tracked_events.filter("n_missing > 0").groupBy("event_name").count().collect()
    )
    if incomplete_counts:
        log.warning(
            "Tracked events that lack required properties: %s", incomplete_counts
        )
    return tracked_events


def track_events_strictly(lake: Lake, events: DataFrame, tracked_at: datetime) -> None:
    """Track a sender's hourly batch only if every event in it is known and complete.

    The accepted batches and all validation results, numbered by ``attempt``, are committed first.
    ``BatchesRejectedError`` is then raised if any batch was rejected.
    """
    with lake.transaction() as transaction:
        attempt = lit(transaction.next_number(ATTEMPTS))
        validated_batches = validate_batches(events).withColumn("attempt", attempt)
        batch_results = transaction.append(
            BATCH_VALIDATION_RESULTS, validated_batches, attempt
        )
        accepted_lookup = SkewAwareLookup(
            batch_results.filter("accepted").select(*BATCH_KEY), BATCH_KEY
        )
        known_events = build_tracked_events(
            add_validation_columns(_filter_new_events(transaction, events)), tracked_at
        )
        accepted_events = accepted_lookup.matching(
            known_events.select("*", batch_hour())
        ).drop("batch_hour")
        transaction.append(TRACKED_EVENTS, accepted_events, event_date())

    invalid_id_col = col("first_bad_event_id")
    n_rejected, first_invalid_id = batch_results.agg(
        count(invalid_id_col), F.min(invalid_id_col)
    ).first()
    if n_rejected:
        event_result = validate_events(
            events.filter(col("event_id") == first_invalid_id)
        ).first()
        raise BatchesRejectedError(
            n_rejected, first_invalid_id, event_result["missing"]
        )


def get_latest_validation_results(snapshot: Snapshot) -> DataFrame:
    """Return the batch validation results from the latest strict tracking attempt."""
    return snapshot.read(BATCH_VALIDATION_RESULTS, [snapshot.marker(ATTEMPTS)]).drop(
        "attempt"
    )


def batch_report(snapshot: Snapshot) -> DataFrame:
    """Return the latest validation results with the number of tracked events per batch."""
    written_counts = (
        snapshot.read(TRACKED_EVENTS)
        .groupBy("distinct_id", batch_hour())
        .agg(count("*").alias("n_written"))
    )
    return (
        get_latest_validation_results(snapshot)
        .join(written_counts, BATCH_KEY, "left")
        .fillna(0, ["n_written"])
    )


def emit_care_gap_events(
    transaction: Transaction,
    gaps: DataFrame,
    scores: DataFrame,
    customer_id: str,
    tracked_at: datetime,
    pseudonym_key: str = "",
) -> DataFrame:
    """Publish an event, with no plaintext patient IDs, for each open gap that the model flags.

    Returns the events together with their source gaps.
    """
    events = build_care_gap_events(gaps, scores, customer_id, pseudonym_key)
    validated_events = materialize(
        add_validation_columns(events)
        .withColumn("properties", add_tracking_metadata(tracked_at))
        .select(*events.columns, "is_valid")
    )
    if not validated_events.filter("NOT is_valid").isEmpty():
        raise ValueError(
            "The care gap events lack properties that the registry requires"
        )
    output_df = validated_events.select("event_name", "distinct_id", "properties")
    transaction.replace(gap_events_name(tracked_at), output_df)
    return validated_events.drop("is_valid")
