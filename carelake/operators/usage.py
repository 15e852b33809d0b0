"""Customer usage metrics computed from product events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from carelake.functions.json_text import get_json_at_path
from carelake.functions.quantiles import approx_quantiles
from carelake.functions.text import read_number
from carelake.functions.times import days, truncate_to_hour, seconds_between
from carelake.operators.events import (
    CONSOLIDATED,
    DASHBOARD_VIEWED,
    EXPORTED,
    GAP_FLAGGED,
    QUERIED,
    EVENT_REGISTRY,
    RETRIEVED,
    UNKNOWN_CUSTOMER,
    event_date,
    get_property_text,
    parse_properties,
)
from carelake.operators.ordered import running_min, with_running_aggregates
from carelake.operators.skew import SkewAwareLookup
from carelake.session import materialize

# Composite key that identifies a patient record within a customer.
RECORD_KEY = ["customer_id", "patient_id"]
HOURLY_KEY = ["window_start", "customer_id", "event_name"]

FUNNEL_DAYS = 1
LATE_AFTER_DAYS = 1
FOLLOW_UP_SECONDS = 600


def _filter_and_parse_events(events: DataFrame, event_names: list[str]) -> DataFrame:
    return parse_properties(events.filter(col("event_name").isin(event_names)))


def _customer_id() -> Column:
    return coalesce(get_property_text("customer_id"), lit(UNKNOWN_CUSTOMER)).alias(
        "customer_id"
    )


def _is_event(event_name: str) -> Column:
    return col("event_name") == event_name


def customer_usage_daily(events: DataFrame) -> DataFrame:
    """Aggregate retrievals, queries, flagged gaps, views and exports by customer and day."""
    facts = _filter_and_parse_events(events, list(EVENT_REGISTRY)).select(
        "event_id",
        "event_name",
        _customer_id(),
        event_date().alias("event_date"),
        when(_is_event(RETRIEVED), get_property_text("patient_id")).alias(
            "retrieved_patient"
        ),
        when(
            _is_event(QUERIED), get_json_at_path(col("fields"), "cache_hit") == "true"
        ).alias("cache_hit"),
        when(
            _is_event(EXPORTED), get_property_text("record_count").try_cast("bigint")
        ).alias("exported"),
    )
    return (
        facts.distinct()
        .groupBy("customer_id", "event_date")
        .agg(
            count("*").alias("n_events"),
            count_if(_is_event(RETRIEVED)).alias("n_retrievals"),
            count_distinct("retrieved_patient").alias("n_patients_retrieved"),
            count_if(_is_event(QUERIED)).alias("n_queries"),
            count_if("cache_hit").alias("n_cache_hits"),
            count_if(_is_event(GAP_FLAGGED)).alias("n_gaps_flagged"),
            count_if(_is_event(DASHBOARD_VIEWED)).alias("n_dashboard_views"),
            zeroifnull(F.sum("exported")).alias("records_exported"),
        )
    )


def assign_hourly_windows(events: DataFrame) -> DataFrame:
    """Assign each registered event to an hourly window and flag late arrivals."""
    is_late = col("received_at") > col("occurred_at") + days(LATE_AFTER_DAYS)
    return _filter_and_parse_events(events, list(EVENT_REGISTRY)).select(
        "event_id",
        truncate_to_hour(col("occurred_at")).alias("window_start"),
        _customer_id(),
        "event_name",
        is_late.alias("is_late"),
    )


def count_hourly_events(windowed_events: DataFrame) -> DataFrame:
    """Count on-time and late events by hour, customer and event name.

    Expects the deduplicated output of ``assign_hourly_windows``.
    """
    return windowed_events.groupBy(*HOURLY_KEY).agg(
        count_if(~col("is_late")).alias("n_events"), count_if("is_late").alias("n_late")
    )


def compute_latency_percentiles(events: DataFrame) -> DataFrame:
    """Compute approximate latency percentiles for retrievals, queries and exports.

    Results are per customer and overall. The overall rows have a null ``customer_id``.
    """
    raw_latency = when(_is_event(RETRIEVED), get_property_text("latency_ms")).otherwise(
        get_property_text("duration_ms")
    )
    return (
        _filter_and_parse_events(events, [RETRIEVED, QUERIED, EXPORTED])
        .select(
            "event_id",
            "event_name",
            _customer_id(),
            read_number(raw_latency).alias("latency"),
        )
        .filter(col("latency").isNotNull())
        .distinct()
        .groupingSets(
            [["event_name", "customer_id"], ["event_name"]], "event_name", "customer_id"
        )
        .agg(
            count("*").alias("n_events"),
            F.max("latency").alias("max_ms"),
            *approx_quantiles(
                "latency", {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
            ),
        )
    )


def select_record_events(events: DataFrame, event_names: list[str]) -> DataFrame:
    """Select events matching ``event_names`` that have both a customer ID and a patient ID."""
    key_columns = [get_property_text(name).alias(name) for name in RECORD_KEY]
    return (
        _filter_and_parse_events(events, event_names)
        .select("event_id", "event_name", *key_columns, "occurred_at")
        .dropna(subset=RECORD_KEY)
    )


def compute_retrieval_funnel(events: DataFrame) -> DataFrame:
    """Count each customer's records at each funnel step: retrieved, consolidated, flagged.

    Steps must occur in that order, within a day of the record's first retrieval.
    """
    record_events = materialize(
        select_record_events(events, [RETRIEVED, CONSOLIDATED, GAP_FLAGGED])
    )
    event_time = col("occurred_at")

    def match_step(
        previous: SkewAwareLookup, start_column: str, event_name: str, step: str
    ) -> DataFrame:
        """Return the ``previous`` records that reach ``event_name``, with the first match time."""
        return (
            previous.join(record_events.filter(_is_event(event_name)))
            .filter(
                event_time.between(
                    col(start_column), col("retrieved") + days(FUNNEL_DAYS)
                )
            )
            .groupBy(*previous.stored.columns)
            .agg(F.min(event_time).alias(step))
        )

    retrievals = record_events.filter(_is_event(RETRIEVED)).groupBy(*RECORD_KEY)
    retrieved = SkewAwareLookup(
        retrievals.agg(F.min(event_time).alias("retrieved")), RECORD_KEY
    )
    consolidated = SkewAwareLookup(
        match_step(retrieved, "retrieved", CONSOLIDATED, "consolidated"), RECORD_KEY
    )
    flagged = match_step(consolidated, "consolidated", GAP_FLAGGED, "flagged")

    wait_seconds = seconds_between(col("retrieved"), col("consolidated")).alias("wait")
    funnel_rows = (
        retrieved.stored.select("customer_id", "retrieved")
        .unionByName(
            consolidated.stored.select("customer_id", wait_seconds),
            allowMissingColumns=True,
        )
        .unionByName(flagged.select("customer_id", "flagged"), allowMissingColumns=True)
    )
    return funnel_rows.groupBy("customer_id").agg(
        count("retrieved").alias("n_retrieved"),
        count("wait").alias("n_consolidated"),
        count("flagged").alias("n_flagged"),
        try_divide(F.sum("wait").cast("double"), count("wait")).alias(
            "avg_seconds_to_consolidate"
        ),
    )


def match_retrieval_followups(record_events: DataFrame) -> DataFrame:
    """Match each retrieval with the record's next consolidation within ten minutes.

    Expects the output of ``select_record_events``. A running minimum over each record's events in
    reverse time order finds every match without joining retrievals to consolidations.
    """
    consolidation = when(_is_event(CONSOLIDATED), struct("occurred_at", "event_id"))
    reverse_time_order = [desc("occurred_at"), _is_event(RETRIEVED), "event_id"]
    events_with_next = with_running_aggregates(
        record_events.distinct(),
        RECORD_KEY,
        reverse_time_order,
        {"next": running_min(consolidation)},
    )
    wait_seconds = seconds_between(col("occurred_at"), col("next.occurred_at"))
    is_within_window = wait_seconds <= FOLLOW_UP_SECONDS
    return events_with_next.filter(_is_event(RETRIEVED)).select(
        col("event_id").alias("retrieval_event_id"),
        *RECORD_KEY,
        when(is_within_window, col("next.event_id")).alias("consolidation_event_id"),
        when(is_within_window, floor(wait_seconds * 1000).cast("bigint")).alias(
            "wait_ms"
        ),
    )
