"""Streaming jobs for product events."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.streaming import DataStreamWriter

from carelake.jobs import tracking
from carelake.operators import usage
from carelake.operators.events import CONSOLIDATED, RETRIEVED, event_date
from carelake.operators.skew import SkewAwareLookup
from carelake.settings import utc_now
from carelake.sources.lake import Lake, Transaction, get_distinct_partitions
from carelake.streaming.live_table import LiveTable
from carelake.streaming.runner import build_lake_writer, build_upsert_writer

HOURLY_COUNTS = LiveTable("live/event_counts_hourly", usage.HOURLY_KEY)
FOLLOWUPS = LiveTable("live/retrieval_followups", ["retrieval_event_id"])
STEP_HISTORY = "live/record_step_history"


def track_events(events: DataFrame, lake: Lake) -> DataStreamWriter:
    """Route events to the tracked output or quarantine, deduplicating by id with no time limit."""

    def track_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        tracking.track_events(transaction, batch_df, utc_now())

    return build_lake_writer(events, lake, tracking.TRACKED_EVENTS, track_batch)


def hourly_counts(events: DataFrame, lake: Lake) -> DataStreamWriter:
    """Maintain on-time and late event counts per hour, customer and event name.

    Seen ids and counts are held in keyed state, so a batch updates only its own keys and reads no
    tables.
    """
    windowed_df = usage.assign_hourly_windows(events).dropDuplicates(["event_id"])
    return build_upsert_writer(
        usage.count_hourly_events(windowed_df), lake, HOURLY_COUNTS
    )


def retrieval_followups(events: DataFrame, lake: Lake) -> DataStreamWriter:
    """Match each retrieval to its consolidation event, leaving nulls while it is unmatched.

    A stream-stream join cannot revise its output when a better or late match arrives. Instead,
    events are stored in a date-partitioned table, and each batch recomputes matches for the
    affected records and dates.
    """
    followup_window = lit(timedelta(seconds=usage.FOLLOW_UP_SECONDS))
    affected_date = explode(
        array(event_date(), (col("occurred_at") - followup_window).cast("date"))
    )

    def update_followups(transaction: Transaction, batch_df: DataFrame) -> None:
        appended_df = transaction.append(STEP_HISTORY, batch_df, event_date())
        days = get_distinct_partitions(appended_df, affected_date)
        # A retrieval just before midnight may match a consolidation on the next day.
        history_df = transaction.read(
            STEP_HISTORY, {*days, *(day + timedelta(1) for day in days)}
        )
        candidates_df = history_df.filter(
            (col("event_name") == CONSOLIDATED) | event_date().isin(days)
        )
        affected_records = SkewAwareLookup(
            appended_df.select(*usage.RECORD_KEY).distinct(), usage.RECORD_KEY
        )
        FOLLOWUPS.upsert(
            transaction,
            usage.match_retrieval_followups(affected_records.matching(candidates_df)),
        )

    record_events_df = usage.select_record_events(events, [RETRIEVED, CONSOLIDATED])
    return build_lake_writer(record_events_df, lake, FOLLOWUPS.name, update_followups)
