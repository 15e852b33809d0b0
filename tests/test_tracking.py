"""Tests for the output of the event tracking jobs."""

import json

import pytest

from carelake.jobs import tracking
from carelake.operators import usage
from carelake.operators.events import DASHBOARD_VIEWED, EVENT_REGISTRY
from tests.support import RUN_SETTINGS, column, make_df

COMPLETE_PROPERTIES = dict.fromkeys(EVENT_REGISTRY[DASHBOARD_VIEWED]) | {
    "customer_id": "cx"
}


def make_event(
    event_id, properties=COMPLETE_PROPERTIES, name=DASHBOARD_VIEWED, hour=9
) -> dict:
    return {
        "event_id": event_id,
        "event_name": name,
        "properties": json.dumps(properties),
        "occurred_at": "2025-06-30T08:00:00",
        "received_at": f"2025-06-30T{hour:02}:59:59",
    }


def written_ids(lake, table) -> list[int]:
    return sorted(row.event_id for row in lake.read(table).collect())


def test_lenient_tracking_warns_quarantines_and_deduplicates(spark, lake, caplog):
    rows = [
        make_event(1),
        make_event(1),
        make_event(2, {"_schema_version": "0.1"}),
        make_event(3, name="typo"),
    ]
    for _ in range(2):
        with lake.transaction() as transaction:
            tracking.track_events(
                transaction,
                make_df(spark, "product_events", rows),
                RUN_SETTINGS.run_time,
            )
    assert written_ids(lake, tracking.TRACKED_EVENTS) == [1, 2]
    assert written_ids(lake, tracking.UNKNOWN_EVENTS) == [3]
    assert "{'dashboard_viewed': 1}" in caplog.text

    metadata = {"_schema_version": "1.0", "_tracked_at": "2025-07-01T12:00:00"}
    properties = column(lake.read(tracking.TRACKED_EVENTS), "distinct_id", "properties")
    assert json.loads(properties["cx"]) == COMPLETE_PROPERTIES | metadata
    assert json.loads(properties["unknown"]) == metadata


def test_properties_are_preserved_verbatim_and_parsed_consistently(spark, lake):
    payloads = [
        '{"_schema_version":"0","n":{"a":1,"a":2},"k":1}',
        '{"customer_id": 1.50}',
        '{"customer_id":"first","customer_id":"last"}',
    ]
    rows = [
        {**make_event(event_id), "properties": payload}
        for event_id, payload in enumerate(payloads)
    ]
    events_df = make_df(spark, "product_events", rows)
    with lake.transaction() as transaction:
        tracked_df = tracking.track_events(
            transaction, events_df, RUN_SETTINGS.run_time
        )
    expected_customer_ids = {0: "unknown", 1: "1.50", 2: "last"}
    assert column(tracked_df, "event_id", "distinct_id") == expected_customer_ids
    assert (
        column(usage.assign_hourly_windows(events_df), "event_id", "customer_id")
        == expected_customer_ids
    )
    assert column(tracked_df, "event_id", "properties")[0] == (
        '{"n":{"a":1,"a":2},"k":1,"_schema_version":"1.0","_tracked_at":"2025-07-01T12:00:00"}'
    )


def test_strict_tracking_writes_no_events_from_rejected_batch(spark, lake):
    rows = [make_event(1), make_event(2, {"customer_id": "cx"}), make_event(3, hour=10)]
    events_df = make_df(spark, "product_events", rows)
    with pytest.raises(
        tracking.BatchesRejectedError, match="2, lacks dashboard_type, patient_count"
    ):
        tracking.track_events_strictly(lake, events_df, RUN_SETTINGS.run_time)
    assert written_ids(lake, tracking.TRACKED_EVENTS) == [3]
    validation_results = column(
        lake.read(tracking.BATCH_VALIDATION_RESULTS), "accepted", "first_bad_event_id"
    )
    assert validation_results == {False: 2, True: None}


def test_gap_events_pseudonymize_patient_id_with_keyed_hash(spark, lake):
    join_key_sql = "'pt_plain' AS patient_id, 'diabetes' AS condition_type"
    gaps_df = spark.sql(
        f"SELECT {join_key_sql}, true AS gap_flag, 400 AS days_since_gap_obs, '4548-4' AS gap_loinc_code,"
        " 'high' AS risk_tier"
    )
    scores_df = spark.sql(
        f"SELECT {join_key_sql}, double(NULL) AS gap_risk_score, true AS high_risk_flag"
    )
    pseudonyms = set()
    # These are dummy secrets used only in this test.
    for secret in ("first", "second"):
        with lake.transaction() as transaction:
            tracking.emit_care_gap_events(
                transaction, gaps_df, scores_df, "cx", RUN_SETTINGS.run_time, secret
            )
        (published_event,) = lake.read(
            tracking.gap_events_name(RUN_SETTINGS.run_time)
        ).collect()
        assert "pt_plain" not in repr(published_event)
        pseudonyms.add(json.loads(published_event.properties)["patient_id"])
    assert len(pseudonyms) == 2
