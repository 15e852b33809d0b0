"""Test that each type of data quality check flags exactly the rows that violate it."""

from carelake.jobs.checks import FAILURES, run_checks
from carelake.jobs.warehouse import stored_models
from carelake.operators import quality
from tests.support import RUN_SETTINGS, column, make_df

CHECKS = (
    quality.unique("care_gaps", "care_gap_id"),
    quality.not_null("care_gaps", "care_gap_id"),
    quality.relationships("care_gaps", "patient_id", "stage_patients"),
    quality.accepted_values("care_gaps", "risk_tier", ["low", "high"]),
    quality.between("care_gaps", "days", 0, 10),
)
VALID_ROWS = [("g1", "p", "low", 0), ("g2", None, None, None), ("g3", "p", "high", 10)]
INVALID_ROWS = [
    ("g1", "ghost", "Low", 11),
    ("g1", "ghost", "low", -1),
    *[(None, "p", "", 5)] * 2,
]


def check(lake, gap_rows):
    spark = lake.spark
    column_names = ("care_gap_id", "patient_id", "risk_tier", "days")
    schema = "care_gap_id string, patient_id string, risk_tier string, days int"
    models = stored_models(lake, RUN_SETTINGS)
    models.use_stored(
        "care_gaps",
        make_df(spark, schema, [dict(zip(column_names, row)) for row in gap_rows]),
    )
    models.use_stored(
        "stage_patients", make_df(spark, "patient_requests", [{"patient_id": "p"}, {}])
    )
    with lake.transaction() as transaction:
        return run_checks(transaction, models, CHECKS)


def test_all_checks_run_and_failures_are_stored(lake):
    report = check(lake, VALID_ROWS + INVALID_ROWS)
    assert column(report.results, "check_name", "n_failed") == {
        "unique": 1,
        "not_null": 2,
        "relationships": 2,
        "accepted_values": 3,
        "between": 2,
    }
    assert not report.passed
    out_of_range = lake.read(FAILURES).filter("check_name = 'between'")
    assert column(out_of_range, "failing_value", "record_id") == {
        "11": "g1",
        "-1": "g1",
    }


def test_clean_run_passes_and_clears_previous_failures(lake):
    check(lake, INVALID_ROWS)
    report = check(lake, VALID_ROWS)
    assert report.passed and report.results.filter("passed").count() == len(CHECKS)
    assert lake.read(FAILURES).isEmpty()
