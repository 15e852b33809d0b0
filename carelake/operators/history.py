"""Point-in-time snapshots of the gap mart, and the labels and features derived from them.

Facts are never duplicated per snapshot. Each fact table is aggregated once into arrays with one
value per snapshot date, and the arrays are expanded into rows only after the last join.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    get,
    lag,
    lit,
    posexplode,
    try_divide,
    when,
    year,
    zeroifnull,
)

from carelake.functions.times import days_since, timestamp_literal
from carelake.operators.cohorts import AREA
from carelake.operators.gaps import (
    GAP_KEY,
    gap_status_columns,
    is_confirmed,
    filter_qualifying_conditions,
    filter_qualifying_observations,
)
from carelake.operators.keyed import aggregate_by_key
from carelake.settings import RunSettings, shift_months
from carelake.vocabulary import EMERGENCY, INPATIENT

SNAPSHOT_KEY = ["snapshot_date", *GAP_KEY]
CLOSURE_HORIZON = timedelta(days=30)

# Maps each metric name to a function that builds its expression for a snapshot date.
SnapshotMetrics = Mapping[str, Callable[[date], Column]]


def month_starts(as_of: date, months_back: int = 12) -> list[date]:
    """Return the first day of the ``as_of`` month and of the ``months_back`` months before it."""
    return [
        shift_months(as_of.replace(day=1), -offset)
        for offset in range(months_back, -1, -1)
    ]


def labelled_dates(dates: Sequence[date], as_of: date) -> list[date]:
    """Return the snapshot dates whose outcome is known because the closure horizon has elapsed."""
    return [snapshot for snapshot in dates if snapshot + CLOSURE_HORIZON <= as_of]


def gap_timeline(
    patients: DataFrame,
    conditions: DataFrame,
    observations: DataFrame,
    dates: Sequence[date],
    settings: RunSettings,
) -> DataFrame:
    """Build one row per gap and snapshot date, as input to snapshots, trends, labels and features.

    Each row has the gap's status as of ``snapshot_date``, the next measurement date
    (``next_measured``), the snapshot's index in ``dates`` (``place``) and all ``patients`` columns.
    """
    onset_date = coalesce("onset_datetime", timestamp_literal(datetime.min)).cast(
        "date"
    )
    eligibility = (
        filter_qualifying_conditions(conditions)
        .groupBy(*GAP_KEY)
        .agg(F.min(onset_date).alias("since"))
    )

    obs_date = col("effective_date")
    measurement_dates = (
        filter_qualifying_observations(observations)
        .groupBy(*GAP_KEY)
        .agg(
            array(
                *[F.max(when(obs_date <= snapshot, obs_date)) for snapshot in dates]
            ).alias("last"),
            array(
                *[F.min(when(obs_date > snapshot, obs_date)) for snapshot in dates]
            ).alias("next"),
        )
    )
    return (
        eligibility.join(measurement_dates, GAP_KEY, "left")
        .join(patients, "patient_id")
        .select("*", posexplode(lit(list(dates))).alias("place", "snapshot_date"))
        .filter(col("since") <= col("snapshot_date"))
        .select(
            *patients.columns,
            "condition_type",
            "snapshot_date",
            "place",
            *gap_status_columns(get("last", "place"), col("snapshot_date"), settings),
            get("next", "place").alias("next_measured"),
        )
    )


def select_gap_snapshots(timeline: DataFrame) -> DataFrame:
    return timeline.select(*SNAPSHOT_KEY, "days_since_gap_obs", "gap_flag", "risk_tier")


def compute_closure_trend(timeline: DataFrame) -> DataFrame:
    """Count gaps that open, persist and close between consecutive snapshots, by type and area."""
    gap_window = Window.partitionBy(*GAP_KEY).orderBy("place")
    is_open = col("gap_flag")
    was_open = col("was_open")
    n_closed = col("n_closed")
    n_persisting = col("n_persisting")
    return (
        timeline.withColumn("was_open", lag("gap_flag", 1, False).over(gap_window))
        .filter(col("place") > 0)
        .groupBy("snapshot_date", "condition_type", AREA)
        .agg(
            count("*").alias("n_eligible"),
            count_if(is_open).alias("n_open"),
            count_if(is_open & ~was_open).alias("n_opened"),
            count_if(is_open & was_open).alias("n_persisting"),
            count_if(~is_open & was_open).alias("n_closed"),
        )
        .withColumn("gap_rate", col("n_open") / col("n_eligible"))
        .withColumn("closure_rate", try_divide(n_closed, n_closed + n_persisting))
    )


def _with_outcome(timeline: DataFrame) -> DataFrame:
    next_measured = col("next_measured")
    closed_on = when(
        datediff(next_measured, "snapshot_date") <= CLOSURE_HORIZON.days, next_measured
    )
    return timeline.filter(is_confirmed()).withColumns(
        {"closed_on": closed_on, "gap_closed_30d": closed_on.isNotNull().cast("int")}
    )


def build_closure_labels(timeline: DataFrame) -> DataFrame:
    """Label each confirmed gap in each snapshot by whether it was closed within 30 days."""
    return _with_outcome(timeline).select(
        *SNAPSHOT_KEY, "days_since_gap_obs", "gap_flag", "closed_on", "gap_closed_30d"
    )


def _aggregate_time_series(
    df: DataFrame,
    distinct_col: str,
    dates: Sequence[date],
    distinct: SnapshotMetrics,
    maxima: SnapshotMetrics | None = None,
) -> DataFrame:
    """Run ``aggregate_by_key`` per patient, returning each metric as an array aligned to ``dates``."""
    maxima = maxima or {}

    def expand_by_date(metrics: SnapshotMetrics) -> dict[str, Column]:
        return {
            f"{name}_{index}": build_expr(snapshot)
            for name, build_expr in metrics.items()
            for index, snapshot in enumerate(dates)
        }

    return aggregate_by_key(
        df,
        ["patient_id"],
        distinct_col,
        expand_by_date(distinct),
        expand_by_date(maxima),
    ).select(
        "patient_id",
        *[
            array(*[f"{name}_{index}" for index in range(len(dates))]).alias(name)
            for name in (*distinct, *maxima)
        ],
    )


def build_patient_histories(
    patients: DataFrame,
    conditions: DataFrame,
    encounters: DataFrame,
    medications: DataFrame,
    dates: Sequence[date],
    settings: RunSettings,
) -> DataFrame:
    """Add metric arrays to ``patients``, with one point-in-time value for each of ``dates``."""
    encounter_date = col("encounter_date")
    class_code = col("class_code")
    start_date = col("dated")

    def is_known_as_of(snapshot: date) -> Column:
        return start_date.isNull() | (start_date <= snapshot)

    def is_in_lookback(snapshot: date) -> Column:
        return encounter_date.between(
            shift_months(snapshot, -settings.lookback_months), snapshot
        )

    onset_date = col("onset_datetime").cast("date")
    chronic_counts = _aggregate_time_series(
        conditions.filter("is_chronic_condition").withColumn("dated", onset_date),
        "condition_id",
        dates,
        {"n_chronic_conditions": is_known_as_of},
    )
    medication_counts = _aggregate_time_series(
        medications.filter("status = 'active'").withColumn("dated", col("authored_on")),
        "medication_request_id",
        dates,
        {"n_active_medications": is_known_as_of},
    )
    hospital_utilization = _aggregate_time_series(
        encounters.filter(class_code.isin(EMERGENCY, INPATIENT)),
        "encounter_id",
        dates,
        {
            "n_ed_visits_12mo": lambda snapshot: (class_code == EMERGENCY)
            & is_in_lookback(snapshot),
            "n_ip_visits_12mo": lambda snapshot: (class_code == INPATIENT)
            & is_in_lookback(snapshot),
        },
    )
    encounter_metrics = _aggregate_time_series(
        encounters,
        "type_code",
        dates,
        {"n_unique_providers_12mo": is_in_lookback},
        {
            "last_visit": lambda snapshot: when(
                encounter_date <= snapshot, encounter_date
            )
        },
    )
    for series in (
        chronic_counts,
        medication_counts,
        hospital_utilization,
        encounter_metrics,
    ):
        patients = patients.join(series, "patient_id", "left")
    return patients


def point_in_time_features(timeline: DataFrame) -> DataFrame:
    """Return classifier features and labels from a timeline based on ``build_patient_histories``."""

    def get_snapshot_count(name: str) -> Column:
        return zeroifnull(get(name, "place")).cast("int").alias(name)

    days_since_visit = days_since(get("last_visit", "place"), col("snapshot_date"))
    return _with_outcome(timeline).select(
        *SNAPSHOT_KEY,
        (year("snapshot_date") - year("birth_date")).alias("age"),
        get_snapshot_count("n_chronic_conditions"),
        get_snapshot_count("n_ed_visits_12mo"),
        get_snapshot_count("n_ip_visits_12mo"),
        days_since_visit.alias("days_since_last_encounter"),
        "days_since_gap_obs",
        get_snapshot_count("n_active_medications"),
        get_snapshot_count("n_unique_providers_12mo"),
        "gender",
        AREA,
        "gap_closed_30d",
    )
