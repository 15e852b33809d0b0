"""Inpatient stays: 30-day readmissions and episodes of care."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    struct,
    unix_date,
    when,
)

from carelake.functions.times import days
from carelake.operators.ordered import with_lag
from carelake.vocabulary import INPATIENT

READMISSION_DAYS = 30


def filter_recent_stays(encounters: DataFrame) -> DataFrame:
    """Return inpatient encounters in the lookback window, including duplicates."""
    return encounters.filter(
        (col("class_code") == INPATIENT) & col("is_last_12mo")
    ).select("patient_id", "encounter_id", "period_start", "period_end")


def mark_readmissions(stays: DataFrame) -> DataFrame:
    """Flag each stay that starts at most 30 days after the end of the patient's previous one."""
    order_by = [
        asc("period_start"),
        asc_nulls_last("encounter_id"),
        asc_nulls_last("period_end"),
    ]
    is_readmission = col("previous_end") >= col("period_start") - days(READMISSION_DAYS)
    return with_lag(
        stays, ["patient_id"], order_by, "period_end", "previous_end"
    ).withColumn("is_readmission", coalesce(is_readmission, lit(False)))


def count_readmissions(stays: DataFrame) -> DataFrame:
    """Return each patient's stay row count, readmission count and latest readmission start."""
    readmitted_at = when(col("is_readmission"), col("period_start"))
    return (
        mark_readmissions(stays)
        .groupBy("patient_id")
        .agg(
            count("*").alias("n_stay_rows"),
            count(readmitted_at).alias("ip_30d_readmissions"),
            F.max(readmitted_at).alias("last_readmission_start"),
        )
    )


def build_inpatient_episodes(encounters: DataFrame) -> DataFrame:
    """Sessionize each patient's stays into episodes, which end after 30 days out of hospital.

    Stays that start in the same 30-day bucket always share an episode. They are pre-aggregated
    by bucket, so the window processes about twelve rows per patient per year, regardless of
    chart size.
    """
    stays = (
        encounters.filter(
            (col("class_code") == INPATIENT) & col("encounter_id").isNotNull()
        )
        .groupBy("patient_id", "encounter_id")
        .agg(F.min("period_start").alias("start"), F.max("period_end").alias("end"))
    )
    bucket = floor(unix_date(col("start").cast("date")) / READMISSION_DAYS).alias(
        "block"
    )
    buckets_df = stays.groupBy("patient_id", bucket).agg(
        F.min(struct("start", "encounter_id")).alias("first_stay"),
        F.max(greatest("start", "end")).alias("end"),
        count("*").alias("n_stays"),
    )

    patient_window = Window.partitionBy("patient_id").orderBy("block")
    last_discharge = F.max("end").over(
        patient_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_episode = col("first_stay.start") - days(READMISSION_DAYS) <= last_discharge
    return (
        buckets_df.withColumn("opens", when(is_same_episode, 0).otherwise(1))
        .withColumn("episode_number", F.sum("opens").over(patient_window).cast("int"))
        .groupBy("patient_id", "episode_number")
        .agg(
            F.min("first_stay")["encounter_id"].alias("index_encounter_id"),
            F.min("first_stay")["start"].alias("episode_start"),
            F.max("end").alias("episode_end"),
            F.sum("n_stays").alias("n_stays"),
        )
    )
