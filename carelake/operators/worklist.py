"""Select patients whose records are stale and need to be refetched."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, row_number

from carelake.functions.times import read_time, timestamp_literal

# Just under a day, so that yesterday's load counts as stale even if it ran a little late.
STALE_AFTER = timedelta(hours=23)

# Maximum number of patients to request from the health information exchange per run.
PATIENTS_PER_RUN = 5000


def find_stale_patients(
    raw_patients: DataFrame, now: datetime, stale_after: timedelta = STALE_AFTER
) -> DataFrame:
    """Return patients whose latest ingestion time is null or older than ``stale_after``."""
    last_ingested_at = col("last_ingested_at")
    return (
        raw_patients.filter("patient_id != ''")
        .groupBy("patient_id")
        .agg(F.max(read_time("_ingested_at")).alias("last_ingested_at"))
        .filter(
            last_ingested_at.isNull()
            | (last_ingested_at < timestamp_literal(now - stale_after))
        )
    )


def select_stalest_patients(
    stale_patients: DataFrame, limit: int = PATIENTS_PER_RUN
) -> DataFrame:
    """Return the ``limit`` least recently ingested patients, ranked by ``position``, nulls first."""
    sort_order = [asc_nulls_first("last_ingested_at"), col("patient_id")]
    position = row_number().over(Window.orderBy(*sort_order))
    return (
        stale_patients.orderBy(*sort_order)
        .limit(limit)
        .withColumn("position", position)
    )
