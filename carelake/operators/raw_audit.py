"""Audits of the raw tables for data quality issues that staging would hide."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    inline,
    isnull,
    lead,
    lit,
    posexplode,
    sequence,
    sha2,
    sqrt,
    struct,
    substring_index,
    unhex,
    when,
)

from carelake.functions.ratios import WIDE_INTEGER
from carelake.functions.times import descending_time_key, parse_date, read_time
from carelake.operators.keyed import (
    deduplicate_by_key,
    evaluate_once,
    find_unmatched_values,
)
from carelake.operators.skew import SkewAwareLookup, find_heavy_hitters
from carelake.operators.staging import filter_rejected_rows
from carelake.sources.schemas import ENCOUNTERS, RawTable

BASELINE_DAYS = 7
ANOMALY_DEVIATIONS = 3

# Charts with 0.5% of a table's rows must be detected; the lower threshold allows for sketch error.
OVERSIZED_SHARE = 0.0045


def time_text_audit(raw: DataFrame, table: RawTable, as_of: date) -> DataFrame:
    """Profile each timestamp column for null, unparseable, partial (no day) and future values."""

    def profile_column(column: str) -> Column:
        raw_value = col(column)
        parsed_ts = col(f"{column}_read")
        has_day = substring_index(raw_value, "-", 2) != raw_value
        return struct(
            lit(column).alias("column_name"),
            count("*").alias("n_rows"),
            count_if(raw_value.isNull()).alias("n_null"),
            (count(raw_value) - count(parsed_ts)).alias("n_unreadable"),
            count_if(parsed_ts.isNotNull() & ~has_day).alias("n_partial"),
            count_if(parsed_ts.cast("date") > as_of).alias("n_future"),
            F.min(parsed_ts).alias("earliest"),
            F.max(parsed_ts).alias("latest"),
        )

    return (
        raw.withColumns(
            {f"{column}_read": read_time(column) for column in table.time_columns}
        )
        .agg(array(*map(profile_column, table.time_columns)).alias("audits"))
        .select(inline("audits"))
    )


def duplicate_ids(raw: DataFrame, table: RawTable) -> DataFrame:
    """Find duplicate resource ids and flag those whose payloads differ.

    Most ids are unique, so a simple count finds the duplicates before their rows are compared.
    Payloads are compared by SHA-256 digest to avoid shuffling the JSON.
    """
    hashed_df = raw.select(
        col(table.id_column).alias("resource_id"),
        "_ingested_at",
        unhex(sha2("_raw", 256)).alias("content"),
    ).filter(col("resource_id").isNotNull())
    duplicates_df = (
        hashed_df.groupBy("resource_id")
        .agg(count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )
    return (
        SkewAwareLookup(duplicates_df, ["resource_id"])
        .join(hashed_df)
        .groupBy("resource_id", "n_rows")
        .agg(
            count_distinct("_ingested_at").alias("n_loads"),
            count_distinct("content").alias("n_contents"),
        )
        .withColumn("is_revised", col("n_contents") > 1)
    )


def find_orphan_charts(
    raw: DataFrame, table: RawTable, raw_patients: DataFrame
) -> DataFrame:
    """Count rows and resources for each patient id in a fact table that has no patient record.

    Unmatched patient ids are found first, so only the orphans' resource ids are shuffled.
    """
    orphan_lookup = SkewAwareLookup(
        find_unmatched_values(raw, raw_patients, "patient_id"), ["patient_id"]
    )
    return (
        orphan_lookup.matching(raw)
        .groupBy("patient_id")
        .agg(
            count("*").alias("n_rows"),
            count_distinct(table.id_column).alias("n_resources"),
        )
    )


def find_oversized_charts(
    raw: DataFrame, min_share: float = OVERSIZED_SHARE
) -> DataFrame:
    """Find patient ids with a disproportionate share of the rows, such as catch-all charts."""
    return find_heavy_hitters(raw, col("patient_id"), min_share).select(
        col("item").alias("patient_id"),
        col("all_rows").alias("table_rows"),
        "approx_rows",
    )


def find_undated_finished_encounters(raw_encounters: DataFrame) -> DataFrame:
    """Find finished encounters without a valid start time, which staging silently drops."""
    reason = when(isnull("period_start"), "missing").otherwise("unreadable")
    return (
        filter_rejected_rows(raw_encounters, ENCOUNTERS)
        .filter(col("reason") == "period_start")
        .select(
            "encounter_id",
            "patient_id",
            "status",
            "period_start",
            reason.alias("reason"),
        )
    )


def count_rejects(rejected_df: DataFrame) -> DataFrame:
    """Count the rows rejected by staging, grouped by failing column and value."""
    return rejected_df.groupBy("reason", "raw_value").agg(
        count("*").alias("n_rows"), count_distinct("patient_id").alias("n_patients")
    )


def compute_load_volume(raw: DataFrame) -> DataFrame:
    """Count rows per load date, including empty days, and flag anomalies against the prior week.

    The unpartitioned windows process only one row per calendar day.
    """
    date_window = Window.orderBy("load_date")
    load_date = col("load_date")
    fill_end_date = coalesce(date_sub(lead(load_date).over(date_window), 1), load_date)
    daily_counts_df = (
        evaluate_once(raw, "load_date", parse_date("_ingested_at"))
        .filter(load_date.isNotNull())
        .groupBy(load_date)
        .count()
        .withColumn("until", fill_end_date)
        .select(
            posexplode(sequence(load_date, "until")).alias("offset", "load_date"),
            "count",
        )
        .select(
            load_date,
            when(col("offset") == 0, col("count")).otherwise(0).alias("n_rows"),
        )
    )

    baseline_frame = date_window.rowsBetween(-BASELINE_DAYS, -1)
    n = BASELINE_DAYS
    row_count = col("n_rows").cast(WIDE_INTEGER)
    total = when(
        count("*").over(baseline_frame) == n, F.sum(row_count).over(baseline_frame)
    )
    # Variance scaled by n(n - 1). Integer arithmetic keeps the comparison exact at the threshold.
    scaled_variance = (
        F.sum(row_count * row_count).over(baseline_frame) * n - total * total
    )
    scaled_diff = row_count * n - total
    is_anomaly = scaled_diff * scaled_diff * (n - 1) > scaled_variance * (
        n * ANOMALY_DEVIATIONS**2
    )
    return daily_counts_df.withColumns(
        {
            "baseline_mean": total.cast("double") / n,
            "baseline_stddev": sqrt(scaled_variance.cast("double") / (n * (n - 1))),
            "is_anomaly": coalesce(is_anomaly, lit(False)),
        }
    )


def get_latest_versions(raw: DataFrame, table: RawTable) -> DataFrame:
    """Return the most recently ingested row for each resource.

    Rows without a resource id cannot be deduplicated and are all retained.
    """
    has_id = col(table.id_column).isNotNull()
    latest_df = deduplicate_by_key(
        raw.filter(has_id).withColumn("loaded_at", read_time("_ingested_at")),
        ["patient_id", table.id_column],
        [descending_time_key("loaded_at"), "_raw"],
    )
    return latest_df.drop("loaded_at").unionByName(raw.filter(~has_id))


def with_version_counts(
    latest_df: DataFrame, raw: DataFrame, table: RawTable
) -> DataFrame:
    """Add each resource's raw row count, ``n_versions``, to the ``get_latest_versions`` output."""
    join_keys = ["patient_id", table.id_column]
    duplicates_df = (
        raw.groupBy(*join_keys)
        .agg(count("*").alias("n_versions"))
        .filter("n_versions > 1")
    )
    has_id = col(table.id_column).isNotNull()
    return (
        latest_df.filter(has_id)
        .join(duplicates_df, join_keys, "left")
        .unionByName(latest_df.filter(~has_id), allowMissingColumns=True)
        .fillna(1, ["n_versions"])
    )
