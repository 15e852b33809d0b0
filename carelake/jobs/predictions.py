"""Export prediction files for outreach teams and merge them into the score table."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc_nulls_last,
    lit,
    monotonically_increasing_id,
    row_number,
    zeroifnull,
)

from carelake.jobs.layout import SCORES
from carelake.operators.gaps import GAP_KEY
from carelake.operators.keyed import upsert
from carelake.operators.scores import (
    SCORE_COLUMNS,
    format_predictions,
    filter_invalid_predictions,
    plan_merge,
    filter_valid_predictions,
)
from carelake.operators.skew import SkewAwareLookup
from carelake.sources.csv_files import read_csv, write_csv
from carelake.sources.files import HadoopFileSystem
from carelake.sources.lake import Transaction
from carelake.sources.schemas import PREDICTIONS_SCHEMA

log = logging.getLogger(__name__)

MERGE_LOG = "audit/score_merge"
REJECTED_PREDICTIONS = "quarantine/predictions"


def export_name(run_date: date) -> str:
    return f"exports/care_gap_predictions_{run_date:%Y%m%d}"


def landing_folder(landing_root: str, run_date: date) -> str:
    """Return the path of the ``run_date`` partition in the predictions landing directory."""
    return f"{landing_root.rstrip('/')}/run_date={run_date}"


def export_predictions(
    transaction: Transaction, scores: DataFrame, run_date: date
) -> str:
    """Overwrite the CSV export for ``run_date`` and return its folder.

    Rows are globally sorted by descending score when the files are read in name order.
    """
    ranked_df = format_predictions(scores).orderBy(
        desc_nulls_last("gap_risk_score"), *GAP_KEY
    )
    folder = transaction.export(
        export_name(run_date), lambda path: write_csv(ranked_df, path)
    )
    n_rows, n_flagged = scores.agg(count("*"), count_if("high_risk_flag")).first()
    log.info(
        "Exported %d predictions, %d of them flagged, to %s", n_rows, n_flagged, folder
    )
    return folder


def read_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the predictions in ``folder``. A missing file is an error, not an empty result."""
    if HadoopFileSystem(spark).exists(folder):
        predictions = read_csv(spark, folder, PREDICTIONS_SCHEMA)
        if predictions.inputFiles():
            return predictions
    raise FileNotFoundError(f"There is no predictions file in {folder}")


def read_ranked_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export and add ``position``, the global row number across files in name order."""
    predictions = read_predictions(spark, folder).select(
        "*", col("_metadata.file_name").alias("file")
    )
    preceding_files = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    file_offsets = (
        predictions.groupBy("file")
        .count()
        .select(
            "file", zeroifnull(F.sum("count").over(preceding_files)).alias("offset")
        )
    )
    # Each file is read sequentially by a single task, and the writer caps the rows per file.
    line_number = row_number().over(Window.partitionBy("file").orderBy("read_order"))
    return (
        predictions.withColumn("read_order", monotonically_increasing_id())
        .withColumn("line", line_number)
        .join(file_offsets, "file")
        .select(*SCORE_COLUMNS, (col("offset") + col("line")).alias("position"))
    )


def merge_predictions(
    transaction: Transaction, predictions: DataFrame, run_date: date
) -> DataFrame:
    """Upsert one day's predictions into the score table; return it with each row's ``action``.

    Invalid rows, and all rows for a key with conflicting scores, are quarantined with a reason.
    The quarantine and merge log are partitioned by ``run_date``; a rerun overwrites its partition.
    """

    def overwrite_partition(table_name: str, df: DataFrame) -> DataFrame:
        dated_df = df.withColumn("run_date", lit(run_date))
        return transaction.replace_partitions(
            table_name, dated_df, "run_date", [run_date]
        ).drop("run_date")

    stored_df = transaction.read(SCORES)
    valid_df = filter_valid_predictions(predictions)
    merge_plan = overwrite_partition(MERGE_LOG, plan_merge(stored_df, valid_df))
    is_conflict = col("action") == "conflict"

    conflicting_df = SkewAwareLookup(
        merge_plan.filter(is_conflict).select(*GAP_KEY), GAP_KEY
    ).matching(valid_df)
    conflict_rejects = format_predictions(conflicting_df).withColumn(
        "reason", lit("conflict")
    )
    overwrite_partition(
        REJECTED_PREDICTIONS,
        filter_invalid_predictions(predictions).unionByName(conflict_rejects),
    )

    accepted_df = merge_plan.filter(~is_conflict)
    merged_df = transaction.replace(
        SCORES, upsert(stored_df, accepted_df.drop("action"), GAP_KEY)
    )
    actions = accepted_df.select(*GAP_KEY, "action")
    return merged_df.join(actions, GAP_KEY, "left").fillna("kept", ["action"])
