"""Streaming job for prediction files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from carelake.jobs.layout import SCORES
from carelake.operators.gaps import GAP_KEY
from carelake.operators.scores import (
    filter_invalid_predictions,
    newest_run_first,
    get_latest_scores,
    filter_valid_predictions,
)
from carelake.sources.lake import Lake, Transaction
from carelake.streaming.live_table import LiveTable
from carelake.streaming.runner import build_lake_writer

LIVE_SCORES = LiveTable("live/gap_scores", GAP_KEY, newest_run_first)
QUARANTINED_PREDICTIONS = "quarantine/prediction_drops"


def merge_predictions(drops: DataFrame, lake: Lake) -> DataStreamWriter:
    """Upsert predictions into a table seeded from the lake's scores, keeping each key's latest run.

    Scores are ranked by ``run_date`` rather than arrival order, so a late file never overwrites a
    newer run and batches do not need to read existing rows.
    """
    if not lake.has(LIVE_SCORES.name):
        with lake.transaction() as transaction:
            initial_scores_df = lake.read(SCORES).withColumn(
                "run_date", lit(None).cast("date")
            )
            LIVE_SCORES.replace(transaction, initial_scores_df)

    def merge_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        transaction.append(
            QUARANTINED_PREDICTIONS, filter_invalid_predictions(batch_df)
        )
        LIVE_SCORES.upsert(
            transaction, get_latest_scores(filter_valid_predictions(batch_df))
        )

    return build_lake_writer(drops, lake, LIVE_SCORES.name, merge_batch)
