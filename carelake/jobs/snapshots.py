"""Backfill the snapshot history of the care gap mart."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from carelake.models import ClinicalModels
from carelake.operators.history import select_gap_snapshots
from carelake.sources.lake import Transaction

GAP_HISTORY = "analytics/care_gap_history"


def write_gap_snapshots(
    transaction: Transaction, models: ClinicalModels, dates: Sequence[date]
) -> DataFrame:
    """Overwrite only the snapshot partitions for ``dates`` and return the full history table."""
    snapshots = select_gap_snapshots(models.gap_timeline(sorted(set(dates))))
    transaction.replace_partitions(GAP_HISTORY, snapshots, "snapshot_date", dates)
    return transaction.read(GAP_HISTORY)
