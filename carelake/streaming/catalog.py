"""Registry of streaming jobs, each connected to a landing directory and the lake's base tables."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from carelake.jobs.maintenance import merge_small_folders
from carelake.settings import RunSettings
from carelake.sources.lake import Lake
from carelake.streaming import clinical, events, scores
from carelake.streaming.runner import read_landing_stream


class StreamSpec(NamedTuple):
    """A streaming ``job`` and the input (``source``) whose files it reads."""

    job: Callable[[DataFrame, Lake, RunSettings], DataStreamWriter]
    source: str
    file_format: str = "parquet"

    def start(
        self,
        lake: Lake,
        landing_dir: str,
        settings: RunSettings,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Poll ``landing_dir`` every ``interval``; if unset, process available files and stop."""
        stream_df = read_landing_stream(
            lake.spark, landing_dir, self.source, self.file_format, files_per_batch
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return self.job(stream_df, lake, settings).trigger(**trigger).start()


def _ignore_settings(job: Callable[[DataFrame, Lake], DataStreamWriter]) -> Callable:
    """Adapt a job that takes no run settings to the ``StreamSpec.job`` signature."""
    return lambda stream_df, lake, _settings: job(stream_df, lake)


STREAMS = {
    "bundles": StreamSpec(_ignore_settings(clinical.ingest_bundles), "fhir_bundles"),
    "patients": StreamSpec(clinical.latest_patients, "raw_patients"),
    "diagnoses": StreamSpec(
        _ignore_settings(clinical.deduplicated_diagnoses), "raw_conditions"
    ),
    "gap-status": StreamSpec(clinical.care_gap_status, "raw_observations"),
    "readmissions": StreamSpec(clinical.readmission_monitor, "raw_encounters"),
    "scores": StreamSpec(
        _ignore_settings(scores.merge_predictions), "prediction_drops", "csv"
    ),
    "events": StreamSpec(_ignore_settings(events.track_events), "product_events"),
    "hourly-usage": StreamSpec(
        _ignore_settings(events.hourly_counts), "product_events"
    ),
    "followups": StreamSpec(
        _ignore_settings(events.retrieval_followups), "product_events"
    ),
}

LIVE_TABLES = {
    table.name: table
    for table in (
        clinical.CURRENT_PATIENTS,
        clinical.CURRENT_DIAGNOSES,
        clinical.GAP_STATUS,
        clinical.READMISSIONS,
        scores.LIVE_SCORES,
        events.HOURLY_COUNTS,
        events.FOLLOWUPS,
    )
}


def compact_tables(lake: Lake) -> None:
    """Drop superseded rows from live tables and merge the small folders of all other tables.

    Query results are unchanged. Run this between streaming runs: when two writers modify the same
    table, the later commit fails and must be retried.
    """
    with lake.transaction() as transaction:
        for name in transaction.table_names():
            if name in LIVE_TABLES:
                LIVE_TABLES[name].drop_superseded(transaction)
            else:
                merge_small_folders(transaction, name)
