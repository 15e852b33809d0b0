"""Daily refresh pipeline: worklist, ingest, build, checks, scoring and merge.

Each step commits its tables and its status atomically. An interrupted run can therefore be
restarted for the same date: completed steps are reused, and no data is loaded twice.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from carelake.jobs import warehouse
from carelake.jobs.checks import run_checks
from carelake.jobs.ingest import ingest
from carelake.jobs.layout import SCORES
from carelake.jobs.maintenance import worklist_name, write_worklist
from carelake.jobs.predictions import export_name, merge_predictions, read_predictions
from carelake.jobs.training import train_and_score
from carelake.ml.classifier import DEFAULT_BOOSTING, BoostingParams
from carelake.ml.features import select_training_rows
from carelake.operators.quality import MART_CHECKS, STAGING_CHECKS
from carelake.operators.worklist import PATIENTS_PER_RUN
from carelake.settings import RunSettings
from carelake.sources.csv_files import read_patient_ids
from carelake.sources.lake import Lake, Transaction
from carelake.sources.tables import create_literal_df

log = logging.getLogger(__name__)

REPORT_SCHEMA = "step string, position int, status string, n_rows bigint"


@dataclass(frozen=True)
class DailyRefresh:
    """A resumable refresh of a lake for one run date.

    Attributes:
        bundles: The bundles fetched for the run date.
        outcomes: Historical gaps and their outcomes, used as training data.
        waive_checks: Continue to scoring even if checks fail. Failures are still stored.
        patients_per_run: Maximum worklist size. Stale patients beyond this limit are logged.
    """

    lake: Lake
    bundles: DataFrame
    outcomes: DataFrame
    settings: RunSettings
    waive_checks: bool = False
    boosting: BoostingParams = DEFAULT_BOOSTING
    catalog_prefix: str = warehouse.DEFAULT_PREFIX
    patients_per_run: int = PATIENTS_PER_RUN

    def run(self, stop_after: str = "merge") -> DataFrame:
        """Run the pending steps through ``stop_after`` and return a report on all six steps.

        A step's status is ok, reused (completed by a previous attempt) or skipped. The checks step
        can also be failed or waived.
        """
        steps = {
            "worklist": self._choose_patients,
            "ingest": self._ingest,
            "build": self._build,
            "test": self._check,
            "score": self._score,
            "merge": self._merge,
        }
        last_index = list(steps).index(stop_after)
        report, upstream_failed = [], False
        for index, (step, action) in enumerate(steps.items()):
            if upstream_failed or index > last_index:
                result = {"status": "skipped", "n_rows": None}
            else:
                result = self._finish(step, action)
                upstream_failed = result["status"] == "failed"
            log.info("Daily refresh of %s, %s: %s", self.settings.as_of, step, result)
            report.append({"step": step, "position": index + 1, **result})
        return create_literal_df(self.lake.spark, report, REPORT_SCHEMA)

    def _finish(self, step: str, action: Callable[[Transaction], int]) -> dict:
        """Run ``action``, which returns a row count, unless a previous attempt completed it."""
        marker = f"daily_refresh/{self.settings.as_of}/{step}"
        result = self.lake.marker(marker)
        if result and result["status"] != "failed":
            result = {**result, "status": "reused"}
        else:
            with self.lake.transaction() as transaction:
                n_rows = action(transaction)
                result = {"status": self._status(step, n_rows), "n_rows": n_rows}
                transaction.mark(marker, result)
        if step == "build":
            # Only committed tables can be registered. Register reused builds too, since the
            # previous attempt may have stopped between commit and registration.
            warehouse.register_models(self.lake, self.settings, self.catalog_prefix)
        return result

    def _status(self, step: str, n_rows: int) -> str:
        if step == "test" and n_rows:
            return "waived" if self.waive_checks else "failed"
        return "ok"

    def _choose_patients(self, transaction: Transaction) -> int:
        return write_worklist(
            transaction, self.settings.run_time, self.patients_per_run
        ).count()

    def _ingest(self, transaction: Transaction) -> int:
        folder = self.lake.location(worklist_name(self.settings.run_time))
        patient_ids = read_patient_ids(self.lake.spark, folder)
        report = ingest(transaction, self.bundles, self.settings.run_time, patient_ids)
        return report.groupBy().sum("n_appended").first()[0]

    def _build(self, transaction: Transaction) -> int:
        models = warehouse.build_tables(transaction, self.settings)
        return sum(models.get(mart.name).count() for mart in warehouse.MARTS)

    def _check(self, transaction: Transaction) -> int:
        models = warehouse.stored_models(transaction, self.settings)
        return run_checks(transaction, models, STAGING_CHECKS + MART_CHECKS).n_failed

    def _score(self, transaction: Transaction) -> int:
        training_df = select_training_rows(self.outcomes)
        return train_and_score(
            transaction, training_df, self.settings, self.boosting
        ).scores.count()

    def _merge(self, transaction: Transaction) -> int:
        folder = self.lake.location(export_name(self.settings.as_of))
        predictions = read_predictions(self.lake.spark, folder)
        merge_predictions(transaction, predictions, self.settings.as_of)
        return transaction.read(SCORES).count()
