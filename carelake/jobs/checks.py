"""Run data quality checks and store the failing records."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from carelake.models import ClinicalModels
from carelake.operators.quality import Check, summarize_check_results, find_failing_rows
from carelake.sources.lake import Transaction

log = logging.getLogger(__name__)

FAILURES = "quality/failures"


@dataclass(frozen=True)
class CheckReport:
    """Data quality report: one ``results`` row per check, one ``failures`` row per failure."""

    results: DataFrame
    failures: DataFrame
    n_failed: int

    @property
    def passed(self) -> bool:
        """Whether all checks passed. Callers can use this as a quality gate."""
        return self.n_failed == 0


def run_checks(
    transaction: Transaction,
    models: ClinicalModels,
    checks: Sequence[Check],
    table: str = FAILURES,
) -> CheckReport:
    """Run all ``checks``, even if some fail, and overwrite the previous run's failures."""
    failures = transaction.replace(table, find_failing_rows(models.get, checks))
    report = CheckReport(
        summarize_check_results(failures, checks), failures, failures.count()
    )
    if report.passed:
        log.info("All %d checks passed", len(checks))
    else:
        log.warning("Checks found %d failures; see %s", report.n_failed, table)
    return report
