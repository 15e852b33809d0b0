"""Clinical data models and their dependencies."""

from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from carelake.operators import (
    cohorts,
    diagnoses,
    gaps,
    history,
    spine,
    staging,
    utilization,
)
from carelake.session import materialize
from carelake.settings import RunSettings
from carelake.sources.schemas import RawTable
from carelake.sources.tables import TableReader


class ClinicalModels:
    """Lazily defined DataFrames for every model over one set of raw tables.

    By default a model's query plan extends to the raw tables, so a query computes only the columns
    it uses. After ``use_stored``, models defined later read that stored table instead.
    Each raw table in ``extra_tables`` gets a staging model and a count column in the spine.
    """

    def __init__(
        self,
        read: TableReader,
        settings: RunSettings,
        extra_tables: Sequence[RawTable] = (),
    ):
        self.read = read
        self.settings = settings
        self._added = {table.staged_name: table for table in extra_tables}

    def get(self, name: str) -> DataFrame:
        if name in self._added:
            return staging.stage_resources(self.read(self._added[name].name))
        return getattr(self, name)

    def use_stored(self, name: str, table: DataFrame) -> None:
        setattr(self, name, table)

    @cached_property
    def chronic_subcodes(self) -> DataFrame:
        return diagnoses.chronic_subcodes(
            self.read("raw_conditions"), self.read("chronic_codes")
        )

    @cached_property
    def stage_patients(self) -> DataFrame:
        return staging.stage_patients(self.read("raw_patients"), self.settings)

    @cached_property
    def stage_conditions(self) -> DataFrame:
        use_subcodes = self.settings.chronic_subcodes
        chronic_codes = (
            self.chronic_subcodes if use_subcodes else self.read("chronic_codes")
        )
        return staging.stage_conditions(self.read("raw_conditions"), chronic_codes)

    @cached_property
    def stage_observations(self) -> DataFrame:
        return staging.stage_observations(self.read("raw_observations"))

    @cached_property
    def stage_encounters(self) -> DataFrame:
        return staging.stage_encounters(self.read("raw_encounters"), self.settings)

    @cached_property
    def stage_medications(self) -> DataFrame:
        return staging.stage_medications(
            self.read("raw_medication_requests"), self.settings
        )

    @cached_property
    def dedup_conditions(self) -> DataFrame:
        return diagnoses.dedup_conditions(self.stage_conditions)

    @cached_property
    def patient_spine(self) -> DataFrame:
        spine_df = spine.patient_spine(
            self.stage_patients,
            (
                self.dedup_conditions
                if self.settings.count_deduplicated
                else self.stage_conditions
            ),
            self.stage_encounters,
            self.stage_medications,
            self.settings,
        )
        for name, table in self._added.items():
            counts = spine.summarize_resources(self.get(name), table.count_column)
            spine_df = spine.attach_summary(spine_df, counts)
        return spine_df

    @cached_property
    def care_gaps(self) -> DataFrame:
        return gaps.care_gaps(
            self.patient_spine, self.stage_observations, self.settings
        )

    @cached_property
    def visit_counts(self) -> DataFrame:
        return utilization.visit_counts(self.stage_encounters)

    @cached_property
    def patient_utilization(self) -> DataFrame:
        return utilization.patient_utilization(self.visit_counts, self.stage_encounters)

    @cached_property
    def population_stats(self) -> DataFrame:
        return utilization.population_stats(self.visit_counts)

    @cached_property
    def utilization_mart(self) -> DataFrame:
        # Materialize the visit counts because the thresholds and the patient rows both use them.
        visits = materialize(self.visit_counts)
        return utilization.utilization_mart(
            self.patient_spine,
            utilization.patient_utilization(visits, self.stage_encounters),
            utilization.population_stats(visits),
            self.settings,
        )

    @cached_property
    def population_health(self) -> DataFrame:
        return cohorts.population_health(self.care_gaps, self.utilization_mart)

    def gap_timeline(self, dates: Sequence[date]) -> DataFrame:
        return self._timeline(self.stage_patients, dates)

    def point_in_time_features(self, dates: Sequence[date]) -> DataFrame:
        patients = history.build_patient_histories(
            self.stage_patients,
            self.stage_conditions,
            self.stage_encounters,
            self.stage_medications,
            dates,
            self.settings,
        )
        return history.point_in_time_features(self._timeline(patients, dates))

    def _timeline(self, patients: DataFrame, dates: Sequence[date]) -> DataFrame:
        return history.gap_timeline(
            patients,
            self.stage_conditions,
            self.stage_observations,
            dates,
            self.settings,
        )
