"""Build the warehouse: staging views, intermediate tables and marts."""

import logging
from collections.abc import Collection, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from carelake.functions.times import timestamp_literal
from carelake.jobs import catalog
from carelake.jobs.layout import added_tables, raw_name, raw_reader, raw_tables
from carelake.models import ClinicalModels
from carelake.operators import staging
from carelake.operators.keyed import union_all
from carelake.session import map_concurrently
from carelake.settings import RunSettings
from carelake.sources.lake import Lake, Snapshot, Transaction
from carelake.sources.schemas import OBSERVATIONS

log = logging.getLogger(__name__)

STAGING, INTERMEDIATE, ANALYTICS = LAYERS = ("staging", "intermediate", "analytics")
DEFAULT_PREFIX = "carelake"

# The lake marker that lists the raw data folders already applied to the stored spine.
APPLIED_LOADS = "spine/applied_loads"


class Model(NamedTuple):
    """A warehouse model, selectable by name, layer or tag."""

    name: str
    layer: str
    tags: tuple[str, ...] = ()

    @property
    def is_view(self) -> bool:
        return self.layer == STAGING

    @property
    def lake_name(self) -> str:
        return f"{self.layer}/{self.name}"

    @property
    def as_of_marker(self) -> str:
        """The lake marker that holds the as-of date of the stored table."""
        return f"as_of/{self.name}"

    def catalog_name(self, prefix: str) -> str:
        return f"{prefix}_{self.layer}.{self.name}"


VIEWS = (
    Model("stage_patients", STAGING, ("fhir",)),
    Model("stage_conditions", STAGING, ("fhir",)),
    Model("stage_observations", STAGING, ("fhir",)),
    Model("stage_encounters", STAGING, ("fhir",)),
    Model("stage_medications", STAGING, ("fhir",)),
)
DIAGNOSES = Model("dedup_conditions", INTERMEDIATE)
SPINE = Model("patient_spine", INTERMEDIATE)
CARE_GAPS = Model("care_gaps", ANALYTICS, ("mart", "clinical"))
UTILIZATION = Model("utilization_mart", ANALYTICS, ("mart", "utilization"))
POPULATION_HEALTH = Model("population_health", ANALYTICS, ("mart",))
MARTS = (CARE_GAPS, UTILIZATION, POPULATION_HEALTH)
TABLES = (DIAGNOSES, SPINE, *MARTS)
MODELS = (*VIEWS, *TABLES)

# The spine's join key and the columns that dashboards filter on.
_STATISTICS_COLUMNS = "patient_id, age_years, gender, state, urban_rural_classification"


def select_models(selectors: Collection[str]) -> list[Model]:
    """Return the models that match any selector. A selector that matches no model is an error."""
    labels_by_model = {
        model: {model.name, model.layer, *model.tags} for model in MODELS
    }
    unknown = sorted(set(selectors).difference(*labels_by_model.values()))
    if unknown or not selectors:
        raise ValueError(
            f"Select by the names, layers or tags of models, not by {unknown}"
        )
    return [
        model
        for model, labels in labels_by_model.items()
        if labels.intersection(selectors)
    ]


def spine_sources(snapshot: Snapshot) -> list[str]:
    return [
        raw_name(table.name) for table in raw_tables(snapshot) if table != OBSERVATIONS
    ]


def record_applied_loads(transaction: Transaction, tables: Iterable[str] = ()) -> None:
    """Mark all current loads in ``tables`` (default: the spine sources) as applied to the spine."""
    folder_lists = map(transaction.folders, tables or spine_sources(transaction))
    transaction.mark(
        APPLIED_LOADS, [folder for folders in folder_lists for folder in folders]
    )


def _build_order(settings: RunSettings) -> list[tuple[Model, ...]]:
    """Return groups of tables in dependency order; each group reads only from earlier groups."""
    intermediate = (
        [(DIAGNOSES,), (SPINE,)]
        if settings.count_deduplicated
        else [(DIAGNOSES, SPINE)]
    )
    return [*intermediate, (CARE_GAPS, UTILIZATION), (POPULATION_HEALTH,)]


def _use_if_stored(models: ClinicalModels, snapshot: Snapshot, table: Model) -> None:
    if not snapshot.has(table.lake_name):
        return
    stored_as_of = snapshot.marker(table.as_of_marker)
    as_of = str(models.settings.as_of)
    if stored_as_of != as_of:
        log.warning(
            "The stored %s is as of %s, not %s", table.name, stored_as_of, as_of
        )
    models.use_stored(table.name, snapshot.read(table.lake_name).drop("_built_at"))


def stored_models(snapshot: Snapshot, settings: RunSettings) -> ClinicalModels:
    """Return the models, read from stored tables if available, otherwise derived from raw data."""
    models = ClinicalModels(raw_reader(snapshot), settings, added_tables(snapshot))
    for table in TABLES:
        _use_if_stored(models, snapshot, table)
    return models


def build_tables(
    transaction: Transaction, settings: RunSettings, tables: Collection[Model] = TABLES
) -> ClinicalModels:
    """Rebuild ``tables`` in dependency order, each from its stored upstream tables."""
    models = ClinicalModels(
        raw_reader(transaction), settings, added_tables(transaction)
    )

    def build_table(table: Model) -> None:
        if table in tables:
            df = models.get(table.name)
            if table.layer == ANALYTICS:
                df = df.withColumn("_built_at", timestamp_literal(settings.run_time))
            transaction.replace(table.lake_name, df)
            transaction.mark(table.as_of_marker, str(settings.as_of))
        _use_if_stored(models, transaction, table)

    for group in _build_order(settings):
        map_concurrently(transaction.spark, build_table, group)
    if SPINE in tables:
        record_applied_loads(transaction)
    return models


def _view_definitions(lake: Lake, settings: RunSettings, prefix: str) -> dict[str, str]:
    raw_db = f"{prefix}_raw"
    chronic_codes = f"{raw_db}.chronic_codes"
    if settings.chronic_subcodes:
        chronic_codes = (
            f"({staging.subcodes_sql(f'{raw_db}.raw_conditions', chronic_codes)})"
        )
    return {
        "stage_patients": staging.patients_sql(f"{raw_db}.raw_patients", settings),
        "stage_conditions": staging.conditions_sql(
            f"{raw_db}.raw_conditions", chronic_codes
        ),
        "stage_observations": staging.observations_sql(f"{raw_db}.raw_observations"),
        "stage_encounters": staging.encounters_sql(
            f"{raw_db}.raw_encounters", settings
        ),
        "stage_medications": staging.medications_sql(
            f"{raw_db}.raw_medication_requests", settings
        ),
        **{
            t.staged_name: staging.resources_sql(f"{raw_db}.{t.name}")
            for t in added_tables(lake)
        },
    }


def register_models(
    lake: Lake, settings: RunSettings, prefix: str = DEFAULT_PREFIX
) -> None:
    """Register the committed models in the catalog for all sessions, with one namespace per layer.

    The staging views read the raw tables by name, so they reflect later loads without a rebuild.
    """
    spark = lake.spark
    catalog.register_raw_tables(lake, prefix)
    for layer in LAYERS:
        catalog.create_namespace(lake, prefix, layer)
    views = _view_definitions(lake, settings, prefix)
    stored_tables = {table.name: table for table in TABLES if lake.has(table.lake_name)}

    def register_model(name: str) -> None:
        if name in views:
            spark.sql(
                f"CREATE OR REPLACE VIEW {prefix}_{STAGING}.{name} AS {views[name]}"
            )
            return
        table = stored_tables[name].catalog_name(prefix)
        catalog.register_table(lake, stored_tables[name].lake_name, table)
        if name == SPINE.name:
            spark.sql(
                f"ANALYZE TABLE {table} COMPUTE STATISTICS FOR COLUMNS {_STATISTICS_COLUMNS}"
            )

    map_concurrently(spark, register_model, [*views, *stored_tables])


def build_warehouse(
    lake: Lake,
    settings: RunSettings,
    selectors: Collection[str] = LAYERS,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Build and register the selected models, and return their row and patient counts.

    Unselected tables are read as is and left unchanged.
    """
    selected_models = select_models(selectors)
    with lake.transaction() as transaction:
        build_tables(transaction, settings, selected_models)
    register_models(lake, settings, prefix)
    return model_sizes(lake.spark, prefix, selected_models)


def model_sizes(
    spark: SparkSession, prefix: str, models: Iterable[Model] = MODELS
) -> DataFrame:
    """Return row and patient counts for registered models, reading them by catalog name."""
    return union_all(
        _size_report(model, spark.table(model.catalog_name(prefix))) for model in models
    )


def _size_report(model: Model, df: DataFrame) -> DataFrame:
    n_patients = (
        count_distinct("patient_id") if "patient_id" in df.columns else lit(None)
    )
    return df.agg(
        lit(model.name).alias("model"),
        lit(model.layer).alias("layer"),
        lit("view" if model.is_view else "table").alias("materialization"),
        count("*").alias("n_rows"),
        n_patients.cast("bigint").alias("n_patients"),
    )
