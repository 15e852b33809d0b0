"""Filter and validate FHIR bundles, and explode them into resources."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    col,
    concat,
    isnull,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from carelake.functions.binding import let
from carelake.functions.json_text import (
    as_text,
    get_array_at_path,
    parse_object,
    extract_value,
)
from carelake.functions.ratios import rounded_ratio
from carelake.functions.text import first_label
from carelake.operators.keyed import evaluate_once
from carelake.operators.skew import SkewAwareLookup
from carelake.sources.schemas import RAW_TABLES, RESOURCE_TYPES

OUTCOME_OK = "ok"


def filter_requested_bundles(bundles: DataFrame, patient_ids: DataFrame) -> DataFrame:
    """Filter bundles to the requested patients, ignoring blank and duplicate ids in the list."""
    requested_ids = (
        patient_ids.select("patient_id").filter("patient_id != ''").distinct()
    )
    return SkewAwareLookup(requested_ids, ["patient_id"]).matching(bundles)


def _extract_resource_json(body: Column) -> Column:
    """Extract each entry's original resource JSON: empty if absent, null for a malformed body."""
    return when(body.isNotNull(), get_array_at_path(body, "$.entry", "resource"))


def parse_bundles(bundles: DataFrame) -> DataFrame:
    """Parse each ``body`` into its ``resources`` and an ``outcome``: ok, failed or unreadable."""
    is_completed = col("query_status").eqNullSafe("completed")
    outcome = first_label(
        {"failed": ~is_completed, "unreadable": isnull("resources")}, OUTCOME_OK
    )
    resources = when(
        is_completed, let(parse_object(col("body")), _extract_resource_json)
    )
    return evaluate_once(bundles, "resources", resources).select(
        "bundle_id", "patient_id", outcome.alias("outcome"), "resources"
    )


def resource_type(resource_json: Column) -> Column:
    return as_text(extract_value(resource_json, "resourceType"))


def extract_resource_id(resource_json: Column) -> Column:
    """Return the resource id, or null if it is missing, an array or an object."""
    return as_text(extract_value(resource_json, "id"))


def explode_bundle_entries(bundles: DataFrame) -> DataFrame:
    """Return one row per entry of any type; a bundle with no entries gets a null-resource row."""
    return (
        parse_bundles(bundles)
        .select(
            "bundle_id",
            "patient_id",
            "outcome",
            posexplode_outer("resources").alias("entry_index", "resource_json"),
        )
        .transform(evaluate_once, "resource_type", resource_type(col("resource_json")))
    )


def filter_supported_resources(
    entries: DataFrame, types: Sequence[str] = RESOURCE_TYPES
) -> DataFrame:
    """Filter entries to the given resource ``types``, keeping duplicates."""
    return entries.filter(col("resource_type").isin(*types)).select(
        "bundle_id", "entry_index", "resource_type", "resource_json"
    )


def find_skipped_bundles(entries: DataFrame) -> DataFrame:
    """Return the bundles that cannot be loaded, with the ``reason``."""
    return entries.filter(col("outcome") != OUTCOME_OK).select(
        "bundle_id", "patient_id", col("outcome").alias("reason")
    )


def explode_bundles(bundles: DataFrame) -> DataFrame:
    """Explode valid bundles into their supported resources as JSON strings, without a shuffle."""
    return filter_supported_resources(explode_bundle_entries(bundles))


def _with_headers(bundles: DataFrame) -> DataFrame:
    """Parse bundles and add ``headers``, the type and JSON text of each supported resource."""

    def build_header(text: Column) -> Column:
        return struct(resource_type(text).alias("resourceType"), text.alias("text"))

    headers = F.filter(
        transform("resources", build_header),
        lambda x: x["resourceType"].isin(*RESOURCE_TYPES),
    )
    return evaluate_once(parse_bundles(bundles), "headers", headers)


def _array_size_or_zero(array: Column | str) -> Column:
    return zeroifnull(array_size(array)).cast("bigint")


def build_bundle_inventory(bundles: DataFrame) -> DataFrame:
    """Return each bundle's outcome, resource counts by type and number of ignored entries."""

    def count_resources(type_name: str) -> Column:
        return _array_size_or_zero(
            F.filter("headers", lambda x: x["resourceType"] == type_name)
        )

    return _with_headers(bundles).select(
        "bundle_id",
        "patient_id",
        "outcome",
        *[
            count_resources(table.resource_type).alias(table.count_column)
            for table in RAW_TABLES
        ],
        (_array_size_or_zero("resources") - _array_size_or_zero("headers")).alias(
            "n_ignored"
        ),
    )


def compute_consolidation_stats(bundles: DataFrame) -> DataFrame:
    """Compute deduplication statistics per valid bundle, matching resources on type and id."""

    def build_dedup_key(header: Column) -> Column:
        return concat(
            header["resourceType"], lit("/"), extract_resource_id(header["text"])
        )

    dedup_keys = array_compact(transform("headers", build_dedup_key))
    source_count = col("source_count")
    duplicate_count = col("dedup_removed")
    return (
        _with_headers(bundles)
        .filter(col("outcome") == OUTCOME_OK)
        .withColumn("identities", dedup_keys)
        .select(
            "bundle_id",
            "patient_id",
            sort_array(array_distinct("headers.resourceType")).alias("resource_types"),
            _array_size_or_zero("headers").alias("source_count"),
            (
                _array_size_or_zero("identities")
                - _array_size_or_zero(array_distinct("identities"))
            ).alias("dedup_removed"),
        )
        .withColumn("final_count", source_count - duplicate_count)
        .withColumn("dedup_rate", rounded_ratio(duplicate_count, source_count, 3))
    )
