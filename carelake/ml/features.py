"""Training row selection, feature definitions and feature encoding for the classifier."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    lit,
    struct,
    transform,
    zeroifnull,
)

from carelake.functions.ratios import WIDE_INTEGER
from carelake.operators.gaps import is_confirmed
from carelake.operators.ordered import with_row_number
from carelake.operators.skew import SkewAwareLookup
from carelake.sources.files import HadoopFileSystem

LABEL = "gap_closed_30d"

# All features are either integer-valued or categorical.
NUMERIC_FEATURES = (
    "age",
    "n_chronic_conditions",
    "n_ed_visits_12mo",
    "n_ip_visits_12mo",
    "days_since_last_encounter",
    "days_since_gap_obs",
    "n_active_medications",
    "n_unique_providers_12mo",
)
CATEGORICAL_FEATURES = ("gender", "condition_type", "urban_rural_classification")
FEATURES = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)

_CATEGORY_KEY = ("feature", "value")

_ONE_HOT_NAMES = {
    "gender": "gender_onehot",
    "condition_type": "condition_onehot",
    "urban_rural_classification": "area_onehot",
}


def select_training_rows(outcomes: DataFrame) -> DataFrame:
    """Return the confirmed gaps with a known outcome."""
    return outcomes.filter(col(LABEL).isin(0, 1) & is_confirmed())


def build_current_gap_features(gaps: DataFrame, spine: DataFrame) -> DataFrame:
    """Build features for current confirmed gaps, using encounter types as a proxy for providers."""
    provider_count = col("n_unique_encounter_types").alias("n_unique_providers_12mo")
    return (
        gaps.filter(is_confirmed())
        .withColumnRenamed("age_years", "age")
        .join(spine.select("patient_id", provider_count), "patient_id", "left")
        .select("patient_id", *FEATURES)
    )


@dataclass(frozen=True)
class FeatureEncoder:
    """Standardizes the numeric features and one-hot encodes the categorical ones.

    Numeric nulls are imputed with the mean, categorical nulls form their own category, and unseen
    categories encode as all zeros, so no row is rejected. Categories are joined from a lookup table
    (``feature``, ``value`` and the 1-based index ``place``), so there is no cardinality limit.
    """

    means: dict[str, float | None]
    deviations: dict[str, float]
    categories: SkewAwareLookup

    @classmethod
    def fit(cls, df: DataFrame) -> "FeatureEncoder":
        categories = df.unpivot(
            [], list(CATEGORICAL_FEATURES), *_CATEGORY_KEY
        ).distinct()
        indexed_df = with_row_number(
            categories, ["feature"], [asc_nulls_last("value")], "place"
        )
        return cls(*_fit_scales(df), SkewAwareLookup(indexed_df, _CATEGORY_KEY))

    def save(self, path: str) -> None:
        categories = self.categories.stored
        categories.write.parquet(f"{path}/categories")
        scales = {"means": self.means, "deviations": self.deviations}
        HadoopFileSystem(categories.sparkSession).create_json(
            f"{path}/scales.json", scales
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureEncoder":
        categories = SkewAwareLookup(
            spark.read.parquet(f"{path}/categories"), _CATEGORY_KEY
        )
        return cls(
            **HadoopFileSystem(spark).read_json(f"{path}/scales.json"),
            categories=categories,
        )

    def encode(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return ``keys``, the numeric z-scores and a one-hot array per categorical feature."""
        cardinalities = dict(
            self.categories.stored.groupBy("feature").count().collect()
        )

        def encode_one_hot(name: str) -> Column:
            index = col(f"{name}_place")
            zeros = array_repeat(lit(0), cardinalities.get(name, 0))
            return transform(zeros, lambda _, i: (i + 1 == index).cast("int"))

        return self._with_places(df).select(
            *keys,
            *[self._z_score(name).alias(f"{name}_z") for name in NUMERIC_FEATURES],
            *[
                encode_one_hot(name).alias(_ONE_HOT_NAMES[name])
                for name in CATEGORICAL_FEATURES
            ],
        )

    def with_values(self, df: DataFrame) -> DataFrame:
        """Add a ``values`` array of z-scores followed by 1-based category indices (0 if unseen)."""
        indices = [col(f"{name}_place").cast("double") for name in CATEGORICAL_FEATURES]
        values = array(*map(self._z_score, NUMERIC_FEATURES), *indices)
        return self._with_places(df).select(*df.columns, values.alias("values"))

    def _z_score(self, name: str) -> Column:
        centred = col(name) - lit(self.means[name]).cast("double")
        return coalesce(centred / self.deviations[name], lit(0.0))

    def _with_places(self, df: DataFrame) -> DataFrame:
        for name in CATEGORICAL_FEATURES:
            keyed_df = df.withColumns({"feature": lit(name), "value": col(name)})
            index = zeroifnull("place").alias(f"{name}_place")
            df = self.categories.join(keyed_df, "left").select(*df.columns, index)
        return df


def _fit_scales(df: DataFrame) -> tuple[dict[str, float | None], dict[str, float]]:
    """Compute the mean and population standard deviation of each numeric feature.

    Exact integer sums make the results independent of row order.
    """

    def aggregate_moments(name: str) -> Column:
        value = col(name).cast(WIDE_INTEGER)
        return struct(F.count(value), F.sum(value), F.sum(value * value)).alias(name)

    sums = df.agg(*map(aggregate_moments, NUMERIC_FEATURES)).first()
    means, stddevs = {}, {}
    for name in NUMERIC_FEATURES:
        count, total, sum_squares = (int(value or 0) for value in sums[name])
        scaled_variance = count * sum_squares - total * total
        means[name] = total / count if count else None
        stddevs[name] = math.sqrt(scaled_variance) / count if scaled_variance else 1.0
    return means, stddevs
