"""An averaged ensemble of gradient-boosted trees with cross-validated isotonic calibration.

Ensemble members are fitted in parallel on all labelled rows. Feature encoding, splitting, scoring
and metrics are also distributed.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, stddev_pop

from carelake.functions.times import timestamp_literal
from carelake.ml.boosting import TreeParams
from carelake.ml.features import FEATURES, LABEL, FeatureEncoder
from carelake.ml.members import CalibratedTrees, to_feature_matrix, fit_ensemble_members
from carelake.ml.metrics import FLAG_THRESHOLD, roc_auc
from carelake.ml.split import FOLDS, stratified_sample
from carelake.operators.keyed import union_all
from carelake.session import map_concurrently, materialize, distribute_package
from carelake.sources.files import HadoopFileSystem
from carelake.sources.tables import create_literal_df

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BoostingParams(TreeParams):
    """Tree hyperparameters plus calibration, sampling and partitioning settings.

    Attributes:
        max_fit_rows: Approximate training row limit for quick experiments. The same fraction of
            each class is sampled by key hash. If None, all labelled rows are used.
        task_rows: Maximum rows per task, at about 25 bytes each. Larger training sets are
            partitioned across tasks and require one Spark job per tree level.
    """

    calibration_folds: int = FOLDS
    max_fit_rows: int | None = None
    task_rows: int = 8_000_000


DEFAULT_BOOSTING = BoostingParams()


@dataclass(frozen=True)
class GapClassifier:
    """A fitted classifier and its feature encoder.

    ``missing_labels`` lists the classes absent from the training data. If it is non-empty, all
    scores are identical and the classifier should not be used.
    """

    encoder: FeatureEncoder
    members: Sequence[CalibratedTrees]
    missing_labels: Sequence[int]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``score``, the unrounded probability that the gap is closed within 30 days."""
        distribute_package(df.sparkSession)
        members = self.members

        @arrow_udf("double")
        def predict_proba(features: pa.Array) -> pa.Array:
            values = to_feature_matrix(features)
            total = np.zeros(len(features))
            for member in members:
                total += member.chances(values)
            return pa.array(total / max(len(members), 1))

        return self.encoder.with_values(df).select(
            *df.columns, predict_proba("values").alias("score")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to a new directory at ``path``."""
        self.encoder.save(f"{path}/encoder")
        members = [asdict(member) for member in self.members]
        model_data = {"missing_labels": list(self.missing_labels), "members": members}
        HadoopFileSystem(spark).create_json(f"{path}/classifier.json", model_data)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "GapClassifier":
        model_data = HadoopFileSystem(spark).read_json(f"{path}/classifier.json")
        return cls(
            FeatureEncoder.load(spark, f"{path}/encoder"),
            [CalibratedTrees.from_dict(member) for member in model_data["members"]],
            model_data["missing_labels"],
        )


def fit_classifier(
    df: DataFrame, keys: Sequence[str], params: BoostingParams = DEFAULT_BOOSTING
) -> GapClassifier:
    """Fit a classifier on labelled rows identified by ``keys``. Training is deterministic.

    ``df`` is scanned several times, so it should be materialized.
    """
    encoder = FeatureEncoder.fit(df)
    label_counts = dict(df.groupBy(LABEL).count().collect())
    missing_labels = [label for label in (0, 1) if label not in label_counts]
    if missing_labels:
        log.warning(
            "No row to fit on has the label %s; all scores will be equal",
            missing_labels,
        )
    n_labelled = sum(label_counts.values())
    max_rows = params.max_fit_rows
    fraction = 1.0 if max_rows is None else min(max_rows / max(n_labelled, 1), 1.0)
    log.info("Fitting on %.1f%% of %d labelled rows", 100 * fraction, n_labelled)

    projected_df = df.select(*dict.fromkeys([*keys, *FEATURES, LABEL]))
    sampled_df = stratified_sample(projected_df, keys, fraction, params.seed)
    train_df = encoder.with_values(sampled_df).select("draw", "values", LABEL)
    sample_sizes = {
        label: math.ceil(count * fraction) for label, count in label_counts.items()
    }
    members = fit_ensemble_members(
        train_df, sample_sizes, params, params.calibration_folds, params.task_rows
    )
    return GapClassifier(encoder, members, missing_labels)


def format_published_scores(predictions: DataFrame, scored_at: datetime) -> DataFrame:
    """Replace ``score`` with the dashboard columns. A high score means a gap is likely to close."""
    score = col("score")
    return predictions.withColumns(
        {
            "gap_risk_score": F.round(score, 4),
            "high_risk_flag": score >= FLAG_THRESHOLD,
            "scored_at": timestamp_literal(scored_at),
        }
    ).drop("score")


def cross_validate(
    split: DataFrame,
    keys: Sequence[str],
    params: BoostingParams = DEFAULT_BOOSTING,
    folds: int = FOLDS,
) -> DataFrame:
    """Return the held-out ROC-AUC per fold of ``split``, with its mean and standard deviation."""
    spark, fold = split.sparkSession, col("fold")
    split = materialize(split.filter(fold.isNotNull()))

    def score_held_out_fold(fold_id: int) -> DataFrame:
        classifier = fit_classifier(split.filter(fold != fold_id), keys, params)
        scored = classifier.predict(split.filter(fold == fold_id))
        return materialize(scored.select(fold, LABEL, "score"))

    scored = union_all(map_concurrently(spark, score_held_out_fold, range(folds)))
    all_folds = Window.partitionBy()
    return (
        create_literal_df(
            spark, [{"fold": fold_id} for fold_id in range(folds)], "fold int"
        )
        .join(scored.groupBy(fold).agg(F.count("*").alias("n_valid")), "fold", "left")
        .fillna(0)
        .join(roc_auc(scored, ["fold"]), "fold", "left")
        .select(
            fold,
            (F.sum("n_valid").over(all_folds) - col("n_valid")).alias("n_train"),
            "n_valid",
            "roc_auc",
            avg("roc_auc").over(all_folds).alias("mean_auc"),
            stddev_pop("roc_auc").over(all_folds).alias("stddev_auc"),
        )
    )
