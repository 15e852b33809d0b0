"""Tests for single-task and distributed block-wise training on all rows, using synthetic data."""

import threading
import tracemalloc
from dataclasses import replace
from functools import wraps

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import GroupedData
from pyspark.sql.functions import col, least, lit, pmod, when, xxhash64

from carelake.jobs import training
from carelake.ml import boosting, members
from carelake.ml.boosting import TreeParams, fit_isotonic, fit_trees
from carelake.ml.classifier import BoostingParams, cross_validate, fit_classifier
from carelake.ml.features import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES
from carelake.ml.split import stratified_sample
from tests.support import RUN_SETTINGS, assert_same_rows

CATEGORIES = range(8, 11)


def make_gaps_df(spark, num_rows: int):
    """Build gaps with low- and high-cardinality features, a frequent maximum and a rare category."""

    def hash_bucket(num_buckets: int, salt: str):
        return pmod(xxhash64("id", lit(salt)), lit(num_buckets)).cast("int")

    cardinalities = dict(zip(NUMERIC_FEATURES, (90, 2, 9, 64, 65, 3000, 1, 14)))
    df = spark.range(num_rows).withColumns(
        {
            **{
                name: hash_bucket(cardinality, name)
                for name, cardinality in cardinalities.items()
            },
            **{
                name: hash_bucket(3, name).cast("string")
                for name in CATEGORICAL_FEATURES
            },
        }
    )
    return df.withColumns(
        {
            "patient_id": col("id").cast("string"),
            "gender": when(col("id") == 7, "1b").otherwise(col("gender")),
            "days_since_gap_obs": least("days_since_gap_obs", lit(2500)),
            LABEL: (
                hash_bucket(140, LABEL) < col("age") + 9 * hash_bucket(3, "gender")
            ).cast("int"),
        }
    )


def make_training_arrays(num_rows: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(1)
    features = rng.integers(
        0, (90, 9, 9, 5, 700, 2000, 12, 12, 4, 3, 3), (num_rows, 11)
    )
    labels = rng.integers(0, 160, num_rows) < features[:, 0] + 3 * features[:, 1] * (
        features[:, 8] == 1
    )
    return features.astype(float), labels.astype(int)


@pytest.fixture
def peak_bytes(monkeypatch, tmp_path):
    """Return a lookup of peak worker memory, including the input, by grouped-map UDF name."""
    original_apply = GroupedData.applyInArrow

    def apply_traced(grouped_data, func, schema):
        @wraps(func)
        def traced(data):
            is_table = isinstance(data, pa.Table)
            # Trigger Arrow's lazy imports first so they are excluded from the measurement.
            pa.array([0]).take([0])
            tracemalloc.start()
            try:
                result = func(data) if is_table else iter(list(func(data)))
                peak = tracemalloc.get_traced_memory()[1] + (
                    data.nbytes if is_table else 0
                )
            finally:
                tracemalloc.stop()
            (tmp_path / f"{peak}.{func.__name__}").touch()
            return result

        return original_apply(grouped_data, traced, schema)

    monkeypatch.setattr(GroupedData, "applyInArrow", apply_traced)
    return lambda name: max(int(path.stem) for path in tmp_path.glob(f"*.{name}"))


def test_fit_on_large_dataset_uses_all_rows(spark):
    df = make_gaps_df(spark, 600_000).withColumn(LABEL, (col("id") < 50).cast("int"))
    classifier = fit_classifier(df, ["id"], BoostingParams(trees=1))
    odds = [np.exp(member.trees.bias) for member in classifier.members]
    assert odds == pytest.approx([40.5 / 479_960.5] * 5, rel=1e-9)


@pytest.mark.parametrize(
    "task_rows, unused", [(3000, "_fit_across_tasks"), (2999, "_fit_in_tasks")]
)
def test_blockwise_fit_matches_full_matrix_fit(spark, monkeypatch, task_rows, unused):
    for name, value in {
        "_BLOCK_DRAWS": 500,
        "_BLOCKS_PER_TASK": 2,
        "_TREES_PER_CACHE": 2,
    }.items():
        monkeypatch.setattr(members, name, value)
    monkeypatch.delattr(members, unused)
    df = make_gaps_df(spark, 3000)
    params = BoostingParams(trees=5, calibration_folds=2)
    classifier = fit_classifier(df, ["id"], replace(params, task_rows=task_rows))

    sampled_df = classifier.encoder.with_values(stratified_sample(df, ["id"], 1.0))
    sorted_rows = sorted(sampled_df.select("draw", LABEL, "values").collect())
    sample_ranks, labels, features = map(np.array, zip(*sorted_rows))
    assert len(classifier.members) == 2
    for fold, member in enumerate(classifier.members):
        is_holdout = (sample_ranks - 1) % 2 == fold
        trees = fit_trees(
            features[~is_holdout], labels[~is_holdout], params, CATEGORIES
        )
        calibration = fit_isotonic(
            trees.margins(features[is_holdout]), labels[is_holdout]
        )
        assert member.trees.margins(features) == pytest.approx(
            trees.margins(features), abs=1e-12
        )
        assert member.chances(features) == pytest.approx(
            calibration(trees.margins(features))
        )


def test_joint_histograms_and_histogram_subtraction_do_not_change_trees(monkeypatch):
    features, labels = make_training_arrays(30_000)
    optimized = fit_trees(features, labels, TreeParams(trees=20), CATEGORIES)
    monkeypatch.setattr(boosting, "_MANY_ROWS", len(labels) + 1)
    baseline = fit_trees(features, labels, TreeParams(trees=20), CATEGORIES)
    assert np.allclose(
        optimized.margins(features), baseline.margins(features), rtol=0, atol=1e-12
    )


def test_distributed_cross_validation_matches_single_task_fits(spark, monkeypatch):
    split_df = make_gaps_df(spark, 600).withColumn("fold", (col("id") % 2).cast("int"))
    params = BoostingParams(trees=1, depth=2, calibration_folds=2)
    expected_df = cross_validate(split_df, ["id"], params, folds=2)
    monkeypatch.delattr(members, "_fit_in_tasks")
    assert_same_rows(
        cross_validate(split_df, ["id"], replace(params, task_rows=0), folds=2),
        expected_df,
    )


def test_fit_trees_peak_memory_is_bounded():
    features, labels = make_training_arrays(200_000)
    tracemalloc.start()
    try:
        fit_trees(features, labels, TreeParams(trees=2), CATEGORIES)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 1.25 * features.nbytes


def test_cross_validation_task_keeps_one_copy_of_rows_in_memory(
    spark, monkeypatch, peak_bytes
):
    monkeypatch.setattr(members, "_BLOCK_DRAWS", 2000)
    split_df = make_gaps_df(spark, 400_000).withColumn(
        "fold", (col("id") % 2).cast("int")
    )
    folds = cross_validate(
        split_df, ["id"], BoostingParams(trees=2, depth=1), folds=2
    ).collect()
    assert [fold.n_train for fold in folds] == [200_000] * 2
    assert peak_bytes("fit_member") < 32 * 200_000


def test_packing_does_not_materialize_full_block_as_doubles(spark, peak_bytes):
    df = make_gaps_df(spark, 80_000).withColumn(LABEL, (col("id") % 2).cast("int"))
    assert len(fit_classifier(df, ["id"], BoostingParams(trees=1)).members) == 5
    assert peak_bytes("pack") < 176 * 80_000


@pytest.mark.parametrize(
    "count, categories", [(500, 4), (30_000, 255), (70_000, 70_000)]
)
def test_packing_preserves_feature_bins(count, categories):
    features, labels = make_training_arrays(count)
    features[:, 8] = np.arange(count) % categories
    edges = [np.append(np.unique(column), np.inf) for column in features.T]
    booster = boosting.Booster(boosting.Bins(edges, CATEGORIES), count, 1, TreeParams())
    packed = booster.view(booster.pack(features, labels).tobytes())
    assert np.array_equal(booster.values(packed), features) and np.array_equal(
        packed[-1], labels
    )


def test_training_runs_fit_and_cross_validation_concurrently(spark, lake, monkeypatch):
    class BothStarted(Exception):
        pass

    barrier = threading.Barrier(2, timeout=30)

    def wait_and_raise(*_):
        barrier.wait()
        raise BothStarted

    monkeypatch.setattr(training, "fit_classifier", wait_and_raise)
    monkeypatch.setattr(training, "cross_validate", wait_and_raise)
    with pytest.raises(BothStarted), lake.transaction() as transaction:
        training.train_and_score(transaction, make_gaps_df(spark, 50), RUN_SETTINGS)
