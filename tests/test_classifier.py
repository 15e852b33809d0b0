"""Tests for data splits, metrics, calibration and the classifier."""

import random
from collections import Counter
from statistics import fmean, pstdev

import pandas as pd
import pytest
from pyspark.sql.functions import col, format_string, least, lit

from carelake.jobs import training
from carelake.jobs.layout import initialize
from carelake.ml import metrics
from carelake.ml.backtest import backtest
from carelake.ml.classifier import BoostingParams, cross_validate, fit_classifier
from carelake.ml.features import (
    LABEL,
    NUMERIC_FEATURES,
    FeatureEncoder,
    select_training_rows,
)
from carelake.ml.split import stratified_sample, stratified_split
from carelake.operators.gaps import GAP_KEY
from carelake.operators.history import SNAPSHOT_KEY
from carelake.plans.catalog import QUERIES
from carelake.sources.csv_files import MalformedValuesError
from carelake.sources.lake import Lake
from carelake.sources.tables import read_table, table_path
from tests.support import (
    RUN_SETTINGS,
    assert_same_rows,
    column,
    make_df,
    pairwise_auc,
    collect_records,
    sample_data_dir,
)

TINY_PARAMS = BoostingParams(trees=2)


@pytest.fixture(scope="module")
def labelled(spark, tables):
    return select_training_rows(read_table(spark, tables, "gap_outcomes"))


@pytest.fixture(scope="module")
def split(labelled):
    return stratified_split(labelled, GAP_KEY)


@pytest.fixture(scope="module")
def trained(spark, tables, labelled, tmp_path_factory):
    lake = initialize(Lake(spark, tmp_path_factory.mktemp("trained")), tables)
    with lake.transaction() as transaction:
        return lake, training.train_and_score(transaction, labelled, RUN_SETTINGS)


def best_single_feature_auc(rows: list[dict]) -> float:
    feature_aucs = [pairwise_auc(rows, name) for name in NUMERIC_FEATURES]
    return max(max(feature_aucs), 1 - min(feature_aucs))


def rank_correlation(df, first_col: str, second_col: str) -> float:
    return (
        pd.DataFrame(collect_records(df.select(first_col, second_col)))
        .rank()
        .corr()
        .iloc[0, 1]
    )


def test_split_is_exactly_stratified_and_independent_of_partitioning(labelled, split):
    rows = collect_records(split)
    for label in (0, 1):
        sizes = Counter(row["fold"] for row in rows if row[LABEL] == label)
        assert abs(sizes[None] - sizes.total() / 5) < 1
        assert all(abs(sizes[fold] - sizes.total() * 0.16) < 2 for fold in range(5))
    assert all(row["is_test"] == (row["fold"] is None) for row in rows)
    assert_same_rows(stratified_split(labelled.repartition(3, "age"), GAP_KEY), rows)


def test_calibration_matches_isotonic_regression_min_max_formula(spark):
    rng = random.Random(3)
    scores = [rng.randrange(40) / 40 for _ in range(300)]
    pairs = [{"score": score, LABEL: int(rng.random() < score)} for score in scores]
    distinct_scores = sorted(set(scores))

    def mean_label(low, high):
        return fmean(pair[LABEL] for pair in pairs if low <= pair["score"] <= high)

    table = metrics.build_calibration_table(
        make_df(spark, f"score double, {LABEL} int", pairs)
    ).collect()
    assert len(table) == len(distinct_scores)
    for row in table:
        index = distinct_scores.index(row.gap_risk_score)
        lows, highs = distinct_scores[: index + 1], distinct_scores[index:]
        expected = max(min(mean_label(low, high) for high in highs) for low in lows)
        assert row.calibrated_score == pytest.approx(expected)


def test_holdout_auc_beats_single_features_and_matches_saved_metrics(labelled, trained):
    _, run = trained
    holdout_rows = collect_records(
        run.scores.where("is_test").drop(LABEL).join(labelled, GAP_KEY)
    )
    auc = pairwise_auc(holdout_rows, "gap_risk_score")
    assert auc >= max(0.75, best_single_feature_auc(holdout_rows))
    assert abs(fmean(row["gap_risk_score"] - row[LABEL] for row in holdout_rows)) < 0.08

    (saved_metrics,) = run.metrics.collect()
    assert (saved_metrics.n_rows, saved_metrics.n_test) == (
        labelled.count(),
        len(holdout_rows),
    )
    assert saved_metrics.roc_auc == pytest.approx(auc, abs=0.005)


def test_classifier_depends_only_on_training_rows(labelled, split, trained):
    _, run = trained
    refitted = fit_classifier(split.where("NOT is_test").repartition(5, "age"), GAP_KEY)
    assert_same_rows(refitted.predict(labelled), run.classifier.predict(labelled))


@pytest.mark.parametrize(
    "condition, expected, missing", [(f"{LABEL} = 1", 1.0, [0]), ("false", 0.0, [0, 1])]
)
def test_classifier_reports_missing_labels_and_predicts_base_rate(
    labelled, caplog, condition, expected, missing
):
    classifier = fit_classifier(labelled.where(condition), GAP_KEY)
    assert (
        classifier.missing_labels == missing
        and f"has the label {missing}" in caplog.text
    )
    assert classifier.predict(labelled).select("score").distinct().collect() == [
        (expected,)
    ]


def test_classifier_fits_two_row_dataset(spark):
    df = make_df(
        spark, "gap_outcomes", [{"patient_id": str(n), LABEL: n} for n in (0, 1)]
    )
    classifier = fit_classifier(df, GAP_KEY)
    assert classifier.members and not classifier.missing_labels
    assert classifier.predict(df).select("score").collect() == [(0.5,)] * 2


def test_cross_validation_scores_each_fold_with_model_trained_on_other_folds(split):
    folds = cross_validate(split, GAP_KEY, TINY_PARAMS).orderBy("fold").collect()
    aucs = [fold.roc_auc for fold in folds]
    assert {fold.n_train + fold.n_valid for fold in folds} == {
        split.where("NOT is_test").count()
    }
    assert (folds[0].mean_auc, folds[0].stddev_auc) == pytest.approx(
        (fmean(aucs), pstdev(aucs))
    )
    classifier = fit_classifier(split.where("fold != 3"), GAP_KEY, TINY_PARAMS)
    scored_df = classifier.predict(split.where("fold = 3"))
    assert aucs[3] == pytest.approx(pairwise_auc(collect_records(scored_df), "score"))


def test_training_record_has_accurate_cross_validation_metrics(split, trained):
    _, run = trained
    (record,), train_rows = run.record.collect(), collect_records(
        split.where("NOT is_test")
    )
    assert (record.n_train, record.n_predictions) == (len(train_rows), split.count())
    assert (
        len(train_rows) >= 600
        and record.cv_mean_auc >= best_single_feature_auc(train_rows) - 0.02
    )
    assert len(record.fold_aucs) == 5
    assert record.cv_mean_auc == pytest.approx(fmean(record.fold_aucs))
    assert record.holdout_auc == run.metrics.first().roc_auc


def test_backtest_is_accurate_and_calibrated_on_later_months(spark):
    data_dir = sample_data_dir("sf0.1")
    features_df = QUERIES["point_in_time_features"](spark, data_dir).drop(LABEL)
    rows = collect_records(
        QUERIES["gap_model_backtest"](spark, data_dir).join(features_df, SNAPSHOT_KEY)
    )
    assert pairwise_auc(rows, "gap_risk_score") >= best_single_feature_auc(rows) - 0.03
    assert abs(fmean(row["gap_risk_score"] - row[LABEL] for row in rows)) < 0.05


def test_stratified_sample_preserves_label_proportions(spark):
    df = spark.range(1000).withColumn(LABEL, (col("id") < 95).cast("int"))
    sampled_df = stratified_sample(df, ["id"], 0.1)
    assert column(sampled_df.groupBy(LABEL).count(), LABEL, "count") == {1: 10, 0: 91}


def test_encoder_and_classifier_support_high_cardinality_features(spark):
    numeric_cols = dict.fromkeys(NUMERIC_FEATURES, lit(1))
    df = spark.range(12_000).withColumns(
        {
            **numeric_cols,
            "gender": format_string("g%05d", least("id", lit(10_000))),
            "condition_type": lit(None).cast("string"),
            "urban_rural_classification": lit("urban"),
            LABEL: (col("id") >= 10_000).cast("int"),
        }
    )
    (encoded,) = FeatureEncoder.fit(df).encode(df.where("id = 7"), ["id"]).collect()
    assert encoded.gender_onehot == [0] * 7 + [1] + [
        0
    ] * 9_993 and encoded.condition_onehot == [1]
    scored_df = fit_classifier(df, ["id"], TINY_PARAMS).predict(df)
    assert sorted(scored_df.select(LABEL, "score").distinct().collect()) == [
        (0, 0.0),
        (1, 1.0),
    ]


def test_training_rows_from_pandas_csv_match_parquet(spark, tmp_path):
    parquet_path = table_path(sample_data_dir("sf0.01"), "gap_outcomes")
    csv_path = tmp_path / "outcomes.csv"
    pd.read_parquet(parquet_path).to_csv(csv_path, index=False)
    assert ",1.0\n" in csv_path.read_text()
    csv_df = training.read_training_rows(spark, str(csv_path), "csv")
    assert_same_rows(
        csv_df, training.read_training_rows(spark, parquet_path).replace("", None)
    )

    malformed_csv = csv_path.read_text().replace(",1.0\n", ",yes\n", 2)
    csv_path.write_text(malformed_csv.replace(",0.0\n", ",0.5\n", 1))
    with pytest.raises(MalformedValuesError, match="'gap_closed_30d': 3"):
        training.read_training_rows(spark, str(csv_path), "csv")


def test_backtest_does_not_leak_labels_from_scored_months(labelled):
    def make_snapshot(snapshot_date, label):
        return labelled.withColumns(
            {"snapshot_date": lit(snapshot_date).cast("date"), LABEL: label}
        )

    true_label = col(LABEL)
    flipped_label = 1 - col(LABEL)
    history_df = make_snapshot("2025-06-01", true_label).union(
        make_snapshot("2025-06-15", flipped_label)
    )
    scored_rows = collect_records(
        backtest(
            history_df.union(make_snapshot("2025-07-01", flipped_label)),
            RUN_SETTINGS.as_of,
            TINY_PARAMS,
        )
    )
    assert len(scored_rows) == labelled.count()
    assert pairwise_auc(scored_rows, "score") < 0.25
