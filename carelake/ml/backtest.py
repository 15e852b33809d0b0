"""Out-of-time evaluation of the classifier on the months after its training period."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from carelake.ml.classifier import DEFAULT_BOOSTING, BoostingParams, fit_classifier
from carelake.operators.history import CLOSURE_HORIZON, SNAPSHOT_KEY
from carelake.session import materialize


def backtest(
    features: DataFrame, test_from: date, params: BoostingParams = DEFAULT_BOOSTING
) -> DataFrame:
    """Return the snapshots dated on or after ``test_from`` with a ``score`` column.

    To avoid label leakage, training uses only snapshots whose outcome was known by that date.
    """
    features = materialize(features)
    snapshot_date = col("snapshot_date")
    train_df = features.filter(snapshot_date <= test_from - CLOSURE_HORIZON)
    return fit_classifier(train_df, SNAPSHOT_KEY, params).predict(
        features.filter(snapshot_date >= test_from)
    )
