"""Deterministic stratified splits based on row keys, independent of row order and partitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, floor, lit, when, xxhash64

from carelake.ml.features import LABEL
from carelake.operators.ordered import running_sum, with_running_aggregates

SEED = 42
FOLDS = 5
TEST_PERCENT = 20


def _add_random_rank(
    df: DataFrame, keys: Sequence[str], seed: int, salt: str
) -> DataFrame:
    """Add ``_draw``, a pseudo-random rank within each label, from 1 to ``_draw_overall``."""
    order_by = [xxhash64(lit(seed), lit(salt), *keys), *keys]
    return with_running_aggregates(
        df, [LABEL], order_by, {"_draw": running_sum(lit(1))}
    )


def stratified_split(
    df: DataFrame,
    keys: Sequence[str],
    test_percent: int = TEST_PERCENT,
    folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add ``is_test`` and, for training rows, ``fold``. Proportions are exact within each label."""
    rank = col("_draw")
    cum_test_count = floor(rank * test_percent / 100)
    is_test = cum_test_count > floor((rank - 1) * test_percent / 100)
    fold = when(~is_test, (rank - 1 - cum_test_count) % folds).cast("int")
    split_df = _add_random_rank(df, keys, seed, "split").withColumns(
        {"is_test": is_test, "fold": fold}
    )
    return split_df.drop("_draw", "_draw_overall")


def stratified_sample(
    df: DataFrame, keys: Sequence[str], fraction: float, seed: int = SEED
) -> DataFrame:
    """Sample a ``fraction`` of each label's rows, rounded up, and number them from 1 as ``draw``.

    The sampling order is independent of any ``stratified_split``.
    """
    sampled_df = _add_random_rank(df, keys, seed, "folds").filter(
        col("_draw") <= ceil(col("_draw_overall") * fraction)
    )
    return sampled_df.select(*df.columns, col("_draw").alias("draw"))
