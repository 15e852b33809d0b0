"""Train a classifier's ensemble members on data of any size, with bounded memory per task.

Spark computes each member's bins and packs its rows into blocks of about one byte per value.
Boosting is sequential, so a member whose blocks fit in a single task is trained there, which avoids
one job per tree level. Larger members stay distributed, and only their histograms are aggregated.
Both modes use every row, with the same bins and the same random samples.
"""

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from operator import add, methodcaller

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count_if,
    expr,
    greatest,
    lead,
    least,
    lit,
    posexplode,
    when,
)

from carelake.ml.boosting import (
    CUTS,
    Bins,
    Block,
    Booster,
    Calibration,
    FittedTrees,
    PackedRows,
    TreeParams,
    TreeEnsemble,
    calibrate,
    fit_isotonic,
    pool_adjacent,
)
from carelake.ml.features import FEATURES, LABEL, NUMERIC_FEATURES
from carelake.session import map_concurrently, materialize, distribute_package

_CATEGORICAL = range(len(NUMERIC_FEATURES), len(FEATURES))

# Maximum number of rows per label in a block.
_BLOCK_DRAWS = 40_000

# Distributed training: blocks per task, and the number of trees between cache refreshes.
_BLOCKS_PER_TASK = 16
_TREES_PER_CACHE = 10


@dataclass(frozen=True)
class CalibratedTrees:
    """Trees trained with one fold held out, and the calibration of their margins on that fold."""

    trees: TreeEnsemble
    calibration: Calibration

    @classmethod
    def from_dict(cls, data: dict) -> "CalibratedTrees":
        return cls(TreeEnsemble(**data["trees"]), Calibration(**data["calibration"]))

    def chances(self, values: np.ndarray) -> np.ndarray:
        return self.calibration(self.trees.margins(values))


def to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURES))


def _compute_fold_bins(examples: DataFrame, folds: int) -> list[Bins]:
    """Compute each fold's bins from exact feature value counts over the rows outside that fold."""
    fold = (col("draw") - 1) % folds
    value = col("value")
    row_count = col("rows")
    train_counts = array(
        *[count_if(col("fold") != fold_id) for fold_id in range(folds)]
    )
    histograms = (
        examples.select(
            fold.alias("fold"), posexplode("values").alias("feature", "value")
        )
        .groupBy("feature", "value")
        .agg(train_counts.alias("outside"))
        .select("feature", "value", posexplode("outside").alias("fold", "rows"))
        .filter(row_count > 0)
    )
    window = Window.partitionBy("fold", "feature").orderBy(value)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cum_count = F.sum(row_count).over(window)
    total = F.sum(row_count).over(full_window)

    def count_quantiles_up_to(rank: Column) -> Column:
        steps = call_function("div", rank * (CUTS + 1) - 1, greatest(total - 1, lit(1)))
        return least(greatest(steps, lit(0)), lit(CUTS))

    # The last cut also covers the quantiles that fall on the maximum value.
    end_rank = when(lead(value, 2).over(window).isNull(), total).otherwise(cum_count)
    has_quantile = count_quantiles_up_to(end_rank) > count_quantiles_up_to(
        cum_count - row_count
    )
    is_cut = has_quantile | (F.count("*").over(full_window) <= CUTS + 1)
    midpoint = (value + lead(value).over(window)) / 2
    edge = when(col("feature").isin(*_CATEGORICAL), value).when(is_cut, midpoint)
    edges = defaultdict(list)
    for row in (
        histograms.select("fold", "feature", edge.alias("edge")).dropna().collect()
    ):
        edges[row.fold, row.feature].append(row.edge)
    return [
        Bins(
            [np.sort([*edges[fold_id, i], np.inf]) for i in range(len(FEATURES))],
            _CATEGORICAL,
        )
        for fold_id in range(folds)
    ]


def _iter_packed_views(booster: Booster, *columns: pa.Array) -> Iterator[PackedRows]:
    """Yield zero-copy views of the packed rows in binary columns; scalar access would copy them."""
    for column in columns:
        column = column.cast(pa.large_binary())
        _, offset_buffer, data = column.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        yield from (
            booster.view(memoryview(data)[start:end])
            for start, end in pairwise(offsets)
        )


def _predict_holdout_margins(
    booster: Booster, trees: TreeEnsemble, rows: PackedRows
) -> pa.RecordBatch:
    margins = trees.margins(booster.values(rows))
    return pa.record_batch({"margin": margins, "hit": rows[-1] > 0})


def _fit_in_tasks(
    blocks: DataFrame, boosters: Sequence[Booster]
) -> list[CalibratedTrees]:
    """Fit all members in one job, one task each, reading blocks directly from Arrow buffers."""

    def fit_member(group: pa.Table) -> pa.Table:
        fold = group["fold"][0].as_py()
        starts = group["start"].to_pylist()
        booster = boosters[fold]
        train = sorted(
            zip(starts, _iter_packed_views(booster, *group["seen"].chunks)),
            key=lambda pair: pair[0],
        )
        trees = booster.fit_blocks(
            [Block(booster, start, rows) for start, rows in train]
        )
        holdout = _iter_packed_views(booster, *group["unseen"].chunks)
        scored = pa.Table.from_batches(
            [_predict_holdout_margins(booster, trees, rows) for rows in holdout]
        )
        calibration = fit_isotonic(
            scored["margin"].to_numpy(), scored["hit"].to_numpy()
        )
        member = pickle.dumps(CalibratedTrees(trees, calibration))
        return pa.table({"fold": pa.array([fold], pa.int32()), "member": [member]})

    members = (
        blocks.repartitionById(len(boosters), "fold")
        .groupBy("fold")
        .applyInArrow(fit_member, "fold int, member binary")
    )
    return [pickle.loads(member) for _, member in sorted(members.collect())]


def _fit_distributed_trees(blocks: RDD, booster: Booster) -> TreeEnsemble:
    """Fit trees on distributed blocks, with one job per tree level.

    Margins are cached every few trees; newer trees are applied on top of the cached margins.
    """
    cached_rdds, n_cached_trees = [blocks.persist(StorageLevel.MEMORY_AND_DISK)], 0
    # Fixed-point sums are order-independent, so ties between splits break deterministically.
    scale = 2.0 ** (62 - booster.rows.bit_length())

    def sum_over_blocks(
        fitted: FittedTrees, func: Callable[[Block], np.ndarray]
    ) -> np.ndarray:
        nonlocal n_cached_trees
        current = cached_rdds[0].map(methodcaller("follow", fitted))
        if len(fitted) >= n_cached_trees + _TREES_PER_CACHE:
            cached_rdds.append(current.persist(StorageLevel.MEMORY_AND_DISK))
            n_cached_trees = len(fitted)
        sums = current.map(
            lambda block: np.rint(func(block) * scale).astype("i8")
        ).treeReduce(add)
        if len(cached_rdds) > 1:
            cached_rdds.pop(0).unpersist()
        return sums / scale

    try:
        return booster.fit(sum_over_blocks)
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()


def _fit_across_tasks(blocks: DataFrame, booster: Booster) -> CalibratedTrees:
    """Fit and calibrate one member without collecting its rows into a single task."""
    n_tasks = math.ceil(blocks.count() / _BLOCKS_PER_TASK)
    blocks = blocks.repartitionById(n_tasks, "block")
    train_rdd = blocks.select("start", "seen").rdd
    trees = _fit_distributed_trees(
        train_rdd.map(lambda row: Block(booster, row.start, booster.view(row.seen))),
        booster,
    )

    def predict_margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _iter_packed_views(booster, batch["unseen"]):
                yield _predict_holdout_margins(booster, trees, rows)

    margin_counts = materialize(
        blocks.select("unseen")
        .mapInArrow(predict_margins, "margin double, hit boolean")
        .groupBy("margin", col("margin").alias("last"))
        .agg(count_if("hit").alias("positives"), F.count("*").alias("rows"))
    )
    pools = margin_counts.orderBy("margin").rdd.mapPartitions(pool_adjacent).collect()
    return CalibratedTrees(trees, calibrate(pools))


def fit_ensemble_members(
    examples: DataFrame,
    counts: Mapping[int, int],
    params: TreeParams,
    folds: int,
    task_rows: int,
) -> list[CalibratedTrees]:
    """Fit one ensemble member per non-empty calibration fold.

    Within each label, ``examples`` must be numbered by ``draw``, from 1 to that label's row count
    in ``counts``. If the total exceeds ``task_rows``, each member uses distributed training
    instead of a single task.
    """
    spark = examples.sparkSession
    n_members = min(folds, max(counts.values(), default=0))
    if not n_members:
        return []

    def count_train_rows(fold: int, n_rows: int) -> int:
        return n_rows - len(range(fold, n_rows, folds))

    examples, boosters = materialize(examples), []
    for fold, bins in enumerate(_compute_fold_bins(examples, folds)[:n_members]):
        n_train = sum(count_train_rows(fold, count) for count in counts.values())
        boosters.append(
            Booster(bins, n_train, count_train_rows(fold, counts.get(1, 0)), params)
        )

    def pack_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Pack each batch as it arrives, so a whole block is never held in memory as doubles.
        batch_ranks, parts = [], []
        for batch in batches:
            values, labels = to_feature_matrix(batch["values"]), batch[LABEL].to_numpy()
            batch_ranks.append(batch["draw"].to_numpy() - 1)
            parts.append([booster.pack(values, labels) for booster in boosters])
        ranks = np.concatenate(batch_ranks)
        min_rank = int(ranks.min())
        fold_ids = ranks % folds
        # The trees sample rows by position, so sort to make the order depend only on the keys.
        order = np.lexsort((np.concatenate([part[0][-1] for part in parts]), ranks))
        for fold, rows in enumerate(map(np.hstack, zip(*parts))):
            start = sum(
                count_train_rows(fold, min(count, min_rank))
                for count in counts.values()
            )
            is_train = fold_ids[order] != fold
            train, holdout = (
                rows.take(order[mask], axis=1).tobytes()
                for mask in (is_train, ~is_train)
            )
            record = (fold, min_rank // _BLOCK_DRAWS, start, train, holdout)
            types = (pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary())
            columns = [pa.array([value], dtype) for value, dtype in zip(record, types)]
            yield pa.record_batch(columns, ["fold", "block", "start", "seen", "unseen"])

    distribute_package(spark)
    blocks = (
        examples.withColumn("block", expr(f"int((draw - 1) DIV {_BLOCK_DRAWS})"))
        .groupBy("block")
        .applyInArrow(
            pack_block, "fold int, block int, start bigint, seen binary, unseen binary"
        )
    )
    if sum(counts.values()) <= task_rows:
        return _fit_in_tasks(blocks, boosters)
    materialized_blocks = materialize(blocks)

    def fit_member(fold: int) -> CalibratedTrees:
        return _fit_across_tasks(
            materialized_blocks.filter(col("fold") == fold), boosters[fold]
        )

    return map_concurrently(spark, fit_member, range(n_members))
