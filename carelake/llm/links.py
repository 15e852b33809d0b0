"""Bucketed pairwise comparison and connected components for the near-duplicate operators."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    col,
    concat,
    count,
    count_if,
    inline,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from carelake.llm.rows import Batches, map_batches
from carelake.operators.identity import find_connected_components
from carelake.operators.skew import SkewAwareLookup
from carelake.session import distribute_package

# Buckets with more postings than this are split into tiles.
TILE_ROWS = 4096

# Target number of links for one task to contract in memory.
LINKS_PER_TASK = 1_000_000

LINKS_SCHEMA = "child long, parent long"


def _rebatch_by_tile(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``tile`` so that no tile spans multiple batches."""
    buffered = []
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch])
        tiles = rows["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        if last_tile_start:
            yield rows[:last_tile_start]
        buffered = [rows[last_tile_start:]]
    yield from buffered


def compare_in_buckets(
    postings: DataFrame,
    compare: Callable[[pa.RecordBatch], Batches],
    schema: str,
    tile_rows: int = TILE_ROWS,
    settled: Column | None = None,
) -> DataFrame:
    """Compare every probe with every entry in its bucket exactly once.

    ``postings`` must have ``id``, ``bucket`` and the flags ``is_entry`` and ``is_probe``.
    ``compare`` receives complete tiles, sorted by ``tile``, and compares rows within each. Most
    buckets fit in one tile. Oversized buckets are salted into a grid, with entries split across
    rows and probes across columns, which spreads them over tasks without dropping pairs. Two
    postings that are both ``settled`` need no comparison, so the grid omits those tiles.
    """
    settled = lit(False) if settled is None else settled

    def count_slices(condition: Column) -> Column:
        return ceil(count_if(condition) / tile_rows).cast("int")

    oversized = (
        postings.groupBy("bucket")
        .agg(
            count_slices(~settled).alias("open_slices"),
            count_slices(settled).alias("settled_slices"),
            count("*").alias("size"),
        )
        .filter(col("size") > tile_rows)
    )
    # The salt is the slice number: from 0 up for open (not settled) slices, from -1 down otherwise.
    n_open = col("open_slices")
    n_settled = col("settled_slices")
    id_hash = F.hash("id")
    salt = when(settled & (n_settled > 0), -1 - pmod(id_hash, n_settled)).otherwise(
        pmod(id_hash, n_open)
    )
    min_peer_salt = when(salt < 0, 0).otherwise(-n_settled)
    peer_salts = array_remove(sequence(min_peer_salt, n_open), n_open)

    def make_cell(row: Column, column: Column) -> Column:
        is_entry = col("is_entry") & (row == salt)
        is_probe = col("is_probe") & (column == salt)
        tile = xxhash64("bucket", row, column)
        return struct(
            tile.alias("tile"), is_entry.alias("is_entry"), is_probe.alias("is_probe")
        )

    grid = concat(
        transform(peer_salts, lambda peer: make_cell(salt, peer)),
        transform(array_remove(peer_salts, salt), lambda peer: make_cell(peer, salt)),
    )
    single_tile = array(struct(col("bucket").alias("tile"), "is_entry", "is_probe"))
    cells = when(isnull("size"), single_tile).otherwise(grid)
    tiles = (
        SkewAwareLookup(oversized, ["bucket"])
        .join(postings, "left")
        .select(*postings.drop("is_entry", "is_probe", "bucket").columns, inline(cells))
        .filter("is_entry OR is_probe")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )

    def compare_tiles(batches: Batches) -> Batches:
        for batch in _rebatch_by_tile(batches):
            yield from compare(batch)

    return map_batches(tiles, compare_tiles, schema)


class UnionFind:
    """Union-find over the rows of a batch. Rows with the same id map to the same node."""

    def __init__(self, ids: np.ndarray):
        self._ids, self._node = np.unique(ids, return_inverse=True)
        self._root = np.arange(len(self._ids))

    def link(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        root = self._root
        left = self._node[left_rows]
        right = self._node[right_rows]
        while (is_disjoint := root[left] != root[right]).any():
            left = root[left[is_disjoint]]
            right = root[right[is_disjoint]]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(root, root[root]):
                root[:] = root[root]

    def smallest_ids(self) -> np.ndarray:
        """Return the smallest id in each row's component."""
        return self._ids[self._root[self._node]]

    def links(self) -> pa.RecordBatch:
        """Return a link from each non-root node to the smallest id in its component."""
        parents = self._ids[self._root]
        return pa.record_batch({"child": self._ids, "parent": parents}).filter(
            self._ids != parents
        )


def _contract_links(links: pa.Table) -> pa.Table:
    union_find = UnionFind(np.concatenate([links["child"], links["parent"]]))
    union_find.link(*np.split(np.arange(2 * len(links)), 2))
    return pa.Table.from_batches([union_find.links()])


def connected_components(
    materialized_links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return ``id`` and ``component_id`` (the smallest reachable id) for each non-root node.

    Each task first contracts a bounded partition of the links. The distributed star algorithm then
    merges components that span partitions.
    """
    distribute_package(materialized_links.sparkSession)
    num_partitions = max(math.ceil(materialized_links.count() / links_per_task), 1)
    contracted = (
        materialized_links.withColumn(
            "share", pmod(F.hash("child"), lit(num_partitions))
        )
        .groupBy("share")
        .applyInArrow(_contract_links, LINKS_SCHEMA)
    )
    return find_connected_components(contracted).toDF("id", "component_id")
