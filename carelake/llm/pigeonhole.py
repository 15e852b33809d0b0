"""Link 64-bit fingerprints within a Hamming distance using the general pigeonhole principle.

Split the bits into ``m`` partitions and assign each a threshold of at least -1, summing to
``distance - m + 1``. Any two fingerprints within the distance then satisfy the threshold of at
least one partition (Qin et al., "GPH", 2018). Every such allocation finds all links, so each
fingerprint uses its cheapest one, skipping dense partitions and probing sparse ones more widely.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.arrays import is_run_start, concat_ranges, iter_bounded_slices
from carelake.llm.links import LINKS_SCHEMA, TILE_ROWS, UnionFind, compare_in_buckets
from carelake.llm.rows import Batches, map_batches

# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 50

_MAX_PAIRS_PER_BATCH = 100_000

# Tiles with at least this many entries are verified as a matrix, without listing candidate pairs.
_DENSE_TILE_THRESHOLD = 64

_POSTINGS_SCHEMA = "id long, code long, bucket long, is_entry boolean, is_probe boolean"


def _unpack_bits(fingerprints: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        fingerprints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )


def _permute_bits(fingerprints: np.ndarray, bit_order: np.ndarray) -> np.ndarray:
    """Reorder each fingerprint's bits by ``bit_order`` and return them as eight bytes."""
    return np.packbits(
        _unpack_bits(fingerprints).take(bit_order, axis=1), axis=1, bitorder="little"
    )


def _sum_over_corpus(nodes: DataFrame, count_fn, shape: tuple[int, int]) -> np.ndarray:
    """Sum the fixed-size count matrices that ``count_fn`` returns for each fingerprint batch."""

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            counts += count_fn(batch["fingerprint"].to_numpy())
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "count": counts.flat[cells]})

    total = np.zeros(shape)
    partial_counts = map_batches(
        nodes.select("fingerprint"), count_partition, "cell long, count long"
    )
    for cell, count in partial_counts.groupBy("cell").agg(F.sum("count")).collect():
        total.flat[cell] = count
    return total


def _bit_agreement_matrix(fingerprints: np.ndarray) -> np.ndarray:
    """Return agreements minus disagreements for each pair of bit positions."""
    signs = _unpack_bits(fingerprints) * 2.0 - 1
    return (signs.T @ signs).astype(np.int64)


def order_bits_by_correlation(agreements: np.ndarray) -> np.ndarray:
    """Order bits greedily, always picking the one most correlated with the previous fifteen.

    This groups correlated bits into the same partition. Some partitions become dense while the
    others stay selective, which non-uniform thresholds can exploit.
    """
    correlation = np.abs(agreements)
    order = [int(correlation.sum(axis=1).argmax())]
    while len(order) < 64:
        affinity = correlation[order[-15:]].sum(axis=0)
        affinity[order] = -1
        order.append(int(affinity.argmax()))
    return np.array(order)


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each fingerprint's optimal thresholds and their cost, using dynamic programming.

    ``costs[partition, fingerprint, t + 1]`` is the cost of threshold ``t``. The chosen indices
    (``t + 1``) must sum to the last index of that axis.
    """
    _, num_rows, levels = costs.shape
    min_costs, backpointers = costs[0], []
    for partition_costs in costs[1:]:
        totals = np.full((num_rows, levels, levels), np.inf)
        for level in range(levels):
            totals[:, level:, level] = (
                min_costs[:, : levels - level] + partition_costs[:, [level]]
            )
        min_costs = totals.min(axis=2)
        backpointers.append(totals.argmin(axis=2))
    remaining = np.full(num_rows, levels - 1)
    allocation = []
    for best_levels in reversed(backpointers):
        allocation.append(best_levels[np.arange(num_rows), remaining])
        remaining = remaining - allocation[-1]
    return np.stack([remaining, *reversed(allocation)]) - 1, min_costs[:, -1]


@cache
def _bit_flip_masks(bits: int, threshold: int) -> np.ndarray:
    """Return all masks of width ``bits`` with 1 to ``threshold`` bits set."""
    subsets = (
        c for size in range(1, threshold + 1) for c in combinations(range(bits), size)
    )
    return np.array(
        [sum(1 << bit for bit in positions) for positions in subsets], np.int64
    )


@dataclass(frozen=True)
class Partitioning:
    """A partitioning of the bits, with corpus statistics for estimating candidate counts."""

    bit_order: np.ndarray
    # Histogram of values for each byte of the permuted fingerprints.
    byte_counts: np.ndarray
    partitions: int
    distance: int

    def _byte_groups(self) -> list[np.ndarray]:
        return np.array_split(np.arange(8), self.partitions)

    def costs(self, codes: np.ndarray) -> np.ndarray:
        """Estimate each threshold's candidate and probe cost, assuming independent bytes."""
        values = np.arange(256)
        levels = self.distance + 1
        total = self.byte_counts[0].sum()
        distance_mask = np.bitwise_count(values[:, None] ^ values)[
            ..., None
        ] == np.arange(levels)
        distance_probs = np.tensordot(
            self.byte_counts / max(total, 1), distance_mask, 1
        )
        costs = np.zeros((self.partitions, len(codes), levels + 1))
        for cost, group in zip(costs, self._byte_groups()):
            pmf = distance_probs[group[0]][codes[:, group[0]]]
            for byte in group[1:]:
                byte_pmf = distance_probs[byte][codes[:, byte]]
                convolved = [
                    (pmf[:, : d + 1] * byte_pmf[:, d::-1]).sum(axis=1)
                    for d in range(levels)
                ]
                pmf = np.column_stack(convolved)
            probes = np.array([math.comb(8 * len(group), d) for d in range(levels)])
            cost[:, 1:] = np.cumsum(total * pmf + _PROBE_COST * probes, axis=1)
        return costs

    def expected_cost(self) -> float:
        """Return the mean cost of fingerprints sampled from the byte histograms."""
        rng = np.random.default_rng(0)
        weights = self.byte_counts + 1e-9
        codes = np.column_stack(
            [rng.choice(256, 256, p=row / row.sum()) for row in weights]
        )
        return float(allocate_thresholds(self.costs(codes))[1].mean())

    def postings(self, batches: Batches) -> Batches:
        """Yield an entry per fingerprint and partition, and a probe per value within threshold."""
        for batch in batches:
            codes = _permute_bits(batch["fingerprint"].to_numpy(), self.bit_order)
            nodes = pa.record_batch(
                {"id": batch["id"], "code": codes.view("<i8").ravel()}
            )
            thresholds, _ = allocate_thresholds(self.costs(codes))
            for partition, group in enumerate(self._byte_groups()):
                buckets = partition << 32 | codes[:, group] @ (
                    1 << 8 * np.arange(len(group))
                )
                yield _build_postings(nodes, buckets, True, thresholds[partition] >= 0)
                for rows, masks in _iter_neighbor_probes(
                    thresholds[partition], 8 * len(group)
                ):
                    probe_buckets = (buckets[rows, None] ^ masks).ravel()
                    yield _build_postings(
                        nodes.take(rows.repeat(len(masks))), probe_buckets, False, True
                    )


def _iter_neighbor_probes(
    thresholds: np.ndarray, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for threshold in np.unique(thresholds[thresholds > 0]).tolist():
        rows = np.flatnonzero(thresholds == threshold)
        masks = _bit_flip_masks(bits, threshold)
        for chunk in iter_bounded_slices(
            np.full(len(rows), len(masks)), _MAX_PAIRS_PER_BATCH
        ):
            yield rows[chunk], masks


def _build_postings(
    nodes: pa.RecordBatch, buckets: np.ndarray, is_entry, is_probe
) -> pa.RecordBatch:
    return (
        nodes.append_column("bucket", pa.array(buckets))
        .append_column("is_entry", pa.array(np.full(len(nodes), is_entry)))
        .append_column("is_probe", pa.array(np.full(len(nodes), is_probe)))
    )


def fit_partitioning(
    nodes: DataFrame, distance: int, partitions: int | None = None
) -> Partitioning:
    """Collect statistics over all ``nodes`` and choose the lowest-cost number of bit partitions.

    A larger corpus gets fewer, wider partitions: more probes, but far fewer candidates per probe.
    """
    bit_order = order_bits_by_correlation(
        _sum_over_corpus(nodes, _bit_agreement_matrix, (64, 64))
    )

    def count_bytes(fingerprints: np.ndarray) -> np.ndarray:
        columns = _permute_bits(fingerprints, bit_order).T
        return np.stack([np.bincount(column, minlength=256) for column in columns])

    byte_counts = _sum_over_corpus(nodes, count_bytes, (8, 256))
    partition_counts = [partitions] if partitions else range(2, 9)
    options = [
        Partitioning(bit_order, byte_counts, count, distance)
        for count in partition_counts
    ]
    return min(options, key=Partitioning.expected_cost)


def _find_pairs_within_distance(
    codes: np.ndarray, probes: np.ndarray, entries: np.ndarray, distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the (probe, entry) pairs of one dense tile that are within ``distance``."""
    entry_codes = codes[entries]
    chunk_size = max(_MAX_PAIRS_PER_BATCH // len(entries), 1)
    for start in range(0, len(probes), chunk_size):
        probe_chunk = probes[start : start + chunk_size]
        is_link = np.bitwise_count(codes[probe_chunk, None] ^ entry_codes) <= distance
        probe, entry = np.divmod(np.flatnonzero(is_link), len(entries))
        yield probe_chunk[probe], entries[entry]


def _verify_candidates(distance: int, postings: pa.RecordBatch) -> Batches:
    entries, probes = (
        np.flatnonzero(postings[flag]) for flag in ("is_entry", "is_probe")
    )
    tiles = postings["tile"].to_numpy()
    codes = postings["code"].to_numpy().view(np.uint64)
    starts = np.searchsorted(tiles[entries], tiles[probes])
    counts = np.searchsorted(tiles[entries], tiles[probes], "right") - starts
    union_find = UnionFind(postings["id"].to_numpy())

    dense_idx = np.flatnonzero(counts >= _DENSE_TILE_THRESHOLD)
    for tile in np.split(dense_idx, np.flatnonzero(is_run_start(starts[dense_idx])))[
        1:
    ]:
        tile_entries = entries[starts[tile[0]] :][: counts[tile[0]]]
        for pairs in _find_pairs_within_distance(
            codes, probes[tile], tile_entries, distance
        ):
            union_find.link(*pairs)

    counts[dense_idx] = 0
    for chunk in iter_bounded_slices(counts, _MAX_PAIRS_PER_BATCH):
        probe = probes[chunk].repeat(counts[chunk])
        entry = entries[concat_ranges(starts[chunk], counts[chunk])]
        is_link = np.bitwise_count(codes[probe] ^ codes[entry]) <= distance
        union_find.link(probe[is_link], entry[is_link])
    yield union_find.links()


def find_hamming_links(
    nodes: DataFrame,
    distance: int,
    partitions: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return (``child``, ``parent``) links that transitively connect all pairs within ``distance``.

    ``nodes`` is a materialized table with one ``id`` per distinct ``fingerprint``. A task emits at
    most one link per posting, regardless of how many pairs it verifies. ``partitions`` (2 to 8)
    and ``tile_rows`` affect only performance.
    """
    postings = map_batches(
        nodes, fit_partitioning(nodes, distance, partitions).postings, _POSTINGS_SCHEMA
    )
    return compare_in_buckets(
        postings, partial(_verify_candidates, distance), LINKS_SCHEMA, tile_rows
    )
