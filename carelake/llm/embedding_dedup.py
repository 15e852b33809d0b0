"""Near-duplicate detection for embeddings using a pivot-permutation index.

A vector's signature is its nearest pivots, ordered by distance, so similar vectors have similar
signatures. Each vector is added to the posting lists of its first few pivots. Two vectors in a list
are a candidate pair if they share two of those pivots and enough of their full signatures.
Candidates are verified by exact cosine similarity, so there may be false negatives but no false
positives.

A dense cluster of near-duplicates that would overflow its lists gets its centroid as a pivot. All
vectors within half the threshold angle of that pivot form its *core*, and are linked to each other
by the triangle inequality. Core members are counted, and compared only with vectors outside it.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from carelake.llm.arrays import is_run_start, lengths_to_offsets, iter_bounded_slices
from carelake.llm.links import (
    TILE_ROWS,
    UnionFind,
    compare_in_buckets,
    connected_components,
)
from carelake.llm.rows import Batches, map_batches
from carelake.operators.skew import SkewAwareLookup
from carelake.session import materialize

# Maximum number of values in the sample, and therefore in the broadcast pivots (64 MB).
_SAMPLE_VALUES = 8_000_000

_MAX_CELLS_PER_BATCH = 1_000_000


@dataclass(frozen=True)
class IndexParams:
    """Index settings. The defaults give about 99% recall at a cosine similarity of 0.95."""

    pivots: int = 2048
    # Sample size for pivot selection only. All vectors are indexed.
    sample_rows: int = 4096
    described_by: int = 16
    posted_under: int = 8
    min_shared: int = 4
    # Target number of vectors per sublist. Posting lists are split by a second pivot.
    list_rows: int = 512
    tile_rows: int = TILE_ROWS

    def sized_for(self, rows: int) -> tuple["IndexParams", int]:
        """Return settings with enough pivots for ``rows`` vectors, and the sublists per list."""
        num_lists = rows * self.posted_under / self.list_rows
        num_pivots = max(self.pivots, math.ceil(math.sqrt(num_lists)))
        return replace(self, pivots=num_pivots), max(
            math.ceil(num_lists / num_pivots), 1
        )


DEFAULT_INDEX = IndexParams()


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """Convert vectors of equal dimension to a float64 matrix with L2-normalized rows."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _group_by_dimension(vectors: pa.Array) -> dict[int, np.ndarray]:
    dims = vectors.value_lengths().to_numpy()
    return {dim: np.flatnonzero(dims == dim) for dim in np.unique(dims).tolist()}


class Pivots(NamedTuple):
    """Unit vectors of equal dimension. The first ``crowds`` are centroids of dense clusters."""

    directions: np.ndarray
    crowds: int


def _select_pivots(
    sample: np.ndarray, min_cosine: float, limit: int, density_threshold: float
) -> Pivots:
    """Select pivots from the dense cluster centroids in ``sample``, then from its vectors.

    Pivots are kept at least twice the threshold angle apart. Several pivots from one near-duplicate
    cluster would be ranked by noise and split it. The spacing also means no two cores can link.
    """
    is_near = np.stack([sample @ vector >= min_cosine for vector in sample])
    density = is_near.sum(axis=1)
    dense_indices = np.argsort(-density, stable=True)[
        : (density > density_threshold).sum()
    ]
    selected, count = np.empty((limit, sample.shape[1])), 0

    def add_pivots(candidates: Iterable[np.ndarray]) -> int:
        nonlocal count
        for candidate in candidates:
            direction = candidate / np.linalg.norm(candidate)
            if (
                count < limit
                and (selected[:count] @ direction < 2 * min_cosine**2 - 1).all()
            ):
                selected[count], count = direction, count + 1
        return count

    num_centroids = add_pivots(is_near[i] @ sample for i in dense_indices)
    return Pivots(selected[: add_pivots(sample)], num_centroids)


def _select_pivots_by_dimension(
    nodes: DataFrame, rows: int, max_dim: int, min_cosine: float, params: IndexParams
) -> dict[int, Pivots]:
    n_samples = max(min(params.sample_rows, _SAMPLE_VALUES // max_dim), 1)
    id_hash = pmod(xxhash64("id"), lit(max(rows, 1)))
    sample = (
        nodes.filter(id_hash < n_samples)
        .orderBy(id_hash, "id")
        .limit(n_samples)
        .select("vector")
    )
    vectors = sample.toArrow()["vector"].combine_chunks()
    density_threshold = max(params.tile_rows * len(vectors) / max(rows, 1), 1)
    return {
        dim: _select_pivots(
            _normalize_vectors(vectors.take(indices)),
            min_cosine,
            params.pivots,
            density_threshold,
        )
        for dim, indices in _group_by_dimension(vectors).items()
    }


def _assign_pivots_and_cores(
    sampled: Broadcast, min_cosine: float, params: IndexParams, batches: Batches
) -> Batches:
    """Add each vector's ``pivots``, nearest first, and the ``core`` that contains it, if any.

    If the sample supplies too few pivots, seeded Gaussian vectors fill the remainder. These are not
    normalized, because in low dimensions they would then be closer together than linked vectors.
    """
    core_cosine = math.sqrt((1 + min_cosine) / 2) + 1e-9
    for batch in batches:
        nearest = np.empty((len(batch), params.described_by), np.int32)
        core = np.full(len(batch), -1)
        for dim, indices in _group_by_dimension(batch["vector"]).items():
            pivots, num_centroids = sampled.value.get(
                dim, Pivots(np.empty((0, dim)), 0)
            )
            padding = np.random.default_rng(dim).normal(
                size=(params.pivots - len(pivots), dim)
            )
            pivots = np.vstack([pivots, padding / math.sqrt(dim)])
            for chunk in iter_bounded_slices(
                np.full(len(indices), params.pivots), _MAX_CELLS_PER_BATCH
            ):
                distances = (
                    -_normalize_vectors(batch["vector"].take(indices[chunk])) @ pivots.T
                )
                top_k = distances.argpartition(params.described_by - 1)[
                    :, : params.described_by
                ]
                order = np.take_along_axis(distances, top_k, 1).argsort()
                nearest[indices[chunk]] = np.take_along_axis(top_k, order, 1)
                member_idx, centroid_idx = np.nonzero(
                    distances[:, :num_centroids] <= -core_cosine
                )
                core[indices[chunk][member_idx]] = dim << 32 | centroid_idx
        offsets = pa.array(
            lengths_to_offsets(np.full(len(batch), params.described_by)), pa.int32()
        )
        batch = batch.append_column(
            "pivots", pa.ListArray.from_arrays(offsets, nearest.ravel())
        )
        yield batch.append_column("core", pa.array(core, mask=core < 0))


def _links_within_cores(signatures: DataFrame) -> DataFrame:
    members = signatures.dropna(subset="core").select("id", "copies", "core")
    cores = members.groupBy("core").agg(
        F.min("id").alias("parent"), F.sum("copies").alias("size")
    )
    link_count = (col("size") - col("copies")).alias("found")
    return (
        SkewAwareLookup(cores, ["core"])
        .join(members)
        .select("id", "parent", link_count)
    )


def _build_postings(
    signatures: DataFrame, sublists: int, params: IndexParams
) -> DataFrame:
    """Emit a posting for every pivot and sublist in which a vector can form a candidate pair."""
    posted = col("posted")
    higher_pivots = F.filter(posted, lambda pivot: pivot > col("pivot"))
    sublist = explode(
        array_distinct(transform(higher_pivots, lambda pivot: pivot % sublists))
    )
    return (
        signatures.withColumn(
            "posted", sort_array(F.slice("pivots", 1, params.posted_under))
        )
        .withColumn("pivot", explode(posted))
        .withColumn("sublist", sublist)
        .withColumn("bucket", xxhash64(size("vector"), "pivot", "sublist"))
        .withColumns({"is_entry": lit(True), "is_probe": lit(True)})
    )


class _PivotList:
    """One tile of a posting list."""

    def __init__(self, tile: pa.RecordBatch, sublists: int, params: IndexParams):
        self.entries, self.probes = (
            np.flatnonzero(tile[c]) for c in ("is_entry", "is_probe")
        )
        self._pivot = tile["pivot"][0].as_py()
        self._sublist = tile["sublist"][0].as_py()
        self._sublists, self._params = sublists, params
        self._is_outside = tile["core"].is_null().to_numpy(zero_copy_only=False)
        self._described, self._describes = self._inverted(tile["pivots"])
        self._posted, self._lists = self._inverted(tile["posted"])

    def _inverted(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's pivots and a boolean pivot-by-entry membership matrix."""
        pivots = column.flatten().to_numpy().reshape(len(column), -1)
        has_pivot = np.zeros((self._params.pivots, len(self.entries)), bool)
        has_pivot[pivots[self.entries].T, np.arange(len(self.entries))] = True
        return pivots, has_pivot

    def candidates(self, probes: np.ndarray) -> np.ndarray:
        """Return a mask of the probe-entry pairs that share enough pivots and belong to this list.

        Each pair is assigned to the list and sublist of the two lowest pivots that index both.
        """
        overlap = self._describes[self._described[probes].T].sum(axis=0, dtype=np.uint8)
        is_pending = (overlap >= self._params.min_shared) & (
            probes[:, None] != self.entries
        )
        is_pending &= self._is_outside[probes, None] | self._is_outside[self.entries]
        is_candidate = np.zeros_like(is_pending)
        for pivots in self._posted[probes].T:
            is_resolved = (
                is_pending & self._lists[pivots] & (pivots != self._pivot)[:, None]
            )
            is_owned = (pivots > self._pivot) & (
                pivots % self._sublists == self._sublist
            )
            is_candidate |= is_resolved & is_owned[:, None]
            is_pending &= ~is_resolved
        return is_candidate


def _verify_candidates(
    min_cosine: float, sublists: int, params: IndexParams, rows: pa.RecordBatch
) -> Batches:
    """Yield each linked vector's verified link count and smallest connected id in this batch."""
    ids = rows["id"].to_numpy()
    copies = rows["copies"].to_numpy()
    link_counts = np.zeros(len(rows), np.int64)
    union_find = UnionFind(ids)
    tile_offsets = np.append(
        np.flatnonzero(is_run_start(rows["tile"].to_numpy())), len(rows)
    )
    for start, end in pairwise(tile_offsets):
        tile = rows[start:end]
        index = _PivotList(tile, sublists, params)
        vectors = _normalize_vectors(tile["vector"])
        for chunk in iter_bounded_slices(
            np.full(len(index.probes), len(index.entries)), _MAX_CELLS_PER_BATCH
        ):
            is_candidate = index.candidates(index.probes[chunk])
            probe_mask = is_candidate.any(axis=1)
            entry_mask = is_candidate.any(axis=0)
            probes = index.probes[chunk][probe_mask]
            entries = index.entries[entry_mask]
            is_similar = vectors[probes] @ vectors[entries].T >= min_cosine
            is_link = is_candidate[probe_mask][:, entry_mask] & is_similar
            link_counts[start + probes] += is_link @ copies[start + entries]
            probe_idx, entry_idx = is_link.nonzero()
            union_find.link(start + probes[probe_idx], start + entries[entry_idx])
    parents = union_find.smallest_ids()
    result = pa.record_batch({"id": ids, "parent": parents, "found": link_counts})
    yield result.filter((link_counts > 0) | (parents != ids))


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Select ``vec_id``, ``vector`` and its ``digest``, which is null for unlinkable rows."""
    vector = col("embedding")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    digest = struct(
        xxhash64(vector).alias("low"), xxhash64(lit(1), vector).alias("high")
    )
    return embeddings.select(
        col("vec_id").cast("long"),
        vector.alias("vector"),
        when(is_valid, digest).alias("digest"),
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame, min_cosine: float = 0.95, params: IndexParams = DEFAULT_INDEX
) -> DataFrame:
    """Group near-duplicate embeddings into connected components by cosine similarity.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest reachable id) and ``kept`` for
    each input row. Other columns are ignored.

    Identical vectors are indexed once, but every copy is counted. This includes duplicate rows,
    which link to each other. Vectors that are null, empty or zero, or contain a null or non-finite
    element, have no links. Vectors of different dimensions never link. A row with a null id has no
    links, gets a null component and is kept.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError(
            f"min_cosine must lie above 0 and not above 1, not {min_cosine}"
        )
    vectors = _prepare_vectors(embeddings)
    nodes = materialize(
        vectors.dropna(subset="digest")
        .groupBy("digest", "vector")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    )
    num_rows, max_dim = nodes.agg(F.count("*"), F.max(size("vector"))).first()
    params, sublists = params.sized_for(num_rows)
    pivots = embeddings.sparkSession.sparkContext.broadcast(
        _select_pivots_by_dimension(nodes, num_rows, max_dim or 1, min_cosine, params)
    )
    indexed = nodes.drop("digest")
    schema = ", ".join([*map(" ".join, indexed.dtypes), "pivots array<int>, core long"])
    add_signatures = partial(_assign_pivots_and_cores, pivots, min_cosine, params)
    signatures = materialize(map_batches(indexed, add_signatures, schema))

    compared = compare_in_buckets(
        _build_postings(signatures, sublists, params),
        partial(_verify_candidates, min_cosine, sublists, params),
        "id long, parent long, found long",
        params.tile_rows,
        settled=col("core").isNotNull(),
    )
    verified = materialize(compared.unionByName(_links_within_cores(signatures)))
    links = verified.filter("id != parent").selectExpr("id AS child", "parent")
    linked = (
        nodes.join(
            verified.groupBy("id").agg(F.sum("found").alias("found")), "id", "left"
        )
        .join(connected_components(links), "id", "left")
        .select(
            "digest",
            (zeroifnull("found") + col("copies") - 1).alias("n_links"),
            coalesce("component_id", "id").alias("component_id"),
        )
        .filter("n_links > 0")
    )
    component = coalesce("component_id", "vec_id")
    return (
        SkewAwareLookup(linked, ["digest"])
        .join(vectors.drop("vector"), "left")
        .select(
            "vec_id",
            zeroifnull("n_links").alias("n_links"),
            component.alias("component_id"),
            component.eqNullSafe(col("vec_id")).alias("kept"),
        )
    )
