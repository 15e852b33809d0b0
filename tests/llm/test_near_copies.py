"""Test SimHash and embedding deduplication against brute force, using synthetic data."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from carelake.llm import queries
from carelake.llm.embedding_dedup import (
    DEFAULT_INDEX,
    IndexParams,
    find_near_duplicate_vectors,
)
from carelake.llm.links import connected_components
from carelake.llm.pigeonhole import (
    Partitioning,
    allocate_thresholds,
    fit_partitioning,
    find_hamming_links,
)
from carelake.session import materialize
from tests.llm import brute_force as brute
from tests.support import column, make_df, sample_data_dir


def make_fingerprint_df(spark, codes):
    fingerprints = np.array(codes, np.uint64).view(np.int64)
    return spark.createDataFrame(
        pa.table({"id": range(len(codes)), "fingerprint": fingerprints})
    )


def make_vector_df(spark, vectors, ids=None):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    table = pa.table(
        {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float32()))}
    )
    return spark.createDataFrame(table)


def test_allocate_thresholds_minimizes_cost_under_sum_constraint():
    costs = np.random.default_rng(1).random((3, 50, 5)).cumsum(axis=2)
    thresholds, total_costs = allocate_thresholds(costs)
    assert (thresholds.sum(axis=0) == 3 - 3 + 1).all()
    candidates = [levels for levels in product(range(5), repeat=3) if sum(levels) == 4]
    min_costs = np.min(
        [costs[range(3), :, levels].sum(axis=0) for levels in candidates], axis=0
    )
    allocated_costs = np.take_along_axis(costs, thresholds[..., None] + 1, axis=2).sum(
        axis=(0, 2)
    )
    assert total_costs == pytest.approx(min_costs) and allocated_costs == pytest.approx(
        min_costs
    )


def test_correlated_bits_are_grouped_into_one_skipped_partition(spark):
    rng = random.Random(2)
    correlated_mask = sum(1 << bit for bit in range(0, 64, 4))
    codes = [
        rng.getrandbits(64) & ~correlated_mask | correlated_mask * (i % 2)
        for i in range(20_000)
    ]
    partitioning = fit_partitioning(make_fingerprint_df(spark, codes), 3, partitions=4)
    assert sorted(partitioning.bit_order[:16]) == list(range(0, 64, 4))
    thresholds, _ = allocate_thresholds(partitioning.costs(np.zeros((1, 8), np.uint8)))
    assert thresholds[0] == -1 and sorted(thresholds.ravel()) == [-1, 0, 0, 1]


def test_larger_corpus_uses_wider_partitions():
    def optimal_partition_count(corpus_size: int) -> int:
        counts = np.full((8, 256), corpus_size / 256)
        candidates = [
            Partitioning(np.arange(64), counts, n_partitions, 3)
            for n_partitions in range(2, 9)
        ]
        return min(candidates, key=Partitioning.expected_cost).partitions

    assert (optimal_partition_count(10**5), optimal_partition_count(10**10)) == (4, 2)


@pytest.mark.parametrize(
    "distance, partitions, tile_rows",
    [(3, None, 40), (3, 2, 40), (3, 4, 100), (5, 3, 999)],
)
def test_hamming_components_match_brute_force_for_chains_and_dense_cluster(
    spark, distance, partitions, tile_rows
):
    rng, codes = random.Random(distance), []

    def flip_random_bits(code: int, n_bits: int) -> int:
        return code ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    for _ in range(100):
        codes.append(rng.getrandbits(64))
        for _ in range(8):
            codes.append(
                flip_random_bits(
                    codes[-1], rng.choice([distance, distance, distance + 1])
                )
            )
    codes = list(
        {*codes, *(flip_random_bits(codes[0], rng.randint(2, 6)) for _ in range(500))}
    )
    edges_df = find_hamming_links(
        make_fingerprint_df(spark, codes), distance, partitions, tile_rows
    )
    component_by_id = column(
        connected_components(materialize(edges_df)), "id", "component_id"
    )
    expected = brute.hamming_components(list(range(len(codes))), codes, distance)
    assert [component_by_id.get(i, i) for i in range(len(codes))] == expected


def test_connected_components_merges_chains_across_tasks(spark):
    path = random.Random(3).sample(range(60), 60)
    edges = [{"child": max(pair), "parent": min(pair)} for pair in zip(path, path[1:])]
    components_df = connected_components(
        make_df(spark, "child long, parent long", edges * 2), links_per_task=30
    )
    assert sorted(components_df.collect()) == [(node, 0) for node in range(1, 60)]


def random_vectors_at_cosine(rng, centers: np.ndarray, cosine: float) -> np.ndarray:
    """For each unit vector, return a random unit vector with the given cosine similarity to it."""
    orthogonal = rng.normal(size=centers.shape)
    orthogonal -= centers * (orthogonal * centers).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * centers + np.sqrt(1 - cosine**2) * orthogonal


def random_unit_vectors(rng, count: int) -> np.ndarray:
    vectors = rng.normal(size=(count, 64))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_high_recall_and_no_false_positives_near_cosine_threshold(spark):
    rng = np.random.default_rng(4)
    centers = random_unit_vectors(rng, 6000)
    neighbors = [
        random_vectors_at_cosine(rng, centers[:3000], 0.9501),
        random_vectors_at_cosine(rng, centers[3000:], 0.9499),
    ]
    result_df = find_near_duplicate_vectors(
        make_vector_df(spark, np.vstack([centers, *neighbors]).tolist())
    )
    duplicates = column(result_df.filter("NOT kept"), "vec_id", "component_id")
    assert all(
        vec_id == root + 6000 and root < 3000 for vec_id, root in duplicates.items()
    )
    assert len(duplicates) >= 0.98 * 3000


@pytest.mark.parametrize("sample_rows", [1, DEFAULT_INDEX.sample_rows])
def test_dense_cluster_link_counts_are_exact_regardless_of_sample_size(
    spark, sample_rows
):
    rng = np.random.default_rng(5)
    background = random_unit_vectors(rng, 700)
    size_by_cosine = {0.995: 350, 0.98: 120}
    cluster = [
        random_vectors_at_cosine(rng, background[[0] * size], cosine)
        for cosine, size in size_by_cosine.items()
    ]
    duplicates = [3 * cluster[0][:9], cluster[0][:2], background[[1, 1, 2]]]
    vectors = np.vstack([background, *cluster, *duplicates]).astype(np.float32)
    params = IndexParams(
        sample_rows=sample_rows, posted_under=14, list_rows=1, tile_rows=100
    )
    result_df = find_near_duplicate_vectors(
        make_vector_df(spark, vectors.tolist()), params=params
    )
    adjacency = brute.cosine_adjacency_matrix(vectors.astype(np.float64))
    roots = brute.smallest_reachable(list(range(len(vectors))), adjacency)
    assert sorted(result_df.collect()) == [
        (vec_id, adjacency[vec_id].sum(), root, root == vec_id)
        for vec_id, root in enumerate(roots)
    ]


@pytest.mark.parametrize("dimensions, spanned", [(2, 2), (6, 6), (300, 5)])
def test_high_recall_for_low_rank_embeddings(spark, dimensions, spanned):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(800, spanned)) @ rng.normal(size=(spanned, dimensions))
    total_links_df = (
        find_near_duplicate_vectors(make_vector_df(spark, vectors.tolist()))
        .groupBy()
        .sum("n_links")
    )
    assert (
        0.95
        <= total_links_df.first()[0] / brute.cosine_adjacency_matrix(vectors).sum()
        <= 1
    )


def test_invalid_vectors_have_no_links(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, -inf],
    ] * 2 + [[1.0, 2.0, 0.0]]
    vectors = [*invalid_vectors, [1.0, 2.0], [1e30, 2e30], [1e30, 2e30], [1.0, 2.0]]
    vectors_df = make_vector_df(spark, vectors, [*range(13), 20, 21, 21, None])
    result_df = find_near_duplicate_vectors(
        vectors_df.selectExpr("*", "1 AS id", "2 AS vector", "3 AS n_links")
    )
    assert result_df.orderBy("vec_id").collect() == [
        (None, 0, None, True),
        *[(vec_id, 0, vec_id, True) for vec_id in range(13)],
        (20, 2, 20, True),
        *[(21, 2, 20, False)] * 2,
    ]
    assert find_near_duplicate_vectors(make_vector_df(spark, [])).isEmpty()


def test_sample_embedding_link_counts_match_brute_force(spark):
    data_dir = sample_data_dir("sf0.01")
    vectors = column(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id", "embedding"
    )
    adjacency = brute.cosine_adjacency_matrix(np.array(list(vectors.values())))
    link_counts = column(queries.embedding_groups(spark, data_dir), "vec_id", "n_links")
    assert link_counts == dict(zip(vectors, adjacency.sum(axis=1)))
