"""Embedding deduplication and nearest-neighbour search, checked against brute force."""

import numpy as np
import pytest

from lanewise.llm import queries
from lanewise.llm.embedding_dedup import EmbeddingDedup
from lanewise.llm.multi_index import Codebooks, MultiIndex
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.corpora import (
    VECTOR_SCHEMA,
    make_df,
    find_connected_components,
    read_stored_rows,
)

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [float("nan"), 1.0],
    [float("inf"), 1.0],
]


def make_near_duplicate_vectors():
    """Return labelled random vectors, a cluster spanning the threshold, and near, scaled and exact duplicates."""
    rng = np.random.default_rng(3)
    base_vectors = rng.standard_normal((400, 32))
    cluster = base_vectors[0] + rng.standard_normal((150, 32)) * rng.uniform(
        0.02, 0.2, (150, 1)
    )
    near_duplicates = base_vectors[1:101] + 0.1 * rng.standard_normal((100, 32))
    matrix = np.vstack(
        [
            base_vectors,
            cluster,
            near_duplicates,
            3 * base_vectors[200:210],
            np.tile(base_vectors[300], (40, 1)),
        ]
    )
    return rng.permutation(matrix).astype(np.float32), rng.choice(
        [0, 0, 0, 1], len(matrix)
    )


@pytest.mark.parametrize("task_rows", [2048, 40, 16])
def test_duplicate_groups_match_brute_force_at_any_task_size(spark, task_rows):
    matrix, labels = make_near_duplicate_vectors()
    unit_vectors = matrix.astype(float) / np.linalg.norm(
        matrix.astype(float), axis=1, keepdims=True
    )
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    component_ids = find_connected_components(
        {
            row: set(np.flatnonzero(edges).tolist())
            for row, edges in enumerate(adjacency)
        }
    )
    rows = list(zip(range(len(matrix)), matrix.tolist(), labels.tolist()))
    groups_df = EmbeddingDedup(recall=0.999_999, task_rows=task_rows).groups(
        make_df(spark, rows, VECTOR_SCHEMA)
    )
    assert_same_rows(
        groups_df,
        [
            (row, edges.sum(), component_ids[row], component_ids[row] == row)
            for row, edges in enumerate(adjacency)
        ],
    )


def test_dedup_meets_target_recall_for_pairs_just_above_threshold(spark):
    rng = np.random.default_rng(8)
    bases = np.linalg.qr(rng.standard_normal((2000, 48, 2)))[0]
    near_duplicates = 0.9801 * bases[:, :, 0] + np.sqrt(1 - 0.9801**2) * bases[:, :, 1]
    rows = [
        (vec_id, vector, 0)
        for vec_id, vector in enumerate(
            np.vstack([bases[:, :, 0], near_duplicates]).tolist()
        )
    ]
    actual = collect_tuples(
        EmbeddingDedup(task_rows=512).groups(make_df(spark, rows, VECTOR_SCHEMA))
    )
    assert {row[1] for row in actual} <= {0, 1}
    assert np.mean([row[1] for row in actual]) >= 0.997


def test_dedup_meets_target_recall_with_high_mean_cosine_similarity(spark):
    rng = np.random.default_rng(9)
    bases = np.linalg.qr(rng.standard_normal((2000, 48, 2)) + [1, 0])[0]
    base_vectors = bases[:, :, 0] * np.sign(bases[:, :, 0].sum(axis=1, keepdims=True))
    near_duplicates = 0.9801 * base_vectors + np.sqrt(1 - 0.9801**2) * bases[:, :, 1]
    rows = [
        (vec_id, vector, 0)
        for vec_id, vector in enumerate(
            np.vstack([base_vectors, near_duplicates]).tolist()
        )
    ]
    dedup = EmbeddingDedup(task_rows=128)
    assert dedup.plan(len(rows), mean_cosine=0.5)[0] > 0
    actual = collect_tuples(dedup.groups(make_df(spark, rows, VECTOR_SCHEMA)))
    assert {row[1] for row in actual} <= {0, 1}
    assert np.mean([row[1] for row in actual]) >= 0.997


def test_plan_bounds_bucket_size_and_replication_for_a_billion_vectors():
    dedup = EmbeddingDedup()
    n_splits, replication_factor = dedup.plan(10**9, mean_cosine=0.0)
    assert 10**9 / 2**n_splits <= dedup.task_rows and replication_factor <= 30


def test_invalid_or_incomparable_vectors_have_no_duplicates(spark):
    singletons = [
        *((vector, 1) for vector in INVALID_VECTORS * 2),
        ([1.0, 2.0], None),
        ([1.0, 2.0], None),
        ([1.0, 2.0, 0.0], 1),
    ]
    rows = [(vec_id, *row, "x") for vec_id, row in enumerate(singletons)]
    rows += [
        (50, [1.0, 2.0], 1, "x"),
        (50, [1.0, 2.0], 1, "y"),
        (51, [2e30, 4e30], 1, "z"),
        (None, [1.0, 2.0], 1, ""),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in range(len(singletons))]
    expected += [(50, 1, 50, True), (51, 1, 50, False), (None, 0, None, True)]
    assert_same_rows(
        EmbeddingDedup().groups(
            make_df(spark, rows, f"{VECTOR_SCHEMA}, digest string")
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = make_df(spark, [], VECTOR_SCHEMA)
    assert EmbeddingDedup().groups(empty_df).count() == 0
    assert (
        MultiIndex.build(empty_df)
        .search(make_df(spark, [(1, [1.0], 0)], VECTOR_SCHEMA))
        .count()
        == 0
    )


def test_inverted_lists_are_probed_in_order_of_summed_distance():
    rng = np.random.default_rng(2)
    codebooks = Codebooks(rng.standard_normal((5, 3)), rng.standard_normal((7, 2)))
    query = rng.standard_normal(5)
    expected_order = np.argsort(
        -np.add.outer(codebooks.first @ query[:3], codebooks.second @ query[3:]).ravel()
    ).tolist()
    assert codebooks.walk(query, [2] * 35, budget=1000) == expected_order
    assert codebooks.walk(query, [2] * 35, budget=9) == expected_order[:5]


def assert_finds_neighbours(results, ids, matrix):
    scores = matrix.astype(float) @ matrix.astype(float).T
    np.fill_diagonal(scores, -np.inf)
    index_by_id = {vec_id: row for row, vec_id in enumerate(ids)}
    hits = []
    for query_id in (vec_id for vec_id in ids if vec_id % 20 == 0):
        neighbours = sorted(row[1:] for row in results if row[0] == query_id)
        assert [rank for rank, _, _ in neighbours] == list(range(1, 21))
        assert neighbours == sorted(neighbours, key=lambda row: (-row[2], row[1]))
        assert [row[2] for row in neighbours] == pytest.approx(
            [scores[index_by_id[query_id], index_by_id[row[1]]] for row in neighbours],
            1e-12,
        )
        hits += [
            row[2] >= np.sort(scores[index_by_id[query_id]])[-20] - 1e-9
            for row in neighbours
        ]
    assert len(hits) == len(results)
    assert np.mean(hits) >= 0.9


def test_search_query_meets_target_recall(spark, sample_data):
    ids, vectors = zip(
        *read_stored_rows(sample_data, "embeddings", "vec_id", "embedding")
    )
    assert_finds_neighbours(
        collect_tuples(queries.nearest_neighbours(spark, sample_data)),
        ids,
        np.array(vectors),
    )


def test_search_meets_target_recall_with_unequal_norms_skewed_lists_and_many_shards(
    spark,
):
    rng = np.random.default_rng(4)
    matrix = (
        rng.standard_normal((3000, 15)) * rng.lognormal(0, 0.5, (3000, 1))
    ).astype(np.float32)
    matrix[::3] = matrix[0]
    vectors_df = make_df(
        spark,
        [(vec_id, vector, None) for vec_id, vector in enumerate(matrix.tolist())],
        VECTOR_SCHEMA,
    )
    index = MultiIndex.build(vectors_df, sample_rows=500)
    neighbours_df = index.search(
        vectors_df.where("vec_id % 20 = 0"), trial_queries=60, task_values=15 * 200
    )
    assert index.list_sizes.sum() == 3000
    assert_finds_neighbours(collect_tuples(neighbours_df), range(3000), matrix)


def test_search_handles_one_dimensional_vectors_with_empty_second_subspace(spark):
    vectors_df = make_df(
        spark, [(vec_id, [vec_id + 1.0], 0) for vec_id in range(80)], VECTOR_SCHEMA
    )
    neighbours_df = MultiIndex.build(vectors_df).search(
        vectors_df.where("vec_id = 0"), k=2
    )
    assert_same_rows(neighbours_df, [(0, 1, 79, 80.0), (0, 2, 78, 79.0)])


def test_search_returns_all_candidates_when_fewer_than_k_and_breaks_ties_by_lowest_id(
    spark,
):
    rows = [(20 * (i + 1), vector, 0, 0) for i, vector in enumerate(INVALID_VECTORS)]
    rows += [
        (0, [1.0, 1.0], 0, 0),
        (5, [2.0, 0.0], 0, 0),
        (3, [0.0, 2.0], 0, 0),
        (3, [0.0, 2.0], 0, 0),
    ]
    rows += [(4, [-1.0], 0, 0), (None, [9.0, 9.0], 0, 0)]
    vectors_df = make_df(spark, rows, f"{VECTOR_SCHEMA}, code int")
    neighbours_df = MultiIndex.build(vectors_df).search(
        vectors_df.where("vec_id % 20 = 0")
    )
    assert_same_rows(neighbours_df, [(0, 1, 3, 2.0), (0, 2, 5, 2.0), (0, 3, 4, -1.0)])
