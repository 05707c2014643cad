import math

import numpy as np
import pytest

from barmill.llm.graph_search import (
    blocked_scan,
    build_index,
    exact_search,
    nearest_neighbours_query,
    compute_recall,
    search,
    search_with_min_recall,
)
from barmill.sources.tables import read_table
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import add_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def verify_and_compute_recall(results, vectors, query_ids):
    """Verify ranks and scores against brute-force cosine similarity and return recall@5."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert [row[:2] for row in results] == [
        (n, rank) for n in query_ids for rank in range(1, 6)
    ]
    assert results == sorted(results, key=lambda row: (row[0], -row[3], row[2]))
    hits = 0
    for query_id, _, vec_id, score in results:
        similarities = unit_vectors @ unit_vectors[query_id]
        assert vec_id != query_id and score == pytest.approx(
            similarities[vec_id], abs=1e-14
        )
        hits += score >= np.sort(np.delete(similarities, query_id))[-5] - 1e-12
    return hits / len(results)


@pytest.fixture(scope="module")
def crowded(spark):
    """Return the vectors, queries and index for a skewed dataset.

    The data is random noise with a tight cluster around one vector. A third of the rows
    share an identical embedding.
    """
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(4500, 24)) * rng.uniform(0.1, 9, (4500, 1))
    vectors[1::9] = vectors[2] + rng.normal(0, 0.05, (500, 24))
    vectors[::3] = vectors[0]
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    return (
        vectors,
        vectors_df.filter("vec_id % 50 = 0"),
        build_index(vectors_df, degree=12),
    )


def test_nn_descent_links_near_neighbours_with_bounded_degree(crowded):
    vectors, _, index = crowded
    adjacency = dict(collect_sorted_rows(index.nodes.select("node", "links")))
    assert len(adjacency) == 3001 and all(
        12 <= len(neighbours) <= 24 for neighbours in adjacency.values()
    )
    nodes = np.array(list(adjacency))
    unit_vectors = vectors[nodes] / np.linalg.norm(
        vectors[nodes], axis=1, keepdims=True
    )
    nearest = nodes[np.argsort(-unit_vectors @ unit_vectors.T)[:, 1]]
    assert (
        np.mean(
            [neighbour in adjacency[node] for node, neighbour in zip(nodes, nearest)]
        )
        >= 0.7
    )


def test_beam_width_increases_until_min_recall_is_met(crowded):
    vectors, queries, index = crowded
    narrow_beam_df = search(index, queries, beam=6)
    recall = compute_recall(
        narrow_beam_df, exact_search(index, queries, max_queries=1000)
    )
    assert recall == pytest.approx(
        verify_and_compute_recall(
            collect_sorted_rows(narrow_beam_df), vectors, range(0, 4500, 50)
        )
    )
    assert recall < 0.97
    results = collect_sorted_rows(
        search_with_min_recall(index, queries, min_recall=0.97, beam=16)
    )
    assert verify_and_compute_recall(results, vectors, range(0, 4500, 50)) >= 0.97
    assert [row[2] for row in results if row[0] in (0, 150)] == [
        3,
        6,
        9,
        12,
        15,
        0,
        3,
        6,
        9,
        12,
    ]


def test_finds_near_duplicate_vectors_unreachable_in_graph(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=24) + rng.normal(0, 1e-4, (400, 24))
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    index = build_index(vectors_df, degree=4)
    queries = vectors_df.filter("vec_id % 10 = 0")
    results = collect_sorted_rows(search_with_min_recall(index, queries))
    assert verify_and_compute_recall(results, vectors, range(0, 400, 10)) == 1
    assert_same_rows(
        collect_sorted_rows(blocked_scan(index, queries, block_requests=2)), results
    )


def test_replicating_hot_blocks_across_tasks_preserves_results(crowded):
    _, queries, index = crowded
    baseline_df, replicated_df = (
        search(index, queries, beam=6, block_requests=n) for n in (1000, 8)
    )
    assert_same_rows(
        collect_sorted_rows(replicated_df), collect_sorted_rows(baseline_df)
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [0.0, 1e300]),
        (2, [3.0]),
        (3, [0.0, -1e-300]),
        (2, [3.0]),
    ]
    rows += [(None, [1.0, 0.0]), *enumerate(invalid_vectors, start=4)]
    vectors_df = add_conflicting_columns(spark.createDataFrame(rows, VECTOR_SCHEMA))
    result_df = search(
        build_index(vectors_df), vectors_df.filter("vec_id = 0 OR vec_id > 3")
    )
    assert_same_rows(
        collect_sorted_rows(result_df), [(0, 1, 2, 1.0), (0, 2, 1, 0.0), (0, 3, 3, 0.0)]
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_empty_result_without_queries_or_candidates(spark, rows):
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    assert search_with_min_recall(
        build_index(vectors_df), vectors_df.filter("vec_id = 0")
    ).isEmpty()


def test_query_meets_recall_target(spark, sample_dir):
    rows = collect_sorted_rows(
        read_table(spark, sample_dir, "embeddings").select("vec_id", "embedding")
    )
    result_df = nearest_neighbours_query(spark, sample_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    vectors = np.array([embedding for _, embedding in rows])
    assert (
        verify_and_compute_recall(
            collect_sorted_rows(result_df), vectors, range(0, len(rows), 50)
        )
        >= 0.9
    )
