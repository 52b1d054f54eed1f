"""Tests for nearest neighbour search by inner product."""

import math

import numpy as np
import pytest

from ebbline.llm import jobs, neighbours
from ebbline.llm.inputs import read_table
from ebbline.sources.frames import create_small_df
from tests.llm.corpus import add_clashing_columns
from tests.support import to_sorted_tuples


def make_vectors(spark, rows):
    return add_clashing_columns(
        create_small_df(spark, rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    )


def recall(results: list[tuple], matrix: np.ndarray, k: int) -> float:
    """Assert that scores are exact and return the fraction of `results` in the true top k. Ids are row indices."""
    scores = matrix @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    assert [row[3] for row in results] == pytest.approx(
        [scores[query_id, vec_id] for query_id, _, vec_id, _ in results]
    )
    kth_best = np.sort(scores, axis=1)[:, -k]
    return np.mean(
        [score >= kth_best[query_id] - 1e-12 for query_id, _, _, score in results]
    )


@pytest.mark.parametrize(
    ("chance", "degrees", "tabled"),
    [(0.95, 1, 3.841), (0.95, 6, 12.592), (0.99, 12, 26.217)],
)
def test_chi_square_quantiles(chance, degrees, tabled):
    assert neighbours.chi_square_quantile(chance, degrees) == pytest.approx(
        tabled, abs=1e-3
    )


def test_recall_on_supplied_embeddings(spark, data_dirs):
    matrix = np.array(
        [
            vector
            for _, vector in to_sorted_tuples(
                read_table(spark, data_dirs["sf0.1"], "embeddings")
            )
        ]
    )
    results = to_sorted_tuples(jobs.nearest_neighbours(spark, data_dirs["sf0.1"]))
    assert len(results) == len(matrix) and recall(results, matrix, 20) > 0.95


def test_recall_across_shards_with_varying_norms_and_duplicates(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(1500, 24)) * rng.uniform(0.5, 2, (1500, 1))
    matrix[::3] = 1.5
    vectors = make_vectors(spark, enumerate(matrix.tolist()))
    queries = vectors.filter("vec_id % 25 = 0")
    results = to_sorted_tuples(
        neighbours.nearest_by_inner_product(
            vectors, queries, k=5, shard_rows=100, sample_rows=400
        )
    )
    assert len(results) == 300 and recall(results, matrix, 5) > 0.95
    assert [vec_id for query_id, _, vec_id, _ in results if query_id == 0] == [
        3,
        6,
        9,
        12,
        15,
    ]


def test_search_terminates_early_on_clustered_vectors():
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(40, 32)).repeat(100, axis=0) + rng.normal(
        scale=0.1, size=(4000, 32)
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    space = neighbours.ProjectionSpace(
        rng.normal(size=(33, 12)), 1.0, neighbours.chi_square_quantile(0.98, 12)
    )
    shard = neighbours.Shard(space, np.arange(4000), matrix)
    query_ids = np.arange(0, 4000, 50)
    results = [
        (query_id, 0, *rest)
        for query_id, *rest in zip(
            *shard.search(query_ids, matrix[query_ids], np.full(80, -np.inf), 10)
        )
    ]
    assert (
        len(results) == 800
        and recall(results, matrix, 10) > 0.95
        and shard.verified < 0.05 * 80 * 4000
    )


def test_handles_edge_case_vectors_and_ties(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [2.0]),
        (3, [2.0, 5.0]),
        (3, [2.0, 5.0]),
        (-4, [-1.0, 0.0]),
    ]
    vectors = make_vectors(
        spark, [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_embeddings, 10)]
    )
    results = neighbours.nearest_by_inner_product(
        vectors, vectors.filter("vec_id = 1 OR vec_id >= 10")
    )
    assert to_sorted_tuples(results) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, -4, -1.0),
    ]
    assert neighbours.nearest_by_inner_product(vectors.limit(0), vectors).isEmpty()
    assert neighbours.nearest_by_inner_product(vectors, vectors.limit(0)).isEmpty()
