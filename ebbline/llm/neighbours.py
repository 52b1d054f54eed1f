"""Approximate maximum inner product search using stable projections and kd-trees (SRS; Sun et al., 2014).

An extra coordinate maps all vectors onto a sphere, where maximizing inner product is equivalent to minimizing
distance. Under a few Gaussian projections, each squared distance is scaled by a chi-square variable. Candidates are
retrieved from a kd-tree with an expanding search radius in the projected space and scored exactly. A query stops
once any point closer than its k-th best result would have been found with the target probability.

A top-level tree is fitted to a sample and partitions all vectors into shards, each with its own kd-tree. A query
searches its primary shard first, then only the shards that its stopping condition does not prune.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    col,
    count,
    desc,
    lit,
    pmod,
    row_number,
    size,
    sqrt,
    xxhash64,
)

from ebbline.functions.batches import rebatch_by_rows, group_consecutive_rows
from ebbline.llm.arrays import expand_ranges
from ebbline.llm.kdtree import KdTree, squared_distance_to_box, squared_distances
from ebbline.sources.frames import create_small_df
from ebbline.sources.scratch import materialize

NEIGHBOURS = 20
PROJECTIONS = 12
CONFIDENCE = 0.98
SHARD_ROWS = 16_384
SAMPLE_ROWS = 32_768

_LEAF_ROWS = 128
_SAMPLES_PER_CELL = 16
_QUERY_BATCH_SIZE = 256
_RING_GROWTH = 2
_ROUNDING_TOLERANCE = 1e-9
_SEED = 2014

_RESULT_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE"


def nearest_by_inner_product(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = NEIGHBOURS,
    confidence: float = CONFIDENCE,
    num_projections: int = PROJECTIONS,
    shard_rows: int = SHARD_ROWS,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the approximate top `k` vectors per query: `query_id`, one-based `rank`, `vec_id` and exact `score`.

    Both inputs need `vec_id` and `embedding` columns. Each true neighbour is found with probability at least
    `confidence`. All vectors are indexed; only the top-level tree is fitted to a sample of at most `sample_rows`.

    Results exclude the query's own id, and ties are broken by ascending id. Rows are skipped if the id is null or
    the vector is null, zero, or contains a null or non-finite value. Shorter vectors are zero-padded. Results are
    deduplicated by id, keeping the highest score.
    """
    spark = vectors.sparkSession
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    num_rows, width, max_norm = vectors.agg(
        count("*"), F.max(size("embedding")), F.max("norm")
    ).first()
    if not num_rows:
        return _top_k_per_query(create_small_df(spark, [], _RESULT_SCHEMA), k)
    width = max(width, queries.agg(F.max(size("embedding"))).first()[0] or 0)
    directions = np.random.default_rng(_SEED).standard_normal(
        (width + 1, num_projections)
    )
    space = ProjectionSpace(
        directions, max_norm, chi_square_quantile(confidence, num_projections)
    )

    sample = vectors.mapInArrow(
        partial(_project_batches, space), "id BIGINT, point ARRAY<DOUBLE>"
    )
    sample = (
        sample.filter(pmod(xxhash64("id"), num_rows) < 2 * sample_rows)
        .orderBy(F.hash("id"))
        .limit(sample_rows)
    )
    points = np.array(
        [row.point for row in sample.collect()] or [[0.0] * num_projections]
    )
    top_tree = KdTree(
        points, max(len(points) * shard_rows // num_rows, _SAMPLES_PER_CELL)
    )

    def with_cells(df: DataFrame, as_queries: bool) -> DataFrame:
        schema = f"{df.schema.toDDL()}, point ARRAY<DOUBLE>, cell INT"
        return materialize(
            df.mapInArrow(partial(_assign_cells, space, top_tree, as_queries), schema)
        )

    vectors = with_cells(vectors, False)
    queries = with_cells(queries, True)
    cells = _compute_cell_stats(vectors, num_projections, shard_rows)
    # Duplicate vectors all map to the same cell, so oversized cells are split into shards by hashing the id.
    shard_counts = broadcast(
        create_small_df(spark, [cell[:2] for cell in cells], "cell INT, shards INT")
    )
    shard_id = pmod(F.hash("id"), col("shards")).alias("shard")
    index = vectors.join(shard_counts, "cell").select(
        "cell", shard_id, "id", "embedding"
    )
    search = partial(_search, index, space, k)

    primary_queries = queries.join(shard_counts, "cell", "left").select(
        "cell", shard_id, "id", "embedding"
    )
    primary_hits = materialize(
        search(primary_queries.withColumn("floor", lit(-math.inf)))
    )
    min_scores = (
        _top_k_per_query(primary_hits, k)
        .filter(col("rank") == k)
        .select("query_id", "score")
        .toDF("id", "floor")
    )
    bounded_queries = (
        primary_queries.join(min_scores, "id", "left")
        .fillna(-math.inf, "floor")
        .fillna(-1, "shard")
    )
    routed_queries = bounded_queries.mapInArrow(
        partial(_route_queries, space, cells), bounded_queries.schema.toNullable()
    )
    return _top_k_per_query(primary_hits.union(search(routed_queries)), k)


class ProjectionSpace(NamedTuple):
    """The projection matrix, maximum indexed vector norm, and chi-square quantile for the stopping condition."""

    directions: np.ndarray
    longest: float
    quantile: float

    def matrix(self, embeddings: pa.Array) -> np.ndarray:
        return _to_matrix(embeddings, len(self.directions) - 1)

    def project_vectors(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        extra_coordinate = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
        return np.column_stack([scaled, extra_coordinate]) @ self.directions

    def project_queries(self, queries: np.ndarray) -> np.ndarray:
        return (
            queries
            / np.linalg.norm(queries, axis=1, keepdims=True)
            @ self.directions[:-1]
        )

    def stopping_radii(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return the squared projected radii that contain a higher-scoring vector with the target probability."""
        squared_distance = 2 - 2 * scores / (
            np.linalg.norm(queries, axis=1) * self.longest
        )
        return self.quantile * (squared_distance + _ROUNDING_TOLERANCE)


class Shard:
    """A set of vectors indexed by a kd-tree over their projections. `verified` counts the candidates evaluated."""

    def __init__(self, space: ProjectionSpace, ids: np.ndarray, vectors: np.ndarray):
        self._space = space
        self._ids = ids
        self._vectors = vectors
        self._points = space.project_vectors(vectors)
        self._tree = KdTree(self._points, _LEAF_ROWS)
        self.verified = 0

    def search(
        self, ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query ids, vector ids and scores for up to `k` vectors per query that meet its minimum score."""
        points = self._space.project_queries(queries)
        min_scores = min_scores.copy()
        hits = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        active = np.arange(len(ids))
        inner_radii = np.full(len(ids), -np.inf)
        outer_radii = self._first_radii(points, k)
        while len(active):
            outer_radii = np.minimum(
                outer_radii, self._space.stopping_radii(queries, min_scores)
            )
            new_hits = []
            for leaf_rows, query_rows in self._tree.within(points, active, outer_radii):
                distances = squared_distances(
                    points[query_rows], self._points[leaf_rows]
                )
                in_range = (distances > inner_radii[query_rows, None]) & (
                    distances <= outer_radii[query_rows, None]
                )
                rows, *scored = self._verify(
                    queries[query_rows], min_scores[query_rows], leaf_rows, in_range
                )
                new_hits.append((query_rows[rows], *scored))
            query_indices, vec_ids, scores = map(np.concatenate, zip(hits, *new_hits))
            not_self = vec_ids != ids[query_indices]
            *hits, ranks = _top_k_per_group(
                query_indices[not_self], vec_ids[not_self], scores[not_self], k
            )
            min_scores[hits[0][ranks == k]] = hits[2][ranks == k]
            active = active[
                outer_radii[active]
                < self._space.stopping_radii(queries, min_scores)[active]
            ]
            inner_radii = outer_radii
            outer_radii = outer_radii * _RING_GROWTH
            active = active[inner_radii[active] < self._reach_of_all(points[active])]
        return ids[hits[0]], hits[1], hits[2]

    def _first_radii(self, points: np.ndarray, k: int) -> np.ndarray:
        """Return initial squared radii that cover `k` other points in each query's leaf."""
        radii = np.zeros(len(points))
        for leaf_rows, query_rows in self._tree.descend(points, np.arange(len(points))):
            distances = np.sort(
                squared_distances(points[query_rows], self._points[leaf_rows]), axis=1
            )
            radii[query_rows] = distances[:, min(k, len(leaf_rows) - 1)]
        return radii + 1e-6

    def _reach_of_all(self, points: np.ndarray) -> np.ndarray:
        return (
            np.square(
                np.maximum(points - self._tree.low, self._tree.high - points)
            ).sum(axis=1)
            + _ROUNDING_TOLERANCE
        )

    def _verify(
        self,
        queries: np.ndarray,
        min_scores: np.ndarray,
        leaf_rows: np.ndarray,
        in_range: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        self.verified += np.count_nonzero(in_range)
        vectors = self._vectors[leaf_rows]
        tolerance = (
            _ROUNDING_TOLERANCE * self._space.longest * np.linalg.norm(queries, axis=1)
        )
        rows, columns = np.nonzero(
            in_range & (queries @ vectors.T >= (min_scores - tolerance)[:, None])
        )
        # Matrix multiplication may round identical vectors differently, so rescore the candidates consistently.
        scores = (queries[rows] * vectors[columns]).sum(axis=1)
        meets_threshold = scores >= min_scores[rows]
        return (
            rows[meets_threshold],
            self._ids[leaf_rows[columns[meets_threshold]]],
            scores[meets_threshold],
        )


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute a chi-square quantile by bisection on the series expansion of the CDF."""
    if not 0 < probability < 1:
        raise ValueError("the confidence must lie between 0 and 1")

    def cdf(value: float) -> float:
        powers = (
            degrees_of_freedom / 2 + term
            for term in range(10 * degrees_of_freedom + 200)
        )
        return sum(
            math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
            for power in powers
        )

    low, high = 0.0, 5.0 * degrees_of_freedom + 100
    while high - low > _ROUNDING_TOLERANCE:
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < probability else (low, mid)
    return high


class _Cell(NamedTuple):
    """A leaf of the top-level tree, with the bounding box of its assigned vectors."""

    number: int
    shards: int
    low: list[float]
    high: list[float]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    squared_norm = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    with_norm = df.select(
        col("vec_id").cast("long").alias("id"),
        "embedding",
        sqrt(squared_norm).alias("norm"),
    )
    return with_norm.filter(
        col("id").isNotNull() & (col("norm") > 0) & (col("norm") < math.inf)
    )


def _compute_cell_stats(
    vectors: DataFrame, num_projections: int, shard_rows: int
) -> list[_Cell]:
    """Collect each cell's shard count and bounding box. The sample size, not the input size, bounds the cell count."""
    bounds = (
        array(*(agg_fn(col("point")[axis]) for axis in range(num_projections)))
        for agg_fn in (F.min, F.max)
    )
    return [
        _Cell(*row)
        for row in vectors.groupBy("cell")
        .agg(ceil(count("*") / shard_rows), *bounds)
        .collect()
    ]


def _search(
    index: DataFrame, space: ProjectionSpace, k: int, visits: DataFrame
) -> DataFrame:
    """Search each shard. Vectors sort before queries, so a task loads one shard at a time and streams its queries."""
    combined = index.unionByName(visits, allowMissingColumns=True).withColumn(
        "asks", col("floor").isNotNull()
    )
    sorted_df = combined.repartition("cell", "shard").sortWithinPartitions(
        "cell", "shard", "asks", "id"
    )
    return sorted_df.mapInArrow(partial(_search_shards, space, k), _RESULT_SCHEMA)


def _top_k_per_query(hits: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    deduplicated = hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = deduplicated.select(
        "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(col("rank") <= k)


def _project_batches(
    space: ProjectionSpace, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points = space.project_vectors(space.matrix(batch["embedding"]))
        yield pa.record_batch(
            {"id": batch["id"], "point": _matrix_to_list_array(points)}
        )


def _assign_cells(
    space: ProjectionSpace,
    top: KdTree,
    as_queries: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    project = space.project_queries if as_queries else space.project_vectors
    for batch in batches:
        points = project(space.matrix(batch["embedding"]))
        yield batch.append_column("point", _matrix_to_list_array(points)).append_column(
            "cell", top.leaf_numbers(points)
        )


def _route_queries(
    space: ProjectionSpace, cells: list[_Cell], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replicate each query to every non-primary shard whose bounding box is within its stopping radius."""
    for batch in batches:
        queries = space.matrix(batch["embedding"])
        points = space.project_queries(queries)
        radii = space.stopping_radii(queries, batch["floor"].to_numpy())
        for cell in cells:
            in_range = (
                squared_distance_to_box(points, np.array(cell.low), np.array(cell.high))
                <= radii
            )
            for shard_id in range(cell.shards if in_range.any() else 0):
                is_primary = (batch["cell"].to_numpy() == cell.number) & (
                    batch["shard"].to_numpy() == shard_id
                )
                routed = batch.filter(in_range & ~is_primary)
                for name, value in (("cell", cell.number), ("shard", shard_id)):
                    field_index = routed.schema.get_field_index(name)
                    routed = routed.set_column(
                        field_index, name, np.full(len(routed), value, np.int32)
                    )
                yield routed


def _search_shards(
    space: ProjectionSpace, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard_cache = {}
    for (cell_id, shard_id, is_query), group in group_consecutive_rows(
        batches, "cell", "shard", "asks"
    ):
        if not is_query:
            batch = pa.concat_batches(list(group))
            shard_cache = {
                (cell_id, shard_id): Shard(
                    space, batch["id"].to_numpy(), space.matrix(batch["embedding"])
                )
            }
        elif shard := shard_cache.get((cell_id, shard_id)):
            for batch in rebatch_by_rows(group, _QUERY_BATCH_SIZE):
                queries = space.matrix(batch["embedding"])
                hits = shard.search(
                    batch["id"].to_numpy(), queries, batch["floor"].to_numpy(), k
                )
                yield pa.record_batch(list(hits), ["query_id", "vec_id", "score"])


def _top_k_per_group(
    groups: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the groups, ids, scores and ranks of the top `k` distinct ids in each group."""
    order = np.lexsort((-scores, ids, groups))
    order = order[
        (np.diff(groups[order], prepend=-1) != 0)
        | (np.diff(ids[order], prepend=0) != 0)
    ]
    order = order[np.lexsort((-scores[order], groups[order]))]
    ranks = np.arange(1, len(order) + 1) - np.searchsorted(groups[order], groups[order])
    order = order[ranks <= k]
    return groups[order], ids[order], scores[order], ranks[ranks <= k]


def _to_matrix(embeddings: pa.Array, width: int) -> np.ndarray:
    matrix = np.zeros((len(embeddings), width))
    matrix[expand_ranges(0, embeddings.value_lengths().to_numpy())] = (
        embeddings.flatten().to_numpy()
    )
    return matrix


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1]).cast(
        pa.list_(pa.float64())
    )
