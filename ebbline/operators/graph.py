"""Connected components for graphs with long chains and high-degree nodes."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from ebbline.functions.batches import rebatch_by_rows
from ebbline.operators.joins import salted_join
from ebbline.session import register_pickle_by_value
from ebbline.sources.scratch import materialize

register_pickle_by_value(__name__)

EDGES_PER_BLOCK = 100_000


def connected_components(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return each `node` in the (`left`, `right`) edge list with its `component`, identified by a member node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the lowest-hash node
    reachable within a block of edges, and the result is contracted again with a new hash seed until one block
    remains. The graph shrinks by a constant fraction per iteration, so even long chains converge quickly. Joins
    are salted by each node's row count, which spreads high-degree nodes and giant components across many tasks.
    """
    edges = materialize(edges.select("left", "right"))
    mappings = []
    while True:
        num_blocks = max(math.ceil(edges.count() / edges_per_block), 1)
        mappings.append(
            materialize(
                choose_representatives(
                    edges.coalesce(num_blocks), len(mappings), edges_per_block
                )
            )
        )
        if num_blocks == 1:
            break
        contracted_edges = contract_edges(edges, mappings[-1]).filter(
            col("left") != col("right")
        )
        edges = materialize(contracted_edges.distinct())

    representatives = mappings.pop()
    while mappings:
        representatives = materialize(
            compose_representatives(mappings.pop(), representatives)
        )
    return representatives.select("node", col("leader").alias("component"))


def choose_representatives(
    edges: DataFrame, seed: int, edges_per_block: int
) -> DataFrame:
    """Return each node's `degree` and representative (`leader`): the lowest-hash node reachable in any one block."""
    node_type = edges.schema["left"].dataType.simpleString()
    hashed_edges = edges.withColumns(
        {f"{side}_hash": xxhash64(lit(seed), side) for side in ("left", "right")}
    )
    candidates = hashed_edges.mapInArrow(
        partial(_find_block_representatives, edges_per_block),
        f"node {node_type}, degree BIGINT, hash BIGINT, leader {node_type}",
    )
    representative = F.min(struct("hash", "leader"))["leader"]
    return candidates.groupBy("node").agg(
        representative.alias("leader"), F.sum("degree").alias("degree")
    )


def contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace each edge's endpoints with their representatives, placing the smaller one in `left`."""
    for side in ("left", "right"):
        lookup = representatives.select(
            col("node").alias(side), col("leader").alias(f"{side}_leader"), "degree"
        )
        edges = salted_join(edges, lookup, side, size="degree").drop("degree")
    endpoint_cols = "left_leader", "right_leader"
    return edges.select(
        least(*endpoint_cols).alias("left"), greatest(*endpoint_cols).alias("right")
    )


def compose_representatives(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Compose two `node` -> `leader` mappings, keeping the `earlier` representative if `later` does not remap it."""
    member_counts = earlier.groupBy("leader").agg(count("*").alias("followers"))
    lookup = materialize(
        member_counts.join(
            later.select(col("node").alias("leader"), col("leader").alias("to")),
            "leader",
        )
    )
    remapped = salted_join(
        earlier.select("node", "leader"), lookup, "leader", size="followers", how="left"
    )
    return remapped.select("node", coalesce("to", "leader").alias("leader"))


def min_component_labels(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each zero-indexed node with the smallest node index in its connected component."""
    labels = np.arange(num_nodes)
    while not np.array_equal(labels[left], labels[right]):
        np.minimum.at(
            labels,
            np.maximum(labels[left], labels[right]),
            np.minimum(labels[left], labels[right]),
        )
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
    return labels


def _find_block_representatives(
    edges_per_block: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for edges in rebatch_by_rows(batches, edges_per_block):
        endpoints = pa.concat_arrays(
            [edges["left"], edges["right"]]
        ).dictionary_encode()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[endpoints.indices.to_numpy()] = np.concatenate(
            [edges["left_hash"], edges["right_hash"]]
        )
        hash_order = np.argsort(hashes)
        endpoint_ranks = np.argsort(hash_order)[endpoints.indices.to_numpy()]
        representatives = hash_order[
            min_component_labels(*np.split(endpoint_ranks, 2), len(hashes))
        ]
        yield pa.record_batch(
            {
                "node": endpoints.dictionary.take(hash_order),
                "degree": np.bincount(endpoint_ranks),
                "hash": hashes[representatives],
                "leader": endpoints.dictionary.take(representatives),
            }
        )
