"""Sequence packing that fills training sequences while balancing their compute cost.

When attention is masked at document boundaries, a sequence with one long document costs more than one with many
short documents, and the most expensive sequence determines the training step time. Chunks are therefore assigned
longest first, each to the lowest-cost sequence with enough remaining capacity.
"""

import math
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    monotonically_increasing_id,
    nvl2,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from ebbline.llm.arrays import to_list_array
from ebbline.operators.joins import broadcast_if_small
from ebbline.sources.scratch import materialize

SEQUENCE_TOKENS = 2048

# Chunks are hash-partitioned into pools of roughly this size, and each pool is packed by one task.
PIECES_PER_POOL = 8192

_POOL_BITS = 32


class Cost(NamedTuple):
    """The compute cost of one transformer layer on a document, per token and per token pair."""

    linear: float
    quadratic: float

    @classmethod
    def of_width(cls, hidden_size: int) -> "Cost":
        """Estimate FLOPs as 24 h^2 per token for projections and feed-forward, plus 4 h per pair for attention."""
        return cls(24 * hidden_size**2, 4 * hidden_size)

    def of(self, num_tokens):
        """Return the cost of a chunk. `num_tokens` may be a scalar, an array or a Column."""
        return self.linear * num_tokens + self.quadratic * num_tokens * num_tokens


DEFAULT_COST = Cost.of_width(1024)


def pack(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    cost: Cost = DEFAULT_COST,
    pieces_per_pool: int = PIECES_PER_POOL,
) -> DataFrame:
    """Assign a `sequence_id` and contiguous `offset` to chunks with `doc_id`, `start` and `length` columns.

    Existing `sequence_id` and `offset` columns are replaced; all others pass through. Every row is assigned exactly
    once, including duplicates and null ids. Length ties are broken by id and start, so reruns produce the same
    sequences. A length that is null or outside 1 to `capacity` is an error. Sequence ids are unique but may have gaps.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"))

    def pack_pool(key: tuple, table: pa.Table) -> pa.Table:
        pool = pa.Table.from_struct_array(table["piece"])
        pool = pool.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
        )
        sequence_ids, offsets = assign(
            pool["length"].fill_null(0).to_pylist(), capacity, cost
        )
        base_id = key[0].as_py() << _POOL_BITS
        return pool.append_column(
            "sequence_id", [sequence_ids + base_id]
        ).append_column("offset", [offsets])

    schema = (
        StructType(list(chunks.schema)).add("sequence_id", "long").add("offset", "long")
    )
    return (
        _assign_pools(chunks, pieces_per_pool)
        .groupBy("pool")
        .applyInArrow(pack_pool, schema)
    )


def assign(
    lengths: list[int], capacity: int, cost: Cost
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence id and offset of each chunk, given `lengths` in descending order.

    Each round opens only as many sequences as the pending tokens would fill. Chunks that do not fit are deferred
    to the next round, so shorter chunks can still fill the remaining space.
    """
    if lengths and not 1 <= min(lengths) <= max(lengths) <= capacity:
        raise ValueError(f"a piece must have from 1 to {capacity} tokens")
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    pending, next_id = range(len(lengths)), 0
    while pending:
        num_sequences = max(sum(lengths[i] for i in pending) // capacity, 1)
        # Sequences with room for the current length are keyed by cost; the rest are keyed by token count.
        cost_heap = [
            (0, sequence_id, 0)
            for sequence_id in range(next_id, next_id + num_sequences)
        ]
        size_heap = []
        deferred = []
        for i in pending:
            length = lengths[i]
            while size_heap and size_heap[0][0] + length <= capacity:
                used_tokens, sequence_id, total_cost = heappop(size_heap)
                heappush(cost_heap, (total_cost, sequence_id, used_tokens))
            if cost_heap:
                total_cost, sequence_id, used_tokens = heappop(cost_heap)
                sequence_ids[i], offsets[i] = sequence_id, used_tokens
                heappush(
                    size_heap,
                    (used_tokens + length, sequence_id, total_cost + cost.of(length)),
                )
            else:
                deferred.append(i)
        pending, next_id = deferred, next_id + num_sequences
    return sequence_ids, offsets


def assemble_sequences(
    packed: DataFrame,
    pad_id: int,
    capacity: int = SEQUENCE_TOKENS,
    cost: Cost = DEFAULT_COST,
) -> DataFrame:
    """Combine packed chunks and their token `ids` into one row per sequence: `input_ids`, `lengths` and `cost`.

    A sequence is padded to `capacity`, unless its length is a power of two.
    """

    @arrow_udf("array<int>")
    def concat_and_pad(chunk_lists: pa.Array) -> pa.Array:
        rows = [
            np.frombuffer(b"".join(chunks), "<i4") for chunks in chunk_lists.to_pylist()
        ]
        sizes = np.array(
            [len(row) if len(row).bit_count() == 1 else capacity for row in rows]
        )
        padded = [
            np.pad(row, (0, size - len(row)), constant_values=pad_id)
            for row, size in zip(rows, sizes)
        ]
        return to_list_array(np.concatenate(padded), sizes)

    def collect_by_offset(col_name: str) -> Column:
        return sort_array(collect_list(struct("offset", col_name)))[col_name]

    return packed.groupBy("sequence_id").agg(
        concat_and_pad(collect_by_offset("ids")).alias("input_ids"),
        collect_by_offset("length").alias("lengths"),
        F.sum(cost.of(col("length"))).alias("cost"),
    )


def _assign_pools(chunks: DataFrame, pieces_per_pool: int) -> DataFrame:
    """Assign each materialized `piece` a `pool`. Pools skewed by duplicate ids are redistributed across all pools."""
    num_pools = max(math.ceil(chunks.count() / pieces_per_pool), 1)
    pooled = chunks.select(
        pmod(xxhash64("doc_id", "start"), num_pools).alias("pool"),
        struct("*").alias("piece"),
    )
    skewed_pools = materialize(
        pooled.groupBy("pool").count().filter(col("count") > 2 * pieces_per_pool)
    )
    with_fallback = pooled.withColumn(
        "anywhere", pmod(xxhash64(monotonically_increasing_id()), num_pools)
    )
    pool = nvl2("count", "anywhere", "pool").alias("pool")
    return with_fallback.join(broadcast_if_small(skewed_pools), "pool", "left").select(
        pool, "piece"
    )
