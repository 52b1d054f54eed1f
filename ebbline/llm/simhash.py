"""Near-duplicate detection with SimHash, using anchor-point covering (Afrati et al., 2012) to find pairs.

The anchors are the codewords of a covering code, so each bit string has a home anchor within the code's radius. Each
string is indexed at its home anchor and probes every anchor within that radius plus a threshold, which finds all
indexed strings within the threshold.

A code over all 64 bits would replicate each fingerprint thousands of times, so each half is covered separately by
the perfect Hamming code of length 31 and radius 1, with 2**26 anchors. Fingerprints within 4 bits differ by at most
2 in the first half or at most 1 in the second, so the search is exact with a replication factor of about 87.
"""

import math
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from ebbline.llm.arrays import to_list_array, slices_by_size, expand_ranges
from ebbline.llm.columns import document_key, column_type, exclude_documents
from ebbline.operators.graph import connected_components, min_component_labels
from ebbline.operators.joins import (
    broadcast_if_small,
    salted_join,
    add_group_aggregates,
)
from ebbline.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# Approximate limit on the index rows one task compares, against up to 64 times as many probe rows.
INDEX_ROWS_PER_TILE = 4096

_SEED = 42
_PROBES_PER_INDEX_ROW = 64
_PAIRS_PER_BATCH = 1_000_000
_CODE_BITS = 31
_COVERING_RADIUS = 1

# Matches up to 256 KiB of text, extended to the end of the last word.
_STRETCH = re.compile(rb".{1,262144}\S*", re.DOTALL)

# The parity checks of the Hamming code: check k covers the bits whose 1-based position has bit k set.
_PARITY_CHECKS = tuple(
    sum(1 << bit for bit in range(_CODE_BITS) if (bit + 1) >> k & 1) for k in range(5)
)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    index_rows_per_tile: int = INDEX_ROWS_PER_TILE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are linked if their Hamming distance is at most `max_distance`. Texts without words, including
    nulls, have fingerprint 0 and so share a component. Duplicate rows are preserved. Rows with a null id are linked
    as usual but never supply the `component_id`, which is null if every id in the component is null.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), count("*").alias("copies")
        )
    )
    components = connected_components(
        link_fingerprints(distinct_fingerprints, max_distance, index_rows_per_tile)
    )
    linked = materialize(
        distinct_fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
    )
    component_ids = add_group_aggregates(
        linked, "component", F.min("first").alias("component_id")
    )
    lookup = distinct_fingerprints.join(
        component_ids.select("fingerprint", "component_id"), "fingerprint", "left"
    ).select(
        "fingerprint", "copies", coalesce("component_id", "first").alias("component_id")
    )
    labelled = salted_join(
        fingerprints, materialize(lookup), "fingerprint", size="copies"
    )
    return labelled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the smallest id with nulls last."""
    sort_key = struct(
        docs["doc_id"].isNull().alias("nameless"), document_key(docs).alias("identity")
    )
    groups = find_near_duplicate_groups(
        docs.select(sort_key.alias("doc_id"), "text"), shingle_words, max_distance
    )
    is_canonical = (col("doc_id") == col("component_id")).alias("leads")
    duplicate_keys = materialize(
        groups.groupBy("doc_id.identity", is_canonical)
        .count()
        .filter(~col("leads") | (col("count") > 1))
    )
    unique_docs = exclude_documents(docs, duplicate_keys.select("identity"))
    repeated_canonical_keys = duplicate_keys.filter("leads").select("identity")
    if repeated_canonical_keys.isEmpty():
        return unique_docs
    exact_duplicates = docs.join(
        broadcast_if_small(repeated_canonical_keys),
        document_key(docs) == repeated_canonical_keys["identity"],
        "left_semi",
    )
    return unique_docs.unionByName(exact_duplicates.dropDuplicates(["doc_id", "text"]))


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's `doc_id` and 64-bit `fingerprint`; see `simhash`."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                simhash(text.as_py() or b"", shingle_words) for text in batch["text"]
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": pa.array(fingerprints, pa.int64()),
                }
            )

    encoded = docs.select("doc_id", col("text").cast("binary"))
    return encoded.mapInArrow(
        hash_batches, f"doc_id {column_type(docs, 'doc_id')}, fingerprint BIGINT"
    )


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes, counting duplicates.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than one shingle is treated as
    a single shingle.
    """
    bit_counts = np.zeros(64, np.uint32)
    num_shingles = 0
    for shingles in _shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(bit_counts > num_shingles // 2).tobytes(), "little", signed=True
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    index_rows_per_tile: int = INDEX_ROWS_PER_TILE,
) -> DataFrame:
    """Return edges (`left`, `right`) with the same connected components as the full set of near-duplicate pairs.

    `fingerprints` must be distinct and materialized. Anchors are hashed into buckets, and each batch's records for a
    bucket are packed into one row for the shuffle. A bucket skewed by a large near-duplicate group is split into
    tiles, each pairing one index shard with one probe shard. A tile emits a spanning forest instead of all its pairs.
    """
    # Each fingerprint is indexed once per half, so a typical bucket fills half a tile.
    buckets = max(math.ceil(4 * fingerprints.count() / index_rows_per_tile), 1)
    bucket_rows = fingerprints.select("fingerprint").mapInArrow(
        partial(_route_to_anchors, max_distance, buckets),
        "bucket BIGINT, at_home BOOLEAN, anchors ARRAY<INT>, prints ARRAY<BIGINT>",
    )
    is_index_row = col("at_home")

    def count_shards(side_filter: Column, rows_per_tile: int) -> Column:
        return ceil(F.sum(when(side_filter, size("prints"))) / rows_per_tile)

    def assign_shards(side_filter: Column, count_column: str) -> Column:
        """Hash each row to one shard of its own side, and replicate it to every shard of the other side."""
        num_shards = coalesce(count_column, lit(1))
        hashed_shard = array(pmod(xxhash64("prints"), num_shards))
        return explode(
            when(side_filter & (num_shards > 1), hashed_shard).otherwise(
                sequence(lit(0), num_shards - 1)
            )
        )

    skewed_buckets = materialize(
        bucket_rows.groupBy("bucket")
        .agg(
            count_shards(is_index_row, index_rows_per_tile).alias("home_shares"),
            count_shards(
                ~is_index_row, index_rows_per_tile * _PROBES_PER_INDEX_ROW
            ).alias("visitor_shares"),
        )
        .filter(greatest("home_shares", "visitor_shares") > 1)
    )
    return (
        bucket_rows.join(broadcast_if_small(skewed_buckets), "bucket", "left")
        .withColumn("home_share", assign_shards(is_index_row, "home_shares"))
        .withColumn("visitor_share", assign_shards(~is_index_row, "visitor_shares"))
        .groupBy("bucket", "home_share", "visitor_share")
        .applyInArrow(
            lambda tile: _compare_at_anchors(tile, max_distance),
            "left BIGINT, right BIGINT",
        )
    )


def find_anchors_within(
    words: np.ndarray, distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find all codewords within `distance` bits of each 31-bit word, returning (word indices, codewords)."""
    bits = [1 << position for position in range(_CODE_BITS)]
    flip_masks = np.array(
        [
            sum(subset)
            for weight in range(distance + 1)
            for subset in combinations(bits, weight)
        ]
    )
    # XORing a word with a mask gives a codeword if and only if both have the same syndrome.
    flip_masks = flip_masks[np.argsort(_syndromes(flip_masks), kind="stable")]
    word_indices, mask_indices = expand_ranges(
        *_find_sorted_matches(_syndromes(flip_masks), _syndromes(words))
    )
    return word_indices, words[word_indices] ^ flip_masks[mask_indices]


def _shingles(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    """Yield a text's shingles one chunk at a time, to avoid holding every word of a long text in memory."""
    words, too_short = [], True
    for chunk in _STRETCH.finditer(text):
        words = (
            words[max(len(words) - shingle_words + 1, 0) :] + chunk[0].lower().split()
        )
        if len(words) >= shingle_words:
            too_short = False
            yield map(
                b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
            )
    if words and too_short:
        yield [b" ".join(words)]


def _syndromes(words: np.ndarray) -> np.ndarray:
    return sum(
        (np.bitwise_count(words & check) & 1) << k
        for k, check in enumerate(_PARITY_CHECKS)
    )


def _find_sorted_matches(
    ascending: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index and the match count of each target in a sorted array."""
    starts = np.searchsorted(ascending, targets)
    return starts, np.searchsorted(ascending, targets, side="right") - starts


def _route_to_anchors(
    max_distance: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        for half, threshold in enumerate(
            (max_distance // 2, max(max_distance - 1, 0) // 2)
        ):
            words = (fingerprints >> (32 * half)) & (2**_CODE_BITS - 1)
            _, home_anchors = find_anchors_within(words, _COVERING_RADIUS)
            word_indices, anchors = find_anchors_within(
                words, _COVERING_RADIUS + threshold
            )
            # A pair only needs comparing at the greater of its two home anchors, which halves replication.
            should_probe = anchors >= home_anchors[word_indices]
            for is_index_row, targets, routed in (
                (True, home_anchors, fingerprints),
                (
                    False,
                    anchors[should_probe],
                    fingerprints[word_indices[should_probe]],
                ),
            ):
                yield _build_bucket_batch(
                    targets | (half << _CODE_BITS), routed, is_index_row, buckets
                )


def _build_bucket_batch(
    anchors: np.ndarray, prints: np.ndarray, at_home: bool, buckets: int
) -> pa.RecordBatch:
    golden_ratio = np.uint64(0x9E3779B97F4A7C15)
    bucket_ids = ((anchors.astype(np.uint64) * golden_ratio) >> 32).astype(
        np.int64
    ) % buckets
    order = np.argsort(bucket_ids, kind="stable")
    unique_buckets, sizes = np.unique(bucket_ids[order], return_counts=True)
    return pa.record_batch(
        {
            "bucket": unique_buckets,
            "at_home": np.full(len(unique_buckets), at_home),
            "anchors": to_list_array(anchors[order].astype(np.int32), sizes),
            "prints": to_list_array(prints[order], sizes),
        }
    )


def _compare_at_anchors(tile: pa.Table, max_distance: int) -> pa.Table:
    def sort_by_anchor(bucket_rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        anchors, fingerprints = (
            bucket_rows[name].combine_chunks().flatten().to_numpy()
            for name in ("anchors", "prints")
        )
        order = np.argsort(anchors)
        return anchors[order], fingerprints[order]

    is_index_row = tile["at_home"].to_numpy()
    index_anchors, index_fingerprints = sort_by_anchor(tile.filter(is_index_row))
    probe_anchors, probe_fingerprints = sort_by_anchor(tile.filter(~is_index_row))
    match_starts, match_counts = _find_sorted_matches(index_anchors, probe_anchors)
    forest = np.empty((2, 0), np.int64)
    for batch_slice in slices_by_size(match_counts, _PAIRS_PER_BATCH):
        probe_rows, index_rows = expand_ranges(
            match_starts[batch_slice], match_counts[batch_slice]
        )
        left = probe_fingerprints[batch_slice][probe_rows]
        right = index_fingerprints[index_rows]
        is_match = (
            np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        ) & (left != right)
        forest = _spanning_forest(
            np.hstack([forest, [left[is_match], right[is_match]]])
        )
    return pa.table({"left": forest[0], "right": forest[1]})


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    nodes, node_indices = np.unique(edges.ravel(), return_inverse=True)
    roots = nodes[min_component_labels(*np.split(node_indices, 2), len(nodes))]
    return np.stack([nodes, roots])[:, nodes != roots]
