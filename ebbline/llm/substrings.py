"""Substring deduplication using content-defined chunking with a gear rolling hash.

A text is split where the hash of the last 16 bytes is a local minimum (Bjørner, Blass and Gurevich, 2010). A cut
point depends only on the surrounding bytes, so an insertion affects only the nearest one, and a passage produces
the same chunks wherever it occurs. Chunks are then deduplicated by digest across the whole corpus.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    get,
    length,
    lit,
    rank,
    size,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
    zip_with,
)

from ebbline.llm.arrays import sizes_to_offsets, slices_by_size, expand_ranges
from ebbline.llm.columns import document_key, bind_once, column_type
from ebbline.operators.joins import sparse_join
from ebbline.sources.scratch import materialize

# Local minima are more than this many bytes apart, and about twice as many on average.
RADIUS = 20

# Shorter duplicates are kept, since they are common phrases rather than copied text.
MIN_REPEAT_BYTES = 100

_WINDOW = 16
_BYTES_PER_BATCH = 128 * 1024

# A fixed pseudorandom 32-bit integer for each byte value.
_GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) for byte in range(256)], np.uint32
)


def remove_repeats(
    docs: DataFrame, radius: int = RADIUS, min_repeat_bytes: int = MIN_REPEAT_BYTES
) -> DataFrame:
    """Remove passages that occur earlier in the corpus, returning each row's `doc_id`, `text` and `removed` spans.

    A chunk is a duplicate if one with the same length and 64-bit digest precedes it in any document, ordered by id
    and then offset. Runs of duplicates of at least `min_repeat_bytes` are removed, and the first occurrence is
    always kept. `removed` lists the `start` and `end` of each run as UTF-8 byte offsets into the original text.

    Null and empty texts are unchanged. Rows with the same id and text count as one document and get the same
    result. Null ids sort first, and different texts with the same id are ordered by a hash.
    """
    texts = docs.select(
        document_key(docs).alias("document"), col("text").cast("binary")
    )
    chunks = texts.filter(col("text").isNotNull()).mapInArrow(
        partial(_chunk_batches, radius),
        f"document {column_type(texts, 'document')}, start INT, length INT, digest BIGINT, repeat BOOLEAN",
    )
    # Salt duplicates already flagged within their batch to avoid skew. A hot digest keeps just one row per batch.
    partition_key = when(col("repeat"), xxhash64("document", "start")).otherwise(
        col("digest")
    )
    occurrence_rank = rank().over(
        Window.partitionBy("digest", "length").orderBy("document", "start")
    )
    span = struct("start", (col("start") + col("length")).alias("end"))
    removals = materialize(
        chunks.withColumn("digest", partition_key)
        .withColumn("repeat", col("repeat") | (occurrence_rank > 1))
        .filter("repeat")
        .groupBy("document")
        .agg(sort_array(collect_set(span)).alias("chunks"))
        .select(
            "document",
            _merge_adjacent_chunks(col("chunks"), min_repeat_bytes).alias("removed"),
        )
        .filter(size("removed") > 0)
    )
    removed = coalesce("removed", array())
    return sparse_join(texts, removals, ["document"], "left").select(
        "document.doc_id",
        _remove_spans(col("text"), removed).alias("text"),
        removed.alias("removed"),
        aggregate(
            removed, lit(0), lambda acc, run: acc + run["end"] - run["start"]
        ).alias("removed_bytes"),
    )


def chunk_texts(texts: Sequence[bytes], radius: int = RADIUS) -> np.ndarray:
    """Split texts into chunks, returning an array with four rows: text index, start, length and digest.

    Cuts are allowed only after whitespace or before a character of three or more bytes, so they never split a
    character, or a word in a space-delimited script.
    """
    # Padding keeps each text's cut points independent of the neighbouring texts.
    padding = bytes(radius + _WINDOW)
    joined = padding.join([b"", *texts, b""])
    sizes = np.array([len(text) for text in texts], np.int64)
    text_starts = sizes_to_offsets(sizes + len(padding))[:-1] + len(padding)

    data = np.frombuffer(joined, np.uint8)
    can_cut = (data == ord(" ")) | (data == ord("\n")) | (np.roll(data, -1) >= 0xE0)
    cuts = (
        _local_minima(
            np.where(can_cut, gear_hashes(data), np.uint32(2**32 - 1)), radius
        )
        + 1
    )
    bounds = np.sort(np.concatenate([cuts, text_starts, text_starts + sizes]))
    bounds = np.sort(
        np.concatenate(
            [bounds, _forced_cuts(bounds, np.flatnonzero(can_cut) + 1, 3 * radius)]
        )
    )
    starts, ends = bounds[:-1], bounds[1:]
    text_indices = np.searchsorted(text_starts, starts, side="right") - 1
    is_valid = (starts < ends) & (ends <= (text_starts + sizes)[text_indices])
    text_indices, starts, ends = (
        text_indices[is_valid],
        starts[is_valid],
        ends[is_valid],
    )
    digests = b"".join(
        [
            xxhash.xxh3_64_digest(joined[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
    )
    return np.stack(
        [
            text_indices,
            starts - text_starts[text_indices],
            ends - starts,
            np.frombuffer(digests, ">i8"),
        ]
    )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the 32-bit rolling hash `hash = (hash << 2) + gear[byte]` after each byte by doubling the window."""
    hashes, width = _GEAR_TABLE.take(data), 1
    while width < _WINDOW:
        hashes[width:] += hashes[:-width] << (2 * width)
        width *= 2
    return hashes


def _local_minima(values: np.ndarray, radius: int) -> np.ndarray:
    """Return the indices of values less than the previous `radius` values and no greater than the next `radius`."""
    window_min, width = values, 1
    while width < radius:
        step = min(width, radius - width)
        window_min = np.minimum(window_min[:-step], window_min[step:])
        width = width + step
    interior = values[radius:-radius]
    return (
        np.flatnonzero(
            (interior < window_min[: -radius - 1])
            & (interior <= window_min[radius + 1 :])
        )
        + radius
    )


def _forced_cuts(bounds: np.ndarray, candidates: np.ndarray, stride: int) -> np.ndarray:
    """Return extra cut points about every `stride` bytes for chunks at least two strides long.

    This handles text with no local minimum, such as a single word repeated many times.
    """
    chunk_indices, steps = expand_ranges(
        1, np.maximum(np.diff(bounds) // stride - 1, 0)
    )
    next_cuts = np.append(candidates, bounds[-1])[
        np.searchsorted(candidates, bounds[chunk_indices] + steps * stride)
    ]
    return np.minimum(next_cuts, bounds[chunk_indices + 1])


def _chunk_batches(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        documents, row_indices = _sorted_distinct_documents(batch["document"])
        texts = [batch["text"][row].as_py() for row in row_indices]
        batch_slices = slices_by_size(
            np.array([len(text) for text in texts]), _BYTES_PER_BATCH
        )
        doc_indices, starts, lengths, digests = np.hstack(
            [
                chunk_texts(texts[batch_slice], radius)
                + [[batch_slice.start], [0], [0], [0]]
                for batch_slice in batch_slices
            ]
        )
        # Dictionary codes are assigned in order of first appearance, so only new chunks raise the running maximum.
        codes = pa.array(digests + lengths).dictionary_encode().indices.to_numpy()
        yield pa.record_batch(
            {
                "document": documents.take(doc_indices),
                "start": starts.astype(np.int32),
                "length": lengths.astype(np.int32),
                "digest": digests,
                "repeat": np.diff(np.maximum.accumulate(codes), prepend=-1) == 0,
            }
        )


def _sorted_distinct_documents(
    documents: pa.StructArray,
) -> tuple[pa.StructArray, list[int]]:
    """Return the distinct document keys in Spark's sort order, and one row index for each."""
    row_by_key = {
        (key["doc_id"] is not None, *key.values()): row
        for row, key in enumerate(documents.to_pylist())
    }
    row_indices = [row_by_key[key] for key in sorted(row_by_key)]
    return documents.take(row_indices), row_indices


def _merge_adjacent_chunks(chunks: Column, min_bytes: int) -> Column:
    """Merge adjacent sorted chunks into runs, keeping those of at least `min_bytes`."""
    first_chunks = F.filter(
        chunks, lambda chunk, i: ~chunk["start"].eqNullSafe(get(chunks, i - 1)["end"])
    )
    last_chunks = F.filter(
        chunks, lambda chunk, i: ~chunk["end"].eqNullSafe(get(chunks, i + 1)["start"])
    )
    runs = zip_with(
        first_chunks,
        last_chunks,
        lambda first, last: first.withField("end", last["end"]),
    )
    return F.filter(runs, lambda run: run["end"] - run["start"] >= min_bytes)


def _remove_spans(text_bytes: Column, spans: Column) -> Column:
    def concat_remaining(text: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], length(text))
        parts = zip_with(
            starts,
            ends,
            lambda start, end: substr(text, start + 1, end - start).cast("string"),
        )
        return array_join(parts, "")

    return when(size(spans) > 0, bind_once(text_bytes, concat_remaining)).otherwise(
        text_bytes.cast("string")
    )
