"""Arrow and NumPy helpers for the work inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_BATCH_TEXT_BYTES = 2 * 1024**2

_ASCII_SEPARATORS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MAX_BATCH_TEXT_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with at most `max_bytes` of `text`. A longer text comes alone."""
    for batch in batches:
        for rows in slices_by_size(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[rows]


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that cover `sizes`, each adding up to at most `limit` or holding one item."""
    totals, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(totals, totals[start] + limit, side="right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of several lists starts when they are laid end to end, and where the last one stops."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray | int, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Lay ranges of integers end to end. Returns which range each integer comes from, and the integers."""
    owners = np.repeat(np.arange(len(sizes)), sizes)
    return (
        owners,
        np.arange(len(owners)) + (starts - sizes_to_offsets(sizes)[:-1])[owners],
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order. On integers this is several times faster than `np.unique`."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Cut values that lie end to end into lists of the given sizes."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def extract_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The lower-cased runs of letters and digits in texts that are not null, and which text each is from."""
    lowered = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
    )
    validity, offsets, content = lowered.buffers()
    spaced = pa.py_buffer(
        content.to_pybytes().translate(_ASCII_SEPARATORS_TO_SPACES) if content else b""
    )
    split = pc.ascii_split_whitespace(
        pa.Array.from_buffers(lowered.type, len(lowered), [validity, offsets, spaced])
    )
    words = split.flatten()
    real = pc.binary_length(words).to_numpy() > 0
    return words.filter(real), split.value_parent_indices().to_numpy()[real]


def lookup_indices(values: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """The position of each value in `vocabulary`, or -1."""
    return pc.index_in(values, vocabulary).fill_null(-1).to_numpy().astype(np.int64)
