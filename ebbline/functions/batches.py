"""Helpers for rebatching and grouping Arrow record batches within a task."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa

from ebbline.session import register_pickle_by_value

register_pickle_by_value(__name__)


def rebatch_by_rows(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of exactly `batch_size` rows. The last batch may be smaller."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        while buffered_rows + len(batch) >= batch_size:
            yield pa.concat_batches(
                [*buffer, batch.slice(0, batch_size - buffered_rows)]
            )
            buffer, buffered_rows, batch = (
                [],
                0,
                batch.slice(batch_size - buffered_rows),
            )
        buffer.append(batch)
        buffered_rows += len(batch)
    if buffered_rows:
        yield pa.concat_batches(buffer)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate whole batches until they reach `target_bytes`. Never yields an empty batch."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def group_consecutive_rows(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by `keys`, yielding each group's key values and a lazy iterator of its batches."""

    def iter_keyed_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            for start, stop in pairwise(
                [*np.flatnonzero(group_start_mask(batch, keys)), len(batch)]
            ):
                yield tuple(batch[key][start].as_py() for key in keys), batch.slice(
                    start, stop - start
                )

    for key_values, group in groupby(iter_keyed_slices(), itemgetter(0)):
        yield key_values, map(itemgetter(1), group)


def group_start_mask(batch: pa.RecordBatch, keys: Iterable[str]) -> np.ndarray:
    """Flag the first row and each row whose `keys` differ from the previous row's. The comparison is null-safe."""
    is_start = np.arange(len(batch)) == 0
    for key in keys:
        codes = batch[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
        is_start[1:] |= codes[1:] != codes[:-1]
    return is_start
