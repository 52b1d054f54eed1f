"""A BM25 inverted index that answers threshold queries using block-max WAND.

Scores are normalised so that an entry scores 1 for a query containing all its terms, so one threshold works for
entries of any length. Blocks are fixed ranges of entries, as in Dimopoulos, Nepomnyachiy and Suel (2013). Block
maxima can therefore be summed for many queries at once, and cursors scan only the blocks that can reach the
threshold.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np

from ebbline.llm.arrays import sizes_to_offsets, expand_ranges

BLOCK_ENTRIES = 32

_K1 = 1.2
_B = 0.75
_BOUNDS_PER_BATCH = 2**16
_ROUNDING_TOLERANCE = 1e-9


class CollectionStats(NamedTuple):
    """Statistics for the full collection, of which an index may hold only a subset.

    `holders` is the document frequency of each indexed term, in ascending term order.
    """

    entries: int
    mean_length: float
    holders: np.ndarray


class Bm25Index:
    """An inverted index over arrays of integer terms. Queries refer to a term by its position in `terms`."""

    def __init__(
        self,
        entries: Sequence[np.ndarray],
        stats: CollectionStats,
        block_entries: int = BLOCK_ENTRIES,
    ):
        num_entries = len(entries)
        lengths = np.array([len(entry) for entry in entries])
        self.terms, term_indices = np.unique(
            np.concatenate(entries), return_inverse=True
        )
        postings, term_freq = np.unique(
            term_indices * num_entries + np.repeat(np.arange(num_entries), lengths),
            return_counts=True,
        )
        posting_terms, self._entry = np.divmod(postings, num_entries)

        idf = np.log(1 + (stats.entries - stats.holders + 0.5) / (stats.holders + 0.5))
        saturation = term_freq + _K1 * (
            1 - _B + _B * lengths[self._entry] / stats.mean_length
        )
        impact = idf[posting_terms] * term_freq * (_K1 + 1) / saturation
        self._impact = impact / np.bincount(self._entry, impact)[self._entry]
        self._term_max = np.maximum.reduceat(
            self._impact, sizes_to_offsets(np.bincount(posting_terms))[:-1]
        )

        # A run is the postings of one term in one block.
        self._blocks = (num_entries - 1) // block_entries + 1
        runs, run_sizes = np.unique(
            posting_terms * self._blocks + self._entry // block_entries,
            return_counts=True,
        )
        self._run_block = runs % self._blocks
        self._run_offsets = sizes_to_offsets(run_sizes)
        self._run_max = np.maximum.reduceat(self._impact, self._run_offsets[:-1])
        self._term_offsets = sizes_to_offsets(np.bincount(runs // self._blocks))

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (query, entry, score) for every match scoring at least `threshold`.

        `queries` and `terms` are parallel arrays of distinct, sorted (query, term) pairs.
        """
        threshold -= _ROUNDING_TOLERANCE
        has_pivot = np.bincount(queries, self._term_max[terms])[queries] >= threshold
        query_ids, queries = np.unique(queries[has_pivot], return_inverse=True)
        terms = terms[has_pivot]
        batch_size = max(_BOUNDS_PER_BATCH // self._blocks, 1)
        for start in range(0, len(query_ids), batch_size):
            batch_slice = slice(*np.searchsorted(queries, [start, start + batch_size]))
            for query, runs in self._live_blocks(
                queries[batch_slice] - start, terms[batch_slice], threshold
            ):
                for entry, score in self._wand(runs, threshold):
                    yield int(query_ids[start + query]), entry, score

    def _live_blocks(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the query and its terms' runs for each (query, block) pair whose upper bound reaches the threshold."""
        run_starts = self._term_offsets[terms]
        pair_indices, runs = expand_ranges(
            run_starts, self._term_offsets[terms + 1] - run_starts
        )
        query_block_keys = queries[pair_indices] * self._blocks + self._run_block[runs]
        candidates = np.flatnonzero(
            np.bincount(query_block_keys, self._run_max[runs])[query_block_keys]
            >= threshold
        )
        candidates = candidates[np.argsort(query_block_keys[candidates], kind="stable")]
        unique_keys, starts = np.unique(query_block_keys[candidates], return_index=True)
        return zip(unique_keys // self._blocks, np.split(runs[candidates], starts[1:]))

    def _wand(self, runs: np.ndarray, threshold: float) -> Iterator[tuple[int, float]]:
        """Run WAND over one block, yielding (entry, score) for each entry that reaches the threshold.

        The pivot is the first entry whose cumulative upper bound reaches the threshold. Earlier cursors skip to it.
        """
        cursors = [
            _PostingCursor(
                self._entry[start:stop].tolist(), self._impact[start:stop].tolist()
            )
            for start, stop in zip(
                self._run_offsets[runs].tolist(), self._run_offsets[runs + 1].tolist()
            )
        ]
        while active := sorted(
            (cursor for cursor in cursors if cursor.entries), key=_PostingCursor.entry
        ):
            upper_bounds = accumulate(cursor.bound for cursor in active)
            pivot = next(
                (
                    cursor.entry()
                    for cursor, bound in zip(active, upper_bounds)
                    if bound >= threshold
                ),
                None,
            )
            if pivot is None:
                return
            if active[0].entry() == pivot:
                score = sum(
                    cursor.impacts[0] for cursor in active if cursor.entry() == pivot
                )
                if score >= threshold:
                    yield pivot, score
                pivot += 1
            for cursor in active:
                cursor.skip_to(pivot)


class _PostingCursor:
    """A cursor over the remaining postings of one term in one block."""

    def __init__(self, entries: list[int], impacts: list[float]):
        self.entries = entries
        self.impacts = impacts
        self.bound = max(impacts)

    def entry(self) -> int:
        return self.entries[0]

    def skip_to(self, entry: int) -> None:
        while self.entries and self.entries[0] < entry:
            del self.entries[0], self.impacts[0]
