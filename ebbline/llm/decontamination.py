"""Detect training documents contaminated with benchmark questions or answers.

Benchmark items are indexed with BM25, and every passage of every document is used as a query. The terms are word
bigrams, which independent texts on the same subject rarely share. Each retrieved candidate is then verified
against the whole document using the n-gram overlap of its question and answer.
Matching ignores case, punctuation and line breaks.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    arrays_zip,
    avg,
    col,
    collect_set,
    count,
    inline,
    left,
    length,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    right,
    shiftright,
    substring_index,
    when,
    xxhash64,
)

from ebbline.llm.arrays import (
    rebatch_by_text_size,
    distinct,
    to_list_array,
    sizes_to_offsets,
    lookup_indices,
    extract_words,
)
from ebbline.llm.columns import (
    document_key,
    sanitize_text,
    column_type,
    exclude_documents,
)
from ebbline.llm.retrieval import Bm25Index, CollectionStats
from ebbline.sources.scratch import materialize

MIN_SCORE = 0.5
MIN_OVERLAP = 0.8

# Item text per index shard, which every task loads. Larger benchmarks take more passes but give the same result.
MAX_INDEX_BYTES = 32 * 1024**2

# A matching question or answer with at least this many words counts as a leak on its own.
MIN_DISTINCTIVE_WORDS = 13

# Items with fewer words (question and answer combined) could match any text by chance.
MIN_ITEM_WORDS = 8

# Items are indexed in segments of at most this many terms. Passages are twice as long and overlap by half,
# so a copied segment is always fully contained in some passage.
_SEGMENT_TERMS = 32

_NGRAM_SIZE = 4
_METRIC_COLUMNS = ("score", "question_overlap", "answer_overlap")


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    min_score: float = MIN_SCORE,
    min_overlap: float = MIN_OVERLAP,
    index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return one row per `doc_id` and leaked `item_id`, given `items` with `question` and `answer` columns.

    `score` is the best passage's BM25 score, normalized by the score of an exact copy. Candidates that reach
    `min_score` are verified. `question_overlap` and `answer_overlap` are the fractions of words covered by 4-grams
    shared with the document, or null for a field with no words. An item is leaked if `min_overlap` is reached by a
    field with at least MIN_DISTINCTIVE_WORDS words, or by all of its non-empty fields.

    A null question or answer is treated as empty, and items shorter than MIN_ITEM_WORDS never match. Items are
    deduplicated. Rows of `docs` are processed independently, so null and duplicate IDs pass through. The corpus is
    never shuffled.
    """
    fields = sanitize_text("question").alias("question"), sanitize_text("answer").alias(
        "answer"
    )
    items = items.select("item_id", *fields).distinct()
    total_bytes = (
        items.agg(
            F.sum(octet_length("question") + octet_length("answer") + 16)
        ).first()[0]
        or 1
    )
    num_shards = math.ceil(total_bytes / index_bytes)
    items = items.withColumn("shard", pmod(xxhash64(*items.columns), num_shards))
    segments = materialize(
        items.mapInArrow(
            _segment_items, "shard BIGINT, first ARRAY<STRING>, second ARRAY<STRING>"
        )
    )
    num_segments, mean_length = segments.agg(count("*"), avg(F.size("first"))).first()
    term_stats = (
        segments.select("shard", inline(array_distinct(arrays_zip("first", "second"))))
        .groupBy("first", "second")
        .agg(count("*").alias("holders"), collect_set("shard").alias("shards"))
    )

    texts = docs.select("doc_id", sanitize_text().alias("text"))
    key_schema = (
        f"doc_id {column_type(docs, 'doc_id')}, item_id {column_type(items, 'item_id')}"
    )
    schema = ", ".join([key_schema, *(f"{name} DOUBLE" for name in _METRIC_COLUMNS)])

    def search_shard(shard: int) -> DataFrame:
        shard_items = _EncodedItemSet(items.filter(col("shard") == shard).toArrow())
        doc_freqs = shard_items.holders(
            term_stats.filter(array_contains("shards", shard)).drop("shards").toArrow()
        )
        index = (
            Bm25Index(
                shard_items.entries(),
                CollectionStats(num_segments, mean_length, doc_freqs),
            )
            if len(doc_freqs)
            else None
        )
        return texts.mapInArrow(
            _SearchContext(shard_items, index, min_score, min_overlap).leaks, schema
        )

    leaks = search_shard(0)
    for shard in range(1, num_shards):
        leaks = leaks.union(materialize(search_shard(shard)))
    return leaks


def drop_leaks(
    docs: DataFrame,
    items: DataFrame,
    min_score: float = MIN_SCORE,
    min_overlap: float = MIN_OVERLAP,
) -> DataFrame:
    """Drop the documents that leak any benchmark item."""
    leaks = find_leaks(
        docs.select(document_key(docs).alias("doc_id"), "text"),
        items,
        min_score,
        min_overlap,
    )
    return exclude_documents(docs, leaks.select("doc_id"))


def split_items(items: DataFrame) -> DataFrame:
    """Split each item's `text` into `question` and `answer` columns.

    The question ends at the last question mark. Text without one is treated as a prompt and its continuation, and is
    split at the middle word.
    """
    text = sanitize_text()
    words = regexp_extract_all(text, lit(r"\S+\s*"), 0)
    prompt = array_join(F.slice(words, 1, shiftright(F.size(words) + 1, 1)), "")
    continuation = right(text, length(array_join(words, "")) - length(prompt))
    answer = when(text.contains("?"), substring_index(text, "?", -1)).otherwise(
        continuation
    )
    question = left(text, length(text) - length(answer))
    return items.select("item_id", question.alias("question"), answer.alias("answer"))


class _EncodedItem(NamedTuple):
    """A benchmark item encoded as word IDs."""

    question: np.ndarray
    answer: np.ndarray

    def pieces(self) -> Iterator[np.ndarray]:
        """Yield bigram segments of the text that would count as a leak, each as two rows: first and second words."""
        for word_ids in [
            field for field in self if len(field) >= MIN_DISTINCTIVE_WORDS
        ] or [np.concatenate(self)]:
            if len(word_ids) >= MIN_ITEM_WORDS:
                bigrams = np.stack([word_ids[:-1], word_ids[1:]])
                yield from np.array_split(
                    bigrams, math.ceil((len(word_ids) - 1) / _SEGMENT_TERMS), axis=1
                )

    def given_away(self, overlaps: Sequence[float | None], min_overlap: float) -> bool:
        checks = [
            (len(field), overlap >= min_overlap)
            for field, overlap in zip(self, overlaps)
            if len(field)
        ]
        return all(matched for _, matched in checks) or any(
            matched and size >= MIN_DISTINCTIVE_WORDS for size, matched in checks
        )


class _EncodedItemSet:
    """Benchmark items encoded with a shared vocabulary, and the segments used to index them."""

    def __init__(self, rows: pa.Table):
        self.ids = rows["item_id"].combine_chunks()
        words, text_indices = extract_words(
            pa.concat_arrays(
                [rows[field].combine_chunks() for field in _EncodedItem._fields]
            )
        )
        encoded = words.dictionary_encode()
        self.vocabulary = encoded.dictionary
        word_ids = encoded.indices.to_numpy()
        offsets = sizes_to_offsets(np.bincount(text_indices, minlength=2 * len(rows)))
        fields = [word_ids[start:stop] for start, stop in pairwise(offsets)]
        self.all = [_EncodedItem(*pair) for pair in zip(fields, fields[len(rows) :])]
        self.item_of_piece = [
            item_idx for item_idx, item in enumerate(self.all) for _ in item.pieces()
        ]

    def pieces(self) -> list[np.ndarray]:
        return [segment for item in self.all for segment in item.pieces()]

    def entries(self) -> list[np.ndarray]:
        return [self.terms(*segment) for segment in self.pieces()]

    def terms(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return first.astype(np.int64) * len(self.vocabulary) + second

    def holders(self, term_stats: pa.Table) -> np.ndarray:
        """Return the document frequency (`holders`) of each (`first`, `second`) bigram, ordered by term ID."""
        terms = self.terms(
            *(
                lookup_indices(term_stats[column], self.vocabulary)
                for column in ("first", "second")
            )
        )
        return term_stats["holders"].to_numpy()[np.argsort(terms)]


def _segment_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        items = _EncodedItemSet(pa.table(batch))
        if segments := items.pieces():
            sizes = np.array([len(first) for first, _ in segments])
            first, second = (
                to_list_array(items.vocabulary.take(word_ids), sizes)
                for word_ids in np.hstack(segments)
            )
            yield pa.record_batch(
                {
                    "shard": batch["shard"].take(items.item_of_piece),
                    "first": first,
                    "second": second,
                }
            )


class _SearchContext:
    """State sent to each task: a shard of items and its BM25 index, which is None if there are no segments."""

    def __init__(
        self,
        items: _EncodedItemSet,
        index: Bm25Index | None,
        min_score: float,
        min_overlap: float,
    ):
        self._items = items
        self._index = index
        self._min_score = min_score
        self._min_overlap = min_overlap

    def leaks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            if self._index and (matches := list(self._search(batch["text"]))):
                row_indices, item_indices, *metrics = map(list, zip(*matches))
                keys = {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "item_id": self._items.ids.take(item_indices),
                }
                yield pa.record_batch(
                    keys
                    | {
                        n: pa.array(m, pa.float64())
                        for n, m in zip(_METRIC_COLUMNS, metrics)
                    }
                )

    def _search(self, texts: pa.Array) -> Iterator[tuple]:
        words, text_indices = extract_words(texts)
        word_ids = lookup_indices(words, self._items.vocabulary)
        offsets = sizes_to_offsets(np.bincount(text_indices, minlength=len(texts)))
        for row_idx, scores in self._retrieve(word_ids, text_indices, offsets).items():
            fields = (
                field.tolist()
                for item_idx in scores
                for field in self._items.all[item_idx]
            )
            shared_ngrams = _SharedNgrams(
                word_ids[offsets[row_idx] : offsets[row_idx + 1]].tolist(), fields
            )
            for item_idx, score in scores.items():
                item = self._items.all[item_idx]
                overlaps = [shared_ngrams.overlap(field.tolist()) for field in item]
                if item.given_away(overlaps, self._min_overlap):
                    yield row_idx, item_idx, round(score, 6), *overlaps

    def _retrieve(
        self, word_ids: np.ndarray, text_indices: np.ndarray, offsets: np.ndarray
    ) -> dict[int, dict[int, float]]:
        """Return the best passage score of each candidate item, keyed by text index and then item index."""
        positions = np.flatnonzero(
            (word_ids[:-1] >= 0)
            & (word_ids[1:] >= 0)
            & (text_indices[:-1] == text_indices[1:])
        )
        bigrams = self._items.terms(word_ids[positions], word_ids[positions + 1])
        known_terms = self._index.terms
        term_indices = np.searchsorted(known_terms, bigrams) % len(known_terms)
        positions = positions[known_terms[term_indices] == bigrams]
        term_indices = term_indices[known_terms[term_indices] == bigrams]

        # Passages are identified by their start position. Each term is in two passages, except at the start of a text.
        text_starts = offsets[text_indices[positions]]
        passage_starts = positions - (positions - text_starts) % _SEGMENT_TERMS
        passage_ids = np.concatenate(
            [passage_starts, np.maximum(passage_starts - _SEGMENT_TERMS, text_starts)]
        )
        queries = np.divmod(
            distinct(passage_ids * len(known_terms) + np.tile(term_indices, 2)),
            len(known_terms),
        )

        best_scores = defaultdict(dict)
        for passage_id, segment_idx, score in self._index.search(
            *queries, self._min_score
        ):
            scores = best_scores[int(text_indices[passage_id])]
            item_idx = self._items.item_of_piece[segment_idx]
            scores[item_idx] = max(score, scores.get(item_idx, 0))
        return best_scores


class _SharedNgrams:
    """The n-grams a text shares with the given item fields. The text's other n-grams are never stored."""

    def __init__(self, words: list[int], fields: Iterable[list[int]]):
        item_ngrams = {
            ngram
            for field in fields
            for ngram in _ngrams(field, min(_NGRAM_SIZE, len(field)))
        }
        self._shared = item_ngrams.intersection(
            chain.from_iterable(
                _ngrams(words, width) for width in set(map(len, item_ngrams))
            )
        )

    def overlap(self, field: list[int]) -> float | None:
        """Return the fraction of words in `field` covered by a shared n-gram, or None if `field` is empty."""
        if not field:
            return None
        width = min(_NGRAM_SIZE, len(field))
        starts = (
            start
            for start, ngram in enumerate(_ngrams(field, width))
            if ngram in self._shared
        )
        return len(
            {start + offset for start in starts for offset in range(width)}
        ) / len(field)


def _ngrams(words: list[int], width: int) -> Iterator[tuple[int, ...]]:
    return zip(*(islice(words, offset, None) for offset in range(width)))
