"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import os
from collections.abc import Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ebbline.llm.arrays import (
    rebatch_by_text_size,
    to_list_array,
    sizes_to_offsets,
    expand_ranges,
)
from ebbline.llm.columns import sanitize_text, column_type

# Each distinct word is tokenized once per this many bytes of text. Larger values are faster but use more memory.
_BYTES_PER_VOCABULARY = 16 * 1024**2

_WORDS_PER_CALL = 400

# Latin, Greek or Cyrillic letters, followed by optional punctuation.
_PLAIN_WORD_PATTERN = "^(?P<letters>[A-Za-zÀ-ÖØ-öø-ſΑ-ΡΣ-ώА-я]+)(?P<rest>[[:punct:]]*)$"

_PROBE_TEXT = " It's  2 o'clock,\tat\n\nTHE Café!? Ask James', then."


def tokenizer_path(name: str) -> str:
    """Resolve the path of a `tokenizers` file relative to TOKENIZER_DIR, unless `name` is already absolute."""
    return str(Path(os.environ.get("TOKENIZER_DIR", "")) / name)


def tokenize(
    docs: DataFrame, tokenizer_file: str, end_id: int, max_tokens: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split the result into chunks of `max_tokens` plus any remainder.

    Each chunk has a `doc_id`, a `start` offset within the document's `doc_tokens` tokens, a `length`, and `ids`
    encoded as little-endian 32-bit integers. A null or empty text produces only `end_id`. Rows are processed
    independently, so null and duplicate ids pass through. The tokenizer file is read on the driver and serialized
    with the tasks, so executors do not need access to it.
    """
    return docs.select("doc_id", sanitize_text().alias("text")).mapInArrow(
        partial(
            _tokenize_and_split,
            Path(tokenizer_file).read_text(encoding="utf-8"),
            end_id,
            max_tokens,
        ),
        f"doc_id {column_type(docs, 'doc_id')}, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY",
    )


def _tokenize_and_split(
    definition: str, end_id: int, max_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for doc_ids, token_ids, sizes in _encode_batches(definition, batches):
        token_ids = np.insert(token_ids, np.cumsum(sizes), end_id).astype(
            "<u4", copy=False
        )
        sizes = sizes + 1
        doc_indices, chunk_indices = expand_ranges(0, (sizes - 1) // max_tokens + 1)
        lengths = np.minimum(
            sizes[doc_indices] - chunk_indices * max_tokens, max_tokens
        )
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(4 * lengths).astype(np.int32)),
            pa.py_buffer(token_ids),
        ]
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_indices),
                "start": chunk_indices * max_tokens,
                "length": lengths,
                "doc_tokens": sizes[doc_indices],
                "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
            }
        )


def _encode_batches(
    definition: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield (document ids, flattened token ids, token counts per document) for each batch of documents."""
    encoder = None
    for batch in rebatch_by_text_size(batches, _BYTES_PER_VOCABULARY):
        encoder = encoder or _Encoder(definition)
        sub_batches = list(rebatch_by_text_size([batch]))
        for sub_batch, tokens in zip(
            sub_batches,
            encoder.encode([sub_batch["text"] for sub_batch in sub_batches]),
        ):
            yield sub_batch[
                "doc_id"
            ], tokens.flatten().to_numpy(), tokens.value_lengths().to_numpy().astype(
                np.int64
            )
        pa.default_memory_pool().release_unused()


class _Encoder:
    """A tokenizer wrapper with a fast path that encodes each distinct word once, since most words in a text repeat.

    The fast path applies only if the tokenizer ignores case and whitespace and splits letters from punctuation.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        probe = pa.array([_PROBE_TEXT])
        self._has_shortcut = next(self._by_word([probe])).equals(self._each(probe))

    def encode(self, text_batches: Sequence[pa.Array]) -> Iterator[pa.ListArray]:
        """Encode each batch of texts into lists of token ids."""
        return (
            self._by_word(text_batches)
            if self._has_shortcut
            else map(self._each, text_batches)
        )

    def _by_word(self, text_batches: Sequence[pa.Array]) -> Iterator[pa.ListArray]:
        batch_offsets, dictionary_arrays = [], []
        for words in map(pc.ascii_split_whitespace, text_batches):
            batch_offsets.append(words.offsets)
            dictionary_arrays.append(words.flatten().dictionary_encode())
        dictionary_arrays = (
            pa.chunked_array(dictionary_arrays).unify_dictionaries().chunks
        )
        pa.default_memory_pool().release_unused()
        word_tokens = self._spell(dictionary_arrays[0].dictionary)
        for words, offsets in zip(dictionary_arrays, batch_offsets):
            yield _concat_lists(word_tokens.take(words.indices), offsets)

    def _spell(self, words: pa.Array) -> pa.ListArray:
        """Encode each word's letters and trailing punctuation separately, so both can be reused across words.

        Words that do not match `_PLAIN_WORD_PATTERN` are encoded whole.
        """
        letters, rest = pc.extract_regex(words, _PLAIN_WORD_PATTERN).flatten()
        letters = pc.ascii_lower(letters).dictionary_encode()
        rest = pc.coalesce(rest, words).dictionary_encode()
        token_lookup = pa.concat_arrays(
            [self._each(rest.dictionary), *self._together(letters.dictionary)]
        )
        empty_index = len(letters.dictionary)
        indices = np.column_stack(
            [
                letters.indices.fill_null(empty_index).to_numpy()
                + len(rest.dictionary),
                rest.indices,
            ]
        )
        parts = pa.concat_arrays(
            [token_lookup, pa.array([[]], token_lookup.type)]
        ).take(indices.ravel())
        return _concat_lists(parts, np.arange(0, len(parts) + 1, 2))

    def _together(self, words: pa.Array) -> Iterator[pa.ListArray]:
        """Encode letter-only words like `_each`, but many per call, splitting the output at end-of-word tokens."""
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            token_ids = np.array(
                self._ids(" ".join(batch.to_numpy(zero_copy_only=False))), np.uint32
            )
            ends = np.flatnonzero(self._ends_word[token_ids])
            yield (
                to_list_array(token_ids, np.diff(ends, prepend=-1))
                if len(ends) == len(batch)
                else self._each(batch)
            )

    def _each(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(map(self._ids, texts.to_pylist()), pa.list_(pa.uint32()))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _concat_lists(parts: pa.ListArray, offsets: pa.Array | np.ndarray) -> pa.ListArray:
    """Concatenate the lists in `parts` between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(parts.offsets.take(offsets), parts.values)
