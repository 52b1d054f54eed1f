"""Tests for substring deduplication using content-defined chunking."""

from itertools import accumulate, groupby

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbline.llm import substrings
from tests.llm.corpus import make_documents, edge_case_rows, generate_text
from tests.support import to_sorted_tuples


def chunk_text(text: str) -> list[bytes]:
    encoded = text.encode()
    return [
        encoded[start : start + length]
        for _, start, length, _ in substrings.chunk_texts([encoded]).T
    ]


def test_gear_hashes_match_sequential_rolling_hash():
    data = np.frombuffer(generate_text(0, 40).encode(), np.uint8)
    gear_values = [int(substrings.gear_hashes(np.array([byte]))[0]) for byte in data]
    assert substrings.gear_hashes(data).tolist() == list(
        accumulate(gear_values, lambda acc, x: ((acc << 2) + x) % 2**32)
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab \n\0é語😀", max_size=300), min_size=1, max_size=4))
def test_chunking_is_lossless_utf8_aligned_and_batch_independent(texts):
    batch_chunks = substrings.chunk_texts([text.encode() for text in texts])
    for index, text in enumerate(texts):
        assert "".join(chunk.decode() for chunk in chunk_text(text)) == text
        assert batch_chunks[2, batch_chunks[0] == index].tolist() == list(
            map(len, chunk_text(text))
        )


def test_insertion_changes_only_adjacent_chunks():
    text = generate_text(1, 2000)
    assert (
        len(set(chunk_text(text)) - set(chunk_text(f"{text[:5000]}X{text[5000:]}")))
        <= 3
        < 200
        < len(chunk_text(text))
    )


def test_repeated_word_yields_few_distinct_short_chunks():
    chunks = set(chunk_text("spam " * 1000))
    assert len(chunks) <= 4 and max(map(len, chunks)) < 6 * substrings.RADIUS


def test_remove_repeats_matches_sequential_reference(spark, many_partitions):
    short_passage = generate_text(100, 60)
    long_passage = generate_text(101, 150)
    texts = [
        f"{generate_text(n, n % 40)} {short_passage * (n % 3)} {generate_text(-n - 1, 20)} {long_passage * (n % 7 == 6)}"
        for n in range(90)
    ]
    texts.append(f"{generate_text(102, 50_000)} {long_passage}")
    seen, expected = set(), []

    def is_duplicate(chunk: bytes) -> bool:
        return chunk in seen or bool(seen.add(chunk))

    for doc_id, text in enumerate(texts):
        runs = [
            (duplicated, b"".join(run))
            for duplicated, run in groupby(chunk_text(text), is_duplicate)
        ]
        retained_bytes = b"".join(
            run
            for duplicated, run in runs
            if not duplicated or len(run) < substrings.MIN_REPEAT_BYTES
        )
        expected.append(
            (doc_id, retained_bytes.decode(), len(text.encode()) - len(retained_bytes))
        )
    result_df = substrings.remove_repeats(
        make_documents(spark, reversed(list(enumerate(texts))))
    )
    assert to_sorted_tuples(result_df, "doc_id", "text", "removed_bytes") == expected
    assert (
        sum(short_passage in text for _, text, _ in expected)
        == sum(long_passage in text for _, text, _ in expected)
        == 1
    )


def test_handles_edge_case_rows_and_empty_input(spark, either_join):
    shared_text = generate_text(1, 80)
    single_doc_text = generate_text(2, 80)
    rows = [
        (1, single_doc_text),
        (1, single_doc_text),
        (2, "short and sweet"),
        (3, "short and sweet"),
        *edge_case_rows(shared_text),
    ]
    expected = [
        (doc_id, "" if text == shared_text and doc_id else text)
        for doc_id, text in rows
    ]
    result_df = substrings.remove_repeats(make_documents(spark, rows))
    assert to_sorted_tuples(result_df, "doc_id", "text") == to_sorted_tuples(
        make_documents(spark, expected), "doc_id", "text"
    )
    assert substrings.remove_repeats(make_documents(spark, [])).isEmpty()
