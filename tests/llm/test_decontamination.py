"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import math
from collections import Counter

import numpy as np
import pytest

from ebbline.llm import decontamination
from ebbline.llm.retrieval import Bm25Index, CollectionStats
from ebbline.sources.frames import create_small_df
from tests.llm.corpus import make_documents, edge_case_rows, generate_text
from tests.support import to_sorted_tuples

ITEMS_SCHEMA = "item_id BIGINT, question STRING, answer STRING"
QUESTION = generate_text(1, 20)
ANSWER = generate_text(2, 5)
ESSAY = generate_text(3, 300)
BENCHMARK = [
    (1, QUESTION, ANSWER),
    (1, QUESTION, ANSWER),
    (2, "Which river flows through the capital?", "The Lower Ebb"),
    (None, None, ESSAY),
    (4, "Is it so?", "Yes"),
    (5, None, ""),
]


@pytest.mark.parametrize(
    ("threshold", "block_entries"), [(0.2, 4), (0.5, 32), (1.0, 7)]
)
def test_block_max_wand_matches_exhaustive_scoring(threshold, block_entries):
    rng = np.random.default_rng(3)
    entries = [rng.zipf(1.3, rng.integers(1, 20)) % 90 for _ in range(150)]
    doc_freqs = Counter(term for entry in entries for term in set(entry))
    avg_length = np.mean(list(map(len, entries)))
    index = Bm25Index(
        entries,
        CollectionStats(150, avg_length, np.array(sorted(doc_freqs.items()))[:, 1]),
        block_entries,
    )
    queries = [np.intersect1d(rng.zipf(1.3, 25) % 90, index.terms) for _ in range(60)]

    def bm25(query, entry) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * len(entry) / avg_length)
        return sum(
            math.log(1 + (150 - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
            * tf
            * 2.2
            / (tf + length_norm)
            for term, tf in Counter(entry).items()
            if term in query
        )

    scores = {
        (query_id, entry_id): bm25(set(query), entry) / bm25(set(entry), entry)
        for query_id, query in enumerate(queries)
        for entry_id, entry in enumerate(entries)
    }
    query_ids = np.repeat(np.arange(60), list(map(len, queries)))
    hits = index.search(
        query_ids, np.searchsorted(index.terms, np.concatenate(queries)), threshold
    )
    expected = {
        pair: score for pair, score in scores.items() if score >= threshold - 1e-9
    }
    assert expected and {
        (query_id, entry_id): score for query_id, entry_id, score in hits
    } == pytest.approx(expected)


def test_finds_expected_leaks_with_single_and_multiple_indexes(spark):
    words = QUESTION.split()
    rows = [
        (
            1,
            f"{generate_text(10, 400_000)} {QUESTION.upper().replace(' ', ',\n')} {generate_text(11, 200)} {ANSWER}",
        ),
        (2, " ".join([*words[:9], "changed", *words[10:]])),
        (3, f"{' '.join(words[:13])} {ANSWER}"),
        (4, " ".join(reversed(words))),
        (5, "Which river flows through the capital? Nobody knows. Is it so? Yes."),
        (6, "“Which river flows through the capital”—the lower Ebb."),
        (7, ESSAY),
    ]
    items = create_small_df(spark, BENCHMARK, ITEMS_SCHEMA)
    leaks = decontamination.find_leaks(make_documents(spark, rows), items)
    assert to_sorted_tuples(
        decontamination.find_leaks(make_documents(spark, rows), items, index_bytes=900)
    ) == to_sorted_tuples(leaks)
    assert to_sorted_tuples(leaks.drop("score")) == [
        (1, 1, 1.0, 1.0),
        (2, 1, 0.95, 0.0),
        (6, 2, 1.0, 1.0),
        (7, None, None, 1.0),
    ]


def test_finds_exact_match_at_every_passage_offset(spark):
    docs = make_documents(
        spark,
        [
            (
                offset,
                f"{generate_text(20, offset)} {QUESTION} {generate_text(21, offset % 3)}",
            )
            for offset in range(70)
        ],
    )
    leaks = decontamination.find_leaks(
        docs, create_small_df(spark, BENCHMARK, ITEMS_SCHEMA)
    )
    assert to_sorted_tuples(leaks, "doc_id", "score") == [
        (offset, 1.0) for offset in range(70)
    ]


def test_handles_edge_case_rows_and_empty_tables(spark, either_join):
    docs = make_documents(spark, edge_case_rows(QUESTION))
    items = create_small_df(spark, BENCHMARK, ITEMS_SCHEMA)
    expected_df = make_documents(
        spark, [row for row in edge_case_rows(QUESTION) if row[1] != QUESTION]
    )
    assert to_sorted_tuples(
        decontamination.drop_leaks(docs, items)
    ) == to_sorted_tuples(expected_df)
    assert decontamination.find_leaks(docs, items.limit(0)).isEmpty()
    assert decontamination.drop_leaks(docs.limit(0), items).isEmpty()


def test_splits_plain_text_items_into_question_and_answer(spark):
    items = create_small_df(
        spark,
        enumerate(["Who? Why? Me.", " a b\nc d e", "one", None]),
        "item_id BIGINT, text STRING",
    )
    expected = [
        (0, "Who? Why?", " Me."),
        (1, " a b\nc ", "d e"),
        (2, "one", ""),
        (3, "", ""),
    ]
    assert to_sorted_tuples(decontamination.split_items(items)) == expected
