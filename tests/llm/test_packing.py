"""Tests for tokenisation and sequence packing."""

import zlib
from itertools import accumulate, groupby

import numpy as np
import pytest
from tokenizers import Tokenizer

from ebbline.llm import packing, stages, tokens
from ebbline.sources.frames import create_small_df
from tests.llm.corpus import make_documents, edge_case_rows, generate_text
from tests.support import to_sorted_tuples

EDGE_CASE_TEXTS = [
    "It's 12|3",
    "e \u0301 e\u0301 ΟΔΟΣ İ\x0b\x1c'S",
    "a<|endoftext|>b 語 😀",
]
EDGE_CASE_TEXTS += [" lead and trail ", "ſ's ÉTÉ,' Σ."]
ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            generate_text(1, 6000),
            *(generate_text(n, 7 * n) for n in range(60)),
        ]
    ),
    *edge_case_rows("Some text"),
]


def expected_chunks(tokenizer_file: str, chunk_size: int) -> list[dict]:
    tokenizer = Tokenizer.from_file(tokens.tokenizer_path(tokenizer_file))
    chunks = []
    for doc_id, text in ROWS:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(token_ids), chunk_size):
            chunk_tokens = token_ids[start : start + chunk_size]
            chunk = {
                "doc_id": doc_id,
                "start": start,
                "length": len(chunk_tokens),
                "doc_tokens": len(token_ids),
            }
            chunks.append(
                chunk
                | {"ids": chunk_tokens.tobytes(), "ids_crc32": zlib.crc32(chunk_tokens)}
            )
    return chunks


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_match_full_text_tokenization(spark, name):
    chunks = tokens.tokenize(
        make_documents(spark, ROWS).coalesce(2), tokens.tokenizer_path(name), 1, 100
    )
    assert to_sorted_tuples(chunks) == to_sorted_tuples(
        expected_chunks(name, 100), *chunks.columns
    )


def test_packs_each_chunk_once_without_gaps(spark):
    plan = stages.pack_sequences(
        spark, make_documents(spark, ROWS).coalesce(2), ""
    ).toArrow()
    columns = "doc_id", "start", "length", "ids_crc32", "doc_tokens"
    assert to_sorted_tuples(plan, *columns) == to_sorted_tuples(
        expected_chunks(stages.TOKENIZER, 2048), *columns
    )
    for _, chunks in groupby(
        to_sorted_tuples(plan, "sequence_id", "offset", "length"),
        lambda chunk: chunk[0],
    ):
        _, offsets, lengths = zip(*chunks)
        assert list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= 2048


def test_assign_prefers_lowest_cost_sequence_with_room_over_emptiest():
    sequences, offsets = packing.assign(
        [6, 4, 3, 2, 2, 2, 1], 10, packing.Cost(linear=1, quadratic=1)
    )
    assert sequences.tolist() == [0, 1, 1, 1, 0, 0, 1] and offsets.tolist() == [
        0,
        0,
        4,
        7,
        6,
        8,
        9,
    ]


def test_padding_is_below_two_percent():
    lengths = sorted(
        (
            np.random.default_rng(0).lognormal(6.3, 1.2, 8000).astype(int) % 2048 + 1
        ).tolist(),
        reverse=True,
    )
    sequences, _ = packing.assign(lengths, 2048, packing.DEFAULT_COST)
    assert np.bincount(sequences, lengths).mean() > 0.98 * 2048


def test_rejects_chunk_exceeding_capacity():
    with pytest.raises(ValueError, match="from 1 to 10"):
        packing.assign([11], 10, packing.DEFAULT_COST)


def test_pools_have_disjoint_sequences_and_ignore_partitioning(spark):
    chunks = spark.range(600).selectExpr(
        "id AS doc_id", "0 AS start", "id % 7 + 1 AS length", "'x' AS offset"
    )
    first, second = (
        to_sorted_tuples(packing.pack(chunks.repartition(n), 16, pieces_per_pool=50))
        for n in (1, 5)
    )
    assert first == second and len({chunk[3:] for chunk in first}) == 600


def test_duplicate_chunks_do_not_skew_pools(spark):
    chunks = spark.range(600).selectExpr(
        "CAST(NULL AS BIGINT) AS doc_id", "0 AS start", "1 AS length"
    )
    sizes = to_sorted_tuples(
        packing.pack(chunks, 600, pieces_per_pool=50).groupBy("sequence_id").count(),
        "count",
    )
    assert len(sizes) == 12 and sizes[-1] < (100,)


def test_pads_sequences_unless_length_is_power_of_two(spark):
    chunks = [(0, 2, [7]), (0, 0, [5, 6]), (1, 0, [1, 2, 3, 4])]
    rows = [
        (sequence_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        for sequence_id, offset, ids in chunks
    ]
    packed_df = create_small_df(
        spark, rows, "sequence_id BIGINT, offset BIGINT, length BIGINT, ids BINARY"
    )
    assembled_df = packing.assemble_sequences(
        packed_df, pad_id=0, capacity=8, cost=packing.Cost(1, 1)
    )
    assert to_sorted_tuples(assembled_df) == [
        (0, [5, 6, 7, 0, 0, 0, 0, 0], [2, 1], 8),
        (1, [1, 2, 3, 4], [4], 20),
    ]
