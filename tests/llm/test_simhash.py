"""Tests for SimHash near-duplicate detection."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from ebbline.llm import jobs, simhash
from ebbline.llm.inputs import read_table
from ebbline.sources.frames import create_small_df
from tests.llm.corpus import make_documents, edge_case_rows, generate_text
from tests.support import to_sorted_tuples


def compute_reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * column.count("1") > len(bits))) for column in zip(*bits)),
        2,
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components |= dict.fromkeys(components[left], components[left])
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize(
    "text",
    ["", " \n", "One", "A\x0bb c É", "a b c d", "a b c d e", generate_text(1, 3000)],
    ids=len,
)
def test_fingerprint_matches_reference(text):
    assert simhash.simhash(text.encode()) % 2**64 == compute_reference_fingerprint(text)


@pytest.mark.parametrize("stretch_bytes", [1, 7, 40])
def test_fingerprint_is_independent_of_chunk_boundaries(monkeypatch, stretch_bytes):
    monkeypatch.setattr(
        simhash, "_STRETCH", re.compile(rb".{1,%d}\S*" % stretch_bytes, re.DOTALL)
    )
    for num_words in range(12):
        for text in (
            generate_text(num_words, num_words),
            f" {generate_text(num_words, num_words)} ".replace(" ", " \n" * 30),
        ):
            assert simhash.simhash(
                text.encode()
            ) % 2**64 == compute_reference_fingerprint(text)


def test_each_word_has_exactly_one_anchor_within_covering_radius():
    words = np.random.default_rng(0).integers(0, 2**31, 500)
    word_indices, anchors = simhash.find_anchors_within(words, 1)
    assert (
        word_indices.tolist() == list(range(500))
        and np.bitwise_count(words ^ anchors).max() == 1
    )
    assert simhash.find_anchors_within(anchors, 2)[1].tolist() == anchors.tolist()


@pytest.mark.parametrize(
    ("distance", "homes_per_tile"), [(4, 4096), (4, 16), (3, 4096)]
)
def test_connected_components_match_all_pairs_comparison(
    spark, distance, homes_per_tile
):
    rng = random.Random(2)

    def flip_random_bits(value: int, num_bits: int, bit_width: int = 64) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), num_bits))

    centres = [rng.getrandbits(64) for _ in range(300)]
    dense_cluster = [flip_random_bits(0, 5, bit_width=32) for _ in range(200)]
    fingerprints = {
        *centres,
        *(flip_random_bits(centre, rng.randint(3, 5)) for centre in centres),
        *dense_cluster,
    }
    fingerprints_df = create_small_df(
        spark,
        [(value - (value >> 63 << 64),) for value in fingerprints],
        "fingerprint BIGINT",
    )
    edges = to_sorted_tuples(
        simhash.link_fingerprints(fingerprints_df, distance, homes_per_tile)
    )
    near_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    ]
    assert find_connected_components(
        fingerprints, [(a % 2**64, b % 2**64) for a, b in edges]
    ) == find_connected_components(fingerprints, near_pairs)


def test_near_duplicates_job_matches_brute_force(spark, data_dirs):
    docs = to_sorted_tuples(
        read_table(spark, data_dirs["sf0.001"], "documents"), "doc_id", "text"
    )
    fingerprints = {
        doc_id: compute_reference_fingerprint(text) for doc_id, text in docs
    }
    near_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", min_doc_id)
        for doc_id, min_doc_id in find_connected_components(
            fingerprints, near_pairs
        ).items()
    ]
    assert (
        near_pairs
        and to_sorted_tuples(jobs.near_duplicates(spark, data_dirs["sf0.001"]))
        == expected
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    long_text = generate_text(1, 60_000)
    short_text = generate_text(2, 30)
    duplicates = [(doc_id, "the same again") for doc_id in range(1000, 4000)]
    docs_df = make_documents(
        spark,
        [
            (7, long_text),
            (5, f"{long_text} and more"),
            *edge_case_rows(short_text),
            *duplicates,
        ],
    )
    expected = [
        (5, f"{long_text} and more"),
        (900, None),
        (903, short_text),
        (904, "so"),
        duplicates[0],
    ]
    assert to_sorted_tuples(simhash.drop_near_duplicates(docs_df)) == to_sorted_tuples(
        make_documents(spark, expected)
    )


def test_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(make_documents(spark, [])).isEmpty()
