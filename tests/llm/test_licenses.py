"""Tests for license notice detection."""

import random

import pytest

from ebbline.llm import jobs, licenses
from ebbline.llm.licenses import Template
from tests.llm.corpus import make_documents, edge_case_rows, generate_text
from tests.support import to_sorted_tuples


@pytest.mark.parametrize("share", [0.6, 1.0])
def test_find_notices_matches_brute_force(spark, share):
    rng = random.Random(5)

    def generate_words(count: int) -> str:
        return " ".join(
            rng.choices(
                [f"w{n}" for n in range(25)], [1 / (n + 1) for n in range(25)], k=count
            )
        )

    templates = [Template(f"t{size}", generate_words(size)) for size in range(1, 16)]
    doc_blocks = [
        [generate_words(rng.randrange(1, 25)) for _ in range(4)] for _ in range(60)
    ]
    all_pairs = [
        (
            doc_id,
            block_idx,
            template_idx,
            len(template.words & set(block.split())) / len(template.words),
        )
        for doc_id, blocks in enumerate(doc_blocks)
        for block_idx, block in enumerate(blocks)
        for template_idx, template in enumerate(templates)
    ]
    docs = make_documents(
        spark,
        [(doc_id, ".\n".join(blocks)) for doc_id, blocks in enumerate(doc_blocks)],
    )
    actual = to_sorted_tuples(
        licenses.find_notices(docs, templates, share),
        "doc_id",
        "block",
        "template",
        "containment",
    )
    assert actual == [pair for pair in all_pairs if pair[3] >= share] != []


def test_license_report_matches_expected_rows(spark, tmp_path):
    rows = [
        (1, "Größe—2 x_y.\nReleased UNDER the\nMIT License; also CC BY-NC, cc by nc."),
        (
            2,
            "Covered under the terms of the GNU Lesser General\nPublic License, either version 3 or later.",
        ),
        (3, "All of them.\nRights were\n\nreserved. Not under the MIT licensed tree."),
        (4, f"{generate_text(4, 90_000)}\nAll rights reserved, or CC BY-NC."),
        *edge_case_rows("Apache License, Version 2"),
    ]
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    apache_match = (4, 1, 0, 0, "apache-2", "apache-2", 1.0)
    no_match = (0, None, None, "", "", 0.0)
    assert to_sorted_tuples(jobs.license_report(spark, str(tmp_path))) == [
        (None, *apache_match),
        (1, 15, 3, 4, 12, "cc-by-nc,mit", "cc-by-nc,mit", 1.0),
        (2, 16, 0, None, None, "", "lgpl-3", 1.0),
        (3, 12, *no_match),
        (4, 90_007, 1, 90_004, 90_004, "cc-by-nc", "all-rights-reserved,cc-by-nc", 1.0),
        *((doc_id, 0, *no_match) for doc_id in (900, 901, 902)),
        (903, *apache_match),
        (903, *apache_match),
        (904, 1, *no_match),
        (904, *apache_match),
    ]


def test_scan_licenses_handles_empty_input(spark):
    assert licenses.scan_licenses(make_documents(spark, [])).isEmpty()
