"""Tests for PII detection and masking. All addresses and numbers are synthetic or published test values."""

import hashlib
import random
import re

from ebbline.llm import jobs, pii
from tests.llm.corpus import make_documents, edge_case_rows, generate_text
from tests.support import get_physical_plan, to_records, to_sorted_tuples

CARD = "4111 1111 1111 1111"


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda match, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match, digits: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match, digits: 16 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match, digits: 8 <= len(digits) <= 15),
}


def find_reference_spans(text: str | None) -> list[str]:
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def detect_pii_spans(spark, *texts: str) -> list[list[tuple]]:
    rows = sorted(
        to_records(pii.find_pii(make_documents(spark, enumerate(texts)))),
        key=lambda row: row["doc_id"],
    )
    return [
        [
            (span["kind"], text[span["start"] : span["end"]], span["score"])
            for span in row["spans"]
        ]
        for text, row in zip(texts, rows)
    ]


def test_audit_matches_reference_regexes_on_random_fragments(spark, tmp_path):
    fragments = [
        CARD,
        "4000056655665556",
        "a.b@c.de",
        "10.0.0.255",
        "1.2.3.256",
        "007.8.9.000010",
        "+1 (202) 555-0100",
    ]
    fragments += [*" -.+@_9x\n", "😀", "é", "@x.y"]
    choices = random.Random(1).choices
    rows = [
        (i, "".join(choices(fragments, k=i % 14))) for i in range(600)
    ] + edge_case_rows(f"é {CARD}")
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    audit = to_records(jobs.personal_data_audit(spark, str(tmp_path)))

    def summarize_spans(doc_id: int | None, spans: list[str]) -> dict:
        counts = {
            f"n_{kind}": sum(span.startswith(kind) for span in spans)
            for kind in REFERENCE_RULES
        }
        return {
            "doc_id": doc_id,
            **counts,
            "base_sha256": hashlib.sha256(",".join(spans).encode()).hexdigest(),
        }

    expected = [
        summarize_spans(doc_id, find_reference_spans(text)) for doc_id, text in rows
    ]
    assert to_sorted_tuples(audit, *expected[0]) == to_sorted_tuples(expected)
    spans_by_doc = {row["doc_id"]: row["spans"] for row in audit}
    assert all(
        spans_by_doc[doc_id].startswith(",".join(find_reference_spans(text)))
        for doc_id, text in rows[:600]
    )


def test_iban_and_card_require_valid_checksums(spark):
    texts = (
        "GB82 WEST 1234 5698 7654 32 OK",
        "GB83 WEST 1234 5698 7654 32",
        CARD,
        "4111 1111 1111 1112",
    )
    assert detect_pii_spans(spark, *texts) == [
        [("iban", "GB82 WEST 1234 5698 7654 32", 0.85)],
        [],
        [("card", CARD, 0.8)],
        [],
    ]


def test_context_words_adjust_score(spark):
    distant_context = "SSN" + " and so on" * 6
    texts = (
        "SSN: 123-45-6789",
        "123-45-6789",
        f"{distant_context} 123-45-6789",
        "version 1.2.3.4",
        "1.2.3.4 is the Server",
    )
    assert detect_pii_spans(
        spark, *texts, "routing 011000015, not 011000016", "Amex 3782 822463 10005"
    ) == [
        [("ssn", "123-45-6789", 0.65)],
        [],
        [],
        [("ip", "1.2.3.4", 0.45)],
        [("ip", "1.2.3.4", 0.95)],
        [("routing", "011000015", 0.5)],
        [("short_card", "3782 822463 10005", 0.65)],
    ]


def test_fallback_patterns_apply_only_when_primary_patterns_miss(spark):
    assert detect_pii_spans(
        spark, f"{CARD} 12/29", "+1 (202) 555-0100", "(202) 555-0100"
    ) == [
        [("embedded_card", CARD, 0.5)],
        [("phone", "+1 (202) 555-0100", 0.65)],
        [("local_phone", "(202) 555-0100", 0.45)],
    ]


def test_handles_long_character_runs_and_many_spans(spark):
    long_run_spans, repeated_spans = detect_pii_spans(
        spark, f"{'7' * 200_000} {'a' * 200_000} x@{'b.' * 50_000}c", "é😀 u@v.w" * 3000
    )
    assert [(kind, len(text)) for kind, text, _ in long_run_spans] == [
        ("email", 100_003)
    ]
    assert repeated_spans == [("email", "u@v.w", 0.85)] * 3000


def test_masking_merges_overlaps_and_preserves_other_data(spark):
    rows = [
        (1, f"😀 a@b.cd\ufeff, {CARD}."),
        (2, "root@10.0.0.1 ok"),
        (3, generate_text(3, 50)),
        *edge_case_rows("to a@b.cd"),
    ]
    docs = make_documents(spark, rows)
    expected = [
        (1, "😀 [EMAIL]\ufeff, [CARD]."),
        (2, "[EMAIL] ok"),
        rows[2],
        *edge_case_rows("to [EMAIL]"),
    ]
    assert to_sorted_tuples(pii.mask_pii(docs)) == to_sorted_tuples(
        make_documents(spark, expected)
    )


def test_handles_empty_input_and_avoids_shuffles_and_python_udfs(spark, data_dirs):
    assert pii.find_pii(make_documents(spark, [])).isEmpty()
    assert not re.search(
        "Exchange|Python|Arrow",
        get_physical_plan(jobs.personal_data_audit(spark, data_dirs["sf0.001"])),
    )
