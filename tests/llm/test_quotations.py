"""Tests for reconstructing conversation threads from quoted text. All messages and names are synthetic."""

import random
from collections import Counter
from datetime import UTC, datetime

from ebbline import cli
from ebbline.llm import jobs, quotations
from ebbline.llm.inputs import SCHEMAS
from ebbline.sources.frames import create_small_df
from tests.llm.corpus import generate_text, add_clashing_columns
from tests.support import to_sorted_tuples

MESSAGES_SCHEMA = "message_id BIGINT, sent_at BIGINT, role STRING, text STRING"


def run_link_replies(spark, rows):
    return quotations.link_replies(
        add_clashing_columns(create_small_df(spark, rows, MESSAGES_SCHEMA))
    )


def test_split_by_quote_level_strips_attribution_lines():
    text = "Top 2 > 1.\r\n\r\nOn Monday, Bo wrote:\n\n> Al wrote:\n> > old\n>>words\n> newer\nShe wrote:\nthis"
    assert quotations.split_by_quote_level(text) == {
        0: "Top 2 > 1.\n\nShe wrote:\nthis",
        1: "newer",
        2: "old\nwords",
    }


def test_builds_expected_threads_and_transcripts(spark, many_partitions):
    rows = [
        (9, 1, "user", "My kettle will not boil. What should I try first?"),
        (8, 2, "user", "Where do the trains stop at night?"),
        (
            7,
            3,
            "assistant",
            "Al wrote:\n> my kettle WILL\n> not boil. What should\n> I try first?\nCheck the fuse.",
        ),
        (6, 4, "assistant", "Check the fuse.\n> Where do the trains stop at night?"),
        # Two messages match the quote, so the second-level quote breaks the tie.
        (
            5,
            5,
            "user",
            "It works!\n> Check the fuse.\n>> My kettle will not boil. What should I try first?",
        ),
        (
            4,
            6,
            "assistant",
            "> What should I try first?\nWater.\n> something nobody ever said",
        ),
        # The parent is missing from the mailbox, so the reply links to the grandparent.
        (
            3,
            7,
            "user",
            "> A reply that was lost.\n>> Where do the trains stop at night?\nThanks",
        ),
        (
            2,
            0,
            "user",
            "> Where do the trains stop at night?\nToo early to be a reply.",
        ),
    ]
    turns = run_link_replies(spark, rows)
    assert to_sorted_tuples(turns.drop("role")) == [
        (2, 0, 2, None, "Too early to be a reply."),
        (8, 0, 8, None, "Where do the trains stop at night?"),
        (8, 1, 6, 8, "Check the fuse."),
        (8, 2, 3, 8, "Thanks"),
        (9, 0, 9, None, "My kettle will not boil. What should I try first?"),
        (9, 1, 7, 9, "Check the fuse."),
        (9, 2, 5, 7, "It works!"),
        (9, 3, 4, 9, "Water."),
    ]
    last_part = [
        {"role": "user", "content": "It works!"},
        {"role": "assistant", "content": "Water."},
    ]
    assert to_sorted_tuples(quotations.build_transcripts(turns, max_turns=2))[-1] == (
        9,
        1,
        last_part,
    )


def find_parent_by_brute_force(
    earlier_messages: list[list[list[str]]], levels: list[list[str]]
) -> int | None:
    """Return the parent id, if any. A message is three sentence lists, one per quote level; its id is its send order."""

    def find_latest(predicate) -> int | None:
        return max(
            (
                message_id
                for message_id, message in enumerate(earlier_messages)
                if predicate(message)
            ),
            default=None,
        )

    for quote, nested_quote in zip(levels[1:], [levels[2], []]):
        context_match = find_latest(
            lambda message: quote
            and nested_quote
            and message[:2] == [quote, nested_quote]
        )
        exact_match = find_latest(lambda message: quote and message[0] == quote)
        votes = Counter(
            find_latest(lambda message: sentence in message[0]) for sentence in quote
        )
        most_quoted = max(
            votes.keys() - {None},
            key=lambda source_id: (votes[source_id], source_id),
            default=None,
        )
        if candidates := [
            source_id
            for source_id in (context_match, exact_match, most_quoted)
            if source_id is not None
        ]:
            return candidates[0]
    return None


def test_full_partial_and_unmatched_quotes_agree_with_brute_force(
    spark, many_partitions
):
    rng, mailbox = random.Random(3), []
    sentences = [generate_text(n, 9) for n in range(150)]
    for message_id in range(400):
        parent_body, parent_quote, _ = rng.choice(mailbox) if mailbox else ([], [], [])
        quote = rng.choice(
            [
                parent_body,
                parent_body,
                parent_body[1:],
                rng.sample(sentences, 3),
                [generate_text(1000 + message_id, 9)],
                [],
            ]
        )
        mailbox.append(
            [
                rng.sample(sentences, rng.choice([1, 1, 3])),
                quote,
                rng.choice([parent_quote, []]),
            ]
        )
    texts = [
        "\n".join(">" * depth + " ".join(level) for depth, level in enumerate(levels))
        for levels in mailbox
    ]
    expected = [
        (message_id, find_parent_by_brute_force(mailbox[:message_id], levels))
        for message_id, levels in enumerate(mailbox)
    ]
    turns = run_link_replies(
        spark,
        [(message_id, message_id, None, text) for message_id, text in enumerate(texts)],
    )
    assert to_sorted_tuples(turns, "message_id", "parent_id") == expected


def test_handles_deep_threads_high_fan_out_and_edge_cases(
    spark, many_partitions, either_join
):
    thread = [
        (n, 5, None, f"{generate_text(n, 12)}\n> {generate_text(n - 1, 12)}")
        for n in range(1, 301)
    ]
    sibling_replies = [
        (n, 6, None, f"> {generate_text(1000, 9)}\nMe too") for n in range(1001, 1500)
    ]
    edge_cases = [
        (1000, None, None, generate_text(1000, 50_000)),
        (2000, 1, None, None),
        (2001, 1, "", ">\n" + ">" * 5000),
    ]
    rows = [
        *thread,
        *sibling_replies,
        *edge_cases,
        thread[4],
        (7, 99, None, "a later row with the same id"),
        (None, 1, "", "no id"),
    ]
    assert to_sorted_tuples(
        run_link_replies(spark, rows),
        "conversation_id",
        "turn",
        "message_id",
        "parent_id",
    ) == [
        *((1, n - 1, n, n - 1 or None) for n in range(1, 301)),
        *((1000, n - 1000, n, 1000 if n > 1000 else None) for n in range(1000, 1500)),
        (2000, 0, 2000, None),
        (2001, 0, 2001, None),
    ]


def test_link_replies_handles_empty_input(spark):
    assert run_link_replies(spark, []).isEmpty()


def test_cli_writes_chat_transcripts(spark, tmp_path, monkeypatch):
    monday, tuesday = (datetime(2021, 1, day, tzinfo=UTC) for day in (4, 5))
    rows = [
        (2, monday, "user", "Is it raining?"),
        (1, tuesday, "assistant", "> Is it raining?\nNo."),
    ]
    create_small_df(spark, rows, SCHEMAS["messages"]).write.parquet(
        f"{tmp_path}/messages.parquet"
    )
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(["chat_transcripts", str(tmp_path), "--save", f"{tmp_path}/chats"], [jobs])
    expected_chat = [
        {"role": "user", "content": "Is it raining?"},
        {"role": "assistant", "content": "No."},
    ]
    assert to_sorted_tuples(spark.read.parquet(f"{tmp_path}/chats")) == [
        (2, 0, expected_chat)
    ]
