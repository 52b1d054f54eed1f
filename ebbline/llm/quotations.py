"""Reconstruct conversation threads from email and forum messages by matching quoted text.

A line that starts with `>` is quoted, and each additional `>` goes back one more reply. Quoted passages are
normalised to ignore wrapping, case and punctuation, then hashed and joined to their source messages.
"""

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_remove,
    coalesce,
    col,
    collect_list,
    desc,
    floor,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from ebbline.llm.arrays import rebatch_by_text_size
from ebbline.llm.columns import sanitize_text, column_type
from ebbline.operators import ordered
from ebbline.operators.graph import connected_components
from ebbline.operators.joins import broadcast_if_small, prefilter_by_bitmap
from ebbline.sources.scratch import materialize

# A shorter sentence, such as "Thanks a lot", only matches when it is the entire message.
MIN_SENTENCE_WORDS = 4

TURNS_PER_TRANSCRIPT = 64

_QUOTE_MARKS = re.compile(r"(?:[ \t]*+>)++ ?")
_ATTRIBUTION = re.compile(
    r"(?:wrote|writes|said|schrieb|a écrit|escribió)\b[^:]{0,80}:\s*$"
)
_SENTENCE_END = re.compile(r"[.!?]\s|[。！？]|\n\n")
_WORD = re.compile(r"\w+")

# Passage match types, from highest to lowest confidence.
_MESSAGE_WITH_ITS_QUOTE, _MESSAGE, _SENTENCE = range(3)

_PASSAGE_TYPE = pa.struct(
    {"level": pa.int32(), "kind": pa.int32(), "words": pa.int32(), "digest": pa.int64()}
)


def link_replies(messages: DataFrame) -> DataFrame:
    """Return each message's `conversation_id`, `turn`, `message_id`, `parent_id`, `role` and unquoted `text`.

    The input needs `message_id`, `sent_at` (any orderable type), `role` and `text`. Each quoted passage matches only
    the latest earlier message that wrote it, which avoids a many-to-many join on frequently quoted passages. The
    parent comes from the lowest quote level with a match. Within that level, a full message whose own quote matches
    the next level ranks first, then a full message, then individual sentences. Ties are broken by the most matched
    words, then by the latest message.

    The conversation id is the id of its first message. Turns are numbered from 0 in send order, so a reply always
    follows its parent. Equal timestamps are ordered by id, and null timestamps sort first. Null text is treated as
    empty, rows with a null id are dropped, and duplicate ids keep the earliest row.
    """
    valid_messages = messages.filter(col("message_id").isNotNull())
    valid_messages = valid_messages.select(
        "message_id", "sent_at", "role", sanitize_text().alias("text")
    )
    schema = f"""
        message_id {column_type(valid_messages, "message_id")}, sent_at {column_type(valid_messages, "sent_at")}, role STRING, text STRING,
        passages ARRAY<STRUCT<level: INT, kind: INT, words: INT, digest: BIGINT>>"""
    parsed = _deduplicate_messages(
        materialize(valid_messages.mapInArrow(_parse_messages, schema))
    )
    parents = _find_parents(parsed)
    threads = connected_components(parents.toDF("left", "right")).toDF(
        "message_id", "thread"
    )
    threaded = parsed.join(threads, "message_id", "left").select(
        "message_id", "sent_at", coalesce("thread", "message_id").alias("thread")
    )
    order_by = ["sent_at", "message_id"]
    numbered = ordered.add_window_aggregates(
        threaded,
        ["thread"],
        order_by,
        turn=ordered.sum_before(lit(1)),
        opener=ordered.min_before(struct(*order_by)),
    )
    conversation_id = coalesce("opener.message_id", "message_id").alias(
        "conversation_id"
    )
    turns = numbered.join(parents, "message_id", "left").join(
        parsed.select("message_id", "role", "text"), "message_id"
    )
    return turns.select(
        conversation_id, "turn", "message_id", "parent_id", "role", "text"
    )


def build_transcripts(
    turns: DataFrame, max_turns: int = TURNS_PER_TRANSCRIPT
) -> DataFrame:
    """Group `link_replies` output into chat `messages` (`role`, `content`), one row per `part` of up to `max_turns`."""
    part = floor(col("turn") / max_turns).alias("part")
    sorted_turns = sort_array(
        collect_list(struct("turn", "role", col("text").alias("content")))
    )
    messages = transform(sorted_turns, lambda message: message.dropFields("turn"))
    return turns.groupBy("conversation_id", part).agg(messages.alias("messages"))


def split_by_quote_level(text: str) -> dict[int, str]:
    """Split a message by quote level, with the unquoted text at level 0.

    An attribution line such as "Ana wrote:" is dropped when a deeper quote follows it. Non-adjacent blocks at the
    same level are joined with a blank line.
    """
    blocks = [(0, [])]
    for line in text.replace("\r\n", "\n").split("\n"):
        prefix = _QUOTE_MARKS.match(line)
        level, (previous_level, lines) = prefix[0].count(">") if prefix else 0, blocks[
            -1
        ]
        if level != previous_level:
            while lines and not lines[-1].strip():
                lines.pop()
            if level > previous_level and lines and _ATTRIBUTION.search(lines[-1]):
                lines.pop()
            blocks.append((level, lines := []))
        lines.append(line[prefix.end() :] if prefix else line)
    blocks_by_level = defaultdict(list)
    for level, lines in blocks:
        if block := "\n".join(lines).strip():
            blocks_by_level[level].append(block)
    return {level: "\n\n".join(parts) for level, parts in blocks_by_level.items()}


def _parse_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        parsed = [split_by_quote_level(text) for text in batch["text"].to_pylist()]
        unquoted_text = pa.array([levels.get(0, "") for levels in parsed], pa.string())
        passages = pa.array(
            [sorted(set(_extract_passages(levels))) for levels in parsed],
            pa.list_(_PASSAGE_TYPE),
        )
        yield batch.drop_columns("text").append_column(
            "text", unquoted_text
        ).append_column("passages", passages)


def _extract_passages(
    text_by_level: dict[int, str],
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (level, kind, word count, digest) for each passage. Level 0 passages are the candidate quote sources."""
    sentences_by_level = {
        level: [
            _WORD.findall(sentence) for sentence in _SENTENCE_END.split(text.casefold())
        ]
        for level, text in text_by_level.items()
    }
    words_by_level = {
        level: [word for sentence in sentences for word in sentence]
        for level, sentences in sentences_by_level.items()
    }
    for level, level_words in words_by_level.items():
        passages = [
            (_SENTENCE, sentence)
            for sentence in sentences_by_level[level]
            if len(sentence) >= MIN_SENTENCE_WORDS
        ]
        if level_words:
            passages.append((_MESSAGE, level_words))
        if level_words and words_by_level.get(level + 1):
            passages.append(
                (
                    _MESSAGE_WITH_ITS_QUOTE,
                    [*level_words, ">", *words_by_level[level + 1]],
                )
            )
        for kind, words in passages:
            yield level, kind, len(words), xxhash.xxh3_64_intdigest(
                " ".join(words).encode(), kind
            ) - 2**63


def _deduplicate_messages(parsed: DataFrame) -> DataFrame:
    """Keep the earliest row per id of a materialized input. If few ids repeat, only their texts are shuffled."""
    duplicate_ids = materialize(
        parsed.groupBy("message_id").count().filter(col("count") > 1).drop("count")
    )
    if duplicate_ids.isEmpty():
        return parsed
    duplicate_ids = broadcast_if_small(duplicate_ids)
    earliest = F.min(struct("sent_at", "role", "text", "passages")).alias("earliest")
    deduplicated = materialize(
        parsed.join(duplicate_ids, "message_id", "left_semi")
        .groupBy("message_id")
        .agg(earliest)
    )
    return parsed.join(duplicate_ids, "message_id", "left_anti").unionByName(
        deduplicated.select("message_id", "earliest.*")
    )


def _find_parents(parsed: DataFrame) -> DataFrame:
    """Return the `parent_id` of each `message_id` that has one.

    Full-message matches at the lowest quote level always rank highest, so the first pass matches only those few
    passages. A second pass matches all quotes of the unresolved replies against sources prefiltered by digest.
    """
    min_quote_level = array_min(array_remove("passages.level", 0)).alias("shallowest")
    passages = parsed.select(
        "message_id", "sent_at", min_quote_level, "passages"
    ).select("message_id", "sent_at", "shallowest", inline("passages"))
    is_unquoted = col("level") == 0
    is_full_message = col("kind") != _SENTENCE
    has_parent = col("parent_id").isNotNull()
    replies = materialize(
        _vote_for_parents(
            passages.filter(
                is_full_message & (is_unquoted | (col("level") == col("shallowest")))
            )
        )
    )
    unresolved = replies.filter(~has_parent).select("message_id")
    if not unresolved.isEmpty():
        quotes = materialize(
            prefilter_by_bitmap(passages.filter(~is_unquoted), unresolved, "message_id")
        )
        sources = prefilter_by_bitmap(passages.filter(is_unquoted), quotes, "digest")
        replies = replies.union(
            materialize(
                _vote_for_parents(quotes.union(sources)).join(
                    unresolved, "message_id", "left_semi"
                )
            )
        )
    return replies.filter(has_parent)


def _vote_for_parents(passages: DataFrame) -> DataFrame:
    """Select a `parent_id` (or null) for each `message_id` with quotes, by an as-of join on digest and then a vote."""
    source_message = when(col("level") == 0, struct("sent_at", "message_id"))
    # Sort a message's unquoted text after its quotes to prevent self-matches.
    order_by = ["sent_at", "message_id", desc("level")]
    match_score = when(
        col("source").isNotNull(),
        struct(-col("level"), -col("kind"), "words", "source"),
    )
    return (
        ordered.add_window_aggregates(
            passages.drop("shallowest"),
            ["digest"],
            order_by,
            source=ordered.max_before(source_message),
        )
        .filter(col("level") > 0)
        .groupBy("message_id", "source", "level", "kind")
        .agg(F.sum("words").alias("words"))
        .groupBy("message_id")
        .agg(F.max(match_score)["source"]["message_id"].alias("parent_id"))
    )
