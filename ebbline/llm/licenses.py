"""License notice detection with an exact set-similarity join, using only built-in Spark functions.

A text block matches a template if it contains a given fraction of the template's distinct words, in any order.
Words are sorted by ascending corpus frequency so that the prefix, length and positional filters of Xiao, Wang, Lin
and Yu (2008) prune most candidate pairs without false negatives.
"""

import math
import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_position,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    forall,
    get,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from ebbline.llm.columns import bind_once
from ebbline.sources.frames import create_small_df
from ebbline.sources.scratch import materialize

MIN_CONTAINMENT = 0.9

# Applied to lowercased text. Matches ASCII letters, digits and any non-ASCII character.
WORD_PATTERN = r"[0-9a-z\x{80}-\x{10FFFF}]+"

# A block ends at a blank line or a line break after the end of a sentence. A wrapped sentence stays in one block.
BLOCK_END_PATTERN = r"\n(?:(?<=[.!?]\n|[.!?][ \r]\n)|[ \t\r]*+\n)"

# Maps phrases to license labels. A phrase matches wherever its words appear consecutively.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


class Template(NamedTuple):
    """A sentence that identifies a license."""

    label: str
    text: str

    @property
    def words(self) -> frozenset[str]:
        return frozenset(_split_words(self.text))


# Standard notices and distinctive sentences from the license texts.
TEMPLATES = (
    Template("mit", "Released under the MIT License"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    Template("apache-2", "Licensed under the Apache License, Version 2.0"),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose",
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    Template("epl", "under the terms of the Eclipse Public License"),
    Template("gpl-2", "under the GNU General Public License, version 2"),
    Template("gpl-3", "under the GNU General Public License, version 3"),
    Template("lgpl-2.1", "under the GNU Lesser General Public License, version 2.1"),
    Template("lgpl-3", "under the GNU Lesser General Public License, version 3"),
    Template("agpl-3", "under the GNU Affero General Public License, version 3"),
    Template("cc-by", "Creative Commons Attribution License"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike License"),
    Template("cc-by-sa", "Licensed under CC BY-SA"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial License"),
    Template("cc-by-nc", "Licensed under CC BY-NC"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives License"),
    Template("cc0", "CC0 1.0 Universal"),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Template("all-rights-reserved", "All rights reserved"),
)


def find_notices(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return all block-template matches: `doc_id`, zero-based `block` and `template`, `label` and `containment`.

    Null or empty text produces no matches. Rows with null or duplicate ids are matched normally.
    """
    blocks = _materialize_blocks(docs, templates, {})
    return _join_templates(blocks, templates, min_containment).drop("row", "implies")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return a license summary for each row of `docs`, including rows with null or duplicate ids.

    `n_words` is the word count, and `places` lists the zero-based start `word` and `label` of each phrase match.
    `labels` holds the sorted labels of matching phrases and templates. If a block matches two templates and one is
    a subset of the other (e.g. the GPL and LGPL notices), only the longer counts. `score` is 1 if a phrase matches,
    otherwise the highest containment. Text with no matches, including null or empty text, has no labels and scores 0.
    """
    blocks = _materialize_blocks(docs, templates, phrases)
    most_specific_labels = array_except(
        collect_set("label"), flatten(collect_set("implies"))
    )
    matched = (
        _join_templates(blocks, templates, min_containment)
        .groupBy("row", "block")
        .agg(most_specific_labels.alias("labels"), F.max("containment").alias("score"))
        .groupBy("row")
        .agg(
            flatten(collect_set("labels")).alias("labels"),
            F.max("score").alias("score"),
        )
    )
    return blocks.join(matched, "row", "left").select(
        "doc_id",
        "n_words",
        "places",
        sort_array(array_union("places.label", coalesce("labels", array()))).alias(
            "labels"
        ),
        when(F.size("places") > 0, 1.0)
        .otherwise(coalesce("score", lit(0.0)))
        .alias("score"),
    )


def _materialize_blocks(
    docs: DataFrame, templates: Sequence[Template], phrases: Mapping[str, str]
) -> DataFrame:
    """Tokenize the text in a single scan. Blocks keep only template vocabulary, since other words cannot match."""
    vocabulary = sorted(_build_vocabulary(templates))
    blocks = split(lower(coalesce("text", lit(""))), BLOCK_END_PATTERN)
    all_words = transform(
        blocks, lambda block: regexp_extract_all(block, lit(WORD_PATTERN), 0)
    )
    tokenized = docs.select("doc_id", all_words.alias("all"))
    vocab_words = transform(
        "all",
        lambda words: array_distinct(
            F.filter(words, lambda word: word.isin(vocabulary))
        ),
    )
    return materialize(
        tokenized.select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            aggregate(
                "all", lit(0).cast("long"), lambda acc, words: acc + F.size(words)
            ).alias("n_words"),
            bind_once(
                flatten("all"), lambda words: _find_phrase_positions(words, phrases)
            ).alias("places"),
            vocab_words.alias("blocks"),
        )
    )


def _find_phrase_positions(words: Column, phrases: Mapping[str, str]) -> Column:
    empty = array().cast("array<struct<word: bigint, label: string>>")

    def find_phrase(phrase: list[str], label: str) -> Column:
        def matches_at(start: Column) -> Column:
            return reduce(
                and_,
                (
                    get(words, start + offset) == word
                    for offset, word in enumerate(phrase)
                ),
            )

        starts = F.filter(sequence(lit(0), F.size(words) - 1), matches_at)
        matches = transform(
            starts,
            lambda i: struct(i.cast("long").alias("word"), lit(label).alias("label")),
        )
        has_all_words = forall(lit(phrase), lambda word: array_contains(words, word))
        return when(has_all_words, matches).otherwise(empty)

    return sort_array(
        concat(
            empty,
            *(
                find_phrase(_split_words(phrase), label)
                for phrase, label in phrases.items()
            )
        )
    )


def _join_templates(
    blocks: DataFrame, templates: Sequence[Template], min_containment: float
) -> DataFrame:
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    # Safe to collect: at most one row per template word, regardless of corpus size.
    counts = dict(
        blocks.select(explode(flatten("blocks")).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    words_by_frequency = sorted(
        _build_vocabulary(templates), key=lambda word: (-counts.get(word, 0), word)
    )
    postings = _build_prefix_postings(templates, words_by_frequency, min_containment)
    min_overlap = min((posting.needed for posting in postings), default=1)

    def get_rank(word: Column) -> Column:
        """Rank a word so that rare words sort first. Scanning frequent words first keeps the average lookup short."""
        return -array_position(split(lit(" ".join(words_by_frequency)), " "), word)

    size, threshold = F.size("ranks"), col("needed")
    probes = (
        blocks.select("row", "doc_id", posexplode("blocks").alias("block", "words"))
        .filter(F.size("words") >= min_overlap)
        .select(
            "row",
            "doc_id",
            "block",
            sort_array(transform("words", get_rank)).alias("ranks"),
        )
        .select(
            "*",
            posexplode(F.slice("ranks", 1, size - min_overlap + 1)).alias(
                "position", "rank"
            ),
        )
    )
    index = broadcast(create_small_df(blocks.sparkSession, postings, _Posting.SCHEMA))
    length_filter = size >= threshold
    # Starting at the first shared word, both sides need enough remaining words to reach the overlap threshold.
    positional_filter = (
        least(
            size - col("position"), F.size("template_ranks") - col("template_position")
        )
        >= threshold
    )
    overlap = F.size(array_intersect("ranks", "template_ranks"))
    return (
        probes.join(index, "rank")
        .filter(length_filter & positional_filter & (overlap >= threshold))
        .withColumn("containment", overlap / F.size("template_ranks"))
        .select("row", "doc_id", "block", "template", "label", "implies", "containment")
        .distinct()
    )


class _Posting(NamedTuple):
    """An inverted index entry for a template prefix word. `implies` lists other labels whose templates it subsumes."""

    rank: int
    template_position: int
    template_ranks: list[int]
    needed: int
    template: int
    label: str
    implies: list[str]

    SCHEMA = """
        rank BIGINT, template_position INT, template_ranks ARRAY<BIGINT>, needed INT, template INT, label STRING,
        implies ARRAY<STRING>"""


def _build_prefix_postings(
    templates: Sequence[Template], words_by_frequency: list[str], min_containment: float
) -> list[_Posting]:
    """Index each template's rarest `size - threshold + 1` words. Any matching block must contain at least one."""
    rank_by_word = {
        word: -position for position, word in enumerate(words_by_frequency, 1)
    }
    tokenized = [(template.label, template.words) for template in templates]
    postings = []
    for template_id, (label, words) in enumerate(tokenized):
        ranks = sorted(rank_by_word[word] for word in words)
        threshold = math.ceil(round(min_containment * len(ranks), 9))
        implies = sorted(
            {
                other_label
                for other_label, other_words in tokenized
                if other_words < words
            }
            - {label}
        )
        prefix = ranks[: len(ranks) - threshold + 1]
        postings += [
            _Posting(rank, i, ranks, threshold, template_id, label, implies)
            for i, rank in enumerate(prefix)
        ]
    return postings


def _build_vocabulary(templates: Sequence[Template]) -> frozenset[str]:
    return frozenset().union(*(template.words for template in templates))


def _split_words(text: str) -> list[str]:
    return re.findall("[0-9a-z\x80-\U0010ffff]+", text.lower())
