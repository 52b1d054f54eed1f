"""Column expressions and joins shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    element_at,
    flatten,
    lit,
    make_valid_utf8,
    sequence,
    size,
    struct,
    transform,
    zip_with,
)

from ebbline.operators.joins import sparse_join
from ebbline.sources.scratch import materialize

_SCAN_BLOCK = 256


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with the Unicode replacement character."""
    return coalesce(make_valid_utf8(text), lit(""))


def document_key(docs: DataFrame) -> Column:
    """Build a non-null join key that distinguishes documents with the same ID but different text."""
    return struct(
        docs["doc_id"].alias("doc_id"), F.hash(docs["text"]).alias("revision")
    )


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join `docs` on `document_key` with the single-column `excluded_keys`. Retained text is rarely shuffled."""
    keyed_docs = docs.select(
        document_key(docs).alias("identity"), struct("*").alias("row")
    )
    return sparse_join(
        keyed_docs,
        materialize(excluded_keys.toDF("identity")),
        ["identity"],
        "left_anti",
    ).select("row.*")


def column_type(df: DataFrame, name: str) -> str:
    """Return a column's data type as a DDL string."""
    return df.schema[name].dataType.simpleString()


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark otherwise re-evaluates it per call of a capturing lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the cumulative sum or maximum of an array of non-negative integers, with a leading 0.

    Appending to an array copies it, so this uses a two-level prefix scan: within blocks, then over block totals.
    """

    def last(values: Column) -> Column:
        return element_at(values, -1)

    def prefix_scan(values: Column) -> Column:
        return aggregate(
            values,
            array(lit(0)),
            lambda acc, x: array_append(acc, combine(last(acc), x)),
        )

    def scan_blocks(values: Column) -> Column:
        block_starts = sequence(lit(1), size(values) + 1, lit(_SCAN_BLOCK))
        return transform(
            block_starts, lambda start: prefix_scan(F.slice(values, start, _SCAN_BLOCK))
        )

    def apply_carry(block: Column, carry: Column) -> Column:
        return transform(
            F.slice(block, 2, _SCAN_BLOCK), lambda total: combine(carry, total)
        )

    def merge_blocks(blocks: Column) -> Column:
        return flatten(
            zip_with(
                blocks,
                F.slice(prefix_scan(transform(blocks, last)), 1, size(blocks)),
                apply_carry,
            )
        )

    return array_prepend(bind_once(bind_once(numbers, scan_blocks), merge_blocks), 0)
