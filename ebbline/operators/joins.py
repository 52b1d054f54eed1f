"""Skew-resistant joins for data with hot keys.

Size estimates only select the join strategy; they never affect the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    get,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from ebbline.names import USER
from ebbline.sources.scratch import checkpoint

MAX_BROADCAST_BYTES = 128 * 1024 * 1024
MAX_SALTED_KEYS = 10_000
MAX_SALTS = 10_000
ROWS_PER_SALT = 2_000

_DEDUP_SALTS = 256

# The join key bitmap has a fixed size of 2**29 bits, stored as at most this many rows of eight 64-bit words.
_BITMAP_ROWS = 2**20
_BITMAP_WORDS = 8
_BITMAP_BITS = _BITMAP_ROWS * _BITMAP_WORDS * 64


def upsert(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert `updates` into `target` on `key`. Matched rows are replaced in full, even by null values.

    `target` must be materialized. Its rows are shuffled only if they may match and the updated keys are too
    large to broadcast.
    """
    updates = checkpoint(updates)
    return sparse_join(target, updates.select(key), [key], "left_anti").unionByName(
        updates
    )


def broadcast_if_small(
    lookup: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a materialized `lookup` if it fits in `max_bytes`; otherwise its join will shuffle."""
    return broadcast(lookup) if _size_in_bytes(lookup) <= max_bytes else lookup


def filter_to_users(
    rows: DataFrame, users: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Filter materialized `rows` to exactly those whose user is in `users`. Null users never match.

    A small ID set is broadcast. A large one is encoded as a bitmap that drops most non-matching rows before the
    shuffle; the remaining rows go through a semi join that salts high-volume users.
    """
    user_ids = checkpoint(users.select(USER).distinct())
    if _size_in_bytes(user_ids) <= max_bytes:
        return rows.join(broadcast(user_ids), USER, "left_semi")
    candidates = prefilter_by_bitmap(rows, user_ids, USER)
    row_counts = checkpoint(
        candidates.groupBy(USER)
        .agg(count("*").alias("_rows"))
        .join(user_ids, USER, "left_semi")
    )
    return salted_join(candidates, row_counts, USER, size="_rows", how="left_semi")


def sparse_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Run a `left` or `left_anti` join of wide `rows` to a `lookup` that matches only some of them.

    Both inputs must be materialized. A small lookup is broadcast. For a larger one, only a bitmap of its keys is
    broadcast, and only rows that pass the bitmap filter are shuffled. If the lookup has more keys than the bitmap
    has bits, all rows are shuffled.
    """
    if how not in ("left", "left_anti"):
        raise ValueError(
            "a sparse join keeps the rows without a match, so it must be left or left_anti"
        )
    if _size_in_bytes(lookup) <= max_bytes:
        return rows.join(broadcast(lookup), keys, how)
    if lookup.count() > _BITMAP_BITS:
        return rows.join(lookup, keys, how)
    # Align the join key types, because equal numbers of different widths hash differently.
    lookup_keys = lookup.select(
        *(col(key).try_cast(rows.schema[key].dataType.simpleString()) for key in keys)
    )
    bitmap, is_bit_set = _build_bitmap(lookup_keys, keys)
    candidates, unmatched = (
        rows.join(bitmap, is_bit_set, join_type)
        for join_type in ("left_semi", "left_anti")
    )
    return candidates.join(lookup, keys, how).unionByName(
        unmatched, allowMissingColumns=True
    )


def deduplicate_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate on `keys`. Streams have no map-side deduplication, so they get a salted pass first to avoid skew."""
    if rows.isStreaming:
        salted = rows.withColumn("_salt", spark_partition_id() % _DEDUP_SALTS)
        rows = salted.dropDuplicates([*keys, "_salt"]).drop("_salt")
    return rows.dropDuplicates(list(keys))


def add_group_aggregates(rows: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Add aggregates per non-null `key` to materialized `rows`, like a window function but without the skew."""
    group_stats = checkpoint(
        rows.groupBy(key).agg(count("*").alias("_rows"), *aggregates)
    )
    return salted_join(rows, group_stats, key, size="_rows").drop("_rows")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    size: str,
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join materialized `rows` to a `lookup` with one row per key and its matching row count in column `size`.

    Each hot key is spread over up to MAX_SALTS salts, and only the lookup rows for hot keys are replicated. Any
    other key is either small or accounts for at most 1/MAX_SALTED_KEYS of all rows. `lookup` is read more than
    once, so it should be checkpointed.
    """
    hot_keys = (
        lookup.filter(col(size) > rows_per_salt)
        .orderBy(desc(size), key)
        .limit(MAX_SALTED_KEYS)
    )
    required_salts = least(ceil(col(size) / rows_per_salt), lit(MAX_SALTS))
    salt_counts = broadcast(hot_keys.select(key, required_salts.alias("_salts")))
    num_salts = coalesce("_salts", lit(1))
    # Hash the partition ID too, so exact duplicates are also spread out. It is stable across task retries.
    hashed_rows = rows.withColumn(
        "_salt", xxhash64(spark_partition_id(), *rows.columns)
    )
    salted_rows = hashed_rows.join(salt_counts, key, "left").withColumn(
        "_salt", pmod("_salt", num_salts)
    )
    salted_lookup = lookup.join(salt_counts, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_rows.drop("_salts")
        .join(salted_lookup.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )


def prefilter_by_bitmap(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Keep `rows` whose `key` is in `lookup` without shuffling them. Hash collisions can cause false positives."""
    return rows.join(*_build_bitmap(lookup, [key]), "left_semi")


def _build_bitmap(lookup: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, Column]:
    """Return a broadcast bitmap of the lookup keys and a join condition that tests whether a row's bit is set."""
    key_hash = xxhash64(*keys)
    mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, 64).cast("int")
    )
    word_index = pmod(shiftright(key_hash, 8), _BITMAP_WORDS).cast("int")
    row_index = pmod(shiftright(key_hash, 16), _BITMAP_ROWS)
    words = array(
        *(
            bit_or(when(word_index == i, mask).otherwise(0))
            for i in range(_BITMAP_WORDS)
        )
    )
    bitmap = lookup.groupBy(row_index.alias("_line")).agg(words.alias("_words"))
    is_bit_set = (row_index == col("_line")) & (
        get("_words", word_index).bitwiseAND(mask) != 0
    )
    return broadcast(bitmap), is_bit_set


def _size_in_bytes(rows: DataFrame) -> int:
    """Estimate the size of `rows` in a join hash table: variable-length data plus fixed overhead per row and value."""
    column_sizes = (
        _estimate_bytes(rows[field.name], field.dataType) for field in rows.schema
    )
    return rows.agg(F.sum(sum(column_sizes, lit(48)))).first()[0] or 0


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    overhead = lit(16).cast("long")
    if isinstance(kind, StringType | BinaryType):
        return overhead + zeroifnull(octet_length(value))
    if isinstance(kind, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in kind),
            overhead,
        )
    if isinstance(kind, ArrayType):
        return zeroifnull(
            aggregate(
                value,
                overhead,
                lambda acc, item: acc + _estimate_bytes(item, kind.elementType),
            )
        )
    return overhead
