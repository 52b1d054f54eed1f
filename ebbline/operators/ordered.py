"""Running totals, exact ranks and exact medians over groups of any size.

A window function processes each group in a single task. Here the rows are range-partitioned instead (their only
shuffle), so a large group is split across many slices. Each slice is aggregated locally and then merged with the
partial aggregates of the other slices.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from ebbline.functions.batches import group_start_mask, group_consecutive_rows
from ebbline.session import register_pickle_by_value
from ebbline.sources.scratch import checkpoint

register_pickle_by_value(__name__)

# A slice is at most 2**20 consecutive rows of one partition.
_SLICE_BITS = 20

SliceAggregator = Callable[[pa.Array, np.ndarray], pa.Array]


class WindowAggregate(NamedTuple):
    """An aggregate over a window frame from the start of a group to `frame_end`.

    `in_slice` computes the local result from a slice's values and group-start mask, and `merge` combines that
    result with the `aggregate` of the other slices.
    """

    value: Column | str
    in_slice: SliceAggregator
    aggregate: Callable[[str], Column]
    merge: Callable[[Column, Column], Column]
    frame_end: int = -1


def sum_before(value: Column | str) -> WindowAggregate:
    """Sum an integer column over the group's preceding rows; 0 for the first row."""
    return WindowAggregate(
        _to_column(value).cast("long"),
        _exclusive_prefix_sums,
        F.sum,
        lambda local, carry: local + zeroifnull(carry),
    )


def sum_of_group(value: Column | str) -> WindowAggregate:
    """Sum an integer column over the entire group."""
    long_value = _to_column(value).cast("long")
    return WindowAggregate(
        long_value,
        _group_sums,
        F.sum,
        lambda local, carry: coalesce(carry, local),
        Window.unboundedFollowing,
    )


def min_before(value: Column | str) -> WindowAggregate:
    """Take the minimum over the group's preceding rows; null if they have no non-null value."""
    return WindowAggregate(
        value, partial(_exclusive_prefix_extrema, greatest=False), F.min, least
    )


def max_before(value: Column | str) -> WindowAggregate:
    """Take the maximum over the group's preceding rows; null if they have no non-null value."""
    return WindowAggregate(
        value, partial(_exclusive_prefix_extrema, greatest=True), F.max, F.greatest
    )


def add_window_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **folds: WindowAggregate
) -> DataFrame:
    """Add one column per aggregate in `folds`, partitioned by `keys`. `order_by` must have no ties within a group."""
    sorted_rows = rows.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    value_cols = (_to_column(spec.value).alias(name) for name, spec in folds.items())
    slice_id = shiftright(monotonically_increasing_id(), _SLICE_BITS)
    # Range bounds are sampled, so checkpoint to keep the slices consistent across both reads.
    sliced = checkpoint(sorted_rows.select("*", *value_cols, slice_id.alias("_slice")))
    join_key = struct("_slice", *keys).alias("_piece")

    # Only a slice's first and last groups can span slices, so each slice has at most two partial aggregate rows.
    boundary_rows = sliced.select("_slice", *keys, *folds)
    if keys:
        boundary_rows = boundary_rows.mapInArrow(
            partial(_filter_boundary_groups, list(keys)),
            boundary_rows.schema.toNullable(),
        )
    partial_aggs = boundary_rows.groupBy("_slice", *keys).agg(
        *(spec.aggregate(name).alias(name) for name, spec in folds.items())
    )
    group_window = Window.partitionBy(*keys or [lit(0)])
    carry_exprs = (
        spec.aggregate(name).over(
            group_window.orderBy("_slice").rowsBetween(
                Window.unboundedPreceding, spec.frame_end
            )
        )
        for name, spec in folds.items()
    )
    carry_lookup = partial_aggs.select(
        join_key,
        struct(*(expr.alias(name) for name, expr in zip(folds, carry_exprs))).alias(
            "_carried"
        ),
        F.count("*").over(group_window).alias("_pieces"),
    )
    carry_lookup = broadcast(carry_lookup.filter(col("_pieces") > 1))

    slice_aggregators = {name: spec.in_slice for name, spec in folds.items()}
    local_aggs = sliced.mapInArrow(
        partial(_aggregate_slices, list(keys), slice_aggregators),
        sliced.schema.toNullable(),
    )
    merged_cols = (
        spec.merge(col(name), col("_carried")[name]).alias(name)
        for name, spec in folds.items()
    )
    return (
        local_aggs.select("*", join_key)
        .join(carry_lookup, "_piece", "left")
        .select(*rows.columns, *merged_cols)
    )


def rank_values(
    histogram: DataFrame, keys: Sequence[str], value: str, count: Column | str
) -> DataFrame:
    """Add `rows_below` and `rows_in_group` to a histogram with one count per distinct value in each group."""
    return add_window_aggregates(
        histogram,
        keys,
        [value],
        rows_below=sum_before(count),
        rows_in_group=sum_of_group(count),
    )


def value_at(value: str, position: Column) -> Column:
    """Aggregate `rank_values` output to the value at a 1-based position in ascending order."""
    return F.max(when(col("rows_below") < position, col(value)))


def median(value: str) -> Column:
    """Aggregate `rank_values` output to the exact median, averaging the two middle values for an even count."""
    group_size = col("rows_in_group")
    return (
        value_at(value, shiftright(group_size + 1, 1)) / 2
        + value_at(value, shiftright(group_size, 1) + 1) / 2
    )


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _iter_slices(
    keys: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each slice as a single batch, with a mask marking the first row of each group."""
    for _, slice_batches in group_consecutive_rows(batches, "_slice"):
        rows = pa.concat_batches(list(slice_batches))
        yield rows, group_start_mask(rows, keys)


def _filter_boundary_groups(
    keys: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, starts in _iter_slices(keys, batches):
        group_ids = np.cumsum(starts)
        yield rows.filter((group_ids == 1) | (group_ids == group_ids[-1]))


def _aggregate_slices(
    keys: list[str],
    folds: Mapping[str, SliceAggregator],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for rows, starts in _iter_slices(keys, batches):
        columns = {
            name: folds[name](rows[name], starts) if name in folds else rows[name]
            for name in rows.schema.names
        }
        yield pa.record_batch(columns)


def _exclusive_prefix_sums(values: pa.Array, starts: np.ndarray) -> pa.Array:
    filled_values = values.fill_null(0).to_numpy()
    prefix_sums = np.cumsum(filled_values) - filled_values
    return pa.array(prefix_sums - prefix_sums[starts][np.cumsum(starts) - 1])


def _group_sums(values: pa.Array, starts: np.ndarray) -> pa.Array:
    offsets = np.flatnonzero(starts)
    group_ids = np.cumsum(starts) - 1
    has_non_null = np.logical_or.reduceat(
        values.is_valid().to_numpy(zero_copy_only=False), offsets
    )
    return pa.array(
        np.add.reduceat(values.fill_null(0).to_numpy(), offsets)[group_ids],
        mask=~has_non_null[group_ids],
    )


def _exclusive_prefix_extrema(
    values: pa.Array, starts: np.ndarray, greatest: bool
) -> pa.Array:
    sort_table = pa.table(
        {str(i): leaf for i, leaf in enumerate(_flatten_sort_keys(values))}
    )
    sort_keys = [(name, "ascending") for name in sort_table.column_names]
    sorted_indices = pc.sort_indices(
        sort_table, sort_keys, null_placement="at_start"
    ).to_numpy()
    indices_by_rank = sorted_indices if greatest else sorted_indices[::-1]
    ranks = np.where(
        values.is_valid().to_numpy(zero_copy_only=False),
        np.argsort(indices_by_rank),
        -1,
    )
    # Offset each group's ranks above those of earlier groups so a single running maximum resets at each group.
    offsets = np.cumsum(starts) * (len(values) + 1)
    max_prior_ranks = np.roll(np.maximum.accumulate(ranks + offsets) - offsets, 1)
    return values.take(
        pa.array(indices_by_rank[max_prior_ranks], mask=starts | (max_prior_ranks < 0))
    )


def _flatten_sort_keys(values: pa.Array) -> list[pa.Array]:
    """Recursively flatten structs into leaf arrays to use as sort keys. Null structs sort first."""
    if not pa.types.is_struct(values.type):
        return [values]
    return [
        values.is_valid(),
        *(leaf for field in values.flatten() for leaf in _flatten_sort_keys(field)),
    ]
