"""Time series helpers: latest event time and date, and gap filling by day, week or period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    explode,
    lead,
    lit,
    make_interval,
    row_number,
    sequence,
    unix_date,
    when,
)

from ebbline.names import DATE, TIME


def latest_time(events: DataFrame) -> int:
    """Return the maximum event time as an integer, so filters that use it are pushed down to the Parquet scan.

    Returns 0 if no event has a timestamp; in that case no event passes a time filter, regardless of its bounds.
    """
    return events.agg(F.max(TIME)).first()[0] or 0


def latest_date(events: DataFrame) -> Column:
    """Return the maximum event date as a literal column."""
    return date_from_unix_date(
        lit(events.agg(unix_date(F.max(DATE))).first()[0]).cast("int")
    )


def global_window() -> WindowSpec:
    """Return a single-partition window. Use only for small summaries with one row per day, week, band or country."""
    return Window.partitionBy(lit(0))


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    index_col: str,
    step: int = 1,
    start: Column | None = None,
    stop: Column | None = None,
) -> DataFrame:
    """Add zero-filled rows so each group has a row at every `step` of the date or integer column `index_col`.

    Each series runs from `start` to `stop`, which default to the group's first and last index values.
    """
    window = (Window.partitionBy(*keys) if keys else global_window()).orderBy(index_col)
    current = col(index_col)
    span_start = (
        current
        if start is None
        else when(row_number().over(window) == 1, start).otherwise(current)
    )
    span_end = coalesce(
        lead(index_col).over(window) - step, current if stop is None else stop
    )
    step_expr = (
        make_interval(days=lit(step))
        if dict(df.dtypes)[index_col] == "date"
        else lit(step)
    )

    spans = df.withColumns({"_first": span_start, "_last": span_end})
    filled = spans.withColumn("_at", explode(sequence("_first", "_last", step_expr)))
    measure_cols = [name for name in df.columns if name not in (*keys, index_col)]
    return filled.select(
        *keys,
        col("_at").alias(index_col),
        *(
            when(col("_at") == current, col(name)).otherwise(0).alias(name)
            for name in measure_cols
        ),
    )
