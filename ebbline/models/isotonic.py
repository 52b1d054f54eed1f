"""Isotonic regression of a proportion using the pool adjacent violators algorithm (PAVA).

Adjacent violators always end up in the same step, regardless of the surrounding points. Range partitions can
therefore be pooled independently, and the results pooled again in fewer, wider partitions. Proportions are
compared as exact fractions.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from ebbline.session import register_pickle_by_value
from ebbline.sources.scratch import materialize

register_pickle_by_value(__name__)

POINTS_PER_TASK = 250_000

_STEP_SCHEMA = "low DOUBLE, high DOUBLE, trials BIGINT, hits BIGINT"


def fit_isotonic_regression(
    points: DataFrame, points_per_task: int = POINTS_PER_TASK
) -> DataFrame:
    """Fit a non-decreasing step function and return each step's `low` and `high` bounds, `trials` and `hits`.

    `points` must have one row per `value`, with its `trials` and `hits`. The hit rate strictly increases between steps.
    """
    steps = materialize(
        points.select("value", "value", "trials", "hits").toDF(
            "low", "high", "trials", "hits"
        )
    )
    max_partitions = math.inf
    while max_partitions:
        num_partitions = min(
            max(math.ceil(steps.count() / points_per_task), 1), max_partitions
        )
        steps = materialize(
            steps.repartitionByRange(num_partitions, "low")
            .sortWithinPartitions("low")
            .mapInArrow(_pool_adjacent_violators, _STEP_SCHEMA)
        )
        max_partitions = num_partitions // 2
    return steps


def _pool_adjacent_violators(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    steps = []
    for batch in batches:
        for low, high, trials, hits in zip(*batch.to_pydict().values()):
            while steps and steps[-1][3] * trials >= hits * steps[-1][2]:
                low, _, prev_trials, prev_hits = steps.pop()
                trials = trials + prev_trials
                hits = hits + prev_hits
            steps.append((low, high, trials, hits))
    if steps:
        yield pa.record_batch(
            list(map(pa.array, zip(*steps))), ["low", "high", "trials", "hits"]
        )
