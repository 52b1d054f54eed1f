"""Churn threshold analysis: fixed bands, quantile bands, optimal split points and decision tree rules."""

import re
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    max_by,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from ebbline.functions.numbers import bin_index
from ebbline.models.matrix import (
    COVARIATES,
    LABEL,
    is_training_row,
    prepare_labelled_rows,
)
from ebbline.operators import ordered
from ebbline.sources.scratch import checkpoint

FEATURE = "feature_name"

# Band edges for each mart column in the standard risk report.
BAND_EDGES = {
    "total_sessions": (1, 2, 5, 10, 20),
    "sessions_per_day": (0.25, 0.5, 1, 2),
    "avg_session_duration_seconds": (1, 10, 30, 60),
    "purchase_rate": (0.1, 0.25, 0.5),
}

_USERS_PER_TREE_TASK = 250_000


class _Condition(NamedTuple):
    covariate: str
    above: bool
    threshold: float

    def holds(self) -> Column:
        value = col(self.covariate)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.covariate} {'>' if self.above else '<='} {np.format_float_positional(self.threshold, trim='0')}"


def value_counts(df: DataFrame, features: Sequence[str] = COVARIATES) -> DataFrame:
    """Count `users` and `churned_users` per feature and distinct `value` in a single scan."""
    return (
        df.unpivot(LABEL, list(features), FEATURE, "value")
        .groupBy(FEATURE, "value")
        .agg(
            count("*").alias("users"), count_if(col(LABEL) == 1).alias("churned_users")
        )
    )


def churn_by_fixed_bands(
    mart: DataFrame, edges: Mapping[str, Sequence[float]] = BAND_EDGES
) -> DataFrame:
    """Compute churn rate and lift per band. Lower edges are inclusive, and nulls are assigned to band -1."""
    bands = {
        name: coalesce(bin_index(col(name), splits, or_equal=True), lit(-1))
        for name, splits in edges.items()
    }
    counts = value_counts(
        mart.withColumns({LABEL: col("churned"), **bands}), list(edges)
    )
    band = col("value")
    users = col("users")
    churned = col("churned_users")
    by_feature = Window.partitionBy(FEATURE)
    return counts.select(
        FEATURE,
        band.alias("band"),
        _edge_at(edges, band - 1).alias("lower_edge"),
        _edge_at(edges, band).alias("upper_edge"),
        users,
        churned,
        (churned / users).alias("churn_rate"),
        try_divide(
            churned / users,
            F.sum(churned).over(by_feature) / F.sum(users).over(by_feature),
        ).alias("lift"),
    )


def churn_by_quantile_bands(
    mart: DataFrame, num_bands: int = 10, accuracy: int = 1000
) -> DataFrame:
    """Compute churn rate per quantile band. Band edges are approximate; counts within each band are exact."""
    labelled = prepare_labelled_rows(mart)
    quantiles = [i / num_bands for i in range(1, num_bands)]
    edge_exprs = (
        array_append(percentile_approx(name, quantiles, accuracy), F.max(name))
        for name in COVARIATES
    )
    edges = {
        name: sorted(set(values or ()))
        for name, values in zip(COVARIATES, labelled.agg(*edge_exprs).first())
    }
    counts = value_counts(
        labelled.withColumns(
            {name: bin_index(col(name), edges[name]) for name in COVARIATES}
        )
    )
    return counts.select(
        FEATURE,
        (col("value") + 1).alias("band"),
        _edge_at(edges, col("value")).alias("upper_edge"),
        "users",
        "churned_users",
        (col("churned_users") / col("users")).alias("churn_rate"),
    )


def find_best_thresholds(mart: DataFrame) -> DataFrame:
    """Find the threshold per covariate that maximizes the Kolmogorov-Smirnov distance between the two classes."""
    candidates = ordered.add_window_aggregates(
        value_counts(prepare_labelled_rows(mart)),
        [FEATURE],
        ["value"],
        users_before=ordered.sum_before("users"),
        churned_before=ordered.sum_before("churned_users"),
        all_users=ordered.sum_of_group("users"),
        all_churned=ordered.sum_of_group("churned_users"),
    )
    users = col("all_users")
    churned = col("all_churned")
    users_below = col("users_before") + col("users")
    churned_below = col("churned_before") + col("churned_users")
    # Cross-multiply as decimals so that floating-point error cannot break exact ties between thresholds.
    distance = F.abs(
        churned_below.cast("decimal(17)") * users
        - users_below.cast("decimal(17)") * churned
    )
    split_metrics = struct(
        col("value").alias("cut_value"),
        (distance.cast("double") / churned / (users - churned)).alias("separation"),
        users_below.alias("users_below"),
        (users - users_below).alias("users_above"),
        (churned_below / users_below).alias("churn_rate_below"),
        ((churned - churned_below) / (users - users_below)).alias("churn_rate_above"),
    )
    return (
        candidates.filter((users_below < users) & (churned > 0) & (churned < users))
        .groupBy(FEATURE)
        .agg(max_by(split_metrics, struct(distance, -col("value"))).alias("best"))
        .select(FEATURE, "best.*")
    )


def learn_rules(
    mart: DataFrame, max_depth: int = 3, candidate_cuts: int = 256
) -> DataFrame:
    """Fit a shallow decision tree and return each leaf as a readable rule with training and holdout counts."""
    users = checkpoint(
        prepare_labelled_rows(mart).select(
            "fingerprint", is_training_row().alias("trains"), LABEL, *COVARIATES
        )
    )
    train_df = users.filter("trains")
    train_count = train_df.count()
    rules = (
        _fit_tree(train_df, train_count, max_depth, candidate_cuts)
        if train_count
        else []
    )

    matched_rule = lit(None).cast("string")
    for rule in rules:
        predicate = reduce(and_, (condition.holds() for condition in rule), lit(True))
        matched_rule = when(
            predicate, " AND ".join(map(str, rule)) or "true"
        ).otherwise(matched_rule)
    is_train = col("trains")
    is_churned = col(LABEL) == 1
    return (
        users.groupBy(matched_rule.alias("rule"))
        .agg(
            count_if(is_train).alias("train_users"),
            count_if(is_train & is_churned).alias("train_churned"),
            count_if(~is_train).alias("holdout_users"),
            count_if(~is_train & is_churned).alias("holdout_churned"),
        )
        .filter(col("train_users") > 0)
    )


def _fit_tree(
    train_df: DataFrame, train_count: int, max_depth: int, candidate_cuts: int
) -> list[list[_Condition]]:
    # Candidate splits come from a seeded sample, which is only reproducible with a deterministic row order.
    num_partitions = max(train_count // _USERS_PER_TREE_TASK, 4)
    sorted_df = train_df.repartition(
        num_partitions, "fingerprint"
    ).sortWithinPartitions("fingerprint")
    vectors = VectorAssembler(
        inputCols=list(COVARIATES), outputCol="features"
    ).transform(sorted_df)
    # The variance of a 0/1 label is half its Gini impurity. A classifier would choose the same splits, but then
    # merge sibling leaves with the same majority class, even if their churn rates differ widely.
    tree = DecisionTreeRegressor(
        labelCol=LABEL, maxDepth=max_depth, maxBins=candidate_cuts, seed=0
    ).fit(vectors)
    return list(_parse_leaf_paths(tree.toDebugString))


def _parse_leaf_paths(debug_string: str) -> Iterator[list[_Condition]]:
    """Yield the conditions on each root-to-leaf path of an MLlib debug string (one line per branch or leaf)."""
    path = []
    for line in debug_string.splitlines()[1:]:
        if branch := re.search(r"\(feature (\d+) (<=|>) (\S+)\)", line):
            path.append(
                _Condition(
                    COVARIATES[int(branch[1])], branch[2] == ">", float(branch[3])
                )
            )
        else:
            yield list(path)
            while path and path.pop().above:
                continue


def _edge_at(edges: Mapping[str, Sequence[float]], index: Column) -> Column:
    """Return the band edge at a zero-based `index` for the row's feature, or null if out of bounds."""
    arrays = (
        when(col(FEATURE) == name, lit(sorted(splits)).cast("array<double>"))
        for name, splits in edges.items()
    )
    return get(coalesce(*arrays), index)
