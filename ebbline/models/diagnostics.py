"""Covariate diagnostics: summary statistics, collinearity and drift."""

from itertools import combinations_with_replacement, product

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    covar_pop,
    inline,
    lit,
    log,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from ebbline.functions.clock import whole_units
from ebbline.functions.numbers import bin_index
from ebbline.models.matrix import (
    COVARIATES,
    LABEL,
    TENURE,
    prepare_labelled_rows,
    training_rows,
)
from ebbline.models.thresholds import FEATURE, value_counts
from ebbline.operators import ordered
from ebbline.sources.frames import create_small_df
from ebbline.sources.scratch import checkpoint

# A covariate with 1 - R squared below this is treated as collinear and has no finite variance inflation factor (VIF).
_COLLINEARITY_TOLERANCE = 1e-9


def profile_covariates(mart: DataFrame) -> DataFrame:
    """Return the imputed count, range, exact median, class means and VIF of each training covariate."""
    is_imputed = {name: col(name).isNull() for name in COVARIATES} | {
        TENURE: col("days_since_first_visit") < 1
    }
    flagged = mart.withColumn(
        "filled", struct(*(flag.alias(name) for name, flag in is_imputed.items()))
    )
    train_df = checkpoint(training_rows(flagged).select(LABEL, "filled", *COVARIATES))

    value = col("value")
    users = col("users")
    churned = col("churned_users")
    mean_weights = {
        "mean_value": users,
        "mean_churned": churned,
        "mean_retained": users - churned,
    }
    univariate_stats = (
        ordered.rank_values(value_counts(train_df), [FEATURE], "value", users)
        .groupBy(FEATURE)
        .agg(
            F.count("*").alias("distinct_values"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            ordered.median("value").alias("median_value"),
            *(
                try_divide(F.sum(value * count), F.sum(count)).alias(name)
                for name, count in mean_weights.items()
            ),
        )
    )
    return (
        _joint_statistics(train_df)
        .join(univariate_stats, FEATURE, "left")
        .select(
            FEATURE,
            "imputed",
            zeroifnull("distinct_values").alias("distinct_values"),
            "min_value",
            "max_value",
            "mean_value",
            "std_dev",
            "median_value",
            "mean_churned",
            "mean_retained",
            "variance_inflation",
        )
    )


def measure_drift(
    baseline: DataFrame, current: DataFrame, num_bins: int = 10
) -> DataFrame:
    """Compute each covariate's population stability index (PSI), binned by exact quantiles of the `baseline` mart."""
    group_size = col("rows_in_group")
    quantiles = [
        ordered.value_at("value", whole_units(i * group_size + num_bins - 1, num_bins))
        for i in range(1, num_bins)
    ]
    ranked = ordered.rank_values(
        value_counts(prepare_labelled_rows(baseline)), [FEATURE], "value", "users"
    )
    bin_edges = dict(ranked.groupBy(FEATURE).agg(array(*quantiles)).collect())

    marts = {"stored": baseline, "fresh": current}
    baseline_rows, current_rows = (
        prepare_labelled_rows(mart).select(lit(side).alias("side"), *COVARIATES)
        for side, mart in marts.items()
    )
    binned_features = [
        struct(
            lit(name).alias(FEATURE),
            bin_index(col(name), bin_edges.get(name, ())).alias("band"),
            col(name).alias("value"),
        )
        for name in COVARIATES
    ]
    counts = (
        baseline_rows.unionByName(current_rows)
        .select("side", inline(array(*binned_features)))
        .groupBy(FEATURE, "band")
        .agg(
            *(count_if(col("side") == side).alias(f"{side}_users") for side in marts),
            *(
                F.sum(when(col("side") == side, col("value"))).alias(f"{side}_sum")
                for side in marts
            ),
        )
    )
    all_bins = create_small_df(
        baseline.sparkSession,
        product(COVARIATES, range(num_bins)),
        f"{FEATURE} STRING, band INT",
    )
    # Add a pseudocount of 0.5 to every bin to keep the logarithm finite for empty bins.
    smoothed_counts = {side: zeroifnull(f"{side}_users") + 0.5 for side in marts}
    shares = {
        side: users / F.sum(users).over(Window.partitionBy(FEATURE))
        for side, users in smoothed_counts.items()
    }
    baseline_share = col("stored")
    current_share = col("fresh")
    return (
        all_bins.join(counts, [FEATURE, "band"], "left")
        .withColumns(shares)
        .groupBy(FEATURE)
        .agg(
            *(
                try_divide(F.sum(f"{side}_sum"), F.sum(f"{side}_users")).alias(
                    f"{side}_mean"
                )
                for side in marts
            ),
            F.sum(
                (current_share - baseline_share) * log(current_share / baseline_share)
            ).alias("stability_index"),
        )
    )


def _joint_statistics(df: DataFrame) -> DataFrame:
    """Compute each covariate's imputed count, standard deviation and VIF from a single aggregation."""
    pairs = list(combinations_with_replacement(range(len(COVARIATES)), 2))
    imputed_counts, has_variance, covariances = df.agg(
        array(*(count_if(col("filled")[name]) for name in COVARIATES)),
        array(*(F.min(name) < F.max(name) for name in COVARIATES)),
        array(*(covar_pop(COVARIATES[i], COVARIATES[j]) for i, j in pairs)),
    ).first()
    covariance = np.zeros((len(COVARIATES), len(COVARIATES)))
    for (i, j), value in zip(pairs, covariances):
        # Floating-point error can give a constant column a small non-zero variance.
        covariance[i, j] = covariance[j, i] = (
            value if has_variance[i] and has_variance[j] else 0
        )
    has_rows = has_variance[0] is not None
    std_devs = [
        float(std_dev) if has_rows else None for std_dev in np.sqrt(np.diag(covariance))
    ]
    return create_small_df(
        df.sparkSession,
        zip(COVARIATES, imputed_counts, std_devs, _variance_inflation(covariance)),
        f"{FEATURE} STRING, imputed BIGINT, std_dev DOUBLE, variance_inflation DOUBLE",
    )


def _variance_inflation(covariance: np.ndarray) -> list[float | None]:
    """Return each covariate's VIF, 1 / (1 - R squared), or None if it is constant or perfectly collinear."""
    non_constant = np.flatnonzero(np.diag(covariance) > 0)
    std_devs = np.sqrt(np.diag(covariance)[non_constant])
    correlation = covariance[np.ix_(non_constant, non_constant)] / np.outer(
        std_devs, std_devs
    )
    vifs = [None] * len(covariance)
    for i, covariate_index in enumerate(non_constant):
        other_mask = np.arange(len(non_constant)) != i
        other_correlations = correlation[i, other_mask]
        inverse = np.linalg.pinv(
            correlation[np.ix_(other_mask, other_mask)], rcond=1e-13, hermitian=True
        )
        unexplained = 1 - other_correlations @ inverse @ other_correlations
        vifs[covariate_index] = (
            float(1 / unexplained) if unexplained >= _COLLINEARITY_TOLERANCE else None
        )
    return vifs
