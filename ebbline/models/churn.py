"""Class-balanced logistic regression for churn, fitted globally, per country or per bootstrap resample."""

import math
from collections.abc import Mapping
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    exp,
    lit,
    sequence,
    shiftrightunsigned,
    transform,
    when,
    xxhash64,
)

from ebbline.functions.numbers import ratio_confidence_interval
from ebbline.models.matrix import COVARIATES, LABEL, training_rows
from ebbline.models.regression import ALL_ROWS_GROUP, MAX_PASSES, Fit, Term, fit_models
from ebbline.names import COUNTRY
from ebbline.sources import schemas
from ebbline.sources.frames import create_small_df

_USERS_PER_RESAMPLING_TASK = 1_000_000


class TrainingDataError(ValueError):
    """Raised when the training data is empty or contains only one class."""


def fit_churn_model(mart: DataFrame, max_passes: int = MAX_PASSES) -> Fit:
    """Regress the churn label on the covariates and country, using the training split of `mart`."""
    train_df = training_rows(mart)
    (fit,) = fit_models(
        train_df,
        LABEL,
        COVARIATES,
        level=col(COUNTRY),
        balanced=True,
        max_passes=max_passes,
    )[ALL_ROWS_GROUP]
    if not all(fit.class_sizes):
        retained, churned = fit.class_sizes
        raise TrainingDataError(
            f"cannot train on {churned} churned and {retained} retained users"
        )
    fit.log_problems("churn model")
    return fit


def build_weights_table(spark: SparkSession, fits: Mapping[int, Fit]) -> DataFrame:
    """Build the coefficient table used by scoring and reports from fits keyed by model version."""
    rows = []
    for version, fit in fits.items():
        terms = [(None, None, fit.intercepts.get(fit.baseline, Term(note=fit.failure)))]
        terms += [(name, None, term) for name, term in fit.slopes.items()]
        terms += [(COUNTRY, country, term) for country, term in fit.contrasts.items()]
        for name, category, term in terms:
            rows.append(
                (
                    version,
                    name,
                    category,
                    term.weight,
                    term.p_value,
                    term.standard_error,
                    term.note,
                )
            )
    return create_small_df(spark, rows, schemas.TRAINED_WEIGHTS_SCHEMA)


def fit_by_country(mart: DataFrame, min_class_size: int = 20) -> DataFrame:
    """Fit a class-balanced model for each country with enough users in both classes, and return the slopes."""
    fits = fit_models(
        training_rows(mart),
        LABEL,
        COVARIATES,
        group=col(COUNTRY),
        balanced=True,
        min_class_size=min_class_size,
    )
    rows = [
        (country, name, sum(fit.class_sizes), term.weight, term.standard_error)
        for country, (fit,) in fits.items()
        if min(fit.class_sizes) >= min_class_size
        for name, term in fit.slopes.items()
    ]
    schema = f"{COUNTRY} STRING, feature_name STRING, train_users BIGINT, weight DOUBLE, standard_error DOUBLE"
    return create_small_df(mart.sparkSession, rows, schema).select(
        COUNTRY,
        "feature_name",
        "train_users",
        "weight",
        exp("weight").alias("odds_ratio"),
        "standard_error",
    )


def bootstrap_slopes(mart: DataFrame, resamples: int = 100) -> DataFrame:
    """Return the churn model's slopes with Poisson bootstrap standard errors and confidence intervals."""
    spark = mart.sparkSession
    fit = fit_churn_model(mart)
    # Each row costs as much as `resamples` rows, so repartition even a small mart across all cores.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        sum(fit.class_sizes) // _USERS_PER_RESAMPLING_TASK,
    )
    resample_ids = sequence(lit(1), lit(resamples))
    refits = fit_models(
        training_rows(mart).repartition(num_partitions, "fingerprint"),
        LABEL,
        COVARIATES,
        level=col(COUNTRY),
        copies=transform(
            resample_ids,
            lambda resample_id: _sample_poisson(xxhash64("fingerprint", resample_id)),
        ),
        variants=resamples,
        resampling=fit,
    )

    summary = []
    for name, term in fit.slopes.items():
        weights = [
            refit.slopes[name].weight
            for refit in refits[ALL_ROWS_GROUP]
            if refit.slopes[name].weight is not None
        ]
        standard_error = float(np.std(weights, ddof=1)) if len(weights) > 1 else None
        summary.append((name, term.weight, len(weights), standard_error))
    schema = "feature_name STRING, weight DOUBLE, resamples INT, bootstrap_error DOUBLE"
    return create_small_df(spark, summary, schema).select(
        "*", *ratio_confidence_interval(col("weight"), col("bootstrap_error"))
    )


def _sample_poisson(random_bits: Column) -> Column:
    """Sample Poisson(1) from a hash, so the result is deterministic across task retries and repartitioning."""
    uniform = shiftrightunsigned(random_bits, 11) / 2.0**53
    cdf_at_zero, *remaining_cdf = accumulate(
        math.exp(-1) / math.factorial(count) for count in range(18)
    )
    sample = when(uniform < cdf_at_zero, 0)
    for count, cumulative_probability in enumerate(remaining_cdf, start=1):
        sample = sample.when(uniform < cumulative_probability, count)
    return sample.otherwise(len(remaining_cdf) + 1).cast("tinyint")
