"""Predict which recent depositors are about to stop depositing."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count_if,
    lit,
    log1p,
    when,
)

from ebbline.functions.clock import DAY, micros
from ebbline.functions.events import is_deposit, is_login
from ebbline.models.matrix import is_training_row, with_bucket
from ebbline.names import ACTION, OUTFLOWS, TIME, USER
from ebbline.sources.scratch import checkpoint

# The count features are highly collinear, so a small ridge penalty keeps the coefficients finite and stable.
_RIDGE_PENALTY = 0.01


def predict_lapse(
    events: DataFrame, end: int, horizon_days: int = 14, history_days: int = 28
) -> DataFrame:
    """Predict the probability of no deposit in the last `horizon_days`.

    Only holdout users who deposited in the preceding `history_days` are scored.
    """
    cutoff = end - horizon_days * DAY
    event_time = col(TIME)
    features = _recency_frequency_features(cutoff, history_days)
    depositors = (
        events.filter(
            col(USER).isNotNull()
            & (event_time > micros(cutoff - history_days * DAY))
            & (event_time <= micros(end))
        )
        .groupBy(USER)
        .agg(
            bool_or(is_deposit() & (event_time <= micros(cutoff))).alias("deposited"),
            (count_if(is_deposit() & (event_time > micros(cutoff))) == 0)
            .cast("int")
            .alias("lapsed"),
            *(value.alias(name) for name, value in features.items()),
        )
        .filter("deposited")
    )
    users = checkpoint(with_bucket(depositors))
    training = users.filter(is_training_row())
    holdout = users.filter(~is_training_row())

    lapse_rate = training.agg(avg("lapsed")).first()[0]
    if lapse_rate in (None, 0, 1):
        return holdout.select(
            USER,
            "lapsed",
            lit(0.5 if lapse_rate is None else lapse_rate).alias("lapse_score"),
        )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    logistic = GeneralizedLinearRegression(
        family="binomial", labelCol="lapsed", regParam=_RIDGE_PENALTY
    )
    scored = Pipeline(stages=[assembler, logistic]).fit(training).transform(holdout)
    return scored.select(USER, "lapsed", F.round("prediction", 6).alias("lapse_score"))


def _recency_frequency_features(cutoff: int, history_days: int) -> dict[str, Column]:
    """Build recency and frequency aggregates per event type over a user's events up to the cutoff."""
    age_days = (micros(cutoff) - col(TIME)) / DAY
    event_filters = {
        "events": lit(True),
        "logins": is_login(),
        "deposits": is_deposit(),
        "withdrawals": col(ACTION).isin(*OUTFLOWS),
    }
    features = {}
    for event_type, condition in event_filters.items():
        is_observed = condition & (age_days >= 0)
        features[f"days_since_{event_type}"] = log1p(
            coalesce(F.min(when(is_observed, age_days)), lit(history_days))
        )
        for days in (history_days // 4, history_days // 2, history_days):
            features[f"{event_type}_in_{days}_days"] = log1p(
                count_if(is_observed & (age_days < days))
            )
    return features
