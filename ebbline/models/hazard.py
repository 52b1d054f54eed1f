"""Discrete-time survival model of weekly churn probability, by week of tenure and recent behaviour."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    element_at,
    inline,
    least,
    lit,
    log1p,
    product,
    struct,
    try_divide,
    when,
)

from ebbline.functions.numbers import sigmoid
from ebbline.models import likelihood
from ebbline.models.matrix import is_training_row, with_bucket
from ebbline.models.regression import (
    ALL_ROWS_GROUP,
    DROPPED_SINGLE_CLASS,
    Term,
    fit_models,
)
from ebbline.names import USER
from ebbline.operators import ordered
from ebbline.operators.series import global_window
from ebbline.sources import schemas
from ebbline.sources.frames import create_small_df
from ebbline.sources.scratch import checkpoint

PERIOD_TERMS = (
    "period_1",
    "period_2",
    "period_3",
    "period_4",
    "period_5",
    "period_6_plus",
)
BEHAVIOUR_TERMS = ("log_logins", "log_deposits", "login_dropped")


def fit_hazard_model(
    panel: DataFrame, proportional: bool = False, copies: str | None = None
) -> DataFrame:
    """Fit the hazard model and return one row per term.

    Weights are log odds ratios, or log hazard ratios if `proportional` is set.
    User-weeks are first aggregated by covariates and outcome, so the fit runs on far fewer rows.
    If the panel is already aggregated, `copies` names its count column.
    """
    pattern_counts = (
        panel.withColumns(_behaviour_covariates())
        .groupBy(
            _period_term(col("period")).alias("term"), "churn_event", *BEHAVIOUR_TERMS
        )
        .agg(F.sum(copies or lit(1)).alias("count"))
    )
    link_kwargs = (
        {"link": likelihood.cloglog, "error_link": likelihood.cloglog_expected}
        if proportional
        else {}
    )
    fits = fit_models(
        pattern_counts,
        "churn_event",
        BEHAVIOUR_TERMS,
        level=col("term"),
        copies=array("count"),
        **link_kwargs
    )
    (fit,) = fits[ALL_ROWS_GROUP]
    fit.log_problems("hazard model")

    default_term = Term(note=fit.failure or DROPPED_SINGLE_CLASS)
    terms = (
        dict.fromkeys(PERIOD_TERMS + BEHAVIOUR_TERMS, default_term)
        | fit.intercepts
        | fit.slopes
    )
    rows = [
        (name, term.weight, term.p_value, term.standard_error, term.note)
        for name, term in terms.items()
    ]
    return create_small_df(panel.sparkSession, rows, schemas.HAZARD_WEIGHTS_SCHEMA)


def forecast_survival(panel: DataFrame, model: DataFrame, weeks: int = 4) -> DataFrame:
    """Forecast hazard and survival over the next `weeks` for each user still at risk, assuming constant behaviour."""
    hazard_fn = _build_hazard_function(model)
    active_users = panel.filter("censored").withColumnRenamed("period", "reached")

    survival, forecasts = lit(1.0), []
    for weeks_ahead in range(1, weeks + 1):
        period = col("reached") + weeks_ahead
        hazard = hazard_fn(period)
        survival = survival * (1 - hazard)
        columns = {
            "weeks_ahead": lit(weeks_ahead),
            "period": period,
            "hazard": hazard,
            "survival": survival,
        }
        forecasts.append(
            struct(*(column.alias(name) for name, column in columns.items()))
        )
    return active_users.select(USER, inline(array(*forecasts)))


def validate_on_holdout(panel: DataFrame) -> DataFrame:
    """Fit on the training users and compare predicted with observed churn per period on the holdout users."""
    group_columns = (
        "period",
        "churn_event",
        "prior_logins",
        "prior_deposits",
        "login_dropped",
    )
    pattern_counts = checkpoint(
        with_bucket(panel)
        .groupBy(is_training_row().alias("trains"), *group_columns)
        .count()
    )
    hazard_fn = _build_hazard_function(
        fit_hazard_model(pattern_counts.filter("trains"), copies="count")
    )

    hazard, churned, retained, event = map(
        col, ("hazard", "churned", "stayed", "churn_event")
    )
    counts_by_hazard = (
        pattern_counts.filter(~col("trains"))
        .groupBy("period", hazard_fn(col("period")).alias("hazard"))
        .agg(
            F.sum(event * col("count")).alias("churned"),
            F.sum((1 - event) * col("count")).alias("stayed"),
        )
    )
    at_risk = F.sum(churned + retained)
    concordant_pairs = F.sum(
        when(hazard.isNotNull(), churned * (col("stayed_below") + retained / 2))
    )
    period_metrics = (
        ordered.add_window_aggregates(
            counts_by_hazard,
            ["period"],
            [hazard],
            stayed_below=ordered.sum_before(retained),
        )
        .groupBy("period")
        .agg(
            at_risk.alias("at_risk"),
            F.sum(churned).alias("churn_events"),
            (F.sum((churned + retained) * hazard) / at_risk).alias("predicted_hazard"),
            (
                F.sum(churned * (1 - hazard) ** 2 + retained * hazard**2) / at_risk
            ).alias("brier_score"),
            try_divide(
                concordant_pairs, F.sum(churned).cast("double") * F.sum(retained)
            ).alias("concordance"),
        )
    )

    def cumulative_survival(weekly_hazard: Column) -> Column:
        cumulative_window = global_window().orderBy("period")
        return when(
            bool_and(weekly_hazard.isNotNull()).over(cumulative_window),
            product(1 - weekly_hazard).over(cumulative_window),
        )

    return period_metrics.withColumns(
        {
            "observed_survival": cumulative_survival(
                col("churn_events") / col("at_risk")
            ),
            "predicted_survival": cumulative_survival(col("predicted_hazard")),
        }
    )


def _build_hazard_function(model: DataFrame) -> Callable[[Column], Column]:
    """Return a function that computes a panel row's hazard for a given period.

    A dropped behaviour term contributes 0, and a dropped period term gives a null hazard.
    """
    weights = dict(
        model.select("term", "weight").take(len(PERIOD_TERMS + BEHAVIOUR_TERMS))
    )
    period_weights = array(
        *(lit(weights[name]).cast("double") for name in PERIOD_TERMS)
    )
    behaviour_log_odds = sum(
        (weights[name] or 0.0) * value
        for name, value in _behaviour_covariates().items()
    )
    return lambda period: sigmoid(
        _lookup_by_period(period_weights, period) + behaviour_log_odds
    )


def _behaviour_covariates() -> dict[str, Column]:
    values = log1p("prior_logins"), log1p("prior_deposits"), col("login_dropped")
    return dict(zip(BEHAVIOUR_TERMS, values))


def _period_term(period: Column) -> Column:
    return _lookup_by_period(lit(list(PERIOD_TERMS)), period)


def _lookup_by_period(values: Column, period: Column) -> Column:
    return element_at(values, least(period, lit(len(PERIOD_TERMS))))
