"""User lifetime jobs: survival curves, hazard models and lifetime value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp

from ebbline.functions.clock import HOUR
from ebbline.functions.numbers import ratio_confidence_interval
from ebbline.models import hazard
from ebbline.operators import survival
from ebbline.operators.features import HORIZON_HOURS
from ebbline.operators.series import latest_time
from ebbline.sources.inputs import flat_events, user_mart
from ebbline.sources.scratch import checkpoint
from ebbline.sources.warehouse import Warehouse


def person_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the mart into one row per user and week at risk."""
    return survival.expand_periods(user_mart(spark, data_dir))


def survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly churn hazard and Kaplan-Meier survival, per country and overall."""
    return survival.country_curves(user_mart(spark, data_dir))


def survival_logrank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's time to churn with that of all other users, using a log-rank test."""
    return survival.logrank_by_country(user_mart(spark, data_dir))


def time_to_first_deposit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the days from starting verification to a deposit, right-censoring users who have not yet deposited."""
    events = flat_events(spark, data_dir)
    return survival.funding_curve(events, latest_time(events))


def lifetime_value(
    spark: SparkSession, data_dir: str, horizon_hours: int = HORIZON_HOURS
) -> DataFrame:
    """Estimate lifetime deposits per user for each acquisition medium."""
    events = flat_events(spark, data_dir)
    return survival.value_by_medium(events, latest_time(events), horizon_hours * HOUR)


def weekly_covariate_panel(
    spark: SparkSession, data_dir: str, horizon_hours: int = HORIZON_HOURS
) -> DataFrame:
    """Build a user-week panel whose login and deposit covariates come only from prior weeks."""
    return _load_covariate_panel(spark, data_dir, horizon_hours).drop("censored")


def train_hazard_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    horizon_hours: int = HORIZON_HOURS,
) -> DataFrame:
    """Fit and save a model of weekly churn odds by tenure week and lagged logins and deposits."""
    model = hazard.fit_hazard_model(
        _load_covariate_panel(spark, data_dir, horizon_hours)
    )
    return (
        Warehouse(spark, out_dir)
        .hazard_model()
        .write(model)
        .select(
            "term",
            "weight",
            exp("weight").alias("odds_ratio"),
            "standard_error",
            F.round("p_value", 4).alias("p_value"),
        )
    )


def hazard_ratios(
    spark: SparkSession, data_dir: str, horizon_hours: int = HORIZON_HOURS
) -> DataFrame:
    """Estimate hazard ratios for login and deposit behaviour from a complementary log-log model."""
    model = hazard.fit_hazard_model(
        _load_covariate_panel(spark, data_dir, horizon_hours), proportional=True
    )
    weight = col("weight")
    std_error = col("standard_error")
    return model.filter(col("term").isin(*hazard.BEHAVIOUR_TERMS)).select(
        "term",
        weight,
        std_error,
        exp(weight).alias("hazard_ratio"),
        *ratio_confidence_interval(weight, std_error)
    )


def validate_hazard_model(
    spark: SparkSession, data_dir: str, horizon_hours: int = HORIZON_HOURS
) -> DataFrame:
    """Validate the hazard model on holdout users, comparing predicted and observed churn per tenure week."""
    return hazard.validate_on_holdout(
        _load_covariate_panel(spark, data_dir, horizon_hours)
    )


def survival_forecast(
    spark: SparkSession,
    data_dir: str,
    weeks: int = 4,
    horizon_hours: int = HORIZON_HOURS,
) -> DataFrame:
    """Forecast each active user's survival probability for each upcoming week."""
    panel = checkpoint(_load_covariate_panel(spark, data_dir, horizon_hours))
    return hazard.forecast_survival(panel, hazard.fit_hazard_model(panel), weeks)


def _load_covariate_panel(
    spark: SparkSession, data_dir: str, horizon_hours: int
) -> DataFrame:
    events = flat_events(spark, data_dir)
    return survival.covariate_panel(events, latest_time(events), horizon_hours * HOUR)
