"""Jobs that report on churn risk: risk factors, scoring, model evaluation and behavioural thresholds."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.models import evaluation, report, scoring, thresholds
from ebbline.names import USER
from ebbline.operators.series import latest_time
from ebbline.plans.stages import RISK_VIEW
from ebbline.sources.inputs import (
    flat_events,
    model_weights,
    model_weights_query,
    user_mart,
)
from ebbline.sources.warehouse import Warehouse


def risk_factor_view(
    spark: SparkSession, data_dir: str, view: str = RISK_VIEW
) -> DataFrame:
    """Publish the stored weights of all models as a view of odds ratios, impact and significance."""
    return report.create_risk_view(spark, view, model_weights_query(spark, data_dir))


def score_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the scores table with every mart user's score and risk band from the latest stored model."""
    scores = _score_mart(spark, data_dir).select(
        USER, scoring.VERSION_COLUMN, *scoring.score_output_columns()
    )
    return Warehouse(spark, out_dir).replace("scores", scores)


def evaluate_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every stored model on the holdout set."""
    return evaluation.evaluate_models(
        user_mart(spark, data_dir), scoring.load_models(model_weights(spark, data_dir))
    )


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gains table of the holdout churners captured in each score decile."""
    return evaluation.build_gains_table(
        user_mart(spark, data_dir), _load_latest_model(spark, data_dir)
    )


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic calibration that maps class-balanced scores to churn probabilities."""
    return evaluation.fit_isotonic_calibration(
        user_mart(spark, data_dir), _load_latest_model(spark, data_dir)
    )


def score_reasons(spark: SparkSession, data_dir: str, reasons: int = 3) -> DataFrame:
    """List the behavioural features that contribute most to each high-risk score."""
    return scoring.explain_high_risk(
        user_mart(spark, data_dir), _load_latest_model(spark, data_dir), reasons
    )


def deposits_at_risk(spark: SparkSession, data_dir: str, days: int = 28) -> DataFrame:
    """Report how much recent deposit volume comes from likely churners, by country and risk band."""
    events = flat_events(spark, data_dir)
    return scoring.exposure_by_band(
        events, _score_mart(spark, data_dir), latest_time(events), days
    )


def intervention_list(
    spark: SparkSession, data_dir: str, per_country: int = 100
) -> DataFrame:
    """List the highest-priority users for retention outreach in each country."""
    events = flat_events(spark, data_dir)
    return scoring.build_contact_list(
        events, _score_mart(spark, data_dir), latest_time(events), per_country
    )


def risk_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rate and lift for fixed bands of sessions, frequency, engagement and deposit rate."""
    return thresholds.churn_by_fixed_bands(user_mart(spark, data_dir))


def best_churn_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold for each covariate that best separates churned from retained users."""
    return thresholds.find_best_thresholds(user_mart(spark, data_dir))


def churn_rule_tree(spark: SparkSession, data_dir: str, depth: int = 3) -> DataFrame:
    """Learn interpretable decision rules that segment users by churn risk."""
    return thresholds.learn_rules(user_mart(spark, data_dir), depth)


def country_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's churn odds ratio against the largest country, without adjusting for behaviour."""
    return report.compare_countries(user_mart(spark, data_dir))


def _load_latest_model(spark: SparkSession, data_dir: str) -> scoring.ChurnModel:
    return scoring.get_latest_model(model_weights(spark, data_dir))


def _score_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.score(
        user_mart(spark, data_dir), _load_latest_model(spark, data_dir)
    )
