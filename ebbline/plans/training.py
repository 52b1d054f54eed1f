"""Jobs that prepare, fit and validate the churn model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from ebbline.functions.clock import HOUR
from ebbline.models import churn, diagnostics, evaluation, matrix, scoring
from ebbline.models.regression import MAX_PASSES
from ebbline.names import USER
from ebbline.operators import features
from ebbline.operators.features import HORIZON_HOURS
from ebbline.operators.series import latest_time
from ebbline.plans.stages import RISK_VIEW, PipelineRun, seed_table
from ebbline.sources.inputs import flat_events, model_weights, user_mart
from ebbline.sources.scratch import checkpoint
from ebbline.sources.warehouse import Warehouse


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every mart user to the training or holdout set by hashing the user ID."""
    split = when(matrix.is_training_row(), "train").otherwise("holdout")
    return matrix.with_bucket(user_mart(spark, data_dir).select(USER)).withColumn(
        "split", split
    )


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the churn model's training rows, with country levels and class weights."""
    return matrix.encoded_training_rows(user_mart(spark, data_dir))


def covariate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the training covariates to detect imputed, constant or collinear ones before fitting."""
    return diagnostics.profile_covariates(user_mart(spark, data_dir))


def covariate_drift(
    spark: SparkSession, data_dir: str, horizon_hours: int = HORIZON_HOURS
) -> DataFrame:
    """Measure covariate drift between the stored mart and a current snapshot, to decide when to retrain."""
    current_snapshot = features.build_snapshot(
        flat_events(spark, data_dir), horizon_hours * HOUR
    )
    return diagnostics.measure_drift(user_mart(spark, data_dir), current_snapshot)


def train_retention_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Train the class-balanced churn model on the mart's training split, store it and return its weights."""
    weights = PipelineRun(Warehouse(spark, out_dir)).train(
        user_mart(spark, data_dir), max_passes
    )
    rounded_p_value = F.round("p_value", 4).alias("p_value")
    return weights.select(
        "processed_input", "category", "weight", "standard_error", rounded_p_value
    )


def release_model_version(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    view: str = RISK_VIEW,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Add a newly trained model to a copy of the stored models, and compare every version with the current one.

    Report each version's holdout metrics and the users that the current model moves to a higher or lower risk band.
    A failed fit is reported but not released.
    """
    run = PipelineRun(Warehouse(spark, out_dir))
    users = user_mart(spark, data_dir)
    model_table = run.warehouse.churn_model()
    seed_table(model_table, model_weights(spark, data_dir, missing_ok=True))
    run.publish_risk_factors(view)
    released_version = scoring.get_latest_model(
        run.train(users, max_passes, keep_failed=False)
    ).version
    models = scoring.load_models(model_table.read())
    version_col = col(scoring.VERSION_COLUMN)
    metrics = evaluation.evaluate_models(users, models)
    summary = metrics.select(
        version_col,
        version_col.eqNullSafe(released_version).alias("is_new"),
        "auc",
        "log_loss",
    )
    return summary.join(
        evaluation.compute_band_migration(users, models), scoring.VERSION_COLUMN
    )


def train_on_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    horizon_hours: int = HORIZON_HOURS,
    view: str = RISK_VIEW,
) -> DataFrame:
    """Train on a fresh snapshot of all users, including churned users, and publish the risk factors."""
    run = PipelineRun(Warehouse(spark, out_dir))
    run.train(
        features.build_snapshot(flat_events(spark, data_dir), horizon_hours * HOUR)
    )
    return run.publish_risk_factors(view)


def train_and_score(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    horizon_hours: int = HORIZON_HOURS,
) -> DataFrame:
    """Train on the last horizon's churn labels, then score every user on current features for the next horizon."""
    events = flat_events(spark, data_dir)
    horizon = horizon_hours * HOUR
    end_time = latest_time(events)
    snapshots = checkpoint(
        features.snapshots(events, [end_time, end_time + horizon], horizon)
    )
    run = PipelineRun(Warehouse(spark, out_dir))
    model = scoring.get_latest_model(
        run.train(snapshots.filter(col("as_of") == end_time))
    )
    scores = scoring.score(snapshots.filter(col("feature_cutoff") == end_time), model)
    return run.warehouse.replace(
        "scores",
        scores.select(USER, scoring.VERSION_COLUMN, *scoring.score_output_columns()),
    )


def cross_validate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the model to measure its stability, using each pair of hash buckets as a fold."""
    return evaluation.cross_validate(user_mart(spark, data_dir))


def backtest_model(
    spark: SparkSession,
    data_dir: str,
    weeks: int = 4,
    horizon_hours: int = HORIZON_HOURS,
) -> DataFrame:
    """Train on each past weekly snapshot and evaluate on held-out users one week later."""
    events = flat_events(spark, data_dir)
    return evaluation.backtest(events, latest_time(events), horizon_hours * HOUR, weeks)


def country_models(
    spark: SparkSession, data_dir: str, min_class_size: int = 20
) -> DataFrame:
    """Fit one model per country to compare feature effects across countries."""
    return churn.fit_by_country(user_mart(spark, data_dir), min_class_size)


def bootstrap_odds_ratios(
    spark: SparkSession, data_dir: str, resamples: int = 100
) -> DataFrame:
    """Bootstrap confidence intervals for the odds ratios, since class weighting makes the p-values only nominal."""
    return churn.bootstrap_slopes(user_mart(spark, data_dir), resamples)
