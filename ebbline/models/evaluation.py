"""Out-of-sample evaluation of the churn model."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    log,
    row_number,
    try_divide,
    when,
)

from ebbline.functions.clock import WEEK, micros, whole_units
from ebbline.functions.numbers import sigmoid
from ebbline.models.churn import build_weights_table
from ebbline.models.isotonic import fit_isotonic_regression
from ebbline.models.matrix import (
    BUCKETS,
    COVARIATES,
    LABEL,
    TRAINING_BUCKETS,
    holdout_rows,
    is_training_row,
    prepare_labelled_rows,
)
from ebbline.models.regression import ALL_ROWS_GROUP, Fit, fit_models
from ebbline.models.scoring import (
    RISK_BANDS,
    VERSION_COLUMN,
    ChurnModel,
    risk_band_index,
    load_models,
    score,
    add_log_odds,
)
from ebbline.names import COUNTRY, USER
from ebbline.operators import features, ordered
from ebbline.operators.series import global_window
from ebbline.sources.frames import create_small_df
from ebbline.sources.scratch import checkpoint

# Log loss clips the true-class probability to this minimum so that a single user cannot dominate the metric.
MIN_PROBABILITY = 1e-6

_COUNT_COLUMNS = [
    "users",
    "true_positives",
    "false_positives",
    "true_negatives",
    "false_negatives",
]


def compute_metrics(scored: DataFrame) -> DataFrame:
    """Compute confusion counts, log loss and exact AUC per model version from rows with `log_odds` and a label."""
    churned = col("churned")
    retained = col("retained")
    log_odds = col("log_odds")
    ranked = ordered.add_window_aggregates(
        _count_labels_by_score(scored),
        [VERSION_COLUMN],
        [log_odds],
        retained_below=ordered.sum_before(retained),
    )

    prediction = (log_odds >= 0).cast("long")
    positives = F.sum(churned)
    negatives = F.sum(retained)
    true_positives = F.sum(churned * prediction)
    false_positives = F.sum(retained * prediction)
    churned_loss, retained_loss = (
        -log(greatest(sigmoid(z), lit(MIN_PROBABILITY))) for z in (log_odds, -log_odds)
    )
    concordant_pairs = F.sum(churned * (col("retained_below") + retained / 2))
    return ranked.groupBy(VERSION_COLUMN).agg(
        (positives + negatives).alias("users"),
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        (negatives - false_positives).alias("true_negatives"),
        (positives - true_positives).alias("false_negatives"),
        try_divide(true_positives, true_positives + false_positives).alias(
            "precision_score"
        ),
        try_divide(true_positives, positives).alias("recall_score"),
        (
            F.sum(churned * churned_loss + retained * retained_loss)
            / (positives + negatives)
        ).alias("log_loss"),
        try_divide(concordant_pairs, positives.cast("double") * negatives).alias("auc"),
    )


def evaluate_models(mart: DataFrame, models: Sequence[ChurnModel]) -> DataFrame:
    """Compute holdout metrics for each model in a single scan of the mart."""
    versions = [model.version for model in models]
    holdout = holdout_rows(mart).withColumn(
        VERSION_COLUMN, explode(lit(versions).cast("array<bigint>"))
    )
    versions_df = create_small_df(
        mart.sparkSession, zip(versions), f"{VERSION_COLUMN} BIGINT"
    )
    return versions_df.join(
        compute_metrics(add_log_odds(holdout, models)), VERSION_COLUMN, "left"
    ).fillna(0, _COUNT_COLUMNS)


def compute_band_migration(mart: DataFrame, models: Sequence[ChurnModel]) -> DataFrame:
    """Compute each model's share of high-risk users and the shares in a higher or lower band under the last model."""
    band = risk_band_index(sigmoid(col("log_odds")))
    current_band = col("current_band")
    versions = explode(lit([model.version for model in models]).cast("array<bigint>"))
    users = score(mart, models[-1] if models else ChurnModel()).withColumn(
        "current_band", band
    )
    conditions = {
        "high_risk_share": band == RISK_BANDS.index("high"),
        "moved_up_share": current_band > band,
        "moved_down_share": current_band < band,
    }
    rescored = add_log_odds(users.withColumn(VERSION_COLUMN, versions), models)
    return rescored.groupBy(VERSION_COLUMN).agg(
        *(
            avg(condition.cast("int")).alias(name)
            for name, condition in conditions.items()
        )
    )


def build_gains_table(
    mart: DataFrame, model: ChurnModel, num_bins: int = 10
) -> DataFrame:
    """Compute lift and cumulative gains per holdout bin (deciles by default), ranked exactly by descending score."""
    ranked = ordered.add_window_aggregates(
        score(holdout_rows(mart), model).select(USER, LABEL, "log_odds"),
        [],
        [desc("log_odds"), USER],
        ahead=ordered.sum_before(lit(1)),
        everyone=ordered.sum_of_group(lit(1)),
    )
    decile = (whole_units(col("ahead") * num_bins, col("everyone")) + 1).cast("int")
    deciles = ranked.groupBy(decile.alias("decile")).agg(
        count("*").alias("users"),
        count_if(col(LABEL) == 1).alias("churned_users"),
        F.min("log_odds").alias("min_log_odds"),
        avg(sigmoid(col("log_odds"))).alias("mean_score"),
    )
    users = col("users")
    churned = col("churned_users")
    window = global_window()
    total_churned = F.sum(churned).over(window)
    return deciles.withColumns(
        {
            "churn_rate": churned / users,
            "lift": try_divide(
                churned / users, total_churned / F.sum(users).over(window)
            ),
            "captured_share": try_divide(
                F.sum(churned).over(window.orderBy("decile")), total_churned
            ),
        }
    )


def fit_isotonic_calibration(mart: DataFrame, model: ChurnModel) -> DataFrame:
    """Fit an isotonic regression of holdout labels on log odds, returning one row per step."""
    points = _count_labels_by_score(score(holdout_rows(mart), model)).select(
        "log_odds", col("churned") + col("retained"), "churned"
    )
    return fit_isotonic_regression(points.toDF("value", "trials", "hits")).select(
        row_number().over(global_window().orderBy("low")).alias("step"),
        col("low").alias("min_log_odds"),
        col("high").alias("max_log_odds"),
        col("trials").alias("users"),
        col("hits").alias("churned_users"),
        (col("hits") / col("trials")).alias("churn_probability"),
    )


def cross_validate(mart: DataFrame) -> DataFrame:
    """Run k-fold cross-validation over the ten buckets. All folds are trained in the same passes over the data."""
    buckets_per_fold = BUCKETS - TRAINING_BUCKETS
    folds = range(BUCKETS // buckets_per_fold)
    users = checkpoint(
        prepare_labelled_rows(mart).select(
            whole_units(col("bucket"), buckets_per_fold).alias(VERSION_COLUMN),
            LABEL,
            COUNTRY,
            *COVARIATES,
        )
    )
    train_mask = array(
        *((col(VERSION_COLUMN) != fold).cast("tinyint") for fold in folds)
    )
    fits = fit_models(
        users,
        LABEL,
        COVARIATES,
        level=col(COUNTRY),
        copies=train_mask,
        variants=len(folds),
        balanced=True,
    )
    return _evaluate_fits(users, dict(zip(folds, fits[ALL_ROWS_GROUP])), "fold")


def backtest(events: DataFrame, end: int, horizon: int, weeks: int = 4) -> DataFrame:
    """Run out-of-time validation: score each week's holdout with a model fit on the previous week's training split."""
    snapshots = features.snapshots(
        events, [end - weeks_back * WEEK for weeks_back in range(weeks + 1)], horizon
    )
    age_in_weeks = whole_units(micros(end) - col("as_of"), WEEK)
    test_week = (
        when(is_training_row(), age_in_weeks - 1)
        .otherwise(age_in_weeks)
        .alias(VERSION_COLUMN)
    )
    users = checkpoint(
        prepare_labelled_rows(snapshots)
        .select(test_week, "bucket", LABEL, COUNTRY, *COVARIATES)
        .filter(col(VERSION_COLUMN).between(0, weeks - 1))
    )
    fits = fit_models(
        users.filter(is_training_row()),
        LABEL,
        COVARIATES,
        level=col(COUNTRY),
        group=col(VERSION_COLUMN),
        balanced=True,
    )
    fits_by_week = {week: fits[str(week)][0] for week in range(weeks)}
    metrics = _evaluate_fits(
        users.filter(~is_training_row()), fits_by_week, "weeks_back"
    )
    as_of = micros(end) - col("weeks_back") * micros(WEEK)
    return metrics.select("weeks_back", as_of.alias("test_as_of"), *metrics.columns[1:])


def _count_labels_by_score(scored: DataFrame) -> DataFrame:
    """Count `churned` and `retained` users per model version and distinct score."""
    is_churned = col(LABEL) == 1
    counts = count_if(is_churned).alias("churned"), count_if(~is_churned).alias(
        "retained"
    )
    return scored.groupBy(VERSION_COLUMN, "log_odds").agg(*counts)


def _evaluate_fits(
    users: DataFrame, fits: Mapping[int, Fit], key_column: str
) -> DataFrame:
    """Return one row of metrics per fit, evaluated on the users whose `model_version` matches its key."""
    spark = users.sparkSession
    training_summary = create_small_df(
        spark,
        [(key, sum(fit.class_sizes), fit.converged) for key, fit in fits.items()],
        f"{VERSION_COLUMN} BIGINT, train_users BIGINT, converged BOOLEAN",
    )
    metrics = compute_metrics(
        add_log_odds(users, load_models(build_weights_table(spark, fits)))
    )
    return (
        training_summary.join(metrics, VERSION_COLUMN, "left")
        .fillna(0, _COUNT_COLUMNS)
        .select(
            col(VERSION_COLUMN).cast("int").alias(key_column),
            "train_users",
            col("users").alias("test_users"),
            (col("true_positives") + col("false_negatives")).alias("test_churned"),
            *(
                when(col("converged"), col(metric)).alias(metric)
                for metric in ("auc", "log_loss")
            ),
        )
    )
