"""Prepare model inputs from mart rows: the holdout split, covariates and class weights."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc, greatest, lit, when, zeroifnull

from ebbline.functions.fingerprint import fingerprint64
from ebbline.names import COUNTRY, UNKNOWN, USER
from ebbline.operators.joins import broadcast_if_small
from ebbline.operators.series import global_window
from ebbline.sources.scratch import checkpoint

# Users are hashed into ten buckets; the first eight are used for training and the rest are held out.
BUCKETS = 10
TRAINING_BUCKETS = 8

LABEL = "is_churned"
TENURE = "timeline_tenure_days"

# The numeric features of the churn model, in design matrix order.
COVARIATES = (
    "timeline_tenure_days",
    "total_events",
    "unique_pages_viewed",
    "avg_session_duration_seconds",
    "purchase_rate",
    "cart_rate",
    "sessions_per_day",
)


def with_bucket(users: DataFrame) -> DataFrame:
    """Add each user's `fingerprint` and `bucket`, both derived only from the user ID."""
    hashed = users.withColumn("fingerprint", fingerprint64(col(USER)))
    return hashed.withColumn("bucket", F.abs(col("fingerprint") % BUCKETS).cast("int"))


def is_training_row() -> Column:
    return col("bucket") < TRAINING_BUCKETS


def with_covariates(users: DataFrame) -> DataFrame:
    """Prepare features: clamp tenure to at least 1, and fill null numbers with 0 and null countries with 'Unknown'."""
    with_tenure = users.withColumn(TENURE, greatest("days_since_first_visit", lit(1)))
    imputed_columns = {name: zeroifnull(name).cast("double") for name in COVARIATES}
    return with_tenure.withColumns(imputed_columns).fillna({COUNTRY: UNKNOWN})


def prepare_labelled_rows(mart: DataFrame) -> DataFrame:
    """Return mart rows with covariates, label and bucket. The hash is computed only if the bucket is used."""
    return with_bucket(with_covariates(mart)).withColumnRenamed("churned", LABEL)


def training_rows(mart: DataFrame) -> DataFrame:
    return prepare_labelled_rows(mart).filter(is_training_row())


def holdout_rows(mart: DataFrame) -> DataFrame:
    return prepare_labelled_rows(mart).filter(~is_training_row())


def encoded_training_rows(mart: DataFrame) -> DataFrame:
    """Return the training rows with balanced class weights and countries indexed by descending frequency."""
    rows = training_rows(mart)
    user_count = col("count")
    country_label_counts = (
        rows.groupBy(COUNTRY, LABEL)
        .count()
        .withColumns(
            {
                "country_users": F.sum(user_count).over(Window.partitionBy(COUNTRY)),
                "all_users": F.sum(user_count).over(global_window()),
                "churned_users": F.sum(user_count * col(LABEL)).over(global_window()),
            }
        )
    )
    total_users = col("all_users")
    churned_users = col("churned_users")
    class_size = when(col(LABEL) == 1, churned_users).otherwise(
        total_users - churned_users
    )
    level = (
        dense_rank().over(global_window().orderBy(desc("country_users"), COUNTRY)) - 1
    )
    weight = total_users / (2 * class_size)
    lookup = checkpoint(
        country_label_counts.select(
            COUNTRY, LABEL, level.alias("country_level"), weight.alias("class_weight")
        )
    )
    return rows.join(broadcast_if_small(lookup), [COUNTRY, LABEL]).select(
        USER, LABEL, *COVARIATES, COUNTRY, "country_level", "class_weight"
    )
