"""Approximate aggregation jobs that use fixed-size sketches with small, known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.models import thresholds
from ebbline.operators import sketches
from ebbline.sources.inputs import flat_events, user_mart
from ebbline.sources.warehouse import Warehouse


def approx_active_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write user sketches per day and country, and estimate 1, 7 and 28-day active users from them."""
    daily = sketches.daily_user_sketches(flat_events(spark, data_dir))
    return sketches.estimate_active_users(
        Warehouse(spark, out_dir).replace("daily_user_sketches", daily)
    )


def approx_weekly_retention(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write weekly user sketches, and estimate the user overlap between every pair of weeks."""
    weekly = sketches.weekly_user_sketches(flat_events(spark, data_dir))
    return sketches.estimate_week_overlaps(
        Warehouse(spark, out_dir).replace("weekly_user_sketches", weekly)
    )


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 of session duration, engagement and event count per first-touch medium."""
    return sketches.session_quantiles(flat_events(spark, data_dir))


def approx_risk_bands(spark: SparkSession, data_dir: str, bands: int = 10) -> DataFrame:
    """Bin each covariate into approximate quantile bands, and compute the churn rate per band."""
    return thresholds.churn_by_quantile_bands(user_mart(spark, data_dir), bands)


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find the devices, accounts and pages with a disproportionate share of events, such as cloned ids."""
    return sketches.heavy_hitters(flat_events(spark, data_dir), share=share)
