"""Test that approximate results stay within their error bounds of the exact values."""

from datetime import timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, date_from_unix_date, floor, lit

from ebbline.operators import sketches
from ebbline.plans import estimates
from tests import brute_force as brute
from tests.support import run_sql, to_sorted_tuples


@pytest.fixture
def visits(data_dir):
    events = brute.load(data_dir, "flat_events").dropna(
        subset=["user_pseudo_id", "event_date_parsed"]
    )
    return set(zip(events.event_date_parsed, events.country, events.user_pseudo_id))


def assert_near_quantile(values, estimate, quantile: float, error: float) -> None:
    values = np.asarray(values)
    assert estimate in values
    assert (values < estimate).sum() <= (quantile + error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - error) * len(values) - 1


def test_active_users(spark, data_dir, visits):
    users = {}
    for day, country, user in visits:
        users.setdefault((day, country), set()).add(user)
    result = to_sorted_tuples(estimates.approx_active_users(spark, data_dir))
    assert len(result) == len(users) and {row[:2] for row in result} == set(users)
    for day, country, *counts in result:
        daily_users = [
            users.get((day - timedelta(days_ago), country), ())
            for days_ago in range(28)
        ]
        assert counts == pytest.approx(
            [len(set().union(*daily_users[:days])) for days in (1, 7, 28)],
            rel=0.05,
            abs=2,
        )


def test_weekly_retention(spark, data_dir, visits):
    users = {}
    for day, _, user in visits:
        users.setdefault(day - timedelta(day.weekday()), set()).add(user)
    result = to_sorted_tuples(estimates.approx_weekly_retention(spark, data_dir))
    assert [row[:2] for row in result] == list(combinations(sorted(users), 2))
    for first_week, later_week, *counts, retention in result:
        assert counts == [
            len(users[first_week]),
            len(users[later_week]),
            len(users[first_week] & users[later_week]),
        ]
        assert retention == counts[2] / counts[0]


def test_sketches_stay_compact_and_accurate_at_high_cardinality(spark):
    week = floor(col("id") / 400_000)
    events = spark.range(800_000).select(
        (col("id") - week * 100_000).cast("string").alias("user_pseudo_id"),
        date_from_unix_date((week * 7).cast("int")).alias("event_date_parsed"),
        lit("US").alias("country"),
    )
    daily = sketches.daily_user_sketches(events)
    weekly = sketches.weekly_user_sketches(events)
    assert (
        max(
            len(sketch)
            for df in (daily, weekly)
            for (sketch,) in to_sorted_tuples(df, "sketch")
        )
        < 300_000
    )
    assert to_sorted_tuples(sketches.estimate_active_users(daily))[1][
        2:
    ] == pytest.approx((400_000, 400_000, 700_000), rel=0.05)
    (overlap,) = to_sorted_tuples(
        sketches.estimate_week_overlaps(weekly),
        "first_users",
        "later_users",
        "both_users",
    )
    assert overlap == pytest.approx((400_000, 400_000, 100_000), abs=20_000)


def test_session_quantiles(spark, data_dir):
    groups = {}
    for session in run_sql("known_sessions", data_dir).to_pylist():
        for measure in sketches.SESSION_MEASURES:
            if session[measure] is not None:
                groups.setdefault((session["first_touch_medium"], measure), []).append(
                    session[measure]
                )
    result = to_sorted_tuples(estimates.approx_session_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in result} == {
        key: len(values) for key, values in groups.items()
    }
    for row in result:
        for estimate, quantile in zip(row[3:], (0.5, 0.9, 0.99), strict=True):
            assert_near_quantile(groups[row[:2]], estimate, quantile, error=0.005)


def test_risk_bands(spark, data_dir):
    users = brute.prepare(spark, brute.load(data_dir, "user_mart"))
    result = to_sorted_tuples(estimates.approx_risk_bands(spark, data_dir))
    for feature in brute.NUMERIC:
        bands, lower = [row[1:] for row in result if row[0] == feature], -np.inf
        assert [band[0] for band in bands] == list(range(1, len(bands) + 1)) and len(
            bands
        ) <= 10
        assert sum(band[2] for band in bands) == len(users)
        for _, upper, *counts in bands:
            band_labels = users.churned[
                (users[feature] > lower) & (users[feature] <= upper)
            ]
            assert counts == [len(band_labels), band_labels.sum(), band_labels.mean()]
            lower = upper
        for quantile in np.arange(1, 10) / 10 if bands else ():
            boundary = next(
                band[1]
                for band in bands
                if (users[feature] <= band[1]).mean() >= quantile - 0.01
            )
            assert_near_quantile(users[feature], boundary, quantile, error=0.01)


def test_heavy_hitters(spark, data_dir):
    events = brute.load(data_dir, "flat_events")
    expected = [
        (dimension, value, count, count / len(events))
        for dimension in sketches.HEAVY_DIMENSIONS
        for value, count in events[dimension].value_counts().items()
        if count >= 0.005 * len(events)
    ]
    assert to_sorted_tuples(estimates.approx_heavy_hitters(spark, data_dir)) == sorted(
        expected
    )
