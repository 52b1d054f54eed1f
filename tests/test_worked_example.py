"""Tests that check sessions and features against hand-computed results for a small synthetic clickstream."""

import pytest

from ebbline.plans import journeys, marts
from tests.samples import to_epoch_micros, event, mart_row, write_tables
from tests.support import to_sorted_tuples

# The latest event is at 01-07 12:00, so the lookback starts after 01-06 12:00 and the cutoff is 01-05 12:00.
CLICKSTREAM = [
    ("A", "01-01 10:00:00.9", "view_item", 1, "/home", 400, "search", "US"),
    ("A", "01-01 10:00:02.1", "purchase", 1, "/pay", 700, "ads", "US"),
    ("A", "01-03 09:00:00", "add_to_cart", 2, "/home", 999, "mail", "CA"),
    ("A", "01-05 12:00:00", "page_view", 3, "/home", 1000, "mail", "CA"),
    ("A", "01-07 12:00:00", "page_view", 4, "/home", None, "mail", "US"),
    ("B", "01-02 23:59:59", "begin_checkout", 1, None, 100, None, None),
    ("B", "01-03 00:00:01", "purchase", 1, "/pay", 200, "ads", None),
    ("C", "01-04 08:00:00", "purchase", None, None, None, "direct", "DE"),
    ("C", "01-06 12:00:00.000001", "page_view", None, None, None, "direct", "DE"),
    ("D", "01-01 00:00:00", "page_view", 7, "/b", 10, "ads", "FR"),
    ("D", "01-01 00:00:00", "page_view", 7, "/a", 20, "search", "FR"),
    ("D", "01-06 12:00:00", "page_view", 8, "/a", 5000, "search", "FR"),
    ("E", "01-07 08:00:00", "page_view", 9, "/home", 50, "direct", "US"),
]


@pytest.fixture
def example(spark, tmp_path):
    events = [
        event(
            user,
            to_epoch_micros(time),
            name,
            session,
            page,
            engagement_ms,
            traffic_source=source,
            country=country,
        )
        for user, time, name, session, page, engagement_ms, source, country in CLICKSTREAM
    ]
    return write_tables(tmp_path, flat_events=events)


def test_sessions(spark, example):
    sessions = journeys.sessionize_events(spark, example).drop(
        "session_start", "session_end", "first_touch_medium"
    )
    assert to_sorted_tuples(sessions) == [
        ("A", 1, 1100, 2, 2, "/home", "search", True, False, 1),
        ("A", 2, 999, 1, 1, "/home", "mail", False, True, 0),
        ("A", 3, 1000, 1, 1, "/home", "mail", False, False, 0),
        ("A", 4, None, 1, 1, "/home", "mail", False, None, 0),
        ("B", 1, 300, 2, 2, None, None, True, True, 2),
        ("C", None, None, 2, 2, None, "direct", True, False, 187200),
        ("D", 7, 30, 1, 2, "/a", "search", False, False, 0),
        ("D", 8, 5000, 1, 1, "/a", "search", False, False, 0),
        ("E", 9, 50, 1, 1, "/home", "direct", False, True, 0),
    ]


def test_snapshot(spark, example):
    assert to_sorted_tuples(
        marts.feature_snapshot(spark, example).drop("first_seen", "last_seen")
    ) == [
        ("A", 3, 4, 3099, 1, 1, 2, "CA", 0, 5, 1.033, 1 / 3, 1 / 3, 0.6, 0),
        ("B", 1, 2, 300, 1, 0, 1, None, 2, 3, 0.3, 1, 0, 1, 1),
        ("C", 0, 1, None, 0, 0, 0, "DE", 1, 2, None, None, None, 0, 0),
        ("D", 1, 2, 30, 0, 0, 2, "FR", 4, 5, 0.03, 0, 0, 1, 0),
    ]


def test_refresh_upserts_rows_including_nulls_and_preserves_other_users(
    spark, example, tmp_path
):
    write_tables(tmp_path, user_mart=[mart_row("C", 1), mart_row("D", 1)])
    refreshed = to_sorted_tuples(
        marts.refresh_user_mart(spark, example),
        "user_pseudo_id",
        "total_engagement_ms",
        "churned",
    )
    assert refreshed == [("A", 3099, 0), ("C", None, 0), ("D", 1, 1)]


@pytest.mark.parametrize(
    "lookback_hours, expected", [(24, "A0 C0"), (48, "A0 C0 D0"), (168, "A0 B1 C0 D0")]
)
def test_refresh_detects_churn_only_when_lookback_exceeds_horizon(
    spark, example, lookback_hours, expected
):
    refreshed = marts.refresh_user_mart(spark, example, lookback_hours=lookback_hours)
    assert (
        " ".join(
            f"{user}{churned}"
            for user, churned in to_sorted_tuples(
                refreshed, "user_pseudo_id", "churned"
            )
        )
        == expected
    )
