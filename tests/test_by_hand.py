"""Tests that compare reports on small synthetic inputs with hand-calculated results.

Each case covers boundary values, nulls, and ties or duplicates. Day 0 is Monday, 4 January 2021.
"""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest

from ebbline.cli import discover_jobs
from ebbline.functions.clock import DAY, MINUTE, SECOND, WEEK
from ebbline.names import DEPOSIT, START_BUY, START_VERIFICATION, VIEW_RATES
from tests.samples import (
    to_epoch_micros,
    entry,
    event,
    mart_row,
    raw_event,
    weight_row,
    write_tables,
)
from tests.support import assert_same_rows, to_normalized_arrow

CASES = {}


def case(build):
    """Register a test case builder, named after its job, that returns the input tables and expected rows."""
    CASES[build.__name__] = build
    return build


def day_to_micros(days: float) -> int:
    return to_epoch_micros("01-04 00:00") + round(days * DAY)


def day_to_date(days: int) -> date:
    return date(2021, 1, 4) + timedelta(days)


def transaction_event(user, day, amount_usd, name="purchase", **overrides) -> dict:
    return event(
        user,
        None if day is None else day_to_micros(day),
        name,
        deposit_amount_usd=amount_usd,
        **overrides,
    )


def end_of_data_event(day) -> dict:
    """Build an anonymous event that only advances the dataset's maximum timestamp."""
    return event(None, day_to_micros(day))


@case
def deposit_velocity():
    events = [
        *[transaction_event("a", 0, 35)] * 2,
        transaction_event("a", 1, None),
        transaction_event("a", 2, 900, "refund"),
        transaction_event("a", None, 5),
    ]
    events += [transaction_event("b", 7, -7), transaction_event(None, 3, 1)]
    return {"flat_events": events}, [
        ("a", day_to_date(0), 2, 70, 2 / 7, 10),
        ("a", day_to_date(1), 1, 0, 3 / 7, 10),
        *(("a", day_to_date(day), 0, 0, 3 / 7, 10) for day in range(2, 7)),
        ("a", day_to_date(7), 0, 0, 1 / 7, 0),
        ("b", day_to_date(7), 1, -7, 1 / 7, -1),
    ]


@case
def deposit_retention_cohorts():
    events = [
        transaction_event("a", 0, 60),
        *[transaction_event("b", 6, 20)] * 2,
        transaction_event("a", 7, 25),
        transaction_event("c", 7, None),
        end_of_data_event(14),
    ]
    return {"flat_events": events}, [
        (day_to_date(0), 0, 2, 2, 1, 100, 1),
        (day_to_date(0), 1, 2, 1, 0.5, 25, 0.25),
        (day_to_date(0), 2, 2, 0, 0, 0, 0),
        (day_to_date(7), 0, 1, 1, 1, 0, None),
        (day_to_date(7), 1, 1, 0, 0, 0, None),
    ]


@case
def capital_flight():
    events = [
        transaction_event("half", 0, 100),
        transaction_event("half", 1, 50, "withdraw_money"),
        transaction_event("half", 2, 50),
    ]
    events += [
        transaction_event("nearly", 0, 101),
        transaction_event("nearly", 1, 50, "refund"),
        transaction_event("unpriced", 0, None),
    ]
    events += [
        transaction_event("owes", 0, 90),
        *[transaction_event("owes", 0, 50, "refund")] * 2,
    ]
    return {"flat_events": events}, [
        ("half", 100, 100, day_to_date(0), 50, day_to_date(1)),
        ("nearly", 51, 101, day_to_date(0), 50, None),
        ("owes", -10, -10, day_to_date(0), 0, None),
    ]


@case
def warning_lead_times():
    # `a` has observations on days 0 to 15, critical from day 2; `b` has only day 16, the last with a known outcome.
    events = [
        transaction_event("a", 0, 100),
        event("a", day_to_micros(1), "login"),
        transaction_event("a", 16, 50, "refund"),
        transaction_event("a", None, 500),
    ]
    events += [
        transaction_event("b", 16, 5),
        transaction_event("unfunded", 0, None),
        end_of_data_event(30),
    ]
    return {"flat_events": events}, [
        ("deposit_slowdown", 17, 14, 7, 7, 1, 1, 9),
        ("login_drop", 17, 14, 7, 7, 1, 1, 8),
        ("silence", 17, 14, 13, 13, 1, 1, 13),
    ]


@case
def deposits_at_risk():
    weights = [
        weight_row("primary_country", "US", math.log(3), version=2),
        weight_row(None, weight=-9.0),
    ]
    mart = [mart_row("a"), mart_row("b"), mart_row("c", primary_country=None)]
    events = [
        transaction_event("a", 0, 999),
        *[transaction_event("a", 1, 40)] * 2,
        transaction_event("b", 1, None),
        transaction_event("c", 28, -10),
        transaction_event("new", 2, 7),
    ]
    return {"flat_events": events, "user_mart": mart, "model_weights": weights}, [
        ("US", "high", 2, 80, 60),
        ("Unknown", "medium", 1, -10, -5),
        ("Unknown", "unscored", 1, 7, None),
    ]


def _make_survival_tables() -> dict:
    return {
        "user_mart": [
            mart_row("leaves in 1", 1, first_seen=0, last_seen=WEEK - 1),
            mart_row("stays to 2", 0, days_since_first_visit=8),
            mart_row(
                "leaves in 2", 1, first_seen=0, last_seen=WEEK, primary_country=None
            ),
            mart_row(
                "stays to 1", 0, days_since_first_visit=7, primary_country="Unknown"
            ),
        ]
    }


@case
def survival_curve():
    return _make_survival_tables(), [
        (None, 1, 4, 1, 1, 0.25, 0.75, 0.75 * math.sqrt(1 / 12)),
        (None, 2, 2, 1, 1, 0.5, 0.375, 0.375 * math.sqrt(7 / 12)),
        ("US", 1, 2, 1, 0, 0.5, 0.5, 0.5 * math.sqrt(0.5)),
        ("US", 2, 1, 0, 1, 0, 0.5, 0.5 * math.sqrt(0.5)),
        ("Unknown", 1, 2, 0, 1, 0, 1, 0),
        ("Unknown", 2, 1, 1, 0, 1, 0, None),
    ]


@case
def survival_logrank():
    return _make_survival_tables(), [
        ("US", 2, 1, 1, 0.5, 0, False),
        ("Unknown", 2, 1, 1, 0.5, 0, False),
    ]


@case
def time_to_first_deposit():
    events = [
        event(user, day_to_micros(1), "begin_checkout")
        for user in ("at once", "at once", "a day on", "waits", None)
    ]
    events += [
        transaction_event("at once", 1, None),
        transaction_event("a day on", 2, 5),
        transaction_event("waits", 0, 5),
        end_of_data_event(4),
    ]
    return {"flat_events": events}, [
        (1, 3, 1, 0, 1 / 3),
        (2, 2, 1, 0, 2 / 3),
        (3, 1, 0, 0, 2 / 3),
        (4, 1, 0, 1, 2 / 3),
    ]


@case
def lifetime_value():
    # The cutoff is day 8, so `a` churns in its first week and `b` is censored in its second.
    events = [
        transaction_event("a", 0, 30, traffic_medium="cpc"),
        event("a", day_to_micros(0), traffic_medium="mail"),
        transaction_event("c", 8, None),
    ]
    events += [
        event("b", day_to_micros(0), traffic_medium="cpc"),
        *[transaction_event("b", 8, 30)] * 2,
        transaction_event("b", 10, 999),
    ]
    return {"flat_events": events}, [
        ("Unknown", 1, 1, 0, 0, 1, 0),
        ("cpc", 2, 3, 90, 30, 1.5, 45),
    ]


@case
def product_engagement_drop():
    events = [
        event("a", day_to_micros(day), "view_item") for day in (0, 1, 7, 7, 14)
    ] + [transaction_event("a", 8, None), transaction_event(None, 8, 1)]
    return {"flat_events": events}, [
        ("a", DEPOSIT, 1, 0, 1 / 7, 0, -1 / 7, None),
        ("a", VIEW_RATES, 1, 3, 1 / 7, 3 / 7, 2 / 7, 2 / 3),
    ]


def _make_activity_drop_case(event_name: str) -> tuple[dict, list[tuple]]:
    counts = {
        "same": (2, 2),
        "half": (2, 1),
        "third": (3, 1),
        "none": (1, 0),
        "no money": (1, 0),
    }
    events = [
        event(user, day_to_micros(day), event_name)
        for user, (prior_count, recent_count) in counts.items()
        for day in [6] * prior_count + [7] * recent_count
    ]
    events += [
        transaction_event(user, 13, None if user == "no money" else 10)
        for user in counts
    ]
    events += [transaction_event("same", 27, 10), transaction_event("half", 14, 9)]
    expected = [("no_drop", 1, 0, 0, 10, 10), ("up_to_half", 1, 1, 1, 10, 9)]
    return {"flat_events": events}, expected + [
        ("over_half", 1, 1, 1, 10, 0),
        ("stopped", 1, 1, 1, 10, 0),
    ]


@case
def login_drop_thresholds():
    return _make_activity_drop_case("login")


@case
def engagement_drop_thresholds():
    tables, expected = _make_activity_drop_case("add_to_cart")
    return tables, [(START_BUY, *row) for row in expected]


@case
def exit_page_churn():
    events = [
        event("a", day_to_micros(8), page="/a"),
        event("a", day_to_micros(8), page="/b?x"),
        event("new", day_to_micros(9), page="/n"),
    ]
    events += [
        event("b", day_to_micros(1), page="/b#y"),
        event("b", day_to_micros(2)),
        event("b", day_to_micros(10), page="/later"),
        event("c", day_to_micros(1)),
    ]
    return {"flat_events": events}, [("/b", 2, 1, 0.5, 0.75), (None, 1, 1, 1, 1.5)]


@case
def device_switch_audit():
    visits = [("old", 8, "x"), ("older", 0, "x"), ("older", 0, "y"), ("new", 10, "y")]
    visits += [("new", 10, ""), ("other", 0, ""), (None, 0, "x")]
    events = [
        event(device, day_to_micros(day), user_id=account)
        for device, day, account in visits
    ]
    return {"flat_events": events}, [
        ("old", "new", 3, day_to_micros(8), day_to_micros(10), 2),
        ("older", "new", 3, day_to_micros(0), day_to_micros(10), 10),
    ]


@case
def active_user_velocity():
    events = [
        event("a", day_to_micros(0)),
        event("a", day_to_micros(0)),
        event("A", day_to_micros(0)),
        event("a", day_to_micros(7)),
        event("a", None),
        end_of_data_event(9),
    ]
    return {"flat_events": events}, [
        (day_to_date(0), 2, 2, 2, 1, None),
        *((day_to_date(day), 0, 2, 2, 0, None) for day in range(1, 7)),
        (day_to_date(7), 1, 1, 2, 0.5, -1),
    ]


@case
def dormancy_velocity():
    visits = [("a", 6), ("a", 7), ("b", 0), ("b", 0), ("b", 21), ("c", 21), (None, 28)]
    return {"flat_events": [event(user, day_to_micros(day)) for user, day in visits]}, [
        (day_to_date(0), 2, 2, 0, 0, 0, None, None),
        (day_to_date(7), 1, 0, 1, 0, 1, 0.5, None),
        (day_to_date(14), 0, 0, 0, 0, 1, 1, 0.5),
        (day_to_date(21), 2, 1, 0, 1, 0, None, None),
    ]


@case
def dormancy_forecast():
    # Day 0 ends the second-to-last week. Half of the active users are retained, and no dormant users reactivate.
    events = [
        event("a", day_to_micros(0)),
        event("a", day_to_micros(7)),
        event("b", day_to_micros(0)),
        event("b", day_to_micros(0)),
        event("c", None),
    ]
    state_counts, expected = [1, 1, 0, 0, 0], []
    for weeks_ahead in range(13):
        expected += [
            (weeks_ahead, state, 0.5 * (state == 0), count)
            for state, count in enumerate(state_counts)
        ]
        state_counts = [
            state_counts[0] / 2,
            state_counts[0] / 2,
            state_counts[1],
            state_counts[2],
            state_counts[3] + state_counts[4],
        ]
    return {"flat_events": events}, expected


@case
def session_sequence():
    events = [
        event("a", 0, "purchase", 7),
        event("a", 2_500_000, session=7),
        *[event("a", 0, session=8)] * 2,
    ]
    events += [
        event("a", 1_999_999, session=1),
        event("a", 5),
        event("a", None, session=2),
        event(None, 0, session=3),
    ]
    return {"flat_events": events}, [
        ("a", 7, 1, 0, 2_500_000, None, 0),
        ("a", 8, 2, 0, 0, -2, 1),
        ("a", 1, 3, 1_999_999, 1_999_999, 1, 1),
    ]


@case
def inactivity_sessions():
    events = [
        *[event("a", 0, session=1)] * 2,
        event("a", 30 * MINUTE, session=2),
        event("a", 30 * MINUTE),
    ]
    events += [
        event("a", 60 * MINUTE + 1, "purchase", 2),
        event("a", None),
        event(None, 0),
    ]
    return {"flat_events": events}, [
        ("a", 1, 0, 30 * MINUTE, 4, 2, 1, False),
        ("a", 2, 60 * MINUTE + 1, 60 * MINUTE + 1, 1, 1, 0, True),
    ]


def _make_session_tables() -> dict:
    paid_traffic = {"traffic_source": "ads", "traffic_medium": "cpc"}
    return {
        "flat_events": [
            event("a", 0, session=1, page="/p?x", ms=999, **paid_traffic),
            event("a", 0, session=2, page="/p#y", ms=500, **paid_traffic),
            event("a", 3 * SECOND, session=2, page="/p#y", ms=500),
            event("b", 0, session=1, page="/q", **paid_traffic),
            event(
                "b",
                0,
                "purchase",
                1,
                "/q",
                traffic_source="mail",
                deposit_amount_usd=40,
            ),
            event("c", None, "purchase", 1),
            event("c", 0, "purchase", None, "/p", **paid_traffic),
        ]
    }


@case
def channel_attribution():
    return _make_session_tables(), [
        ("ads", "cpc", 3, 2, 1, 1 / 3, 40, 0.5),
        (None, None, 1, 1, 1, 1, 0, 0),
    ]


@case
def landing_page_bounce():
    return _make_session_tables(), [
        ("/p", 2, 1, 0, 0.5, 0, 1.5),
        ("/q", 1, 0, 1, None, 1, 0),
        (None, 1, 0, 0, 0, 1, None),
    ]


@case
def deposit_funnel():
    steps = [
        ("a", 0, "view_item"),
        ("a", 0, "add_to_cart"),
        ("a", -1, "begin_checkout"),
        ("a", 9, "purchase"),
    ]
    steps += [
        ("b", 0, "view_item"),
        ("b", 3, "add_to_cart"),
        ("b", 3, "add_to_cart"),
        (None, 0, "view_item"),
    ]
    return {
        "flat_events": [
            event(user, day_to_micros(0) + offset_seconds * SECOND, name)
            for user, offset_seconds, name in steps
        ]
    }, [
        (day_to_date(0), 1, VIEW_RATES, 2, None, None),
        (day_to_date(0), 2, START_BUY, 2, 1, 1.5),
        (day_to_date(0), 3, START_VERIFICATION, 0, 0, None),
        (day_to_date(0), 4, DEPOSIT, 0, None, None),
    ]


@case
def mart_staleness_audit():
    visits = [
        ("agrees", 7),
        ("agrees", 9),
        ("quiet", 7),
        ("quiet", 7),
        ("older", 5),
        ("older", 10),
        ("unlisted", 8),
    ]
    events = [
        event(user, day_to_micros(day))
        for user, day in [*visits, ("too new", 9), (None, 1)]
    ]
    return {
        "flat_events": events,
        "user_mart": [*map(mart_row, ("agrees", "quiet", "older", "too new"))],
    }, [
        ("agrees", "agrees", 0, 0, 0, False),
        ("quiet", "stale_label", 0, 1, 0, False),
        ("older", "stale_recency", 0, 0, 2, True),
        ("unlisted", "missing", None, 1, None, False),
        ("too new", "no_history", 0, None, None, False),
    ]


@case
def risk_thresholds():
    mart = [
        mart_row(f"u{n}", n % 2, purchase_rate=rate)
        for n, rate in enumerate([0.1, 0.1, 0.09, None])
    ]
    return {"user_mart": mart}, [
        ("purchase_rate", -1, None, None, 1, 1, 1, 2),
        ("purchase_rate", 0, None, 0.1, 1, 0, 0, 0),
        ("purchase_rate", 1, 0.1, 0.25, 2, 1, 0.5, 1),
        ("total_sessions", 1, 1, 2, 4, 2, 0.5, 1),
        ("sessions_per_day", 3, 1, 2, 4, 2, 0.5, 1),
        ("avg_session_duration_seconds", 1, 1, 10, 4, 2, 0.5, 1),
    ]


@case
def best_churn_cuts():
    # The null is treated as 0, and the thresholds at 0 and 0.5 separate the classes equally well.
    mart = [
        mart_row(f"u{n}", 1 - n % 2, cart_rate=rate)
        for n, rate in enumerate([None, 0.2, 0.5, 0.9])
    ]
    return {"user_mart": mart}, [("cart_rate", 0, 0.5, 1, 3, 1, 1 / 3)]


@case
def score_reasons():
    feature_names = "cart_rate", "purchase_rate", "total_events", "unique_pages_viewed"
    weights = [weight_row(name, weight=1.0) for name in feature_names]
    weights += [weight_row("sessions_per_day"), weight_row(None, weight=-9.0)]
    high_risk_user = mart_row(
        "risky", sessions_per_day=99.0, **dict(zip(feature_names, (2.0, 3.0, 9, 3)))
    )
    return {
        "user_mart": [high_risk_user, mart_row("calm", cart_rate=None)],
        "model_weights": weights,
    }, [
        ("risky", 1, "total_events", 9, 4),
        ("risky", 2, "cart_rate", 2, 1),
        ("risky", 3, "purchase_rate", 3, 1),
    ]


@case
def covariate_drift():
    # With one user in the mart all bin edges are equal, so only a recomputed value above the stored one changes bin.
    events = [
        event("a", day_to_micros(0)),
        event("a", day_to_micros(0)),
        end_of_data_event(2),
    ]
    return {
        "flat_events": events,
        "user_mart": [mart_row("s", cart_rate=None, days_since_first_visit=0)],
    }, [
        ("timeline_tenure_days", 1, 1, 0),
        ("total_events", 1, 2, math.log(3) / 3),
        ("unique_pages_viewed", 1, 0, 0),
        ("avg_session_duration_seconds", 1, 0, 0),
        ("purchase_rate", 1, 0, 0),
        ("cart_rate", 0, 0, 0),
        ("sessions_per_day", 1, 0, 0),
    ]


@case
def drop_resent_events():
    resent_event = raw_event(("a", 1), ("b", None))
    distinct_events = [
        raw_event(("b", None), ("a", 1)),
        raw_event(),
        raw_event(event_params=None),
    ]
    shared_fields = ("20210101", "20210101", 1, "page_view", "u", None)
    raw_events = [
        resent_event,
        resent_event,
        resent_event | {"table_suffix": "intraday_20210101"},
        *distinct_events,
    ]
    return {"raw_events": raw_events}, [
        (*shared_fields, 3, 2),
        *[(*shared_fields, 1, 1)] * 3,
    ]


@case
def latest_user_properties():
    def make_property_event(timestamp, *properties, user="u"):
        return raw_event(
            event_timestamp=timestamp,
            user_pseudo_id=user,
            user_properties=[entry(*p) for p in properties],
        )

    raw_events = [
        make_property_event(5, ("plan", "basic"), ("plan", "plus")),
        make_property_event(2, ("plan", "zen"), ("kyc_level", 1)),
    ]
    raw_events += [
        make_property_event(9, ("kyc_level", "2")),
        make_property_event(None, ("target_yield", 0.5)),
    ]
    raw_events += [make_property_event(1, user="v"), make_property_event(1, user=None)]
    return {"raw_events": raw_events}, [
        ("u", "plus", 1, None, 5),
        ("v", None, None, None, None),
    ]


@case
def param_catalog():
    raw_events = [raw_event(("k", 1), ("k", "x"), ("K", None), (None, 1)), raw_event()]
    raw_events += [raw_event(event_name=None, user_properties=[entry("k", 0.5)])] * 2
    return {"raw_events": raw_events}, [
        ("event", "page_view", "k", 2, 1, 1, 1, 1, 0, 0, 0.5),
        ("event", "page_view", "K", 1, 1, 0, 0, 0, 0, 1, 0.5),
        ("user", None, "k", 2, 2, 0, 0, 0, 2, 0, 1),
    ]


@case
def shard_inventory():
    late_event = raw_event(
        shard="20210107", event_date="20210106", event_timestamp=9, user_pseudo_id=None
    )
    raw_events = [
        late_event,
        late_event,
        raw_event(shard="20210107"),
        raw_event(shard="20210108", event_date="2021"),
    ]
    return {
        "raw_events": [
            *raw_events,
            raw_event(shard="intraday_20210103", event_timestamp=None),
        ]
    }, [
        ("20210107", True, 3, 1, 2, 2, 1, 9),
        ("20210108", False, 1, 1, 0, 0, 1, 1),
        ("intraday_20210103", False, 1, 1, 0, 0, None, None),
    ]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future for each selected case. Jobs this small use one core each, so they run concurrently."""

    def run_case(name: str, data_dir):
        return to_normalized_arrow(
            discover_jobs()[name](spark, write_tables(data_dir, **CASES[name]()[0]))
        )

    case_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
            for name in case_names
        }


@pytest.mark.parametrize("name", CASES)
def test_job_matches_hand_calculated_rows(results, name):
    actual, (_, expected) = results[name].result(), CASES[name]()
    assert_same_rows(
        actual, [dict(zip(actual.column_names, row, strict=True)) for row in expected]
    )
