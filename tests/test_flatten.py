"""Test flattening and validation of individual raw events."""

from datetime import date
from decimal import Decimal

import pytest

from ebbline.operators import export, flatten
from tests.samples import make_dataframe, raw_event
from tests.support import to_records

NO_PARAMETERS = dict.fromkeys(flatten.PARAMETERS)

CASES = {
    "null list": (raw_event(event_params=None), NO_PARAMETERS),
    "null entry": (raw_event(event_params=[None]), NO_PARAMETERS),
    "wrong slots": (
        raw_event(("ga_session_id", "7"), ("value", 19.99), ("page_location", 1)),
        NO_PARAMETERS,
    ),
    "keys in another case": (raw_event(("Value", 5), ("value ", 5)), NO_PARAMETERS),
    "amount on any event": (
        raw_event(("value", 50), event_name="login"),
        {"deposit_amount_usd": 50},
    ),
    "unread key twice": (
        raw_event(("x", 1), ("x", 2), ("value", 3)),
        {"deposit_amount_usd": 3},
    ),
    "business name": (
        raw_event(event_name="purchase"),
        {"fintech_event_name": "deposit_money"},
    ),
    "name in another case": (
        raw_event(event_name="Purchase"),
        {"fintech_event_name": "Purchase"},
    ),
    "null structs": (
        raw_event(geo=None, traffic_source=None),
        {"country": None, "traffic_source": None},
    ),
    "leap day": (
        raw_event(event_date="20200229"),
        {"event_date_parsed": date(2020, 2, 29)},
    ),
    "null date": (raw_event(event_date=None), {"event_date_parsed": None}),
    "impossible date": (raw_event(event_date="20210229"), {"faults": "bad_date"}),
    "year zero": (raw_event(event_date="00000101"), {"faults": "bad_date"}),
    "padded date": (raw_event(event_date="20210101\n"), {"faults": "bad_date"}),
    "several faults": (
        raw_event(
            ("value", None),
            ("page_location", "/"),
            ("value", None),
            ("page_location", "/"),
            event_date="",
        ),
        {"faults": "bad_date,repeated_page_location,repeated_value"},
    ),
}


@pytest.fixture(scope="module")
def screened(spark):
    raw_df = make_dataframe(
        spark,
        "raw_events",
        [row | {"user_id": name} for name, (row, _) in CASES.items()],
    )
    return {
        row["user_id"]: row for row in to_records(flatten.flatten_and_validate(raw_df))
    }


@pytest.mark.parametrize("name", CASES)
def test_flattens_and_validates_event(screened, name):
    expected = {"faults": None} | CASES[name][1]
    assert {column: screened[name][column] for column in expected} == expected
    assert screened[name]["quarantined"] == (expected["faults"] is not None)


def test_amounts_are_rounded_from_their_decimal_representation(spark):
    values = [7, 19.99, 1.005, -2.675, 10**16, float("nan"), "3.50"]
    raw_df = make_dataframe(
        spark, "raw_events", [raw_event(("value", value)) for value in values]
    )
    amounts = [
        (row["amount"], row["amount_slot"])
        for row in to_records(export.extract_exact_amounts(raw_df))
    ]
    fractional = [(Decimal(text), "double") for text in ("19.99", "1.01", "-2.68")]
    assert amounts == [(7, "int"), *fractional, *[(None, "none")] * 3]
