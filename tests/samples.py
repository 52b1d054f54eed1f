"""Test data builders. All users, accounts, pages and amounts are synthetic."""

import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbline.functions.clock import DAY, HOUR, MINUTE
from ebbline.models.matrix import COVARIATES
from ebbline.operators.flatten import BUSINESS_NAMES
from ebbline.sources import schemas

SCHEMAS = {
    "raw_events": schemas.RAW_EVENTS_SCHEMA,
    "flat_events": schemas.FLAT_EVENTS_SCHEMA,
    "user_mart": schemas.USER_MART_SCHEMA,
    "model_weights": schemas.MODEL_WEIGHTS_SCHEMA,
}

# The last two strings sort differently by code point than by UTF-16 code unit.
EDGE_CASE_STRINGS = ["", " ", "a", "A", "a ", "é漢", "￮", "😀"]


def to_epoch_micros(text: str) -> int:
    """Convert a UTC timestamp in 2021, such as '01-07 12:00', to epoch microseconds."""
    timestamp = datetime.fromisoformat(f"2021-{text}").replace(tzinfo=UTC)
    return (timestamp - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1)


def event(
    user, time, name="page_view", session=None, page=None, ms=None, **others
) -> dict:
    """A flat event. Its date and business name follow from its time and name unless given."""
    event_date = (
        None if time is None else date(1970, 1, 1) + timedelta(days=time // DAY)
    )
    return {
        "event_date": event_date and f"{event_date:%Y%m%d}",
        "event_date_parsed": event_date,
        "event_timestamp": time,
        "event_name": name,
        "fintech_event_name": BUSINESS_NAMES.get(name, name),
        "user_pseudo_id": user,
        "ga_session_id": session,
        "page_location": page,
        "engagement_time_msec": ms,
    } | others


def entry(key, value) -> dict:
    """Build a key-value parameter, storing the value in the struct field for its type."""
    field_by_type = {str: "string_value", int: "int_value", float: "double_value"}
    return {
        "key": key,
        "value": None if value is None else {field_by_type[type(value)]: value},
    }


def raw_event(*params, shard="20210101", **others) -> dict:
    row = {
        "table_suffix": shard,
        "event_date": shard[-8:],
        "event_timestamp": 1,
        "event_name": "page_view",
    }
    return (
        row
        | {"user_pseudo_id": "u", "event_params": [entry(*param) for param in params]}
        | others
    )


def mart_row(user, churned=0, **others) -> dict:
    defaults = dict.fromkeys(schemas.column_names(schemas.USER_MART_SCHEMA), 1)
    return (
        defaults
        | {"user_pseudo_id": user, "primary_country": "US", "churned": churned}
        | others
    )


def weight_row(name, category=None, weight=None, p_value=None, version=1) -> dict:
    return dict(
        zip(
            schemas.column_names(schemas.MODEL_WEIGHTS_SCHEMA),
            (version, name, category, weight, p_value),
        )
    )


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def make_dataframe(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write each table as three Parquet part files and return the data directory."""
    for name, rows in tables.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        for part in range(3):
            pq.write_table(
                make_arrow_table(name, rows[part::3]),
                data_dir / f"{name}.parquet" / f"{part}.parquet",
            )
    return str(data_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all four tables with nulls, duplicates, ties, empty weeks and skew (one user has a third of the flat events)."""
    rng = random.Random(seed)
    users = ["kiosk", "x" * 130, *EDGE_CASE_STRINGS, *(f"u{n}" for n in range(900))]
    return {
        "flat_events": _generate_edge_case_events(rng, users[:250]),
        "raw_events": _generate_edge_case_raw_events(rng, users[:40]),
        "user_mart": _generate_edge_case_mart(rng, users[:20] + users[60:]),
        "model_weights": _generate_edge_case_weights(rng),
    }


def _inject_nulls(rng: random.Random, row: dict, exclude_columns=()) -> dict:
    return {
        name: None if name not in exclude_columns and rng.random() < 0.04 else value
        for name, value in row.items()
    }


def _sample_boundary_timestamp(
    rng: random.Random, max_timestamp: int, days_back: int
) -> int:
    timestamp = (
        max_timestamp
        - days_back * DAY
        - rng.choice([0, 0, 12]) * HOUR
        - rng.choice([0, 0, 1, 30, 60]) * MINUTE
    )
    return min(max_timestamp, timestamp + rng.choice([-1, 0, 0, 1, 1_500_000]))


def _generate_edge_case_events(rng: random.Random, users: list[str]) -> list[dict]:
    # The date range spans the Unix epoch, so some timestamps are negative.
    max_timestamp = 40 * DAY
    day_offsets = [day for day in range(75) if not 45 <= day < 62]
    active_ranges = {
        user: sorted(rng.sample(range(-15, len(day_offsets)), 2)) for user in users
    } | {"kiosk": [0, len(day_offsets) - 1]}
    event_names = [
        *BUSINESS_NAMES,
        *["login", "purchase"] * 2,
        "deposit_money",
        "withdraw_money",
        "refund",
        "LOGIN",
        "",
    ]
    rows = [event(None, max_timestamp)]
    for _ in range(6000):
        user = "kiosk" if rng.random() < 1 / 3 else rng.choice(users)
        timestamp = _sample_boundary_timestamp(
            rng, max_timestamp, day_offsets[max(0, rng.randint(*active_ranges[user]))]
        )
        row = event(
            user,
            timestamp,
            rng.choice(event_names),
            session=timestamp // DAY + rng.choice([0, 0, 1]),
            page=rng.choice(["/a", "/a", "/a?x#y", "/b#c?d", "?", *EDGE_CASE_STRINGS]),
            ms=rng.choice([None, None, 0, 500, 999, 1000, 7000]),
            user_id=rng.choice(
                [None] * 5 + ["", f"u{users.index(user) + rng.randint(0, 1)}"]
            ),
            deposit_amount_usd=rng.choice([None, 0, -50, 50, 50, 100, 200, 10**6]),
            traffic_source=rng.choice(EDGE_CASE_STRINGS[-3:]),
            traffic_medium=rng.choice(["Unknown", *EDGE_CASE_STRINGS[-2:]]),
            country=rng.choice(["Unknown", "", *EDGE_CASE_STRINGS[-2:]]),
        )
        rows += [_inject_nulls(rng, row)] * rng.choice([1] * 9 + [3])
    rng.shuffle(rows)
    return rows


def _generate_edge_case_raw_events(rng: random.Random, users: list[str]) -> list[dict]:
    shards = [
        "20201231",
        "20210101",
        "20210104",
        "20210107",
        "20210108",
        "intraday_20210107",
        "20210103 b/+%é*",
    ]
    dates = ["19700120", "20210101", "20210104", "20210107"] * 9 + [
        "20210230",
        "",
        "2021011",
        "20210101\n",
        "２0210101",
    ]
    param_values = {
        "page_location": ["/a", "/b", "", 3],
        "ga_session_id": [1, 2, 3, "1"],
        "engagement_time_msec": [0, 999, 1000, None],
        "value": [0, -5, 10**17, 19.99, 1.005, -2.675, 1e300, math.inf, "7", None],
        "Value": [1],
        None: [1],
    }
    property_values = {
        "plan": ["￮", "😀", 1],
        "kyc_level": [0, 1, "2"],
        "target_yield": [0.5, -1.0, 1],
    }

    def sample_entries(values_by_key: dict) -> list:
        keys = rng.sample(list(values_by_key), rng.randint(0, len(values_by_key)))
        keys += rng.choices(list(values_by_key), k=rng.choice([0] * 12 + [1, 4]))
        return [entry(key, rng.choice(values_by_key[key])) for key in keys] + [None] * (
            rng.random() < 0.05
        )

    rows = []
    for _ in range(900):
        row = {
            "event_date": rng.choice(dates),
            "event_timestamp": _sample_boundary_timestamp(
                rng, to_epoch_micros("01-08 00:00"), rng.randint(0, 6)
            ),
            "event_name": rng.choice([*BUSINESS_NAMES, "deposit_money", "Purchase"]),
            "user_pseudo_id": rng.choice(users),
            "user_id": rng.choice(["", "acct"]),
            "event_params": sample_entries(param_values),
            "user_properties": sample_entries(property_values),
            "traffic_source": _inject_nulls(
                rng, {"source": rng.choice(EDGE_CASE_STRINGS), "medium": "cpc"}
            ),
            "geo": {"country": rng.choice([None, "US", "DE"])},
        }
        row = _inject_nulls(rng, row)
        for variant in [row, row, row | {"geo": None}, row | {"user_properties": []}][
            : rng.choice([1, 1, 1, 2, 4])
        ]:
            rows.append({"table_suffix": rng.choice(shards)} | variant)
    return rows


def _generate_edge_case_mart(rng: random.Random, users: list[str]) -> list[dict]:
    rows = []
    for user in users:
        session_count = rng.choice([0, 1, 1, 2, 5, 10, 20, 33])
        tenure_days = rng.choice([0, 1, 7, 8, 14, 30, 90])
        event_count = (
            10**6 if user == "kiosk" else 1 + session_count * rng.randint(1, 6)
        )
        nullable_features = {
            "primary_country": rng.choice(["US", "US", "DE", "Unknown", "", "￮", "😀"]),
            "avg_session_duration_seconds": rng.choice([0.0, 1.0, 10.0, 42.5, 60.0]),
            "purchase_rate": rng.choice([0.0, 0.0, 0.1, 0.25, 1.0]),
            "cart_rate": rng.choice([0.0, 0.5]),
            "sessions_per_day": rng.choice([0.25, 0.3, 1.0, 2.0]),
        }
        features = {
            "first_seen": -3 * DAY,
            "last_seen": -3 * DAY + rng.choice([0, 7 * DAY - 1, 7 * DAY, 50 * DAY]),
            "total_sessions": session_count,
            "total_events": event_count,
            "unique_pages_viewed": rng.randint(0, min(event_count, 9)),
            "days_since_first_visit": tenure_days,
        }
        churned = int(rng.random() < 0.8 - session_count / 60)
        # A third of the users have identical features, so they tie on every score.
        use_defaults = user != "kiosk" and rng.random() < 1 / 3
        rows.append(
            mart_row(user, churned)
            | ({} if use_defaults else features | _inject_nulls(rng, nullable_features))
        )
    return rows + [
        mart_row(f"gone{n}", 1, primary_country="All gone") for n in range(6)
    ]


def _generate_edge_case_weights(rng: random.Random) -> list[dict]:
    terms = [(None, None), *((name, None) for name in COVARIATES)]
    terms += [("primary_country", country) for country in ("US", "Unknown", "", "😀")]
    rows = []
    for version, scale in ((1, 40.0), (2, 1.0), (7, 0.25)):
        for name, category in terms[2:] if version == 2 else terms:
            weight = None if name == "cart_rate" else scale * rng.uniform(-1, 1)
            p_value = rng.choice([None, 0.0, 0.04997, 0.05, 0.12345, 1.0])
            rows.append(weight_row(name, category, weight, p_value, version))
    return rows
