"""Test jobs that persist tables: reruns, failures, restarts and preservation of existing data."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ebbline.functions.clock import WEEK
from ebbline.models import scoring
from ebbline.models.churn import TrainingDataError
from ebbline.operators import features, flatten
from ebbline.plans import ingest, marts, runs, stages, training
from ebbline.plans.history import EventHistory
from ebbline.sources import inputs, shards
from ebbline.sources.schemas import SchemaError
from ebbline.sources.warehouse import Warehouse
from tests import brute_force as brute
from tests.samples import (
    make_arrow_table,
    to_epoch_micros,
    event,
    make_dataframe,
    raw_event,
    write_tables,
)
from tests.support import assert_same_rows, to_records, to_sorted_tuples


@pytest.fixture
def awkward(data_dirs):
    return data_dirs["awkward"]


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_every_event_is_flattened_or_quarantined_intact(spark, awkward, tmp_path):
    raw_df = inputs.raw_events(spark, awkward, shards.FIRST_SHARD, shards.LAST_SHARD)
    first_run = to_records(ingest.flatten_events(spark, awkward, tmp_path))
    quarantined_df = flatten.select_quarantined_events(
        Warehouse(spark, tmp_path).latest_load().read()
    )
    assert_same_rows(quarantined_df, flatten.find_invalid_events(raw_df))
    assert 0 < quarantined_df.count() == raw_df.count() - len(first_run)
    assert_same_rows(ingest.flatten_events(spark, awkward, tmp_path), first_run)


def test_strict_flatten_fails_on_invalid_event_and_preserves_existing_table(
    spark, tmp_path
):
    raw_rows = [
        raw_event(("value", 5)),
        raw_event(("value", 5), ("value", 5), shard="20210102"),
    ]
    data_dir = write_tables(tmp_path, raw_events=raw_rows)
    out_dir = tmp_path / "out"
    assert (
        ingest.flatten_events(
            spark, data_dir, out_dir, last_shard="20210101", strict=True
        ).count()
        == 1
    )
    with pytest.raises(
        Exception, match="rejected event in shard 20210102: repeated_value"
    ):
        ingest.flatten_events(spark, data_dir, out_dir, strict=True)
    assert len(Warehouse(spark, out_dir).latest_load().versions()) == 1


def test_raw_events_round_trip_through_shard_directories(spark, awkward):
    export_dir = inputs.shard_folders(spark, awkward)
    assert_same_rows(
        inputs.raw_events(spark, export_dir), inputs.raw_events(spark, awkward)
    )


def test_out_of_range_shards_are_not_read(spark, tmp_path):
    suffixes = ("20201231", "20210101", "20210107")
    shards.write_shards(
        make_dataframe(spark, "raw_events", [raw_event(shard=s) for s in suffixes]),
        str(tmp_path / "export"),
    )
    # Deliberately invalid Parquet, so reading this shard would fail the test.
    (tmp_path / "export/events_20210108").mkdir()
    (tmp_path / "export/events_20210108/part.parquet").write_text("unreadable")
    assert to_sorted_tuples(
        runs.shards_to_sessions(spark, str(tmp_path / "export")), "total_events"
    ) == [(2,)]


@pytest.mark.parametrize(
    "column, values, complaint",
    [
        ("geo", pa.array([{"city": "x"}]), "geo.country is missing"),
        ("event_timestamp", pa.array(["1"]), "event_timestamp is string, not bigint"),
    ],
)
def test_invalid_raw_schema_fails_before_any_write(
    spark, tmp_path, column, values, complaint
):
    raw_table = (
        make_arrow_table("raw_events", [raw_event()])
        .drop_columns(column)
        .append_column(column, values)
    )
    pq.write_table(raw_table, tmp_path / "raw_events.parquet")
    with pytest.raises(SchemaError, match=complaint):
        runs.shards_to_sessions(spark, str(tmp_path), tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_missing_export_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        runs.shards_to_sessions(spark, str(tmp_path / "mistyped"), tmp_path / "out")


def test_sessions_are_not_published_when_events_are_lost(
    spark, awkward, tmp_path, monkeypatch
):
    sessionize = stages.sessionize
    monkeypatch.setattr(
        stages,
        "sessionize",
        lambda events: sessionize(events.dropna(subset="ga_session_id")),
    )
    with pytest.raises(stages.LostEventsError):
        runs.shards_to_sessions(spark, awkward, tmp_path)
    assert Warehouse(spark, tmp_path).sessions().versions() == []


def test_failed_training_leaves_model_and_view_unchanged(
    spark, awkward, data_dirs, tmp_path
):
    report = to_records(
        training.train_on_snapshot(spark, awkward, tmp_path, view="kept")
    )
    with pytest.raises(TrainingDataError):
        runs.shards_to_risk_factors(spark, data_dirs["empty"], tmp_path, view="kept")
    assert len(Warehouse(spark, tmp_path).churn_model().versions()) == 1
    assert_same_rows(spark.table("kept").drop("model_version"), report)


def test_new_session_can_score_with_persisted_model(spark, awkward, tmp_path, caplog):
    training.train_retention_model(spark, awkward, tmp_path)
    assert "All gone dropped" in caplog.text
    new_session = spark.newSession()
    model = scoring.get_latest_model(
        Warehouse(new_session, tmp_path).churn_model().read()
    )
    scored_df = scoring.score(inputs.user_mart(new_session, awkward), model)
    users = brute.prepare(spark, brute.load(awkward, "user_mart"))
    users["log_odds"] = brute.log_odds(
        users, brute.churn_model(users[users.bucket <= 7])
    )
    columns = ["user_pseudo_id", "log_odds"]
    assert_same_rows(
        scored_df.select(columns), users[columns].to_dict("records"), tolerance=1e-6
    )


def test_rebuilding_one_snapshot_preserves_other_snapshots(spark, awkward, tmp_path):
    initial_rows = to_records(marts.snapshot_backfill(spark, awkward, tmp_path))
    as_of = max(row["as_of"] for row in initial_rows) - WEEK
    rebuilt_df = marts.snapshot_backfill(
        spark, awkward, tmp_path, weeks=1, horizon_hours=12, as_of=as_of
    )
    assert_same_rows(
        rebuilt_df.filter(rebuilt_df.as_of != as_of),
        [row for row in initial_rows if row["as_of"] != as_of],
    )
    expected_df = marts.feature_snapshot(spark, awkward, horizon_hours=12, as_of=as_of)
    assert_same_rows(
        rebuilt_df.filter(rebuilt_df.as_of == as_of).drop("as_of"), expected_df
    )


def test_redelivered_shard_overwrites_only_its_own_rows(spark, tmp_path):
    history = EventHistory(Warehouse(spark, tmp_path))
    history.adopt(
        make_dataframe(
            spark, "flat_events", [event("old", to_epoch_micros("01-01 10:00"))]
        )
    )
    initial_rows = [
        raw_event(shard="20210102"),
        raw_event(shard="20210103", event_date="20210101"),
        raw_event(event_date="x"),
    ]
    raw_df = make_dataframe(spark, "raw_events", initial_rows)
    history.load(raw_df, shards.content_signatures(raw_df))
    mtimes_before = get_file_mtimes(tmp_path)

    history.load(
        make_dataframe(spark, "raw_events", [raw_event(shard="20210103")] * 2),
        {"20210103": "second delivery"},
    )
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    daily_counts = [
        (day.day, *counts) for day, *counts in to_sorted_tuples(history.daily_counts())
    ]
    assert daily_counts == [(1, 1, 0, 1), (2, 0, 1, 1), (3, 0, 2, 1)]
    assert to_sorted_tuples(history.quarantine(), "table_suffix", "faults") == [
        ("20210101", "bad_date")
    ]
