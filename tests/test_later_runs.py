"""Test rerunning jobs into the same output directory after their input has changed."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ebbline.cli import discover_jobs
from ebbline.functions.clock import DAY
from ebbline.operators import flatten
from ebbline.plans import ingest, journeys, marts, risk, runs, streams, training
from ebbline.sources import inputs
from ebbline.sources.warehouse import Warehouse
from ebbline.streaming import backfill
from tests.samples import (
    make_arrow_table,
    to_epoch_micros,
    generate_edge_case_tables,
    event,
    make_dataframe,
    mart_row,
    raw_event,
    weight_row,
    write_tables,
)
from tests.support import assert_same_rows, to_records, run_sql, to_sorted_tuples

OVERWRITE_JOBS = """
    flatten_events quarantine_bad_events drop_resent_events sessionize_events shards_to_sessions feature_snapshot
    snapshot_backfill score_users""".split()
TRAINING_JOBS = (
    "train_retention_model train_on_snapshot train_and_score train_hazard_model".split()
)


@pytest.fixture(scope="module")
def other_data(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("other"), **generate_edge_case_tables(seed=2)
    )


def add_file(data_dir, table: str, *rows: dict) -> None:
    table_dir = Path(data_dir) / f"{table}.parquet"
    pq.write_table(
        make_arrow_table(table, list(rows)),
        table_dir / f"added-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_shard(
    export_dir: Path, suffix: str, num_events: int, file: str = "part", **overrides
) -> None:
    rows = make_arrow_table(
        "raw_events",
        [raw_event(("ga_session_id", 1), shard=suffix, **overrides)] * num_events,
    )
    (export_dir / f"events_{suffix}").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows.drop_columns("table_suffix"),
        export_dir / f"events_{suffix}/{file}.parquet",
    )


@pytest.fixture(scope="module")
def two_runs(request, spark, data_dirs, other_data, tmp_path_factory):
    """Run each selected job on two inputs in sequence, reusing its output directory. Jobs run concurrently."""

    def run_twice(name: str, out_dir: Path) -> list[list[dict]]:
        session = spark.newSession()
        return [
            to_records(discover_jobs()[name](session, data_dir, out_dir))
            for data_dir in (data_dirs["awkward"], other_data)
        ]

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "two_runs" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(run_twice, name, tmp_path_factory.mktemp(name))
            for name in job_names
        }


@pytest.mark.parametrize("name", TRAINING_JOBS)
def test_retraining_matches_fresh_training_on_new_input(
    spark, two_runs, other_data, name
):
    _, second_run = two_runs[name].result()
    expected = to_records(discover_jobs()[name](spark, other_data))
    assert_same_rows(
        second_run,
        [
            row | {"model_version": 2} if "model_version" in row else row
            for row in expected
        ],
        1e-6,
    )


@pytest.mark.parametrize("name", ["release_model_version"])
def test_second_release_appends_model_version(two_runs, name):
    _, second_run = two_runs[name].result()
    assert to_sorted_tuples(second_run, "model_version", "is_new") == [
        (1, False),
        (2, False),
        (7, False),
        (8, False),
        (9, True),
    ]


@pytest.mark.parametrize("name", ["resume_stopped_run"])
def test_rerun_with_completed_run_id_leaves_output_unchanged(two_runs, name):
    assert_same_rows(*two_runs[name].result())


def test_pipeline_rerun_reports_model_trained_on_merged_mart(
    spark, data_dirs, other_data, tmp_path
):
    runs.shards_to_risk_factors(spark, data_dirs["awkward"], tmp_path)
    report = runs.shards_to_risk_factors(spark, other_data, tmp_path).select(
        "feature_name", "raw_log_odds"
    )
    expected = training.train_retention_model(spark, tmp_path).dropna(
        subset="processed_input"
    )
    assert_same_rows(
        report, expected.select("processed_input", "weight").toDF(*report.columns), 1e-6
    )


def test_refresh_upserts_into_existing_mart(spark, tmp_path):
    for run_index, user in enumerate("ab"):
        events = [event(user, 0)] * 2 + [event(user, 3 * DAY)]
        data_dir = write_tables(
            tmp_path / str(run_index),
            flat_events=events,
            user_mart=[mart_row("seeded")],
        )
        refreshed = marts.refresh_user_mart(spark, data_dir, tmp_path)
    assert to_sorted_tuples(refreshed, "user_pseudo_id", "total_events") == [
        ("a", 2),
        ("b", 2),
        ("seeded", 1),
    ]


@pytest.mark.parametrize("layout", ["folders", "one table"])
def test_incremental_load_reloads_only_changed_shards(spark, tmp_path, layout):
    def write_and_ingest(changed_shards: dict, all_shards: dict) -> list[tuple]:
        write_tables(
            tmp_path, flat_events=[event("old", to_epoch_micros("01-01 10:00"))]
        )
        if layout == "folders":
            for suffix, count in changed_shards.items():
                write_shard(tmp_path, suffix, count)
        else:
            write_tables(
                tmp_path,
                raw_events=[
                    raw_event(shard=s) for s, n in all_shards.items() for _ in range(n)
                ],
            )
        counts = ingest.append_new_shards(spark, str(tmp_path), tmp_path / "out")
        return [
            (day.day, existing, added)
            for day, existing, added, _ in to_sorted_tuples(counts)
        ]

    initial = {"20210101": 2, "20210102": 1, "20210103": 4}
    changes = {"20210102": 5, "20210103": 3, "20210104": 1}
    assert write_and_ingest(initial, initial) == [(1, 1, 2), (2, 0, 1), (3, 0, 4)]
    history = Warehouse(spark, tmp_path / "out").event_history()
    paths_before = set(history.paths())
    assert write_and_ingest(changes, initial | changes) == [
        (1, 1, 2),
        (2, 0, 5),
        (3, 0, 3),
        (4, 0, 1),
    ]
    assert {path.rsplit("=", 1)[1] for path in paths_before & set(history.paths())} == {
        "earlier",
        "20210101",
    }


def test_training_increments_stored_model_version_and_updates_views(spark, tmp_path):
    tables = generate_edge_case_tables()
    data_dir = write_tables(
        tmp_path, user_mart=tables["user_mart"], model_weights=tables["model_weights"]
    )

    def get_view_versions() -> list[int]:
        return [
            version
            for (version,) in to_sorted_tuples(
                spark.sql("SELECT DISTINCT model_version FROM following")
            )
        ]

    def fail_audit(_) -> None:
        raise ValueError("refused")

    initial_report = to_records(
        risk.risk_factor_view(spark, data_dir, view="following")
    )
    model_table = Warehouse(spark, data_dir).churn_model()
    for expected in ([1, 2, 7], [1, 2, 7, 8]):
        with pytest.raises(ValueError, match="refused"):
            model_table.write(
                make_dataframe(
                    spark, "model_weights", [weight_row("x", version=99)]
                ).to(model_table.schema),
                audit=fail_audit,
            )
        assert get_view_versions() == expected
        training.train_retention_model(spark, data_dir, data_dir)
    assert (
        get_view_versions()
        == [1, 2, 7, 8, 9]
        == [row[0] for row in to_sorted_tuples(risk.evaluate_holdout(spark, data_dir))]
    )
    assert_same_rows(
        spark.table("following").filter("model_version <= 7"), initial_report
    )


def test_streaming_mart_tracks_input_in_place_regardless_of_batch_size(
    spark, tmp_path, monkeypatch
):
    visits = [("a", 0), ("b", 1), ("a", 3), ("b", 4.5), ("a", 2), ("c", 6)]
    events = [event(user, int(day * DAY), page=f"/{day}") for user, day in visits]
    data_dir = write_tables(tmp_path, flat_events=events, user_mart=[mart_row("c")])
    monkeypatch.setattr(backfill, "MAX_BATCH_BYTES", 1)
    first_run = to_records(
        streams.stream_mart_refresh(spark, data_dir, tmp_path / "out", batches=1)
    )
    assert_same_rows(first_run, run_sql("stream_mart_refresh", data_dir))

    add_file(data_dir, "flat_events", event("a", DAY, page="/2"), event("c", 9 * DAY))
    second_run = to_records(
        streams.stream_mart_refresh(spark, data_dir, tmp_path / "out", batches=1)
    )
    assert_same_rows(second_run, run_sql("stream_mart_refresh", data_dir))
    assert to_sorted_tuples(second_run, "user_pseudo_id", "unique_pages_viewed") == [
        ("a", 2),
        ("b", 1),
        ("c", 1),
    ]
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["live_user_mart"]


def test_streaming_scores_use_latest_model_with_or_without_new_events(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        flat_events=[event("a", 0)],
        model_weights=[weight_row(None, weight=-2.0)],
    )

    def run_scoring() -> list[tuple]:
        return to_sorted_tuples(
            streams.stream_churn_scores(spark, data_dir, tmp_path, batches=1),
            "user_pseudo_id",
            "log_odds",
        )

    assert run_scoring() == [("a", -2.0)]
    add_file(data_dir, "model_weights", weight_row(None, weight=2.0, version=2))
    add_file(data_dir, "flat_events", event("b", 0))
    assert run_scoring() == [("a", 2.0), ("b", 2.0)]
    add_file(data_dir, "model_weights", weight_row(None, weight=0.5, version=3))
    assert run_scoring() == [("a", 0.5), ("b", 0.5)]


def test_sessions_pick_up_new_shard_files_via_flattening_stream(spark, tmp_path):
    export_dir = tmp_path / "export"
    out_dir = str(tmp_path / "out")
    write_shard(export_dir, "20210102", 2)
    write_shard(export_dir, "intraday_20210103", 7)
    assert (
        to_sorted_tuples(
            streams.stream_flatten_events(spark, export_dir, out_dir, 1), "table_suffix"
        )
        == [("20210102",)] * 2
    )
    assert to_sorted_tuples(
        streams.stream_sessions(spark, out_dir, out_dir, 1), "total_events"
    ) == [(2,)]

    write_shard(export_dir, "20210101", 1)
    write_shard(export_dir, "20210102", 3, file="more")
    write_shard(export_dir, "20210102", 9, file="rejected", event_date="soon")
    assert to_sorted_tuples(
        streams.stream_shards_to_sessions(spark, export_dir, out_dir, 1), "total_events"
    ) == [(6,)]
    assert to_sorted_tuples(
        journeys.sessionize_events(spark, out_dir), "total_events"
    ) == [(6,)]


def test_stream_backfills_history_once_then_appends_shards(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        flat_events=[event("u", 0, session=1)],
        model_weights=[weight_row(None)],
    )
    out_dir = tmp_path / "out"
    columns = ("total_events", "total_sessions", "churned", "model_version")
    write_shard(tmp_path, "20210101", 2, event_timestamp=3 * DAY)
    assert to_sorted_tuples(
        streams.stream_history_to_scores(spark, data_dir, out_dir, 1), *columns
    ) == [(1, 1, 0, 1)]

    add_file(data_dir, "model_weights", weight_row(None, version=2))
    write_shard(tmp_path, "20210102", 1, event_timestamp=6 * DAY, user_pseudo_id=None)
    write_shard(tmp_path, "20210103", 1, event_date="soon")
    assert to_sorted_tuples(
        streams.stream_history_to_scores(spark, data_dir, out_dir, 1), *columns
    ) == [(3, 1, 1, 2)]
    assert inputs.flat_events(spark, out_dir).count() == 4
    assert (
        flatten.select_quarantined_events(
            streams.HistoryStream(spark, out_dir / "live_history").history.read()
        ).count()
        == 1
    )


def test_stream_reads_batch_output_and_fails_after_it_is_overwritten(spark, tmp_path):
    write_shard(tmp_path, "20210102", 2)
    ingest.flatten_events(spark, tmp_path, tmp_path)
    assert to_sorted_tuples(
        streams.stream_sessions(spark, tmp_path, tmp_path, 1), "total_events"
    ) == [(2,)]
    ingest.flatten_events(spark, tmp_path, tmp_path)
    with pytest.raises(backfill.ReplacedInputError):
        streams.stream_sessions(spark, tmp_path, tmp_path, 1)
