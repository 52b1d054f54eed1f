"""Tests that streams match their batch results after every micro-batch, regardless of event order or restarts."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ebbline.functions.clock import HOUR
from ebbline.operators import features
from ebbline.plans import streams
from ebbline.sources import inputs
from ebbline.sources.tables import AppendTable, Table
from ebbline.streaming.deadlines import ConversionStream, DormancyAlertStream
from ebbline.streaming.events import FlatEventsStream
from ebbline.streaming.totals import HourlyFlowStream, SessionsStream
from ebbline.streaming.users import (
    MartRefreshStream,
    ScoredSnapshotStream,
    ScoresStream,
    SnapshotStream,
)
from tests.samples import (
    make_arrow_table,
    generate_edge_case_tables,
    event,
    make_dataframe,
    weight_row,
    write_tables,
)
from tests.support import assert_same_rows, run_sql, to_sorted_tuples

STREAMS = {
    "stream_sessions": SessionsStream,
    "stream_hourly_net_deposits": HourlyFlowStream,
    "stream_feature_snapshot": SnapshotStream,
    "stream_mart_refresh": MartRefreshStream,
    "stream_churn_scores": ScoresStream,
    "stream_dormancy_alerts": DormancyAlertStream,
    "stream_kyc_conversions": ConversionStream,
}

# Synthetic batches: empty, without timestamps, then with nulls, duplicates, and events at, after and before a cutoff.
EDGE_CASE_BATCHES = [
    [],
    [event("a", None, session=9), event(None, None)],
    [event("a", 2 * HOUR, "purchase", 1, "/", 5, country="NO")] * 2
    + [event("", 0), event("b", 50 * HOUR, page="/")],
    [event("a", -HOUR, "purchase", 1, "/", country="DK")] * 2
    + [event("a", 51 * HOUR), event(None, 98 * HOUR)],
    [
        event("b", 50 * HOUR, page="/"),
        event("b", 60 * HOUR, page="/later"),
        event("c", 60 * HOUR, session=1),
    ],
]


class StreamHarness:
    """Feeds rows to a stream one input file at a time, restarting the query for each file."""

    def __init__(self, base_dir, stream, table="flat_events"):
        self.folder = base_dir / "inbox"
        self.stream = stream
        self.table = table
        self.folder.mkdir()

    def deliver(self, *rows):
        pq.write_table(
            make_arrow_table(self.table, list(rows)),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )
        return self.resume()

    def resume(self):
        self.stream.start(str(self.folder)).awaitTermination()
        return self.stream.read()


@pytest.fixture(scope="module")
def tables():
    return generate_edge_case_tables()


@pytest.fixture(scope="module")
def batches(tables):
    """Return three batches: some early events, a mix including some of the latest, then the rest up to weeks late."""
    event_batches = [], [], []
    for i, row in enumerate(tables["flat_events"]):
        in_first_batch = (row["event_timestamp"] or 0) < 500 * HOUR and i % 3 == 0
        event_batches[0 if in_first_batch else 1 + i % 2].append(row)
    return event_batches


def fail_after_each_new_write(monkeypatch) -> None:
    original_write = Table.write

    def write_then_fail(table, df, tag=None, audit=None):
        is_new = table.find(tag) is None
        written_df = original_write(table, df, tag, audit)
        if is_new:
            raise RuntimeError("stopped by the test")
        return written_df

    monkeypatch.setattr(Table, "write", write_then_fail)


def deliver_with_failures(harness: StreamHarness, batch: list[dict], monkeypatch):
    """Retry a batch until it completes, injecting a failure after each new table commit."""
    with monkeypatch.context() as patch:
        fail_after_each_new_write(patch)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            harness.deliver(*batch)
        for _ in range(5):
            try:
                return harness.resume()
            except StreamingQueryException as error:
                assert "stopped by the test" in str(error)
    pytest.fail("the batch never finished")


@pytest.mark.parametrize("name", STREAMS)
def test_stream_handles_late_events_replays_and_compaction(
    spark, tmp_path, data_dirs, tables, batches, monkeypatch, name
):
    monkeypatch.setattr(AppendTable, "compact_after", 1)
    extra_args = {
        ScoresStream: [lambda: inputs.model_weights(spark, data_dirs["awkward"])],
        MartRefreshStream: [inputs.user_mart(spark, data_dirs["awkward"])],
    }
    harness = StreamHarness(
        tmp_path,
        STREAMS[name](
            spark, str(tmp_path / "table"), *extra_args.get(STREAMS[name], [])
        ),
    )
    received = []
    static_tables = {table: tables[table] for table in ("model_weights", "user_mart")}
    for batch_id, batch in enumerate([*batches, []]):
        result = (
            deliver_with_failures(harness, batch, monkeypatch)
            if batch_id == 1
            else harness.deliver(*batch)
        )
        received += batch
        cumulative_dir = write_tables(
            tmp_path / f"after-{batch_id}", flat_events=received, **static_tables
        )
        assert_same_rows(result, run_sql(name, cumulative_dir))


def track_ledger_versions(monkeypatch) -> dict[str, set[int]]:
    """Patch Table.write and return a live mapping of table path to the ledger versions read by its latest write."""
    original_write, versions_read = Table.write, {}

    def track_and_write(table, df, tag=None, audit=None):
        versions_read[table.root.path] = set(
            map(int, re.findall(r"/ledger/version=(\d+)/", " ".join(df.inputFiles())))
        )
        return original_write(table, df, tag, audit)

    monkeypatch.setattr(Table, "write", track_and_write)
    return versions_read


def test_scored_snapshot_aggregates_ledger_incrementally(spark, tmp_path, monkeypatch):
    path = tmp_path / "table"
    versions_read = track_ledger_versions(monkeypatch)
    stream = ScoredSnapshotStream(
        spark,
        str(path),
        lambda: make_dataframe(spark, "model_weights", [weight_row(None)]),
    )
    harness = StreamHarness(tmp_path, stream)
    harness.deliver(event("u", 0, session=1), event("u", 50 * HOUR, session=2))
    scores = harness.deliver(event("u", 1, session=1), event(None, 100 * HOUR))
    assert to_sorted_tuples(scores, "total_events", "total_sessions", "churned") == [
        (3, 2, 1)
    ]
    assert versions_read[str(path)] == set() and versions_read[
        f"{path}/state/subtotals"
    ] == {2}


def test_snapshot_finds_batch_max_timestamp_and_users_in_one_scan(spark, tmp_path):
    harness = StreamHarness(tmp_path, SnapshotStream(spark, str(tmp_path / "table")))
    harness.deliver(event("u", 0, session=1), event("u", 50 * HOUR, session=1))
    pq.write_table(
        make_arrow_table("flat_events", [event(None, 98 * HOUR)]),
        harness.folder / "anonymous.parquet",
    )
    query = harness.stream.start(str(harness.folder))
    query.awaitTermination()
    assert to_sorted_tuples(
        harness.stream.read(), "total_events", "total_sessions", "churned"
    ) == [(2, 1, 1)]
    # The single row is counted once per scan: the scan under test, the buffered events write and the ledger write.
    assert sum(progress.numInputRows for progress in query.recentProgress) == 3


def test_scores_aggregate_ledger_incrementally_and_write_only_batch_users(
    spark, tmp_path, monkeypatch
):
    path = tmp_path / "table"
    versions_read = track_ledger_versions(monkeypatch)
    stream = ScoresStream(
        spark,
        str(path),
        lambda: make_dataframe(spark, "model_weights", [weight_row(None)]),
    )
    harness = StreamHarness(tmp_path, stream)
    harness.deliver(event("a", 5, session=1), event("b", 0))
    scores = harness.deliver(event("a", 1, session=1), event("b", None))
    assert to_sorted_tuples(scores, "user_pseudo_id", "last_seen", "total_events") == [
        ("a", 5, 2),
        ("b", 0, 1),
    ]
    assert to_sorted_tuples(
        spark.read.parquet(stream.scores.paths()[-1]), "user_pseudo_id"
    ) == [("a",)]
    assert versions_read[str(path)] == set() and versions_read[
        f"{path}/state/subtotals"
    ] == {2}


@pytest.mark.parametrize("name", ["stream_feature_snapshot", "stream_churn_scores"])
def test_subtotals_handle_empty_batches_nulls_and_duplicates(
    spark, tmp_path, tables, name
):
    weights, received = tables["model_weights"], []
    extra_args = (
        [lambda: make_dataframe(spark, "model_weights", weights)]
        if STREAMS[name] is ScoresStream
        else []
    )
    harness = StreamHarness(
        tmp_path, STREAMS[name](spark, str(tmp_path / "table"), *extra_args)
    )
    for batch_id, batch in enumerate(EDGE_CASE_BATCHES):
        received += batch
        cumulative_dir = write_tables(
            tmp_path / f"after-{batch_id}", flat_events=received, model_weights=weights
        )
        assert_same_rows(harness.deliver(*batch), run_sql(name, cumulative_dir))


def write_ledger(spark, path, *events: dict) -> None:
    ledger_df = features.ledger(make_dataframe(spark, "flat_events", list(events)))
    AppendTable(spark, f"{path}/state/ledger", features.LEDGER_SCHEMA).write(ledger_df)


def test_snapshot_resumes_from_ledger_without_subtotals(spark, tmp_path):
    write_ledger(
        spark, tmp_path / "table", event("a", 0, session=1), event("b", 0, session=1)
    )
    harness = StreamHarness(tmp_path, SnapshotStream(spark, str(tmp_path / "table")))
    mart = harness.deliver(event("a", 1, session=1), event(None, 100 * HOUR))
    assert to_sorted_tuples(
        mart, "user_pseudo_id", "total_events", "total_sessions"
    ) == [("a", 2, 1), ("b", 1, 1)]


def test_scores_resume_from_ledger_without_subtotals(spark, tmp_path):
    write_ledger(
        spark, tmp_path / "table", event("a", 0, page="/"), event("a", 0, page="/rates")
    )
    weights = [weight_row("unique_pages_viewed", weight=1.0)]
    stream = ScoresStream(
        spark,
        str(tmp_path / "table"),
        lambda: make_dataframe(spark, "model_weights", weights),
    )
    assert to_sorted_tuples(
        StreamHarness(tmp_path, stream).deliver(event("a", 1, page="/")),
        "total_events",
        "log_odds",
    ) == [(3, 2.0)]


def test_each_raw_event_is_appended_or_quarantined_exactly_once(
    spark, tmp_path, data_dirs, tables
):
    stream = FlatEventsStream(spark, str(tmp_path / "table"))
    harness = StreamHarness(tmp_path, stream, "raw_events")
    raw_events = tables["raw_events"]
    harness.deliver(*raw_events[::2])
    harness.deliver(*raw_events[1::2])
    assert_same_rows(
        harness.resume(), run_sql("stream_flatten_events", data_dirs["awkward"])
    )
    assert stream.read().count() + stream.read_quarantine().count() == sum(
        row["table_suffix"].isdigit() for row in raw_events
    )


def test_dormancy_alert_is_raised_by_global_event_time_then_closed_then_retracted(
    spark, tmp_path
):
    harness = StreamHarness(
        tmp_path, DormancyAlertStream(spark, str(tmp_path / "table"))
    )
    assert (
        to_sorted_tuples(harness.deliver(event("u", 0), event(None, 48 * HOUR - 1)))
        == []
    )
    assert to_sorted_tuples(harness.deliver(event(None, 48 * HOUR))) == [
        ("u", 0, 48 * HOUR, None)
    ]
    assert to_sorted_tuples(harness.deliver(event("u", 60 * HOUR))) == [
        ("u", 0, 48 * HOUR, 60 * HOUR)
    ]
    assert to_sorted_tuples(harness.deliver(event("u", 12 * HOUR))) == []


def test_conversion_is_pending_then_abandoned_then_converted_by_late_deposit(
    spark, tmp_path
):
    harness = StreamHarness(tmp_path, ConversionStream(spark, str(tmp_path / "table")))
    assert to_sorted_tuples(harness.deliver(event("u", 0, "begin_checkout"))) == [
        ("u", 0, None, "pending")
    ]
    assert to_sorted_tuples(harness.deliver(event(None, 500 * HOUR))) == [
        ("u", 0, None, "abandoned")
    ]
    assert to_sorted_tuples(harness.deliver(event("u", 24 * HOUR, "purchase"))) == [
        ("u", 0, 24 * HOUR, "converted")
    ]


def test_single_file_stream_resumes_after_failure(
    spark, tmp_path, data_dirs, monkeypatch
):
    single_file_dir = data_dirs["sf0.001"]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        fail_after_each_new_write(patch)
        streams.stream_sessions(spark, single_file_dir, tmp_path)
    for _ in range(2):
        assert_same_rows(
            streams.stream_sessions(spark, single_file_dir, tmp_path),
            run_sql("stream_sessions", single_file_dir),
        )
    assert (
        len(SessionsStream(spark, tmp_path / "live_sessions").sessions.versions()) == 3
    )


def test_rerun_ingests_only_new_files(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, flat_events=[event("u", time, session=1) for time in range(3)]
    )
    assert to_sorted_tuples(
        streams.stream_sessions(spark, data_dir, tmp_path), "total_events"
    ) == [(3,)]
    new_events = make_arrow_table("flat_events", [event("u", 9, session=1)])
    pq.write_table(new_events, f"{data_dir}/flat_events.parquet/new.parquet")
    assert to_sorted_tuples(
        streams.stream_sessions(spark, data_dir, tmp_path), "total_events"
    ) == [(4,)]


def test_existing_table_without_checkpoint_raises(spark, tmp_path):
    stream = SessionsStream(spark, tmp_path / "table")
    stream.sessions.write(stream.read(), "batch-0")
    with pytest.raises(RuntimeError, match="lost its checkpoint"):
        StreamHarness(tmp_path, stream).deliver(event("u", 0))
