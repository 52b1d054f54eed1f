"""Tests that sessions are pre-aggregated in size-bounded blocks and that block boundaries do not affect results."""

import pyarrow as pa
import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql.functions import lit

from ebbline.functions.batches import rebatch_by_bytes
from ebbline.operators import sessions
from ebbline.plans import journeys, streams
from ebbline.session import overridden
from tests import samples
from tests.support import assert_same_rows, run_sql, to_sorted_tuples


def test_rebatch_splits_at_byte_threshold_and_preserves_rows():
    narrow, wide = (
        pa.record_batch({"page": ["x" * width] * 10}) for width in (36, 500)
    )
    batches = [narrow] * 3 + [wide] * 2 + [narrow]
    blocks = list(rebatch_by_bytes(batches, 1000))
    assert [len(block) for block in blocks] == [30, 10, 10, 10]
    assert pa.concat_batches(blocks) == pa.concat_batches(batches)
    assert list(rebatch_by_bytes([narrow.slice(0, 0)], 1000)) == []


@pytest.mark.parametrize(
    "job",
    [journeys.sessionize_events, journeys.channel_attribution, streams.stream_sessions],
)
def test_sessions_are_merged_across_small_blocks(spark, data_dirs, monkeypatch, job):
    monkeypatch.setattr(sessions, "_BLOCK_BYTES", 10_000)
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        assert_same_rows(
            job(spark, data_dirs["awkward"]),
            run_sql(job.__name__, data_dirs["awkward"]),
        )


def test_large_block_with_nulls_preserves_deposits_and_start_times(spark, tmp_path):
    # Synthetic data with enough events per file for Arrow to aggregate a block in several slices.
    event_names = ["purchase", None, *["login"] * 5]
    events = [
        samples.event("u", n if n % 5 else None, event_names[n % 7], session=n // 12)
        for n in range(120_000)
    ]
    data_dir = samples.write_tables(tmp_path, flat_events=events)
    assert_same_rows(
        journeys.sessionize_events(spark, data_dir),
        run_sql("sessionize_events", data_dir),
    )


def test_anonymous_session_is_preaggregated_before_shuffle(spark):
    events = samples.make_dataframe(
        spark,
        "flat_events",
        [samples.event(None, n, page=f"/{n}") for n in range(5000)],
    )
    assert to_sorted_tuples(
        sessions._preaggregate_sessions(events.coalesce(1), lit(0), {}).select("events")
    ) == [(5000,)]


def test_sum_raises_on_int64_overflow(spark):
    events = samples.make_dataframe(
        spark, "flat_events", [samples.event("u", 1, ms=2**62)] * 2
    )
    with pytest.raises(ArithmeticException):
        sessions.sessionize(events.coalesce(1)).collect()
