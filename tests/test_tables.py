"""Tests for versioned tables and the data visible to readers before, during and after a write."""

import pytest
from pyspark.sql.functions import col, raise_error

from ebbline.operators import joins
from ebbline.session import overridden
from ebbline.sources.frames import create_small_df
from ebbline.sources.tables import (
    AppendTable,
    PartitionOverwriteTable,
    Table,
    UpsertTable,
)
from tests.support import get_physical_plan, to_sorted_tuples

SCHEMA = "key STRING, value BIGINT"


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_small_df(spark, pairs, SCHEMA)


def test_overwrite_preserves_snapshot_of_earlier_reader(spark, tmp_path, rows):
    table = Table(spark, tmp_path, SCHEMA)
    assert to_sorted_tuples(table.read()) == []
    first_snapshot = table.write(rows(("a", 1)))
    table.write(rows(("b", 2)))
    assert to_sorted_tuples(table.read()) == [("b", 2)]
    assert to_sorted_tuples(first_snapshot) == [("a", 1)]


def test_tagged_write_is_idempotent(spark, tmp_path, rows):
    table = Table(spark, tmp_path, SCHEMA)
    table.write(rows(("a", 1)), tag="2021-01-07T00:00 daily/load")
    assert to_sorted_tuples(
        table.write(rows(("b", 2)), tag="2021-01-07T00:00 daily/load")
    ) == [("a", 1)]
    assert len(table.versions()) == 1


def test_failed_and_rejected_writes_are_not_visible(spark, tmp_path, rows):
    table = Table(spark, tmp_path, SCHEMA)
    table.write(rows(("a", 1)))

    def reject_write(staged_df):
        assert to_sorted_tuples(staged_df) == [("b", 2)] and to_sorted_tuples(
            table.read()
        ) == [("a", 1)]
        raise ValueError("refused")

    with pytest.raises(ValueError, match="refused"):
        table.write(rows(("b", 2)), audit=reject_write)
    with pytest.raises(Exception, match="task failed"):
        table.write(
            spark.range(1).select(
                raise_error("task failed").alias("key"), col("id").alias("value")
            )
        )
    assert to_sorted_tuples(table.read()) == [("a", 1)]

    table.write(rows(("c", 3)))
    assert to_sorted_tuples(table.read()) == [("c", 3)]
    assert table.obsolete() == [f"{tmp_path}/version={version}" for version in (2, 3)]
    table.write(rows(("d", 4)))
    assert table.obsolete() == [
        f"{tmp_path}/version={version}" for version in (1, 2, 3)
    ]
    assert table.obsolete_markers() == [f"{tmp_path}/{table.versions()[0].marker}"]


def test_partitions_can_be_overwritten_or_emptied_individually(spark, tmp_path, rows):
    table = PartitionOverwriteTable(spark, tmp_path, SCHEMA, ["key"])
    table.write_slices(rows(("01", 1), ("02", 2), ("03", 3)), ["01", "02", "03"])
    table.write_slices(rows(("02", 20)), ["02", "03"])
    assert to_sorted_tuples(table.read()) == [("01", 1), ("02", 20)]
    assert table.obsolete() == []


def test_compaction_preserves_appended_rows(spark, tmp_path, rows):
    table = AppendTable(spark, tmp_path, SCHEMA)
    table.compact_after = 2
    for batch_id in range(6):
        table.write(rows(("a", batch_id)), f"batch-{batch_id}")
        assert to_sorted_tuples(table.read(before=f"batch-{batch_id}")) == [
            ("a", i) for i in range(batch_id)
        ]
    assert len(table.paths()) <= 3 and table.read().count() == 6


@pytest.mark.parametrize(
    "key_bytes", [0, joins.MAX_BROADCAST_BYTES + 1], ids=["few_keys", "many_keys"]
)
def test_upsert_replaces_all_rows_for_matching_keys_including_null(
    spark, tmp_path, rows, monkeypatch, key_bytes
):
    monkeypatch.setattr(joins, "_size_in_bytes", lambda _: key_bytes)
    table = UpsertTable(spark, tmp_path, SCHEMA, ["key"])
    table.compact_after = 1
    table.write(rows((None, 1), ("a", 1), ("a", 2), ("b", 1)))
    table.write(rows((None, 5), ("a", None)))
    table.write(rows(("c", 7), ("c", 8)))
    assert to_sorted_tuples(table.read()) == [
        (None, 5),
        ("a", None),
        ("b", 1),
        ("c", 7),
        ("c", 8),
    ]


def test_upsert_table_read_does_not_shuffle_oldest_version(spark, tmp_path, rows):
    table = UpsertTable(spark, tmp_path, SCHEMA, ["key"])
    for batch in ([("a", 1), ("b", 1), (None, 1)], [("a", 2), (None, 2)], [("a", 3)]):
        table.write(rows(*batch))
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan_above_oldest_scan = get_physical_plan(table.read()).split("FileScan")[0]
    assert (
        "BroadcastHashJoin" in plan_above_oldest_scan
        and "Exchange" not in plan_above_oldest_scan
    )
    assert to_sorted_tuples(table.read()) == [(None, 2), ("a", 3), ("b", 1)]
