"""Tests that skew-handling operators distribute hot keys and match the standard operations they replace."""

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    lit,
    nullif,
    pmod,
    spark_partition_id,
    when,
    zeroifnull,
)

from ebbline.models.isotonic import fit_isotonic_regression
from ebbline.operators import graph, joins, ordered
from ebbline.plans import marts, streams
from ebbline.session import overridden
from ebbline.sources.frames import create_small_df
from ebbline.sources.scratch import materialize
from tests.support import assert_same_rows, get_physical_plan, run_sql, to_sorted_tuples

pytestmark = pytest.mark.usefixtures("many_partitions")

KEYS = st.sampled_from(["hot", "hot", "hot", "a", "z", None])

# Disable auto-broadcast and AQE skew joins so that only the operators under test mitigate skew.
NO_JOIN_OPTIMIZATION_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "false",
}


def get_partition_sizes(df) -> list[int]:
    return [
        size
        for (size,) in to_sorted_tuples(
            df.groupBy(spark_partition_id()).count(), "count"
        )
    ]


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(pairs=st.lists(st.tuples(KEYS, st.none() | st.integers(-9, 9))))
def test_window_aggregates_match_native_window_functions(spark, pairs):
    df = create_small_df(
        spark,
        [(*pair, i) for i, pair in enumerate(pairs * 3)],
        "key STRING, value BIGINT, at INT",
    )
    key_window = Window.partitionBy("key")
    preceding_window = key_window.orderBy(desc("at")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    aggregates = {
        "running": (
            ordered.sum_before,
            zeroifnull(F.sum("value").over(preceding_window)),
        ),
        "total": (ordered.sum_of_group, F.sum("value").over(key_window)),
        "least": (ordered.min_before, F.min("value").over(preceding_window)),
        "greatest": (ordered.max_before, F.max("value").over(preceding_window)),
    }
    result = ordered.add_window_aggregates(
        df,
        ["key"],
        [desc("at")],
        **{name: agg_fn("value") for name, (agg_fn, _) in aggregates.items()},
    )
    assert_same_rows(
        result,
        df.withColumns(
            {name: native_expr for name, (_, native_expr) in aggregates.items()}
        ),
    )


def test_window_aggregates_distribute_hot_key_evenly_and_reshuffle_only_totals(spark):
    df = spark.range(64_000).withColumn("key", lit("hot"))
    with overridden(spark, {"spark.sql.shuffle.partitions": "64"}):
        ranked = ordered.add_window_aggregates(
            df, ["key"], ["id"], rank=ordered.sum_before(lit(1))
        )
        sizes = get_partition_sizes(ranked.filter("rank = id"))
    assert len(sizes) == 64 and sum(sizes) == 64_000 and max(sizes) < 2000
    probe_side_plan, _ = get_physical_plan(ranked).split("BroadcastExchange")
    assert "Exchange" not in probe_side_plan


def test_window_aggregates_carry_small_group_totals_across_partition_boundaries(spark):
    df = spark.range(20_000).withColumn("key", floor(col("id") / 7))
    with overridden(spark, {"spark.sql.shuffle.partitions": "16"}):
        ranked = ordered.add_window_aggregates(
            df, ["key"], ["id"], rank=ordered.sum_before(lit(1))
        )
        assert ranked.filter("rank = id % 7").count() == 20_000


def test_isotonic_regression_is_independent_of_partitioning(spark):
    hits = (pmod(F.hash("id"), 3000) < col("id")).cast("long").alias("hits")
    points = spark.range(3000).select(
        (col("id") / 8).alias("value"), (col("id") % 3 + 1).alias("trials"), hits
    )
    steps = to_sorted_tuples(fit_isotonic_regression(points))
    assert (
        len(steps) > 10
        and to_sorted_tuples(fit_isotonic_regression(points, points_per_task=100))
        == steps
    )


def test_isotonic_regression_terminates_on_already_monotonic_input(spark):
    points = [(float(n), 20, n) for n in range(20)]
    steps = fit_isotonic_regression(
        create_small_df(spark, points, "value DOUBLE, trials BIGINT, hits BIGINT"),
        points_per_task=4,
    )
    assert to_sorted_tuples(steps, "high", "trials", "hits") == points


def test_salted_join_distributes_hot_key_and_matches_standard_join(spark):
    df = spark.range(3000).withColumn(
        "key", when(col("id") < 2900, 0).otherwise(col("id"))
    )
    lookup = df.filter("id != 2999").groupBy("key").count()
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = joins.salted_join(df, lookup, "key", size="count", rows_per_salt=50)
        assert_same_rows(joined, df.join(lookup, "key"))
        assert max(
            to_sorted_tuples(joined.groupBy(spark_partition_id()).count(), "count")
        ) < (1000,)


def test_broadcast_is_skipped_when_measured_size_exceeds_limit(spark):
    df = spark.range(100).select(col("id").cast("string").alias("user_pseudo_id"))
    target_users = df.filter("user_pseudo_id < '2'")
    assert joins.filter_to_users(df, target_users).count() == 12
    assert_same_rows(
        joins.filter_to_users(df, target_users, max_bytes=100), target_users
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in get_physical_plan(
            df.join(joins.broadcast_if_small(target_users), "user_pseudo_id")
        )
        assert "Broadcast" not in get_physical_plan(
            df.join(
                joins.broadcast_if_small(target_users, max_bytes=100), "user_pseudo_id"
            )
        )


@pytest.mark.parametrize("how", ["left", "left_anti"])
@pytest.mark.parametrize(
    ("max_bytes", "limits"),
    [(10**6, {}), (0, {}), (0, {"_BITMAP_ROWS": 1}), (0, {"_BITMAP_BITS": 1})],
    ids=["broadcast", "bitmap", "crowded_bitmap", "shuffled"],
)
def test_sparse_join_matches_standard_join(spark, monkeypatch, how, max_bytes, limits):
    for name, value in limits.items():
        monkeypatch.setattr(joins, name, value)
    df = spark.range(3000).select(nullif(col("id") % 2000, lit(5)).alias("key"), "id")
    lookup = create_small_df(
        spark,
        [(key, "found") for key in (*range(0, 2500, 7), 7, None)],
        "key INT, note STRING",
    )
    with overridden(spark, NO_JOIN_OPTIMIZATION_CONF):
        assert_same_rows(
            joins.sparse_join(df, lookup, ["key"], how, max_bytes),
            df.join(lookup, "key", how),
        )


def test_sparse_join_does_not_shuffle_rows_that_cannot_match(spark):
    df = spark.range(8000, numPartitions=1)
    with overridden(spark, NO_JOIN_OPTIMIZATION_CONF):
        sizes = get_partition_sizes(
            joins.sparse_join(df, spark.range(0, 8000, 10), ["id"], "left", max_bytes=0)
        )
    assert sum(sizes) == 8000 and max(sizes) == 7200


def test_filter_to_users_distributes_hot_key_without_broadcast(spark):
    user_id = when(col("id") % 3 == 0, "cloned").when(
        col("id") % 100 > 0, col("id").cast("string")
    )
    df = spark.range(90_000).withColumn("user_pseudo_id", user_id)
    with overridden(spark, NO_JOIN_OPTIMIZATION_CONF):
        sizes = get_partition_sizes(
            joins.filter_to_users(df, df.filter("id < 30000"), max_bytes=0)
        )
    assert sum(sizes) == 30_000 + 19_800 and max(sizes) < 15_000


@pytest.mark.parametrize(
    "job",
    [
        marts.catch_up_refreshes,
        marts.mart_change_report,
        streams.stream_churn_scores,
        streams.stream_dormancy_alerts,
        streams.stream_kyc_conversions,
        streams.stream_mart_refresh,
    ],
)
def test_results_are_unchanged_when_users_exceed_broadcast_limit(
    spark, data_dirs, monkeypatch, job
):
    monkeypatch.setattr(
        joins, "_size_in_bytes", lambda _: joins.MAX_BROADCAST_BYTES + 1
    )
    assert_same_rows(
        job(spark, data_dirs["awkward"]), run_sql(job.__name__, data_dirs["awkward"])
    )


@pytest.mark.parametrize("edges_per_block", [1, 10_000])
def test_connected_components_of_path_star_and_cycle_graphs(spark, edges_per_block):
    chain = random.Random(0).sample(range(600), 600)
    edges = [(f"chain{a}", f"chain{b}") for a, b in zip(chain, chain[1:])]
    edges += [("hub", f"hub{n}") for n in range(300)] + [
        (f"ring{n}", f"ring{(n + 1) % 7}") for n in range(7)
    ]
    edges_df = create_small_df(spark, sorted(edges), "left STRING, right STRING")
    components = graph.connected_components(edges_df, edges_per_block)
    members = {}
    for node, component in to_sorted_tuples(components):
        members.setdefault(component, []).append(node[:3])
    assert sorted(members.values()) == [["cha"] * 600, ["hub"] * 301, ["rin"] * 7]


def test_high_degree_node_and_giant_component_are_evenly_partitioned(spark):
    left = when(col("id") % 3 == 0, -1).otherwise(-2 - col("id"))
    edges = materialize(
        spark.range(150_000).select(left.alias("left"), col("id").alias("right"))
    )
    with overridden(spark, NO_JOIN_OPTIMIZATION_CONF):
        representatives = materialize(
            graph.choose_representatives(edges.coalesce(1), 0, 150_000)
        )
        reversed_edges = edges.toDF("right", "left")
        for joined in (
            graph.contract_edges(reversed_edges, representatives),
            graph.compose_representatives(representatives, representatives),
        ):
            sizes = get_partition_sizes(joined)
            assert len(sizes) == 8 and max(sizes) < 1.5 * sum(sizes) / 8
        component_sizes = (
            graph.connected_components(edges, 40_000)
            .groupBy("component")
            .agg(count("*").alias("nodes"))
        )
        assert to_sorted_tuples(component_sizes.groupBy("nodes").count()) == [
            (2, 100_000),
            (50_001, 1),
        ]
