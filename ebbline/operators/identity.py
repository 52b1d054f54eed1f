"""Identity resolution: cluster devices linked by shared accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, count_if, lit, when

from ebbline.functions.clock import DAY, micros, whole_units
from ebbline.names import TIME, USER
from ebbline.operators.graph import connected_components
from ebbline.operators.joins import add_group_aggregates
from ebbline.sources.scratch import checkpoint


def cluster_devices(events: DataFrame) -> DataFrame:
    """Return each device with its `last_seen` time and its identity cluster's ID, size and last activity."""
    account_node = when(col("user_id") != "", concat(lit("a"), "user_id"))
    device_accounts = checkpoint(
        events.filter(col(USER).isNotNull())
        .groupBy(USER, account_node.alias("account"))
        .agg(F.max(TIME).alias("last_seen"))
    )
    # The prefixes prevent collisions between device and account IDs.
    device_node = concat(lit("d"), USER)
    signed_in = device_accounts.filter(col("account").isNotNull())
    components = connected_components(
        signed_in.select(device_node.alias("left"), col("account").alias("right"))
    )

    devices = (
        device_accounts.groupBy(USER)
        .agg(F.max("last_seen").alias("last_seen"))
        .withColumn("node", device_node)
    )
    members = checkpoint(
        devices.join(components, "node", "full").select(
            USER, "last_seen", coalesce("component", "node").alias("component")
        )
    )
    clustered = add_group_aggregates(
        members,
        "component",
        F.min(USER).alias("cluster_id"),
        count(USER).alias("devices"),
        count_if(col(USER).isNull()).alias("accounts"),
        F.max("last_seen").alias("cluster_last_seen"),
    )
    return clustered.filter(col(USER).isNotNull()).drop("component")


def find_switched_devices(events: DataFrame, cutoff: int) -> DataFrame:
    """Return devices inactive since `cutoff` whose cluster has another device that was active after it."""
    last_seen = col("last_seen")
    cluster_last_seen = col("cluster_last_seen")
    switched = cluster_devices(events).filter(
        (last_seen <= micros(cutoff)) & (cluster_last_seen > micros(cutoff))
    )
    gap_days = whole_units(cluster_last_seen - last_seen, DAY)
    return switched.select(
        USER,
        "cluster_id",
        "devices",
        last_seen,
        cluster_last_seen,
        gap_days.alias("days_outlived"),
    )
