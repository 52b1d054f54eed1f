"""The flat event history table, loaded incrementally by shard."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, count_if, lit

from ebbline.names import DATE, SHARD, USER
from ebbline.operators import flatten
from ebbline.sources.warehouse import Warehouse

# Sentinel shard value for events that were flattened before the history tracked shards.
EARLIER_LOADS = "earlier"


class EventHistory:
    """Flat events partitioned by shard and day.

    A late-arriving event adds a file under its event date and a reloaded shard overwrites only its own
    partitions, so loading one shard never rewrites another's rows.
    """

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.event_history()

    def adopt(self, events: DataFrame) -> None:
        """Seed the history with previously flattened events, unless it has already been seeded."""
        if EARLIER_LOADS not in self.table.slices():
            seed_events = events.withColumns(
                {SHARD: lit(EARLIER_LOADS), "quarantined": lit(False)}
            )
            # Any task may hold rows for every date. Rebalancing writes one file per small partition and splits large ones.
            self.table.write_slices(
                seed_events.hint("rebalance", DATE).to(self.table.schema),
                [EARLIER_LOADS],
            )

    def load(self, raw: DataFrame, signatures: Mapping[str, str]) -> None:
        """Flatten and write the shards of `raw` listed in `signatures`, overwriting their existing rows."""
        suffixes = sorted(signatures)
        self.table.write_slices(
            flatten.flatten_and_validate(raw.filter(col(SHARD).isin(suffixes))),
            suffixes,
            signatures,
        )

    def outdated(self, signatures: Mapping[str, str]) -> dict[str, str]:
        """Return the signatures of shards that are new or have changed since they were last loaded."""
        return dict(signatures.items() - self.table.signatures().items())

    def events(self) -> DataFrame:
        return flatten.select_valid_events(self.table.read(), SHARD)

    def quarantine(self) -> DataFrame:
        return flatten.select_quarantined_events(self.table.read())

    def daily_counts(self) -> DataFrame:
        """Count seeded events, events loaded from shards, and distinct users across both, per day."""
        is_seeded = col(SHARD) == EARLIER_LOADS
        return (
            self.events()
            .groupBy(DATE)
            .agg(
                count_if(is_seeded).alias("events_before"),
                count_if(~is_seeded).alias("events_added"),
                count_distinct(USER).alias("users"),
            )
        )
