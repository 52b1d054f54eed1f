"""Jobs that chain pipeline stages, from the raw export to the risk factor view."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ebbline.operators.features import select_mart_columns
from ebbline.operators.mart import reconcile_users
from ebbline.plans.stages import RISK_VIEW, PipelineRun, seed_table
from ebbline.sources import inputs, schemas, shards
from ebbline.sources.catalog import create_view
from ebbline.sources.shards import FIRST_SHARD, LAST_SHARD
from ebbline.sources.tables import Audit, QueryableTable
from ebbline.sources.warehouse import Warehouse


class _RunStopped(Exception):
    """Raised to abort a run intentionally during a recovery drill."""


def shards_to_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_shard: str = FIRST_SHARD,
    last_shard: str = LAST_SHARD,
    run_id: str | None = None,
) -> DataFrame:
    """Flatten and sessionize a range of shard directories, reconciling event counts at each stage."""
    raw_events = shards.read_shards(
        spark, inputs.shard_folders(spark, data_dir), first_shard, last_shard
    )
    run = PipelineRun(Warehouse(spark, out_dir), run_id)
    return run.sessionize(run.flatten(raw_events, reconcile=True), reconcile=True)


def shards_to_mart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_shard: str = FIRST_SHARD,
    last_shard: str = LAST_SHARD,
    run_id: str | None = None,
    audit: Audit | None = None,
) -> DataFrame:
    """Flatten and sessionize a range of shards, then upsert its active users into the mart.

    Pass the `run_id` of an interrupted run to resume it. `audit` is called on the new mart before it is published.
    """
    run = PipelineRun(Warehouse(spark, out_dir), run_id)
    seed_table(
        run.warehouse.user_mart(), inputs.user_mart(spark, data_dir, missing_ok=True)
    )
    return select_mart_columns(
        _load_mart(run, data_dir, first_shard, last_shard, audit)
    )


def publish_named_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_shards: Sequence[str] = ("20201231", FIRST_SHARD),
    last_shards: Sequence[str] = ("20210106", LAST_SHARD),
    flat_name: str = "published_flat_events",
    sessions_name: str = "published_sessions",
    mart_name: str = "published_user_mart",
) -> DataFrame:
    """Process each shard range in order, and register SQL views for the flat events, sessions and user mart.

    Each view reads the latest version published in `out_dir` by any job. Qualified names such as `database.table`
    are persisted in the catalog. Return a per-user reconciliation of the three views.
    """
    warehouse = Warehouse(spark, out_dir)

    def register_view(
        name: str, table: QueryableTable, schema: str, condition: str = "true"
    ) -> DataFrame:
        columns = ", ".join(schemas.column_names(schema))
        return create_view(
            spark, name, f"SELECT {columns} FROM ({table.query()}) WHERE {condition}"
        )

    for first_shard, last_shard in zip(first_shards, last_shards, strict=True):
        run = PipelineRun(warehouse)
        run.flatten(inputs.raw_events(spark, data_dir, first_shard, last_shard))
        events = register_view(
            flat_name,
            warehouse.latest_load(),
            schemas.FLAT_EVENTS_SCHEMA,
            "NOT quarantined",
        )
        run.sessionize(events)
        register_view(sessions_name, warehouse.sessions(), schemas.SESSIONS_SCHEMA)
        run.refresh_mart(events, inputs.user_mart(spark, data_dir, missing_ok=True))
        register_view(mart_name, warehouse.user_mart(), schemas.USER_MART_SCHEMA)
    return reconcile_users(*map(spark.table, (flat_name, sessions_name, mart_name)))


def shards_to_risk_factors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_shard: str = FIRST_SHARD,
    last_shard: str = LAST_SHARD,
    run_id: str | None = None,
    view: str = RISK_VIEW,
) -> DataFrame:
    """Run the full pipeline: flatten, sessionize, refresh the mart, train a churn model and publish risk factors."""
    run = PipelineRun(Warehouse(spark, out_dir), run_id)
    run.train(_load_mart(run, data_dir, first_shard, last_shard))
    return run.publish_risk_factors(view)


def resume_stopped_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: str = "recovery-drill",
) -> DataFrame:
    """Run a recovery drill: abort a run after its mart is written but before it is published, then resume it."""
    run = PipelineRun(Warehouse(spark, out_dir), run_id)

    def abort_run(_: DataFrame) -> None:
        raise _RunStopped

    try:
        shards_to_mart(
            spark, data_dir, run.warehouse.root, run_id=run_id, audit=abort_run
        )
    except _RunStopped:
        if run.warehouse.user_mart().find(run.id):
            raise RuntimeError("the stopped run exposed its mart to readers") from None
    return shards_to_mart(spark, data_dir, run.warehouse.root, run_id=run_id)


def _load_mart(
    run: PipelineRun,
    data_dir: str,
    first_shard: str,
    last_shard: str,
    audit: Audit | None = None,
) -> DataFrame:
    spark = run.warehouse.spark
    events = run.flatten(inputs.raw_events(spark, data_dir, first_shard, last_shard))
    run.sessionize(events)
    return run.refresh_mart(
        events, inputs.user_mart(spark, data_dir, missing_ok=True), audit=audit
    )
