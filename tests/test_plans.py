"""Test that physical plans avoid unnecessary reads and shuffles."""

import re

import pytest

from ebbline.functions.clock import DAY, WEEK
from ebbline.models import scoring
from ebbline.operators import features, flatten, sessions
from ebbline.plans import engagement, ingest, lifetimes, money, risk
from ebbline.sources import inputs
from tests.support import get_physical_plan


@pytest.fixture
def folder(data_dirs):
    return data_dirs["sf0.001"]


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def get_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+)#", scan))
        for scan in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    ]


def test_flatten_uses_one_scan_without_shuffle_or_interpreted_lambda(spark, folder):
    plan = get_physical_plan(
        flatten.flatten_and_validate(
            inputs.raw_events(spark, folder, "20210101", "20210107")
        )
    )
    assert (
        count_shuffles(plan) == 0
        and len(get_scanned_columns(plan)) == 1
        and "lambda" not in plan
    )
    assert "GreaterThanOrEqual(table_suffix,20210101)" in plan


@pytest.mark.parametrize("job", [ingest.unnest_event_params, lifetimes.person_periods])
def test_explode_jobs_do_not_shuffle(spark, folder, job):
    assert count_shuffles(get_physical_plan(job(spark, folder))) == 0


def test_multiple_snapshots_use_one_scan_and_no_join(spark, folder):
    plan = get_physical_plan(
        features.snapshots(
            inputs.flat_events(spark, folder), [n * WEEK for n in range(8)], 2 * DAY
        )
    )
    assert (
        len(get_scanned_columns(plan)) == 1
        and count_shuffles(plan) == 3
        and "Join" not in plan
    )


def test_sessionize_shuffles_page_data_once(spark, folder):
    plan = get_physical_plan(sessions.sessionize(inputs.flat_events(spark, folder)))
    plan_above_wide_scan, _, _ = plan.split("FileScan")
    assert count_shuffles(plan_above_wide_scan) == 1 and count_shuffles(plan) == 2
    assert get_scanned_columns(plan)[1] == {
        "user_pseudo_id",
        "ga_session_id",
        "event_name",
    }


@pytest.mark.parametrize("roll_up", [sessions.sessionize, sessions.summarize_sessions])
def test_session_rollups_avoid_map_side_sort_and_aggregation(spark, folder, roll_up):
    plan_above_wide_scan = get_physical_plan(
        roll_up(inputs.flat_events(spark, folder))
    ).split("FileScan")[0]
    scan_stage = plan_above_wide_scan.rsplit("Exchange ", 1)[1]
    assert "Sort" not in scan_stage and "Aggregate" not in scan_stage


def test_sessionize_by_inactivity_uses_one_scan_and_three_shuffles(spark, folder):
    plan = get_physical_plan(
        sessions.sessionize_by_inactivity(inputs.flat_events(spark, folder))
    )
    assert len(get_scanned_columns(plan)) == 1 and count_shuffles(plan) == 3


def test_login_report_prunes_columns_and_pushes_down_filters(spark, folder):
    report = engagement.login_frequency_drop(spark, folder)
    assert get_scanned_columns(get_physical_plan(report)) == [
        {"user_pseudo_id", "event_name", "event_timestamp"}
    ]
    pushed_filters = (
        report._jdf.queryExecution()
        .sparkPlan()
        .collectLeaves()
        .head()
        .metadata()
        .apply("PushedFilters")
    )
    assert (
        "EqualTo(event_name,login)" in pushed_filters
        and "GreaterThan(event_timestamp," in pushed_filters
    )


def test_deposit_deceleration_windows_share_one_shuffle(spark, folder):
    assert (
        count_shuffles(get_physical_plan(money.deposit_deceleration(spark, folder)))
        == 2
    )


def test_scoring_avoids_shuffles_nested_loop_joins_and_python_udfs(spark, folder):
    model = scoring.get_latest_model(inputs.model_weights(spark, folder))
    plan = get_physical_plan(scoring.score(inputs.user_mart(spark, folder), model))
    assert (
        count_shuffles(plan) == 0 and "NestedLoop" not in plan and "Python" not in plan
    )


def test_intervention_list_applies_window_group_limit_before_shuffle(spark, folder):
    assert re.search(
        r"WindowGroupLimit .* 100, Partial",
        get_physical_plan(risk.intervention_list(spark, folder)),
    )
