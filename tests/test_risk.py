"""Test scoring and behavioural churn reports against brute-force reference implementations."""

import math
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest

from ebbline.functions.clock import DAY
from ebbline.models import lapse, report, scoring, thresholds
from ebbline.plans import money, risk
from ebbline.sources import inputs
from tests import brute_force as brute
from tests.samples import (
    make_arrow_table,
    make_dataframe,
    mart_row,
    weight_row,
    write_tables,
)
from tests.support import assert_same_rows, to_records, to_sorted_tuples


@pytest.fixture
def users(spark, data_dir):
    return brute.prepare(spark, brute.load(data_dir, "user_mart"))


@pytest.fixture
def holdout(users, data_dir):
    """Return the holdout users with log odds from the latest model in column `z`."""
    models = brute.stored_models(data_dir)
    holdout_users = users[users.bucket > 7]
    return holdout_users.assign(
        z=brute.log_odds(holdout_users, models[max(models)] if models else {})
    )


def test_holdout_metrics(spark, data_dir, holdout):
    expected = []
    churned = holdout.churned.to_numpy() == 1
    for version, model in brute.stored_models(data_dir).items():
        log_odds = brute.log_odds(holdout, model)
        predicted = log_odds >= 0
        expected.append(
            {
                "model_version": version,
                "users": len(log_odds),
                "true_positives": int(sum(predicted & churned)),
                "false_positives": int(sum(predicted & ~churned)),
                "true_negatives": int(sum(~predicted & ~churned)),
                "false_negatives": int(sum(~predicted & churned)),
                "precision_score": (
                    churned[predicted].mean() if predicted.any() else None
                ),
                "recall_score": predicted[churned].mean(),
                "log_loss": brute.log_loss(log_odds, churned),
                "auc": brute.auc(log_odds, churned),
            }
        )
    assert_same_rows(risk.evaluate_holdout(spark, data_dir), expected)


def test_empty_holdout_still_lists_every_model_version(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, user_mart=[mart_row("A")], model_weights=[weight_row(None, version=3)]
    )
    assert to_sorted_tuples(risk.evaluate_holdout(spark, data_dir)) == [
        (3, 0, 0, 0, 0, 0, None, None, None, None)
    ]


def test_deciles(spark, data_dir, holdout):
    ranked = holdout.sort_values(["z", "user_pseudo_id"], ascending=[False, True])
    ranked = ranked.assign(
        decile=[1 + rank * 10 // len(ranked) for rank in range(len(ranked))]
    )
    expected = [
        {
            "decile": decile,
            "users": len(rows),
            "churned_users": int(rows.churned.sum()),
            "min_log_odds": rows.z.min(),
            "mean_score": brute.sigmoid(rows.z).mean(),
            "churn_rate": rows.churned.mean(),
            "lift": rows.churned.mean() / ranked.churned.mean(),
            "captured_share": ranked.churned[ranked.decile <= decile].sum()
            / ranked.churned.sum(),
        }
        for decile, rows in ranked.groupby("decile")
    ]
    assert_same_rows(risk.score_deciles(spark, data_dir), expected)


def test_calibration(spark, data_dir, holdout):
    steps = []
    for log_odds, rows in holdout.groupby("z"):
        min_log_odds = log_odds
        size = len(rows)
        churned = int(rows.churned.sum())
        while steps and Fraction(steps[-1][3], steps[-1][2]) >= Fraction(churned, size):
            min_log_odds, _, prev_size, prev_churned = steps.pop()
            size = size + prev_size
            churned = churned + prev_churned
        steps.append((min_log_odds, log_odds, size, churned))
    columns = (
        "step",
        "min_log_odds",
        "max_log_odds",
        "users",
        "churned_users",
        "churn_probability",
    )
    expected = [
        dict(zip(columns, (step_number, *step, step[3] / step[2])))
        for step_number, step in enumerate(steps, 1)
    ]
    assert_same_rows(risk.calibrate_scores(spark, data_dir), expected)


def test_country_odds_ratios(spark, data_dir, users):
    counts = {
        name: (int(labels.sum()), int((1 - labels).sum()))
        for name, labels in users.groupby("primary_country").churned
    }
    baseline = min(counts, key=lambda name: (-sum(counts[name]), name), default=None)
    expected = []
    for country, (churned, retained) in counts.items():
        cells, estimate = (churned, retained, *counts[baseline]), brute.Estimate(
            0.0 if country == baseline else None
        )
        if country != baseline and all(cells):
            weights = [
                len(users) / (2 * sum(users.churned == label)) for label in (1, 0, 1, 0)
            ]
            standard_error = math.sqrt(
                sum(1 / (cell * weight) for cell, weight in zip(cells, weights))
            )
            estimate = brute.Estimate(
                math.log(cells[0] * cells[3] / cells[1] / cells[2]), standard_error
            )
        row = {
            "primary_country": country,
            "churned_users": churned,
            "retained_users": retained,
        }
        row |= {
            "is_baseline": country == baseline,
            "odds_ratio": brute.exp(estimate.weight),
        }
        expected.append(
            row
            | {
                "standard_error": estimate.error,
                "p_value": brute.rounded(estimate.p_value, 4),
            }
        )
    assert_same_rows(risk.country_odds_ratios(spark, data_dir), expected)


def test_rule_counts_match_predicates_and_impurity_is_near_exact_greedy_tree(
    spark, data_dir, users
):
    rules = to_records(risk.churn_rule_tree(spark, data_dir))
    is_train = users.bucket <= 7
    churned = users.churned == 1
    match_counts = np.zeros(len(users))
    for rule, *counts in (row.values() for row in rules):
        matches = users.eval(rule.replace(" AND ", " and "))
        assert counts == [
            sum(matches & split & label)
            for split in (is_train, ~is_train)
            for label in (True, churned)
        ]
        assert counts[0] > 0 and rule.count(" AND ") <= 2
        match_counts += matches
    assert len(rules) <= 8 and all(match_counts == 1)
    if rules:
        impurity = sum(
            2 * row["train_churned"] * (1 - row["train_churned"] / row["train_users"])
            for row in rules
        )
        assert (
            impurity
            <= brute.greedy_impurity(users[is_train], depth=3) + 0.01 * is_train.sum()
        )


def test_rules_do_not_depend_on_partitioning(spark, data_dirs):
    mart = inputs.user_mart(spark, data_dirs["sf0.1"])
    first, second = (
        thresholds.learn_rules(mart.repartition(num_partitions), candidate_cuts=16)
        for num_partitions in (2, 5)
    )
    assert_same_rows(first, second)


def test_constant_features_produce_single_rule(spark):
    mart = make_dataframe(
        spark,
        "user_mart",
        [mart_row("A", 1), mart_row("B", 0), mart_row("u0000001", 0)],
    )
    assert to_sorted_tuples(thresholds.learn_rules(mart)) == [("true", 2, 1, 1, 0)]


def test_lapse_auc_is_at_least_login_count_baseline(spark, data_dirs):
    events = brute.load(data_dirs["sf0.1"], "flat_events")
    days_ago = (events.event_timestamp.max() - events.event_timestamp) / DAY
    is_deposit = events.fintech_event_name == "deposit_money"
    eligible_users = set(
        events.user_pseudo_id[is_deposit & (days_ago >= 14) & (days_ago < 42)].dropna()
    )
    recent_depositors = set(events.user_pseudo_id[is_deposit & (days_ago < 14)])
    login_counts = events.user_pseudo_id[
        (events.event_name == "login") & (days_ago >= 14) & (days_ago < 28)
    ].value_counts()

    users, lapsed, scores = zip(
        *to_sorted_tuples(money.predict_deposit_lapse(spark, data_dirs["sf0.1"]))
    )
    assert list(users) == sorted(
        user for user in eligible_users if abs(brute.fingerprint(spark, user)) % 10 > 7
    )
    assert list(lapsed) == [int(user not in recent_depositors) for user in users]
    assert 0 <= min(scores) <= max(scores) <= 1
    assert brute.auc(scores, lapsed) >= brute.auc(
        [-login_counts.get(user, 0) for user in users], lapsed
    )


def test_lapse_scores_ignore_post_cutoff_holdout_events(spark, data_dir):
    events = inputs.flat_events(spark, data_dir)
    as_of = brute.load(data_dir, "flat_events").event_timestamp.max()
    as_of = 0 if np.isnan(as_of) else int(as_of)
    expected = to_records(lapse.predict_lapse(events, as_of).drop("lapsed"))
    is_holdout = events.user_pseudo_id.isin([row["user_pseudo_id"] for row in expected])
    is_excluded = is_holdout & (events.event_timestamp > as_of - 14 * DAY)
    assert_same_rows(
        lapse.predict_lapse(events.filter(~is_excluded), as_of).drop("lapsed"),
        expected,
        tolerance=2e-6,
    )


def test_significance_uses_unrounded_p_value(spark):
    weights = [
        ("primary_country", "DE", math.log(3), 0.00832),
        ("primary_country", "US", 0.0, None),
        ("cart_rate", None, -math.log(2), 0.04996),
        ("total_events", None, 0.1, 0.05),
        (None, None, 1.0, 0.01),
    ]
    rows = [weight_row(*row) for row in weights]
    assert to_sorted_tuples(
        report.build_risk_factor_report(
            make_dataframe(spark, "model_weights", rows)
        ).drop("model_version", "raw_log_odds")
    ) == [
        ("cart_rate", "Numeric", 0.5, -50.0, 0.05, report.SIGNIFICANT),
        ("primary_country", "DE", 3.0, 200.0, 0.0083, report.SIGNIFICANT),
        ("primary_country", "US", 1.0, 0.0, None, report.NOT_TESTED),
        ("total_events", "Numeric", 1.1052, 10.52, 0.05, report.NOT_SIGNIFICANT),
    ]


def test_view_reflects_weights_at_query_time(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "odd `name`", model_weights=[weight_row("cart_rate")]
    )
    assert risk.risk_factor_view(spark, data_dir, view="live").count() == 1
    new_weights = make_arrow_table(
        "model_weights", [weight_row("cart_rate", version=2)]
    )
    pq.write_table(new_weights, f"{data_dir}/model_weights.parquet/added.parquet")
    assert to_sorted_tuples(spark.sql("SELECT model_version FROM live")) == [(1,), (2,)]


def test_database_qualified_view_is_visible_to_other_sessions(spark, data_dirs):
    view_df = risk.risk_factor_view(
        spark, data_dirs["awkward"], view="default.dashboard_factors"
    )
    assert_same_rows(spark.newSession().table("default.dashboard_factors"), view_df)


def test_scoring_handles_extreme_feature_values(spark, tmp_path):
    weights = [
        weight_row("cart_rate", weight=9.0),
        weight_row("purchase_rate", weight=-9.0),
    ]
    mart = [
        mart_row("both", cart_rate=1e308, purchase_rate=1e308),
        mart_row("high", cart_rate=1e308),
        mart_row("low", purchase_rate=1e9),
    ]
    scores = risk.score_users(
        spark, write_tables(tmp_path, user_mart=mart, model_weights=weights)
    )
    assert to_sorted_tuples(scores, "user_pseudo_id", "churn_score") == [
        ("both", 0.5),
        ("high", 1.0),
        ("low", 0.0),
    ]


def test_max_weights_applies_only_to_latest_version(spark, monkeypatch):
    monkeypatch.setattr(scoring, "MAX_WEIGHTS", 1)
    weights = make_dataframe(
        spark,
        "model_weights",
        [weight_row(None, weight=n / 2, version=n) for n in range(4)],
    )
    assert scoring.get_latest_model(weights).intercept == 1.5
