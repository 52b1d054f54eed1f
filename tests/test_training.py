"""Tests for the holdout split, training matrix and fitted models against brute-force reference implementations."""

import numpy as np
import pytest

from ebbline.models.churn import TrainingDataError
from ebbline.models.report import NOT_TESTED, NOT_SIGNIFICANT, SIGNIFICANT
from ebbline.plans import lifetimes, marts, training
from tests import brute_force as brute
from tests.brute_force import INTERCEPT, NUMERIC, Estimate, exp, rounded
from tests.samples import mart_row, write_tables
from tests.support import assert_same_rows, to_records, run_sql, to_sorted_tuples

FIT_TOLERANCE = 1e-6


@pytest.fixture
def users(spark, data_dir):
    return brute.prepare(spark, brute.load(data_dir, "user_mart"))


@pytest.fixture(params=["sf0.001", "sf0.01", "awkward"])
def filled_dir(request, data_dirs):
    return data_dirs[request.param]


def test_holdout_split(spark, data_dir, users):
    expected = users[["user_pseudo_id", "fingerprint", "bucket"]]
    expected = expected.assign(split=np.where(users.bucket <= 7, "train", "holdout"))
    assert_same_rows(
        training.holdout_split(spark, data_dir), expected.to_dict("records")
    )


def test_training_matrix(spark, data_dir, users):
    train = users[users.bucket <= 7].rename(columns={"churned": "is_churned"})
    country_counts = train.primary_country.value_counts()
    levels = sorted(
        country_counts.index, key=lambda country: (-country_counts[country], country)
    )
    expected = train[
        ["user_pseudo_id", "is_churned", *NUMERIC, "primary_country"]
    ].assign(
        country_level=train.primary_country.map(levels.index),
        class_weight=brute.class_weights(train.is_churned),
    )
    assert_same_rows(
        training.training_matrix(spark, data_dir), expected.to_dict("records")
    )


def test_covariate_profile(spark, filled_dir):
    mart = brute.load(filled_dir, "user_mart")
    users = brute.prepare(spark, mart)
    raw_train = mart[users.bucket <= 7]
    train = users[users.bucket <= 7]
    expected = []
    for name in NUMERIC:
        values = train[name]
        predictors = train[NUMERIC].assign(**{name: 1.0})
        residual = values - predictors @ np.linalg.lstsq(predictors, values)[0]
        is_imputed = (
            raw_train[name].isna()
            if name in raw_train
            else raw_train.days_since_first_visit < 1
        )
        expected.append(
            {
                "feature_name": name,
                "imputed": int(is_imputed.sum()),
                "distinct_values": values.nunique(),
                "min_value": values.min(),
                "max_value": values.max(),
                "mean_value": values.mean(),
                "std_dev": values.std(ddof=0),
                "median_value": values.median(),
                "mean_churned": values[train.churned == 1].mean(),
                "mean_retained": values[train.churned == 0].mean(),
                "variance_inflation": values.var() / residual.var(),
            }
        )
    assert_same_rows(training.covariate_profile(spark, filled_dir), expected)


def test_profile_omits_vif_for_constant_or_collinear_covariates(spark, tmp_path):
    mart = [
        mart_row(
            f"u{n}",
            1,
            total_events=n,
            unique_pages_viewed=2 * n + 1,
            cart_rate=0.1,
            purchase_rate=n % 3 / 4,
        )
        for n in range(60)
    ]
    profile = to_records(
        training.covariate_profile(spark, write_tables(tmp_path, user_mart=mart))
    )
    assert [row["feature_name"] for row in profile if row["variance_inflation"]] == [
        "purchase_rate"
    ]
    assert all(row["mean_retained"] is None for row in profile)


def test_profile_handles_empty_input(spark, data_dirs):
    profile = to_records(training.covariate_profile(spark, data_dirs["empty"]))
    assert [list(row.values())[1:] for row in profile] == [[0, 0] + [None] * 8] * 7


def test_retention_model(spark, filled_dir):
    users = brute.prepare(spark, brute.load(filled_dir, "user_mart"))
    columns = ("processed_input", "category", "weight", "standard_error", "p_value")
    model = brute.churn_model(users[users.bucket <= 7])
    expected = [
        dict(zip(columns, (*term, *fit, rounded(fit.p_value, 4))))
        for term, fit in model.items()
    ]
    assert model[INTERCEPT].weight is not None
    assert_same_rows(
        training.train_retention_model(spark, filled_dir), expected, FIT_TOLERANCE
    )


@pytest.mark.parametrize("size", [0, 30])
def test_training_raises_when_label_class_is_missing(spark, tmp_path, size):
    data_dir = write_tables(
        tmp_path, user_mart=[mart_row(f"u{n}") for n in range(size)]
    )
    with pytest.raises(TrainingDataError):
        training.train_retention_model(spark, data_dir)


def test_current_scores_use_model_trained_on_previous_horizon(spark, filled_dir):
    historical = brute.prepare(
        spark, run_sql("feature_snapshot", filled_dir).to_pandas()
    )
    current = brute.prepare(
        spark,
        marts.feature_snapshot(spark, filled_dir, horizon_hours=0)
        .toArrow()
        .to_pandas(),
    )
    current["log_odds"] = brute.log_odds(
        current, brute.churn_model(historical[historical.bucket <= 7])
    )
    columns = ["user_pseudo_id", "log_odds"]
    scores = training.train_and_score(spark, filled_dir)
    assert_same_rows(
        scores.select(columns), current[columns].to_dict("records"), FIT_TOLERANCE
    )


def _compute_expected_metrics(train, test) -> dict:
    model = brute.churn_model(train)
    logits = brute.log_odds(test, model)
    is_fitted = model[INTERCEPT].weight is not None
    return {
        "train_users": len(train),
        "test_users": len(test),
        "test_churned": int(test.churned.sum()),
        "auc": brute.auc(logits, test.churned) if is_fitted else None,
        "log_loss": brute.log_loss(logits, test.churned) if is_fitted else None,
    }


def test_cross_validation(spark, data_dir, users):
    fold_ids = users.bucket // 2
    expected = [
        {"fold": fold}
        | _compute_expected_metrics(users[fold_ids != fold], users[fold_ids == fold])
        for fold in range(5)
    ]
    assert_same_rows(
        training.cross_validate_model(spark, data_dir), expected, FIT_TOLERANCE
    )


def test_backtest(spark, filled_dir):
    users = brute.prepare(spark, run_sql("snapshot_backfill", filled_dir).to_pandas())
    snapshot_times = sorted(set(users.as_of), reverse=True)
    train = users[users.bucket <= 7]
    test = users[users.bucket > 7]
    expected = [
        {"weeks_back": weeks_back, "test_as_of": snapshot_times[weeks_back]}
        | _compute_expected_metrics(
            train[train.as_of == snapshot_times[weeks_back + 1]],
            test[test.as_of == snapshot_times[weeks_back]],
        )
        for weeks_back in range(4)
    ]
    assert_same_rows(
        training.backtest_model(spark, filled_dir), expected, FIT_TOLERANCE
    )


def test_country_models(spark, data_dir, users):
    columns = (
        "primary_country",
        "feature_name",
        "train_users",
        "weight",
        "odds_ratio",
        "standard_error",
    )
    expected = []
    for country, train in users[users.bucket <= 7].groupby("primary_country"):
        if 20 <= train.churned.sum() <= len(train) - 20:
            terms = {"intercept": np.ones(len(train))} | {
                name: train[name] for name in NUMERIC
            }
            model = (
                brute.fit_glm(terms, train.churned, brute.class_weights(train.churned))
                or {}
            )
            for name in NUMERIC:
                weight, std_err = model.get(name, Estimate())
                expected.append(
                    dict(
                        zip(
                            columns,
                            (country, name, len(train), weight, exp(weight), std_err),
                        )
                    )
                )
    assert_same_rows(training.country_models(spark, data_dir), expected, FIT_TOLERANCE)


def test_bootstrap_standard_errors_approximate_sandwich_estimator(spark, data_dirs):
    users = brute.prepare(spark, brute.load(data_dirs["sf0.01"], "user_mart"))
    train = users[users.bucket <= 7]
    model = brute.churn_model(train)
    design = np.column_stack(
        [
            train[NUMERIC],
            *(train.primary_country == name for name in set(train.primary_country)),
        ]
    )
    weights = brute.class_weights(train.churned)
    fitted = brute.sigmoid(brute.log_odds(train, model))
    inverse_hessian = np.linalg.inv(
        design.T @ (design * (weights * fitted * (1 - fitted))[:, None])
    )
    influence = (
        design * (weights * (train.churned.to_numpy() - fitted))[:, None]
    ) @ inverse_hessian
    sandwich_std_errs = dict(zip(NUMERIC, np.linalg.norm(influence, axis=0)))

    result = to_records(training.bootstrap_odds_ratios(spark, data_dirs["sf0.01"]))
    assert [row["feature_name"] for row in result] == NUMERIC
    for name, weight, resamples, std_err, lower, upper in (
        row.values() for row in result
    ):
        assert weight == pytest.approx(model[name, None].weight) and resamples == 100
        assert 2 / 3 < std_err / sandwich_std_errs[name] < 3 / 2
        assert [lower, upper] == pytest.approx(
            [exp(weight - 1.96 * std_err), exp(weight + 1.96 * std_err)]
        )


def test_hazard_model(spark, data_dir):
    model = brute.hazard_model(run_sql("weekly_covariate_panel", data_dir).to_pandas())
    columns = ("term", "weight", "odds_ratio", "standard_error", "p_value")
    rows = [
        (name, fit.weight, exp(fit.weight), fit.error, rounded(fit.p_value, 4))
        for name, fit in model.items()
    ]
    expected = [dict(zip(columns, row)) for row in rows]
    assert_same_rows(
        lifetimes.train_hazard_model(spark, data_dir), expected, FIT_TOLERANCE
    )


def test_hazard_ratios(spark, filled_dir):
    model = brute.hazard_model(
        run_sql("weekly_covariate_panel", filled_dir).to_pandas(), cloglog=True
    )
    expected = [
        {
            "term": name,
            "weight": weight,
            "standard_error": std_err,
            "hazard_ratio": exp(weight),
        }
        | {
            "lower_95": std_err and exp(weight - 1.96 * std_err),
            "upper_95": std_err and exp(weight + 1.96 * std_err),
        }
        for name, (weight, std_err) in model.items()
        if not name.startswith("period")
    ]
    assert_same_rows(
        lifetimes.hazard_ratios(spark, filled_dir), expected, FIT_TOLERANCE
    )


def test_survival_forecast(spark, filled_dir):
    panel = run_sql("weekly_covariate_panel", filled_dir).to_pandas()
    model = brute.hazard_model(panel)
    expected = []
    for user in (
        panel.sort_values("period")
        .groupby("user_pseudo_id")
        .last()
        .query("churn_event == 0")
        .itertuples()
    ):
        covariate_effect = sum(
            (model[name].weight or 0) * value
            for name, value in brute.behaviour_terms(user).items()
        )
        survival = 1.0
        for weeks_ahead in range(1, 5):
            baseline_logit = list(model.values())[
                min(user.period + weeks_ahead, 6) - 1
            ].weight
            hazard = (
                None
                if baseline_logit is None
                else float(brute.sigmoid(baseline_logit + covariate_effect))
            )
            survival = None if None in (survival, hazard) else survival * (1 - hazard)
            row = {
                "user_pseudo_id": user.Index,
                "weeks_ahead": weeks_ahead,
                "period": user.period + weeks_ahead,
            }
            expected.append(row | {"hazard": hazard, "survival": survival})
    assert_same_rows(
        lifetimes.survival_forecast(spark, filled_dir), expected, FIT_TOLERANCE
    )


def test_hazard_model_on_held_out_users(spark, data_dir):
    panel = run_sql("weekly_covariate_panel", data_dir).to_pandas()
    buckets = {
        user: abs(brute.fingerprint(spark, user)) % 10
        for user in set(panel.user_pseudo_id)
    }
    is_train = panel.user_pseudo_id.map(buckets) <= 7
    model = brute.hazard_model(panel[is_train])
    expected = []
    observed = predicted = 1.0
    for period, rows in panel[~is_train].groupby("period"):
        baseline_logit = list(model.values())[min(period, 6) - 1].weight
        events = rows.churn_event
        metrics = dict.fromkeys(("predicted_hazard", "brier_score", "concordance"))
        if baseline_logit is not None:
            covariate_effect = sum(
                (model[name].weight or 0) * value
                for name, value in brute.behaviour_terms(rows).items()
            )
            hazard = brute.sigmoid(baseline_logit + covariate_effect)
            metrics = dict(
                zip(
                    metrics,
                    (
                        hazard.mean(),
                        ((hazard - events) ** 2).mean(),
                        brute.auc(hazard, events),
                    ),
                )
            )
        observed *= 1 - events.mean()
        predicted = (
            None
            if None in (predicted, baseline_logit)
            else predicted * (1 - metrics["predicted_hazard"])
        )
        counts = {
            "period": period,
            "at_risk": len(rows),
            "churn_events": int(events.sum()),
        }
        expected.append(
            counts
            | metrics
            | {"observed_survival": observed, "predicted_survival": predicted}
        )
    assert_same_rows(
        lifetimes.validate_hazard_model(spark, data_dir), expected, FIT_TOLERANCE
    )


def test_released_model_is_compared_with_all_previous_versions(spark, data_dirs):
    users = brute.prepare(spark, brute.load(data_dirs["sf0.01"], "user_mart"))
    models = brute.stored_models(data_dirs["sf0.01"])
    is_holdout = (users.bucket > 7).to_numpy()
    new_version = max(models) + 1
    models[new_version] = brute.churn_model(users[~is_holdout])
    logits_by_version = {
        version: brute.log_odds(users, model) for version, model in models.items()
    }
    risk_bands = {
        version: np.digitize(brute.sigmoid(logits), [0.4, 0.7])
        for version, logits in logits_by_version.items()
    }
    expected = [
        {
            "model_version": version,
            "is_new": version == new_version,
            "auc": brute.auc(logits[is_holdout], users.churned[is_holdout]),
            "log_loss": brute.log_loss(logits[is_holdout], users.churned[is_holdout]),
            "high_risk_share": np.mean(risk_bands[version] == 2),
            "moved_up_share": np.mean(risk_bands[new_version] > risk_bands[version]),
            "moved_down_share": np.mean(risk_bands[new_version] < risk_bands[version]),
        }
        for version, logits in logits_by_version.items()
    ]
    assert_same_rows(
        training.release_model_version(spark, data_dirs["sf0.01"], view="live"),
        expected,
        FIT_TOLERANCE,
    )
    assert to_sorted_tuples(spark.sql("SELECT max(model_version) FROM live")) == [
        (new_version,)
    ]


def test_unconverged_model_is_logged_and_not_released(spark, data_dirs, caplog):
    versions = training.release_model_version(spark, data_dirs["awkward"], max_passes=1)
    assert to_sorted_tuples(versions, "model_version", "is_new") == [
        (1, False),
        (2, False),
        (7, False),
    ]
    assert "not converged" in caplog.text
