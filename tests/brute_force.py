"""Brute-force reference implementations of the model computations, using pandas and dense matrices."""

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

from ebbline.models.matrix import COVARIATES

NUMERIC = list(COVARIATES)
INTERCEPT = (None, None)

_fingerprints = {}


class Estimate(NamedTuple):
    weight: float | None = None
    error: float | None = None

    @property
    def p_value(self) -> float | None:
        return (
            None
            if self.error is None
            else 1 - math.erf(abs(self.weight) / self.error / math.sqrt(2))
        )


def fingerprint(spark: SparkSession, key: str) -> int:
    """Return the FarmHash fingerprint of `key`, using the Guava library bundled with Spark."""
    if None not in _fingerprints:
        _fingerprints[None] = (
            spark._jvm.com.google.common.hash.Hashing.farmHashFingerprint64()
        )
    if key not in _fingerprints:
        _fingerprints[key] = (
            _fingerprints[None].hashBytes(bytearray(key.encode())).asLong()
        )
    return _fingerprints[key]


def load(data_dir: str, table: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table}.parquet")


def rounded(value: float | None, decimals: int) -> float | None:
    return None if value is None else round(value, decimals)


def exp(value: float | None) -> float | None:
    return None if value is None else math.exp(value)


def prepare(spark: SparkSession, mart: pd.DataFrame) -> pd.DataFrame:
    users = mart.assign(timeline_tenure_days=mart.days_since_first_visit.clip(lower=1))
    users[NUMERIC] = users[NUMERIC].astype(float).fillna(0)
    users["primary_country"] = [
        country if isinstance(country, str) else "Unknown"
        for country in mart.primary_country
    ]
    users["fingerprint"] = np.array(
        [fingerprint(spark, user_id) for user_id in users.user_pseudo_id],
        dtype=np.int64,
    )
    users["bucket"] = np.array(
        [int(str(value)[-1]) for value in users.fingerprint], dtype=int
    )
    return users


def class_weights(labels: pd.Series) -> np.ndarray:
    return (len(labels) / (2 * labels.map(labels.value_counts()))).to_numpy(float)


def fit_glm(terms: dict, labels, sample_weights, cloglog: bool = False) -> dict | None:
    """Fit a GLM by IRLS, dropping terms collinear with earlier ones. Return None if there is no finite fit."""
    labels = np.asarray(labels, float)
    sample_weights = np.asarray(sample_weights, float)
    independent_terms = {}
    if not len(labels):
        return None
    for name, column in terms.items():
        candidate = np.column_stack([*independent_terms.values(), column]).astype(float)
        if np.linalg.matrix_rank(
            candidate / np.maximum(np.linalg.norm(candidate, axis=0), 1e-300), 1e-7
        ) > len(independent_terms):
            independent_terms[name] = column
    design = np.column_stack(list(independent_terms.values())).astype(float)
    beta = np.zeros(len(independent_terms))
    for _ in range(400):
        z = design @ beta
        if cloglog:
            rate = np.exp(np.clip(z, -30, 3))
            mean = 1 - np.exp(-rate)
            derivative = rate * np.exp(-rate)
        else:
            mean = 1 / (1 + np.exp(-np.clip(z, -300, 36)))
            derivative = mean * (1 - mean)
        scale = sample_weights * derivative / (mean * (1 - mean))
        covariance = np.linalg.pinv(
            design.T @ (design * (scale * derivative)[:, None]),
            rcond=1e-30,
            hermitian=True,
        )
        step = covariance @ design.T @ (scale * (labels - mean))
        if np.abs(step).max() < 1e-11:
            std_errors = np.sqrt(np.diag(covariance))
            return (
                dict(
                    zip(
                        independent_terms,
                        map(Estimate, beta.tolist(), std_errors.tolist()),
                    )
                )
                if std_errors.max() < 1e4
                else None
            )
        beta += step / 4
    return None


def churn_model(users: pd.DataFrame) -> dict[tuple, Estimate]:
    """Fit the churn model on the training users and return estimates keyed by (input, category)."""
    train_df = users.assign(weight=class_weights(users.churned))
    train_df = train_df[
        train_df.groupby("primary_country").churned.transform("nunique") == 2
    ]
    country_counts = train_df.primary_country.value_counts()
    countries = sorted(
        country_counts.index, key=lambda country: (-country_counts[country], country)
    )
    terms = {INTERCEPT: np.ones(len(train_df))}
    terms |= {(name, None): train_df[name] for name in NUMERIC}
    all_terms = [
        *terms,
        *(("primary_country", country) for country in users.primary_country.unique()),
    ]
    terms |= {
        ("primary_country", country): train_df.primary_country == country
        for country in countries[1:]
    }
    fitted = fit_glm(terms, train_df.churned, train_df.weight)
    estimates = (
        fitted | {("primary_country", countries[0]): Estimate(0.0)} if fitted else {}
    )
    return {term: estimates.get(term, Estimate()) for term in all_terms}


def hazard_model(panel: pd.DataFrame, cloglog: bool = False) -> dict[str, Estimate]:
    train_df = panel.assign(week=panel.period.clip(upper=6))
    train_df = train_df[train_df.groupby("week").churn_event.transform("nunique") == 2]
    terms = {
        f"period_{week}" + "_plus" * (week == 6): train_df.week == week
        for week in range(1, 7)
    }
    terms |= behaviour_terms(train_df)
    fitted = fit_glm(terms, train_df.churn_event, np.ones(len(train_df)), cloglog) or {}
    return {name: fitted.get(name, Estimate()) for name in terms}


def behaviour_terms(panel) -> dict:
    log_terms = {
        "log_logins": np.log(1 + panel.prior_logins),
        "log_deposits": np.log(1 + panel.prior_deposits),
    }
    return log_terms | {"login_dropped": panel.login_dropped}


def stored_models(data_dir: str) -> dict[int, dict[tuple, Estimate]]:
    models = {}
    for row in load(data_dir, "model_weights").fillna({"weight": 0}).itertuples():
        models.setdefault(row.model_version, {})[row.processed_input, row.category] = (
            Estimate(row.weight)
        )
    return models


def log_odds(users: pd.DataFrame, model: dict[tuple, Estimate]) -> np.ndarray:
    def get_weight(*term) -> float:
        return model.get(term, Estimate()).weight or 0.0

    base_log_odds = sum(
        (get_weight(name, None) * users[name].to_numpy() for name in NUMERIC),
        get_weight(*INTERCEPT),
    )
    return base_log_odds + np.array(
        [get_weight("primary_country", country) for country in users.primary_country]
    )


def sigmoid(z: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -z))


def auc(scores, labels) -> float | None:
    """Compute ROC AUC by comparing every churned user with every retained user."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    pair_signs = np.sign(scores[labels == 1][:, None] - scores[labels == 0])
    return float(pair_signs.mean() + 1) / 2 if pair_signs.size else None


def log_loss(z: np.ndarray, labels) -> float | None:
    true_class_probs = sigmoid(np.where(labels == 1, z, -z))
    return float(-np.log(np.maximum(true_class_probs, 1e-6)).mean()) if len(z) else None


def greedy_impurity(users: pd.DataFrame, depth: int) -> float:
    """Return the total size-weighted Gini impurity after `depth` levels of greedy splits."""

    def weighted_gini(churned, size):
        return 2 * churned * (size - churned) / size

    size = len(users)
    churned = users.churned.sum()
    splits = []
    for feature in NUMERIC if depth else ():
        left = users.groupby(feature).churned.agg(["sum", "size"]).cumsum().iloc[:-1]
        impurities = weighted_gini(left["sum"], left["size"]) + weighted_gini(
            churned - left["sum"], size - left["size"]
        )
        splits += (
            [(impurities.min(), feature, impurities.idxmin())]
            if len(impurities)
            else []
        )
    if not splits:
        return weighted_gini(churned, size)
    _, feature, threshold = min(splits)
    return sum(
        greedy_impurity(child, depth - 1)
        for _, child in users.groupby(users[feature] <= threshold)
    )
