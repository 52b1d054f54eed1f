"""Test the regression solver against closed-form solutions and MLlib, and on degenerate inputs."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql.functions import array, col

from ebbline.models import churn, likelihood
from ebbline.models.regression import (
    BASELINE,
    DROPPED_COLLINEAR,
    NO_FINITE_FIT,
    DROPPED_SINGLE_CLASS,
    NOT_CONVERGED,
    Term,
    fit_models,
)
from ebbline.sources import inputs
from tests import brute_force as brute
from tests.support import assert_same_rows


@pytest.fixture
def rows():
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {
            "a": rng.normal(size=400),
            "b": rng.exponential(50, size=400),
            "n": rng.integers(1, 4, 400),
        }
    )
    return pdf.assign(
        y=(rng.random(400) < brute.sigmoid(pdf.a - pdf.b / 60)).astype(int)
    )


def to_spark(spark, rows: pd.DataFrame):
    return spark.createDataFrame(pa.Table.from_pandas(rows, preserve_index=False))


def fit(spark, rows: pd.DataFrame, covariates, **options):
    return fit_models(to_spark(spark, rows), "y", covariates, **options)[""][0]


def assert_maximum_likelihood(model, rows: pd.DataFrame) -> None:
    log_odds = (
        model.intercepts[""].weight
        + model.slopes["a"].weight * rows.a
        + model.slopes["b"].weight * rows.b
    )
    residuals = np.where(
        rows.y == 1, brute.sigmoid(-log_odds), -brute.sigmoid(log_odds)
    )
    assert [residuals.sum(), residuals @ rows.a, residuals @ rows.b] == pytest.approx(
        [0, 0, 0], abs=1e-6
    )


def test_two_country_model_matches_closed_form(spark):
    observations = (
        [("US", 1)] * 10 + [("US", 0)] * 50 + [("DE", 1)] * 15 + [("DE", 0)] * 25
    )
    model = fit(
        spark,
        pd.DataFrame(observations, columns=["country", "y"]),
        [],
        level=col("country"),
        balanced=True,
    )
    assert model.class_weights == pytest.approx((2 / 3, 2))
    assert model.contrasts["US"] == Term(0.0, note=BASELINE)
    assert model.intercepts["US"].weight == pytest.approx(math.log(0.6))
    assert model.contrasts["DE"].weight == pytest.approx(math.log(3))
    assert model.contrasts["DE"].standard_error == pytest.approx(
        math.sqrt(1 / 20 + 3 / 100 + 1 / 30 + 3 / 50)
    )
    assert round(model.contrasts["DE"].p_value, 4) == 0.0083


@pytest.mark.parametrize(
    "link, options",
    [
        ("logit", {}),
        (
            "cloglog",
            {"link": likelihood.cloglog, "error_link": likelihood.cloglog_expected},
        ),
    ],
)
def test_matches_mllib(spark, rows, link, options):
    features_df = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(
        to_spark(spark, rows)
    )
    estimator = GeneralizedLinearRegression(
        family="binomial", link=link, labelCol="y", weightCol="n", tol=1e-10
    )
    mllib_model = estimator.fit(features_df)
    model = fit(spark, rows, ["a", "b"], copies=array("n"), **options)
    terms = [*model.slopes.values(), model.intercepts[""]]
    assert [term.weight for term in terms] == pytest.approx(
        [*mllib_model.coefficients, mllib_model.intercept]
    )
    assert [term.standard_error for term in terms] == pytest.approx(
        mllib_model.summary.coefficientStandardErrors
    )
    assert [term.p_value for term in terms] == pytest.approx(
        mllib_model.summary.pValues
    )


def test_collinear_covariates_are_dropped_without_changing_other_coefficients(
    spark, rows
):
    collinear_rows = rows.assign(
        zero=0.0, constant=0.1, mixed=3 * rows.a - 0.7 * rows.b + 5
    )
    model = fit(spark, collinear_rows, ["zero", "a", "constant", "b", "mixed"])
    dropped = [
        name
        for name, term in model.slopes.items()
        if term == Term(note=DROPPED_COLLINEAR)
    ]
    assert dropped == ["zero", "constant", "mixed"]
    assert model.slopes["b"].weight == pytest.approx(
        fit(spark, rows, ["a", "b"]).slopes["b"].weight
    )


def test_single_class_level_is_dropped_and_not_used_as_baseline(spark, rows):
    combined = pd.concat(
        [
            rows.assign(country="US"),
            rows.assign(country="A", y=1),
            rows.assign(country="A", y=1),
        ]
    )
    model = fit(spark, combined, ["a"], level=col("country"))
    assert model.baseline == "US" and model.contrasts["A"] == Term(
        note=DROPPED_SINGLE_CLASS
    )
    assert model.slopes["a"].weight == pytest.approx(
        fit(spark, rows, ["a"]).slopes["a"].weight
    )


@pytest.mark.parametrize("link", [likelihood.logit, likelihood.cloglog])
@pytest.mark.parametrize("kind", ["complete", "by one covariate", "by a combination"])
def test_separated_classes_have_no_finite_fit(spark, rows, kind, link):
    churn_subset_mask = (rows.y == 1) & (rows.index < 9)
    separating_covariates = {
        "complete": rows.y + rows.a / 100,
        "by one covariate": 1.0 * churn_subset_mask,
    }
    separating_covariates["by a combination"] = rows.a + churn_subset_mask
    model = fit(
        spark, rows.assign(c=separating_covariates[kind]), ["a", "b", "c"], link=link
    )
    assert not model.converged
    assert {*model.slopes.values(), *model.contrasts.values()} == {
        Term(note=NO_FINITE_FIT)
    }


@pytest.mark.parametrize("size", [1e3, 1e5, 1e9])
@pytest.mark.parametrize("label", [0, 1])
def test_converges_with_extreme_outlier(spark, rows, size, label):
    rows.loc[0, ["b", "y"]] = size, label
    assert_maximum_likelihood(fit(spark, rows, ["a", "b"]), rows)


def test_converges_when_full_newton_steps_diverge(spark):
    rng = np.random.default_rng(11)
    rows = pd.DataFrame(
        {"a": rng.lognormal(0, 2, 200).round(), "b": rng.lognormal(0, 2, 200).round()}
    )
    rows["y"] = (rng.random(200) < brute.sigmoid(1 - rows.a / 3 + rows.b / 20)).astype(
        int
    )
    rows.loc[0] = 3000, 20000, 0
    assert_maximum_likelihood(fit(spark, rows, ["a", "b"]), rows)


def test_rejects_too_many_levels(spark, rows, monkeypatch):
    monkeypatch.setattr(likelihood, "MAX_CELLS", 250)
    with pytest.raises(ValueError, match="merge rare levels"):
        fit(spark, rows, ["a"], level=col("b"))


def test_bootstrap_does_not_depend_on_partitioning(spark, data_dirs):
    mart = inputs.user_mart(spark, data_dirs["awkward"])
    assert_same_rows(
        *(
            churn.bootstrap_slopes(mart.repartition(num_partitions), resamples=5)
            for num_partitions in (1, 6)
        )
    )


def test_bootstrap_does_not_depend_on_resample_batching(spark, data_dirs, monkeypatch):
    mart = inputs.user_mart(spark, data_dirs["awkward"])
    single_batch_result = churn.bootstrap_slopes(mart, resamples=3)
    monkeypatch.setattr(likelihood, "MAX_SUMS", 1)
    assert_same_rows(churn.bootstrap_slopes(mart, resamples=3), single_batch_result)


def test_reports_non_convergence_at_max_passes(spark, rows):
    model = fit(spark, rows, ["a", "b"], max_passes=1)
    assert model.failure == NOT_CONVERGED and set(model.slopes.values()) == {
        Term(note=NOT_CONVERGED)
    }
