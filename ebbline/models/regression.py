"""Batch fitting of unpenalised binary regressions with one intercept per level.

MLlib fits one model per series of passes and always takes a full step, which a single outlier can
destabilise. Here every country, fold or resample is updated in the same distributed pass, and a step that lowers the
likelihood is halved. The only linear system solved between passes has one dimension per covariate.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit

from ebbline.models.likelihood import (
    Cell,
    Link,
    LikelihoodSums,
    TrainingSet,
    logit,
    build_training_sets,
)
from ebbline.models.newton import NewtonSearch, fit_intercepts

log = logging.getLogger(__name__)

# Reasons why a term has no regular estimate.
BASELINE = "baseline"
DROPPED_SINGLE_CLASS = "dropped: lacks a class"
DROPPED_COLLINEAR = "dropped: constant or a combination of earlier terms"
NO_FINITE_FIT = "no finite fit"
NOT_CONVERGED = "not converged: still improving when its passes ran out"

# The group key used when rows are not grouped.
ALL_ROWS_GROUP = ""

MAX_PASSES = 100


@dataclass(frozen=True)
class Term:
    weight: float | None = None
    standard_error: float | None = None
    note: str | None = None

    @property
    def p_value(self) -> float | None:
        """The p-value of a two-sided Wald test that the weight is 0."""
        return (
            math.erfc(abs(self.weight) / self.standard_error / math.sqrt(2))
            if self.standard_error
            else None
        )


@dataclass
class Fit:
    """The result of fitting one model. `failure` holds the reason if the fit failed.

    `contrasts` are the `intercepts` minus the intercept of the `baseline`, the most frequent level.
    """

    class_sizes: tuple[int, int] = (0, 0)
    class_weights: tuple[float, float] = (1.0, 1.0)
    failure: str | None = NO_FINITE_FIT
    baseline: str | None = None
    slopes: dict[str, Term] = field(default_factory=dict)
    intercepts: dict[str, Term] = field(default_factory=dict)
    contrasts: dict[str, Term] = field(default_factory=dict)

    @property
    def converged(self) -> bool:
        return self.failure is None

    def log_problems(self, model_name: str) -> None:
        """Log a warning for a failed fit and for each dropped term."""
        if not self.converged:
            log.warning("%s: %s", model_name, self.failure)
        for name, term in [*self.slopes.items(), *self.intercepts.items()]:
            if term.note in (DROPPED_SINGLE_CLASS, DROPPED_COLLINEAR):
                log.warning("%s: %s %s", model_name, name, term.note)


def fit_models(
    rows: DataFrame,
    label: str,
    covariates: Sequence[str],
    *,
    level: Column | None = None,
    group: Column | None = None,
    copies: Column | None = None,
    variants: int = 1,
    balanced: bool = False,
    min_class_size: int = 1,
    resampling: Fit | None = None,
    link: Link = logit,
    error_link: Link | None = None,
    max_passes: int = MAX_PASSES,
) -> dict[str, list[Fit]]:
    """Fit one maximum-likelihood model per `group` and variant.

    Inputs must not be null. A group with no rows gets empty fits.

    `copies` is an array of `variants` frequency weights per row. `balanced` gives both classes of each model the
    same total weight. If the variants resample the rows of an earlier fit, pass it as `resampling` to reuse its
    class weights and warm-start from it. A model with fewer than `min_class_size` rows in a class is skipped.
    Standard errors treat weights as frequencies, and use the curvature from `error_link` if given. A model that
    is still improving after `max_passes` has no weights, and its failure is NOT_CONVERGED.
    """
    model_inputs = rows.select(
        (lit(ALL_ROWS_GROUP) if group is None else group.cast("string")).alias("group"),
        (lit("") if level is None else level.cast("string")).alias("level"),
        col(label).cast("long").alias("label"),
        (array(lit(1)) if copies is None else copies).alias("copies"),
        *(col(name).cast("double") for name in covariates),
    )
    fits = defaultdict(lambda: [Fit() for _ in range(variants)])
    for training_set in build_training_sets(model_inputs, covariates, variants):
        initial_sums = training_set.sums(link)
        models = _find_models(initial_sums)
        for model in models:
            if model.levels and min(model.class_sizes) >= min_class_size:
                model.start(initial_sums, link, balanced, resampling)

        for _ in range(max_passes):
            running_models = [model for model in models if model.running]
            if not running_models:
                break
            _run_training_pass(training_set, link, running_models)
            for model in running_models:
                model.search.advance(model.sums)
        if error_link:
            _run_training_pass(
                training_set, error_link, [model for model in models if model.converged]
            )

        for model in models:
            fits[model.group][training_set.variants[model.variant]] = model.result(
                covariates
            )
    return fits


class _Model:
    """Training state for one group and variant.

    `sizes` holds the row counts per level and label; `levels` lists the levels that have both labels.
    """

    def __init__(self, group: str, variant: int, sizes: dict[str, list[int]]):
        self.group, self.variant = group, variant
        self.sizes = {name: counts for name, counts in sizes.items() if any(counts)}
        self.levels = [name for name, counts in sizes.items() if all(counts)]
        self.class_sizes = tuple(
            sum(counts[label] for counts in sizes.values()) for label in (0, 1)
        )
        self.class_weights = (1.0, 1.0)
        self.search: NewtonSearch | None = None
        self.sums: LikelihoodSums | None = None

    @property
    def converged(self) -> bool:
        return self.search is not None and self.search.converged

    @property
    def running(self) -> bool:
        return self.search is not None and self.search.running

    def start(
        self,
        initial_sums: dict[Cell, LikelihoodSums],
        link: Link,
        balanced: bool,
        resampling: Fit | None,
    ) -> None:
        if resampling:
            self.class_weights = resampling.class_weights
        elif balanced:
            self.class_weights = tuple(
                sum(self.class_sizes) / (2 * size) for size in self.class_sizes
            )
        self.observe(initial_sums)
        self.search = NewtonSearch(self.sums, min(self.class_weights))
        if resampling and resampling.converged:
            slopes = np.array(
                [0, *(term.weight or 0 for term in resampling.slopes.values())]
            )
            self.search.coefficients[:, 0] = [
                resampling.intercepts[name].weight for name in self.levels
            ]
            self.search.coefficients[:, self.search.kept] = slopes[self.search.kept]
        else:
            class_totals = (
                np.array([self.sizes[name] for name in self.levels])
                * self.class_weights
            )
            self.search.coefficients[:, 0], scale_factors = fit_intercepts(
                link, class_totals, self.sums.width
            )
            self.observe(initial_sums, scale_factors)
            self.search.advance(self.sums)

    def observe(
        self, sums: dict[Cell, LikelihoodSums], scale_factors: np.ndarray | float = 1.0
    ) -> None:
        """Store this model's sums from a pass, with one row per level holding the weighted total of both classes."""
        cell_sums = [
            [sums[self.group, name, label].packed[self.variant] for label in (0, 1)]
            for name in self.levels
        ]
        self.sums = LikelihoodSums(
            np.array(self.class_weights) @ (np.array(cell_sums) * scale_factors),
            next(iter(sums.values())).width,
        )

    def result(self, covariates: Sequence[str]) -> Fit:
        failure = (
            None if self.converged else NOT_CONVERGED if self.running else NO_FINITE_FIT
        )
        fit = Fit(self.class_sizes, self.class_weights, failure)
        fit.slopes = dict.fromkeys(covariates, Term(note=failure or DROPPED_COLLINEAR))
        fit.intercepts = dict.fromkeys(
            self.sizes, Term(note=failure or DROPPED_SINGLE_CLASS)
        )
        fit.contrasts = dict(fit.intercepts)
        if not self.converged:
            return fit

        weights = self.search.coefficients.tolist()
        covariance = self.search.covariance(self.sums)
        for column, variance in zip(self.search.kept, np.diag(covariance.of_slopes)):
            fit.slopes[covariates[column - 1]] = Term(
                weights[0][column], math.sqrt(variance)
            )
        fit.baseline = min(self.levels, key=lambda name: (-sum(self.sizes[name]), name))
        baseline_idx = self.levels.index(fit.baseline)
        for i, name in enumerate(self.levels):
            fit.intercepts[name] = Term(
                weights[i][0], math.sqrt(covariance.of_intercept(i))
            )
            fit.contrasts[name] = Term(
                weights[i][0] - weights[baseline_idx][0],
                math.sqrt(covariance.of_contrast(i, baseline_idx)),
            )
        fit.contrasts[fit.baseline] = Term(0.0, note=BASELINE)
        return fit


def _find_models(sums: dict[Cell, LikelihoodSums]) -> list[_Model]:
    sizes = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for group, level, label in sorted(sums):
        for variant, count in enumerate(sums[group, level, label].rows):
            sizes[group, variant][level][label] = round(count)
    return [
        _Model(group, variant, sizes[group, variant])
        for group, variant in sorted(sizes)
    ]


def _run_training_pass(
    training_set: TrainingSet, link: Link, models: list[_Model]
) -> None:
    """Run one pass to update each model's likelihood sums at its current coefficients."""
    coefficients = defaultdict(
        lambda: np.zeros((len(training_set.variants), training_set.width))
    )
    for model in models:
        for name, row in zip(model.levels, model.search.coefficients):
            coefficients[model.group, name][model.variant] = row
    sums = training_set.sums(link, dict(coefficients))
    for model in models:
        model.observe(sums)
