"""Newton-Raphson coefficient updates, computed from the likelihood sums of each training pass."""

import math
from typing import NamedTuple

import numpy as np

from ebbline.models.likelihood import Link, LikelihoodSums

# A search has converged when a step's root mean square change in the linear predictor is below this.
_TOLERANCE = 1e-8

# A covariate is collinear when earlier terms leave less than this fraction of its sum of squares unexplained.
_DEPENDENCE_TOLERANCE = 1e-11

# A relative decrease in log likelihood below this is treated as rounding error.
_ROUNDING_TOLERANCE = 1e-10

# A predicted log likelihood gain below this counts as no improvement.
_MIN_IMPROVEMENT = 1e-8

_INTERCEPT_STEPS = 16


class Covariance(NamedTuple):
    """The inverse information matrix, in a factored form whose size is linear in the number of levels."""

    level_information: np.ndarray
    level_means: np.ndarray
    of_slopes: np.ndarray

    def of_intercept(self, level: int) -> float:
        means = self.level_means[level]
        return 1 / self.level_information[level] + means @ self.of_slopes @ means

    def of_contrast(self, level: int, reference_level: int) -> float:
        mean_diff = self.level_means[level] - self.level_means[reference_level]
        return (
            1 / self.level_information[[level, reference_level]]
        ).sum() + mean_diff @ self.of_slopes @ mean_diff


class NewtonSearch:
    """Maximum-likelihood solver for one model, initialised from its per-level sums with all coefficients at 0.

    `coefficients` has one row per level: that level's intercept, then the slopes shared by all levels.
    `kept` lists the column indices of the estimable slopes; the other slopes stay 0.
    """

    def __init__(self, initial_sums: LikelihoodSums, min_row_weight: float):
        self.coefficients = np.zeros_like(initial_sums.gradient)
        self.kept = _independent_columns(initial_sums.information)
        self.running, self.converged = True, False
        self._moments = (
            initial_sums.information / initial_sums.information[:, 0, 0].sum()
        )
        self._loss_of_one_miss = math.log(2) * min_row_weight
        self._likelihood = -math.inf
        self._step = 0
        self._stride = math.inf
        self._gain = math.inf

    def advance(self, sums: LikelihoodSums) -> None:
        """Take a Newton step, or halve the previous step if it decreased the likelihood.

        `sums` must be evaluated at the current coefficients.
        """
        log_likelihood = sums.log_likelihood.sum()
        if not log_likelihood >= self._likelihood * (1 + _ROUNDING_TOLERANCE):
            self._step = self._step / 2
            self.coefficients = self.coefficients - self._step
            return
        classes_are_separated = -log_likelihood < self._loss_of_one_miss
        step = None if classes_are_separated else self._solve(sums)
        if step is None:
            self.running = False
            return

        step_norm = math.sqrt(abs(np.einsum("li,lij,lj", step, self._moments, step)))
        gain = np.vdot(step, sums.gradient)
        # Steps that stay large without improving the likelihood mean that a coefficient is diverging to infinity.
        diverging = (
            max(gain, self._gain) < _MIN_IMPROVEMENT and step_norm > self._stride / 2
        )
        self.converged = step_norm < _TOLERANCE
        self.running = not (self.converged or diverging)
        self._likelihood, self._step, self._stride, self._gain = (
            log_likelihood,
            step,
            step_norm,
            gain,
        )
        self.coefficients = self.coefficients + step

    def covariance(self, sums: LikelihoodSums) -> Covariance:
        level_information, means, within_information = _eliminate_intercepts(
            sums.information
        )
        inverse_cholesky = np.linalg.inv(
            np.linalg.cholesky(within_information[np.ix_(self.kept, self.kept)])
        )
        return Covariance(
            level_information,
            means[:, self.kept],
            inverse_cholesky.T @ inverse_cholesky,
        )

    def _solve(self, sums: LikelihoodSums) -> np.ndarray | None:
        """Return the full Newton step, or None if the information matrix is numerically singular."""
        step = np.zeros_like(sums.gradient)
        gradient = sums.gradient
        try:
            with np.errstate(divide="raise", over="raise", invalid="raise"):
                level_information, means, slope_covariance = self.covariance(sums)
                slope_step = slope_covariance @ (
                    gradient[:, self.kept].sum(0) - gradient[:, 0] @ means
                )
                step[:, 0], step[:, self.kept] = (
                    gradient[:, 0] / level_information - means @ slope_step,
                    slope_step,
                )
        except (FloatingPointError, np.linalg.LinAlgError):
            return None
        return step


def fit_intercepts(
    link: Link, class_totals: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an intercept-only model for each level from its total weight per label.

    Return the intercepts and a scale factor per level, label and packed sum. All rows of a level share one
    predictor, so multiplying the sums at 0 by these factors gives the sums at the intercepts without another pass.
    """

    def evaluate_link(intercepts: np.ndarray) -> np.ndarray:
        return np.array(
            [[np.ones_like(intercepts), *link(intercepts, label)] for label in (0, 1)]
        ).transpose(2, 0, 1)

    intercepts = np.zeros(len(class_totals))
    for _ in range(_INTERCEPT_STEPS):
        _, _, gradient, curvature = np.einsum(
            "lc,lct->tl", class_totals, evaluate_link(intercepts)
        )
        intercepts = intercepts + np.clip(gradient / curvature, -1, 1)
    scale_factors = evaluate_link(intercepts) / evaluate_link(np.zeros_like(intercepts))
    return intercepts, np.repeat(
        scale_factors, [1, 1, width, width * (width + 1) // 2], axis=2
    )


def _eliminate_intercepts(
    information: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each level's information and covariate means, and the within-level information (Schur complement)."""
    level_information = information[:, 0, 0]
    means = information[:, 0] / level_information[:, None]
    return level_information, means, information.sum(0) - information[:, 0].T @ means


def _independent_columns(information: np.ndarray) -> list[int]:
    """Return the indices of the columns that are linearly independent of the intercepts and earlier columns."""
    sums_of_squares = np.diag(information.sum(0))
    _, _, residual = _eliminate_intercepts(information)
    independent_indices = []
    for i in range(1, len(sums_of_squares)):
        if residual[i, i] > _DEPENDENCE_TOLERANCE * sums_of_squares[i]:
            independent_indices.append(i)
            residual = residual - np.outer(residual[i], residual[i]) / residual[i, i]
    return independent_indices
