"""Small numeric expressions that Spark does not have built in."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, lit, reflect, when

# Half-width of a 95% confidence interval, in standard errors.
Z_95 = 1.96


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def two_sided_p_value(z: Column) -> Column:
    """Return the two-sided p-value of a z-score, using the Commons Math erfc bundled with Spark."""
    p_value = reflect(
        lit("org.apache.commons.math3.special.Erf"),
        lit("erfc"),
        F.abs(z) / math.sqrt(2),
    )
    return when(z.isNotNull(), p_value.cast("double"))


def ratio_confidence_interval(coef: Column, std_err: Column) -> list[Column]:
    """Return the 95% confidence interval of `exp(coef)` as the columns `lower_95` and `upper_95`."""
    return [
        exp(coef - Z_95 * std_err).alias("lower_95"),
        exp(coef + Z_95 * std_err).alias("upper_95"),
    ]


def bin_index(value: Column, edges: Iterable[float], or_equal: bool = False) -> Column:
    """Return the zero-based bin index: the number of `edges` below `value`, including equal ones if `or_equal`."""
    indicators = (
        (value >= edge if or_equal else value > edge).cast("int") for edge in edges
    )
    return sum(indicators, lit(0))
