"""Format model weights for dashboards: odds ratios, impact on churn and significance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, log, sqrt, struct, when

from ebbline.functions.numbers import two_sided_p_value
from ebbline.names import COUNTRY, UNKNOWN
from ebbline.operators.series import global_window
from ebbline.sources.catalog import create_view

SIGNIFICANCE_LEVEL = 0.05

# Dashboard labels for a p-value that is missing, below the significance level, or at or above it.
NOT_TESTED = "Reference Category / Intercept Baseline 📌"
SIGNIFICANT = "Statistically Significant ✅"
NOT_SIGNIFICANT = "Not Significant ❌"

# The category shown for numeric covariates.
NUMERIC = "Numeric"

_IS_FACTOR = "processed_input IS NOT NULL"


def build_risk_factor_report(
    weights: DataFrame, alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Return one report row per weight, excluding the intercept."""
    return weights.filter(_IS_FACTOR).selectExpr(*_report_columns(alpha))


def create_risk_view(
    spark: SparkSession,
    name: str,
    weights_query: str,
    alpha: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Create or replace a view equivalent to `build_risk_factor_report` over `weights_query`, and return its rows."""
    return create_view(
        spark,
        name,
        f"SELECT {', '.join(_report_columns(alpha))} FROM ({weights_query}) WHERE {_IS_FACTOR}",
    )


def compare_countries(mart: DataFrame) -> DataFrame:
    """Compute each country's churn odds ratio against the largest country, with a class-balanced Wald test."""
    churned = col("churned_users")
    retained = col("retained_users")
    country_counts = (
        mart.fillna({COUNTRY: UNKNOWN})
        .groupBy(COUNTRY)
        .agg(
            count_if(col("churned") == 1).alias("churned_users"),
            count_if(col("churned") == 0).alias("retained_users"),
        )
    )
    with_baseline = country_counts.withColumns(
        {
            "base": F.min(
                struct(-(churned + retained), COUNTRY, churned, retained)
            ).over(global_window()),
            "churned_share": F.sum(churned).over(global_window())
            / F.sum(churned + retained).over(global_window()),
        }
    )
    base_churned = col("base.churned_users")
    base_retained = col("base.retained_users")
    is_baseline = col(COUNTRY) == col("base")[COUNTRY]
    churn_rate = col("churned_share")
    is_testable = ~is_baseline & (
        least(churned, retained, base_churned, base_retained) > 0
    )
    odds_ratio = when(
        is_testable, (churned / retained) / (base_churned / base_retained)
    )
    variance = 2 * churn_rate * (1 / churned + 1 / base_churned) + 2 * (
        1 - churn_rate
    ) * (1 / retained + 1 / base_retained)
    standard_error = when(is_testable, sqrt(variance))
    return with_baseline.select(
        *country_counts.columns,
        is_baseline.alias("is_baseline"),
        when(is_baseline, 1.0).otherwise(odds_ratio).alias("odds_ratio"),
        standard_error.alias("standard_error"),
        F.round(two_sided_p_value(log(odds_ratio) / standard_error), 4).alias(
            "p_value"
        ),
    )


def _report_columns(alpha: float) -> list[str]:
    significance_expr = (
        f"if(p_value < {float(alpha)}D, '{SIGNIFICANT}', '{NOT_SIGNIFICANT}')"
    )
    columns = {
        "model_version": "model_version",
        "feature_name": "processed_input",
        "feature_category": f"nvl(category, '{NUMERIC}')",
        "raw_log_odds": "weight",
        "odds_ratio": "round(exp(weight), 4)",
        "percentage_impact_on_churn": "round((exp(weight) - 1) * 100, 2)",
        "p_value": "round(p_value, 4)",
        "significance_status": f"nvl2(p_value, {significance_expr}, '{NOT_TESTED}')",
    }
    return [f"{expression} AS {name}" for name, expression in columns.items()]
