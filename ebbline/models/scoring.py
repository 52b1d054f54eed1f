"""Score users from stored model weights, and build explanations, exposure reports and contact lists."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    nanvl,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from ebbline.functions.clock import DAY, WEEK, micros
from ebbline.functions.events import sum_amount_where, is_deposit, is_login
from ebbline.functions.numbers import sigmoid
from ebbline.models.matrix import COVARIATES, with_covariates
from ebbline.names import AMOUNT, COUNTRY, TIME, UNKNOWN, USER
from ebbline.operators.activity import count_recent_and_prior
from ebbline.sources.frames import create_small_df

VERSION_COLUMN = "model_version"

HIGH_RISK_THRESHOLD = 0.7
MEDIUM_RISK_THRESHOLD = 0.4
RISK_BANDS = ("low", "medium", "high")

# Weights are collected to the driver and sent to every task. A model has one per covariate and country, so this is ample.
MAX_WEIGHTS = 1_000_000


@dataclass
class ChurnModel:
    """The weights of one model. A missing or null weight is 0, so an unseen country scores as the baseline."""

    version: int | None = None
    intercept: float = 0.0
    slopes: dict[str, float] = field(
        default_factory=lambda: dict.fromkeys(COVARIATES, 0.0)
    )
    countries: dict[str, float] = field(default_factory=dict)

    def behaviour_log_odds(self) -> Column:
        return sum(
            (slope * col(name) for name, slope in self.slopes.items()),
            lit(self.intercept),
        )


def load_models(weights: DataFrame) -> list[ChurnModel]:
    """Load all models from a weights table, in ascending version order."""
    rows = weights.select(
        VERSION_COLUMN, "processed_input", "category", zeroifnull("weight")
    ).take(MAX_WEIGHTS + 1)
    if len(rows) > MAX_WEIGHTS:
        raise ValueError(
            f"more than {MAX_WEIGHTS} stored weights; select the model versions that are needed"
        )
    models = {
        version: ChurnModel(version)
        for version in sorted({row[VERSION_COLUMN] for row in rows})
    }
    for version, term, category, weight in rows:
        if term is None:
            models[version].intercept = weight
        elif term == COUNTRY:
            models[version].countries[category] = weight
        elif term in COVARIATES:
            models[version].slopes[term] = weight
    return list(models.values())


def get_latest_model(weights: DataFrame) -> ChurnModel:
    """Return the model with the highest version, without collecting the weights of other versions."""
    (latest_version,) = weights.agg(F.max(VERSION_COLUMN)).first()
    return (
        ChurnModel()
        if latest_version is None
        else load_models(weights.filter(col(VERSION_COLUMN) == latest_version))[0]
    )


def add_log_odds(users: DataFrame, models: Sequence[ChurnModel]) -> DataFrame:
    """Add `log_odds` to `users`, which must have covariates and a `model_version` matching one of `models`."""
    country_weights = create_small_df(
        users.sparkSession,
        [
            (model.version, *country)
            for model in models
            for country in model.countries.items()
        ],
        f"{VERSION_COLUMN} BIGINT, {COUNTRY} STRING, country_weight DOUBLE",
    )
    log_odds_by_version = (
        when(col(VERSION_COLUMN) == model.version, model.behaviour_log_odds())
        for model in models
    )
    # Two terms can overflow with opposite signs and sum to NaN. Fall back to neutral log odds of 0.
    log_odds = nanvl(
        coalesce(*log_odds_by_version, lit(0.0)) + zeroifnull("country_weight"),
        lit(0.0),
    )
    joined = users.join(broadcast(country_weights), [VERSION_COLUMN, COUNTRY], "left")
    return joined.withColumn("log_odds", log_odds).drop("country_weight")


def score(users: DataFrame, model: ChurnModel) -> DataFrame:
    """Add `log_odds`, the unrounded `churn_score` and `risk_band` to rows of user features."""
    features = with_covariates(users).withColumn(
        VERSION_COLUMN, lit(model.version).cast("long")
    )
    churn_score = sigmoid(col("log_odds"))
    band = lit(list(RISK_BANDS))[risk_band_index(churn_score)]
    return add_log_odds(features, [model]).withColumns(
        {"churn_score": churn_score, "risk_band": band}
    )


def risk_band_index(churn_score: Column) -> Column:
    """Return the index of a score's risk band in RISK_BANDS."""
    return (churn_score >= MEDIUM_RISK_THRESHOLD).cast("int") + (
        churn_score >= HIGH_RISK_THRESHOLD
    ).cast("int")


def format_scores(scored: DataFrame) -> DataFrame:
    """Format scored rows for output tables, with the score columns last and `churn_score` rounded."""
    return scored.select(
        *scored.drop("log_odds", "churn_score", "risk_band").columns,
        *score_output_columns(),
    )


def score_output_columns() -> list[Column]:
    """Return the score columns used in output tables."""
    return [
        col("log_odds"),
        F.round("churn_score", 6).alias("churn_score"),
        col("risk_band"),
    ]


def explain_high_risk(
    mart: DataFrame, model: ChurnModel, max_reasons: int = 3
) -> DataFrame:
    """Return the covariates that raise each high-risk user's log odds most, relative to the average user."""
    # Clamp each mean to [min, max] so that rounding error cannot make a constant covariate appear as a reason.
    means = (
        with_covariates(mart)
        .agg(*(least(greatest(avg(c), F.min(c)), F.max(c)) for c in COVARIATES))
        .first()
    )

    def build_reason(name: str, mean: float | None) -> Column:
        contribution = model.slopes[name] * (col(name) - lit(mean))
        return struct(
            (-contribution).alias("order"),
            lit(name).alias("name"),
            col(name).alias("value"),
        )

    top_reasons = F.slice(
        sort_array(array(*map(build_reason, COVARIATES, means))), 1, max_reasons
    )
    return (
        score(mart, model)
        .filter(col("risk_band") == "high")
        .select(USER, posexplode(top_reasons).alias("at", "reason"))
        .filter(col("reason.order") < 0)
        .select(
            USER,
            (col("at") + 1).alias("reason_rank"),
            col("reason.name").alias("feature_name"),
            col("reason.value").alias("feature_value"),
            (-col("reason.order")).alias("contribution"),
        )
    )


def exposure_by_band(
    events: DataFrame, scored: DataFrame, end: int, days: int = 28
) -> DataFrame:
    """Aggregate recent deposit volume and the score-weighted amount at risk by country and risk band."""
    depositors = (
        events.filter(
            is_deposit()
            & col(USER).isNotNull()
            & (col(TIME) > micros(end - days * DAY))
        )
        .groupBy(USER)
        .agg(zeroifnull(F.sum(AMOUNT)).alias("usd"))
    )
    return (
        depositors.join(
            scored.select(USER, COUNTRY, "risk_band", "churn_score"), USER, "left"
        )
        .fillna({COUNTRY: UNKNOWN, "risk_band": "unscored"})
        .groupBy(COUNTRY, "risk_band")
        .agg(
            count("*").alias("depositors"),
            F.sum("usd").alias("recent_usd"),
            F.round(F.sum(col("usd") * col("churn_score")), 2).alias("usd_at_risk"),
        )
    )


def build_contact_list(
    events: DataFrame, scored: DataFrame, end: int, max_per_country: int = 100
) -> DataFrame:
    """Return each country's top users by deposit amount at risk, among those with declining logins.

    Spark applies the limit within each task before the shuffle, so a large country does not cause partition skew.
    """
    recent, prior = count_recent_and_prior(is_login(), end)
    declining_depositors = (
        events.filter(
            is_deposit() | (is_login() & (col(TIME) > micros(end - 2 * WEEK)))
        )
        .groupBy(USER)
        .agg(
            recent.alias("recent_logins"),
            prior.alias("prior_logins"),
            sum_amount_where(is_deposit()).alias("deposit_usd"),
        )
        .filter((col("recent_logins") < col("prior_logins")) & (col("deposit_usd") > 0))
    )
    usd_at_risk = col("deposit_usd") * col("churn_score")
    rank = row_number().over(
        Window.partitionBy(COUNTRY).orderBy(usd_at_risk.desc(), USER)
    )
    return (
        declining_depositors.join(scored, USER)
        .select(
            COUNTRY,
            rank.alias("contact_rank"),
            USER,
            "risk_band",
            "recent_logins",
            "prior_logins",
            "deposit_usd",
            F.round(usd_at_risk, 2).alias("usd_at_risk"),
        )
        .filter(col("contact_rank") <= max_per_country)
    )
