"""Predict buyer churn and spend in the weeks after a cutoff date.

Both models are trained on snapshots at several earlier cutoffs, whose labels are known by the
scoring cutoff. Orders after that cutoff are used only for evaluation.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.jobs import job
from appmarts.models.fitting import (
    BINOMIAL,
    POISSON,
    Term,
    area_under_roc,
    fit_glm,
    publish_report,
    compute_mean_squared_errors,
)
from appmarts.plans.orders.delivered import get_user_purchases
from appmarts.scratch import materialize
from appmarts.settings import LAST_SNAPSHOT
from appmarts.sources.inputs import read_input

# After this many idle days a buyer falls to the lowest recency score.
HORIZON_DAYS = 21

# Smoothing term added to tenure, so a single order on the first day does not imply daily orders.
PRIOR_DAYS = 14

# Number of training cutoffs and the interval between them.
TRAINING_CUTOFFS = 3
CUTOFF_INTERVAL_DAYS = 7

# Standard deviation of each coefficient's prior.
PRIOR_STDDEV = 0.5


def build_buyer_histories(
    purchases: DataFrame, cutoffs: Sequence[date], horizon_days: int
) -> DataFrame:
    """Aggregate purchase history and labels per cutoff and user with a purchase by that cutoff."""
    age_days = F.datediff("cutoff", "date")
    is_past = age_days >= 0
    amount = F.zeroifnull("total")
    return (
        purchases.withColumn("cutoff", F.explode(F.lit(list(cutoffs))))
        .filter(age_days >= -horizon_days)
        .groupBy("user_id", "cutoff")
        .agg(
            F.min(F.when(is_past, age_days)).alias("days_idle"),
            F.max(age_days).alias("tenure"),
            F.count_if(is_past).alias("orders"),
            F.count_if(is_past & (age_days < horizon_days)).alias("recent_orders"),
            F.sum(F.when(is_past, amount)).alias("past_spend"),
            F.every(is_past).alias("churned"),
            F.sum(F.when(is_past, 0.0).otherwise(amount)).alias("actual_spend"),
        )
        .filter(F.col("orders") > 0)
    )


def build_training_and_scoring_sets(
    orders: DataFrame, cutoff: date, horizon_days: int
) -> tuple[DataFrame, DataFrame]:
    """Return the training set, whose label windows end by the cutoff, and the scoring set.

    A buyer's label windows overlap, so together they are weighted as one example. A shop's first
    few buyers may not represent the many acquired since, so ``weight`` also decreases with the
    share of current buyers who are too new to train on.
    """
    days_back = range(
        horizon_days,
        horizon_days + TRAINING_CUTOFFS * CUTOFF_INTERVAL_DAYS,
        CUTOFF_INTERVAL_DAYS,
    )
    purchases = get_user_purchases(orders)
    training_cutoffs = [cutoff - timedelta(days=days) for days in days_back]
    histories = materialize(
        build_buyer_histories(purchases, [cutoff, *training_cutoffs], horizon_days)
    )
    scoring_df = histories.filter(F.col("cutoff") == cutoff)
    tenured_share = scoring_df.agg(
        F.avg((F.col("tenure") >= horizon_days).cast("int"))
    ).scalar()
    training_df = histories.filter(F.col("cutoff") < cutoff)
    return (
        training_df.withColumn("weight", tenured_share / TRAINING_CUTOFFS),
        scoring_df,
    )


def build_buyer_terms(horizon_days: int, idleness_prior: float) -> list[Term]:
    """Build the intercept and feature terms, centred on a buyer idle for half the horizon.

    All features saturate, so high-volume accounts are not outliers in any of them.
    """
    order_rate = F.col("orders") / (F.col("tenure") - F.col("days_idle") + PRIOR_DAYS)
    bounded_features = [
        1 / F.sqrt("orders"),
        1 / F.sqrt(F.col("recent_orders") + 1),
        F.col("recent_orders") / F.col("orders"),
        PRIOR_DAYS / (F.col("tenure") + PRIOR_DAYS),
        # Probability of being idle this long if the buyer's order rate were unchanged.
        F.exp(-order_rate * F.col("days_idle")),
    ]
    log_idle_ratio = F.log((F.col("days_idle") + 1) / (horizon_days / 2 + 1))
    return [
        Term(F.lit(1), 0, PRIOR_STDDEV),
        Term(log_idle_ratio, idleness_prior, PRIOR_STDDEV),
        *(Term(feature - 0.5, 0, PRIOR_STDDEV) for feature in bounded_features),
    ]


def predict_churn(
    orders: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return each buyer's probability of not ordering within the horizon, and the actual outcome.

    Under the prior, the odds of churn grow in proportion to the number of idle days.
    """
    training_df, scoring_df = build_training_and_scoring_sets(
        orders, cutoff, horizon_days
    )
    terms = build_buyer_terms(horizon_days, idleness_prior=1)
    probability = fit_glm(
        training_df, terms, F.col("churned"), BINOMIAL, F.col("weight")
    )
    return scoring_df.select(
        "user_id", "days_idle", "churned", probability.alias("churn_probability")
    )


def predict_spend(
    orders: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return each buyer's predicted and actual spend within the horizon.

    The model predicts a multiplier on a baseline extrapolated from the buyer's daily spend, so it
    fits both households and high-volume accounts. Under the prior, the multiplier is 1.
    """
    training_df, scoring_df = build_training_and_scoring_sets(
        orders, cutoff, horizon_days
    )
    baseline = (
        F.greatest("past_spend", F.lit(0))
        * horizon_days
        / (F.col("tenure") + PRIOR_DAYS)
    )
    multiplier = fit_glm(
        training_df.filter(baseline > 0),
        build_buyer_terms(horizon_days, idleness_prior=0),
        F.greatest("actual_spend", F.lit(0)) / baseline,
        POISSON,
        weight=F.col("weight") * F.sqrt(baseline),
    )
    predicted_spend = (baseline * multiplier).alias("predicted_spend")
    return scoring_df.select("user_id", "past_spend", "actual_spend", predicted_spend)


@job
def churn_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: date = LAST_SNAPSHOT,
) -> DataFrame:
    """Predict which buyers will go 21 days without an order, and report against two baselines."""
    scored = materialize(
        predict_churn(read_input(spark, input_dir, "shop_orders"), cutoff)
    )
    report = {
        "mean_squared_error": compute_mean_squared_errors(
            scored, "churned", {"model": F.col("churn_probability")}
        ),
        "area_under_roc": {
            "model": area_under_roc(scored, "churned", "churn_probability"),
            "days_idle": area_under_roc(scored, "churned", "days_idle"),
        },
    }
    publish_report(spark, report, output_dir, "churn_scores")
    return scored


@job
def customer_value_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: date = LAST_SNAPSHOT,
) -> DataFrame:
    """Predict each buyer's spend over the next three weeks, and report against a mean baseline."""
    scored = materialize(
        predict_spend(read_input(spark, input_dir, "shop_orders"), cutoff)
    )
    errors = compute_mean_squared_errors(
        scored, "actual_spend", {"model": F.col("predicted_spend")}
    )
    publish_report(
        spark, {"mean_squared_error": errors}, output_dir, "customer_value_forecast"
    )
    return scored
