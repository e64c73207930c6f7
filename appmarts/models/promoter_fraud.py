"""Fraud scoring for the contact forms that promoters submit each day.

Each form is checked for several fraud signals. A working day is then scored by the evidence that
its signal rates exceed the baseline rates across all forms, so thirty flagged forms weigh far more
than one. A high score is a reason to spot-check phone numbers, not proof of fraud.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.jobs import job
from appmarts.operators.joins import join_null_safe
from appmarts.operators.windows import with_group_aggregates, over_preceding
from appmarts.plans.acquisition.forms import (
    is_valid_phone_number,
    normalize_phone_number,
)
from appmarts.plans.orders.delivered import delivered
from appmarts.scratch import materialize
from appmarts.sources.inputs import read_input, read_inputs

FRAUD_SIGNALS = (
    "rushed",
    "serial_number",
    "unusable_number",
    "reused_number",
    "no_signup",
    "no_order",
)

# Minimum plausible time between two genuine forms from the same promoter.
RUSHED_SECONDS = 60

# Phone numbers on consecutive genuine forms are almost never this close numerically.
SERIAL_DISTANCE = 1000

# Likelihood ratio (observed vs. baseline rates) at which a day is flagged as suspicious.
SUSPICIOUS_ODDS = 10_000


def flag_fraud_signals(
    forms: DataFrame, users: DataFrame, orders: DataFrame
) -> DataFrame:
    """Flag ``FRAUD_SIGNALS`` on each distinct dated form, with null where one does not apply.

    ``no_signup`` applies only to valid phone numbers and ``no_order`` only to existing accounts, so
    a single problem is not counted twice.
    """
    dated_forms = (
        forms.dropna(subset="submitted_at")
        .distinct()
        .select(
            "promoter",
            "submitted_at",
            normalize_phone_number("contact").alias("number"),
        )
        .withColumn(
            "number", F.when(is_valid_phone_number(F.col("number")), F.col("number"))
        )
    )
    previous_agg = (F.max, F.struct("submitted_at", "number"))
    dated_forms = over_preceding(
        dated_forms,
        ["promoter"],
        ["submitted_at", "number"],
        {"previous": previous_agg},
    )
    first_seen_agg = (F.min, F.col("submitted_at"))
    dated_forms = with_group_aggregates(
        materialize(dated_forms),
        ["number"],
        {"first_seen": first_seen_agg},
        "submitted_at",
    )

    buyers = delivered(orders).select(
        F.col("user_id").alias("_id"), F.lit(True).alias("ordered")
    )
    accounts = (
        users.join(buyers.distinct(), "_id", "left")
        .groupBy(normalize_phone_number("phone").alias("number"))
        .agg(F.max("ordered").isNotNull().alias("ordered"))
        .dropna(subset="number")
    )
    has_valid_number = F.col("number").isNotNull()
    rushed_cutoff = F.timestamp_add(
        "SECOND", F.lit(RUSHED_SECONDS), "previous.submitted_at"
    )
    distance = F.abs(
        F.col("number").cast("long") - F.col("previous.number").cast("long")
    )
    return join_null_safe(dated_forms, accounts, ["number"], "left").select(
        "promoter",
        F.col("submitted_at").cast("date").alias("work_date"),
        (F.col("submitted_at") < rushed_cutoff).alias("rushed"),
        distance.between(1, SERIAL_DISTANCE).alias("serial_number"),
        (~has_valid_number).alias("unusable_number"),
        F.when(has_valid_number, F.col("submitted_at") > F.col("first_seen")).alias(
            "reused_number"
        ),
        F.when(has_valid_number, F.col("ordered").isNull()).alias("no_signup"),
        (~F.col("ordered")).alias("no_order"),
    )


def log_likelihood_ratio(
    successes: Column, trials: Column, baseline_rate: float
) -> Column:
    """Return the binomial log-likelihood ratio, or 0 unless the rate exceeds ``baseline_rate``."""

    def log_ratio_term(count: Column, rate: float) -> Column:
        return F.when(count > 0, count * F.log(count / (trials * rate))).otherwise(0.0)

    ratio = log_ratio_term(successes, baseline_rate) + log_ratio_term(
        trials - successes, 1 - baseline_rate
    )
    return F.when(successes > trials * baseline_rate, ratio).otherwise(0.0)


def score_working_days(
    forms: DataFrame, users: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute signal counts, the fraud score and its top signal per promoter and day."""
    flagged_forms = materialize(flag_fraud_signals(forms, users, orders))
    baseline_rates = flagged_forms.agg(
        *[(F.count_if(signal) + 1) / (F.count(signal) + 2) for signal in FRAUD_SIGNALS]
    ).first()
    weights = {
        signal: log_likelihood_ratio(F.count_if(signal), F.count(signal), rate)
        for signal, rate in zip(FRAUD_SIGNALS, baseline_rates, strict=True)
    }
    weight_structs = [
        F.struct(w.alias("weight"), F.lit(signal).alias("sign"))
        for signal, w in weights.items()
    ]
    score = sum(weights.values())
    return flagged_forms.groupBy("promoter", "work_date").agg(
        F.count("*").alias("forms"),
        *[F.count_if(signal).alias(signal) for signal in FRAUD_SIGNALS],
        score.alias("fraud_score"),
        F.when(score > 0, F.greatest(*weight_structs)["sign"]).alias("main_sign"),
        (score >= math.log(SUSPICIOUS_ODDS)).alias("is_suspicious"),
    )


def compare_with_audits(scored_days: DataFrame, audits: DataFrame) -> DataFrame:
    """Count total, conclusively audited and fraudulent working days per fraud score bucket.

    Buckets double in width, and ``score_from`` is the lower bound. An audit can miss fabricated
    forms, so a day counts as ``invented`` if any of its audits has that verdict.
    """
    join_keys = ["promoter", "work_date"]
    trimmed_promoter = F.rtrim("promoter")
    verdicts = (
        audits.filter(F.col("verdict").isin("clean", "invented"))
        .groupBy(trimmed_promoter.alias("promoter"), "work_date")
        .agg(F.bool_or(F.col("verdict") == "invented").alias("invented"))
    )
    score_bucket = 2 ** F.floor(F.log2(F.col("fraud_score") + 1)) - 1
    return (
        scored_days.withColumn("promoter", trimmed_promoter)
        .join(verdicts, join_keys, "left")
        .groupBy(score_bucket.alias("score_from"))
        .agg(
            F.count("*").alias("days"),
            F.count("invented").alias("audited"),
            F.count_if("invented").alias("invented"),
        )
        .withColumn("invented_share", F.try_divide("invented", "audited"))
    )


@job
def promoter_fraud_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score promoters' working days for fraud using timing, phone numbers, sign-ups and orders."""
    inputs = read_inputs(spark, input_dir, "promo_forms", "shop_users", "shop_orders")
    return score_working_days(*inputs)


@job
def promoter_score_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how often supervisor audits found fabricated forms in each fraud score bucket."""
    audits = read_input(spark, input_dir, "promoter_audits")
    return compare_with_audits(promoter_fraud_scores(spark, input_dir), audits)
