"""Customer value metrics by acquisition source and promoter."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from appmarts.functions.dates import SUNDAY, local_date, week_start, weeks_between
from appmarts.jobs import job
from appmarts.operators.joins import join_null_safe
from appmarts.plans.acquisition.attribution import (
    read_attribution_inputs,
    resolve_media_sources,
)
from appmarts.plans.acquisition.forms import (
    get_earliest_forms,
    match_forms,
    normalize_phone_number,
)
from appmarts.plans.orders.delivered import delivered, get_user_purchases
from appmarts.plans.rfm.movement import compute_segment_spells
from appmarts.plans.rfm.snapshots import clip_periods, explode_period_days
from appmarts.scratch import materialize
from appmarts.settings import SHOP_ZONE, SNAPSHOTS_END, SNAPSHOTS_START
from appmarts.sources.inputs import read_input, read_inputs

NO_ORDERS = "no orders"


def compute_cohort_revenue(
    sources: DataFrame, orders: DataFrame, zone: str = SHOP_ZONE
) -> DataFrame:
    """Compute weekly revenue by source and sign-up week, given ``resolve_media_sources`` output."""
    cohort_keys = ["media_source", "cohort_week"]
    signup_week = week_start(local_date("created_at_user", zone), SUNDAY)
    cohort_users = materialize(
        sources.dropna(subset="created_at_user").select(
            "user_id", "media_source", signup_week.alias("cohort_week")
        )
    )
    weekly_revenue = (
        get_user_purchases(orders, zone)
        .groupBy("user_id", week_start("date", SUNDAY).alias("week"))
        .agg(F.sum("total").alias("revenue"))
        .join(cohort_users, "user_id")
        .filter(F.col("week") >= F.col("cohort_week"))
        .groupBy(*cohort_keys, weeks_between("cohort_week", "week").alias("week_no"))
        .agg(
            F.count("*").alias("buyers"),
            F.zeroifnull(F.sum("revenue")).alias("revenue"),
        )
    )
    cohort_sizes = cohort_users.groupBy(*cohort_keys).agg(
        F.count("*").alias("cohort_users")
    )
    cumulative_revenue = F.sum("revenue").over(
        Window.partitionBy(*cohort_keys).orderBy("week_no")
    )
    return (
        join_null_safe(weekly_revenue, cohort_sizes, cohort_keys)
        .select(*cohort_keys, "week_no", "cohort_users", "buyers", "revenue")
        .withColumn("cumulative_per_user", cumulative_revenue / F.col("cohort_users"))
    )


def compute_segment_mix(
    sources: DataFrame, spells: DataFrame, start: date, end: date
) -> DataFrame:
    """Count users per day, source and segment, treating non-buyers as their own segment.

    Every account counts as 'no orders' from its sign-up date. For the duration of each spell, the
    account is subtracted from 'no orders' and added to that spell's segment.
    """
    period_keys = ["media_source", "valid_from", "valid_to"]
    accounts = sources.dropna(subset="created_at_user").withColumns(
        {"valid_from": local_date("created_at_user", SHOP_ZONE), "valid_to": F.lit(end)}
    )
    signup_counts = clip_periods(accounts, start, end).groupBy(*period_keys).count()
    segment_counts = (
        spells.join(sources, "user_id").groupBy(*period_keys, "type").count()
    )
    count_deltas = F.create_map("type", "count", F.lit(NO_ORDERS), -F.col("count"))
    periods = segment_counts.select(
        *period_keys, F.explode(count_deltas).alias("type", "count")
    ).unionByName(signup_counts.withColumn("type", F.lit(NO_ORDERS)))
    source_total = F.sum("users").over(
        Window.partitionBy("execution_date", "media_source")
    )
    return (
        explode_period_days(periods)
        .groupBy("execution_date", "media_source", "type")
        .agg(F.sum("count").alias("users"))
        .filter(F.col("users") > 0)
        .withColumn("share", F.col("users") / source_total)
    )


def score_promoters(forms: DataFrame, users: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate forms, phone numbers, first contacts, sign-ups, buyers and revenue per promoter."""
    earliest_forms = materialize(
        get_earliest_forms(forms)
        .select("contact", "promoter", "submitted_at")
        .distinct()
    )
    user_spend = (
        delivered(orders)
        .groupBy("user_id")
        .agg(F.zeroifnull(F.sum("total")).alias("spend"))
    )
    form_counts = forms.groupBy("promoter").agg(
        F.count("*").alias("forms"),
        F.count_distinct(normalize_phone_number("contact")).alias("numbers"),
    )
    first_contact_counts = earliest_forms.groupBy("promoter").agg(
        F.count("*").alias("first_numbers")
    )
    conversions = (
        match_forms(users, earliest_forms)
        .dropna(subset="submitted_at")
        .join(user_spend, "user_id", "left")
        .groupBy("promoter")
        .agg(
            F.count("*").alias("users"),
            F.count("spend").alias("buyers"),
            F.sum("spend").alias("revenue"),
        )
    )
    scorecard = join_null_safe(form_counts, first_contact_counts, ["promoter"], "left")
    return join_null_safe(scorecard, conversions, ["promoter"], "left").fillna(0)


@job
def source_cohort_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute cumulative revenue per acquired user, by acquisition source and sign-up week."""
    sources = resolve_media_sources(*read_attribution_inputs(spark, input_dir))
    return compute_cohort_revenue(sources, read_input(spark, input_dir, "shop_orders"))


@job
def rfm_mix_by_source(
    spark: SparkSession,
    input_dir: str,
    start: date = SNAPSHOTS_START,
    end: date = SNAPSHOTS_END,
) -> DataFrame:
    """Compute the daily RFM segment mix for each acquisition source, including non-buyers."""
    users, forms, reports = read_attribution_inputs(spark, input_dir)
    spells = compute_segment_spells(
        users, read_input(spark, input_dir, "shop_orders"), start, end
    )
    return compute_segment_mix(
        materialize(resolve_media_sources(users, forms, reports)), spells, start, end
    )


@job
def promoter_scorecard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report forms collected, first contacts, sign-ups and revenue for each street promoter."""
    inputs = read_inputs(spark, input_dir, "promo_forms", "shop_users", "shop_orders")
    return score_promoters(*inputs)
