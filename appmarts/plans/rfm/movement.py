"""Buyer transitions between RFM segments.

These jobs work on spells (intervals of consecutive days in one segment) and aggregate them before
exploding to daily rows. Their cost scales with the number of orders, not users times days.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from appmarts.jobs import job
from appmarts.plans.rfm.scores import SHOP_RULES, RfmRules, with_scores
from appmarts.plans.rfm.snapshots import (
    RFM_INPUTS,
    build_buyer_periods,
    explode_period_days,
)
from appmarts.settings import SNAPSHOTS_END, SNAPSHOTS_START
from appmarts.sources.inputs import read_inputs
from appmarts.sources.tables import publish


def compute_segment_spells(
    users: DataFrame,
    orders: DataFrame,
    start: date,
    end: date,
    rules: RfmRules = SHOP_RULES,
) -> DataFrame:
    """Return one row per contiguous interval a buyer spent in a segment within ``[start, end)``.

    A segment can only change on an order date or when a recency threshold is crossed, so only
    those days are scored.
    """
    recency_change_days = [
        F.date_add("last_order_day", threshold + 1)
        for threshold in rules.most_idle_days
    ]
    candidate_days = F.array_distinct(F.array("valid_from", *recency_change_days))
    candidates = (
        build_buyer_periods(users, orders, start, end)
        .withColumn("day", F.explode(candidate_days))
        .filter(F.col("day").between(F.col("valid_from"), F.col("valid_to")))
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    exclusive_end = F.coalesce("next_start", F.lit(end))
    return (
        with_scores(candidates, F.col("day"), rules)
        .withColumn("previous_type", F.lag("type").over(user_window))
        .filter(~F.col("type").eqNullSafe(F.col("previous_type")))
        .withColumn("next_start", F.lead("day").over(user_window))
        .select(
            "user_id",
            F.col("day").alias("valid_from"),
            F.date_sub(exclusive_end, 1).alias("valid_to"),
            "type",
            "previous_type",
            F.datediff(exclusive_end, "day").alias("days"),
            F.col("next_start").isNull().alias("is_current"),
        )
    )


def count_segment_transitions(spells: DataFrame, first_day: date) -> DataFrame:
    """Count users per day and segment transition from ``first_day``, including self-transitions."""
    is_spell_start = F.col("execution_date") == F.col("valid_from")
    from_type = F.when(
        is_spell_start, F.coalesce("previous_type", F.lit("new"))
    ).otherwise(F.col("type"))
    from_type_total = F.sum("users").over(
        Window.partitionBy("execution_date", "from_type")
    )
    return (
        explode_period_days(
            spells.groupBy("valid_from", "valid_to", "previous_type", "type").count()
        )
        .filter(F.col("execution_date") >= first_day)
        .groupBy(
            "execution_date",
            from_type.alias("from_type"),
            F.col("type").alias("to_type"),
        )
        .agg(F.sum("count").alias("users"))
        .withColumn("share", F.col("users") / from_type_total)
    )


@job
def rfm_segment_spells(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    start: date = SNAPSHOTS_START,
    end: date = SNAPSHOTS_END,
) -> DataFrame:
    """Write each user's segment history as validity intervals, a compact form of the snapshots."""
    spells = compute_segment_spells(
        *read_inputs(spark, input_dir, *RFM_INPUTS), start, end
    )
    return publish(spells, output_dir, "rfm_segment_spells")


@job
def rfm_segment_transitions(
    spark: SparkSession,
    input_dir: str,
    start: date = SNAPSHOTS_START,
    end: date = SNAPSHOTS_END,
) -> DataFrame:
    """Count user transitions between segments for each day after ``start``."""
    spells = compute_segment_spells(
        *read_inputs(spark, input_dir, *RFM_INPUTS), start, end
    )
    return count_segment_transitions(spells, start + timedelta(days=1))
