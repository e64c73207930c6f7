"""The push attribution mart: hits and devices per day, platform, push service and campaign."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.functions.events import DEVICE_COL
from appmarts.jobs import job
from appmarts.plans.events.traffic import read_board_events
from appmarts.plans.push.hits import count_hits, moments
from appmarts.plans.push.signals import ACTIONS, CONTACT_ACTIONS, UTM_TAGS
from appmarts.settings import BOARD, RUN_DATE, AppProfile
from appmarts.sources.tables import publish

DIMENSIONS = ("platform", "push_service", "local_date", *UTM_TAGS)

# Metrics in dashboard column order.
METRICS = (
    "phone_users",
    "phone_hits",
    "message_users",
    "message_hits",
    "contact_users",
    "contact_hits",
    "new_ad_hits",
    "new_ad_users",
    "view_ad_users",
    "view_ad_hits",
)

# The actions counted by each pair of users/hits metrics.
ACTION_GROUPS = {action: (action,) for action in ACTIONS} | {"contact": CONTACT_ACTIONS}

# In the chained layout, only actions that are consecutive in this order share a row.
JOIN_CHAIN_ORDER = ("phone", "message", "new_ad", "view_ad", "contact")


def build_unified_mart(events: DataFrame, app: AppProfile = BOARD) -> DataFrame:
    """Return one row per ``DIMENSIONS`` combination with a hit; metrics with no hits are null."""
    device_hit_aggs = [
        F.sum(F.when(F.col("action").isin(*actions), F.col("hits"))).alias(name)
        for name, actions in ACTION_GROUPS.items()
    ]
    hit_aggs = [F.sum(name).alias(f"{name}_hits") for name in ACTION_GROUPS]
    user_aggs = [
        F.nullifzero(F.count(name)).alias(f"{name}_users") for name in ACTION_GROUPS
    ]
    return (
        count_hits(moments(events, app), app)
        .groupBy(*DIMENSIONS, DEVICE_COL)
        .agg(*device_hit_aggs)
        .groupBy(*DIMENSIONS)
        .agg(*hit_aggs, *user_aggs)
        .select(*DIMENSIONS, *METRICS)
    )


def to_chained_layout(unified_mart: DataFrame) -> DataFrame:
    """Split unified rows into the layout expected by dashboards built on chained outer joins.

    The join chain breaks at an action with no hits, and at every join if a dimension is null. Each
    group of consecutively joined actions gets a row containing only its own metrics.
    """
    has_null_dimension = F.greatest(*[F.col(name).isNull() for name in DIMENSIONS])
    group_ids, break_count = {}, F.lit(0)
    for name in JOIN_CHAIN_ORDER:
        has_no_hits = F.col(f"{name}_hits").isNull()
        group_ids[name] = F.when(~has_no_hits, break_count)
        break_count = break_count + (has_no_hits | has_null_dimension).cast("int")
    group_metrics = [
        F.when(
            group_ids[metric.rpartition("_")[0]] == F.col("run"), F.col(metric)
        ).alias(metric)
        for metric in METRICS
    ]
    distinct_group_ids = F.array_distinct(F.array_compact(F.array(*group_ids.values())))
    return unified_mart.withColumn("run", F.explode(distinct_group_ids)).select(
        *DIMENSIONS, *group_metrics
    )


def to_long_layout(unified_mart: DataFrame) -> DataFrame:
    """Unpivot the mart to one row per ``DIMENSIONS`` combination and action with a hit."""
    action_structs = [
        F.struct(
            F.lit(name).alias("action"),
            F.col(f"{name}_users").alias("users"),
            F.col(f"{name}_hits").alias("hits"),
        )
        for name in ACTION_GROUPS
    ]
    return unified_mart.select(*DIMENSIONS, F.inline(F.array(*action_structs))).dropna(
        subset="hits"
    )


@job
def push_attribution_unified(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Write the mart of actions that follow a push open, one row per day, platform and campaign."""
    mart = build_unified_mart(read_board_events(spark, input_dir, run_date))
    return publish(mart, output_dir, "push_attribution_unified", "local_date")


@job
def push_attribution_mart(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Write the push mart in the chained layout, where one key can span several rows."""
    mart = to_chained_layout(
        build_unified_mart(read_board_events(spark, input_dir, run_date))
    )
    return publish(mart, output_dir, "push_attribution_mart")


@job
def push_hit_metrics(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return hit and device counts with one row per action, for tools that do their own pivots."""
    return to_long_layout(
        build_unified_mart(read_board_events(spark, input_dir, run_date))
    )
