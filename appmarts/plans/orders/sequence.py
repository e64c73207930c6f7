"""Per-user order sequencing and repeat purchase metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.functions.dates import FRIDAY, local_date, week_start
from appmarts.jobs import job
from appmarts.operators.windows import with_group_aggregates, over_preceding
from appmarts.plans.orders.delivered import (
    delivered,
    has_welcome_pack,
    get_user_purchases,
)
from appmarts.settings import SHOP_ZONE
from appmarts.sources.inputs import read_input


def number_orders(orders: DataFrame, zone: str = SHOP_ZONE) -> DataFrame:
    """Number each user's delivered orders chronologically and link each to the previous order.

    Orders with a null ``user_id`` are numbered as one group, and a null ``created_at`` sorts first.
    """
    passthrough_cols = ["order_id", "user_id", "order_num", "created_at"]
    numbered_orders = over_preceding(
        delivered(orders).select(*passthrough_cols),
        keys=["user_id"],
        order=["created_at", "order_id"],
        folds={
            "earlier": (F.sum, F.lit(1)),
            "previous": (F.max, F.struct("created_at", "order_id")),
        },
    )
    days_since_previous = F.datediff(
        local_date("created_at", zone), local_date("previous.created_at", zone)
    )
    return numbered_orders.select(
        *passthrough_cols,
        (F.zeroifnull("earlier") + 1).alias("number_order"),
        F.col("previous.order_id").alias("previous_order_id"),
        days_since_previous.alias("days_since_previous"),
    )


def compute_first_order_repeats(
    orders: DataFrame, watch_days: int = 21, zone: str = SHOP_ZONE
) -> DataFrame:
    """Compute repeat purchases within ``watch_days`` by first-order week and welcome-pack flag.

    Users whose first order is too recent for a full observation window are excluded.
    """
    order_history = with_group_aggregates(
        get_user_purchases(orders).select(
            "user_id",
            "order_id",
            "created_at",
            "total",
            has_welcome_pack().alias("with_pack"),
        ),
        keys=["user_id"],
        folds={"first": (F.min, F.struct("created_at", "order_id", "with_pack"))},
        spread_by="order_id",
    )
    window_end = F.timestamp_add("DAY", F.lit(watch_days), "first.created_at")
    is_repeat = (F.col("order_id") != F.col("first.order_id")) & (
        F.col("created_at") <= window_end
    )
    cohort_week = week_start(local_date("first.created_at", zone), FRIDAY)
    return (
        order_history.filter(window_end <= orders.agg(F.max("created_at")).scalar())
        .groupBy(
            "user_id",
            cohort_week.alias("week"),
            F.col("first.with_pack").alias("with_pack"),
        )
        .agg(
            F.max(is_repeat).alias("repeats"),
            F.sum(F.when(is_repeat, F.col("total"))).alias("total"),
        )
        .groupBy("week", "with_pack")
        .agg(
            F.count("*").alias("customers"),
            F.count_if("repeats").alias("repeaters"),
            (F.count_if("repeats") / F.count("*")).alias("repeat_rate"),
            F.zeroifnull(F.sum("total")).alias("follow_up_revenue"),
        )
    )


@job
def order_sequence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Number each user's delivered orders and compute the days since the previous order."""
    return number_orders(read_input(spark, input_dir, "shop_orders"))


@job
def welcome_pack_repeat(
    spark: SparkSession, input_dir: str, watch_days: int = 21
) -> DataFrame:
    """Compare repeat purchase rates after first orders with and without the welcome pack."""
    return compute_first_order_repeats(
        read_input(spark, input_dir, "shop_orders"), watch_days
    )
