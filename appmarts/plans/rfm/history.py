"""Point-in-time and running order counts and spend per user."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from appmarts.jobs import job
from appmarts.plans.orders.delivered import get_user_purchases
from appmarts.settings import LAST_SNAPSHOT, SHOP_ZONE
from appmarts.sources.inputs import read_input


def compute_stats_as_of(
    orders: DataFrame, day: date, zone: str = SHOP_ZONE
) -> DataFrame:
    """Return the latest date, count and total of each user's delivered orders through ``day``."""
    return (
        get_user_purchases(orders, zone)
        .filter(F.col("date") <= day)
        .groupBy("user_id")
        .agg(
            F.max("date").alias("last_order_day"),
            F.count("*").alias("cnt_orders"),
            F.sum("total").alias("total"),
        )
    )


def compute_running_stats(orders: DataFrame, zone: str = SHOP_ZONE) -> DataFrame:
    """Return each user's running order count and total, with validity intervals.

    Orders are pre-aggregated by day, so each user's window partition has at most one row per day.
    """
    user_window = Window.partitionBy("user_id").orderBy("date")
    return (
        get_user_purchases(orders, zone)
        .groupBy("user_id", "date")
        .agg(F.count("*").alias("orders"), F.sum("total").alias("total"))
        .select(
            "user_id",
            F.col("date").alias("valid_from"),
            F.date_sub(F.lead("date").over(user_window), 1).alias("valid_to"),
            F.sum("orders").over(user_window).alias("cnt_orders"),
            F.sum("total").over(user_window).alias("total"),
        )
    )


@job
def order_stats(
    spark: SparkSession, input_dir: str, day: date = LAST_SNAPSHOT
) -> DataFrame:
    """Return each user's latest order date, order count and spend as of ``day``."""
    return compute_stats_as_of(read_input(spark, input_dir, "shop_orders"), day)


@job
def asof_order_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each user's order count and spend as validity intervals for point-in-time lookups."""
    return compute_running_stats(read_input(spark, input_dir, "shop_orders"))
