"""Filters for delivered orders, the only orders that count as sales."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.functions.dates import local_date
from appmarts.jobs import job
from appmarts.settings import SHOP_ZONE, WELCOME_PACK_ID
from appmarts.sources.inputs import read_input


def is_delivered() -> Column:
    """Return whether the order's state is exactly 'delivered'."""
    return F.col("state").eqNullSafe("delivered")


def has_welcome_pack(pack_id: str = WELCOME_PACK_ID) -> Column:
    """Return whether the order has the welcome pack. Substring matching handles truncated JSON."""
    return F.coalesce(F.col("line_items").contains(pack_id), F.lit(False))


def delivered(orders: DataFrame, zone: str = SHOP_ZONE) -> DataFrame:
    """Return delivered orders with ``_id`` renamed to ``order_id`` and a local ``date`` column."""
    return (
        orders.filter(is_delivered())
        .withColumnRenamed("_id", "order_id")
        .withColumn("date", local_date("created_at", zone))
    )


def get_user_purchases(orders: DataFrame, zone: str = SHOP_ZONE) -> DataFrame:
    """Return delivered orders with a non-null ``user_id`` and ``created_at``."""
    has_required_fields = F.col("user_id").isNotNull() & F.col("created_at").isNotNull()
    return delivered(orders, zone).filter(has_required_fields)


@job
def delivered_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return delivered orders with the order date in the shop's time zone."""
    return delivered(read_input(spark, input_dir, "shop_orders")).drop(
        "state", "line_items"
    )
