"""Identity resolution: linking a shopper's accounts through shared phone numbers and devices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.functions.events import DEVICE_COL, has_device, is_event, get_event_param
from appmarts.jobs import job
from appmarts.operators.graphs import connected_components
from appmarts.operators.windows import with_group_aggregates
from appmarts.plans.acquisition.forms import (
    is_valid_phone_number,
    normalize_phone_number,
)
from appmarts.plans.orders.delivered import delivered, has_welcome_pack
from appmarts.scratch import materialize
from appmarts.sources.inputs import read_inputs


def build_account_edges(
    users: DataFrame, orders: DataFrame, events: DataFrame
) -> DataFrame:
    """Build edges between accounts that share a phone number or ordered from the same device.

    Each account links only to the minimum user ID with the same identifier, which connects the
    whole group without generating every pair.
    """
    accounts = users.select(
        F.col("_id").alias("user_id"), normalize_phone_number("phone").alias("number")
    )
    phones = accounts.filter(is_valid_phone_number(F.col("number")))
    devices = (
        events.filter(is_event("purchase") & has_device())
        .select(DEVICE_COL, get_event_param("order_id").alias("_id"))
        .distinct()
        .join(orders, "_id")
        .select("user_id", DEVICE_COL)
        .distinct()
        .join(accounts.select("user_id"), "user_id")
    )
    edges = with_group_aggregates(
        materialize(phones.unionByName(devices, allowMissingColumns=True)),
        keys=["number", DEVICE_COL],
        folds={"target": (F.min, F.col("user_id"))},
        spread_by="user_id",
    )
    return edges.select(F.col("user_id").alias("node"), "target")


def cluster_accounts(
    users: DataFrame, orders: DataFrame, events: DataFrame
) -> DataFrame:
    """Return each account with its cluster's ID, size and number of welcome packs received."""
    components = connected_components(build_account_edges(users, orders, events))
    welcome_pack_counts = (
        delivered(orders).filter(has_welcome_pack()).groupBy("user_id").count()
    )
    members = (
        users.select(F.col("_id").alias("user_id"))
        .join(components.withColumnRenamed("node", "user_id"), "user_id", "left")
        .join(welcome_pack_counts, "user_id", "left")
        .select(
            "user_id", F.coalesce("component", "user_id").alias("cluster_id"), "count"
        )
    )
    return with_group_aggregates(
        materialize(members),
        keys=["cluster_id"],
        folds={
            "cluster_size": (F.sum, F.lit(1)),
            "welcome_packs": (F.sum, F.zeroifnull("count")),
        },
        spread_by="user_id",
    ).drop("count")


@job
def identity_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster accounts by shared phone numbers or devices to detect reuse of the welcome offer."""
    inputs = read_inputs(spark, input_dir, "shop_users", "shop_orders", "shop_events")
    return cluster_accounts(*inputs)
