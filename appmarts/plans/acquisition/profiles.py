"""An audience export of each buyer's segment, acquisition source and product preferences."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.jobs import job
from appmarts.operators.joins import broadcast_if_small
from appmarts.plans.acquisition.attribution import (
    read_attribution_inputs,
    resolve_media_sources,
)
from appmarts.plans.orders.delivered import get_user_purchases
from appmarts.plans.rfm.snapshots import build_daily_snapshots
from appmarts.plans.sales.catalog import build_product_dimension
from appmarts.plans.sales.lines import explode_order_lines
from appmarts.settings import LAST_SNAPSHOT
from appmarts.sources.exports import export
from appmarts.sources.inputs import read_inputs


def compute_product_preferences(
    orders: DataFrame, catalog: DataFrame, day: date
) -> DataFrame:
    """Compute each user's distinct product count and top category by order lines through ``day``."""
    line_counts = (
        explode_order_lines(
            get_user_purchases(orders).filter(F.col("date") <= day), ["product_id"]
        )
        .filter(F.col("product_id").isNotNull())
        .groupBy("user_id", "product_id")
        .count()
    )
    product_categories = catalog.groupBy("product_id").agg(
        F.collect_set("category").alias("categories")
    )
    category_sort_key = F.struct((-F.col("lines")).alias("rank"), "category")
    return (
        line_counts.join(broadcast_if_small(product_categories), "product_id", "left")
        .select(
            "user_id",
            "count",
            F.posexplode_outer("categories").alias("position", "category"),
        )
        .groupBy("user_id", "category")
        # Count each product under its first category only, to avoid double counting.
        .agg(
            F.sum("count").alias("lines"),
            F.count_if(F.zeroifnull("position") == 0).alias("own"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("own").alias("products"),
            F.min(F.when(F.col("category").isNotNull(), category_sort_key)).alias(
                "best"
            ),
        )
        .select(
            "user_id", "products", F.col("best.category").alias("favourite_category")
        )
    )


def build_profiles(
    users: DataFrame,
    orders: DataFrame,
    media_sources: DataFrame,
    catalog: DataFrame,
    day: date,
) -> DataFrame:
    """Build one profile per buyer as of ``day``.

    ``media_sources`` is the output of ``resolve_media_sources``, and ``catalog`` is the output of
    ``build_product_dimension``.
    """
    return (
        build_daily_snapshots(users, orders, day, day + timedelta(days=1))
        .select("user_id", "email", "phone", "type", "cnt_orders", "total")
        .join(media_sources.select("user_id", "media_source"), "user_id", "left")
        .join(compute_product_preferences(orders, catalog, day), "user_id", "left")
        .fillna({"products": 0})
    )


@job
def customer_profiles(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    day: date = LAST_SNAPSHOT,
) -> DataFrame:
    """Export each buyer's segment, source and favourite category, partitioned by segment."""
    users, forms, reports = read_attribution_inputs(spark, input_dir)
    orders, *catalog_inputs = read_inputs(
        spark, input_dir, "shop_orders", "products", "categories"
    )
    media_sources = resolve_media_sources(users, forms, reports)
    profiles = build_profiles(
        users, orders, media_sources, build_product_dimension(*catalog_inputs), day
    )
    return export(profiles, output_dir, "customer_profiles", "type")
