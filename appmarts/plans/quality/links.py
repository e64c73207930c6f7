"""Referential integrity checks on the foreign keys between raw tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.functions.events import (
    DEVICE_COL,
    EVENT_TIME_COL,
    is_event,
    get_event_param,
)
from appmarts.functions.json_text import parse_json_array, get_variant_scalar
from appmarts.jobs import job
from appmarts.plans.acquisition.installs import read_reports
from appmarts.plans.sales.lines import explode_order_lines
from appmarts.plans.sales.mart import SALES_INPUTS
from appmarts.scratch import materialize
from appmarts.sources.inputs import read_inputs
from appmarts.sources.tables import publish

# Maps each link name to (single-column DataFrame of foreign key values, referenced table).
Links = Mapping[str, tuple[DataFrame, DataFrame]]


def read_links(spark: SparkSession, input_dir: str) -> Links:
    """Read the shop's raw tables and return their foreign key relationships."""
    orders, locations, products, categories = read_inputs(
        spark, input_dir, *SALES_INPUTS
    )
    users, events = read_inputs(spark, input_dir, "shop_users", "shop_events")
    subcategories = products.select(
        F.explode(parse_json_array("subcategories")).alias("element")
    )
    return {
        "order_user": (orders.select("user_id"), users),
        "order_location": (orders.select("location_id"), locations),
        "line_product": (
            explode_order_lines(orders, ["product_id"]).select("product_id"),
            products,
        ),
        "product_category": (
            subcategories.select(get_variant_scalar(F.col("element"))),
            categories,
        ),
        "category_parent": (categories.select("parent_id"), categories),
        "purchase_order": (
            events.filter(is_event("purchase")).select(get_event_param("order_id")),
            orders,
        ),
        "install_user": (read_reports(spark, input_dir).select("customer_id"), users),
    }


def check_links(links: Links) -> DataFrame:
    """Return each distinct ``value`` per ``link`` with its ``rows`` count and ``is_orphan`` flag.

    Values are aggregated before the join, so a hot key costs a single lookup.
    """
    link_results = [
        foreign_keys.toDF("value")
        .groupBy("value")
        .agg(F.count("*").alias("rows"))
        .join(target.select("_id"), F.col("value") == F.col("_id"), "left")
        .withColumn("is_orphan", F.col("value").isNotNull() & F.col("_id").isNull())
        .select(F.lit(name).alias("link"), "value", "rows", "is_orphan")
        for name, (foreign_keys, target) in links.items()
    ]
    return reduce(DataFrame.unionByName, link_results)


def summarize_links(link_results: DataFrame, link_names: list[str]) -> DataFrame:
    """Count the checked, null and orphaned foreign keys for each link in ``link_names``."""
    counts = link_results.groupBy("link").agg(
        F.sum("rows").alias("checked"),
        F.sum(F.when(F.col("value").isNull(), F.col("rows"))).alias("missing"),
        F.sum(F.when(F.col("is_orphan"), F.col("rows"))).alias("orphans"),
        F.count_if("is_orphan").alias("orphan_values"),
    )
    all_links = link_results.sparkSession.tvf.explode(F.lit(link_names)).toDF("link")
    return all_links.join(counts, "link", "left").fillna(0)


def reconcile_purchases(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the purchase event count and match status for each order id in either source."""
    purchase_counts = (
        events.filter(is_event("purchase"))
        .select(
            DEVICE_COL, EVENT_TIME_COL, get_event_param("order_id").alias("order_id")
        )
        .dropna(subset="order_id")
        .distinct()
        .groupBy("order_id")
        .agg(
            F.count("*").alias("reports"),
            F.min(EVENT_TIME_COL).alias("first_event_timestamp"),
        )
    )
    status = (
        F.when(F.col("_id").isNull(), "unknown_order")
        .when(F.col("reports") == 0, "untracked")
        .when(F.col("reports") == 1, "matched")
        .otherwise("doubled")
    )
    return (
        orders.withColumn("order_id", F.col("_id"))
        .join(purchase_counts, "order_id", "full")
        .fillna({"reports": 0})
        .withColumn("status", status)
        .select(
            "order_id", "status", "reports", "first_event_timestamp", "state", "total"
        )
    )


@job
def source_reference_audit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count null and orphaned foreign keys in the raw tables, and write the orphaned values."""
    links = read_links(spark, input_dir)
    link_results = materialize(check_links(links))
    publish(
        link_results.filter("is_orphan").drop("is_orphan"), output_dir, "orphan_values"
    )
    return summarize_links(link_results, list(links))


@job
def purchase_order_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile purchase events with orders to find untracked orders, duplicates and unknown ids."""
    return reconcile_purchases(
        *read_inputs(spark, input_dir, "shop_events", "shop_orders")
    )
