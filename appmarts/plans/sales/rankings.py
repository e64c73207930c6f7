"""SKU sales rankings, ABC classification and week-over-week comparisons."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from appmarts.functions.columns import round_money
from appmarts.functions.dates import SUNDAY, week_start
from appmarts.jobs import job
from appmarts.plans.orders.delivered import delivered
from appmarts.plans.sales.lines import (
    REVENUE_FIELDS,
    explode_order_lines,
    revenue,
    with_location_code,
    with_sku,
)
from appmarts.scratch import materialize
from appmarts.sources.inputs import read_inputs

# ABC thresholds: exclusive upper bounds on the cumulative revenue share of higher-ranked SKUs.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def compare_week_over_week(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compare each SKU's daily units and revenue with those from seven days earlier."""
    daily_sales = materialize(
        _get_sku_lines(delivered(orders).dropna(subset="created_at"), products)
        .groupBy("sku", "date")
        .agg(
            F.sum("quantity").alias("units"),
            round_money(F.sum(revenue())).alias("revenue"),
        )
    )
    previous_week_sales = daily_sales.select(
        "sku",
        F.date_add("date", 7).alias("date"),
        F.col("units").alias("previous_units"),
        F.col("revenue").alias("previous_revenue"),
    ).filter(F.col("date") <= daily_sales.agg(F.max("date")).scalar())
    return (
        daily_sales.join(previous_week_sales, ["sku", "date"], "full")
        .fillna(0)
        .withColumn("revenue_ratio", F.try_divide("revenue", "previous_revenue"))
    )


def rank_top_skus(
    orders: DataFrame, products: DataFrame, locations: DataFrame, places: int = 10
) -> DataFrame:
    """Return the top ``places`` SKUs by revenue for each week and store."""
    keys = ["week", "location_code"]
    delivered_orders = with_location_code(
        delivered(orders).dropna(subset="created_at"), locations
    )
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("revenue"), "sku")
    )
    return (
        _get_sku_lines(
            delivered_orders.withColumn("week", week_start("date", SUNDAY)), products
        )
        .groupBy(*keys, "sku")
        .agg(
            round_money(F.sum(revenue())).alias("revenue"),
            F.count_distinct("order_id").alias("orders"),
        )
        .select(*keys, rank.alias("place"), "sku", "revenue", "orders")
        .filter(F.col("place") <= places)
    )


def assign_abc_classes(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Classify each store's SKUs by the cumulative revenue share of higher-ranked SKUs.

    Window partitions have one row per SKU, so they are bounded by catalogue size, not sales volume.
    """
    store_window = Window.partitionBy("location_id")
    rank_window = store_window.orderBy(F.desc("revenue"), "sku")
    total = F.sum("revenue").over(store_window)
    running_total = F.sum("revenue").over(rank_window)
    preceding_percent = round_money(100 * (running_total - F.col("revenue")) / total)
    abc_class = (
        F.when(preceding_percent < CLASS_A_PERCENT, "A")
        .when(preceding_percent < CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return (
        _get_sku_lines(delivered(orders), products)
        .groupBy("location_id", "sku")
        .agg(round_money(F.sum(revenue())).alias("revenue"))
        .filter(F.col("revenue") > 0)
        .withColumn("place", F.row_number().over(rank_window))
        .withColumns(
            {"cumulative_share": running_total / total, "abc_class": abc_class}
        )
    )


def _get_sku_lines(orders: DataFrame, products: DataFrame) -> DataFrame:
    return with_sku(explode_order_lines(orders, REVENUE_FIELDS), products).dropna(
        subset="sku"
    )


@job
def sku_week_over_week(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each SKU's daily units and revenue with the same weekday of the previous week."""
    return compare_week_over_week(
        *read_inputs(spark, input_dir, "shop_orders", "products")
    )


@job
def top_skus_by_location(
    spark: SparkSession, input_dir: str, places: int = 10
) -> DataFrame:
    """Return the best-selling SKUs for each store and week."""
    return rank_top_skus(
        *read_inputs(spark, input_dir, "shop_orders", "products", "locations"), places
    )


@job
def sku_abc_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each store's SKUs as A, B or C by cumulative revenue share."""
    return assign_abc_classes(*read_inputs(spark, input_dir, "shop_orders", "products"))
