"""Sales rollups by category, category hierarchy and promotion."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from appmarts.functions.dates import SUNDAY, week_start
from appmarts.functions.json_text import parse_json_strict
from appmarts.jobs import job
from appmarts.operators.graphs import compute_transitive_closure
from appmarts.operators.joins import broadcast_if_small
from appmarts.plans.orders.delivered import delivered
from appmarts.plans.sales.catalog import is_live, build_product_dimension
from appmarts.plans.sales.lines import REVENUE_FIELDS, explode_order_lines, revenue
from appmarts.sources.inputs import read_input, read_inputs

# Rollup level names, indexed by the number of rolled-up grouping columns.
ROLLUP_LEVELS = ("sub_category", "category", "week", "all")


def build_category_rollup(
    orders: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Aggregate revenue, orders and buyers by week, category and subcategory, with subtotals.

    Each line's revenue is allocated equally across its product's subcategories, so all levels sum
    to the same total.
    """
    keys = ["week", "category", "sub_category"]
    product_dim = build_product_dimension(products, categories).withColumn(
        "shared_by", F.count("*").over(Window.partitionBy("product_id"))
    )
    lines = (
        explode_order_lines(
            delivered(orders).dropna(subset="created_at"), REVENUE_FIELDS
        )
        .join(broadcast_if_small(product_dim), "product_id", "left")
        .withColumn("week", week_start("date", SUNDAY))
        .withColumn("revenue", revenue() / F.coalesce("shared_by", F.lit(1)))
    )
    # Each order belongs to one user, so distinct order counts are additive across users.
    user_totals = lines.groupingSets(
        [[*keys[:depth], "user_id"] for depth in range(len(keys) + 1)], *keys, "user_id"
    ).agg(
        F.get(F.lit(list(ROLLUP_LEVELS)), F.bit_count(F.grouping_id())).alias("level"),
        F.sum("revenue").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
    )
    return user_totals.groupBy("level", *keys).agg(
        F.sum("revenue").alias("revenue"),
        F.sum("orders").alias("orders"),
        F.count("user_id").alias("buyers"),
    )


def compute_category_tree_sales(
    orders: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Aggregate sales of the distinct live products in each live category's subtree.

    Lines are pre-aggregated by product before the join to the category tree.
    """
    live_categories = categories.filter(is_live())
    ancestors = compute_transitive_closure(
        nodes=live_categories.select(F.col("_id").alias("node")),
        edges=live_categories.select(
            F.col("_id").alias("node"), F.col("parent_id").alias("target")
        ),
    )
    product_sales = (
        explode_order_lines(delivered(orders), REVENUE_FIELDS)
        .groupBy("product_id")
        .agg(F.count("*").alias("lines"), F.sum(revenue()).alias("revenue"))
    )
    subcategory_id = F.explode(parse_json_strict("subcategories", "array<string>"))
    totals = (
        products.filter(is_live())
        .select(F.col("_id").alias("product_id"), subcategory_id.alias("node"))
        .join(ancestors, "node")
        .select("product_id", F.col("target").alias("category_id"))
        .distinct()
        .join(product_sales, "product_id", "left")
        .groupBy("category_id")
        .agg(
            F.count("*").alias("products"),
            F.sum("lines").alias("lines"),
            F.sum("revenue").alias("revenue"),
        )
    )
    depths = ancestors.groupBy(F.col("node").alias("category_id")).agg(
        (F.count("*") - 1).cast("int").alias("ancestors")
    )
    return depths.join(totals, "category_id", "left").fillna(0)


def build_margin_cube(orders: DataFrame) -> DataFrame:
    """Build a cube of revenue, cost and margin by promo code, sale flag and in-app source.

    Lines with a missing or unparseable price, cost or quantity are excluded.
    """
    keys = ["promo", "sale_flg", "source"]
    required_fields = ["price_per_unit", "cost_price", "quantity"]
    lines = (
        explode_order_lines(delivered(orders), [*required_fields, "sale", "source"])
        .dropna(subset=required_fields)
        .withColumn("sale_flg", F.col("sale").isNotNull().cast("int"))
        .withColumns(
            {"revenue": revenue(), "cost": F.col("cost_price") * F.col("quantity")}
        )
    )
    return (
        lines.cube(*keys)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.count("*").alias("lines"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("revenue").alias("revenue"),
            F.sum("cost").alias("cost"),
        )
        .select("rolled_up", *keys, "lines", "orders", "revenue", "cost")
        .withColumn("margin", F.round(F.col("revenue") - F.col("cost"), 4))
    )


@job
def category_sales_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return weekly sales by category and subcategory with subtotals, without double counting."""
    return build_category_rollup(
        *read_inputs(spark, input_dir, "shop_orders", "products", "categories")
    )


@job
def category_tree_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """Roll up sales through the category tree, handling arbitrary depth and cycles."""
    return compute_category_tree_sales(
        *read_inputs(spark, input_dir, "shop_orders", "products", "categories")
    )


@job
def promo_margin_cube(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the revenue, cost and margin cube by promo code, sale flag and in-app source."""
    return build_margin_cube(read_input(spark, input_dir, "shop_orders"))
