"""Repeat purchase rates and repurchase intervals by SKU."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from appmarts.functions.dates import SUNDAY, week_start, weeks_between
from appmarts.jobs import job
from appmarts.operators.quantiles import compute_medians
from appmarts.plans.orders.delivered import get_user_purchases
from appmarts.plans.sales.lines import explode_order_lines, with_sku
from appmarts.scratch import materialize
from appmarts.sources.inputs import read_inputs


def compute_cohort_repeat_rates(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute weekly repeat purchase rates for cohorts defined by SKU and first purchase week."""
    cohort_keys = ["sku", "first_sku_week"]
    first_week = F.min("week").over(Window.partitionBy("user_id", "sku"))
    return (
        _get_purchase_periods(
            week_start("date", SUNDAY).alias("week"), orders, products
        )
        .withColumn("first_sku_week", first_week)
        .groupBy(*cohort_keys, weeks_between("first_sku_week", "week").alias("week_no"))
        .agg(F.count("*").alias("buyers"))
        # Every cohort member buys in the first week, so the maximum buyer count is the cohort size.
        .withColumn(
            "cohort_buyers", F.max("buyers").over(Window.partitionBy(*cohort_keys))
        )
        .withColumn("repeat_rate", F.col("buyers") / F.col("cohort_buyers"))
    )


def compute_repurchase_intervals(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute buyer and repeat buyer counts and mean and median days between purchases per SKU."""
    sku_window = Window.partitionBy("user_id", "sku").orderBy("date")
    gap_counts = materialize(
        _get_purchase_periods(F.col("date"), orders, products)
        .withColumn("gap", F.datediff("date", F.lag("date").over(sku_window)))
        .withColumn("visit", F.row_number().over(sku_window))
        .groupBy("sku", "gap")
        .agg(
            F.count_if(F.col("visit") == 1).alias("buyers"),
            F.count_if(F.col("visit") == 2).alias("repeat_buyers"),
            F.count("gap").alias("gaps"),
        )
    )
    totals = gap_counts.groupBy("sku").agg(
        *[F.sum(name).alias(name) for name in ("buyers", "repeat_buyers", "gaps")],
        F.try_divide(F.sum(F.col("gap") * F.col("gaps")), F.sum("gaps")).alias(
            "mean_gap"
        ),
    )
    return totals.join(
        compute_medians(gap_counts, ["sku"], "gap", "median_gap", weight="gaps"),
        "sku",
        "left",
    )


def _get_purchase_periods(
    period: Column, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the distinct purchase periods for each user and SKU."""
    lines = with_sku(
        explode_order_lines(get_user_purchases(orders), ["product_id"]), products
    )
    return lines.dropna(subset="sku").select("user_id", "sku", period).distinct()


@job
def sku_cohort_repeat(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return weekly buyer counts and repeat rates by SKU and first purchase week."""
    return compute_cohort_repeat_rates(
        *read_inputs(spark, input_dir, "shop_orders", "products")
    )


@job
def sku_repurchase_intervals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return repeat buyer counts and days between purchases per SKU, for scheduling reminders."""
    return compute_repurchase_intervals(
        *read_inputs(spark, input_dir, "shop_orders", "products")
    )
