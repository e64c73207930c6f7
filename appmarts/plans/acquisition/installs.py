"""Installs derived from the tracker's in-app event reports, which repeat install data per event."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.functions.columns import with_pushdown_barrier, nulls_last_sort_fields
from appmarts.functions.json_text import get_json_scalar
from appmarts.jobs import job
from appmarts.operators.windows import get_earliest_rows, over_preceding
from appmarts.plans.orders.delivered import delivered
from appmarts.scratch import materialize, resolve_output_dir
from appmarts.sources.inputs import read_input, read_inputs
from appmarts.sources.tables import publish

logger = logging.getLogger(__name__)

REPORT_INPUTS = ("installs_ios", "installs_android")
ORIGIN_COLS = ("media_source", "channel", "campaign")
INSTALL_KEY_COLS = ("customer_id", "report", "install_time", *ORIGIN_COLS)


def combine_reports(ios: DataFrame, android: DataFrame) -> DataFrame:
    """Union the iOS and Android reports, adding the source ``report`` and the ``customer_id``."""
    return (
        ios.withColumn("report", F.lit("ios"))
        .unionByName(android.withColumn("report", F.lit("android")))
        .withColumn(
            "customer_id",
            with_pushdown_barrier(get_json_scalar("event_value", "af_customer_id")),
        )
    )


def read_reports(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read and combine the iOS and Android reports."""
    return combine_reports(*read_inputs(spark, input_dir, *REPORT_INPUTS))


def is_attributable() -> Column:
    """Return whether a row has both a customer ID and an install time."""
    return F.col("customer_id").isNotNull() & F.col("install_time").isNotNull()


def count_installs(reports: DataFrame) -> DataFrame:
    """Count ``report_rows`` for each report's distinct installs, including unattributable ones."""
    return reports.groupBy(*INSTALL_KEY_COLS).agg(F.count("*").alias("report_rows"))


def get_earliest_installs(installs: DataFrame) -> DataFrame:
    """Return each customer's earliest install from ``count_installs`` output, including ties."""
    return get_earliest_rows(
        installs.filter(is_attributable()), ["customer_id"], "install_time"
    )


def with_last_install(orders: DataFrame, reports: DataFrame) -> DataFrame:
    """As-of join each delivered order to the user's latest install at or before the order time.

    Orders and installs are unioned into a single timeline to avoid join fan-out.
    """
    installs = (
        reports.filter(is_attributable())
        .groupBy("customer_id", "install_time")
        .agg(F.min(F.struct("install_time", *nulls_last_sort_fields(*ORIGIN_COLS))))
        .toDF("user_id", "created_at", "install")
    )
    order_cols = ["order_id", "user_id", "created_at", "total"]
    timeline = over_preceding(
        delivered(orders)
        .select(*order_cols)
        .unionByName(installs, allowMissingColumns=True),
        keys=["user_id"],
        # Installs have a null order_id, so they sort before orders with the same timestamp.
        order=["created_at", "order_id"],
        folds={"install": (F.max, F.col("install"))},
    )
    install_cols = [
        F.col("install")[name].alias(name) for name in ("install_time", *ORIGIN_COLS)
    ]
    return timeline.dropna(subset="order_id").select(*order_cols, *install_cols)


@job
def first_install(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each customer's earliest install and counts of rows excluded as unattributable."""
    output_dir = resolve_output_dir(spark, output_dir)
    installs = materialize(count_installs(read_reports(spark, input_dir)))
    row_counts = installs.groupBy("report").agg(
        F.sum("report_rows").alias("report_rows"),
        F.sum(F.when(is_attributable(), 0).otherwise(F.col("report_rows"))).alias(
            "set_aside"
        ),
    )
    for report, total, excluded in publish(
        row_counts, output_dir, "install_rows_set_aside"
    ).collect():
        logger.info("%s report: %d of %d rows set aside", report, excluded, total)
    return publish(get_earliest_installs(installs), output_dir, "first_install")


@job
def installs_union(spark: SparkSession, input_dir: str) -> DataFrame:
    """Union both platforms' in-app events, extracting the customer ID from the JSON payload."""
    return read_reports(spark, input_dir).select(
        "event_time", "event_name", *INSTALL_KEY_COLS
    )


@job
def installs_distinct(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the installs and reinstalls of known customers, deduplicated within each report."""
    return count_installs(read_reports(spark, input_dir)).filter(is_attributable())


@job
def order_last_install(spark: SparkSession, input_dir: str) -> DataFrame:
    """Attribute each order to the latest install before it, so reinstall campaigns get credit."""
    orders = read_input(spark, input_dir, "shop_orders")
    return with_last_install(orders, read_reports(spark, input_dir))
