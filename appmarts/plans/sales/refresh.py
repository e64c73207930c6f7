"""Incremental refresh of the sales mart from the order change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.functions.dates import SUNDAY, week_start
from appmarts.jobs import job
from appmarts.operators.joins import join_null_safe, filter_by_keys
from appmarts.plans.orders.delivered import delivered
from appmarts.plans.orders.replica import apply_changes, get_changed_ids
from appmarts.plans.sales.mart import SALES_INPUTS, build_sales_mart
from appmarts.scratch import materialize
from appmarts.sources.inputs import read_input, read_inputs
from appmarts.sources.tables import Table, collect_distinct_days, open_table

_ORDER_COLUMNS = ("order_id", "user_id", "order_num", "date")


def find_affected_orders(
    mart_df: DataFrame, orders: DataFrame, changed_ids: DataFrame
) -> DataFrame:
    """Return the old and new versions of orders whose mart rows may depend on ``changed_ids``.

    For both the old and the new user, a change affects the sequence numbers and repeat flags of
    orders on or after its date, and the first purchase weeks of orders with a null date. Sequence
    numbers also propagate to any other order with the same ``order_num``.
    """
    current_orders = materialize(delivered(orders).select(*_ORDER_COLUMNS))
    versions = mart_df.select(*_ORDER_COLUMNS).unionByName(current_orders)
    changed_orders = materialize(filter_by_keys(versions, changed_ids).distinct())
    # Wrap the date in a struct so nulls compare as earliest, matching how orders are numbered.
    date_key = F.struct("date")
    affected_users = changed_orders.groupBy("user_id").agg(
        F.min(date_key).alias("since")
    )
    is_affected = (date_key >= F.col("since")) | F.col("date").isNull()
    dependent_orders = (
        join_null_safe(current_orders, affected_users, ["user_id"])
        .filter(is_affected)
        .drop("since")
    )
    renumbered = changed_orders.unionByName(dependent_orders)
    order_num_matches = current_orders.join(
        renumbered.select("order_num").distinct(), "order_num", "left_semi"
    )
    return renumbered.unionByName(order_num_matches).distinct()


def refresh_sales(
    mart: Table, orders: DataFrame, changed_ids: DataFrame, *dimensions: DataFrame
) -> None:
    """Recompute the mart rows that ``changed_ids`` may affect and upsert the orders that differ."""
    affected_orders = materialize(
        find_affected_orders(mart.read(), orders, changed_ids)
    )
    affected_ids = affected_orders.select("order_id")
    user_orders = materialize(filter_by_keys(orders, affected_orders.select("user_id")))
    new_rows = materialize(
        filter_by_keys(build_sales_mart(user_orders, *dimensions), affected_ids)
    )

    weeks = collect_distinct_days(
        affected_orders.withColumn("week", week_start("date", SUNDAY)), "week"
    )
    old_rows = filter_by_keys(mart.read(weeks), affected_ids)
    signed_rows = new_rows.withColumn("sign", F.lit(1)).unionByName(
        old_rows.withColumn("sign", F.lit(-1))
    )
    count_diffs = signed_rows.groupBy(*new_rows.columns).agg(
        F.sum("sign").alias("surplus")
    )
    upsert_ids = materialize(
        count_diffs.filter(F.col("surplus") != 0).select("order_id").distinct()
    )
    mart.upsert(filter_by_keys(new_rows, upsert_ids), upsert_ids, weeks)


@job
def sku_sales_refresh(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the order change feed to the sales mart, running an initial load if it is missing."""
    orders, *dimensions = read_inputs(spark, input_dir, *SALES_INPUTS)
    changes = read_input(spark, input_dir, "order_changes")
    mart = open_table(spark, output_dir, "sku_sales", "week")
    if not mart.exists:
        mart.replace(build_sales_mart(orders, *dimensions))
    changed_ids = get_changed_ids(changes).toDF("order_id")
    refresh_sales(mart, apply_changes(orders, changes), changed_ids, *dimensions)
    return mart.read()
