"""Export the five marts as plain Parquet directories."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.jobs import job
from appmarts.plans.nightly import INPUTS, PARTITION_COLUMNS, plan_marts
from appmarts.plans.orders.replica import apply_changes
from appmarts.scratch import resolve_output_dir, materialize_to_table
from appmarts.settings import RUN_DATE, SNAPSHOTS_END, SNAPSHOTS_START
from appmarts.sources.exports import export
from appmarts.sources.inputs import validate_inputs, read_input

EXPORT_PARTITION_COLUMNS = PARTITION_COLUMNS | {"push_attribution_mart": "local_date"}
ORDER_DEPENDENT_MARTS = ("funnel_weekly", "rfm_snapshots", "sku_sales")

# These marts need no rebalancing, as each task already holds only a few partition dates.
PREPARTITIONED_MARTS = ("rfm_snapshots",)


def count_rows_by_period(marts: dict[str, DataFrame]) -> DataFrame:
    """Count rows per mart and ``period``, the partition date (null for unpartitioned marts)."""

    def select_periods(name: str) -> DataFrame:
        period = (
            F.col(EXPORT_PARTITION_COLUMNS[name])
            if name in EXPORT_PARTITION_COLUMNS
            else F.lit(None).cast("date")
        )
        return marts[name].select(F.lit(name).alias("mart"), period.alias("period"))

    mart_periods = reduce(DataFrame.union, map(select_periods, marts))
    return mart_periods.groupBy("mart", "period").agg(F.count("*").alias("row_count"))


def _read_current_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    orders = read_input(spark, input_dir, "shop_orders")
    return materialize_to_table(
        apply_changes(orders, read_input(spark, input_dir, "order_changes"))
    )


def _export_mart(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    return export(
        df,
        output_dir,
        name,
        EXPORT_PARTITION_COLUMNS.get(name),
        rebalance=name not in PREPARTITIONED_MARTS,
    )


@job
def export_marts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    rfm_start: date = SNAPSHOTS_START,
    rfm_end: date = SNAPSHOTS_END,
) -> DataFrame:
    """Apply the order change feed and export each of the five marts to its own directory."""
    validate_inputs(spark, input_dir, [*INPUTS, "order_changes"])
    output_dir = resolve_output_dir(spark, output_dir)
    orders = _read_current_orders(spark, input_dir)
    marts = plan_marts(spark, input_dir, orders, run_date, (rfm_start, rfm_end))
    return count_rows_by_period(
        {name: _export_mart(marts[name](), output_dir, name) for name in marts}
    )


@job
def marts_dashboard_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Export the five marts from the orders replica, then overwrite those the change feed affects.

    Dashboards get an initial version without waiting for the change feed to be merged.
    """
    validate_inputs(spark, input_dir, [*INPUTS, "order_changes"])
    output_dir = resolve_output_dir(spark, output_dir)

    def build_and_export(orders: DataFrame, *names: str) -> dict[str, DataFrame]:
        marts = plan_marts(
            spark, input_dir, orders, run_date, (SNAPSHOTS_START, SNAPSHOTS_END)
        )
        return {
            name: _export_mart(marts[name](), output_dir, name)
            for name in names or marts
        }

    initial_marts = build_and_export(read_input(spark, input_dir, "shop_orders"))
    return count_rows_by_period(
        initial_marts
        | build_and_export(
            _read_current_orders(spark, input_dir), *ORDER_DEPENDENT_MARTS
        )
    )
