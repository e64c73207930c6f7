"""Nightly incremental load of the RFM history. Existing days stay as first reported."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from appmarts.functions.dates import local_date
from appmarts.jobs import job
from appmarts.plans.orders.replica import apply_changes
from appmarts.plans.rfm.backfill import (
    added_on,
    find_missing_days,
    lookup_daily_note,
    rfm_backfill,
    write_snapshots,
)
from appmarts.plans.rfm.snapshots import RFM_INPUTS, open_snapshot_table
from appmarts.scratch import resolve_output_dir
from appmarts.settings import RUN_DATE, SHOP_ZONE, SNAPSHOTS_END, SNAPSHOTS_START
from appmarts.sources.inputs import read_inputs


@job
def rfm_add_days(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    start: date = SNAPSHOTS_START,
) -> DataFrame:
    """Append missing days before the run date to the RFM history and return the full history.

    New days are scored on the orders as of the run date, with changes from earlier days applied.
    ``added_on`` is the date of the run that added a row, or null for a backfill.
    """
    table = open_snapshot_table(spark, output_dir)
    users, orders, changes = read_inputs(spark, input_dir, *RFM_INPUTS, "order_changes")
    current_orders = apply_changes(
        orders, changes.filter(local_date("changed_at", SHOP_ZONE) < run_date)
    )
    write_snapshots(
        table,
        users,
        current_orders,
        find_missing_days(table, start, run_date),
        run_date,
    )
    return table.read().withColumn(
        "added_on", lookup_daily_note(added_on(table)).cast("date")
    )


@job
def rfm_history_nightly(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    start: date = SNAPSHOTS_START,
    backfill_end: date = SNAPSHOTS_END,
) -> DataFrame:
    """Backfill the RFM history, run the last two nightly loads, then rerun the earlier one.

    This exercises the catch-up behaviour and idempotency of ``rfm_add_days``.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    previous_run_date = run_date - timedelta(days=1)
    rfm_backfill(spark, input_dir, output_dir, start, backfill_end)
    rfm_add_days(spark, input_dir, output_dir, previous_run_date, start)
    rfm_add_days(spark, input_dir, output_dir, run_date, start)
    return rfm_add_days(spark, input_dir, output_dir, previous_run_date, start)
