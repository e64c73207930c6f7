"""Nightly pipeline that validates the inputs, then builds and publishes all five marts."""

import logging
from collections.abc import Callable
from datetime import date
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from appmarts.jobs import job
from appmarts.plans.acquisition.attribution import (
    attribute_users,
    read_attribution_inputs,
)
from appmarts.plans.acquisition.installs import REPORT_INPUTS
from appmarts.plans.events.traffic import read_board_events
from appmarts.plans.funnel.weekly import (
    flag_orders,
    read_funnel_events,
    build_weekly_funnel,
)
from appmarts.plans.push.mart import to_chained_layout, build_unified_mart
from appmarts.plans.rfm.backfill import find_missing_days, write_snapshots
from appmarts.plans.rfm.snapshots import (
    RFM_INPUTS,
    build_buyer_periods,
    repartition_by_week,
    open_snapshot_table,
    build_period_snapshots,
)
from appmarts.plans.sales.mart import SALES_INPUTS, build_sales_mart
from appmarts.scratch import resolve_output_dir
from appmarts.settings import RUN_DATE, SNAPSHOTS_END, SNAPSHOTS_START
from appmarts.sources.files import Journal
from appmarts.sources.inputs import validate_inputs, read_input, read_inputs
from appmarts.sources.literals import create_literal_df
from appmarts.sources.tables import publish

logger = logging.getLogger(__name__)

INPUTS = (
    "app_events",
    "shop_events",
    "shop_users",
    "promo_forms",
    *REPORT_INPUTS,
    *SALES_INPUTS,
)
PARTITION_COLUMNS = {"rfm_snapshots": "execution_date", "sku_sales": "week"}
MANIFEST_SCHEMA = "mart string, run_date date, row_count bigint, attempt int"


def plan_marts(
    spark: SparkSession,
    input_dir: str,
    orders: DataFrame,
    run_date: date,
    rfm_date_range: tuple[date, date],
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder function for each mart, keyed by name in publishing order."""
    source_args = (spark, input_dir)
    return {
        "push_attribution_mart": lambda: to_chained_layout(
            build_unified_mart(read_board_events(*source_args, run_date))
        ),
        "user_attribution": lambda: attribute_users(
            *read_attribution_inputs(*source_args)
        ),
        "funnel_weekly": lambda: build_weekly_funnel(
            read_funnel_events(*source_args, run_date), flag_orders(orders)
        ),
        "rfm_snapshots": lambda: build_period_snapshots(
            repartition_by_week(
                build_buyer_periods(
                    read_input(*source_args, "shop_users"), orders, *rfm_date_range
                )
            )
        ),
        "sku_sales": lambda: build_sales_mart(
            orders, *read_inputs(*source_args, *SALES_INPUTS[1:])
        ),
    }


@job
def publish_marts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    rfm_start: date = SNAPSHOTS_START,
    rfm_end: date | None = None,
    stop_after: int | None = None,
) -> DataFrame:
    """Validate the inputs, publish the five marts for a run date, and return the run manifest.

    Four marts are overwritten. The RFM history is only backfilled with missing days before
    ``rfm_end``, which defaults to the run date. A rerun for the same date skips marts that are
    already published. With ``stop_after``, the attempt ends once that many are published in total.
    """
    validate_inputs(spark, input_dir, INPUTS)
    output_dir = resolve_output_dir(spark, output_dir)
    users, orders = read_inputs(spark, input_dir, *RFM_INPUTS)
    rfm_date_range = (rfm_start, rfm_end or run_date)
    mart_builders = plan_marts(spark, input_dir, orders, run_date, rfm_date_range)

    def write_mart(name: str) -> DataFrame:
        if name != "rfm_snapshots":
            return publish(
                mart_builders[name](), output_dir, name, PARTITION_COLUMNS.get(name)
            )
        snapshot_table = open_snapshot_table(spark, output_dir)
        write_snapshots(
            snapshot_table,
            users,
            orders,
            find_missing_days(snapshot_table, *rfm_date_range),
            run_date,
        )
        return snapshot_table.read()

    journal = Journal(spark, f"{output_dir}/manifests/{run_date}")
    manifest = journal.latest() or {"attempts": 0, "published": {}}
    published = manifest["published"]

    pending = [
        name for name in islice(mart_builders, stop_after) if name not in published
    ]
    if pending:
        manifest["attempts"] += 1
        journal.add(manifest)
    for name in pending:
        row_count = write_mart(name).count()
        published[name] = {"row_count": row_count, "attempt": manifest["attempts"]}
        journal.add(manifest)
        logger.info("published %s with %d rows", name, row_count)

    rows = [
        (name, run_date, entry["row_count"], entry["attempt"])
        for name, entry in published.items()
    ]
    return create_literal_df(spark, rows, MANIFEST_SCHEMA)


@job
def marts_nightly_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    rfm_end: date = SNAPSHOTS_END,
    stop_after: int = 2,
) -> DataFrame:
    """Publish the five marts in two attempts, the first of which stops early.

    This simulates an interrupted run that ``publish_marts`` resumes from its manifest alone.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    publish_marts(
        spark, input_dir, output_dir, run_date, rfm_end=rfm_end, stop_after=stop_after
    )
    return publish_marts(spark, input_dir, output_dir, run_date, rfm_end=rfm_end)
