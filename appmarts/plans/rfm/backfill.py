"""Resumable backfill of the snapshot table, with no missing or duplicate days across runs."""

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.functions.dates import date_range
from appmarts.jobs import job
from appmarts.plans.rfm.snapshots import (
    RFM_INPUTS,
    build_buyer_periods,
    clip_periods,
    open_snapshot_table,
    build_period_snapshots,
)
from appmarts.scratch import materialize, resolve_output_dir
from appmarts.settings import SNAPSHOTS_END, SNAPSHOTS_START
from appmarts.sources.inputs import read_inputs
from appmarts.sources.tables import Table

# A failed run loses at most this many days of work.
DAYS_PER_COMMIT = 28

_ONE_DAY = timedelta(days=1)


def write_snapshots(
    table: Table,
    users: DataFrame,
    orders: DataFrame,
    days: Sequence[date],
    run_date: date | None = None,
) -> None:
    """Write the snapshots for ``days`` under a new run id, overwriting only those partitions.

    In the table metadata, ``written_by`` maps each written day, even one with no buyers, to its run
    id, and ``added_on`` maps it to the ``run_date`` of a nightly run. Both are committed with the
    day's rows, so a partially written day is never listed. A schema mismatch raises an error.
    """
    if not days:
        return
    periods = build_buyer_periods(users, orders, min(days), max(days) + _ONE_DAY)
    table.check_schema(build_period_snapshots(periods))
    if len(days) > DAYS_PER_COMMIT:
        periods = materialize(periods)

    run_id = max(written_by(table).values(), default=0) + 1
    for batch in batched(sorted(days), DAYS_PER_COMMIT):
        snapshots = build_period_snapshots(
            clip_periods(periods, batch[0], batch[-1] + _ONE_DAY)
        )
        day_keys = list(map(str, batch))
        table.replace_days(
            snapshots.filter(F.col("execution_date").isin(*batch)),
            batch,
            written_by=written_by(table) | dict.fromkeys(day_keys, run_id),
            added_on=added_on(table)
            | dict.fromkeys(day_keys, run_date and str(run_date)),
        )


def written_by(table: Table) -> dict[str, int]:
    """Return the id of the run that last wrote each stored day."""
    return table.notes.get("written_by", {})


def added_on(table: Table) -> dict[str, str | None]:
    """Return the date of the nightly run that wrote each stored day, or None for a backfill."""
    return table.notes.get("added_on", {})


def find_missing_days(table: Table, start: date, end: date) -> list[date]:
    """Return the days in ``[start, end)`` that have not been written yet."""
    existing_days = table.days().union(written_by(table))
    return [day for day in date_range(start, end) if str(day) not in existing_days]


def lookup_daily_note(metadata_by_day: dict) -> Column:
    """Look up each row's ``execution_date`` in a metadata mapping keyed by day."""
    lookup_map = F.create_map(
        *[F.lit(item) for pair in metadata_by_day.items() for item in pair]
    )
    return F.try_element_at(lookup_map, F.col("execution_date").cast("string"))


def summarize_table(table: Table) -> DataFrame:
    """Aggregate users, orders and spend by day and segment, with the run id that wrote each day."""
    return (
        table.read()
        .groupBy("execution_date", "type")
        .agg(
            F.count("*").alias("users"),
            F.sum("cnt_orders").alias("cnt_orders"),
            F.sum("total").alias("total"),
        )
        .withColumn("written_by", lookup_daily_note(written_by(table)).cast("int"))
    )


@job
def rfm_backfill(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    start: date = SNAPSHOTS_START,
    end: date = SNAPSHOTS_END,
    stop_after: date | None = None,
    redo: bool = False,
) -> DataFrame:
    """Backfill missing snapshot days and return a summary showing which run wrote each day.

    With ``redo``, existing days in the range are also overwritten. With ``stop_after``, later days
    are left for the next run.
    """
    table = open_snapshot_table(spark, output_dir)
    candidate_days = (
        date_range(start, end) if redo else find_missing_days(table, start, end)
    )
    days_to_write = [
        day for day in candidate_days if stop_after is None or day <= stop_after
    ]
    write_snapshots(table, *read_inputs(spark, input_dir, *RFM_INPUTS), days_to_write)
    return summarize_table(table)


@job
def rfm_snapshot_sink(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    start: date = SNAPSHOTS_START,
    end: date = SNAPSHOTS_END,
    stop_after: date = date(2021, 11, 20),
) -> DataFrame:
    """Backfill snapshots in three runs: a partial run, a resumed run and a rerun of the last day.

    Use this to test recovery on a new storage location before running a long backfill there.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    rfm_backfill(spark, input_dir, output_dir, start, end, stop_after)
    rfm_backfill(spark, input_dir, output_dir, start, end)
    return rfm_backfill(spark, input_dir, output_dir, end - _ONE_DAY, end, redo=True)
