"""Incremental refresh of the push mart, one nightly shard at a time.

Sessions end at local midnight, so each date partition depends only on that local day's events.
Late-arriving events spread a day across several shards. The table metadata tracks which shards
contain each day, so a restated day is rebuilt from only those shards.
"""

from collections import defaultdict
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.functions.dates import date_range, micros_to_date
from appmarts.functions.events import EVENT_TIME_COL
from appmarts.jobs import job
from appmarts.operators.joins import join_null_safe
from appmarts.plans.events.traffic import read_board_events
from appmarts.plans.push.mart import DIMENSIONS, METRICS, build_unified_mart
from appmarts.settings import BOARD, RUN_DATE, AppProfile
from appmarts.sources.inputs import filter_shard_range
from appmarts.sources.tables import Table, open_table


def get_next_shard(mart: Table, app: AppProfile = BOARD) -> date:
    """Return the first shard not yet ingested into the mart."""
    if not mart.exists:
        return app.first_shard
    return date.fromisoformat(mart.notes["last_shard"]) + timedelta(days=1)


def ingest_shards(
    mart: Table, events: DataFrame, last_shard: date, app: AppProfile = BOARD
) -> None:
    """Ingest new shards through ``last_shard``, overwriting only the affected date partitions."""
    first_shard = get_next_shard(mart, app)
    if mart.exists and last_shard < first_shard:
        return
    local_day = micros_to_date(EVENT_TIME_COL, app.zone).cast("string")
    day_shard_pairs = (
        filter_shard_range(events, first_shard, last_shard)
        .select(local_day, "event_date")
        .distinct()
    )

    shards_by_day = defaultdict(list, mart.notes.get("shards_by_day", {}))
    affected_days = set()
    for day, shard in day_shard_pairs.collect():
        affected_days.add(day)
        shards_by_day[day] = sorted([*shards_by_day[day], str(shard)])
    shards = {
        date.fromisoformat(shard)
        for day in affected_days
        for shard in shards_by_day[day]
    }

    affected_events = events.filter(
        F.col("event_date").isin(shards) & local_day.isin(affected_days)
    )
    mart.replace_days(
        build_unified_mart(affected_events, app),
        affected_days,
        last_shard=str(last_shard),
        shards_by_day=shards_by_day,
    )


def with_status(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Label each row 'new', 'restated' or 'same' relative to a previous version of the mart."""
    metrics = F.struct(*METRICS)
    status = (
        F.when(F.col("earlier").isNull(), "new")
        .when(F.col("earlier") == metrics, "same")
        .otherwise("restated")
    )
    previous_metrics = previous.select(*DIMENSIONS, metrics.alias("earlier"))
    joined = join_null_safe(current, previous_metrics, DIMENSIONS, "left")
    return joined.select(*DIMENSIONS, *METRICS, status.alias("status"))


@job
def push_mart_daily_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    nightly_shards: int = 3,
) -> DataFrame:
    """Ingest shards before the run date and return the push mart with each row's change status.

    The job resumes after the last ingested shard. A new table is first bulk-loaded with all but
    the latest ``nightly_shards``, and changes are then reported against that initial load.
    """
    events = read_board_events(spark, input_dir, run_date)
    mart = open_table(spark, output_dir, "push_mart_daily", "local_date")
    if not mart.exists:
        ingest_shards(mart, events, run_date - timedelta(days=nightly_shards + 1))
    previous = mart.read()
    for shard in date_range(get_next_shard(mart), run_date):
        ingest_shards(mart, events, shard)
    return with_status(mart.read(), previous)
