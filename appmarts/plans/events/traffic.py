"""Production traffic filtering and late-arrival metrics for the event exports."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from appmarts.functions.dates import micros_to_date
from appmarts.functions.events import DEVICE_COL, EVENT_TIME_COL
from appmarts.jobs import job
from appmarts.settings import BOARD, RUN_DATE, AppProfile
from appmarts.sources.inputs import read_input, filter_shard_range, exclude_shards
from appmarts.sources.tables import open_table

LAST_CLOSED_SHARD = RUN_DATE - timedelta(days=1)


def filter_production_events(events: DataFrame, app: AppProfile = BOARD) -> DataFrame:
    """Keep events from mobile release builds. Events with a null app version are dropped."""
    return events.filter(
        F.col("platform").isin(*app.platforms)
        & F.col("app_info.id").isin(*app.app_ids)
        & ~F.col("app_info.version").contains(app.debug_marker)
    )


def read_board_events(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Read the board app's production events from shards that are complete as of ``run_date``."""
    events = read_input(spark, input_dir, "app_events")
    last_shard = run_date - timedelta(days=1)
    return filter_production_events(
        filter_shard_range(events, BOARD.first_shard, last_shard)
    )


def compute_shard_lateness(events: DataFrame, zone: str = BOARD.zone) -> DataFrame:
    """Compute each shard's distribution of lag, in days, between event time and export date."""
    lag_days = F.datediff("event_date", micros_to_date(EVENT_TIME_COL, zone)).alias(
        "lag_days"
    )
    shard_total = F.sum("events").over(Window.partitionBy("event_date"))
    return (
        events.groupBy("event_date", lag_days)
        .agg(
            F.count("*").alias("events"), F.count_distinct(DEVICE_COL).alias("devices")
        )
        .withColumn("share", F.col("events") / shard_total)
    )


@job
def daily_events_scan(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_shard: date = BOARD.first_shard,
    last_shard: date = LAST_CLOSED_SHARD,
) -> DataFrame:
    """Incrementally load a range of the board app's event shards and report their arrival lag.

    The lag determines the lookback window a nightly refresh needs. Shards that are already stored
    are never reread from the input, so the range should end with a complete shard.
    """
    table = open_table(spark, output_dir, "shards", "event_date")
    events_in_range = filter_shard_range(
        read_input(spark, input_dir, "app_events"), first_shard, last_shard
    )
    table.append(exclude_shards(events_in_range, table.days()))
    return compute_shard_lateness(
        filter_shard_range(table.read(), first_shard, last_shard)
    )


@job
def app_events_filter(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Select board app events for sessions and push marts, excluding web, beta and debug traffic."""
    return read_board_events(spark, input_dir, run_date).select(
        "event_date",
        DEVICE_COL,
        EVENT_TIME_COL,
        "platform",
        "event_name",
        F.col("app_info.id").alias("app_id"),
        F.col("app_info.version").alias("app_version"),
    )
