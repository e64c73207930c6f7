"""Approximate push campaign reach and audience overlap using mergeable sketches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.functions.dates import micros_to_date
from appmarts.functions.events import DEVICE_COL, EVENT_TIME_COL, get_event_param
from appmarts.jobs import job
from appmarts.operators.pairs import tiled_pairs
from appmarts.plans.events.devices import SKETCH_BITS, update_summaries
from appmarts.plans.events.traffic import read_board_events
from appmarts.plans.push.signals import is_push, tag_events
from appmarts.scratch import materialize
from appmarts.settings import BOARD, RUN_DATE, AppProfile
from appmarts.sources.tables import open_table

# Aggregation level names for the campaign and month cube, indexed by grouping ID.
REACH_LEVELS = ("campaign_month", "campaign", "month", "all")

# A full theta sketch takes up to 256 kB, so each task compares only this many per side.
CAMPAIGNS_PER_TILE = 32


def estimate_reach(summaries: DataFrame) -> DataFrame:
    """Aggregate opens and approximate distinct devices by campaign and month with all subtotals."""
    level = F.get(F.lit(list(REACH_LEVELS)), F.grouping_id().cast("int"))
    return (
        summaries.withColumn("month", F.trunc("local_date", "month"))
        .cube("utm_campaign", "month")
        .agg(
            level.alias("level"),
            F.sum("events").alias("opens"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("devices"),
        )
        .select("level", "utm_campaign", "month", "opens", "devices")
    )


def estimate_overlap(events: DataFrame, app: AppProfile = BOARD) -> DataFrame:
    """Estimate the audience union and intersection sizes, in devices, for each campaign pair.

    Devices are first aggregated into one theta sketch per campaign, so each output row costs one
    comparison regardless of how many campaigns a device has opened.
    """
    campaign_sketches = materialize(
        tag_events(events.filter(is_push(app)), app)
        .dropna(subset="utm_campaign")
        .groupBy(F.col("utm_campaign").alias("campaign"))
        .agg(F.theta_sketch_agg(F.xxhash64(DEVICE_COL), SKETCH_BITS).alias("sketch"))
        .withColumn("everyone", F.lit(True))
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("a.sketch", "b.sketch", SKETCH_BITS)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("a.sketch", "b.sketch")
    )
    return (
        tiled_pairs(campaign_sketches, "everyone", "campaign", CAMPAIGNS_PER_TILE)
        .select(
            F.col("a.campaign").alias("campaign_a"),
            F.col("b.campaign").alias("campaign_b"),
            union_size.alias("either_devices"),
            intersection_size.alias("both_devices"),
        )
        .withColumn("both_devices", F.least("both_devices", "either_devices"))
    )


@job
def push_reach_approx(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Estimate distinct devices opening pushes by campaign and month from stored daily sketches.

    The mart's daily device counts are not additive because a device can appear on multiple days.
    Runs are incremental and read only shards that have not yet been processed.
    """
    sketch_table = open_table(spark, output_dir, "push_device_sketches")
    push_opens = read_board_events(spark, input_dir, run_date).filter(is_push())
    local_date = micros_to_date(EVENT_TIME_COL, BOARD.zone).alias("local_date")
    group_keys = [local_date, get_event_param("utm_campaign").alias("utm_campaign")]
    return estimate_reach(
        update_summaries(sketch_table, push_opens, group_keys, run_date)
    )


@job
def campaign_overlap_approx(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate the audience overlap for each pair of push campaigns."""
    return estimate_overlap(read_board_events(spark, input_dir, run_date))
