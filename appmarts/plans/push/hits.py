"""Count and list hits: pairs of an action and a strictly earlier push open in the same session.

A session with p pushes and a actions has up to p * a hits. ``count_hits`` counts them with running
sums without generating any pairs; only ``list_hits`` produces the individual pairs.
"""

from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from appmarts.functions.events import DEVICE_COL, EVENT_TIME_COL
from appmarts.jobs import job
from appmarts.operators.pairs import tiled_join
from appmarts.operators.sessions import (
    END_COL,
    SESSION_KEY_COLS,
    START_COL,
    assign_daily_sessions,
    assign_sessions,
    span_bounds_aggs,
    session_id,
    slot,
    aggregate_time_slots,
)
from appmarts.plans.events.traffic import read_board_events
from appmarts.plans.push.signals import ACTIONS, PUSH_TAGS, action, is_push, tag_events
from appmarts.scratch import materialize_to_table
from appmarts.settings import BOARD, RUN_DATE, AppProfile


def moments(events: DataFrame, app: AppProfile = BOARD) -> DataFrame:
    """Pre-aggregate events for hit counting, reducing the data before any shuffle.

    Duplicate pushes and actions collapse into one row with the count in ``copies``. Other events
    only affect session boundaries, so they collapse into one time span per slot.
    """
    signal_time = F.when(
        F.col("is_push") | F.col("action").isNotNull(), F.col(EVENT_TIME_COL)
    ).alias("instant")
    return (
        tag_events(events, app)
        .groupBy(
            DEVICE_COL, slot(), signal_time, "platform", "action", "is_push", *PUSH_TAGS
        )
        .agg(
            F.min(EVENT_TIME_COL).alias(START_COL),
            F.max(EVENT_TIME_COL).alias(END_COL),
            F.count("*").alias("copies"),
        )
        .drop("instant")
    )


def count_hits(timeline: DataFrame, app: AppProfile = BOARD) -> DataFrame:
    """Count hits in ``moments`` output by device, day, push tags, action platform and action type.

    Each push is credited with the later actions in its own slot and in the session's later slots.
    """
    platform_actions = list(enumerate(product(app.platforms, ACTIONS)))

    def event_count_if(condition: Column) -> Column:
        return F.when(condition, F.col("copies")).otherwise(0)

    def accumulate_hits(df: DataFrame, window: WindowSpec, order_col: str) -> DataFrame:
        following_window = window.orderBy(F.desc(order_col)).rangeBetween(
            Window.unboundedPreceding, -1
        )
        return df.withColumns(
            {
                f"hits{n}": F.col(f"hits{n}")
                + F.col("pushes")
                * F.zeroifnull(F.sum(f"actions{n}").over(following_window))
                for n, _ in platform_actions
            }
        )

    counters = {"pushes": event_count_if(F.col("is_push"))}
    for n, (platform, action_type) in platform_actions:
        is_matching_action = (F.col("platform") == platform) & (
            F.col("action") == action_type
        )
        counters |= {
            f"actions{n}": event_count_if(is_matching_action),
            f"hits{n}": F.lit(0),
        }

    slots = (
        accumulate_hits(
            timeline.withColumns(counters),
            Window.partitionBy(DEVICE_COL, "slot"),
            START_COL,
        )
        .groupBy(DEVICE_COL, "slot", *PUSH_TAGS)
        .agg(*span_bounds_aggs(), *[F.sum(name).alias(name) for name in counters])
    )
    sessions = assign_daily_sessions(slots, app.session_gap, app.zone)
    hit_structs = [
        F.struct(
            F.lit(platform).alias("platform"),
            F.lit(action_type).alias("action"),
            F.col(f"hits{n}").alias("hits"),
        )
        for n, (platform, action_type) in platform_actions
    ]
    return (
        accumulate_hits(sessions, Window.partitionBy(*SESSION_KEY_COLS), "slot")
        .filter(F.col("pushes") > 0)
        .select(DEVICE_COL, "local_date", *PUSH_TAGS, F.inline(F.array(*hit_structs)))
        .filter(F.col("hits") > 0)
        .groupBy(DEVICE_COL, "local_date", *PUSH_TAGS, "platform", "action")
        .agg(F.sum("hits").alias("hits"))
    )


def list_hits(events: DataFrame, app: AppProfile = BOARD) -> DataFrame:
    """Return one row per hit.

    Each push is replicated to its own slot and the session's later slots, then joined to actions
    by device and slot. This limits skew by giving a long session one join key per slot. Slots with
    many pushes and many actions are split further.
    """
    session_window = Window.partitionBy(*SESSION_KEY_COLS)
    slots = assign_sessions(
        aggregate_time_slots(events), app.session_gap, app.zone
    ).select(
        DEVICE_COL,
        "slot",
        session_id(),
        F.collect_list("slot").over(session_window).alias("session_slots"),
    )
    remaining_slots = F.filter(
        "session_slots", lambda session_slot: session_slot >= F.col("slot")
    )
    pushes = materialize_to_table(
        tag_events(events.filter(is_push(app)), app)
        .select(
            DEVICE_COL,
            slot(),
            F.col(EVENT_TIME_COL).alias("push_timestamp"),
            *PUSH_TAGS,
        )
        .join(slots, [DEVICE_COL, "slot"])
        .withColumn("slot", F.explode(remaining_slots))
        .drop("session_slots")
    )
    actions = tag_events(events.filter(action().isNotNull()), app).select(
        DEVICE_COL,
        slot(),
        "platform",
        "action",
        F.col(EVENT_TIME_COL).alias("action_timestamp"),
    )
    timestamp_cols = ["action_timestamp", "push_timestamp"]
    return (
        tiled_join(actions, pushes, [DEVICE_COL, "slot"])
        .filter(F.col("push_timestamp") < F.col("action_timestamp"))
        .select(
            "session_id", DEVICE_COL, "platform", "action", *timestamp_cols, *PUSH_TAGS
        )
    )


@job
def hits_after_push(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the push mart's detail rows: each action with every earlier push in its session."""
    return list_hits(read_board_events(spark, input_dir, run_date))
