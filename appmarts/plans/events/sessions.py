"""Sessionization and inter-event gap statistics for the board app."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.functions.dates import micros_to_date
from appmarts.functions.events import DEVICE_COL, EVENT_TIME_COL, has_device
from appmarts.jobs import job
from appmarts.operators.sessions import (
    START_COL,
    number_sessions,
    session_id,
    build_session_index,
    slot,
    aggregate_time_slots,
    with_sessions,
)
from appmarts.operators.windows import over_following
from appmarts.plans.events.traffic import read_board_events
from appmarts.settings import BOARD, RUN_DATE, AppProfile
from appmarts.sources.inputs import read_input

GAP_PERCENTILES = (25, 50, 75, 90, 95, 99)

# Accuracy for percentile_approx: the relative rank error is at most 1 / GAP_ACCURACY.
GAP_ACCURACY = 2000


def label_sessions(events: DataFrame, app: AppProfile = BOARD) -> DataFrame:
    """Label each event with its session number and id; both are null for events without a device."""
    session_index = build_session_index(events, app.session_gap, app.zone).drop(
        "local_date"
    )
    return (
        with_sessions(events, session_index)
        .withColumn("local_date", micros_to_date(EVENT_TIME_COL, app.zone))
        .select(
            DEVICE_COL,
            EVENT_TIME_COL,
            "event_name",
            "platform",
            "local_date",
            "session_no",
            session_id(),
        )
    )


def compute_gap_percentiles(events: DataFrame) -> DataFrame:
    """Compute approximate percentiles of the time to a device's next event, per event name."""
    distinct_events = (
        events.filter(has_device())
        .select(DEVICE_COL, EVENT_TIME_COL, "event_name")
        .distinct()
    )
    with_next_time = over_following(
        distinct_events,
        keys=[DEVICE_COL],
        order=[EVENT_TIME_COL, "event_name"],
        folds={"next_time": (F.min, F.col(EVENT_TIME_COL))},
        bucket=slot(),
    )
    probabilities = [percentile / 100 for percentile in GAP_PERCENTILES]
    gap_quantiles = F.percentile_approx(
        F.col("next_time") - F.col(EVENT_TIME_COL), probabilities, GAP_ACCURACY
    )
    return (
        with_next_time.filter(F.col("next_time").isNotNull())
        .groupBy("event_name")
        .agg(F.count("*").alias("gaps"), gap_quantiles.alias("gap_micros"))
        .withColumn("percentile", F.lit(list(GAP_PERCENTILES)))
        .select(
            "event_name", "gaps", F.inline(F.arrays_zip("percentile", "gap_micros"))
        )
        .select("event_name", "percentile", "gaps", "gap_micros")
    )


@job
def sessionize(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Assign a session number and session id to every production event of the board app."""
    return label_sessions(read_board_events(spark, input_dir, run_date))


@job
def session_starts(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the start time of each device's sessions, using a 31-minute inactivity timeout."""
    slots = aggregate_time_slots(read_board_events(spark, input_dir, run_date))
    sessions = number_sessions(slots, BOARD.session_gap).groupBy(
        DEVICE_COL, "session_no"
    )
    return sessions.agg(F.min(START_COL).alias(START_COL))


@job
def session_gap_quantiles_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate percentiles of the gap after each event type, to validate the session timeout."""
    return compute_gap_percentiles(read_input(spark, input_dir, "app_events"))
