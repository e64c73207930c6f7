"""The session fact table and a comparison of sessions with and without a push open."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.functions.dates import SECOND
from appmarts.functions.events import DEVICE_COL, EVENT_TIME_COL, is_event
from appmarts.jobs import job
from appmarts.operators.sessions import (
    END_COL,
    SESSION_KEY_COLS,
    START_COL,
    assign_sessions,
    span_bounds_aggs,
    session_id,
    aggregate_time_slots,
)
from appmarts.plans.events.traffic import read_board_events
from appmarts.plans.push.signals import is_contact, is_push
from appmarts.settings import BOARD, RUN_DATE, AppProfile


def summarize_sessions(events: DataFrame, app: AppProfile = BOARD) -> DataFrame:
    """Return one row per session with its start, end, entry event, and push and outcome counts."""
    event_flags = {
        "pushes": is_push(app),
        "ad_views": is_event("view_ad"),
        "contacts": is_contact(),
        "new_ads": is_event("new_advert_success"),
    }
    slots = aggregate_time_slots(
        events.withColumns(event_flags),
        F.count("*").alias("events"),
        F.min(F.struct(EVENT_TIME_COL, "event_name")).alias("entry"),
        *[F.count_if(name).alias(name) for name in event_flags],
    )
    return (
        assign_sessions(slots, app.session_gap, app.zone)
        .groupBy(*SESSION_KEY_COLS)
        .agg(
            *span_bounds_aggs(),
            F.min("entry")["event_name"].alias("entry_event"),
            *[F.sum(name).alias(name) for name in ["events", *event_flags]],
        )
        .select(
            session_id(),
            DEVICE_COL,
            "local_date",
            START_COL,
            END_COL,
            "events",
            "entry_event",
            *event_flags,
        )
    )


def compare_sessions(sessions: DataFrame) -> DataFrame:
    """Aggregate daily volume, duration and outcome rates for sessions with and without a push."""
    return sessions.groupBy("local_date", (F.col("pushes") > 0).alias("has_push")).agg(
        F.count("*").alias("sessions"),
        F.count_distinct(DEVICE_COL).alias("devices"),
        F.avg("events").alias("mean_events"),
        (F.avg(F.col(END_COL) - F.col(START_COL)) / SECOND).alias("mean_seconds"),
        F.avg((F.col("contacts") > 0).cast("int")).alias("contact_rate"),
        F.avg((F.col("new_ads") > 0).cast("int")).alias("new_ad_rate"),
    )


@job
def session_summary(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return one fact row per board session: length, entry event, push opens and outcomes."""
    return summarize_sessions(read_board_events(spark, input_dir, run_date))


@job
def push_session_comparison(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare sessions with and without a push open by day, as a baseline for the push mart."""
    return compare_sessions(
        summarize_sessions(read_board_events(spark, input_dir, run_date))
    )
