"""Conversion rate and time to conversion from push open to seller contact."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.functions.dates import SECOND
from appmarts.functions.events import DEVICE_COL, EVENT_TIME_COL
from appmarts.jobs import job
from appmarts.operators.joins import join_null_safe
from appmarts.operators.quantiles import compute_medians
from appmarts.operators.sessions import build_session_index, with_sessions
from appmarts.operators.windows import over_following
from appmarts.plans.events.traffic import read_board_events
from appmarts.plans.push.signals import extract_pushes_and_contacts
from appmarts.scratch import materialize
from appmarts.settings import BOARD, RUN_DATE, AppProfile


def compute_push_outcomes(events: DataFrame, app: AppProfile = BOARD) -> DataFrame:
    """Return push opens with the ``delay`` in seconds to the session's next contact, if any."""
    pushes = over_following(
        extract_pushes_and_contacts(events, app),
        keys=[DEVICE_COL],
        order=[EVENT_TIME_COL, "is_push"],
        folds={
            "next_contact": (F.min, F.when(~F.col("is_push"), F.col(EVENT_TIME_COL)))
        },
    ).filter("is_push")
    in_session = F.col("next_contact") <= F.col("session_end")
    delay = F.when(in_session, (F.col("next_contact") - F.col(EVENT_TIME_COL)) / SECOND)
    return with_sessions(
        pushes, build_session_index(events, app.session_gap, app.zone)
    ).select(
        DEVICE_COL,
        EVENT_TIME_COL,
        "local_date",
        "utm_campaign",
        "push_service",
        "copies",
        delay.alias("delay"),
    )


def compute_campaign_response(events: DataFrame, app: AppProfile = BOARD) -> DataFrame:
    """Aggregate opens, conversions to a contact and median delay by campaign and push service."""
    keys = ["utm_campaign", "push_service"]
    outcomes = materialize(
        compute_push_outcomes(events, app).drop(EVENT_TIME_COL, "local_date")
    )
    converted_opens = F.when(F.col("delay").isNotNull(), F.col("copies")).otherwise(0)
    counts = outcomes.groupBy(*keys).agg(
        F.sum("copies").alias("opens"),
        F.count_distinct(DEVICE_COL).alias("devices"),
        F.sum(converted_opens).alias("converted"),
    )
    rates = counts.withColumn("rate", F.col("converted") / F.col("opens"))
    median_delays = compute_medians(
        outcomes, keys, "delay", "median_delay", weight="copies"
    )
    return join_null_safe(rates, median_delays, keys, "left")


@job
def push_campaign_response(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the open-to-contact conversion rate and median delay per campaign and push service."""
    return compute_campaign_response(read_board_events(spark, input_dir, run_date))
