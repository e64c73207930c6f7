"""Incremental seller contacts from pushes, estimated by coarsened exact matching of sessions.

Engaged users both open more pushes and contact more sellers, so a naive comparison overstates the
effect. Each session with a push is instead matched to control sessions in the same stratum: same
platform, same part of the day and similar device history. Pushes are not randomized, so unobserved
confounders, such as the user's intent that day, can still bias the estimate.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from appmarts.functions.columns import nulls_last_sort_fields
from appmarts.functions.dates import micros_to_time, utc_to_local_time
from appmarts.functions.events import DEVICE_COL, EVENT_TIME_COL
from appmarts.jobs import job
from appmarts.operators.sessions import (
    SESSION_KEY_COLS,
    START_COL,
    assign_sessions,
    span_bounds_aggs,
    aggregate_time_slots,
)
from appmarts.plans.events.traffic import read_board_events
from appmarts.plans.push.signals import CONTACT_ACTIONS, tag_events
from appmarts.scratch import materialize
from appmarts.settings import BOARD, RUN_DATE, AppProfile

STRATUM_COLS = ("platform", "part_of_day", "experience", "keenness")

# Critical value for a two-sided 95% confidence interval.
Z_SCORE_95 = 1.96


def stratify_sessions(events: DataFrame, app: AppProfile = BOARD) -> DataFrame:
    """Return each session's ``contacts``, first ``push`` and ``STRATUM_COLS`` at session start.

    Prior session counts and contacts per session are bucketed on a log2 scale, which also isolates
    crawlers in their own strata.
    """
    push = F.when(
        F.col("is_push"),
        F.struct(EVENT_TIME_COL, *nulls_last_sort_fields("utm_campaign")),
    )
    aggs = [
        F.sum("contacts").alias("contacts"),
        F.min("push").alias("push"),
        F.min("platform").alias("platform"),
    ]
    tagged_events = tag_events(events, app).withColumns(
        {
            "push": push,
            "contacts": F.when(F.col("action").isin(*CONTACT_ACTIONS), 1).otherwise(0),
        }
    )
    device_window = Window.partitionBy(DEVICE_COL).orderBy(START_COL)
    prior_contacts = F.sum("contacts").over(device_window) - F.col("contacts")
    session_number = F.row_number().over(device_window)
    return (
        assign_sessions(
            aggregate_time_slots(tagged_events, *aggs), app.session_gap, app.zone
        )
        .groupBy(*SESSION_KEY_COLS)
        .agg(*span_bounds_aggs(), *aggs)
        .withColumns(
            {
                "part_of_day": F.floor(
                    F.hour(utc_to_local_time(micros_to_time(START_COL), app.zone)) / 6
                ),
                "experience": F.floor(F.log2(session_number)),
                "keenness": F.ceil(F.log2(1 + 4 * prior_contacts / session_number)),
            }
        )
    )


def estimate_uplift(sessions: DataFrame) -> DataFrame:
    """Compute total and incremental contacts per campaign, attributed by a session's first push.

    Only ``matched_sessions``, those with at least two control sessions in their stratum, contribute
    to the estimate. The confidence interval assumes that sessions are independent.
    """
    stratum_stats = materialize(
        sessions.withColumn("is_pushed", F.col("push").isNotNull())
        .groupBy(
            *STRATUM_COLS, "is_pushed", F.col("push.utm_campaign").alias("utm_campaign")
        )
        .agg(
            F.count("*").alias("sessions"),
            F.sum("contacts").alias("contacts"),
            F.var_samp("contacts").alias("variance"),
        )
    )
    controls = stratum_stats.filter(
        ~F.col("is_pushed") & (F.col("sessions") >= 2)
    ).select(
        *STRATUM_COLS, F.struct("sessions", "contacts", "variance").alias("control")
    )
    treated_count = F.col("sessions").cast("double")
    control = F.col("control")
    expected_contacts = treated_count * control["contacts"] / control["sessions"]
    treated_variance = treated_count * F.coalesce("variance", control["variance"])
    variance = (
        treated_variance + treated_count**2 * control["variance"] / control["sessions"]
    )
    uplift = F.col("caused_contacts")
    margin = Z_SCORE_95 * F.col("standard_error")
    return (
        stratum_stats.filter("is_pushed")
        .join(controls, list(STRATUM_COLS), "left")
        .groupBy("utm_campaign")
        .agg(
            F.sum("sessions").alias("sessions"),
            F.sum("contacts").alias("contacts"),
            F.sum(F.col("sessions") * control.isNotNull().cast("int")).alias(
                "matched_sessions"
            ),
            F.sum(expected_contacts).alias("expected_contacts"),
            F.sum(F.col("contacts") - expected_contacts).alias("caused_contacts"),
            F.sqrt(F.sum(variance)).alias("standard_error"),
        )
        .withColumns(
            {
                "caused_low": uplift - margin,
                "caused_high": uplift + margin,
                "caused_per_session": F.try_divide(uplift, "matched_sessions"),
            }
        )
    )


@job
def push_uplift_model(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate incremental seller contacts per campaign against matched sessions without a push."""
    return estimate_uplift(
        stratify_sessions(read_board_events(spark, input_dir, run_date))
    )
