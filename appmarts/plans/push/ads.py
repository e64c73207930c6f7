"""Daily ad performance metrics, including push-attributed views and contacts."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from appmarts.functions.events import (
    DEVICE_COL,
    EVENT_TIME_COL,
    has_device,
    is_event,
    get_event_param,
)
from appmarts.jobs import job
from appmarts.operators.joins import join_null_safe
from appmarts.operators.sessions import (
    SESSION_KEY_COLS,
    assign_daily_sessions,
    slot,
    aggregate_time_slots,
)
from appmarts.plans.events.traffic import read_board_events
from appmarts.plans.push.signals import is_contact, is_push
from appmarts.settings import BOARD, RUN_DATE, AppProfile
from appmarts.sources.tables import publish


def extract_ad_interactions(events: DataFrame, app: AppProfile = BOARD) -> DataFrame:
    """Return deduplicated ad views and seller contacts, with occurrence counts in ``copies``.

    Each row has a ``local_date`` and an ``after_push`` flag for an earlier push in its session.
    """
    first_push = F.min(F.when(is_push(app), F.col(EVENT_TIME_COL))).alias("first_push")
    slots = assign_daily_sessions(
        aggregate_time_slots(events, first_push), app.session_gap, app.zone
    )
    session_first_push = F.min("first_push").over(Window.partitionBy(*SESSION_KEY_COLS))
    interactions = (
        events.filter(has_device() & (is_event("view_ad") | is_contact()))
        .groupBy(
            DEVICE_COL,
            slot(),
            EVENT_TIME_COL,
            get_event_param("ad_id").alias("ad_id"),
            "event_name",
        )
        .agg(F.count("*").alias("copies"))
    )
    sessions = slots.select(
        DEVICE_COL, "slot", "local_date", session_first_push.alias("opened")
    )
    sessionized = join_null_safe(interactions, sessions, [DEVICE_COL, "slot"])
    return sessionized.withColumn("after_push", F.col("opened") < F.col(EVENT_TIME_COL))


def compute_ad_performance(events: DataFrame, app: AppProfile = BOARD) -> DataFrame:
    """Compute metrics for each ad and day with at least one view or contact.

    A device becomes a lead on the day of its first contact for the ad, so distinct leads to date
    are a running sum. Both windows run over daily rows, so the number of days bounds their size.
    """

    def count_events_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    is_view = is_event("view_ad")
    is_after_push = F.col("after_push")
    metric_conditions = {"views": is_view, "contacts": ~is_view}
    metric_conditions |= {
        f"push_{name}": condition & is_after_push
        for name, condition in metric_conditions.items()
    }
    contact_day = F.when(F.col("contacts") > 0, F.col("local_date"))
    first_contact_day = F.min(contact_day).over(Window.partitionBy("ad_id", DEVICE_COL))
    cumulative_leads = F.sum("new_leads").over(
        Window.partitionBy("ad_id").orderBy("local_date")
    )
    return (
        extract_ad_interactions(events, app)
        .groupBy("ad_id", DEVICE_COL, "local_date")
        .agg(
            *[
                count_events_if(condition).alias(name)
                for name, condition in metric_conditions.items()
            ]
        )
        .withColumn("is_new_lead", first_contact_day == F.col("local_date"))
        .groupBy("ad_id", "local_date")
        .agg(
            F.sum("views").alias("views"),
            F.count_if(F.col("views") > 0).alias("viewers"),
            *[
                F.sum(name).alias(name)
                for name in ("contacts", "push_views", "push_contacts")
            ],
            F.count_if("is_new_lead").alias("new_leads"),
        )
        .withColumn("leads_to_date", cumulative_leads)
        .drop("new_leads")
    )


@job
def ad_performance_mart(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish each ad's daily views and contacts (total and post-push) and cumulative leads."""
    mart = compute_ad_performance(read_board_events(spark, input_dir, run_date))
    return publish(mart, output_dir, "ad_performance_mart", "local_date")
