"""Alternatives to the push mart's attribution model, which credits every earlier push."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from appmarts.functions.columns import nulls_last_sort_fields
from appmarts.functions.dates import HOUR
from appmarts.functions.events import DEVICE_COL, EVENT_TIME_COL
from appmarts.jobs import job
from appmarts.operators.sessions import (
    SESSION_KEY_COLS,
    build_session_index,
    slot,
    with_sessions,
)
from appmarts.operators.windows import over_following, over_preceding
from appmarts.plans.events.traffic import read_board_events
from appmarts.plans.push.signals import ACTIONS, extract_pushes_and_contacts, tag_events
from appmarts.scratch import materialize
from appmarts.settings import BOARD, RUN_DATE, AppProfile

# Credit is computed independently per session and action type.
_TIMELINE_KEYS = (*SESSION_KEY_COLS, "action")


def compute_credit_by_model(events: DataFrame, app: AppProfile = BOARD) -> DataFrame:
    """Compute hits and first-touch, last-touch and linear credit per campaign and action.

    Two window passes avoid joining actions to pushes. The forward pass counts the pushes before
    each action, and the backward pass sums the credit each push receives from later actions.
    """
    timeline = materialize(_build_action_timelines(events, app))
    tied_push_count = F.sum("copies").over(
        Window.partitionBy(*_TIMELINE_KEYS, EVENT_TIME_COL)
    )
    pushes = timeline.filter("is_push").withColumn(
        "tie_share", F.col("copies") / tied_push_count
    )
    cumulative_credit = over_following(
        pushes.unionByName(
            _allocate_interval_credit(timeline), allowMissingColumns=True
        ),
        keys=_TIMELINE_KEYS,
        # Pushes have null units, so they sort before the credit row with the same timestamp.
        order=[EVENT_TIME_COL, "units"],
        folds={
            "later_units": (F.sum, F.col("units")),
            "later_per_push": (F.sum, F.col("per_push")),
            "next": (
                F.min,
                F.when(
                    F.col("units") > 0, F.struct(EVENT_TIME_COL, "units", "first_push")
                ),
            ),
        },
    )

    def sum_touch_credit(timestamp_col: str, units_col: str) -> Column:
        credit = F.when(
            F.col(EVENT_TIME_COL) == F.col(timestamp_col),
            F.col("tie_share") * F.col(units_col),
        )
        return F.sum(credit.otherwise(0.0))

    return (
        cumulative_credit.filter(F.col("is_push") & F.col("later_units").isNotNull())
        .groupBy("utm_campaign", "action")
        .agg(
            F.sum(F.col("copies") * F.col("later_units")).alias("every_touch"),
            sum_touch_credit("next.first_push", "later_units").alias("first_touch"),
            sum_touch_credit(f"next.{EVENT_TIME_COL}", "next.units").alias(
                "last_touch"
            ),
            F.sum(F.col("copies") * F.col("later_per_push")).alias("linear"),
        )
    )


def _build_action_timelines(events: DataFrame, app: AppProfile) -> DataFrame:
    """Sessionize actions and pushes, replicating each push once per action type."""
    event_counts = (
        tag_events(events, app)
        .filter(F.col("is_push") | F.col("action").isNotNull())
        .groupBy(DEVICE_COL, EVENT_TIME_COL, "is_push", "action", "utm_campaign")
        .agg(F.count("*").alias("copies"))
    )
    action_types = F.when(F.col("is_push"), F.lit(list(ACTIONS))).otherwise(
        F.array("action")
    )
    return with_sessions(
        event_counts, build_session_index(events, app.session_gap, app.zone)
    ).select(
        *SESSION_KEY_COLS,
        F.explode(action_types).alias("action"),
        EVENT_TIME_COL,
        "is_push",
        "utm_campaign",
        "copies",
    )


def _allocate_interval_credit(timeline: DataFrame) -> DataFrame:
    """Aggregate action credit between consecutive push timestamps, keyed by the interval start.

    ``units`` is the number of actions in the interval and ``per_push`` is the credit each earlier
    push receives from them under the linear model.
    """
    push_time = F.when(F.col("is_push"), F.col(EVENT_TIME_COL))
    with_prior_pushes = over_preceding(
        timeline,
        keys=_TIMELINE_KEYS,
        order=[EVENT_TIME_COL, "is_push"],
        folds={
            "pushes": (F.sum, F.when(F.col("is_push"), F.col("copies"))),
            "first_push": (F.min, push_time),
            "last_push": (F.max, push_time),
        },
        bucket=slot(),
    )
    return (
        with_prior_pushes.filter(~F.col("is_push") & (F.col("pushes") > 0))
        .groupBy(
            *_TIMELINE_KEYS, "first_push", F.col("last_push").alias(EVENT_TIME_COL)
        )
        .agg(
            F.sum("copies").alias("units"),
            F.sum(F.col("copies") / F.col("pushes")).alias("per_push"),
        )
    )


def attribute_to_latest_push(
    events: DataFrame, lookback_micros: int = 24 * HOUR, app: AppProfile = BOARD
) -> DataFrame:
    """Count daily seller contacts by the campaign and ``reach`` of the latest preceding push."""
    # The minimum struct is the latest push, with ties broken by campaign (ascending, nulls last).
    push_sort_key = F.struct(
        (-F.col(EVENT_TIME_COL)).alias("recency"),
        *nulls_last_sort_fields("utm_campaign"),
        F.col(EVENT_TIME_COL),
    )
    contacts = over_preceding(
        extract_pushes_and_contacts(events, app),
        keys=[DEVICE_COL],
        order=[EVENT_TIME_COL, "is_push"],
        folds={"push": (F.min, F.when(F.col("is_push"), push_sort_key))},
    ).filter(~F.col("is_push"))

    push_time = F.col(f"push.{EVENT_TIME_COL}")
    in_lookback = F.col(EVENT_TIME_COL) - push_time <= lookback_micros
    attribution_scope = (
        F.when(in_lookback & (push_time >= F.col("session_start")), "same_session")
        .when(in_lookback, "earlier_session")
        .otherwise("none")
    )
    campaign = F.when(in_lookback, F.col("push.utm_campaign"))
    return (
        with_sessions(contacts, build_session_index(events, app.session_gap, app.zone))
        .groupBy(
            "local_date",
            attribution_scope.alias("reach"),
            campaign.alias("utm_campaign"),
        )
        .agg(
            F.sum("copies").alias("contacts"),
            F.count_distinct(DEVICE_COL).alias("devices"),
        )
    )


@job
def push_credit_models(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report first-touch, last-touch and linear credit per campaign with the mart's hit count."""
    return compute_credit_by_model(read_board_events(spark, input_dir, run_date))


@job
def push_lookback_attribution(
    spark: SparkSession,
    input_dir: str,
    run_date: date = RUN_DATE,
    lookback_hours: int = 24,
) -> DataFrame:
    """Attribute seller contacts to the device's latest push in the lookback, across sessions."""
    return attribute_to_latest_push(
        read_board_events(spark, input_dir, run_date), lookback_hours * HOUR
    )
