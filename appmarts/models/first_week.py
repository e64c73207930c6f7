"""Predict whether a new device will purchase in its first week from its first hour of activity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.functions.dates import HOUR, micros_to_date
from appmarts.functions.events import DEVICE_COL, EVENT_TIME_COL, has_device, is_event
from appmarts.jobs import job
from appmarts.models.fitting import (
    fit_logistic_regression,
    publish_report,
    compute_mean_squared_errors,
)
from appmarts.operators.joins import join_null_safe
from appmarts.plans.funnel.journeys import FIRST_WEEK
from appmarts.plans.funnel.weekly import ADD_EVENTS, is_showcase_view
from appmarts.scratch import materialize
from appmarts.settings import SHOP_ZONE
from appmarts.sources.inputs import read_input

# From the launch of the welcome offer to the last start date with a full week of data.
FIRST_START = date(2021, 12, 3)
LAST_START = date(2022, 1, 2)

FIRST_HOUR_FEATURES = ("browsed", "added", "checked_out", "bought")


def build_first_week_features(events: DataFrame) -> DataFrame:
    """Build each device's ``start`` time, first-hour features and rest-of-week purchase label."""
    first_opens = (
        events.filter(has_device() & is_event("first_open"))
        .groupBy(DEVICE_COL)
        .agg(F.min(EVENT_TIME_COL).alias("start"))
    )
    elapsed = F.col(EVENT_TIME_COL) - F.col("start")
    indicators = [
        is_showcase_view(),
        is_event(*ADD_EVENTS),
        is_event("begin_checkout"),
        is_event("purchase"),
    ]
    flagged_events = events.withColumns(
        dict(zip(FIRST_HOUR_FEATURES, indicators, strict=True))
    )
    relevant_events = flagged_events.filter(
        has_device() & F.greatest(is_event("first_open"), *FIRST_HOUR_FEATURES)
    )
    return (
        join_null_safe(
            relevant_events.select(
                DEVICE_COL, EVENT_TIME_COL, *FIRST_HOUR_FEATURES
            ).distinct(),
            first_opens,
            [DEVICE_COL],
        )
        .filter(elapsed.between(0, FIRST_WEEK))
        .groupBy(DEVICE_COL, "start")
        .agg(
            *[
                F.max(F.col(name) & (elapsed <= HOUR)).alias(name)
                for name in FIRST_HOUR_FEATURES
            ],
            F.max(F.col("bought") & (elapsed > HOUR)).alias("purchased"),
        )
    )


def predict_first_week(
    events: DataFrame, first_start: date, last_start: date, timezone: str = SHOP_ZONE
) -> DataFrame:
    """Return the purchase probability and actual outcome for devices starting in a date range.

    The model is trained on devices whose first week ended before ``first_start``.
    """
    devices = materialize(build_first_week_features(events))
    training_df = devices.filter(
        micros_to_date(F.col("start") + FIRST_WEEK, timezone) < first_start
    )
    probability = fit_logistic_regression(
        training_df, list(map(F.col, FIRST_HOUR_FEATURES)), "purchased"
    )
    return devices.select(
        DEVICE_COL,
        micros_to_date("start", timezone).alias("start_date"),
        "purchased",
        probability.alias("purchase_probability"),
    ).filter(F.col("start_date").between(first_start, last_start))


@job
def first_week_purchase_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_start: date = FIRST_START,
    last_start: date = LAST_START,
) -> DataFrame:
    """Predict from a new device's first hour whether it will buy later in its first week."""
    events = read_input(spark, input_dir, "shop_events")
    scored = predict_first_week(events, first_start, last_start)
    errors = compute_mean_squared_errors(
        scored, "purchased", {"model": F.col("purchase_probability")}
    )
    publish_report(
        spark, {"mean_squared_error": errors}, output_dir, "first_week_purchase_scores"
    )
    return scored
