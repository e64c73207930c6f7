"""Propensity model for contacting a seller after opening a push notification."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from appmarts.functions.dates import micros_to_date
from appmarts.functions.events import DEVICE_COL, EVENT_TIME_COL, has_device, is_event
from appmarts.jobs import job
from appmarts.models.fitting import (
    fit_logistic_regression,
    publish_report,
    compute_mean_squared_errors,
)
from appmarts.operators.joins import join_null_safe
from appmarts.plans.events.traffic import read_board_events
from appmarts.plans.push.response import compute_push_outcomes
from appmarts.plans.push.signals import is_contact
from appmarts.scratch import materialize
from appmarts.settings import BOARD, RUN_DATE, AppProfile

FIRST_SCORED_DAY = date(2021, 12, 19)

# Pseudo-count of opens that smooths each campaign's contact rate toward the overall rate.
PRIOR_OPENS = 20


def build_device_history(events: DataFrame, time_zone: str) -> DataFrame:
    """Compute cumulative event counts over all previous days, per device and active day."""
    count_conditions = {
        "events": F.lit(True),
        "views": is_event("view_ad"),
        "contacts": is_contact(),
        "postings": is_event("new_advert_start"),
    }
    device_window = Window.partitionBy(DEVICE_COL).orderBy("local_date")
    return (
        events.filter(has_device())
        .groupBy(
            DEVICE_COL, micros_to_date(EVENT_TIME_COL, time_zone).alias("local_date")
        )
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
        .withColumns(
            {
                name: F.sum(name).over(device_window) - F.col(name)
                for name in count_conditions
            }
        )
    )


def build_campaign_history(opens: DataFrame, first_scored: date) -> DataFrame:
    """Compute the smoothed contact rate over previous days, per campaign and day.

    Only opens before ``first_scored`` count toward the rate.
    """
    is_training = F.col("local_date") < first_scored
    overall_rate = opens.filter(is_training).agg(
        F.zeroifnull(F.avg(F.col("contacted").cast("int")))
    )
    campaign_window = Window.partitionBy("utm_campaign").orderBy("local_date")

    def sum_previous_days(count_col: str) -> Column:
        return F.sum(count_col).over(campaign_window) - F.col(count_col)

    smoothed_rate = (F.col("won") + PRIOR_OPENS * overall_rate.scalar()) / (
        F.col("opens") + PRIOR_OPENS
    )
    return (
        opens.groupBy("utm_campaign", "local_date")
        .agg(
            F.count_if(is_training).alias("opens"),
            F.count_if(is_training & F.col("contacted")).alias("won"),
        )
        .withColumns(
            {"opens": sum_previous_days("opens"), "won": sum_previous_days("won")}
        )
        .select("utm_campaign", "local_date", smoothed_rate.alias("campaign_rate"))
    )


def predict_response(
    events: DataFrame, first_scored: date, app: AppProfile = BOARD
) -> DataFrame:
    """Return the contact probability and actual outcome of each push open from ``first_scored`` on.

    Sessions end at midnight, so the outcomes of all earlier opens are known by that day.
    """
    opens = materialize(
        compute_push_outcomes(events, app)
        .groupBy(DEVICE_COL, EVENT_TIME_COL, "local_date")
        .agg(
            F.min("utm_campaign").alias("utm_campaign"),
            F.max("delay").isNotNull().alias("contacted"),
        )
    )
    enriched_opens = materialize(
        join_null_safe(
            opens.join(
                build_device_history(events, app.zone), [DEVICE_COL, "local_date"]
            ),
            build_campaign_history(opens, first_scored),
            ["utm_campaign", "local_date"],
        )
    )
    # Pseudo-counts smooth each ratio toward a typical value for devices with little history.
    features = [
        F.log(F.col("campaign_rate") + 0.01),
        F.log((F.col("contacts") + 2) / (F.col("views") + 8)),
        F.log((F.col("views") + 3) / (F.col("events") + 10)),
        (F.col("postings") + 0.3) / (F.col("events") + 10),
    ]
    is_scored = F.col("local_date") >= first_scored
    probability = fit_logistic_regression(
        enriched_opens.filter(~is_scored), features, "contacted"
    )
    return enriched_opens.filter(is_scored).select(
        DEVICE_COL,
        F.col(EVENT_TIME_COL).alias("push_timestamp"),
        "contacted",
        probability.alias("contact_probability"),
    )


@job
def push_response_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    first_scored: date = FIRST_SCORED_DAY,
) -> DataFrame:
    """Predict at each push open whether the user will contact a seller in the same session."""
    predictions = predict_response(
        read_board_events(spark, input_dir, run_date), first_scored
    )
    errors = compute_mean_squared_errors(
        predictions, "contacted", {"model": F.col("contact_probability")}
    )
    publish_report(
        spark, {"mean_squared_error": errors}, output_dir, "push_response_scores"
    )
    return predictions
