"""Incremental lift of push notifications, measured against a randomized holdout group."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.functions.dates import HOUR, time_to_micros
from appmarts.functions.events import DEVICE_COL, EVENT_TIME_COL, has_device
from appmarts.jobs import job
from appmarts.operators.windows import over_following
from appmarts.plans.events.traffic import read_board_events
from appmarts.plans.push.signals import is_contact
from appmarts.settings import RUN_DATE
from appmarts.sources.inputs import read_input

RESPONSE_HOURS = 24


def build_push_outcomes(
    sends: DataFrame, events: DataFrame, hours: int = RESPONSE_HOURS
) -> DataFrame:
    """Label each distinct push with whether its device ``contacted`` a seller within ``hours``."""
    scheduled_pushes = (
        sends.select(
            "send_id", DEVICE_COL, "utm_campaign", "held_out", time_to_micros("sent_at")
        )
        .toDF("send_id", DEVICE_COL, "utm_campaign", "held_out", EVENT_TIME_COL)
        .dropna(subset=[DEVICE_COL, EVENT_TIME_COL, "held_out"])
    )
    contacts = events.filter(has_device() & is_contact()).select(
        DEVICE_COL, EVENT_TIME_COL
    )
    is_send = F.col("send_id").isNotNull()
    with_next_contact = over_following(
        scheduled_pushes.unionByName(contacts, allowMissingColumns=True).distinct(),
        keys=[DEVICE_COL],
        order=[EVENT_TIME_COL, "send_id"],
        folds={"next_contact": (F.min, F.when(~is_send, F.col(EVENT_TIME_COL)))},
    )
    in_response_window = F.col("next_contact") <= F.col(EVENT_TIME_COL) + hours * HOUR
    return with_next_contact.filter(is_send).withColumn(
        "contacted", in_response_window.eqNullSafe(True)
    )


def estimate_holdout_lift(outcomes: DataFrame) -> DataFrame:
    """Estimate the difference in contact rate between sent and held-out pushes per campaign.

    ``lift`` is null unless the campaign has pushes in both groups. The standard error assumes that
    pushes are independent.
    """

    def contact_rate(group: str) -> Column:
        return F.try_divide(f"{group}_contacted", group)

    def rate_variance(group: str) -> Column:
        return F.try_divide(contact_rate(group) * (1 - contact_rate(group)), group)

    count_aggs = []
    for group, is_member in {
        "sent": ~F.col("held_out"),
        "withheld": F.col("held_out"),
    }.items():
        contacted_count = F.count_if(is_member & F.col("contacted"))
        count_aggs += [
            F.count_if(is_member).alias(group),
            contacted_count.alias(f"{group}_contacted"),
        ]
    lift = contact_rate("sent") - contact_rate("withheld")
    estimates = {
        "lift": lift,
        "standard_error": F.sqrt(rate_variance("sent") + rate_variance("withheld")),
        "caused_contacts": lift * F.col("sent"),
    }
    return outcomes.groupBy("utm_campaign").agg(*count_aggs).withColumns(estimates)


@job
def push_holdout_lift(
    spark: SparkSession,
    input_dir: str,
    run_date: date = RUN_DATE,
    hours: int = RESPONSE_HOURS,
) -> DataFrame:
    """Estimate incremental seller contacts per campaign against a randomized holdout group."""
    sends = read_input(spark, input_dir, "push_sends")
    return estimate_holdout_lift(
        build_push_outcomes(sends, read_board_events(spark, input_dir, run_date), hours)
    )
