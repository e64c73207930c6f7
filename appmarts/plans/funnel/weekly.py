"""Weekly conversion funnel for devices in their first week, from welcome offer to purchase."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.functions.columns import ColumnOrName
from appmarts.functions.dates import FRIDAY, micros_to_date, week_start
from appmarts.functions.events import (
    DEVICE_COL,
    EVENT_TIME_COL,
    has_device,
    is_event,
    get_event_param,
)
from appmarts.jobs import job
from appmarts.operators.joins import join_salted
from appmarts.plans.orders.delivered import has_welcome_pack, is_delivered
from appmarts.settings import RUN_DATE, SHOP_ZONE
from appmarts.sources.inputs import read_input
from appmarts.sources.tables import publish

LOOKBACK_DAYS = 45

# Older app versions send the misspelled "add_to_card".
ADD_EVENTS = ("add_to_cart", "add_to_card")
OFFER_EVENTS = ("welcome_offer_show", "welcome_offer_claim_click")
FUNNEL_EVENTS = ("first_open", *OFFER_EVENTS, "screen_view", *ADD_EVENTS, "purchase")
SHOWCASE_SCREEN = "/categories"

# Placeholder order IDs in purchase events. One faulty release can heavily skew this join key.
MISSING_ORDER_IDS = ("undefined", "")

# Dashboard funnel steps. Offer steps are null rather than 0 in weeks without the offer.
OFFER_STEPS = (*OFFER_EVENTS, "first_purchase_wp", "first_purchase_wp_delivered")
STEPS = (
    *OFFER_STEPS,
    "showcase",
    "add_to_cart",
    "purchase_all",
    "purchase_all_delivered",
)

# Dashboard conversion rates, as (numerator step, denominator step).
RATES = {
    "wp_offer_to_click": ("welcome_offer_claim_click", "welcome_offer_show"),
    "wp_click_to_purchase": ("first_purchase_wp", "welcome_offer_claim_click"),
    "wp_offer_to_purchase": ("first_purchase_wp", "welcome_offer_show"),
    "main_to_add_cart": ("add_to_cart", "showcase"),
    "add_cart_to_purchase": ("purchase_all", "add_to_cart"),
    "main_to_purchase": ("purchase_all", "showcase"),
    "part_failed_delivered": ("purchase_all_delivered", "purchase_all"),
}


def funnel_week(micros: ColumnOrName, zone: str = SHOP_ZONE) -> Column:
    """Return the week start date for an event timestamp. Funnel weeks start on Friday."""
    return week_start(micros_to_date(micros, zone), FRIDAY)


def is_showcase_view() -> Column:
    """Return whether the event is a view of the shop's main catalogue screen."""
    return is_event("screen_view") & get_event_param("firebase_screen").eqNullSafe(
        SHOWCASE_SCREEN
    )


def read_funnel_events(
    spark: SparkSession, input_dir: str, run_date: date
) -> DataFrame:
    """Read funnel events from shards dated after ``run_date`` minus ``LOOKBACK_DAYS``."""
    is_recent = F.col("event_date") > run_date - timedelta(days=LOOKBACK_DAYS)
    return read_input(spark, input_dir, "shop_events").filter(
        is_recent & is_event(*FUNNEL_EVENTS)
    )


def read_funnel_inputs(
    spark: SparkSession, input_dir: str, run_date: date
) -> list[DataFrame]:
    """Return the funnel events for ``run_date`` and the order flags from ``flag_orders``."""
    events = read_funnel_events(spark, input_dir, run_date)
    return [events, flag_orders(read_input(spark, input_dir, "shop_orders"))]


def flag_orders(orders: DataFrame) -> DataFrame:
    """Flag whether each order contains the welcome pack and whether it was delivered."""
    return orders.select(
        F.col("_id").alias("order_id"),
        has_welcome_pack().alias("with_pack"),
        is_delivered().alias("delivered"),
    )


def join_purchases_to_orders(events: DataFrame, flags: DataFrame) -> DataFrame:
    """Join purchase events to order flags on ``order_id``. Unmatched purchases get null flags."""
    purchases = events.filter(is_event("purchase")).withColumn(
        "order_id", get_event_param("order_id")
    )
    return join_salted(
        purchases,
        flags,
        "order_id",
        MISSING_ORDER_IDS,
        F.xxhash64(DEVICE_COL, EVENT_TIME_COL),
    )


def label_steps(
    events: DataFrame, flags: DataFrame, zone: str = SHOP_ZONE
) -> DataFrame:
    """Return each device's first-week events with a boolean column for each of the ``STEPS``.

    Only purchase events are joined to the order ``flags``.
    """
    first_week_events = events.withColumn(
        "week", funnel_week(EVENT_TIME_COL, zone)
    ).filter(F.col("week") == funnel_week("user_first_touch_timestamp", zone))
    with_pack = F.col("with_pack").eqNullSafe(True)
    delivered = F.col("delivered").eqNullSafe(True)
    step_conditions = {name: is_event(name) for name in OFFER_EVENTS} | {
        "first_purchase_wp": with_pack,
        "first_purchase_wp_delivered": with_pack & delivered,
        "showcase": is_showcase_view(),
        "add_to_cart": is_event(*ADD_EVENTS),
        "purchase_all": F.col("delivered").isNotNull(),
        "purchase_all_delivered": delivered,
    }
    return (
        first_week_events.filter(~is_event("purchase"))
        .unionByName(
            join_purchases_to_orders(first_week_events, flags), allowMissingColumns=True
        )
        .withColumns(step_conditions)
        .select("week", DEVICE_COL, EVENT_TIME_COL, "event_name", *STEPS)
    )


def count_devices(labelled_events: DataFrame) -> DataFrame:
    """Count distinct devices per week at each funnel step.

    Pre-aggregating to one row per device gives exact counts and avoids the row expansion Spark
    uses for multiple distinct aggregates.
    """
    return (
        labelled_events.groupBy("week", DEVICE_COL)
        .agg(*[F.max(step).alias(step) for step in STEPS])
        .groupBy("week")
        .agg(*[F.count_if(F.col(step) & has_device()).alias(step) for step in STEPS])
    )


def with_rates(counts: DataFrame) -> DataFrame:
    """Set zero offer counts to null and add the ``RATES``, null where the denominator is zero."""
    nullable_counts = counts.withColumns(
        {step: F.nullifzero(step) for step in OFFER_STEPS}
    )
    return nullable_counts.withColumns(
        {name: F.try_divide(*steps) * 100 for name, steps in RATES.items()}
    )


def build_weekly_funnel(
    events: DataFrame, flags: DataFrame, zone: str = SHOP_ZONE
) -> DataFrame:
    """Compute weekly new-device counts per step and the conversion rates between steps."""
    return with_rates(count_devices(label_steps(events, flags, zone)))


@job
def funnel_weekly(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish the weekly welcome-offer and purchase funnel of new devices with conversion rates."""
    funnel = build_weekly_funnel(*read_funnel_inputs(spark, input_dir, run_date))
    return publish(funnel, output_dir, "funnel_weekly")


@job
def event_whitelist(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return flattened funnel events with their event week and first-touch week."""
    return read_funnel_events(spark, input_dir, run_date).select(
        funnel_week(EVENT_TIME_COL).alias("week"),
        funnel_week("user_first_touch_timestamp").alias("first_touch_week"),
        DEVICE_COL,
        EVENT_TIME_COL,
        "event_name",
        *[get_event_param(key).alias(key) for key in ("firebase_screen", "order_id")],
    )


@job
def order_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the welcome-pack and delivery flags for every order."""
    return flag_orders(read_input(spark, input_dir, "shop_orders"))


@job
def order_flags_enrich(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Enrich the funnel's purchase events with flags from the matching orders."""
    enriched_purchases = join_purchases_to_orders(
        *read_funnel_inputs(spark, input_dir, run_date)
    )
    return enriched_purchases.select(
        DEVICE_COL, EVENT_TIME_COL, "order_id", "with_pack", "delivered"
    )


@job
def funnel_event_labels(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return event-level funnel detail: every first-week event with its step flags."""
    return label_steps(*read_funnel_inputs(spark, input_dir, run_date))


@job
def funnel_counts(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count new devices per week at each funnel step, without converting zeros to null."""
    return count_devices(funnel_event_labels(spark, input_dir, run_date))


@job
def funnel_ratios(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the funnel's weekly conversion percentages without writing any output."""
    return with_rates(funnel_counts(spark, input_dir, run_date)).select("week", *RATES)
