"""Device journey analysis: ordered funnel, screen transitions and weekly retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from appmarts.functions.dates import HOUR, SECOND, weeks_between
from appmarts.functions.events import (
    DEVICE_COL,
    EVENT_TIME_COL,
    has_device,
    is_event,
    get_event_param,
)
from appmarts.jobs import job
from appmarts.operators.joins import join_null_safe
from appmarts.operators.quantiles import compute_medians
from appmarts.operators.sessions import slot
from appmarts.operators.windows import over_following
from appmarts.plans.funnel.weekly import ADD_EVENTS, funnel_week, is_showcase_view
from appmarts.scratch import materialize, materialize_to_table
from appmarts.settings import SESSION_GAP
from appmarts.sources.inputs import read_input

FIRST_WEEK = 168 * HOUR


def compute_step_times(
    events: DataFrame, conversion_window: int = FIRST_WEEK
) -> DataFrame:
    """Compute each device's ordered funnel step ``times``, null from the first missed step onward.

    Each step time is a per-device minimum, which allows map-side partial aggregation.
    """
    step_conditions = [
        is_event("first_open"),
        is_showcase_view(),
        is_event(*ADD_EVENTS),
        is_event("purchase"),
    ]
    step = F.coalesce(
        *[
            F.when(condition, step_no)
            for step_no, condition in enumerate(step_conditions, start=1)
        ]
    )
    step_events = materialize_to_table(
        events.select(DEVICE_COL, step.alias("step"), EVENT_TIME_COL).dropna()
    )
    first_opens = step_events.filter(F.col("step") == 1).groupBy(DEVICE_COL)
    step_times = first_opens.agg(F.array(F.min(EVENT_TIME_COL)).alias("times"))
    since_start = F.col(EVENT_TIME_COL) - F.get("times", 0)
    is_eligible = (F.col(EVENT_TIME_COL) > F.element_at("times", -1)) & (
        since_start <= conversion_window
    )
    for step_no in range(2, len(step_conditions) + 1):
        earliest_time = F.min(F.when(is_eligible, F.col(EVENT_TIME_COL))).alias(
            "earliest"
        )
        candidates = join_null_safe(
            step_events.filter(F.col("step") == step_no), step_times, [DEVICE_COL]
        )
        step_times = step_times.join(
            candidates.groupBy(DEVICE_COL).agg(earliest_time), DEVICE_COL, "left"
        ).select(DEVICE_COL, F.array_append("times", F.col("earliest")).alias("times"))
    return step_times


def build_ordered_funnel(
    events: DataFrame, conversion_window: int = FIRST_WEEK
) -> DataFrame:
    """Compute devices, conversion and median time from the prior step, per first-open week and step."""
    since_previous = F.col("time") - F.get("times", F.col("position") - 1)
    device_steps = materialize(
        compute_step_times(events, conversion_window)
        .select("times", F.posexplode("times").alias("position", "time"))
        .select(
            funnel_week(F.get("times", 0)).alias("week"),
            (F.col("position") + 1).alias("step"),
            "time",
            (since_previous / SECOND).alias("seconds"),
        )
    )
    group_keys = ["week", "step"]
    previous_step_devices = F.lag("devices").over(
        Window.partitionBy("week").orderBy("step")
    )
    return (
        device_steps.groupBy(*group_keys)
        .agg(F.count("time").alias("devices"))
        .withColumn("conversion", F.try_divide("devices", previous_step_devices))
        .join(
            compute_medians(device_steps, group_keys, "seconds", "median_seconds"),
            group_keys,
            "left",
        )
    )


def compute_screen_transitions(
    events: DataFrame, session_gap: int = SESSION_GAP
) -> DataFrame:
    """Count screen transitions; ``to_screen`` is null (an exit) if no view follows within ``session_gap``."""
    views = (
        events.filter(is_event("screen_view"))
        .select(
            DEVICE_COL,
            EVENT_TIME_COL,
            get_event_param("firebase_screen").alias("screen"),
        )
        .dropna()
        .distinct()
    )
    transitions = over_following(
        views,
        keys=[DEVICE_COL],
        order=[EVENT_TIME_COL, "screen"],
        folds={"next": (F.min, F.struct(EVENT_TIME_COL, "screen"))},
        bucket=slot(),
    )
    to_screen = F.when(
        F.col("next")[EVENT_TIME_COL] - F.col(EVENT_TIME_COL) < session_gap,
        F.col("next.screen"),
    )
    outgoing_total = F.sum("moves").over(Window.partitionBy("from_screen"))
    return (
        transitions.groupBy(
            F.col("screen").alias("from_screen"), to_screen.alias("to_screen")
        )
        .agg(F.count("*").alias("moves"), F.count_distinct(DEVICE_COL).alias("devices"))
        .withColumn("share", F.col("moves") / outgoing_total)
    )


def compute_weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly active devices, purchasers and retention for each first-touch week cohort."""
    device_window = Window.partitionBy(DEVICE_COL)
    device_weeks = (
        events.filter(has_device())
        .groupBy(DEVICE_COL, funnel_week(EVENT_TIME_COL).alias("week"))
        .agg(
            F.min("user_first_touch_timestamp").alias("first_touch"),
            F.max(is_event("purchase")).alias("purchased"),
        )
        .withColumn("first_touch", F.min("first_touch").over(device_window))
        .withColumn("is_first_seen", F.col("week") == F.min("week").over(device_window))
        .dropna(subset="first_touch")
        .withColumn("cohort_week", funnel_week("first_touch"))
    )
    # Compute cohort size before dropping pre-cohort weeks, as they may hold a device's only events.
    cohort_devices = F.sum("first_seen").over(Window.partitionBy("cohort_week"))
    return (
        device_weeks.groupBy(
            "cohort_week", weeks_between("cohort_week", "week").alias("week_no")
        )
        .agg(
            F.count_if("is_first_seen").alias("first_seen"),
            F.count("*").alias("active"),
            F.count_if("purchased").alias("purchasers"),
        )
        .withColumn("cohort_devices", cohort_devices)
        .filter(F.col("week_no") >= 0)
        .select("cohort_week", "week_no", "cohort_devices", "active", "purchasers")
        .withColumn("retention", F.col("active") / F.col("cohort_devices"))
    )


@job
def funnel_ordered_steps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the ordered first-week funnel: first open, showcase view, add to cart, purchase."""
    return build_ordered_funnel(read_input(spark, input_dir, "shop_events"))


@job
def screen_transitions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count screen transitions and exits in the shop app to identify funnel drop-off points."""
    return compute_screen_transitions(read_input(spark, input_dir, "shop_events"))


@job
def retention_cohorts_weekly(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report weekly retention and purchaser counts for each funnel cohort."""
    return compute_weekly_retention(read_input(spark, input_dir, "shop_events"))
