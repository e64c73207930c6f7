"""Sessionization that avoids sorting all events of a device in one task.

Events are bucketed into time slots no longer than the inactivity gap, so events with the same
device and slot always share a session. A regular aggregation first reduces events to slots, and
only the slots are sorted: at most 288 per day, regardless of event volume. Time zone offsets are
multiples of the slot width, so a slot never spans two local dates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from appmarts.functions.dates import MINUTE, floor_to, micros_to_date
from appmarts.functions.events import DEVICE_COL, EVENT_TIME_COL, has_device

SLOT_WIDTH = 5 * MINUTE

START_COL = "start_timestamp"
END_COL = "end_timestamp"

# A session that crosses midnight keeps its number but counts as two sessions.
SESSION_KEY_COLS = (DEVICE_COL, "session_no", "local_date")


def slot() -> Column:
    """Return the start of the time slot that contains the event."""
    return floor_to(EVENT_TIME_COL, SLOT_WIDTH).alias("slot")


def aggregate_time_slots(events: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Compute the first and last event time and ``agg_exprs`` for each device and slot."""
    return (
        events.filter(has_device())
        .groupBy(DEVICE_COL, slot())
        .agg(
            F.min(EVENT_TIME_COL).alias(START_COL),
            F.max(EVENT_TIME_COL).alias(END_COL),
            *agg_exprs,
        )
    )


def span_bounds_aggs() -> list[Column]:
    """Return aggregate expressions for the earliest start and latest end of a group of spans."""
    return [F.min(START_COL).alias(START_COL), F.max(END_COL).alias(END_COL)]


def number_sessions(spans: DataFrame, gap: int, *partition_cols: str) -> DataFrame:
    """Add ``session_no`` to activity spans, incrementing it after inactivity of ``gap`` or more.

    Numbering starts at 1 for each combination of device and ``partition_cols``. Spans may overlap,
    for example when new slots are merged with stored sessions.
    """
    if gap < SLOT_WIDTH:
        raise ValueError(f"the session gap must be at least {SLOT_WIDTH} microseconds")
    window = Window.partitionBy(DEVICE_COL, *partition_cols).orderBy(START_COL)
    idle_time = F.col(START_COL) - F.max(END_COL).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(idle_time >= gap, F.lit(True)).cast("long")
    flagged = spans.withColumn("session_no", is_new_session)
    return flagged.withColumn("session_no", F.sum("session_no").over(window))


def assign_sessions(slots: DataFrame, gap: int, time_zone: str) -> DataFrame:
    """Add the ``SESSION_KEY_COLS`` columns to the output of ``aggregate_time_slots``."""
    return number_sessions(slots, gap).withColumn(
        "local_date", micros_to_date("slot", time_zone)
    )


def assign_daily_sessions(slots: DataFrame, gap: int, time_zone: str) -> DataFrame:
    """Like ``assign_sessions``, but restart numbering daily to distribute a device across tasks."""
    dated_slots = slots.withColumn("local_date", micros_to_date("slot", time_zone))
    return number_sessions(dated_slots, gap, "local_date")


def build_session_index(events: DataFrame, gap: int, time_zone: str) -> DataFrame:
    """Map each device and slot to its session and that session's first and last event times."""
    session_window = Window.partitionBy(*SESSION_KEY_COLS)
    return assign_sessions(aggregate_time_slots(events), gap, time_zone).select(
        *SESSION_KEY_COLS,
        "slot",
        F.min(START_COL).over(session_window).alias("session_start"),
        F.max(END_COL).over(session_window).alias("session_end"),
    )


def with_sessions(df: DataFrame, session_index: DataFrame) -> DataFrame:
    """Left-join rows with a device and an event time to the output of ``build_session_index``."""
    return df.withColumn("slot", slot()).join(
        session_index, [DEVICE_COL, "slot"], "left"
    )


def session_id() -> Column:
    """Concatenate ``SESSION_KEY_COLS`` into a readable ID, which is null if any of them is null."""
    separator = F.lit("-")
    local_date = F.col("local_date").cast("string")
    session_no = F.col("session_no").cast("string")
    return F.concat(
        local_date, separator, F.col(DEVICE_COL), separator, session_no
    ).alias("session_id")
