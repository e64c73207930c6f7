"""Frequent sequential pattern mining over session events."""

from datetime import date

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.functions.dates import SECOND, floor_to
from appmarts.functions.events import DEVICE_COL, EVENT_TIME_COL, has_device
from appmarts.jobs import job
from appmarts.operators.itemsets import min_support_count
from appmarts.operators.sessions import (
    END_COL,
    SESSION_KEY_COLS,
    START_COL,
    assign_daily_sessions,
    span_bounds_aggs,
    slot,
)
from appmarts.plans.events.traffic import read_board_events
from appmarts.scratch import materialize
from appmarts.settings import BOARD, RUN_DATE, AppProfile

# Shorter sequences are not worth condensing.
CONDENSE_MIN_LENGTH = 24

# Maximum size, in event names, of a projected database that PrefixSpan mines in a single task.
NAMES_PER_TASK = 2_000_000


def condense_sequence(event_names: Column, max_length: int) -> Column:
    """Drop event names that add no new subsequence of up to ``max_length`` items.

    The result contains exactly the same patterns, alone or concatenated with other sequences, and
    its length bound depends on the number of distinct names, not the input length. For each name,
    ``novel`` tracks the length of the shortest new pattern that appending it would create
    (Fleischer and Kufleitner, "Testing Simon's congruence", 2018).
    """

    def update_state(state: Column, name: Column) -> Column:
        novel_length = state["novel"][name]
        updated_lengths = F.transform_values(
            state["novel"],
            lambda key, length: F.when(key == name, length + 1).otherwise(
                F.least(length, novel_length + 1)
            ),
        )
        next_state = F.struct(
            F.array_append(state["kept"], name).alias("kept"),
            updated_lengths.alias("novel"),
        )
        return F.when(novel_length > max_length, state).otherwise(next_state)

    initial_lengths = F.transform(
        F.array_distinct(event_names), lambda name: F.struct(name, F.lit(1))
    )
    initial_state = F.struct(
        F.slice(event_names, 1, 0).alias("kept"),
        F.map_from_entries(initial_lengths).alias("novel"),
    )
    condensed = F.aggregate(
        event_names, initial_state, update_state, lambda state: state["kept"]
    )
    return F.when(F.size(event_names) < CONDENSE_MIN_LENGTH, event_names).otherwise(
        condensed
    )


def build_session_sequences(
    events: DataFrame, max_length: int, app: AppProfile = BOARD
) -> DataFrame:
    """Build each session's condensed sequence of event ``names``, ordered by time and then name.

    Events are aggregated by second, time slot and then session, condensing at each level, so even
    a crawler's full day of events is never collected into one row.
    """

    def concat_names_by(order_col: str) -> Column:
        sorted_chunks = F.sort_array(F.collect_list(F.struct(order_col, "names")))
        return F.flatten(sorted_chunks["names"]).alias("names")

    condensed = condense_sequence(F.col("names"), max_length)
    per_second = (
        events.filter(has_device())
        .groupBy(DEVICE_COL, slot(), floor_to(EVENT_TIME_COL, SECOND).alias("second"))
        .agg(
            F.min(EVENT_TIME_COL).alias(START_COL),
            F.max(EVENT_TIME_COL).alias(END_COL),
            F.sort_array(F.collect_set(F.struct(EVENT_TIME_COL, "event_name")))[
                "event_name"
            ].alias("names"),
        )
        .withColumn("names", condensed)
    )
    per_slot = per_second.groupBy(DEVICE_COL, "slot").agg(
        *span_bounds_aggs(), concat_names_by("second")
    )
    per_slot = assign_daily_sessions(
        per_slot.withColumn("names", condensed), app.session_gap, app.zone
    )
    return (
        per_slot.groupBy(*SESSION_KEY_COLS)
        .agg(concat_names_by("slot"))
        .withColumn("names", condensed)
    )


def find_frequent_patterns(
    events: DataFrame,
    min_support: float = 0.05,
    max_length: int = 5,
    app: AppProfile = BOARD,
) -> DataFrame:
    """Find sequential patterns of two or more events in at least ``min_support`` of all sessions."""
    itemsets = F.transform("names", lambda name: F.array(name)).alias("sequence")
    sequences = materialize(
        build_session_sequences(events, max_length, app).select(itemsets)
    )
    session_count = max(sequences.count(), 1)
    # Subtract 0.5 so that floating-point error cannot shift the minimum count by one.
    threshold = (min_support_count(min_support, session_count) - 0.5) / session_count
    prefix_span = PrefixSpan(minSupport=threshold, maxPatternLength=max_length)
    prefix_span.setMaxLocalProjDBSize(NAMES_PER_TASK)
    return (
        prefix_span.findFrequentSequentialPatterns(sequences)
        .filter(F.size("sequence") >= 2)
        .select(
            F.array_join(F.flatten("sequence"), ">").alias("pattern"),
            F.size("sequence").alias("length"),
            F.col("freq").alias("sessions"),
            (F.col("freq") / session_count).alias("support"),
        )
    )


@job
def frequent_session_sequences(
    spark: SparkSession,
    input_dir: str,
    run_date: date = RUN_DATE,
    min_support: float = 0.05,
    max_length: int = 5,
) -> DataFrame:
    """Mine frequent event sequences from board app sessions to discover new funnels."""
    return find_frequent_patterns(
        read_board_events(spark, input_dir, run_date), min_support, max_length
    )
