"""Incremental sessionization of event streams, and abandoned cart detection built on it."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from appmarts.functions.dates import HOUR, micros_to_date
from appmarts.functions.events import DEVICE_COL, EVENT_TIME_COL, is_event
from appmarts.jobs import job
from appmarts.operators.joins import broadcast_if_small, filter_by_keys
from appmarts.operators.sessions import (
    END_COL,
    START_COL,
    number_sessions,
    span_bounds_aggs,
    aggregate_time_slots,
)
from appmarts.operators.windows import AggregateSpecs
from appmarts.plans.funnel.weekly import ADD_EVENTS
from appmarts.scratch import materialize
from appmarts.settings import BOARD, SHOP_ZONE
from appmarts.sources.tables import Table, collect_distinct_days
from appmarts.streaming.base import StreamJob, has_batch

_SPAN_SCHEMA = f"{DEVICE_COL} string, {START_COL} bigint, {END_COL} bigint"


def merge_sessions(
    table: Table,
    events: DataFrame,
    gap: int,
    zone: str,
    measures: AggregateSpecs,
    **metadata,
) -> None:
    """Merge new events into a sessions table partitioned by local ``end_date``.

    Sessions can only extend or merge, so their spans and ``measures`` are the only state needed
    from past events. The ``spans`` metadata entry records each partition's time range, so only
    partitions within ``gap`` of the new events are read and rewritten.
    """
    slot_aggs = [
        agg_func(value).alias(name) for name, (agg_func, value) in measures.items()
    ]
    slots = materialize(
        aggregate_time_slots(events, *slot_aggs).withColumn("is_new", F.lit(True))
    )
    new_spans = _collect_spans_by_day(
        slots.withColumn("end_date", micros_to_date(END_COL, zone))
    )
    stored_spans = table.notes.get("spans") or _collect_spans_by_day(table.read())
    days = set(new_spans) | {
        day
        for day, (start, end) in stored_spans.items()
        if any(
            start - gap < new_end and new_start < end + gap
            for new_start, new_end in new_spans.values()
        )
    }
    stored = filter_by_keys(table.read(days), slots.select(DEVICE_COL))

    spans = slots.unionByName(
        stored.withColumn("is_new", F.lit(False)), allowMissingColumns=True
    )
    affected = materialize(
        number_sessions(spans, gap)
        .withColumn(
            "is_touched",
            F.max("is_new").over(Window.partitionBy(DEVICE_COL, "session_no")),
        )
        .filter("is_touched")
    )
    merged = (
        affected.groupBy(DEVICE_COL, "session_no")
        .agg(
            *span_bounds_aggs(),
            *[agg_func(name).alias(name) for name, (agg_func, _) in measures.items()],
        )
        .drop("session_no")
        .withColumn("end_date", micros_to_date(END_COL, zone))
    )
    superseded_keys = broadcast_if_small(
        affected.filter(~F.col("is_new")).select(DEVICE_COL, START_COL)
    )
    unchanged = table.read(days).join(
        superseded_keys, [DEVICE_COL, START_COL], "left_anti"
    )
    sessions = materialize(unchanged.unionByName(merged))
    unchanged_spans = {
        day: span for day, span in stored_spans.items() if day not in days
    }
    table.replace_days(
        sessions,
        days,
        spans=unchanged_spans | _collect_spans_by_day(sessions),
        **metadata,
    )


def _collect_spans_by_day(spans: DataFrame) -> dict[str, tuple[int, int]]:
    daily_bounds = spans.groupBy(F.col("end_date").cast("string")).agg(
        *span_bounds_aggs()
    )
    return {day: (start, end) for day, start, end in daily_bounds.collect()}


class Sessions(StreamJob):
    """Maintains one row per session of the board app, including open sessions."""

    name = "sessions"
    inputs = ("app_events",)

    def __init__(self, spark: SparkSession, output_dir: str | None):
        super().__init__(spark, output_dir)
        schema = f"{_SPAN_SCHEMA}, events bigint, ad_views bigint, end_date date"
        self.sessions = self.table("sessions", schema, "end_date")

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.select(DEVICE_COL, EVENT_TIME_COL, "event_name")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if has_batch(self.sessions, batch_id):
            return
        measures = {
            "events": (F.sum, F.lit(1)),
            "ad_views": (F.sum, is_event("view_ad").cast("int")),
        }
        merge_sessions(
            self.sessions,
            batch,
            BOARD.session_gap,
            BOARD.zone,
            measures,
            batch=batch_id,
        )

    def result(self) -> DataFrame:
        return self.sessions.read().drop("end_date")


class AbandonedCarts(StreamJob):
    """Tracks add-to-cart events with no further add or purchase within ``timeout`` microseconds.

    Adds and purchases at most ``timeout`` apart form an episode (a cart session). Only an episode's
    last timestamp can count as abandoned, and it does unless a purchase has that timestamp. An
    episode is evaluated once the stream's maximum event time (``clock``) is ``timeout`` past its end.
    """

    name = "abandoned_carts"
    inputs = ("shop_events",)

    def __init__(
        self, spark: SparkSession, output_dir: str | None, timeout: int = HOUR
    ):
        super().__init__(spark, output_dir)
        self.patience = timeout
        self.episodes = self.table(
            "episodes",
            f"{_SPAN_SCHEMA}, last_purchase bigint, end_date date",
            "end_date",
        )
        self.carts = self.table(
            "carts",
            f"{DEVICE_COL} string, add_timestamp bigint, local_date date",
            "local_date",
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.select(DEVICE_COL, EVENT_TIME_COL, "event_name")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if not has_batch(self.episodes, batch_id):
            self._extend_episodes(batch, batch_id)
        if not has_batch(self.carts, batch_id):
            self._judge_episodes(batch_id)

    def result(self) -> DataFrame:
        return self.carts.read()

    def _extend_episodes(self, batch: DataFrame, batch_id: int) -> None:
        max_event_time = batch.agg(F.max(EVENT_TIME_COL)).first()[0]
        merge_sessions(
            self.episodes,
            batch.filter(is_event("purchase", *ADD_EVENTS)),
            gap=self.patience + 1,
            zone=SHOP_ZONE,
            measures={
                "last_purchase": (
                    F.max,
                    F.when(is_event("purchase"), F.col(EVENT_TIME_COL)),
                )
            },
            batch=batch_id,
            clock=max(self.episodes.notes.get("clock", 0), max_event_time or 0),
        )

    def _judge_episodes(self, batch_id: int) -> None:
        """Rebuild the date partitions whose episodes changed or were still pending."""
        days = self.episodes.last_changed_days().union(
            self.carts.notes.get("waiting", [])
        )
        cutoff = self.episodes.notes["clock"] - self.patience
        abandoned = (
            self.episodes.read(days)
            .filter(
                (F.col(END_COL) <= cutoff)
                & ~F.col("last_purchase").eqNullSafe(F.col(END_COL))
            )
            .select(DEVICE_COL, END_COL, "end_date")
            .toDF(*self.carts.schema.names)
        )
        pending_days = collect_distinct_days(
            self.episodes.read(days).filter(F.col(END_COL) > cutoff), "end_date"
        )
        self.carts.replace_days(
            abandoned, days, batch=batch_id, waiting=sorted(pending_days)
        )


@job
def stream_sessions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Maintain each device's sessions, extending and merging them when late events fill a gap."""
    return Sessions(spark, output_dir).run(input_dir, landing_dir)


@job
def stream_abandoned_carts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Find carts inactive for an hour without a purchase, to build an audience for reminders."""
    return AbandonedCarts(spark, output_dir).run(input_dir, landing_dir)
