"""Streaming reconciliation of placed orders against the app's purchase events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.functions.dates import MINUTE, micros_to_date, time_to_micros
from appmarts.functions.events import EVENT_TIME_COL, is_event, get_event_param
from appmarts.jobs import job
from appmarts.operators.joins import filter_by_keys
from appmarts.operators.sessions import slot
from appmarts.operators.windows import over_following
from appmarts.scratch import materialize
from appmarts.streaming.base import StreamJob, has_batch

MATCH_TOLERANCE = 30 * MINUTE


def match_orders(orders_and_events: DataFrame) -> DataFrame:
    """Match each placed order to its first purchase event within ``MATCH_TOLERANCE``, if any.

    Order rows have a non-null ``created_at`` and are timestamped at the start of their tolerance
    window, so the candidate match is the next event with the same order ID.
    """
    is_order = F.col("created_at").isNotNull()
    orders = over_following(
        orders_and_events.withColumn("is_event", ~is_order),
        keys=["order_id", "day"],
        order=[EVENT_TIME_COL, "is_event"],
        folds={"next_event": (F.min, F.when(~is_order, F.col(EVENT_TIME_COL)))},
        bucket=slot(),
    ).filter(is_order)
    match_time = F.when(
        F.col("next_event") <= F.col(EVENT_TIME_COL) + 2 * MATCH_TOLERANCE,
        F.col("next_event"),
    )
    return orders.select(
        "order_id",
        "created_at",
        match_time.isNotNull().alias("tracked"),
        match_time.alias("first_event_timestamp"),
        "day",
    )


class OrderTracking(StreamJob):
    """Maintains a table of placed orders, flagging whether the app reported each one.

    Orders are partitioned by UTC creation date. Events are written to every date partition in
    which they could match an order, so each partition can be matched independently.
    """

    name = "order_tracking"
    inputs = ("order_changes", "shop_events")

    def __init__(self, spark: SparkSession, output_dir: str | None):
        super().__init__(spark, output_dir)
        order_schema = "order_id string, created_at timestamp_ntz"
        self.sightings = self.table(
            "sightings", f"{order_schema}, {EVENT_TIME_COL} bigint, day date", "day"
        )
        self.orders = self.table(
            "orders",
            f"{order_schema}, tracked boolean, first_event_timestamp bigint, day date",
            "day",
        )

    def prepare(self, changes: DataFrame, events: DataFrame) -> DataFrame:
        orders = changes.filter(F.col("state") == "created").select(
            F.col("_id").alias("order_id"),
            "created_at",
            (time_to_micros("created_at") - MATCH_TOLERANCE).alias(EVENT_TIME_COL),
            F.col("created_at").cast("date").alias("day"),
        )
        days = [
            micros_to_date(F.col(EVENT_TIME_COL) + offset, "UTC")
            for offset in (-MATCH_TOLERANCE, MATCH_TOLERANCE)
        ]
        purchases = events.filter(is_event("purchase")).select(
            get_event_param("order_id").alias("order_id"),
            EVENT_TIME_COL,
            F.explode(F.array_distinct(F.array(*days))).alias("day"),
        )
        orders_and_events = orders.unionByName(purchases, allowMissingColumns=True)
        return orders_and_events.dropna(subset=["order_id", EVENT_TIME_COL])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if has_batch(self.orders, batch_id):
            return
        new_records = materialize(batch.distinct())
        if not has_batch(self.sightings, batch_id):
            self.sightings.append(new_records, batch=batch_id)
        days = self.sightings.last_changed_days()
        affected = filter_by_keys(
            self.sightings.read(days), new_records.select("order_id", "day")
        )
        updates = materialize(match_orders(affected.distinct()))
        self.orders.upsert(
            updates, updates.select("order_id", "created_at"), days, batch=batch_id
        )

    def result(self) -> DataFrame:
        return self.orders.read().drop("day")


@job
def stream_purchase_order_match(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Match new orders with the app's purchase events as both arrive, to detect broken tracking."""
    return OrderTracking(spark, output_dir).run(input_dir, landing_dir)
