"""Deduplicated ingestion and burst detection for the board app's event stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.functions.dates import micros_to_time
from appmarts.functions.events import DEVICE_COL, EVENT_TIME_COL, has_device, is_event
from appmarts.jobs import job
from appmarts.operators.joins import filter_by_keys
from appmarts.scratch import materialize
from appmarts.sources.schemas import EVENTS_SCHEMA
from appmarts.sources.tables import collect_distinct_days
from appmarts.streaming.base import StreamJob, has_batch


class DeduplicatedEvents(StreamJob):
    """Stores events deduplicated by a SHA-256 ``digest`` of all columns.

    Duplicates always fall in the same shard, so a batch reads only the digests of its own shards.
    """

    name = "distinct_events"
    inputs = ("app_events",)

    def __init__(self, spark: SparkSession, output_dir: str | None):
        super().__init__(spark, output_dir)
        self.events = self.table(
            "events", f"{EVENTS_SCHEMA}, digest binary", "event_date"
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return events

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if has_batch(self.events, batch_id):
            return
        digest = F.unhex(F.sha2(F.to_json(F.struct("*")), 256))
        incoming_events = materialize(batch.distinct().withColumn("digest", digest))
        existing_events = self.events.read(
            collect_distinct_days(incoming_events, "event_date")
        )
        existing_digests = filter_by_keys(
            existing_events.select("digest"), incoming_events.select("digest")
        )
        new_events = incoming_events.join(
            existing_digests, "digest", "left_anti"
        ).select(*incoming_events.columns)
        self.events.append(new_events, batch=batch_id)

    def result(self) -> DataFrame:
        return (
            self.events.read()
            .groupBy("event_date", "event_name")
            .agg(
                F.count("*").alias("events"),
                F.count_distinct(DEVICE_COL).alias("devices"),
            )
        )


class PhoneShowBursts(StreamJob):
    """Alerts on ``threshold`` or more phone number reveals by a device within a sliding window."""

    name = "phone_show_bursts"
    inputs = ("app_events",)
    window = ("10 minutes", "5 minutes")

    def __init__(
        self, spark: SparkSession, output_dir: str | None, threshold: int = 20
    ):
        super().__init__(spark, output_dir)
        self.threshold = threshold
        schema = f"""
            {DEVICE_COL} string, window_start timestamp_ntz, window_end timestamp_ntz, day date,
            phone_shows bigint
        """
        self.counts = self.table("counts_per_batch", schema, "day")
        self.alerts = self.table("alerts", schema, "day")

    def prepare(self, events: DataFrame) -> DataFrame:
        return (
            events.filter(is_event("phone_show") & has_device())
            .select(DEVICE_COL, F.window(micros_to_time(EVENT_TIME_COL), *self.window))
            .select(
                DEVICE_COL,
                "window.start",
                "window.end",
                F.col("window.start").cast("date"),
            )
            .toDF(DEVICE_COL, "window_start", "window_end", "day")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if has_batch(self.alerts, batch_id):
            return
        batch_counts = materialize(
            batch.groupBy(*batch.columns).agg(F.count("*").alias("phone_shows"))
        )
        if not has_batch(self.counts, batch_id):
            self.counts.append(batch_counts, batch=batch_id)
        affected_days = self.counts.last_changed_days()
        bursts = materialize(
            filter_by_keys(
                self.counts.read(affected_days),
                batch_counts.select(DEVICE_COL, "window_start"),
            )
            .groupBy(*batch.columns)
            .agg(F.sum("phone_shows").alias("phone_shows"))
            .filter(F.col("phone_shows") >= self.threshold)
        )
        self.alerts.upsert(
            bursts,
            bursts.select(DEVICE_COL, "window_start"),
            affected_days,
            batch=batch_id,
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("day")


@job
def stream_event_dedup(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Ingest the event stream into a deduplicated table and return event and device counts."""
    return DeduplicatedEvents(spark, output_dir).run(input_dir, landing_dir)


@job
def stream_phone_show_bursts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Alert on devices that reveal sellers' phone numbers in bursts, inflating contact metrics."""
    return PhoneShowBursts(spark, output_dir).run(input_dir, landing_dir)
