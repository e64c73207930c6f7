"""Ingest daily JSON event exports, with one ``events_YYYYMMDD`` directory per shard."""

import logging
import re
from collections.abc import Iterable
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.functions.events import DEVICE_COL, EVENT_TIME_COL
from appmarts.functions.json_text import parse_json_strict
from appmarts.jobs import job
from appmarts.scratch import resolve_output_dir
from appmarts.sources.files import delete_if_owned, list_names, new_folder_path
from appmarts.sources.schemas import EVENT_LINE_SCHEMA, EVENTS_SCHEMA
from appmarts.sources.tables import Table

logger = logging.getLogger(__name__)

QUARANTINE_SCHEMA = "event_date date, line string, reason string"

# Number of shards parsed, staged and committed per batch.
SHARDS_PER_COMMIT = 32

_SHARD_FOLDER = re.compile(r"events_(\d{8})")


def list_shards(spark: SparkSession, export_dir: str) -> list[date]:
    """List the dates with a daily export, skipping other directories such as intraday exports."""
    matches = map(_SHARD_FOLDER.fullmatch, list_names(spark, export_dir))
    return [date.fromisoformat(match[1]) for match in matches if match]


def parse_shards(
    spark: SparkSession, export_dir: str, days: Iterable[date]
) -> DataFrame:
    """Return each ``line`` with its ``event_date``, parsed ``event`` and any reject ``reason``."""
    shard_dirs = [f"{export_dir}/events_{day:%Y%m%d}" for day in days]
    shard_date = F.regexp_extract(
        "_metadata.file_path", rf"/{_SHARD_FOLDER.pattern}/[^/]*$", 1
    )
    reason = F.when(F.col("event").isNull(), "malformed").when(
        F.col("event")[EVENT_TIME_COL].isNull() | F.col("event.event_name").isNull(),
        "no_time_or_name",
    )
    return (
        spark.read.text(shard_dirs)
        .select(
            F.to_date(shard_date, "yyyyMMdd").alias("event_date"),
            F.col("value").alias("line"),
        )
        .withColumn("event", parse_json_strict("line", f"struct<{EVENT_LINE_SCHEMA}>"))
        .withColumn("reason", reason)
    )


def load_shards(
    events: Table, quarantine: Table, export_dir: str, days: list[date]
) -> None:
    """Load the shards for ``days``, overwriting only those date partitions in both tables."""
    spark = events.spark
    parsed_df = parse_shards(spark, export_dir, days)
    is_rejected = F.col("reason").isNotNull()
    # Keep the raw text only for rejected lines.
    parsed_df = parsed_df.withColumn("line", F.when(is_rejected, F.col("line")))
    # Stage to Parquet so both writes share one parse; caching does not compress nested columns.
    staging_dir = new_folder_path(events.path, "_parsed-")
    try:
        parsed_df.write.parquet(staging_dir, compression="zstd")
        staged_df = spark.read.schema(parsed_df.schema).parquet(staging_dir)
        quarantine.replace_days(staged_df.filter(is_rejected).drop("event"), days)
        valid_df = staged_df.filter(~is_rejected).select("event_date", "event.*")
        events.replace_days(valid_df, days, rebalance=False)
    finally:
        delete_if_owned(spark, staging_dir)


def summarize_load(events: Table, quarantine: Table, days: list[date]) -> DataFrame:
    """Count loaded and rejected rows per shard, plus the distinct devices and parameters loaded."""
    loaded_counts = (
        events.read(days)
        .groupBy("event_date")
        .agg(
            F.count("*").alias("loaded"),
            F.count_distinct(DEVICE_COL).alias("devices"),
            F.sum(F.array_size("event_params.key")).alias("param_entries"),
        )
    )
    rejected_counts = (
        quarantine.read(days).groupBy("event_date").agg(F.count("*").alias("rejected"))
    )
    return (
        events.spark.tvf.explode(F.lit(days).cast("array<date>"))
        .toDF("event_date")
        .join(loaded_counts, "event_date", "left")
        .join(rejected_counts, "event_date", "left")
        .select("event_date", "loaded", "rejected", "devices", "param_entries")
        .fillna(0)
    )


@job
def ingest_event_shards(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    shard: date | None = None,
    table: str = "app_events",
    shards_per_commit: int = SHARDS_PER_COMMIT,
) -> DataFrame:
    """Load one or all daily JSON exports into a date-partitioned table, quarantining invalid lines.

    ``input_dir`` is the parent of the ``events_YYYYMMDD`` directories. To read the loaded
    ``table`` in downstream jobs, pass ``output_dir`` as their input directory.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    events = Table(spark, f"{output_dir}/{table}", "event_date", EVENTS_SCHEMA)
    quarantine = Table(
        spark, f"{output_dir}/{table}_quarantine", "event_date", QUARANTINE_SCHEMA
    )
    days = [shard] if shard else list_shards(spark, input_dir)
    for batch in batched(days, shards_per_commit):
        load_shards(events, quarantine, input_dir, list(batch))
    if not days:
        logger.warning("%s holds no shards; nothing was written", input_dir)
    return summarize_load(events, quarantine, days)
