"""Extraction and profiling of key/value event parameters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.functions.events import DEVICE_COL, EVENT_TIME_COL, get_event_param
from appmarts.jobs import job
from appmarts.sources.inputs import read_input, read_inputs

PUSH_PARAMS = (
    "after_push",
    "link",
    "utm_source",
    "utm_medium",
    "utm_campaign",
    "message_source",
)


def flatten_events(
    events: DataFrame, param_keys: Sequence[str] = PUSH_PARAMS
) -> DataFrame:
    """Return one flat row per event, with a column for each parameter in ``param_keys``."""
    return events.select(
        "event_date",
        DEVICE_COL,
        EVENT_TIME_COL,
        "platform",
        "event_name",
        F.col("app_info.id").alias("app_id"),
        F.col("app_info.version").alias("app_version"),
        *[get_event_param(key).alias(key) for key in param_keys],
    )


def profile_params(events: DataFrame) -> DataFrame:
    """Profile coverage, duplicates and value types per ``app``, event name and parameter key."""
    group_keys = ["app", "event_name"]

    # Number each key's occurrences within an event so events can be counted without an event id.
    position = F.col("index") + 1
    running_count = position - F.size(
        F.array_remove(F.slice("keys", 1, position), F.col("key"))
    )
    occurrence = F.when(
        F.array_position("keys", F.col("key")) == position, 1
    ).otherwise(running_count)
    param_stats = (
        events.withColumn("keys", F.col("event_params.key"))
        .select(
            *group_keys, "keys", F.posexplode("event_params").alias("index", "entry")
        )
        .select(*group_keys, "keys", "index", "entry.*")
        .filter(F.col("key").isNotNull())
        .withColumn("occurrence", occurrence)
        .groupBy(*group_keys, F.col("key").alias("param_key"))
        .agg(
            F.count_if(F.col("occurrence") == 1).alias("events"),
            F.count_if(F.col("occurrence") == 2).alias("doubled_events"),
            F.count("value.string_value").alias("string_entries"),
            F.count("value.int_value").alias("int_entries"),
            F.count_distinct("value.string_value").alias("distinct_strings"),
        )
    )
    return param_stats.join(events.groupBy(*group_keys).count(), group_keys).select(
        *group_keys,
        "param_key",
        "events",
        "doubled_events",
        (F.col("events") / F.col("count")).alias("coverage"),
        "string_entries",
        "int_entries",
        "distinct_strings",
    )


@job
def event_params_extract(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flatten the board app's nested events into a wide table of the parameters the push marts use."""
    return flatten_events(read_input(spark, input_dir, "app_events"))


@job
def event_param_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile the event parameters of both apps to expose missing, mistyped and duplicate keys."""
    board_events, shop_events = read_inputs(
        spark, input_dir, "app_events", "shop_events"
    )
    return profile_params(
        board_events.withColumn("app", F.lit("board")).unionByName(
            shop_events.withColumn("app", F.lit("shop"))
        )
    )
