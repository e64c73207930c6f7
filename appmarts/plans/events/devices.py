"""Active device counts and heavy-hitter detection."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from appmarts.functions.dates import micros_to_date
from appmarts.functions.events import DEVICE_COL, EVENT_TIME_COL, has_device
from appmarts.jobs import job
from appmarts.scratch import materialize, resolve_output_dir
from appmarts.settings import BOARD, RUN_DATE, SHOP_ZONE
from appmarts.sources.inputs import read_input, exclude_shards
from appmarts.sources.tables import Table, collect_distinct_days, open_table

WINDOW_DAYS = {"daily": 1, "weekly": 7, "monthly": 30}
MAX_WINDOW_DAYS = max(WINDOW_DAYS.values())

# 2^14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14

# Per-task frequency sketches are merged into this many groups before the final merge.
MERGE_GROUPS = 256


def device_sketch() -> Column:
    """Return an aggregate expression that builds a HyperLogLog sketch of distinct devices."""
    return F.hll_sketch_agg(F.xxhash64(DEVICE_COL), SKETCH_BITS).alias("sketch")


def count_rolling_devices(events: DataFrame, zone: str = BOARD.zone) -> DataFrame:
    """Compute exact distinct device counts over trailing 1, 7 and 30 days for each active day.

    Each device-day is valid until the device's next active day, so no window counts a device
    twice. Device-days are aggregated by date and validity length before being exploded into
    calendar days, which avoids a 30x increase in rows.
    """
    device_window = Window.partitionBy(DEVICE_COL).orderBy("day")
    days_to_next = F.datediff(F.lead("day").over(device_window), "day")
    interval_counts = (
        events.filter(has_device())
        .select(DEVICE_COL, micros_to_date(EVENT_TIME_COL, zone).alias("day"))
        .distinct()
        .select(
            "day",
            F.least(days_to_next, F.lit(MAX_WINDOW_DAYS)).alias("stands"),
            F.lag("day").over(device_window).isNull().alias("is_new"),
        )
        .groupBy("day", "stands")
        .agg(F.count("*").alias("devices"), F.count_if("is_new").alias("new"))
    )

    def rolling_sum(days: int, count_col: str) -> Column:
        return F.sum(F.when(F.col("age") < days, F.col(count_col)))

    return (
        interval_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("stands") - 1))
        )
        .groupBy(F.date_add("day", "age").alias("local_date"))
        .agg(
            *[
                rolling_sum(days, "devices").alias(name)
                for name, days in WINDOW_DAYS.items()
            ],
            rolling_sum(1, "new").alias("new_devices"),
        )
        .filter(F.col("daily") > 0)
        .withColumn("stickiness", F.col("daily") / F.col("monthly"))
    )


def update_summaries(
    table: Table, events: DataFrame, keys: list[Column], run_date: date
) -> DataFrame:
    """Incrementally merge shards into a table with an ``events`` count and device ``sketch`` per key.

    Shards before ``run_date`` are complete and read only once. Open shards are reread on every run
    without double counting: their counts are recomputed separately and sketch unions are idempotent.
    """
    processed_shards = table.notes.get("shards", [])
    new_summaries = materialize(
        exclude_shards(events, processed_shards)
        .filter(has_device())
        .groupBy("event_date", *keys)
        .agg(F.count("*").alias("events"), device_sketch())
    )
    key_cols = new_summaries.columns[1:-2]
    is_closed = F.col("event_date") < run_date
    partials = new_summaries.withColumn(
        "closed", F.when(is_closed, F.col("events")).otherwise(0)
    )
    if table.exists:
        existing = table.read().withColumn("events", F.col("closed"))
        partials = partials.unionByName(existing, allowMissingColumns=True)
    merged = partials.groupBy(*key_cols).agg(
        *[F.sum(count_col).alias(count_col) for count_col in ("events", "closed")],
        F.hll_union_agg("sketch").alias("sketch"),
    )
    newly_closed_shards = collect_distinct_days(
        new_summaries.filter(is_closed), "event_date"
    )
    table.replace(merged, shards=sorted(newly_closed_shards.union(processed_shards)))
    return table.read().drop("closed")


def estimate_rolling_devices(summaries: DataFrame) -> DataFrame:
    """Estimate distinct devices over trailing 1, 7 and 30 days per app and day in ``summaries``."""

    def rolling_estimate(days: int) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg(F.when(F.col("age") < days, F.col("sketch")))
        )

    return (
        summaries.withColumn("age", F.explode(F.lit(list(range(MAX_WINDOW_DAYS)))))
        .groupBy("app", F.date_add("local_date", "age").alias("local_date"))
        .agg(
            F.sum(F.when(F.col("age") == 0, F.col("events"))).alias("events"),
            *[rolling_estimate(days).alias(name) for name, days in WINDOW_DAYS.items()],
        )
        .filter(F.col("events") > 0)
    )


def find_heavy_hitter_devices(events: DataFrame, share: float = 0.001) -> DataFrame:
    """Return every device with at least ``share`` of all events, and none with under half of that.

    Each scan task builds a fixed-size frequent-items sketch, which avoids shuffling by device. With
    k counters, the error is at most 3.5/k of all events regardless of input order; k is chosen to
    keep that under a quarter of ``share``.
    """
    num_counters = math.ceil(14 / share)
    top_k = math.ceil(2 / share)
    return (
        events.filter(has_device())
        .select(
            DEVICE_COL, (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group")
        )
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate({DEVICE_COL}, {num_counters})").alias(
                "sketch"
            ),
            F.count("*").alias("events"),
        )
        # Group by a constant so that empty input, which has no sketch to merge, yields no rows.
        .groupBy(F.lit("all").alias("merge_group"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
            F.sum("events").alias("total_events"),
        )
        .select(
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")), "total_events"
        )
        .toDF(DEVICE_COL, "events", "total_events")
        .filter(F.col("events") >= 0.75 * share * F.col("total_events"))
    )


@job
def active_devices_rolling(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the board app's exact 1-, 7- and 30-day active devices, new devices and stickiness."""
    return count_rolling_devices(read_input(spark, input_dir, "app_events"))


@job
def active_devices_approx(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Estimate rolling active devices for both apps from one stored sketch per app and day.

    Runs are incremental and skip shards that were already processed as complete.
    """
    output_dir = resolve_output_dir(spark, output_dir)

    def update_app(app: str, input_name: str, zone: str) -> DataFrame:
        table = open_table(spark, output_dir, f"{app}_device_sketches")
        local_date = micros_to_date(EVENT_TIME_COL, zone).alias("local_date")
        summaries = update_summaries(
            table, read_input(spark, input_dir, input_name), [local_date], run_date
        )
        return summaries.withColumn("app", F.lit(app))

    board_summaries = update_app("board", "app_events", BOARD.zone)
    return estimate_rolling_devices(
        board_summaries.union(update_app("shop", "shop_events", SHOP_ZONE))
    )


@job
def heavy_devices_approx(
    spark: SparkSession, input_dir: str, share: float = 0.001
) -> DataFrame:
    """Detect crawlers and other high-volume devices that skew session and hit metrics."""
    return find_heavy_hitter_devices(read_input(spark, input_dir, "app_events"), share)
