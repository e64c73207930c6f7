"""Daily RFM snapshots, computed for a date range in a single pass over the orders."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.functions.columns import round_money
from appmarts.functions.dates import date_range, local_date
from appmarts.jobs import job
from appmarts.plans.rfm.history import compute_stats_as_of, compute_running_stats
from appmarts.plans.rfm.scores import SHOP_RULES, RfmRules, with_scores
from appmarts.scratch import resolve_output_dir, materialize_to_table
from appmarts.settings import LAST_SNAPSHOT, SHOP_ZONE, SNAPSHOTS_END, SNAPSHOTS_START
from appmarts.sources.inputs import read_inputs
from appmarts.sources.tables import Table

RFM_INPUTS = ("shop_users", "shop_orders")
PROFILE_COLUMNS = ("user_id", "created_at", "email", "first_name", "last_name", "phone")

SNAPSHOT_SCHEMA = """
    execution_date date, user_id string, created_at date, email string, first_name string,
    last_name string, phone string, days_diff_last_day bigint, last_order_day date,
    cnt_orders bigint, total bigint, r string, f string, m string, sum bigint, type string
"""

# Approximate number of snapshot rows a task can sort in memory for a date-partitioned write.
ROWS_PER_TASK = 1_000_000


def prepare_accounts(users: DataFrame, zone: str = SHOP_ZONE) -> DataFrame:
    """Rename ``_id`` to ``user_id`` and convert ``created_at`` to the local sign-up date."""
    signup_date = local_date("created_at", zone)
    return users.withColumnRenamed("_id", "user_id").withColumn(
        "created_at", signup_date
    )


def build_buyer_periods(
    users: DataFrame, orders: DataFrame, start: date, end: date, zone: str = SHOP_ZONE
) -> DataFrame:
    """Build the validity periods in ``[start, end)`` during which a buyer's stats are constant.

    A buyer is included once they have both an account and a delivered order.
    """
    periods = (
        compute_running_stats(orders.filter(local_date("created_at", zone) < end), zone)
        .join(prepare_accounts(users.dropna(subset="created_at"), zone), "user_id")
        .withColumn("last_order_day", F.col("valid_from"))
        .withColumn("valid_from", F.greatest("valid_from", "created_at"))
    )
    return clip_periods(periods, start, end)


def clip_periods(periods: DataFrame, start: date, end: date) -> DataFrame:
    """Clip periods to ``[start, end)``, dropping those entirely outside the range."""
    return periods.withColumns(
        {
            "valid_from": F.greatest("valid_from", F.lit(start)),
            "valid_to": F.least("valid_to", F.lit(end - timedelta(days=1))),
        }
    ).filter(F.col("valid_from") <= F.col("valid_to"))


def repartition_by_week(periods: DataFrame) -> DataFrame:
    """Split periods at week boundaries and range-partition them by week and user.

    The resulting snapshots can then be written partitioned by date without another shuffle.
    """
    periods = materialize_to_table(periods)
    row_count = (
        periods.agg(F.sum(F.datediff("valid_to", "valid_from") + 1)).first()[0] or 0
    )
    monday = F.trunc("valid_from", "week")
    offsets = F.sequence(F.lit(0), F.datediff("valid_to", monday), F.lit(7))
    return (
        periods.withColumn("offset", F.explode(offsets))
        .withColumn("week", F.date_add(monday, "offset"))
        .withColumn("valid_from", F.greatest("valid_from", "week"))
        .withColumn("valid_to", F.least("valid_to", F.date_add("week", 6)))
        .repartitionByRange(row_count // ROWS_PER_TASK + 1, "week", "user_id")
        .select(*periods.columns)
    )


def explode_period_days(periods: DataFrame) -> DataFrame:
    """Explode each period into one row per ``execution_date``."""
    offsets = F.sequence(F.lit(0), F.datediff("valid_to", "valid_from"))
    exploded = periods.withColumn("offset", F.explode(offsets))
    return exploded.withColumn(
        "execution_date", F.date_add("valid_from", "offset")
    ).drop("offset")


def build_period_snapshots(
    periods: DataFrame, rules: RfmRules = SHOP_RULES
) -> DataFrame:
    """Expand the output of ``build_buyer_periods`` into one scored row per buyer and day."""
    rounded_total = F.round(round_money(F.col("total"), decimals=10)).try_cast("long")
    daily_stats = explode_period_days(periods.withColumn("rounded", rounded_total))
    return with_scores(daily_stats, F.col("execution_date"), rules).select(
        "execution_date",
        *PROFILE_COLUMNS,
        "days_diff_last_day",
        "last_order_day",
        "cnt_orders",
        F.col("rounded").alias("total"),
        *"rfm",
        "sum",
        "type",
    )


def build_daily_snapshots(
    users: DataFrame,
    orders: DataFrame,
    start: date,
    end: date,
    rules: RfmRules = SHOP_RULES,
    zone: str = SHOP_ZONE,
) -> DataFrame:
    """Compute each buyer's RFM scores and segment for every day in ``[start, end)``."""
    return build_period_snapshots(
        build_buyer_periods(users, orders, start, end, zone), rules
    )


def open_snapshot_table(spark: SparkSession, output_dir: str | None) -> Table:
    """Open the snapshot table in the output directory. It is empty until a day is written."""
    path = f"{resolve_output_dir(spark, output_dir)}/rfm_snapshots"
    return Table(spark, path, "execution_date", SNAPSHOT_SCHEMA)


def _read_buyers_as_of(spark: SparkSession, input_dir: str, day: date) -> DataFrame:
    users, orders = read_inputs(spark, input_dir, *RFM_INPUTS)
    return (
        prepare_accounts(users)
        .filter(F.col("created_at") <= day)
        .join(compute_stats_as_of(orders, day), "user_id")
    )


@job
def rfm_snapshots(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    start: date = SNAPSHOTS_START,
    end: date = SNAPSHOTS_END,
) -> DataFrame:
    """Write a snapshot of each buyer's RFM scores and segment for every day in ``[start, end)``.

    Existing partitions in the range are overwritten; those outside it are preserved.
    """
    table = open_snapshot_table(spark, output_dir)
    days = date_range(start, end)
    users, orders = read_inputs(spark, input_dir, *RFM_INPUTS)
    table.replace_days(build_daily_snapshots(users, orders, start, end), days)
    return table.read(days)


@job
def users_with_orders(
    spark: SparkSession, input_dir: str, day: date = LAST_SNAPSHOT
) -> DataFrame:
    """Return contact details and order stats for users with a purchase as of ``day``."""
    return _read_buyers_as_of(spark, input_dir, day)


@job
def rfm_scores(
    spark: SparkSession, input_dir: str, day: date = LAST_SNAPSHOT
) -> DataFrame:
    """Return each buyer's RFM scores and the underlying unrounded metrics as of ``day``."""
    scored = with_scores(_read_buyers_as_of(spark, input_dir, day), F.lit(day))
    return scored.select("user_id", "days_diff_last_day", "cnt_orders", "total", *"rfm")


@job
def rfm_segments(
    spark: SparkSession, input_dir: str, day: date = LAST_SNAPSHOT
) -> DataFrame:
    """Return the RFM matrix as of ``day``: segment, buyer count and spend per score combination."""
    scored = with_scores(_read_buyers_as_of(spark, input_dir, day), F.lit(day))
    return scored.groupBy(*"rfm", "sum", "type").agg(
        F.count("*").alias("users"), F.sum("total").alias("total")
    )
