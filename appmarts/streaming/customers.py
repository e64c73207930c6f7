"""Streaming jobs that maintain per-customer RFM scores and install attribution."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.functions.columns import nulls_last_sort_fields
from appmarts.jobs import job
from appmarts.plans.acquisition.installs import (
    ORIGIN_COLS,
    REPORT_INPUTS,
    combine_reports,
    is_attributable,
)
from appmarts.plans.orders.delivered import is_delivered
from appmarts.plans.orders.replica import to_base_versions
from appmarts.plans.rfm.history import compute_stats_as_of
from appmarts.plans.rfm.scores import with_scores
from appmarts.scratch import materialize
from appmarts.settings import RUN_DATE
from appmarts.sources.inputs import read_input
from appmarts.sources.schemas import DELETED_COLUMN
from appmarts.streaming.base import StreamJob, has_batch
from appmarts.streaming.keyed_table import LOG_SCHEMA, KeyedTable


class CurrentScores(StreamJob):
    """Maintains per-buyer order stats from an initial ``orders`` snapshot and the CDC feed.

    A streaming aggregation tracks each order's latest version and all of its past and present
    owners, emitting only the orders changed in a batch. These are upserted by owner, and each
    owner's stats are recomputed, since subtracting old totals would accumulate rounding errors.
    Recency changes over time even without new data, so scores are computed at read time.
    """

    name = "rfm_current"
    inputs = ("order_changes",)
    output_mode = "update"
    version = ("change_seq", "user_id", "created_at", "state", "total", DELETED_COLUMN)

    def __init__(
        self, spark: SparkSession, output_dir: str | None, orders: DataFrame, day: date
    ):
        super().__init__(spark, output_dir)
        self.day = day
        order_schema = "user_id string, _id string, created_at timestamp_ntz, state string, total double"
        stats_schema = (
            "user_id string, last_order_day date, cnt_orders bigint, total double"
        )
        orders_log = self.table(
            "orders", f"{order_schema}, {LOG_SCHEMA}, bucket int", "bucket"
        )
        self.orders = KeyedTable(orders_log, "user_id", "_id")
        self.buyers = KeyedTable(
            self.table("buyers", f"{stats_schema}, {LOG_SCHEMA}"), "user_id"
        )
        self.start_orders = self.table(
            "start", f"{order_schema}, change_seq bigint, {DELETED_COLUMN} boolean"
        )
        if not self.start_orders.exists:
            self.start_orders.replace(
                to_base_versions(orders).select(*self.start_orders.schema.names)
            )
        # Orders after the as-of date are excluded, so recompute buyer stats when the date changes.
        if self.buyers.log.notes.get("day") != str(day):
            self.buyers.load(compute_stats_as_of(self.orders.read(), day), day=str(day))

    def prepare(self, changes: DataFrame) -> DataFrame:
        reader = self.spark.readStream.schema(self.start_orders.schema)
        snapshot = reader.parquet(*self.start_orders.folders())
        versions = snapshot.unionByName(changes.select(*snapshot.columns))
        return versions.groupBy("_id").agg(
            F.max(F.struct(*self.version)).alias("now"),
            F.collect_set("user_id").alias("owners"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        is_eligible = (
            is_delivered()
            & ~F.col(DELETED_COLUMN)
            & F.col("user_id").eqNullSafe(F.col("owner"))
        )
        # Materialize on retries too: Spark commits state only if the batch is fully consumed.
        changed_orders = materialize(
            batch.select(
                "_id", "now.*", F.explode("owners").alias("owner")
            ).withColumns({"removed": ~is_eligible, "user_id": F.col("owner")})
        )
        self.orders.upsert(changed_orders, batch_id)
        affected_users = changed_orders.select("user_id").distinct()
        stats = affected_users.join(
            compute_stats_as_of(self.orders.read(affected_users), self.day),
            "user_id",
            "left",
        )
        self.buyers.upsert(
            stats.withColumn("removed", F.col("cnt_orders").isNull()), batch_id
        )

    def result(self) -> DataFrame:
        buyers = self.buyers.read()
        return with_scores(buyers, F.lit(self.day)).select(*buyers.columns, *"rfm")


class FirstInstalls(StreamJob):
    """Tracks each customer's first and latest install.

    The state is only one row per customer, so a plain streaming aggregation is sufficient.
    """

    name = "first_installs"
    inputs = REPORT_INPUTS
    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str | None):
        super().__init__(spark, output_dir)
        schema = f"""
            customer_id string, first_install_time timestamp_ntz, last_install_time timestamp_ntz,
            media_source string, channel string, campaign string, {LOG_SCHEMA}
        """
        self.customers = KeyedTable(self.table("customers", schema), "customer_id")

    def prepare(self, ios: DataFrame, android: DataFrame) -> DataFrame:
        return (
            combine_reports(ios, android)
            .filter(is_attributable())
            .groupBy("customer_id")
            .agg(
                F.min(
                    F.struct("install_time", *nulls_last_sort_fields(*ORIGIN_COLS))
                ).alias("first"),
                F.max("install_time").alias("last_install_time"),
            )
            .select("customer_id", "last_install_time", "first.*")
            .withColumnRenamed("install_time", "first_install_time")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if has_batch(self.customers.log, batch_id):
            # Spark commits the aggregation state only if the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
        else:
            self.customers.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self.customers.read()


@job
def stream_rfm_current(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Update each buyer's RFM scores, retracting refunded, reassigned and deleted orders."""
    orders = read_input(spark, input_dir, "shop_orders")
    return CurrentScores(spark, output_dir, orders, run_date).run(
        input_dir, landing_dir
    )


@job
def stream_first_install(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Track each customer's first and latest install from the iOS and Android report streams."""
    return FirstInstalls(spark, output_dir).run(input_dir, landing_dir)
