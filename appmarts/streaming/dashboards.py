"""Streaming versions of the push and funnel dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.functions.dates import micros_to_date
from appmarts.functions.events import DEVICE_COL, has_device, is_event, get_event_param
from appmarts.jobs import job
from appmarts.operators.joins import filter_by_keys
from appmarts.operators.sessions import END_COL, START_COL
from appmarts.plans.events.traffic import filter_production_events
from appmarts.plans.funnel.weekly import FUNNEL_EVENTS, flag_orders, label_steps
from appmarts.plans.push.hits import count_hits, moments
from appmarts.scratch import materialize
from appmarts.settings import BOARD
from appmarts.sources.inputs import read_input
from appmarts.sources.tables import collect_distinct_days
from appmarts.streaming.base import StreamJob, has_batch
from appmarts.streaming.keyed_table import LOG_SCHEMA, KeyedTable

# Maps streaming funnel step names to their weekly funnel equivalents.
LIVE_STEPS = {
    "offer_show": "welcome_offer_show",
    "offer_claim": "welcome_offer_claim_click",
    "showcase": "showcase",
    "add_to_cart": "add_to_cart",
    "purchase": "purchase_all",
    "delivered": "purchase_all_delivered",
}


class PushDashboard(StreamJob):
    """Maintains hit and device counts per day, campaign and action.

    Both metrics are additive over (device, day) pairs. Each batch recomputes only the affected
    pairs and replaces their previous contributions with the new ones.
    """

    name = "push_dashboard"
    inputs = ("app_events",)
    key = ("local_date", "utm_campaign", "action")

    def __init__(self, spark: SparkSession, output_dir: str | None):
        super().__init__(spark, output_dir)
        moments_schema = f"""
            {DEVICE_COL} string, slot bigint, platform string, action string, is_push boolean,
            push_service string, utm_source string, utm_medium string, utm_campaign string,
            {START_COL} bigint, {END_COL} bigint, copies bigint, local_date date, batch bigint
        """
        dashboard_schema = "local_date date, utm_campaign string, action string, hits bigint, users bigint"
        self.moments = self.table("moments", moments_schema, "local_date")
        self.dashboard = self.table("dashboard", dashboard_schema, "local_date")

    def prepare(self, events: DataFrame) -> DataFrame:
        return filter_production_events(events)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if has_batch(self.dashboard, batch_id):
            return
        if not has_batch(self.moments, batch_id):
            metadata_cols = {
                "local_date": micros_to_date("slot", BOARD.zone),
                "batch": F.lit(batch_id).cast("long"),
            }
            self.moments.append(
                moments(batch).withColumns(metadata_cols), batch=batch_id
            )

        affected_days = self.moments.last_changed_days()
        history = self.moments.read(affected_days)
        affected_keys = history.filter(F.col("batch") == batch_id).select(
            DEVICE_COL, "local_date"
        )
        metrics = (
            self.dashboard.read(affected_days)
            .unionByName(
                self._corrections(filter_by_keys(history, affected_keys), batch_id)
            )
            .groupBy(*self.key)
            .agg(F.sum("hits").alias("hits"), F.sum("users").alias("users"))
        )
        self.dashboard.replace_days(metrics, affected_days, batch=batch_id)

    def result(self) -> DataFrame:
        return self.dashboard.read()

    def _corrections(self, timeline: DataFrame, batch_id: int) -> DataFrame:
        """Return deltas that add each device's current metrics and retract its pre-batch metrics."""
        signs = F.when(F.col("batch") < batch_id, F.lit([1, -1])).otherwise(F.lit([1]))
        signed_timeline = timeline.withColumn("sign", F.explode(signs))
        return (
            count_hits(
                signed_timeline.withColumn(DEVICE_COL, F.struct(DEVICE_COL, "sign"))
            )
            .groupBy(*self.key, DEVICE_COL, F.col(DEVICE_COL)["sign"].alias("users"))
            .agg(F.sum(F.col("hits") * F.col(DEVICE_COL)["sign"]).alias("hits"))
            .drop(DEVICE_COL)
        )


class FunnelDashboard(StreamJob):
    """Maintains weekly new-device counts per funnel step, validating purchases against ``orders``.

    Orders are read once at job startup. Each batch looks up the persisted order flags.
    """

    name = "funnel_dashboard"
    inputs = ("shop_events",)

    def __init__(self, spark: SparkSession, output_dir: str | None, orders: DataFrame):
        super().__init__(spark, output_dir)
        flags_schema = f"order_id string, with_pack boolean, delivered boolean, {LOG_SCHEMA}, bucket int"
        self.flags = KeyedTable(
            self.table("order_flags", flags_schema, "bucket"), "order_id"
        )
        self.flags.load(flag_orders(orders))
        self.reached = self.table(
            "reached", f"week date, {DEVICE_COL} string, step string", "week"
        )
        self.funnel = self.table(
            "funnel", "week date, step string, devices bigint", "week"
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.filter(has_device() & is_event(*FUNNEL_EVENTS))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if not has_batch(self.reached, batch_id):
            self.reached.append(self._newly_reached(batch), batch=batch_id)
        if not has_batch(self.funnel, batch_id):
            affected_weeks = self.reached.last_changed_days()
            counts = self.reached.read(affected_weeks).groupBy("week", "step").count()
            self.funnel.replace_days(
                counts.toDF("week", "step", "devices"), affected_weeks, batch=batch_id
            )

    def result(self) -> DataFrame:
        return self.funnel.read()

    def _newly_reached(self, events: DataFrame) -> DataFrame:
        step_names = F.array(
            *[F.when(F.col(step), name) for name, step in LIVE_STEPS.items()]
        )
        order_ids = events.filter(is_event("purchase")).select(
            get_event_param("order_id").alias("order_id")
        )
        batch_steps = materialize(
            label_steps(events, self.flags.read(order_ids))
            .select(
                "week", DEVICE_COL, F.explode(F.array_compact(step_names)).alias("step")
            )
            .distinct()
        )
        existing_steps = filter_by_keys(
            self.reached.read(collect_distinct_days(batch_steps, "week")), batch_steps
        )
        return batch_steps.join(existing_steps, batch_steps.columns, "left_anti")


@job
def stream_push_attribution(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Count actions after push opens per day and campaign, updating as late events arrive."""
    return PushDashboard(spark, output_dir).run(input_dir, landing_dir)


@job
def stream_funnel_weekly(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Maintain first-week funnel counts, validating purchases against the orders table."""
    orders = read_input(spark, input_dir, "shop_orders")
    return FunnelDashboard(spark, output_dir, orders).run(input_dir, landing_dir)
