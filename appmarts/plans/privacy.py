"""Erase dormant accounts' personal data (PII) from stored tables without affecting metrics."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.jobs import job
from appmarts.operators.joins import broadcast_if_small, join_null_safe
from appmarts.plans.acquisition.attribution import (
    attribute_users,
    read_attribution_inputs,
)
from appmarts.plans.acquisition.forms import normalize_phone_number
from appmarts.plans.nightly import PARTITION_COLUMNS
from appmarts.plans.rfm.snapshots import build_daily_snapshots
from appmarts.scratch import materialize, resolve_output_dir
from appmarts.settings import RUN_DATE, SNAPSHOTS_END, SNAPSHOTS_START
from appmarts.sources.inputs import read_input
from appmarts.sources.literals import create_literal_df
from appmarts.sources.tables import Table, open_table

PERSONAL_COLUMNS = ("email", "first_name", "last_name", "phone", "contact")
DORMANT_DAYS = 90

REPORT_SCHEMA = "table_name string, column_name string, row_count bigint, remaining bigint, erased bigint"


class PurgeIncomplete(RuntimeError):
    """Raised when the tables are purged but superseded files from earlier runs still exist."""

    def __init__(self, folders: list[str]):
        super().__init__(
            f"delete these superseded folders to finish the purge: {folders}"
        )
        self.folders = folders


def flag_dormant_accounts(
    users: DataFrame, orders: DataFrame, cutoff_date: date
) -> DataFrame:
    """Return each account's ``user_id``, normalized phone ``number`` and ``dormant`` flag.

    An account is dormant if it was created before ``cutoff_date`` (UTC) and has no orders on or
    after that date.
    """
    created_date = F.col("created_at").cast("date")
    recent_order_counts = (
        orders.filter(created_date >= cutoff_date).groupBy("user_id").count()
    )
    is_dormant = (created_date < cutoff_date).eqNullSafe(True) & F.col("count").isNull()
    return (
        users.withColumnRenamed("_id", "user_id")
        .join(recent_order_counts, "user_id", "left")
        .select(
            "user_id",
            normalize_phone_number("phone").alias("number"),
            is_dormant.alias("dormant"),
        )
    )


def erase_personal_data(
    table: Table, join_key: Column, keys_to_erase: DataFrame
) -> None:
    """Set the PII columns to null in rows whose ``join_key`` is in ``keys_to_erase``.

    The ``erased`` entry in the table metadata tracks the cumulative count of erased values per
    column. The table is not rewritten if there is nothing left to erase.
    """
    existing = table.read()
    pii_cols = [name for name in existing.columns if name in PERSONAL_COLUMNS]
    subject_lookup = broadcast_if_small(
        keys_to_erase.toDF("subject").withColumn("is_subject", F.lit(True))
    )
    flagged = join_null_safe(
        existing.withColumn("subject", join_key), subject_lookup, ["subject"], "left"
    )
    pii_counts = flagged.filter("is_subject").agg(*map(F.count, pii_cols)).first()
    if any(pii_counts):
        previous_counts = table.notes.get("erased", {})
        erased_counts = {
            name: previous_counts.get(name, 0) + n
            for name, n in zip(pii_cols, pii_counts, strict=True)
        }
        redacted_cols = {
            name: F.when(F.col("is_subject").isNull(), F.col(name)) for name in pii_cols
        }
        purged = flagged.withColumns(redacted_cols).select(*existing.columns)
        table.replace(purged, **table.notes | {"erased": erased_counts})


def count_personal_values(table_name: str, table: Table) -> list[tuple]:
    """Return remaining and erased value counts per PII column as ``REPORT_SCHEMA`` rows."""
    pii_cols = [column for column in table.schema.names if column in PERSONAL_COLUMNS]
    row_count, *remaining_counts = (
        table.read().agg(F.count("*"), *map(F.count, pii_cols)).first()
    )
    erased_counts = table.notes.get("erased", {})
    return [
        (table_name, column, row_count, remaining, erased_counts.get(column, 0))
        for column, remaining in zip(pii_cols, remaining_counts, strict=True)
    ]


@job
def personal_data_purge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    dormant_days: int = DORMANT_DAYS,
) -> DataFrame:
    """Erase dormant accounts' names, emails and phones from four tables and report the counts.

    Tables missing from the output directory are written in full first; inputs are never modified.
    A form's contact is erased if that phone number belongs only to dormant accounts. The library
    deletes only the superseded files written by this run. If any remain from earlier runs, the job
    raises ``PurgeIncomplete`` listing them, and a rerun succeeds once they have been deleted.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    users, forms, reports = read_attribution_inputs(spark, input_dir)
    orders = read_input(spark, input_dir, "shop_orders")
    accounts = materialize(
        flag_dormant_accounts(users, orders, run_date - timedelta(days=dormant_days))
    )
    dormant_ids = accounts.filter("dormant").select("user_id")
    dormancy_by_phone = (
        accounts.dropna().groupBy("number").agg(F.every("dormant").alias("dormant"))
    )
    dormant_phones = dormancy_by_phone.filter("dormant").select("number")

    snapshots = build_daily_snapshots(users, orders, SNAPSHOTS_START, SNAPSHOTS_END)
    purge_targets = {
        "shop_users": (users, F.col("_id"), dormant_ids),
        "promo_forms": (forms, normalize_phone_number("contact"), dormant_phones),
        "rfm_snapshots": (snapshots, F.col("user_id"), dormant_ids),
        "user_attribution": (
            attribute_users(users, forms, reports),
            F.col("user_id"),
            dormant_ids,
        ),
    }
    report_rows, superseded_folders = [], []
    for table_name, (initial_rows, join_key, keys_to_erase) in purge_targets.items():
        table = open_table(
            spark, output_dir, table_name, PARTITION_COLUMNS.get(table_name)
        )
        if not table.exists:
            table.replace(initial_rows)
        erase_personal_data(table, join_key, keys_to_erase)
        superseded_folders += table.erase_retired()
        report_rows += count_personal_values(table_name, table)
    if superseded_folders:
        raise PurgeIncomplete(superseded_folders)
    return create_literal_df(spark, report_rows, REPORT_SCHEMA)
