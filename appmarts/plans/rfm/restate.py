"""Restatement of stored RFM history after changes to past orders."""

from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.functions.dates import date_range
from appmarts.jobs import job
from appmarts.plans.orders.delivered import get_user_purchases
from appmarts.plans.orders.replica import apply_changes, get_changed_ids
from appmarts.plans.rfm.snapshots import (
    RFM_INPUTS,
    build_daily_snapshots,
    open_snapshot_table,
)
from appmarts.scratch import materialize, resolve_output_dir
from appmarts.settings import SNAPSHOTS_END, SNAPSHOTS_START
from appmarts.sources.inputs import read_inputs
from appmarts.sources.tables import Table, open_table

KEY_COLUMNS = ["execution_date", "user_id"]
AUDITED_COLUMNS = ("type", "cnt_orders", "total")


def find_affected_users(orders: DataFrame, changes: DataFrame, end: date) -> DataFrame:
    """Return users for whom any version of a changed order counts in a snapshot before ``end``."""
    original_orders = orders.join(get_changed_ids(changes), "_id", "left_semi")
    versions = original_orders.unionByName(changes.select(*orders.columns))
    return (
        get_user_purchases(versions)
        .filter(F.col("date") < end)
        .select("user_id")
        .distinct()
    )


def diff_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return keys whose snapshot rows differ, with both rows as the structs ``old`` and ``new``."""
    return (
        old.select(*KEY_COLUMNS, F.struct("*").alias("old"))
        .join(new.select(*KEY_COLUMNS, F.struct("*").alias("new")), KEY_COLUMNS, "full")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
    )


def build_audit_rows(diff: DataFrame) -> DataFrame:
    """Flatten ``diff_snapshots`` output into audit rows with the change type and old/new values."""
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("changed")
    )
    old_new_cols = [
        F.col(side)[name].alias(f"{side}_{name}")
        for name, side in product(AUDITED_COLUMNS, ("old", "new"))
    ]
    return diff.select(*KEY_COLUMNS, change_type.alias("change"), *old_new_cols)


def restate(
    table: Table,
    audit_table: Table,
    users: DataFrame,
    orders: DataFrame,
    changes: DataFrame,
    start: date,
    end: date,
) -> DataFrame:
    """Recompute affected users, log the diff to ``audit_table`` and upsert it into ``table``.

    Returns the audit rows for this ``restatement``. They are written first and overwritten on retry
    if the upsert did not commit, so each correction is reported exactly once.
    """
    days = date_range(start, end)
    affected_users = materialize(find_affected_users(orders, changes, end))
    affected_user_orders = apply_changes(orders, changes).join(
        affected_users, "user_id", "left_semi"
    )
    new = build_daily_snapshots(users, affected_user_orders, start, end)
    old = (
        table.read(days)
        .join(affected_users, "user_id", "left_semi")
        .select(*new.columns)
    )
    diff = materialize(diff_snapshots(old, new))

    restatement_id = table.notes.get("restatements", 0) + 1
    audit_rows = build_audit_rows(diff).withColumn("restatement", F.lit(restatement_id))
    if audit_table.exists:
        audit_rows = audit_rows.union(
            audit_table.read().filter(F.col("restatement") < restatement_id)
        )
    audit_table.replace(audit_rows)
    corrected_rows = diff.dropna(subset="new").select("new.*")
    table.upsert(
        corrected_rows, diff.select(*KEY_COLUMNS), days, restatements=restatement_id
    )
    return (
        audit_table.read()
        .filter(F.col("restatement") == restatement_id)
        .drop("restatement")
    )


@job
def rfm_snapshots_restate(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    start: date = SNAPSHOTS_START,
    end: date = SNAPSHOTS_END,
) -> DataFrame:
    """Correct the stored snapshots for refunded, moved and deleted orders, and report the changes.

    If the snapshot table does not exist yet, it is first built from the orders before the changes.
    """
    users, orders, changes = read_inputs(spark, input_dir, *RFM_INPUTS, "order_changes")
    output_dir = resolve_output_dir(spark, output_dir)
    table = open_snapshot_table(spark, output_dir)
    if not table.exists:
        table.replace(build_daily_snapshots(users, orders, start, end))
    audit_table = open_table(spark, output_dir, "rfm_restatements")
    return restate(table, audit_table, users, orders, changes, start, end)
