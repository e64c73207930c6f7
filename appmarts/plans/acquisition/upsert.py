"""Incremental upserts to the attribution table as new users, forms and install reports arrive."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.jobs import job
from appmarts.operators.joins import join_null_safe
from appmarts.plans.acquisition.attribution import (
    attribute_users,
    read_attribution_inputs,
)
from appmarts.plans.acquisition.forms import normalize_phone_number
from appmarts.scratch import materialize
from appmarts.sources.tables import Table, open_table

# New users fall in the latest weeks, so an upsert leaves most partitions untouched.
PARTITION_COL = "signup_week"


def load_before(
    table: Table, users: DataFrame, forms: DataFrame, reports: DataFrame, since: date
) -> None:
    """Run the table's initial load from the rows dated before ``since``."""
    attributed = attribute_users(
        users.filter(_is_before("created_at", since)),
        forms.filter(_is_before("submitted_at", since)),
        reports.filter(_is_before("event_time", since)),
    )
    table.replace(_with_partition_column(attributed))


def find_affected_users(
    users: DataFrame, forms: DataFrame, reports: DataFrame, since: date
) -> DataFrame:
    """Return the ``_id`` of users with an input row that is undated or dated ``since`` or later."""
    new_forms = forms.filter(~_is_before("submitted_at", since)).dropna(
        subset="contact"
    )
    form_phones = new_forms.select(
        normalize_phone_number("contact").alias("number")
    ).distinct()
    user_phones = users.withColumn("number", normalize_phone_number("phone"))
    return (
        users.filter(~_is_before("created_at", since))
        .select("_id")
        .union(
            join_null_safe(user_phones, form_phones, ["number"], "left_semi").select(
                "_id"
            )
        )
        .union(reports.filter(~_is_before("event_time", since)).select("customer_id"))
        .distinct()
    )


def find_changed_users(updates: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the users whose rows changed, with a ``status`` of 'new' or 'restated'."""
    return (
        updates.withColumn("is_new", F.lit(True))
        .unionByName(existing.withColumn("is_new", F.lit(False)))
        .groupBy(*updates.columns)
        .agg(
            F.count_if(~F.col("is_new")).alias("before"),
            F.count_if("is_new").alias("after"),
        )
        .groupBy("user_id")
        .agg(
            F.when(F.sum("before") == 0, "new")
            .when(F.some(F.col("before") != F.col("after")), "restated")
            .alias("status")
        )
        .dropna()
    )


def upsert_since(
    table: Table, users: DataFrame, forms: DataFrame, reports: DataFrame, since: date
) -> DataFrame:
    """Recompute attribution for affected users, upsert the changes and return the changed users."""
    affected_ids = materialize(find_affected_users(users, forms, reports, since))
    affected_reports = reports.join(
        affected_ids.toDF("customer_id"), "customer_id", "left_semi"
    )
    updates = attribute_users(
        users.join(affected_ids, "_id", "left_semi"), forms, affected_reports
    )
    updates = materialize(_with_partition_column(updates))
    existing = table.read().join(affected_ids.toDF("user_id"), "user_id", "left_semi")
    changed_users = materialize(find_changed_users(updates, existing))
    table.upsert(
        updates.join(changed_users, "user_id", "left_semi"),
        keys=changed_users.select("user_id"),
    )
    return changed_users


def _is_before(time_col: str, cutoff: date) -> Column:
    return F.col(time_col).isNotNull() & (
        F.col(time_col) < F.lit(cutoff).cast("timestamp_ntz")
    )


def _with_partition_column(attributed: DataFrame) -> DataFrame:
    return attributed.withColumn(
        PARTITION_COL, F.trunc(F.col("created_at_user").cast("date"), "week")
    )


@job
def user_attribution_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    since: date = date(2021, 12, 19),
) -> DataFrame:
    """Upsert attribution for the users, forms and reports that arrived on or after ``since``.

    If the table does not exist, it is first loaded from the older rows. Returns the full table,
    with each user marked as 'new', 'restated' or 'same'.
    """
    inputs = read_attribution_inputs(spark, input_dir)
    table = open_table(spark, output_dir, "user_attribution_current", PARTITION_COL)
    if not table.exists:
        load_before(table, *inputs, since)
    changed_users = upsert_since(table, *inputs, since)
    return (
        table.read()
        .drop(PARTITION_COL)
        .join(changed_users, "user_id", "left")
        .fillna({"status": "same"})
    )
