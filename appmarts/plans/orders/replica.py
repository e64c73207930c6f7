"""Apply the order store's change data capture (CDC) feed to its replica.

Each change contains the full order record, and the highest ``change_seq`` per order wins, even if
changes arrive out of order. A *version* is an order record with its ``change_seq`` and deleted flag.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.jobs import job
from appmarts.operators.windows import get_latest_row
from appmarts.scratch import materialize
from appmarts.sources.inputs import read_inputs
from appmarts.sources.schemas import DELETED_COLUMN
from appmarts.sources.tables import Table, open_table

# Most changes affect recent orders, so a merge leaves most weekly partitions untouched.
PARTITION_COLUMN = "created_week"


def to_base_versions(orders: DataFrame) -> DataFrame:
    """Convert orders to base versions with a null ``change_seq``, which any change supersedes."""
    return orders.withColumns(
        {"change_seq": F.lit(None).cast("long"), DELETED_COLUMN: F.lit(False)}
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each order."""
    return get_latest_row(versions, ["_id"], "change_seq")


def apply_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the orders after applying the inserts, updates and deletes in ``changes``."""
    upserts = (
        get_latest_versions(changes)
        .filter(~F.col(DELETED_COLUMN))
        .select(*orders.columns)
    )
    return orders.join(get_changed_ids(changes), "_id", "left_anti").unionByName(
        upserts
    )


def get_changed_ids(changes: DataFrame) -> DataFrame:
    """Return the distinct order ``_id`` values in the change feed."""
    return changes.select("_id").distinct()


def initialize_replica(replica: Table, orders: DataFrame) -> None:
    """Initialize the replica table from a full snapshot of the orders."""
    replica.replace(_with_partition_column(to_base_versions(orders)))


def merge_changes(replica: Table, changes: DataFrame) -> None:
    """Upsert any subset of the change feed into the replica table.

    Deleted orders are retained as tombstones so that a late-arriving older change cannot restore
    them.
    """
    existing = replica.read()
    applied_seqs = existing.select("_id", F.col("change_seq").alias("applied")).dropna()
    updates = get_latest_versions(changes).join(applied_seqs, "_id", "left")
    updates = updates.filter(
        F.col("applied").isNull() | (F.col("change_seq") > F.col("applied"))
    )
    updates = materialize(_with_partition_column(updates).select(*existing.columns))
    replica.upsert(updates, keys=updates.select("_id"))


def read_current_orders(replica: Table) -> DataFrame:
    """Read the replica's non-deleted orders, each with its last applied ``change_seq``."""
    return (
        replica.read()
        .filter(~F.col(DELETED_COLUMN))
        .drop(DELETED_COLUMN, PARTITION_COLUMN)
    )


def _with_partition_column(versions: DataFrame) -> DataFrame:
    return versions.withColumn(
        PARTITION_COLUMN, F.trunc(F.col("created_at").cast("date"), "week")
    )


@job
def orders_replica_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the change feed's inserts, updates and deletes into the orders replica table."""
    orders, changes = read_inputs(spark, input_dir, "shop_orders", "order_changes")
    replica = open_table(spark, output_dir, "orders_replica", PARTITION_COLUMN)
    if not replica.exists:
        initialize_replica(replica, orders)
    merge_changes(replica, changes)
    return read_current_orders(replica)
