"""A table with one current row per key, for entities such as users that have no date partition."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appmarts.operators.joins import filter_by_keys
from appmarts.operators.windows import get_latest_row
from appmarts.sources.tables import Table, collect_distinct_days
from appmarts.streaming.base import has_batch

# Metadata columns that the changelog stores alongside the data columns.
LOG_SCHEMA = "batch bigint, removed boolean"

BATCHES_PER_COMPACTION = 32

# Bucket count for a new changelog. Increase it until a bucket is about as cheap to read as a batch.
BUCKETS_CONFIG_KEY = "spark.appmarts.keyedTable.buckets"
DEFAULT_BUCKETS = 16


class KeyedTable:
    """A merge-on-read table whose upsert cost scales with the number of changed rows.

    A batch's keys are spread across the table, so copy-on-write would rewrite all of it. Instead,
    changes are appended to a changelog, reads select the latest row per key, and the log is
    compacted periodically. If the log is partitioned by an int ``bucket`` column, rows are bucketed
    by a hash of the first key column, and lookups scan only the buckets of the requested keys.
    """

    def __init__(self, log: Table, *keys: str):
        self.log = log
        self.keys = keys
        configured_buckets = int(
            log.spark.conf.get(BUCKETS_CONFIG_KEY, str(DEFAULT_BUCKETS))
        )
        self.buckets = log.notes.get("buckets", configured_buckets)

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the given values of the first key column."""
        entries = self.log.read() if keys is None else self._entries_of(keys)
        return self._current(entries).drop("batch", "removed", "bucket")

    def load(self, df: DataFrame, **notes) -> None:
        """Overwrite the table with a baseline of one row per key, which any batch can supersede."""
        self.log.replace(self._entries(df, batch_id=-1), buckets=self.buckets, **notes)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert one row per key, idempotently per batch. Rows with ``removed`` true are tombstones."""
        if has_batch(self.log, batch_id):
            return
        entries = self._entries(df, batch_id)
        notes = self.log.notes | {"batch": batch_id, "buckets": self.buckets}
        if batch_id and batch_id % BATCHES_PER_COMPACTION == 0:
            self.log.replace(self._current(self.log.read().union(entries)), **notes)
        else:
            self.log.append(entries, **notes)

    def _entries_of(self, keys: DataFrame) -> DataFrame:
        bucketed_keys = keys.withColumn("bucket", self._bucket())
        buckets = (
            collect_distinct_days(bucketed_keys, "bucket")
            if self.log.partition_by
            else None
        )
        return filter_by_keys(self.log.read(buckets), keys)

    def _entries(self, df: DataFrame, batch_id: int) -> DataFrame:
        if "removed" not in df.columns:
            df = df.withColumn("removed", F.lit(False))
        metadata_cols = {
            "batch": F.lit(batch_id).cast("long"),
            "bucket": self._bucket(),
        }
        return df.withColumns(metadata_cols).select(*self.log.schema.names)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.keys[0]), F.lit(self.buckets)).cast("int")

    def _current(self, entries: DataFrame) -> DataFrame:
        return get_latest_row(entries, self.keys, "batch").filter(~F.col("removed"))
