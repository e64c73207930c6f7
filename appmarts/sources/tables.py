"""Parquet tables with atomic overwrite, append and upsert.

Spark's built-in overwrite deletes the old files before the new ones are in place. Here, each write
goes to a new directory and is then committed by logging the directories that make up the table. A
job that fails before the commit leaves the table unchanged, and writes never delete files::

    PATH/_commits/0000000002.json
    PATH/_data/write=3f9c.../local_date=2022-01-09/part-....parquet

Dates are collected as strings: they come from client clocks and can exceed year 9999, the maximum
for a Python ``date``.
"""

from collections import Counter
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from appmarts.operators.joins import broadcast_if_small, join_null_safe
from appmarts.scratch import resolve_output_dir
from appmarts.session import temporary_default
from appmarts.sources.files import Journal, delete_if_owned, list_names, new_folder_path
from appmarts.sources.schemas import SchemaMismatch

Days = Iterable[date | str | None]

# Each append adds a directory to a partition. The partition is compacted at this threshold.
MAX_FOLDERS_PER_DAY = 32

# Without rebalancing, a task keeps one file open per partition. At this limit, it falls back to
# sorting the remaining rows.
MAX_OPEN_FILES = 40

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Table:
    """A Parquet table backed by a commit log. Methods that take days require date partitioning.

    Every write accepts commit metadata as ``notes``, such as the last ingested shard. It is
    committed atomically with the data, so a restarted job knows exactly what has been processed.
    If a schema is declared via ``columns``, the table reads as empty before the first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        columns: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self._declared = StructType.fromDDL(columns) if columns else None
        self._data = f"{path}/_data"
        self._journal = Journal(spark, f"{path}/_commits")
        self._state = self._journal.latest() or {"folders": [], "notes": {}}
        self.partition_by = self._state.get("partition_by", partition_by)
        if partition_by not in (None, self.partition_by):
            raise SchemaMismatch(f"{path} is not partitioned by {partition_by}")

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit, even an empty one."""
        return "schema" in self._state

    @property
    def schema(self) -> StructType | None:
        """The committed schema, or the declared schema before the first write."""
        return (
            StructType.fromJson(self._state["schema"])
            if self.exists
            else self._declared
        )

    @property
    def notes(self) -> dict:
        """The commit metadata, with the latest value for each key."""
        return self._state["notes"]

    def days(self) -> set[str | None]:
        """Return the values of all non-empty partitions."""
        return {_parse_partition_value(folder) for folder in self._state["folders"]}

    def last_changed_days(self) -> set[str | None]:
        """Return the partitions that the latest commit appended to, overwrote or emptied."""
        return {
            _parse_partition_value(folder) for folder in self._state.get("changed", [])
        }

    def folders(self, days: Days | None = None) -> list[str]:
        """Return the table's active Parquet directories, optionally limited to ``days``."""
        selected = self._state["folders"]
        if days is not None:
            partitions = _to_partition_values(days)
            selected = [
                folder
                for folder in selected
                if _parse_partition_value(folder) in partitions
            ]
        return [f"{self._data}/{folder}" for folder in selected]

    def retired_folders(self) -> list[str]:
        """Return directories from superseded or uncommitted writes, for retention cleanup."""
        write_dirs = list_names(self.spark, self._data)
        all_folders = {
            folder for write_dir in write_dirs for folder in self._folders_of(write_dir)
        }
        return [
            f"{self._data}/{folder}"
            for folder in sorted(all_folders - set(self._state["folders"]))
        ]

    def erase_retired(self) -> list[str]:
        """Delete this run's fully unreferenced writes and return the remaining stale directories."""
        active_dirs = {folder.partition("/")[0] for folder in self._state["folders"]}
        write_dirs = list_names(self.spark, self._data)
        stale_dirs = [
            f"{self._data}/{name}" for name in write_dirs if name not in active_dirs
        ]
        unowned_dirs = [
            folder for folder in stale_dirs if not delete_if_owned(self.spark, folder)
        ]
        return unowned_dirs + [
            f for f in self.retired_folders() if not f.startswith(tuple(unowned_dirs))
        ]

    def read(self, days: Days | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``days``. Later writes do not affect it."""
        if self.schema is None:
            raise FileNotFoundError(f"no table has been committed at {self.path}")
        reader = self.spark.read.schema(self.schema)
        if folders := self.folders(days):
            reader = reader.option("basePath", self._data)
        return reader.parquet(*folders).select(*self.schema.names)

    def check_schema(self, df: DataFrame) -> None:
        """Raise ``SchemaMismatch`` if ``df`` does not match the table schema."""
        if self.schema is not None:
            expected = self.schema.simpleString()
            actual = df.schema.simpleString()
            if expected != actual:
                raise SchemaMismatch(f"{self.path} has {expected}, not {actual}")

    def replace(self, df: DataFrame, **notes) -> None:
        """Overwrite the table with ``df`` and replace all commit metadata with ``notes``."""
        self._commit(df, [], notes, rebalance=True)

    def append(self, df: DataFrame, **notes) -> None:
        """Append ``df`` to the table, compacting partitions fragmented by repeated appends."""
        self.check_schema(df)
        folder_counts = Counter(
            map(
                _parse_partition_value,
                self._state["folders"] if self.partition_by else [],
            )
        )
        fragmented_days = [
            day for day, count in folder_counts.items() if count >= MAX_FOLDERS_PER_DAY
        ]
        self.replace_days(
            df.union(self.read(fragmented_days)) if fragmented_days else df,
            fragmented_days,
            **notes,
        )

    def replace_days(
        self, df: DataFrame, days: Days, rebalance: bool = True, **notes
    ) -> None:
        """Drop the partitions in ``days`` and append ``df``, without rewriting other partitions.

        Data read from daily files does not need ``rebalance``. Without it, each task writes one
        file per day and no shuffle is required.
        """
        self.check_schema(df)
        dropped_days = _to_partition_values(days)
        retained = [
            f
            for f in self._state["folders"]
            if not dropped_days or _parse_partition_value(f) not in dropped_days
        ]
        self._commit(df, retained, self.notes | notes, rebalance)

    def upsert(
        self,
        df: DataFrame,
        keys: DataFrame,
        candidate_days: Days | None = None,
        **notes,
    ) -> None:
        """Delete existing rows that match ``keys`` on all of its columns, then insert ``df``.

        Only partitions with deletes or inserts are rewritten. Pass ``candidate_days`` to prune the
        scan if the partitions that can contain matches are known. ``df`` is evaluated twice, so
        materialize it if it is expensive to compute.
        """
        keys = broadcast_if_small(keys)
        matched_df = join_null_safe(
            self.read(candidate_days), keys, keys.columns, "left_semi"
        )
        affected_days = collect_distinct_days(
            matched_df.unionByName(df), self.partition_by
        )
        retained_df = join_null_safe(
            self.read(affected_days), keys, keys.columns, "left_anti"
        )
        self.replace_days(retained_df.unionByName(df), affected_days, **notes)

    def _commit(
        self, df: DataFrame, kept: list[str], notes: dict, rebalance: bool
    ) -> None:
        target = new_folder_path(self._data, "write=")
        self._write(df, target, rebalance)
        folders = kept + self._folders_of(target.rpartition("/")[2])
        state = {
            "schema": df.schema.jsonValue(),
            "partition_by": self.partition_by,
            "folders": folders,
            "changed": sorted(set(folders) ^ set(self._state["folders"])),
            "notes": notes,
        }
        self._journal.add(state)
        self._state = state

    def _write(self, df: DataFrame, target: str, rebalance: bool) -> None:
        partition_col = self.partition_by
        if not partition_col:
            df.write.parquet(target)
        elif rebalance:
            # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
            df.hint("rebalance", partition_col).write.partitionBy(
                partition_col
            ).parquet(target)
        else:
            # Without concurrent writers, each task would first sort and spill all of its rows.
            max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
            with temporary_default(
                df.sparkSession, max_writers_key, str(MAX_OPEN_FILES)
            ):
                df.write.partitionBy(partition_col).parquet(target)

    def _folders_of(self, write_dir: str) -> list[str]:
        if not self.partition_by:
            return [write_dir]
        names = list_names(self.spark, f"{self._data}/{write_dir}")
        return [
            f"{write_dir}/{name}"
            for name in names
            if name.startswith(f"{self.partition_by}=")
        ]


def open_table(
    spark: SparkSession,
    output_dir: str | None,
    name: str,
    partition_by: str | None = None,
) -> Table:
    """Open table ``name`` in ``output_dir``, or a new scratch table if no directory is given."""
    return Table(spark, f"{resolve_output_dir(spark, output_dir)}/{name}", partition_by)


def publish(
    df: DataFrame, output_dir: str | None, name: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite table ``name`` with ``df`` and return the committed snapshot."""
    table = open_table(df.sparkSession, output_dir, name, partition_by)
    table.replace(df)
    return table.read()


def collect_distinct_days(df: DataFrame, day: str) -> set[str | None]:
    """Return a date column's distinct values. Their low cardinality makes them safe to collect."""
    return {row[0] for row in df.select(F.col(day).cast("string")).distinct().collect()}


def _to_partition_values(days: Days) -> set[str | None]:
    return {None if day is None else str(day) for day in days}


def _parse_partition_value(folder: str) -> str | None:
    value = folder.rpartition("=")[2]
    return None if value == _NULL_PARTITION else value
