"""Shared streaming job logic: starting, resuming, and replaying a stored table as a stream.

Rows can arrive weeks late and must still be counted, so no watermark can finalize a window. History
is therefore kept in date-partitioned tables instead of the state store: a batch reads only the
affected partitions, and old partitions add no overhead until late data arrives for them.

Each table commits the batch ID atomically with its data, which makes writes idempotent. When Spark
retries a batch after a failure, tables that have already committed it are skipped.
"""

import uuid
from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from appmarts.scratch import materialize, resolve_output_dir
from appmarts.sources.files import Journal
from appmarts.sources.inputs import read_input
from appmarts.sources.schemas import INPUT_SCHEMAS
from appmarts.sources.tables import Table

# The column that gives the original arrival order of each input table.
ARRIVAL_COLUMNS = {
    "app_events": "event_date",
    "shop_events": "event_date",
    "order_changes": "changed_at",
    "installs_ios": "event_time",
    "installs_android": "event_time",
}

REPLAY_BATCHES = 3

# Approximate micro-batch size per input when processing a backlog.
BATCH_BYTES = 16 * 2**30

# Spark ignores files modified more than maxFileAge (one week by default) before the newest file.
_UNLIMITED_FILE_AGE = f"{365 * 10**6}d"


def has_batch(table: Table, batch_id: int) -> bool:
    """Return whether the table has already committed this batch."""
    last_batch_id = table.notes.get("batch", -1)
    # Spark only retries the latest batch. Skipping an earlier batch ID would drop new rows.
    if last_batch_id > batch_id:
        raise RuntimeError(
            f"{table.path} is ahead of its stream; has the checkpoint been lost?"
        )
    return last_batch_id == batch_id


class StreamJob(ABC):
    """Base class for a streaming query whose checkpoint and tables share an output directory."""

    name: str
    inputs: tuple[str, ...]
    output_mode = "append"

    def __init__(self, spark: SparkSession, output_dir: str | None):
        self.spark = spark
        self.folder = f"{resolve_output_dir(spark, output_dir)}/{self.name}"

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming transformation of the ``inputs``."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of prepared rows to the tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the job's tables."""

    def table(self, name: str, columns: str, partition_by: str | None = None) -> Table:
        """Open a table in this job's directory."""
        return Table(self.spark, f"{self.folder}/{name}", partition_by, columns)

    def start(
        self, *streams: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query, using ``trigger_interval`` if set or else ``availableNow``."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.apply)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, landing_dir: str, path_glob: str = "") -> None:
        """Process new Parquet files under ``landing_dir/INPUT/path_glob``, then stop."""
        streams = [
            self.spark.readStream.schema(INPUT_SCHEMAS[name])
            .options(recursiveFileLookup=True, maxFileAge=_UNLIMITED_FILE_AGE)
            .option("maxBytesPerTrigger", BATCH_BYTES)
            .parquet(f"{landing_dir}/{name}/{path_glob}")
            for name in self.inputs
        ]
        self.start(*streams).awaitTermination()

    def replay(self, input_dir: str, num_batches: int = REPLAY_BATCHES) -> None:
        """Backfill the job by replaying the stored inputs in arrival order.

        The query stops after each replay batch and resumes from its checkpoint for the next. A
        subsequent call completes the previous replay, then processes any newly added input rows.
        """
        journal = Journal(self.spark, f"{self.folder}/replay")
        staged_dirs = (journal.latest() or {"landing_dirs": []})["landing_dirs"]
        pending = {
            name: read_input(self.spark, input_dir, name) for name in self.inputs
        }
        if staged_dirs:
            self.catch_up(staged_dirs[-1])
            for name, df in pending.items():
                reader = self.spark.read.schema(df.schema).option(
                    "recursiveFileLookup", True
                )
                replayed_df = reader.parquet(
                    *[f"{folder}/{name}" for folder in staged_dirs]
                )
                pending[name] = materialize(df.exceptAll(replayed_df))
            if all(df.isEmpty() for df in pending.values()):
                return

        landing_dir = f"{journal.folder}/{uuid.uuid4().hex}"
        for name, df in pending.items():
            batched_df = df.withColumn(
                "delivery", _assign_replay_batch(df, ARRIVAL_COLUMNS[name], num_batches)
            )
            batched_df.write.partitionBy("delivery").parquet(f"{landing_dir}/{name}")
        journal.add({"landing_dirs": [*staged_dirs, landing_dir]})
        for batch_index in range(num_batches):
            # Use a glob, which is allowed to match nothing: an empty batch has no directory.
            self.catch_up(landing_dir, f"*={batch_index}")

    def run(self, input_dir: str, landing_dir: str | None) -> DataFrame:
        """Process ``landing_dir`` if given, otherwise replay ``input_dir``, and return the result."""
        if landing_dir:
            self.catch_up(landing_dir)
        else:
            self.replay(input_dir)
        return self.result()


def _assign_replay_batch(df: DataFrame, arrival_col: str, num_batches: int) -> Column:
    """Return each row's batch index, splitting on day boundaries into roughly equal batches."""
    day = F.unix_date(F.col(arrival_col).cast("date"))
    probabilities = [i / num_batches for i in range(1, num_batches)]
    upper_bounds = df.select(day.alias("day")).approxQuantile(
        "day", probabilities, 0.01
    )
    return sum(((day > bound).cast("int") for bound in upper_bounds), F.lit(0))
