"""Readers and schema validation for the input tables.

The input directory contains ``NAME.parquet`` for each table, as a single file or a directory. Event
tables should be partitioned by ``event_date`` so that shard filters benefit from partition pruning.
If a loader has committed a table ``NAME`` in the directory, that table takes precedence.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from appmarts.sources.schemas import INPUT_SCHEMAS, SchemaMismatch
from appmarts.sources.tables import Table


def read_input(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return _read(spark, spark.read.schema(INPUT_SCHEMAS[name]), f"{input_dir}/{name}")


def read_inputs(spark: SparkSession, input_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables in the given order."""
    return [read_input(spark, input_dir, name) for name in names]


def filter_shard_range(
    events: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Filter events to the daily shards from ``start_date`` to ``end_date``, inclusive."""
    return events.filter(F.col("event_date").between(start_date, end_date))


def exclude_shards(events: DataFrame, processed_shards: Iterable[str]) -> DataFrame:
    """Filter out ``processed_shards`` without scanning their files."""
    return events.filter(
        ~F.col("event_date").cast("string").isin(sorted(processed_shards))
    )


def validate_inputs(spark: SparkSession, input_dir: str, names: Iterable[str]) -> None:
    """Validate inputs against their declared schemas, raising ``SchemaMismatch`` with all errors.

    Reading with a declared schema would silently fill a missing column with nulls. Extra columns
    are allowed.
    """
    errors = []
    for name in names:
        try:
            actual_types = dict(_read(spark, spark.read, f"{input_dir}/{name}").dtypes)
        except AnalysisException as exc:
            errors.append(f"{name} cannot be read ({exc.getCondition()})")
            continue
        errors += [
            f"{name}.{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
            for column, expected_type in read_input(spark, input_dir, name).dtypes
            if actual_types.get(column) != expected_type
        ]
    if errors:
        raise SchemaMismatch("; ".join(errors))


def _read(spark: SparkSession, reader: DataFrameReader, path: str) -> DataFrame:
    table = Table(spark, path)
    return table.read() if table.exists else reader.parquet(f"{path}.parquet")
