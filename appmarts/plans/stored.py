"""Jobs for inspecting tables written by other jobs."""

from pyspark.sql import DataFrame, SparkSession

from appmarts.jobs import job
from appmarts.sources.tables import Table


@job
def read_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the current rows of the table at ``input_dir``."""
    return Table(spark, input_dir).read()


@job
def table_folders(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the Parquet directories of the table at ``input_dir`` with an ``is_current`` flag.

    External tools read the current directories. A retention policy may delete the retired ones
    while no job is using the table.
    """
    table = Table(spark, input_dir)
    current = [(folder, True) for folder in table.folders()]
    retired = [(folder, False) for folder in table.retired_folders()]
    return spark.createDataFrame(current + retired, "folder string, is_current boolean")
