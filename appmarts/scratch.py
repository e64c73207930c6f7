"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Everything kept there outlives the loss of any executor.
"""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from appmarts.session import is_local


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only a local session may leave it unconfigured."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = _get_local_temp_dir()
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a unique path under the shared directory."""
    return output_dir or f"{get_shared_dir(spark)}/run-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` and truncate its lineage. Use for results read more than once."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_to_table(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Use instead of ``materialize`` in iterative jobs.

    A checkpoint retains Spark's size estimate, which every join multiplies. After a dozen
    iterations it has millions of digits and planning stalls. A table resets it to the actual size.
    """
    spark = df.sparkSession
    path = f"{get_shared_dir(spark)}/pass-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _get_local_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="appmarts-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
