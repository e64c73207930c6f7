"""Read corpus tables and match documents by text digest.

IDs may be null or duplicated, so operators that split texts use a digest of the text as their key.
This also lets exact duplicates share one result.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.operators.joins import broadcast_if_small, join_null_safe
from appmarts.session import apply_defaults

# Spark's default 64 MB batches are buffered several times: in the JVM, in Python and off-heap.
ARROW_BATCH = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the library's SQL defaults and a small Arrow batch size, unless already configured."""
    for key, value in ARROW_BATCH.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return apply_defaults(spark)


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Prepare the session and read ``{name}.parquet`` from ``input_dir``."""
    return prepare_session(spark).read.parquet(f"{input_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def text_digest() -> Column:
    """Return ``digest``, the first 128 bits of the SHA-256 of ``text``, treating null as empty."""
    return F.unhex(F.sha2(text_or_empty(), 256).substr(1, 32)).alias("digest")


def exclude_by_digest(docs: DataFrame, digests: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``digests`` on the text digest, keeping all ``docs`` columns."""
    keyed_df = docs.select(F.struct("*").alias("row"), text_digest())
    excluded_digests = broadcast_if_small(digests.select("digest"))
    return join_null_safe(keyed_df, excluded_digests, ["digest"], "left_anti").select(
        "row.*"
    )
