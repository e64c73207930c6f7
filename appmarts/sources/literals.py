"""Build small DataFrames from Python literals."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Embed rows as query plan literals, since ``createDataFrame`` would start Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    structs = [F.struct(*map(F.lit, row)).cast(schema) for row in rows]
    return spark.tvf.inline(F.array(*structs).cast(ArrayType(schema)))
