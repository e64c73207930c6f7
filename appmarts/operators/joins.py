"""Null-safe joins, salted joins and size-checked broadcasts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appmarts.scratch import materialize

BROADCAST_BYTES = 32 * 1024 * 1024
NUM_SALT_BUCKETS = 1024


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match each other.

    Also use this to join a per-key aggregate back to skewed rows. A plain join would reuse the
    aggregate's shuffle, and adaptive query execution splits a hot key only if both sides are
    shuffled for the join itself, as they are here.
    """
    aliases = {key: f"_right_{key}" for key in join_keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_salted(
    left: DataFrame,
    right: DataFrame,
    join_key: str,
    placeholders: Sequence[str],
    salt_source: Column,
) -> DataFrame:
    """Perform a left join, salting left rows whose key is null or one of the ``placeholders``.

    The salt is derived from the integer column ``salt_source``. Right rows with a placeholder key
    are replicated to every salt bucket, so the result is the same as a plain left join.
    """
    is_placeholder = F.col(join_key).isin(*placeholders)
    salt = F.when(
        F.col(join_key).isNull() | is_placeholder,
        F.pmod(salt_source, NUM_SALT_BUCKETS).cast("int"),
    )
    salts = F.sequence(
        F.lit(0), F.when(is_placeholder, NUM_SALT_BUCKETS - 1).otherwise(0)
    )
    return (
        left.withColumn("_salt", salt.otherwise(0))
        .join(right.withColumn("_salt", F.explode(salts)), [join_key, "_salt"], "left")
        .drop("_salt")
    )


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if it measures at most ``max_bytes``.

    Spark overestimates the size of join outputs and would otherwise shuffle the large side. A table
    over the limit falls back to that shuffle join, where skewed partitions are split.
    """
    df = materialize(df)
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size_bytes <= max_bytes else df


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep the rows of ``df`` that match ``keys_df``, avoiding a shuffle for small key sets."""
    return join_null_safe(
        df, broadcast_if_small(keys_df.distinct()), keys_df.columns, "left_semi"
    )
