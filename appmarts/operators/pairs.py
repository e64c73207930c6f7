"""Skew-resistant joins for the few outputs that consist of row pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appmarts.operators.joins import broadcast_if_small, join_null_safe

# Up to this many matches per row, a join's output is about as evenly distributed as its input.
MAX_UNTILED_FAN_OUT = 16

TILE_ROWS = 128
TILES_PER_TASK = 64
MIN_TASKS = 32


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left join, distributing skewed many-to-many keys across tasks.

    Adaptive query execution only sees a join's inputs, which can be small even when the output is
    large. Rows of a skewed key are split into tiles, and each tile pair gets its own join key.
    ``right`` is counted first and should be cheap to read twice. ``left`` is read again only if
    some non-null key is frequent in ``right``.
    """
    keys, left_count, right_count = list(keys), F.col("left_rows"), F.col("right_rows")
    right_key_counts = right.groupBy(*keys).agg(F.count("*").alias("right_rows"))
    keys_not_null = F.least(F.lit(True), *[F.col(key).isNotNull() for key in keys])
    frequent_keys = right_key_counts.filter(
        keys_not_null & (right_count > MAX_UNTILED_FAN_OUT)
    )
    if frequent_keys.isEmpty():
        return left.join(right, keys, how)

    skewed_keys = (
        left.groupBy(*keys)
        .agg(F.count("*").alias("left_rows"))
        .join(frequent_keys, keys)
        .filter(left_count * right_count > TILE_ROWS**2)
        .select(*keys, F.ceil(left_count / TILE_ROWS), F.ceil(right_count / TILE_ROWS))
        .toDF(*keys, "left_tiles", "right_tiles")
    )
    num_tile_pairs = skewed_keys.agg(
        F.sum(F.col("left_tiles") * F.col("right_tiles"))
    ).first()[0]
    if not num_tile_pairs:
        return left.join(right, keys, how)

    skewed_keys, num_tasks = broadcast_if_small(skewed_keys), max(
        num_tile_pairs // TILES_PER_TASK, MIN_TASKS
    )
    untiled = left.join(skewed_keys, keys, "left_anti").join(right, keys, how)
    tile_keys = [*keys, "left_tile", "right_tile"]
    left_tiled, right_tiled = (
        _replicate_to_tiles(df, skewed_keys, keys, side, other_side).repartition(
            num_tasks, *tile_keys
        )
        for df, side, other_side in ((left, "left", "right"), (right, "right", "left"))
    )
    copies = F.explode(
        F.sequence(F.lit(1), F.col("left_copies") * F.col("right_copies"))
    )
    tiled = left_tiled.join(right_tiled.hint("merge"), tile_keys).withColumn(
        "copy", copies
    )
    return untiled.union(tiled.select(*untiled.columns))


def _replicate_to_tiles(
    df: DataFrame, skewed_keys: DataFrame, keys: list[str], side: str, other_side: str
) -> DataFrame:
    """Assign one side's skewed rows to tiles and replicate them for each tile of the other side.

    Duplicate rows are distributed round-robin across tiles.
    """
    row_counts = (
        df.join(skewed_keys, keys)
        .groupBy(*df.columns, "left_tiles", "right_tiles")
        .count()
    )
    num_parts = F.least("count", f"{side}_tiles")
    part = F.col("part")
    first_tile = F.pmod(F.xxhash64(*df.columns), f"{side}_tiles")
    return row_counts.withColumn(
        "part", F.explode(F.sequence(F.lit(0), num_parts - 1))
    ).select(
        *df.columns,
        F.pmod(first_tile + part, f"{side}_tiles").alias(f"{side}_tile"),
        F.ceil((F.col("count") - part) / num_parts).alias(f"{side}_copies"),
        F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_tiles") - 1)).alias(
            f"{other_side}_tile"
        ),
    )


def tiled_pairs(
    df: DataFrame, group_col: str, key_col: str, tile_size: int
) -> DataFrame:
    """Return all row pairs per group as structs ``a`` and ``b``, where ``a`` has the smaller key.

    Each group is hashed into tiles of about ``tile_size`` rows, and each tile pair gets its own
    join key. No join key receives more than two tiles of rows, regardless of group size.
    """
    tile_counts = (
        df.groupBy(group_col)
        .count()
        .filter(F.col("count") > 1)
        .select(group_col, F.ceil(F.col("count") / tile_size).alias("tiles"))
    )
    tiled = join_null_safe(df, tile_counts, [group_col]).select(
        group_col,
        F.struct(*[name for name in df.columns if name != group_col]).alias("row"),
        F.pmod(F.xxhash64(key_col), "tiles").alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"),
    )
    # Use a sort-merge join: a broadcast join would build all pairs in a small input's few tasks.
    right = tiled.toDF(group_col, "b", "tile_b", "tile_a").hint("merge")
    return (
        tiled.toDF(group_col, "a", "tile_a", "tile_b")
        .join(right, [group_col, "tile_a", "tile_b"])
        .filter(F.col("a")[key_col] < F.col("b")[key_col])
        .select(group_col, "a", "b")
    )
