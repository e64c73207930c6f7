"""Exact medians and percentiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in the memory of one task. This module
first builds a coarse histogram to find the bins that contain the target ranks, then sorts only
those bins.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from appmarts.operators.joins import join_null_safe

# Histogram bins (bands) are evenly spaced on a log scale, each about 0.4% wide.
_BANDS_PER_LOG_UNIT = 256


def compute_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    weight: str | None = None,
) -> DataFrame:
    """Compute the median for each key that has a non-null value.

    For an even count, the two middle values are averaged. ``weight`` names an optional column of
    frequency weights.
    """
    median_ranks = {
        "_low": lambda n: F.floor((n + 1) / 2),
        "_high": lambda n: F.floor(n / 2) + 1,
    }
    middle_values = _values_at_ranks(df, keys, value_col, median_ranks, weight)
    return middle_values.select(
        *keys, ((F.col("_low") + F.col("_high")) / 2).alias(output_col)
    )


def compute_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute nearest-rank percentiles per key, specified as ``{output column: percent}``."""

    def make_rank_fn(percent: int) -> Callable[[Column], Column]:
        return lambda n: F.greatest(F.ceil(n * percent / 100), F.lit(1))

    rank_fns = {name: make_rank_fn(percent) for name, percent in percentiles.items()}
    return _values_at_ranks(df, keys, value_col, rank_fns)


def _values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    rank_fns: Mapping[str, Callable[[Column], Column]],
    weight: str | None = None,
) -> DataFrame:
    """Return each key's values at the 1-based ranks ``rank_fns`` derive from its value count."""
    bin_index = F.floor(
        F.signum(value_col) * F.log1p(F.abs(value_col)) * _BANDS_PER_LOG_UNIT
    )
    value_counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.sum(weight or F.lit(1)).alias("_rows"))
        .withColumn("_band", bin_index)
    )

    key_window = Window.partitionBy(*keys)
    running_count = F.sum("_rows").over(key_window.orderBy("_band"))
    target_ranks = {name: rank_fn(F.col("_all")) for name, rank_fn in rank_fns.items()}
    target_bins = (
        value_counts.groupBy(*keys, "_band")
        .agg(F.sum("_rows").alias("_rows"))
        .withColumns(
            {
                "_below": running_count - F.col("_rows"),
                "_all": F.sum("_rows").over(key_window),
            }
        )
        .filter(
            F.exists(
                F.array(*target_ranks.values()),
                lambda rank: (rank - F.col("_below")).between(1, F.col("_rows")),
            )
        )
        .drop("_rows")
    )

    bin_window = Window.partitionBy(*keys, "_band").orderBy(value_col)
    ranked = join_null_safe(value_counts, target_bins, [*keys, "_band"]).withColumn(
        "_rank", F.col("_below") + F.sum("_rows").over(bin_window)
    )
    agg_exprs = [
        F.min(F.when(F.col("_rank") >= rank, F.col(value_col))).alias(name)
        for name, rank in target_ranks.items()
    ]
    return ranked.groupBy(*keys).agg(*agg_exprs)
