"""Skew-resistant window aggregates that avoid shuffling all rows of a key to one task.

A plain ``Window.partitionBy(key)`` sorts a hot key, such as a crawler's events or an order desk's
orders, on a single core. These operators split each key into buckets, aggregate within each
bucket, and exchange only one partial aggregate row per bucket.

Aggregations are passed in ``folds`` as ``{output column: (aggregate function, input expression)}``.
The function must be able to merge its own partial results, like ``F.sum``, ``F.min`` or ``F.max``.
These cover the common window functions: a row number is a sum of ones, ``lag`` and as-of lookups
are the maximum preceding struct, and ``lead`` is the minimum following struct.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from appmarts.operators.joins import join_null_safe
from appmarts.scratch import materialize

AggregateSpecs = Mapping[str, tuple[Callable[[str], Column], Column]]

NUM_SALT_BUCKETS = 1024


def over_preceding(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    folds: AggregateSpecs,
    bucket: Column | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each key; the first row gets null.

    ``order`` sorts ascending with nulls first, and null keys form a group. By default, rows are
    range-partitioned by sampling, which suits any distribution but costs a shuffle and a checkpoint.
    For the largest tables, pass ``bucket`` to avoid both. It must be non-decreasing along ``order``
    and split each key into small groups, like the five-minute slot of a timestamp.
    """
    return _with_running_aggregates(rows, keys, order, folds, bucket, F.asc)


def over_following(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    folds: AggregateSpecs,
    bucket: Column | None = None,
) -> DataFrame:
    """Like ``over_preceding``, but aggregate over the following rows."""
    return _with_running_aggregates(rows, keys, order, folds, bucket, F.desc)


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], folds: AggregateSpecs, spread_by: str
) -> DataFrame:
    """Add per-key aggregates to each row, salting on ``spread_by``, which should vary within a key."""
    salted = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.lit(NUM_SALT_BUCKETS))
    )
    partial_aggs = _aggregate_by_keys(
        _with_aggregate_inputs(salted, folds), [*keys, "_salt"], folds
    )
    group_aggs = _aggregate_over_window(partial_aggs, folds, Window.partitionBy(*keys))
    return join_null_safe(salted, group_aggs, [*keys, "_salt"]).drop("_salt")


def get_earliest_rows(rows: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return the rows with the earliest non-null ``time_col`` for each key, including ties.

    Spark also applies a ``rank`` filter before the shuffle, so each task shuffles only its own
    earliest rows for a key.
    """
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(time_col))
    ranked = rows.filter(F.col(time_col).isNotNull()).withColumn("_place", rank)
    return ranked.filter(F.col("_place") == 1).drop("_place")


def get_latest_row(rows: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version_col``.

    As in ``get_earliest_rows``, Spark also applies the filter before the shuffle.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc(version_col))
    )
    return (
        rows.withColumn("_place", row_number)
        .filter(F.col("_place") == 1)
        .drop("_place")
    )


def _with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    folds: AggregateSpecs,
    bucket: Column | None,
    direction: Callable[[str], Column],
) -> DataFrame:
    if bucket is None:
        partitioned = rows.repartitionByRange(*keys, *order)
        rows = materialize(partitioned.withColumn("_bucket", F.spark_partition_id()))
    else:
        rows = rows.withColumn("_bucket", bucket)
    rows = _with_aggregate_inputs(rows, folds)
    frame = (Window.unboundedPreceding, -1)

    key_window = (
        Window.partitionBy(*keys).orderBy(direction("_bucket")).rowsBetween(*frame)
    )
    prefix_aggs = _aggregate_over_window(
        _aggregate_by_keys(rows, [*keys, "_bucket"], folds), folds, key_window
    )
    prefix_aggs = prefix_aggs.dropna(how="all", subset=list(folds))

    # Seed each bucket with the aggregate of the prior buckets, as an extra row that sorts first.
    seeded = rows.withColumn("_own", F.lit(True)).unionByName(
        prefix_aggs.withColumn("_own", F.lit(False)), allowMissingColumns=True
    )
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(
        "_own", *map(direction, order)
    )
    return (
        _aggregate_over_window(seeded, folds, bucket_window.rowsBetween(*frame))
        .filter("_own")
        .drop("_own", "_bucket")
    )


def _with_aggregate_inputs(rows: DataFrame, folds: AggregateSpecs) -> DataFrame:
    return rows.withColumns({name: expr for name, (_, expr) in folds.items()})


def _aggregate_by_keys(
    rows: DataFrame, keys: Sequence[str], folds: AggregateSpecs
) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *[agg_fn(name).alias(name) for name, (agg_fn, _) in folds.items()]
    )


def _aggregate_over_window(
    rows: DataFrame, folds: AggregateSpecs, window: WindowSpec
) -> DataFrame:
    return rows.withColumns(
        {name: agg_fn(name).over(window) for name, (agg_fn, _) in folds.items()}
    )
