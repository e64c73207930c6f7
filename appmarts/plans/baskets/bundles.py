"""Product pair affinity and frequent itemsets in order baskets."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.jobs import job
from appmarts.operators.itemsets import (
    find_frequent_itemsets,
    min_support_count,
    find_frequent_pairs,
)
from appmarts.plans.orders.delivered import delivered
from appmarts.plans.sales.lines import basket
from appmarts.scratch import materialize
from appmarts.sources.inputs import read_input


def count_distinct_baskets(orders: DataFrame) -> tuple[DataFrame, int]:
    """Return the ``baskets`` count per non-empty set of ``items``, and the sum of those counts."""
    basket_counts = materialize(
        orders.groupBy(basket().alias("items")).agg(F.count("*").alias("baskets"))
    )
    non_empty = basket_counts.filter(F.array_size("items") > 0)
    return non_empty, non_empty.agg(F.sum("baskets")).first()[0] or 0


def compute_pair_affinity(orders: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Compute confidence and lift for product pairs found in at least ``min_baskets`` baskets."""
    baskets, total_baskets = count_distinct_baskets(delivered(orders))
    pair_count = F.col("baskets")
    count_a = F.col("baskets_a")
    count_b = F.col("baskets_b")
    return find_frequent_pairs(baskets, min_baskets).select(
        F.col("a").alias("product_a"),
        F.col("b").alias("product_b"),
        pair_count,
        (pair_count / count_a).alias("confidence_a_to_b"),
        (pair_count / count_b).alias("confidence_b_to_a"),
        (pair_count / count_a * total_baskets / count_b).alias("lift"),
    )


def frequent_bundles(
    orders: DataFrame,
    min_baskets: int = 5,
    min_support: float = 0.001,
    max_size: int = 4,
) -> DataFrame:
    """Find itemsets of size 2 to ``max_size`` that meet both ``min_baskets`` and ``min_support``."""
    baskets, total_baskets = count_distinct_baskets(delivered(orders))
    min_count = max(min_baskets, min_support_count(min_support, total_baskets))
    _, *bundles = find_frequent_itemsets(baskets, min_count, max_size)
    return reduce(DataFrame.unionByName, bundles).select(
        F.array_join("items", ",").alias("items"),
        F.size("items").alias("size"),
        "baskets",
        F.try_divide("baskets", F.lit(total_baskets)).alias("support"),
    )


@job
def basket_pair_affinity(
    spark: SparkSession, input_dir: str, min_baskets: int = 3
) -> DataFrame:
    """Find product pairs bought together, with confidence and lift, for cross-selling."""
    return compute_pair_affinity(
        read_input(spark, input_dir, "shop_orders"), min_baskets
    )


@job
def frequent_baskets(
    spark: SparkSession,
    input_dir: str,
    min_baskets: int = 5,
    min_support: float = 0.001,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets as candidates for product bundles like the welcome pack."""
    orders = read_input(spark, input_dir, "shop_orders")
    return frequent_bundles(orders, min_baskets, min_support, max_size)
