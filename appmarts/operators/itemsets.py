"""Frequent itemset mining with a maximum itemset size.

MLlib's FP-growth has no size limit, so a few copies of one large basket make it enumerate every
subset of that basket. This module applies the same pattern growth, one itemset size at a time.

The input has one row per distinct basket, with its sorted ``items`` and its frequency in
``baskets``. A *branch* is a prefix itemset (``items``) and the basket suffix after it (``rest``).
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appmarts.operators.joins import join_null_safe
from appmarts.scratch import materialize


def min_support_count(min_support: float, total: int) -> int:
    """Convert relative support to a minimum count out of ``total`` without floating-point error."""
    return math.ceil(Fraction(str(min_support)) * total)


def find_frequent_itemsets(
    baskets: DataFrame, min_count: int, max_size: int
) -> list[DataFrame]:
    """Return the sorted itemsets found in at least ``min_count`` baskets, for each size from 1.

    An itemset is only extended by items that are frequent with its prefix, so infrequent items
    never generate candidates. Counts are pre-aggregated before each shuffle.
    """
    basket_items = baskets.select(F.explode("items").alias("item"), "baskets")
    itemsets_by_size = [
        _filter_frequent(basket_items.withColumn("items", F.array("item")), min_count)
    ]
    branches = _init_branches(baskets, itemsets_by_size[0])
    for _ in range(2, max_size + 1):
        # Merging duplicate branches also distributes a large basket's branches across all tasks.
        branches = materialize(
            _extend_branches(branches)
            .filter(F.size("rest") > 0)
            .groupBy("items", "rest")
            .agg(F.sum("baskets").alias("baskets"))
        )
        itemsets_by_size.append(_filter_frequent(_extend_branches(branches), min_count))
        branches = _prune_branches(branches, itemsets_by_size[-1])
    return itemsets_by_size


def find_frequent_pairs(baskets: DataFrame, min_count: int) -> DataFrame:
    """Find frequent pairs ``a`` < ``b`` with counts ``baskets``, ``baskets_a``, ``baskets_b``."""
    singletons, pairs = find_frequent_itemsets(baskets, min_count, max_size=2)
    item_counts = singletons.select(F.get("items", 0), "baskets")
    return (
        pairs.select(
            F.get("items", 0).alias("a"), F.get("items", 1).alias("b"), "baskets"
        )
        .join(item_counts.toDF("a", "baskets_a"), "a")
        .join(item_counts.toDF("b", "baskets_b"), "b")
    )


def _filter_frequent(candidates: DataFrame, min_count: int) -> DataFrame:
    support_counts = candidates.groupBy("items").agg(F.sum("baskets").alias("baskets"))
    return materialize(support_counts.filter(F.col("baskets") >= min_count))


def _init_branches(baskets: DataFrame, frequent_items: DataFrame) -> DataFrame:
    """Create one branch per basket, with an empty prefix and its frequent items as the suffix."""
    return (
        baskets.withColumn("basket", F.md5(F.to_json("items")))
        .select("basket", "baskets", F.explode("items").alias("item"))
        .join(
            frequent_items.select(F.get("items", 0).alias("item")), "item", "left_semi"
        )
        .groupBy("basket", "baskets")
        .agg(F.sort_array(F.collect_list("item")).alias("rest"))
        .select(F.slice("rest", 1, 0).alias("items"), "rest", "baskets")
    )


def _extend_branches(branches: DataFrame) -> DataFrame:
    """Extend the prefix by each suffix item in turn, keeping later items as the new suffix."""
    return branches.select("*", F.posexplode("rest").alias("position", "item")).select(
        F.array_append("items", F.col("item")).alias("items"),
        F.slice("rest", F.col("position") + 2, F.size("rest")).alias("rest"),
        "baskets",
    )


def _prune_branches(branches: DataFrame, frequent_itemsets: DataFrame) -> DataFrame:
    """Keep only the suffix items that extend the prefix to a frequent itemset."""
    extensions = frequent_itemsets.groupBy(
        F.slice("items", 1, F.size("items") - 1).alias("items")
    ).agg(F.collect_list(F.element_at("items", -1)).alias("allowed"))
    return join_null_safe(branches, extensions, ["items"]).select(
        "items", F.array_intersect("rest", "allowed").alias("rest"), "baskets"
    )
