"""Product recommendations for each buyer, based on basket co-occurrence.

A product's score is its share of buyers, plus a boost for each associated product in the user's
purchase history. The association thresholds and weight are tuned on every run: the last weeks
before the cutoff are held out for validation, and the hyperparameters with the most hits are used.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from appmarts.jobs import job
from appmarts.models.fitting import publish_report
from appmarts.operators.itemsets import find_frequent_pairs
from appmarts.operators.joins import broadcast_if_small, filter_by_keys
from appmarts.operators.windows import over_preceding
from appmarts.plans.baskets.bundles import count_distinct_baskets
from appmarts.plans.orders.delivered import get_user_purchases
from appmarts.plans.sales.lines import basket
from appmarts.scratch import materialize
from appmarts.settings import LAST_SNAPSHOT
from appmarts.sources.inputs import read_input

logger = logging.getLogger(__name__)

# Pseudo-count added to a product's basket count to down-weight associations of rare products.
PRIOR_BASKETS = 20

# Length of the validation period, and the maximum number of its buyers sampled for tuning.
TUNING_DAYS = 21
TUNING_BUYERS = 5000

# A task can aggregate and rank about this many candidates in memory.
CANDIDATES_PER_TASK = 500_000

_ASSOCIATION_METRICS = ("strength", "together", "lift")


@dataclass(frozen=True)
class Hyperparameters:
    """Thresholds and weight for product associations.

    Products are associated if they co-occur in at least ``min_baskets`` baskets with a lift above
    ``min_lift``. ``weight`` scales the association boost relative to popularity.
    """

    min_baskets: int
    min_lift: float
    weight: float

    def relates(self) -> Column:
        """Return whether a row of ``find_product_associations`` meets the thresholds."""
        return (F.col("together") >= self.min_baskets) & (F.col("lift") > self.min_lift)


# Most conservative first, because ties resolve to the earliest entry.
PARAM_GRID = tuple(
    Hyperparameters(*values) for values in product((6, 3), (4, 2), (2, 6, 18))
)


def count_user_purchases(purchases: DataFrame) -> DataFrame:
    """Count the ``baskets`` containing each product, per user."""
    lines = purchases.select("user_id", F.explode(basket()).alias("product_id"))
    return lines.groupBy("user_id", "product_id").agg(F.count("*").alias("baskets"))


def rank_by_buyers(purchase_counts: DataFrame) -> DataFrame:
    """Compute each product's ``popularity`` (share of all buyers) and 1-based ``rank``."""
    total_buyers = purchase_counts.agg(F.count_distinct("user_id")).scalar()
    counts = purchase_counts.groupBy("product_id").agg((-F.count("*")).alias("order"))
    ranked = over_preceding(
        counts, [], ["order", "product_id"], {"ahead": (F.sum, F.lit(1))}
    )
    return ranked.select(
        "product_id",
        (-F.col("order") / total_buyers).alias("popularity"),
        (F.zeroifnull("ahead") + 1).alias("rank"),
    )


def find_product_associations(
    purchases: DataFrame, param_grid: Sequence[Hyperparameters]
) -> DataFrame:
    """Find the product associations that meet the thresholds of any entry in ``param_grid``.

    ``strength`` is how much ``product_id`` in a basket raises the probability of ``related``.
    """
    baskets, total_baskets = count_distinct_baskets(purchases)
    expected_count = F.col("baskets_a") / max(total_baskets, 1) * F.col("baskets_b")
    excess_count = F.col("baskets") - expected_count
    rules = [
        F.struct(
            F.col(antecedent).alias("product_id"),
            F.col(consequent).alias("related"),
            (excess_count / (F.col(f"baskets_{antecedent}") + PRIOR_BASKETS)).alias(
                "strength"
            ),
        )
        for antecedent, consequent in ("ab", "ba")
    ]
    pair_metrics = F.col("baskets").alias("together"), (
        F.col("baskets") / expected_count
    ).alias("lift")
    return (
        find_frequent_pairs(baskets, min(params.min_baskets for params in param_grid))
        .select(F.inline(F.array(*rules)), *pair_metrics)
        .filter(F.greatest(F.lit(False), *[params.relates() for params in param_grid]))
    )


def build_association_lists(ranking: DataFrame, associations: DataFrame) -> DataFrame:
    """Return each product's ``own`` rank with parallel arrays of ``related`` ranks and metrics."""
    ranks = ranking.select("product_id", "rank")
    links_by_product = (
        associations.join(ranks.toDF("related", "rank"), "related")
        .groupBy("product_id")
        .agg(F.collect_list(F.struct("rank", *_ASSOCIATION_METRICS)).alias("links"))
    )
    return ranks.join(links_by_product, "product_id", "left").select(
        "product_id",
        F.col("rank").alias("own"),
        F.coalesce("links.rank", F.array()).alias("related"),
        *[f"links.{name}" for name in _ASSOCIATION_METRICS],
    )


def generate_candidates(
    purchase_counts: DataFrame, association_lists: DataFrame, places: int
) -> DataFrame:
    """Generate rows for each user's purchased, associated and popular products, keyed by ``rank``.

    Candidates far outnumber purchases, so the purchases are repartitioned by user first, with the
    partition count sized for the candidates. These can then be generated, aggregated and ranked
    without another shuffle.
    """
    num_candidates = (
        purchase_counts.join(association_lists, "product_id")
        .agg(F.sum(F.size("related") + 2))
        .first()[0]
        or 0
    )
    num_partitions = max(
        num_candidates // CANDIDATES_PER_TASK,
        purchase_counts.sparkSession.sparkContext.defaultParallelism,
    )

    user_window = Window.partitionBy("user_id")
    is_first = F.row_number().over(user_window.orderBy("product_id")) == 1
    max_popular_rank = F.when(is_first, F.count("*").over(user_window) + places)
    purchase_share = F.col("baskets") / F.sum("baskets").over(user_window)
    popular_ranks = F.coalesce(F.sequence(F.lit(1), "reach"), F.array())
    ranks = F.posexplode(F.concat("related", F.array("own"), popular_ranks)).alias(
        "position", "rank"
    )
    return (
        purchase_counts.repartition(num_partitions, "user_id")
        .withColumns({"reach": max_popular_rank, "share": purchase_share})
        .join(association_lists, "product_id")
        .select("*", ranks)
        .select(
            "user_id",
            "rank",
            "share",
            (F.col("rank") == F.col("own")).alias("owned"),
            *[F.get(name, "position").alias(name) for name in _ASSOCIATION_METRICS],
        )
    )


def score_candidates(
    purchase_counts: DataFrame,
    ranking: DataFrame,
    associations: DataFrame,
    param_grid: Sequence[Hyperparameters],
    places: int,
) -> DataFrame:
    """Return each user's unpurchased candidates with their ``rank`` and ``scores`` per grid entry.

    A product without a boost can only be recommended if it is among the ``places`` most popular
    that the user has not bought. Scoring only those and the boosted products gives the same
    recommendations as scoring every product.
    """
    association_lists = broadcast_if_small(
        build_association_lists(ranking, associations)
    )
    boost = F.col("share") * F.col("strength")
    boosts = {
        f"bonus{index}": params.weight * F.sum(F.when(params.relates(), boost))
        for index, params in enumerate(param_grid)
    }
    scores = F.array(*[F.col("popularity") + F.zeroifnull(name) for name in boosts])
    return (
        generate_candidates(purchase_counts, association_lists, places)
        .groupBy("user_id", "rank")
        .agg(
            F.bool_or("owned").alias("owned"),
            *[b.alias(name) for name, b in boosts.items()],
        )
        .filter(~F.col("owned"))
        .join(ranking, "rank")
        .select("user_id", "product_id", "rank", scores.alias("scores"))
    )


def select_top_recommendations(scored_candidates: DataFrame, places: int) -> DataFrame:
    """Select each user's top products under the first grid entry, breaking ties by popularity."""
    position = F.row_number().over(
        Window.partitionBy("user_id").orderBy(F.desc("score"), "rank")
    )
    return (
        scored_candidates.withColumn("score", F.get("scores", 0))
        .select("user_id", position.alias("place"), "product_id", "score")
        .filter(F.col("place") <= places)
    )


def tune_hyperparameters(
    purchases: DataFrame,
    split_date: date,
    param_grid: Sequence[Hyperparameters],
    places: int,
    max_buyers: int,
) -> Hyperparameters:
    """Return the hyperparameters with the most validation hits.

    Trains on purchases through ``split_date`` and validates on the later purchases of up to
    ``max_buyers`` returning buyers.
    """
    train_purchases = purchases.filter(F.col("date") <= split_date)
    train_counts = materialize(count_user_purchases(train_purchases))
    validation_counts = materialize(
        count_user_purchases(purchases.filter(F.col("date") > split_date))
    )
    returning_buyers = validation_counts.select("user_id").intersect(
        train_counts.select("user_id")
    )
    sampled_counts = filter_by_keys(
        train_counts, returning_buyers.orderBy(F.xxhash64("user_id")).limit(max_buyers)
    )
    ranking = broadcast_if_small(rank_by_buyers(train_counts))
    associations = find_product_associations(train_purchases, param_grid)
    scored_candidates = materialize(
        score_candidates(sampled_counts, ranking, associations, param_grid, places)
    )

    # A validation purchase is a hit if fewer than ``places`` other candidates outrank it.
    def outranks_target(index: int) -> Column:
        other_score = F.col("scores")[index]
        target_score = F.col("own.scores")[index]
        return (other_score > target_score) | (
            (other_score == target_score) & (F.col("rank") < F.col("own.rank"))
        )

    indices = range(len(param_grid))
    hits = (
        scored_candidates.join(
            validation_counts, ["user_id", "product_id"], "left_semi"
        )
        .select("user_id", F.struct("rank", "scores").alias("own"))
        .join(scored_candidates, "user_id")
        .groupBy("user_id", "own.rank")
        .agg(
            *[
                F.count_if(outranks_target(index)).alias(f"before{index}")
                for index in indices
            ]
        )
        .agg(*[F.count_if(F.col(f"before{index}") < places) for index in indices])
        .first()
    )
    logger.info(
        "hits after %s: %s", split_date, dict(zip(param_grid, hits, strict=True))
    )
    return param_grid[max(indices, key=hits.__getitem__)]


def recommend(
    orders: DataFrame,
    cutoff: date,
    places: int = 10,
    param_grid: Sequence[Hyperparameters] = PARAM_GRID,
    tuning_buyers: int = TUNING_BUYERS,
) -> tuple[DataFrame, DataFrame]:
    """Return model and popularity-baseline recommendations from the orders through ``cutoff``."""
    purchases = get_user_purchases(orders).filter(F.col("date") <= cutoff)
    split_date = cutoff - timedelta(days=TUNING_DAYS)
    best_params = [
        tune_hyperparameters(purchases, split_date, param_grid, places, tuning_buyers)
    ]
    purchase_counts = materialize(count_user_purchases(purchases))
    ranking = broadcast_if_small(rank_by_buyers(purchase_counts))
    associations = find_product_associations(purchases, best_params)
    by_model, by_popularity = (
        select_top_recommendations(
            score_candidates(purchase_counts, ranking, rules, best_params, places),
            places,
        )
        for rules in (associations, associations.limit(0))
    )
    return by_model, by_popularity


@job
def product_recommendations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: date = LAST_SNAPSHOT,
    places: int = 10,
) -> DataFrame:
    """Recommend products each buyer has not bought yet, and report how many they bought later."""
    orders = read_input(spark, input_dir, "shop_orders")
    recommendations, baseline = recommend(orders, cutoff, places)
    recommendations = materialize(recommendations)
    test_counts = materialize(
        count_user_purchases(get_user_purchases(orders).filter(F.col("date") > cutoff))
    )
    hits = {
        name: predictions.join(test_counts, ["user_id", "product_id"]).count()
        for name, predictions in {
            "model": recommendations,
            "most_popular": baseline,
        }.items()
    }
    publish_report(spark, {"hits": hits}, output_dir, "product_recommendations")
    return recommendations
