"""Buyer similarity by purchased products, using MinHash locality-sensitive hashing (LSH)."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appmarts.jobs import job
from appmarts.operators.joins import join_null_safe
from appmarts.operators.pairs import tiled_pairs
from appmarts.operators.windows import with_group_aggregates, over_preceding
from appmarts.plans.orders.delivered import delivered
from appmarts.plans.sales.lines import explode_order_lines
from appmarts.scratch import materialize
from appmarts.sources.inputs import read_input

# Two sets become candidates when all MinHash values in a band match. With fewer hashes per band,
# sets that only share best sellers would collide far more often.
HASHES_PER_BAND = 5

# Probability of missing a pair exactly at the threshold. It falls steeply for more similar pairs.
FALSE_NEGATIVE_RATE = 0.002

# Buckets with more sets than this are split before pairwise comparison.
CROWDED_BUCKET = 100

# Approximate maximum number of rows per join key on each side of the self-join.
ROWS_PER_TILE = 1000

# Columns holding the 64-bit words of a set's bitmap. Each product hashes to one bit.
BITMAP_COLUMNS = ("bits0", "bits1")


def fingerprint_product_sets(user_products: DataFrame) -> DataFrame:
    """Compute the ``size`` and 128-bit ``set_id`` fingerprint of each user's product set."""
    set_id = F.array(
        *[F.bit_xor(F.xxhash64(F.lit(seed), "product_id")) for seed in (1, 2)]
    )
    return user_products.groupBy("user_id").agg(
        F.count("*").alias("size"), set_id.alias("set_id")
    )


def compute_set_sketches(items: DataFrame, threshold: float) -> DataFrame:
    """Compute each set's bitmap words and its LSH ``buckets``, one per band."""
    collision_prob = threshold**HASHES_PER_BAND
    num_bands = (
        math.ceil(math.log(FALSE_NEGATIVE_RATE) / math.log1p(-collision_prob))
        if collision_prob < 1
        else 1
    )

    def min_hash(band: Column, seed: int) -> Column:
        return F.array_min(
            F.transform("codes", lambda x: F.xxhash64(x, band, F.lit(seed)))
        )

    def hash_band(band: Column) -> Column:
        return F.xxhash64(*[min_hash(band, seed) for seed in range(HASHES_PER_BAND)])

    product_hash = F.xxhash64("product_id")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(product_hash, 64).cast("int")
    )
    word_index = F.pmod(F.shiftright(product_hash, 6), len(BITMAP_COLUMNS))
    words = [
        F.bit_or(F.when(word_index == i, bit_mask).otherwise(0)).alias(c)
        for i, c in enumerate(BITMAP_COLUMNS)
    ]
    return (
        items.groupBy("owner", "size")
        .agg(F.collect_list(product_hash).alias("codes"), *words)
        .withColumn(
            "buckets", F.transform(F.sequence(F.lit(1), F.lit(num_bands)), hash_band)
        )
        .drop("codes")
    )


def find_shared_buckets(items: DataFrame, threshold: float) -> DataFrame:
    """Return one row per set and LSH ``bucket``, with its ``count``, excluding singleton buckets."""
    sketches = materialize(compute_set_sketches(items, threshold))
    buckets = sketches.withColumn("bucket", F.explode("buckets")).drop("buckets")
    bucket_sizes = buckets.groupBy("bucket").count()
    return join_null_safe(buckets, bucket_sizes.filter(F.col("count") > 1), ["bucket"])


def select_prefix_products(items: DataFrame, threshold: float) -> DataFrame:
    """Select enough of each set's rarest products to guarantee that similar sets share one.

    This is the prefix filter of Chaudhuri et al., "A Primitive Operator for Similarity Joins in
    Data Cleaning" (2006).
    """
    items_with_counts = join_null_safe(
        items, items.groupBy("product_id").count(), ["product_id"]
    )
    rank_aggs = {"rarer": (F.sum, F.lit(1))}
    ranked = over_preceding(
        items_with_counts, ["owner"], ["count", "product_id"], rank_aggs
    )
    remaining_fraction = (F.col("size") - F.zeroifnull("rarer")) / F.col("size")
    return ranked.filter(remaining_fraction >= threshold).select("owner", "product_id")


def similarity_upper_bound() -> Column:
    """Return an upper bound on the Jaccard similarity of ``a`` and ``b`` from sizes and bitmaps.

    Each bit set in only one bitmap implies at least one product missing from the other set.
    """

    def max_overlap(left: Column, right: Column) -> Column:
        left_only_bits = [
            left[word].bitwiseAND(F.bitwise_not(right[word])) for word in BITMAP_COLUMNS
        ]
        return left["size"] - sum(map(F.bit_count, left_only_bits))

    a, b = F.col("a"), F.col("b")
    overlap_bound = F.least(max_overlap(a, b), max_overlap(b, a))
    return overlap_bound / (a["size"] + b["size"] - overlap_bound)


def generate_candidate_pairs(items: DataFrame, threshold: float) -> DataFrame:
    """Generate pairs of sets that share an LSH bucket and pass the bitmap filter.

    Random bucket collisions grow quadratically with the number of sets. The bitmap filter prunes
    nearly all of them in the task that generates them and never drops a similar pair.

    Best sellers skew some buckets with sets that have little else in common. These buckets are
    split by each set's rarest products, which separates such sets without losing similar pairs.
    """
    buckets = materialize(find_shared_buckets(items, threshold))
    is_oversized = F.col("count") > CROWDED_BUCKET
    if not buckets.filter(is_oversized).isEmpty():
        sub_buckets = buckets.filter(is_oversized).join(
            select_prefix_products(items, threshold), "owner"
        )
        sub_buckets = sub_buckets.withColumn(
            "bucket", F.xxhash64("bucket", "product_id")
        ).drop("product_id")
        buckets = materialize(buckets.filter(~is_oversized).unionByName(sub_buckets))
    return (
        tiled_pairs(buckets.drop("count"), "bucket", "owner", ROWS_PER_TILE)
        .filter(similarity_upper_bound() >= threshold)
        .select("a.owner", "b.owner")
        .toDF("owner_a", "owner_b")
        .distinct()
    )


def find_verified_pairs(items: DataFrame, threshold: float) -> DataFrame:
    """Return candidate pairs whose exact Jaccard similarity meets ``threshold``, with their overlap."""
    product_sets = items.groupBy("owner").agg(F.collect_list("product_id"))
    overlap = F.size(F.array_intersect("a", "b")).cast("long")
    total_size = F.size("a") + F.size("b")
    return (
        generate_candidate_pairs(items, threshold)
        .join(product_sets.toDF("owner_a", "a"), "owner_a")
        .join(product_sets.toDF("owner_b", "b"), "owner_b")
        .select(
            "owner_a", "owner_b", overlap.alias("shared"), total_size.alias("sizes")
        )
        .withColumn("similarity", F.col("shared") / (F.col("sizes") - F.col("shared")))
        .filter(F.col("similarity") >= threshold)
    )


def find_similar_buyers(
    orders: DataFrame, threshold: float = 0.6, min_products: int = 5
) -> DataFrame:
    """Find pairs of users whose product sets have a Jaccard similarity of at least ``threshold``.

    Identical sets are deduplicated: only one representative user, the ``owner``, is hashed and
    compared, using a numeric surrogate key that is cheaper to shuffle than a user id. Candidates
    are verified against the full sets, so the only errors are rare LSH false negatives.
    """
    order_lines = explode_order_lines(delivered(orders), ["product_id"])
    user_products = materialize(
        order_lines.select("user_id", "product_id").dropna().distinct()
    )
    eligible_buyers = fingerprint_product_sets(user_products).filter(
        F.col("size") >= min_products
    )
    indexed_buyers = materialize(
        eligible_buyers.withColumn("number", F.monotonically_increasing_id())
    )
    owner_aggs = {"owner": (F.min, F.col("number"))}
    buyers = materialize(
        with_group_aggregates(indexed_buyers, ["set_id"], owner_aggs, "user_id").drop(
            "set_id"
        )
    )
    representatives = buyers.filter(F.col("number") == F.col("owner"))
    items = materialize(
        user_products.join(representatives, "user_id").select(
            "owner", "size", "product_id"
        )
    )

    user_to_owner = buyers.select("user_id", "owner")
    similar_pairs = (
        find_verified_pairs(items, threshold)
        .join(user_to_owner.toDF("one", "owner_a"), "owner_a")
        .join(user_to_owner.toDF("other", "owner_b"), "owner_b")
        .select(
            F.least("one", "other"), F.greatest("one", "other"), "shared", "similarity"
        )
    )
    identical_pairs = tiled_pairs(
        buyers.drop("number"), "owner", "user_id", ROWS_PER_TILE
    ).select("a.user_id", "b.user_id", "a.size", F.lit(1.0))
    return similar_pairs.union(identical_pairs).toDF(
        "user_a", "user_b", "shared_products", "similarity"
    )


@job
def similar_buyers_approx(
    spark: SparkSession, input_dir: str, threshold: float = 0.6, min_products: int = 5
) -> DataFrame:
    """Find users with similar purchases, for lookalike audiences and duplicate account detection."""
    return find_similar_buyers(
        read_input(spark, input_dir, "shop_orders"), threshold, min_products
    )
